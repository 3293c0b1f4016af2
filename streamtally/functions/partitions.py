"""Partition numbers and the partitioners that assign messages to them.

A partitioner is any deterministic expression over a message's columns and its topic's ``partition_count``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, pmod, sequence, when, xxhash64


def partition_numbers(partition_count: Column) -> Column:
    """Return a topic's partition numbers as an array, starting at 0."""
    partition_range = sequence(lit(0), partition_count - 1)
    return when(partition_count > 0, partition_range).otherwise(
        array().cast("array<int>")
    )


def _modulo_partition(value: Column) -> Column:
    partition_count = col("partition_count")
    return when(partition_count > 0, pmod(value, partition_count)).cast("int")


def constant_rule(partition_no: int = 0) -> Column:
    """Assign all messages to one partition, which preserves total ordering within a topic."""
    return lit(partition_no)


def rotating_rule() -> Column:
    """Assign messages to partitions round-robin by ``seq``."""
    return _modulo_partition(col("seq"))


def key_rule(*identity: str) -> Column:
    """Hash-partition by message key, using the ``identity`` columns (default ``seq``) when the key is null."""
    fallback_hash = xxhash64(*(identity or ("seq",)))
    return _modulo_partition(
        when(col("msg_key").isNull(), fallback_hash).otherwise(xxhash64("msg_key"))
    )
