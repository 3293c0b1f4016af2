"""Rewrite a log by renumbering offsets, repartitioning or applying retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from streamtally.functions.partitions import key_rule
from streamtally.operators.offsets import partition_bounds, with_record_count_below
from streamtally.operators.ordered import integer_bucket_levels, with_row_index
from streamtally.operators.seeking import Positions, lookup_partition_offset
from streamtally.schemas import PARTITION_KEYS, READER_KEYS
from streamtally.workspace import materialize

_MAX_OFFSET = 2**63 - 1


def renumber_offsets(records: DataFrame, start_offsets: Positions) -> DataFrame:
    """Assign consecutive offsets within each partition from its start offset (default 0), preserving order.

    The original offset is kept as ``source_offset``.
    """
    source_records = records.withColumn("source_offset", col("log_offset"))
    indexed = with_row_index(
        source_records,
        PARTITION_KEYS,
        integer_bucket_levels(col("source_offset")),
        "log_offset",
    )
    return indexed.withColumn(
        "log_offset",
        col("log_offset") + coalesce(lookup_partition_offset(start_offsets), lit(0)),
    )


def translate_positions(
    positions: DataFrame, records: DataFrame, mirror_records: DataFrame
) -> DataFrame:
    """Add ``mirror_offset``, each position's equivalent in the log produced by ``renumber_offsets``.

    The mirror may still hold records that the source has dropped. Translated positions never point to those.
    """
    positions_with_bounds = positions.select(*READER_KEYS, "next_offset").join(
        partition_bounds(records), list(PARTITION_KEYS), "left"
    )
    resume_offset = greatest("next_offset", coalesce("start_offset", lit(_MAX_OFFSET)))
    source_offsets = mirror_records.select(
        *PARTITION_KEYS, col("source_offset").alias("log_offset")
    )
    return with_record_count_below(
        positions_with_bounds, source_offsets, resume_offset, "mirror_offset"
    ).select(*READER_KEYS, "next_offset", "mirror_offset")


def reassign_partitions(records: DataFrame, partition_count: int) -> DataFrame:
    """Add each record's ``new_partition`` and ``new_offset`` in a topic with ``partition_count`` partitions.

    Records with the same key go to the same partition, keyless records are spread across partitions, and
    records from the same source partition keep their relative order.
    """
    if partition_count <= 0:
        raise ValueError(f"a topic needs at least one partition, not {partition_count}")
    routed = (
        records.withColumn("partition_count", lit(partition_count))
        .withColumn("new_partition", key_rule("partition_no", "log_offset"))
        .drop("partition_count")
    )
    coarsest_level, *finer_levels = integer_bucket_levels(col("log_offset"))
    return with_row_index(
        routed,
        ["topic", "new_partition"],
        [struct("partition_no", coarsest_level), *finer_levels],
        "new_offset",
    )


def compute_retention_starts(
    records: DataFrame, topics: DataFrame, now_ms: int
) -> DataFrame:
    """Return each partition's first unexpired offset as ``next_offset``, or its end offset if all have expired.

    Topics without a ``retention_ms``, and topics missing from ``topics``, never expire.
    """
    retention_ms = col("retention_ms")
    is_unexpired = retention_ms.isNull() | (now_ms - col("ts_ms") <= retention_ms)
    start_offset = coalesce(
        F.min(when(is_unexpired, col("log_offset"))), F.max("log_offset") + 1
    )
    return (
        records.join(topics, "topic", "left")
        .groupBy(*PARTITION_KEYS)
        .agg(start_offset.alias("next_offset"))
    )


def build_retention_report(
    records: DataFrame, start_offsets: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count, per partition, the records dropped and kept at ``start_offsets`` and the groups losing unread records."""
    is_dropped = col("log_offset") < col("start_offset")
    retention_stats = materialize(
        records.join(
            start_offsets.withColumnRenamed("next_offset", "start_offset"),
            list(PARTITION_KEYS),
        )
        .groupBy(*PARTITION_KEYS, "start_offset")
        .agg(
            count_if(is_dropped).alias("dropped_records"),
            count_if(~is_dropped).alias("kept_records"),
            F.max(when(is_dropped, col("log_offset"))).alias("last_dropped"),
        )
    )
    affected_group_counts = (
        positions.join(retention_stats, list(PARTITION_KEYS))
        .filter(col("next_offset") <= col("last_dropped"))
        .groupBy(*PARTITION_KEYS)
        .agg(count("*").alias("overtaken_groups"))
    )
    return (
        retention_stats.join(affected_group_counts, list(PARTITION_KEYS), "left")
        .fillna(0, ["overtaken_groups"])
        .drop("last_dropped")
    )
