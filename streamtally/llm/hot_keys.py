"""Salted many-to-one joins for skewed join keys.

Adaptive query execution splits a hot key only if nothing downstream relies on the join's partitioning, and only
in sessions that enable it. Salting has neither limitation.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Approximate rows per salt. Keeps the replicated lookup rows a small fraction of the input.
SALT_ROWS = 128
MAX_SALTS = 65_536

# Maximum number of keys to salt, most frequent first. Any other key holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 4096


def is_hot_key(count_col: str) -> Column:
    """Return whether a key's row count in ``count_col`` is high enough to need more than one salt."""
    return col(count_col) > SALT_ROWS


def _salt_count(key_counts: DataFrame) -> Column:
    """Return the number of salts for a row's key: a power of two, looked up in a few sets of hot key hashes."""
    key, count_col = key_counts.columns
    hot_keys = key_counts.filter(is_hot_key(count_col)).select(
        xxhash64(key).alias("tag"), count_col
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in (
        hot_keys.orderBy(desc(count_col), "tag").limit(HOT_KEYS).collect()
    ):
        hashes_by_salt_count[
            min(1 << ((row_count - 1) // SALT_ROWS).bit_length(), MAX_SALTS)
        ].append(f"{key_hash}L")
    # Building the IN list as SQL text takes one JVM call instead of one per value.
    cases = (
        when(expr(f"xxhash64(`{key}`) IN ({','.join(hashes)})"), n)
        for n, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    by: str | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join on a single key, salting hot keys to spread them over many tasks.

    ``key_counts`` has two columns: the join key and its approximate row count. It affects performance only, and
    should include hot keys even if they have no match in ``lookup``. It is evaluated eagerly, and the hashes of
    at most ``HOT_KEYS`` keys are collected to the driver.

    The salt is derived from the ``by`` column, or from the input partition id if ``by`` is omitted. Unlike a
    random salt, both are stable across task retries. ``strategy`` is a join hint; without one, Spark
    broadcasts ``lookup`` if it is small enough.
    """
    key = key_counts.columns[0]
    num_salts = _salt_count(key_counts)
    salted = rows.withColumn(
        "salt",
        pmod(xxhash64(by) if by else spark_partition_id(), num_salts).cast("int"),
    )
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(
        replicated.hint(strategy) if strategy else replicated, [key, "salt"], how
    ).drop("salt")
