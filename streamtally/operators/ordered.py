"""Order-dependent calculations that stay parallel when the data is skewed towards one group.

A plain window sends a whole group, such as the busiest partition of a log, through one task. Here a
group's sort order is given as *levels*, from coarse to fine. All levels but the last identify a bucket
within the group. A window runs inside each bucket, and the aggregate of the preceding buckets is computed
recursively from one row of partial aggregates per bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from streamtally.workspace import materialize

# Number of low bits dropped to bucket an integer sort key, from the finest buckets to the coarsest.
SLICE_BITS = (16, 40)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results are merged with ``combine``. Null represents no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def column(self) -> Column:
        """Return the aggregate as a column expression."""
        return self.aggregate(self.value)


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``."""
    return MergeableAggregate(value, F.min, least)


def integer_bucket_levels(sort_key: Column) -> list[Column]:
    """Return bucket levels for a 64-bit sort key that is unique within its group.

    Regardless of the key distribution, no window sees more than 2**16 rows or 2**24 partial aggregates.
    """
    return [*(shiftright(sort_key, bits) for bits in reversed(SLICE_BITS)), sort_key]


def _compute_partial_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, MergeableAggregate]
) -> tuple[DataFrame, dict[str, MergeableAggregate]]:
    """Return one row of partial results per key, and the aggregates that merge those rows."""
    partials = rows.groupBy(*keys).agg(
        *(agg.column().alias(f"_{name}") for name, agg in aggregates.items())
    )
    return partials, {
        name: replace(agg, value=col(f"_{name}")) for name, agg in aggregates.items()
    }


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    *bucket_levels, finest_level = levels
    bucket_keys = [*keys, *bucket_levels]
    preceding_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(finest_level)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = rows.withColumns(
        {name: agg.column().over(preceding_window) for name, agg in aggregates.items()}
    )
    if not bucket_levels:
        return within_bucket
    partials, merge_aggs = _compute_partial_aggregates(rows, bucket_keys, aggregates)
    bucket_prefixes = _prefix_scan(partials, keys, bucket_levels, merge_aggs).select(
        *bucket_keys, struct(*aggregates).alias("_carry")
    )
    merged_cols = {
        name: agg.combine(col("_carry")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        within_bucket.join(bucket_prefixes, bucket_keys, "left")
        .withColumns(merged_cols)
        .drop("_carry")
    )


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Column],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same group.

    ``keys`` and ``levels`` must not be null, and together they must uniquely identify a row.
    """
    level_cols = {f"_level{depth}": level for depth, level in enumerate(levels)}
    # Apply the not-null filters that each join would infer up front, so the plans of the partial aggregates
    # stay identical and are computed only once.
    keys_not_null = reduce(
        and_, (col(name).isNotNull() for name in [*keys, *level_cols])
    )
    return _prefix_scan(
        rows.withColumns(level_cols).filter(keys_not_null),
        keys,
        list(level_cols),
        aggregates,
    ).drop(*level_cols)


def with_row_index(
    rows: DataFrame, keys: Sequence[str], levels: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group as ``output_col``."""
    counted = aggregate_preceding(rows, keys, levels, rows_before=total(lit(1)))
    return counted.withColumn(output_col, coalesce("rows_before", lit(0))).drop(
        "rows_before"
    )


def with_sorted_row_index(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Like ``with_row_index``, for sort keys without natural bucket levels, such as strings.

    The buckets come from range partitioning, which samples the rows. Another sample would give different
    boundaries, so the sorted rows are materialized before the buckets are counted.
    """
    sorted_rows = materialize(
        rows.orderBy(*keys, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # IDs are consecutive within a Spark partition.
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    id_shifts = materialize(
        sorted_rows.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(*keys, "_slice", (preceding_count - col("_first_id")).alias("_shift"))
    )
    return sorted_rows.join(id_shifts, [*keys, "_slice"]).select(
        *rows.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def aggregate_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: Column,
    right_on: Column,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add to each left row the aggregates over its group's right rows with ``right_on <= left_on``.

    Both sides are unioned and scanned once in order, so the cost is the sum of their sizes, not the
    product. They are first pre-aggregated to one row per as-of value, which handles hot keys.
    """
    point_keys = [*keys, "_point"]
    keyed_left = left.withColumn("_point", left_on)
    value_cols = (agg.value.alias(name) for name, agg in aggregates.items())
    unioned = right.select(*keys, right_on.alias("_point"), *value_cols).unionByName(
        keyed_left.select(*point_keys, lit(True).alias("probed")),
        allowMissingColumns=True,
    )
    union_aggs = {
        name: replace(agg, value=col(name)) for name, agg in aggregates.items()
    }
    partials, merge_aggs = _compute_partial_aggregates(
        unioned, point_keys, union_aggs | {"probed": max_aggregate(col("probed"))}
    )
    has_left_row = merge_aggs.pop("probed").value
    prefixes = aggregate_preceding(
        materialize(partials), keys, integer_bucket_levels(col("_point")), **merge_aggs
    )
    inclusive_cols = (
        agg.combine(col(name), agg.value).alias(name)
        for name, agg in merge_aggs.items()
    )
    as_of_values = prefixes.filter(has_left_row).select(*point_keys, *inclusive_cols)
    return keyed_left.join(as_of_values, point_keys, "left").select(
        *left.columns, *aggregates
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies a rank limit of up to 1,000 before the shuffle, so a task sends at most ``n``
    rows per group, regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def _select_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_struct = struct(*(column for column in rows.columns if column not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_row")
    )
    return selected.select(
        *(column if column in keys else f"_row.{column}" for column in rows.columns)
    )


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation reduces large groups before the shuffle."""
    return _select_row_per_group(rows, keys, order_by, min_by)


def last_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. Partial aggregation reduces large groups before the shuffle."""
    return _select_row_per_group(rows, keys, order_by, max_by)
