"""Comparisons between adjacent rows that stay parallel even when one group holds most of the rows.

Each group is first split into small slices of its sort order. This resolves every row in the interior of a
slice, so those that fail the filter are dropped immediately. Only the first and last rows of each slice are
compared again, in progressively wider slices and finally across the whole group.

``order`` names an integer column that is unique within a group.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from streamtally.operators.ordered import SLICE_BITS, MergeableAggregate

_SLICE_COLUMNS = ("_settled", "_slice")


def _iter_widening_slices(order: str) -> Iterator[Column]:
    """Yield the slice ID expression for each pass. Resolved (``_settled``) rows each get their own slice."""
    for slice_id in (*(shiftright(order, bits) for bits in SLICE_BITS), lit(0)):
        yield when(col("_settled"), col(order)).otherwise(slice_id)


def _is_settled(order: str, window: WindowSpec) -> Column:
    is_interior = (
        lag(order).over(window).isNotNull() & lead(order).over(window).isNotNull()
    )
    return col("_settled") | is_interior


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    wanted: Column,
) -> DataFrame:
    """Return the rows matching ``wanted``, with a ``previous`` struct column.

    ``previous`` holds the ``order`` and ``columns`` of the preceding row, or null for the first row of a group.
    """
    window = Window.partitionBy(*keys, *_SLICE_COLUMNS).orderBy(order)
    previous_row = coalesce("previous", lag(struct(order, *columns)).over(window))
    df = df.withColumns({"previous": lit(None), "_settled": lit(False)})
    for slice_id in _iter_widening_slices(order):
        df = (
            df.withColumn("_slice", slice_id)
            .withColumns(
                {"previous": previous_row, "_settled": _is_settled(order, window)}
            )
            .filter(~col("_settled") | wanted)
        )
    return df.filter(wanted).drop(*_SLICE_COLUMNS)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    wanted: Column,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``value`` (gaps and islands), filtered by ``wanted``.

    Values are compared with null-safe equality. Each run has its keys, its value, the ``order`` of its first
    row, and one column per aggregate.
    """
    window = Window.partitionBy(*keys, *_SLICE_COLUMNS).orderBy(order)
    # Value changes are carried forward in _opens, because a later pass may no longer see the preceding run.
    value_changed = lag(order).over(window).isNotNull() & ~col(value).eqNullSafe(
        lag(value).over(window)
    )
    merge_exprs = [
        agg.aggregate(col(name)).alias(name) for name, agg in aggregates.items()
    ]
    runs = df.select(
        *keys,
        order,
        value,
        *(agg.value.alias(name) for name, agg in aggregates.items())
    )
    runs = runs.withColumns({"_opens": lit(False), "_settled": lit(False)})
    for slice_id in _iter_widening_slices(order):
        runs = (
            runs.withColumn("_slice", slice_id)
            .withColumn("_opens", col("_opens") | value_changed)
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*keys, *_SLICE_COLUMNS, "_run", value)
            .agg(
                F.min(order).alias(order),
                bool_or("_opens").alias("_opens"),
                *merge_exprs
            )
            .withColumn("_settled", _is_settled(order, window))
            .filter(~col("_settled") | wanted)
        )
    return runs.filter(wanted).drop(*_SLICE_COLUMNS, "_opens", "_run")
