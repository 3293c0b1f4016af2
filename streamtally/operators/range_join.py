"""Join records to the offset ranges that contain them.

Joining on the partition alone would compare each of its records with each of its ranges, in one task.
Instead, ranges are split into *subranges* at the boundaries of small offset blocks, and records are
equi-joined to the subranges of their own block, which avoids skewed join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from streamtally.operators.ordered import (
    aggregate_preceding,
    max_aggregate,
    integer_bucket_levels,
    min_aggregate,
)
from streamtally.schemas import PARTITION_KEYS
from streamtally.workspace import materialize

BLOCK_BITS = 10

# Hierarchical grids over the blocks, each 64 times coarser than the previous. The coarsest fits any range in 64 cells.
_GRID_STEP = 6
_GRID_SHIFTS = range(0, 64 - BLOCK_BITS, _GRID_STEP)

_BLOCK_KEYS = [*PARTITION_KEYS, "_block"]


def _block_index(offset: Column) -> Column:
    return shiftright(offset, BLOCK_BITS)


def _grid_cell_index(block: Column) -> Column:
    return call_function("shiftright", block, col("_shift"))


def split_ranges_by_block(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Split each range into one subrange per block that has records. Empty and reversed ranges are dropped.

    A range may span billions of unused offsets, so its blocks are not enumerated. It is indexed on the
    finest grid where it overlaps at most 64 cells, and the non-empty blocks are joined against every grid.
    """
    first_block = _block_index(col("from_offset"))
    last_block = _block_index(col("until_offset") - 1)
    candidate_shifts = (
        when(
            shiftright(last_block, shift) - shiftright(first_block, shift)
            < 1 << _GRID_STEP,
            shift,
        )
        for shift in _GRID_SHIFTS
    )
    range_cells = (
        ranges.filter(col("from_offset") < col("until_offset"))
        .withColumn("_shift", coalesce(*candidate_shifts))
        .withColumn(
            "_cell",
            explode(
                sequence(_grid_cell_index(first_block), _grid_cell_index(last_block))
            ),
        )
    )
    block_cells = (
        records.select(*PARTITION_KEYS, _block_index(col("log_offset")).alias("_block"))
        .distinct()
        .withColumn("_shift", explode(lit(list(_GRID_SHIFTS))))
        .withColumn("_cell", _grid_cell_index(col("_block")))
    )
    block_min_offset = shiftleft("_block", BLOCK_BITS)
    block_max_offset = block_min_offset + ((1 << BLOCK_BITS) - 1)
    clipped_bounds = {
        "from_offset": greatest("from_offset", block_min_offset),
        "until_offset": least(col("until_offset") - 1, block_max_offset) + 1,
    }
    return (
        range_cells.join(block_cells, [*PARTITION_KEYS, "_shift", "_cell"])
        .filter(col("_block").between(first_block, last_block))
        .withColumns(clipped_bounds)
        .select(*ranges.columns)
    )


def join_records_to_ranges(records: DataFrame, subranges: DataFrame) -> DataFrame:
    """Join each record to every subrange that contains it, adding the subrange's other columns."""
    offset = col("log_offset")
    return (
        records.withColumn("_block", _block_index(offset))
        .join(
            subranges.withColumn("_block", _block_index(col("from_offset"))),
            _BLOCK_KEYS,
        )
        .filter((offset >= col("from_offset")) & (offset < col("until_offset")))
        .drop("_block", "from_offset", "until_offset")
    )


def reduce_range_overlap(ranges: DataFrame, value_col: str) -> DataFrame:
    """Rewrite ranges so that at most 64 overlap at any offset, preserving each offset's minimum ``value_col``.

    A consumer in a crash loop claims the same offsets repeatedly, and its records must not be joined to
    every one of those claims. Each range is split at its *pivot*, where it crosses a multiple of the
    highest power of two. Halves with a common pivot are nested, so a running minimum from the outside
    inwards makes them disjoint, and an offset is associated with at most one pivot per power of two.
    """
    first_offset = col("from_offset")
    last_offset = col("until_offset") - 1
    low_bits = length(F.bin(first_offset.bitwiseXOR(last_offset))) - 1
    pivot = col("pivot")
    endpoint = col("edge")
    is_upper_half = col("upper")
    endpoints = (
        ranges.filter(col("from_offset") < col("until_offset"))
        .withColumn(
            "pivot",
            call_function(
                "shiftleft",
                call_function("shiftright", last_offset, low_bits),
                low_bits,
            ),
        )
        .withColumn("upper", explode(lit([False, True])))
        .withColumn(
            "edge",
            explode(
                array(
                    when(is_upper_half, col("until_offset")).otherwise(first_offset),
                    pivot,
                )
            ),
        )
        .groupBy(*PARTITION_KEYS, pivot, is_upper_half, endpoint)
        .agg(F.min(value_col).alias("own"))
    )
    running_minimums = aggregate_preceding(
        materialize(endpoints),
        [*PARTITION_KEYS, "pivot", "upper"],
        integer_bucket_levels(
            when(is_upper_half, bitwise_not(endpoint)).otherwise(endpoint)
        ),
        outer=min_aggregate(col("own")),
        edge_below=max_aggregate(endpoint),
        edge_above=min_aggregate(endpoint),
    )
    return running_minimums.filter(col("outer").isNotNull()).select(
        *PARTITION_KEYS,
        when(is_upper_half, endpoint).otherwise(col("edge_below")).alias("from_offset"),
        when(is_upper_half, col("edge_above"))
        .otherwise(endpoint)
        .alias("until_offset"),
        col("outer").alias(value_col),
    )
