"""Offset queries over a log: partition bounds, gaps and record counts within offset ranges.

Offsets can have gaps and arrival times can be out of order, so subtracting offsets is not enough.
These operators never read payloads, and their lookups avoid pairing each record with every matching query row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from streamtally.functions import bitmaps
from streamtally.functions.clock import batch_time
from streamtally.operators.neighbours import with_previous_row
from streamtally.operators.ordered import (
    MergeableAggregate,
    aggregate_as_of,
    aggregate_preceding,
    max_aggregate,
    integer_bucket_levels,
    total,
)
from streamtally.schemas import PARTITION_KEYS, POSITION_KEYS
from streamtally.workspace import materialize


def partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``start_offset`` (inclusive) and ``end_offset`` (exclusive)."""
    return records.groupBy(*PARTITION_KEYS).agg(
        F.min("log_offset").alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )


def end_positions(records: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``, one past the highest offset in ``records``."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def tail_positions(records: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return the ``next_offset`` per partition that skips all records that arrived before ``cutoff_ms``."""
    return end_positions(records.filter(col("ts_ms") < cutoff_ms))


def compute_batch_ranges(records: DataFrame, interval_s: int) -> DataFrame:
    """Return the half-open offset range and record count for each batch and partition that has records."""
    return records.groupBy(
        *PARTITION_KEYS, batch_time(col("ts_ms"), interval_s).alias("batch_ms")
    ).agg(
        F.min("log_offset").alias("from_offset"),
        (F.max("log_offset") + 1).alias("until_offset"),
        count("*").alias("record_count"),
    )


def find_gaps(records: DataFrame) -> DataFrame:
    """Return the half-open ranges of missing offsets in each partition, with the arrival times on either side."""
    expected_offset = col("previous.log_offset") + 1
    has_gap = expected_offset < col("log_offset")
    return with_previous_row(
        records.select(*POSITION_KEYS, "ts_ms"),
        PARTITION_KEYS,
        "log_offset",
        ["ts_ms"],
        has_gap,
    ).select(
        *PARTITION_KEYS,
        expected_offset.alias("from_offset"),
        col("log_offset").alias("until_offset"),
        col("previous.ts_ms").alias("before_ms"),
        col("ts_ms").alias("after_ms"),
    )


def with_record_count_below(
    df: DataFrame, records: DataFrame, offset: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of records in each row's log partition with an offset below ``offset``."""
    slot_keys = [*PARTITION_KEYS, "_slot"]
    slotted_df = df.withColumn("_slot", bitmaps.slot_of(offset))
    record_offset = col("log_offset")
    slot_masks = (
        records.select(
            *PARTITION_KEYS,
            bitmaps.slot_of(record_offset).alias("_slot"),
            bitmaps.bit_mask(record_offset).alias("_mask"),
        )
        .unionByName(slotted_df.select(*slot_keys, lit(0).alias("_mask")))
        .groupBy(*slot_keys)
        .agg(bit_or("_mask").alias("_mask"))
    )
    bitmap_index = aggregate_preceding(
        slot_masks,
        PARTITION_KEYS,
        integer_bucket_levels(col("_slot")),
        _before=total(bit_count("_mask")),
    )
    count_below = coalesce("_before", lit(0)) + bitmaps.count_bits_below(
        col("_mask"), offset
    )
    return slotted_df.join(bitmap_index, slot_keys, "left").select(
        *df.columns, count_below.alias(output_col)
    )


def explode_range_boundaries(ranges: DataFrame) -> DataFrame:
    """Explode each range into two boundary rows with an ``edge`` offset and a ``sign``: 1 for start, -1 for end."""
    start_boundary = struct(col("from_offset").alias("edge"), lit(1).alias("sign"))
    end_boundary = struct(col("until_offset").alias("edge"), lit(-1).alias("sign"))
    return ranges.select("*", inline(array(start_boundary, end_boundary)))


def count_records_from_boundaries(
    boundaries: DataFrame, records: DataFrame, *by: str
) -> DataFrame:
    """Return the total ``record_count`` of each group's ranges, given the output of ``explode_range_boundaries``."""
    prefix_counts = with_record_count_below(boundaries, records, col("edge"), "_below")
    return prefix_counts.groupBy(*by).agg(
        F.sum(-col("sign") * col("_below")).alias("record_count")
    )


def with_record_count(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``record_count`` to each range. Rows must be distinct and satisfy ``from_offset <= until_offset``."""
    return count_records_from_boundaries(
        explode_range_boundaries(ranges), records, *ranges.columns
    )


def with_end_offset_at(
    df: DataFrame, records: DataFrame, as_of_ms: Column
) -> DataFrame:
    """Add ``end_offset``, one past the highest offset that had arrived by ``as_of_ms``, or null if none had.

    Records are pre-aggregated to one row per partition and millisecond before the shuffle.
    """
    end_offset_agg = max_aggregate(col("log_offset") + 1)
    return aggregate_as_of(
        df, records, PARTITION_KEYS, as_of_ms, col("ts_ms"), end_offset=end_offset_agg
    )


def aggregate_unread_records(
    positions: DataFrame, records: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add ``aggregates`` to each position, computed over its partition's records at or after ``next_offset``.

    Only records that share a bitmap slot with a position need exact offsets. All other offsets are rounded
    down to the start of their slot, so those records are pre-aggregated before the shuffle.
    """
    slot_keys = [*PARTITION_KEYS, "_slot"]
    offset = col("log_offset")
    positions = materialize(positions)
    position_slots = positions.select(
        *PARTITION_KEYS,
        bitmaps.slot_of(col("next_offset")).alias("_slot"),
        lit(True).alias("near"),
    )
    slotted_df = records.withColumn("_slot", bitmaps.slot_of(offset)).join(
        materialize(position_slots.distinct()), slot_keys, "left"
    )
    bucketed_offset = when(col("near"), offset).otherwise(
        bitmaps.slot_start(col("_slot"))
    )
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    return aggregate_as_of(
        positions,
        slotted_df,
        PARTITION_KEYS,
        bitwise_not("next_offset"),
        bitwise_not(bucketed_offset),
        **aggregates,
    )
