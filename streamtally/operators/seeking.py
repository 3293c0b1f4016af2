"""Read a log between given positions, using filters that allow partition pruning and predicate pushdown.

A consumer's positions are one offset per partition. Like any log client, a job holds them in memory, and
embeds them in its query plans as a literal.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    pmod,
    shiftleft,
    shiftright,
)

from streamtally.schemas import NEXT_OFFSET_SCHEMA, PARTITION_KEYS

# Maps (topic, partition number) to an offset.
Positions = dict[tuple[str, int], int]

# A segment holds the records of one append within an aligned range of 2**19 offsets of a partition: at most
# about 50 MB of short messages. Its directory is named after its last offset.
SEGMENT_BITS = 19
SEGMENT_COLUMN = "last_offset"

# Per-partition predicates can be pushed down to Parquet, but too many make the generated code too large for the
# JVM to compile. Partitions at similar offsets therefore share a bound, in about this many bands.
_NUM_PARTITION_BANDS = 12


class OffsetStep(NamedTuple):
    """A half-open offset range for each partition in a step."""

    starts: Positions
    ends: Positions


def to_positions(rows: DataFrame) -> Positions:
    """Collect each partition's non-null ``next_offset`` to the driver. Expects one row per partition."""
    non_null_offsets = rows.select(*PARTITION_KEYS, "next_offset").filter(
        col("next_offset").isNotNull()
    )
    return {
        (topic, partition_no): offset
        for topic, partition_no, offset in non_null_offsets.collect()
    }


def positions_to_df(spark: SparkSession, positions: Positions) -> DataFrame:
    """Convert positions to a single-partition DataFrame."""
    rows = [
        {"topic": topic, "partition_no": partition_no, "next_offset": offset}
        for (topic, partition_no), offset in positions.items()
    ]
    rows_array = from_json(
        lit(json.dumps(rows)), f"ARRAY<STRUCT<{NEXT_OFFSET_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def max_positions(left: Positions, right: Positions) -> Positions:
    """Merge two sets of positions, keeping the larger offset for each partition."""
    return left | {
        partition: max(offset, left.get(partition, offset))
        for partition, offset in right.items()
    }


def _group_by_topic(positions: Positions) -> dict[str, dict[int, int]]:
    offsets_by_topic = defaultdict(dict)
    for (topic, partition_no), offset in positions.items():
        offsets_by_topic[topic][partition_no] = offset
    return offsets_by_topic


def lookup_partition_offset(positions: Positions) -> Column:
    """Return a column with the offset in ``positions`` for each row's partition, or null if it has none."""
    if not positions:
        return lit(None).cast("long")
    map_args = []
    for topic, offsets in _group_by_topic(positions).items():
        entries_json = json.dumps(
            [
                {"key": partition_no, "value": offset}
                for partition_no, offset in offsets.items()
            ]
        )
        entries = from_json(lit(entries_json), "ARRAY<STRUCT<key INT, value BIGINT>>")
        map_args += [lit(topic), map_from_entries(entries)]
    return create_map(*map_args)[col("topic")][col("partition_no")]


def _build_pushdown_filter(
    positions: Positions, build_predicate: Callable[[list[int]], str]
) -> Column:
    """Build a Parquet pushdown filter that bounds each band of partitions by ``build_predicate`` of its offsets."""
    offsets_by_topic = _group_by_topic(positions)
    condition = lit(True)
    for topic in sorted(
        offsets_by_topic, key=lambda name: -len(offsets_by_topic[name])
    )[:_NUM_PARTITION_BANDS]:
        offsets = offsets_by_topic[topic]
        partitions, band_size = sorted(offsets, key=offsets.get), -(
            -len(offsets) // max(1, _NUM_PARTITION_BANDS // len(offsets_by_topic))
        )
        clauses = (
            f"(partition_no NOT IN ({', '.join(map(str, band))}) OR {build_predicate([offsets[partition_no] for partition_no in band])})"
            for band in (
                partitions[i : i + band_size]
                for i in range(0, len(partitions), band_size)
            )
        )
        condition &= (col("topic") != topic) | expr(" AND ".join(clauses))
    return condition


def filter_records_between(
    records: DataFrame, start_offsets: Positions, end_offsets: Positions | None = None
) -> DataFrame:
    """Filter records to each partition's half-open offset range.

    A partition without a start offset has no lower bound. If ``end_offsets`` is given, partitions missing from
    it are excluded. Input that has ``SEGMENT_COLUMN`` is pruned by directory, exactly and for any number of
    partitions. For other files, Parquet skips row groups based on their statistics.
    """
    start = lookup_partition_offset(start_offsets)
    end = lookup_partition_offset(end_offsets or {})
    offset = col("log_offset")
    offset_bounds = [(offset, offset)]
    if SEGMENT_COLUMN in records.columns:
        offset_bounds.append(
            (
                shiftleft(shiftright(SEGMENT_COLUMN, SEGMENT_BITS), SEGMENT_BITS),
                col(SEGMENT_COLUMN),
            )
        )
    condition = _build_pushdown_filter(
        start_offsets, lambda offsets: f"log_offset >= {min(offsets):d}"
    )
    if end_offsets is not None:
        condition &= end.isNotNull() & _build_pushdown_filter(
            end_offsets, lambda offsets: f"log_offset < {max(offsets):d}"
        )
    for min_offset, max_offset in offset_bounds:
        condition &= coalesce((max_offset >= start) & (min_offset < end), lit(True))
    return records.filter(condition)


def filter_records_from(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return the records at or after their partition's ``next_offset``. A partition without one is read in full.

    The start offsets are collected eagerly, so ``records`` may be a streaming DataFrame.
    """
    return filter_records_between(records, to_positions(start_offsets))


def plan_steps(records: DataFrame, width: int) -> Iterator[OffsetStep]:
    """Yield steps that cover the records in offset order, each spanning at most ``width`` offsets per partition.

    No payload is read, and the plan has one entry per non-empty offset range, so gaps add no cost.
    """
    if width <= 0:
        raise ValueError(f"a step must span some offsets, not {width}")
    offset = col("log_offset")
    ranges_by_partition = defaultdict(list)
    bucket_bounds = records.groupBy(
        *PARTITION_KEYS, offset - pmod(offset, lit(width))
    ).agg(F.min(offset), F.max(offset))
    for topic, partition_no, _, first_offset, last_offset in sorted(
        bucket_bounds.collect()
    ):
        partition_ranges = ranges_by_partition[topic, partition_no]
        if partition_ranges and last_offset - partition_ranges[-1][1] < width:
            _, first_offset, _ = partition_ranges.pop()
        partition_ranges.append(((topic, partition_no), first_offset, last_offset + 1))
    for padded_ranges in zip_longest(*ranges_by_partition.values()):
        step_ranges = list(filter(None, padded_ranges))
        yield OffsetStep(
            {key: start for key, start, _ in step_ranges},
            {key: end for key, _, end in step_ranges},
        )
