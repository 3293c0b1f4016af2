"""Split a log into rate-limited batches, capping the offsets that each batch reads from a partition."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from streamtally.functions.clock import SECOND_MS
from streamtally.operators.ordered import last_row_per_group
from streamtally.operators.range_join import (
    BLOCK_BITS,
    split_ranges_by_block,
    join_records_to_ranges,
)
from streamtally.operators.seeking import OffsetStep, lookup_partition_offset
from streamtally.schemas import PARTITION_KEYS

# Offsets per second per partition.
DEFAULT_RATE = 10_000

# Number of backlog batches processed in one step.
DEFAULT_STEP_BATCHES = 60

# Maximum number of salt values that one interval's offset blocks are spread over in the join.
_NUM_LANES = 1024

# Each partition's position, with the trigger time and start offset of the batch that reached it.
PACING_STATE_SCHEMA = "topic STRING, partition_no INT, next_offset BIGINT, batch_ms BIGINT, batch_from BIGINT"


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def offsets_per_batch(rate: int, interval_s: int) -> int:
    """Return the maximum number of offsets that a batch may span in one partition."""
    if rate <= 0 or interval_s <= 0:
        raise ValueError(
            f"rate and interval must be positive, not {rate} and {interval_s}"
        )
    return rate * interval_s


def clip_schedule_to_step(schedule: DataFrame, step: OffsetStep) -> DataFrame:
    """Clip a schedule's offset ranges to those of ``step``."""
    start = lookup_partition_offset(step.starts)
    end = lookup_partition_offset(step.ends)
    clipped_bounds = {
        "from_offset": greatest("from_offset", start),
        "until_offset": least("until_offset", end),
    }
    return schedule.filter(end.isNotNull()).withColumns(clipped_bounds)


def split_backlog(records: DataFrame, bounds: DataFrame, max_offsets: int) -> DataFrame:
    """Split each partition, from its start in ``bounds``, into numbered ranges of ``max_offsets`` offsets.

    Unused offsets count towards the limit, and ranges without records are omitted.
    """
    start = col("start_offset")
    from_offset = start + col("batch_no") * max_offsets
    return (
        records.join(bounds, list(PARTITION_KEYS))
        .groupBy(
            *PARTITION_KEYS,
            start,
            "end_offset",
            _integer_divide(col("log_offset") - start, max_offsets).alias("batch_no"),
        )
        .agg(count("*").alias("record_count"))
        .select(
            *PARTITION_KEYS,
            "batch_no",
            from_offset.alias("from_offset"),
            (
                from_offset + least(lit(max_offsets), col("end_offset") - from_offset)
            ).alias("until_offset"),
            "record_count",
        )
    )


@dataclass(frozen=True)
class RateLimitedSchedule:
    """A schedule of rate-limited batches 1, 2, ... triggered every ``interval_s`` after ``start_ms``.

    Batch ``k`` advances a partition's position to ``min(position + cap, available end offset)``. This can
    be computed without iterating over the batches. Each batch has a quota of ``cap`` offsets, and unused
    quota does not carry over. Offset ``o`` is therefore read by batch
    ``(o + shift) // cap + 1``, where ``shift`` is the running maximum of ``j * cap - position`` over the
    batches ``j`` after which the consumer was caught up at or before ``o``.
    """

    start_ms: int
    interval_s: int
    rate: int = DEFAULT_RATE

    @property
    def cap(self) -> int:
        """The maximum number of offsets that a batch may span in one partition."""
        return offsets_per_batch(self.rate, self.interval_s)

    def _fired_by(self, timestamp_ms: Column) -> Column:
        """Return the number of batches triggered by ``timestamp_ms``."""
        return _integer_divide(
            greatest(timestamp_ms, lit(self.start_ms)) - self.start_ms,
            self.interval_s * SECOND_MS,
        )

    def _batch_ms(self, offset: Column) -> Column:
        batch_no = _integer_divide(offset + col("shift"), self.cap) + 1
        return self.start_ms + batch_no * (self.interval_s * SECOND_MS)

    def timetable(self, records: DataFrame, state: DataFrame) -> DataFrame:
        """Return the newly available offset range and its ``shift`` for each partition and interval.

        ``state`` holds the partition positions before these records; a partition missing from it starts at
        its first record. ``overtaken`` flags intervals with an out-of-order record, which an earlier interval's
        range covers. The windows hold one row per interval, regardless of how many records arrived in it.
        """
        partition_window = Window.partitionBy(*PARTITION_KEYS)
        interval_window = partition_window.orderBy("fired")
        initial_offset = col("origin")
        start = col("from_offset")
        previous_end = F.max("until_offset").over(
            interval_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_shift = F.max(
            when(start < col("until_offset"), col("fired") * self.cap - start)
        ).over(interval_window)
        state_shift = self._fired_by(col("batch_ms") - 1) * self.cap - col("batch_from")
        return (
            records.groupBy(
                *PARTITION_KEYS, self._fired_by(col("ts_ms")).alias("fired")
            )
            .agg(
                F.min("log_offset").alias("first_offset"),
                (F.max("log_offset") + 1).alias("until_offset"),
            )
            .join(state, list(PARTITION_KEYS), "left")
            .withColumn(
                "origin",
                least("next_offset", F.min("first_offset").over(partition_window)),
            )
            .withColumn("from_offset", greatest(initial_offset, previous_end))
            .select(
                *PARTITION_KEYS,
                "fired",
                "from_offset",
                "until_offset",
                greatest(
                    running_shift,
                    when(initial_offset == col("next_offset"), state_shift),
                ).alias("shift"),
                (col("first_offset") < start).alias("overtaken"),
            )
        )

    def assign(self, records: DataFrame, schedule: DataFrame) -> DataFrame:
        """Add ``batch_ms``, the trigger time of the batch that reads each record.

        When records arrive in offset order, each falls in the range of its own interval. This common case
        needs only an equi-join with the small schedule instead of a range join. An entire backlog falls
        into one interval, so the join key is salted by offset block to avoid skew.
        """
        if schedule.filter("overtaken").isEmpty():
            first_block = shiftright("from_offset", BLOCK_BITS)
            last_block = shiftright(col("until_offset") - 1, BLOCK_BITS)
            blocks = explode(
                sequence(first_block, least(last_block, first_block + _NUM_LANES - 1))
            )
            salted_schedule = (
                schedule.filter(first_block <= last_block)
                .withColumn("lane", blocks)
                .withColumn("lane", pmod("lane", _NUM_LANES))
            )
            salt = pmod(shiftright("log_offset", BLOCK_BITS), _NUM_LANES)
            salted_records = records.withColumns(
                {"fired": self._fired_by(col("ts_ms")), "lane": salt}
            )
            joined = salted_records.join(
                salted_schedule, [*PARTITION_KEYS, "fired", "lane"]
            )
        else:
            joined = join_records_to_ranges(
                records, split_ranges_by_block(schedule, records)
            )
        return joined.select(
            *records.columns, self._batch_ms(col("log_offset")).alias("batch_ms")
        )

    def progress(self, schedule: DataFrame) -> DataFrame:
        """Return each partition's ``next_offset`` after every batch that advances it."""
        start = col("from_offset")
        end = col("until_offset")
        shift = col("shift")
        batch_indexes = sequence(
            _integer_divide(start + shift, self.cap),
            _integer_divide(end - 1 + shift, self.cap),
        )
        batch_end = least(end, (col("number") + 1) * self.cap - shift)
        batches = schedule.filter(start < end).withColumn(
            "number", explode(batch_indexes)
        )
        return (
            batches.groupBy(*PARTITION_KEYS, "number")
            .agg(F.max(batch_end).alias("next_offset"))
            .drop("number")
        )

    def pace_after(self, schedule: DataFrame, state: DataFrame) -> DataFrame:
        """Return each partition's state after ``schedule`` is processed, matching ``PACING_STATE_SCHEMA``."""
        last_offset = col("until_offset") - 1
        state_updates = schedule.filter(col("from_offset") <= last_offset).select(
            *PARTITION_KEYS,
            col("until_offset").alias("next_offset"),
            self._batch_ms(last_offset).alias("batch_ms"),
            (last_offset - pmod(last_offset + col("shift"), lit(self.cap))).alias(
                "batch_from"
            ),
        )
        return last_row_per_group(
            state_updates.unionByName(state), PARTITION_KEYS, ["next_offset"]
        )
