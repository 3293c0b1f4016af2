"""Rate-limited processing of a consumer group's backlog, with a journal of every batch."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

from streamtally.operators.pacing import (
    DEFAULT_RATE,
    DEFAULT_STEP_BATCHES,
    offsets_per_batch,
)
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import (
    Positions,
    OffsetStep,
    max_positions,
    lookup_partition_offset,
    positions_to_df,
)
from streamtally.schemas import PARTITION_KEYS
from streamtally.sources.batches import BatchDirectory, BatchTable
from streamtally.sources.logs import Log, LogStream
from streamtally.sources.offset_stores import OffsetStore
from streamtally.streaming.job import DEFAULT_INTERVAL_S
from streamtally.streaming.readers import LogCopyJob

FETCH_SCHEMA = (
    "batch_no BIGINT, partition_no INT, from_offset BIGINT, until_offset BIGINT, record_count BIGINT, "
    "expired_offsets BIGINT"
)

# Batch numbers for a large offset gap are generated in chunks of this size.
_BATCHES_PER_RUN = 10_000


class CatchUpJob(LogCopyJob):
    """Copies a topic's backlog in batches that advance each partition by at most ``rate`` offsets per second.

    Each partition starts at its saved offset, falling back to the group's offset in ``commits``. If neither
    exists, or the offset is past retention, it starts at the earliest record, and ``journal`` records how many
    offsets expired unread. A step fetches at most ``step_batches`` batches. Batches that fall entirely within
    an offset gap need no fetch and are journalled with the next step.
    """

    def __init__(
        self,
        log: Log,
        topic: str,
        group: str,
        store: OffsetStore,
        output: BatchTable,
        journal: BatchTable,
        interval_s: int = DEFAULT_INTERVAL_S,
        rate: int = DEFAULT_RATE,
        commits: DataFrame | None = None,
        step_batches: int = DEFAULT_STEP_BATCHES,
    ) -> None:
        self._cap = offsets_per_batch(rate, interval_s)
        super().__init__(
            log,
            Subscription([topic]),
            group,
            store,
            output,
            interval_s,
            None,
            step_batches * self._cap,
        )
        self._journal = journal
        self._commits = commits
        self._positions: Positions = {}
        self._expired: Positions = {}
        self._next_batch = 0

    def follow(self, saved_offsets: Positions) -> LogStream:
        group_offsets = self.or_commits(saved_offsets, self._commits)
        self._positions = max_positions(
            group_offsets, self.log.extent(self.subscription).starts
        )
        self._expired = {
            partition: self._positions[partition] - offset
            for partition, offset in group_offsets.items()
        }
        self._next_batch = (
            self._journal.read().agg(F.max("batch_no") + 1).first()[0] or 0
        )
        return super().follow(self._positions)

    def steps(self, new_records: DataFrame) -> Iterator[OffsetStep]:
        bounds = (
            new_records.groupBy(*PARTITION_KEYS)
            .agg(F.min("log_offset"), F.max("log_offset"))
            .collect()
        )
        end_offsets = {
            (topic, partition_no): max_offset + 1
            for topic, partition_no, _, max_offset in bounds
        }
        base_offsets = {
            row[:2]: min(row[2], self._positions.get(row[:2], row[2])) for row in bounds
        }
        step_no_col = call_function(
            "div",
            col("log_offset") - lookup_partition_offset(base_offsets),
            lit(self.step_offsets),
        )
        start_offsets = base_offsets
        for (step_no,) in sorted(new_records.select(step_no_col).distinct().collect()):
            relative_end = (step_no + 1) * self.step_offsets
            step = OffsetStep(
                start_offsets,
                {
                    key: min(base_offsets[key] + relative_end, end_offsets[key])
                    for key in start_offsets
                },
            )
            yield step
            self._next_batch += max(
                -((start_offsets[key] - step.ends[key]) // self._cap)
                for key in start_offsets
            )
            self._expired = {
                key: count
                for key, count in self._expired.items()
                if key not in start_offsets
            }
            self._positions = max_positions(self._positions, step.ends)
            start_offsets = {
                key: offset
                for key, offset in step.ends.items()
                if offset < end_offsets[key]
            }

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        super().deliver(records, step, batch_no)
        self._journal.write(self._fetches(self._output.last_write(), step), batch_no)

    def outputs(self) -> list[BatchDirectory]:
        return [*super().outputs(), self._journal]

    def _fetches(self, written_records: DataFrame, step: OffsetStep) -> DataFrame:
        """Build the journal rows for a step, one per batch and partition."""
        start = lookup_partition_offset(step.starts)
        end = lookup_partition_offset(step.ends)
        batch_index = col("number")
        last_index = call_function("div", end - start - 1, lit(self._cap))
        batch_size = lit(self._cap)
        record_batch_index = call_function("div", col("log_offset") - start, batch_size)
        counts = written_records.groupBy(
            "partition_no", record_batch_index.alias("number")
        ).count()
        batches = (
            positions_to_df(self.log.spark, step.starts)
            .withColumn(
                "run", explode(sequence(lit(0), last_index, lit(_BATCHES_PER_RUN)))
            )
            .repartition("partition_no", "run")
            .withColumn(
                "number",
                explode(
                    sequence(
                        "run", least(col("run") + _BATCHES_PER_RUN - 1, last_index)
                    )
                ),
            )
        )
        from_offset = start + batch_index * batch_size
        return batches.join(counts, ["partition_no", "number"], "left").select(
            (batch_index + self._next_batch).alias("batch_no"),
            "partition_no",
            from_offset.alias("from_offset"),
            (from_offset + least(batch_size, end - from_offset)).alias("until_offset"),
            coalesce("count", lit(0)).alias("record_count"),
            coalesce(
                when(batch_index == 0, lookup_partition_offset(self._expired)), lit(0)
            ).alias("expired_offsets"),
        )
