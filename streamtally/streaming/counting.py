"""Streaming jobs that compute per-batch word counts from a log. They differ in their starting offsets.

Records are assigned to batches by arrival time, regardless of which micro-batch fetches them. A job
that catches up on a backlog therefore produces the same counts as one that ran continuously.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from streamtally.functions.clock import SECOND_MS, batch_time, now_ms
from streamtally.operators.counting import add_counts, build_batch_previews, count_words
from streamtally.operators.ordered import last_row_per_group
from streamtally.operators.pacing import (
    DEFAULT_RATE,
    DEFAULT_STEP_BATCHES,
    PACING_STATE_SCHEMA,
    RateLimitedSchedule,
    clip_schedule_to_step,
)
from streamtally.operators.records import Subscription, ensure_parallelism
from streamtally.operators.seeking import (
    Positions,
    OffsetStep,
    max_positions,
    positions_to_df,
)
from streamtally.schemas import PARTITION_KEYS, POSITION_KEYS
from streamtally.sources.batches import (
    BatchDirectory,
    BatchTable,
    SnapshotTable,
    SortedTable,
)
from streamtally.sources.logs import Log, LogStream
from streamtally.sources.offset_stores import OffsetStore
from streamtally.streaming.job import DEFAULT_STEP_OFFSETS, GroupReader, StreamJob
from streamtally.workspace import persisted

PreviewCallback = Callable[[str], object]

_COUNTS_SCHEMA = "batch_ms BIGINT, word STRING, cnt BIGINT"
_PREVIEWS_SCHEMA = "batch_ms BIGINT, preview STRING, revision BIGINT"

# Previews read only a few batches from each of many files, so use a tenth of the default rows per Parquet page.
_COUNT_PAGE_ROWS = 2_000


def _get_latest_previews(rows: DataFrame) -> DataFrame:
    return last_row_per_group(rows, ["batch_ms"], ["revision"])


class CountOutput:
    """Output tables of a counting job: ``counts``, and ``previews`` with each batch's time and top words.

    ``show`` is an optional callback, such as ``print``, called with each preview in batch order. A batch's
    preview is regenerated when late records are added to it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, show: PreviewCallback | None = None
    ) -> None:
        self.folder = folder
        self.counts = SortedTable(
            spark,
            f"{folder}/counts",
            _COUNTS_SCHEMA,
            add_counts,
            "batch_ms",
            _COUNT_PAGE_ROWS,
        )
        self.previews = BatchTable(
            spark, f"{folder}/previews", _PREVIEWS_SCHEMA, _get_latest_previews
        )
        self._show = show

    def write(self, records: DataFrame, batch_no: int) -> None:
        """Write word counts per ``batch_ms`` and update the previews of the affected batches."""
        self.counts.write(count_words(records, "batch_ms"), batch_no)
        self.previews.write(
            self._touched_previews().withColumn("revision", lit(batch_no)), batch_no
        )
        if self._show is not None:
            for row in self.previews.last_write().orderBy("batch_ms").toLocalIterator():
                self._show(row.preview)

    def _touched_previews(self) -> DataFrame:
        """Build previews for the batches updated by the last write. After the first write, that is every batch."""
        if len(self.counts.folders()) == 1:
            return build_batch_previews(self.counts.read_near_last_write()).filter(
                col("batch_ms").isNotNull()
            )
        updated_keys = self.counts.last_keys()
        previews = build_batch_previews(
            self.counts.read_near_last_write(keys=updated_keys)
        )
        if updated_keys is None:
            return previews.join(
                self.counts.last_write().select("batch_ms").distinct(),
                "batch_ms",
                "left_semi",
            )
        # Use a single SQL expression to avoid sending each value to the JVM separately.
        return previews.filter(
            f"batch_ms IN ({', '.join(map(str, updated_keys))})"
            if updated_keys
            else "false"
        )


class TailCountJob(StreamJob):
    """Counts words in records arriving from ``start_ms`` (default: each run's start time), without saving offsets.

    A run overwrites the output of runs with the same or a later start time, and appends to that of earlier
    runs. If an earlier run has already counted past its start time, it raises ``ValueError`` to avoid
    double counting.
    """

    def __init__(
        self,
        log: Log,
        topics: Sequence[str],
        output: CountOutput,
        interval_s: int = 6,
        start_ms: int | None = None,
    ) -> None:
        super().__init__(interval_s, checkpoint=None)
        self._log = log
        self._subscription = Subscription(topics)
        self._output = output
        self._start_ms = start_ms
        self._started_ms = 0
        self._reading: LogStream | None = None

    def source(self) -> DataFrame:
        self._started_ms = now_ms() if self._start_ms is None else self._start_ms
        # A run starting at the current time may share the previous run's last batch, but none of its records.
        max_allowed_ms = self._started_ms + (
            self.interval_s * SECOND_MS if self._start_ms is None else 0
        )
        if (
            not self._output.counts.read(before=self._started_ms)
            .filter(col("batch_ms") > max_allowed_ms)
            .isEmpty()
        ):
            raise ValueError(
                f"{self._output.folder} already counts batches after {self._started_ms}; use a new folder"
            )
        self._reading = self._log.follow(
            self._subscription, self._log.tail(self._subscription, self._started_ms)
        )
        return self._reading.stream

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._reading.arrivals(batch_df) as records:
            bucketed_df = records.select(
                batch_time(col("ts_ms"), self.interval_s).alias("batch_ms"), "msg_value"
            )
            self._output.write(
                ensure_parallelism(bucketed_df), self._started_ms + batch_id
            )


class GroupCountJob(GroupReader):
    """Counts words from a group's saved offsets, starting at the log tail for partitions without one.

    Records that arrived before ``start_ms`` (default: each run's start time) are assigned to the first batch.
    """

    def __init__(
        self,
        log: Log,
        topics: Sequence[str],
        group: str,
        store: OffsetStore,
        output: CountOutput,
        interval_s: int = 6,
        start_ms: int | None = None,
        checkpoint: str | None = None,
        step_offsets: int = DEFAULT_STEP_OFFSETS,
    ) -> None:
        super().__init__(
            log,
            Subscription(topics),
            group,
            store,
            interval_s,
            checkpoint,
            step_offsets,
        )
        self._output = output
        self._start_ms = start_ms
        self._started_ms = 0

    def follow(self, saved_offsets: Positions) -> LogStream:
        self._started_ms = now_ms() if self._start_ms is None else self._start_ms
        return super().follow(self.or_tail(saved_offsets, self._started_ms))

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        batch_ms = batch_time(greatest("ts_ms", lit(self._started_ms)), self.interval_s)
        self._output.write(
            ensure_parallelism(records.select(batch_ms.alias("batch_ms"), "msg_value")),
            batch_no,
        )

    def outputs(self) -> list[BatchDirectory]:
        return [self._output.counts, self._output.previews]


class ResumableCountJob(GroupReader):
    """Counts words in a group's unread records, limited to ``rate`` offsets per second per partition.

    Each partition starts at its saved offset, falling back to the group's offset in ``commits`` and then to the
    earliest record. Batches are scheduled every interval after ``start_ms`` (default: each run's start time).

    A step covers up to ``step_batches`` full batches of offsets. It counts all its batches in a single pass,
    then saves every batch's end offsets in a single write.
    """

    def __init__(
        self,
        log: Log,
        topics: Sequence[str],
        group: str,
        store: OffsetStore,
        output: CountOutput,
        interval_s: int = 5,
        rate: int = DEFAULT_RATE,
        start_ms: int | None = None,
        commits: DataFrame | None = None,
        checkpoint: str | None = None,
        step_batches: int = DEFAULT_STEP_BATCHES,
    ) -> None:
        self._cadence = RateLimitedSchedule(0, interval_s, rate)
        step_offsets = step_batches * self._cadence.cap
        super().__init__(
            log,
            Subscription(topics),
            group,
            store,
            interval_s,
            checkpoint,
            step_offsets,
        )
        self._output = output
        self._start_ms = start_ms
        self._commits = commits
        self._paces = SnapshotTable(
            log.spark, f"{output.folder}/pace", PACING_STATE_SCHEMA
        )
        self._pace: DataFrame | None = None
        self._timetable: DataFrame | None = None

    def follow(self, saved_offsets: Positions) -> LogStream:
        # Spark triggers at multiples of the interval. Aligning the start keeps each batch within one micro-batch.
        interval_ms = self.interval_s * SECOND_MS
        start_ms = (
            now_ms() // interval_ms * interval_ms
            if self._start_ms is None
            else self._start_ms
        )
        self._cadence = replace(self._cadence, start_ms=start_ms)
        start_offsets = max_positions(
            self.or_commits(saved_offsets, self._commits),
            self.log.extent(self.subscription).starts,
        )
        # A previous run's pacing state is valid only for partitions whose offset has not changed since.
        previous_state = self._paces.read(before=self._saved_version + 1)
        self._pace = positions_to_df(self.log.spark, start_offsets).join(
            previous_state, [*PARTITION_KEYS, "next_offset"], "left"
        )
        return self.log.follow(self.subscription, start_offsets, self._cadence.cap)

    def steps(self, new_records: DataFrame) -> Iterator[OffsetStep]:
        # A record's arrival can make lower offsets readable, so compute the schedule across all steps at once.
        with persisted(self._cadence.timetable(new_records, self._pace)) as schedule:
            for step in super().steps(new_records):
                self._timetable = clip_schedule_to_step(schedule, step)
                yield step

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        projected_df = ensure_parallelism(
            records.select(*POSITION_KEYS, "ts_ms", "msg_value")
        )
        self._output.write(
            self._cadence.assign(projected_df, self._timetable), batch_no
        )
        self._paces.write(
            self._cadence.pace_after(self._timetable, self._pace), batch_no
        )
        self._pace = self._paces.read()

    def complete(self, step: OffsetStep, next_offsets: Positions) -> None:
        progress = self._cadence.progress(self._timetable)
        if offsets_ahead := {
            partition: offset
            for partition, offset in next_offsets.items()
            if offset > step.ends[partition]
        }:
            ahead_df = positions_to_df(self.log.spark, offsets_ahead)
            progress = progress.join(
                ahead_df, list(PARTITION_KEYS), "left_anti"
            ).unionByName(ahead_df)
        self._saved_version = self.store.save_progress(
            progress.withColumn("group_id", lit(self.group))
        )

    def outputs(self) -> list[BatchDirectory]:
        return [self._output.counts, self._output.previews]
