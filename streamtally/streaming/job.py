"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.operators.positions import get_committed_positions
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import (
    Positions,
    OffsetStep,
    max_positions,
    plan_steps,
    filter_records_between,
    to_positions,
)
from streamtally.sources.batches import BatchDirectory
from streamtally.sources.logs import Log, LogStream
from streamtally.sources.offset_stores import OffsetStore, group_commits
from streamtally.workspace import new_scratch_path

DEFAULT_INTERVAL_S = 5

# Maximum offsets processed per partition between commits, which bounds how much is reprocessed after a crash.
DEFAULT_STEP_OFFSETS = 3_000_000


class StreamJob(ABC):
    """Base class for jobs that process a streaming source with ``foreachBatch``.

    If ``checkpoint`` is not set, each run uses a new checkpoint in the shared scratch directory.
    """

    def __init__(self, interval_s: int, checkpoint: str | None) -> None:
        if interval_s <= 0:
            raise ValueError(f"the interval must be positive, not {interval_s} s")
        self.interval_s = interval_s
        self.checkpoint = checkpoint

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source. Called at the start of every run."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, it is called again with the same batch."""

    def start(self) -> StreamingQuery:
        """Start and return a query that processes new data once per interval until stopped."""
        return (
            self._writer().trigger(processingTime=f"{self.interval_s} seconds").start()
        )

    def drain(self) -> None:
        """Process all currently available data, blocking until done."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        stream = self.source()
        checkpoint = self.checkpoint or new_scratch_path(
            stream.sparkSession, "checkpoint"
        )
        return stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", checkpoint
        )


class GroupReader(StreamJob):
    """Reads a log as a consumer group, in steps of at most ``step_offsets`` offsets per partition.

    Each step writes its output before committing its offsets. Only the saved offsets determine where a run
    resumes, and a step's output is numbered from the preceding commit's version. A restart can therefore
    detect and replace the output of a step that crashed before committing, giving exactly-once delivery.

    A ``checkpoint`` only avoids reopening old files on restart. Use a new one after rewinding the group's
    offsets, because the stream does not reread data from before the checkpoint.
    """

    def __init__(
        self,
        log: Log,
        subscription: Subscription,
        group: str,
        store: OffsetStore,
        interval_s: int,
        checkpoint: str | None,
        step_offsets: int = DEFAULT_STEP_OFFSETS,
    ) -> None:
        super().__init__(interval_s, checkpoint)
        self.log = log
        self.subscription = subscription
        self.group = group
        self.store = store
        self.step_offsets = step_offsets
        self._saved_version = 0
        self._reached: Positions = {}
        self._reading: LogStream | None = None

    @abstractmethod
    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        """Write the output for a step's records as batch ``batch_no``."""

    @abstractmethod
    def outputs(self) -> list[BatchDirectory]:
        """Return the directories that ``deliver`` writes to."""

    def follow(self, saved_offsets: Positions) -> LogStream:
        """Open the log stream from the group's saved offsets."""
        return self.log.follow(self.subscription, saved_offsets, self.step_offsets)

    def or_tail(self, saved_offsets: Positions, timestamp_ms: int) -> Positions:
        """Return the saved offsets, filling in missing partitions with their end offsets as of ``timestamp_ms``.

        The fallback offsets are committed immediately, so a restart does not skip records that arrive in between.
        """
        tail_offsets = self.log.tail(
            self.subscription, timestamp_ms, known=saved_offsets
        )
        self.save(tail_offsets)
        return saved_offsets | tail_offsets

    def or_commits(
        self, saved_offsets: Positions, commits: DataFrame | None
    ) -> Positions:
        """Return the saved offsets, filling in missing partitions with the group's offsets from ``commits``."""
        if commits is None:
            return saved_offsets
        return (
            to_positions(
                get_committed_positions(
                    group_commits(commits, self.group, self.subscription)
                )
            )
            | saved_offsets
        )

    def save(self, offsets: Positions) -> None:
        """Commit the given offsets for the group."""
        if offsets:
            self._saved_version = self.store.advance(self.group, offsets)

    def source(self) -> DataFrame:
        saved_offsets, self._saved_version = self.store.load(
            self.group, self.subscription, self._existing_topics
        )
        self._reached = {}
        for output in self.outputs():
            output.discard(self._saved_version + 1)
        self._reading = self.follow(saved_offsets)
        return self._reading.stream

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._reading.arrivals(batch_df) as new_records, closing(
            self.fetch(new_records, self.steps(new_records))
        ) as fetched_steps:
            for step, records in fetched_steps:
                self.deliver(records, step, self._saved_version + 1)
                # A late-arriving file must not move an offset backwards.
                self._reached = max_positions(self._reached, step.ends)
                self.complete(
                    step,
                    {partition: self._reached[partition] for partition in step.ends},
                )

    def steps(self, new_records: DataFrame) -> Iterator[OffsetStep]:
        """Split the new records' offset ranges into processing steps."""
        return plan_steps(new_records, self.step_offsets)

    def fetch(
        self, new_records: DataFrame, steps: Iterable[OffsetStep]
    ) -> Iterator[tuple[OffsetStep, DataFrame]]:
        """Yield each step with the records in its offset range."""
        for step in steps:
            yield step, filter_records_between(new_records, *step)

    def complete(self, step: OffsetStep, next_offsets: Positions) -> None:
        """Commit offsets after a step's output has been written."""
        self.save(next_offsets)

    def _existing_topics(self, topics: list[str]) -> set[str]:
        return {topic for topic, _ in self.log.extent(Subscription(topics)).ends}
