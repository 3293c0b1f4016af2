"""Consumer group jobs that dump or copy log records without aggregating them."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from streamtally.functions.clock import now_ms
from streamtally.jobs.export import write_lines
from streamtally.operators.records import Subscription, format_record_lines
from streamtally.operators.seeking import (
    Positions,
    OffsetStep,
    filter_records_between,
    to_positions,
)
from streamtally.schemas import POSITION_KEYS
from streamtally.sources.backlog import staged
from streamtally.sources.batches import BatchDirectory, BatchTable, BatchTextOutput
from streamtally.sources.logs import Log, LogStream
from streamtally.sources.offset_stores import OffsetStore
from streamtally.streaming.job import (
    DEFAULT_INTERVAL_S,
    DEFAULT_STEP_OFFSETS,
    GroupReader,
)
from streamtally.workspace import persisted

COMMIT_INTERVAL_S = 1

# Approximate number of records per partition that can be written within one commit interval.
COMMIT_OFFSETS = 100_000

# Staging a backlog costs a read, a shuffle and a write, so read the log directly for up to this many steps.
_MAX_DIRECT_STEPS = 2

_LINE_SCHEMA = "topic STRING, partition_no INT, log_offset BIGINT, line STRING"


class PartitionDump(GroupReader):
    """Dumps the assigned partitions' records as text and commits the group's offsets every second.

    Human-readable output goes to ``text``. Programs should read the ``lines`` table, since values may contain
    line breaks. A partition without a saved offset starts at its end offset as of ``start_ms`` (default: each
    run's start time). While processing a backlog, the job commits every ``step_offsets`` offsets.
    """

    def __init__(
        self,
        log: Log,
        topic: str,
        partitions: Sequence[int],
        group: str,
        store: OffsetStore,
        folder: str,
        start_ms: int | None = None,
        checkpoint: str | None = None,
        step_offsets: int = COMMIT_OFFSETS,
    ) -> None:
        subscription = Subscription([topic], partitions)
        super().__init__(
            log, subscription, group, store, COMMIT_INTERVAL_S, checkpoint, step_offsets
        )
        self.text = BatchTextOutput(log.spark, f"{folder}/text")
        self.lines = BatchTable(log.spark, f"{folder}/lines", _LINE_SCHEMA)
        self._start_ms = start_ms

    def follow(self, saved_offsets: Positions) -> LogStream:
        return super().follow(
            self.or_tail(
                saved_offsets, now_ms() if self._start_ms is None else self._start_ms
            )
        )

    def fetch(
        self, new_records: DataFrame, steps: Iterable[OffsetStep]
    ) -> Iterator[tuple[OffsetStep, DataFrame]]:
        steps = list(steps)
        if self._reading.seekable or len(steps) <= _MAX_DIRECT_STEPS:
            yield from super().fetch(new_records, steps)
        else:
            with staged(
                new_records.select(*POSITION_KEYS, "msg_key", "msg_value"),
                steps,
                self.step_offsets,
            ) as backlog:
                yield from ((step, backlog.read(step)) for step in steps)

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        self.lines.write(format_record_lines(records), batch_no)
        write_lines(self.lines.last_write(), self.text, batch_no)

    def outputs(self) -> list[BatchDirectory]:
        return [self.text, self.lines]


class LogCopyJob(GroupReader):
    """Copies a group's unread records to a table unchanged and commits the group's offsets.

    Reading the table's files in filename order yields each partition's records in offset order.
    """

    def __init__(
        self,
        log: Log,
        subscription: Subscription,
        group: str,
        store: OffsetStore,
        output: BatchTable,
        interval_s: int = DEFAULT_INTERVAL_S,
        checkpoint: str | None = None,
        step_offsets: int = DEFAULT_STEP_OFFSETS,
    ) -> None:
        super().__init__(
            log, subscription, group, store, interval_s, checkpoint, step_offsets
        )
        self._output = output

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        with persisted(records):
            self._output.write(records.orderBy(*POSITION_KEYS), batch_no)

    def outputs(self) -> list[BatchDirectory]:
        return [self._output]


class BoundedLogCopyJob(LogCopyJob):
    """A ``LogCopyJob`` that copies only up to each partition's end offset as of ``stop_ms``."""

    def __init__(
        self,
        log: Log,
        subscription: Subscription,
        group: str,
        store: OffsetStore,
        output: BatchTable,
        stop_ms: int,
    ) -> None:
        super().__init__(log, subscription, group, store, output)
        self._stop_ms = stop_ms

    def steps(self, new_records: DataFrame) -> Iterator[OffsetStep]:
        return super().steps(
            filter_records_between(
                new_records, {}, self.log.tail(self.subscription, self._stop_ms)
            )
        )


def init_group_at_tail(
    log: Log,
    subscription: Subscription,
    group: str,
    store: OffsetStore,
    topics: DataFrame,
    moment_ms: int,
) -> None:
    """Initialize a new group at the end offsets as of ``moment_ms``, using 0 for other partitions in ``topics``.

    This ensures that all later records are read, even if they arrive in a previously empty partition or while
    no job is running. Does nothing if the group already has a saved offset.
    """
    if not store.positions(group, subscription).isEmpty():
        return
    partition_no = explode(sequence(lit(0), col("partition_count") - 1)).alias(
        "partition_no"
    )
    zero_offsets = topics.filter(col("partition_count") > 0).select(
        "topic", partition_no, lit(0).alias("next_offset")
    )
    if initial_offsets := to_positions(subscription.select(zero_offsets)) | log.tail(
        subscription, moment_ms
    ):
        store.advance(group, initial_offsets)
