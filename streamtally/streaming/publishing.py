"""Incremental publishing of outbox messages to a log."""

from pyspark.sql import Column, DataFrame

from streamtally.functions.clock import now_ms
from streamtally.functions.partitions import rotating_rule
from streamtally.operators import publishing
from streamtally.operators.seeking import to_positions
from streamtally.schemas import NEXT_OFFSET_SCHEMA, POSITION_KEYS
from streamtally.sources.batches import BatchTable, SnapshotTable
from streamtally.sources.logs import FolderLog
from streamtally.streaming.job import DEFAULT_INTERVAL_S, StreamJob
from streamtally.streaming.seen import SeenIdStore
from streamtally.workspace import cached, materialize


class OutboxPublisher(StreamJob):
    """Appends each valid message in a stream to a log exactly once, and writes invalid ones to ``failures``.

    Offsets are assigned from the job's own snapshot of the partition end offsets, so a retried batch gives
    every message the same offset as before and writes only the records missing from the log. The job
    must be the log's only writer.
    """

    def __init__(
        self,
        messages: DataFrame,
        topics: DataFrame,
        log: FolderLog,
        folder: str,
        rule: Column | None = None,
        interval_s: int = DEFAULT_INTERVAL_S,
    ) -> None:
        super().__init__(interval_s, f"{folder}/checkpoint")
        self._messages = messages
        self._topics = topics
        self._log = log
        self._rule = rotating_rule() if rule is None else rule
        self._seen = SeenIdStore(log.spark, f"{folder}/seen", "seq", {})
        self._ends = SnapshotTable(log.spark, f"{folder}/ends", NEXT_OFFSET_SCHEMA)
        self._may_repeat = True
        self.failures = BatchTable(
            log.spark, f"{folder}/failures", publishing.FAILURE_SCHEMA
        )

    def source(self) -> DataFrame:
        self._may_repeat = bool(self._ends.folders())
        if not self._may_repeat:
            self._ends.write(self._log.ends(), batch_no=-1)
        return self._messages

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        end_offsets = self._ends.read(before=batch_id)
        with cached(
            publishing.route(batch_df, self._topics, self._rule)
        ) as routed_messages:
            new_messages = self._seen.admit(routed_messages, batch_id)
            self.failures.write(publishing.failures(new_messages), batch_id)
            valid_messages = publishing.filter_valid_messages(new_messages)
            self._ends.write(
                publishing.advance_end_offsets(valid_messages, end_offsets), batch_id
            )
            records = publishing.messages_to_records(
                publishing.with_send_index(valid_messages), end_offsets, now_ms()
            )
            # Only the first batch after a restart can be a retry of an earlier write.
            if self._may_repeat:
                self._complete(materialize(records), end_offsets)
            else:
                self._log.append(records)
        self._may_repeat = False

    def _complete(self, records: DataFrame, end_offsets: DataFrame) -> None:
        """Append the records a previous attempt did not write. Raise if other records exist past ``end_offsets``."""
        existing_records = self._log.read_if_created(to_positions(end_offsets))
        if not existing_records.join(
            records, [*POSITION_KEYS, "send_seq"], "left_anti"
        ).isEmpty():
            raise RuntimeError(
                f"{self._log.path} has another writer, or the routing changed after a crash"
            )
        self._log.append_missing(records)
