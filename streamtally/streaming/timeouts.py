"""Detect delivery timeouts by matching an outbox stream against a log stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from streamtally.functions.clock import SECOND_MS
from streamtally.sources.batches import BatchTable, SnapshotTable, SortedTable
from streamtally.streaming.job import DEFAULT_INTERVAL_S, StreamJob
from streamtally.workspace import cached

_MESSAGE_KEYS = ("seq", "topic", "deadline_ms")
_PENDING_SCHEMA = "seq BIGINT, topic STRING, deadline_ms BIGINT"
_ALERT_SCHEMA = f"{_PENDING_SCHEMA}, withdrawn BOOLEAN"

# State per (seq, topic): the deadline, if the message was submitted, and the earliest arrival time, if any.
_EVENT_SCHEMA = f"{_PENDING_SCHEMA}, ts_ms BIGINT"


def _merge_events(rows: DataFrame, *also: Column) -> DataFrame:
    min_aggs = (F.min(column).alias(column) for column in ("deadline_ms", "ts_ms"))
    return rows.groupBy("seq", "topic").agg(*min_aggs, *also)


def _merge_alerts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MESSAGE_KEYS).agg(bool_or("withdrawn").alias("withdrawn"))


class DeliveryTimeoutMonitor(StreamJob):
    """Raise an alert for each message not delivered to its topic within ``timeout_s`` of its creation.

    Pending messages are persisted across restarts in the ``undecided`` table until an on-time record is
    read or their deadline expires. The streams may interleave in any order: an on-time record that is read
    after the alert was raised withdraws it. Messages without a creation time are ignored.

    By default, the current time is the latest arrival time in each batch, which suits replays. Live jobs
    should pass a wall ``clock`` so that alerts are still raised while the log is idle.
    """

    def __init__(
        self,
        messages: DataFrame,
        records: DataFrame,
        folder: str,
        timeout_s: int = 30,
        interval_s: int = DEFAULT_INTERVAL_S,
        clock: Callable[[], int] | None = None,
    ) -> None:
        super().__init__(interval_s, f"{folder}/checkpoint")
        spark = messages.sparkSession
        self._messages = messages
        self._records = records
        self._timeout_ms = timeout_s * SECOND_MS
        self._clock = clock
        self._facts = SortedTable(
            spark, f"{folder}/facts", _EVENT_SCHEMA, _merge_events, sorted_by="seq"
        )
        self._alerts = BatchTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, _merge_alerts
        )
        self.undecided = SnapshotTable(spark, f"{folder}/undecided", _PENDING_SCHEMA)

    def alerts(self) -> DataFrame:
        """Return the alerts that have not been withdrawn."""
        return self._alerts.read().filter(~col("withdrawn")).select(*_MESSAGE_KEYS)

    def close(self) -> None:
        """Mark the end of the input and time out all pending messages. A later batch reverts this."""
        pending_df = self.undecided.read()
        if pending_df.isEmpty():
            return
        batch_no = self.undecided.next_batch_no()
        self._alerts.write(pending_df.withColumn("withdrawn", lit(False)), batch_no)
        self.undecided.write(pending_df.limit(0), batch_no)

    def source(self) -> DataFrame:
        deadline = (col("created_ms") + self._timeout_ms).alias("deadline_ms")
        submissions_df = self._messages.filter(col("created_ms").isNotNull()).select(
            "seq", "topic", deadline
        )
        arrivals_df = self._records.select(
            col("send_seq").alias("seq"), "topic", "ts_ms"
        )
        events_df = submissions_df.unionByName(arrivals_df, allowMissingColumns=True)
        if self._clock is None:
            return events_df
        # A micro-batch only triggers when a source has new data, so emit an all-null heartbeat row every second.
        heartbeat_df = (
            events_df.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        return events_df.unionByName(
            heartbeat_df.select(lit(None).cast("long").alias("seq")),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_merge_events(batch, F.max("ts_ms").alias("last_ms"))) as events_df:
            now_ms = (
                self._clock()
                if self._clock
                else events_df.agg(F.max("last_ms")).first()[0]
            )
            self._facts.write(events_df.filter(col("seq").isNotNull()), batch_id)

        is_on_time = coalesce(col("ts_ms") <= col("deadline_ms"), lit(False))
        is_expired = coalesce(col("deadline_ms") < lit(now_ms), lit(False))
        with cached(self._open_cases(batch_id)) as candidates_df:
            withdrawn_df = candidates_df.filter(is_on_time).join(
                self._alerts.read(before=batch_id), "seq", "left_semi"
            )
            alert_updates_df = candidates_df.filter(
                is_expired & ~is_on_time
            ).unionByName(withdrawn_df)
            self._alerts.write(
                alert_updates_df.withColumn("withdrawn", is_on_time), batch_id
            )
            self.undecided.write(
                candidates_df.filter(~is_expired & ~is_on_time), batch_id
            )

    def _open_cases(self, batch_id: int) -> DataFrame:
        """Return merged events for messages whose status may change: those in this batch and those still pending."""
        affected_df = self._facts.read_near_last_write().join(
            self._facts.last_write(), "seq", "left_semi"
        )
        submitted_df = affected_df.filter(col("deadline_ms").isNotNull())
        return _merge_events(
            submitted_df.unionByName(
                self.undecided.read(before=batch_id), allowMissingColumns=True
            )
        )
