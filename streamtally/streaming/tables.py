"""Jobs that incrementally maintain a table from a stream.

Each table's merge is order-independent, and a retried batch overwrites its previous attempt. The result
therefore does not depend on row order, batch boundaries or restarts.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from streamtally.functions.clock import MINUTE_MS, period_start
from streamtally.operators.counting import explode_words, first_sightings
from streamtally.operators.ordered import first_row_per_group, last_row_per_group
from streamtally.operators.positions import get_latest_commits
from streamtally.operators.records import ensure_parallelism
from streamtally.schemas import ARRIVAL_ORDER, PARTITION_KEYS, RECORD_SCHEMA
from streamtally.sources.batches import BatchTable
from streamtally.streaming.job import DEFAULT_INTERVAL_S, StreamJob


class UpsertJob(StreamJob):
    """Upserts each micro-batch into ``<folder>/table``, checkpointing to ``<folder>/checkpoint``."""

    # Columns selected from the stream, and the schema of the target table.
    reads: tuple[str, ...]
    schema: str

    def __init__(
        self, stream: DataFrame, folder: str, interval_s: int = DEFAULT_INTERVAL_S
    ) -> None:
        super().__init__(interval_s, f"{folder}/checkpoint")
        self._stream = stream
        self._table = BatchTable(
            stream.sparkSession, f"{folder}/table", self.schema, self.merge
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into table rows, possibly several per key."""
        return batch_df

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce table rows to one per key."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read()

    def source(self) -> DataFrame:
        return self._stream.select(*self.reads)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(self.merge(self.changes(batch_df)), batch_id)


class RunningTotalsJob(UpsertJob):
    """Maintains running word counts per topic, with each word's first and last arrival time."""

    reads = ("topic", "ts_ms", "msg_value")
    schema = "topic STRING, word STRING, cnt BIGINT, first_ms BIGINT, last_ms BIGINT"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        words = explode_words(ensure_parallelism(batch_df), "topic", "ts_ms")
        return words.withColumns(
            {"cnt": lit(1), "first_ms": col("ts_ms"), "last_ms": col("ts_ms")}
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "word").agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )


class EventTimeCountJob(UpsertJob):
    """Counts words per event-time minute. ``late_cnt`` counts the occurrences that arrived after the minute ended."""

    reads = ("topic", "ts_ms", "created_ms", "msg_value")
    schema = "topic STRING, minute_ms BIGINT, word STRING, cnt BIGINT, late_cnt BIGINT"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        minute = period_start(coalesce("created_ms", "ts_ms"), MINUTE_MS)
        is_late = (col("ts_ms") - MINUTE_MS >= minute).cast("int")
        words = explode_words(
            ensure_parallelism(batch_df),
            "topic",
            minute.alias("minute_ms"),
            is_late.alias("late_cnt"),
        )
        return words.withColumn("cnt", lit(1))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "minute_ms", "word").agg(
            F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt")
        )


class FirstOccurrenceJob(UpsertJob):
    """Tracks the first occurrence of each word per topic, by arrival order."""

    reads = ("topic", *ARRIVAL_ORDER, "msg_value")
    schema = (
        "topic STRING, word STRING, ts_ms BIGINT, partition_no INT, log_offset BIGINT"
    )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return first_sightings(ensure_parallelism(batch_df))

    def merge(self, df: DataFrame) -> DataFrame:
        return first_row_per_group(df, ["word", "topic"], ARRIVAL_ORDER)

    def newest(self) -> DataFrame:
        """Return the words first seen in the latest batch."""
        seen_words = self._table.read(before=self._table.next_batch_no() - 1)
        return self._table.last_write().join(seen_words, ["topic", "word"], "left_anti")


class ResendDeduplicationJob(UpsertJob):
    """Deduplicates resent records by topic and ``send_seq``, keeping the first to arrive."""

    reads = ("*",)
    schema = RECORD_SCHEMA

    def merge(self, df: DataFrame) -> DataFrame:
        # Most records have no send_seq and bypass the shuffle.
        has_send_seq = col("send_seq").isNotNull()
        return df.filter(~has_send_seq).unionByName(
            first_row_per_group(
                df.filter(has_send_seq), ["send_seq", "topic"], ARRIVAL_ORDER
            )
        )


class LatestByKeyJob(UpsertJob):
    """Maintains the latest value by offset for each key in each partition. A null value is a tombstone.

    Tombstones are retained in the stored table so that a late-arriving older record cannot restore a deleted key.
    """

    reads = (*PARTITION_KEYS, "msg_key", "log_offset", "msg_value")
    schema = "topic STRING, partition_no INT, msg_key STRING, log_offset BIGINT, msg_value STRING"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(col("msg_key").isNotNull())

    def merge(self, df: DataFrame) -> DataFrame:
        return last_row_per_group(df, ["msg_key", *PARTITION_KEYS], ["log_offset"])

    def read(self) -> DataFrame:
        return super().read().filter(col("msg_value").isNotNull())


class CommittedOffsetsJob(UpsertJob):
    """Maintains each group's current offsets from a commit stream. Tombstones are retained as in ``LatestByKeyJob``."""

    reads = ("*",)
    schema = "topic STRING, group_id STRING, partition_no INT, next_offset BIGINT, commit_id BIGINT, commit_ms BIGINT"

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_commits(df)

    def read(self) -> DataFrame:
        return super().read().filter(col("next_offset").isNotNull())
