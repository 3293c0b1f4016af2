"""Streaming word counts over raw byte records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.functions.clock import MINUTE_MS, period_start
from streamtally.functions.text import decode_utf8
from streamtally.operators.counting import BATCH_COUNTS, add_counts, count_by_batch
from streamtally.schemas import POSITION_KEYS
from streamtally.sources.batches import BatchTable
from streamtally.streaming.job import DEFAULT_INTERVAL_S, StreamJob
from streamtally.streaming.seen import SeenIdStore
from streamtally.workspace import cached

# A refetched record keeps its original arrival time, so deduplication only needs to search that minute.
_SEEN_SCOPE = {"topic": "STRING", "partition_no": "INT", "minute_ms": "BIGINT"}


class RawRecordCountJob(StreamJob):
    """Maintain ``counts`` per topic and batch of raw records, replacing invalid UTF-8 and deduplicating refetches."""

    def __init__(
        self, raw_df: DataFrame, folder: str, interval_s: int = DEFAULT_INTERVAL_S
    ) -> None:
        super().__init__(interval_s, f"{folder}/checkpoint")
        spark = raw_df.sparkSession
        self._raw = raw_df
        self._seen = SeenIdStore(
            spark, f"{folder}/seen", "log_offset", _SEEN_SCOPE, sorted_by="minute_ms"
        )
        self.counts = BatchTable(spark, f"{folder}/counts", BATCH_COUNTS, add_counts)

    def source(self) -> DataFrame:
        minute = period_start(col("ts_ms"), MINUTE_MS).alias("minute_ms")
        return self._raw.select(
            *POSITION_KEYS,
            "ts_ms",
            minute,
            decode_utf8(col("value_bytes")).alias("msg_value"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as distinct_df:
            self.counts.write(
                count_by_batch(
                    self._seen.admit(distinct_df, batch_id), self.interval_s
                ),
                batch_id,
            )
