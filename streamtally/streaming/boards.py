"""Streaming jobs that track each topic's most frequent words."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from streamtally.operators.counting import (
    BATCH_COUNTS,
    add_counts,
    count_by_batch,
    count_words,
)
from streamtally.operators.ordered import last_row_per_group
from streamtally.operators.records import ensure_parallelism
from streamtally.operators.sketches import (
    FREQUENT_SUMMARY_SCHEMA,
    update_topic_totals,
    frequent_words,
    update_frequent_words,
)
from streamtally.operators.sliding import SlidingTopWords
from streamtally.sources.batches import BatchTable, SnapshotTable, SortedTable
from streamtally.streaming.job import DEFAULT_INTERVAL_S, StreamJob
from streamtally.workspace import cached

_LEADERBOARD_SCHEMA = "topic STRING, end_ms BIGINT, word_rank INT, word STRING, cnt BIGINT, revision BIGINT"


def _get_latest_rankings(rows: DataFrame) -> DataFrame:
    return last_row_per_group(rows, ["end_ms", "topic", "word_rank"], ["revision"])


class SlidingLeaderboardJob(StreamJob):
    """Maintains each topic's top words for every sliding window.

    Each record is counted once, in the pane for its arrival time. A batch re-ranks only the windows
    that overlap the panes it updated, so a late record affects only the windows that contain it.
    """

    def __init__(
        self, records: DataFrame, folder: str, top_words: SlidingTopWords | None = None
    ) -> None:
        self._top = top_words or SlidingTopWords()
        super().__init__(self._top.slide_s, f"{folder}/checkpoint")
        self._records = records
        spark = records.sparkSession
        self._panes = SortedTable(
            spark, f"{folder}/panes", BATCH_COUNTS, add_counts, sorted_by="batch_ms"
        )
        self._board = BatchTable(
            spark, f"{folder}/board", _LEADERBOARD_SCHEMA, _get_latest_rankings
        )

    def read(self) -> DataFrame:
        """Return the leaderboard for every non-empty window, including windows that are still open."""
        return self._board.read().drop("revision")

    def source(self) -> DataFrame:
        return self._records.select("topic", "ts_ms", "msg_value")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._panes.write(
            count_by_batch(ensure_parallelism(batch_df), self.interval_s), batch_id
        )
        updated_panes = self._panes.last_write().select("topic", "batch_ms").distinct()
        affected_windows = updated_panes.select("topic", self._top.window_ends())
        panes = self._panes.read_near_last_write(margin=self._top.reach_ms)
        with cached(self._top.entry_bars(panes)) as thresholds, cached(
            self._top.contenders(panes, thresholds)
        ) as candidates:
            rankings = self._top.rank(panes, candidates).join(
                affected_windows, ["end_ms", "topic"], "left_semi"
            )
            self._board.write(rankings.withColumn("revision", lit(batch_id)), batch_id)


class FrequentWordsJob(StreamJob):
    """Tracks each topic's frequent words over an unbounded stream, in a ``summary`` that omits rare words."""

    def __init__(
        self, records: DataFrame, folder: str, interval_s: int = DEFAULT_INTERVAL_S
    ) -> None:
        super().__init__(interval_s, f"{folder}/checkpoint")
        self._records = records
        self.summary = SnapshotTable(
            records.sparkSession, f"{folder}/summary", FREQUENT_SUMMARY_SCHEMA
        )

    def read(self, one_in: int = 1_000) -> DataFrame:
        """Return estimated counts for words with a relative frequency of at least ``1 / one_in`` in their topic."""
        return frequent_words(self.summary.read(), one_in)

    def source(self) -> DataFrame:
        return self._records.select("topic", "msg_value")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        summary = self.summary.read(before=batch_id)
        with cached(
            count_words(ensure_parallelism(batch_df), "topic")
        ) as counts, cached(update_topic_totals(summary, counts)) as totals:
            self.summary.write(update_frequent_words(summary, counts, totals), batch_id)
