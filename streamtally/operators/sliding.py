"""Top-N words over sliding windows, computed from counts per *pane* (an interval of one slide)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, coalesce, col, explode, lit

from streamtally.functions.clock import SECOND_MS
from streamtally.operators.counting import TOP_WORDS, add_counts, top_words

_PANE_KEYS = ["batch_ms", "topic"]
_WORD_KEYS = ["word", "topic"]


@dataclass(frozen=True)
class SlidingTopWords:
    """Ranks the top ``size`` words per topic over a window of ``window_s`` seconds that slides by ``slide_s``."""

    window_s: int = 30
    slide_s: int = 6
    size: int = TOP_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.window_s or self.window_s % self.slide_s:
            raise ValueError(
                f"a window of {self.window_s} s is not a whole number of slides of {self.slide_s} s"
            )

    @property
    def reach_ms(self) -> int:
        """The maximum time difference between two panes of the same window."""
        return (self.window_s - self.slide_s) * SECOND_MS

    def window_ends(self) -> Column:
        """Explode the pane ``batch_ms`` into one ``end_ms`` row for each window that contains it."""
        shifts_ms = range(0, self.reach_ms + 1, self.slide_s * SECOND_MS)
        return explode(
            array(*(col("batch_ms") + shift_ms for shift_ms in shifts_ms))
        ).alias("end_ms")

    def entry_bars(self, panes: DataFrame) -> DataFrame:
        """Return each pane's count threshold ``bar`` for top-N candidates, omitting panes where any count qualifies.

        A window's Nth-highest count is at least the Nth-highest count of each of its panes. So a word in the
        window's top N must, in some pane, reach that pane's Nth-highest count divided by the panes per window.
        """
        panes_per_window = self.window_s // self.slide_s
        pane_top_words = top_words(
            panes.filter(col("cnt") > panes_per_window), _PANE_KEYS, self.size
        )
        return pane_top_words.filter(col("word_rank") == self.size).select(
            *_PANE_KEYS, ceil(col("cnt") / panes_per_window).alias("bar")
        )

    @staticmethod
    def contenders(panes: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Return each topic's words that meet the threshold in any pane, a tiny fraction in a high-volume topic."""
        candidates = panes.join(thresholds, _PANE_KEYS, "left").filter(
            col("cnt") >= coalesce("bar", lit(0))
        )
        return candidates.select(*_WORD_KEYS).distinct()

    def rank(self, panes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the exact top N of every window over the panes, without aggregating the long tail of words."""
        # Repartition by word first so that the shuffle happens before panes are exploded into their windows.
        candidate_panes = panes.join(candidates, _WORD_KEYS, "left_semi").repartition(
            *_WORD_KEYS
        )
        counts = add_counts(
            candidate_panes.select("topic", "word", "cnt", self.window_ends())
        )
        return top_words(counts, ["end_ms", "topic"], self.size)
