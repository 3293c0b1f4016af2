"""Line-first quality cleaning: drop the lines that are not prose, then judge what that cost the document.

Everything is a column expression on one document, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from streamtally.llm.documents import wrap_rows, unwrap_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE = " \t\n\x0b\x0c\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Marks that end a sentence in Latin, Arabic, Indic and East Asian scripts, and what may close after them.
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
_NOISE_CHAR_PATTERN = r"[!?#*$%&<>]"
_MENU_SEPARATOR_PATTERN = r"[|›•·]"

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Limits and phrases of ``clean_documents``. Phrases are in lower case, and apply to short lines only."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_noise_percent: int = 12
    min_noise_marks: int = 4
    max_menu_item_chars: int = 30
    short_line_chars: int = 200
    navigation_phrases: tuple[str, ...] = (
        "back to top",
        "click here",
        "log in",
        "next page",
        "previous page",
        "read more",
        "sign in",
        "skip to content",
        "skip to main content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )

    def broken_by(self, line: Column) -> Column:
        """The first of ``LINE_RULES`` that a line fails, or null. A blank line fails none.

        * navigation: a row of short items between separators, or nothing but a navigation phrase.
        * boilerplate: a short line that holds a boilerplate phrase.
        * punctuation: no sentence ends anywhere in it, or it is littered with exclamation marks and symbols.
        """
        size = length(line)
        short = when(size <= self.short_line_chars, lower(line))
        separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
        is_menu = separators >= greatest(lit(2), size / self.max_menu_item_chars)
        is_link = btrim(short, lit(_WHITESPACE + ".!…»>")).isin(
            list(self.navigation_phrases)
        )
        is_notice = short.rlike(
            "|".join(rf"\Q{phrase}\E" for phrase in self.boilerplate_phrases) or "(?!)"
        )
        noise = regexp_count(line, lit(_NOISE_CHAR_PATTERN))
        is_noisy = noise >= greatest(
            lit(self.min_noise_marks), size * (self.max_noise_percent / 100)
        )
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def _sorted_trigrams(words: Column) -> Column:
    """Every three consecutive words with their position, sorted so that equal windows are neighbours."""
    count = F.size(words) - 2
    shifted = [
        F.slice(words, first, count).alias(name) for first, name in enumerate("abc", 1)
    ]
    return when(
        count > 0, sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("at")))
    )


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that has an equal among the sorted ``windows``."""

    def same_words(one: Column, other: Column) -> Column:
        return (
            (one["c"] == other["c"])
            & (one["b"] == other["b"])
            & (one["a"] == other["a"])
        )

    def covered(place: Column) -> Column:
        return array(
            *(
                get(windows, place - back)["at"] + step
                for back in (0, 1)
                for step in (0, 1, 2)
            )
        )

    places = sequence(lit(0), array_size(windows) - 1)
    repeats = F.filter(
        places, lambda place: same_words(get(windows, place), get(windows, place - 1))
    )
    return coalesce(
        array_size(array_distinct(flatten(transform(repeats, covered)))), lit(0)
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove the lines that fail a rule, and decide whether each document is worth keeping.

    Adds these columns, in place of any of the same name:

    * ``clean_text``, and ``n_<rule>_lines`` for the lines that each of ``LINE_RULES`` removed.
    * Of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
      that equal an earlier one) and ``n_repeat_words`` (words in a three-word window that occurs twice).
    * ``base_failed``: the text is too short or too repetitive.
    * ``kept``: it is neither, and the removed lines hold at most ``max_lost_percent`` of its characters.

    Every row is judged alone on its whole text, so repeated rows get equal verdicts and no other column
    matters. A null text has no words, is rejected and stays null. An empty table gives an empty result.
    """
    text = col("whole")
    words = col("words")
    lines = col("lines")
    faults = col("faults")
    work = wrap_rows(docs).withColumn("whole", coalesce("row.text", lit("")))
    work = work.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": split(text, "\n"),
        }
    )
    work = work.withColumns(
        {
            "windows": _sorted_trigrams(words),
            "worded_lines": F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
            "faults": transform(lines, rules.broken_by),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("worded_lines") - F.size(array_distinct("worded_lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    } | {
        f"n_{rule}_lines": F.size(faults) - F.size(array_remove(faults, rule))
        for rule in LINE_RULES
    }
    clean_text = array_join(
        F.filter(lines, lambda _, number: get(faults, number).isNull()), "\n"
    )
    measures = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        when(col("row.text").isNotNull(), clean_text).alias("clean_text"),
    )
    # A generator's columns are never substituted into a caller's filter, where the arrays above would be
    # computed anew for each of their elements.
    measured = work.select(
        "row", length(text).cast("long").alias("chars"), inline(array(measures))
    )

    n_words, chars = col("n_words"), col("chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost = chars - coalesce(length("clean_text"), lit(0))
    judged = measured.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (100 * lost <= rules.max_lost_percent * chars),
        }
    )
    return unwrap_rows(judged, *counts, "base_failed", "kept", "clean_text")
