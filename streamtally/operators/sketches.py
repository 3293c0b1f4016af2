"""Bounded-size sketches for aggregations whose exact result would need one row per word.

Each sketch is a DataFrame, so it can be persisted, and sketches of different ranges of a log can be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from streamtally.functions.clock import (
    GRAIN_DURATIONS_MS,
    MINUTE_MS,
    explode_periods,
    period_start,
)
from streamtally.functions.text import payload_bytes
from streamtally.operators.counting import add_counts, explode_words

# HyperLogLog with 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
VOCABULARY_PRECISION = 14

# Count-min sketch dimensions (Cormode and Muthukrishnan, 2005). For N words, one row overestimates a count by
# more than N / 100,000 with probability below 0.1, so all three do with probability below 0.001.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 1 << 20

# Lossy counting (Manku and Motwani, 2002) decrements every count by 1 once per this many words of a topic.
# After N words it keeps at most DECAY_INTERVAL_WORDS * (1 + ln(N / DECAY_INTERVAL_WORDS)) counters.
DECAY_INTERVAL_WORDS = 4_000

FREQUENT_SUMMARY_SCHEMA = "topic STRING, word STRING, cnt BIGINT"

# KLL sketch size (Karnin, Lang and Liberty, 2016), giving a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8_192


def sketch_vocabulary(records: DataFrame) -> DataFrame:
    """Return the exact word count ``cnt`` and a HyperLogLog ``sketch`` of the words per topic and ``minute_ms``."""
    words = explode_words(
        records, period_start(col("ts_ms"), MINUTE_MS).alias("minute_ms"), "topic"
    )
    # Hash the words first, because the sketch would otherwise ignore empty strings.
    return (
        words.withColumn("word", xxhash64("word"))
        .groupBy("minute_ms", "topic")
        .agg(
            count("*").alias("cnt"),
            hll_sketch_agg("word", VOCABULARY_PRECISION).alias("sketch"),
        )
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into word counts and estimated ``distinct_words`` per topic and minute, hour and day."""
    return (
        sketches.select(
            "topic",
            explode_periods(col("minute_ms"), *GRAIN_DURATIONS_MS),
            "cnt",
            "sketch",
        )
        .groupBy("topic", "grain", "period_ms")
        .agg(
            F.sum("cnt").alias("cnt"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def _count_min_cells(word: Column) -> Column:
    """Explode a word into its count-min cells, one per sketch row, as indexes into the flattened sketch."""
    cells = (
        row * COUNT_MIN_WIDTH
        + pmod(xxhash64(lit(row), word), lit(COUNT_MIN_WIDTH)).cast("int")
        for row in range(COUNT_MIN_DEPTH)
    )
    return explode(array(*cells)).alias("cell")


def sketch_counts(records: DataFrame) -> DataFrame:
    """Build a count-min sketch of all words, with one row per non-zero ``cell``. Merge sketches with ``add_counts``."""
    return (
        explode_words(records)
        .select(_count_min_cells(col("word")))
        .groupBy("cell")
        .agg(count("*").alias("cnt"))
    )


def estimate_word_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return each distinct word's ``cnt_estimate``, which never underestimates, and the exact total ``log_words``."""
    total_words = (
        sketch.filter(col("cell") < COUNT_MIN_WIDTH).agg(F.sum("cnt")).first()[0] or 0
    )
    return (
        words.select("word")
        .distinct()
        .select("word", _count_min_cells(col("word")))
        .join(sketch, "cell", "left")
        .groupBy("word")
        .agg(F.min(coalesce("cnt", lit(0))).alias("cnt_estimate"))
        .withColumn("log_words", lit(total_words).cast("long"))
    )


def update_topic_totals(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each topic's word ``total`` after adding the counts to a summary, and the ``decay`` to subtract.

    The summary follows ``FREQUENT_SUMMARY_SCHEMA``; each topic's total is stored in the row with a null word.
    """
    previous_totals = summary.filter(col("word").isNull()).select(
        "topic", "cnt", col("cnt").alias("earlier")
    )
    decay = expr(
        f"sum(cnt) div {DECAY_INTERVAL_WORDS} - sum(earlier) div {DECAY_INTERVAL_WORDS}"
    )
    return (
        counts.select("topic", "cnt", lit(0).alias("earlier"))
        .unionByName(previous_totals)
        .groupBy("topic")
        .agg(F.sum("cnt").alias("total"), decay.alias("decay"))
    )


def update_frequent_words(
    summary: DataFrame, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Merge counts per topic and word into a summary, apply the decay, and evict words left with no positive count."""
    retained_counts = (
        add_counts(summary.filter(col("word").isNotNull()).unionByName(counts))
        .join(totals, "topic")
        .select("topic", "word", (col("cnt") - col("decay")).alias("cnt"))
        .filter(col("cnt") > 0)
    )
    return retained_counts.unionByName(
        totals.select("topic", col("total").alias("cnt")), allowMissingColumns=True
    )


def frequent_words(summary: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return every word that makes up at least ``1 / inverse_support`` of its topic's words.

    ``cnt_estimate`` underestimates by at most ``topic_words / DECAY_INTERVAL_WORDS``, and words within
    that margin below the threshold may be returned as false positives.
    """
    if not 0 < inverse_support < DECAY_INTERVAL_WORDS:
        raise ValueError(
            f"the summary only finds words more frequent than one in {DECAY_INTERVAL_WORDS}"
        )
    is_total = col("word").isNull()
    totals = summary.filter(is_total).select("topic", col("cnt").alias("topic_words"))
    upper_bound = col("cnt") + expr(f"topic_words div {DECAY_INTERVAL_WORDS}")
    return (
        summary.filter(~is_total)
        .join(totals, "topic")
        .filter(upper_bound * inverse_support >= col("topic_words"))
        .select("topic", "word", col("cnt").alias("cnt_estimate"), "topic_words")
    )


def estimate_record_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of payload size and of the delay from creation to arrival, per topic.

    Every estimate is a value from the input. ``percentile_approx`` computes in floating point, so it would
    not guarantee that for the very large delays caused by a faulty clock.
    """
    metrics = records.select(
        "topic",
        payload_bytes().alias("payload_bytes"),
        (col("ts_ms") - col("created_ms")).alias("delay_ms"),
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return (
        metrics.unpivot("topic", None, "metric", "value")
        .filter(col("value").isNotNull())
        .groupBy("topic", "metric")
        .agg(
            count("*").alias("record_count"),
            kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
                "pct", "estimate"
            ),
        )
        .select("topic", "metric", "pct", "record_count", "estimate")
    )
