"""Approximate aggregations, rankings and models over the log."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import sketches
from streamtally.operators.counting import explode_words
from streamtally.operators.forecast import forecast_volumes
from streamtally.operators.keywords import rank_keywords
from streamtally.operators.publishing import find_undelivered_messages
from streamtally.operators.records import Subscription, ensure_parallelism
from streamtally.operators.topic_model import fit_topic_model, predict_topics
from streamtally.plans.defaults import TOPIC
from streamtally.plans.sql_terms import split_words_sql
from streamtally.sources.batches import save_result
from streamtally.sources.tables import read_table, stream_table
from streamtally.streaming.boards import FrequentWordsJob
from streamtally.workspace import new_scratch_path


def approx_vocabulary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a HyperLogLog sketch per topic and minute, and estimate distinct words per minute, hour and day."""
    folder = folder or new_scratch_path(spark, "vocabulary")
    minute_sketches = sketches.sketch_vocabulary(
        ensure_parallelism(read_table(spark, data_dir, "topic_log"))
    )
    return sketches.estimate_vocabulary(save_result(minute_sketches, folder))


def approx_frequent_words(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find the words that make up at least 0.1% of their topic, using a streaming job with bounded state."""
    folder = folder or new_scratch_path(spark, "frequent-words")
    job = FrequentWordsJob(stream_table(spark, data_dir, "topic_log"), folder)
    job.drain()
    return job.read()


def approx_word_lookup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a fixed-size count-min sketch of the log's words, and look up each outbox word's estimated count."""
    folder = folder or new_scratch_path(spark, "count-sketch")
    sketch = sketches.sketch_counts(
        ensure_parallelism(read_table(spark, data_dir, "topic_log"))
    )
    saved_sketch = save_result(sketch, folder)
    return sketches.estimate_word_counts(
        saved_sketch, explode_words(read_table(spark, data_dir, "outbox"))
    )


def approx_record_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's payload size and arrival delay percentiles, for tuning limits and intervals."""
    return sketches.estimate_record_quantiles(read_table(spark, data_dir, "topic_log"))


def keyword_rank(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Score a topic's words by PageRank over the graph of adjacent words (TextRank)."""
    return rank_keywords(
        ensure_parallelism(
            Subscription([topic]).select(read_table(spark, data_dir, "topic_log"))
        )
    )


KEYWORD_RANK_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT [word FOR word IN {split_words_sql()} IF word <> ''] AS words FROM topic_log WHERE topic = '{TOPIC}'),
adjacent AS (SELECT unnest(words) AS a, unnest(words[2:]) AS b FROM texts),
links AS MATERIALIZED (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
    FROM (SELECT a, b FROM adjacent UNION ALL SELECT b, a FROM adjacent) WHERE a <> b GROUP BY a, b),
scores AS (
    SELECT 0 AS iteration, a AS word, count(*) AS neighbours, 1::DOUBLE AS score FROM links GROUP BY a
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links ON a = word WHERE iteration < 20 GROUP BY iteration, b)
SELECT word, neighbours, score FROM scores WHERE iteration = 20
"""


def learned_topic_route(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a topic classifier on the log, and predict a topic for every undelivered outbox message."""
    folder = folder or new_scratch_path(spark, "topic-model")
    records = read_table(spark, data_dir, "topic_log")
    model = save_result(fit_topic_model(ensure_parallelism(records)), folder)
    return predict_topics(
        find_undelivered_messages(read_table(spark, data_dir, "outbox"), records), model
    )


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's actual and one-minute-ahead forecast records per minute for the log's last 30 minutes."""
    return forecast_volumes(read_table(spark, data_dir, "topic_log"))
