"""Word counts over the stored log."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.jobs.backfill import IntervalCountTable
from streamtally.operators import counting
from streamtally.operators.records import ensure_parallelism
from streamtally.plans.defaults import COUNT_INTERVAL_S
from streamtally.plans.sql_terms import (
    TIME_GRAINS_SQL,
    batch_time_sql,
    floor_time_sql,
    split_words_sql,
    explode_words_sql,
)
from streamtally.sources.batches import save_result
from streamtally.sources.tables import read_table
from streamtally.workspace import new_scratch_path


def document_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents table."""
    return counting.count_words(
        ensure_parallelism(read_table(spark, data_dir, "documents")), text="text"
    )


DOCUMENT_WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM {explode_words_sql('documents', 'text')} GROUP BY ALL"


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in each topic."""
    return counting.count_words(
        ensure_parallelism(read_table(spark, data_dir, "topic_log")), "topic"
    )


WORD_TOTALS_SQL = f"SELECT topic, word, count(*) AS cnt FROM {explode_words_sql('topic_log')} GROUP BY ALL"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per word, with the record's topic, partition and offset and the word's index."""
    return counting.explode_words_with_position(
        read_table(spark, data_dir, "topic_log")
    )


TOKENIZE_SQL = f"""
SELECT topic, partition_no, log_offset, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
FROM (SELECT *, {split_words_sql()} AS words FROM topic_log)
"""


def counts_by_interval(
    spark: SparkSession,
    data_dir: str,
    interval_s: int = COUNT_INTERVAL_S,
    from_ms: int | None = None,
    until_ms: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the table of counts per topic and batch, in full or for a range of batch times, and return it."""
    folder = folder or new_scratch_path(spark, "interval-counts")
    table = IntervalCountTable(spark, folder, interval_s)
    table.fill(read_table(spark, data_dir, "topic_log"), from_ms, until_ms)
    return table.read()


COUNTS_BY_INTERVAL_SQL = f"""
SELECT topic, {batch_time_sql("ts_ms", COUNT_INTERVAL_S)} AS batch_ms, word, count(*) AS cnt
FROM {explode_words_sql("topic_log")} GROUP BY ALL
"""


def count_preview(
    spark: SparkSession, data_dir: str, interval_s: int = COUNT_INTERVAL_S
) -> DataFrame:
    """Return the ten most frequent words per topic and batch, formatted as ``(word,count)`` console lines."""
    counts = counting.count_by_batch(
        ensure_parallelism(read_table(spark, data_dir, "topic_log")), interval_s
    )
    lines = counting.preview_lines(counts, ["batch_ms", "topic"])
    return lines.select("topic", "batch_ms", "word_rank", "word", "cnt", "line")


COUNT_PREVIEW_SQL = f"""
SELECT topic, batch_ms,
    row_number() OVER (PARTITION BY topic, batch_ms ORDER BY cnt DESC, word)::INTEGER AS word_rank,
    word, cnt, '(' || word || ',' || cnt || ')' AS line
FROM ({COUNTS_BY_INTERVAL_SQL}) QUALIFY word_rank <= 10
"""


def counts_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Roll up each topic's word counts by minute, hour and day, write them to one table, and return it."""
    folder = folder or new_scratch_path(spark, "rollup")
    minute_counts = counting.count_by_minute(
        ensure_parallelism(read_table(spark, data_dir, "topic_log"))
    )
    return save_result(counting.roll_up_counts(minute_counts), folder)


COUNTS_ROLLUP_SQL = f"""
SELECT topic, grain, {floor_time_sql("ts_ms", "length_ms")} AS period_ms, word, count(*) AS cnt
FROM {explode_words_sql("topic_log")}, {TIME_GRAINS_SQL} GROUP BY ALL
"""


def top_words_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per message key, to attribute a topic's counts to their producers."""
    return counting.top_words_per_key(
        ensure_parallelism(read_table(spark, data_dir, "topic_log"))
    )


TOP_WORDS_BY_KEY_SQL = f"""
SELECT topic, msg_key,
    row_number() OVER (PARTITION BY topic, msg_key ORDER BY cnt DESC, word)::INTEGER AS word_rank,
    word, cnt, sum(cnt) OVER (PARTITION BY topic, msg_key)::BIGINT AS key_words
FROM (SELECT topic, msg_key, word, count(*) AS cnt FROM {explode_words_sql("topic_log")} GROUP BY ALL)
QUALIFY word_rank <= 10
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words per topic and minute whose counts increased most over the previous minute."""
    return counting.find_trending_words(
        counting.count_by_minute(
            ensure_parallelism(read_table(spark, data_dir, "topic_log"))
        )
    )


TRENDING_WORDS_SQL = f"""
WITH counts AS (
    SELECT topic, {floor_time_sql("ts_ms", 60000)} AS minute_ms, word, count(*) AS cnt
    FROM {explode_words_sql("topic_log")} GROUP BY ALL),
compared AS (
    SELECT c.*, coalesce(p.cnt, 0) AS previous_cnt FROM counts c
    LEFT JOIN counts p ON p.topic = c.topic AND p.word = c.word AND p.minute_ms = c.minute_ms - 60000)
SELECT topic, minute_ms,
    row_number() OVER (PARTITION BY topic, minute_ms ORDER BY cnt - previous_cnt DESC, word)::INTEGER AS word_rank,
    word, cnt, previous_cnt
FROM compared WHERE cnt > previous_cnt QUALIFY word_rank <= 10
"""
