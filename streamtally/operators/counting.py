"""Word count aggregations: overall, per batch, per time period and per message key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from streamtally.functions.clock import (
    MINUTE_MS,
    batch_time,
    explode_periods,
    period_start,
)
from streamtally.functions.lines import format_count, format_preview
from streamtally.functions.text import split_words
from streamtally.operators.ordered import top_n_per_group
from streamtally.schemas import ARRIVAL_ORDER, POSITION_KEYS
from streamtally.workspace import materialize

TOP_WORDS = 10

# Target number of words per task when counting by key. Even if all are distinct, the counts take only tens of MB.
TASK_WORDS = 200_000

BATCH_COUNTS = "topic STRING, batch_ms BIGINT, word STRING, cnt BIGINT"

_SENDER = ("msg_key", "topic")


def explode_words(
    rows: DataFrame, *keep_cols: Column | str, text: str = "msg_value"
) -> DataFrame:
    """Explode the ``text`` column into one row per ``word`` occurrence, retaining ``keep_cols``."""
    selected_df = rows.select(*keep_cols, col(text).alias("_text"))
    return selected_df.select(
        *selected_df.columns[:-1], explode(split_words(col("_text"))).alias("word")
    )


def explode_words_with_position(records: DataFrame) -> DataFrame:
    """Return one row per ``word`` occurrence, with its record's log position and its zero-based index ``pos``."""
    return records.select(
        *POSITION_KEYS, posexplode(split_words(col("msg_value"))).alias("pos", "word")
    )


def count_words(
    rows: DataFrame, *by: Column | str, text: str = "msg_value"
) -> DataFrame:
    """Count each word per group as ``cnt``. With partial aggregation, a task shuffles a frequent word only once."""
    words = explode_words(rows, *by, text=text)
    return words.groupBy(*words.columns).agg(count("*").alias("cnt"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts, grouping by every column except ``cnt``."""
    return counts.groupBy(*counts.drop("cnt").columns).agg(F.sum("cnt").alias("cnt"))


def count_by_batch(records: DataFrame, interval_s: int) -> DataFrame:
    """Count words per ``topic`` and ``batch_ms``. Counts do not accumulate across batches."""
    return count_words(
        records, "topic", batch_time(col("ts_ms"), interval_s).alias("batch_ms")
    )


def count_by_minute(records: DataFrame) -> DataFrame:
    """Count words per ``topic`` and arrival minute (``minute_ms``)."""
    return count_words(
        records, "topic", period_start(col("ts_ms"), MINUTE_MS).alias("minute_ms")
    )


def first_sightings(records: DataFrame) -> DataFrame:
    """Return first-occurrence candidates for each topic and word, one per task that contains the word.

    Taking the minimum over ``ARRIVAL_ORDER`` directly would force a sort aggregate over all words. Assigning
    row IDs in that order within each task sorts only the records and lets Spark use a hash aggregate.
    """
    indexed_df = records.sortWithinPartitions(*ARRIVAL_ORDER).withColumns(
        {"task": spark_partition_id(), "arrival": monotonically_increasing_id()}
    )
    return (
        explode_words(indexed_df, "topic", "task", "arrival", *ARRIVAL_ORDER)
        .groupBy("topic", "word", "task")
        .agg(*(min_by(column, "arrival").alias(column) for column in ARRIVAL_ORDER))
        .drop("task")
    )


def top_words(counts: DataFrame, by: Sequence[str], size: int = TOP_WORDS) -> DataFrame:
    """Return each group's most frequent words with their ``word_rank``, breaking ties by code point order."""
    return top_n_per_group(counts, by, [desc("cnt"), asc("word")], size, "word_rank")


def preview_lines(
    counts: DataFrame, by: Sequence[str], size: int = TOP_WORDS
) -> DataFrame:
    """Return each group's most frequent words with a formatted ``line`` column for display."""
    line = format_count(col("word"), col("cnt"))
    return top_words(counts, by, size).select(
        *by, "word_rank", "word", "cnt", line.alias("line")
    )


def build_batch_previews(counts: DataFrame, size: int = TOP_WORDS) -> DataFrame:
    """Build one ``preview`` per ``batch_ms``, containing the batch time and at most ``size`` count lines."""
    ranked_lines = array_sort(collect_list(struct("word_rank", "line")))
    return (
        preview_lines(counts, ["batch_ms"], size)
        .groupBy("batch_ms")
        .agg(format_preview(col("batch_ms"), ranked_lines["line"]).alias("preview"))
    )


def roll_up_counts(minute_counts: DataFrame) -> DataFrame:
    """Union the minute counts with their hourly and daily rollups, labelled by ``grain``."""

    def explode_grains(*grains: str) -> DataFrame:
        return minute_counts.select(
            "topic", explode_periods(col("minute_ms"), *grains), "word", "cnt"
        )

    return explode_grains("minute").unionByName(
        add_counts(explode_grains("hour", "day"))
    )


def _join_key_totals(rows: DataFrame, key_totals: DataFrame) -> DataFrame:
    join_condition = col("msg_key").eqNullSafe(col("_key")) & col("topic").eqNullSafe(
        col("_topic")
    )
    return rows.join(key_totals, join_condition, "left")


def _repartition_by_key(
    records: DataFrame, key_totals: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition messages by topic and key, salting keys too large for one task with a ``piece`` number."""
    # There are fewer hot keys than partitions. Once Spark knows their size, it uses a broadcast join.
    hot_keys = materialize(
        key_totals.filter(col("key_words") > TASK_WORDS).repartition(1)
    )
    salt = pmod(xxhash64(*POSITION_KEYS), ceil(col("key_words") / TASK_WORDS))
    salted_df = _join_key_totals(records, hot_keys).select(
        *_SENDER, salt.alias("piece"), "msg_value"
    )
    return salted_df.repartition(num_partitions, *_SENDER, "piece")


def _count_top_word_candidates(partitioned_df: DataFrame, size: int) -> DataFrame:
    """Return counts for at least the top ``size`` words of each key. Only hot keys shuffle additional words."""
    # Counts for a salted key are partial, so rank each of its words in its own group to avoid dropping any.
    salted_word = when(col("piece").isNotNull(), col("word"))
    counts = count_words(partitioned_df, *_SENDER, "piece").withColumn(
        "alone", salted_word
    )
    return add_counts(
        top_words(counts, [*_SENDER, "piece", "alone"], size).select(
            *_SENDER, "word", "cnt"
        )
    )


def top_words_per_key(records: DataFrame, size: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent words per topic and key, with the key's total word count as ``key_words``.

    Null keys form one group per topic. Few (key, word) pairs repeat within an input split, so its partial counts
    are far larger than its messages. Unless the log is small, messages are therefore repartitioned by key first,
    with one task per ``TASK_WORDS`` words. The totals that determine this are computed eagerly.
    """
    spark = records.sparkSession
    by_key = records.groupBy(col("topic").alias("_topic"), col("msg_key").alias("_key"))
    key_totals = materialize(
        by_key.agg(F.sum(F.size(split_words(col("msg_value")))).alias("key_words"))
    )
    num_tasks = math.ceil(
        (key_totals.agg(F.sum("key_words")).first()[0] or 0) / TASK_WORDS
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # A task that both counts and ranks holds its counts twice, so repartitioning saves memory only if it more
    # than halves the words per task.
    if num_tasks > 2 * default_tasks:
        counts = _count_top_word_candidates(
            _repartition_by_key(records, key_totals, num_tasks), size
        )
    else:
        counts = count_words(records, *_SENDER)
    ranked_df = _join_key_totals(top_words(counts, _SENDER, size), key_totals)
    return ranked_df.select("topic", "msg_key", "word_rank", "word", "cnt", "key_words")


def find_trending_words(minute_counts: DataFrame, size: int = TOP_WORDS) -> DataFrame:
    """Return the words with the largest count increase over the previous minute, per topic and minute.

    Each word's window partition has one row per minute, so frequent words do not cause skew.
    """
    word_window = Window.partitionBy("word", "topic").orderBy("minute_ms")
    is_consecutive = lag("minute_ms").over(word_window) + MINUTE_MS == col("minute_ms")
    lagged_df = minute_counts.withColumn(
        "previous_cnt", when(is_consecutive, lag("cnt").over(word_window)).otherwise(0)
    )
    increase = col("cnt") - col("previous_cnt")
    ranked_df = top_n_per_group(
        lagged_df.filter(increase > 0),
        ["minute_ms", "topic"],
        [increase.desc(), asc("word")],
        size,
        "word_rank",
    )
    return ranked_df.select(
        "topic", "minute_ms", "word_rank", "word", "cnt", "previous_cnt"
    )
