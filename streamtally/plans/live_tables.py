"""Tables maintained by streaming jobs. Each query processes all available input and returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans.sql_terms import (
    COMMITTED_POSITIONS_SQL,
    batch_time_sql,
    floor_time_sql,
    explode_words_sql,
)
from streamtally.schemas import POSITION_KEYS
from streamtally.sources.tables import stream_table
from streamtally.streaming import tables
from streamtally.streaming.boards import SlidingLeaderboardJob
from streamtally.streaming.timeouts import DeliveryTimeoutMonitor
from streamtally.streaming.wire import RawRecordCountJob
from streamtally.workspace import new_scratch_path


def _run_and_read(
    job_cls: type[tables.UpsertJob], stream: DataFrame, output_dir: str
) -> DataFrame:
    job = job_cls(stream, output_dir)
    job.drain()
    return job.read()


def stream_count_from_wire(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words per topic and 5-second batch from raw records, tolerating invalid bytes and duplicate fetches."""
    output_dir = output_dir or new_scratch_path(spark, "raw-count")
    job = RawRecordCountJob(
        stream_table(spark, data_dir, "wire_log"), output_dir, interval_s=5
    )
    job.drain()
    return job.counts.read()


def stream_running_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running word counts per topic, with each word's first-seen and last-seen timestamps."""
    output_dir = output_dir or new_scratch_path(spark, "running-totals")
    return _run_and_read(
        tables.RunningTotalsJob, stream_table(spark, data_dir, "topic_log"), output_dir
    )


STREAM_RUNNING_TOTALS_SQL = f"""
SELECT topic, word, count(*) AS cnt, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM {explode_words_sql("topic_log")} GROUP BY ALL
"""


def stream_sliding_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10 words per topic over a 30-second window that slides every 6 seconds."""
    output_dir = output_dir or new_scratch_path(spark, "board")
    job = SlidingLeaderboardJob(stream_table(spark, data_dir, "topic_log"), output_dir)
    job.drain()
    return job.read()


STREAM_SLIDING_TOP_WORDS_SQL = f"""
SELECT topic, end_ms,
    row_number() OVER (PARTITION BY topic, end_ms ORDER BY cnt DESC, word)::INTEGER AS word_rank, word, cnt
FROM (
    SELECT topic, {batch_time_sql("ts_ms", 6)} + 6000 * slides AS end_ms, word, count(*) AS cnt
    FROM {explode_words_sql("topic_log")}, range(5) AS later(slides) GROUP BY ALL)
QUALIFY word_rank <= 10
"""


def stream_event_time_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words in one-minute event-time windows. Late-arriving records update earlier windows."""
    output_dir = output_dir or new_scratch_path(spark, "event-time-counts")
    return _run_and_read(
        tables.EventTimeCountJob, stream_table(spark, data_dir, "topic_log"), output_dir
    )


STREAM_EVENT_TIME_COUNTS_SQL = f"""
WITH timed AS (SELECT *, {floor_time_sql("coalesce(created_ms, ts_ms)", 60000)} AS minute_ms FROM topic_log)
SELECT topic, minute_ms, word, count(*) AS cnt, count(*) FILTER (ts_ms >= minute_ms + 60000) AS late_cnt
FROM {explode_words_sql("timed")} GROUP BY ALL
"""


def stream_new_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first occurrence of each word per topic, with the record's timestamp, partition and offset."""
    output_dir = output_dir or new_scratch_path(spark, "first-sightings")
    return _run_and_read(
        tables.FirstOccurrenceJob,
        stream_table(spark, data_dir, "topic_log"),
        output_dir,
    )


STREAM_NEW_WORDS_SQL = f"""
SELECT topic, word, ts_ms, partition_no, log_offset FROM {explode_words_sql("topic_log")}
QUALIFY row_number() OVER (PARTITION BY topic, word ORDER BY ts_ms, partition_no, log_offset) = 1
"""


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log, keeping the first delivery of each message."""
    output_dir = output_dir or new_scratch_path(spark, "first-deliveries")
    deduplicated = _run_and_read(
        tables.ResendDeduplicationJob,
        stream_table(spark, data_dir, "topic_log"),
        output_dir,
    )
    return deduplicated.select(*POSITION_KEYS, "send_seq", "msg_key", "msg_value")


STREAM_DROP_RESENDS_SQL = """
SELECT topic, partition_no, log_offset, send_seq, msg_key, msg_value FROM topic_log
QUALIFY send_seq IS NULL
    OR row_number() OVER (PARTITION BY topic, send_seq ORDER BY ts_ms, partition_no, log_offset) = 1
"""


def stream_ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the commit stream into a table of each group's current offsets, and return the table."""
    output_dir = output_dir or new_scratch_path(spark, "commit-ledger")
    return _run_and_read(
        tables.CommittedOffsetsJob,
        stream_table(spark, data_dir, "group_commits"),
        output_dir,
    )


STREAM_LEDGER_UPSERT_SQL = f"SELECT * FROM {COMMITTED_POSITIONS_SQL}"


def stream_latest_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest value for each key in each partition, excluding keys deleted by a tombstone."""
    output_dir = output_dir or new_scratch_path(spark, "latest-by-key")
    return _run_and_read(
        tables.LatestByKeyJob, stream_table(spark, data_dir, "topic_log"), output_dir
    )


STREAM_LATEST_BY_KEY_SQL = """
SELECT topic, partition_no, msg_key, log_offset, msg_value FROM topic_log WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY log_offset DESC) = 1
    AND msg_value IS NOT NULL
"""


def stream_send_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an alert for each message not delivered to its topic within 30 seconds of creation."""
    output_dir = output_dir or new_scratch_path(spark, "delivery-watch")
    messages = stream_table(spark, data_dir, "outbox")
    records = stream_table(spark, data_dir, "topic_log")
    monitor = DeliveryTimeoutMonitor(messages, records, output_dir)
    monitor.drain()
    monitor.close()
    return monitor.alerts()


STREAM_SEND_TIMEOUTS_SQL = """
SELECT DISTINCT seq, topic, created_ms + 30000 AS deadline_ms FROM outbox m
WHERE created_ms IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_log l WHERE l.send_seq = m.seq AND l.topic = m.topic AND l.ts_ms <= m.created_ms + 30000)
"""
