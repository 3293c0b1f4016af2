"""Queries that route and publish messages and reconcile their delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.functions.partitions import constant_rule, key_rule
from streamtally.jobs.publish import Publisher, publish_counts
from streamtally.operators import publishing
from streamtally.operators.counting import count_by_batch
from streamtally.operators.keys import balance_keys
from streamtally.operators.offsets import end_positions
from streamtally.operators.records import Subscription, ensure_parallelism
from streamtally.plans.defaults import COUNT_INTERVAL_S, TOPIC
from streamtally.plans.sql_terms import (
    PARTITION_BOUNDS_SQL,
    PAYLOAD_BYTES_SQL,
    RECEIPT_SQL,
    batch_time_sql,
    explode_words_sql,
)
from streamtally.schemas import POSITION_KEYS
from streamtally.sources.batches import save_result
from streamtally.sources.logs import FolderLog
from streamtally.sources.tables import read_table, stream_table
from streamtally.streaming.publishing import OutboxPublisher
from streamtally.streaming.round_trip import (
    DEFAULT_NUM_CHUNKS,
    PartitionWordCountJob,
    publish_and_count,
)
from streamtally.workspace import new_scratch_path


def _create_continuation_log(
    spark: SparkSession, data_dir: str, output_dir: str
) -> FolderLog:
    """Create a log whose offsets continue from the end offsets of ``topic_log``."""
    log = FolderLog(spark, f"{output_dir}/log")
    log.remember_ends(end_positions(read_table(spark, data_dir, "topic_log")))
    return log


def _create_publisher(
    spark: SparkSession, data_dir: str, partitioner: Column | None, output_dir: str
) -> Publisher:
    return Publisher(
        _create_continuation_log(spark, data_dir, output_dir),
        read_table(spark, data_dir, "topics"),
        f"{output_dir}/failures",
        constant_rule() if partitioner is None else partitioner,
    )


def _appended_sql(partition_expr: str, pending_filter: str = "true") -> str:
    return f"""(
    SELECT seq, topic, partition_no,
        coalesce(end_offset, 0) - 1
            + row_number() OVER (PARTITION BY topic, partition_no ORDER BY seq) AS log_offset,
        msg_key, msg_value
    FROM (
        SELECT DISTINCT * REPLACE (coalesce(partition_no, {partition_expr})::INTEGER AS partition_no)
        FROM outbox JOIN topics USING (topic) WHERE {pending_filter})
    LEFT JOIN {PARTITION_BOUNDS_SQL} USING (topic, partition_no)
    WHERE partition_no BETWEEN 0 AND partition_count - 1 AND {PAYLOAD_BYTES_SQL} <= max_message_bytes)"""


def publish_with_receipts(
    spark: SparkSession,
    data_dir: str,
    partitioner: Column | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the entire outbox, by default to partition 0, and return a receipt for each message."""
    output_dir = output_dir or new_scratch_path(spark, "publish")
    publisher = _create_publisher(spark, data_dir, partitioner, output_dir)
    return publisher.publish(read_table(spark, data_dir, "outbox"))


PUBLISH_WITH_RECEIPTS_SQL = f"""
SELECT seq, m.topic, partition_no, log_offset, {RECEIPT_SQL} AS receipt
FROM (SELECT DISTINCT seq, topic FROM outbox) m LEFT JOIN {_appended_sql("0")} USING (seq)
"""


def publish_resume(
    spark: SparkSession,
    data_dir: str,
    partitioner: Column | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the outbox messages that are not yet in the log, and return the appended records."""
    output_dir = output_dir or new_scratch_path(spark, "publish")
    publisher = _create_publisher(spark, data_dir, partitioner, output_dir)
    appended = publisher.resume(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "topic_log")
    )
    return appended.select("send_seq", *POSITION_KEYS, "msg_key", "msg_value")


PUBLISH_RESUME_SQL = f"""
SELECT seq AS send_seq, * EXCLUDE (seq)
FROM {_appended_sql("0", "NOT EXISTS (SELECT 1 FROM topic_log WHERE send_seq = seq)")}
"""


def stream_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the outbox as a stream, round-robin across all partitions, and return the appended records."""
    output_dir = output_dir or new_scratch_path(spark, "stream-publish")
    log = _create_continuation_log(spark, data_dir, output_dir)
    OutboxPublisher(
        stream_table(spark, data_dir, "outbox"),
        read_table(spark, data_dir, "topics"),
        log,
        output_dir,
    ).drain()
    return log.read().select(
        col("send_seq").alias("seq"), *POSITION_KEYS, "msg_key", "msg_value"
    )


# These offsets assume that the outbox fits in a single micro-batch.
STREAM_PUBLISH_SQL = f"""
SELECT * FROM {_appended_sql("((seq % nullif(partition_count, 0)) + partition_count) % partition_count")}
"""


def stream_round_trip(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    partitioner: Column | None = None,
    num_chunks: int = DEFAULT_NUM_CHUNKS,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Publish messages (the outbox by default) while a job consumes a topic, and return word counts per partition."""
    output_dir = new_scratch_path(spark, "round-trip")
    publisher = _create_publisher(spark, data_dir, partitioner, output_dir)
    messages = read_table(spark, data_dir, "outbox") if messages is None else messages
    return publish_and_count(
        messages,
        publisher,
        PartitionWordCountJob(publisher.log, topic, output_dir),
        num_chunks,
    )


STREAM_ROUND_TRIP_SQL = f"""
SELECT partition_no, word, count(*) AS cnt FROM {explode_words_sql(_appended_sql("0"))} WHERE topic = '{TOPIC}' GROUP BY ALL
"""


def receipts_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outbox with the log, returning a receipt per message that shows missing or duplicate deliveries."""
    return publishing.reconcile_deliveries(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "topic_log")
    )


RECEIPTS_READ_BACK_SQL = f"""
SELECT seq, count(log_offset) OVER (PARTITION BY seq) AS copies, partition_no, log_offset, {RECEIPT_SQL} AS receipt
FROM (SELECT DISTINCT seq, topic FROM outbox) m LEFT JOIN topic_log l ON send_seq = seq AND l.topic = m.topic
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY ts_ms, partition_no, log_offset) = 1
"""


def publish_batch_counts(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    counts_topic: str = "counts",
    interval_s: int = COUNT_INTERVAL_S,
    output_dir: str | None = None,
) -> DataFrame:
    """Count a topic's words per batch, publish the counts in order to a new topic, and return its records."""
    output_dir = output_dir or new_scratch_path(spark, "counts-topic")
    records = ensure_parallelism(
        Subscription([topic]).select(read_table(spark, data_dir, "topic_log"))
    )
    log = FolderLog(spark, output_dir)
    published = publish_counts(count_by_batch(records, interval_s), log, counts_topic)
    return published.select(
        *POSITION_KEYS, col("created_ms").alias("batch_ms"), "msg_key", "msg_value"
    )


PUBLISH_BATCH_COUNTS_SQL = f"""
SELECT 'counts' AS topic, 0 AS partition_no, row_number() OVER (ORDER BY batch_ms, word) - 1 AS log_offset,
    batch_ms, word AS msg_key, '(' || word || ',' || cnt || ')' AS msg_value
FROM (
    SELECT {batch_time_sql("ts_ms", COUNT_INTERVAL_S)} AS batch_ms, word, count(*) AS cnt
    FROM {explode_words_sql("topic_log")} WHERE topic = '{TOPIC}' GROUP BY ALL)
"""


def topic_route(
    spark: SparkSession, data_dir: str, partitioner: Column | None = None
) -> DataFrame:
    """Return each message's target partition under a partitioner (constant by default), without publishing."""
    messages = read_table(spark, data_dir, "outbox")
    topics = read_table(spark, data_dir, "topics")
    return publishing.select_destinations(
        publishing.route(
            messages, topics, constant_rule() if partitioner is None else partitioner
        )
    )


TOPIC_ROUTE_SQL = """
SELECT DISTINCT seq, topic, msg_key,
    CASE WHEN coalesce(partition_no, 0) BETWEEN 0 AND partition_count - 1
        THEN coalesce(partition_no, 0) END AS partition_no
FROM outbox LEFT JOIN topics USING (topic)
"""


def route_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's target partition, hashing keys and spreading keyless messages across partitions."""
    return topic_route(spark, data_dir, key_rule())


def route_balance_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a routing table that balances the observed load while keeping each key in one partition."""
    output_dir = output_dir or new_scratch_path(spark, "routing-table")
    routing_table = balance_keys(
        read_table(spark, data_dir, "topic_log"), read_table(spark, data_dir, "topics")
    )
    return save_result(routing_table, output_dir)
