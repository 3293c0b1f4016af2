"""Queries that read, decode and export records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamtally.jobs import export
from streamtally.operators.positions import get_committed_positions
from streamtally.operators.records import Subscription, decode_records, encode_messages
from streamtally.operators.seeking import to_positions
from streamtally.plans.defaults import DUMPED_PARTITIONS, GROUP, START_MS, TOPIC
from streamtally.plans.sql_terms import (
    PAYLOAD_BYTES_SQL,
    RECORD_LINE_SQL,
    read_as_group_sql,
    stored_start_offsets_sql,
)
from streamtally.schemas import POSITION_KEYS, RECORD_SCHEMA
from streamtally.sources.batches import BatchTable
from streamtally.sources.logs import FolderLog, open_topic_log
from streamtally.sources.offset_stores import (
    CellStore,
    filter_group_cells,
    group_commits,
)
from streamtally.sources.tables import read_table
from streamtally.workspace import new_scratch_path

EXPORTED_TOPICS = ("test", "notes", "lookups")

_CONTENT_COLUMNS = (*POSITION_KEYS, "msg_key", "msg_value")
_CONTENT_SQL = ", ".join(_CONTENT_COLUMNS)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records and decode them to strings, flagging those that are not valid UTF-8."""
    return decode_records(read_table(spark, data_dir, "wire_log"))


def payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate outbox messages and encode them as bytes, adding the payload size."""
    return encode_messages(read_table(spark, data_dir, "outbox"))


PAYLOAD_ENCODE_SQL = f"""
SELECT DISTINCT seq, topic, encode(msg_key) AS key_bytes, encode(msg_value) AS value_bytes,
    {PAYLOAD_BYTES_SQL} AS payload_bytes
FROM outbox
"""


def partition_scan(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    partitions: Sequence[int] = DUMPED_PARTITIONS,
) -> DataFrame:
    """Return all records in the given partitions of a topic."""
    return (
        Subscription([topic], partitions)
        .select(read_table(spark, data_dir, "topic_log"))
        .select(*_CONTENT_COLUMNS)
    )


PARTITION_SCAN_SQL = (
    f"SELECT {_CONTENT_SQL} FROM topic_log WHERE topic = '{TOPIC}' AND partition_no = 1"
)


def topic_tail(
    spark: SparkSession, data_dir: str, topic: str = TOPIC, start_ms: int = START_MS
) -> DataFrame:
    """Return the records a consumer would read if it subscribed at ``start_ms`` from the latest offsets."""
    log = open_topic_log(spark, data_dir)
    subscription = Subscription([topic])
    return subscription.select(log.read(log.tail(subscription, start_ms))).select(
        *_CONTENT_COLUMNS
    )


TOPIC_TAIL_SQL = (
    f"SELECT {_CONTENT_SQL} FROM {read_as_group_sql(TOPIC, None, START_MS)}"
)


def group_scan(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    group: str = GROUP,
    start_ms: int = START_MS,
) -> DataFrame:
    """Return the records a group would read if it started at ``start_ms``, without committing offsets."""
    log = open_topic_log(spark, data_dir)
    subscription = Subscription([topic])
    commits = group_commits(
        read_table(spark, data_dir, "group_commits"), group, subscription
    )
    committed_offsets = to_positions(get_committed_positions(commits))
    start_offsets = committed_offsets | log.tail(
        subscription, start_ms, known=committed_offsets
    )
    return subscription.select(log.read(start_offsets)).select(*_CONTENT_COLUMNS)


GROUP_SCAN_SQL = (
    f"SELECT {_CONTENT_SQL} FROM {read_as_group_sql(TOPIC, GROUP, START_MS)}"
)


def resume_scan(
    spark: SparkSession,
    data_dir: str,
    group: str = GROUP,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a group's unconsumed records from all topics, commit its offsets, and return the records."""
    output_dir = output_dir or new_scratch_path(spark, "resume-scan")
    cells = filter_group_cells(
        read_table(spark, data_dir, "offset_cells"), group, Subscription()
    )
    consumed = export.consume_new(
        open_topic_log(spark, data_dir).settled(),
        group,
        CellStore.copy_of(cells, f"{output_dir}/offsets", exist_ok=True),
        read_table(spark, data_dir, "group_commits"),
        BatchTable(spark, f"{output_dir}/records", RECORD_SCHEMA),
    )
    return consumed.select(*_CONTENT_COLUMNS)


RESUME_SCAN_SQL = f"""
SELECT {_CONTENT_SQL} FROM topic_log JOIN {stored_start_offsets_sql(GROUP)} USING (topic, partition_no)
WHERE log_offset >= coalesce(next_offset, start_offset)
"""


def topic_export(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = EXPORTED_TOPICS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the given topics to Parquet, partitioned by topic and partition, and read the result back."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    target_log = FolderLog(spark, output_dir)
    export.export_topics(
        open_topic_log(spark, data_dir).settled(), Subscription(topics), target_log
    )
    return target_log.read().select(*_CONTENT_COLUMNS, "ts_ms")


TOPIC_EXPORT_SQL = (
    f"SELECT {_CONTENT_SQL}, ts_ms FROM topic_log WHERE topic IN {EXPORTED_TOPICS}"
)


def record_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entire log as text, sorted by offset within each partition, and return the lines."""
    output_dir = output_dir or new_scratch_path(spark, "dump")
    return export.dump_records(read_table(spark, data_dir, "topic_log"), output_dir)


RECORD_DUMP_SQL = (
    f"SELECT topic, partition_no, log_offset, {RECORD_LINE_SQL} AS line FROM topic_log"
)
