"""Queries that derive a new log from the stored one by repartitioning, mirroring or applying retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.jobs import rewrite
from streamtally.operators.positions import get_committed_positions
from streamtally.plans.defaults import TOPIC
from streamtally.plans.sql_terms import (
    COMMITTED_POSITIONS_SQL,
    log_aggregate_sql,
    same_partition_sql,
)
from streamtally.sources.logs import FolderLog, open_topic_log
from streamtally.sources.offset_stores import CommitStore
from streamtally.sources.tables import read_table
from streamtally.workspace import new_scratch_path


def topic_repartition(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    partition_count: int = 64,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite a topic with more partitions, and return each record with its old and new partition and offset."""
    output_dir = output_dir or new_scratch_path(spark, "repartitioned")
    records = read_table(spark, data_dir, "topic_log")
    return rewrite.repartition_topic(
        records, topic, partition_count, output_dir
    ).select(
        col("source_partition").alias("partition_no"),
        col("source_offset").alias("log_offset"),
        "msg_key",
        "msg_value",
        col("partition_no").alias("new_partition"),
        col("log_offset").alias("new_offset"),
    )


def topic_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror the log with contiguous offsets, and return each group's translated offsets in the mirror."""
    output_dir = output_dir or new_scratch_path(spark, "mirror")
    return rewrite.mirror_log(
        open_topic_log(spark, data_dir).settled(),
        get_committed_positions(read_table(spark, data_dir, "group_commits")),
        FolderLog(spark, f"{output_dir}/log"),
        CommitStore(spark, f"{output_dir}/ledger"),
    )


TOPIC_MIRROR_SQL = f"""
SELECT topic, group_id, partition_no, next_offset,
    {log_aggregate_sql("count(*)", "p", "l.log_offset < next_offset")} AS mirror_offset
FROM {COMMITTED_POSITIONS_SQL} p
"""


def log_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the log without expired records, and count the dropped records and the groups that had not consumed them."""
    output_dir = output_dir or new_scratch_path(spark, "trimmed")
    return rewrite.apply_log_retention(
        open_topic_log(spark, data_dir).settled(),
        read_table(spark, data_dir, "topics"),
        get_committed_positions(read_table(spark, data_dir, "group_commits")),
        FolderLog(spark, output_dir),
    )


LOG_RETENTION_SQL = f"""
WITH starts AS (
    SELECT topic, partition_no, coalesce(
        min(log_offset) FILTER (retention_ms IS NULL OR (SELECT max(ts_ms) FROM topic_log) - ts_ms <= retention_ms),
        max(log_offset) + 1) AS start_offset
    FROM topic_log LEFT JOIN topics USING (topic) GROUP BY topic, partition_no),
trimmed AS (
    SELECT topic, partition_no, start_offset, count(*) FILTER (log_offset < start_offset) AS dropped_records,
        count(*) FILTER (log_offset >= start_offset) AS kept_records,
        max(log_offset) FILTER (log_offset < start_offset) AS last_dropped
    FROM topic_log JOIN starts USING (topic, partition_no) GROUP BY ALL)
SELECT * EXCLUDE (last_dropped),
    (SELECT count(*) FROM {COMMITTED_POSITIONS_SQL} p
     WHERE {same_partition_sql("p", "t")} AND next_offset <= last_dropped) AS overtaken_groups
FROM trimmed t
"""
