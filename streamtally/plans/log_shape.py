"""Queries that profile the distribution of log records across offsets, batches, partitions and keys."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import keys, offsets, pacing
from streamtally.plans.defaults import RESUMABLE_INTERVAL_S
from streamtally.plans.sql_terms import (
    PARTITION_BOUNDS_SQL,
    PAYLOAD_BYTES_SQL,
    batch_time_sql,
)
from streamtally.sources.tables import read_table
from streamtally.workspace import materialize


def offset_ranges(
    spark: SparkSession, data_dir: str, interval_s: int = RESUMABLE_INTERVAL_S
) -> DataFrame:
    """Return the offset range of each batch in each partition."""
    return offsets.compute_batch_ranges(
        read_table(spark, data_dir, "topic_log"), interval_s
    )


OFFSET_RANGES_SQL = f"""
SELECT topic, partition_no, {batch_time_sql("ts_ms", RESUMABLE_INTERVAL_S)} AS batch_ms,
    min(log_offset) AS from_offset, max(log_offset) + 1 AS until_offset, count(*) AS record_count
FROM topic_log GROUP BY ALL
"""


def rate_limited_batches(
    spark: SparkSession,
    data_dir: str,
    rate: int = pacing.DEFAULT_RATE,
    interval_s: int = RESUMABLE_INTERVAL_S,
) -> DataFrame:
    """Return the batches in which a rate-limited consumer would process the entire log."""
    records = read_table(spark, data_dir, "topic_log")
    bounds = materialize(offsets.partition_bounds(records))
    return pacing.split_backlog(
        records, bounds, pacing.offsets_per_batch(rate, interval_s)
    )


RATE_LIMITED_BATCHES_SQL = f"""
SELECT topic, partition_no, batch_no, start_offset + 50000 * batch_no AS from_offset,
    least(start_offset + 50000 * (batch_no + 1), end_offset) AS until_offset, count(*) AS record_count
FROM (
    SELECT *, (log_offset - start_offset) // 50000 AS batch_no
    FROM topic_log JOIN {PARTITION_BOUNDS_SQL} USING (topic, partition_no))
GROUP BY ALL
"""


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps within each partition, which consumers can safely skip."""
    return offsets.find_gaps(read_table(spark, data_dir, "topic_log"))


LOG_GAPS_SQL = """
SELECT topic, partition_no, lag(log_offset) OVER in_order + 1 AS from_offset, log_offset AS until_offset,
    lag(ts_ms) OVER in_order AS before_ms, ts_ms AS after_ms
FROM topic_log WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY from_offset < until_offset
"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's load relative to the topic mean, along with its most frequent key."""
    return keys.compute_partition_loads(
        read_table(spark, data_dir, "topic_log"), read_table(spark, data_dir, "topics")
    )


_KEY_COUNTS_SQL = """(
    SELECT topic, partition_no, msg_key, count(*) AS records FROM topic_log WHERE msg_key IS NOT NULL GROUP BY ALL)"""

PARTITION_SKEW_SQL = f"""
WITH partitions AS (
    SELECT topic, unnest(range(partition_count))::INTEGER AS partition_no FROM topics
    UNION SELECT topic, partition_no FROM topic_log),
loads AS (
    SELECT topic, partition_no, count(log_offset) AS record_count,
        sum({PAYLOAD_BYTES_SQL})::BIGINT AS payload_bytes, count(DISTINCT msg_key) AS key_count
    FROM partitions LEFT JOIN topic_log USING (topic, partition_no) GROUP BY ALL),
heaviest AS (
    SELECT * FROM {_KEY_COUNTS_SQL}
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY records DESC, msg_key) = 1)
SELECT loads.*, msg_key AS top_key, coalesce(records, 0) AS top_key_records,
    record_count / nullif(avg(record_count) OVER (PARTITION BY topic), 0) AS load_ratio
FROM loads LEFT JOIN heaviest USING (topic, partition_no)
"""


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that appear in more than one partition of a topic."""
    return keys.find_multi_partition_keys(read_table(spark, data_dir, "topic_log"))


SPLIT_KEYS_SQL = f"""
SELECT topic, msg_key, count(*) AS partitions_used, sum(records)::BIGINT AS record_count,
    first(partition_no ORDER BY records DESC, partition_no) AS main_partition,
    (sum(records) - max(records))::BIGINT AS stray_records
FROM {_KEY_COUNTS_SQL} GROUP BY ALL HAVING count(*) > 1
"""
