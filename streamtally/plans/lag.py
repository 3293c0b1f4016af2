"""Consumer group lag queries."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.functions.clock import MINUTE_MS
from streamtally.operators import lag
from streamtally.operators.positions import get_committed_positions
from streamtally.plans.sql_terms import COMMITTED_POSITIONS_SQL, log_aggregate_sql
from streamtally.sources.tables import read_table

STALL_THRESHOLD_MS = 5 * MINUTE_MS

_OFFSET_LAG_SQL = (
    "CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END"
)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset lag, unread record count and oldest unread arrival time per group and partition."""
    positions = get_committed_positions(read_table(spark, data_dir, "group_commits"))
    return lag.current_lag(positions, read_table(spark, data_dir, "topic_log"))


CONSUMER_LAG_SQL = f"""
SELECT topic, group_id, partition_no, next_offset, end_offset,
    {_OFFSET_LAG_SQL} AS offset_lag,
    {log_aggregate_sql("count(*)", "p", "l.log_offset >= next_offset")} AS unread_records,
    {log_aggregate_sql("min(l.ts_ms)", "p", "l.log_offset >= next_offset")} AS oldest_unread_ms
FROM (
    SELECT *, coalesce({log_aggregate_sql("max(l.log_offset) + 1", "c")}, 0) AS end_offset FROM {COMMITTED_POSITIONS_SQL} c) p
"""


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag at every commit, measured against the log end offset as of the commit time."""
    return lag.lag_at_commits(
        read_table(spark, data_dir, "group_commits"),
        read_table(spark, data_dir, "topic_log"),
    )


LAG_HISTORY_SQL = f"""
SELECT DISTINCT commit_id, topic, group_id, partition_no, commit_ms, end_offset,
    {_OFFSET_LAG_SQL} AS offset_lag
FROM (
    SELECT *, {log_aggregate_sql("max(l.log_offset) + 1", "c", "l.ts_ms <= c.commit_ms")} AS end_offset
    FROM group_commits c WHERE next_offset IS NOT NULL)
"""


def stalled_readers(
    spark: SparkSession, data_dir: str, threshold_ms: int = STALL_THRESHOLD_MS
) -> DataFrame:
    """Find periods of at least ``threshold_ms`` in which a consumer recommitted one offset despite unread records."""
    commits = read_table(spark, data_dir, "group_commits")
    return lag.find_stalls(
        commits, read_table(spark, data_dir, "topic_log"), threshold_ms
    )


STALLED_READERS_SQL = f"""
WITH marked AS (
    SELECT *, next_offset IS DISTINCT FROM
        lag(next_offset) OVER (PARTITION BY topic, group_id, partition_no ORDER BY commit_id) AS moved
    FROM (SELECT DISTINCT * FROM group_commits)),
numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY topic, group_id, partition_no ORDER BY commit_id) AS stretch
    FROM marked),
stretches AS (
    SELECT min(commit_id) AS first_commit_id, topic, group_id, partition_no, next_offset,
        min(commit_ms) AS from_ms, max(commit_ms) AS until_ms, count(*) AS commit_count
    FROM numbered WHERE next_offset IS NOT NULL GROUP BY topic, group_id, partition_no, next_offset, stretch)
SELECT * FROM stretches s
WHERE until_ms - from_ms >= {STALL_THRESHOLD_MS}
    AND {log_aggregate_sql("count(*)", "s", "l.log_offset >= next_offset AND l.ts_ms <= from_ms")} > 0
"""
