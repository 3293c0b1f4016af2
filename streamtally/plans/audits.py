"""Audits of the records that past runs processed, missed or processed more than once."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import journal
from streamtally.plans.defaults import AUDITED_GROUP
from streamtally.plans.sql_terms import (
    JOURNAL_JOIN_CONDITION_SQL,
    DISTINCT_JOURNAL_SQL,
    floor_time_sql,
    log_aggregate_sql,
    same_partition_sql,
    explode_words_sql,
)
from streamtally.sources.batches import save_result
from streamtally.sources.tables import read_table
from streamtally.workspace import new_scratch_path

_IN_RANGE_SQL = "l.log_offset >= from_offset AND l.log_offset < until_offset"

_AUDITED_CLAIMS_SQL = f"""(
    SELECT l.*, run_id, batch_ms, finished_ms FROM {DISTINCT_JOURNAL_SQL} j JOIN topic_log l ON {JOURNAL_JOIN_CONDITION_SQL}
    WHERE group_id = '{AUDITED_GROUP}')"""


def _read_journal_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "batch_journal"), read_table(
        spark, data_dir, "topic_log"
    )


def batch_replay_counts(
    spark: SparkSession,
    data_dir: str,
    group: str = AUDITED_GROUP,
    folder: str | None = None,
) -> DataFrame:
    """Replay every batch that a group planned and write the recomputed word counts to a table."""
    folder = folder or new_scratch_path(spark, "replay")
    return save_result(
        journal.replay_counts(*_read_journal_and_log(spark, data_dir), group), folder
    )


BATCH_REPLAY_COUNTS_SQL = f"""
SELECT run_id, batch_ms, word, count(*) AS cnt FROM {explode_words_sql(_AUDITED_CLAIMS_SQL)} GROUP BY ALL
"""


def lost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that each group lost because of crashes."""
    return journal.find_lost_ranges(*_read_journal_and_log(spark, data_dir))


LOST_RANGES_SQL = f"""
WITH edges AS (
    SELECT DISTINCT topic, group_id, partition_no, unnest([from_offset, until_offset]) AS edge FROM batch_journal),
judged AS (
    SELECT e.*, count(j.run_id) > 0 AND count(j.finished_ms) = 0 AS lost
    FROM edges e LEFT JOIN batch_journal j
        ON {same_partition_sql("e", "j")} AND e.group_id = j.group_id AND edge >= from_offset AND edge < until_offset
    GROUP BY ALL),
borders AS (
    SELECT * FROM judged
    QUALIFY lost <> lag(lost, 1, false) OVER (PARTITION BY topic, group_id, partition_no ORDER BY edge)),
ranges AS (
    SELECT topic, group_id, partition_no, edge AS from_offset,
        lead(edge) OVER (PARTITION BY topic, group_id, partition_no ORDER BY edge) AS until_offset
    FROM borders QUALIFY lost)
SELECT *, {log_aggregate_sql("count(*)", "r", _IN_RANGE_SQL)} AS record_count FROM ranges r
"""


def count_repair(
    spark: SparkSession,
    data_dir: str,
    group: str = AUDITED_GROUP,
    folder: str | None = None,
) -> DataFrame:
    """Write the corrections that make a group's word totals count every record in its planned batches exactly once."""
    folder = folder or new_scratch_path(spark, "corrections")
    corrections = journal.compute_count_corrections(
        *_read_journal_and_log(spark, data_dir), group
    )
    return save_result(corrections, folder)


COUNT_REPAIR_SQL = f"""
WITH claimed AS (
    SELECT topic, partition_no, log_offset, msg_value, count(finished_ms) AS times
    FROM {_AUDITED_CLAIMS_SQL} GROUP BY ALL)
SELECT topic, word, count(*) FILTER (times = 0) AS missed_cnt, sum(greatest(times - 1, 0))::BIGINT AS excess_cnt,
    sum(1 - times)::BIGINT AS correction
FROM {explode_words_sql("claimed")} WHERE times <> 1 GROUP BY ALL
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each group missed, processed exactly once, or processed more than once."""
    return journal.audit_delivery(*_read_journal_and_log(spark, data_dir))


DELIVERY_AUDIT_SQL = f"""
WITH bounds AS (
    SELECT topic, group_id, partition_no, min(from_offset) AS from_offset, max(until_offset) AS until_offset
    FROM batch_journal GROUP BY ALL),
judged AS (
    SELECT j.topic, group_id, j.partition_no, log_offset FROM bounds j LEFT JOIN topic_log l ON {JOURNAL_JOIN_CONDITION_SQL}),
processed AS (
    SELECT j.topic, group_id, j.partition_no, log_offset, count(finished_ms) AS times
    FROM {DISTINCT_JOURNAL_SQL} j JOIN topic_log l ON {JOURNAL_JOIN_CONDITION_SQL} GROUP BY ALL)
SELECT topic, group_id, partition_no, count(log_offset) FILTER (coalesce(times, 0) = 0) AS never_records,
    count(*) FILTER (times = 1) AS once_records, count(*) FILTER (times > 1) AS repeated_records
FROM judged LEFT JOIN processed USING (topic, group_id, partition_no, log_offset) GROUP BY ALL
"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past run: its total, unfinished and slow batches, maximum delay and record count."""
    return journal.summarize_runs(*_read_journal_and_log(spark, data_dir))


RUN_REPORT_SQL = f"""
SELECT run_id, group_id, topic, count(DISTINCT batch_ms) AS batch_count,
    count(DISTINCT batch_ms) FILTER (finished_ms IS NULL) AS unfinished_batches,
    count(DISTINCT batch_ms) FILTER (finished_ms - batch_ms > 1000 * interval_s::BIGINT) AS slow_batches,
    max(finished_ms - batch_ms) AS max_delay_ms,
    coalesce(sum(records) FILTER (finished_ms IS NOT NULL), 0)::BIGINT AS record_count
FROM (SELECT *, {log_aggregate_sql("count(*)", "j", _IN_RANGE_SQL)} AS records FROM {DISTINCT_JOURNAL_SQL} j) GROUP BY ALL
"""


def record_latency(
    spark: SparkSession, data_dir: str, group: str = AUDITED_GROUP
) -> DataFrame:
    """Return per-minute percentiles of the latency from a record's arrival until a group first processed it."""
    return journal.latency_by_minute(
        journal.compute_record_latencies(*_read_journal_and_log(spark, data_dir), group)
    )


RECORD_LATENCY_SQL = f"""
WITH latencies AS (
    SELECT topic, partition_no, log_offset, ts_ms, min(finished_ms - ts_ms) AS latency_ms
    FROM {_AUDITED_CLAIMS_SQL} WHERE finished_ms IS NOT NULL GROUP BY ALL),
minutes AS (
    SELECT topic, {floor_time_sql("ts_ms", 60000)} AS minute_ms, count(*) AS n,
        list(latency_ms ORDER BY latency_ms) AS ascending
    FROM latencies GROUP BY ALL)
SELECT topic, minute_ms, n AS record_count, ascending[(n + 1) // 2] AS p50_ms,
    ascending[(99 * n + 99) // 100] AS p99_ms, ascending[n] AS max_ms
FROM minutes
"""
