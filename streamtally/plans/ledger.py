"""Queries that load, validate and update consumer group offsets."""

from pyspark.sql import DataFrame, SparkSession

from streamtally.jobs import ledger
from streamtally.operators import cells
from streamtally.plans.defaults import GROUP, START_MS
from streamtally.plans.sql_terms import (
    COMMITTED_POSITIONS_SQL,
    CURRENT_CELLS_SQL,
    PARSED_CELLS_SQL,
    PARTITION_BOUNDS_SQL,
    MALFORMED_ROW_KEYS_SQL,
    STORED_POSITIONS_SQL,
    parse_integer_sql,
    log_aggregate_sql,
)
from streamtally.sources.batches import save_result
from streamtally.sources.offset_stores import CellStore, CommitStore
from streamtally.sources.tables import read_table
from streamtally.workspace import new_scratch_path


def offsets_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the string cells into a typed ledger of current offsets, quarantining malformed rows."""
    output_dir = output_dir or new_scratch_path(spark, "ledger")
    return ledger.load_ledger(read_table(spark, data_dir, "offset_cells"), output_dir)


OFFSETS_LOAD_SQL = f"SELECT * FROM {STORED_POSITIONS_SQL}"


def offsets_commit(
    spark: SparkSession,
    data_dir: str,
    group: str = GROUP,
    output_dir: str | None = None,
) -> DataFrame:
    """Commit the log end offsets for a group to a copy of the cell store, and return the store's latest cells."""
    output_dir = output_dir or new_scratch_path(spark, "cells")
    store = CellStore.copy_of(
        read_table(spark, data_dir, "offset_cells"), output_dir, exist_ok=True
    )
    ledger.commit_end_offsets(read_table(spark, data_dir, "topic_log"), group, store)
    return cells.get_latest_cells(store.history()).drop("cell_version")


OFFSETS_COMMIT_SQL = f"""
WITH written AS (
    SELECT topic || ':{GROUP}' AS row_key, 'offset' AS cell_family, partition_no::VARCHAR AS qualifier,
        end_offset::VARCHAR AS cell_value
    FROM {PARTITION_BOUNDS_SQL})
SELECT row_key, cell_family, qualifier, coalesce(written.cell_value, held.cell_value) AS cell_value
FROM {CURRENT_CELLS_SQL} held FULL JOIN written USING (row_key, cell_family, qualifier)
"""


def starting_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's stored offsets as ``startingOffsets`` JSON for Spark's Kafka source."""
    return cells.build_starting_offsets(
        read_table(spark, data_dir, "offset_cells"),
        read_table(spark, data_dir, "topics"),
    )


STARTING_OFFSETS_SQL = f"""
WITH readers AS (
    SELECT DISTINCT row_key, topic, substr(row_key, strpos(row_key, ':') + 1) AS group_id, partition_count
    FROM offset_cells JOIN topics ON topic = split_part(row_key, ':', 1) WHERE contains(row_key, ':')),
listed AS (
    SELECT row_key,
        string_agg('"' || partition_no || '":' || coalesce(next_offset, -2), ',' ORDER BY partition_no) AS entries
    FROM (SELECT *, unnest(range(partition_count)) AS partition_no FROM readers)
    LEFT JOIN {STORED_POSITIONS_SQL} USING (topic, group_id, partition_no) GROUP BY ALL)
SELECT topic, group_id,
    CASE WHEN row_key NOT IN {MALFORMED_ROW_KEYS_SQL}
        THEN '{{"' || topic || '":{{' || coalesce(entries, '') || '}}}}' END AS offsets_json
FROM readers LEFT JOIN listed USING (row_key)
"""


def offset_cells_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cells that would cause a consumer to fail, or that point outside the log, to a quarantine table."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    invalid_cells = cells.find_invalid_cells(
        read_table(spark, data_dir, "offset_cells"),
        read_table(spark, data_dir, "topics"),
        read_table(spark, data_dir, "topic_log"),
    )
    return save_result(invalid_cells, output_dir)


OFFSET_CELLS_VALIDATE_SQL = f"""
SELECT row_key, qualifier, cell_value,
    CASE WHEN group_id IS NULL THEN 'bad_row_key'
        WHEN partition_no IS NULL THEN 'bad_qualifier'
        WHEN next_offset IS NULL THEN 'bad_value'
        WHEN partition_count IS NULL THEN 'unknown_topic'
        WHEN partition_no NOT BETWEEN 0 AND partition_count - 1 THEN 'unknown_partition'
        WHEN next_offset < coalesce(start_offset, 0) THEN 'below_start'
        WHEN next_offset > coalesce(end_offset, 0) THEN 'beyond_end' END AS problem
FROM {PARSED_CELLS_SQL} LEFT JOIN topics USING (topic) LEFT JOIN {PARTITION_BOUNDS_SQL} USING (topic, partition_no)
WHERE problem IS NOT NULL
"""


def offsets_migrate_to_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the cell store with the committed offsets it is missing, and return the inserted cells."""
    output_dir = output_dir or new_scratch_path(spark, "cells")
    store = CellStore.copy_of(
        read_table(spark, data_dir, "offset_cells"), output_dir, exist_ok=True
    )
    return ledger.migrate_commits(read_table(spark, data_dir, "group_commits"), store)


OFFSETS_MIGRATE_TO_CELLS_SQL = f"""
SELECT row_key, cell_family, qualifier, arg_max(next_offset, commit_id)::VARCHAR AS cell_value
FROM (
    SELECT *, topic || ':' || group_id AS row_key, 'offset' AS cell_family, partition_no::VARCHAR AS qualifier
    FROM {COMMITTED_POSITIONS_SQL})
ANTI JOIN offset_cells USING (row_key, cell_family, qualifier) GROUP BY ALL
"""


def ledger_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge stored and committed offsets into one ledger, keeping both values so that mismatches are visible."""
    output_dir = output_dir or new_scratch_path(spark, "ledger")
    return ledger.merge_into_ledger(
        read_table(spark, data_dir, "offset_cells"),
        read_table(spark, data_dir, "group_commits"),
        output_dir,
    )


LEDGER_MERGE_SQL = f"""
SELECT topic, group_id, partition_no, s.next_offset AS cell_offset, c.next_offset AS commit_offset,
    coalesce(s.next_offset, c.next_offset) AS next_offset
FROM {STORED_POSITIONS_SQL} s FULL JOIN {COMMITTED_POSITIONS_SQL} c USING (topic, group_id, partition_no)
"""


def offsets_rewind_to_time(
    spark: SparkSession,
    data_dir: str,
    timestamp_ms: int = START_MS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewind every group to a timestamp in a copy of the commit store, and report how many records each will replay."""
    output_dir = output_dir or new_scratch_path(spark, "commits")
    store = CommitStore.copy_of(
        read_table(spark, data_dir, "group_commits"), output_dir, exist_ok=True
    )
    return ledger.rewind_groups(
        store, read_table(spark, data_dir, "topic_log"), timestamp_ms
    )


OFFSETS_REWIND_TO_TIME_SQL = f"""
SELECT *, {log_aggregate_sql("count(*)", "m", "l.log_offset >= new_offset AND l.log_offset < old_offset")} AS replay_records
FROM (
    SELECT topic, group_id, partition_no, next_offset AS old_offset,
        least(next_offset, {log_aggregate_sql("min(l.log_offset)", "p", f"l.ts_ms >= {START_MS}")}) AS new_offset
    FROM {COMMITTED_POSITIONS_SQL} p) m
"""


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that moved a stored offset backwards, causing records to be reprocessed."""
    return cells.find_rewinds(read_table(spark, data_dir, "offset_cells"))


OFFSET_REWINDS_SQL = f"""
SELECT row_key, qualifier, cell_version,
    lag(new_offset) OVER (PARTITION BY row_key, qualifier ORDER BY cell_version) AS old_offset, new_offset
FROM (SELECT *, {parse_integer_sql("cell_value", "BIGINT")} AS new_offset FROM offset_cells WHERE cell_family = 'offset')
WHERE new_offset IS NOT NULL QUALIFY new_offset < old_offset
"""
