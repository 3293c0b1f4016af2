"""Consumer group positions: the next offset that each group will read in each partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, max_by

from streamtally.operators.cells import CELL_KEY_COLUMNS, positions_to_cells
from streamtally.operators.offsets import with_record_count
from streamtally.operators.ordered import last_row_per_group
from streamtally.schemas import PARTITION_KEYS, READER_KEYS
from streamtally.workspace import materialize


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the commit with the highest ``commit_id`` per group and partition, including tombstones."""
    return commits.groupBy(*READER_KEYS).agg(
        max_by("next_offset", "commit_id").alias("next_offset"),
        F.max("commit_id").alias("commit_id"),
        max_by("commit_ms", "commit_id").alias("commit_ms"),
    )


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return the current committed positions, excluding those whose latest commit is a tombstone."""
    return get_latest_commits(commits).filter(col("next_offset").isNotNull())


def merge_stored_and_committed(stored: DataFrame, committed: DataFrame) -> DataFrame:
    """Full outer join stored and committed positions. The stored offset takes precedence for ``next_offset``."""
    return (
        stored.select(*READER_KEYS, col("next_offset").alias("cell_offset"))
        .join(
            committed.select(*READER_KEYS, col("next_offset").alias("commit_offset")),
            list(READER_KEYS),
            "full",
        )
        .withColumn("next_offset", coalesce("cell_offset", "commit_offset"))
    )


def find_missing_cells(commits: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the committed positions as cells, excluding cells that already have any stored version.

    Separators inside names can map two positions to the same cell key; the latest commit is kept.
    """
    candidate_cells = last_row_per_group(
        positions_to_cells(get_committed_positions(commits), "commit_id"),
        CELL_KEY_COLUMNS,
        ["commit_id"],
    )
    existing_keys = cells.select(*CELL_KEY_COLUMNS).distinct()
    return candidate_cells.join(
        existing_keys, list(CELL_KEY_COLUMNS), "left_anti"
    ).drop("commit_id")


def plan_rewind(
    positions: DataFrame, records: DataFrame, timestamp_ms: int
) -> DataFrame:
    """Compute the offset resets needed to replay all records from ``timestamp_ms``. Positions never move forward."""
    target_offsets = (
        records.filter(col("ts_ms") >= timestamp_ms)
        .groupBy(*PARTITION_KEYS)
        .agg(F.min("log_offset").alias("target"))
    )
    replay_ranges = positions.join(target_offsets, list(PARTITION_KEYS), "left").select(
        *READER_KEYS,
        least("next_offset", "target").alias("from_offset"),
        col("next_offset").alias("until_offset"),
    )
    return with_record_count(materialize(replay_ranges), records).select(
        *READER_KEYS,
        col("until_offset").alias("old_offset"),
        col("from_offset").alias("new_offset"),
        col("record_count").alias("replay_records"),
    )
