"""Current and historical consumer lag, and stall detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from streamtally.operators.neighbours import find_runs
from streamtally.operators.offsets import (
    aggregate_unread_records,
    partition_bounds,
    with_end_offset_at,
)
from streamtally.operators.ordered import max_aggregate, min_aggregate, total
from streamtally.schemas import PARTITION_KEYS, READER_KEYS


def _offset_lag() -> Column:
    end_offset = col("end_offset")
    return (end_offset - least(end_offset, col("next_offset"))).alias("offset_lag")


def current_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return each consumer position's lag in offsets and records, and the arrival time of its oldest unread record."""
    unread_stats = aggregate_unread_records(
        positions.select(*READER_KEYS, "next_offset"),
        records,
        unread_records=total(lit(1)),
        oldest_unread_ms=min_aggregate(col("ts_ms")),
    )
    return (
        unread_stats.join(partition_bounds(records), list(PARTITION_KEYS), "left")
        .fillna(0, ["end_offset", "unread_records"])
        .select(
            *READER_KEYS,
            "next_offset",
            "end_offset",
            _offset_lag(),
            "unread_records",
            "oldest_unread_ms"
        )
    )


def lag_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each commit's offset lag as of ``commit_ms``. The lag is null if no record had arrived yet."""
    valid_commits = commits.filter(col("next_offset").isNotNull()).distinct()
    return with_end_offset_at(valid_commits, records, col("commit_ms")).select(
        "commit_id", *READER_KEYS, "commit_ms", "end_offset", _offset_lag()
    )


def find_stalls(
    commits: DataFrame, records: DataFrame, min_duration_ms: int
) -> DataFrame:
    """Find periods of at least ``min_duration_ms`` in which a consumer recommitted one offset despite a backlog."""
    stall_candidates = find_runs(
        commits.distinct(),
        READER_KEYS,
        order="commit_id",
        value="next_offset",
        wanted=col("next_offset").isNotNull()
        & (col("until_ms") - col("from_ms") >= min_duration_ms),
        from_ms=min_aggregate(col("commit_ms")),
        until_ms=max_aggregate(col("commit_ms")),
        commit_count=total(lit(1)),
    )
    return (
        aggregate_unread_records(
            stall_candidates, records, oldest_unread_ms=min_aggregate(col("ts_ms"))
        )
        .filter(col("oldest_unread_ms") <= col("from_ms"))
        .withColumnRenamed("commit_id", "first_commit_id")
        .select(
            "first_commit_id",
            *READER_KEYS,
            "next_offset",
            "from_ms",
            "until_ms",
            "commit_count"
        )
    )
