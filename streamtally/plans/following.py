"""End-to-end streaming jobs that consume the log, each running until it has caught up.

The word-count jobs write each batch's time and its ten most frequent words to the ``previews`` table in their
folder, and also pass them to the optional ``on_preview`` callback, such as ``print``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streamtally.operators.cells import get_latest_cells
from streamtally.operators.pacing import DEFAULT_RATE, DEFAULT_STEP_BATCHES
from streamtally.operators.records import Subscription
from streamtally.plans.defaults import (
    COUNT_INTERVAL_S,
    DUMPED_PARTITIONS,
    GROUP,
    RESUMABLE_INTERVAL_S,
    START_MS,
    STOP_MS,
    TOPIC,
)
from streamtally.plans.sql_terms import (
    PARTITION_BOUNDS_SQL,
    RECORD_LINE_SQL,
    batch_time_sql,
    read_as_group_sql,
    stored_start_offsets_sql,
    explode_words_sql,
)
from streamtally.schemas import RECORD_SCHEMA
from streamtally.sources.batches import BatchTable
from streamtally.sources.logs import open_topic_log
from streamtally.sources.offset_stores import (
    CellStore,
    CommitStore,
    filter_group_cells,
    group_commits,
)
from streamtally.sources.tables import read_table
from streamtally.streaming.catch_up import FETCH_SCHEMA, CatchUpJob
from streamtally.streaming.counting import (
    CountOutput,
    GroupCountJob,
    ResumableCountJob,
    PreviewCallback,
    TailCountJob,
)
from streamtally.streaming.readers import (
    COMMIT_OFFSETS,
    PartitionDump,
    LogCopyJob,
    BoundedLogCopyJob,
    init_group_at_tail,
)
from streamtally.workspace import new_scratch_path


def _create_commit_store(
    spark: SparkSession, data_dir: str, topic: str, group: str, folder: str
) -> CommitStore:
    """Create a job-local offset store seeded with the group's commits."""
    commits = group_commits(
        read_table(spark, data_dir, "group_commits"), group, Subscription([topic])
    )
    return CommitStore.copy_of(commits, f"{folder}/commits", exist_ok=True)


def _create_cell_store(
    spark: SparkSession, data_dir: str, topic: str, group: str, folder: str
) -> CellStore:
    """Create a job-local offset store seeded with the group's offset cells."""
    cells = filter_group_cells(
        read_table(spark, data_dir, "offset_cells"), group, Subscription([topic])
    )
    return CellStore.copy_of(cells, f"{folder}/offsets", exist_ok=True)


def stream_count_from_tail(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = (TOPIC,),
    interval_s: int = COUNT_INTERVAL_S,
    start_ms: int = START_MS,
    folder: str | None = None,
    on_preview: PreviewCallback | None = None,
) -> DataFrame:
    """Count and preview words per batch, starting from the latest offsets as of ``start_ms``."""
    folder = folder or new_scratch_path(spark, "tail-count")
    output = CountOutput(spark, folder, on_preview)
    TailCountJob(
        open_topic_log(spark, data_dir), topics, output, interval_s, start_ms
    ).drain()
    return output.counts.read()


STREAM_COUNT_FROM_TAIL_SQL = f"""
SELECT {batch_time_sql("ts_ms", COUNT_INTERVAL_S)} AS batch_ms, word, count(*) AS cnt
FROM {explode_words_sql(read_as_group_sql(TOPIC, None, START_MS))} GROUP BY ALL
"""


def stream_count_as_group(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    group: str = GROUP,
    interval_s: int = COUNT_INTERVAL_S,
    start_ms: int = START_MS,
    folder: str | None = None,
    on_preview: PreviewCallback | None = None,
) -> DataFrame:
    """Count and preview words per batch, starting from a group's committed offsets, and commit the new offsets."""
    folder = folder or new_scratch_path(spark, "group-count")
    output = CountOutput(spark, folder, on_preview)
    store = _create_commit_store(spark, data_dir, topic, group, folder)
    GroupCountJob(
        open_topic_log(spark, data_dir),
        [topic],
        group,
        store,
        output,
        interval_s,
        start_ms,
    ).drain()
    return output.counts.read()


STREAM_COUNT_AS_GROUP_SQL = f"""
SELECT {batch_time_sql(f"greatest(ts_ms, {START_MS})", COUNT_INTERVAL_S)} AS batch_ms, word, count(*) AS cnt
FROM {explode_words_sql(read_as_group_sql(TOPIC, GROUP, START_MS))} GROUP BY ALL
"""


def stream_count_resumable(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    group: str = GROUP,
    interval_s: int = RESUMABLE_INTERVAL_S,
    rate: int = DEFAULT_RATE,
    start_ms: int = START_MS,
    folder: str | None = None,
    on_preview: PreviewCallback | None = None,
    step_batches: int = DEFAULT_STEP_BATCHES,
) -> DataFrame:
    """Count and preview words per rate-limited batch, resuming from a group's stored offsets and saving new ones."""
    folder = folder or new_scratch_path(spark, "resumable-count")
    output = CountOutput(spark, folder, on_preview)
    log = open_topic_log(spark, data_dir)
    store = _create_cell_store(spark, data_dir, topic, group, folder)
    commits = read_table(spark, data_dir, "group_commits")
    ResumableCountJob(
        log,
        [topic],
        group,
        store,
        output,
        interval_s,
        rate,
        start_ms,
        commits,
        step_batches=step_batches,
    ).drain()
    return output.counts.read()


STREAM_COUNT_RESUMABLE_SQL = f"""
WITH RECURSIVE starts AS (
    SELECT topic, partition_no, end_offset, greatest(next_offset, start_offset) AS next_offset
    FROM {stored_start_offsets_sql(GROUP)} WHERE topic = '{TOPIC}'),
arrivals AS MATERIALIZED (
    SELECT partition_no, {batch_time_sql(f"greatest(ts_ms, {START_MS})", 5)} AS due_ms, max(log_offset) + 1 AS arrived
    FROM topic_log WHERE topic = '{TOPIC}' GROUP BY ALL),
batches AS (
    SELECT topic, partition_no, end_offset, {START_MS} AS batch_ms, next_offset AS readable,
        next_offset AS from_offset, next_offset AS until_offset
    FROM starts
    UNION ALL
    SELECT topic, b.partition_no, end_offset, batch_ms + 5000, greatest(readable, arrived),
        until_offset, least(until_offset + 50000, greatest(readable, arrived))
    FROM batches b LEFT JOIN arrivals a ON a.partition_no = b.partition_no AND due_ms = batch_ms + 5000
    WHERE until_offset < end_offset),
taken AS (
    SELECT batch_ms, msg_value FROM batches JOIN topic_log USING (topic, partition_no)
    WHERE log_offset >= from_offset AND log_offset < until_offset)
SELECT batch_ms, word, count(*) AS cnt FROM {explode_words_sql("taken")} GROUP BY ALL
"""


def stream_partition_dump(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    partitions: Sequence[int] = DUMPED_PARTITIONS,
    group: str = GROUP,
    start_ms: int = START_MS,
    folder: str | None = None,
    step_offsets: int = COMMIT_OFFSETS,
) -> DataFrame:
    """Write the records of the assigned partitions as text lines while committing offsets, and return the lines."""
    folder = folder or new_scratch_path(spark, "partition-dump")
    store = _create_commit_store(spark, data_dir, topic, group, folder)
    log = open_topic_log(spark, data_dir)
    job = PartitionDump(
        log,
        topic,
        partitions,
        group,
        store,
        folder,
        start_ms,
        step_offsets=step_offsets,
    )
    job.drain()
    return job.lines.read().select("log_offset", "line")


STREAM_PARTITION_DUMP_SQL = f"""
SELECT log_offset, {RECORD_LINE_SQL} AS line FROM {read_as_group_sql(TOPIC, GROUP, START_MS)} WHERE partition_no = 1
"""


def stream_offsets(
    spark: SparkSession, data_dir: str, group: str = "fresh", folder: str | None = None
) -> DataFrame:
    """Copy all topics to a table as a new consumer group, and return the latest offset cells it saved."""
    folder = folder or new_scratch_path(spark, "relay")
    store = CellStore(spark, f"{folder}/offsets")
    output = BatchTable(spark, f"{folder}/records", RECORD_SCHEMA)
    LogCopyJob(
        open_topic_log(spark, data_dir), Subscription(), group, store, output
    ).drain()
    return get_latest_cells(store.history()).drop("cell_version")


STREAM_OFFSETS_SQL = f"""
SELECT topic || ':fresh' AS row_key, 'offset' AS cell_family, partition_no::VARCHAR AS qualifier,
    end_offset::VARCHAR AS cell_value
FROM {PARTITION_BOUNDS_SQL}
"""


def stream_catch_up(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    group: str = GROUP,
    interval_s: int = RESUMABLE_INTERVAL_S,
    rate: int = DEFAULT_RATE,
    step_batches: int = DEFAULT_STEP_BATCHES,
    folder: str | None = None,
) -> DataFrame:
    """Copy a group's backlog in rate-limited batches while saving its offsets, and return the batch journal."""
    folder = folder or new_scratch_path(spark, "catch-up")
    log = open_topic_log(spark, data_dir)
    store = _create_cell_store(spark, data_dir, topic, group, folder)
    output = BatchTable(spark, f"{folder}/records", RECORD_SCHEMA)
    journal = BatchTable(spark, f"{folder}/journal", FETCH_SCHEMA)
    commits = read_table(spark, data_dir, "group_commits")
    CatchUpJob(
        log,
        topic,
        group,
        store,
        output,
        journal,
        interval_s,
        rate,
        commits,
        step_batches,
    ).drain()
    return journal.read()


CATCH_UP_JOURNAL_SQL = f"""
WITH starts AS (
    SELECT *, greatest(next_offset, start_offset) AS origin FROM {stored_start_offsets_sql(GROUP)} WHERE topic = '{TOPIC}'),
batches AS (SELECT *, unnest(range(origin, end_offset, 50000)) AS from_offset FROM starts)
SELECT (from_offset - origin) // 50000 AS batch_no, b.partition_no, from_offset,
    least(from_offset + 50000, end_offset) AS until_offset, count(log_offset) AS record_count,
    CASE WHEN from_offset = origin THEN coalesce(origin - next_offset, 0) ELSE 0 END AS expired_offsets
FROM batches b LEFT JOIN topic_log r
    ON r.topic = b.topic AND r.partition_no = b.partition_no AND log_offset - from_offset BETWEEN 0 AND 49999
GROUP BY ALL
"""


def stream_group_rejoin(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    group: str = "fresh",
    start_ms: int = START_MS,
    stop_ms: int = STOP_MS,
) -> DataFrame:
    """Start a new group at the latest offsets, stop and restart it, and return its offsets and record count per run."""
    folder = new_scratch_path(spark, "rejoin")
    log = open_topic_log(spark, data_dir)
    subscription = Subscription([topic])
    store = CommitStore(spark, f"{folder}/commits")
    output = BatchTable(spark, f"{folder}/records", RECORD_SCHEMA)

    def take_snapshot(phase: str) -> DataFrame:
        """Return the current committed offsets and written records, labelled with ``phase``."""
        offsets = store.positions(group, subscription).select(
            "partition_no", "next_offset", lit(0).alias("records")
        )
        written = output.read().select("partition_no", lit(1).alias("records"))
        return offsets.unionByName(written, allowMissingColumns=True).withColumn(
            "moment", lit(phase)
        )

    init_group_at_tail(
        log, subscription, group, store, read_table(spark, data_dir, "topics"), start_ms
    )
    join_snapshot = take_snapshot("join")
    BoundedLogCopyJob(log, subscription, group, store, output, stop_ms).drain()
    stop_snapshot = take_snapshot("stop")
    LogCopyJob(log, subscription, group, store, output).drain()
    snapshots = join_snapshot.union(stop_snapshot).union(take_snapshot("next"))
    pivoted = snapshots.groupBy("partition_no").pivot(
        "moment", ["join", "stop", "next"]
    )
    totals = pivoted.agg(
        F.max("next_offset").alias("offset"), F.sum("records").alias("records")
    ).fillna(0)
    return totals.select(
        "partition_no",
        "join_offset",
        "stop_offset",
        "next_offset",
        col("stop_records").alias("first_run_records"),
        (col("next_records") - col("stop_records")).alias("second_run_records"),
    )


STREAM_GROUP_REJOIN_SQL = f"""
WITH records AS (
    SELECT partition_no, log_offset, ts_ms FROM topic_log WHERE topic = '{TOPIC}'
    UNION ALL SELECT unnest(range(partition_count))::INTEGER, NULL, NULL FROM topics WHERE topic = '{TOPIC}'),
ends AS (
    SELECT partition_no, coalesce(max(log_offset + 1) FILTER (ts_ms < {START_MS}), 0) AS join_offset,
        coalesce(max(log_offset + 1) FILTER (ts_ms < {STOP_MS}), 0) AS stop_offset,
        coalesce(max(log_offset + 1), 0) AS next_offset
    FROM records GROUP BY ALL)
SELECT ends.*, count(*) FILTER (log_offset >= join_offset AND log_offset < stop_offset) AS first_run_records,
    count(*) FILTER (log_offset >= stop_offset) AS second_run_records
FROM ends JOIN records USING (partition_no) GROUP BY ALL
"""
