"""Test starting offsets, output and crash recovery for streaming jobs that consume a log."""

import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streamtally.operators.counting import add_counts
from streamtally.operators.pacing import PACING_STATE_SCHEMA, RateLimitedSchedule
from streamtally.operators.records import Subscription
from streamtally.plans.following import CATCH_UP_JOURNAL_SQL, stream_catch_up
from streamtally.schemas import CELL_SCHEMA, COMMIT_SCHEMA, RECORD_SCHEMA, TOPIC_SCHEMA
from streamtally.sources.batches import BatchTable
from streamtally.sources.logs import FolderLog, log_writer
from streamtally.sources.offset_stores import (
    CellStore,
    CommitStore,
    MalformedOffsetsError,
)
from streamtally.streaming.catch_up import FETCH_SCHEMA, CatchUpJob
from streamtally.streaming.counting import (
    CountOutput,
    GroupCountJob,
    ResumableCountJob,
    TailCountJob,
)
from streamtally.streaming.readers import PartitionDump, LogCopyJob, init_group_at_tail
from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    inject_failure_after,
    create_dataframe,
    get_physical_plan,
    record,
    records,
    collect_sorted_rows,
    count_by_key,
)

BATCH_HEADER_SEPARATOR = "-" * 43


@pytest.fixture
def feed(spark, folder):
    return FileStreamSource(spark, f"{folder}/log")


@pytest.fixture
def log(spark, feed):
    return FolderLog(spark, feed.path, files_per_batch=1)


def totals(output):
    return dict(collect_sorted_rows(add_counts(output.counts.read().drop("batch_ms"))))


def test_counts_are_computed_and_previewed_per_batch(spark, feed, log, folder):
    feed.add([record(0, "three one one one two two two", ts=1)])
    feed.add([record(1, "one two", ts=6_000)])
    previews = []
    output = CountOutput(spark, folder, previews.append)
    TailCountJob(log, ["t"], output, start_ms=0).drain()
    assert collect_sorted_rows(output.counts.read()) == [
        (6_000, "one", 3),
        (6_000, "three", 1),
        (6_000, "two", 3),
        (12_000, "one", 1),
        (12_000, "two", 1),
    ]
    assert previews == [
        f"{BATCH_HEADER_SEPARATOR}\nTime: 6000 ms\n{BATCH_HEADER_SEPARATOR}\n(one,3)\n(two,3)\n(three,1)\n",
        f"{BATCH_HEADER_SEPARATOR}\nTime: 12000 ms\n{BATCH_HEADER_SEPARATOR}\n(one,1)\n(two,1)\n",
    ]


def test_preview_shows_top_ten_words_of_batch_spanning_two_files(
    spark, feed, log, folder
):
    feed.add([record(offset, f"hello{offset}") for offset in range(100)])
    feed.add([record(100, "hello99")])
    output = CountOutput(spark, folder)
    TailCountJob(log, ["t"], output, start_ms=0).drain()
    ((preview,),) = collect_sorted_rows(output.previews.read(), "preview")
    assert preview.splitlines()[3:5] == ["(hello99,2)", "(hello0,1)"]
    assert len(preview.splitlines()[3:]) == 10
    assert output.counts.read().count() == 100


def test_tail_job_skips_backlog_on_every_start(spark, feed, folder):
    log = FolderLog(spark, feed.path)
    output = CountOutput(spark, folder)
    feed.add(
        [
            record(0, "overtaken", ts=150),
            record(1, "backlog", ts=99),
            record(2, "first", ts=100),
        ]
    )
    TailCountJob(log, ["t"], output, start_ms=100).drain()
    TailCountJob(log, ["t"], output, start_ms=100).drain()
    feed.add(
        [
            record(3, "missed", ts=500),
            record(4, "second", ts=9_000),
            record(0, "foreign", ts=9_000, topic="u"),
        ]
    )
    TailCountJob(log, ["t"], output, start_ms=9_000).drain()
    assert totals(output) == {"first": 1, "second": 1}


def test_tail_job_rejects_start_that_would_recount_batches(spark, feed, log, folder):
    output = CountOutput(spark, folder)
    feed.add([record(0, "early", ts=100), record(1, "late", ts=700_000)])
    TailCountJob(log, ["t"], output, start_ms=0).drain()
    with pytest.raises(ValueError, match="already counts"):
        TailCountJob(log, ["t"], output, start_ms=600_000).drain()
    assert totals(output) == {"early": 1, "late": 1}


def test_eight_day_old_file_is_counted(spark, feed, folder):
    store = CellStore(spark, f"{folder}/cells")
    output = CountOutput(spark, folder)
    job = GroupCountJob(
        FolderLog(spark, feed.path),
        ["t"],
        "g",
        store,
        output,
        start_ms=0,
        checkpoint=f"{folder}/state",
    )
    feed.add([record(0, "new")])
    job.drain()
    feed.add([record(1, "restored")], days_old=8)
    job.drain()
    assert totals(output) == {"new": 1, "restored": 1}


def test_consumer_group_resumes_from_committed_or_initial_offsets(
    spark, feed, log, folder
):
    store = CommitStore.copy_of(
        create_dataframe(spark, COMMIT_SCHEMA, [(1, "t", "g", 0, 1, 0)]),
        f"{folder}/commits",
    )
    output = CountOutput(spark, folder)
    feed.add(
        [record(0, "read"), record(1, "backlog"), record(0, "skipped", partition=1)]
    )
    GroupCountJob(log, ["t"], "g", store, output, start_ms=6_000).drain()
    feed.add(
        [
            record(2, "meanwhile", ts=13_000),
            record(1, "meanwhile", ts=13_000, partition=1),
        ]
    )
    GroupCountJob(log, ["t"], "g", store, output, start_ms=60_000).drain()
    assert collect_sorted_rows(output.counts.read()) == [
        (12_000, "backlog", 1),
        (66_000, "meanwhile", 2),
    ]
    assert collect_sorted_rows(store.positions("g", Subscription())) == [
        ("t", 0, 3),
        ("t", 1, 2),
    ]


@pytest.mark.parametrize("keeps_checkpoint", [True, False])
@pytest.mark.parametrize("crash", ["after_output", "after_offsets"])
def test_records_are_counted_exactly_once_after_crash(
    spark, feed, log, folder, crash, keeps_checkpoint
):
    def run_job(checkpoint, crash=None):
        output = CountOutput(spark, f"{folder}/output")
        store = CellStore(spark, f"{folder}/cells")
        if crash:
            inject_failure_after(
                *{
                    "after_output": (output, "write"),
                    "after_offsets": (store, "advance"),
                }[crash],
                calls=2,
            )
        GroupCountJob(
            log, ["t"], "g", store, output, start_ms=0, checkpoint=checkpoint
        ).drain()
        return output

    for offset, value in enumerate(["a b", "b c", "c d"]):
        feed.add([record(offset, value)])
    checkpoint = f"{folder}/checkpoint"
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_job(checkpoint, crash)
    output = run_job(checkpoint if keeps_checkpoint else None)
    assert totals(output) == {"a": 1, "b": 2, "c": 2, "d": 1}
    assert run_job(checkpoint=None).counts.folders() == output.counts.folders()


def simulate_batches(rows, current_offset, cap):
    """Yield (batch_ms, value) per record by simulating 5-second batches of at most `cap` offsets."""
    for batch_ms in itertools.count(5_000, 5_000):
        log_end_offset = max(
            (row["log_offset"] + 1 for row in rows if row["ts_ms"] < batch_ms),
            default=current_offset,
        )
        batch_end_offset = max(
            current_offset, min(current_offset + cap, log_end_offset)
        )
        yield from (
            (batch_ms, row["msg_value"])
            for row in rows
            if current_offset <= row["log_offset"] < batch_end_offset
        )
        current_offset = batch_end_offset
        if current_offset > rows[-1]["log_offset"]:
            return


def test_rate_limited_batches_are_stable_across_file_splits_and_crash_recovery(
    spark, feed, log, folder
):
    rng = random.Random(5)
    partitions = []
    for partition_no in range(3):
        offsets = itertools.accumulate(
            rng.choices([1, 2, 45], [12, 3, 1], k=60), initial=20
        )
        arrival_times = itertools.accumulate(
            rng.choices([0, 1_000, 40_000], [12, 5, 1], k=60), initial=-3_000
        )
        partitions.append(
            [
                record(o, f"{partition_no}/{o}", ts, partition_no)
                for o, ts in zip(offsets, arrival_times, strict=True)
            ]
        )
    for starts, ends in itertools.pairwise(
        [(0, 0, 0), (21, 30, 0), (40, 30, 9), (61, 61, 61)]
    ):
        feed.add(
            [
                row
                for rows, start, end in zip(partitions, starts, ends, strict=True)
                for row in rows[start:end]
            ]
        )
    CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("t:g", "offset", "0", "23", 1)]),
        f"{folder}/cells",
    )
    commits_df = create_dataframe(
        spark,
        COMMIT_SCHEMA,
        [(1, "t", "g", 0, 50, 0), (2, "t", "g", 1, 22, 0), (3, "t", "g", 2, 3, 0)],
    )

    def run_job(output):
        store = CellStore(spark, f"{folder}/cells")
        ResumableCountJob(
            log, ["t"], "g", store, output, rate=2, start_ms=0, commits=commits_df
        ).drain()
        return store

    failing_output = CountOutput(spark, folder)
    inject_failure_after(failing_output, "write", calls=3)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_job(failing_output)
    output = CountOutput(spark, folder)
    store = run_job(output)

    expected_batches = (
        simulate_batches(rows, start, cap=10)
        for rows, start in zip(partitions, [23, 22, 20], strict=True)
    )
    assert collect_sorted_rows(output.counts.read()) == count_by_key(
        itertools.chain(*expected_batches)
    )
    ends = [
        ("t", partition_no, rows[-1]["log_offset"] + 1)
        for partition_no, rows in enumerate(partitions)
    ]
    assert collect_sorted_rows(store.positions("g", Subscription())) == ends


def test_single_file_backlog_is_processed_in_steps_and_only_failed_step_is_replayed(
    spark, feed, log, folder
):
    ts_by_offset = {0: 0, 9: 0, 12: 0, 25: 90_000, 31: 30_000, 47: 21_000, 10**9: 0}
    feed.add(
        [
            record(offset, str(offset), ts)
            for offset, ts in reversed(ts_by_offset.items())
        ]
    )
    store = CellStore(spark, f"{folder}/cells")

    def run_job(output):
        ResumableCountJob(
            log, ["t"], "g", store, output, rate=2, start_ms=0, step_batches=2
        ).drain()
        return output

    def get_committed_offsets():
        return [
            int(value)
            for _, value in collect_sorted_rows(
                store.history(), "cell_version", "cell_value"
            )
        ]

    failing_output = CountOutput(spark, folder)
    previews = []
    inject_failure_after(failing_output, "write", calls=2)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_job(failing_output)
    assert get_committed_offsets() == [10, 13]
    output = run_job(CountOutput(spark, folder, previews.append))
    assert [preview.splitlines()[3] for preview in previews] == [
        f"({offset},1)" for offset in (25, 31, 47, 10**9)
    ]
    assert get_committed_offsets() == [10, 13, 30, 32, 48, 10**9 + 1]
    assert collect_sorted_rows(output.counts.read()) == sorted(
        (5_000 * (offset // 10 + 1), str(offset), 1) for offset in ts_by_offset
    )


@pytest.mark.parametrize("rate", [1, 1_000])
def test_rate_limit_holds_with_out_of_order_timestamps(spark, rate):
    rng = random.Random(rate)
    partitions = [
        [
            record(
                offset,
                f"{partition_no}/{offset}",
                400 * offset + rng.randint(-30_000, 30_000),
                partition_no,
            )
            for offset in sorted(rng.sample(range(400), 50))
        ]
        for partition_no in range(20)
    ]
    records_df = records(spark, itertools.chain(*partitions))
    schedule = RateLimitedSchedule(start_ms=0, interval_s=5, rate=rate)
    batched_df = schedule.assign(
        records_df,
        schedule.timetable(
            records_df, create_dataframe(spark, PACING_STATE_SCHEMA, [])
        ),
    )
    expected_batches = (
        simulate_batches(rows, rows[0]["log_offset"], schedule.cap)
        for rows in partitions
    )
    assert collect_sorted_rows(batched_df, "batch_ms", "msg_value") == sorted(
        itertools.chain(*expected_batches)
    )


def test_late_file_is_counted_without_rewinding_offsets(spark, feed, log, folder):
    feed.add([record(9, "high")])
    feed.add([record(3, "low")])
    store = CellStore(spark, f"{folder}/cells")
    output = CountOutput(spark, folder)
    ResumableCountJob(log, ["t"], "g", store, output, start_ms=0).drain()
    assert totals(output) == {"high": 1, "low": 1}
    assert collect_sorted_rows(store.positions("g", Subscription())) == [("t", 0, 10)]


def test_existing_output_survives_subscription_change_and_wrong_offset_store(
    spark, feed, log, folder
):
    feed.add([record(0), record(0, topic="u")])
    store = CellStore(spark, f"{folder}/cells")
    output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
    for topic in ("t", "u"):
        LogCopyJob(log, Subscription([topic]), "g", store, output).drain()
    with pytest.raises(ValueError, match="several batches ahead"):
        LogCopyJob(
            log, Subscription(), "g", CellStore(spark, f"{folder}/mistyped"), output
        ).drain()
    assert collect_sorted_rows(output.read(), "topic") == [("t",), ("u",)]


def test_malformed_offset_fails_job_before_reading(spark, feed, log, folder):
    feed.add([record(0)])
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("t:g", "offset", "0", "", 1)]),
        f"{folder}/cells",
    )
    output = CountOutput(spark, folder)
    with pytest.raises(MalformedOffsetsError):
        ResumableCountJob(log, ["t"], "g", store, output).drain()
    assert output.counts.folders() == []


def test_dump_job_tails_assigned_partition_and_resumes_after_restart(
    spark, feed, log, folder
):
    store = CommitStore(spark, f"{folder}/commits")
    job = PartitionDump(log, "t", [1], "g", store, folder, start_ms=10)
    feed.add(
        [
            record(0, "backlog", 0, 1),
            record(2, "b", 10, 1),
            record(1, None, 10, 1),
            record(5, "other", 10, 0),
        ]
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.positions("g", Subscription())) == [
            ("t", 1, 3)
        ]
        feed.add([record(3, "c", 11, 1, msg_key="k")])
        query.processAllAvailable()
    finally:
        query.stop()
    feed.add([record(4, "d", 12, 1)])
    PartitionDump(log, "t", [1], "g", store, folder, start_ms=99).drain()

    files = sorted(Path(folder, "text").rglob("*.txt"))
    assert "".join(map(Path.read_text, files)).splitlines() == [
        "offset = 1, key = null, value = null",
        "offset = 2, key = null, value = b",
        "offset = 3, key = k, value = c",
        "offset = 4, key = null, value = d",
    ]


def test_copy_job_copies_records_unchanged_from_initially_empty_log(spark, folder):
    log = FolderLog(spark, f"{folder}/log")
    log.append(records(spark, []))
    store = CellStore(spark, f"{folder}/cells")
    output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
    job = LogCopyJob(log, Subscription(), "g", store, output, interval_s=1)
    query = job.start()
    try:
        log.append(
            records(
                spark,
                [record(4, None, send_seq=8, created_ms=7), record(0, " ", topic="u")],
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    log.append(records(spark, [record(5, "")]))
    job.drain()
    assert collect_sorted_rows(output.read()) == collect_sorted_rows(log.read())
    assert collect_sorted_rows(store.positions("g", Subscription())) == [
        ("t", 0, 6),
        ("u", 0, 1),
    ]


def test_planning_prunes_payload_columns_and_steps_push_down_offset_filters(
    spark, feed, folder
):
    session, plans = spark.newSession(), {}
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    class PlanCapturingJob(PartitionDump):
        def steps(self, batch_df):
            plans["positions"] = get_physical_plan(batch_df.select("log_offset"))
            return super().steps(batch_df)

        def deliver(self, records, step, batch_no):
            plans[step.ends["t", 0]] = get_physical_plan(records)

    feed.add([record(0), record(7)])
    job = PlanCapturingJob(
        FolderLog(session, feed.path),
        "t",
        [0],
        "g",
        CommitStore(session, folder),
        folder,
        0,
        step_offsets=5,
    )
    assert "msg_value" not in job.source().columns
    job.drain()
    assert "FileScan" in plans["positions"] and "msg_value" not in plans["positions"]
    assert (
        "LessThan(log_offset,1)" in plans[1]
        and "GreaterThanOrEqual(log_offset,7)" in plans[8]
    )


def test_dump_job_commits_offsets_after_each_backlog_step(spark, feed, log, folder):
    feed.add([record(offset) for offset in (4, 0, 3, 1, 5)])
    store = CommitStore(spark, f"{folder}/commits")
    job = PartitionDump(log, "t", [0], "g", store, folder, start_ms=0, step_offsets=2)
    job.drain()
    assert collect_sorted_rows(store.history(), "commit_id", "next_offset") == [
        (1, 2),
        (2, 4),
        (3, 6),
    ]
    assert job.lines.read().count() == 5


def test_copy_job_preserves_offset_order_and_ignores_similarly_named_group(
    spark, feed, log, folder
):
    feed.add([record(offset) for offset in random.Random(0).sample(range(50), 50)])
    # The malformed cell is synthetic test data.
    store = CellStore.copy_of(
        create_dataframe(
            spark, CELL_SCHEMA, [("t:other:g", "offset", "0", "broken", 1)]
        ),
        f"{folder}/cells",
    )
    LogCopyJob(
        log,
        Subscription(),
        "g",
        store,
        BatchTable(spark, f"{folder}/output", RECORD_SCHEMA),
        step_offsets=30,
    ).drain()
    files = sorted(Path(folder, "output").rglob("*.parquet"))
    assert [
        offset
        for file in files
        for offset in pq.read_table(file)["log_offset"].to_pylist()
    ] == list(range(50))


def test_read_during_uncommitted_append_loses_no_records(spark, folder):
    log = FolderLog(spark, f"{folder}/log")
    output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
    job = LogCopyJob(
        log, Subscription(), "g", CellStore(spark, f"{folder}/cells"), output
    )
    log.append(records(spark, [record(0)]))
    log_writer(records(spark, [record(9)])).mode("append").parquet(log.path)
    job.drain()
    assert collect_sorted_rows(output.read(), "log_offset") == [(0,)]
    log.append_missing(records(spark, [record(3), record(9)]))
    job.drain()
    assert collect_sorted_rows(output.read(), "log_offset") == [(0,), (3,), (9,)]


def test_group_initialized_at_tail_reads_from_idle_empty_and_new_partitions(
    spark, feed, folder
):
    log = FolderLog(spark, feed.path)
    store = CommitStore(spark, f"{folder}/commits")
    init_args = (
        log,
        Subscription(["t"]),
        "g",
        store,
        create_dataframe(spark, TOPIC_SCHEMA, [("t", 2, 9, None)]),
    )
    feed.add([record(4, "backlog")])
    init_group_at_tail(*init_args, moment_ms=10)
    feed.add(
        [record(5, "idle", 20), record(0, "empty", 20, 1), record(7, "new", 20, 2)]
    )
    init_group_at_tail(*init_args, moment_ms=99)
    assert collect_sorted_rows(store.positions("g", Subscription())) == [
        ("t", 0, 5),
        ("t", 1, 0),
    ]
    output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
    LogCopyJob(log, Subscription(["t"]), "g", store, output).drain()
    assert collect_sorted_rows(output.read(), "msg_value") == [
        ("empty",),
        ("idle",),
        ("new",),
    ]


def test_catch_up_job_journals_gaps_and_expired_offsets_across_crash(
    spark, feed, log, folder
):
    feed.add(
        [
            *map(record, (100, 109, 110, 175)),
            record(3, None, partition=1),
            record(1, partition=2),
        ]
    )
    cells = [("t:g", "offset", "0", "93", 1), ("t:g", "offset", "2", "8", 1)]
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, cells), f"{folder}/cells"
    )
    output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
    journal = BatchTable(spark, f"{folder}/journal", FETCH_SCHEMA)
    inject_failure_after(journal, "write", calls=2)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        CatchUpJob(
            log, "t", "g", store, output, journal, rate=2, step_batches=2
        ).drain()
    CatchUpJob(log, "t", "g", store, output, journal, rate=2, step_batches=2).drain()
    gap_rows = [
        (batch_no, 0, 100 + 10 * batch_no, 110 + 10 * batch_no, 0, 0)
        for batch_no in range(2, 7)
    ]
    first_step_rows = [
        (0, 0, 100, 110, 2, 7),
        (0, 1, 3, 4, 1, 0),
        (1, 0, 110, 120, 1, 0),
    ]
    assert collect_sorted_rows(journal.read()) == [
        *first_step_rows,
        *gap_rows,
        (7, 0, 170, 176, 1, 0),
    ]
    assert collect_sorted_rows(output.read(), "log_offset") == [
        (3,),
        (100,),
        (109,),
        (110,),
        (175,),
    ]


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_catch_up_journal_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        stream_catch_up(spark, data_dir, step_batches=16),
        CATCH_UP_JOURNAL_SQL,
        data_dir,
    )
