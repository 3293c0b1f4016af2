"""Test that streaming tables give the same results regardless of row order, batch boundaries or crashes."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from streamtally.operators import sketches
from streamtally.operators.sliding import SlidingTopWords
from streamtally.plans import live_tables
from streamtally.schemas import (
    MESSAGE_SCHEMA,
    POSITION_KEYS,
    RAW_RECORD_SCHEMA,
    TOPIC_SCHEMA,
)
from streamtally.sources.batches import MERGE_PARTS
from streamtally.sources.logs import FolderLog
from streamtally.sources.tables import SCHEMAS
from streamtally.streaming import tables
from streamtally.streaming.boards import FrequentWordsJob, SlidingLeaderboardJob
from streamtally.streaming.publishing import OutboxPublisher
from streamtally.streaming.timeouts import DeliveryTimeoutMonitor
from streamtally.streaming.wire import RawRecordCountJob
from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    inject_failure_after,
    create_dataframe,
    load_rows,
    message,
    record,
    records,
    collect_sorted_rows,
)


def create_stream_source(spark, path, schema, *batches):
    source = FileStreamSource(spark, path, schema)
    for rows in batches:
        source.add(rows)
    return source


def create_three_batch_source(spark, folder, data_dir, table_name):
    rows = load_rows(data_dir, table_name)
    return create_stream_source(
        spark,
        f"{folder}/{table_name}",
        SCHEMAS[table_name],
        rows[0::3],
        rows[1::3],
        rows[2::3],
    )


def run_with_crash_and_restart(job_factory, after=2):
    """Crash a job between writing and committing a batch, then run a new instance to completion."""
    failing_job = job_factory()
    inject_failure_after(failing_job, "process", calls=after)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        failing_job.drain()
    job = job_factory()
    job.drain()
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (tables.RunningTotalsJob, "topic_log", live_tables.STREAM_RUNNING_TOTALS_SQL),
        (
            tables.EventTimeCountJob,
            "topic_log",
            live_tables.STREAM_EVENT_TIME_COUNTS_SQL,
        ),
        (tables.FirstOccurrenceJob, "topic_log", live_tables.STREAM_NEW_WORDS_SQL),
        (tables.LatestByKeyJob, "topic_log", live_tables.STREAM_LATEST_BY_KEY_SQL),
        (
            tables.CommittedOffsetsJob,
            "group_commits",
            live_tables.STREAM_LEDGER_UPSERT_SQL,
        ),
        (SlidingLeaderboardJob, "topic_log", live_tables.STREAM_SLIDING_TOP_WORDS_SQL),
    ],
    ids=[
        "totals",
        "event time",
        "new words",
        "latest by key",
        "ledger",
        "sliding board",
    ],
)
def test_streaming_table_matches_batch_sql_after_restart(
    spark, folder, awkward_dir, job_type, table, statement
):
    source = create_three_batch_source(spark, folder, awkward_dir, table)
    job = run_with_crash_and_restart(lambda: job_type(source.stream(), f"{folder}/job"))
    assert_matches_sql(job.read(), statement, awkward_dir)


def test_word_is_reported_as_new_only_once(spark, folder):
    source = create_stream_source(
        spark,
        f"{folder}/log",
        SCHEMAS["topic_log"],
        [record(5, "a b", ts=9)],
        [record(1, "b c", ts=2)],
    )
    job = tables.FirstOccurrenceJob(source.stream(), f"{folder}/job")
    job.drain()
    assert collect_sorted_rows(job.newest(), "word") == [("c",)]
    assert collect_sorted_rows(job.read(), "word", "log_offset") == [
        ("a", 5),
        ("b", 1),
        ("c", 1),
    ]


def test_running_totals_survive_crash_after_compaction(spark, folder):
    num_batches = MERGE_PARTS + 2
    source = create_stream_source(
        spark,
        f"{folder}/log",
        SCHEMAS["topic_log"],
        *([record(n, "a", ts=n)] for n in range(num_batches)),
    )
    job = run_with_crash_and_restart(
        lambda: tables.RunningTotalsJob(source.stream(), f"{folder}/job"),
        after=MERGE_PARTS + 1,
    )
    assert collect_sorted_rows(job.read()) == [
        ("t", "a", num_batches, 0, num_batches - 1)
    ]


def test_resends_are_deduplicated_across_batches(spark, folder, awkward_dir):
    source = create_three_batch_source(spark, folder, awkward_dir, "topic_log")
    deduplicated_df = run_with_crash_and_restart(
        lambda: tables.ResendDeduplicationJob(source.stream(), f"{folder}/job")
    ).read()
    reference_sql = live_tables.STREAM_DROP_RESENDS_SQL
    assert_matches_sql(
        deduplicated_df.select(*POSITION_KEYS, "send_seq", "msg_key", "msg_value"),
        reference_sql,
        awkward_dir,
    )


def test_word_can_rank_first_in_window_without_ranking_first_in_any_pane(spark, folder):
    panes = [
        record(
            n,
            " ".join([f"burst{n}"] * 14 + ["steady"] * 5 + [f"rare{n}"]),
            ts=1_000 * n,
        )
        for n in range(3)
    ]
    source = create_stream_source(
        spark, f"{folder}/log", SCHEMAS["topic_log"], panes[1:], panes[:1]
    )
    job = SlidingLeaderboardJob(
        source.stream(), f"{folder}/job", SlidingTopWords(window_s=3, slide_s=1, size=1)
    )
    job.drain()
    assert collect_sorted_rows(job.read(), "end_ms", "word", "cnt") == [
        (1_000, "burst0", 14),
        (2_000, "burst0", 14),
        (3_000, "steady", 15),
        (4_000, "burst1", 14),
        (5_000, "burst2", 14),
    ]


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="whole number"):
        SlidingTopWords(window_s=10, slide_s=4)


def test_refetched_record_is_counted_once(spark, folder):
    # The invalid UTF-8 byte is synthetic test data.
    first, second, third = (
        ("t", 0, offset, None, b"a \xff", 0) for offset in (63, 64, 2**40)
    )
    other_partition_row = ("t", 1, 63, None, b"a", 0)
    source = create_stream_source(
        spark,
        f"{folder}/raw",
        RAW_RECORD_SCHEMA,
        [first, first],
        [second, first],
        [third, other_partition_row, second],
    )
    job = run_with_crash_and_restart(
        lambda: RawRecordCountJob(source.stream(), f"{folder}/job")
    )
    assert collect_sorted_rows(job.counts.read()) == [
        ("t", 5_000, "a", 4),
        ("t", 5_000, "�", 3),
    ]


def test_frequent_words_stay_within_error_bounds_and_evict_rare_words(spark, folder):
    rng = random.Random(2)
    batches = [
        [f"rare{batch_no}-{i}" for i in range(12_000)]
        + [f"w{int(rng.paretovariate(0.7))}" for _ in range(8_000)]
        + [f"only{batch_no}"] * 60
        for batch_no in range(3)
    ]
    record_batches = (
        [record(offset, " ".join(words))] for offset, words in enumerate(batches)
    )
    source = create_stream_source(
        spark, f"{folder}/log", SCHEMAS["topic_log"], *record_batches
    )
    job = run_with_crash_and_restart(
        lambda: FrequentWordsJob(source.stream(), f"{folder}/job")
    )

    counts = Counter(word for words in batches for word in words)
    total = counts.total()
    frequent_words = collect_sorted_rows(job.read())
    assert {word for _, word, *_ in frequent_words} >= {
        word for word, count in counts.items() if count >= total / 1_000
    }
    for _, word, estimate, topic_words in frequent_words:
        assert topic_words == total
        assert counts[word] >= total / 2_000
        assert 0 <= counts[word] - estimate <= total / sketches.DECAY_INTERVAL_WORDS
    assert job.summary.read().count() < 200


@pytest.mark.parametrize("crash", ["before_append", "after_append"])
def test_outbox_is_published_exactly_once_with_contiguous_offsets(spark, folder, crash):
    batches = [map(message, seqs) for seqs in ([4, 2, 2], [7, 6, 4], [2, 1, 6])]
    source = create_stream_source(
        spark,
        f"{folder}/outbox",
        MESSAGE_SCHEMA,
        *([*rows, message(9, topic="absent")] for rows in batches),
    )
    FolderLog(spark, f"{folder}/log").append(records(spark, [record(10)]))

    def create_job_and_log():
        log = FolderLog(spark, f"{folder}/log")
        return (
            OutboxPublisher(
                source.stream(),
                create_dataframe(spark, TOPIC_SCHEMA, [("t", 2, 9, None)]),
                log,
                f"{folder}/job",
            ),
            log,
        )

    job, log = create_job_and_log()
    inject_failure_after(
        *{"before_append": (job.failures, "write"), "after_append": (log, "append")}[
            crash
        ],
        calls=2,
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.drain()
    job, log = create_job_and_log()
    job.drain()
    assert collect_sorted_rows(
        log.read(), "partition_no", "log_offset", "send_seq"
    ) == [
        (0, 10, None),
        (0, 11, 2),
        (0, 12, 4),
        (0, 13, 6),
        (1, 0, 7),
        (1, 1, 1),
    ]
    assert collect_sorted_rows(job.failures.read(), "seq", "reason") == [
        (9, "unknown_topic")
    ]


def test_publisher_fails_on_offset_conflict_with_another_writer(spark, folder):
    source = create_stream_source(
        spark, f"{folder}/outbox", MESSAGE_SCHEMA, [message(1)]
    )
    log = FolderLog(spark, f"{folder}/log")
    job = OutboxPublisher(
        source.stream(),
        create_dataframe(spark, TOPIC_SCHEMA, [("t", 1, 9, None)]),
        log,
        f"{folder}/job",
    )
    job.drain()
    log.append(records(spark, [record(1, "foreign")]))
    source.add([message(2)])
    with pytest.raises(StreamingQueryException, match="another writer"):
        job.drain()


def test_alerts_are_independent_of_stream_interleaving(spark, folder, awkward_dir):
    outbox, log = (
        create_three_batch_source(spark, folder, awkward_dir, name)
        for name in ("outbox", "topic_log")
    )
    monitor = run_with_crash_and_restart(
        lambda: DeliveryTimeoutMonitor(outbox.stream(), log.stream(), f"{folder}/job")
    )
    monitor.close()
    assert_matches_sql(
        monitor.alerts(), live_tables.STREAM_SEND_TIMEOUTS_SQL, awkward_dir
    )


def test_message_is_pending_until_deadline_and_on_time_record_retracts_alert(
    spark, folder
):
    outbox = FileStreamSource(spark, f"{folder}/outbox", MESSAGE_SCHEMA)
    log = FileStreamSource(spark, f"{folder}/log")

    def process_records(*new_records):
        log.add(new_records)
        monitor = DeliveryTimeoutMonitor(outbox.stream(), log.stream(), f"{folder}/job")
        monitor.drain()
        return [
            [seq for (seq,) in collect_sorted_rows(df, "seq")]
            for df in (monitor.undecided.read(), monitor.alerts())
        ]

    outbox.add([*(message(seq, created_ms=0) for seq in (1, 2, 3)), message(4)])
    assert process_records(record(0, ts=30_000, send_seq=1)) == [[2, 3], []]
    assert process_records(record(1, ts=30_001, send_seq=2)) == [[], [2, 3]]
    assert process_records(record(0, ts=29_000, partition=1, send_seq=3)) == [[], [2]]


def test_batch_after_close_restores_pending_messages(spark, folder):
    outbox = create_stream_source(
        spark,
        f"{folder}/outbox",
        MESSAGE_SCHEMA,
        [message(1, created_ms=0), message(2, created_ms=0)],
    )
    log = FileStreamSource(spark, f"{folder}/log")
    monitor = DeliveryTimeoutMonitor(outbox.stream(), log.stream(), f"{folder}/job")
    monitor.drain()
    for _ in range(MERGE_PARTS + 1):
        monitor.close()
    assert collect_sorted_rows(monitor.alerts(), "seq") == [(1,), (2,)]
    log.add([record(0, send_seq=1)])
    monitor.drain()
    assert (
        collect_sorted_rows(monitor.alerts()),
        collect_sorted_rows(monitor.undecided.read(), "seq"),
    ) == ([], [(2,)])


def test_wall_clock_triggers_alerts_while_log_is_idle(spark, folder):
    outbox = create_stream_source(
        spark,
        f"{folder}/outbox",
        MESSAGE_SCHEMA,
        [message(1, created_ms=0), message(2, created_ms=50_000)],
    )
    monitor = DeliveryTimeoutMonitor(
        outbox.stream(),
        FileStreamSource(spark, f"{folder}/log").stream(),
        f"{folder}/job",
        clock=lambda: 60_000,
    )
    monitor.drain()
    assert collect_sorted_rows(monitor.alerts()) == [(1, "t", 30_000)]


def test_message_times_out_while_both_streams_are_idle(spark, folder):
    outbox = create_stream_source(
        spark, f"{folder}/outbox", MESSAGE_SCHEMA, [message(1, created_ms=0)]
    )
    clock_ms = iter([0])
    idle_stream = FileStreamSource(spark, f"{folder}/log").stream()
    monitor = DeliveryTimeoutMonitor(
        outbox.stream(),
        idle_stream,
        f"{folder}/job",
        interval_s=1,
        clock=lambda: next(clock_ms, 60_000),
    )
    query = monitor.start()
    try:
        for _ in range(600):
            if len(query.recentProgress) > 1 or query.awaitTermination(0.1):
                break
        assert collect_sorted_rows(monitor.alerts()) == [(1, "t", 30_000)]
    finally:
        query.stop()
