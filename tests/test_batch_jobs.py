"""Tests for batch job output and rerun behavior."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, lit, udf

from streamtally.functions.partitions import key_rule, rotating_rule
from streamtally.jobs import export, ledger, rewrite
from streamtally.jobs.backfill import IntervalCountTable
from streamtally.jobs.publish import Publisher, publish_counts
from streamtally.operators.counting import count_by_batch
from streamtally.operators.keys import apply_routing_table, balance_keys
from streamtally.operators.positions import get_committed_positions
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import filter_records_from
from streamtally.schemas import (
    CELL_SCHEMA,
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_KEYS,
    RECORD_SCHEMA,
    TOPIC_SCHEMA,
)
from streamtally.sources.batches import BatchTable, BatchTextOutput, load_result
from streamtally.sources.logs import FolderLog
from streamtally.sources.offset_stores import (
    CellStore,
    CommitStore,
    MalformedOffsetsError,
)
from tests.support import (
    InjectedFailure,
    inject_failure_after,
    create_dataframe,
    message,
    record,
    records,
    collect_sorted_rows,
    corrupt_data_files,
)


@pytest.fixture
def log(spark, folder):
    return FolderLog(spark, f"{folder}/log")


@pytest.fixture
def topics(spark):
    return create_dataframe(spark, TOPIC_SCHEMA, [("t", 3, 30, 100)])


@pytest.fixture
def publisher(log, topics, folder):
    return Publisher(log, topics, f"{folder}/failures")


def test_backfill_overwrites_only_batches_in_range(spark, folder):
    IntervalCountTable(spark, folder, 6).fill(
        records(spark, [record(n, "old", ts=6_000 * n) for n in range(4)])
    )
    updated_df = records(
        spark,
        [
            record(n, "new", ts=ts)
            for n, ts in enumerate([5_999, 6_000, 11_999, 18_000])
        ],
    )
    for _ in range(2):
        IntervalCountTable(spark, folder, 6).fill(
            updated_df, from_ms=6_001, until_ms=24_000
        )
        counts = collect_sorted_rows(
            IntervalCountTable(spark, folder, 6).read(), "batch_ms", "word", "cnt"
        )
        assert counts == [(6_000, "old", 1), (12_000, "new", 2), (24_000, "old", 1)]


def test_read_after_repeated_backfills_scans_only_live_rows(spark, folder):
    table = IntervalCountTable(spark, folder, 6)
    hour_ms = 3_600_000
    records_df = records(
        spark, [record(offset, ts=offset * hour_ms // 2) for offset in range(6)]
    )
    table.fill(records_df)
    table.fill(records_df)
    paths_before = table.folders()
    table.fill(records_df.filter("log_offset = 3"), from_ms=hour_ms + 60_000)
    assert (
        table.read().count()
        == spark.read.parquet(*table.read().inputFiles()).count()
        == 4
    )
    assert [path for path in table.folders() if path in paths_before] == [
        paths_before[0]
    ]


def test_export_appends_only_new_records(spark, log):
    initial_rows = [record(0), record(0, topic="t2")]
    export.export_topics(
        records(spark, initial_rows), Subscription(["t", "unused"]), log
    )
    export.export_topics(
        records(spark, [*initial_rows, record(1)]), Subscription(["t", "unused"]), log
    )
    assert collect_sorted_rows(log.read(), *POSITION_KEYS) == [("t", 0, 0), ("t", 0, 1)]
    corrupt_data_files(log.path)
    export.export_topics(
        records(spark, [*initial_rows, record(1), record(2)]), Subscription(["t"]), log
    )
    assert collect_sorted_rows(log.read({("t", 0): 2}), *POSITION_KEYS) == [("t", 0, 2)]


def test_dump_writes_each_partition_in_offset_order(spark, folder):
    rows = [record(10, "é\nb", msg_key=""), record(9, None), record(0, partition=1)]
    export.dump_records(records(spark, rows), folder)
    (dump_dir,) = BatchTextOutput(spark, folder).folders()
    files = sorted(Path(dump_dir, "topic=t", "partition_no=0").glob("*.txt"))
    assert b"".join(map(Path.read_bytes, files)).decode() == (
        "offset = 9, key = null, value = null\noffset = 10, key = , value = é\nb\n"
    )


def test_consume_new_is_exactly_once_after_crash(spark, folder):
    CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("t:g", "offset", "0", "1", 1)]),
        f"{folder}/cells",
    )
    commits = create_dataframe(
        spark, COMMIT_SCHEMA, [(1, "t", "g", 0, 0, 0), (2, "t", "g", 1, 2, 0)]
    )
    source_rows = [
        record(offset, partition=partition_no)
        for partition_no in range(3)
        for offset in range(2)
    ]

    def consume(rows, crash=False):
        output = BatchTable(spark, f"{folder}/output", RECORD_SCHEMA)
        if crash:
            inject_failure_after(output, "write")
        consumed_df = export.consume_new(
            records(spark, rows),
            "g",
            CellStore(spark, f"{folder}/cells"),
            commits,
            output,
        )
        return (
            collect_sorted_rows(consumed_df, "partition_no", "log_offset"),
            output.read().count(),
        )

    with pytest.raises(InjectedFailure):
        consume(source_rows, crash=True)
    assert consume(source_rows) == ([(0, 1), (2, 0), (2, 1)], 3)
    assert consume(source_rows) == ([], 3)
    assert consume([*source_rows, record(2, partition=1)]) == ([(1, 2)], 4)


def test_consume_new_raises_on_malformed_cell_only_for_consumed_topics(spark, folder):
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("u:g", "offset", "0", "1.5", 1)]),
        f"{folder}/cells",
    )
    consumer_args = (
        "g",
        store,
        create_dataframe(spark, COMMIT_SCHEMA, []),
        BatchTable(spark, f"{folder}/output", RECORD_SCHEMA),
    )
    assert export.consume_new(records(spark, [record(0)]), *consumer_args).count() == 1
    with pytest.raises(MalformedOffsetsError):
        export.consume_new(records(spark, [record(0, topic="u")]), *consumer_args)


def test_ledger_load_and_merge_report_malformed_cells(spark, folder):
    cell_keys = [("t:a", "0"), ("t:b", "0"), ("t:b", "x"), ("t", "0")]
    cells = create_dataframe(
        spark,
        CELL_SCHEMA,
        [(key, "offset", qualifier, "1", 1) for key, qualifier in cell_keys],
    )
    commits = create_dataframe(spark, COMMIT_SCHEMA, [(1, "t", "b", 0, 9, 0)])
    assert collect_sorted_rows(ledger.load_ledger(cells, f"{folder}/loaded")) == [
        ("t", "a", 0, 1, 1)
    ]
    merged_df = ledger.merge_into_ledger(cells, commits, f"{folder}/merged")
    assert collect_sorted_rows(merged_df) == [
        ("t", "a", 0, 1, None, 1),
        ("t", "b", 0, None, 9, 9),
    ]
    for name in ("loaded", "merged"):
        failed_df = load_result(spark, f"{folder}/{name}/failed_cells")
        assert collect_sorted_rows(failed_df) == [
            ("t", "0", "1", "bad_row_key"),
            ("t:b", "x", "1", "bad_qualifier"),
        ]


def test_migration_is_idempotent_and_preserves_existing_cells(spark, folder):
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("t:g", "offset", "0", "junk", 1)]),
        folder,
    )
    commits = create_dataframe(
        spark,
        COMMIT_SCHEMA,
        [(1, "t", "g", 0, 5, 0), (3, "t", "a:b", 0, 6, 0), (2, "t:a", "b", 0, 7, 0)],
    )
    assert collect_sorted_rows(ledger.migrate_commits(commits, store)) == [
        ("t:a:b", "offset", "0", "6")
    ]
    assert collect_sorted_rows(ledger.migrate_commits(commits, store)) == []
    assert collect_sorted_rows(store.history(), "row_key", "cell_value") == [
        ("t:a:b", "6"),
        ("t:g", "junk"),
    ]


def test_rewind_appends_to_history_and_is_idempotent(spark, folder):
    store = CommitStore.copy_of(
        create_dataframe(
            spark,
            COMMIT_SCHEMA,
            [(1, "t", "ahead", 0, 9, 0), (2, "t", "behind", 0, 1, 0)],
        ),
        folder,
    )
    records_df = records(
        spark, [record(offset, ts=offset) for offset in (0, 2, 4, 8, 9)]
    )
    assert collect_sorted_rows(ledger.rewind_groups(store, records_df, 3)) == [
        ("t", "ahead", 0, 9, 4, 2),
        ("t", "behind", 0, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        ledger.rewind_groups(store, records_df, 3), "old_offset", "new_offset"
    ) == [(1, 1), (4, 4)]
    assert collect_sorted_rows(store.history(), "group_id", "next_offset") == [
        ("ahead", 4),
        ("ahead", 9),
        ("behind", 1),
    ]


def test_first_message_is_written_to_partition_zero_at_offset_zero(
    spark, publisher, log
):
    receipts = publisher.publish(
        create_dataframe(
            spark, MESSAGE_SCHEMA, [message(1, "three one one one two two two")]
        )
    )
    assert collect_sorted_rows(receipts) == [(1, "t", 0, 0, "0---0")]
    assert collect_sorted_rows(count_by_batch(log.read(), 6), "word", "cnt") == [
        ("one", 3),
        ("three", 1),
        ("two", 3),
    ]


def test_publish_appends_after_existing_records_and_quarantines_failures(
    spark, publisher, log
):
    log.append(records(spark, [record(6, "existing")]))
    messages = [
        message(5, "é" * 15),
        message(5, "é" * 15),
        message(4, "é" * 15, msg_key="k"),
        message(3, None),
        message(2, topic=None),
        message(1, partition_no=3),
    ]
    receipts = publisher.publish(create_dataframe(spark, MESSAGE_SCHEMA, messages))
    assert [row[-1] for row in collect_sorted_rows(receipts)] == [
        "send Fail",
        "send Fail",
        "0---7",
        "send Fail",
        "0---8",
    ]
    assert collect_sorted_rows(log.read(), "log_offset", "msg_value") == [
        (6, "existing"),
        (7, None),
        (8, "é" * 15),
    ]
    failures = load_result(spark, publisher.failures_path)
    assert collect_sorted_rows(failures, "seq", "reason") == [
        (1, "unknown_partition"),
        (2, "unknown_topic"),
        (4, "too_large"),
    ]


def test_publish_reads_no_existing_data_files_and_scans_outbox_once(
    spark, publisher, log
):
    log.append(records(spark, [record(6), record(2, partition=1)]))
    corrupt_data_files(log.path)
    rows_scanned = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda seq: rows_scanned.add(1) or seq, "long"
    ).asNondeterministic()
    messages = create_dataframe(
        spark, MESSAGE_SCHEMA, [message(1), message(2, topic="absent")]
    ).withColumn("seq", counting_udf("seq"))
    assert collect_sorted_rows(publisher.publish(messages), "receipt") == [
        ("0---7",),
        ("send Fail",),
    ]
    assert rows_scanned.value == 2


def test_publisher_accepts_custom_routing_rule(spark, log, topics, folder):
    messages = create_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [message(-1), message(1), message(4), message(7, partition_no=0)],
    )
    receipts = Publisher(log, topics, f"{folder}/failures", rotating_rule()).publish(
        messages
    )
    assert [row[-1] for row in collect_sorted_rows(receipts)] == [
        "2---0",
        "1---0",
        "1---1",
        "0---0",
    ]


def test_resume_publishes_only_unsent_messages(spark, publisher, log):
    publisher.publish(create_dataframe(spark, MESSAGE_SCHEMA, [message(1)]))
    messages = create_dataframe(spark, MESSAGE_SCHEMA, map(message, [1, 2, 3]))
    already_sent_df = records(spark, [record(0, topic="other", send_seq=2)])
    assert collect_sorted_rows(
        publisher.resume(messages, already_sent_df), "send_seq", "log_offset"
    ) == [(3, 1)]
    assert collect_sorted_rows(publisher.resume(messages, already_sent_df)) == []
    assert log.read().count() == 2


def test_published_counts_are_ordered_without_duplicates(spark, log):
    initial_rows = [record(0, "b a b")]
    publish_counts(count_by_batch(records(spark, initial_rows), 6), log, "counts")
    topic_df = publish_counts(
        count_by_batch(records(spark, [*initial_rows, record(1, "a", ts=6_000)]), 6),
        log,
        "counts",
    )
    assert collect_sorted_rows(topic_df, "log_offset", "created_ms", "msg_value") == [
        (0, 6_000, "(a,1)"),
        (1, 6_000, "(b,2)"),
        (2, 12_000, "(a,1)"),
    ]


@pytest.mark.parametrize(
    "late", [record(1, "a b", ts=6_000), record(1, "earlier", ts=0)]
)
def test_publish_counts_rejects_late_data_in_or_before_published_batch(
    spark, log, late
):
    initial_rows = [record(0, "b b", ts=6_000)]
    publish_counts(count_by_batch(records(spark, initial_rows), 6), log, "counts")
    with pytest.raises(ValueError, match="has changed"):
        publish_counts(
            count_by_batch(records(spark, [*initial_rows, late]), 6), log, "counts"
        )
    assert collect_sorted_rows(log.read(), "msg_value") == [("(b,2)",)]


@pytest.mark.parametrize("keyed", [True, False])
def test_key_rule_distributes_regularly_spaced_ids_evenly(spark, keyed):
    key = concat(lit("user-"), "seq") if keyed else lit(None).cast("string")
    messages = (
        spark.range(0, 6_400 * 64, 64)
        .toDF("seq")
        .withColumns({"msg_key": key, "partition_count": lit(64)})
    )
    partition_sizes = [
        size for _, size in messages.groupBy(key_rule()).count().collect()
    ]
    assert len(partition_sizes) == 64
    assert max(partition_sizes) <= 150


def test_routing_table_isolates_hot_key_and_routes_published_messages(
    spark, publisher, topics
):
    keys = ["heavy"] * 60 + [f"light{index}" for index in range(60)]
    routing_table = balance_keys(
        records(
            spark, [record(offset, msg_key=key) for offset, key in enumerate(keys)]
        ),
        topics,
    )
    partition_sizes = dict(
        collect_sorted_rows(routing_table.groupBy("new_partition").sum("record_count"))
    )
    assert partition_sizes[0] == 60
    assert 25 <= partition_sizes[1] <= partition_sizes[2] <= 35

    light_key, assigned_partition = collect_sorted_rows(
        routing_table, "msg_key", "new_partition"
    )[1]
    messages = [
        message(1, msg_key=light_key),
        message(2, msg_key=light_key, partition_no=0),
        message(3),
    ]
    receipts = publisher.publish(
        apply_routing_table(
            create_dataframe(spark, MESSAGE_SCHEMA, messages), routing_table
        )
    )
    assert collect_sorted_rows(receipts, "seq", "partition_no") == [
        (1, assigned_partition),
        (2, 0),
        (3, 0),
    ]


def test_consumer_group_reads_same_messages_from_mirror(spark, log, folder):
    source_df = records(
        spark, [record(offset, str(offset)) for offset in (5, 6, 70_000, 2**41)]
    )
    positions = get_committed_positions(
        create_dataframe(spark, COMMIT_SCHEMA, [(1, "t", "g", 0, 100, 0)])
    )
    mirror_store = CommitStore(spark, f"{folder}/ledger")
    for _ in range(2):
        rewrite.mirror_log(source_df, positions, log, mirror_store)
    assert collect_sorted_rows(log.read(), "log_offset", "msg_value") == list(
        enumerate(["5", "6", "70000", str(2**41)])
    )
    resumed_df = filter_records_from(
        log.read(), mirror_store.positions("g", Subscription())
    )
    assert collect_sorted_rows(resumed_df, "msg_value") == collect_sorted_rows(
        filter_records_from(source_df, positions), "msg_value"
    )


def test_mirror_resumes_after_source_drops_records(spark, log, folder):
    positions = get_committed_positions(
        create_dataframe(
            spark, COMMIT_SCHEMA, [(1, "t", "g", 0, 3, 0), (2, "t", "slow", 0, 0, 0)]
        )
    )
    for retained_offsets in (range(3), range(2, 5)):
        source_df = records(
            spark, [record(offset, str(offset)) for offset in retained_offsets]
        )
        translated_offsets = rewrite.mirror_log(
            source_df, positions, log, CommitStore(spark, f"{folder}/ledger")
        )
    assert collect_sorted_rows(log.read(), "log_offset", "msg_value") == [
        (offset, str(offset)) for offset in range(5)
    ]
    assert collect_sorted_rows(translated_offsets, "group_id", "mirror_offset") == [
        ("g", 3),
        ("slow", 2),
    ]


def test_repartition_topic_writes_new_log_and_refuses_to_overwrite(spark, log):
    source_df = records(
        spark, [record(offset, str(offset), msg_key="k") for offset in (3, 9)]
    )
    rewrite.repartition_topic(source_df, "t", 4, log.path)
    assert collect_sorted_rows(log.read(), "log_offset", "msg_value") == [
        (0, "3"),
        (1, "9"),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        rewrite.repartition_topic(source_df, "t", 4, log.path)


def test_offsets_are_not_reused_after_retention_empties_partition(
    spark, log, topics, publisher
):
    partly_expired = [
        record(offset, ts=ts, partition=1)
        for offset, ts in enumerate([0, 900, 0, 1_000])
    ]
    source_df = records(spark, [record(41, ts=0), *partly_expired])
    positions = get_committed_positions(
        create_dataframe(
            spark, COMMIT_SCHEMA, [(1, "t", "a", 0, 41, 0), (2, "t", "b", 0, 42, 0)]
        )
    )
    assert collect_sorted_rows(
        rewrite.apply_log_retention(source_df, topics, positions, log)
    ) == [("t", 0, 42, 1, 0, 1), ("t", 1, 1, 1, 3, 0)]
    assert collect_sorted_rows(log.read(), "partition_no", "log_offset") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    assert collect_sorted_rows(
        publisher.publish(create_dataframe(spark, MESSAGE_SCHEMA, [message(1)])),
        "receipt",
    ) == [("0---42",)]
