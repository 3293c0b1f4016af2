"""Tests for Parquet-backed logs and reading them from given offsets."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from streamtally.operators.records import Subscription
from streamtally.operators.seeking import SEGMENT_BITS, plan_steps, filter_records_from
from streamtally.schemas import NEXT_OFFSET_SCHEMA, POSITION_KEYS
from streamtally.sources.logs import FolderLog, log_writer
from tests.support import (
    create_dataframe,
    record,
    records,
    collect_sorted_rows,
    corrupt_data_files,
)


def test_topic_names_and_values_round_trip_through_partitioned_layout(spark, folder):
    topics = ["t", "T", " t", "007", "1e3", "a/b=c %", "null", "_hidden", ".dot", ""]
    records_df = records(
        spark,
        [
            record(offset, value, topic=topic)
            for topic in topics
            for offset, value in enumerate([None, "", "null"])
        ],
    )
    log = FolderLog(spark, folder)
    log.append(records_df)
    log.append_missing(records_df)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(records_df)
    assert Path(folder, "topic=t", "partition_no=0").is_dir()


def test_append_from_many_tasks_writes_one_file_per_partition(spark, folder):
    repartitioned_df = records(
        spark, [record(offset, partition=offset % 2) for offset in range(80)]
    ).repartition(8)
    log = FolderLog(spark, folder)
    log.append(repartitioned_df)
    assert len(log.read().inputFiles()) == 2


def test_missing_log_raises_on_read_and_has_no_end_offsets(spark, folder):
    log = FolderLog(spark, f"{folder}/absent")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        log.read()
    assert collect_sorted_rows(log.ends()) == []


def test_end_offsets_combine_records_and_saved_end_offsets(spark, folder):
    log = FolderLog(spark, folder)
    log.remember_ends(
        create_dataframe(spark, NEXT_OFFSET_SCHEMA, [("t", 0, 5), ("t", 1, 9)])
    )
    log.append(records(spark, [record(7), record(0, partition=2)]))
    assert collect_sorted_rows(FolderLog(spark, folder).ends()) == [
        ("t", 0, 8),
        ("t", 1, 9),
        ("t", 2, 1),
    ]


@pytest.mark.parametrize("partitions", [2, 200])
def test_filters_by_start_offset_for_few_or_many_partitions(spark, partitions):
    topic = "it's \\ odd"
    log_df = records(
        spark,
        [
            record(offset, topic=topic, partition=partition_no)
            for partition_no in range(partitions + 2)
            for offset in (4, 5)
        ],
    )
    start_offsets = [
        *((topic, partition_no, 5) for partition_no in range(partitions)),
        (topic, partitions, None),
    ]
    unread_df = filter_records_from(
        log_df.union(records(spark, [record(4)])),
        create_dataframe(spark, NEXT_OFFSET_SCHEMA, start_offsets),
    )
    assert unread_df.columns == log_df.columns
    assert unread_df.filter("log_offset = 5").count() == partitions + 2
    assert collect_sorted_rows(unread_df.filter("log_offset = 4"), *POSITION_KEYS) == [
        (topic, partitions, 4),
        (topic, partitions + 1, 4),
        ("t", 0, 4),
    ]


@pytest.mark.parametrize("partitions", [3, 64])
def test_read_prunes_consumed_files(spark, folder, partitions):
    log = FolderLog(spark, folder)
    log.append(
        records(
            spark,
            [
                record(7 * partition_no, partition=partition_no)
                for partition_no in range(partitions)
            ],
        )
    )
    corrupt_data_files(folder)
    start_offsets = {
        ("t", partition_no): 7 * partition_no + 1 for partition_no in range(partitions)
    }
    log.append(
        records(
            spark,
            [
                record(offset, "new", partition=partition_no)
                for (_, partition_no), offset in start_offsets.items()
            ],
        )
    )
    assert (
        collect_sorted_rows(log.read(start_offsets), "msg_value")
        == [("new",)] * partitions
    )


def test_plan_steps_bounds_step_size_and_skips_offset_gaps(spark):
    rows = [*map(record, (8, 12, 25, 35, 10**12)), record(-3, partition=1)]
    steps = [
        (list(step.starts.values()), list(step.ends.values()))
        for step in plan_steps(records(spark, rows), 10)
    ]
    assert steps == [
        ([8, -3], [13, -2]),
        ([25], [26]),
        ([35], [36]),
        ([10**12], [10**12 + 1]),
    ]


def test_read_prunes_segments_past_end_offset(spark, folder):
    log = FolderLog(spark, folder)
    log.append(records(spark, [record(0), record(1), record(2**SEGMENT_BITS)]))
    (next_segment_file,) = Path(folder).rglob(
        f"last_offset={2**SEGMENT_BITS}/*.parquet"
    )
    next_segment_file.write_bytes(b"not Parquet any more")
    assert collect_sorted_rows(log.read({}, {("t", 0): 1}), "log_offset") == [(0,)]


def test_interrupted_append_must_be_retried_with_same_records(spark, folder):
    log = FolderLog(spark, folder)
    log.append(records(spark, [record(0)]))
    log_writer(records(spark, [record(2, "b")])).mode("append").parquet(folder)
    with pytest.raises(RuntimeError, match="another append"):
        log.append_missing(records(spark, [record(1, "a"), record(2, "other")]))
    log.append_missing(records(spark, [record(1, "a"), record(2, "b")]))
    assert collect_sorted_rows(log.settled(), "log_offset", "msg_value") == [
        (0, "x"),
        (1, "a"),
        (2, "b"),
    ]


def test_append_rejects_unsegmented_layout(spark, folder):
    records(spark, [record(0)]).write.parquet(f"{folder}/flat")
    with pytest.raises(ValueError, match="not laid out in segments"):
        FolderLog(spark, f"{folder}/flat").append(records(spark, [record(1)]))


def test_subscription_rejects_string_instead_of_topic_list():
    with pytest.raises(TypeError):
        Subscription("test")
