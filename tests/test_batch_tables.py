"""Tests for tables that are written incrementally, one batch at a time."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from streamtally.operators.counting import add_counts
from streamtally.sources import batches
from streamtally.sources.batches import (
    BatchTable,
    BatchTextOutput,
    SnapshotTable,
    SortedTable,
    load_result,
    save_result,
)
from tests.support import create_dataframe, collect_sorted_rows

COUNTS_SCHEMA = "word STRING, cnt BIGINT"


@pytest.fixture
def counts(spark):
    return lambda **word_counts: create_dataframe(
        spark, COUNTS_SCHEMA, word_counts.items()
    )


@pytest.fixture
def reopen(spark, folder):
    return lambda: BatchTable(spark, folder, COUNTS_SCHEMA, add_counts)


def test_new_table_is_empty(reopen):
    assert reopen().read().dtypes == [("word", "string"), ("cnt", "bigint")]
    assert collect_sorted_rows(reopen().read()) == []


def test_batches_are_merged_and_replayed_batch_is_overwritten(reopen, counts):
    table = reopen()
    table.write(counts(a=1, b=1), 0)
    table.write(counts(a=10), 1)
    assert collect_sorted_rows(table.read()) == [("a", 11), ("b", 1)]
    reopen().write(counts(a=20), 1)
    assert collect_sorted_rows(reopen().read()) == [("a", 21), ("b", 1)]
    assert collect_sorted_rows(reopen().read(before=1)) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(reopen().last_write()) == [("a", 20)]


def test_failed_write_leaves_table_unchanged(reopen, counts):
    table = reopen()
    table.write(counts(a=1), 0)
    with pytest.raises(PySparkException, match="planned crash"):
        table.write(table.read().filter(raise_error("planned crash").isNull()), 0)
    assert collect_sorted_rows(reopen().read()) == [("a", 1)]
    table.write(counts(a=2), 1)
    assert collect_sorted_rows(reopen().read()) == [("a", 3)]


def test_parts_without_success_marker_are_ignored(reopen, counts):
    table = reopen()
    table.write(counts(a=1), 0)
    table.write(counts(a=5), 0)
    Path(table.folders()[0], "_SUCCESS").unlink()
    assert collect_sorted_rows(reopen().read()) == [("a", 1)]


def test_discard_removes_only_last_batch_and_applies_to_all_readers(reopen, counts):
    table = reopen()
    for batch_no in (3, 7, 9):
        table.write(counts(a=batch_no), batch_no)
    with pytest.raises(ValueError, match="several batches ahead"):
        table.discard(5)
    table.discard(8)
    assert collect_sorted_rows(reopen().read()) == [("a", 10)]
    parts = table.folders()
    table.discard(9)
    assert table.folders() == parts


def test_compaction_limits_part_count_and_keeps_last_batch_replayable(reopen, counts):
    table = reopen()
    for batch_no in range(17):
        table.write(counts(a=1), batch_no)
    reopen().write(counts(a=1), 16)
    assert len(reopen().folders()) <= batches.MERGE_PARTS
    assert collect_sorted_rows(reopen().read()) == [("a", 17)]
    with pytest.raises(ValueError, match="cannot be repeated"):
        reopen().write(counts(a=1), 3)


def test_compacting_small_batches_does_not_rewrite_large_part(spark, reopen, counts):
    table = reopen()
    table.write(
        spark.range(50_000).select(
            md5(col("id").cast("string")).alias("word"), lit(1).alias("cnt")
        ),
        0,
    )
    (large_part,) = table.folders()
    for batch_no in range(1, 11):
        table.write(counts(a=1), batch_no)
    assert table.folders()[0] == large_part
    assert len(table.folders()) == 4


def test_writer_deletes_only_its_own_superseded_parts(
    reopen, counts, folder, monkeypatch
):
    monkeypatch.setattr(batches, "READER_GRACE_S", 0)
    first_writer, second_writer = reopen(), reopen()
    first_writer.write(counts(a=1), 0)
    first_writer_parts = first_writer.folders()
    second_writer.write(counts(a=2), 0)
    second_writer.write(counts(a=3), 0)
    assert (
        sorted(map(str, Path(folder).glob("*/*")))
        == first_writer_parts + second_writer.folders()
    )


def test_two_writers_can_alternate_batches(reopen, counts):
    writers = [reopen(), reopen()]
    for table in writers * 2:
        table.write(counts(a=1), table.next_batch_no())
    assert [collect_sorted_rows(table.read()) for table in writers] == [[("a", 4)]] * 2


def test_snapshot_table_reads_only_latest_batch(spark, folder, counts):
    table = SnapshotTable(spark, folder, COUNTS_SCHEMA)
    for batch_no in range(9):
        table.write(counts(a=batch_no), batch_no)
    assert collect_sorted_rows(table.read()) == [("a", 8)]
    assert collect_sorted_rows(table.read(before=8)) == [("a", 7)]


def test_save_result_replaces_previous_result_without_affecting_existing_readers(
    spark, folder, counts
):
    with pytest.raises(FileNotFoundError):
        load_result(spark, folder)
    first_df = save_result(counts(a=1), folder)
    save_result(counts(b=2), folder)
    assert collect_sorted_rows(load_result(spark, folder)) == [("b", 2)]
    assert collect_sorted_rows(first_df) == [("a", 1)]


def test_text_output_is_globally_sorted_in_filename_order(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output = BatchTextOutput(session, folder)
    output.write(
        session.range(999, -1, -1).withColumn("line", col("id").cast("string")),
        0,
        order=["id"],
    )
    files = sorted(Path(output.folders()[0]).glob("*.txt"))
    assert len(files) > 1
    assert [int(line) for file in files for line in file.read_text().split()] == list(
        range(1_000)
    )


def test_batch_with_late_row_reads_two_disjoint_key_ranges(spark, folder):
    table = SortedTable(
        spark, folder, "id BIGINT, cnt BIGINT", add_counts, sorted_by="id"
    )
    table.write(spark.range(1_000).withColumn("cnt", lit(1)), 0)
    table.write(create_dataframe(spark, "id BIGINT, cnt BIGINT", [(5, 1), (999, 1)]), 1)
    assert collect_sorted_rows(table.read_near_last_write(margin=1)) == [
        (4, 1),
        (5, 2),
        (6, 1),
        (998, 1),
        (999, 2),
    ]
    assert collect_sorted_rows(table.read_near_last_write(before=1)) == [
        (5, 1),
        (999, 1),
    ]
    table.write(table.read().limit(0), 2)
    assert collect_sorted_rows(table.read_near_last_write()) == []
