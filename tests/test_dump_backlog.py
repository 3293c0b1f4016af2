"""Tests for dumping a large backlog stored in unordered files."""

import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from streamtally.operators.records import Subscription
from streamtally.sources.batches import BatchTextOutput
from streamtally.sources.logs import FolderLog
from streamtally.sources.offset_stores import CommitStore
from streamtally.streaming.readers import PartitionDump
from streamtally.workspace import get_shared_dir
from tests.support import (
    FileStreamSource,
    inject_failure_after,
    count_spark_jobs,
    get_physical_plan,
    record,
    collect_sorted_rows,
)


@pytest.fixture
def feed(spark, folder):
    return FileStreamSource(spark, f"{folder}/log")


def read_partition_text(directories, pattern):
    return "".join(
        file.read_text()
        for directory in directories
        for file in sorted(Path(directory).glob(pattern))
    )


def test_each_step_reads_one_staged_partition_instead_of_source_log(
    spark, feed, folder
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    class PlanCapturingDumpJob(PartitionDump):
        def deliver(self, records, step, batch_no):
            plans.append(get_physical_plan(records))
            super().deliver(records, step, batch_no)

    feed.add(
        [
            record(offset, partition=partition_no)
            for offset in range(35, -1, -5)
            for partition_no in (0, 1)
        ]
    )
    store = CommitStore(session, f"{folder}/commits")
    job = PlanCapturingDumpJob(
        FolderLog(session, feed.path), "t", [0], "g", store, folder, 0, step_offsets=10
    )
    job.drain()
    assert not any(feed.path in plan for plan in plans)
    assert [
        re.search(r"PartitionFilters: [^\]]*= (\d+)", plan)[1] for plan in plans
    ] == ["0", "10", "20", "30"]
    assert collect_sorted_rows(job.lines.read(), "log_offset") == [
        (offset,) for offset in range(0, 40, 5)
    ]
    assert collect_sorted_rows(store.history(), "next_offset") == [
        (6,),
        (16,),
        (26,),
        (36,),
    ]


def test_preserves_order_of_edge_case_and_duplicate_records_after_crash(
    spark, feed, folder
):
    values_by_offset = {
        -3: None,
        8: "",
        12: "two\nlines",
        19: " ",
        25: "twice",
        10**12: "far",
    }
    rows = [record(offset, value) for offset, value in values_by_offset.items()] + [
        record(25, "twice")
    ]
    rows += [
        record(offset, "other", partition=1, msg_key="") for offset in (20, 29, 30, 45)
    ]
    feed.add(random.Random(0).sample(rows, len(rows)))
    store = CommitStore(spark, f"{folder}/commits")

    def create_dump_job():
        return PartitionDump(
            FolderLog(spark, feed.path),
            "t",
            [0, 1],
            "g",
            store,
            folder,
            0,
            step_offsets=10,
        )

    failing_job = create_dump_job()
    restarted_job = create_dump_job()
    inject_failure_after(failing_job.text, "write", calls=2)
    with pytest.raises(StreamingQueryException, match="planned crash"):
        failing_job.drain()
    restarted_job.drain()

    assert read_partition_text(
        restarted_job.text.folders(), "topic=t/partition_no=0/*.txt"
    ) == (
        "offset = -3, key = null, value = null\n"
        "offset = 8, key = null, value = \n"
        "offset = 12, key = null, value = two\nlines\n"
        "offset = 19, key = null, value =  \n"
        "offset = 25, key = null, value = twice\n"
        "offset = 25, key = null, value = twice\n"
        "offset = 1000000000000, key = null, value = far\n"
    )
    assert read_partition_text(
        restarted_job.text.folders(), "topic=t/partition_no=1/*.txt"
    ).splitlines() == [
        f"offset = {offset}, key = , value = other" for offset in (20, 29, 30, 45)
    ]
    assert restarted_job.lines.read().count() == len(rows)
    assert not list(Path(get_shared_dir(spark)).glob("backlog-*"))


def test_skips_tail_lookup_for_assigned_partitions_with_known_offsets(spark, feed):
    feed.add([record(4), record(7, partition=1), record(2, topic="u")])
    log = FolderLog(spark, feed.path)
    known_offsets = {("t", 0): 1}
    assert (
        count_spark_jobs(
            spark, lambda: log.tail(Subscription(["t"], [0]), 9, known_offsets)
        )
        == 0
    )
    assert log.tail(Subscription(["t", "u"], [0, 1]), 9, known_offsets) == {
        ("t", 1): 8,
        ("u", 0): 3,
    }


def test_small_output_is_written_in_order_by_one_spark_job(spark, folder):
    lines_df = spark.range(99, -1, -1, numPartitions=1).selectExpr(
        "id % 100 id", "string(id) line"
    )
    output = BatchTextOutput(spark, folder)
    assert count_spark_jobs(spark, lambda: output.write(lines_df, 0, order=["id"])) == 1
    assert read_partition_text(output.folders(), "*.txt").split() == [
        str(number) for number in range(100)
    ]
