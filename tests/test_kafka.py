"""Tests for KafkaLog, using a stub data source that has the connector's schema and records its options.

No broker is involved, so these tests cover the options passed to the connector and how its rows are processed.
"""

import json
import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from streamtally.functions.clock import now_ms
from streamtally.jobs.publish import publish_to_kafka
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import OffsetStep
from streamtally.plans.live_broker import live_broker_count, live_broker_publish
from streamtally.schemas import CELL_SCHEMA, MESSAGE_SCHEMA, TOPIC_SCHEMA
from streamtally.sources.kafka import KafkaLog
from streamtally.sources.offset_stores import CellStore, CommitStore
from streamtally.streaming.counting import CountOutput, ResumableCountJob, TailCountJob
from streamtally.streaming.readers import PartitionDump
from tests.support import create_dataframe, message, collect_sorted_rows, write_tables

CONNECTOR_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def stand_in(folder: Path) -> type[DataSource]:
    def load_rows():
        return [
            row
            for file in sorted(folder.glob("*.rows"))
            for row in pickle.loads(file.read_bytes())
        ]

    class StubReader(DataSourceReader):
        def read(self, partition):
            return iter(load_rows())

    class StubStreamReader(DataSourceStreamReader):
        def initialOffset(self):
            return {"rows": 0}

        def latestOffset(self):
            return {"rows": len(load_rows())}

        def partitions(self, start, end):
            return [InputPartition(slice(start["rows"], end["rows"]))]

        def read(self, partition):
            return iter(load_rows()[partition.value])

    class StubWriter(DataSourceWriter):
        def write(self, rows):
            # Use each record's seq as its offset so tasks don't need to coordinate offset assignment.
            new_rows = [
                (
                    r.key,
                    r.value,
                    r.topic,
                    r.partition,
                    int(r.headers[0].value),
                    datetime.now(UTC),
                    0,
                    r.headers,
                )
                for r in rows
            ]
            (folder / f"{uuid.uuid4()}.rows").write_bytes(pickle.dumps(new_rows))
            return WriterCommitMessage()

    class StubDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return CONNECTOR_SCHEMA

        def noted(self, operation, handler):
            (folder / f"{operation}.json").write_text(json.dumps(dict(self.options)))
            return handler

        def reader(self, schema):
            return self.noted("read", StubReader())

        def streamReader(self, schema):
            return self.noted("stream", StubStreamReader())

        def writer(self, schema, overwrite):
            return self.noted("write", StubWriter())

    return StubDataSource


@pytest.fixture
def extents(monkeypatch):
    """Stub the broker offset lookup and return its mutable (start, end) offsets per partition."""
    offset_ranges = {
        (topic, partition_no): (0, 0)
        for topic, count in {"t": 3, "test": 2}.items()
        for partition_no in range(count)
    }

    def stub_broker_offsets(spark, options, topics, moment_ms=None):
        topic_partitions = [
            key for key in offset_ranges if topics is None or key[0] in topics
        ]
        return OffsetStep(
            *(
                {key: offset_ranges[key][bound] for key in topic_partitions}
                for bound in (0, 1)
            )
        )

    monkeypatch.setattr("streamtally.sources.kafka.broker_offsets", stub_broker_offsets)
    return offset_ranges


@pytest.fixture
def cluster(spark, tmp_path, monkeypatch, extents):
    monkeypatch.setattr("streamtally.sources.kafka.CONNECTOR", "stand_in")
    spark.dataSource.register(stand_in(tmp_path))
    return KafkaLog(spark, "broker.invalid:9092", {"minPartitions": "8"})


def write_stub_records(folder, *rows, stamped_by_broker=True):
    timestamp_fields = (datetime.fromtimestamp(1, UTC), int(stamped_by_broker))
    kafka_rows = [
        (None, value, "t", partition, offset, *timestamp_fields, None)
        for partition, offset, value in rows
    ]
    (folder / "held.rows").write_bytes(pickle.dumps(kafka_rows))


def options(folder, operation):
    return json.loads((folder / f"{operation}.json").read_text())


def test_resumable_count_sets_all_starting_offsets_and_rate_limit(
    spark, cluster, tmp_path
):
    # The invalid UTF-8 byte is synthetic test data.
    write_stub_records(tmp_path, (0, 39, b"read"), (0, 40, b"a \xff"), (2, 0, b"a"))
    cells = [
        ("t:g", "offset", "0", "40", 1),
        ("t:g", "offset", "1", "-1", 1),
        ("t:g", "offset", "9", "5", 1),
    ]
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, cells), f"{tmp_path}/cells"
    )
    output = CountOutput(spark, f"{tmp_path}/output")
    ResumableCountJob(cluster, ["t"], "g", store, output, start_ms=0).drain()
    assert collect_sorted_rows(output.counts.read()) == [
        (5_000, "a", 2),
        (5_000, "�", 1),
    ]
    assert options(tmp_path, "stream") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "t",
        "startingoffsets": '{"t":{"0":40,"1":-2,"2":-2}}',
        "maxoffsetspertrigger": "150000",
        "includeheaders": "true",
        "minpartitions": "8",
    }


def test_producer_timestamped_records_are_batched_by_processing_time(
    spark, cluster, extents, tmp_path
):
    extents["t", 1] = (0, 8)
    write_stub_records(tmp_path, (0, 0, b"a"), stamped_by_broker=False)
    output = CountOutput(spark, f"{tmp_path}/output")
    started_ms = now_ms()
    TailCountJob(cluster, ["t"], output).drain()
    assert started_ms < output.counts.read().first().batch_ms <= now_ms() + 6_000
    assert (
        options(tmp_path, "stream")["startingoffsets"] == '{"t":{"0":-2,"1":8,"2":-2}}'
    )


def test_dump_assigns_requested_partition(spark, cluster, extents, tmp_path):
    extents["t", 1] = (0, 7)
    write_stub_records(tmp_path, (1, 7, None))
    job = PartitionDump(
        cluster,
        "t",
        [1],
        "g",
        CommitStore(spark, f"{tmp_path}/commits"),
        f"{tmp_path}/output",
    )
    job.drain()
    assert collect_sorted_rows(job.lines.read(), "line") == [
        ("offset = 7, key = null, value = null",)
    ]
    stream_options = options(tmp_path, "stream")
    assert (stream_options["assign"], stream_options["startingoffsets"]) == (
        '{"t":[1]}',
        '{"t":{"1":7}}',
    )


def test_expired_offset_resets_to_earliest(spark, cluster, extents, tmp_path):
    extents["t", 0] = (50, 51)
    write_stub_records(tmp_path, (0, 50, b"oldest"))
    store = CellStore.copy_of(
        create_dataframe(spark, CELL_SCHEMA, [("t:g", "offset", "0", "40", 1)]),
        f"{tmp_path}/cells",
    )
    output = CountOutput(spark, f"{tmp_path}/output")
    ResumableCountJob(cluster, ["t"], "g", store, output, start_ms=0).drain()
    assert (
        options(tmp_path, "stream")["startingoffsets"] == '{"t":{"0":-2,"1":-2,"2":-2}}'
    )
    assert collect_sorted_rows(output.counts.read()) == [(5_000, "oldest", 1)]


def test_new_group_persists_initial_end_offsets_of_idle_partitions(
    spark, cluster, extents, tmp_path
):
    store = CommitStore(spark, f"{tmp_path}/commits")
    for end_offset in (4, 9):
        extents["t", 1] = (0, end_offset)
        PartitionDump(cluster, "t", [0, 1], "g", store, f"{tmp_path}/output").drain()
    assert collect_sorted_rows(store.positions("g", Subscription())) == [
        ("t", 0, 0),
        ("t", 1, 4),
    ]
    assert options(tmp_path, "stream")["startingoffsets"] == '{"t":{"0":-2,"1":4}}'


def test_receipts_exclude_records_from_previous_publish(
    spark, cluster, extents, tmp_path
):
    topics = create_dataframe(spark, TOPIC_SCHEMA, [("t", 3, 10, None)])
    publish_to_kafka(
        create_dataframe(spark, MESSAGE_SCHEMA, [message(5)]), topics, cluster
    )
    extents["t", 0] = (0, 6)
    receipts = publish_to_kafka(
        create_dataframe(spark, MESSAGE_SCHEMA, [message(5, partition_no=1)]),
        topics,
        cluster,
    )
    assert collect_sorted_rows(receipts, "copies", "receipt") == [(1, "1---5")]
    read_options = options(tmp_path, "read")
    assert json.loads(read_options["startingoffsets"])["t"]["0"] == 6
    assert "startingtimestamp" not in read_options


@pytest.mark.parametrize("in_order", [False, True])
def test_publish_builds_receipts_by_reading_back_sent_records(
    spark, cluster, tmp_path, in_order
):
    messages = [
        message(5, "é", msg_key="k"),
        message(6, None, partition_no=2),
        message(7, topic="absent"),
    ]
    topics = create_dataframe(spark, TOPIC_SCHEMA, [("t", 3, 10, None)])
    receipts = publish_to_kafka(
        create_dataframe(spark, MESSAGE_SCHEMA, messages * 2),
        topics,
        cluster,
        in_order=in_order,
    )
    assert collect_sorted_rows(receipts, "seq", "copies", "receipt") == [
        (5, 1, "0---5"),
        (6, 1, "2---6"),
        (7, 0, "send Fail"),
    ]
    assert collect_sorted_rows(
        cluster.read(Subscription(["t"])), "msg_key", "msg_value"
    ) == [(None, None), ("k", "é")]
    write_options = options(tmp_path, "write")
    assert (write_options["kafka.acks"], write_options["kafka.retries"]) == ("all", "0")


def test_read_raises_for_unknown_topic(cluster):
    with pytest.raises(ValueError, match="absent"):
        cluster.read(Subscription(["absent"]))


def test_all_live_jobs_consume_published_messages(
    spark, cluster, tmp_path, tmp_path_factory
):
    outbox = [message(1, "three one one one two two two", "test", partition_no=1)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("live"),
        {"outbox": outbox, "topics": [("test", 2, 99, None)]},
    )
    assert collect_sorted_rows(
        live_broker_publish(spark, "broker.invalid:9092", data_dir), "receipt"
    ) == [("1---1",)]

    previews = []
    queries = live_broker_count(
        spark, "broker.invalid:9092", data_dir, f"{tmp_path}/jobs", show=previews.append
    )
    try:
        for query in queries.values():
            query.processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    assert [preview.splitlines()[3:] for preview in previews] == [
        ["(one,3)", "(two,3)", "(three,1)"]
    ] * 3
    (output_file,) = (tmp_path / "jobs" / "dump").rglob("*.txt")
    assert (
        output_file.read_text()
        == "offset = 1, key = null, value = three one one one two two two\n"
    )
