"""Test helpers for building small tables and comparing results."""

import itertools
import os
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from streamtally import schemas
from streamtally.sources.tables import SCHEMAS, stream_files, table_path

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
}

Rows = Iterable[Mapping | Sequence]


def create_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    columns = [column.split() for column in schema.split(",")]
    names = [name for name, _ in columns]
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_dataframe(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def record(
    offset: int,
    value: str | None = "x",
    ts: int = 0,
    partition: int = 0,
    topic: str = "t",
    **more,
) -> dict:
    return {
        "topic": topic,
        "partition_no": partition,
        "log_offset": offset,
        "msg_value": value,
        "ts_ms": ts,
    } | more


def message(seq: int, value: str | None = "x", topic: str | None = "t", **more) -> dict:
    return {"seq": seq, "topic": topic, "msg_value": value} | more


def records(spark: SparkSession, rows: Rows) -> DataFrame:
    return create_dataframe(spark, schemas.RECORD_SCHEMA, rows)


def _null_safe_sort_key(row: Sequence) -> list:
    return [(value is not None, value) for value in row]


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, rows), key=_null_safe_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(df.select(*columns or ["*"]).collect())


def split(text: str | None) -> list[str]:
    """Split text into words (pure-Python reference implementation)."""
    if text is None:
        return []
    words = text.split(" ")
    while text and words and words[-1] == "":
        words.pop()
    return words


def count_by_key(keys: Iterable[tuple]) -> list[tuple]:
    """Return a sorted list of (*key, count) tuples, one per distinct key."""
    return in_order((*key, count) for key, count in Counter(keys).items())


def write_tables(data_dir: Path, tables: Mapping[str, Sequence], files: int = 1) -> str:
    """Write each table in SCHEMAS as a directory of Parquet files. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir()
        for index in range(files):
            pq.write_table(
                create_arrow_table(schema, tables.get(name, [])[index::files]),
                path / f"{index}.parquet",
            )
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of running the query in DuckDB."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        in_order(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]
    assert actual_rows == approx_rows


class FileStreamSource:
    """A file-based streaming source. Each add() writes one file, and the stream reads one file per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.RECORD_SCHEMA
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._stamps = itertools.count(int(time.time()) - 3600)
        os.makedirs(path)

    def add(self, rows: Rows, days_old: int = 0) -> None:
        mtime = next(self._stamps) - days_old * 86_400
        temp_path = f"{self.path}/.{mtime}"
        final_path = f"{self.path}/{mtime}.parquet"
        pq.write_table(create_arrow_table(self._schema, rows), temp_path)
        os.utime(temp_path, (mtime, mtime))
        os.link(temp_path, final_path)

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.path, self._schema, files_per_batch=1)


class InjectedFailure(RuntimeError):
    """An error raised deliberately by a test to simulate a crash."""


def inject_failure_after(target: object, method_name: str, calls: int = 1) -> None:
    """Patch a method to raise InjectedFailure right after its Nth call completes, where N is `calls`."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise InjectedFailure("planned crash")
        return result

    setattr(target, method_name, wrapper)


def corrupt_data_files(log_path: str) -> None:
    """Overwrite a log's data files with invalid Parquet so that any attempt to read them fails."""
    for file in Path(log_path).glob("topic=*/**/*.parquet"):
        file.write_bytes(b"not Parquet any more")


def create_shuffle_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast and AQE disabled, so joins shuffle and partition sizes reflect key skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
