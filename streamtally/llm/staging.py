"""Staging of intermediate tables for multi-step operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from streamtally import filesystem
from streamtally.workspace import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchDir:
    """A temporary directory for staged tables on the cluster's shared storage.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "corpus")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem.remove_temp_dir(self._spark, self._folder)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        The staged data survives executor loss, and only one step's shuffle files are on disk at a time.
        Joins against it are planned using its actual size and have plain shuffles on both sides, which
        adaptive query execution requires to split a skewed key across tasks.
        """
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with releasing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        filesystem.remove_temp_dir(self._spark, self._folder, at_exit=True)
        return self._spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Like ``ScratchDir.stage``, but keep the table until the application ends so a returned result can read it."""
    return ScratchDir(df.sparkSession).stage(df)


def bounded_sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of ``row_count`` distinct rows, taking those with the smallest hashes.

    A pre-filter limits the rows sent to the sort to about twice ``max_rows``.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    return (
        df.filter(row_hash / 2.0**63 * row_count <= 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )
