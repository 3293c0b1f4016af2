"""Scratch directories on storage shared by all executors, and DataFrame caching helpers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamtally import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session falls back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back. The files are kept until the application exits.

    This truncates the lineage and keeps the values stable even if executors are lost later. It also
    gives Spark accurate size statistics, which determine whether a later join broadcasts the DataFrame.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    filesystem.remove_temp_dir(spark, path, at_exit=True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame and unpersist it when the ``with`` block exits.

    The lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``persisted``, but eager, so Spark has accurate size statistics throughout the block."""
    with persisted(rows):
        rows.count()
        yield rows
