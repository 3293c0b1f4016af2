"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamtally import filesystem, schemas

SCHEMAS = {
    "topics": schemas.TOPIC_SCHEMA,
    "topic_log": schemas.RECORD_SCHEMA,
    "wire_log": schemas.RAW_RECORD_SCHEMA,
    "outbox": schemas.MESSAGE_SCHEMA,
    "offset_cells": schemas.CELL_SCHEMA,
    "group_commits": schemas.COMMIT_SCHEMA,
    "batch_journal": schemas.JOURNAL_ENTRY_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
}

# Limits how much work is redone after a failure while a stream catches up on a large table.
DEFAULT_FILES_PER_BATCH = 10_000

# Spark ignores new files that are this much older than the newest one. Restored or copied files keep their
# original modification time, so the limit is effectively disabled.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or growing directory as a stream. ``files_per_batch=None`` reads all new files at once."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so turn a single file's path into a glob that matches it.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
