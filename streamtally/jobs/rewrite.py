"""Mirroring, repartitioning and retention jobs that write a new log without modifying the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamtally.operators import rewriting
from streamtally.operators.seeking import (
    SEGMENT_COLUMN,
    filter_records_between,
    filter_records_from,
    to_positions,
)
from streamtally.schemas import READER_KEYS, RECORD_SCHEMA
from streamtally.sources.logs import FolderLog, log_writer
from streamtally.sources.offset_stores import OffsetStore
from streamtally.workspace import materialize


def mirror_log(
    records: DataFrame,
    positions: DataFrame,
    mirror: FolderLog,
    offset_store: OffsetStore,
) -> DataFrame:
    """Copy records to a mirror with contiguous offsets, then save and return each group's translated positions.

    Each mirrored record keeps its ``source_offset``. Later runs resume after the last mirrored record,
    regardless of what has been deleted from the source in the meantime.
    """
    mirror = FolderLog(
        mirror.spark, mirror.path, schema=f"{RECORD_SCHEMA}, source_offset BIGINT"
    )
    end_offsets = mirror.settled_ends()
    latest_records = mirror.read_if_created(
        {partition: end - 1 for partition, end in end_offsets.items()}, end_offsets
    )
    resume_positions = to_positions(
        latest_records.withColumn("next_offset", col("source_offset") + 1)
    )
    if resume_positions.keys() != end_offsets.keys():
        raise ValueError(f"{mirror.path} holds records that were not mirrored into it")
    mirror.append_missing(
        rewriting.renumber_offsets(
            filter_records_between(records, resume_positions).drop(SEGMENT_COLUMN),
            end_offsets,
        )
    )
    translated_positions = materialize(
        rewriting.translate_positions(positions, records, mirror.read())
    )
    offset_store.save(
        translated_positions.select(
            *READER_KEYS, col("mirror_offset").alias("next_offset")
        )
    )
    return translated_positions


def repartition_topic(
    records: DataFrame, topic: str, partition_count: int, path: str
) -> DataFrame:
    """Write a topic to a new log with ``partition_count`` partitions, and return the records read back from it.

    Each record keeps its original position in ``source_partition`` and ``source_offset``. ``path`` must not exist.
    """
    reassigned_records = rewriting.reassign_partitions(
        records.filter(col("topic") == topic), partition_count
    )
    output_records = reassigned_records.withColumnsRenamed(
        {
            "partition_no": "source_partition",
            "log_offset": "source_offset",
            "new_partition": "partition_no",
            "new_offset": "log_offset",
        }
    )
    log_writer(output_records).parquet(path)
    return (
        records.sparkSession.read.schema(output_records.schema)
        .parquet(path)
        .drop(SEGMENT_COLUMN)
    )


def apply_log_retention(
    records: DataFrame,
    topics: DataFrame,
    positions: DataFrame,
    target: FolderLog,
    now_ms: int | None = None,
) -> DataFrame:
    """Write the retained records to a new log, and report the dropped records and affected groups per partition.

    The new log stores the end offsets of emptied partitions, so offsets are never reused.
    ``now_ms`` defaults to the latest arrival time.
    """
    if now_ms is None:
        now_ms = records.agg(F.max("ts_ms")).first()[0] or 0
    start_offsets = materialize(
        rewriting.compute_retention_starts(records, topics, now_ms)
    )
    target.append_missing(filter_records_from(records, start_offsets))
    target.remember_ends(start_offsets)
    return rewriting.build_retention_report(records, start_offsets, positions)
