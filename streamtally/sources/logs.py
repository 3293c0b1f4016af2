"""The partitioned log interface and its Parquet-backed implementation."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from streamtally import filesystem
from streamtally.operators.offsets import partition_bounds, tail_positions
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import (
    SEGMENT_COLUMN,
    SEGMENT_BITS,
    Positions,
    OffsetStep,
    max_positions,
    lookup_partition_offset,
    positions_to_df,
    filter_records_between,
    to_positions,
)
from streamtally.schemas import PARTITION_KEYS, POSITION_KEYS, RECORD_SCHEMA
from streamtally.sources.batches import BatchTable
from streamtally.sources.tables import create_empty_df, stream_files, table_path

# Spark writes an empty topic name to this partition directory and reads it back as null.
_NULL_TOPIC_DIR = "topic=__HIVE_DEFAULT_PARTITION__"

_BOUNDS_SCHEMA = (
    "topic STRING, partition_no INT, start_offset BIGINT, end_offset BIGINT"
)


def log_writer(records: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by topic, partition and segment, with one sorted file per segment."""
    segment_window = Window.partitionBy(
        *PARTITION_KEYS, shiftright("log_offset", SEGMENT_BITS)
    )
    segmented_df = records.withColumn(
        SEGMENT_COLUMN, F.max("log_offset").over(segment_window)
    )
    return segmented_df.sortWithinPartitions(
        *PARTITION_KEYS, SEGMENT_COLUMN, "log_offset"
    ).write.partitionBy(*PARTITION_KEYS, SEGMENT_COLUMN)


def _merge_bounds(bounds: DataFrame) -> DataFrame:
    agg_exprs = F.min("start_offset").alias("start_offset"), F.max("end_offset").alias(
        "end_offset"
    )
    return bounds.groupBy(*PARTITION_KEYS).agg(*agg_exprs)


def _bounds_to_step(bounds: DataFrame) -> OffsetStep:
    rows = {(row.topic, row.partition_no): row for row in bounds.collect()}
    start_offsets = {
        key: row.end_offset if row.start_offset is None else row.start_offset
        for key, row in rows.items()
    }
    return OffsetStep(start_offsets, {key: row.end_offset for key, row in rows.items()})


class LogStream(NamedTuple):
    """A streaming DataFrame over a log, plus a context manager that resolves each micro-batch to its new records.

    If ``seekable`` is false, filtering those records by offset range may scan all of their files.
    """

    stream: DataFrame
    arrivals: Callable[[DataFrame], AbstractContextManager[DataFrame]]
    seekable: bool = True


class Log(Protocol):
    """The interface that consumer jobs use to read a log."""

    spark: SparkSession

    def follow(
        self,
        subscription: Subscription,
        start_offsets: Positions,
        max_per_partition: int | None = None,
    ) -> LogStream:
        """Stream the subscribed records from ``start_offsets``. Partitions without one are read from the beginning.

        Sources that must fetch a whole micro-batch limit it to about ``max_per_partition`` offsets per
        partition. Other sources fetch only the records that the consumer selects.
        """

    def tail(
        self,
        subscription: Subscription,
        timestamp_ms: int,
        known: Positions | None = None,
    ) -> Positions:
        """Return start offsets that skip records that arrived before ``timestamp_ms``, for partitions not in ``known``."""

    def extent(self, subscription: Subscription) -> OffsetStep:
        """Return the earliest offset and the end offset of each subscribed partition."""


class FolderLog:
    """A log stored in a Parquet file or directory. Partitions are append-only, with a single writer at a time.

    Appended records are stored under ``topic=.../partition_no=.../last_offset=...``, readable by any Parquet
    reader. Each append commits by recording the partitions' offset bounds. Jobs read only up to those
    bounds, so they never skip a file that is not yet visible.

    Externally written files have no recorded bounds. Jobs discover them as they appear and process all
    new files in one micro-batch. Set ``files_per_batch`` only if file modification times are in offset
    order. ``schema`` may extend the record schema with extra columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        schema: str = RECORD_SCHEMA,
    ) -> None:
        self.spark = spark
        self.path = path
        self._files_per_batch = files_per_batch
        self._schema = StructType.fromDDL(schema)
        # Spark returns partition columns last, so declare them last even if the directory is still empty.
        self._stored = StructType(
            sorted(self._schema, key=lambda field: field.name in PARTITION_KEYS)
        ).add(SEGMENT_COLUMN, "long")
        self._bounds = BatchTable(
            spark, f"{path}/_bounds", _BOUNDS_SCHEMA, merge=_merge_bounds
        )

    def read(
        self, start_offsets: Positions | None = None, ends: Positions | None = None
    ) -> DataFrame:
        """Read the log's current records, filtered by ``filter_records_between``."""
        return filter_records_between(self.scan(), start_offsets or {}, ends).drop(
            SEGMENT_COLUMN
        )

    def read_if_created(
        self, start_offsets: Positions | None = None, ends: Positions | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the log doesn't exist yet. Intended for writers."""
        exists = filesystem.exists(self.spark, self.path)
        return (
            self.read(start_offsets, ends)
            if exists
            else create_empty_df(self.spark, self._schema)
        )

    def scan(self) -> DataFrame:
        """Read all records with ``SEGMENT_COLUMN``, which enables partition pruning in later offset filters."""
        return self._restore(self._files())

    def settled(self) -> DataFrame:
        """Like ``scan``, but exclude records from an uncommitted append."""
        return filter_records_between(
            self.scan(), {}, self.settled_ends() if self._has_bounds() else None
        )

    def follow(
        self,
        subscription: Subscription,
        start_offsets: Positions,
        max_per_partition: int | None = None,
    ) -> LogStream:
        """See ``Log.follow``.

        Spark does not push filters or projections into a micro-batch, so every action on one would decode all its
        records. The stream therefore carries only offset bounds or file paths, and batch scans fetch the records.
        """
        return (self._follow_bounds if self._has_bounds() else self._follow_files)(
            subscription, start_offsets
        )

    def tail(
        self,
        subscription: Subscription,
        timestamp_ms: int,
        known: Positions | None = None,
    ) -> Positions:
        """See ``Log.tail``."""
        known = known or {}
        unknown_partitions_df = (
            subscription.without(known)
            .select(self.settled())
            .filter(lookup_partition_offset(known).isNull())
        )
        return to_positions(tail_positions(unknown_partitions_df, timestamp_ms))

    def extent(self, subscription: Subscription) -> OffsetStep:
        """See ``Log.extent``."""
        bounds = (
            self._bounds.read() if self._has_bounds() else partition_bounds(self.scan())
        )
        return _bounds_to_step(subscription.select(bounds))

    def settled_ends(self) -> Positions:
        """Return each partition's end offset as of the last committed append."""
        return _bounds_to_step(self._bounds.read()).ends

    def ends(self) -> DataFrame:
        """Return the ``next_offset`` to write for each partition that has ever had records."""
        committed_ends = self.settled_ends()
        return positions_to_df(
            self.spark,
            committed_ends
            | _bounds_to_step(
                partition_bounds(self.read_if_created(committed_ends))
            ).ends,
        )

    def remember_ends(self, ends: DataFrame) -> None:
        """Reserve all offsets below ``ends``, for records that have expired or are stored in another log."""
        self._adopt()
        self._record(
            ends.selectExpr(
                *PARTITION_KEYS, "NULL AS start_offset", "next_offset AS end_offset"
            )
        )

    def append(self, records: DataFrame) -> None:
        """Append records whose offsets start at the partitions' current ``ends``."""
        self._adopt()
        log_writer(records.to(self._schema)).mode("append").parquet(self.path)
        self._record(partition_bounds(self.read(self.settled_ends())))

    def append_missing(self, records: DataFrame) -> None:
        """Append the records past the committed end offsets. Idempotent, even after a crash.

        Deduplicates only against rows left by an interrupted append, which must all be present in ``records``.
        """
        self._adopt()
        committed_ends = self.settled_ends()
        new_df = filter_records_between(records, committed_ends)
        uncommitted_df = self.read_if_created(committed_ends)
        if not uncommitted_df.isEmpty():
            compare_cols = [name for name in self._schema.names if name != "ts_ms"]
            if (
                not uncommitted_df.select(compare_cols)
                .exceptAll(new_df.select(compare_cols))
                .isEmpty()
            ):
                raise RuntimeError(
                    f"{self.path} holds part of another append, which must be completed first"
                )
            new_df = new_df.join(uncommitted_df, list(POSITION_KEYS), "left_anti")
        self.append(new_df)

    def _follow_bounds(
        self, subscription: Subscription, start_offsets: Positions
    ) -> LogStream:
        current_offsets = dict(start_offsets)

        @contextmanager
        def read_batch(bounds: DataFrame) -> Iterator[DataFrame]:
            end_offsets = _bounds_to_step(_merge_bounds(bounds)).ends
            yield filter_records_between(self.scan(), current_offsets, end_offsets)
            current_offsets.update(max_positions(current_offsets, end_offsets))

        return LogStream(
            subscription.select(
                stream_files(self.spark, f"{self._bounds.path}/*/*", _BOUNDS_SCHEMA)
            ),
            read_batch,
        )

    def _follow_files(
        self, subscription: Subscription, start_offsets: Positions
    ) -> LogStream:
        def select_unread(raw_df: DataFrame) -> DataFrame:
            with_file_df = self._restore(
                raw_df, col("_metadata.file_path").alias("file")
            )
            return filter_records_between(
                subscription.select(with_file_df), start_offsets
            )

        @contextmanager
        def read_batch(files_df: DataFrame) -> Iterator[DataFrame]:
            is_new = col("file").isin(
                [file for (file,) in files_df.distinct().collect()]
            )
            yield select_unread(self._files()).filter(is_new).drop("file")

        stream = stream_files(
            self.spark, self.path, self._stored, self._files_per_batch
        )
        return LogStream(
            select_unread(stream).select("file"), read_batch, seekable=False
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path)

    def _has_bounds(self) -> bool:
        return not filesystem.is_file(self.spark, self.path) and filesystem.exists(
            self.spark, self._bounds.path
        )

    def _adopt(self) -> None:
        """Initialize the bounds table before the first append, backfilling it from any existing data."""
        if not filesystem.exists(self.spark, self.path):
            filesystem.create_marker(self.spark, f"{self._bounds.path}/_created")
        elif not self._has_bounds():
            # Spark cannot read files at different directory depths as one table and would skip some of them.
            if not self.scan().filter(col(SEGMENT_COLUMN).isNull()).isEmpty():
                raise ValueError(
                    f"{self.path} is not laid out in segments; export it to a new folder to append"
                )
            self._record(partition_bounds(self.scan()))

    def _record(self, bounds: DataFrame) -> None:
        self._bounds.write(bounds, self._bounds.next_batch_no())

    def _restore(self, raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
        records = raw_df.select(*self._schema.names, SEGMENT_COLUMN, *extra_cols)
        is_dir = not filesystem.is_file(self.spark, self.path)
        if is_dir and filesystem.exists(self.spark, f"{self.path}/{_NULL_TOPIC_DIR}"):
            return records.fillna("", ["topic"])
        return records


def open_topic_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Open the ``topic_log`` table in ``data_dir``."""
    return FolderLog(spark, table_path(data_dir, "topic_log"))
