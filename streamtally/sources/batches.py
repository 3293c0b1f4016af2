"""Idempotent batch outputs that stay correct when a batch is retried.

Every write goes to a new subdirectory, a *part*, and is committed only once Spark adds its success marker.
Writing batch ``n`` supersedes any earlier write of batch ``n`` or later. Readers therefore never see a
partial write, a crash never loses committed data, and nothing is overwritten or renamed, which makes
the layout safe on object stores. Each directory supports a single writer at a time.
"""

import re
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.types import StructType

from streamtally import filesystem
from streamtally.sources.tables import create_empty_df

# Compact once there are MERGE_PARTS parts, and only if their total size is at least MERGE_GROWTH times the
# largest. Each row is then rewritten O(log n) times, and small batches never trigger a rewrite of a backlog.
MERGE_PARTS = 8
MERGE_GROWTH = 4

# How long a writer retains its own superseded parts so that in-flight readers can finish.
READER_GRACE_S = 6 * 3600

MergeFunction = Callable[[DataFrame], DataFrame]

# Approximate maximum number of ranges used to cover the keys of a batch.
_SPANS = 16

# Maximum number of keys collected from a batch for use in a query plan.
MAX_LISTED_KEYS = 10_000

_COMPLETE = "_SUCCESS"
_PART_PATH = re.compile(r"/write_(\d+)/batches_(-?\d+)_(-?\d+)$")


class _Part(NamedTuple):
    sequence: int
    first_batch: int
    last_batch: int


class BatchDirectory:
    """A directory of parts that tracks which ones are active, i.e. committed and not superseded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        # Active parts as of this instance's last write, cached to avoid listing until another writer adds one.
        self._written: list[_Part] | None = None
        self._own: set[_Part] = set()
        self._retired: deque[tuple[float, _Part]] = deque()

    def folders(self) -> list[str]:
        """Return the paths of the active parts, oldest first. Any other part in the directory is obsolete."""
        return [self._folder(part) for part in self._parts()]

    def next_batch_no(self) -> int:
        """Return the batch number to use for an append."""
        parts = self._parts()
        return parts[-1].last_batch + 1 if parts else 0

    def discard(self, batch_no: int) -> None:
        """Roll back an unfinished last batch numbered ``batch_no`` or higher."""
        unfinished_parts = [
            part for part in self._parts() if part.last_batch >= batch_no
        ]
        if len(unfinished_parts) > 1:
            raise ValueError(
                f"{self.path} is several batches ahead of batch {batch_no}, which no crash explains"
            )
        if unfinished_parts:
            with self._new_part(batch_no, batch_no) as part_dir:
                filesystem.create_marker(self.spark, f"{part_dir}/{_COMPLETE}")

    def _write_folder(self, sequence: int) -> str:
        return f"{self.path}/write_{sequence:09d}"

    def _folder(self, part: _Part) -> str:
        return f"{self._write_folder(part.sequence)}/batches_{part.first_batch}_{part.last_batch}"

    def _listed(self) -> list[_Part]:
        matches = map(
            _PART_PATH.search, filesystem.list_grandchild_paths(self.spark, self.path)
        )
        return sorted(_Part(*map(int, match.groups())) for match in matches if match)

    def _current(self) -> list[_Part]:
        if self._written and not filesystem.exists(
            self.spark, self._write_folder(self._written[-1].sequence + 1)
        ):
            return self._written
        self._written = None
        parts: list[_Part] = []
        for part in reversed(self._listed()):
            is_superseded = parts and parts[0].first_batch <= part.first_batch
            if not is_superseded and filesystem.exists(
                self.spark, f"{self._folder(part)}/{_COMPLETE}"
            ):
                parts.insert(0, part)
        return parts

    def _parts(self, before: int | None = None) -> list[_Part]:
        parts = self._current()
        if before is None:
            return parts
        if any(part.first_batch < before <= part.last_batch for part in parts):
            raise ValueError(
                f"batch {before} of {self.path} was merged with earlier ones and cannot be repeated"
            )
        return [part for part in parts if part.last_batch < before]

    @contextmanager
    def _new_part(self, first_batch: int, last_batch: int) -> Iterator[str]:
        """Yield the directory for a new part. The caller must write its data and success marker."""
        retained_parts = self._parts(before=first_batch)
        existing_parts = self._written or self._listed()
        part = _Part(
            existing_parts[-1].sequence + 1 if existing_parts else 0,
            first_batch,
            last_batch,
        )
        self._written = None
        yield self._folder(part)
        self._written = [*retained_parts, part]
        self._own.add(part)
        self._retire(self._own.difference(self._written))

    def _save(self, writer: DataFrameWriter, first_batch: int, last_batch: int) -> None:
        with self._new_part(first_batch, last_batch) as part_dir:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(part_dir)

    def _retire(self, superseded_parts: set[_Part]) -> None:
        now = time.monotonic()
        self._own -= superseded_parts
        self._retired.extend((now + READER_GRACE_S, part) for part in superseded_parts)
        while self._retired and self._retired[0][0] <= now:
            filesystem.remove_temp_dir(
                self.spark, self._write_folder(self._retired.popleft()[1].sequence)
            )


class BatchTextOutput(BatchDirectory):
    """A batch output that writes lines of UTF-8 text."""

    def write(
        self,
        lines: DataFrame,
        batch_no: int,
        order: Sequence[str],
        divide_by: Sequence[str] = (),
    ) -> None:
        """Write the ``line`` column, partitioned by ``divide_by``.

        Reading a subdirectory's files in name order yields its lines sorted by ``order``. Range partitioning
        spreads large outputs across tasks. Single-partition input is sorted locally, with no sampling or shuffle.
        """
        partitioned_df = (
            lines.repartitionByRange(*divide_by, *order)
            if lines.rdd.getNumPartitions() > 1
            else lines
        )
        sorted_df = partitioned_df.sortWithinPartitions(*divide_by, *order)
        writer = (
            sorted_df.select(*divide_by, "line")
            .write.partitionBy(*divide_by)
            .format("text")
        )
        self._save(writer, batch_no, batch_no)


class BatchTable(BatchDirectory):
    """A Parquet table that appends each batch, or upserts it if a ``merge`` function is given.

    ``merge`` reduces rows to one per key and must be associative and commutative. The table is
    merge-on-read, so write cost depends only on the batch size. Small parts are compacted during
    writes to limit the number of parts a reader has to open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._merge = merge
        self._sizes: dict[_Part, int] = {}

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Write a batch, replacing any earlier attempt. If ``merge`` is set, ``rows`` must have one row per key."""
        self._compact(before=batch_no)
        self._save(self._writer(rows), batch_no, batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally as it was ``before`` a batch. Later writes don't affect it."""
        return self._combine(self._parts(before))

    def last_write(self) -> DataFrame:
        """Return only the rows of the latest write."""
        return self._combine(self._parts()[-1:])

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.to(self._schema).write.format("parquet")

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self._schema)
        df = self.spark.read.schema(self._schema).parquet(*map(self._folder, parts))
        return (
            self._merge(df).to(self._schema) if self._merge and len(parts) > 1 else df
        )

    def _compact(self, before: int) -> None:
        """Compact earlier batches only: they are final, whereas the upcoming batch may be retried."""
        parts = self._parts(before)
        if len(parts) < MERGE_PARTS:
            return
        sizes = [
            self._sizes.get(part)
            or filesystem.size_in_bytes(self.spark, self._folder(part))
            for part in parts
        ]
        self._sizes = dict(zip(parts, sizes, strict=True))
        for start in range(len(parts) - MERGE_PARTS + 1):
            if sum(sizes[start:]) >= MERGE_GROWTH * max(sizes[start:]):
                compacted_df = self._combine(parts[start:])
                self._save(
                    self._writer(compacted_df),
                    parts[start].first_batch,
                    parts[-1].last_batch,
                )
                return


def _compute_key_ranges(keys: Sequence[int]) -> list[tuple[int, int]]:
    """Group sorted keys into equal-width buckets and return the min and max key of each."""
    buckets = (
        list(bucket)
        for _, bucket in groupby(
            keys, lambda key: key // ((keys[-1] - keys[0]) // _SPANS + 1)
        )
    )
    return [(bucket[0], bucket[-1]) for bucket in buckets]


class SortedTable(BatchTable):
    """A merge-on-read table whose files are sorted by an integer key, such as a timestamp, for data skipping.

    Data is skipped in Parquet pages of ``page_rows`` rows, so a range scan reads about one extra page per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        sorted_by: str,
        page_rows: int = 20_000,
    ) -> None:
        super().__init__(spark, path, schema, merge)
        self._key = sorted_by
        self._page_rows = page_rows

    def last_keys(self) -> list[int] | None:
        """Return the last write's sorted distinct keys, or ``None`` if there are more than ``MAX_LISTED_KEYS``."""
        rows = (
            self.last_write()
            .select(self._key)
            .distinct()
            .orderBy(self._key)
            .take(MAX_LISTED_KEYS + 1)
        )
        return (
            None
            if len(rows) > MAX_LISTED_KEYS
            else [key for (key,) in rows if key is not None]
        )

    def read_near_last_write(
        self,
        margin: int = 0,
        before: int | None = None,
        keys: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return a superset of the rows whose key is within ``margin`` of a key in the last write.

        A few literal range predicates are pushed down to Parquet, so a batch reads only the ranges it
        touches, even if it contains a very late row. Computing the ranges scans the last write twice,
        unless the result of ``last_keys`` is passed as ``keys``.
        """
        table_df = self.read(before)
        if len(self._parts()) < 2:
            return table_df
        key_col = col(self._key)
        key_ranges = self._last_spans() if keys is None else _compute_key_ranges(keys)
        if not key_ranges:
            return table_df.limit(0)
        return table_df.filter(
            reduce(
                or_,
                (
                    key_col.between(low - margin, high + margin)
                    for low, high in key_ranges
                ),
            )
        )

    def _last_spans(self) -> list[tuple[int, int]]:
        key_col = col(self._key)
        last_write_df = self.last_write()
        min_key, max_key = last_write_df.agg(F.min(key_col), F.max(key_col)).first()
        if min_key is None:
            return []
        bucket = call_function("div", key_col, lit((max_key - min_key) // _SPANS + 1))
        key_ranges = (
            last_write_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
        )
        return [(low, high) for _, low, high in key_ranges if low is not None]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = super()._writer(rows.sortWithinPartitions(self._key))
        return writer.option("parquet.page.row.count.limit", self._page_rows)


class SnapshotTable(BatchTable):
    """A small table that each batch fully replaces, e.g. for state carried between batches."""

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        return super()._combine(parts[-1:])


def save_result(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and return the data read back from storage."""
    table = BatchTable(rows.sparkSession, path, rows.schema)
    table.write(rows, batch_no=0)
    return table.read()


def load_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``save_result`` last wrote at ``path``."""
    part_dirs = BatchDirectory(spark, path).folders()
    if not part_dirs:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(*part_dirs)
