"""Durable stores for consumer group offsets. Both keep the full history and resolve it by last-write-wins."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
)

from streamtally.functions.cells import ROW_KEY_SEPARATOR, extract_topic
from streamtally.functions.clock import now_ms
from streamtally.operators.cells import (
    CELL_KEY_COLUMNS,
    reparse_for_group,
    parse_cells,
    positions_to_cells,
)
from streamtally.operators.positions import get_committed_positions
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import Positions, positions_to_df, to_positions
from streamtally.schemas import CELL_SCHEMA, COMMIT_SCHEMA, PARTITION_KEYS, READER_KEYS
from streamtally.sources.batches import BatchTable
from streamtally.workspace import materialize

_MAX_REPORTED_CELLS = 5


class MalformedOffsetsError(ValueError):
    """Raised when a group's stored offsets cannot be parsed, so its consumer must not start."""


def group_commits(
    commits: DataFrame, group: str, subscription: Subscription
) -> DataFrame:
    """Filter commits to one consumer group and the subscribed partitions."""
    return subscription.select(commits.filter(col("group_id") == group))


def filter_group_cells(
    cells: DataFrame, group: str, subscription: Subscription
) -> DataFrame:
    """Filter cells to one consumer group's row keys for the subscribed topics.

    Without explicit topics, returns every cell that may belong to the group. Row keys can be ambiguous:
    ``t:other:g`` belongs to group ``g`` if topic ``t:other`` exists, and to group ``other:g`` otherwise.
    """
    suffix = ROW_KEY_SEPARATOR + group
    if subscription.topics is not None:
        return cells.filter(
            col("row_key").isin([topic + suffix for topic in subscription.topics])
        )
    return cells.filter(col("row_key").endswith(suffix))


def _collect_validated_positions(parsed_df: DataFrame) -> Positions:
    """Collect positions from a group's current cells. Raises ``MalformedOffsetsError`` if any is malformed."""
    cells = sorted(parsed_df.collect(), key=lambda cell: cell.qualifier)
    if malformed := [cell for cell in cells if cell.problem][:_MAX_REPORTED_CELLS]:
        details = "; ".join(
            f"{cell.row_key!r} {cell.qualifier!r} = {cell.cell_value!r}"
            for cell in malformed
        )
        raise MalformedOffsetsError(f"malformed offset cells: {details}")
    return {(cell.topic, cell.partition_no): cell.next_offset for cell in cells}


class OffsetStore(ABC):
    """Base class for a directory of versioned positions. Supports a single writer at a time."""

    _schema: str
    _version_column: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, self._schema)
        # Cached highest version, and the save count at which it was cached.
        self._last_version, self._saves = 0, 0

    @classmethod
    def copy_of(cls, history: DataFrame, path: str, exist_ok: bool = False) -> Self:
        """Create a store seeded with another store's history, or reopen an existing one if ``exist_ok`` is set."""
        store = cls(history.sparkSession, path)
        if not store._table.folders():
            store._table.write(history, batch_no=0)
        elif not exist_ok:
            raise FileExistsError(f"there is an offset store at {path} already")
        return store

    def history(self) -> DataFrame:
        """Return all rows written so far."""
        return self._table.read()

    def load(
        self,
        group: str,
        subscription: Subscription,
        filter_existing_topics: Callable[[list[str]], Collection[str]],
    ) -> tuple[Positions, int]:
        """Return a group's subscribed positions and its latest version across all topics, or 0 if it has none.

        ``filter_existing_topics`` returns which of the given topics exist in the log. It is called only to resolve
        topic names containing the separator, or to check whether a malformed row affects a consumer of all topics.
        """
        topic_versions = dict(self._topic_versions(group).collect())
        if ambiguous_topics := [
            topic for topic in topic_versions if ROW_KEY_SEPARATOR in topic
        ]:
            missing_topics = set(ambiguous_topics).difference(
                filter_existing_topics(ambiguous_topics)
            )
            topic_versions = {
                topic: version
                for topic, version in topic_versions.items()
                if topic not in missing_topics
            }
        topics = [
            topic
            for topic in topic_versions
            if subscription.topics is None or topic in subscription.topics
        ]

        def load_positions(topic_names: Collection[str]) -> Positions:
            return (
                to_positions(
                    self.positions(
                        group, replace(subscription, topics=list(topic_names))
                    )
                )
                if topic_names
                else {}
            )

        try:
            positions = load_positions(topics)
        except MalformedOffsetsError:
            if subscription.topics is not None:
                raise
            positions = load_positions(filter_existing_topics(topics))
        return positions, max([0, *topic_versions.values()])

    @abstractmethod
    def positions(self, group: str, subscription: Subscription) -> DataFrame:
        """Return the group's ``next_offset`` for each subscribed partition that has one stored."""

    def save(self, positions: DataFrame) -> int:
        """Atomically write positions that supersede all earlier ones, and return their version."""
        return self._append(
            lambda first_version: self._versioned(positions, first_version)
        )

    def advance(self, group: str, positions: Positions) -> int:
        """Like ``save``, for a non-empty mapping of one group's positions."""
        positions_df = positions_to_df(self._table.spark, positions).withColumn(
            "group_id", lit(group)
        )
        return self._append(
            lambda first_version: self._versioned(positions_df, first_version),
            self._versions_for(len(positions)),
        )

    def save_progress(self, positions: DataFrame) -> int:
        """Like ``save``, for several successive positions per consumer. All are stored, and the highest offset wins."""
        return self._append(
            lambda first_version: self._versioned(
                positions, first_version, in_turn=True
            )
        )

    @abstractmethod
    def _topic_versions(self, group: str) -> DataFrame:
        """Return the highest version for each topic in which the group may have saved positions."""

    @abstractmethod
    def _versioned(
        self, positions: DataFrame, first_version: int, in_turn: bool = False
    ) -> DataFrame:
        """Convert positions to stored rows versioned from ``first_version``, in offset order if ``in_turn`` is set."""

    @abstractmethod
    def _versions_for(self, num_positions: int) -> int:
        """Return the number of versions used by saving ``num_positions`` positions from one Spark partition."""

    def _first_version(self, min_version: int) -> int:
        return min_version

    def _append(
        self, build_rows: Callable[[int], DataFrame], num_versions: int | None = None
    ) -> int:
        """Append the rows returned by ``build_rows(first_version)`` and return the highest version.

        If ``num_versions`` is not given, the highest version is read back from the written data.
        """
        batch_no = self._table.next_batch_no()
        previous_version = (
            self._last_version
            if batch_no == self._saves
            else self._highest_version(self.history())
        )
        first_version = self._first_version(previous_version + 1)
        self._table.write(build_rows(first_version), batch_no)
        max_version = (
            first_version + num_versions - 1
            if num_versions
            else self._highest_version(self._table.last_write())
        )
        self._last_version, self._saves = (
            max(previous_version, max_version),
            batch_no + 1,
        )
        return self._last_version

    def _highest_version(self, df: DataFrame) -> int:
        return df.agg(greatest(F.max(self._version_column), lit(0))).first()[0]


class CellStore(OffsetStore):
    """Stores positions as versioned text cells in a wide-column table layout."""

    _schema = CELL_SCHEMA
    _version_column = "cell_version"

    def positions(self, group: str, subscription: Subscription) -> DataFrame:
        """See ``OffsetStore.positions``. Raises ``MalformedOffsetsError`` if a current cell is malformed."""
        parsed_df = reparse_for_group(
            parse_cells(filter_group_cells(self.history(), group, subscription)), group
        )
        return subscription.select(
            positions_to_df(self._table.spark, _collect_validated_positions(parsed_df))
        )

    def put(self, cells: DataFrame) -> int:
        """Write a new version of only the given cells and return that version."""
        return self._append(
            lambda first_version: cells.withColumn("cell_version", lit(first_version))
        )

    def _topic_versions(self, group: str) -> DataFrame:
        cells = filter_group_cells(self.history(), group, Subscription())
        return cells.groupBy(extract_topic(col("row_key"), group)).agg(
            F.max("cell_version")
        )

    def _versioned(
        self, positions: DataFrame, first_version: int, in_turn: bool = False
    ) -> DataFrame:
        version_increment = (
            row_number().over(Window.partitionBy(*READER_KEYS).orderBy("next_offset"))
            - 1
            if in_turn
            else lit(0)
        )
        cells = positions_to_cells(
            positions,
            (lit(first_version).cast("long") + version_increment).alias("cell_version"),
        )
        # Padded forms of zero, such as 00, are the only qualifiers that sort after their partition's canonical
        # form and would shadow it, so also update them in rows that have them.
        partition_zero_cells = cells.filter(col("qualifier") == "0").drop("qualifier")
        return cells.unionByName(
            partition_zero_cells.join(self._padded_zeros, ["row_key", "cell_family"])
        )

    def _versions_for(self, num_positions: int) -> int:
        return 1

    def _first_version(self, min_version: int) -> int:
        return max(min_version, now_ms())

    @cached_property
    def _padded_zeros(self) -> DataFrame:
        padded_keys_df = (
            self.history()
            .filter(col("qualifier").rlike(r"\A00+\z"))
            .select(*CELL_KEY_COLUMNS)
        )
        return (
            padded_keys_df.limit(0)
            if padded_keys_df.isEmpty()
            else materialize(padded_keys_df.distinct())
        )


class CommitStore(OffsetStore):
    """Stores positions as a log of offset commits, like a Kafka broker. A null offset acts as a tombstone."""

    _schema = COMMIT_SCHEMA
    _version_column = "commit_id"

    def positions(self, group: str, subscription: Subscription) -> DataFrame:
        """See ``OffsetStore.positions``."""
        return get_committed_positions(
            group_commits(self.history(), group, subscription)
        ).select(*PARTITION_KEYS, "next_offset")

    def _topic_versions(self, group: str) -> DataFrame:
        return (
            group_commits(self.history(), group, Subscription())
            .groupBy("topic")
            .agg(F.max("commit_id"))
        )

    def _versioned(
        self, positions: DataFrame, first_version: int, in_turn: bool = False
    ) -> DataFrame:
        # Commit IDs only need to be unique, and increasing for each consumer.
        ordered_df = (
            positions.repartition(*READER_KEYS).sortWithinPartitions("next_offset")
            if in_turn
            else positions
        )
        return ordered_df.withColumns(
            {
                "commit_ms": lit(now_ms()),
                "commit_id": first_version + monotonically_increasing_id(),
            }
        )

    def _versions_for(self, num_positions: int) -> int:
        return num_positions
