"""Filter, encode, decode and format log records."""

from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.functions.lines import format_record
from streamtally.functions.text import (
    decode_utf8,
    encode_utf8,
    is_damaged,
    payload_bytes,
)
from streamtally.schemas import POSITION_KEYS


@dataclass(frozen=True)
class Subscription:
    """The topics that a consumer reads, optionally limited to specific partitions. Topic names match exactly."""

    topics: Sequence[str] | None = None
    partitions: Sequence[int] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.topics, str):
            raise TypeError("topics must be a list of names, not one name")

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the subscribed topics and partitions; ``None`` matches all topics or partitions."""
        if self.topics is not None:
            rows = rows.filter(col("topic").isin(list(self.topics)))
        if self.partitions is not None:
            rows = rows.filter(col("partition_no").isin(list(self.partitions)))
        return rows

    def without(self, excluded: Container[tuple[str, int]]) -> "Subscription":
        """Drop the assigned partitions that are in ``excluded`` for every topic. If none remain, nothing is read."""
        if self.topics is None or self.partitions is None:
            return self
        remaining = [
            partition_no
            for partition_no in self.partitions
            if any((topic, partition_no) not in excluded for topic in self.topics)
        ]
        return Subscription(self.topics, remaining)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition freshly read input across all cores if it has too few partitions to keep them busy.

    Tokenizing text multiplies the row count, so it is cheaper to repartition first. Large inputs already
    have more partitions than there are cores and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= num_cores:
        # Files are split by size, but row groups are read whole, so only one split per file is guaranteed to have rows.
        num_partitions = min(num_partitions, len(df.inputFiles()) or num_partitions)
    return df.repartition(num_cores) if num_partitions <= num_cores / 2 else df


def decode_records(raw_records: DataFrame) -> DataFrame:
    """Deduplicate raw records by position and decode them, flagging malformed UTF-8 as ``damaged``."""
    key = col("key_bytes")
    value = col("value_bytes")
    return raw_records.dropDuplicates(list(POSITION_KEYS)).select(
        *POSITION_KEYS,
        decode_utf8(key).alias("msg_key"),
        decode_utf8(value).alias("msg_value"),
        (is_damaged(key) | is_damaged(value)).alias("damaged"),
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``seq``, encode them as UTF-8 for the broker and add their payload size."""
    return messages.dropDuplicates(["seq"]).select(
        "seq",
        "topic",
        encode_utf8(col("msg_key")).alias("key_bytes"),
        encode_utf8(col("msg_value")).alias("value_bytes"),
        payload_bytes().alias("payload_bytes"),
    )


def format_record_lines(records: DataFrame) -> DataFrame:
    """Return each record's position and its printable ``line``."""
    line = format_record(col("log_offset"), col("msg_key"), col("msg_value"))
    return records.select(*POSITION_KEYS, line.alias("line"))
