"""Publish message tables to a Parquet log or to Kafka."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from streamtally.functions.clock import now_ms
from streamtally.functions.lines import format_count
from streamtally.functions.partitions import constant_rule
from streamtally.operators import publishing
from streamtally.operators.ordered import with_sorted_row_index
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import positions_to_df, to_positions
from streamtally.schemas import PARTITION_KEYS
from streamtally.sources.batches import save_result
from streamtally.sources.kafka import KafkaLog
from streamtally.sources.logs import FolderLog
from streamtally.workspace import materialize, persisted


@dataclass(frozen=True, eq=False)
class Publisher:
    """Appends messages to a Parquet log. Messages rejected by the latest call are stored at ``failures_path``."""

    log: FolderLog
    topics: DataFrame
    failures_path: str
    rule: Column = field(default_factory=constant_rule)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Append all valid messages without deduplicating against the log, and return the receipts."""
        with self.validated(messages) as (valid_messages, failed_messages):
            return publishing.build_receipts(self.send(valid_messages), failed_messages)

    def resume(
        self, messages: DataFrame, delivered_records: DataFrame | None = None
    ) -> DataFrame:
        """Append the valid messages that are in neither the log nor ``delivered_records``.

        Returns the new records. Use this to finish an interrupted ``publish``.
        """
        delivered_seqs = self.log.read_if_created().select("send_seq")
        if delivered_records is not None:
            delivered_seqs = delivered_seqs.union(delivered_records.select("send_seq"))
        with self.validated(
            materialize(publishing.find_undelivered_messages(messages, delivered_seqs))
        ) as (valid_messages, _):
            return self.send(valid_messages)

    @contextmanager
    def validated(self, messages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the valid messages, ready for ``send``, and the saved failures, scanning the input only once."""
        with persisted(
            publishing.route(messages, self.topics, self.rule)
        ) as routed_messages:
            yield publishing.filter_valid_messages(routed_messages), save_result(
                publishing.failures(routed_messages), self.failures_path
            )

    def send(self, valid_messages: DataFrame) -> DataFrame:
        """Append validated messages and return their records, read back from the log to confirm the write.

        None of the log's pre-existing files are opened.
        """
        end_offsets = self.log.ends()
        self.log.append(
            publishing.messages_to_records(
                publishing.with_send_index(valid_messages), end_offsets, now_ms()
            )
        )
        return self.log.read(to_positions(end_offsets))


def _compute_batch_checksums(messages: DataFrame) -> DataFrame:
    return messages.groupBy("created_ms").agg(
        count("*"), bit_xor(xxhash64("msg_value"))
    )


def publish_counts(counts: DataFrame, log: FolderLog, topic: str) -> DataFrame:
    """Publish counts to partition 0 of a topic, sorted by ``batch_ms`` and word, and return the topic's records.

    Each record's key is the word, its value is the formatted pair and its ``created_ms`` is the batch time. Each
    batch is published in full, exactly once. Consumers may have read published batches, so if any input batch up to
    the last published one differs from the topic's copy, this raises ``ValueError`` and appends nothing.
    """
    in_topic = col("topic") == topic
    batch_ms = col("created_ms")
    end_offsets = log.settled_ends()
    count_line = format_count(col("word"), col("cnt"))
    with persisted(
        counts.select("batch_ms", "word", count_line).toDF(
            "created_ms", "msg_key", "msg_value"
        )
    ) as messages:
        published_records = log.read_if_created(ends=end_offsets).filter(in_topic)
        last_batch_ms = published_records.agg(F.max(batch_ms)).first()[0]
        if last_batch_ms is not None:
            changed_batch = (
                _compute_batch_checksums(messages.filter(batch_ms <= last_batch_ms))
                .subtract(_compute_batch_checksums(published_records))
                .first()
            )
            if changed_batch:
                raise ValueError(
                    f"batch {changed_batch.created_ms} has changed since {topic} was published up to {last_batch_ms}"
                )
            messages = messages.filter(batch_ms > last_batch_ms)
        routing_cols = {
            "topic": lit(topic),
            "partition_no": lit(0),
            "seq": lit(None).cast("long"),
        }
        indexed_messages = with_sorted_row_index(
            messages.withColumns(routing_cols),
            PARTITION_KEYS,
            ["created_ms", "msg_key"],
            "place",
        )
        log.append_missing(
            publishing.messages_to_records(
                indexed_messages, positions_to_df(log.spark, end_offsets), now_ms()
            )
        )
    return log.read().filter(in_topic)


def publish_to_kafka(
    messages: DataFrame,
    topics: DataFrame,
    kafka_log: KafkaLog,
    partitioner: Column | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Send the valid messages to Kafka and return a receipt for every message.

    Spark's Kafka sink does not report offsets, so receipts are built by reading from each partition's previous
    end offset and keeping the records tagged with this run's id. This does not rely on timestamps.
    """
    run_id = uuid.uuid4().hex
    all_topics = Subscription()
    end_offsets = kafka_log.extent(all_topics).ends
    routed_messages = materialize(
        publishing.route(
            messages, topics, constant_rule() if partitioner is None else partitioner
        )
    )
    kafka_log.send(publishing.filter_valid_messages(routed_messages), run_id, in_order)
    return publishing.reconcile_deliveries(
        routed_messages, kafka_log.read(all_topics, end_offsets, run_id)
    )
