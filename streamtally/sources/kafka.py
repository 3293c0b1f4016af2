"""Kafka-backed log. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    struct,
    try_element_at,
    unix_millis,
    when,
)

from streamtally.functions.cells import parse_decimal
from streamtally.functions.text import decode_utf8, encode_utf8
from streamtally.operators.cells import EARLIEST
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import Positions, OffsetStep, filter_records_between
from streamtally.schemas import PARTITION_KEYS
from streamtally.sources.logs import LogStream
from streamtally.workspace import persisted

CONNECTOR = "kafka"
SEQ_HEADER = "send_seq"
RUN_HEADER = "send_run"

# Acks from all in-sync replicas, no retries, 16 KiB batches, 1 ms linger and a 32 MiB buffer.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "0",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
    "kafka.enable.idempotence": "false",
}

_CREATE_TIME = 0
_LOG_APPEND_TIME = 1


def broker_offsets(
    spark: SparkSession,
    options: Mapping[str, str],
    topics: Sequence[str] | None,
    timestamp_ms: int | None = None,
) -> OffsetStep:
    """Fetch each partition's earliest offset and its end offset, either now or as of ``timestamp_ms``.

    Covers all non-internal topics if ``topics`` is ``None``. Uses the Java client bundled with the
    connector, without joining a consumer group or fetching records.
    """
    kafka = spark._jvm.org.apache.kafka
    properties = spark._jvm.java.util.Properties()
    properties.putAll(
        {
            key.removeprefix("kafka."): value
            for key, value in options.items()
            if key.startswith("kafka.")
        }
    )
    deserializer = kafka.common.serialization.ByteArrayDeserializer()
    consumer = kafka.clients.consumer.KafkaConsumer(
        properties, deserializer, deserializer
    )
    try:
        topic_metadata = consumer.listTopics()
        topic_names = [
            name
            for name in topic_metadata
            if (not name.startswith("__") if topics is None else name in topics)
        ]
        partition_keys = [
            (name, info.partition())
            for name in topic_names
            for info in topic_metadata[name]
        ]
        partitions = {key: kafka.common.TopicPartition(*key) for key in partition_keys}
        topic_partitions = list(partitions.values())
        earliest_offsets = consumer.beginningOffsets(topic_partitions)
        latest_offsets = consumer.endOffsets(topic_partitions)
        end_offsets = {key: latest_offsets[tp] for key, tp in partitions.items()}
        if timestamp_ms is not None:
            # Clamp to 2**31 because Py4J would pass a smaller value as an Integer. No record is that old.
            time_offsets = consumer.offsetsForTimes(
                dict.fromkeys(topic_partitions, max(timestamp_ms, 2**31))
            )
            end_offsets |= {
                key: time_offsets[tp].offset()
                for key, tp in partitions.items()
                if time_offsets[tp] is not None
            }
        return OffsetStep(
            {key: earliest_offsets[tp] for key, tp in partitions.items()}, end_offsets
        )
    finally:
        consumer.close()


def _get_header(name: str) -> Column:
    last_header = try_element_at(
        F.filter("headers", lambda header: header["key"] == name), lit(-1)
    )
    return decode_utf8(last_header["value"])


def from_kafka(kafka_df: DataFrame, fetched_ms: Column | None = None) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema.

    The arrival time is the broker's timestamp. For topics that store the producer's timestamp instead,
    ``fetched_ms`` is used if given, so that clock skew cannot assign a record to a past batch.
    """
    timestamp_ms = unix_millis("timestamp")
    timestamp_type = col("timestampType")
    arrival_ms = (
        timestamp_ms
        if fetched_ms is None
        else when(timestamp_type == _LOG_APPEND_TIME, timestamp_ms).otherwise(
            fetched_ms
        )
    )
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("log_offset"),
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("msg_value"),
        arrival_ms.alias("ts_ms"),
        when(timestamp_type == _CREATE_TIME, timestamp_ms).alias("created_ms"),
        parse_decimal(_get_header(SEQ_HEADER), "bigint").alias("send_seq"),
    )


def to_kafka(messages: DataFrame, run_id: str) -> DataFrame:
    """Convert sendable messages to rows for Spark's Kafka sink, with ``seq`` and ``run_id`` as headers."""
    header_values = {SEQ_HEADER: col("seq").cast("string"), RUN_HEADER: lit(run_id)}
    headers = [
        struct(lit(name).alias("key"), encode_utf8(value).alias("value"))
        for name, value in header_values.items()
    ]
    return messages.select(
        "topic",
        col("partition_no").alias("partition"),
        encode_utf8(col("msg_key")).alias("key"),
        encode_utf8(col("msg_value")).alias("value"),
        array(headers).alias("headers"),
    )


def _compact_json(obj: object) -> str:
    return json.dumps(obj, separators=(",", ":"))


class KafkaLog:
    """A log backed by Kafka topics. ``options``, e.g. credentials or ``minPartitions``, are passed to the connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def follow(
        self,
        subscription: Subscription,
        start_offsets: Positions,
        max_per_partition: int | None = None,
    ) -> LogStream:
        """See ``Log.follow``. The connector limits the batch total, so a partition may use others' spare capacity."""
        options = self._reading(subscription, start_offsets, max_per_partition)
        kafka_df = self.spark.readStream.format(CONNECTOR).options(**options).load()
        # A checkpoint overrides startingOffsets and may replay a batch whose offsets were already saved.
        return LogStream(
            filter_records_between(
                from_kafka(kafka_df, unix_millis(current_timestamp())), start_offsets
            ),
            persisted,
        )

    def tail(
        self,
        subscription: Subscription,
        timestamp_ms: int,
        known: Positions | None = None,
    ) -> Positions:
        """See ``Log.tail``. Includes idle and empty partitions."""
        end_offsets = self._offsets(subscription, timestamp_ms).ends
        return {
            partition: offset
            for partition, offset in end_offsets.items()
            if partition not in (known or {})
        }

    def extent(self, subscription: Subscription) -> OffsetStep:
        """See ``Log.extent``."""
        return self._offsets(subscription)

    def read(
        self,
        subscription: Subscription,
        start_offsets: Positions | None = None,
        run_id: str | None = None,
    ) -> DataFrame:
        """Batch-read the subscribed records, optionally starting at ``start_offsets`` and filtered by ``run_id``."""
        kafka_df = (
            self.spark.read.format(CONNECTOR)
            .options(**self._reading(subscription, start_offsets or {}))
            .load()
        )
        return from_kafka(
            kafka_df
            if run_id is None
            else kafka_df.filter(_get_header(RUN_HEADER) == run_id)
        )

    def send(
        self, messages: DataFrame, run_id: str, preserve_order: bool = False
    ) -> None:
        """Send messages to their partitions, tagged with ``run_id``. Task retries may produce duplicates.

        ``preserve_order`` writes each partition in ``seq`` order. Kafka only guarantees order for a single producer,
        so this gives up parallelism within a partition. Otherwise, consumers recover the order from the header.
        """
        if preserve_order:
            messages = messages.repartition(*PARTITION_KEYS).sortWithinPartitions("seq")
        writer = to_kafka(messages, run_id).write.format(CONNECTOR)
        writer.options(**(PRODUCER_OPTIONS | self._options)).mode("append").save()

    def _offsets(
        self, subscription: Subscription, timestamp_ms: int | None = None
    ) -> OffsetStep:
        partitions = subscription.partitions
        bounds = broker_offsets(
            self.spark, self._options, subscription.topics, timestamp_ms
        )
        return OffsetStep(
            *(
                {
                    key: offset
                    for key, offset in offsets.items()
                    if partitions is None or key[1] in partitions
                }
                for offsets in bounds
            )
        )

    def _reading(
        self,
        subscription: Subscription,
        start_offsets: Positions,
        max_per_partition: int | None = None,
    ) -> dict[str, str]:
        """Build the connector's read options. Missing or expired start offsets fall back to the earliest offset."""
        earliest_offsets = self.extent(subscription).starts
        offsets_by_topic = defaultdict(dict)
        if not earliest_offsets:
            raise ValueError(f"the cluster has no partition of {subscription}")
        for (topic, partition_no), earliest_offset in sorted(earliest_offsets.items()):
            start_offset = start_offsets.get((topic, partition_no), earliest_offset)
            offsets_by_topic[topic][partition_no] = (
                start_offset if start_offset > earliest_offset else EARLIEST
            )
        options = {
            "includeHeaders": "true",
            "startingOffsets": _compact_json(offsets_by_topic),
        }
        if subscription.partitions is None:
            options["subscribe"] = ",".join(subscription.topics or offsets_by_topic)
        else:
            options["assign"] = _compact_json(
                {
                    topic: list(partitions)
                    for topic, partitions in offsets_by_topic.items()
                }
            )
        if max_per_partition is not None:
            options["maxOffsetsPerTrigger"] = str(
                max_per_partition * len(earliest_offsets)
            )
        return options | self._options
