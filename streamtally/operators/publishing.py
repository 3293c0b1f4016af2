"""Convert outgoing messages to records: routing, validation, offset assignment and receipts.

Rows that share a ``seq`` are duplicate submissions of the same message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from streamtally.functions.lines import format_receipt
from streamtally.functions.text import payload_bytes
from streamtally.operators.ordered import integer_bucket_levels, with_row_index
from streamtally.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, PARTITION_KEYS

# A rejected message, as it was submitted, with the failure reason.
FAILURE_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"


def route(messages: DataFrame, topics: DataFrame, partitioner: Column) -> DataFrame:
    """Deduplicate messages and add the ``destination`` partition and the failure ``reason``, if any.

    An explicit partition takes precedence over ``partitioner``. The destination is null unless the
    topic has that partition. ``topics`` has one row per topic, so it is small enough to be auto-broadcast.
    """
    target_partition = coalesce("partition_no", partitioner)
    partition_exists = (target_partition >= 0) & (
        target_partition < col("partition_count")
    )
    reason = (
        when(col("partition_count").isNull(), "unknown_topic")
        .when(col("destination").isNull(), "unknown_partition")
        .when(payload_bytes() > col("max_message_bytes"), "too_large")
    )
    return (
        messages.join(topics, "topic", "left")
        .withColumn("destination", when(partition_exists, target_partition).cast("int"))
        .select(*messages.columns, "destination", reason.alias("reason"))
        # seq alone is sufficient, but including the other keys lets filters on them be pushed below the shuffle.
        .dropDuplicates(["seq", "topic", "destination", "reason"])
    )


def select_destinations(routed: DataFrame) -> DataFrame:
    """Return each routed message's key and destination ``partition_no``."""
    return routed.select(
        "seq", "topic", "msg_key", col("destination").alias("partition_no")
    )


def filter_valid_messages(routed: DataFrame) -> DataFrame:
    """Return the valid messages, with their destination as ``partition_no``."""
    valid = routed.filter(col("reason").isNull())
    return valid.withColumn("partition_no", col("destination")).drop(
        "destination", "reason"
    )


def failures(routed: DataFrame) -> DataFrame:
    """Return the invalid messages, matching ``FAILURE_SCHEMA``."""
    return routed.filter(col("reason").isNotNull()).drop("destination")


def with_send_index(messages: DataFrame) -> DataFrame:
    """Add ``place``, each valid message's zero-based index within its partition in ``seq`` order.

    Indexing stays parallel even if the partitioner sends every message to one partition.
    """
    return with_row_index(
        messages, PARTITION_KEYS, integer_bucket_levels(col("seq")), "place"
    )


def messages_to_records(
    indexed_messages: DataFrame, end_offsets: DataFrame, arrival_ms: int
) -> DataFrame:
    """Convert messages to records. Each offset is the partition's ``next_offset`` in ``end_offsets`` plus ``place``."""
    return indexed_messages.join(end_offsets, list(PARTITION_KEYS), "left").select(
        *PARTITION_KEYS,
        (coalesce("next_offset", lit(0)) + col("place")).alias("log_offset"),
        "msg_key",
        "msg_value",
        lit(arrival_ms).cast("long").alias("ts_ms"),
        "created_ms",
        col("seq").alias("send_seq"),
    )


def advance_end_offsets(messages: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after assigning offsets to the given valid messages."""
    increments = messages.select(
        *PARTITION_KEYS, lit(1).alias("next_offset")
    ).unionByName(end_offsets)
    return increments.groupBy(*PARTITION_KEYS).agg(
        F.sum("next_offset").alias("next_offset")
    )


def find_undelivered_messages(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the deduplicated messages whose ``seq`` matches no record in any topic."""
    delivered_seqs = records.select(col("send_seq").alias("seq")).dropna().distinct()
    return messages.dropDuplicates(["seq"]).join(delivered_seqs, "seq", "left_anti")


def _receipt_column() -> Column:
    return format_receipt(col("partition_no"), col("log_offset")).alias("receipt")


def build_receipts(appended: DataFrame, failed: DataFrame) -> DataFrame:
    """Build one ``receipt`` per submitted message, reporting either its partition and offset or a failure."""
    delivered = appended.select(
        col("send_seq").alias("seq"), *PARTITION_KEYS, "log_offset"
    )
    return delivered.unionByName(
        failed.select("seq", "topic"), allowMissingColumns=True
    ).select("*", _receipt_column())


def reconcile_deliveries(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the number of ``copies`` of each message in its topic, with a ``receipt`` for the first to arrive."""
    deliveries = (
        records.filter(col("send_seq").isNotNull())
        .groupBy(col("send_seq").alias("seq"), "topic")
        .agg(count("*").alias("copies"), F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    )
    return (
        messages.select("seq", "topic")
        .distinct()
        .join(deliveries, ["seq", "topic"], "left")
        .select(
            "seq",
            coalesce("copies", lit(0)).alias("copies"),
            "first.partition_no",
            "first.log_offset",
        )
        .select("*", _receipt_column())
    )
