"""Partition skew analysis and key rebalancing.

Records are first aggregated by key, so a hot key with a third of the records costs no more than any other key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from streamtally.functions.partitions import partition_numbers
from streamtally.functions.text import payload_bytes
from streamtally.operators.ordered import aggregate_preceding, total
from streamtally.schemas import PARTITION_KEYS
from streamtally.workspace import materialize

# Most keys have the same low record count. To avoid skew, keys of equal weight are hashed into this many buckets.
_SLICES_PER_WEIGHT = 4096


def compute_partition_loads(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the record, byte and key counts and the most frequent key of each partition, including empty ones.

    ``load_ratio`` is the partition's record count divided by the mean across the topic's partitions.
    """
    has_key = col("msg_key").isNotNull()
    top_key = F.min(when(has_key, struct(-col("records"), "msg_key")))
    partition_stats = (
        records.groupBy(*PARTITION_KEYS, "msg_key")
        .agg(count("*").alias("records"), F.sum(payload_bytes()).alias("bytes"))
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            count("msg_key").alias("key_count"),
            top_key["msg_key"].alias("top_key"),
            F.max(when(has_key, col("records"))).alias("top_key_records"),
        )
    )
    declared_partitions = topics.select(
        "topic",
        explode(partition_numbers(col("partition_count"))).alias("partition_no"),
    )
    mean_load = avg("record_count").over(Window.partitionBy("topic"))
    return (
        declared_partitions.join(partition_stats, list(PARTITION_KEYS), "full")
        .fillna(0, ["record_count", "payload_bytes", "key_count", "top_key_records"])
        .withColumn("load_ratio", try_divide("record_count", mean_load))
    )


def find_multi_partition_keys(records: DataFrame) -> DataFrame:
    """Return the keys that appear in multiple partitions of a topic and therefore have no ordering guarantee."""
    main_partition = F.min(struct(-col("records"), "partition_no"))
    return (
        records.filter(col("msg_key").isNotNull())
        .groupBy(*PARTITION_KEYS, "msg_key")
        .agg(count("*").alias("records"))
        .groupBy("msg_key", "topic")
        .agg(
            count("*").alias("partitions_used"),
            F.sum("records").alias("record_count"),
            main_partition["partition_no"].alias("main_partition"),
            (F.sum("records") - F.max("records")).alias("stray_records"),
        )
        .filter(col("partitions_used") > 1)
        .select(
            "topic",
            "msg_key",
            "partitions_used",
            "record_count",
            "main_partition",
            "stray_records",
        )
    )


def _compute_topic_weights(key_weights: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each topic's cap on key weight (``widest``) and the sum of its capped key weights (``length``)."""
    topic_record_count = F.sum(col("record_count") * col("keys")).over(
        Window.partitionBy("topic")
    )
    return (
        key_weights.groupBy("topic", "record_count")
        .agg(count("*").alias("keys"))
        .join(topics.filter(col("partition_count") > 0), "topic")
        .withColumn(
            "widest",
            call_function("div", topic_record_count - 1, col("partition_count")) + 1,
        )
        .groupBy("topic", "partition_count", "widest")
        .agg(F.sum(least("record_count", "widest") * col("keys")).alias("length"))
    )


def balance_keys(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each key a ``new_partition`` so that no partition exceeds the mean load by more than its smallest key.

    A topic's keys are sorted by descending weight (record count), and the cumulative weight is split into
    equal ranges, one per partition. Each key is assigned to the range in which it starts. A key above the
    mean load fills a partition under any assignment, so its weight is capped at the mean, which leaves the
    other partitions for the remaining keys.
    """
    key_weights = materialize(
        records.filter(col("msg_key").isNotNull())
        .groupBy("topic", "msg_key")
        .agg(count("*").alias("record_count"))
    )
    weighted_df = key_weights.join(
        materialize(_compute_topic_weights(key_weights, topics)), "topic"
    )
    sort_levels = [
        -col("record_count"),
        pmod(xxhash64("msg_key"), lit(_SLICES_PER_WEIGHT)),
        col("msg_key"),
    ]
    cumulative_df = aggregate_preceding(
        weighted_df,
        ["topic"],
        sort_levels,
        starts_at=total(least("record_count", "widest")),
    )
    scaled_start = coalesce("starts_at", lit(0)).cast("decimal(19,0)") * col(
        "partition_count"
    )
    new_partition = call_function("div", scaled_start, col("length")).cast("int")
    return cumulative_df.select(
        "topic", "msg_key", "record_count", new_partition.alias("new_partition")
    )


def apply_routing_table(messages: DataFrame, routing_table: DataFrame) -> DataFrame:
    """Fill in null ``partition_no`` values with the partition that ``balance_keys`` assigned to the message key."""
    # Null keys never match. Salt them with seq so they are not all shuffled to the same task.
    null_key_salt = when(col("msg_key").isNull(), col("seq")).otherwise(0)
    routes = routing_table.select(
        "topic", "msg_key", "new_partition", lit(0).cast("long").alias("_spread")
    )
    return (
        messages.withColumn("_spread", null_key_salt)
        .join(routes, ["topic", "msg_key", "_spread"], "left")
        .withColumn("partition_no", coalesce("partition_no", "new_partition"))
        .select(*messages.columns)
    )
