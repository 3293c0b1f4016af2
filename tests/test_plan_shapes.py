"""Tests for physical plan properties that matter at scale but don't show up in results on small data."""

import re

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from streamtally.operators import topic_model
from streamtally.operators.counting import BATCH_COUNTS, add_counts, count_words
from streamtally.operators.ordered import integer_bucket_levels, with_row_index
from streamtally.operators.pacing import PACING_STATE_SCHEMA, RateLimitedSchedule
from streamtally.operators.records import ensure_parallelism
from streamtally.plans import (
    audits,
    counting,
    estimates,
    lag,
    ledger,
    log_shape,
    publishing,
    records,
)
from streamtally.sources.batches import SortedTable
from streamtally.sources.tables import read_table
from tests.support import (
    create_dataframe,
    get_physical_plan,
    get_partition_sizes,
    create_shuffle_join_session,
)


@pytest.mark.parametrize(
    "query",
    [
        audits.delivery_audit,
        audits.record_latency,
        counting.top_words_by_key,
        counting.trending_words,
        estimates.approx_word_lookup,
        estimates.learned_volume_forecast,
        lag.consumer_lag,
        lag.lag_history,
        ledger.offset_rewinds,
        ledger.starting_offsets,
        log_shape.log_gaps,
        log_shape.partition_skew,
        publishing.receipts_read_back,
        records.payload_decode,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def test_count_words_reads_one_column_and_shuffles_partial_counts_once(
    spark, small_dir
):
    plan = get_physical_plan(count_words(read_table(spark, small_dir, "topic_log")))
    assert "ReadSchema: struct<msg_value:string>" in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_top_words_are_limited_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(counting.count_preview(spark, small_dir)),
    )


def test_start_offset_filters_are_pushed_down_to_scan(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(records.group_scan(session, small_dir))
    assert "Join" not in plan
    assert re.search(
        r"PushedFilters: .*EqualTo\(topic,test\).*GreaterThanOrEqual\(log_offset", plan
    )


def test_offset_queries_prune_payload_column(spark, small_dir):
    for query in (log_shape.log_gaps, log_shape.offset_ranges, audits.run_report):
        assert "msg_value" not in get_physical_plan(query(spark, small_dir))


def test_sorted_table_pushes_down_range_filter_for_last_write(spark, folder):
    table = SortedTable(spark, folder, BATCH_COUNTS, add_counts, sorted_by="batch_ms")
    for batch_no in range(2):
        table.write(
            create_dataframe(spark, BATCH_COUNTS, [("t", batch_no, "a", 1)]), batch_no
        )
    plan = get_physical_plan(table.read_near_last_write())
    assert "GreaterThanOrEqual(batch_ms,1)" in plan


def test_row_indexing_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_rows = 200_000
    skewed_df = session.range(0, 50 * num_rows, 50).withColumn("name", lit("hot"))
    indexed_df = with_row_index(
        skewed_df, ["name"], integer_bucket_levels(col("id")), "place"
    )
    partition_counts = (
        indexed_df.groupBy(spark_partition_id())
        .agg(count_if(col("place") * 50 == col("id")))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == num_rows
    assert max(count for _, count in partition_counts) < num_rows / 4


def test_batch_assignment_distributes_single_partition_backlog_across_tasks(spark):
    session = create_shuffle_join_session(spark)
    schedule = RateLimitedSchedule(start_ms=9, interval_s=5)
    backlog_df = session.range(200_000).selectExpr(
        "'t' topic", "0 partition_no", "id log_offset", "id % 9 ts_ms"
    )
    partition_sizes = get_partition_sizes(
        schedule.assign(
            backlog_df,
            schedule.timetable(
                backlog_df, create_dataframe(session, PACING_STATE_SCHEMA, [])
            ),
        )
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4 == 50_000


def test_large_model_join_distributes_skewed_features_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(topic_model, "MAX_BROADCAST_WEIGHTS", 0)
    session = create_shuffle_join_session(spark)
    features_df = session.range(20_000).selectExpr(
        "id seq", "if(id % 10 = 0, id, -1) feature"
    )
    model_df = session.range(-1, 20_000).selectExpr(
        "id feature", "'t' topic", "1 weight"
    )
    partition_sizes = get_partition_sizes(
        topic_model.with_weights(features_df, model_df)
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4 == 5_000


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(0, 100, 1, parallelism))
    )
