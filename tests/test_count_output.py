"""Tests for which batch previews CountOutput updates on write, and how much data it scans to do so."""

import pytest

from streamtally.sources import batches
from streamtally.streaming.counting import CountOutput
from tests.support import create_dataframe, count_spark_jobs, collect_sorted_rows

TEXTS_SCHEMA = "batch_ms BIGINT, msg_value STRING"


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_updates_previews_only_for_batches_with_new_words(
    spark, folder, monkeypatch, listed_keys
):
    monkeypatch.setattr(batches, "MAX_LISTED_KEYS", listed_keys)
    output = CountOutput(spark, folder)
    micro_batches = [
        [(-6, "a"), (6, "a"), (12, "between"), (18, "b"), (None, "untimed")],
        [
            (-6, ""),
            (6, "b b"),
            (6, "b b"),
            (12, None),
            (18, " b "),
            (10**12, "far"),
            (None, "untimed"),
        ],
        [(6, None), (12, "  ")],
        [(None, "untimed")],
    ]
    for batch_no, rows in enumerate(micro_batches):
        output.write(create_dataframe(spark, TEXTS_SCHEMA, rows), batch_no)
    assert [
        (batch_ms, text.splitlines()[3:], revision)
        for batch_ms, text, revision in collect_sorted_rows(output.previews.read())
    ] == [
        (-6, ["(,1)", "(a,1)"], 1),
        (6, ["(b,4)", "(a,1)"], 1),
        (12, ["(between,1)"], 0),
        (18, ["(b,2)", "(,1)"], 1),
        (10**12, ["(far,1)"], 1),
    ]
    assert (None, "untimed", 3) in collect_sorted_rows(output.counts.read())


def test_scans_new_counts_once_to_find_affected_batches(spark, folder):
    output = CountOutput(spark, folder)
    texts_df = create_dataframe(spark, TEXTS_SCHEMA, [(6, "a"), (12, "b")])
    count_jobs = 2
    list_jobs = 2
    merge_jobs = 1
    rank_jobs = 2
    assert (
        count_spark_jobs(spark, lambda: output.write(texts_df, 0))
        == count_jobs + rank_jobs
    )
    assert (
        count_spark_jobs(spark, lambda: output.write(texts_df, 1))
        == count_jobs + list_jobs + merge_jobs + rank_jobs
    )


def test_late_record_scans_few_rows_from_other_batches(spark, folder):
    output = CountOutput(spark, folder)
    output.write(
        spark.range(20_000).selectExpr("id div 100 batch_ms", "string(id) msg_value"), 0
    )
    output.write(create_dataframe(spark, TEXTS_SCHEMA, [(105, "late")]), 1)
    affected_df = output.counts.read_near_last_write()
    assert len(affected_df.collect()) == 101
    scan = (
        affected_df._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .collectLeaves()
        .head()
    )
    assert 101 <= scan.metrics().apply("numOutputRows").value() < 5_000
