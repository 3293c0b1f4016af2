"""Tests for sketches, keyword ranking and fitted models, using inputs with known results."""

import random

import pytest

from streamtally.operators import sketches
from streamtally.operators.counting import add_counts, explode_words
from streamtally.operators.forecast import forecast_volumes
from streamtally.operators.keywords import rank_keywords
from streamtally.operators.topic_model import fit_topic_model, predict_topics
from streamtally.plans.estimates import KEYWORD_RANK_SQL
from streamtally.schemas import MESSAGE_SCHEMA
from streamtally.sources.batches import load_result, save_result
from streamtally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    message,
    record,
    records,
    collect_sorted_rows,
)


def create_traffic_records(spark, volumes):
    arrival_times = [
        minute * 60_000 for minute, volume in enumerate(volumes) for _ in range(volume)
    ]
    return records(
        spark, [record(offset, ts=ts) for offset, ts in enumerate(arrival_times)]
    )


def test_count_sketches_are_mergeable(spark):
    batch_dfs = [records(spark, [record(0, value)]) for value in ("a a  b", "a")]
    first_sketch, second_sketch = map(sketches.sketch_counts, batch_dfs)
    lookup_words = explode_words(records(spark, [record(0, " a absent")]))
    estimates = sketches.estimate_word_counts(
        add_counts(first_sketch.union(second_sketch)), lookup_words
    )
    assert collect_sorted_rows(estimates) == [("", 1, 5), ("a", 3, 5), ("absent", 0, 5)]


def test_quantiles_preserve_precision_of_large_delays(spark):
    quantiles = sketches.estimate_record_quantiles(
        records(spark, [record(0, created_ms=-(2**60) - 1)]), [50]
    )
    assert collect_sorted_rows(quantiles, "metric", "estimate") == [
        ("delay_ms", 2**60 + 1),
        ("payload_bytes", 1),
    ]


def test_sharding_high_degree_nodes_preserves_keyword_scores(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "topic_log").filter("topic = 'test'")
    assert_matches_sql(
        rank_keywords(log_df, links_per_shard=4), KEYWORD_RANK_SQL, awkward_dir
    )


@pytest.mark.parametrize("links_per_shard", [1, 100])
def test_rank_keywords_single_iteration_on_star_graph(spark, links_per_shard):
    values = ["a  hub b", "hub hub b", "alone", None]
    ranked_df = rank_keywords(
        records(spark, [record(*row) for row in enumerate(values)]), 1, links_per_shard
    )
    assert collect_sorted_rows(ranked_df) == [
        ("a", 1, pytest.approx(0.15 + 0.85 / 3)),
        ("b", 1, pytest.approx(0.15 + 0.85 * 2 / 3)),
        ("hub", 2, pytest.approx(0.15 + 0.85 * 2)),
    ]


def test_saved_topic_model_predicts_from_words_and_falls_back_to_prior(spark, folder):
    labeled_texts = [("fruit", "apple pear")] * 20 + [("tools", "saw drill")] * 10
    training_df = records(
        spark,
        [
            record(offset, value, topic=topic)
            for offset, (topic, value) in enumerate(labeled_texts)
        ],
    )
    save_result(fit_topic_model(training_df), folder)
    messages = [
        message(1, "old saw", "fruit"),
        message(2, "pear", None),
        message(3, None),
        message(4, "unheard"),
    ]
    predictions = predict_topics(
        create_dataframe(spark, MESSAGE_SCHEMA, messages), load_result(spark, folder)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions)] == [
        "tools",
        "fruit",
        "fruit",
        "fruit",
    ]


def test_forecast_learns_seasonality_with_arbitrary_period(spark):
    cycle = [9, 0, 4, 30, 2, 2, 15]
    forecasts = collect_sorted_rows(
        forecast_volumes(
            create_traffic_records(spark, cycle * 20), tested_minutes=7, ahead=True
        )
    )
    assert [forecast for *_, forecast in forecasts] == pytest.approx(
        [*cycle, cycle[0]], abs=1e-6
    )


@pytest.mark.parametrize("minutes", [40, 400])
def test_forecast_has_no_leakage_from_current_or_future_minutes(spark, minutes):
    volumes = random.Random(4).choices(range(1, 12), k=minutes)
    full_forecasts = collect_sorted_rows(
        forecast_volumes(create_traffic_records(spark, volumes)),
        "minute_ms",
        "forecast",
    )
    truncated_forecasts = collect_sorted_rows(
        forecast_volumes(create_traffic_records(spark, [*volumes[:-11], 500])),
        "minute_ms",
        "forecast",
    )
    assert truncated_forecasts[10:] == full_forecasts[:20]
