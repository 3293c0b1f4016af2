"""Test queries with no SQL equivalent against brute-force results, error bounds or held-out data."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from streamtally.plans import estimates, live_tables, publishing, records, rewriting
from tests.support import in_order, load_rows, collect_sorted_rows, split, count_by_key

GRAIN_DURATIONS_MS = {"minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decoded(payload):
    return None if payload is None else payload.decode(errors="replace")


def load_distinct_rows(data_dir, table_name):
    return list(
        {tuple(row.values()): row for row in load_rows(data_dir, table_name)}.values()
    )


def load_partition_counts(data_dir):
    return {
        row["topic"]: row["partition_count"] for row in load_rows(data_dir, "topics")
    }


def test_payload_decode(spark, data_dir):
    expected = []
    for row in load_distinct_rows(data_dir, "wire_log"):
        payloads = row["key_bytes"], row["value_bytes"]
        is_malformed = any(
            decoded(payload).encode() != payload
            for payload in payloads
            if payload is not None
        )
        expected.append(
            (
                row["topic"],
                row["partition_no"],
                row["log_offset"],
                *map(decoded, payloads),
                is_malformed,
            )
        )
    assert collect_sorted_rows(records.payload_decode(spark, data_dir)) == in_order(
        expected
    )


def test_stream_count_from_wire(spark, data_dir):
    expected = count_by_key(
        (row["topic"], row["ts_ms"] // 5_000 * 5_000 + 5_000, word)
        for row in load_distinct_rows(data_dir, "wire_log")
        for word in split(decoded(row["value_bytes"]))
    )
    assert (
        collect_sorted_rows(live_tables.stream_count_from_wire(spark, data_dir))
        == expected
    )


def test_route_by_key(spark, data_dir):
    partition_counts = load_partition_counts(data_dir)
    messages = {row["seq"]: row for row in load_rows(data_dir, "outbox")}
    routed = collect_sorted_rows(publishing.route_by_key(spark, data_dir))
    assert [row[:3] for row in routed] == in_order(
        (seq, row["topic"], row["msg_key"]) for seq, row in messages.items()
    )
    partition_by_key = {}
    for seq, topic, key, partition in routed:
        valid_partitions = range(partition_counts.get(topic, 0))
        requested = messages[seq]["partition_no"]
        if requested is not None or not valid_partitions:
            assert partition == (requested if requested in valid_partitions else None)
        else:
            assert partition in valid_partitions
            assert (
                key is None
                or partition_by_key.setdefault((key, len(valid_partitions)), partition)
                == partition
            )


def test_route_balance_plan(spark, data_dir):
    partition_counts = load_partition_counts(data_dir)
    keyed_rows = [
        row
        for row in load_rows(data_dir, "topic_log")
        if row["msg_key"] is not None and row["topic"] in partition_counts
    ]
    plan = collect_sorted_rows(publishing.route_balance_plan(spark, data_dir))
    assert [row[:3] for row in plan] == count_by_key(
        (row["topic"], row["msg_key"]) for row in keyed_rows
    )
    topic_totals = Counter(row["topic"] for row in keyed_rows)
    weights_by_partition = defaultdict(list)
    for topic, _, weight, partition in plan:
        weights_by_partition[topic, partition].append(weight)
    for (topic, partition), weights in weights_by_partition.items():
        assert 0 <= partition < partition_counts[topic]
        assert (
            sum(weights) - min(weights) <= topic_totals[topic] / partition_counts[topic]
        )


def test_topic_repartition(spark, data_dir):
    source_rows = [
        row for row in load_rows(data_dir, "topic_log") if row["topic"] == "test"
    ]
    repartitioned = collect_sorted_rows(rewriting.topic_repartition(spark, data_dir))
    assert [row[:4] for row in repartitioned] == in_order(
        (row["partition_no"], row["log_offset"], row["msg_key"], row["msg_value"])
        for row in source_rows
    )
    partition_by_key = {}
    offsets_by_target = defaultdict(list)
    offsets_by_source_and_target = defaultdict(list)
    for partition, _, key, _, new_partition, new_offset in repartitioned:
        assert 0 <= new_partition < 64
        assert (
            key is None
            or partition_by_key.setdefault(key, new_partition) == new_partition
        )
        offsets_by_target[new_partition].append(new_offset)
        offsets_by_source_and_target[partition, new_partition].append(new_offset)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_target.values()
    )
    assert all(
        offsets == sorted(offsets) for offsets in offsets_by_source_and_target.values()
    )


def test_approx_vocabulary(spark, data_dir):
    words_by_period = defaultdict(list)
    for row in load_rows(data_dir, "topic_log"):
        for grain, duration_ms in GRAIN_DURATIONS_MS.items():
            words_by_period[
                row["topic"], grain, row["ts_ms"] // duration_ms * duration_ms
            ] += split(row["msg_value"])
    estimated = collect_sorted_rows(estimates.approx_vocabulary(spark, data_dir))
    assert [row[:4] for row in estimated] == in_order(
        (*key, len(words)) for key, words in words_by_period.items() if words
    )
    for row in estimated:
        assert row[4] == pytest.approx(
            len(set(words_by_period[row[:3]])), rel=0.05, abs=2
        )


def test_approx_frequent_words(spark, data_dir):
    words = [
        (row["topic"], word)
        for row in load_rows(data_dir, "topic_log")
        for word in split(row["msg_value"])
    ]
    counts = Counter(words)
    totals = Counter(topic for topic, _ in words)
    frequent_words = collect_sorted_rows(
        estimates.approx_frequent_words(spark, data_dir)
    )
    assert {row[:2] for row in frequent_words} >= {
        key for key, count in counts.items() if count >= totals[key[0]] / 1_000
    }
    for topic, word, estimate, total in frequent_words:
        assert total == totals[topic]
        assert counts[topic, word] >= total / 2_000
        assert 0 <= counts[topic, word] - estimate <= total / 4_000


def test_approx_word_lookup(spark, data_dir):
    counts = Counter(
        word
        for row in load_rows(data_dir, "topic_log")
        for word in split(row["msg_value"])
    )
    lookup_words = {
        word
        for row in load_rows(data_dir, "outbox")
        for word in split(row["msg_value"])
    }
    results = collect_sorted_rows(estimates.approx_word_lookup(spark, data_dir))
    total = counts.total()
    assert [(word, log_words) for word, _, log_words in results] == [
        (word, total) for word in sorted(lookup_words)
    ]
    errors = [estimate - counts[word] for word, estimate, _ in results]
    assert min(errors) >= 0
    assert sum(error <= total / 100_000 for error in errors) >= 0.99 * len(errors)


def test_approx_record_quantiles(spark, data_dir):
    values_by_metric = defaultdict(list)
    for row in load_rows(data_dir, "topic_log"):
        values_by_metric[row["topic"], "payload_bytes"].append(
            len(((row["msg_key"] or "") + (row["msg_value"] or "")).encode())
        )
        if row["created_ms"] is not None:
            values_by_metric[row["topic"], "delay_ms"].append(
                row["ts_ms"] - row["created_ms"]
            )
    quantiles = collect_sorted_rows(estimates.approx_record_quantiles(spark, data_dir))
    assert [row[:4] for row in quantiles] == in_order(
        (*key, pct, len(values))
        for key, values in values_by_metric.items()
        for pct in (50, 90, 99)
    )
    for topic, metric, pct, count, estimate in quantiles:
        sorted_values = sorted(values_by_metric[topic, metric])
        ranks = range(
            bisect.bisect_left(sorted_values, estimate) + 1,
            bisect.bisect_right(sorted_values, estimate) + 1,
        )
        assert any(abs(rank - count * pct / 100) <= count / 200 + 1 for rank in ranks)


def test_learned_topic_route_predicts_one_known_topic_per_value(spark, data_dir):
    log_rows = load_rows(data_dir, "topic_log")
    sent_seqs = {row["send_seq"] for row in log_rows}
    unsent = {
        row["seq"]: row
        for row in load_rows(data_dir, "outbox")
        if row["seq"] not in sent_seqs
    }
    predictions = collect_sorted_rows(estimates.learned_topic_route(spark, data_dir))
    assert [row[:2] for row in predictions] == in_order(
        (seq, row["topic"]) for seq, row in unsent.items()
    )
    assert {predicted for *_, predicted in predictions} <= {
        row["topic"] for row in log_rows
    }
    topic_by_value = {}
    assert all(
        topic_by_value.setdefault(unsent[seq]["msg_value"], predicted) == predicted
        for seq, _, predicted in predictions
    )


def test_learned_topic_route_halves_majority_class_baseline_errors(spark, medium_dir):
    topic_counts = Counter(row["topic"] for row in load_rows(medium_dir, "topic_log"))
    majority_topic = max(topic_counts, key=topic_counts.get)
    labelled = [
        row
        for row in estimates.learned_topic_route(spark, medium_dir).collect()
        if row.topic in topic_counts
    ]
    assert len(labelled) >= 1_000
    assert (
        sum(row.proposed_topic != row.topic for row in labelled)
        <= sum(row.topic != majority_topic for row in labelled) / 2
    )


def count_records_per_minute(data_dir):
    return Counter(
        (row["topic"], row["ts_ms"] // 60_000 * 60_000)
        for row in load_rows(data_dir, "topic_log")
    )


def test_learned_volume_forecast_covers_last_30_minutes(spark, data_dir):
    counts = count_records_per_minute(data_dir)
    last_minute = max(minute for _, minute in counts)
    holdout_keys = {
        (topic, last_minute - lag * 60_000) for topic, _ in counts for lag in range(30)
    }
    forecasts = collect_sorted_rows(estimates.learned_volume_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == in_order(
        (*key, counts[key]) for key in holdout_keys
    )
    assert all(math.isfinite(forecast) and forecast >= 0 for *_, forecast in forecasts)


def test_learned_volume_forecast_beats_historical_mean_baseline(spark, medium_dir):
    counts = count_records_per_minute(medium_dir)
    forecasts = estimates.learned_volume_forecast(spark, medium_dir).collect()
    history_minutes = range(
        min(minute for _, minute in counts),
        min(row.minute_ms for row in forecasts),
        60_000,
    )
    means = {
        row.topic: sum(counts[row.topic, minute] for minute in history_minutes)
        / len(history_minutes)
        for row in forecasts
    }
    squared_error = sum((row.forecast - row.record_count) ** 2 for row in forecasts)
    assert squared_error <= 0.5 * sum(
        (means[row.topic] - row.record_count) ** 2 for row in forecasts
    )
