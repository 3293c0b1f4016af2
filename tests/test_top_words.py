"""Test that top words per key are independent of partitioning and computed in tasks of bounded size."""

import re
from collections import Counter, defaultdict

import pytest

from streamtally.operators import counting
from tests.support import (
    in_order,
    get_physical_plan,
    record,
    records,
    collect_sorted_rows,
    split,
    get_partition_sizes,
)


def compute_expected_top_words(rows, top_n):
    counts_by_key = defaultdict(Counter)
    for row in rows:
        counts_by_key[row["topic"], row["msg_key"]].update(split(row["msg_value"]))
    return in_order(
        (*key, rank, word, count, word_counts.total())
        for key, word_counts in counts_by_key.items()
        for rank, (word, count) in enumerate(
            sorted(word_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:top_n], 1
        )
    )


def create_skewed_log(spark, num_records):
    """Create a log of two-word records, a third of which share one hot key and the same value."""
    key_expr = "if(id % 3 = 0, 'busy', string(id))"
    value_expr = "if(id % 3 = 0, 'all well', concat('word ', id))"
    columns = (
        "'t' topic",
        "0 partition_no",
        "id log_offset",
        f"{key_expr} msg_key",
        f"{value_expr} msg_value",
    )
    return spark.range(num_records).selectExpr(*columns)


@pytest.mark.parametrize("task_words", [20, 10**6])
def test_handles_hot_keys_null_keys_blank_values_and_duplicates(
    spark, monkeypatch, task_words
):
    monkeypatch.setattr(counting, "TASK_WORDS", task_words)
    # "steady" ranks first overall but not within any small subset of the records.
    messages = [
        ("t", key, f"steady {f'w{i} ' * 12}")
        for key in ("busy", None)
        for i in range(30)
    ]
    edge_case_values = [None, "", "   ", " a  b ", "b B é z"]
    messages += [
        (topic, key, value)
        for topic in ("t", "u", None)
        for key in (None, "", "null")
        for value in edge_case_values
    ]
    messages += [("t", "silent", None), ("t", "silent", " ")]
    rows = [
        record(offset, value, topic=topic, msg_key=key)
        for offset, (topic, key, value) in enumerate(messages)
    ]
    rows += rows[::7]
    assert collect_sorted_rows(
        counting.top_words_per_key(records(spark, rows), size=3)
    ) == compute_expected_top_words(rows, 3)


@pytest.mark.parametrize("rows", [[], [record(0, None), record(1, "  ")]])
def test_log_without_words_returns_no_rows(spark, rows):
    assert collect_sorted_rows(counting.top_words_per_key(records(spark, rows))) == []


def test_large_log_is_shuffled_before_words_are_exploded(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_WORDS", 100)
    plan = get_physical_plan(
        counting.top_words_per_key(create_skewed_log(spark, 1_500))
    )
    assert plan.count("Generate") == 1
    assert re.search(
        r"Exchange hashpartitioning\(msg_key.*, 30\)", plan[plan.index("Generate") :]
    )


@pytest.mark.parametrize("size", [12_000, 60_000])
def test_partition_count_scales_with_log_and_partition_size_stays_bounded(
    spark, monkeypatch, size
):
    partition_sizes = []
    original_count_words = counting.count_words

    def count_words_spy(df, *group_cols):
        partition_sizes.extend(get_partition_sizes(df))
        return original_count_words(df, *group_cols)

    monkeypatch.setattr(counting, "TASK_WORDS", 1_000)
    monkeypatch.setattr(counting, "count_words", count_words_spy)
    counting.top_words_per_key(create_skewed_log(spark, size))
    assert (sum(partition_sizes), len(partition_sizes)) == (size, size // 500)
    assert max(partition_sizes) < 5 * 500
