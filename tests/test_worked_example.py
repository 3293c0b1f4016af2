"""Test report queries on a small log against hand-computed expected results."""

import pytest

from streamtally.cli import discover_queries
from tests.support import record, collect_sorted_rows, write_tables

HOUR_MS = 3_600_000

INPUT_TABLES = {
    "topics": [("t", 3, 99, None)],
    "topic_log": [
        record(10, "a b", 1_000, msg_key="k"),
        record(11, "a", 4_999, msg_key="k"),
        record(14, "b  b ", 5_000),
        record(15, None, 61_000, msg_key="é"),
        record(60_010, "a c c", 62_000, msg_key="k"),
        record(0, "c", HOUR_MS, partition=1, msg_key="k"),
    ],
    # Run 1 crashed while processing offsets 12 to 15. Run 2 reprocessed offset 11 and skipped 13 and 14.
    "batch_journal": [
        (1, 5_000, "counter", "t", 0, 10, 12, 5, 6_000),
        (1, 5_000, "counter", "t", 0, 10, 12, 5, 6_000),
        (1, 10_000, "counter", "t", 0, 12, 16, 5, None),
        (2, 65_000, "counter", "t", 0, 11, 13, 5, 71_000),
        (2, 70_000, "counter", "t", 0, 15, 60_011, 5, 72_000),
        (3, 5_000, "other", "t", 1, 1, 0, 5, None),
    ],
    "group_commits": [
        (1, "t", "g", 0, 10, 500),
        (2, "t", "g", 0, 12, 5_000),
        (2, "t", "g", 0, 12, 5_000),
        (4, "t", "g", 0, 12, 305_000),
        (5, "t", "gone", 0, 11, 70_000),
        (6, "t", "gone", 0, None, 400_000),
        (7, "u", "g", 0, 3, 0),
    ],
    # The malformed cells are synthetic test data.
    "offset_cells": [
        ("t:g", "offset", "0", "14", 1),
        ("t:g", "offset", "0", "x", 2),
        ("t:g", "offset", "0", "+09", 3),
        ("t:g", "offset", "1", "2", 1),
        ("t:g", "note", "2", "7", 1),
        ("t:bad", "offset", "0", " 5", 1),
        ("t:bad", "offset", "3", "0", 1),
        ("t:bad", "offset", "p", "0", 1),
        ("u:g", "offset", "0", "1", 1),
        ("t", "offset", "0", "1", 1),
    ],
}

EXPECTED_RESULTS = {
    "batch_replay_counts": [
        (1, 5_000, "a", 2),
        (1, 5_000, "b", 1),
        (1, 10_000, "", 1),
        (1, 10_000, "b", 2),
        (2, 65_000, "a", 1),
        (2, 70_000, "a", 1),
        (2, 70_000, "c", 2),
    ],
    "lost_ranges": [("t", "counter", 0, 13, 15, 1)],
    "count_repair": [("t", "", 1, 0, 1), ("t", "a", 0, 1, -1), ("t", "b", 2, 0, 2)],
    "delivery_audit": [("t", "counter", 0, 1, 3, 1), ("t", "other", 1, 0, 0, 0)],
    "run_report": [
        (1, "counter", "t", 2, 1, 0, 1_000, 2),
        (2, "counter", "t", 2, 0, 1, 6_000, 3),
        (3, "other", "t", 1, 1, 0, None, 0),
    ],
    "record_latency": [
        ("t", 0, 2, 1_001, 5_000, 5_000),
        ("t", 60_000, 2, 10_000, 11_000, 11_000),
    ],
    "consumer_lag": [
        ("t", "g", 0, 12, 60_011, 59_999, 3, 5_000),
        ("u", "g", 0, 3, 0, 0, 0, None),
    ],
    "lag_history": [
        (1, "t", "g", 0, 500, None, None),
        (2, "t", "g", 0, 5_000, 15, 3),
        (4, "t", "g", 0, 305_000, 60_011, 59_999),
        (5, "t", "gone", 0, 70_000, 60_011, 60_000),
        (7, "u", "g", 0, 0, None, None),
    ],
    "stalled_readers": [(2, "t", "g", 0, 12, 5_000, 305_000, 2)],
    "offset_ranges": [
        ("t", 0, 5_000, 10, 12, 2),
        ("t", 0, 10_000, 14, 15, 1),
        ("t", 0, 65_000, 15, 60_011, 2),
        ("t", 1, HOUR_MS + 5_000, 0, 1, 1),
    ],
    "rate_limited_batches": [
        ("t", 0, 0, 10, 50_010, 4),
        ("t", 0, 1, 50_010, 60_011, 1),
        ("t", 1, 0, 0, 1, 1),
    ],
    "log_gaps": [("t", 0, 12, 14, 4_999, 5_000), ("t", 0, 16, 60_010, 61_000, 62_000)],
    "partition_skew": [
        ("t", 0, 5, 19, 2, "k", 3, 2.5),
        ("t", 1, 1, 2, 1, "k", 1, 0.5),
        ("t", 2, 0, 0, 0, None, 0, 0.0),
    ],
    "split_keys": [("t", "k", 2, 4, 0, 1)],
    "starting_offsets": [("t", "bad", None), ("t", "g", '{"t":{"0":9,"1":2,"2":-2}}')],
    "offset_cells_validate": [
        ("t", "0", "1", "bad_row_key"),
        ("t:bad", "0", " 5", "bad_value"),
        ("t:bad", "3", "0", "unknown_partition"),
        ("t:bad", "p", "0", "bad_qualifier"),
        ("t:g", "0", "+09", "below_start"),
        ("t:g", "1", "2", "beyond_end"),
        ("u:g", "0", "1", "unknown_topic"),
    ],
    "offset_rewinds": [("t:g", "0", 3, 14, 9)],
    "counts_rollup": [
        ("t", grain, period_ms, word, count)
        for grain, period_ms, counts in [
            ("day", 0, {"": 1, "a": 3, "b": 3, "c": 3}),
            ("hour", 0, {"": 1, "a": 3, "b": 3, "c": 2}),
            ("hour", HOUR_MS, {"c": 1}),
            ("minute", 0, {"": 1, "a": 2, "b": 3}),
            ("minute", 60_000, {"a": 1, "c": 2}),
            ("minute", HOUR_MS, {"c": 1}),
        ]
        for word, count in counts.items()
    ],
    "top_words_by_key": [
        ("t", None, 1, "b", 2, 3),
        ("t", None, 2, "", 1, 3),
        ("t", "k", 1, "a", 3, 7),
        ("t", "k", 2, "c", 3, 7),
        ("t", "k", 3, "b", 1, 7),
    ],
    "trending_words": [
        ("t", 0, 1, "b", 3, 0),
        ("t", 0, 2, "a", 2, 0),
        ("t", 0, 3, "", 1, 0),
        ("t", 60_000, 1, "c", 2, 0),
        ("t", HOUR_MS, 1, "c", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, data_dir, name):
    assert (
        collect_sorted_rows(discover_queries()[name](spark, data_dir))
        == EXPECTED_RESULTS[name]
    )
