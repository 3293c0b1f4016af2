"""Tests for saving and loading consumer group offsets."""

import pytest

from streamtally.operators.records import Subscription
from streamtally.schemas import CELL_SCHEMA, COMMIT_SCHEMA
from streamtally.sources.offset_stores import (
    CellStore,
    CommitStore,
    MalformedOffsetsError,
)
from tests.support import create_dataframe, collect_sorted_rows

OFFSETS_SCHEMA = "topic STRING, group_id STRING, partition_no INT, next_offset BIGINT"
TOPIC_T = Subscription(["t"])
FAR_FUTURE_MS = 2**60


@pytest.mark.parametrize("store_type", [CellStore, CommitStore])
def test_save_upserts_offsets_and_leaves_others_unchanged(spark, folder, store_type):
    store = store_type(spark, folder)
    assert collect_sorted_rows(store.positions("g", TOPIC_T)) == []
    store.save(
        create_dataframe(
            spark,
            OFFSETS_SCHEMA,
            [
                ("t", "g", 0, 40),
                ("t", "g", 1, 30),
                ("u", "g", 0, 1),
                ("t", "x:g", 0, 2),
            ],
        )
    )
    version = store_type(spark, folder).save(
        create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 1, 20)])
    )

    reopened_store = store_type(spark, folder)
    assert collect_sorted_rows(reopened_store.positions("g", TOPIC_T)) == [
        ("t", 0, 40),
        ("t", 1, 20),
    ]
    assert collect_sorted_rows(
        reopened_store.positions("g", Subscription(["t", "u"], [0]))
    ) == [("t", 0, 40), ("u", 0, 1)]
    versions = {
        group: reopened_store.load(group, TOPIC_T, {"t", "u"}.intersection)[1]
        for group in ("g", "x:g")
    }
    assert versions["x:g"] < versions["g"] == version
    assert reopened_store.history().count() == 5
    assert (
        store.save(create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 1, 25)]))
        > version
    )


@pytest.mark.parametrize(
    ("store_type", "schema", "row"),
    [
        (CellStore, CELL_SCHEMA, ("t:g", "offset", "0", "99", FAR_FUTURE_MS)),
        (CommitStore, COMMIT_SCHEMA, (FAR_FUTURE_MS, "t", "g", 0, 99, 0)),
    ],
)
def test_save_supersedes_future_dated_version(spark, folder, store_type, schema, row):
    history_df = create_dataframe(spark, schema, [row])
    store = store_type.copy_of(history_df, folder)
    store.save(create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 0, 1)]))
    assert collect_sorted_rows(store.positions("g", TOPIC_T)) == [("t", 0, 1)]
    with pytest.raises(FileExistsError):
        store_type.copy_of(history_df, folder)


def test_save_supersedes_non_canonical_partition_qualifiers(spark, folder):
    cells = [
        ("t:g", "offset", qualifier, "3", 1) for qualifier in ("00", "+0", "07", "7")
    ]
    store = CellStore.copy_of(create_dataframe(spark, CELL_SCHEMA, cells), folder)
    store.save(
        create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 0, 10), ("t", "g", 7, 11)])
    )
    assert collect_sorted_rows(CellStore(spark, folder).positions("g", TOPIC_T)) == [
        ("t", 0, 10),
        ("t", 7, 11),
    ]


@pytest.mark.parametrize("topics", [None, ["a:b"]])
def test_supports_separator_in_both_topic_and_group(spark, folder, topics):
    store = CellStore(spark, folder)
    store.save(create_dataframe(spark, OFFSETS_SCHEMA, [("a:b", "c:d", 0, 4)]))
    assert collect_sorted_rows(store.positions("c:d", Subscription(topics))) == [
        ("a:b", 0, 4)
    ]
    assert store.load("c:d", Subscription(topics), {"a:b"}.intersection)[0] == {
        ("a:b", 0): 4
    }


@pytest.mark.parametrize("store_type", [CellStore, CommitStore])
def test_save_progress_keeps_all_offsets_and_advance_returns_stored_version(
    spark, folder, store_type
):
    store = store_type(spark, folder)
    store.save_progress(
        create_dataframe(
            spark, OFFSETS_SCHEMA, [("t", "g", 0, offset) for offset in (20, 100, 9)]
        )
    )
    version = store.advance("g", {("t", 1): 5, ("t", 2): 6})
    assert store.load("g", TOPIC_T, set) == (
        {("t", 0): 100, ("t", 1): 5, ("t", 2): 6},
        version,
    )
    assert store.history().count() == 5


def test_null_commit_deletes_offset(spark, folder):
    store = CommitStore(spark, folder)
    store.save(
        create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 0, 1), ("t", "g", 1, 1)])
    )
    store.save(create_dataframe(spark, OFFSETS_SCHEMA, [("t", "g", 0, None)]))
    assert collect_sorted_rows(store.positions("g", TOPIC_T)) == [("t", 1, 1)]
    assert store.history().select("commit_id").distinct().count() == 3


def test_raises_only_when_latest_offset_cell_for_group_is_malformed(spark, folder):
    # The malformed values are synthetic test data.
    cells = [
        ("t:g", "offset", "0", "broken", 1),
        ("t:g", "offset", "0", "+05", 2),
        ("t:g", "Offset", "0", "broken", 3),
        ("t:other", "offset", "0", " 5", 1),
    ]
    store = CellStore.copy_of(create_dataframe(spark, CELL_SCHEMA, cells), folder)
    assert collect_sorted_rows(store.positions("g", TOPIC_T)) == [("t", 0, 5)]
    with pytest.raises(MalformedOffsetsError, match="'t:other' '0' = ' 5'"):
        store.positions("other", TOPIC_T)
