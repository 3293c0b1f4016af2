"""Tests for data skew handling. All texts and the credential are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, size

from streamtally.llm import hot_keys
from streamtally.llm.components import connected_components
from streamtally.llm.embedding_dedup import find_near_duplicate_vectors
from streamtally.llm.hot_keys import salted_join
from streamtally.llm.jaccard_join import find_near_duplicate_groups
from streamtally.llm.line_dedup import remove_boilerplate
from streamtally.llm.secret_scan import BlobLedger
from streamtally.llm.staging import ScratchDir
from streamtally.llm.tiles import assign_tiles
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    sorted_rows,
)
from tests.support import get_partition_sizes, create_shuffle_join_session

NUM_ROWS = 12_000


@pytest.fixture
def numbers(spark):
    return create_shuffle_join_session(spark).range(0, NUM_ROWS, numPartitions=32)


def max_task_share(df):
    return max(get_partition_sizes(df)) / NUM_ROWS


@pytest.mark.parametrize("by", [None, "id"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_for_salted_and_unsalted_keys(
    numbers, monkeypatch, how, by
):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 3)
    df = numbers.selectExpr("id", "nullif(IF(id % 3 = 0, id, id % 7), 6) AS key")
    key_counts_df = df.groupBy("key").count().filter("key IS DISTINCT FROM 5")
    lookup_df = key_counts_df.filter("key <> 1")
    assert sorted_rows(
        salted_join(df, lookup_df, key_counts_df, how, by)
    ) == sorted_rows(df.join(lookup_df, "key", how))


def test_skewed_block_is_spread_across_tasks_before_tiling(numbers):
    members_df = numbers.selectExpr(
        "id AS node", "IF(id % 4 = 0, id, 1) AS block", "id % 4 = 0 OR id = 1 AS probe"
    )
    with ScratchDir(numbers.sparkSession) as scratch:
        assert (
            max_task_share(
                assign_tiles(members_df, lit(1), 100, scratch).filter("answers")
            )
            < 0.35
        )


def test_chained_large_star_graphs_form_one_component(numbers):
    edges_df = numbers.filter("id > 0").selectExpr(
        "id AS node", "IF(id % 4000 = 0, id - 1, id - id % 4000) AS component"
    )
    with ScratchDir(numbers.sparkSession) as scratch:
        labels = connected_components(edges_df, scratch).collect()
    assert sorted(labels) == [(node, 0) for node in range(1, NUM_ROWS)]


def test_large_group_of_exact_and_near_duplicates_is_spread_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "SALT_ROWS", 8)
    base_text = generate_text(0, 100)
    texts = (
        [base_text] * 900
        + [replace_random_words(base_text, seed, 1) for seed in range(200)]
        + [generate_text(seed, 30) for seed in range(1, 101)]
    )
    groups_df = find_near_duplicate_groups(
        documents(create_shuffle_join_session(spark), enumerate(texts))
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        i: i * (i >= 1100) for i in range(1200)
    }
    # Each task of the final join wrote one file, so rows per file equals rows per task.
    assert max(
        row_count
        for _, row_count in groups_df.groupBy(input_file_name()).count().collect()
    ) < 0.35 * len(texts)


def test_duplicate_vectors_are_spread_across_tasks_regardless_of_signed_zeros(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "SALT_ROWS", 8)
    vectors = np.random.default_rng(0).normal(size=(1200, 64))
    vectors[900:1100] = vectors[0] + vectors[900:1100] / 100
    vectors[:900] = vectors[0]
    vectors[:900, 0] = [0.0, -0.0] * 450
    vectors_df = create_shuffle_join_session(spark).createDataFrame(
        enumerate(vectors.tolist()), ["vec_id", "embedding"]
    )
    result_df = find_near_duplicate_vectors(vectors_df)
    expected = [
        (i, 1099, 0, i == 0) if i < 1100 else (i, 0, i, True) for i in range(1200)
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)
    assert max(get_partition_sizes(result_df)) < 0.35 * len(vectors)


@pytest.mark.parametrize(("text", "findings"), [("clean", 0), ("token=made-up", 1)])
def test_duplicate_blobs_are_spread_across_tasks_with_or_without_findings(
    numbers, folder, text, findings
):
    versions_df = numbers.selectExpr(f"IF(id % 4 = 0, string(id), '{text}') AS text")
    scanned_df = BlobLedger(numbers.sparkSession, folder).scan(versions_df)
    assert max_task_share(scanned_df) < 0.35
    assert (
        scanned_df.agg(F.sum(size("findings"))).first()[0]
        == findings * NUM_ROWS * 3 // 4
    )


def test_frequent_lines_are_removed_by_distinct_site_count_only(numbers):
    text_expr = "concat_ws('\\n', IF(id % 10 < 2, 'two', NULL), IF(id % 10 < 9, 'nine', NULL), 'ten') AS text"
    cleaned_df = remove_boilerplate(
        numbers.selectExpr("id AS doc_id", "id % 10 AS source", text_expr)
    )
    assert dict(cleaned_df.groupBy("text").count().collect()) == {
        "two\nnine": 2400,
        "nine": 8400,
        "": 1200,
    }
