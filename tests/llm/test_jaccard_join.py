import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm import linking
from streamtally.llm.jaccard_join import (
    drop_near_duplicates,
    prefix_signatures,
    find_near_duplicate_groups,
)
from streamtally.llm.linking import JaccardSimilarity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lower_words,
    generate_text,
    build_shingles,
    similarity_groups,
    sorted_rows,
)


@settings(deadline=None, max_examples=600)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 3),
)
def test_sets_at_threshold_share_signature_within_size_limits(
    seed, overlap, threshold_percent, min_frequency_index
):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // threshold_percent
    tokens = rng.integers(0, 2**64, union_size, dtype=np.uint64)
    frequencies = np.sort(
        rng.choice([2, 20, 500, 5000][min_frequency_index:], union_size)
    )
    # Tokens unique to one set sort first, which is the worst case for prefix filtering.
    membership = np.append(
        rng.choice([1, 2], union_size - overlap, p=rng.dirichlet([0.3, 0.3])),
        [3] * overlap,
    )
    indexed_sets = []
    for set_bit in (1, 2):
        indices = np.flatnonzero(membership & set_bit)
        indices = indices[np.argsort(tokens[indices])]
        indexed_sets.append(
            (
                len(indices),
                dict(
                    zip(
                        *prefix_signatures(
                            tokens[indices], frequencies[indices], threshold_percent
                        ),
                        strict=True,
                    )
                ),
            )
        )
    (left_size, left_limits), (right_size, right_limits) = indexed_sets
    assert any(
        left_limits[key] >= right_size and right_limits[key] >= left_size
        for key in left_limits.keys() & right_limits.keys()
    )


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 200, dtype=np.uint64))
    rare_signatures, _ = prefix_signatures(tokens, np.full(200, 2), 80)
    frequent_signatures, _ = prefix_signatures(tokens, np.full(200, 9999), 80)
    assert rare_signatures.tolist() == tokens[:41].tolist()
    assert (
        len(frequent_signatures) > 41 and not np.isin(frequent_signatures, tokens).any()
    )


def build_mixed_corpus():
    rng = random.Random(2)
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "É",
        "é",
        base_text,
        base_text.upper(),
        generate_text(3, 20_000),
    ]
    texts += [
        replace_random_words(generate_text(3, 20_000), 1, 300),
        *(
            replace_random_words(generate_text(4, 200), seed, seed % 7 + 1)
            for seed in range(90)
        ),
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, seed % 25)}" for seed in range(100, 150)
    ]
    sliding_window_words = generate_text(5, 400).split()
    texts += [" ".join(sliding_window_words[i : i + 100]) for i in range(0, 300, 9)]
    borderline_words = generate_text(6, 104).split()
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:84]),
        " ".join(borderline_words[21:]),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(120)]
    docs = list(zip(rng.sample(range(-99, 2000), len(texts)), texts, strict=True))
    return [
        *docs,
        *docs[20:30],
        (None, base_text),
        (None, generate_text(7, 30)),
        (docs[0][0], shared_prefix),
    ]


def brute_force_jaccard_groups(docs, similarity):
    shingle_sets = [
        build_shingles(lower_words(text), similarity.shingle_words) for _, text in docs
    ]
    groups = similarity_groups(shingle_sets, similarity.percent)
    group_doc_ids = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, docs, strict=True)
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(group_doc_ids, reverse=True))
    return sorted_rows(
        (doc[0], len(shingles), min_id_by_group.get(group))
        for doc, shingles, group in zip(docs, shingle_sets, groups, strict=True)
    )


def test_groups_match_brute_force(spark):
    docs = build_mixed_corpus()
    assert sorted_rows(
        find_near_duplicate_groups(documents(spark, docs))
    ) == brute_force_jaccard_groups(docs, JaccardSimilarity())


def test_groups_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(linking, "_MANY_PAIRS", 10)
    monkeypatch.setattr(linking, "_SCOUTS", 1)
    docs = build_mixed_corpus()
    similarity = JaccardSimilarity(4, 85)
    tuning_options = {
        "class_limits": (2, 9),
        "shard_bytes": 40_000,
        "tile_shingles": 4000,
    }
    groups_df = find_near_duplicate_groups(
        documents(spark, docs), similarity, **tuning_options
    )
    assert sorted_rows(groups_df) == brute_force_jaccard_groups(docs, similarity)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    duplicates = [
        (3, base_text),
        (2, replace_random_words(base_text, 1, 1)),
        (None, base_text),
    ]
    docs_df = documents(
        spark, [*duplicates, (5, other_text), (5, other_text), (6, None), (7, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "kept", "row")) == [
        (doc_id, "mine", "mine") for doc_id in (2, 5, 6, 7)
    ]


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_corpus_without_words(spark, docs):
    assert sorted_rows(
        find_near_duplicate_groups(documents(spark, docs))
    ) == brute_force_jaccard_groups(docs, JaccardSimilarity())
