import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.suffix_arrays import (
    build_lcp_array,
    mask_duplicate_windows,
    build_suffix_array,
)
from streamtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    sorted_rows,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab" * 5, b"a" * 30]), max_size=60
).map(b"".join)


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES_STRATEGY.filter(len), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        min(max_lcp, len(commonprefix([text[left:], text[right:]])))
        for left, right in pairwise(suffix_array)
    ]
    assert build_suffix_array(data).tolist() == suffix_array
    assert build_lcp_array(data, np.array(suffix_array), max_lcp).tolist() == [0, *lcp]


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES_STRATEGY.filter(len), st.integers(1, 40))
def test_duplicate_mask_ignores_ineligible_windows(text, length):
    eligible = np.array(
        [pos + length <= len(text) and pos % 7 != 3 for pos in range(len(text))]
    )
    first_positions: dict[bytes, int] = {}
    expected = [
        bool(is_eligible)
        and first_positions.setdefault(text[pos : pos + length], pos) < pos
        for pos, is_eligible in enumerate(eligible)
    ]
    assert (
        mask_duplicate_windows(np.frombuffer(text, np.uint8), eligible, length).tolist()
        == expected
    )


def brute_force_dedup(docs, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        removed = [False] * (len(data) + 1)
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed[pos : pos + length] = [True] * length
            seen.add(data[pos : pos + length])
        boundaries = [
            pos for pos in range(len(removed)) if removed[pos] != removed[pos - 1]
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=False)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removed),
            list(zip(boundaries[::2], boundaries[1::2], strict=True)),
            kept_bytes,
        )
    return sorted_rows(results[doc] for doc in docs)


def run_suffix_dedup(spark, docs, **options):
    rows = remove_repeated_bytes(documents(spark, docs), **options).collect()
    return sorted_rows(
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept)) for row in rows
    )


def corpus_with_duplicates():
    rng = random.Random(1)
    base_text = generate_text(1, 600)
    passage = generate_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        "ab" * 400,
        "ba" * 70,
        "a" * 100,
        "a" * 99,
        generate_text(3, 30_000) + base_text,
    ]
    texts += [replace_random_words(base_text, seed, 9) for seed in range(12)]
    texts += [
        generate_text(seed, 20)
        + passage[seed % 9 : 95 + seed]
        + generate_text(-seed, 20)
        for seed in range(10, 60)
    ]
    texts += [passage[:60], passage[60:120], generate_text(4, 50) * 3]
    texts += ["".join(rng.choices(["ab" * 20, "c" * 35, "d"], k=30)) for _ in range(8)]
    ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        *zip(ids, texts, strict=True),
        (None, base_text + generate_text(5, 30)),
        (2**63 - 1, generate_text(5, 30)),
    ]
    return [*docs, *docs[9:25]]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"shard_bytes": 700, "crowded_runs": 3},
        {"min_length": 13, "shard_bytes": 5000},
    ],
    ids=str,
)
def test_dedup_matches_brute_force(spark, settings):
    docs = corpus_with_duplicates()
    assert run_suffix_dedup(spark, docs, **settings) == brute_force_dedup(
        docs, settings.get("min_length", 100)
    )


def test_texts_with_same_id_keep_one_copy_of_shared_substring(spark):
    shared_text = generate_text(1, 60)
    rows = run_suffix_dedup(spark, [(1, "x" + shared_text), (1, "y" + shared_text)])
    assert sorted(row[2] for row in rows) == [0, len(shared_text.encode())]


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_corpus_without_text(spark, docs):
    assert run_suffix_dedup(spark, docs) == brute_force_dedup(docs, 100)
