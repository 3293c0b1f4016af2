import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamtally.llm.bpe import BytePairModel
from streamtally.llm.packing import (
    BestFitBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from streamtally.llm.queries import best_fit_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import load_rows


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@given(st.sampled_from([16, 17, 31]), st.lists(st.integers(1, 16)))
def test_places_each_item_in_best_fit_bin(capacity, lengths):
    bins = BestFitBins(capacity)
    fill_levels = defaultdict(int)
    for length in lengths:
        best_fit_level = max(
            (level for level in fill_levels.values() if level + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == fill_levels[bin_id] == best_fit_level
        fill_levels[bin_id] += length


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitBins(8).place(9)


def expected_chunks(tokenizer_path, docs, capacity):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def collect_validated_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_sequences_contain_every_token_once_and_are_nearly_full(spark, path):
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 5000),
                *(generate_text(seed, seed % 40) for seed in range(400)),
            ]
        )
    ]
    docs += [(None, "no id"), *docs[:8]]
    chunks_df = with_conflicting_columns(
        tokenize_and_split(
            documents(spark, docs), BytePairModel(path), end_id=0, capacity=64
        )
    )
    packed_df = pack_pieces(
        chunks_df.withColumnRenamed("kept", "offset"), capacity=64, shard_pieces=300
    )
    rows = packed_df.collect()
    assert sorted_rows((*row[:4], bytes(row.ids)) for row in rows) == sorted_rows(
        expected_chunks(path, docs, 64)
    )
    sequences = collect_validated_sequences(rows, 64)
    assert len(sequences) <= 1.04 * sum(row.length for row in rows) / 64
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in sequences.items()
    }


def test_query_packs_within_one_sequence_of_lower_bound(spark, small_dir, path):
    docs = [(doc["doc_id"], doc["text"]) for doc in load_rows(small_dir, "documents")]
    rows = best_fit_packing(spark, small_dir).collect()
    expected = (
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(path, docs, 2048)
    )
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)
    assert (
        len(collect_validated_sequences(rows, 2048))
        <= -(-sum(row.length for row in rows) // 2048) + 1
    )


def test_empty_table(spark, empty_dir, tokenizer_dir):
    assert best_fit_packing(spark, empty_dir, tokenizer_dir).collect() == []
