import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamtally.llm.bpe import BytePairModel, decode_documents, encode_documents
from streamtally.llm.queries import bpe_round_trip
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows
from tests.support import load_rows

WHITESPACE = [" ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　"]
FRAGMENTS = [
    *WHITESPACE,
    *"aAéİΣßя東.,!?'1٣́\0<|",
    "'s",
    "'LL",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    return BytePairModel(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    return BytePairModel(path), Tokenizer.from_file(path)


def assert_same_ids(model, reference_tokenizer, texts):
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer(both, texts):
    assert_same_ids(*both, texts)


def test_encode_matches_reference_for_chars_bypassing_normalizer_and_long_words(both):
    chars = [chr(code_point) for code_point in (*range(0x530), *range(0x4DF0, 0xA010))]
    assert_same_ids(
        *both,
        [
            " ".join(f"{char}a{char}" for char in chars),
            "a" * 9001,
            generate_text(1, 900).replace(" ", ""),
        ],
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=20))
def test_decode_matches_reference_tokenizer(byte_level, ids):
    model, reference_tokenizer = byte_level
    decoded = model.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [
        reference_tokenizer.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("count", [0, 99], ids=["empty", "odd"])
def test_round_trip(spark, byte_level, count):
    model, _ = byte_level
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 700_000), "a<|endoftext|>b"]),
        (None, "x"),
        (4, "one"),
    ][:count]
    decoded_df = decode_documents(
        encode_documents(documents(spark, docs), model), model
    )
    assert sorted_rows(decoded_df.select("doc_id", "text")) == sorted_rows(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_query_hashes_match_reference_tokenizer(spark, small_dir, byte_level):
    def build_expected_row(doc):
        ids = np.array(
            byte_level[1].encode(doc["text"], add_special_tokens=False).ids, "<u4"
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    docs = load_rows(small_dir, "documents")
    assert sorted_rows(bpe_round_trip(spark, small_dir)) == sorted_rows(
        map(build_expected_row, docs)
    )


def test_rejects_unsupported_pre_tokenizer(tokenizer_dir, tmp_path):
    spec = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unsupported"):
        BytePairModel(str(tmp_path / "other.json"))
