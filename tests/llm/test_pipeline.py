import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from streamtally.llm.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    sorted_rows,
    with_conflicting_columns,
)


def corpus(spark, docs):
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, source, text in docs
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def test_each_stage_produces_expected_output(spark, tokenizer_dir):
    footer = generate_text(99, 55)
    body_by_id = {doc_id: generate_text(doc_id, 120) for doc_id in range(12)}
    docs = [
        (doc_id, f"site{doc_id}", f"Home | News | Help\n{text}\n{footer}")
        for doc_id, text in body_by_id.items()
    ]
    docs += [
        (20, "a", "Too short."),
        (21, "a", None),
        (22, "a", footer),
        (23, None, replace_random_words(body_by_id[3], 1, 1)),
        docs[0],
    ]
    # The password is a dummy test value.
    docs += [(24, "a", f"{generate_text(24, 60)} password=made-up-1")]
    df, ids_per_stage = corpus(spark, docs), []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        result = stage(stage_fn(spark, df, ""))
        assert result.dtypes == df.dtypes
        df = result
        ids_per_stage.append(sorted(row.doc_id for row in df.collect()))
    assert ids_per_stage == [
        [0, *body_by_id, 22, 23, 24],
        [0, *body_by_id, 22, 23, 24],
        [*body_by_id, 22, 24],
        [*body_by_id, 22, 24],
    ]

    texts = body_by_id | {22: footer, 24: f"{generate_text(24, 60)} [REDACTED]"}
    expected = ((doc_id, text, len(text), "mine") for doc_id, text in texts.items())
    assert sorted_rows(df.select("doc_id", "text", "n_chars", "kept")) == sorted_rows(
        expected
    )
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    pieces = corpus_pipeline.pack_sequences(spark, df, "").collect()
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def test_keeps_one_intact_copy_of_article_duplicated_across_sources(spark):
    article = f"{generate_text(1, 70)}\n\n{generate_text(2, 70)}"
    df = corpus(spark, [(doc_id, f"site{doc_id}", article) for doc_id in range(12)])
    for stage_fn in (
        corpus_pipeline.remove_shared_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        df = stage(stage_fn(spark, df, ""))
    assert sorted_rows(df.select("doc_id", "text", "n_chars")) == [
        (0, article, len(article))
    ]


@pytest.mark.parametrize(("number", "rows"), list(enumerate([2, 22, 11, 22, 22])))
def test_each_stage_handles_edge_case_rows(spark, number, rows):
    _, stage_fn = corpus_pipeline.STAGES[number]
    docs = [
        (doc_id, None, text)
        for doc_id, text in [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
            (None, "no id"),
        ]
    ] * 2
    result = stage_fn(spark, corpus(spark, docs), "").collect()
    assert sum(row.asDict().get("piece", 0) == 0 for row in result) == rows


def test_empty_corpus_produces_no_sequences(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
