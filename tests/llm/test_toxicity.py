"""Tests for the toxicity classifier. All insults used here are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamtally.llm.queries import toxicity_scores
from streamtally.llm.toxicity import Presence, fit_non_negative_pu, train_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_text(doc_id):
    """Generate a text that is toxic when doc_id is a multiple of four.

    The toxic term is a single word, a stem with a random suffix, or a bigram of individually harmless words.
    """
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    insults = ["Grobnik!", f"zarflo{rng.getrandbits(30):x}", "wet toast"]
    for phrase in ["toast", "wet,"] if doc_id % 4 else [rng.choice(insults)]:
        words.insert(rng.randrange(25) + 30 * (phrase == "wet,"), phrase)
    return " ".join(words)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = [(doc_id, make_labelled_text(doc_id)) for doc_id in range(1200)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, "grobnik"),
        (3000, f"{generate_text(1, 60_000)} grobnik"),
        docs[1],
    ]
    # Invert the held-out labels so that any leakage into training is detectable.
    labels = [
        (doc_id, int((doc_id % 4 == 0) != is_held_out(doc_id))) for doc_id in range(700)
    ]
    labels += [(None, 1), (701, None), labels[0]]
    for name, column, rows in [
        ("documents", "text", docs + edge_cases),
        ("labels", "toxic", labels),
    ]:
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), ["doc_id", column]),
            tmp_path / f"{name}.parquet",
        )

    rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(rows_by_id[doc_id].held_out == is_held_out(doc_id) for doc_id, _ in docs)
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == (doc_id % 4 == 0)
                for doc_id, _ in docs
                if is_held_out(doc_id)
            ]
        )
        > 0.97
    )
    assert [rows_by_id[doc_id].predicted for doc_id, _ in edge_cases] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1, 0]


@pytest.mark.parametrize(
    "copies", [63, 600], ids=["a_twentieth_of_the_rows", "a_third_of_the_rows"]
)
def test_toxic_duplicates_are_flagged_and_do_not_change_scores(
    spark, tmp_path_factory, copies
):
    def compute_scores(source_ids):
        data_dir = tmp_path_factory.mktemp("copies")
        docs = [
            (doc_id, make_labelled_text(source_id))
            for doc_id, source_id in enumerate(source_ids)
        ]
        labels = [
            (doc_id, int(source_id % 4 == 0))
            for doc_id, source_id in enumerate(source_ids)
            if doc_id % 7 < 3
        ]
        for name, column, rows in [
            ("documents", "text", docs),
            ("labels", "toxic", labels),
        ]:
            pq.write_table(
                pa.table(list(zip(*rows, strict=True)), ["doc_id", column]),
                data_dir / f"{name}.parquet",
            )
        return {
            row.doc_id: row.score
            for row in toxicity_scores(spark, str(data_dir), max_positives=90).collect()
        }

    positive_id = next(
        doc_id for doc_id in range(0, 1200, 28) if not is_held_out(doc_id)
    )
    baseline = compute_scores(range(1200))
    with_duplicates = compute_scores([*range(1200), *[positive_id] * copies])
    assert all(
        with_duplicates[doc_id] >= 0.5
        for doc_id in [positive_id, *range(1200, 1200 + copies)]
    )
    assert {doc_id: with_duplicates[doc_id] for doc_id in baseline} == pytest.approx(
        baseline, abs=1e-6
    )


def test_model_averaged_across_shards_is_accurate(spark):
    docs_df = documents(
        spark, [(doc_id, make_labelled_text(doc_id)) for doc_id in range(1200)]
    )
    model = train_classifier(
        docs_df.filter("doc_id % 12 = 0"), docs_df, prior=0.25, shard_documents=300
    )
    assert (
        np.mean(
            [
                (row.score >= 0.5) == (row.doc_id % 4 == 0)
                for row in model.score(docs_df).collect()
            ]
        )
        > 0.97
    )


def test_negative_class_risk_stays_near_zero_when_positives_can_be_memorized():
    positives = Presence(np.arange(50), np.arange(50), 50)
    unlabelled = Presence(np.arange(50), np.arange(50), 1000)
    weights = fit_non_negative_pu(positives, unlabelled, prior=0.4, features=50)
    losses = [
        np.logaddexp(0, matrix.times(weights)).mean()
        for matrix in (unlabelled, positives)
    ]
    assert losses[0] - 0.4 * losses[1] > -0.02


@pytest.mark.parametrize(
    ("docs", "prior"), [([], 0.1), ([(1, None), (2, "text")], 0.0), ([(1, "")], 0.25)]
)
def test_scores_equal_prior_without_training_signal(spark, docs, prior):
    docs_df = documents(spark, docs)
    scores_df = train_classifier(docs_df, docs_df, prior).score(docs_df)
    assert sorted_rows(scores_df) == [
        (doc_id, pytest.approx(prior, abs=0.01)) for doc_id, _ in docs
    ]
