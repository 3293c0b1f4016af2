"""A positive-unlabelled (PU) toxicity classifier trained from toxic examples, a corpus and a class prior.

Reports and moderation provide positive labels, but there are no confirmed negatives. The negative risk is estimated
as the risk on the unlabelled corpus minus the positives' contribution, and is kept non-negative because a flexible
model would otherwise overfit (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017). One classifier is trained per corpus shard against the same positives, and their weights are averaged.

Duplicate texts count once in the positives, the corpus and the class prior, so the number of duplicates
does not affect the model.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from streamtally.llm import arrays
from streamtally.llm.arrays import Batches
from streamtally.llm.documents import select_id_and_text, text_or_empty
from streamtally.llm.exchange import group_by_partition
from streamtally.llm.staging import ScratchDir, bounded_sample, releasing_shuffles
from streamtally.llm.words import lower_case, split_words

# Limits on the model's inputs and size, which also bound the data that is collected and broadcast.
MAX_POSITIVES = 10_000
MAX_CANDIDATES = 200_000
MAX_FEATURES = 2048

DOCUMENTS_PER_SHARD = 50_000

# Feature selection thresholds: the number of positives with the feature, its log-likelihood ratio in their favour,
# and the estimated toxic fraction of texts with it. That estimate can be low by chance, so a feature only fails on
# precision if the same log-likelihood ratio rules out that all texts with it are toxic.
_MIN_SUPPORT = 3
_MIN_EVIDENCE = 6
_MIN_PRECISION = 0.7

_STEM_BYTES = (4, 6)
_SLICE_BYTES = 1 << 20
_FILTER_BITS = 22

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5

# Maps ASCII punctuation to spaces and uppercase letters to lowercase.
_NORMALIZATION_TABLE = lower_case(
    np.array(
        [byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)],
        np.uint8,
    )
)


class Presence(NamedTuple):
    """A sparse binary document-feature matrix for ``size`` texts, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    size: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights`` to get each text's margin. The last weight is the bias."""
        return np.bincount(self.rows, weights[self.columns], self.size) + weights[-1]

    def gradient(self, margin_grads: np.ndarray, features: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative at each text's margin."""
        return (
            np.append(
                np.bincount(self.columns, margin_grads[self.rows], features),
                margin_grads.sum(),
            )
            / self.size
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list of feature indices per text."""
        offsets = np.searchsorted(self.rows, np.arange(self.size + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(self.columns, pa.int32())
        )

    @staticmethod
    def from_lists(feature_lists: pa.ChunkedArray) -> "Presence":
        """Build the matrix from lists of feature indices; the inverse of ``to_lists``."""
        counts = pc.list_value_length(feature_lists).to_numpy()
        return Presence(
            arrays.segment_ids(counts),
            pc.list_flatten(feature_lists).to_numpy().astype(np.intp),
            len(counts),
        )


def text_digest() -> Column:
    """Return a ``digest`` column that hashes ``text`` for deduplication."""
    return xxhash64(text_or_empty()).alias("digest")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, word prefixes and bigrams, and the text index of each hash."""
    data, offsets = arrays.flatten_bytes(texts)
    data = _NORMALIZATION_TABLE.take(data)
    words = split_words(data, offsets)
    word_to_text = arrays.segment_ids(np.diff(words.offsets))
    lengths = words.ends - words.starts
    prefixes = arrays.sliding_uint64(data)[words.starts]
    bigram_starts = np.flatnonzero(np.diff(word_to_text) == 0)
    hashes = [words.hashes, arrays.hash_ngrams(words.hashes, 2)[bigram_starts]]
    text_indices = [word_to_text, word_to_text[bigram_starts]]
    for stem_bytes in _STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= stem_bytes)
        hashes.append(
            arrays.mix64(prefixes[long_enough] << np.uint64(64 - 8 * stem_bytes))
        )
        text_indices.append(word_to_text[long_enough])
    return np.concatenate(hashes), np.concatenate(text_indices)


class Vocabulary:
    """A set of hashed features, indexed in sorted order."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)

    def find(self, texts: pa.Array) -> Presence:
        """Return the matrix of vocabulary features present anywhere in each text."""
        hashes, rows = _extract_features(texts)
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.hashes >> shift] = True
        candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        columns = np.searchsorted(self.hashes, hashes[candidates])
        in_vocabulary = self.hashes.take(columns, mode="clip") == hashes[candidates]
        packed_coords = np.sort(
            rows[candidates[in_vocabulary]] << 32 | columns[in_vocabulary]
        )
        packed_coords = packed_coords[arrays.changes(packed_coords)]
        return Presence(packed_coords >> 32, packed_coords & (2**32 - 1), len(texts))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each distinct text as its ``digest`` and the indices of its ``features``."""

        def encode_batches(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "features": self.find(batch["text"]).to_lists(),
                    }
                )

        return (
            docs.select(text_digest(), "text")
            .mapInArrow(encode_batches, "digest long, features array<int>")
            .distinct()
        )

    def document_counts(self, docs: DataFrame) -> np.ndarray:
        """Return each feature's document frequency over distinct texts."""

        def count_features(batches: Batches) -> Batches:
            counts = np.zeros(len(self.hashes), np.int64)
            for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
                counts += np.bincount(
                    self.find(batch["text"]).columns, minlength=len(counts)
                )
            yield pa.record_batch(
                {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
            )

        partial_counts = (
            docs.select("text")
            .distinct()
            .mapInArrow(count_features, "feature long, documents long")
        )
        with releasing_shuffles(docs.sparkSession):
            totals = partial_counts.groupBy("feature").sum("documents").toArrow()
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(self.hashes))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_non_negative_pu(
    positives: Presence, unlabelled: Presence, prior: float, features: int
) -> np.ndarray:
    """Fit weights and a bias with Adam, minimizing the non-negative PU risk under the logistic loss.

    When the estimated negative risk is below zero, the step performs gradient ascent on it instead. Weights are
    also constrained to be non-negative, so that benign text cannot dilute a toxic remark.
    """
    weights = np.append(np.zeros(features), math.log(prior / (1 - prior)))
    momentum = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        positive_margins = positives.times(weights)
        unlabelled_margins = unlabelled.times(weights)
        negative_risk = (
            np.logaddexp(0, unlabelled_margins).mean()
            - prior * np.logaddexp(0, positive_margins).mean()
        )
        gradient = unlabelled.gradient(_sigmoid(unlabelled_margins), features)
        gradient -= prior * positives.gradient(_sigmoid(positive_margins), features)
        if negative_risk < 0:
            gradient = -gradient
        else:
            gradient -= prior * positives.gradient(
                _sigmoid(-positive_margins), features
            )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        weights -= step_size * momentum / (np.sqrt(variance) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


class ToxicityModel(NamedTuple):
    """A linear classifier over binary features. The last weight is the bias."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on that row's full text.

        Null and empty texts get the lowest score. Duplicate rows and null ids are allowed. Other columns are
        ignored, and empty input returns an empty result.
        """

        def score_batches(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
                margins = self.vocabulary.find(batch["text"]).times(self.weights)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
                )

        return select_id_and_text(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def _find_frequent_features(positives: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Return the most frequent features among the positives, and their document frequencies."""

    def count_features(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
            hashes, rows = _extract_features(batch["text"])
            order = np.argsort(hashes, kind="stable")
            hashes, counts = np.unique(
                hashes[order][arrays.changes(hashes[order], rows[order])],
                return_counts=True,
            )
            yield pa.record_batch(
                {"feature": hashes.view(np.int64), "documents": counts}
            )

    partial_counts = positives.mapInArrow(
        count_features, "feature long, documents long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("documents").alias("documents")
    )
    frequent_features = totals.filter(col("documents") >= _MIN_SUPPORT)
    top_features = (
        frequent_features.orderBy(desc("documents"), "feature")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    return Vocabulary(hashes), top_features["documents"].to_numpy()[np.argsort(hashes)]


def _select_predictive_features(
    positives: DataFrame, corpus: DataFrame, text_counts: tuple[int, int], prior: float
) -> Vocabulary:
    """Select the features most predictive of toxicity. ``text_counts`` holds the distinct positive and corpus counts."""
    candidates, positive_counts = _find_frequent_features(positives)
    total_counts = np.maximum(candidates.document_counts(corpus), positive_counts)
    # The fraction labelled positive among all texts, among texts with each feature, and among toxic texts.
    base_rate = min(text_counts[0] / text_counts[1], prior)
    feature_rate = positive_counts / total_counts
    max_rate = min(base_rate / prior, 1 - 1e-9)
    mle_rate = np.clip(feature_rate, base_rate, max_rate)
    llr_vs_base, llr_vs_max = (
        positive_counts * np.log(mle_rate / rate)
        + (total_counts - positive_counts) * np.log((1 - mle_rate) / (1 - rate))
        for rate in (base_rate, max_rate)
    )
    is_precise = (feature_rate >= _MIN_PRECISION * max_rate) | (
        llr_vs_max < _MIN_EVIDENCE
    )
    selected = np.flatnonzero((llr_vs_base >= _MIN_EVIDENCE) & is_precise)
    return Vocabulary(
        candidates.hashes[
            selected[np.argsort(-llr_vs_base[selected], kind="stable")[:MAX_FEATURES]]
        ]
    )


def train_classifier(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> ToxicityModel:
    """Train a classifier on labelled ``toxic`` documents and an ``unlabelled`` corpus with toxic fraction ``prior``.

    Texts are deduplicated, so ``prior`` is a fraction of distinct texts, not of rows.
    Training uses a sample of at most ``max_positives`` distinct toxic texts, and the entire corpus.
    Null text is treated as empty. If either input is empty or the prior is 0 or 1, every score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    spark = unlabelled.sparkSession
    corpus = select_id_and_text(unlabelled)
    with ScratchDir(spark) as scratch:
        distinct_toxic = scratch.stage(
            select_id_and_text(toxic).select("text").distinct()
        )
        positives = scratch.stage(
            bounded_sample(
                distinct_toxic, distinct_toxic.count(), max_positives
            ).repartition("text")
        )
        text_counts = positives.count(), corpus.select(text_digest()).distinct().count()
        if not (all(text_counts) and 0 < prior < 1):
            with np.errstate(divide="ignore"):
                return ToxicityModel(
                    Vocabulary(np.empty(0, np.uint64)),
                    np.log([prior]) - np.log([1 - prior]),
                )
        vocabulary = _select_predictive_features(positives, corpus, text_counts, prior)
        broadcast_positives = spark.sparkContext.broadcast(
            vocabulary.encode(positives).toArrow()["features"]
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        examples = Presence.from_lists(broadcast_positives.value), Presence.from_lists(
            shard["features"]
        )
        weights = fit_non_negative_pu(*examples, prior, len(vocabulary.hashes))
        return pa.table(
            {
                "feature": np.arange(len(weights)),
                "weight": weights * len(shard) / text_counts[1],
            }
        )

    num_shards = -(-text_counts[1] // shard_documents)
    shard_id = pmod("digest", lit(num_shards)).cast("int")
    shard_weights = group_by_partition(
        vocabulary.encode(corpus).withColumn("part", shard_id), num_shards
    ).applyInArrow(fit_shard, "feature long, weight double")
    averaged_weights = shard_weights.groupBy("feature").sum("weight").toArrow()
    broadcast_positives.unpersist()
    return ToxicityModel(
        vocabulary,
        np.bincount(averaged_weights[0].to_numpy(), averaged_weights[1].to_numpy()),
    )
