"""Sub-document deduplication: removes near-duplicate paragraphs and exact duplicate passages.

Each paragraph gets a MinHash signature, which is split into LSH bands. Paragraphs that collide in a band are
verified by exact Jaccard similarity, and all but the first in each connected component are matches. Adjacent
matches are merged into a span, which is removed if its total length meets the minimum.

A single edit can push a short paragraph below the threshold while the enclosing passage stays above it. To handle
this, the paragraphs around a short match are also verified together, against the context of the source paragraph.

Paragraph-level similarity misses passages copied into the middle of a paragraph. To catch these, every sliding
window of the minimum span length also gets a single-row MinHash band, which serves as its anchor
(see ``anchors``). Colliding windows are verified by equality.
"""

import math
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from streamtally.llm import anchors, arrays
from streamtally.llm.arrays import Batches
from streamtally.llm.documents import (
    DOC_KEY,
    plan_partitions,
    doc_id_from_key,
    select_key_and_text,
    join_as_list,
)
from streamtally.llm.hot_keys import salted_join
from streamtally.llm.linking import ITEM, JaccardSimilarity, with_group_representative
from streamtally.llm.staging import ScratchDir, stage
from streamtally.llm.words import WordSpans, set_digests, shingle_sets, split_words

MIN_WORDS = 50
RECALL = 0.995
MAX_HASHES = 96

_SLICE_BYTES = 1 << 20


class LSHBands(NamedTuple):
    """LSH banding parameters for a MinHash signature: the number of bands and rows per band."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(
    threshold: float, recall: float = RECALL, max_hashes: int = MAX_HASHES
) -> LSHBands:
    """Return the most selective banding within ``max_hashes`` that achieves ``recall`` for pairs at the threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if LSHBands(bands, rows).collision_chance(threshold) >= recall:
                return LSHBands(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def band_keys(shingles: np.ndarray, offsets: np.ndarray, shape: LSHBands) -> np.ndarray:
    """Compute one LSH bucket key per band for each non-empty set of hashed shingles."""
    # Multiplying by an odd number is a permutation of the 32-bit integers.
    multipliers = (
        arrays.odd_multipliers(math.prod(shape)).astype(np.uint32).reshape(shape)
    )
    values = shingles.astype(np.uint32)
    keys = np.empty((len(offsets) - 1, shape.bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        key = np.full(len(keys), band << 32, np.uint64)
        for multiplier in band_multipliers:
            key = arrays.mix64(
                key + np.minimum.reduceat(values * multiplier, offsets[:-1])
            )
        keys[:, band] = key
    return keys


def _find_paragraph_offsets(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Return the index of the first word of each document or line, followed by the total word count."""
    return np.union1d(
        words.offsets, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )


def _extract_paragraphs(
    batches: Batches, similarity: JaccardSimilarity, shape: LSHBands
) -> Batches:
    for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        words = split_words(data, offsets)
        paragraph_offsets = _find_paragraph_offsets(data, words)
        starts = paragraph_offsets[:-1]
        word_counts = np.diff(paragraph_offsets)
        doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
        shingles, set_offsets = shingle_sets(
            words.hashes, starts, word_counts, similarity.shingle_words
        )
        spans = zip(
            words.starts[starts].tolist(),
            words.ends[starts + word_counts - 1].tolist(),
            strict=True,
        )
        max_sizes = np.diff(set_offsets) * 100 // similarity.percent
        # If one extra shingle would fall below the threshold, only identical sets can match, and they share a digest.
        needs_lsh = max_sizes > np.diff(set_offsets)
        list_offsets = pa.array(
            arrays.lengths_to_offsets(needs_lsh * shape.bands), pa.int32()
        )
        buckets = band_keys(shingles, set_offsets, shape)[needs_lsh]
        yield pa.record_batch(
            {name: batch[name].take(doc_idx) for name in DOC_KEY}
            | {
                "start": starts - words.offsets[doc_idx],
                "words": word_counts,
                "digest": set_digests(shingles, set_offsets),
                "size": np.diff(set_offsets),
                "rank": np.zeros(len(starts), np.int64),
                "text": pa.array(
                    [data[start:end].tobytes() for start, end in spans], pa.binary()
                ),
                "buckets": pa.ListArray.from_arrays(
                    list_offsets, buckets.view(np.int64).ravel()
                ),
                "limits": pa.ListArray.from_arrays(
                    list_offsets, np.repeat(max_sizes[needs_lsh], shape.bands)
                ),
            }
        )


def _find_duplicate_paragraphs(
    texts_df: DataFrame, similarity: JaccardSimilarity, shape: LSHBands
) -> DataFrame:
    """Return the document key, ``start`` and ``words`` of each paragraph that is not the ``first`` of its group."""
    paragraphs_df = texts_df.mapInArrow(
        partial(_extract_paragraphs, similarity=similarity, shape=shape),
        f"doc_no long, doc_version long, start long, words long, {ITEM}",
    )
    span_cols = [*DOC_KEY, "start", "words"]
    with ScratchDir(texts_df.sparkSession) as scratch:
        grouped_df = with_group_representative(
            paragraphs_df.withColumn("place", struct(span_cols)).drop(*span_cols),
            similarity,
            scratch,
        )
        return stage(
            grouped_df.filter(col("place") != col("first")).select("place.*", "first")
        )


def _extract_contexts(batches: Batches, reach: int) -> Batches:
    """Extract each paragraph in ``originals`` with up to ``reach`` words of context ``before`` and ``after`` it."""
    for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        words = split_words(data, offsets)
        doc_idx, originals = arrays.flatten_structs(batch["originals"])
        starts = words.offsets[doc_idx] + originals["start"]
        ends = starts + originals["words"]
        before = np.minimum(originals["start"], reach)
        after = np.minimum(words.offsets[doc_idx + 1] - ends, reach)
        spans = zip(
            words.starts[starts - before].tolist(),
            words.ends[ends + after - 1].tolist(),
            strict=True,
        )
        context = pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        yield pa.record_batch(
            {
                "original": originals["original"],
                "before": before,
                "after": after,
                "context": context,
            }
        )


def _with_contexts(
    duplicates_df: DataFrame, texts_df: DataFrame, min_words: int
) -> DataFrame:
    """Join short duplicate paragraphs to the context of their group's first paragraph. Longer ones pass through."""
    is_short = col("words") < min_words
    short_df = duplicates_df.filter(is_short).withColumn("original", xxhash64("first"))
    with ScratchDir(texts_df.sparkSession) as scratch:
        originals_df = scratch.stage(short_df.groupBy("first", "original").count())
        contexts_df = join_as_list(
            texts_df, originals_df.select("first.*", "original"), "originals", "inner"
        ).mapInArrow(
            partial(_extract_contexts, reach=min_words),
            "original long, before long, after long, context binary",
        )
        joined_df = salted_join(
            short_df,
            stage(contexts_df.distinct()),
            originals_df.select("original", "count"),
            by="doc_no",
        )
    return joined_df.unionByName(
        duplicates_df.filter(~is_short), allowMissingColumns=True
    ).drop("first", "original")


def _find_minhash_runs(docs: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the runs of consecutive ``width``-word windows that share a MinHash."""
    words = split_words(*arrays.flatten_bytes(docs["text"]))
    ngram_size = -(-3 * width // 5)
    offsets = words.offsets
    is_full_window = arrays.mask_outside_spans(
        offsets[-1], np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[1:]
    )
    starts, sizes, anchor = anchors.winnow(
        arrays.hash_ngrams(words.hashes, ngram_size),
        width - ngram_size + 1,
        is_full_window,
    )
    content_hashes = arrays.hash_spans(
        words.hashes.view(np.uint8), 8 * starts, 8 * (sizes + width - 1)
    )
    return anchors.make_runs(
        docs, offsets, starts, sizes, anchor=anchor, content=content_hashes
    )


def _expand_runs_to_windows(docs: pa.RecordBatch, width: int) -> np.ndarray:
    """Expand unresolved ``runs`` into single-window runs, each anchored by the hash of the full window."""
    words = split_words(*arrays.flatten_bytes(docs["text"]))
    doc_idx, runs = arrays.flatten_structs(docs["runs"])
    starts = arrays.concat_ranges(
        words.offsets[doc_idx] + runs["start"], runs["windows"]
    )
    # Two windows are equal only if both their window hashes and their previous anchor hashes match.
    previous_anchors = np.repeat(runs["anchor"], runs["windows"]).view(np.uint64)
    window_hashes = arrays.hash_ngrams(words.hashes, width)[starts]
    return anchors.make_runs(
        docs, words.offsets, starts, 1, anchor=window_hashes, content=previous_anchors
    )


def _find_duplicate_passages(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the document key, ``start`` and ``words`` of each span of previously seen windows."""
    partitions = plan_partitions(texts_df)
    is_repeated = col("repeated")

    def compare_runs(df: DataFrame, extract_runs: partial) -> DataFrame:
        def find_runs(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                [
                    extract_runs(docs)
                    for docs in arrays.split_batches([batch], "text", _SLICE_BYTES)
                ]
            )

        return anchors.find_duplicate_runs(df, find_runs, partitions)

    with ScratchDir(texts_df.sparkSession) as scratch:
        runs_df = scratch.stage(
            compare_runs(texts_df, partial(_find_minhash_runs, width=width))
        )
        unresolved_df = join_as_list(
            texts_df, runs_df.filter(~is_repeated), "runs", "inner"
        )
        duplicates_df = runs_df.unionByName(
            compare_runs(unresolved_df, partial(_expand_runs_to_windows, width=width))
        ).filter(is_repeated)
        return stage(
            duplicates_df.select(
                *DOC_KEY, "start", (col("windows") + width - 1).alias("words")
            )
        )


class _ParagraphContext(NamedTuple):
    """Word hashes of a paragraph and its surrounding context. The paragraph itself is ``words[start:end]``."""

    words: list[int]
    start: int
    end: int


def _are_similar(
    left: list[int], right: list[int], similarity: JaccardSimilarity
) -> bool:
    shifts = range(similarity.shingle_words)
    left_set, right_set = (
        set(zip(*(words[shift:] for shift in shifts), strict=False))
        for words in (left, right)
    )
    return (
        100 * len(left_set & right_set)
        >= similarity.percent * len(left_set | right_set)
        > 0
    )


def _extend_match(
    duplicate: _ParagraphContext,
    source: _ParagraphContext,
    offsets: list[int],
    min_words: int,
    similarity: JaccardSimilarity,
) -> tuple[int, int]:
    """Extend a duplicate paragraph to cover all enclosing paragraph-aligned spans that are similar to the source."""
    start_shift = source.start - duplicate.start
    end_shift = source.end - duplicate.end
    margin = similarity.shingle_words

    # A span must start and end with paragraphs that mostly overlap the source, so adjacent unique lines are kept.
    def overlaps_source(start: int, end: int, shift: int) -> bool:
        source_words = set(
            source.words[max(start + shift - margin, 0) : max(end + shift + margin, 0)]
        )
        return (
            2 * sum(word in source_words for word in duplicate.words[start:end])
            > end - start
        )

    starts = [
        start
        for start, end in pairwise(offsets)
        if end <= duplicate.start and overlaps_source(start, end, start_shift)
    ]
    ends = [
        end
        for start, end in pairwise(offsets)
        if start >= duplicate.end and overlaps_source(start, end, end_shift)
    ]
    match_start = duplicate.start
    match_end = duplicate.end
    for start, end in product(
        [*starts, duplicate.start], [*reversed(ends), duplicate.end]
    ):
        extends_match = end - start >= min_words and (
            start < match_start or end > match_end
        )
        if extends_match and _are_similar(
            duplicate.words[start:end],
            source.words[max(start + start_shift, 0) : end + end_shift],
            similarity,
        ):
            match_start = min(match_start, start)
            match_end = max(match_end, end)
    return match_start, match_end


def _mask_matched_words(
    words: WordSpans,
    paragraph_offsets: np.ndarray,
    match_lists: pa.Array,
    min_words: int,
    similarity: JaccardSimilarity,
) -> np.ndarray:
    """Return a mask of the words inside a match, or inside a similar span around a match that has source context."""
    doc_idx, matches = arrays.flatten_structs(match_lists)
    starts = words.offsets[doc_idx] + matches["start"]
    ends = starts + matches["words"]
    is_matched = ~arrays.mask_outside_spans(
        len(words.hashes), *arrays.merge_spans(starts, ends)
    )
    context_starts = np.maximum(starts - min_words, words.offsets[doc_idx])
    context_ends = np.minimum(ends + min_words, words.offsets[doc_idx + 1])
    first_idx = np.searchsorted(paragraph_offsets, context_starts)
    last_idx = np.searchsorted(paragraph_offsets, context_ends, "right") - 1
    cum_unmatched = arrays.lengths_to_offsets(~is_matched)[paragraph_offsets]
    seeds = np.flatnonzero(
        (matches["before"] + matches["after"] > 0)
        & (cum_unmatched[last_idx] > cum_unmatched[first_idx])
    )
    source_words = split_words(
        *arrays.flatten_bytes(pa.array(matches["context"][seeds], pa.large_binary()))
    )
    for seed, (source_start, source_end) in zip(
        seeds.tolist(), pairwise(source_words.offsets.tolist()), strict=True
    ):
        context_offsets = paragraph_offsets[first_idx[seed] : last_idx[seed] + 1]
        base = context_offsets[0]
        duplicate = _ParagraphContext(
            words.hashes[base : context_offsets[-1]].tolist(),
            int(starts[seed] - base),
            int(ends[seed] - base),
        )
        before = int(matches["before"][seed])
        after = int(matches["after"][seed])
        source = _ParagraphContext(
            source_words.hashes[source_start:source_end].tolist(),
            before,
            source_end - source_start - after,
        )
        match_start, match_end = _extend_match(
            duplicate, source, (context_offsets - base).tolist(), min_words, similarity
        )
        is_matched[base + match_start : base + match_end] = True
    return is_matched


def _remove_matches(
    batches: Batches, min_words: int, similarity: JaccardSimilarity
) -> Batches:
    """Merge each document's ``matches`` into spans and remove those with at least ``min_words`` words."""
    for batch in arrays.split_batches(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        words = split_words(data, offsets)
        paragraph_offsets = _find_paragraph_offsets(data, words)
        is_matched = _mask_matched_words(
            words, paragraph_offsets, batch["matches"], min_words, similarity
        )
        # Pad with one element between documents so that spans cannot merge across document boundaries.
        padded_offsets = words.offsets + np.arange(len(offsets))
        starts, ends = arrays.find_true_runs(
            np.insert(is_matched, words.offsets[1:], False)
        )
        long_enough = ends - starts >= min_words
        starts = starts[long_enough]
        ends = ends[long_enough]
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_idx = arrays.segment_ids(np.diff(span_offsets))
        starts, ends = starts - doc_idx, ends - doc_idx

        # Also remove whitespace on one side: before the span if it ends a line, otherwise after it.
        at_doc_start = starts == words.offsets[doc_idx]
        at_doc_end = ends == words.offsets[doc_idx + 1]
        trim_before = np.isin(ends, paragraph_offsets) & ~at_doc_start
        next_word_start = np.where(
            at_doc_end,
            offsets[doc_idx + 1],
            words.starts[np.minimum(ends, len(words.starts) - 1)],
        )
        byte_starts = np.where(
            trim_before, words.ends[starts - 1], words.starts[starts]
        )
        byte_ends = np.where(trim_before, words.ends[ends - 1], next_word_start)
        cleaned_bytes = data[
            arrays.mask_outside_spans(len(data), byte_starts, byte_ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed_words": np.diff(
                    arrays.lengths_to_offsets(ends - starts)[span_offsets]
                ),
                "n_removed_spans": np.diff(span_offsets),
                "text": arrays.to_binary_array(
                    cleaned_bytes,
                    offsets
                    - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = RECALL,
) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages, keeping the earliest occurrence.

    A paragraph is a line of any length. Adjacent duplicates, regardless of source, are removed if they total at
    least ``min_words`` words, so short common phrases within unique text are kept. An edited paragraph within
    ``min_words`` of a short duplicate is also removed if the combined span is similar. Matching ignores ASCII
    case and whitespace type. Occurrences are ordered by ``doc_id``, then by position in the text.
    Paragraphs exactly at the similarity threshold are detected with probability ``recall``, more similar ones
    with higher probability, and exact passages always. Returns each row's ``doc_id``, ``n_words``,
    ``n_removed_words``, ``n_removed_spans`` and remaining ``text``.

    Null text is treated as empty. Rows with a null ID sort last. Rows with the same ID and text count as one
    document, and each receives its result; different texts with the same ID are ordered by hash. Other columns
    are ignored. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts_df = select_key_and_text(docs)
    paragraphs_df = _find_duplicate_paragraphs(
        texts_df, similarity, tune_bands(similarity.percent / 100, recall)
    )
    passages_df = _find_duplicate_passages(texts_df, min_words)
    matches_df = _with_contexts(paragraphs_df, texts_df, min_words).unionByName(
        passages_df, allowMissingColumns=True
    )
    joined_df = join_as_list(
        texts_df, matches_df.fillna(0, ["before", "after"]), "matches", "left"
    )
    cleaned_df = joined_df.select(
        doc_id_from_key(struct(*DOC_KEY)).alias("doc_id"), "text", "matches"
    ).mapInArrow(
        partial(_remove_matches, min_words=min_words, similarity=similarity),
        "doc_id long, n_words long, n_removed_words long, n_removed_spans long, text binary",
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))
