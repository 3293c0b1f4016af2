"""Exact substring deduplication (Lee et al., 2022) using one suffix array per corpus shard.

1. Each shard's suffix and LCP arrays identify the duplicate windows within that shard.
2. The remaining windows are grouped by anchor (see ``anchors``) to find candidate duplicates across shards,
   so the cost scales with the corpus size rather than the number of shard pairs.
3. The sorted candidate windows are merged by binary search, and all but the first occurrence are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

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
from streamtally.llm.staging import ScratchDir, stage
from streamtally.llm.suffix_arrays import (
    MAX_TEXT_BYTES,
    MergedWindows,
    mask_duplicate_windows,
)

MIN_LENGTH = 100
SHARD_BYTES = 1 << 19

# An anchor with more candidate runs than this is a hot key: its windows are partitioned individually to avoid skew.
HOT_ANCHOR_RUNS = 4096

_MERGE_BATCH_ROWS = 512
_REMOVAL_SLICE_BYTES = 1 << 20
_OCCURRENCE_DTYPE = np.dtype([("route", "i8"), ("place", "u8")])


def _iter_shard_runs(
    docs: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    shard_bytes: int,
) -> Iterator[np.ndarray]:
    """Yield the runs of each shard. Shards overlap by one window, so they can safely split documents of any length."""
    fits_in_doc = arrays.mask_outside_spans(
        len(data), np.maximum(offsets[1:] - length + 1, offsets[:-1]), offsets[1:]
    )
    blocks_per_ngram = max(1, length // 24)
    for shard_start in range(0, len(data), shard_bytes):
        shard = data[shard_start : shard_start + shard_bytes + length - 1]
        eligible = fits_in_doc[shard_start : shard_start + len(shard)].copy()
        eligible[shard_bytes:] = False
        is_duplicate = mask_duplicate_windows(shard, eligible, length)
        starts, ends = arrays.find_true_runs(is_duplicate)
        yield anchors.make_runs(
            docs, offsets, shard_start + starts, ends - starts, state=anchors.REPEATED
        )

        ngram_hashes = arrays.hash_ngrams(
            arrays.mix64(arrays.sliding_uint64(shard)), blocks_per_ngram, step=8
        )
        starts, sizes, anchor_hashes = anchors.winnow(
            ngram_hashes, length - 8 * blocks_per_ngram + 1, eligible & ~is_duplicate
        )
        content_hashes = arrays.hash_spans(shard, starts, sizes + length - 1)
        yield anchors.make_runs(
            docs,
            offsets,
            shard_start + starts,
            sizes,
            anchor=anchor_hashes,
            content=content_hashes,
        )


def _find_runs(batch: pa.RecordBatch, length: int, shard_bytes: int) -> np.ndarray:
    docs = batch.sort_by([(name, "ascending") for name in DOC_KEY])
    docs = docs.filter(arrays.changes(*(docs[name].to_numpy() for name in DOC_KEY)))
    runs = _iter_shard_runs(
        docs, *arrays.flatten_bytes(docs["text"]), length, shard_bytes
    )
    return np.concatenate([np.empty(0, anchors.RUN_DTYPE), *runs])


def _extract_excerpts(batches: Batches, length: int) -> Batches:
    """Yield the bytes of each document's candidate ``runs``, with a ``route`` partition key shared by equal windows."""
    for batch in arrays.split_batches(batches, "text", _REMOVAL_SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        run_to_doc, runs = arrays.flatten_structs(batch["runs"])
        excerpt_counts = np.where(runs["crowded"], runs["windows"], 1)
        for first, end in arrays.iter_chunk_bounds(
            arrays.lengths_to_offsets(excerpt_counts), _REMOVAL_SLICE_BYTES // length
        ):
            run_idx = first + arrays.segment_ids(excerpt_counts[first:end])
            doc_idx, is_hot = run_to_doc[run_idx], runs["crowded"][run_idx]
            starts = arrays.concat_ranges(
                runs["start"][first:end], excerpt_counts[first:end]
            )
            sizes = np.where(is_hot, 1, runs["windows"][run_idx]) + length - 1
            excerpt_data = data[arrays.concat_ranges(offsets[doc_idx] + starts, sizes)]
            bounds = arrays.lengths_to_offsets(sizes)
            routes = runs["anchor"][run_idx]
            routes[is_hot] = arrays.hash_spans(
                excerpt_data, bounds[:-1][is_hot], sizes[is_hot]
            ).view(np.int64)
            key_columns = {name: batch[name].take(doc_idx) for name in DOC_KEY}
            yield pa.record_batch(
                key_columns
                | {
                    "start": starts,
                    "route": routes,
                    "excerpt": arrays.to_binary_array(excerpt_data, bounds),
                }
            )


def _merge_excerpts(batches: Batches, length: int) -> Batches:
    """Yield the runs of duplicate windows. Excerpts must be sorted by route, then in corpus order."""
    window_index = MergedWindows(length, _OCCURRENCE_DTYPE)
    for chunk in (
        batch.slice(first, _MERGE_BATCH_ROWS)
        for batch in batches
        for first in range(0, len(batch), _MERGE_BATCH_ROWS)
    ):
        data, offsets = arrays.flatten_bytes(chunk["excerpt"])
        routes, starts, doc_no, doc_version = (
            chunk[name].to_numpy() for name in ("route", "start", *DOC_KEY)
        )
        window_counts = np.diff(offsets) - length + 1
        row_idx, positions = arrays.segment_ids(window_counts), arrays.concat_ranges(
            offsets[:-1], window_counts
        )
        windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
        occurrences = np.empty(len(positions), _OCCURRENCE_DTYPE)
        occurrences["route"] = routes[row_idx]
        base_ids = (
            arrays.mix64(doc_no.view(np.uint64)).view(np.int64)
            + doc_version
            + starts
            - offsets[:-1]
        )
        occurrences["place"] = base_ids[row_idx] + positions

        # Merge in rounds of doubling size: each route's first excerpt, then its second, the next two, the next four, etc.
        _, rounds = np.frexp(
            arrays.concat_ranges(0, np.diff(arrays.run_offsets(routes)))[row_idx]
        )
        is_duplicate = np.zeros(len(data), bool)
        for round_no in range(rounds.max() + 1):
            selected = np.flatnonzero(rounds == round_no)
            is_duplicate[positions[selected]] = (
                window_index.merge(windows[positions[selected]], occurrences[selected])[
                    "place"
                ]
                != occurrences["place"][selected]
            )
        window_index.retain(window_index.firsts["route"] == routes[-1])

        run_starts, run_ends = arrays.find_true_runs(is_duplicate)
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1
        key_columns = {name: chunk[name].take(row_idx) for name in DOC_KEY}
        yield pa.record_batch(
            key_columns
            | {
                "start": starts[row_idx] + run_starts - offsets[row_idx],
                "windows": run_ends - run_starts,
            }
        )


def _remove_duplicate_runs(batches: Batches, length: int) -> Batches:
    """Remove the bytes covered by each document's duplicate ``runs``."""
    for batch in arrays.split_batches(batches, "text", _REMOVAL_SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        doc_idx, runs = arrays.flatten_structs(batch["runs"])
        # Leave a one-byte gap between documents so that spans never merge across them.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = padded_offsets[doc_idx] + runs["start"]
        starts, ends = arrays.merge_spans(starts, starts + runs["windows"] + length - 1)
        span_offsets = np.searchsorted(starts, padded_offsets)
        doc_idx = arrays.segment_ids(np.diff(span_offsets))
        removed_offsets = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        retained_bytes = data[
            arrays.mask_outside_spans(len(data), starts - doc_idx, ends - doc_idx)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_offsets),
                "spans": arrays.to_struct_list_array(
                    span_offsets,
                    start=starts - padded_offsets[doc_idx],
                    end=ends - padded_offsets[doc_idx],
                ),
                "kept": arrays.to_binary_array(
                    retained_bytes, offsets - removed_offsets
                ),
            }
        )


def _merge_shards(
    texts: DataFrame,
    candidate_runs: DataFrame,
    length: int,
    crowded_runs: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Compare candidate runs across shards and return the runs of duplicate windows."""
    hot_anchors = scratch.stage(
        candidate_runs.groupBy("anchor").count().filter(col("count") > crowded_runs)
    )
    runs_with_counts = salted_join(
        candidate_runs, hot_anchors, hot_anchors, "left", by="doc_version"
    )
    flagged_runs = runs_with_counts.select(
        *DOC_KEY,
        "start",
        "windows",
        "anchor",
        col("count").isNotNull().alias("crowded"),
    )
    excerpts = join_as_list(texts, flagged_runs, "runs", "inner").mapInArrow(
        partial(_extract_excerpts, length=length),
        "doc_no long, doc_version long, start long, route long, excerpt binary",
    )
    sorted_excerpts = excerpts.repartition("route").sortWithinPartitions(
        "route", *DOC_KEY, "start"
    )
    return sorted_excerpts.mapInArrow(
        partial(_merge_excerpts, length=length),
        "doc_no long, doc_version long, start long, windows long",
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    crowded_runs: int = HOT_ANCHOR_RUNS,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text. Matches never cross documents,
    may overlap, and are evaluated against the original input. Returns each row's ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal removed ``spans``, and the remaining bytes as ``kept``; a span boundary may split a
    multi-byte character. ``shard_bytes`` and ``crowded_runs`` only tune performance and do not affect the result.

    Null text is treated as empty, and rows with a null id sort last. Rows with the same id and text count as one
    document, and each receives its result; different texts with the same id are ordered by hash. Other columns
    are ignored, and empty input returns an empty result.
    """
    if min_length < 8 or not 0 < shard_bytes <= MAX_TEXT_BYTES - min_length:
        raise ValueError(
            f"min_length must be 8 or more, and together with shard_bytes at most {MAX_TEXT_BYTES}"
        )
    spark = docs.sparkSession
    texts = select_key_and_text(docs)
    is_duplicate = col("repeated")
    with ScratchDir(spark) as scratch:
        find_runs = partial(_find_runs, length=min_length, shard_bytes=shard_bytes)
        runs = scratch.stage(
            anchors.find_duplicate_runs(texts, find_runs, plan_partitions(texts))
        )
        cross_shard_runs = _merge_shards(
            texts, runs.filter(~is_duplicate), min_length, crowded_runs, scratch
        )
        duplicate_runs = stage(
            cross_shard_runs.unionByName(
                runs.filter(is_duplicate).select(cross_shard_runs.columns)
            )
        )
    texts_with_runs = join_as_list(texts, duplicate_runs, "runs", "left")
    return texts_with_runs.select(
        doc_id_from_key(struct(*DOC_KEY)).alias("doc_id"), "text", "runs"
    ).mapInArrow(
        partial(_remove_duplicate_runs, length=min_length),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )
