"""Find candidate duplicate fixed-length windows in a corpus without shuffling the text.

Winnowing (Schleimer et al., 2003) assigns each window an *anchor*: the minimum hash of the shorter n-grams
it contains. Identical windows have the same anchor, and adjacent windows usually share one, so a single
small record represents a whole *run* of windows. Among the runs with the same anchor, a run is

* *repeated* if an earlier run has the same content, so all of its windows are duplicates;
* *contested* if other runs have different content, so its windows must be compared individually;
* new otherwise.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamtally.llm.arrays import Batches, changes, mix64, run_offsets, split_batches
from streamtally.llm.documents import DOC_KEY, CorpusPartitioning
from streamtally.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    group_by_partition,
    deserialize_blocks,
    hash_to_partition,
    serialize_blocks,
)

UNDECIDED, REPEATED, CONTESTED = range(3)

RUN_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("content", "u8"),
        ("doc_no", "i8"),
        ("doc_version", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("state", "u1"),
    ]
)


def winnow(
    ngram_hashes: np.ndarray, window_size: int, window_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the selected windows of ``window_size`` n-grams into runs and return their starts, lengths and anchors."""
    window_mins = (ngram_hashes >> np.uint64(32) << np.uint64(32)) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        covered += step
    offsets = run_offsets(
        window_mins[: len(window_mask)], window_mask[: len(window_mins)]
    )
    is_selected = window_mask[offsets[:-1]]
    starts = offsets[:-1][is_selected]
    return (
        starts,
        np.diff(offsets)[is_selected],
        ngram_hashes[window_mins[starts] & np.uint64(2**32 - 1)],
    )


def make_runs(
    docs: pa.RecordBatch,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray | int,
    **fields: object
) -> np.ndarray:
    """Build records for the runs that begin at ``starts`` in the concatenated documents."""
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    fields |= {name: docs[name].to_numpy()[doc_idx] for name in DOC_KEY}
    runs = np.zeros(len(starts), RUN_DTYPE)
    for name, values in (
        fields | {"start": starts - doc_offsets[doc_idx], "windows": window_counts}
    ).items():
        runs[name] = values
    return runs


def _resolve_runs(runs: np.ndarray) -> np.ndarray:
    """Mark runs as repeated or contested, leaving one undecided record per anchor.

    For an anchor with multiple distinct contents, that record is a zero-window marker that only propagates
    the conflict. The output can therefore be resolved again with other runs, and no anchor becomes a hot key.
    """
    undecided_idx = np.flatnonzero(runs["state"] == UNDECIDED)
    undecided_idx = undecided_idx[np.argsort(runs["anchor"][undecided_idx])]
    is_group_start = changes(runs["anchor"][undecided_idx])
    colliding_idx = undecided_idx[~(is_group_start & np.roll(is_group_start, -1))]
    sort_keys = ["anchor", "content", *DOC_KEY, "start"]
    colliding_idx = colliding_idx[
        np.lexsort([runs[name][colliding_idx] for name in reversed(sort_keys)])
    ]
    anchor, content, *position_columns = (
        runs[name][colliding_idx] for name in sort_keys
    )

    is_new_content = changes(anchor, content)
    group_offsets = run_offsets(anchor)
    first_idx = np.flatnonzero(is_new_content)[np.cumsum(is_new_content) - 1]
    is_contested = np.add.reduceat(is_new_content, group_offsets[:-1]) > 1
    runs["state"][
        colliding_idx[
            np.any([column != column[first_idx] for column in position_columns], axis=0)
        ]
    ] = REPEATED
    runs["state"][
        colliding_idx[is_new_content & np.repeat(is_contested, np.diff(group_offsets))]
    ] = CONTESTED
    conflict_markers = np.zeros(is_contested.sum(), RUN_DTYPE)
    conflict_markers["anchor"] = anchor[group_offsets[:-1][is_contested]]
    return np.concatenate([runs, conflict_markers])


def find_duplicate_runs(
    texts: DataFrame,
    find_runs: Callable[[pa.RecordBatch], np.ndarray],
    partitioning: CorpusPartitioning,
) -> DataFrame:
    """Return repeated and contested runs as document key, ``start``, ``windows``, ``anchor`` and a ``repeated`` flag."""

    def partition_runs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", partitioning.text_bytes):
            runs = _resolve_runs(find_runs(batch))
            doc_keys = (runs["doc_no"] ^ runs["doc_version"]).view(np.uint64)
            partition_hashes = mix64(
                np.where(runs["state"] == UNDECIDED, runs["anchor"], doc_keys)
            )
            yield serialize_blocks(
                runs, hash_to_partition(partition_hashes, partitioning.count)
            )

    def resolve_partition(blocks: pa.Table) -> pa.Table:
        runs = _resolve_runs(deserialize_blocks(blocks, RUN_DTYPE))
        runs = runs[(runs["state"] != UNDECIDED) & (runs["windows"] > 0)]
        columns = {name: runs[name].copy() for name in (*DOC_KEY, "start", "windows")}
        return pa.table(
            columns
            | {
                "anchor": runs["anchor"].astype(np.int64),
                "repeated": runs["state"] == REPEATED,
            }
        )

    schema = "doc_no long, doc_version long, start int, windows int, anchor long, repeated boolean"
    return group_by_partition(
        texts.mapInArrow(partition_runs, SHUFFLE_BLOCK_SCHEMA), partitioning.count
    ).applyInArrow(resolve_partition, schema)
