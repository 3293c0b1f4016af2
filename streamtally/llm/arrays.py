"""Task-local helpers for ragged arrays: variable-length sequences stored as one flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudo-random odd 64-bit multipliers."""
    return mix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def mask_outside_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of positions not covered by any span. Spans must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the next eight bytes at each offset, including the end, as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)

    def read_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = mix64(read_block(starts, lengths)) + lengths.astype(np.uint64)
    long_span_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = mix64(
        read_block(starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets)
        ^ mix64(block_offsets.view(np.uint64))
    )
    hashes[long_span_idx] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, ngram_size: int, step: int = 1) -> np.ndarray:
    """Combine ``ngram_size`` hashes spaced ``step`` apart, starting at each position. Trailing n-grams are truncated."""
    combined = np.zeros(len(hashes), np.uint64)
    for i, multiplier in enumerate(odd_multipliers(ngram_size)):
        shifted = hashes[i * step :]
        combined[: len(shifted)] += shifted * multiplier
    return combined


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence."""
    byte_offsets = pa.array(offsets * elements.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(elements).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per sequence."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def flatten_structs(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into parent list indices and one array per field. Null lists are treated as empty."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }
    return segment_ids(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()), fields


def iter_chunk_bounds(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive sequence ranges of at most ``max_elements`` elements; a longer sequence gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in ``column`` to bound a task's working memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for start, end in iter_chunk_bounds(lengths_to_offsets(sizes), max_bytes):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Combine batches so that each has at least ``min_rows`` rows, except possibly the last."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``, a long column."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        pending_group_end = (
            int(np.searchsorted(keys, pending[0][key][0].as_py(), "right"))
            if pending
            else 0
        )
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if pending_group_end == len(keys):
            pending.append(batch)
            continue
        if pending:
            yield pa.concat_batches([*pending, batch.slice(0, pending_group_end)])
        if last_group_start > pending_group_end:
            yield batch.slice(pending_group_end, last_group_start - pending_group_end)
        pending = [batch.slice(last_group_start)]
    if pending:
        yield pa.concat_batches(pending)
