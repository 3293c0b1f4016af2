"""Suffix and longest common prefix (LCP) arrays for a shard of text, and merging of sorted windows."""

import math

import numpy as np

from streamtally.llm.arrays import changes, sliding_uint64

# Two ranks and a position must fit in one 64-bit sort key.
MAX_TEXT_BYTES = 2**21 - 1

# With this few unresolved pairs, comparing each individually is faster than another vectorized pass.
_SMALL_PAIR_COUNT = 64


def _pack_leading_symbols(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit in ``bits``, using a compacted alphabet.

    Returns the packed keys and the number of symbols per key.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = int(codes[-1]) + 2
    symbols_per_key = int(bits / math.log2(base))
    symbols = np.concatenate([codes.take(data), np.zeros(symbols_per_key, np.int64)])
    keys = symbols[: len(data)].copy()
    for shift in range(1, symbols_per_key):
        keys *= base
        keys += symbols[shift : shift + len(data)]
    return keys, symbols_per_key


def build_suffix_array(data: np.ndarray, max_depth: float = math.inf) -> np.ndarray:
    """Build the suffix array of ``data`` using Larsson-Sadakane prefix doubling.

    Each pass sorts only the groups that are still tied, by the rank of the suffix ``prefix_len`` bytes ahead,
    which doubles the sorted prefix length. Suffixes sharing their first ``max_depth`` bytes may be in any order.
    """
    size = len(data)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    bits = size.bit_length()
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = tied_suffixes = np.arange(size)
    keys, prefix_len = _pack_leading_symbols(data, 63 - bits)
    while len(slots):
        keys <<= bits
        keys |= tied_suffixes
        keys.sort()
        tied_suffixes = keys & (2**bits - 1)
        suffix_array[slots] = tied_suffixes
        if prefix_len >= max_depth:
            break
        is_group_start = changes(keys >> bits)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        ranks[tied_suffixes] = group_ranks
        unresolved = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys = (group_ranks[unresolved] << bits) | ranks.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at the pair's limit."""
    blocks = sliding_uint64(data).copy()

    def count_matching_bytes(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
        diff_bits = blocks[left_pos] ^ blocks[right_pos]
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3

    lengths = count_matching_bytes(left, right).astype(np.int64)
    pending_pairs = np.flatnonzero((lengths == 8) & (limits > 8))
    offset = 8
    while len(pending_pairs) > _SMALL_PAIR_COUNT:
        matched_bytes = count_matching_bytes(
            left[pending_pairs] + offset, right[pending_pairs] + offset
        )
        lengths[pending_pairs] += matched_bytes
        offset += 8
        pending_pairs = pending_pairs[
            (matched_bytes == 8) & (limits[pending_pairs] > offset)
        ]
    for pair in pending_pairs:
        mismatches = (
            data[left[pair] :][: limits[pair]] != data[right[pair] :][: limits[pair]]
        )
        lengths[pair] = mismatches.argmax() if mismatches.any() else limits[pair]
    return np.minimum(lengths, limits)


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``max_lcp``.

    This is Kasai's algorithm, which works in text order. When a suffix and its predecessor both advance past
    one equal byte, their LCP is the previous LCP minus one. Only the head of each such chain is compared,
    so all chains can be processed in one vectorized pass.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    continues_chain = np.zeros(size, bool)
    consecutive = np.flatnonzero(np.diff(predecessors) == 1)
    continues_chain[consecutive + 1] = (
        data[consecutive] == data[predecessors[consecutive]]
    )
    heads = np.flatnonzero(~continues_chain)
    chain_lengths = np.diff(heads, append=size)
    head_predecessors = predecessors[heads]
    limits = np.minimum(
        chain_lengths + (max_lcp - 1), size - np.maximum(heads, head_predecessors)
    )
    match_ends = heads + _match_lengths(data, heads, head_predecessors, limits)
    return np.minimum(
        np.repeat(match_ends, chain_lengths)[suffix_array] - suffix_array, max_lcp
    )


def mask_duplicate_windows(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose ``length``-byte window also starts at an earlier eligible one."""
    suffix_array = build_suffix_array(data, length)
    matches_previous = build_lcp_array(data, suffix_array, length) >= length
    slots = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    is_eligible = eligible[suffix_array[slots]]
    positions = suffix_array[slots][is_eligible]
    is_group_start = changes(np.cumsum(~matches_previous[slots])[is_eligible])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[positions] = True
    is_duplicate[np.minimum.reduceat(positions, np.flatnonzero(is_group_start))] = False
    return is_duplicate


class MergedWindows:
    """A sorted index of the distinct windows across shards, with a record of each window's first occurrence."""

    def __init__(self, length: int, record_dtype: np.dtype) -> None:
        self._windows = np.empty(0, f"S{length}")
        self.firsts = np.empty(0, record_dtype)

    def merge(self, windows: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Merge windows into the index and return the first occurrence of each.

        Windows must be in corpus order and come after those already merged. A binary search finds each
        window's insertion point, which also shows whether it is already indexed.
        """
        unique_windows, first_indices, inverse = np.unique(
            windows, return_index=True, return_inverse=True
        )
        slots = np.searchsorted(self._windows, unique_windows)
        exists = slots < len(self._windows)
        exists[exists] = self._windows[slots[exists]] == unique_windows[exists]
        first_records = records[first_indices]
        first_records[exists] = self.firsts[slots[exists]]
        self._windows = np.insert(
            self._windows, slots[~exists], unique_windows[~exists]
        )
        self.firsts = np.insert(self.firsts, slots[~exists], first_records[~exists])
        return first_records[inverse]

    def retain(self, mask: np.ndarray) -> None:
        """Keep only the windows selected by ``mask``."""
        self._windows, self.firsts = self._windows[mask], self.firsts[mask]
