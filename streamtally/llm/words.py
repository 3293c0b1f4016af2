"""Vectorized tokenization and word shingling, using 64-bit hashes.

Words are delimited by ASCII whitespace, and only ASCII letters are lowercased.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamtally.llm.arrays import (
    changes,
    flatten_bytes,
    hash_ngrams,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)


class WordSpans(NamedTuple):
    """The hashes and byte spans of the words in concatenated texts, with each text's word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lower_case(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5))


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Tokenize the bytes of concatenated texts into hashed words."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = hash_spans(lower_case(data), starts, ends - starts)
    return WordSpans(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def shingle_sets(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each span of hashed words, and the offsets of each set.

    A span of fewer than ``width`` words produces a single shingle, and an empty span produces none.
    """
    counts = np.maximum(lengths - width + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    shingles = hash_ngrams(word_hashes, width)[concat_ranges(starts, counts)]
    short_spans = np.flatnonzero((lengths > 0) & (lengths < width))
    terms = (
        word_hashes[concat_ranges(starts[short_spans], lengths[short_spans])]
        * odd_multipliers(width)[concat_ranges(0, lengths[short_spans])]
    )
    shingles[offsets[short_spans]] = np.add.reduceat(
        terms, lengths_to_offsets(lengths[short_spans])[:-1]
    )
    shingles = mix64(shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = changes(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def text_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return their ``shingle_sets``, one set per text."""
    words = split_words(*flatten_bytes(texts))
    return shingle_sets(words.hashes, words.offsets[:-1], np.diff(words.offsets), width)


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set, or null for an empty set. Equal sets have equal digests."""
    zero = np.zeros(1, np.uint64)
    halves = [
        np.diff(np.concatenate([zero, np.cumsum(terms)])[offsets])
        for terms in (shingles, mix64(shingles))
    ]
    digests = np.column_stack(halves).view("V16").ravel()
    return pa.array(digests.tolist(), pa.binary(), mask=np.diff(offsets) == 0)
