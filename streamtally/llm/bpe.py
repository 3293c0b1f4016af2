"""Corpus-scale byte-pair encoding (BPE) and decoding, with merge rounds vectorized across words.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. This
is the format that training data loaders memory-map.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from streamtally.llm.arrays import (
    Batches,
    to_binary_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from streamtally.llm.documents import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")

# Words are deduplicated within each batch of this size, so each distinct word is encoded once per batch.
ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_BYTES = 1 << 20

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Latin, Cyrillic and Han letters. A run of these is a single word and is unchanged by Unicode composition.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įĲ-žА-я一-龥]+$"

# Covers each kind of word boundary, to validate that a tokenizer file splits words as this module expects.
_PROBE_TEXT = (
    "Hello, WORLD. It's 1984:  déjà vu?\n\n  Новый 東京!\tdon't... a.b x1;   end \n"
)


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_WHITESPACE = _build_byte_mask(b" \t\n\r")
# Bytes that cannot start a whitespace character. Multi-byte UTF-8 whitespace starts with C2, E1, E2 or E3.
_IS_NON_WHITESPACE = ~_build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_IS_LETTER = _build_byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_IS_PUNCTUATION = _build_byte_mask(b".,:;!?")


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: printable bytes map to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find context-independent word boundaries: at the last whitespace byte of a run, and before punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_last_whitespace = (
        _IS_WHITESPACE[data[:-1]] & _IS_NON_WHITESPACE[data[1:]] & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= (is_last_whitespace & (data[:-1] != 0x20)) | (
        _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    )
    return np.flatnonzero(is_boundary)


class MergeTable:
    """Ranked BPE merge rules for token id pairs, stored as sorted keys for binary search."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        creation_ranks = np.full(max(left.max(), right.max(), merged.max()) + 1, -1)
        np.maximum.at(creation_ranks, merged, np.arange(len(merged)))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge is ranked before one that makes its parts")
        keys = self._keys_of(left, right)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._merged = merged

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated, non-empty words and return the tokens and per-word token counts.

        In each round, every unfinished word merges all occurrences of its lowest-ranked pair. Only pairs
        adjacent to a merge are looked up again, and finished words are dropped from the working array.
        """
        word_starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.empty_like(symbols)
        token_counts = np.zeros(len(lengths), np.int64)
        active_words = np.arange(len(lengths))
        symbols = symbols.copy()
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE_RANK
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE_RANK
            tokens[
                concat_ranges(word_starts[active_words[is_done]], lengths[is_done])
            ] = symbols[~keep_mask]
            token_counts[active_words[is_done]] = lengths[is_done]

            merge_idx = self._without_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = -1
            keep_mask[merge_idx + 1] = False
            active_words = active_words[~is_done]
            lengths = np.add.reduceat(keep_mask, offsets[:-1])[~is_done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_token_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_token_idx - 1, new_token_idx])
            ranks[stale_idx] = self._rank(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )
        return tokens[concat_ranges(word_starts, token_counts)], token_counts

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys_of(left, right)
        key_idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(
            self._keys[key_idx] == keys, self._ranks[key_idx], _NO_MERGE_RANK
        )

    @staticmethod
    def _without_overlaps(positions: np.ndarray) -> np.ndarray:
        """Drop overlapping merges: in a run such as ``aaaaa``, keep every other pair, starting from the left."""
        is_run_start = changes(positions - np.arange(len(positions)))
        run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        return positions[(positions - run_starts) % 2 == 0]


class BytePairModel:
    """A byte-level BPE model loaded from a ``tokenizer.json`` file, with or without an end-of-word suffix.

    Produces the same ids as the ``tokenizers`` library without added special tokens, truncation or
    padding. A special token that appears literally in a text is encoded as its id. Raises ``ValueError``
    if the file uses unsupported pre-tokenization rules.
    """

    def __init__(self, path: str) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        model = spec["model"]
        alphabet = _build_byte_alphabet()
        if (
            model["type"] != "BPE"
            or hf_tokenizer.pre_tokenizer is None
            or not set(alphabet) <= set(model["vocab"])
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            *np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).T
        )
        self._inner_ids = np.array([vocab[symbol] for symbol in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[symbol + suffix] for symbol in alphabet], np.int32
        )
        self._to_bytes = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}

        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        sample = b"".join(self._split(" A"))
        self._keeps_space = b" " in sample
        self._keeps_case = b"A" in sample

        pieces = {
            token_id: self._spelt(token, suffix) for token, token_id in vocab.items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # Out-of-range ids map to an extra, empty piece at the end of the table.
        decode_table = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )
        self._piece_bytes, self._piece_offsets = flatten_bytes(decode_table)
        self._verify(hf_tokenizer, path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the concatenated token ids with per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = (
            to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        tokens, starts, counts = self._encode_distinct(chunks.dictionary)
        chunk_idx = chunks.indices.to_numpy()
        ids = tokens[concat_ranges(starts[chunk_idx], counts[chunk_idx])]
        return (
            ids.astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(counts[chunk_idx])[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode sequences of token ids to text. An end-of-word suffix becomes a space."""
        ids = np.minimum(ids, len(self._piece_offsets) - 2)
        starts = self._piece_offsets[ids]
        sizes = self._piece_offsets[ids + 1] - starts
        text_bytes = to_binary_array(
            self._piece_bytes[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct chunks and return the flat tokens with each chunk's start offset and token count."""
        is_plain_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain_word)
        plain_words = (
            plain_words if self._keeps_space else pc.ascii_ltrim_whitespace(plain_words)
        )
        plain_words = plain_words if self._keeps_case else pc.utf8_lower(plain_words)
        split_chunks = [
            self._split(chunk) for chunk in chunks.filter(~is_plain_word).to_pylist()
        ]
        other_words = [word for words in split_chunks for word in words]

        # Represent each special token as a single-symbol word so that it is never merged.
        other_word_bytes = pa.array(
            [word if isinstance(word, bytes) else b"\0" for word in other_words],
            pa.binary(),
        )
        data, offsets = flatten_bytes(
            pa.concat_arrays([plain_words.cast(pa.binary()), other_word_bytes])
        )
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        for word_idx, word in enumerate(other_words, len(plain_words)):
            if isinstance(word, int):
                symbols[offsets[word_idx]] = word
        tokens, tokens_per_word = self._merges.apply(symbols, np.diff(offsets))

        words_per_chunk = np.concatenate(
            [np.ones(len(plain_words), int), np.fromiter(map(len, split_chunks), int)]
        )
        token_offsets = lengths_to_offsets(tokens_per_word)[
            lengths_to_offsets(words_per_chunk)
        ]
        chunk_idx = (
            np.where(
                is_plain_word,
                np.cumsum(is_plain_word),
                len(plain_words) + np.cumsum(~is_plain_word),
            )
            - 1
        )
        return tokens, token_offsets[chunk_idx], np.diff(token_offsets)[chunk_idx]

    def _split(self, chunk: str) -> list[bytes | int]:
        """Split arbitrary text into words and special token ids using the file's normalizer and pre-tokenizer."""
        words: list[bytes | int] = []
        for part in filter(None, self._special.split(chunk)):
            if part in self._special_ids:
                words.append(self._special_ids[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    self._spelt(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _spelt(self, token: str, suffix: str = "") -> bytes:
        if suffix and token.endswith(suffix):
            return self._spelt(token.removesuffix(suffix)) + b" "
        return token.translate(self._to_bytes).encode("latin-1", errors="replace")

    def _verify(self, hf_tokenizer: Tokenizer, path: str) -> None:
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        probe = "  ".join([_PROBE_TEXT, *self._special_ids, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != hf_tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} splits or merges words in an unsupported way")


def encode_documents(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Tokenize each document's full text without a shuffle, returning ``doc_id`` and token ``ids``.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``. Null or
    empty text produces no tokens. Other columns are ignored, and empty input gives an empty result.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(*model.encode(batch["text"])),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode_documents(encoded_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` along with the decoded ``text``.

    Null ``ids`` decode to an empty string. Special tokens are kept as literal text, out-of-vocabulary ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids", _DECODE_BATCH_BYTES):
            data, offsets = flatten_bytes(batch["ids"])
            if (offsets % TOKEN_ID_DTYPE.itemsize).any():
                raise ValueError("ids must be whole 32-bit integers")
            yield batch.append_column(
                "text",
                model.decode(
                    data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
                ),
            )

    ids_df = encoded_df.select(encoded_df["doc_id"].cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids binary, text string")
