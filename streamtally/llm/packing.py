"""Sequence packing for tokenized documents using best-fit decreasing.

Unlike concatenate-and-split, this only splits documents that exceed the sequence length (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from streamtally.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    split_batches,
)
from streamtally.llm.bpe import ENCODE_BATCH_BYTES, BytePairModel
from streamtally.llm.documents import wrap_rows, select_id_and_text, unwrap_rows
from streamtally.llm.staging import stage

SEQUENCE_LENGTH = 2048

# Shards are packed independently. Each one adds about one sequence of overhead compared to global packing.
PIECES_PER_SHARD = 100_000


class BestFitBins:
    """Bins indexed by remaining capacity, with a segment tree for O(log capacity) best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        # Leaf r stores r if some bin has exactly r free slots. Inner nodes store the maximum of their subtree.
        self._most_room = [0] * (2 * self._leaves)
        self._bins_with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin it fits in, or to a new bin. Return the bin ID and the item's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if self._most_room[1] < length:
            bin_id, remaining = self._opened, self._capacity
            self._opened += 1
        else:
            remaining = self._tightest(length)
            bin_id = self._bins_with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._bins_with_room.setdefault(remaining - length, []).append(bin_id)
            self._refresh(remaining - length)
        return bin_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        subtree_max = remaining if self._bins_with_room[remaining] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node //= 2


def tokenize_and_split(
    docs: DataFrame, model: BytePairModel, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Null or empty text produces a single piece containing only ``end_id``. Duplicate rows and rows with a null
    ID each produce their own pieces. Other columns are ignored.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            ids, offsets = model.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each ``tokenize_and_split`` row a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    Pieces are randomly partitioned into shards of about ``shard_pieces`` rows, so every shard has the same
    length distribution regardless of input order or skew. Each shard is sorted by descending length, then by
    ``doc_id`` and ``piece``, and streamed through the bin packer. Other columns are passed through, unless an
    output column of the same name overwrites them. Drop ``ids`` first if only the layout is needed. Empty
    input returns an empty result.
    """
    hashed_df = stage(
        wrap_rows(pieces).withColumn("lot", xxhash64(monotonically_increasing_id()))
    )
    num_shards = max(1, -(-hashed_df.count() // shard_pieces))
    sharded_df = hashed_df.select(
        "row", pmod("lot", lit(num_shards)).cast("int").alias("shard")
    )
    sorted_df = sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", desc("row.length"), "row.doc_id", "row.piece"
    )

    def pack_partition(batches: Batches) -> Batches:
        current_shard, bins = None, BestFitBins(capacity)
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(),
                batch["row"].field("length").to_pylist(),
                strict=True,
            ):
                if shard != current_shard:
                    current_shard, bins = shard, BestFitBins(capacity)
                bin_id, offset = bins.place(length)
                placements.append((bin_id * num_shards + shard, offset))
            sequence_ids, offsets = np.array(placements, np.int64).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    schema = (
        sorted_df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return unwrap_rows(
        sorted_df.mapInArrow(pack_partition, schema), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
