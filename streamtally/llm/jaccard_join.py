"""Exact Jaccard similarity self-join on document shingles, using prefix filtering with token combinations.

When tokens are ordered from rare to frequent, similar sets share an early token, so only a prefix of each set
is indexed. A frequent token would still generate too many candidates, so tokens are split into frequency
classes. Tokens of class ``k`` are indexed in combinations of ``k``, and the prefix is extended to
compensate (Wang et al., "Local Similarity Search for Unstructured Text", 2016).

To limit their number, combinations are formed within *cells*, random partitions of a class. A cell with ``n``
tokens *covers* ``n - k + 1`` misses: another set must lack that many of its tokens to share none of its
combinations. A prefix ends once it covers one more miss than a similar set can have.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from streamtally.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from streamtally.llm.documents import (
    DOC_KEY,
    wrap_rows,
    plan_partitions,
    doc_id_from_key,
    key_columns,
    select_key_and_text,
    unwrap_rows,
)
from streamtally.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    group_by_partition,
    deserialize_blocks,
    hash_to_partition,
    serialize_blocks,
)
from streamtally.llm.linking import (
    ITEM,
    TILE_SHINGLES,
    JaccardSimilarity,
    with_group_representative,
)
from streamtally.llm.staging import ScratchDir, stage
from streamtally.llm.words import set_digests, text_shingle_sets

# Tokens with a document frequency of up to 32 are indexed singly, up to 1,024 in pairs, and the rest in triples.
CLASS_LIMITS = (32, 1024)

_SLICE_BYTES = 1 << 20

# Token counts are keyed by partition id and the token's lower 32 bits. Colliding tokens share a count, which can
# change the token order but not the result.
_TOKEN_COUNT_DTYPE = np.dtype([("token", "u4"), ("sender", "u4"), ("count", "u4")])


def _min_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    return -(-size * percent // 100)


def _cell_counts(size: int, percent: int, num_classes: int) -> list[int]:
    """Return the per-class cell counts under which a set must be indexed. Zero means single tokens only.

    A pair is matched under the cell count of its smaller set: the largest power of two for which that
    set's prefix is guaranteed to reach the required coverage.
    """
    uncovered_per_cell = max(1, num_classes * (num_classes - 1) // 2)
    min_bits, max_bits = (
        ((_min_overlap(smaller_size, percent) - 1) // uncovered_per_cell).bit_length()
        for smaller_size in (_min_overlap(size, percent), size)
    )
    return [2**bits // 2 for bits in range(min_bits, max_bits + 1)]


def _prefix_combinations(
    tokens: np.ndarray, widths: np.ndarray, num_cells: int, max_misses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combination signatures in the prefix of ordered tokens, with the misses covered before each one's last token."""
    if not num_cells or widths[max_misses] == 1:
        return tokens[: max_misses + 1], np.arange(max_misses + 1)
    cell_ids = widths * num_cells + (tokens % np.uint64(num_cells)).astype(np.int64)
    cell_order = np.argsort(cell_ids, kind="stable")
    tokens = tokens[cell_order]
    widths = widths[cell_order]
    rank_in_cell = concat_ranges(0, np.diff(run_offsets(cell_ids[cell_order])))
    ends_combination = rank_in_cell >= widths - 1
    ends_in_token_order = np.empty_like(ends_combination)
    ends_in_token_order[cell_order] = ends_combination
    covered = np.cumsum(ends_in_token_order)[cell_order] - 1

    positions = np.flatnonzero(ends_combination & (covered <= max_misses))
    signatures, covered, remaining = (
        tokens[positions],
        covered[positions],
        widths[positions] - 1,
    )
    while remaining.any():
        num_choices = np.where(remaining > 0, rank_in_cell[positions], 1)
        positions = concat_ranges(
            np.where(remaining > 0, positions - num_choices, positions), num_choices
        )
        signatures, covered, remaining = (
            np.repeat(values, num_choices)
            for values in (signatures, covered, remaining)
        )
        signatures = np.where(
            remaining > 0, mix64(signatures) + tokens[positions], signatures
        )
        remaining = np.maximum(remaining - 1, 0)
    return signatures, covered


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's prefix signatures, each with the maximum size of a similar set that first matches on it.

    Tokens unique to this set are guaranteed misses. They count towards the prefix but need no signature.
    """
    size = len(tokens)
    order = np.argsort(frequencies, kind="stable")
    shared = order[frequencies[order] > 1]
    max_misses = len(shared) - _min_overlap(size, percent)
    if max_misses < 0 or not size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    widths = np.searchsorted(class_limits, frequencies[shared]) + 1
    cell_counts = _cell_counts(size, percent, len(class_limits) + 1)
    combinations = [
        _prefix_combinations(tokens[shared], widths, num_cells, max_misses)
        for num_cells in cell_counts
    ]
    signatures, covered = map(np.concatenate, zip(*combinations, strict=True))
    coverage_order = np.argsort(covered, kind="stable")
    signatures, first_indices = np.unique(signatures[coverage_order], return_index=True)
    return (
        signatures,
        (len(shared) - covered[coverage_order][first_indices])
        * (100 + percent)
        // percent
        - size,
    )


def _pack_token_count_keys(partition_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (partition_ids.astype(np.uint64) << np.uint64(32)) | tokens.astype(np.uint32)


def _index_slice(
    docs: pa.RecordBatch,
    tokens: np.ndarray,
    offsets: np.ndarray,
    signatures: list[tuple[np.ndarray, np.ndarray]],
) -> dict[str, object]:
    buckets, limits = zip(*signatures, strict=True)
    bucket_counts = np.fromiter(map(len, buckets), int)
    list_offsets = pa.array(lengths_to_offsets(bucket_counts), pa.int32())
    return {
        "place": docs.select(DOC_KEY).to_struct_array(),
        "digest": set_digests(tokens, offsets),
        "size": np.diff(offsets),
        # Sets with the highest size limit relative to their own size have the fewest unique tokens, so they rank first.
        "rank": -1000
        * np.array([sizes.max(initial=0) for sizes in limits])
        // np.maximum(np.diff(offsets), 1),
        "text": docs["text"].take(
            pa.array(np.arange(len(docs)), mask=bucket_counts == 0)
        ),
        "buckets": pa.ListArray.from_arrays(
            list_offsets, np.concatenate(buckets).view(np.int64)
        ),
        "limits": pa.ListArray.from_arrays(list_offsets, np.concatenate(limits)),
    }


def _build_prefix_index(
    texts: DataFrame,
    similarity: JaccardSimilarity,
    class_limits: Sequence[int],
    shard_bytes: int | None,
) -> DataFrame:
    """Compute each document's prefix signatures using corpus-wide token frequencies.

    Each shard pre-aggregates its token counts, so no token becomes a hot key. It then receives the
    global counts of its tokens that occur more than once.
    """
    num_partitions = plan_partitions(texts, shard_bytes).count

    def shingle_shard(
        shard: pa.Table,
    ) -> list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        slices = split_batches(shard.to_batches(), "text", _SLICE_BYTES)
        return [
            (docs, *text_shingle_sets(docs["text"], similarity.shingle_words))
            for docs in slices
        ]

    def count_tokens(shard: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                _pack_token_count_keys(
                    hash_to_partition(tokens, num_partitions), tokens
                )
                for _, tokens, _ in shingle_shard(shard)
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        partial_counts = np.empty(len(keys), _TOKEN_COUNT_DTYPE)
        partial_counts["token"], partial_counts["sender"], partial_counts["count"] = (
            keys,
            shard["part"][0].as_py(),
            counts,
        )
        return pa.table(serialize_blocks(partial_counts, keys >> np.uint64(32)))

    def merge_counts(blocks: pa.Table) -> pa.Table:
        partial_counts = deserialize_blocks(blocks, _TOKEN_COUNT_DTYPE)
        order = np.argsort(partial_counts["token"])
        bounds = run_offsets(partial_counts["token"][order])
        totals = np.repeat(
            np.add.reduceat(
                partial_counts["count"][order], bounds[:-1], dtype=np.int64
            ),
            np.diff(bounds),
        )
        shared_counts = partial_counts[order[totals > 1]]
        shard_ids = shared_counts["sender"].copy()
        shared_counts["sender"], shared_counts["count"] = blocks["part"][
            0
        ].as_py(), np.minimum(totals[totals > 1], 2**32 - 1)
        return pa.table(serialize_blocks(shared_counts, shard_ids))

    def index_shard(shard: pa.Table, blocks: pa.Table) -> pa.Table:
        totals = deserialize_blocks(blocks, _TOKEN_COUNT_DTYPE)
        lookup_keys = _pack_token_count_keys(totals["sender"], totals["token"])
        order = np.argsort(lookup_keys)
        lookup_keys = np.append(lookup_keys[order], np.uint64(2**64 - 1))
        counts = np.append(totals["count"][order], 1)
        slices = []
        for docs, tokens, offsets in shingle_shard(shard):
            keys = _pack_token_count_keys(
                hash_to_partition(tokens, num_partitions), tokens
            )
            positions = np.searchsorted(lookup_keys, keys)
            frequencies = np.where(lookup_keys[positions] == keys, counts[positions], 1)
            token_sets = zip(
                np.split(tokens, offsets[1:-1]),
                np.split(frequencies, offsets[1:-1]),
                strict=True,
            )
            signatures = [
                prefix_signatures(*token_set, similarity.percent, class_limits)
                for token_set in token_sets
            ]
            slices.append(pa.table(_index_slice(docs, tokens, offsets, signatures)))
        return pa.concat_tables(slices)

    shards = group_by_partition(
        texts.withColumn(
            "part", pmod(xxhash64(*DOC_KEY), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )
    totals = group_by_partition(
        shards.applyInArrow(count_tokens, SHUFFLE_BLOCK_SCHEMA), num_partitions
    ).applyInArrow(merge_counts, SHUFFLE_BLOCK_SCHEMA)
    schema = f"place struct<doc_no: long, doc_version: long>, {ITEM}"
    return shards.cogroup(group_by_partition(totals, num_partitions)).applyInArrow(
        index_shard, schema
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    class_limits: Sequence[int] = CLASS_LIMITS,
    shard_bytes: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    items = _build_prefix_index(
        select_key_and_text(docs), similarity, class_limits, shard_bytes
    )
    with ScratchDir(docs.sparkSession) as scratch:
        return stage(
            with_group_representative(items, similarity, scratch, tile_shingles)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    **tuning: object,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Similar documents are linked with no false negatives. A text shorter than one shingle counts as a single
    shingle; a null text or one without words has no shingles and is never linked. Every row is compared on its
    full text, including duplicate rows and rows with duplicate ids. ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input gives an empty result.

    ``tuning`` accepts ``class_limits``, ``shard_bytes`` and ``tile_shingles``, which affect performance only.
    """
    return _cluster_documents(docs, similarity, **tuning).select(
        doc_id_from_key(col("place")).alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_from_key(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    **tuning: object,
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, preferring the minimum non-null id.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    representatives = (
        _cluster_documents(docs, similarity, **tuning)
        .filter(col("place") == col("first"))
        .select("place.*")
    )
    keyed = wrap_rows(docs).select(
        "row", *key_columns(col("row.doc_id"), col("row.text"))
    )
    return unwrap_rows(
        keyed.dropDuplicates(DOC_KEY).join(
            representatives.distinct(), DOC_KEY, "left_semi"
        )
    )
