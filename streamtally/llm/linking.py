"""Compute the exact connected components of a text similarity graph from candidate buckets.

Comparing all pairs in a bucket is quadratic in the size of a duplicate cluster. Components need fewer comparisons:

1. Texts with identical shingle sets are collapsed into one node.
2. Each bucket selects a pivot and compares all its nodes with it. Buckets with the same pivot form a block.
3. Nodes that are already connected need no comparison, so only those outside a block's largest component
   are compared with the rest of the block. This misses no edge between components.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    xxhash64,
)

from streamtally.llm.arrays import (
    Batches,
    iter_chunk_bounds,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from streamtally.llm.components import EDGE_SCHEMA, connected_components, with_component
from streamtally.llm.hot_keys import is_hot_key, salted_join
from streamtally.llm.staging import ScratchDir
from streamtally.llm.tiles import partition_by_tile, assign_tiles
from streamtally.llm.words import text_shingle_sets

# Schema of the columns that ``with_group_representative`` expects for each text.
ITEM = "digest binary, size long, rank long, text binary, buckets array<long>, limits array<long>"

TILE_SHINGLES = 250_000

_VERIFY_BYTES = 2 << 20

# While more candidate pairs than this remain, compare a small sample of each block first, which may connect the rest.
_MANY_PAIRS = 1_000_000
_SCOUTS = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity criterion: texts match if the Jaccard similarity of their word shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each set into a compact XOR bitmap. Hamming distance is a lower bound on the sets' symmetric difference."""
    width = len(shingles) // len(sizes) // 16 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    word_indices = (
        segment_ids(sizes) * width + (shingles >> np.uint64(6)).view(np.int64) % width
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & np.uint64(63)))
    return bitmaps.reshape(-1, width)


class _Tile(NamedTuple):
    """Column arrays for one tile. ``asks`` flags the query rows, and ``answers`` the candidates to compare them with."""

    sizes: np.ndarray
    limits: np.ndarray
    asks: np.ndarray
    answers: np.ndarray
    components: np.ndarray

    def connect(self, shingles: np.ndarray, percent: int) -> None:
        """Merge the components of all similar pairs, in place."""
        sizes, limits, is_query, is_candidate, components = self
        offsets = lengths_to_offsets(sizes)
        probes = np.flatnonzero(is_query)
        bitmaps = _parity_bitmaps(shingles, sizes) if len(probes) > 1 else None
        for probe in probes:
            within_limits = (sizes <= limits[probe]) & (limits >= sizes[probe])
            candidates = np.flatnonzero(
                is_candidate & within_limits & (components != components[probe])
            )
            if bitmaps is not None:
                distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
                    axis=1, dtype=np.int64
                )
                candidates = candidates[
                    (100 + percent) * distances
                    <= (100 - percent) * (sizes[probe] + sizes[candidates])
                ]
            if len(candidates):
                probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
                is_shared = _isin_sorted(
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])],
                    probe_shingles,
                )
                overlaps = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[candidates])[:-1]
                )
                matches = candidates[
                    100 * overlaps
                    >= percent * (sizes[probe] + sizes[candidates] - overlaps)
                ]
                labels_to_merge = np.sort(components[np.append(matches, probe)])
                components[_isin_sorted(components, labels_to_merge)] = labels_to_merge[
                    0
                ]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _find_tile_edges(
    rows: pa.RecordBatch, similarity: JaccardSimilarity
) -> pa.RecordBatch:
    """Return edges that merge the components connected by similar pairs. ``rows`` must contain complete tiles."""
    shingles, offsets = text_shingle_sets(rows["text"], similarity.shingle_words)
    original = rows["component"].to_numpy()
    merged = original.copy()
    filter_columns = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("limit", "asks", "answers")
    )
    columns = [np.diff(offsets), *filter_columns, merged]
    for start, end in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
        tile = _Tile(*(column[start:end] for column in columns))
        tile.connect(shingles[offsets[start] : offsets[end]], similarity.percent)
    return pa.record_batch(
        {"node": original[merged != original], "component": merged[merged != original]}
    )


def _verify(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
                tile_offsets
            ],
            _VERIFY_BYTES,
        ):
            yield _find_tile_edges(
                batch.slice(
                    tile_offsets[start], tile_offsets[end] - tile_offsets[start]
                ),
                similarity,
            )


def _build_block_members(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return, for each pivot (``block``), the nodes that share a bucket with it, including the pivot itself."""
    size, limit = col("size"), col("limit")
    pivot_order = shiftleft("rank", 32) + F.hash("node")
    bucket_limits = inline(arrays_zip("buckets", "limits")).alias("bucket", "limit")
    entries = nodes.select(
        "node", "size", pivot_order.alias("preference"), bucket_limits
    )
    bucket_stats = entries.groupBy("bucket").agg(
        min_by("node", "preference").alias("block"),
        count("*").alias("population"),
        F.min(size).alias("least_size"),
        F.max(limit).alias("top_limit"),
    )
    shared_buckets = scratch.stage(bucket_stats.filter(col("population") > 1))
    joined = salted_join(
        entries,
        shared_buckets,
        shared_buckets.select("bucket", "population"),
        by="node",
    )
    candidates = joined.filter(
        (limit >= col("least_size")) & (size <= col("top_limit"))
    )
    members = candidates.groupBy("block", "node", "size").agg(
        F.max(limit).alias("limit"), (F.max("population") > 2).alias("meets_others")
    )
    return scratch.stage(members)


def _find_multi_component_blocks(members: DataFrame) -> DataFrame:
    """Return multi-component blocks with their largest component (``main``) and node counts ``outside`` it and in ``total``.

    Blocks large enough to need salting are included even if they have a single component.
    """
    component_sizes = members.groupBy("block", "component").count()
    blocks = component_sizes.groupBy("block").agg(
        max_by("component", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("outside"),
        F.sum("count").alias("total"),
    )
    return blocks.filter((col("outside") > 0) | is_hot_key("total"))


def _compute_components(
    nodes: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    members = _build_block_members(nodes, scratch)
    texts = scratch.stage(
        nodes.select("node", "text").join(members, "node", "left_semi")
    )

    def find_edges(rows: DataFrame) -> DataFrame:
        tiles = assign_tiles(rows, col("size"), tile_shingles, scratch).join(
            texts, "node"
        )
        partitioned = partition_by_tile(
            tiles.select("tile", "asks", "answers", "component", "limit", "text")
        )
        return scratch.stage(
            partitioned.mapInArrow(partial(_verify, similarity=similarity), EDGE_SCHEMA)
        )

    first_round = members.withColumns(
        {"component": col("node"), "probe": col("node") == col("block")}
    )
    labels = connected_components(find_edges(first_round), scratch)
    pending = first_round.filter(col("meets_others") & ~col("probe"))
    prev_num_pairs = math.inf
    while True:
        labelled = with_component(
            pending.select("block", "node", "size", "limit"), labels
        )
        blocks = scratch.stage(_find_multi_component_blocks(labelled))
        num_pairs = blocks.agg(
            F.sum(col("outside").cast("double") * col("total"))
        ).first()[0]
        if not num_pairs:
            return labels
        should_sample = _MANY_PAIRS < num_pairs <= prev_num_pairs / 2
        is_selected = (
            pmod(xxhash64("node", "outside"), col("outside")) < _SCOUTS
            if should_sample
            else lit(True)
        )
        rows = salted_join(
            labelled,
            blocks.filter(col("outside") > 0),
            blocks.select("block", "total"),
            by="node",
        )
        rows = scratch.stage(
            rows.withColumn("probe", (col("component") != col("main")) & is_selected)
        )
        edges = find_edges(rows)
        if not edges.isEmpty():
            labels = connected_components(labels.unionByName(edges), scratch)
        if not should_sample:
            return labels
        pending = rows.filter(~col("probe"))
        prev_num_pairs = num_pairs


def with_group_representative(
    items: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchDir,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each item's ``place`` and ``size``, with ``first`` set to the minimum ``place`` in its group.

    A group is a connected component whose edges are identical shingle sets, or similar texts that share a bucket.
    Each item needs a sortable ``place`` key and these columns:

    * ``digest`` and ``size`` of its shingle set. An item with a null digest forms a singleton group.
    * ``buckets``, without duplicates, and ``limits``, the maximum size of a set that first matches in each bucket.
    * ``rank``: the lowest-ranked item in a bucket becomes its pivot. The most representative text works best.
    * ``text``, which may be null if there are no buckets.
    """
    items = scratch.stage(items.withColumn("node", monotonically_increasing_id()))
    comparable = items.filter(col("digest").isNotNull())
    aggregations = (
        F.min("node").alias("node"),
        F.min("place").alias("first"),
        count("*").alias("copies"),
    )
    distinct_sets = scratch.stage(comparable.groupBy("digest").agg(*aggregations))
    nodes = comparable.filter(F.size("buckets") > 0).join(
        distinct_sets, "node", "left_semi"
    )
    labelled = with_component(
        distinct_sets, _compute_components(nodes, similarity, tile_shingles, scratch)
    )
    representatives = scratch.stage(
        labelled.groupBy("component").agg(
            F.min("first").alias("first"), count("*").alias("sets")
        )
    )
    digests = labelled.select("digest", "component")
    digest_groups = salted_join(
        digests,
        representatives,
        representatives.select("component", "sets"),
        by="digest",
    )
    grouped = salted_join(
        comparable, digest_groups, distinct_sets.select("digest", "copies"), by="node"
    )
    singletons = items.filter(col("digest").isNull()).withColumn("first", col("place"))
    return grouped.select("place", "size", "first").unionByName(
        singletons.select("place", "size", "first")
    )
