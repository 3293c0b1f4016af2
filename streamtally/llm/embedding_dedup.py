"""Near-duplicate vector detection: cross-polytope LSH generates candidate pairs, and exact cosine verifies them.

Candidate pairs are never shuffled. Each task counts a pair only if it did not collide in an earlier hash table,
and returns one row per linked vector.

Two optimizations avoid quadratic cost on large duplicate clusters. Identical vectors are collapsed into one
weighted node. Vectors within half the threshold angle of a common centre form a *ball*; the triangle
inequality guarantees that they are all linked, so they are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    when,
)

from streamtally.llm.arrays import Batches, run_offsets, rebatch_by_key
from streamtally.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from streamtally.llm.cross_polytope import CrossPolytopeLSH, probes_collide
from streamtally.llm.hot_keys import is_hot_key, salted_join
from streamtally.llm.staging import ScratchDir, bounded_sample, stage
from streamtally.llm.tiles import partition_by_tile, assign_tiles

THRESHOLD = 0.9
RECALL = 0.995
NUM_PROBES = 6
VECTORS_PER_TILE = 1024

# Each hash table shuffles every vector once. Searching a few tables at a time bounds shuffle disk usage.
_TABLES_PER_STEP = 3

# Number of vectors sampled to select ball centres. The centres affect performance only, not results.
CENTRE_SAMPLE_SIZE = 1024
_MIN_BALL_SUPPORT = 3
_ROUNDING_TOLERANCE = 1e-9


def _iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme components.
        yield row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.vecdot(left, left)[:, None] * np.vecdot(right, right))
    )


def _select_ball_centres(sample: pa.Array, within: float) -> dict[int, np.ndarray]:
    """Greedily select, per dimension, sampled vectors with enough neighbours not covered by an earlier centre."""
    centres = {}
    for _, matrix in _iter_matrices_by_dimension(sample):
        is_neighbour = _cosine_similarities(matrix, matrix) >= within
        unassigned = np.ones(len(matrix), bool)
        selected = []
        for candidate in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            if (
                unassigned[candidate]
                and (is_neighbour[candidate] & unassigned).sum() >= _MIN_BALL_SUPPORT
            ):
                selected.append(candidate)
                unassigned &= ~is_neighbour[candidate]
        if selected:
            centres[matrix.shape[1]] = matrix[selected]
    return centres


def _index_vectors(
    batches: Batches,
    tables: CrossPolytopeLSH,
    centres: dict[int, np.ndarray],
    within: float,
) -> Batches:
    """Add each node's LSH ``cells`` and its ``unit``: a negative ball id, or the node id if it is in no ball."""
    for batch in batches:
        cells = np.empty((len(batch), tables.tables), np.int64)
        units = batch["node"].to_numpy().copy()
        for rows, matrix in _iter_matrices_by_dimension(batch["vector"]):
            cells[rows] = np.column_stack(
                [tables.cells(matrix, table) for table in range(tables.tables)]
            )
            if (dimension := matrix.shape[1]) in centres:
                in_ball = _cosine_similarities(matrix, centres[dimension]) >= within
                units[rows] = np.where(
                    in_ball.any(axis=1),
                    -(dimension << 32) - in_ball.argmax(axis=1),
                    units[rows],
                )
        cell_lists = pa.FixedSizeListArray.from_arrays(
            cells.ravel(), tables.tables
        ).cast(pa.list_(pa.int64()))
        yield batch.append_column("unit", pa.array(units)).append_column(
            "cells", cell_lists
        )


def _find_similar_pairs(
    matrix: np.ndarray, probes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row pairs where one row probes the other's bucket and the cosine meets ``threshold``."""
    # After the stable sort, each bucket lists the rows that have it as their primary bucket before those that probe it.
    buckets = probes.T.ravel()
    order = np.argsort(buckets, kind="stable")
    row_indices = (order % len(matrix)).astype(np.int32)
    bounds = run_offsets(buckets[order])
    primary_counts = np.add.reduceat(order < len(matrix), bounds[:-1])
    pairs = [np.empty((0, 2), np.int32)]
    for bucket in np.flatnonzero((primary_counts > 0) & (np.diff(bounds) > 1)):
        bucket_rows = row_indices[bounds[bucket] : bounds[bucket + 1]]
        vectors = matrix[bucket_rows]
        is_similar = (
            _cosine_similarities(vectors, vectors[: primary_counts[bucket]])
            >= threshold
        )
        if np.count_nonzero(is_similar) > np.count_nonzero(is_similar.diagonal()):
            pairs.append(bucket_rows[np.argwhere(is_similar)])
    left, right = np.concatenate(pairs).T
    is_canonical = (left < right) | ~(probes[right] == probes[left, :1]).any(axis=1)
    return left[is_canonical], right[is_canonical]


def _find_tile_edges(
    tile: pa.RecordBatch, tables: CrossPolytopeLSH, threshold: float
) -> pa.RecordBatch:
    """Return each newly linked node in a tile with its count of new ``links`` and the local ``root`` of its unit."""
    ((_, matrix),) = _iter_matrices_by_dimension(tile["vector"])
    table = tile["table"][0].as_py()
    node, unit, weight, is_probe, is_query, is_candidate = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "unit", "weight", "probe", "asks", "answers")
    )

    def is_assigned_pair(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return (
            is_query[query]
            & is_candidate[candidate]
            & (~is_probe[candidate] | (node[query] < node[candidate]))
        )

    left, right = _find_similar_pairs(matrix, tables.buckets(matrix, table), threshold)
    is_new = (is_assigned_pair(left, right) | is_assigned_pair(right, left)) & (
        unit[left] != unit[right]
    )
    left, right = left[is_new], right[is_new]
    for earlier_table in range(table):
        if len(left):
            cells = tables.cells(matrix, earlier_table)
            buckets = tables.buckets(matrix, earlier_table)
            is_new = (cells[left] != cells[right]) | ~probes_collide(
                buckets[left], buckets[right]
            )
            left, right = left[is_new], right[is_new]

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, np.append(left, right), weight[np.append(right, left)])
    root_by_unit = dict(zip(*find_local_roots(unit[left], unit[right]), strict=True))
    is_linked = link_counts > 0
    root = np.array(
        [root_by_unit.get(unit_id, unit_id) for unit_id in unit[is_linked]], np.int64
    )
    return pa.record_batch(
        {
            "node": node[is_linked],
            "links": link_counts[is_linked],
            "unit": unit[is_linked],
            "root": root,
        }
    )


def _search_tiles(
    batches: Batches, tables: CrossPolytopeLSH, threshold: float
) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        bounds = pairwise(run_offsets(batch["tile"].to_numpy()).tolist())
        if tiles := [
            batch.slice(start, end - start) for start, end in bounds if end - start > 1
        ]:
            yield pa.concat_batches(
                [_find_tile_edges(tile, tables, threshold) for tile in tiles]
            )


def _build_cell_tiles(
    nodes: DataFrame, first_table: int, tile_vectors: int, scratch: ScratchDir
) -> DataFrame:
    """Tile the nodes by LSH cell for one step's tables. Pairs within a cell's largest ball need no comparison."""
    members = nodes.select(
        "node", "unit", "weight", "vector", posexplode("cells").alias("table", "block")
    )
    members = members.filter(
        col("table").between(first_table, first_table + _TABLES_PER_STEP - 1)
    )
    unit, ball = col("unit"), col("ball")
    cell_stats = members.groupBy("block").agg(
        mode(when(unit < 0, unit)).alias("ball"), count("*").alias("nodes")
    )
    ball_or_hot_cells = scratch.stage(
        cell_stats.filter(ball.isNotNull() | is_hot_key("nodes"))
    )
    largest_balls = ball_or_hot_cells.filter(ball.isNotNull()).select("block", "ball")
    flagged = salted_join(
        members,
        largest_balls,
        ball_or_hot_cells.select("block", "nodes"),
        "left",
        by="node",
    )
    flagged = flagged.withColumn("probe", ~unit.eqNullSafe(ball)).drop("ball")
    return partition_by_tile(assign_tiles(flagged, lit(1), tile_vectors, scratch))


def _find_similarity_edges(
    nodes: DataFrame,
    tables: CrossPolytopeLSH,
    threshold: float,
    tile_vectors: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the union of the ``_find_tile_edges`` results over all hash tables."""
    search = partial(_search_tiles, tables=tables, threshold=threshold)
    step_tiles = (
        _build_cell_tiles(nodes, start, tile_vectors, scratch)
        for start in range(0, tables.tables, _TABLES_PER_STEP)
    )
    step_edges = (
        scratch.stage(
            tiles.mapInArrow(search, "node long, links long, unit long, root long")
        )
        for tiles in step_tiles
    )
    return reduce(DataFrame.unionByName, step_edges)


def _label_vectors(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each distinct ``vector`` with its ``weight``, ``n_links`` and ``component_id``."""
    labels = connected_components(
        edges.selectExpr("unit AS node", "root AS component"), scratch
    )
    units = (
        nodes.groupBy("unit")
        .agg(F.sum("weight"), F.min("least_id"))
        .toDF("node", "size", "id")
    )
    units = with_component(units, labels).withColumnRenamed("node", "unit")
    component_ids = units.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("units")
    )
    component_ids = scratch.stage(component_ids)
    units = scratch.stage(
        salted_join(
            units, component_ids, component_ids.select("component", "units"), by="unit"
        )
    )
    nodes_with_links = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labelled = salted_join(
        nodes_with_links, units, units.select("unit", "size"), by="node"
    )
    n_links = coalesce("links", lit(0)) + col("size") - 1
    return labelled.select("vector", "weight", n_links.alias("n_links"), "component_id")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    probes: int = NUM_PROBES,
    tile_vectors: int = VECTORS_PER_TILE,
    centre_sample: int = CENTRE_SAMPLE_SIZE,
) -> DataFrame:
    """Link the rows of a (``vec_id``, ``embedding``) table whose cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    ``recall`` regardless of table size, and more similar pairs with higher probability. Returns one row per
    input row with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, and
    neither are vectors of different dimensions. Duplicate rows count as separate vectors linked to each other.
    A row with a null id is linked normally, but kept only if every id in its component is null. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vector = col("embedding").cast(vector_type)
    within = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), valid_vector.alias("vector")
    )
    valid = rows.filter(col("vector").isNotNull())
    invalid = rows.filter(col("vector").isNull())

    with ScratchDir(embeddings.sparkSession) as scratch:
        distinct = valid.groupBy("vector").agg(
            count("*").alias("weight"), F.min("vec_id").alias("least_id")
        )
        distinct = scratch.stage(
            distinct.withColumn("node", monotonically_increasing_id())
        )
        num_distinct = distinct.count()
        tables = CrossPolytopeLSH.tuned(
            num_distinct, threshold, recall, probes, VECTORS_PER_TILE
        )
        sample = bounded_sample(
            distinct.select("vector"), num_distinct, centre_sample
        ).toArrow()
        centres = _select_ball_centres(sample["vector"].combine_chunks(), within)
        index = partial(_index_vectors, tables=tables, centres=centres, within=within)
        nodes = scratch.stage(
            distinct.mapInArrow(
                index, f"{distinct.schema.toDDL()}, unit long, cells array<long>"
            )
        )

        edges = _find_similarity_edges(nodes, tables, threshold, tile_vectors, scratch)
        vector_labels = stage(_label_vectors(nodes, edges, scratch))

    singletons = invalid.withColumns(
        {"n_links": lit(0).cast("long"), "component_id": col("vec_id")}
    )
    labelled = salted_join(
        valid,
        vector_labels.drop("weight"),
        vector_labels.select("vector", "weight"),
        by="vec_id",
    )
    result = labelled.unionByName(singletons).select(
        "vec_id", "n_links", "component_id"
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
