"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function applies a pseudo-random rotation to a vector and returns the nearest signed axis, or *vertex*.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from streamtally.llm.arrays import mix64

# Use only this many axes of the rotated vector, so collision probabilities are similar for any dimensionality.
AXES = 64

_ROTATION_ROUNDS = 3
_CALIBRATION_PAIRS = 4000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in O(d log d); d must be a power of two."""
    dim, stride = len(columns), 1
    while stride < dim:
        pairs = columns.reshape(dim // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return columns.reshape(dim, -1)


def nearest_vertices(vectors: np.ndarray, seed: int, top_k: int) -> np.ndarray:
    """Return each row's ``top_k`` nearest vertices, nearest first, after a seeded rotation. Rows must be non-zero."""
    padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    columns = np.zeros((padded_dim, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T / np.abs(vectors).max(axis=1)
    random_bits = mix64(
        np.arange(_ROTATION_ROUNDS * padded_dim, dtype=np.uint64)
        + np.uint64(seed << 32)
    )
    for signs in np.where(
        random_bits & np.uint64(1), np.float32(1), np.float32(-1)
    ).reshape(_ROTATION_ROUNDS, padded_dim, 1):
        columns = hadamard_transform(columns * signs)
    rotated = columns[:AXES].T
    axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :top_k]
    return 2 * axes + (np.take_along_axis(rotated, axes, axis=1) < 0)


def probes_collide(left_probes: np.ndarray, right_probes: np.ndarray) -> np.ndarray:
    """Check, for each pair of vectors, whether either probes the other's primary (first) bucket."""
    return (left_probes == right_probes[:, :1]).any(axis=1) | (
        right_probes == left_probes[:, :1]
    ).any(axis=1)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH where, per table, ``cell_hashes`` hashes select a cell and one more selects a bucket in it.

    Each vector probes the ``probes`` nearest buckets in its cell. A cell is processed within one partition,
    so probing improves recall without shuffling the vector again.
    """

    tables: int
    cell_hashes: int
    probes: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        num_probes: int,
        max_cell_size: int,
    ) -> Self:
        """Choose parameters that reach ``recall`` at ``threshold`` with a mean cell size of at most ``max_cell_size``.

        Collision probability depends only on the angle, so it is estimated from synthetic pairs at that angle.
        """
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _CALIBRATION_PAIRS, 4 * AXES)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        right = threshold * left + math.sqrt(
            1 - threshold**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        left_probes = nearest_vertices(left, 0, num_probes)
        right_probes = nearest_vertices(right, 0, num_probes)
        cell_hashes = max(
            1, math.ceil(math.log(max(1, num_vectors / max_cell_size), 2 * AXES))
        )
        collision_prob = (
            np.mean(left_probes[:, 0] == right_probes[:, 0]) ** cell_hashes
            * probes_collide(left_probes, right_probes).mean()
        )
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - min(collision_prob, recall))),
            cell_hashes,
            num_probes,
        )

    def cells(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return each vector's cell id in a table. Cells are not shared across tables or vector dimensionalities."""
        cell_ids = np.full(len(vectors), table_idx << 32 | vectors.shape[1], np.uint64)
        for seed in self._seeds(table_idx)[1:]:
            cell_ids = mix64(cell_ids) + nearest_vertices(vectors, seed, 1)[
                :, 0
            ].astype(np.uint64)
        return cell_ids.view(np.int64)

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the buckets that each vector probes within its cell of a table, primary bucket first."""
        return nearest_vertices(vectors, self._seeds(table_idx)[0], self.probes).astype(
            np.uint8
        )

    def _seeds(self, table_idx: int) -> range:
        return range(
            table_idx * (self.cell_hashes + 1), (table_idx + 1) * (self.cell_hashes + 1)
        )
