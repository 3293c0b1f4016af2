import math

import numpy as np
import pytest

from streamtally.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    probes_collide,
)
from streamtally.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import least_connected, sorted_rows, with_conflicting_columns


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit * (unit * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    columns = np.arange(48).reshape(16, 3)
    assert (hadamard_transform(columns) == matrix @ columns).all()


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(1000, 64), (1000, 5), (10**7, 300)]
)
def test_tuned_lsh_reaches_target_recall_at_threshold(vectors, dimension):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeLSH.tuned(vectors, 0.9, 0.995, 6, 1024)
    queries = rng.normal(size=(1500, dimension))
    neighbors = rotate_to_cosine(rng, queries, 0.9)
    collided = np.zeros(1500, bool)
    for table_index in range(lsh.tables):
        same_cell = lsh.cells(queries, table_index) == lsh.cells(neighbors, table_index)
        collided |= same_cell & probes_collide(
            lsh.buckets(queries, table_index), lsh.buckets(neighbors, table_index)
        )
    assert collided.mean() > 0.98


@pytest.mark.parametrize(
    "settings", [{}, {"tile_vectors": 40, "centre_sample": 30}], ids=str
)
def test_neighbor_counts_and_groups_match_brute_force(spark, settings):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(150, 48))
    duplicates = np.repeat(base_vectors[:1], 60, axis=0)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.93))
    near_duplicates = [
        rotate_to_cosine(rng, duplicates, cosine) for cosine in (0.999, 0.97, 0.94)
    ]
    borderline = [
        rotate_to_cosine(rng, base_vectors[10:40], 0.9000001),
        rotate_to_cosine(rng, base_vectors[40:70], 0.8999999),
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            duplicates,
            *near_duplicates,
            *chain,
            *borderline,
            3 * base_vectors[70:75],
            -base_vectors[75:80],
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    labels = least_connected(len(unit), zip(*np.nonzero(adjacency), strict=True))

    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), recall=0.99999, **settings
    )
    expected = [
        (i, int(adjacency[i].sum()), labels[i], labels[i] == i)
        for i in range(len(unit))
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-310, 2e-310]),
        (22, [1.0, 2.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(invalid_vectors), *rows])
    )
    expected_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert sorted_rows(result_df) == sorted_rows(
        [*((i, 0, i, True) for i in [*range(12), 22]), *expected_duplicates]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
