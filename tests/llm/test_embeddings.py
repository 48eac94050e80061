"""Tests for embedding deduplication and nearest-neighbour search against a float64 brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows
from tieout.llm.embedding_dedup import QuantizedVectors, near_duplicate_vectors
from tieout.llm.neighbours import KnnSearch, build_vp_tree, nearest_neighbours, recall

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [-0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [math.nan],
    [1.0] * 7 + [-math.inf],
]


def make_clustered_points(count, dimensions, noise, seed=0):
    """Generate clustered points, about a third of which are exact duplicates of the first point."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 10, dimensions))
    points = centroids[rng.integers(len(centroids), size=count)] + noise * rng.normal(
        size=(count, dimensions)
    )
    points[rng.random(count) < 1 / 3] = points[0]
    return points.astype(np.float32).astype(np.float64)


def with_edge_case_rows(points):
    rows = list(enumerate(points.tolist()))
    return [
        *rows,
        rows[5],
        (None, rows[5][1]),
        *enumerate(
            [*INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS, [1.0, 2.0]], start=len(rows)
        ),
    ]


@pytest.mark.parametrize("block_values", [700, 1 << 19])
def test_link_counts_and_components_match_brute_force(vectors, block_values):
    points = make_clustered_points(400, 8, noise=0.3)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    components = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in components.items()
    ]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in range(len(points), len(points) + 2 * len(INVALID_EMBEDDINGS) + 1)
    ]
    assert_same_rows(
        near_duplicate_vectors(
            vectors(with_edge_case_rows(points)), block_values=block_values
        ),
        expected,
    )


def test_deduplication_ignores_signed_zero_and_vector_magnitude(vectors):
    vectors_df = vectors(
        [
            (1, [1.0, -0.0]),
            (2, [1.0, 0.0]),
            (3, [3e38, 1e30]),
            (4, [1e-44, 0.0]),
            (5, [-1.0, 0.0]),
        ]
    )
    expected = [
        (1, 3, 1, True),
        *((vec_id, 3, 1, False) for vec_id in (2, 3, 4)),
        (5, 0, 5, True),
    ]
    assert_same_rows(near_duplicate_vectors(vectors_df), expected)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantized_bound_prunes_dissimilar_pairs_without_false_negatives(dimensions):
    points = np.unique(make_clustered_points(300, dimensions, noise=0.23), axis=0)
    points[::7, 0] *= 30
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = np.triu(unit_vectors @ unit_vectors.T, 1)
    candidate_mask = np.zeros(similarities.shape, bool)
    for left_indices, right_indices in QuantizedVectors.of(points).possible_links(
        len(points), 0, 0.95
    ):
        candidate_mask[left_indices, right_indices] = True
    assert (similarities >= 0.95).any() and candidate_mask[similarities >= 0.95].all()
    assert not candidate_mask[similarities < 0.6].any()


def exact_neighbours(points, query_ids, k):
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances.tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest[:k], start=1)
        )


def test_knn_with_relaxation_one_is_exact_and_breaks_ties_by_lowest_id(vectors):
    points = make_clustered_points(500, 8, noise=0.3)
    df = vectors(with_edge_case_rows(points))
    actual_df = nearest_neighbours(
        df, df.where("vec_id % 2 = 0"), relaxation=1, shard_values=1000, leaf_size=6
    )
    assert_same_rows(actual_df, exact_neighbours(points, range(0, 500, 2), 10))


@pytest.mark.parametrize("dimensions", [3, 64])
def test_default_relaxation_achieves_90_percent_recall(vectors, frame, dimensions):
    points = (
        np.random.default_rng(3)
        .normal(size=(4000, dimensions))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = vectors(enumerate(points.tolist()))
    actual_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id % 100 = 0"))
    exact_df = frame(
        actual_df.schema, *exact_neighbours(points, range(0, 4000, 100), 10)
    )
    assert recall(actual_df, exact_df) >= 0.9


def test_higher_relaxation_reduces_comparisons():
    points = np.random.default_rng(4).normal(size=(4000, 6))
    ids = np.arange(4000)
    tree = build_vp_tree(ids, points, leaf_size=16)
    searches = [
        KnnSearch(ids[:50], points[:50], 10, relaxation) for relaxation in (1, 3)
    ]
    for search in searches:
        search.visit(tree, np.arange(50))
    assert 2 * searches[1].compared < searches[0].compared < 50 * 4000 / 2


def test_knn_returns_all_candidates_when_fewer_than_k(vectors):
    vectors_df = vectors([(0, [1.0, 0.0]), (1, [1.0, 2.0]), (2, [1.0])])
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df), [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    )


def test_empty_input_returns_no_rows(vectors):
    assert near_duplicate_vectors(vectors([])).collect() == []
    assert nearest_neighbours(vectors([]), vectors([(0, [1.0])])).collect() == []
