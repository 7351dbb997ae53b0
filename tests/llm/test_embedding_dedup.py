"""Test near-duplicate embedding clustering against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from corate.llm import queries
from corate.llm.embedding_dedup import cluster_embeddings, compute_principal_axes
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    reference_components,
    read_columns,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def expected_classes(vectors, threshold=0.9):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= threshold]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return [
        (vec_id, degrees[vec_id], min(component), vec_id == min(component))
        for vec_id, component in reference_components(vectors, edges).items()
    ]


def clustered(n_dims, decay):
    """Generate clusters with similarities around the threshold, a long arc, and many duplicates."""
    rng = np.random.default_rng(n_dims)
    scales = decay ** np.arange(n_dims)
    centroids = np.repeat(rng.normal(size=(25, n_dims)), 20, axis=0)
    points = (centroids + 0.33 * rng.normal(size=centroids.shape)) * scales
    arc = [
        [math.cos(0.4 * i), math.sin(0.4 * i)] + [0.0] * (n_dims - 2) for i in range(12)
    ]
    vectors = points.tolist() + arc + [points[0].tolist()] * 200
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors))


@pytest.mark.parametrize(
    "width, decay, tile_rows", [(48, 1, 300), (48, 0.7, 40), (3, 1, 16)]
)
def test_finds_and_counts_each_edge_once(strained, width, decay, tile_rows):
    vectors = clustered(width, decay)
    actual = cluster_embeddings(
        make_df(strained, vectors.items(), VECTORS_SCHEMA), tile_rows=tile_rows
    )
    assert_same_rows(actual, expected_classes(vectors))


def test_handles_edge_case_vectors_ids_and_near_threshold_similarities(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    near_threshold = [
        [-cos, math.sqrt(1 - cos * cos) * sign]
        for cos, sign in ((0.9 + 1e-12, 1), (0.9 - 1e-12, -1))
    ]
    other_vectors = [
        [-1.0, 0.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [2.0, 2.0, 0.1],
    ]
    vectors = dict(enumerate(2 * invalid + near_threshold + other_vectors, start=-3))
    null_or_duplicate_id_rows = [
        (None, [1.0, 1.0]),
        *list(vectors.items())[-2:],
        (max(vectors), None),
    ]
    df = with_conflicting_columns(
        make_df(spark, [*vectors.items(), *null_or_duplicate_id_rows], VECTORS_SCHEMA)
    )
    assert_same_rows(cluster_embeddings(df), expected_classes(vectors))


def test_orders_principal_axes_by_descending_variance(spark):
    points = np.random.default_rng(0).normal(size=(500, 6)) * [1, 1, 9, 1, 3, 1]
    axes = compute_principal_axes(
        make_df(spark, zip(points.tolist()), "vector array<double>"), 6, 0.9
    )
    assert np.abs(axes.rotation[:, :2]).argmax(axis=0).tolist() == [2, 4]
    assert (axes.stops[0], axes.stops[-1]) == (1, 6)


def test_query_matches_brute_force(spark, small_tables):
    vectors = dict(read_columns(small_tables, "embeddings", "vec_id", "embedding"))
    assert_same_rows(
        queries.embedding_components(spark, small_tables), expected_classes(vectors)
    )


@pytest.mark.parametrize("vectors", [{}, {1: None}])
def test_handles_input_without_valid_vectors(spark, vectors):
    actual = cluster_embeddings(make_df(spark, vectors.items(), VECTORS_SCHEMA))
    assert_same_rows(actual, expected_classes(vectors))
