"""Tests that the similarity range join finds the same pairs as a brute-force comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm.vector_dedup import find_similar_vectors
from tests.llm.support import (
    make_corpus,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(
    ("dimensions", "noise", "per_pivot", "block"),
    [(3, 1.0, 8, 1000), (24, 0.16, 60, 25), (8, 0.09, 10, 40)],
)
def test_pairs_across_cells_and_tiles_are_counted_once(
    spark, dimensions, noise, per_pivot, block
):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(12, dimensions))[
        np.maximum(rng.integers(-6, 12, 700), 0)
    ]
    vectors = centroids + noise * rng.normal(size=centroids.shape)
    vectors[600:650], vectors[650:] = vectors[0], 3 * vectors[1:51]
    labels = rng.integers(2, size=700)
    ids = rng.permutation(700).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    edges = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components(ids, edges)
    assert len(edges) > 1000

    embeddings_df = make_corpus(
        spark, list(zip(ids, vectors.tolist(), labels.tolist())), SCHEMA
    )
    result_df = find_similar_vectors(embeddings_df, 0.98, per_pivot, block)
    assert_same_rows(result_df, [(n, degrees[n], roots[n], roots[n] == n) for n in ids])


def test_invalid_vectors_never_match_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [
        (23, [1.0, 1.0, 0.0], 1),
        (24, [-1.0, -1.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    cluster = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        *2 * [(32, [1.0, 1.1], 1)],
    ]

    result_df = find_similar_vectors(
        with_conflicting_columns(make_corpus(spark, singletons + cluster, SCHEMA))
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, 30, n == 30) for n, *_ in cluster
    ]
    assert_same_rows(result_df, expected)


def test_rows_with_duplicate_ids_are_compared_independently(spark):
    x_axis_rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.01], 1), (7, [1.0, 0.02], 1)]
    y_axis_rows = [(3, [0.0, 1.0], 1), (5, [0.01, 1.0], 1)]
    result_df = find_similar_vectors(
        make_corpus(spark, [*x_axis_rows, *y_axis_rows, (7, [-1.0, 0.0], 1)], SCHEMA)
    )
    expected = [(5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False)]
    assert_same_rows(
        result_df, [*expected, (3, 1, 3, True), (5, 1, 3, False), (7, 0, 7, True)]
    )
