"""Centroid clusters against a search through all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shoplens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_all_distances(rows, k, rounds, scale=64):
    """The clusters of ``(vec_id, vector)`` rows, comparing each vector with every centroid."""
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    vectors = [[int(np.floor(np.float64(np.float32(x)) * scale)) for x in v] for _, v in rows]
    centroids = [list(v) for v in vectors[:k]]
    for last in [False] * rounds + [True]:
        measured = [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
                    for v in vectors]
        for i in range(0 if last else len(centroids)):
            if members := [v for v, (_, j) in zip(vectors, measured) if i == j]:
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return {r[0]: (i, d) for r, (d, i) in zip(rows, measured)}, centroids


@pytest.mark.parametrize("points,low,high", [(40, 0, 2), (300, -50, 50), (9, 0, 1)])
def test_tree_finds_the_nearest_of_all_with_ties(points, low, high):
    rng = np.random.default_rng(points)
    centroids, vectors = (rng.integers(low, high, (n, 5)) for n in (points, 500))
    number, distance = clustering.nearest(vectors, centroids, clustering.vantage_tree(centroids))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_equal_those_by_all_distances(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(0, 4, 3) + rng.normal(0, 0.02, 3)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    assigned, centroids = clustering.cluster_vectors(df, k=11, rounds=3, dims=3)
    expected, means = by_all_distances(rows, 11, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means


def test_unusable_few_and_repeated_vectors(spark):
    good = [0.5, -0.5]
    rows = [(1, good, None), (1, good, None), (None, good, None), (2, None, None), (3, [1.0], None),
            (4, [1.0, None], None), (5, [float("nan"), 0.0], None), (6, [float("inf"), 0.0], None)]
    assigned, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dims=2)
    assert sorted(map(tuple, assigned.fillna(-1).collect())) == [(-1, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.count() == 3  # as many as there are vectors
    assigned, centroids = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2)
    assert assigned.count() == centroids.count() == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], None)], SCHEMA), dims=2)
