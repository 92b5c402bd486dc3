"""Clusters of small vectors, against plain k-means that compares every pair."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from listenhouse.llm.vector_clusters import closest_approach, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"
DIMS, K, ROUNDS, SCALE = 4, 5, 6, 64


def expected(rows):
    kept = [
        (i, [math.floor(SCALE * x) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == DIMS and all(x is not None and math.isfinite(x) for x in v)
    ]
    if not kept:
        return []
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:K]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(ROUNDS):
        members = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), m in zip(kept, members, strict=True) if m == c]
            if own:
                centroids[c] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, d, _ in found)
    return sorted((i, c, d, sum(e for _, e, m in found if m == c), total, digests[c]) for i, d, c in found)


def clusters_of(spark, rows):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=K, rounds=ROUNDS, dims=DIMS, scale=SCALE)
    return sorted(tuple(r) for r in found.collect())


def random_rows(seed, n):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(K, DIMS)) * 3
    return [(i, [float(np.float32(x)) for x in middles[rng.integers(K)] + rng.normal(size=DIMS)], "name") for i in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_plain_kmeans(spark, seed):
    rows = random_rows(seed, 400)
    assert clusters_of(spark, rows) == expected(rows)


def test_odd_vectors_are_left_out_and_ties_go_to_the_first(spark):
    odd = [None, [], [1.0] * 3, [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0]]
    rows = [(100 + i, v, None) for i, v in enumerate(odd)]
    rows += [(i, [float(i % 3), 0.0, 0.0, 0.0], None) for i in range(12)]
    assert clusters_of(spark, rows) == expected(rows)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_vectors_than_centroids(spark, n):
    rows = random_rows(7, n)
    assert clusters_of(spark, rows) == expected(rows)


def test_no_vector_gets_closer_than_the_bound_allows():
    rng = np.random.default_rng(5)
    centres, moved = rng.integers(-99, 99, (6, 3)), rng.integers(-99, 99, (6, 3))
    radii = rng.uniform(1, 60, 6)
    closer = closest_approach(centres, radii, moved)
    directions = rng.normal(size=(20000, 3))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    for i in range(6):
        inside = centres[i] + directions * radii[i] * rng.uniform(0.5, 1, (20000, 1))
        for j in range(6):
            gain = np.linalg.norm(inside - centres[j], axis=1) - np.linalg.norm(inside - moved[j], axis=1)
            assert gain.max() <= closer[i, j] + 1e-9
    assert (closer < np.linalg.norm(moved - centres, axis=1)[None] * 0.9).any()
