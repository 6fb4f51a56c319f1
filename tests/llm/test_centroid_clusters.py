"""Clusters equal those of a plain computation with whole numbers; boxes never rule out the nearest centroid."""

import hashlib
import math

import numpy as np

from aerocase.llm import centroid_clusters as cc


def plainly(vectors, clusters, rounds):
    kept = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    first = sorted(kept, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in first[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for p in kept.values():
            groups[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {k: nearest(p)[::-1] for k, p in kept.items()}, centroids


def test_same_as_plain_version(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 64)) * 3
    vectors = {k: [float(np.float32(x)) for x in centres[k % 6] + random.normal(size=64) * 0.05 * (k % 3)] for k in range(900)}
    odd = [(1000, None), (1001, [1.0] * 63), (1002, [1.0] * 63 + [None]), (1003, [math.nan] * 64), (1004, [math.inf] * 64), (1005, [1e30] * 64), (1006, [])]
    rows = [(k, v, k) for k, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, point int")
    found = cc.cluster(spark, table, rounds=4)
    expected, centroids = plainly(vectors, 8, 4)
    assert found.centroids.tolist() == centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == expected


def test_few_rows_equal_rows_and_none(spark):
    table = spark.createDataFrame([(None, [0.5] * 64), (3, [0.5] * 64), (3, [0.5] * 64)], "vec_id long, embedding array<double>")
    found = cc.cluster(spark, table)
    assert len(found.centroids) == 3
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.vectors.collect()) == [(0, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert cc.cluster(spark, table.limit(0)).vectors.count() == 0


def test_boxes(spark):
    random = np.random.default_rng(2)
    centroids = random.integers(-3000, 3000, (20, 5))
    ruled_out = 0
    for size in (10, 300, 3000):
        points = random.integers(-3000, 3000, (50, 1, 5)) + random.integers(0, size, (50, 30, 5))
        may = cc._candidates(points.min(1), points.max(1), centroids)
        nearest = ((points[:, :, None] - centroids) ** 2).sum(3).argmin(2)
        assert may[np.arange(50)[:, None], nearest].all()
        ruled_out += (~may).sum()
    assert ruled_out > 1000


def test_curve_steps_are_neighbours():
    grid = np.array([(a, b, c) for a in range(4) for b in range(4) for c in range(4)])
    keys = cc.curve_keys(grid)
    path = grid[sorted(range(64), key=lambda k: keys[k])]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
