"""The bounded k-means against one that computes every distance."""

import hashlib
import math
import random

import numpy as np
import pytest

from aerostat.llm.clustering import cluster_vectors, loosening

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, length, scale=256, seed=2):
    """vec_id -> (cluster, distance) and the centroids, by comparing everything with everything."""
    points = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres)) for i, p in points.items()}
        if turn < rounds:
            for k in range(len(centres)):
                if mine := [points[i] for i in points if near[i][1] == k]:
                    centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (k, d) for i, (d, k) in near.items()}, centres


@pytest.mark.parametrize("spread", [0.02, 0.5, 30.0])
def test_equals_plain_k_means(spark, spread):
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(k, [float(np.float32(m + rng.gauss(0, spread))) for m in rng.choice(middles)]) for k in range(700)]
    # Equal vectors make ties between centroids.
    rows += [(1000 + k, rows[k % 3][1]) for k in range(60)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 5), (2003, [0.0] * 5 + [math.nan]), (2004, [0.0] * 5 + [None]), (2005, [math.inf] * 6)]
    got = cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3), clusters=12, rounds=4, length=6).collect()
    want, centres = plain(rows, 12, 4, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert all(r["centroid_sha256"] == hashes[r["cluster"]] for r in got)
    assert {r["inertia"] for r in got} == {sum(d for _, d in want.values())}
    assert all(r["cluster_inertia"] == sum(d for k, d in want.values() if k == r["cluster"]) for r in got)


def test_few_repeated_and_missing_rows(spark):
    make = lambda rows: spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    assert cluster_vectors(make([]), length=2).collect() == []
    got = cluster_vectors(make([(5, [0.1, 0.2]), (5, [0.1, 0.2]), (None, [0.1, 0.3])]), length=2, clusters=2).collect()
    # Both centroids start on the repeated row; the first moves away with all rows, the second stays there.
    assert sorted((r["vec_id"] or 0, r["cluster"]) for r in got) == [(0, 0), (5, 1), (5, 1)]


def test_the_loosened_bound_holds_and_is_below_the_full_move():
    rng = np.random.default_rng(3)
    old = rng.normal(size=(20, 5)) * 100
    new, radius = old + rng.normal(size=old.shape) * 20, rng.uniform(5, 60, 20)
    bound = loosening(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    for i in range(20):
        way = rng.normal(size=(4000, 5))
        points = old[i] + radius[i] * way / np.linalg.norm(way, axis=1, keepdims=True) * rng.uniform(0, 1, (4000, 1)) ** 0.2
        nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
        nearer[:, i] = 0
        assert nearer.max() <= bound[i] + 1e-9
        assert bound[i] <= np.delete(drift, i).max()
    assert (bound < 0.95 * drift.max()).any()
