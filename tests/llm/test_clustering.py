"""Clustering against k-means that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from shelfsense.llm import clustering


def plain_clusters(rows, k, rounds, dimensions, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        of = [closest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            own = [v for (_, v), o in zip(kept, of) if o == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    placed = [(i, *closest(v)[::-1]) for i, v in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(x for _, o, x in placed if o == c), sum(x for *_, x in placed), digests[c]) for i, c, d in placed)


@pytest.mark.parametrize("k", [3, 40])
def test_clusters_match_comparing_all_pairs(spark, k):
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / 5).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.25 * (i % 3)] * 8) for i in range(30)]  # ties and repeated vectors
    rows += [rows[0], (2000, None), (2001, []), (2002, [1.0] * 7), (2003, [None, *[1.0] * 7]), (2004, [math.nan] * 8), (2005, [math.inf] * 8), (2006, [3000.0] * 8)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, cluster int, vector int").repartition(5)
    got = sorted(tuple(r) for r in clustering.cluster(table, k, 4, 8, pivots=4).collect())
    assert got == plain_clusters(rows, k, 4, 8, 2)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.cluster, r.inertia) for r in clustering.cluster(table, dimensions=2).collect()} == {(1, 0, 0), (2, 0, 0)}
    empty = clustering.cluster(table.filter("vec_id > 2"), dimensions=2)
    assert empty.count() == 0 and empty.columns == clustering.cluster(table, dimensions=2).columns


def test_bounds_rule_out_most_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 64))
    vectors = np.repeat(centroids, 50, axis=0) + rng.integers(-20, 20, (2000, 64))
    simplex = clustering.Simplex(centroids[:16])
    number, distance, compared = clustering.nearest(
        vectors, simplex.apexes(simplex.distances(vectors)), centroids, simplex.apexes(simplex.distances(centroids)))
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert number.tolist() == every.argmin(1).tolist() and distance.tolist() == every.min(1).tolist()
    assert compared < 2000 * 40 / 2
