"""Clustering by subvector dictionaries against plain k-means in whole numbers."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from strata.llm.subvectors import cluster_vectors, distances, encode, totals

SCHEMA = "vec_id bigint, embedding array<float>, ids string, cluster int"


def plain_means(vectors: dict, k: int, rounds: int) -> tuple[dict, list]:
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return {i: nearest(v) for i, v in whole.items()}, centroids


@pytest.mark.parametrize("copies", [0, 150])
def test_same_clusters_as_plain_means(spark, copies):
    random = np.random.default_rng(5)
    vectors = {i: (random.normal(0, 0.1, 8) + i % 5 / 3).tolist() for i in range(120)}
    vectors |= {1000 + i: vectors[i % 3] for i in range(copies)}
    unusable = [None, [0.1] * 7, [0.1] * 7 + [None], [0.1] * 7 + [math.nan], [math.inf] * 8, [3e38] * 8]
    rows = [(i, v, "x", 0) for i, v in vectors.items()] + [(5000 + k, v, "x", 0) for k, v in enumerate(unusable)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["vec_id"]: r for r in cluster_vectors(table, dimensions=8, rounds=4).collect()}
    expected, centroids = plain_means(vectors, 8, 4)
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == expected
    inertia = [sum(d for d, n in expected.values() if n == c) for c in range(8)]
    for row in found.values():
        assert (row["inertia"], row["cluster_inertia"]) == (sum(inertia), inertia[row["cluster"]])
        assert row["centroid_sha256"] == sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


def test_dictionaries_lose_nothing():
    random = np.random.default_rng(1)
    few, many = random.integers(-9, 9, (6, 16)), random.integers(-(1 << 26), 1 << 26, (500, 16))
    for vectors, width in ((few[random.integers(0, 6, 500)], 16), (many, 1)):
        coded, centroids = encode(vectors), vectors[:3]
        assert coded.width == width
        expected = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (distances(coded, centroids) == expected).all()
        cluster = expected.argmin(axis=1)
        assert (totals(coded, cluster, 3) == [vectors[cluster == c].sum(axis=0) for c in range(3)]).all()


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 0.5], "x", 0), (1, [0.5, 0.5], "x", 0), (None, [0.1, 0.2], "x", 0)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dimensions=2).count() == 0
