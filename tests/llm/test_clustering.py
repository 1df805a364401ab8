"""Clusters against plain whole-number arithmetic, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitweave.llm import clustering


def plain_clusters(rows, k, rounds):
    """vec_id, cluster and distance; the first centroids are the vectors with the smallest ids."""
    whole = [(i, [max(min(math.floor(1024 * x), 1 << 27), -1 << 27) for x in v]) for i, v in sorted(rows, key=str)]
    centroids = [v for _, v in sorted(whole)[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    made = np.concatenate([rng.normal(m, 0.3, (30, 64)) for m in (-1, 0, 0.5)]).tolist()
    made += [made[0]] * 40  # a large group of copies
    made += [[0.0] * 64, [-1e-9] * 64, [1000.0] * 64]
    return list(enumerate(made))


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_equal_plain_arithmetic(spark, vectors, rounds):
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [math.inf] * 64), (904, [math.nan] * 64), (905, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, first string, cluster int")
    found, centroids = clustering.clusters(table, F.col("vec_id"), k=5, rounds=rounds)
    want, own = plain_clusters(vectors, 5, rounds)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == own


def test_huge_components_and_few_vectors(spark):
    rows = [(1, [1e300] * 64), (2, [-1e9] + [0.0] * 63), (3, [0.5] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, centroids = clustering.clusters(table, F.col("vec_id"), k=8, rounds=3)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 1, 0), (3, 2, 0)]
    assert len(centroids) == 3


def test_products_of_planes_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 27), 1 << 27, (50, 64)), rng.integers(-5, 5, (7, 64))
    assert (clustering.products(clustering.bit_planes(a, 29), clustering.bit_planes(b, 29)) == a @ b.T).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    found, centroids = clustering.clusters(none, F.col("vec_id"))
    assert found.collect() == [] and len(centroids) == 0
