import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tensiolake.llm.centroids import Centroids, cluster_vectors, squares

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(rows, clusters, rounds, scale=256):
    """Every distance in every round, with Python's whole numbers."""
    points = [(i, [math.floor(float(x) * scale) for x in v]) for i, v in rows]
    start = sorted(points, key=lambda p: hashlib.sha256(f"2:{p[0]}".encode()).hexdigest())
    centres = [v for _, v in start[:clusters]]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def nearest():
        return [min(range(len(centres)), key=lambda k: (far(v, centres[k]), k)) for _, v in points]

    for _ in range(rounds):
        near = nearest()
        for k in range(len(centres)):
            own = [v for (_, v), n in zip(points, near, strict=True) if n == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    near = nearest()
    each = [(i, k, far(v, centres[k])) for (i, v), k in zip(points, near, strict=True)]
    total = sum(d for *_, d in each)
    return sorted((i, k, d, sum(e for _, n, e in each if n == k), total,
                   hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, k, d in each)


@pytest.mark.parametrize("clusters, spread", [(12, 0.2), (12, 0.005), (1, 1.0), (2, 1.0), (500, 0.1)])
def test_clusters_equal_those_of_all_distances(spark, clusters, spread):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(5, 8))[rng.integers(5, size=300)] + rng.normal(size=(300, 8)) * spread).astype(np.float32)
    rows[200:260] = rows[0]  # a crowd of copies, and with little spread also ties and equal centroids
    data = [(i, r.tolist(), "clash") for i, r in enumerate(rows)]
    found = cluster_vectors(spark.createDataFrame(data, SCHEMA).repartition(3), clusters, 4, size=8)
    assert sorted(map(tuple, found.collect())) == plain_kmeans([(i, v) for i, v, _ in data], clusters, 4)


def test_odd_vectors_are_left_out(spark):
    data = [(1, [0.5, 0.5], ""), (1, [0.5, 0.5], ""), (2, [-0.001, 3e38], None), (3, None, ""), (4, [], ""), (5, [1.0], ""), (6, [1.0] * 3, ""),
            (7, [float("nan"), 1.0], ""), (8, [float("inf"), 1.0], ""), (9, [None, 1.0], ""), (None, [0.0, 0.0], "")]
    found = cluster_vectors(spark.createDataFrame(data, SCHEMA), 3, 2, size=2).collect()
    clusters = {i: {r.cluster for r in found if r.vec_id == i} for i in (None, 1, 2)}
    assert len(found) == 4 and all(len(c) == 1 for c in clusters.values())
    assert {r.distance for r in found if r.vec_id == 2} == {0}  # the huge component is held, and the vector alone
    empty = cluster_vectors(spark.createDataFrame(data, SCHEMA).where("vec_id = 3"), size=2)
    assert empty.count() == 0 and empty.columns == cluster_vectors(spark.createDataFrame(data, SCHEMA), size=2).columns


def test_settled_vectors_need_no_search(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-9000, 9000, size=(20, 16))
    points = centres[rng.integers(20, size=2000)] + rng.integers(-50, 50, size=(2000, 16))
    near, second = np.zeros(2000, np.int32), np.ones(2000, np.int32)
    upper, lower = np.full(2000, np.inf), np.zeros(2000)
    Centroids(centres).assign(points, near, second, upper, lower)
    assert (near == np.argmin([squares(points, c) for c in centres], axis=0)).all()
    monkeypatch.setattr(Centroids, "_search", None)  # it would fail if called
    Centroids(centres + 3, centres).assign(points, near, second, upper, lower)


def test_columns(spark):
    table = spark.range(3).select(F.col("id").alias("vec_id"), F.array([F.lit(0.25)] * 64).alias("embedding"))
    assert dict(cluster_vectors(table).dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint",
                                                   "inertia": "bigint", "centroid_sha256": "string"}
