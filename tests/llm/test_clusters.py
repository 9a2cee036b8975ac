"""Exact k-means on small made-up vectors against plain integer arithmetic."""

import hashlib

import numpy as np
import pytest

from bankmart.llm.clusters import bit_planes, cluster_vectors, component_sums, dot_products


def plain_clusters(rows, clusters=8, rounds=10):
    """{row number: (cluster, distance)} and the centroids, in Python integers."""
    values = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    order = sorted(values, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [list(values[i]) for i in order[:clusters]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres)) for i, v in values.items()}

    for _ in range(rounds):
        found = nearest()
        for k in range(len(centres)):
            mine = [values[i] for i in values if found[i][1] == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return {i: (k, d) for i, (d, k) in nearest().items()}, centres


def test_bit_planes_give_exact_products():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-5000, 5000, (50, 64)), draw.integers(-3, 2, (7, 64))
    assert (dot_products(bit_planes(a), bit_planes(b)) == a @ b.T).all()
    assert (component_sums(bit_planes(a)) == a.sum(axis=0)).all()


@pytest.mark.parametrize("n", [300, 5, 0])
def test_clusters_match_plain_arithmetic(spark, n):
    draw = np.random.default_rng(2)
    centre = draw.standard_normal((12, 64))
    rows = [(i, (centre[i % 12] + 0.4 * draw.standard_normal(64)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(1000 + i, v) for i, (_, v) in enumerate(rows[:20])]  # equal vectors under other ids
    rows += [(2000, [50.0] * 64)] if n > 100 else []  # needs more planes than the others
    odd = [(-1, None), (-2, []), (-3, [1.0] * 63), (-4, [float("nan")] + [0.0] * 63), (-5, [None] + [0.0] * 63), (-6, [float("inf")] * 64)]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int, planes string")
    got = {r["vec_id"]: r for r in cluster_vectors(table.repartition(5)).collect()}
    expected, centres = plain_clusters(rows)
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == expected
    for r in got.values():
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["cluster_inertia"] == sum(d for k, d in expected.values() if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
