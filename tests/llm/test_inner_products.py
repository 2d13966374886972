"""Largest inner products against a comparison of all pairs."""

import math

import numpy as np
import pytest

from tidemark.llm.inner_product_search import largest_products

VECTORS = "vec_id long, embedding array<float>"


def all_pairs(rows, queries, k, scale=256):
    whole = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in rows}
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("kind", ["unit", "lengths", "clusters"])
def test_results_equal_those_of_all_pairs(spark, kind):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 8))
    if kind == "clusters":  # near copies, so that the cosine needed is high, and exact copies
        vectors = np.repeat(vectors[:30], 50, axis=0) + rng.normal(size=(1500, 8)) * 0.01
        vectors[100:400] = vectors[100]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "lengths":
        vectors *= rng.lognormal(0, 1.5, size=(1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, VECTORS)
    found = largest_products(table, table.where("vec_id % 50 = 0"), block=300).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == all_pairs(rows, range(0, 1500, 50), 5)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
        (5, [float("inf"), 1.0]), (None, [9.0, 9.0]), (6, [0.0, 0.0]), (7, [-1.0]), (8, []),
    ]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS block", "2 AS score")
    found = largest_products(table, table.where("vec_id = 0 OR vec_id = 2")).collect()
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found)
    assert got == [(0, 1, 1, 32768), (0, 2, 6, 0), (0, 3, 8, 0), (0, 4, 7, -65536)]
    assert largest_products(table.limit(0), table).collect() == []
