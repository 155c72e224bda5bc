"""Exact vector search against a full comparison in integers.  All vectors are made up."""

import math

import numpy as np
import pytest

from paddock.llm.vector_search import search_vectors


def full_comparison(rows, k):
    usable = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in rows
              if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    out = []
    for query, v in usable:
        if query % 50 == 0:
            scores = [(min(max(sum(a * b for a, b in zip(v, w)), -2**63), 2**63 - 1), i) for i, w in usable if i != query and len(v) == len(w)]
            out += [(query, rank, i, s) for rank, (s, i) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, copies, one of another length, huge components, and vectors that take no part."""
    rng = np.random.default_rng(5)
    v = [[float(x) for x in rng.normal(size=6)] for _ in range(230)]
    rows = [*enumerate(v), *((k, v[50]) for k in range(230, 245)), (250, [1e30, -1e30, 3.0, 1e5, 0.0, 0.5]), (251, [1e5] * 6), (252, None), (253, [1.0, None] * 3),
            (254, [math.inf] * 6), (255, [math.nan] * 6), (300, [1.0, 2.0]), (301, [3.0, 4.0]), (350, []), (None, v[1])]
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")


@pytest.mark.parametrize("settings", [{}, {"k": 30}, {"queries_per_cell": 2, "vectors_per_cell": 40}, {"shares": 1}, {"shares": 9}])
def test_results_equal_a_full_comparison(vectors, settings):
    got = search_vectors(vectors, vectors.where("vec_id % 50 = 0"), **settings).collect()
    assert sorted(map(tuple, got)) == full_comparison(vectors.collect(), settings.get("k", 5))


def test_few_or_no_vectors(vectors):
    some = vectors.where("vec_id < 3")
    assert search_vectors(some, some).count() == 6
    assert search_vectors(some, some.limit(0)).count() == search_vectors(some.limit(0), some).count() == 0
