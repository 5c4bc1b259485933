"""Nearest vectors against a full product."""

import numpy as np

from contentlens.llm import nearest_vectors as module
from contentlens.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def plain(vectors, queries, k):
    result = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q].astype(float), v.astype(float))), i) for i, v in vectors.items() if i != q)[:k]
        result[q] = [(i, -s) for s, i in scores]
    return result


def check(spark, vectors, k, odd=()):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + list(odd), SCHEMA)
    found = {}
    for r in sorted(nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    expected = plain(vectors, [i for i in vectors if i % 20 == 0], k)
    assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in expected.items()}
    assert all(np.allclose([s for _, s in found[q]], [s for _, s in expected[q]], rtol=1e-12) for q in expected)


def test_equals_full_product(spark, monkeypatch):
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(module, "QUERY_BLOCK", 7)
    monkeypatch.setattr(module, "MERGED_LISTS", 3)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-40, 40, 8).astype(np.float32) / 8 for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 460)}  # many equal vectors: ties go to small ids
    odd = [(500, None), (520, [0.0] * 8), (540, [float("nan")] * 8), (560, [None] * 8), (580, [float("inf")] + [1.0] * 7), (600, []),
           (None, [1.0] * 8)]
    check(spark, vectors, 5, odd)


def test_fewer_candidates_and_other_lengths(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0, 3.0]), (1, [1.0]), (2, [0.0, 5.0])], SCHEMA)
    found = sorted(map(tuple, nearest_vectors(rows, rows.where("vec_id = 0"), 20).collect()))
    assert found == [(0, 1, 2, 10.0), (0, 2, 1, 1.0)]
    assert nearest_vectors(rows.limit(0), rows.limit(0)).collect() == []
