"""Vector codes against codebooks fitted by comparing every part with every entry."""

from hashlib import sha256

import numpy as np
import pytest

from contentlens.llm.vector_codes import build_tree, compress_vectors, entry_totals, nearest_entries


def expected(rows, parts, entries, rounds):
    """Codes and errors by id, and the codebooks' digest, for rows of ``(vec_id, embedding)``."""
    rows = sorted(rows)
    whole = np.array([[int(np.floor(x * 256)) for x in vector] for _, vector in rows])
    width = whole.shape[1] // parts
    codes, errors, components = [], 0, []
    for part in range(parts):
        points = whole[:, part * width:(part + 1) * width]
        book = points[:entries].copy()
        for _ in range(rounds):
            nearest = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest):
                book[entry] = points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        squares = ((points[:, None] - book) ** 2).sum(axis=2)
        codes.append(squares.argmin(axis=1))
        errors = errors + squares.min(axis=1)
        components += book.ravel().tolist()
    found = {row[0]: (bytes(int(c[i]) for c in codes), int(errors[i])) for i, row in enumerate(rows)}
    return found, sha256(",".join(map(str, components)).encode()).hexdigest()


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(9, 8))
    vectors = [(3 * i - 40, (centers[i % 9] + rng.normal(size=8) * 0.2).astype("f4").tolist()) for i in range(3000)]
    vectors += [(9001 + i, vectors[7][1]) for i in range(500)]  # many copies
    odd = [(1, None), (2, [None] * 8), (4, [float("nan")] * 8), (5, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, "own") for i, v in vectors + odd], "vec_id long, embedding array<float>, rows string").repartition(3)
    coded, books = compress_vectors(df, parts=4, entries=20)
    codes, digest = expected(vectors, 4, 20, 2)
    assert coded.columns == ["vec_id", "rows", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == codes
    assert books.digest() == digest


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_tree_with_ties(spread):
    rng = np.random.default_rng(spread)
    points, entries = rng.integers(-spread, spread + 1, (2000, 3)), rng.integers(-spread, spread + 1, (40, 3))
    nearest = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    tree = build_tree(points)
    assert (nearest_entries(tree, entries) == nearest).all()
    counts, sums = entry_totals(tree, entries)
    assert (counts == np.bincount(nearest, minlength=40)).all()
    assert all((sums[e] == points[nearest == e].sum(axis=0)).all() for e in range(40))


def test_few_vectors_of_different_length(spark):
    rows = [(None, [1.0, 2.0]), (3, [0.5]), (3, [0.5]), (4, []), (5, [3e38, -3e38, 1.0])]
    coded, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), parts=2)
    assert books.entries.shape == (2, 5, 2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (3, 0), (3, 0), (4, 0), (5, 0)]


def test_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.entries.size == 0
