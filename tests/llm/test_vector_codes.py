"""Vector compression against plain comparison of all vectors with all entries."""

from __future__ import annotations

import numpy as np
import pytest

from tradewind.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, codes string"


def brute_force(rows, parts, entries, rounds):
    """``rows``: whole-number vectors in the order of their ids."""
    points = rows.reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distance = ((points[:, :, None] - books) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(parts):
            for entry in set(codes[:, part]):
                own = points[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return *nearest(), books


def compress(spark, rows, **kw):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    coded, books = vector_codes.compress_vectors(table, **kw)
    return {r[0]: (list(r[2]), r[3]) for r in coded.collect()}, books


@pytest.mark.parametrize("entries", [16, 5, 1])
def test_codes_equal_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 200)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    vectors = (centres[draw.integers(6, size=900)] + draw.normal(size=(900, 12)) * 0.1).astype(np.float32)
    vectors[100:400] = vectors[0]  # a third of all vectors are the same
    vectors[:, :3] = np.round(vectors[:, :3])  # equal distances
    odd = [(2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")] * 12, 1), (2003, [float("inf")] * 12, None)]
    found, books = compress(spark, [*((i, v.tolist(), None) for i, v in enumerate(vectors)), *odd], parts=4, entries=entries, rounds=3)
    codes, errors, wanted = brute_force(np.floor(4096 * vectors.astype(float)).astype(np.int64), 4, entries, 3)
    assert np.array_equal(books, wanted)
    assert found == {i: (codes[i].tolist(), errors[i]) for i in range(len(vectors))}


def test_few_short_and_no_vectors(spark):
    found, books = compress(spark, [(1, [1.0, 2.0, 3.0], 0), (2, [1.0], 0), (3, [], 0)], parts=2, entries=16)
    assert books.shape == (2, 3, 2) and {v[1] for v in found.values()} == {0}
    found, books = compress(spark, [(1, None, 0)], parts=2)
    assert not found and books.size == 0


def test_tree_walk_decides_whole_nodes():
    points = np.repeat(np.array([[0, 0], [1000, 1000]]), 64, axis=0)
    trees = vector_codes.plant(points, 1)
    decided, undecided, _ = vector_codes.walk(trees, 0, np.array([[1, 1], [999, 999]]))
    assert not len(undecided)
    assert max(level for level, nodes, _ in decided if len(nodes)) < len(trees.low) - 1
