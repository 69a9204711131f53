"""Exact and approximate vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import ball_tree, neighbour_partitions, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, query_id string"


def vectors(n, dims=8, seed=1):
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(n, dims)).astype(np.float32)
    rows[: n // 3] = rows[0]  # a third of all vectors are the same
    return rows


def table(spark, rows):
    odd = [(10_000, None, "x"), (10_020, [1.0, None], "x"), (10_040, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x"),
           (10_060, [float("inf")] * 8, "x"), (0, rows[0].tolist(), "again")]
    return spark.createDataFrame([*((i, r.tolist(), "x") for i, r in enumerate(rows)), *odd], SCHEMA)


def brute_force(rows, k, every=20):
    scores = rows @ rows.T
    for q in range(0, len(rows), every):
        others = np.array([i for i in range(len(rows)) if i != q], int)
        order = np.lexsort((others, -scores[q, others]))[:k]
        yield from ((q, rank + 1, int(others[i]), scores[q, others[i]]) for rank, i in enumerate(order))


@pytest.fixture()
def small_groups(monkeypatch):
    for module in (vector_search, ball_tree, neighbour_partitions):
        monkeypatch.setattr(module, "ROWS_AT_ONCE", 150)
        monkeypatch.setattr(module, "QUERIES_AT_ONCE", 10)


def test_top_products_are_exact(spark, small_groups):
    rows = vectors(700)
    found = ball_tree.top_products(table(spark, rows), F.col("id") % 20 == 0).collect()
    whole = np.floor(64 * rows.astype(float))
    assert sorted(map(tuple, found)) == [(q, r, i, int(s)) for q, r, i, s in brute_force(whole, 20)]


def test_queries_skip_shards_out_of_reach(spark, small_groups):
    draw = np.random.default_rng(4)
    spots = np.repeat(np.eye(8) * 50, 100, axis=0)
    rows = (spots + draw.normal(size=spots.shape)).astype(np.float32)
    whole = spark.createDataFrame([(i, np.floor(r).tolist()) for i, r in enumerate(rows)], "id bigint, vec array<double>")
    shards = ball_tree._Shards(whole, len(rows))
    asking = whole.where("id % 20 = 0").withColumn("floor", F.lit(1500.0))
    first, others = (shards.visits(asking, others=o).count() for o in (False, True))
    assert first >= 40 and first + others < 40 * shards.lots.sum()
    found = ball_tree.top_products(table(spark, rows), F.col("id") % 20 == 0).collect()
    exact = np.floor(64 * rows.astype(float))
    assert sorted(map(tuple, found)) == [(q, r, i, int(s)) for q, r, i, s in brute_force(exact, 20)]


def test_vectors_of_another_length_take_no_part(spark):
    rows = vectors(30)
    mixed = table(spark, rows).unionByName(spark.createDataFrame([(500, [9.0] * 5, "x"), (520, [9.0] * 9, "x")], SCHEMA))
    found = ball_tree.top_products(mixed, F.col("id") % 20 == 0).collect()
    assert len(found) == 40 and {r.vec_id for r in found} <= set(range(30))


def test_few_or_no_vectors(spark):
    rows = vectors(5)
    for search in (ball_tree.top_products, neighbour_partitions.nearest_neighbours):
        assert search(table(spark, rows), F.col("id") % 20 == 0).count() == 4
        assert search(table(spark, rows).where("vec_id < 0"), F.col("id") % 20 == 0).count() == 0


def test_large_numbers_stay_exact():
    a = np.array([[3e7, 1.0, 1e8]])
    assert ball_tree._products(a, a * 3).tolist() == [[3 * (900_000_000_000_000 + 1 + 10_000_000_000_000_000)]]


def test_neighbours_reach_the_recall(spark, small_groups):
    rows = vectors(1500)
    found = {}
    for r in neighbour_partitions.nearest_neighbours(table(spark, rows), F.col("id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact, wanted = rows.astype(float), {}
    for q, _, i, s in brute_force(exact, 20):
        wanted.setdefault(q, []).append((i, s))
    floors = {q: v[-1][1] for q, v in wanted.items()}
    hits = sum(s >= floors[q] - 1e-9 for q, v in found.items() for _, _, s in v)
    assert hits / sum(map(len, wanted.values())) >= 0.9
    for q, results in found.items():
        assert [r for r, _, _ in sorted(results)] == list(range(1, len(results) + 1))
        assert [(-s, i) for _, i, s in sorted(results)] == sorted((-s, i) for _, i, s in results)
        assert all(i != q and abs(s - exact[q] @ exact[i]) < 1e-9 for _, i, s in results)


def test_every_query_gets_all_neighbours_in_small_clusters(spark):
    draw = np.random.default_rng(2)
    for clusters, size in ((12, 13), (30, 12)):
        rows = np.repeat(draw.normal(size=(clusters, 8)), size, axis=0) + draw.normal(size=(clusters * size, 8)) * 0.01
        rows = rows.astype(np.float32)
        found = neighbour_partitions.nearest_neighbours(table(spark, rows), F.col("id") % 20 == 0)
        met = {(r.query_id, r.vec_id) for r in found.collect()}
        wanted = {(q, i) for q, _, i, _ in brute_force(rows.astype(float), 20)}
        assert len(met) == len(wanted)
        assert len(met & wanted) >= 0.9 * len(wanted)
