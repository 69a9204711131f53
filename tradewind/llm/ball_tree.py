"""Exact search for the highest inner products, with a ball tree on each shard.

A ball has a centre and a radius, so no vector in it can score higher with a query
than the centre does plus the radius times the query's length.  Balls are visited
from the highest such bound down and passed over once it is below the query's k-th
best score so far.

The shards are balls themselves.  A query first visits the one whose centre it scores
highest with.  Its k-th best score there goes with it to the others, and it is sent only
to those whose bound reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import stored
from tradewind.llm.vector_search import FOUND_SCHEMA, best_of, blocks, clean_vectors, lot, matrix, ranked

#: Vectors in a shard, on average at most, and queries that share one copy of it.
ROWS_AT_ONCE = 16_384
QUERIES_AT_ONCE = 1 << 18
#: Vectors that the centres of the shards are chosen from, about, and those for each centre.
SAMPLE = 4096
PER_CENTRE = 32
_LEAF = 128
_EXACT = float(1 << 53)
# Queries that are searched together; each may tie with every vector of a shard.
_TOGETHER = 256


class BallTree:
    """A tree of balls over the rows of a matrix of whole numbers."""

    def __init__(self, vectors: np.ndarray, leaf: int = _LEAF) -> None:
        self.vectors, self.leaf = vectors, leaf
        self.root = self._ball(np.arange(len(vectors)))

    def _ball(self, rows: np.ndarray) -> tuple:
        own = self.vectors[rows]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        radius = float(away.max())
        if len(rows) <= self.leaf or radius == 0:
            return centre, radius, rows, None, None
        far = own[away.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        half = len(rows) // 2
        order = np.argpartition(own @ (other - far), half)
        return centre, radius, None, self._ball(rows[order[:half]]), self._ball(rows[order[half:]])

    def leaf_centres(self) -> np.ndarray:
        def below(ball: tuple) -> list[np.ndarray]:
            return [ball[0]] if ball[3] is None else below(ball[3]) + below(ball[4])

        return np.array(below(self.root))

    def search(self, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, row places and scores of all that may be among the ``k`` best.

        ``floor`` holds a score that each query's k-th best is known to reach.
        """
        lengths = np.linalg.norm(queries, axis=1)
        best = np.full((len(queries), k), -np.inf)
        floor = floor.copy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def bound(ball: tuple, active: np.ndarray) -> np.ndarray:
            return _highest(queries[active] @ ball[0], ball[1] * lengths[active])

        def visit(ball: tuple, active: np.ndarray) -> None:
            active = active[bound(ball, active) >= floor[active]]
            if not len(active):
                return
            if ball[2] is None:
                for child in sorted(ball[3:], key=lambda b: -bound(b, active).mean()):
                    visit(child, active)
                return
            scores = _products(queries[active], self.vectors[ball[2]])
            both = np.hstack([best[active], scores])
            best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            floor[active] = np.maximum(floor[active], best[active].min(axis=1))
            at, row = np.nonzero(scores >= floor[active][:, None])
            found.append((active[at], ball[2][row], scores[at, row]))

        visit(self.root, np.arange(len(queries)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query, row, score = map(np.concatenate, zip(*found, strict=True))
        kept = score >= floor[query]
        return query[kept], row[kept], score[kept]


def _highest(centre_score: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The highest score possible in a ball, with room for rounding."""
    return centre_score + reach + 1e-9 * (np.abs(centre_score) + reach) + 1e-6


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole-number inner products; numbers too large for doubles go through integers."""
    if np.abs(queries).max() * np.abs(rows).max() * rows.shape[1] < _EXACT:
        return queries @ rows.T
    return queries.astype(np.int64) @ rows.astype(np.int64).T


class _Shards:
    """Balls that cover all vectors, each cut into lots of bounded size."""

    def __init__(self, vectors: DataFrame, count: int) -> None:
        few = vectors.where(lot("id", 1 << 30) < max(1, int((1 << 30) * min(1.0, SAMPLE / count))))
        sample = matrix(few.select("vec").toArrow())
        balls = min(blocks(count, ROWS_AT_ONCE), blocks(len(sample), PER_CENTRE))
        self.centres = BallTree(sample, blocks(len(sample), balls)).leaf_centres() if len(sample) else np.zeros((1, 1))
        sizes, self.radii = np.zeros(len(self.centres), int), np.full(len(self.centres), -np.inf)
        for ball, size, radius in self.place(vectors).groupBy("ball").agg(F.count("*"), F.max("away")).collect():
            sizes[ball], self.radii[ball] = size, radius
        self.lots = -(-sizes // ROWS_AT_ONCE)
        self.first = np.cumsum(self.lots) - self.lots

    def place(self, vectors: DataFrame) -> DataFrame:
        """``id``, ``vec``, the ``ball`` with the nearest centre, and how far ``away`` that is."""
        centres = self.centres

        def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = matrix(pa.Table.from_batches([batch]))
                ball = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
                away = np.linalg.norm(rows - centres[ball], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball, pa.int32()), pa.array(away)], ["id", "vec", "ball", "away"])

        kind = vectors.schema["id"].dataType.simpleString()
        return vectors.select("id", "vec").mapInArrow(nearest, f"id {kind}, vec array<double>, ball int, away double")

    def rows(self, vectors: DataFrame) -> DataFrame:
        """``id``, ``vec`` and ``shard`` of every vector."""
        lots, first = (F.array(*map(F.lit, numbers.tolist()))[F.col("ball")] for numbers in (self.lots, self.first))
        return self.place(vectors).select("id", "vec", (first + F.pmod(F.xxhash64("id"), lots)).cast("int").alias("shard"))

    def visits(self, queries: DataFrame, others: bool) -> DataFrame:
        """A row per query and ``shard`` to visit: those of its best ball, or all ``others`` in reach of ``floor``."""
        centres, radii, lots, first = self.centres, self.radii, self.lots, self.first
        shards = [list(range(start, start + n)) for start, n in zip(first.tolist(), lots.tolist(), strict=True)]

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = matrix(pa.Table.from_batches([batch]))
                scores = np.where(lots > 0, rows @ centres.T, -np.inf)
                best = np.arange(len(centres)) == scores.argmax(axis=1)[:, None]
                if others:
                    reach = np.linalg.norm(rows, axis=1)[:, None] * np.maximum(radii, 0)
                    high = np.where(lots > 0, _highest(rows @ centres.T, reach), -np.inf)
                    best = ~best & (lots > 0) & (high >= batch["floor"].to_numpy()[:, None])
                chosen = [[s for ball in np.flatnonzero(row) for s in shards[ball]] for row in best]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], [*batch.schema.names, "shards"])

        kind = queries.schema["id"].dataType.simpleString()
        found = queries.select("id", "vec", "floor").mapInArrow(choose, f"id {kind}, vec array<double>, floor double, shards array<int>")
        return found.select("id", "vec", "floor", F.explode("shards").alias("shard"))


def _search_shards(rows: DataFrame, visits: DataFrame, parts: int, k: int) -> DataFrame:
    """The ``k`` best of every visit; a shard's tree is built once, then its queries stream by."""
    copies = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    shards = rows.select("shard", copies.alias("part"), F.lit(False).alias("asks"), "id", "vec", F.lit(0.0).alias("floor"))
    asking = visits.select("shard", lot("id", parts).alias("part"), F.lit(True).alias("asks"), "id", "vec", "floor")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, tree, ids = None, [], None, None
        for batch in filter(len, batches):
            marks = np.array([batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "part", "asks")], np.int64)
            turns = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *turns], [*turns, batch.num_rows], strict=True):
                run, here = pa.Table.from_batches([batch.slice(start, end - start)]), tuple(marks[:2, start])
                if here != place:
                    place, held, tree = here, [], None
                if not marks[2, start]:
                    held.append(run)
                    continue
                if tree is None:
                    if not held:
                        continue
                    shard = pa.concat_tables(held)
                    tree, ids, held = BallTree(matrix(shard)), shard["id"].to_numpy(), []
                for some in range(0, len(run), _TOGETHER):
                    yield _best_in(tree, ids, run.slice(some, _TOGETHER), k)

    kind = rows.schema["id"].dataType.simpleString()
    order = ["shard", "part"]
    together = shards.unionByName(asking).repartition(*order).sortWithinPartitions(*order, "asks")
    return together.mapInArrow(search, FOUND_SCHEMA.format(id=kind, score="bigint"))


def _best_in(tree: BallTree, ids: np.ndarray, asking: pa.Table, k: int) -> pa.RecordBatch:
    asking_ids = asking["id"].to_numpy()
    # One more than k, since a query may find itself.
    query, row, score = tree.search(matrix(asking), k + 1, asking["floor"].to_numpy())
    others = asking_ids[query] != ids[row]
    query, row, score = query[others], row[others], score[others]
    kept = best_of(query, ids[row], score, k)
    found = [asking_ids[query[kept]], ids[row[kept]], score[kept].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components are first turned into whole numbers, floor(``scale`` * x), so scores are
    exact.  Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the
    smaller ``vec_id``.  ``is_query`` is a condition on the column ``id``.  Unusable
    vectors and repeated ids are handled as in ``clean_vectors``; zero vectors count.
    Where lengths differ, only vectors of the most frequent length take part (of several,
    the longest).
    """
    whole = F.transform("vec", lambda x: F.floor(F.lit(scale) * x).cast("double"))
    usable = stored(clean_vectors(vectors, id_col, vector_col).select("id", whole.alias("vec"), is_query.alias("asks")))
    lengths = usable.groupBy(F.size("vec").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asked"))
    length, n, asked = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0, 0)
    usable = usable.where(F.size("vec") == length)
    parts = blocks(asked, QUERIES_AT_ONCE)
    shards = _Shards(usable, max(n, 1))
    rows = shards.rows(usable)
    queries = usable.where("asks").select("id", "vec")
    lowest = F.lit(float("-inf"))
    first = stored(ranked(_search_shards(rows, shards.visits(queries.withColumn("floor", lowest), others=False), parts, k), k))
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("kth"))
    known = queries.join(reached, "id", "left").select("id", "vec", F.coalesce("kth", lowest).alias("floor"))
    rest = _search_shards(rows, shards.visits(known, others=True), parts, k)
    return ranked(first.drop("rank").unionByName(rest), k)
