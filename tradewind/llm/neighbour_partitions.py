"""Approximate nearest neighbours through learned partitions.

On a sample, the graph of nearest neighbours is cut into balanced parts, and a small
classifier learns which part a vector belongs to.  The classifier then places every
vector in its most probable part and sends each query to several of the most
probable ones, where all vectors are ranked by their exact inner product.  How many
parts a query visits is measured on the sample, to reach the wanted recall.  Queries
whose parts hold too few vectors visit all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.partition_fit import balanced_parts, fit_router, neighbour_graph, route
from tradewind.llm.storage import stored
from tradewind.llm.vector_search import (
    QUERIES_AT_ONCE,
    ROWS_AT_ONCE,
    best_of,
    blocks,
    clean_vectors,
    lot,
    matrix,
    ranked,
    search_groups,
)

#: Vectors to learn from, and parts.
SAMPLE = 8000
PARTS = 32
_STEPS = 1 << 20


def probes_needed(near: np.ndarray, vectors: np.ndarray, weights: np.ndarray, recall: float) -> int:
    """How many parts to visit so that ``recall`` of all graph neighbours are met."""
    order = route(vectors, weights, len(weights))
    turn = np.argsort(order, axis=1)  # when a vector visits each part
    met = np.sort(turn[np.arange(len(near))[:, None], order[near, 0]].ravel())
    return int(met[min(len(met) - 1, int(np.ceil(recall * len(met))))]) + 1


def learn_partitions(usable: DataFrame, count: int, k: int, parts: int = PARTS, recall: float = 0.95) -> tuple[np.ndarray, int]:
    """Router weights and the number of parts to visit for ``k`` neighbours, from up to ``SAMPLE`` vectors."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.vstack([matrix(pa.Table.from_batches([b])) for b in batches if len(b)] or [np.zeros((0, 1))])
        vectors = vectors[np.lexsort(vectors.T)]
        if len(vectors) <= max(parts * 4, k):
            weights, probes = np.zeros((1, vectors.shape[1] + 1)), 1
        else:
            near = neighbour_graph(vectors, k)
            weights = fit_router(vectors, balanced_parts(near, parts), parts)
            probes = probes_needed(near, vectors, weights, recall)
        yield pa.RecordBatch.from_pylist([{"weights": weights.tobytes(), "rows": len(weights), "probes": probes}])

    share = int(_STEPS * min(1.0, SAMPLE / max(1, count)))
    sample = usable.where(lot("id", _STEPS) < share).select("vec").repartition(1)
    made = sample.mapInArrow(fit, "weights binary, rows bigint, probes bigint").first()
    return np.frombuffer(made.weights).reshape(made.rows, -1), made.probes


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    recall: float = 0.95,
) -> DataFrame:
    """About the ``k`` nearest other vectors of each query by inner product.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (exact, in double
    precision); ties go to the smaller ``vec_id``.  ``is_query`` is a condition on the
    column ``id``.  Every vector is indexed; large parts are split among tasks.  Zero
    vectors take no part; other unusable vectors and repeated ids are handled as in
    ``clean_vectors``.  With few vectors there is one part, and the search is exact.  A
    query gets fewer than ``k`` rows only if there are fewer other vectors.
    """
    usable = stored(clean_vectors(vectors, id_col, vector_col, keep_zero=False).select("*", is_query.alias("asks")))
    count = usable.count()
    if not count:
        kind = usable.schema["id"].dataType.simpleString()
        return usable.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    weights, probes = learn_partitions(usable, count, k, parts, recall)

    def placing(visits: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    chosen = route(matrix(pa.Table.from_batches([batch])), weights, visits).astype(np.int32)
                    parts_of = pa.array(list(chosen), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, parts_of], ["id", "vec", "parts"])

        return place

    kind = usable.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vec array<double>, parts array<int>"
    placed = stored(usable.select("id", "vec").mapInArrow(placing(1), schema).select("id", "vec", F.col("parts")[0].alias("part")))
    rows_of = {r.part: r["count"] for r in placed.groupBy("part").count().collect()}  # one row per part

    def search(asking: pa.Table, part: pa.Table) -> pa.Table:
        ids, asking_ids = part["id"].to_numpy(), asking["id"].to_numpy()
        rows, queries = matrix(part), matrix(asking)
        results = []
        for start in range(0, len(queries), 256):
            some = queries[start : start + 256]
            scores = some @ rows.T
            scores[asking_ids[start : start + 256, None] == ids] = -np.inf
            kth = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            query, row = np.nonzero((scores >= kth[:, None] - 1e-9 * (1 + np.abs(kth[:, None]))) & np.isfinite(scores))
            # Summed in one order for all rows, so that equal vectors score equally.
            exact = np.array([*map(np.dot, some[query], rows[row])]) if len(query) else np.zeros(0)
            kept = best_of(query, ids[row], exact, k)
            results.append((asking_ids[start + query[kept]], ids[row[kept]], exact[kept]))
        query_id, vec_id, score = map(np.concatenate, zip(*results, strict=True))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    def nearest(queries: DataFrame, visits: int) -> DataFrame:
        asking = stored(queries.select("id", "vec").mapInArrow(placing(visits), schema).select("id", "vec", F.explode("parts").alias("part")))
        asked = {r.part: r["count"] for r in asking.groupBy("part").count().collect()}
        splits = {p: (blocks(rows_of[p], ROWS_AT_ONCE), blocks(n, QUERIES_AT_ONCE)) for p, n in asked.items() if p in rows_of}

        def split(which: int) -> Column:
            pairs = [x for part, counts in splits.items() for x in (F.lit(part), F.lit(counts[which]))]
            return F.create_map(*pairs)[F.col("part")] if pairs else F.lit(None).cast("int")

        def spread(frame: DataFrame, own: int, own_name: str, other_name: str) -> DataFrame:
            """Each row goes to one split of its own side and meets all of the other's."""
            counted = frame.withColumn("own", split(own)).withColumn("other", split(1 - own)).where("own IS NOT NULL")
            return counted.select(
                "id",
                "vec",
                "part",
                F.expr("cast(pmod(xxhash64(id, own), own) AS int)").alias(own_name),
                F.explode(F.expr("sequence(0, other - 1)")).alias(other_name),
            )

        found = search_groups(
            spread(asking, 1, "query_split", "row_split"),
            spread(placed, 0, "row_split", "query_split"),
            ["part", "row_split", "query_split"],
            search,
            "double",
        )
        return ranked(found, k)

    queries = usable.where("asks")
    found = stored(nearest(queries, probes))
    served = found.where(F.col("rank") == min(k, count - 1)).select(F.col("query_id").alias("id"))
    short = stored(queries.join(served, "id", "left_anti"))
    if count < 2 or short.isEmpty():
        return found
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(nearest(short, len(weights)))
