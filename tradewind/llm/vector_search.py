"""Shared parts of the vector searches: clean vectors, groups of work, best results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task, at most on average.
ROWS_AT_ONCE = 4096
QUERIES_AT_ONCE = 2048

FOUND_SCHEMA = "query_id {id}, vec_id {id}, score {score}"


def clean_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep_zero: bool = True) -> DataFrame:
    """``id`` and ``vec`` (doubles) of the usable vectors, one per id.

    Left out are NULL ids and vectors, and vectors that are empty or hold a NULL or
    non-finite component; also zero vectors unless ``keep_zero``.  Where an id repeats,
    its smallest vector counts.
    """
    vec = F.col(vector_col).cast("array<double>")
    finite = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), vec.alias("vec")).where(F.col("id").isNotNull() & (F.size("vec") > 0) & finite)
    if not keep_zero:
        rows = rows.where(F.exists("vec", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vec").alias("vec"))


def blocks(count: int, at_once: int) -> int:
    return max(1, -(-count // at_once))


def lot(column: str, among: int) -> Column:
    """A fixed pseudo-random number from 0 below ``among`` for each id."""
    return F.pmod(F.xxhash64(F.lit(among), column), F.lit(among)).cast("int")


def matrix(table: pa.Table, column: str = "vec") -> np.ndarray:
    flat = table[column].combine_chunks()
    flat = flat if isinstance(flat, pa.Array) else flat.chunk(0)
    numbers = flat.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(table), len(numbers) // max(len(table), 1))


def search_groups(
    queries: DataFrame, rows: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], score: str
) -> DataFrame:
    """Run ``search`` on the queries and rows that share all ``keys``."""
    kind = rows.schema["id"].dataType.simpleString()
    schema = FOUND_SCHEMA.format(id=kind, score=score)
    names = ["query_id", "vec_id", "score"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return search(left, right)
        types = (right.schema.field("id").type, right.schema.field("id").type, pa.int64() if score == "bigint" else pa.float64())
        return pa.table({n: pa.array([], t) for n, t in zip(names, types, strict=True)})

    queries = queries.toDF(*queries.columns)  # both may come from the same table
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, schema)


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best results: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best overall."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
