"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for all linked nodes.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; order, repeats
    and loops don't matter.  Alternates two steps until nothing changes: hang a
    node's larger neighbours on the smallest one, then its smaller neighbours.  That
    takes about log n rounds.  Minima are combined before the shuffle and then
    joined, so a node with very many links burdens no single task.
    """
    edges = _downward(links, F.greatest("a", "b"), F.least("a", "b"))
    edges = stored(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u")
        edges = _downward(larger, F.col("v"), F.col("m"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(least, "u")
        edges = stored(
            _downward(smaller, F.col("v"), F.col("m")).unionByName(least.withColumnRenamed("m", "v")).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _downward(frame: DataFrame, upper: Column, lower: Column) -> DataFrame:
    return frame.select(upper.alias("u"), lower.alias("v")).where("u > v").distinct()
