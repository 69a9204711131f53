"""Reconciliation must find a stored row that was damaged, and pass an undamaged warehouse.

A counter sale of 100.00, a delivered and returned marketplace order of 50.00 and a
cancelled one of 70.00, with one line more than orders.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from rows import  order

from tradewind.plans import reconcile as R
from tradewind.plans.warehouse import Warehouse

H = timedelta(hours=1)
LINES = (10, 1, 1000, 80), (11, 1, 1100, 20), (12, 2, 1000, 50), (13, 3, 1000, 70)
COUNTS = ["expected_count", "missing_count", "extra_count", "duplicate_count", "differing_count", "passed"]


def with_damage(dw: Warehouse, table: str, change) -> Warehouse:
    return Warehouse({**{t: dw[t] for t in dw.tables}, table: change(dw[table])}, dw.as_of)


def setting(where: str, **columns):
    """A change of some columns in the rows that a condition names."""
    return lambda df: df.withColumns({c: F.when(F.expr(where), F.expr(v)).otherwise(F.col(c)) for c, v in columns.items()})


def found(df) -> list[tuple]:
    return list(map(tuple, df.collect()))


def test_only_the_damaged_bucket_differs(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"))
    damaged = rows.withColumn("x", F.when(F.col("id") == 4321, 0).otherwise(F.col("x")))
    assert R.bucket_sums(rows, rows.repartition(3), ["id", "x"]).where("NOT same").count() == 0
    sums = R.bucket_sums(rows, damaged, ["id", "x"])
    assert sums.where("NOT same").count() == 1 and sums.agg(F.sum("rows")).first()[0] == 5000
