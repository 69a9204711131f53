"""Broadcast joins happen only within a checked row bound."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tradewind.functions import bounded_broadcast, within_rows


def _join_plan(spark, small, big):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        big.join(small, "k", "left").explain()
    return out.getvalue()


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_within_rows_reads_only_up_to_the_bound(spark):
    df = spark.range(10)
    assert within_rows(df, 10)
    assert not within_rows(df, 9)
    assert within_rows(df.filter(F.lit(False)), 0)


def test_small_side_is_broadcast(spark, no_auto_broadcast):
    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).withColumnRenamed("id", "k").withColumn("label", F.col("k").cast("string"))
    plan = _join_plan(spark, bounded_broadcast(small, 7), big)
    assert "BroadcastHashJoin" in plan


def test_side_over_the_bound_is_shuffle_joined(spark, no_auto_broadcast):
    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    wide = spark.range(50).withColumnRenamed("id", "k").withColumn("label", F.col("k").cast("string"))
    plan = _join_plan(spark, bounded_broadcast(wide, 49), big)
    assert "BroadcastHashJoin" not in plan
    rows = big.join(bounded_broadcast(wide, 49), "k", "left").filter(F.col("label").isNull()).count()
    assert rows == 0


def test_projection_shares_the_check_of_its_table(spark, no_auto_broadcast):
    table = spark.range(5).withColumnRenamed("id", "k").withColumn("label", F.lit("x"))
    big = spark.range(100).withColumn("k", F.col("id") % 5)
    plan = _join_plan(spark, bounded_broadcast(table.select("k"), 5, sized=table), big)
    assert "BroadcastHashJoin" in plan
    plan = _join_plan(spark, bounded_broadcast(table.select("k"), 4, sized=table), big)
    assert "BroadcastHashJoin" not in plan
