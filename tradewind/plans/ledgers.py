"""Checks of the shop's own ledgers: stock movements, promotion counters and past loads.

Each job takes ``(spark, source_dir)`` and reads one table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions import business_date, latest_by, ts_lit
from tradewind.settings import DEFAULT_SETTINGS
from tradewind.sources import Source

#: Versions of a SKU's stock whose movements are compared in one task.
VERSIONS_AT_ONCE = 1_000_000


def stock_movement_reconcile(spark: SparkSession, source_dir: str, stretch: int = VERSIONS_AT_ONCE) -> DataFrame:
    """Stock movements that don't start where the SKU's previous movement ended.

    Movements follow each other by inventory version, then id.  One row per break, with
    the gap in stock on hand and in reserved stock.

    A SKU's movements are compared in stretches of that many versions, so that a best
    seller is spread over many tasks.  Each stretch also gets the last movement before it.
    """
    ledger = Source(spark, source_dir).raw("stock_ledger").withColumn("stretch", F.expr(f"inventory_version div {stretch}"))
    end = F.struct("inventory_version", "id", "on_hand_after", "reserved_after")
    ends = ledger.groupBy("skus_id", "stretch").agg(F.max(end).alias("end"))
    following = F.lead("stretch").over(Window.partitionBy("skus_id").orderBy("stretch"))
    carried = ends.withColumn("stretch", following).where("stretch IS NOT NULL").select("skus_id", "stretch", "end.*")
    moves = ledger.dropDuplicates(["id"]).withColumn("carried", F.lit(False))
    both = moves.unionByName(carried.withColumn("carried", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("skus_id", "stretch").orderBy("inventory_version", "id")
    compared = both.withColumn("previous", F.lag(end).over(order)).where("NOT carried AND previous IS NOT NULL")
    gaps = compared.select(
        F.col("id").alias("movement_id"),
        F.col("skus_id").alias("sku_id"),
        "inventory_version",
        F.col("previous.id").alias("previous_movement_id"),
        F.col("previous.inventory_version").alias("previous_version"),
        (F.col("on_hand_before").cast("bigint") - F.col("previous.on_hand_after")).alias("on_hand_gap"),
        (F.col("reserved_before").cast("bigint") - F.col("previous.reserved_after")).alias("reserved_gap"),
    )
    return gaps.where("on_hand_gap <> 0 OR reserved_gap <> 0")


def promotion_usage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each promotion's usage counter moved since its previous capture day.

    A day counts by its last capture.  The change is NULL on a promotion's first day and
    negative where the counter was corrected downwards.
    """
    captures = Source(spark, source_dir).raw("promotion_captures")
    days = captures.withColumn("business_date", business_date("captured_at", DEFAULT_SETTINGS.zone))
    last = latest_by(days, ["promotions_id", "business_date"], [F.col("captured_at").desc(), F.col("usage_count").desc()])
    order = Window.partitionBy("promotions_id").orderBy("business_date")
    return last.select(
        F.col("promotions_id").alias("promotion_id"),
        "business_date",
        "usage_count",
        F.lag("business_date").over(order).alias("previous_date"),
        (F.col("usage_count").cast("bigint") - F.lag("usage_count").over(order)).alias("usage_change"),
    )


def _completed_loads(batches: DataFrame) -> DataFrame:
    """One row per completed load and dataset: counts and the greatest (time, id) staged.

    A load that names no dataset gives one row with dataset NULL.
    """
    done = batches.where("status IN ('SUCCEEDED', 'SUCCEEDED_WITH_REJECTS', 'FAILED') AND completed_at IS NOT NULL")
    named = F.filter("datasets", lambda d: d["dataset"].isNotNull())
    keys = [F.col("id").alias("batch_id"), "status", "cutoff_at", "created_at", "completed_at"]
    rows = done.select(*keys, F.explode_outer(named).alias("d"))
    pair = F.struct(F.col("d.last_changed_at").alias("at"), F.col("d.last_source_id").alias("id"))
    return rows.groupBy("batch_id", "status", "cutoff_at", "created_at", "completed_at", F.col("d.dataset").alias("dataset")).agg(
        F.coalesce(F.sum("d.staged_rows"), F.lit(0)).alias("staged_rows"),
        F.coalesce(F.sum("d.rejected_rows"), F.lit(0)).alias("rejected_rows"),
        F.max(F.when(F.col("d.last_changed_at").isNotNull() & F.col("d.last_source_id").isNotNull(), pair)).alias("reached"),
    )


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every completed load by dataset: rows staged and rejected, watermark before and after.

    A load moves a dataset's watermark only if it succeeded and rejected none of its rows.
    """
    loads = _completed_loads(Source(spark, source_dir).raw("load_batches"))
    moved = F.when((F.col("status") != "FAILED") & (F.col("rejected_rows") == 0), F.col("reached"))
    earlier = Window.partitionBy("dataset").orderBy("created_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.withColumn("moved", moved).withColumn("before", F.max("moved").over(earlier))
    return marks.withColumn("after", F.greatest("before", "moved")).select(
        "batch_id",
        "dataset",
        "status",
        "cutoff_at",
        "completed_at",
        "staged_rows",
        "rejected_rows",
        F.col("before.at").alias("watermark_at_before"),
        F.col("before.id").alias("watermark_id_before"),
        F.col("after.at").alias("watermark_at_after"),
        F.col("after.id").alias("watermark_id_after"),
    )


def staging_retention(spark: SparkSession, source_dir: str, now: datetime | None = None, days: int = 30) -> DataFrame:
    """Staged batches that a cleanup would drop: completed over ``days`` before ``now``.

    The newest successful batch of each dataset stays, however old.  ``now`` is by
    default when the last load completed.
    """
    batches = Source(spark, source_dir).raw("load_batches")
    now = now or batches.agg(F.max("completed_at")).first()[0]
    held = _completed_loads(batches).where("dataset IS NOT NULL AND staged_rows > 0")
    newest = held.where("status <> 'FAILED'").groupBy("dataset").agg(F.max(F.struct("completed_at", "batch_id")).alias("newest"))
    kept = newest.select("dataset", "newest.batch_id")
    expired = held.where(F.col("completed_at") < ts_lit(now and now - timedelta(days=days)))
    return expired.join(kept, ["dataset", "batch_id"], "left_anti").select(
        "batch_id", "dataset", "status", "completed_at", "staged_rows"
    )
