"""Repairs of a stored warehouse from what it still holds, without its source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import dimensions as D
from tradewind.plans.load import Batch, utc_now
from tradewind.plans.store import WarehouseStore
from tradewind.settings import DEFAULT_SETTINGS, Settings


def backfill_customers(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rebuild a lost or outdated customer table from the stored orders.

    Each buyer takes the details of their newest stored order, cancelled and deleted ones
    included, unless the stored customer is newer.  Orders that refer to another customer
    than their buyer are pointed back.  Both tables are published by one ledger row, so
    readers see both or neither.  Repeating it changes nothing.

    Returns the known customers with the number of orders that refer to them.
    """
    store = WarehouseStore(spark, root, settings)
    last = store.last_applied()
    _, watermarks, markers = store.read_state(last)
    batch = Batch(store, uuid.uuid4().hex, uuid.uuid4().hex[:12], store.tables_of(last))
    orders = batch.read("fact_order")
    customers = D.customer_versions(orders.withColumnRenamed("source_updated_at", "changed_at"))
    lost = orders.where("buyer_id IS NOT NULL AND customer_id IS DISTINCT FROM buyer_id")
    batch.upsert("dim_customer", customers, "source_updated_at")
    batch.put("fact_order", lost.withColumn("customer_id", F.col("buyer_id")))

    # The next load goes on from where the last one ended.
    batch.publish(
        watermarks, markers, mode="repair", cutoff=last["cutoff"], created_at=utc_now(), status="SUCCEEDED", staged_counts={}, rejected_counts={}
    )
    repaired = store.current()
    counts = repaired.fact_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return repaired.dim_customer.where("customer_id != 0").join(counts, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "latest_province_name",
        "latest_postal_code",
        "source_updated_at",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )
