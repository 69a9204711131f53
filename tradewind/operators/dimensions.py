"""Dimensions: channel, SKU, promotion, customer and calendar, plus their merges.

Surrogate keys are the source ids (one source system per warehouse); key 0 is
the unknown member of channel, SKU and customer.  Dimensions are type 1: a
guarded upsert overwrites a member when the incoming version is equal or newer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import business_date, date_key, latest_by_agg, ts_lit, upsert
from tradewind.settings import DEFAULT_SETTINGS, Settings


def _unknown_row(spark: SparkSession, like: DataFrame, values: dict) -> DataFrame:
    """One row with the schema of ``like``: given values, NULL elsewhere."""
    cols = []
    for f in like.schema.fields:
        v = values.get(f.name)
        cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    return spark.range(1).select(*cols)


def channel_dimension(channels: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Channel members from the staged channel snapshot, plus the unknown channel 0."""
    dim = channels.select(
        "channel_id",
        F.col("code").alias("channel_code"),
        F.col("name").alias("channel_name"),
        F.col("deleted_at").isNull().alias("is_active"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("changed_at").alias("source_updated_at"),
    )
    unknown = _unknown_row(
        channels.sparkSession,
        dim,
        {
            "channel_id": 0,
            "channel_code": settings.unknown_channel_code,
            "channel_name": settings.unknown_channel_name,
            "is_active": False,
            "is_deleted": False,
            "source_updated_at": settings.unknown_version,
        },
    )
    return dim.unionByName(unknown)


def sku_dimension(skus: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """SKU members with product and category flattened in, plus the unknown SKU 0."""
    dim = skus.select(
        "sku_id",
        "sku_code",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        F.col("attribute").alias("attribute_value"),
        F.col("size").alias("size_value"),
        "unit_cost",
        "selling_price",
        "min_stock_level",
        "is_active",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("changed_at").alias("source_updated_at"),
    )
    unknown = _unknown_row(
        skus.sparkSession,
        dim,
        {
            "sku_id": 0,
            "sku_code": settings.unknown_sku_code,
            "product_name": settings.unknown_sku_name,
            "min_stock_level": 0,
            "is_active": False,
            "is_deleted": False,
            "source_updated_at": settings.unknown_version,
        },
    )
    return dim.unionByName(unknown)


def promotion_dimension(promotions: DataFrame) -> DataFrame:
    """Promotion members with current terms and counters; deleted ones flagged, no unknown member."""
    return promotions.select(
        "promotion_id",
        "promotion_name",
        "code",
        "discount_type",
        "discount_value",
        "min_purchase_amount",
        "max_discount_amount",
        "usage_limit",
        "usage_count",
        "start_at",
        "end_at",
        "created_at",
        "is_active",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("changed_at").alias("source_updated_at"),
    )


def customer_versions(orders: DataFrame) -> DataFrame:
    """Per known buyer, name and geography of their order with the greatest (change time, order id).

    Cancelled and deleted orders count; NULL values are taken as they are.  The
    aggregate combines map-side, so a heavy buyer does not land in one task.
    """
    cand = orders.filter(F.col("buyer_id").isNotNull()).select(
        F.col("buyer_id").alias("customer_id"),
        F.col("buyer_name").alias("customer_name"),
        F.col("province_name").alias("latest_province_name"),
        F.col("postal_code").alias("latest_postal_code"),
        F.col("changed_at").alias("source_updated_at"),
        "order_id",
    )
    return latest_by_agg(cand, "customer_id", ["source_updated_at", "order_id"]).drop("order_id")


def customer_dimension(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Customer members from staged orders, plus the unknown customer 0 for guests."""
    dim = customer_versions(orders)
    unknown = _unknown_row(
        orders.sparkSession,
        dim,
        {"customer_id": 0, "customer_name": settings.unknown_customer_name, "source_updated_at": settings.unknown_version},
    )
    return dim.unionByName(unknown)


def merge_dimension(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Guarded type-1 upsert of a dimension on ``source_updated_at``."""
    return upsert(current, incoming, key, "source_updated_at")


def merge_customers(current: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Upsert customers from the latest staged order of each buyer; NULLs overwrite."""
    return upsert(current, customer_versions(staged_orders), "customer_id", "source_updated_at")


def calendar_dimension(
    spark: SparkSession,
    observed_dates: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Date dimension: the fixed calendar range plus any observed business date outside it.

    ``observed_dates`` has one column ``d`` of dates (order and delivery business
    dates).  ISO week, Monday week start and ISO weekday follow ISO 8601.
    """
    fixed = spark.range(1).select(
        F.explode(F.sequence(F.lit(settings.calendar_start), F.lit(settings.calendar_end), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    dates = fixed
    if observed_dates is not None:
        extra = observed_dates.select("d").filter(
            F.col("d").isNotNull()
            & ((F.col("d") < F.lit(settings.calendar_start)) | (F.col("d") > F.lit(settings.calendar_end)))
        )
        dates = fixed.unionByName(extra).distinct()
    small = T.ShortType()
    iso_dow = (F.weekday("d") + 1)
    return dates.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("calendar_date"),
        F.year("d").cast(small).alias("calendar_year"),
        F.quarter("d").cast(small).alias("calendar_quarter"),
        F.month("d").cast(small).alias("calendar_month"),
        F.date_format("d", "MMMM").alias("month_name"),
        F.weekofyear("d").cast(small).alias("week_of_year"),
        F.date_trunc("week", "d").cast("date").alias("week_start_date"),
        F.dayofmonth("d").cast(small).alias("day_of_month"),
        iso_dow.cast(small).alias("iso_day_of_week"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def with_business_date(df: DataFrame, ts: str, prefix: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``<prefix>business_date`` and ``<prefix>date_key`` for instant column ``ts``."""
    d = business_date(ts, settings.zone)
    return df.withColumn(f"{prefix}business_date", d).withColumn(f"{prefix}date_key", date_key(d))


def promotion_category_bridge(pairs: DataFrame, promotions: DataFrame) -> DataFrame:
    """Bridge built from one admitted pair snapshot on an empty bridge: every listed pair is current."""
    known = promotions.select(F.col("promotion_id").alias("__pid")).distinct()
    j = pairs.join(known, pairs["promotion_id"] == known["__pid"], "left")
    return j.select(
        "promotion_id",
        "category_id",
        "use_count",
        F.lit(True).alias("is_current"),
        F.col("__pid").isNotNull().alias("promotion_known"),
    )


def sync_promotion_categories(current: DataFrame, pairs: DataFrame, promotions: DataFrame) -> DataFrame:
    """Apply an admitted pair snapshot to a stored bridge.

    Listed pairs become current with the new use count; stored pairs missing from
    the snapshot stay with their last use count but are no longer current.  An
    empty snapshot therefore clears every pair.  ``promotion_known`` is kept once
    true and otherwise re-resolved against the promotion dimension.
    """
    new = promotion_category_bridge(pairs, promotions).alias("n")
    cur = current.alias("c")
    j = cur.join(new, ["promotion_id", "category_id"], "full_outer")
    return j.select(
        "promotion_id",
        "category_id",
        F.when(F.col("n.is_current").isNotNull(), F.col("n.use_count")).otherwise(F.col("c.use_count")).alias("use_count"),
        F.col("n.is_current").isNotNull().alias("is_current"),
        (F.coalesce(F.col("c.promotion_known"), F.lit(False)) | F.coalesce(F.col("n.promotion_known"), F.lit(False))).alias(
            "promotion_known"
        ),
    )


def resolve_late_promotions(df: DataFrame, promotions: DataFrame, id_col: str = "promotion_id") -> DataFrame:
    """Mark promotion references known once the promotion has arrived in the dimension."""
    known = promotions.select(F.col("promotion_id").alias("__pid")).distinct()
    j = df.join(known, df[id_col] == known["__pid"], "left")
    return j.withColumn(
        "promotion_known", F.coalesce(F.col("promotion_known"), F.lit(False)) | F.col("__pid").isNotNull()
    ).drop("__pid")
