"""Reporting marts over the warehouse.

Each mart is a function of the warehouse tables.  Counts and unit sums are
bigint; money sums are decimal(18,2) and 0, never NULL.  Order revenue is the
order total and product revenue the line subtotal: order totals are never summed
across a join to lines.  Dimension labels are joined after aggregation where the
grain allows, so the large fact side is reduced before it meets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import (
    bounded_broadcast,
    business_date,
    date_key,
    date_of_key,
    latest_by,
    money_sum,
    norm_status,
)
from tradewind.functions.columns import MONEY
from tradewind.plans.warehouse import Warehouse



def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _sum_if(cond: Column, col: str = "total_amount") -> Column:
    return money_sum(F.when(cond, F.col(col)))


def channel_labels(dw: Warehouse) -> DataFrame:
    """Channel code and name per channel key, broadcast while the channel list stays
    within its row bound."""
    labels = dw.dim_channel.select("channel_id", "channel_code", "channel_name")
    return bounded_broadcast(labels, dw.settings.broadcast_max_rows, sized=dw.dim_channel)


def with_channel(df: DataFrame, dw: Warehouse) -> DataFrame:
    return df.join(channel_labels(dw), "channel_id", "left")


def booked_order(o: Column | None = None) -> Column:
    return ~F.col("is_cancelled") & ~F.col("is_deleted")


def booked_lines(dw: Warehouse) -> DataFrame:
    """Undeleted lines of orders neither cancelled nor deleted, with their order's context."""
    o = dw.fact_order.filter(booked_order()).select(
        "order_id", F.col("order_date_key").alias("date_key"), "channel_id", "customer_id", "buyer_id", "province_name"
    )
    lines = dw.fact_order_line.filter(~F.col("is_deleted"))
    return lines.join(o, "order_id", "inner")


def delivered_lines(dw: Warehouse) -> DataFrame:
    """Undeleted lines of undeleted orders with a delivery time (later cancellations stay)."""
    o = dw.fact_order.filter(F.col("delivered_at").isNotNull() & ~F.col("is_deleted")).select(
        "order_id", "delivered_date_key", "channel_id"
    )
    return dw.fact_order_line.filter(~F.col("is_deleted")).join(o, "order_id", "inner")


def channel_catalog(dw: Warehouse) -> DataFrame:
    """One display name per raw, non-blank code among active channels; the latest change wins."""
    c = dw.dim_channel.filter(
        F.col("is_active") & ~F.col("is_deleted") & F.nullif(F.btrim("channel_code"), F.lit("")).isNotNull()
    )
    top = latest_by(c, "channel_code", [F.col("source_updated_at").desc(), F.col("channel_id").desc()])
    return top.select("channel_code", "channel_name")


def sales_daily(dw: Warehouse) -> DataFrame:
    """Per business day and channel: booked and cancelled orders by order date; gross
    delivered orders, estimated delivery times and returns by delivery date.

    Each order contributes one row per role (order date, delivery date) to a single
    aggregation, so the order fact is read once and shuffled once.
    """
    s = dw.settings
    o = dw.fact_order
    live = ~F.col("is_deleted")
    zero_i, zero_m = F.lit(0).cast("bigint"), _zero_money()
    amt = F.col("total_amount").cast(MONEY)
    by_order = F.struct(
        F.col("order_date_key").alias("date_key"),
        F.when(booked_order(), 1).otherwise(0).cast("bigint").alias("b_n"),
        F.when(booked_order(), amt).otherwise(zero_m).alias("b_a"),
        F.when(F.col("is_cancelled") & live, 1).otherwise(0).cast("bigint").alias("c_n"),
        F.when(F.col("is_cancelled") & live, amt).otherwise(zero_m).alias("c_a"),
        zero_i.alias("d_n"),
        zero_m.alias("d_a"),
        zero_i.alias("e_n"),
        zero_i.alias("r_n"),
    )
    by_delivery = F.struct(
        F.col("delivered_date_key").alias("date_key"),
        zero_i.alias("b_n"),
        zero_m.alias("b_a"),
        zero_i.alias("c_n"),
        zero_m.alias("c_a"),
        F.when(live, 1).otherwise(0).cast("bigint").alias("d_n"),
        F.when(live, amt).otherwise(zero_m).alias("d_a"),
        F.when(live & (F.col("delivery_timestamp_source") == s.estimate_source), 1).otherwise(0).cast("bigint").alias("e_n"),
        F.when(live & F.col("return_received_at").isNotNull(), 1).otherwise(0).cast("bigint").alias("r_n"),
    )
    rows = o.select("channel_id", F.inline(F.array(by_order, by_delivery))).filter(F.col("date_key").isNotNull())
    agg = rows.groupBy("date_key", "channel_id").agg(
        F.sum("b_n").alias("booked_order_count"),
        money_sum("b_a").alias("booked_sales_amount"),
        F.sum("c_n").alias("cancelled_order_count"),
        money_sum("c_a").alias("cancelled_sales_amount"),
        F.sum("d_n").alias("delivered_order_count"),
        money_sum("d_a").alias("delivered_sales_amount"),
        F.sum("e_n").alias("delivered_estimated_timestamp_count"),
        F.sum("r_n").alias("returned_order_count"),
    )
    return with_channel(agg, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "booked_order_count",
        "booked_sales_amount",
        "cancelled_order_count",
        "cancelled_sales_amount",
        "delivered_order_count",
        "delivered_sales_amount",
        "delivered_estimated_timestamp_count",
        F.lit(s.delivered_sales_note).alias("delivered_sales_note"),
        "returned_order_count",
    )


def booked_sku_daily(dw: Warehouse) -> DataFrame:
    """Booked lines pre-aggregated per (order date, channel, SKU) before any SKU label join."""
    return booked_lines(dw).groupBy("date_key", "channel_id", "sku_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("gross_line_sales_amount"),
        money_sum("line_discount_amount").alias("line_discount_amount"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )


def _sku_labels(dw: Warehouse, *cols: str) -> DataFrame:
    return dw.dim_sku.select("sku_id", *cols)


def sales_sku_daily(dw: Warehouse) -> DataFrame:
    """Booked product sales per order date, channel and SKU, labelled with the SKU's current values."""
    agg = booked_sku_daily(dw)
    j = agg.join(_sku_labels(dw, "product_id", "sku_code", "product_name", "category_name"), "sku_id", "left")
    return with_channel(j, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "sku_id",
        "product_id",
        "sku_code",
        "product_name",
        "category_name",
        "units_sold",
        "gross_line_sales_amount",
        "line_discount_amount",
        "line_subtotal_amount",
    )


def sales_product_daily(dw: Warehouse) -> DataFrame:
    """Booked product sales per order date, channel and (product id, product name)."""
    agg = booked_sku_daily(dw).join(_sku_labels(dw, "product_id", "product_name"), "sku_id", "left")
    p = agg.groupBy("date_key", "channel_id", "product_id", "product_name").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )
    return with_channel(p, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "product_id",
        "product_name",
        "units_sold",
        "line_subtotal_amount",
    )


def _order_measures(delivered_by_order_date: bool = True) -> list[Column]:
    live = ~F.col("is_deleted")
    return [
        _count_if(booked_order()).alias("booked_order_count"),
        _sum_if(booked_order()).alias("booked_sales_amount"),
        _count_if(F.col("is_cancelled") & live).alias("cancelled_order_count"),
        _sum_if(F.col("is_cancelled") & live).alias("cancelled_sales_amount"),
        _count_if(F.col("delivered_at").isNotNull() & live).alias("delivered_order_count"),
        _sum_if(F.col("delivered_at").isNotNull() & live).alias("delivered_sales_amount"),
    ]


def sales_buyer_daily(dw: Warehouse) -> DataFrame:
    """Per order date, channel and buyer as written on the order, beside the customer's latest details."""
    keys = ["date_key", "channel_id", "buyer_id", "buyer_name", "province_name", "postal_code", "customer_id"]
    o = dw.fact_order.withColumn("date_key", F.col("order_date_key"))
    agg = o.groupBy(*keys).agg(*_order_measures())
    # Guests (key 0) have nothing to look up.  Their lots never match, which spreads them
    # over all tasks of the join.
    guest = F.col("customer_id") == 0
    lot = F.when(guest, 1 + F.pmod(F.xxhash64(*keys), F.lit(10_000))).otherwise(0)
    cust = dw.dim_customer.where("customer_id <> 0").select(
        "customer_id", F.lit(0).cast("bigint").alias("lot"), "customer_name", "latest_province_name", "latest_postal_code"
    )
    j = agg.withColumn("lot", lot).join(cust, ["customer_id", "lot"], "left").withColumn(
        "customer_name", F.when(guest, F.lit(dw.settings.unknown_customer_name)).otherwise(F.col("customer_name"))
    )
    return with_channel(j, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "buyer_id",
        "buyer_name",
        "province_name",
        "postal_code",
        "booked_order_count",
        "booked_sales_amount",
        "cancelled_order_count",
        "cancelled_sales_amount",
        "delivered_order_count",
        "delivered_sales_amount",
        "customer_id",
        "customer_name",
        "latest_province_name",
        "latest_postal_code",
    )


def sales_province_daily(dw: Warehouse) -> DataFrame:
    """Per order date and province: distinct buyers (all orders) and order measures."""
    o = dw.fact_order.filter(F.col("province_name").isNotNull())
    agg = o.groupBy(F.col("order_date_key").alias("date_key"), "province_name").agg(
        F.count_distinct("buyer_id").cast("bigint").alias("distinct_buyer_count"), *_order_measures()
    )
    return agg.select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "province_name",
        "distinct_buyer_count",
        "booked_order_count",
        "booked_sales_amount",
        "cancelled_order_count",
        "cancelled_sales_amount",
        "delivered_order_count",
        "delivered_sales_amount",
    )


def inventory_daily(dw: Warehouse) -> DataFrame:
    """Daily SKU stock snapshots labelled with SKU, product and category."""
    labels = _sku_labels(dw, "sku_code", "product_name", "category_name")
    j = dw.fact_inventory_daily.join(labels, "sku_id", "left")
    return j.select(
        "date_key",
        "business_date",
        "sku_id",
        "sku_code",
        "product_name",
        "category_name",
        "captured_at",
        "on_hand_quantity",
        "reserved_quantity",
        "available_quantity",
        "min_stock_level",
        "is_low_stock",
    )


def channel_inventory_daily(dw: Warehouse) -> DataFrame:
    """Daily per-channel stock snapshots with labels and the marketplace variance from target."""
    labels = _sku_labels(dw, "sku_code", "product_name")
    j = with_channel(dw.fact_channel_inventory_daily.join(labels, "sku_id", "left"), dw)
    return j.select(
        "date_key",
        "business_date",
        "sku_id",
        "sku_code",
        "product_name",
        "channel_id",
        "channel_code",
        "channel_name",
        "captured_at",
        "allocated_quantity",
        "allocated_reserved_quantity",
        "safety_stock_quantity",
        "target_quantity",
        "remote_quantity",
        "available_quantity",
        (F.col("remote_quantity") - F.col("target_quantity")).alias("remote_target_variance"),
        "inventory_dirty",
        "is_active",
    )


def delivered_sku_rollup(dw: Warehouse) -> DataFrame:
    """Delivered lines pre-aggregated per (delivery date, channel code, SKU)."""
    agg = delivered_lines(dw).groupBy("delivered_date_key", "channel_id", "sku_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )
    return with_channel(agg, dw).withColumn("business_date", date_of_key("delivered_date_key"))


def delivered_product_category_daily(dw: Warehouse) -> DataFrame:
    """Gross delivered product sales per delivery date, raw channel code, current category and product."""
    labels = _sku_labels(dw, "category_id", "category_name", "product_id", "product_name")
    j = delivered_sku_rollup(dw).join(labels, "sku_id", "left")
    g = j.groupBy("business_date", "channel_code", "category_id", "category_name", "product_id", "product_name").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )
    return g.select(
        "business_date",
        "channel_code",
        "category_id",
        F.coalesce("category_name", F.lit(dw.settings.unknown_category_label)).alias("category_name"),
        "product_id",
        "product_name",
        "units_sold",
        "line_subtotal_amount",
    )


def delivered_sku_daily(dw: Warehouse) -> DataFrame:
    """Gross delivered sales per delivery date, raw channel code, product and SKU."""
    labels = _sku_labels(dw, "product_id", "product_name", "sku_code", "attribute_value", "size_value")
    j = delivered_sku_rollup(dw).join(labels, "sku_id", "left")
    keys = ["business_date", "channel_code", "product_id", "product_name", "sku_id", "sku_code", "attribute_value", "size_value"]
    return j.groupBy(*keys).agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    ).select(*keys, "units_sold", "line_subtotal_amount")


def social_order_status(dw: Warehouse) -> DataFrame:
    """Every social order fact row, deleted ones included."""
    return dw.fact_social_order.select(
        "order_id",
        "cf_at",
        "payment_due_at",
        "required_amount",
        "confirmed_paid_amount",
        "paid_in_full_at",
        "is_cod",
        "is_cancelled",
        "is_deleted",
        "is_data_complete",
        "snapshot_as_of",
    )


def order_cohort_daily(dw: Warehouse) -> DataFrame:
    """Per order-date cohort and channel: all, booked, cancelled, net delivered, undelivered, returned."""
    o = dw.fact_order.filter(~F.col("is_deleted"))
    nc = ~F.col("is_cancelled")
    dlv = nc & F.col("delivered_at").isNotNull()
    agg = o.groupBy(F.col("order_date_key").alias("date_key"), "channel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count_all"),
        _count_if(nc).alias("booked_order_count"),
        _sum_if(nc).alias("booked_sales_amount"),
        _count_if(~nc).alias("cancelled_order_count"),
        _sum_if(~nc).alias("cancelled_sales_amount"),
        _count_if(dlv).alias("delivered_order_count"),
        _sum_if(dlv).alias("delivered_sales_amount"),
        _count_if(nc & F.col("delivered_at").isNull()).alias("undelivered_order_count"),
        _count_if(dlv & F.col("return_received_at").isNotNull()).alias("returned_order_count"),
    )
    return with_channel(agg, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "order_count_all",
        "booked_order_count",
        "booked_sales_amount",
        "cancelled_order_count",
        "cancelled_sales_amount",
        "delivered_order_count",
        "delivered_sales_amount",
        "undelivered_order_count",
        "returned_order_count",
    )


def delivered_net_daily(dw: Warehouse) -> DataFrame:
    """Net delivered sales per delivery date and channel: later-cancelled orders excluded."""
    o = dw.fact_order.filter(F.col("delivered_at").isNotNull() & booked_order())
    agg = o.groupBy(F.col("delivered_date_key").alias("date_key"), "channel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_order_count"),
        money_sum("total_amount").alias("delivered_sales_amount"),
        _count_if(F.col("delivery_timestamp_source") == dw.settings.estimate_source).alias(
            "delivered_estimated_timestamp_count"
        ),
    )
    return with_channel(agg, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "delivered_order_count",
        "delivered_sales_amount",
        "delivered_estimated_timestamp_count",
    )


def customer_profile(dw: Warehouse) -> DataFrame:
    """Per known customer with a booked order: first and last dates, lifetime orders and
    sales, first channel and the sorted distinct channels used.

    One aggregation per customer that combines map-side; channel sets are bounded by
    the fixed channel list.
    """
    o = with_channel(dw.fact_order.filter(booked_order() & (F.col("customer_id") != 0)), dw)
    agg = o.groupBy("customer_id").agg(
        F.min("order_date_key").alias("__first"),
        F.max("order_date_key").alias("__last"),
        F.count(F.lit(1)).cast("bigint").alias("lifetime_order_count"),
        money_sum("total_amount").alias("lifetime_sales_amount"),
        F.min_by("channel_code", F.struct("order_at", "order_id")).alias("first_channel_code"),
        F.array_sort(F.collect_set("channel_code")).alias("__codes"),
    )
    cust = dw.dim_customer.select("customer_id", "customer_name", "latest_province_name", "latest_postal_code")
    j = agg.join(cust, "customer_id", "left")
    return j.select(
        "customer_id",
        "customer_name",
        "latest_province_name",
        "latest_postal_code",
        date_of_key("__first").alias("first_order_date"),
        date_of_key("__last").alias("last_order_date"),
        "lifetime_order_count",
        "lifetime_sales_amount",
        "first_channel_code",
        F.when(F.size("__codes") > 0, F.col("__codes")).alias("channel_codes"),
    )


def customer_purchase_line(dw: Warehouse) -> DataFrame:
    """Every live line of a live order with order, buyer, channel and current SKU context."""
    o = dw.fact_order.filter(~F.col("is_deleted")).select(
        "order_id",
        "order_number",
        "order_at",
        F.col("order_date_key").alias("date_key"),
        "channel_id",
        "customer_id",
        "buyer_id",
        "province_name",
        "is_cancelled",
        "delivered_date_key",
    )
    lines = dw.fact_order_line.filter(~F.col("is_deleted"))
    j = lines.join(o, "order_id", "inner")
    labels = _sku_labels(
        dw, "sku_code", "product_id", "product_name", "category_id", "category_name", "attribute_value", "size_value"
    )
    j = with_channel(j.join(labels, "sku_id", "left"), dw)
    return j.select(
        "line_id",
        "order_id",
        "order_number",
        "order_at",
        "date_key",
        "channel_id",
        "channel_code",
        "customer_id",
        "buyer_id",
        "province_name",
        "sku_id",
        "sku_code",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "attribute_value",
        "size_value",
        "quantity",
        "unit_price",
        "line_discount_amount",
        "line_subtotal_amount",
        "is_cancelled",
        "delivered_date_key",
        F.col("delivered_date_key").isNotNull().alias("is_delivered"),
    )


def _booked_products(dw: Warehouse) -> DataFrame:
    return booked_lines(dw).join(_sku_labels(dw, "product_id", "product_name"), "sku_id", "left")


def product_customer_daily(dw: Warehouse) -> DataFrame:
    """Booked product sales per order date, channel, product, customer and order province."""
    keys = ["date_key", "channel_id", "product_id", "customer_id", "province_name"]
    agg = _booked_products(dw).groupBy(*keys).agg(
        F.max("product_name").alias("product_name"),
        F.max("buyer_id").alias("buyer_id"),
        F.count_distinct("order_id").cast("bigint").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )
    return with_channel(agg, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "product_id",
        "product_name",
        "customer_id",
        "buyer_id",
        "province_name",
        "order_count",
        "units_sold",
        "line_subtotal_amount",
    )


def product_pair_daily(dw: Warehouse) -> DataFrame:
    """Co-purchase counts per order date and channel and product pair (a < b).

    Lines are first reduced to distinct products per order.  An order's products are then
    listed in one row and paired there, so a pair counts once per order.
    """
    op = (
        _booked_products(dw)
        .filter(F.col("product_id").isNotNull())
        .groupBy("order_id", "date_key", "channel_id", "product_id")
        .agg(F.max("product_name").alias("product_name"))
    )
    basket = F.sort_array(F.collect_list(F.struct("product_id", "product_name")))
    orders = op.groupBy("order_id", "date_key", "channel_id").agg(basket.alias("basket")).where(F.size("basket") > 1)
    first = orders.select("date_key", "channel_id", "basket", F.posexplode("basket").alias("place", "a"))
    pairs = first.select("date_key", "channel_id", "a", F.explode(F.expr("slice(basket, place + 2, size(basket))")).alias("b")).select(
        "date_key",
        "channel_id",
        F.col("a.product_id").alias("a_id"),
        F.col("a.product_name").alias("a_name"),
        F.col("b.product_id").alias("b_id"),
        F.col("b.product_name").alias("b_name"),
    )
    agg = pairs.groupBy("date_key", "channel_id", "a_id", "b_id").agg(
        F.max("a_name").alias("product_a_name"),
        F.max("b_name").alias("product_b_name"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )
    return with_channel(agg, dw).select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        F.col("a_id").alias("product_a_id"),
        "product_a_name",
        F.col("b_id").alias("product_b_id"),
        "product_b_name",
        "order_count",
    )


def product_stock_latest(dw: Warehouse) -> DataFrame:
    """Each live SKU's own latest stock snapshot rolled up to its product.

    The newest snapshot date over all SKUs is a one-row aggregate joined back as a
    broadcast scalar, not an unpartitioned window.
    """
    inv = dw.fact_inventory_daily
    latest = latest_by(inv, "sku_id", [F.col("date_key").desc()])
    global_latest = F.broadcast(latest.agg(F.max("date_key").alias("__global")).withColumn("__one", F.lit(1)))
    skus = dw.dim_sku.filter(~F.col("is_deleted") & F.col("product_id").isNotNull()).select(
        "sku_id", "product_id", "product_name"
    )
    j = latest.join(skus, "sku_id", "inner").withColumn("__one", F.lit(1)).join(global_latest, "__one", "inner")
    return j.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count(F.lit(1)).cast("bigint").alias("sku_count"),
        _count_if(F.col("available_quantity") == 0).alias("out_of_stock_sku_count"),
        _count_if(F.col("date_key") < F.col("__global")).alias("stale_sku_count"),
        F.sum("on_hand_quantity").cast("bigint").alias("on_hand_quantity"),
        F.sum("reserved_quantity").cast("bigint").alias("reserved_quantity"),
        F.sum("available_quantity").cast("bigint").alias("available_quantity"),
        F.min("date_key").alias("oldest_snapshot_date_key"),
        F.max("date_key").alias("snapshot_date_key"),
        F.min("captured_at").alias("oldest_captured_at"),
        F.max("captured_at").alias("captured_at"),
    )


def _event_times(dw: Warehouse) -> DataFrame:
    s = dw.settings
    st = norm_status("new_status")
    return dw.fact_status_event.groupBy("order_id").agg(
        F.min(F.when(st.isin(*s.in_transit_statuses), F.col("occurred_at"))).alias("shipped_at"),
        F.max(F.when(st.isin(*s.cancel_event_statuses), F.col("occurred_at"))).alias("cancelled_at"),
    )


def order_operational_detail(dw: Warehouse) -> DataFrame:
    """Per live order: fulfilment stage, shipping and cancellation times, delivery and return."""
    s = dw.settings
    o = dw.fact_order.filter(~F.col("is_deleted"))
    j = with_channel(o.join(_event_times(dw), "order_id", "left"), dw)
    st = norm_status("current_status")
    stage = (
        F.when(F.col("is_cancelled"), "CANCELLED")
        .when(st.isin(*s.return_statuses), "RETURN")
        .when(F.col("delivered_date_key").isNotNull(), "DELIVERED")
        .when(st.isin(*s.in_transit_statuses), "IN_TRANSIT")
        .when(st.isin(*s.awaiting_statuses), "AWAITING_SHIPMENT")
        .otherwise("OPEN")
    )
    return j.select(
        "order_id",
        "order_number",
        "order_at",
        F.col("order_date_key").alias("date_key"),
        "channel_id",
        "channel_code",
        "customer_id",
        "buyer_id",
        "province_name",
        "current_status",
        "is_cancelled",
        stage.alias("fulfillment_stage"),
        "total_amount",
        "shipped_at",
        "delivered_at",
        "delivered_date_key",
        "delivery_timestamp_source",
        "cancelled_at",
        "return_received_at",
    )


def order_cancellation(dw: Warehouse) -> DataFrame:
    """Per cancelled live order: time, action and reason of its last cancel event."""
    s = dw.settings
    ev = dw.fact_status_event.filter(norm_status("new_status").isin(*s.cancel_event_statuses))
    last = latest_by(ev, "order_id", [F.col("occurred_at").desc(), F.col("event_id").desc()]).select(
        "order_id",
        F.col("occurred_at").alias("cancelled_at"),
        F.col("action").alias("cancel_action"),
        F.col("reason").alias("cancel_reason"),
    )
    o = dw.fact_order.filter(F.col("is_cancelled") & ~F.col("is_deleted"))
    j = with_channel(o.join(last, "order_id", "left"), dw)
    return j.select(
        "order_id",
        "order_number",
        "order_at",
        business_date("order_at", s.zone).alias("business_date"),
        "channel_code",
        "channel_name",
        "customer_id",
        "buyer_id",
        "total_amount",
        "cancelled_at",
        "cancel_action",
        "cancel_reason",
    )


def social_order_action(dw: Warehouse) -> DataFrame:
    """Action list for live social orders: amount owed, follow-up eligibility, main product, live lines."""
    so = dw.fact_social_order.filter(~F.col("is_deleted"))
    o = dw.fact_order.filter(~F.col("is_deleted")).select("order_id", "order_number", "customer_id", "buyer_id", "channel_id")
    lines = dw.fact_order_line.filter(~F.col("is_deleted")).join(so.select("order_id"), "order_id", "left_semi")
    main = F.max_by("sku_id", F.struct("line_subtotal_amount", -F.col("line_id")))
    top = lines.groupBy("order_id").agg(main.alias("sku_id"), F.count("*").alias("line_count"))
    top = top.join(_sku_labels(dw, "product_id", "product_name"), "sku_id", "left").select(
        "order_id",
        F.col("product_id").alias("primary_product_id"),
        F.col("product_name").alias("primary_product_name"),
        "line_count",
    )
    j = with_channel(so.join(o, "order_id", "inner").join(top, "order_id", "left"), dw)
    outstanding = F.greatest(F.col("required_amount") - F.col("confirmed_paid_amount"), _zero_money()).cast(MONEY)
    return j.select(
        "order_id",
        "order_number",
        "customer_id",
        "buyer_id",
        "channel_code",
        "cf_at",
        "payment_due_at",
        "required_amount",
        "confirmed_paid_amount",
        outstanding.alias("outstanding_amount"),
        "paid_in_full_at",
        "is_cod",
        "is_cancelled",
        "is_data_complete",
        (F.col("is_data_complete") & ~F.col("is_cod")).alias("is_eligible"),
        "primary_product_id",
        "primary_product_name",
        "line_count",
    )


def order_payment_method(dw: Warehouse) -> DataFrame:
    """Per live order and payment method: confirmed count, amount and first verification."""
    p = dw.fact_payment.filter(~F.col("is_deleted"))
    o = dw.fact_order.filter(~F.col("is_deleted")).select("order_id", "customer_id")
    j = p.join(o, "order_id", "inner")
    conf = (norm_status("current_status") == "completed") & (F.col("amount") > 0)
    agg = j.groupBy("order_id", "customer_id", "method_id").agg(
        F.max("payment_method_name").alias("__name"),
        _count_if(conf).alias("confirmed_transaction_count"),
        _sum_if(conf, "amount").alias("confirmed_paid_amount"),
        F.min(F.when(conf, F.col("verified_at"))).alias("first_verified_at"),
    )
    return agg.select(
        "order_id",
        "customer_id",
        "method_id",
        F.coalesce("__name", F.lit(dw.settings.unknown_method_label)).alias("payment_method_name"),
        "confirmed_transaction_count",
        "confirmed_paid_amount",
        "first_verified_at",
    )


def social_order_reserve(dw: Warehouse) -> DataFrame:
    """Every live social stock reserve with SKU and product labels where the SKU is known."""
    r = dw.fact_reserve.filter(~F.col("is_deleted"))
    j = r.join(_sku_labels(dw, "sku_code", "product_id", "product_name"), "sku_id", "left")
    return j.select(
        "reserve_id",
        "order_id",
        "keyword",
        "quantity",
        F.col("status").alias("reserve_status"),
        "created_at",
        "reserved_until",
        "sku_id",
        "sku_code",
        "product_id",
        "product_name",
    )


def promotion_terms(dw: Warehouse) -> DataFrame:
    """Current promotion terms and usage with the first and last capture day; no coupon code."""
    snaps = dw.fact_promotion_daily.groupBy("promotion_id").agg(
        F.min("snapshot_date_key").alias("__first"), F.max("snapshot_date_key").alias("__last")
    )
    j = dw.dim_promotion.join(snaps, "promotion_id", "left")
    return j.select(
        "promotion_id",
        "promotion_name",
        "discount_type",
        "discount_value",
        "min_purchase_amount",
        "max_discount_amount",
        "usage_limit",
        "usage_count",
        "start_at",
        "end_at",
        "is_active",
        "is_deleted",
        "source_updated_at",
        date_of_key("__first").alias("first_snapshot_date"),
        date_of_key("__last").alias("last_snapshot_date"),
    )


def sales_promotion_daily(dw: Warehouse) -> DataFrame:
    """Booked sales of promoted lines per order date, channel and promotion id; unknown ids kept."""
    lines = booked_lines(dw).filter(F.col("promotion_id").isNotNull())
    agg = lines.groupBy("date_key", "channel_id", "promotion_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("booked_order_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("line_discount_amount").alias("line_discount_amount"),
        money_sum("line_subtotal_amount").alias("line_subtotal_amount"),
    )
    names = dw.dim_promotion.select("promotion_id", "promotion_name")
    j = with_channel(agg.join(names, "promotion_id", "left"), dw)
    return j.select(
        "date_key",
        date_of_key("date_key").alias("business_date"),
        "channel_id",
        "channel_code",
        "channel_name",
        "promotion_id",
        "promotion_name",
        "booked_order_count",
        "units_sold",
        "line_discount_amount",
        "line_subtotal_amount",
    )
