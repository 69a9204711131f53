"""Extracts: the staged form of each source dataset.

Each extract takes the source mapping (already cut at the batch's cutoff) and
returns one row per source key in its current version.  Soft-deleted rows are
kept; ids are bigint and times zone-less UTC.  Only allow-listed columns leave
the source, so contact details never reach the warehouse beyond the buyer's
resolved name and geography.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import first_nonblank, latest_by, norm_status, ts_lit

Src = Mapping[str, DataFrame]


def current_rows(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Current row per id of a change extract: the latest version; tied rows are copies."""
    return latest_by(df, key, [F.col(version).desc()])


def extract_channels(src: Src) -> DataFrame:
    """Sales channel snapshot: raw code and name, active when not soft-deleted."""
    c = src["sales_channels"]
    return c.select(
        F.col("sales_id").cast("bigint").alias("channel_id"),
        "code",
        "name",
        F.col("deleted_at").isNull().alias("is_active"),
        "deleted_at",
        F.col("updated_at").alias("changed_at"),
    )


def extract_skus(src: Src) -> DataFrame:
    """SKU snapshot with product and category flattened in.

    SKUs whose product is missing or has no category are dropped (inner joins).
    Active needs SKU, product and category active and undeleted; the deletion time
    is the first of SKU, product, category; the change time the latest of the three.
    """
    s = src["skus"].alias("s")
    p = src["products"].filter(F.col("category_id").isNotNull()).alias("p")
    j = s.join(p, F.col("s.products_id") == F.col("p.id"), "inner")
    return j.select(
        F.col("s.id").cast("bigint").alias("sku_id"),
        F.col("s.sku_code"),
        F.col("s.products_id").cast("bigint").alias("product_id"),
        F.col("p.name").alias("product_name"),
        F.col("p.category_id").cast("bigint").alias("category_id"),
        F.col("p.category_name"),
        F.col("s.attribute"),
        F.col("s.size"),
        F.col("s.cost").alias("unit_cost"),
        F.col("s.selling_price"),
        F.col("s.stock_quantity").alias("on_hand_quantity"),
        F.col("s.reserved_quantity"),
        F.col("s.min_stock_level"),
        (
            F.coalesce(F.col("s.is_active") & F.col("p.is_active") & F.col("p.category_is_active"), F.lit(False))
            & F.col("s.deleted_at").isNull()
            & F.col("p.deleted_at").isNull()
            & F.col("p.category_deleted_at").isNull()
        ).alias("is_active"),
        F.coalesce("s.deleted_at", "p.deleted_at", "p.category_deleted_at").alias("deleted_at"),
        F.greatest("s.updated_at", "p.updated_at", "p.category_updated_at").alias("changed_at"),
    )


def extract_promotions(src: Src) -> DataFrame:
    """Promotion snapshot: terms, coupon code, validity window and usage counters."""
    p = src["promotions"]
    return p.select(
        F.col("id").cast("bigint").alias("promotion_id"),
        F.col("name").alias("promotion_name"),
        "code",
        "discount_type",
        "discount_value",
        F.col("min_purchase").alias("min_purchase_amount"),
        F.col("max_discount").alias("max_discount_amount"),
        "usage_limit",
        "usage_count",
        F.col("start_date").alias("start_at"),
        F.col("end_date").alias("end_at"),
        "is_active",
        "created_at",
        "deleted_at",
        F.col("updated_at").alias("changed_at"),
    )


def extract_promotion_categories(src: Src) -> DataFrame:
    """Promotion-to-category membership pairs with their nullable use count."""
    p = src["promotions"]
    e = p.select(F.col("id").cast("bigint").alias("promotion_id"), F.explode("categories").alias("c"))
    return e.select(
        "promotion_id",
        F.col("c.category_id").cast("bigint").alias("category_id"),
        F.col("c.use_count").alias("use_count"),
    )


def return_receipts(src: Src) -> DataFrame:
    """Per order, the first physical return receipt and the latest change of its receipt records.

    A receipt is a request with ``received_at`` and an item with a positive received
    quantity.  Aggregated per order before any join, so orders never fan out.
    """
    r = src["return_requests"]
    items = r.filter(F.col("received_at").isNotNull()).select(
        "orders_id", "received_at", F.col("updated_at").alias("request_updated_at"), F.explode("items").alias("i")
    )
    pairs = items.filter(F.col("i.received_quantity") > 0)
    return pairs.groupBy(F.col("orders_id").cast("bigint").alias("order_id")).agg(
        F.min("received_at").alias("return_received_at"),
        F.max(F.greatest("request_updated_at", "i.updated_at")).alias("receipt_changed_at"),
    )


def extract_orders(src: Src) -> DataFrame:
    """Current order header with resolved buyer name, postal code and province.

    The buyer name is the first non-blank of the undeleted customer's name, the
    recipient and the address name; a deleted address hides only the province.
    The change time is the later of the order's and its return receipts'.
    """
    o = current_rows(src["shop_orders"])
    rr = return_receipts(src)
    j = o.join(rr, o["id"] == rr["order_id"], "left")
    return j.select(
        F.col("id").cast("bigint").alias("order_id"),
        "order_number",
        F.col("order_date").alias("order_at"),
        "status",
        F.col("sales_channels_sales_id").cast("bigint").alias("channel_id"),
        F.col("customer_id").cast("bigint").alias("buyer_id"),
        first_nonblank(
            F.when(F.col("customer_deleted_at").isNull(), F.col("customer_name")), "recipient_name", "address_name"
        ).alias("buyer_name"),
        F.when(F.col("address_deleted_at").isNull(), F.col("province")).alias("province_name"),
        first_nonblank("zip_code", "subdistrict_zip_code").alias("postal_code"),
        "return_received_at",
        F.col("subtotal").alias("subtotal_amount"),
        "discount_amount",
        F.col("shipping_fee").alias("shipping_fee_amount"),
        "tax_amount",
        F.col("total_price").alias("total_amount"),
        "deleted_at",
        F.greatest("updated_at", "receipt_changed_at").alias("changed_at"),
    )


def order_versions(src: Src) -> DataFrame:
    """Current change time per order id (its latest ``updated_at``)."""
    return src["shop_orders"].groupBy(F.col("id").alias("order_id")).agg(F.max("updated_at").alias("order_updated_at"))


def extract_status_history(src: Src) -> DataFrame:
    """Status events of known orders, repeats collapsed.

    The change time is the later of the event and its order's current version, so
    touching an order re-emits its history to incremental loads.  Repeats are dropped after
    the join with the orders, where they already lie together.
    """
    h = src["order_status_history"]
    ov = order_versions(src)
    j = h.join(ov, h["orders_id"] == ov["order_id"], "inner").dropDuplicates(["orders_id", "id"])
    return j.select(
        F.col("id").cast("bigint").alias("event_id"),
        F.col("orders_id").cast("bigint").alias("order_id"),
        "new_status",
        "action",
        "reason",
        F.col("created_at").alias("occurred_at"),
        F.greatest("created_at", "order_updated_at").alias("changed_at"),
    )


def extract_reserves(src: Src) -> DataFrame:
    """Current state of each social-commerce stock reserve; order link optional."""
    r = current_rows(src["facebook_reserves"])
    return r.select(
        F.col("id").cast("bigint").alias("reserve_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        "keyword",
        F.col("skus_id").cast("bigint").alias("sku_id"),
        "quantity",
        "created_at",
        "reserved_until",
        "status",
        "deleted_at",
        F.col("updated_at").alias("changed_at"),
    )


def extract_payments(src: Src) -> DataFrame:
    """Current state of each payment.

    A payment without its own verification time takes the slip check time when the
    slip status is exactly 'complete' after trimming and lower-casing.
    """
    p = current_rows(src["payment_transactions"])
    return p.select(
        F.col("id").cast("bigint").alias("payment_id"),
        F.col("orders_id").cast("bigint").alias("order_id"),
        "amount",
        "status",
        F.col("payment_methods_id").cast("bigint").alias("method_id"),
        "payment_method_name",
        F.col("payment_date").alias("payment_at"),
        F.coalesce(
            F.col("verified_at"), F.when(norm_status("slip_status") == "complete", F.col("slip_checked_at"))
        ).alias("verified_at"),
        "deleted_at",
        F.col("updated_at").alias("changed_at"),
    )


def extract_order_lines(src: Src) -> DataFrame:
    """Current state of each order line with its independently nullable promotion references."""
    d = current_rows(src["order_details"])
    return d.select(
        F.col("id").cast("bigint").alias("line_id"),
        F.col("orders_id").cast("bigint").alias("order_id"),
        F.col("skus_id").cast("bigint").alias("sku_id"),
        "quantity",
        "unit_price",
        F.col("discount").alias("line_discount_amount"),
        F.col("subtotal").alias("line_subtotal_amount"),
        F.col("promotion_id").cast("bigint").alias("promotion_id"),
        F.col("promotion_category_id").cast("bigint").alias("promotion_category_id"),
        "deleted_at",
        F.col("updated_at").alias("changed_at"),
    )


def extract_order_line_ids(src: Src) -> DataFrame:
    """Every (line id, order id) the source still holds: the line-id snapshot."""
    return src["order_details"].select(
        F.col("id").cast("bigint").alias("line_id"), F.col("orders_id").cast("bigint").alias("order_id")
    ).distinct()


def extract_order_ids(src: Src) -> DataFrame:
    """Every order id the source still holds: the order-id snapshot."""
    return src["shop_orders"].select(F.col("id").cast("bigint").alias("order_id")).distinct()


def extract_movements(src: Src) -> DataFrame:
    """Insert-only stock movement ledger, one row per movement id."""
    m = latest_by(src["inventory_movements"], "id", "created_at")
    return m.select(
        F.col("id").cast("bigint").alias("movement_id"),
        F.col("skus_id").cast("bigint").alias("sku_id"),
        F.col("created_at").alias("movement_at"),
        "on_hand_delta",
        "reserved_delta",
        "on_hand_before",
        "on_hand_after",
        "reserved_before",
        "reserved_after",
        "inventory_version",
        F.col("operation").cast("string").alias("operation"),
        "reason",
        F.col("source").cast("string").alias("source_name"),
        "reference_type",
        F.col("reference_id").cast("string").alias("reference_id"),
    )


def extract_channel_stock(src: Src, as_of: datetime | None = None) -> DataFrame:
    """Per-channel stock allocation from each (SKU, channel)'s latest capture at or before ``as_of``.

    Rows of SKUs missing from ``skus`` are dropped; unknown channels stay.  The
    SKU-wide available stock is repeated on each channel row, so it is not additive
    across channels.
    """
    soc = src["sku_on_channel"]
    if as_of is not None:
        soc = soc.filter(F.col("captured_at") <= ts_lit(as_of))
    latest = latest_by(soc, ["skus_id", "sales_channels_sales_id"], [F.col("captured_at").desc()])
    s = src["skus"].select(
        F.col("id").alias("s_id"),
        F.greatest(F.col("stock_quantity") - F.col("reserved_quantity"), F.lit(0)).alias("available_quantity"),
        F.col("updated_at").alias("s_updated_at"),
    )
    j = latest.join(s, latest["skus_id"] == s["s_id"], "inner")
    return j.select(
        F.col("skus_id").cast("bigint").alias("sku_id"),
        F.col("sales_channels_sales_id").cast("bigint").alias("channel_id"),
        "captured_at",
        "allocated_quantity",
        F.col("allocated_reserved").alias("allocated_reserved_quantity"),
        F.col("safety_stock").alias("safety_stock_quantity"),
        "target_quantity",
        "remote_quantity",
        F.col("available_quantity").cast("int").alias("available_quantity"),
        "inventory_dirty",
        (F.col("is_active") & F.col("deleted_at").isNull()).alias("is_active"),
        "deleted_at",
        F.greatest("updated_at", "s_updated_at").alias("changed_at"),
    )
