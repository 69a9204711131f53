"""Facts: orders, lines, reserves, payments, status events, stock ledger and daily snapshots.

Builders turn staged extracts into fact rows; ``merge_*`` functions fold a new
batch into stored state with the warehouse's replay-safe rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import (
    bounded_broadcast,
    business_date,
    date_key,
    latest_by,
    norm_code,
    norm_status,
    ts_lit,
    upsert,
)
from tradewind.settings import DEFAULT_SETTINGS, Settings

ORDER_FACT_COLUMNS = [
    "order_id", "order_number", "order_at", "order_date_key", "channel_id", "customer_id", "buyer_id",
    "buyer_name", "province_name", "postal_code", "current_status", "is_cancelled", "is_deleted",
    "delivered_at", "delivered_date_key", "delivery_timestamp_source", "return_received_at",
    "subtotal_amount", "discount_amount", "shipping_fee_amount", "tax_amount", "total_amount",
    "source_updated_at",
]

#: Columns that orders stored long ago may lack, with the value those orders then get.
NEWER_ORDER_COLUMNS = {"customer_id": 0, "buyer_name": None, "province_name": None, "postal_code": None, "return_received_at": None}


def _key_of(ts, settings: Settings):
    return date_key(business_date(ts, settings.zone))


def channel_flags(channel_dim: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per channel id: its normalised code and whether it is the point-of-sale or a social channel.

    The channel dimension is one row per channel, so it is broadcast while it stays
    within ``settings.broadcast_max_rows``.
    """
    code = norm_code("channel_code")
    flags = channel_dim.select(
        F.col("channel_id").alias("__ch_id"),
        code.isin(*settings.pos_codes).alias("__is_pos"),
        code.isin(*settings.social_codes).alias("__is_social"),
    )
    return bounded_broadcast(flags, settings.broadcast_max_rows, sized=channel_dim)


def history_delivery_candidates(history: DataFrame) -> DataFrame:
    """Per order, the earliest 'delivered' event and the earliest 'completed' event.

    Aggregated before it meets the orders, so an order's events never fan out.
    """
    s = norm_status("new_status")
    return history.groupBy("order_id").agg(
        F.min(F.when(s == "delivered", F.col("occurred_at"))).alias("__h_delivered"),
        F.min(F.when(s == "completed", F.col("occurred_at"))).alias("__h_completed"),
    )


def _history_delivery(is_pos):
    return F.least(F.col("__h_delivered"), F.when(is_pos, F.col("__h_completed")))


def build_order_fact(
    orders: DataFrame,
    history: DataFrame,
    channel_dim: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Order fact rows from staged orders and status events.

    Delivery: the earliest 'delivered' event, or 'completed' on the point of sale
    (labelled HISTORY); else the change time of a 'delivered' order, or the order
    time of a completed point-of-sale order (labelled as estimates).  Unknown or
    missing channels and guests get key 0.
    """
    flags = channel_flags(channel_dim, settings)
    cand = history_delivery_candidates(history)
    o = orders.join(flags, orders["channel_id"] == flags["__ch_id"], "left").join(cand, "order_id", "left")
    is_pos = F.coalesce(F.col("__is_pos"), F.lit(False))
    status = norm_status("status")
    hist_at = _history_delivery(is_pos)
    estimate_at = F.when(status == "delivered", F.col("changed_at")).when(is_pos & (status == "completed"), F.col("order_at"))
    delivered_at = F.coalesce(hist_at, estimate_at)
    source = F.when(hist_at.isNotNull(), F.lit(settings.history_source)).when(
        estimate_at.isNotNull(), F.lit(settings.estimate_source)
    )
    return o.select(
        "order_id",
        "order_number",
        "order_at",
        _key_of("order_at", settings).alias("order_date_key"),
        F.when(F.col("__ch_id").isNotNull(), F.col("channel_id")).otherwise(F.lit(0).cast("bigint")).alias("channel_id"),
        F.coalesce(F.col("buyer_id"), F.lit(0).cast("bigint")).alias("customer_id"),
        "buyer_id",
        "buyer_name",
        "province_name",
        "postal_code",
        F.col("status").alias("current_status"),
        (status == "cancelled").alias("is_cancelled"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        delivered_at.alias("delivered_at"),
        _key_of(delivered_at, settings).alias("delivered_date_key"),
        source.alias("delivery_timestamp_source"),
        "return_received_at",
        "subtotal_amount",
        "discount_amount",
        "shipping_fee_amount",
        "tax_amount",
        "total_amount",
        F.col("changed_at").alias("source_updated_at"),
    )


def merge_orders(current: DataFrame, incoming: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fold new order fact rows into stored ones.

    Per order the newest version holds, an incoming one also at equal age.  When it
    replaces a stored row, evidence is not lost: the earliest known delivery and return
    count, and delivery stays labelled as seen in the history once it was.
    """
    versions = current.select(*ORDER_FACT_COLUMNS, F.lit(0).alias("arrival")).unionByName(
        incoming.select(*ORDER_FACT_COLUMNS, F.lit(1).alias("arrival"))
    )
    # The newest version last; a stale incoming row sorts first and is then left out.
    rows = versions.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("source_updated_at", "arrival", F.struct(*ORDER_FACT_COLUMNS).alias("row")))).alias("v")
    )
    newest, other = F.element_at("v", -1), F.col("v")[0]["row"]
    row = newest["row"]
    evidence = newest["arrival"] == 1  # else the stored row stays as it is
    delivered = F.when(evidence, F.least(row["delivered_at"], other["delivered_at"])).otherwise(row["delivered_at"])
    seen = F.lit(settings.history_source)
    label = F.when(
        evidence & ((row["delivery_timestamp_source"] == seen) | (other["delivery_timestamp_source"] == seen)), seen
    ).otherwise(F.when(evidence, F.coalesce(other["delivery_timestamp_source"], row["delivery_timestamp_source"])).otherwise(row["delivery_timestamp_source"]))
    merged = {
        "delivered_at": delivered,
        "delivered_date_key": _key_of(delivered, settings),
        "delivery_timestamp_source": label,
        "return_received_at": F.when(evidence, F.least(row["return_received_at"], other["return_received_at"])).otherwise(
            row["return_received_at"]
        ),
    }
    return rows.select(*[merged.get(c, row[c]).alias(c) for c in ORDER_FACT_COLUMNS])


def apply_late_receipts(fact_order: DataFrame, receipts: DataFrame) -> DataFrame:
    """Give stored orders the return receipts that arrived after them; the earliest counts."""
    late = receipts.select("order_id", F.col("return_received_at").alias("__received_at"))
    first = F.least("return_received_at", "__received_at")
    return fact_order.join(late, "order_id", "left").withColumn("return_received_at", first).select(*ORDER_FACT_COLUMNS)


def apply_late_delivery(
    fact_order: DataFrame, history: DataFrame, channel_dim: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply staged delivery events to stored orders, whether or not the order was in the batch.

    The earlier time is kept and the label becomes HISTORY; no version guard applies.
    """
    flags = channel_flags(channel_dim, settings)
    cand = history_delivery_candidates(history)
    f = fact_order.join(flags, fact_order["channel_id"] == flags["__ch_id"], "left").join(cand, "order_id", "left")
    h = _history_delivery(F.coalesce(F.col("__is_pos"), F.lit(False)))
    new_at = F.when(h.isNull(), F.col("delivered_at")).when(F.col("delivered_at").isNull(), h).otherwise(
        F.least(F.col("delivered_at"), h)
    )
    out = f.withColumns(
        {
            "delivered_date_key": F.when(h.isNull(), F.col("delivered_date_key")).otherwise(_key_of(new_at, settings)),
            "delivery_timestamp_source": F.when(h.isNull(), F.col("delivery_timestamp_source")).otherwise(
                F.lit(settings.history_source)
            ),
            "delivered_at": new_at,
        }
    )
    return out.select(*ORDER_FACT_COLUMNS)


def reject_order_lines(lines: DataFrame, order_ids: DataFrame, sku_ids: DataFrame) -> DataFrame:
    """Lines whose order or SKU is unknown, with both ids and which parent is missing."""
    o = order_ids.select(F.col("order_id").alias("__oid")).distinct()
    s = sku_ids.select(F.col("sku_id").alias("__sid")).distinct()
    j = lines.join(o, lines["order_id"] == o["__oid"], "left").join(s, lines["sku_id"] == s["__sid"], "left")
    return j.filter(F.col("__oid").isNull() | F.col("__sid").isNull()).select(
        "line_id",
        "order_id",
        "sku_id",
        F.col("__oid").isNotNull().alias("order_known"),
        F.col("__sid").isNotNull().alias("sku_known"),
    )


def build_order_line_fact(lines: DataFrame, order_ids: DataFrame, sku_ids: DataFrame, promotions: DataFrame) -> DataFrame:
    """Line fact rows for lines whose order and SKU are known (semi joins; no fan-out)."""
    o = order_ids.select("order_id").distinct()
    s = sku_ids.select("sku_id").distinct()
    kept = lines.join(o, "order_id", "left_semi").join(s, "sku_id", "left_semi")
    p = promotions.select(F.col("promotion_id").alias("__pid")).distinct()
    j = kept.join(p, kept["promotion_id"] == p["__pid"], "left")
    return j.select(
        "line_id",
        "order_id",
        "sku_id",
        "quantity",
        "unit_price",
        "line_discount_amount",
        "line_subtotal_amount",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        "promotion_id",
        "promotion_category_id",
        F.col("__pid").isNotNull().alias("promotion_known"),
        F.col("changed_at").alias("source_updated_at"),
    )


def build_reserve_fact(reserves: DataFrame, sku_ids: DataFrame) -> DataFrame:
    """Reserve fact rows: an unknown SKU leaves the SKU reference NULL; the order is not checked."""
    s = sku_ids.select(F.col("sku_id").alias("__sid")).distinct()
    j = reserves.join(s, reserves["sku_id"] == s["__sid"], "left")
    return j.select(
        "reserve_id",
        "order_id",
        "keyword",
        F.col("__sid").alias("sku_id"),
        "quantity",
        "created_at",
        "reserved_until",
        "status",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("changed_at").alias("source_updated_at"),
    )


def build_payment_fact(payments: DataFrame) -> DataFrame:
    """Payment fact rows; the order is not checked."""
    return payments.select(
        "payment_id",
        "order_id",
        "amount",
        F.col("status").alias("current_status"),
        "method_id",
        "payment_method_name",
        "payment_at",
        "verified_at",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("changed_at").alias("source_updated_at"),
    )


def build_status_event_fact(history: DataFrame) -> DataFrame:
    """Status event fact rows; a corrected action or reason replaces the stored one on merge."""
    return history.select(
        "event_id",
        "order_id",
        "new_status",
        "action",
        "reason",
        "occurred_at",
        F.col("changed_at").alias("source_updated_at"),
    )


def reject_movements(movements: DataFrame, sku_ids: DataFrame) -> DataFrame:
    """Movements whose SKU is unknown."""
    s = sku_ids.select("sku_id").distinct()
    return movements.join(s, "sku_id", "left_anti").select("movement_id", "sku_id")


def build_movement_ledger(movements: DataFrame, sku_ids: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Movements of known SKUs, dated by business day."""
    s = sku_ids.select("sku_id").distinct()
    kept = movements.join(s, "sku_id", "left_semi")
    return kept.select(
        "movement_id",
        "sku_id",
        "movement_at",
        _key_of("movement_at", settings).alias("movement_date_key"),
        "on_hand_delta",
        "reserved_delta",
        "on_hand_before",
        "on_hand_after",
        "reserved_before",
        "reserved_after",
        "inventory_version",
        "operation",
        "reason",
        "source_name",
        "reference_type",
        "reference_id",
    )


def append_movements(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only ledger: the first write of a movement id wins."""
    new = incoming.join(current.select("movement_id"), "movement_id", "left_anti")
    return current.unionByName(new.select(*current.columns))


def build_inventory_snapshot(
    skus: DataFrame, captured_at: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One stock snapshot row per staged SKU (deleted ones included) at a capture instant."""
    cap = ts_lit(captured_at)
    d = business_date(cap, settings.zone)
    avail = F.greatest(F.col("on_hand_quantity") - F.col("reserved_quantity"), F.lit(0))
    return skus.select(
        date_key(d).alias("date_key"),
        d.alias("business_date"),
        "sku_id",
        cap.alias("captured_at"),
        "on_hand_quantity",
        "reserved_quantity",
        avail.cast("int").alias("available_quantity"),
        "min_stock_level",
        (avail <= F.col("min_stock_level")).alias("is_low_stock"),
    )


def merge_snapshot(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Daily snapshot rule: a later or equal capture of the same day replaces the row; other days stay."""
    return upsert(current, incoming, keys, "captured_at")


def build_channel_inventory(
    captures: DataFrame, sku_dim: DataFrame, channel_dim: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per business day, SKU and channel from that day's latest capture.

    ``captures`` are extract_channel_stock-shaped rows (one or more captures per
    pair).  Only known SKUs (not the unknown member) and known channels are kept.
    """
    d = business_date("captured_at", settings.zone)
    rows = captures.withColumn("business_date", d).withColumn("date_key", date_key(d))
    skus = sku_dim.filter(F.col("sku_id") != 0).select("sku_id")
    chans = channel_dim.filter(F.col("channel_id") != 0).select("channel_id")
    chans = bounded_broadcast(chans, settings.broadcast_max_rows, sized=channel_dim)
    rows = rows.join(skus, "sku_id", "left_semi").join(chans, "channel_id", "left_semi")
    latest = latest_by(rows, ["date_key", "sku_id", "channel_id"], [F.col("captured_at").desc()])
    return latest.select(
        "date_key",
        "business_date",
        "sku_id",
        "channel_id",
        "captured_at",
        "allocated_quantity",
        "allocated_reserved_quantity",
        "safety_stock_quantity",
        "target_quantity",
        "remote_quantity",
        "available_quantity",
        "inventory_dirty",
        "is_active",
    )


def build_promotion_snapshot(
    promotions: DataFrame, captured_at: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per staged promotion at a capture instant, from the staged values."""
    cap = ts_lit(captured_at)
    return promotions.select(
        date_key(business_date(cap, settings.zone)).alias("snapshot_date_key"),
        "promotion_id",
        cap.alias("captured_at"),
        "discount_type",
        "discount_value",
        "min_purchase_amount",
        "max_discount_amount",
        "usage_limit",
        "usage_count",
        "start_at",
        "end_at",
        "is_active",
        F.col("deleted_at").isNotNull().alias("is_deleted"),
    )


def tombstone_lines(lines: DataFrame, line_ids: DataFrame, cutoff: datetime) -> DataFrame:
    """Live lines missing from a complete line-id snapshot become deleted.

    Their version rises to at least the cutoff, so replaying an older extract
    cannot revive them.
    """
    present = line_ids.select(F.col("line_id").alias("__lid")).distinct()
    j = lines.join(present, lines["line_id"] == present["__lid"], "left")
    gone = F.col("__lid").isNull() & ~F.col("is_deleted")
    return j.withColumns(
        {
            "is_deleted": F.col("is_deleted") | gone,
            "source_updated_at": F.when(gone, F.greatest("source_updated_at", ts_lit(cutoff))).otherwise(
                F.col("source_updated_at")
            ),
        }
    ).drop("__lid")


def mark_deleted(rows: DataFrame, gone: DataFrame, key: str, cutoff: datetime | None = None) -> DataFrame:
    """Rows whose ``key`` is in ``gone`` become deleted.

    With a cutoff their version rises to at least that, so older replays cannot revive them.
    """
    ids = gone.select(F.col(key).alias("__gone")).distinct()
    is_gone = F.col("__gone").isNotNull()
    cols = {"is_deleted": F.col("is_deleted") | is_gone}
    if cutoff:
        version = F.col("source_updated_at")
        cols["source_updated_at"] = F.when(is_gone, F.greatest(version, ts_lit(cutoff))).otherwise(version)
    return rows.join(ids, rows[key] == ids["__gone"], "left").withColumns(cols).drop("__gone")


def tombstone_orders(
    orders: DataFrame,
    lines: DataFrame,
    social: DataFrame | None,
    order_ids: DataFrame,
    cutoff: datetime,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Orders missing from a complete order-id snapshot become deleted, with their lines
    and social facts.
    """
    gone = orders.select("order_id").join(order_ids, "order_id", "left_anti")
    return (
        mark_deleted(orders, gone, "order_id", cutoff),
        mark_deleted(lines, gone, "order_id", cutoff),
        mark_deleted(social, gone, "order_id") if social is not None else None,
    )
