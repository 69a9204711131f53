"""Reconciliation: prove the warehouse agrees with the source and the marts with each other.

Every comparison is a keyed, distributed join that returns counts only; no
business rows reach the driver.  Rows are compared one by one only in those buckets of
keys whose checksums differ.  ``expected_orders`` derives what the warehouse
must hold from the source alone, through its own aggregates rather than the
load's delivery code, so a bug in one does not hide in the other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions import bounded_broadcast, business_date, money_sum, norm_code, norm_status
from tradewind.plans import marts as M
from tradewind.plans.warehouse import Warehouse
from tradewind.settings import DEFAULT_SETTINGS, Settings

ORDER_COLUMNS = [
    "order_id", "channel_code", "order_at", "delivered_at", "return_received_at", "is_cancelled", "is_deleted",
    "total_amount", "order_date", "delivered_date", "return_date",
]


def expected_orders(src: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What the warehouse must hold per order, from the source alone."""
    o = src["shop_orders"]
    cur = o.groupBy("id").agg(F.max_by(F.struct(*[c for c in o.columns if c != "id"]), F.col("updated_at")).alias("r")).select(
        "id", "r.*"
    )
    ch = src["sales_channels"].select(F.col("sales_id").alias("__ch"), F.col("code").alias("__code"))
    ch = bounded_broadcast(ch, settings.broadcast_max_rows, sized=src["sales_channels"])
    st = norm_status("new_status")
    hist = src["order_status_history"].groupBy(F.col("orders_id").alias("__hid")).agg(
        F.min(F.when(st == "delivered", F.col("created_at"))).alias("__dlv"),
        F.min(F.when(st == "completed", F.col("created_at"))).alias("__cmp"),
    )
    rr = src["return_requests"].filter(F.col("received_at").isNotNull())
    rr = rr.select("orders_id", "received_at", "updated_at", F.explode("items").alias("it")).filter(F.col("it.received_quantity") > 0)
    receipts = rr.groupBy(F.col("orders_id").alias("__rid")).agg(
        F.min("received_at").alias("__ret"), F.max(F.greatest("updated_at", "it.updated_at")).alias("__rchg")
    )
    j = (
        cur.join(ch, F.col("sales_channels_sales_id") == F.col("__ch"), "left")
        .join(hist, F.col("id") == F.col("__hid"), "left")
        .join(receipts, F.col("id") == F.col("__rid"), "left")
    )
    pos = F.coalesce(norm_code("__code").isin(*settings.pos_codes), F.lit(False))
    status = norm_status("status")
    from_history = F.least(F.col("__dlv"), F.when(pos, F.col("__cmp")))
    delivered = F.coalesce(
        from_history,
        F.when(status == "delivered", F.greatest("updated_at", "__rchg")).when(pos & (status == "completed"), F.col("order_date")),
    )
    z = settings.zone
    return j.select(
        F.col("id").cast("bigint").alias("order_id"),
        F.when(F.col("__ch").isNotNull(), F.col("__code")).otherwise(F.lit(settings.unknown_channel_code)).alias("channel_code"),
        F.col("order_date").alias("order_at"),
        delivered.alias("delivered_at"),
        F.col("__ret").alias("return_received_at"),
        (status == "cancelled").alias("is_cancelled"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("total_price").alias("total_amount"),
        business_date("order_date", z).alias("order_date"),
        business_date(delivered, z).alias("delivered_date"),
        business_date("__ret", z).alias("return_date"),
    )


def actual_orders(dw: Warehouse, expected: DataFrame) -> DataFrame:
    """The same columns read from the warehouse, less deleted orders the source no longer has."""
    z = dw.settings.zone
    f = M.with_channel(dw.fact_order, dw)
    gone = expected.select(F.col("order_id").alias("__eid"))
    f = f.join(gone, F.col("order_id") == F.col("__eid"), "left").filter(~(F.col("is_deleted") & F.col("__eid").isNull()))
    return f.select(
        "order_id",
        "channel_code",
        "order_at",
        "delivered_at",
        "return_received_at",
        "is_cancelled",
        "is_deleted",
        "total_amount",
        business_date("order_at", z).alias("order_date"),
        business_date("delivered_at", z).alias("delivered_date"),
        business_date("return_received_at", z).alias("return_date"),
    )


#: Buckets of keys that get a checksum each.
BUCKETS = 1024


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(BUCKETS))


def bucket_sums(expected: DataFrame, actual: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per bucket of keys, the number of expected rows and whether both sides hold the same rows.

    The key is the first of ``columns``.  Rows become checksums where they lie, so the
    shuffle carries one row per task and bucket.
    """
    sides = [df.select(*columns, F.lit(side).alias("side")) for df, side in ((expected, 1), (actual, -1))]
    # Hashing passes over NULLs, so a value that moved to another column needs their places.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    rows = sides[0].unionByName(sides[1]).select(_bucket(columns[0]).alias("bucket"), "side", row_hash.alias("row_hash"))
    # Sums of half a hash each can't overflow.
    halves = F.shiftright("row_hash", 32), F.col("row_hash").bitwiseAND(F.lit(0xFFFFFFFF))
    high, low = (F.sum(F.col("side") * half) == 0 for half in halves)
    return rows.groupBy("bucket").agg(F.count_if(F.col("side") == 1).alias("rows"), ((F.sum("side") == 0) & high & low).alias("same"))


def keyed_diff(expected: DataFrame, actual: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Counts of a keyed comparison: expected rows, missing, extra, duplicated and
    differing keys (NULL equals NULL; decimals by value).  One row.

    ``expected`` holds a key once."""
    cols = [c for c in columns if c != key]
    sums = bucket_sums(expected, actual, [key, *cols])
    n_exp = sums.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("expected_count"))
    differing = F.broadcast(sums.where("NOT same").select("bucket"))  # at most BUCKETS rows
    expected, actual = (df.join(differing, _bucket(key) == F.col("bucket"), "left_semi") for df in (expected, actual))
    e = expected.select(key, *[F.col(c).alias(f"e_{c}") for c in cols]).withColumn("__e", F.lit(1))
    a = actual.select(F.col(key).alias("__k"), *[F.col(c).alias(f"a_{c}") for c in cols]).withColumn("__a", F.lit(1))
    j = e.join(a, F.col(key) == F.col("__k"), "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"e_{c}").eqNullSafe(F.col(f"a_{c}"))
    per_key = j.groupBy(F.coalesce(F.col(key), F.col("__k")).alias("__id")).agg(
        F.max("__e").alias("__in_e"),
        F.max("__a").alias("__in_a"),
        F.bool_or(F.col("__e").isNotNull() & F.col("__a").isNotNull() & differs).alias("__diff"),
    )
    dup_e = expected.groupBy(key).count().filter("count > 1").select(F.col(key).alias("__id"))
    dup_a = actual.groupBy(key).count().filter("count > 1").select(F.col(key).alias("__id"))
    dups = dup_e.unionByName(dup_a).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
    counts = per_key.agg(
        F.count_if(F.col("__in_e").isNotNull() & F.col("__in_a").isNull()).cast("bigint").alias("missing_count"),
        F.count_if(F.col("__in_a").isNotNull() & F.col("__in_e").isNull()).cast("bigint").alias("extra_count"),
        F.count_if(F.col("__diff")).cast("bigint").alias("differing_count"),
    )
    out = n_exp.withColumn("__one", F.lit(1)).join(counts.withColumn("__one", F.lit(1)), "__one").join(
        dups.withColumn("__one", F.lit(1)), "__one"
    )
    passed = (F.col("missing_count") + F.col("extra_count") + F.col("duplicate_count") + F.col("differing_count")) == 0
    return out.select("expected_count", "missing_count", "extra_count", "duplicate_count", "differing_count", passed.alias("passed"))


def reconcile_orders(src: Mapping[str, DataFrame], dw: Warehouse) -> DataFrame:
    """Keyed comparison of expected orders with the warehouse's orders."""
    exp = expected_orders(src, dw.settings)
    return keyed_diff(exp, actual_orders(dw, exp), "order_id", ORDER_COLUMNS)


def expected_lines(src: Mapping[str, DataFrame]) -> DataFrame:
    """Live source lines: the current row per id with no deletion time."""
    d = src["order_details"]
    cur = d.groupBy("id").agg(F.max_by(F.struct("orders_id", "subtotal", "deleted_at"), F.col("updated_at")).alias("r"))
    return cur.filter(F.col("r.deleted_at").isNull()).select(
        F.col("id").cast("bigint").alias("line_id"),
        F.col("r.orders_id").cast("bigint").alias("order_id"),
        F.col("r.subtotal").alias("subtotal"),
    )


def reconcile_lines(src: Mapping[str, DataFrame], dw: Warehouse) -> DataFrame:
    """Keyed comparison of live source lines with the warehouse's live lines."""
    actual = dw.fact_order_line.filter(~F.col("is_deleted")).select(
        "line_id", "order_id", F.col("line_subtotal_amount").alias("subtotal")
    )
    return keyed_diff(expected_lines(src), actual, "line_id", ["line_id", "order_id", "subtotal"])


def delivery_evidence_gaps(src: Mapping[str, DataFrame], dw: Warehouse) -> DataFrame:
    """Deliveries the source can no longer prove, and live non-POS orders dated by an estimate."""
    s = dw.settings
    exp = expected_orders(src, s).select(F.col("order_id").alias("__eid"), F.col("delivered_at").alias("__edl"))
    held = dw.fact_order.filter(F.col("delivered_at").isNotNull()).select("order_id")
    unproven = held.join(exp, F.col("order_id") == F.col("__eid"), "inner").agg(
        F.count_if(F.col("__edl").isNull()).cast("bigint").alias("unproven_delivery_count")
    )
    f = M.with_channel(dw.fact_order, dw)
    est = f.agg(
        F.count_if(
            ~F.col("is_deleted")
            & F.col("delivered_at").isNotNull()
            & (F.col("delivery_timestamp_source") == s.estimate_source)
            & ~F.coalesce(norm_code("channel_code").isin(*s.pos_codes), F.lit(False))
        ).cast("bigint").alias("non_pos_estimate_count")
    )
    out = unproven.withColumn("__one", F.lit(1)).join(est.withColumn("__one", F.lit(1)), "__one")
    return out.select(
        "unproven_delivery_count",
        "non_pos_estimate_count",
        ((F.col("unproven_delivery_count") == 0) & (F.col("non_pos_estimate_count") == 0)).alias("passed"),
    )


def reconcile_summary(src: Mapping[str, DataFrame], dw: Warehouse, last_batch_status: DataFrame) -> DataFrame:
    """Release gate: reconciled totals, estimate gaps and mismatches, passed only when
    the last batch is exactly SUCCEEDED and nothing differs.

    ``last_batch_status`` is a one-row DataFrame with column ``status``.
    """
    s = dw.settings
    exp = expected_orders(src, s)
    totals = exp.agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.count_if(F.col("delivered_at").isNotNull() & ~F.col("is_deleted")).cast("bigint").alias("delivered_order_count"),
        money_sum(F.when(F.col("delivered_at").isNotNull() & ~F.col("is_deleted"), F.col("total_amount"))).alias(
            "delivered_sales_amount"
        ),
        F.count_if(F.col("return_received_at").isNotNull()).cast("bigint").alias("physical_return_count"),
    )
    lines = expected_lines(src).agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    ro = keyed_diff(exp, actual_orders(dw, exp), "order_id", ORDER_COLUMNS)
    actual_l = dw.fact_order_line.filter(~F.col("is_deleted")).select(
        "line_id", "order_id", F.col("line_subtotal_amount").alias("subtotal")
    )
    rl = keyed_diff(expected_lines(src), actual_l, "line_id", ["line_id", "order_id", "subtotal"])

    def mism(df: DataFrame) -> Column:
        return F.col("missing_count") + F.col("extra_count") + F.col("duplicate_count") + F.col("differing_count")

    mo = ro.select(mism(ro).alias("__mo"))
    ml = rl.select(mism(rl).alias("__ml"))
    gaps = delivery_evidence_gaps(src, dw).select(F.col("non_pos_estimate_count").alias("estimate_gap_count"))
    st = last_batch_status.select(F.col("status").alias("__status")).limit(1)
    out = totals.withColumn("__one", F.lit(1))
    for part in (lines, mo, ml, gaps, st):
        out = out.join(part.withColumn("__one", F.lit(1)), "__one", "left")
    mismatch = (F.col("__mo") + F.col("__ml")).cast("bigint")
    passed = (mismatch == 0) & (F.col("estimate_gap_count") == 0) & F.coalesce(F.col("__status") == "SUCCEEDED", F.lit(False))
    return out.select(
        "order_count",
        "line_count",
        "delivered_order_count",
        "delivered_sales_amount",
        "physical_return_count",
        "estimate_gap_count",
        mismatch.alias("mismatch_count"),
        passed.alias("passed"),
    )


def _measure_diff(identity: str, left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Groups present on one side only, or with a differing measure (absent counts as 0)."""
    lsum = left.groupBy(*keys).agg(*[F.sum(m).alias(f"l_{m}") for m in measures])
    rsum = right.groupBy(*keys).agg(*[F.sum(m).alias(f"r_{m}") for m in measures])
    rsum = rsum.select(*[F.col(k).alias(f"rk_{k}") for k in keys], *[f"r_{m}" for m in measures])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"rk_{k}"))
        cond = c if cond is None else cond & c
    j = lsum.join(rsum, cond, "full_outer")
    differs = F.lit(False)
    for m in measures:
        differs = differs | (F.coalesce(F.col(f"l_{m}"), F.lit(0)) != F.coalesce(F.col(f"r_{m}"), F.lit(0)))
    n = j.agg(F.count_if(differs).cast("bigint").alias("mismatch_count"))
    return n.select(F.lit(identity).alias("identity"), "mismatch_count", (F.col("mismatch_count") == 0).alias("passed"))


def reconcile_marts(dw: Warehouse) -> DataFrame:
    """Marts built on one population agree when brought to a common grain."""
    sd = M.sales_daily(dw)
    checks = [
        _measure_diff(
            "cohort_booked",
            M.order_cohort_daily(dw),
            sd,
            ["date_key", "channel_id"],
            ["booked_order_count", "booked_sales_amount"],
        ),
        _measure_diff(
            "product_customer_rollup",
            M.product_customer_daily(dw),
            M.sales_product_daily(dw),
            ["date_key", "channel_id", "product_id"],
            ["units_sold", "line_subtotal_amount"],
        ),
        _measure_diff(
            "purchase_line_rollup",
            M.customer_purchase_line(dw).filter(~F.col("is_cancelled")).withColumnsRenamed({"quantity": "units_sold"}),
            M.sales_sku_daily(dw),
            ["date_key", "channel_id", "sku_id"],
            ["units_sold", "line_discount_amount", "line_subtotal_amount"],
        ),
    ]
    later_cancelled = (
        dw.fact_order.filter(F.col("delivered_at").isNotNull() & ~F.col("is_deleted") & F.col("is_cancelled"))
        .groupBy(F.col("delivered_date_key").alias("date_key"), "channel_id")
        .agg(
            (-F.count(F.lit(1))).cast("bigint").alias("delivered_order_count"),
            (-F.sum("total_amount")).alias("delivered_sales_amount"),
        )
    )
    gross = sd.select("date_key", "channel_id", "delivered_order_count", "delivered_sales_amount")
    checks.append(
        _measure_diff(
            "net_delivered",
            M.delivered_net_daily(dw),
            gross.unionByName(later_cancelled),
            ["date_key", "channel_id"],
            ["delivered_order_count", "delivered_sales_amount"],
        )
    )
    unpromoted = (
        M.booked_lines(dw)
        .filter(F.col("promotion_id").isNull())
        .select(
            "date_key",
            "channel_id",
            F.col("quantity").cast("bigint").alias("units_sold"),
            "line_discount_amount",
            "line_subtotal_amount",
        )
    )
    promo = M.sales_promotion_daily(dw).select("date_key", "channel_id", "units_sold", "line_discount_amount", "line_subtotal_amount")
    checks.append(
        _measure_diff(
            "promotion_rollup",
            promo.unionByName(unpromoted),
            M.sales_sku_daily(dw),
            ["date_key", "channel_id"],
            ["units_sold", "line_discount_amount", "line_subtotal_amount"],
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _key_set_check(name: str, expected_ids: DataFrame, actual_ids: DataFrame) -> DataFrame:
    e = expected_ids.select(F.col("order_id").alias("k")).distinct()
    a_all = actual_ids.select(F.col("order_id").alias("k"))
    a = a_all.distinct()
    missing = e.join(a, "k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("missing_count"))
    extra = a.join(e, "k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("extra_count"))
    dups = a_all.groupBy("k").count().filter("count > 1").agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_count"))
    n = e.agg(F.count(F.lit(1)).cast("bigint").alias("expected_count"))
    out = n.withColumn("__one", F.lit(1))
    for p in (missing, extra, dups):
        out = out.join(p.withColumn("__one", F.lit(1)), "__one")
    passed = (F.col("missing_count") + F.col("extra_count") + F.col("duplicate_count")) == 0
    return out.select(
        F.lit(name).alias("check_name"), "expected_count", "missing_count", "extra_count", "duplicate_count", passed.alias("passed")
    )


def reconcile_key_sets(dw: Warehouse) -> DataFrame:
    """Order-grain reports hold exactly the expected orders, once each."""
    live = dw.fact_order.filter(~F.col("is_deleted")).select("order_id")
    cancelled = dw.fact_order.filter(~F.col("is_deleted") & F.col("is_cancelled")).select("order_id")
    social = dw.fact_social_order.filter(~F.col("is_deleted")).join(live, "order_id", "left_semi").select("order_id")
    return (
        _key_set_check("operational_detail", live, M.order_operational_detail(dw))
        .unionByName(_key_set_check("cancellation", cancelled, M.order_cancellation(dw)))
        .unionByName(_key_set_check("social_action", social, M.social_order_action(dw)))
    )
