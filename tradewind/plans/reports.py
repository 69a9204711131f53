"""Runnable jobs: each takes a Spark session and the folder holding the source
extracts (``<source_dir>/<table>.parquet``) and returns a DataFrame.

Warehouse reports run a full load of the whole source at its latest change (or
at ``cutoff``) in memory and read the mart; load jobs write a warehouse under
the session's shared checkpoint folder.  Date windows and cutoffs are
parameters with reporting defaults.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import business_date, date_key
from tradewind.operators import dimensions as D
from tradewind.operators import extracts as X
from tradewind.operators import facts as FX
from tradewind.operators import payments as P
from tradewind.operators import quality as Q
from tradewind.plans import load as L
from tradewind.plans import marts as M
from tradewind.plans import metrics as C
from tradewind.plans import reconcile as R
from tradewind.plans import trends as T
from tradewind.plans.warehouse import Warehouse, source_warehouse, stage
from tradewind.settings import DEFAULT_SETTINGS
from tradewind.sources import SOURCE_SCHEMAS, SOURCE_TABLES, Source, latest_change

# Reporting defaults: a first-quarter window, a mid-year split for two-batch jobs
# and an end-of-period date for lapse checks.
WINDOW_START = date(2026, 1, 1)
WINDOW_END = date(2026, 3, 31)
AS_OF_DATE = date(2026, 10, 2)
SPLIT_AT = datetime(2026, 7, 1)
LATE_SPLIT_AT = datetime(2026, 8, 9)


def _dw(spark: SparkSession, source_dir: str, cutoff: datetime | None = None) -> tuple[Source, Warehouse]:
    return source_warehouse(spark, source_dir, cutoff)


def _src(spark: SparkSession, source_dir: str, cutoff: datetime | None = None) -> Source:
    return Source(spark, source_dir, cutoff)


# Extracts
def extract_channels(spark, source_dir):
    return X.extract_channels(_src(spark, source_dir))


def extract_skus(spark, source_dir):
    return X.extract_skus(_src(spark, source_dir))


def extract_promotions(spark, source_dir):
    return X.extract_promotions(_src(spark, source_dir))


def extract_promotion_categories(spark, source_dir):
    return X.extract_promotion_categories(_src(spark, source_dir))


def return_receipts(spark, source_dir):
    return X.return_receipts(_src(spark, source_dir))


def extract_orders(spark, source_dir):
    return X.extract_orders(_src(spark, source_dir))


def extract_status_history(spark, source_dir):
    return X.extract_status_history(_src(spark, source_dir))


def extract_payments(spark, source_dir):
    return X.extract_payments(_src(spark, source_dir))


def extract_reserves(spark, source_dir):
    return X.extract_reserves(_src(spark, source_dir))


def extract_order_lines(spark, source_dir):
    return X.extract_order_lines(_src(spark, source_dir))


def extract_movements(spark, source_dir):
    return X.extract_movements(_src(spark, source_dir))


def extract_channel_stock(spark, source_dir, as_of: datetime | None = None):
    src = _src(spark, source_dir)
    return X.extract_channel_stock(src, as_of)


# Validation
def schema_conformance(spark, source_dir):
    src = _src(spark, source_dir)
    return Q.schema_conformance(spark, {t: src.raw(t).schema for t in SOURCE_TABLES}, SOURCE_SCHEMAS)


def null_violations(spark, source_dir):
    return Q.null_violations(_src(spark, source_dir))


def duplicate_keys(spark, source_dir):
    return Q.duplicate_keys(_src(spark, source_dir))


def rule_violations(spark, source_dir):
    return Q.rule_violations(_src(spark, source_dir)["sales_channels"])


def reused_order_numbers(spark, source_dir, split: datetime = SPLIT_AT):
    cur, inc = Q.split_versions(_src(spark, source_dir)["shop_orders"], split)
    return Q.reused_order_numbers(
        cur.select(F.col("id").alias("order_id"), "order_number"), inc.select(F.col("id").alias("order_id"), "order_number")
    )


def _known_sku_ids(src) -> DataFrame:
    return X.extract_skus(src).select("sku_id")


def reject_order_lines(spark, source_dir):
    src = _src(spark, source_dir)
    return FX.reject_order_lines(X.extract_order_lines(src), X.extract_order_ids(src), _known_sku_ids(src))


def reject_movements(spark, source_dir):
    src = _src(spark, source_dir)
    return FX.reject_movements(X.extract_movements(src), _known_sku_ids(src))


def reject_channel_stock(spark, source_dir, as_of: datetime | None = None):
    src = _src(spark, source_dir)
    chans = src["sales_channels"].select(F.col("sales_id").alias("channel_id"))
    return Q.reject_channel_stock(X.extract_channel_stock(src, as_of), _known_sku_ids(src), chans)


def orphan_keys(spark, source_dir):
    return Q.orphan_keys(_src(spark, source_dir))


# Dimensions and facts
def business_date_keys(spark, source_dir):
    o = X.current_rows(_src(spark, source_dir)["shop_orders"])
    d = business_date("order_date", DEFAULT_SETTINGS.zone)
    return o.select(F.col("id").alias("order_id"), F.col("order_date").alias("order_at"), d.alias("business_date"), date_key(d).alias("date_key"))


def calendar_dimension(spark, source_dir):
    return _dw(spark, source_dir)[1].dim_date


def channel_dimension(spark, source_dir):
    return _dw(spark, source_dir)[1].dim_channel


def sku_dimension(spark, source_dir):
    return _dw(spark, source_dir)[1].dim_sku


def promotion_dimension(spark, source_dir):
    return _dw(spark, source_dir)[1].dim_promotion


def customer_dimension(spark, source_dir):
    return _dw(spark, source_dir)[1].dim_customer


def promotion_category_bridge(spark, source_dir):
    return _dw(spark, source_dir)[1].bridge_promotion_category


def order_fact(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_order.drop("buyer_id")


def order_line_fact(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_order_line


def reserve_fact(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_reserve


def payment_fact(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_payment


def status_event_fact(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_status_event


def movement_ledger(spark, source_dir):
    return _dw(spark, source_dir)[1].fact_movement


def inventory_daily(spark, source_dir, captured_at: datetime | None = None):
    return M.inventory_daily(_dw(spark, source_dir, captured_at)[1])


def channel_inventory_daily(spark, source_dir):
    return M.channel_inventory_daily(_dw(spark, source_dir)[1])


def promotion_daily_snapshot(spark, source_dir, captured_at: datetime | None = None):
    return _dw(spark, source_dir, captured_at)[1].fact_promotion_daily


# Payment evidence
def reserve_deadlines(spark, source_dir):
    return P.reserve_deadlines(X.extract_reserves(_src(spark, source_dir)))


def payment_totals(spark, source_dir):
    return P.payment_totals(FX.build_payment_fact(X.extract_payments(_src(spark, source_dir))))


def paid_in_full(spark, source_dir):
    src = _src(spark, source_dir)
    orders = X.current_rows(src["shop_orders"]).select(F.col("id").alias("order_id"), F.col("total_price").alias("total_amount"))
    return P.paid_in_full(FX.build_payment_fact(X.extract_payments(src)), orders)


def status_signals(spark, source_dir):
    return P.status_signals(X.extract_status_history(_src(spark, source_dir)))


def social_order_status(spark, source_dir, as_of: datetime | None = None):
    return M.social_order_status(_dw(spark, source_dir, as_of)[1])


# Marts
def channel_catalog(spark, source_dir):
    return M.channel_catalog(_dw(spark, source_dir)[1])


def sales_daily(spark, source_dir):
    return M.sales_daily(_dw(spark, source_dir)[1])


def sales_sku_daily(spark, source_dir):
    return M.sales_sku_daily(_dw(spark, source_dir)[1])


def sales_product_daily(spark, source_dir):
    return M.sales_product_daily(_dw(spark, source_dir)[1])


def sales_buyer_daily(spark, source_dir):
    return M.sales_buyer_daily(_dw(spark, source_dir)[1])


def sales_province_daily(spark, source_dir):
    return M.sales_province_daily(_dw(spark, source_dir)[1])


def delivered_product_category_daily(spark, source_dir):
    return M.delivered_product_category_daily(_dw(spark, source_dir)[1])


def delivered_sku_daily(spark, source_dir):
    return M.delivered_sku_daily(_dw(spark, source_dir)[1])


def order_cohort_daily(spark, source_dir):
    return M.order_cohort_daily(_dw(spark, source_dir)[1])


def delivered_net_daily(spark, source_dir):
    return M.delivered_net_daily(_dw(spark, source_dir)[1])


def customer_profile(spark, source_dir):
    return M.customer_profile(_dw(spark, source_dir)[1])


def customer_purchase_line(spark, source_dir):
    return M.customer_purchase_line(_dw(spark, source_dir)[1])


def product_customer_daily(spark, source_dir):
    return M.product_customer_daily(_dw(spark, source_dir)[1])


def product_pair_daily(spark, source_dir):
    return M.product_pair_daily(_dw(spark, source_dir)[1])


def product_stock_latest(spark, source_dir):
    return M.product_stock_latest(_dw(spark, source_dir)[1])


def order_operational_detail(spark, source_dir):
    return M.order_operational_detail(_dw(spark, source_dir)[1])


def order_cancellation(spark, source_dir):
    return M.order_cancellation(_dw(spark, source_dir)[1])


def social_order_action(spark, source_dir):
    return M.social_order_action(_dw(spark, source_dir)[1])


def order_payment_method(spark, source_dir):
    return M.order_payment_method(_dw(spark, source_dir)[1])


def social_order_reserve(spark, source_dir):
    return M.social_order_reserve(_dw(spark, source_dir)[1])


def promotion_terms(spark, source_dir):
    return M.promotion_terms(_dw(spark, source_dir)[1])


def sales_promotion_daily(spark, source_dir):
    return M.sales_promotion_daily(_dw(spark, source_dir)[1])


# Reconciliation
def expected_orders(spark, source_dir):
    return R.expected_orders(_src(spark, source_dir))


def _stored(spark, source_dir, store_root: str | None):
    """The source as of a full load, and the warehouse as that load stored it."""
    root = store_root or L.default_store_root(spark, "reconcile")
    store = L.WarehouseStore(spark, root)
    if store.current() is None:
        L.run_load(spark, source_dir, root, "full")
    dw = store.current()
    return Source(spark, source_dir, dw.as_of), dw


def delivery_evidence_gaps(spark, source_dir, store_root: str | None = None):
    return R.delivery_evidence_gaps(*_stored(spark, source_dir, store_root))


def reconcile_orders(spark, source_dir, store_root: str | None = None):
    return R.reconcile_orders(*_stored(spark, source_dir, store_root))


def reconcile_lines(spark, source_dir, store_root: str | None = None):
    return R.reconcile_lines(*_stored(spark, source_dir, store_root))


def reconcile_marts(spark, source_dir):
    return R.reconcile_marts(_dw(spark, source_dir)[1])


def reconcile_key_sets(spark, source_dir):
    return R.reconcile_key_sets(_dw(spark, source_dir)[1])


def reconcile_summary(spark, source_dir, store_root: str | None = None):
    """Full load into a store, then the release gate against the stored warehouse."""
    root = store_root or L.default_store_root(spark, "reconcile")
    L.run_load(spark, source_dir, root, "full")
    store = L.WarehouseStore(spark, root)
    dw = store.current()
    last = store.ledger().orderBy(F.col("created_at").desc()).limit(1).select("status")
    return R.reconcile_summary(Source(spark, source_dir, dw.as_of), dw, last)


# Metrics
def customer_lifecycle(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END, as_of: date = AS_OF_DATE):
    return C.customer_lifecycle(_dw(spark, source_dir)[1], start, end, as_of)


def product_repeat_buyers(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END):
    return C.product_repeat_buyers(_dw(spark, source_dir)[1], start, end)


def days_of_cover(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END, captured_at: datetime | None = None):
    """``captured_at`` dates the stock; sales always cover the whole window."""
    stock = _dw(spark, source_dir, captured_at)[1] if captured_at else None
    return C.days_of_cover(_dw(spark, source_dir)[1], start, end, stock)


def social_payment_outcomes(spark, source_dir, cutoff: datetime = SPLIT_AT):
    return C.social_payment_outcomes(_dw(spark, source_dir)[1], cutoff)


def cohort_rates(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END):
    return C.cohort_rates(_dw(spark, source_dir)[1], start, end)


def revenue_shares(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END, channel_code: str | None = None):
    return C.revenue_shares(_dw(spark, source_dir)[1], start, end, channel_code)


def product_sku_ranking(
    spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END, channel_code: str | None = None, rank_by: str = "units"
):
    return C.product_sku_ranking(_dw(spark, source_dir)[1], start, end, channel_code, rank_by)


def province_ranking(spark, source_dir, start: date = WINDOW_START, end: date = WINDOW_END, k: int = 10):
    return C.province_ranking(_dw(spark, source_dir)[1], start, end, k)


def masked_export(spark, source_dir, folder: str | None = None):
    """Write the reports that may be shared, with names masked; returns the customer profiles written."""
    written = C.write_masked_exports(_dw(spark, source_dir)[1], folder or L.default_store_root(spark, "export"))
    return spark.read.parquet(written.where("report = 'customer_profile'").first()["path"])


def approx_distinct_buyers_daily(spark, source_dir):
    return C.approx_distinct_buyers_daily(_dw(spark, source_dir)[1])


def approx_order_value_quantiles(spark, source_dir):
    return C.approx_order_value_quantiles(_dw(spark, source_dir)[1])


# Trends and misuse
def business_overview(spark, source_dir):
    return T.business_overview(_dw(spark, source_dir)[1])


def customer_retention_monthly(spark, source_dir):
    return T.customer_retention_monthly(_dw(spark, source_dir)[1])


def payment_latency_daily(spark, source_dir):
    return T.payment_latency_daily(_dw(spark, source_dir)[1])


def return_rate_by_product(spark, source_dir):
    src, dw = _dw(spark, source_dir)
    return T.return_rate_by_product(dw, src)


def oversold_stock(spark, source_dir):
    return T.oversold_stock(_dw(spark, source_dir)[1])


def promotion_terms_audit(spark, source_dir):
    src, dw = _dw(spark, source_dir)
    return T.promotion_terms_audit(dw, src["promotions"])


def restricted_text_profile(spark, source_dir):
    return T.restricted_text_profile(_src(spark, source_dir))


def late_order_evidence(
    spark, source_dir, c0: datetime = LATE_SPLIT_AT, c1: datetime | None = None, store_root: str | None = None
):
    """Load a warehouse at ``c0``, add what changed until ``c1``, and list the orders whose
    delivery or return evidence the second load changed."""
    root = store_root or L.default_store_root(spark, "late-evidence")
    store = L.WarehouseStore(spark, root)
    L.run_load(spark, source_dir, root, "full", c0)
    before = store.current()
    L.run_load(spark, source_dir, root, "incremental", c1)
    after = store.current()
    orders = _src(spark, source_dir)["shop_orders"]
    return T.changed_evidence(before.fact_order, after.fact_order, orders, c0, c1 or after.as_of)


# Load jobs
def full_load(spark, source_dir, cutoff: datetime | None = None, store_root: str | None = None):
    """Full load into a new store under the shared checkpoint folder; returns the batch report."""
    root = store_root or L.default_store_root(spark, "full")
    return L.run_load(spark, source_dir, root, "full", cutoff)[1]


def incremental_load(spark, source_dir, c0: datetime = SPLIT_AT, c1: datetime | None = None, store_root: str | None = None):
    """Full load at ``c0``, then an incremental load at ``c1``; returns the second batch's report."""
    root = store_root or L.default_store_root(spark, "incremental")
    L.run_load(spark, source_dir, root, "full", c0)
    return L.run_load(spark, source_dir, root, "incremental", c1)[1]


def watermarks(spark, source_dir, cutoff: datetime | None = None, store_root: str | None = None):
    """Extraction cursors left by a full load at ``cutoff``."""
    root = store_root or L.default_store_root(spark, "watermarks")
    L.run_load(spark, source_dir, root, "full", cutoff)
    store = L.WarehouseStore(spark, root)
    return store.read_state(store.last_applied())[1]


def incremental_window(
    spark,
    source_dir,
    cursor_time: datetime | None = datetime(2026, 9, 1),
    cursor_id: int | None = 0,
    overlap_minutes: int = 5,
    cutoff: datetime | None = None,
):
    src = _src(spark, source_dir)
    at = cutoff or latest_change(src, ["shop_orders"])
    return L.incremental_orders_window(src["shop_orders"], cursor_time, cursor_id, overlap_minutes, at)


def order_upsert(spark, source_dir, split: datetime = SPLIT_AT):
    """Stored order state at ``split`` merged with the later versions by the guarded upsert."""
    from tradewind.functions import upsert

    cur, inc = Q.split_versions(_src(spark, source_dir)["shop_orders"], split)
    cols = ["id", "order_number", "order_date", "status", "sales_channels_sales_id", "customer_id", "customer_name",
            "total_price", "deleted_at", "updated_at"]
    return upsert(cur.select(*cols), inc.select(*cols), "id", "updated_at")


def snapshot_admission(spark, source_dir, store_root: str | None = None):
    """Admission decisions of three batches over the same store: a full load at a mid
    cutoff, one at the latest change, and a stale replay of the mid cutoff."""
    root = store_root or L.default_store_root(spark, "admission")
    out = None
    for i, cut in enumerate([SPLIT_AT, None, SPLIT_AT]):
        batch_id, _ = L.run_load(spark, source_dir, root, "full", cut)
        adm = L.WarehouseStore(spark, root).admission(batch_id).withColumn("batch_seq", F.lit(i + 1))
        out = adm if out is None else out.unionByName(adm)
    return out


def hard_delete_tombstones(spark, source_dir, cutoff: datetime = SPLIT_AT):
    """What a warehouse as of ``cutoff`` loses to today's ids.

    The id snapshots hold the orders and lines that the shop has not deleted since.
    """
    _, dw = _dw(spark, source_dir, cutoff)
    today = _src(spark, source_dir)
    at = latest_change(today, ["shop_orders", "order_details"])
    order_ids, line_ids = (
        X.current_rows(today[table]).where("deleted_at IS NULL").select(F.col("id").alias(name))
        for table, name in (("shop_orders", "order_id"), ("order_details", "line_id"))
    )
    lines = FX.tombstone_lines(dw.fact_order_line, line_ids, at)
    orders, lines2, social = FX.tombstone_orders(dw.fact_order, lines, dw.fact_social_order, order_ids, at)
    parts = []
    for name, before, after in (
        ("orders", dw.fact_order, orders),
        ("order_lines", dw.fact_order_line, lines2),
        ("social_orders", dw.fact_social_order, social),
    ):
        b = before.agg(F.count(F.lit(1)).alias("stored_rows"), F.count_if(F.col("is_deleted")).alias("deleted_before"))
        a = after.agg(F.count_if(F.col("is_deleted")).alias("deleted_after"))
        parts.append(
            b.withColumn("__one", F.lit(1)).join(a.withColumn("__one", F.lit(1)), "__one").select(
                F.lit(name).alias("table_name"),
                F.col("stored_rows").cast("bigint"),
                F.col("deleted_before").cast("bigint"),
                (F.col("deleted_after") - F.col("deleted_before")).cast("bigint").alias("tombstoned_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
