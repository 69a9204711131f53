"""Payment evidence for social-commerce orders.

Live-sale orders reserve stock and must be paid within a deadline.  These
operators read the stored reserve, payment and status facts and derive each
social order's deadline, paid amounts, paid-in-full time and whether its
payment evidence is complete.  All are keyed aggregates per order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import norm_status
from tradewind.functions.columns import MONEY, ts_lit
from tradewind.operators.facts import channel_flags
from tradewind.settings import DEFAULT_SETTINGS, Settings


def reserve_deadlines(reserves: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per linked order: its payment deadline, valid only if every reserve names the
    same non-NULL deadline at least ``deadline_hours`` after the first reserve.
    Soft-deleted reserves count.
    """
    hours = F.make_dt_interval(F.lit(0), F.lit(settings.deadline_hours))
    agg = reserves.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reserve_count"),
        F.min("created_at").alias("first_reserved_at"),
        F.count_if(F.col("reserved_until").isNull()).alias("__nulls"),
        F.min("reserved_until").alias("__lo"),
        F.max("reserved_until").alias("__hi"),
    )
    valid = (F.col("__nulls") == 0) & (F.col("__lo") == F.col("__hi")) & (F.col("__hi") >= F.col("first_reserved_at") + hours)
    valid = F.coalesce(valid, F.lit(False))
    due = F.when(valid, F.col("__hi"))
    return agg.select(
        "order_id",
        "reserve_count",
        "first_reserved_at",
        valid.alias("deadline_valid"),
        due.alias("payment_due_at"),
        (due - hours).alias("cf_at"),
    )


def confirmed_payment(status_col: str = "current_status"):
    return (norm_status(status_col) == "completed") & ~F.col("is_deleted") & (F.col("amount") > 0)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: confirmed amount, whether a confirmed payment lacks a verification
    time, and whether a refunded payment (deleted or not) has one."""
    conf = confirmed_payment()
    return payments.groupBy("order_id").agg(
        F.coalesce(F.sum(F.when(conf, F.col("amount"))), F.lit(0)).cast(MONEY).alias("confirmed_paid_amount"),
        F.coalesce(F.bool_or(conf & F.col("verified_at").isNull()), F.lit(False)).alias("has_untimed_confirmed"),
        F.coalesce(
            F.bool_or((norm_status("current_status") == "refunded") & F.col("verified_at").isNotNull()), F.lit(False)
        ).alias("has_refund_evidence"),
    )


def paid_in_full(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """When each order's timed confirmed payments first covered its total.

    A running sum in (verification time, payment id) order over the order's few
    payments; the payment time is ignored.  Only orders that exist are reported.
    """
    timed = payments.filter(confirmed_payment() & F.col("verified_at").isNotNull()).select(
        "order_id", "payment_id", "amount", "verified_at"
    )
    tot = orders.select("order_id", "total_amount")
    j = timed.join(tot, "order_id", "inner")
    w = Window.partitionBy("order_id").orderBy("verified_at", "payment_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run = j.withColumn("__run", F.sum("amount").over(w))
    return run.groupBy("order_id").agg(
        F.first("total_amount").alias("total_amount"),
        F.sum("amount").cast(MONEY).alias("confirmed_timed_amount"),
        F.min(F.when(F.col("__run") >= F.col("total_amount"), F.col("verified_at"))).alias("paid_in_full_at"),
    )


def status_signals(events: DataFrame) -> DataFrame:
    """Whether an order's history ever showed cash on delivery, and ever showed paid."""
    s = norm_status("new_status")
    return events.groupBy("order_id").agg(
        F.bool_or(s == "cod").alias("ever_cod"),
        F.bool_or(s == "paid").alias("ever_paid"),
    )


def build_social_orders(
    fact_order: DataFrame,
    channel_dim: DataFrame,
    reserves: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Social order fact: one row per order with a linked reserve on a social channel.

    Evidence is complete when the deadline is valid, the total is positive, no
    confirmed payment is untimed, refund evidence implies paid in full, and an order
    that was ever (or is now) 'paid' is covered and paid in full.
    """
    flags = channel_flags(channel_dim, settings)
    dl = reserve_deadlines(reserves, settings)
    pt = payment_totals(payments)
    pf = paid_in_full(payments, fact_order)
    sig = status_signals(events)
    o = fact_order.join(flags, fact_order["channel_id"] == flags["__ch_id"], "inner").filter(F.col("__is_social"))
    o = o.join(dl, "order_id", "inner")
    o = o.join(pt, "order_id", "left").join(pf.select("order_id", "paid_in_full_at"), "order_id", "left").join(
        sig, "order_id", "left"
    )
    status = norm_status("current_status")
    confirmed = F.coalesce(F.col("confirmed_paid_amount"), F.lit(0)).cast(MONEY)
    ever_paid = F.coalesce(F.col("ever_paid"), F.lit(False)) | (status == "paid")
    complete = (
        F.col("deadline_valid")
        & (F.col("total_amount") > 0)
        & ~F.coalesce(F.col("has_untimed_confirmed"), F.lit(False))
        & (~F.coalesce(F.col("has_refund_evidence"), F.lit(False)) | F.col("paid_in_full_at").isNotNull())
        & (~ever_paid | ((confirmed >= F.col("total_amount")) & F.col("paid_in_full_at").isNotNull()))
    )
    return o.select(
        "order_id",
        "cf_at",
        "payment_due_at",
        F.col("total_amount").alias("required_amount"),
        confirmed.alias("confirmed_paid_amount"),
        "paid_in_full_at",
        (F.coalesce(F.col("ever_cod"), F.lit(False)) | (status == "cod")).alias("is_cod"),
        "is_cancelled",
        "is_deleted",
        F.coalesce(complete, F.lit(False)).alias("is_data_complete"),
        ts_lit(as_of).alias("snapshot_as_of"),
    )


def merge_social_orders(current: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Recomputed rows replace stored ones; stored rows not recomputed stay (never removed)."""
    kept = current.join(recomputed.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(recomputed.select(*current.columns))
