"""How the shop is doing: monthly figures, returning customers, slow payments, returned
goods, overselling and misused promotions.

Each function takes the warehouse and, where it needs more, the source tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import business_date, date_of_key, latest_by, latest_by_agg, money_sum, ts_lit
from tradewind.functions.columns import MONEY
from tradewind.operators.payments import confirmed_payment
from tradewind.plans import marts as M
from tradewind.plans.warehouse import Warehouse


def _month(key: str) -> Column:
    """First day of the month of a yyyymmdd key."""
    return F.trunc(date_of_key(key), "month")


def _rate(part: str, whole: str) -> Column:
    return F.col(part).cast("double") / F.nullif(F.col(whole).cast("double"), F.lit(0.0))


def business_overview(dw: Warehouse) -> DataFrame:
    """Orders, sales and buyers per month, for each channel and (``channel_id`` NULL) the whole shop.

    Orders are first reduced to one row per customer, month and channel.  A buyer counts
    once in the whole shop's row, through the first channel of the month; so buyers of the
    channels don't add up to it.
    """
    booked = M.booked_order()
    buyers = dw.fact_order.where(~F.col("is_deleted")).groupBy(
        "customer_id", _month("order_date_key").alias("month"), "channel_id"
    ).agg(
        F.count_if(booked).alias("booked"),
        money_sum(F.when(booked, F.col("total_amount"))).alias("amount"),
        F.count_if("is_cancelled").alias("cancelled"),
    )
    buys = (F.col("customer_id") != 0) & (F.col("booked") > 0)
    customer = Window.partitionBy("customer_id")
    in_month = Window.partitionBy("customer_id", "month")
    marked = buyers.select(
        "*",
        buys.alias("buys"),
        (buys & (F.min(F.when(buys, F.col("channel_id"))).over(in_month) == F.col("channel_id"))).alias("buys_first"),
        (F.min(F.when(buys, F.col("month"))).over(customer) == F.col("month")).alias("is_new"),
    )
    whole = F.grouping("channel_id") == 1

    def people(cond: Column) -> Column:
        return F.when(whole, F.count_if(F.col("buys_first") & cond)).otherwise(F.count_if(F.col("buys") & cond))

    rows = marked.groupingSets([["month", "channel_id"], ["month"]], "month", "channel_id").agg(
        F.sum("booked").alias("booked_order_count"),
        money_sum("amount").alias("booked_sales_amount"),
        F.sum("cancelled").alias("cancelled_order_count"),
        people(F.lit(True)).alias("buyer_count"),
        people(F.col("is_new")).alias("new_buyer_count"),
    )
    before = Window.partitionBy("channel_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return rows.select(
        "month",
        "channel_id",
        "booked_order_count",
        "booked_sales_amount",
        _rate("booked_sales_amount", "booked_order_count").alias("average_order_value"),
        "cancelled_order_count",
        "buyer_count",
        "new_buyer_count",
        F.when(follows, F.col("booked_sales_amount") - F.lag("booked_sales_amount").over(before)).cast(MONEY).alias("sales_change"),
    )


def customer_retention_monthly(dw: Warehouse) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month.

    Months without purchases are rows of zeros, up to the latest month with any order.
    Orders are reduced to customer months and then to cohort months, so what is gathered
    per cohort, and the search for the latest month, grow with the calendar only.
    """
    months = dw.fact_order.where(M.booked_order() & (F.col("customer_id") != 0)).groupBy(
        "customer_id", _month("order_date_key").alias("month")
    ).agg(F.count("*").alias("orders"), money_sum("total_amount").alias("amount"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    seen = months.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), money_sum("amount").alias("amount")
    )
    found = F.map_from_entries(F.collect_list(F.struct("since", F.struct("customers", "orders", "amount"))))
    cohorts = seen.groupBy("cohort_month").agg(
        found.alias("found"), F.max(F.expr("add_months(cohort_month, since)")).alias("last")
    )
    ages = F.months_between(F.max("last").over(Window.partitionBy(F.lit(0))), "cohort_month").cast("int")
    grid = cohorts.withColumn("ages", ages).select("cohort_month", "found", F.explode(F.sequence(F.lit(0), "ages")).alias("months_since"))
    size, month = F.col("found")[0]["customers"], F.try_element_at("found", F.col("months_since"))
    return grid.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        F.coalesce(month["customers"], F.lit(0)).alias("active_customer_count"),
        F.coalesce(month["orders"], F.lit(0)).alias("order_count"),
        F.coalesce(month["amount"], F.lit(0)).cast(MONEY).alias("sales_amount"),
        (F.coalesce(month["customers"], F.lit(0)) / size).alias("retention_rate"),
    )


def payment_latency_daily(dw: Warehouse) -> DataFrame:
    """Median and 90th percentile of the seconds from order to verified payment.

    Per channel and day of verification, over confirmed payments of orders that aren't
    deleted.  Exact, interpolated between neighbours; a group is one channel's day.
    """
    paid = dw.fact_payment.where(confirmed_payment() & F.col("verified_at").isNotNull())
    orders = dw.fact_order.where(~F.col("is_deleted")).select("order_id", "channel_id", "order_at")
    waits = (F.col("verified_at") - F.col("order_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    at = F.percentile("seconds", F.array(F.lit(0.5), F.lit(0.9)))
    days = paid.join(orders, "order_id").select(
        "channel_id", business_date("verified_at", dw.settings.zone).alias("verified_date"), waits.alias("seconds")
    )
    return days.groupBy("channel_id", "verified_date").agg(F.count("*").alias("payment_count"), at.alias("at")).select(
        "channel_id", "verified_date", "payment_count", F.col("at")[0].alias("median_seconds"), F.col("at")[1].alias("p90_seconds")
    )


def return_rate_by_product(dw: Warehouse, source: Mapping[str, DataFrame]) -> DataFrame:
    """Units delivered and units that came back, per delivery month and product.

    Goods count as returned once their request has been received, in the month in which
    the order was delivered.
    """
    arrived = source["return_requests"].where("received_at IS NOT NULL").select(F.col("id").alias("return_requests_id"))
    returned = source["return_lines"].where("received_quantity > 0").join(arrived, "return_requests_id", "left_semi")
    returned = returned.groupBy(F.col("order_details_id").alias("line_id")).agg(F.sum("received_quantity").alias("returned"))
    lines = M.delivered_lines(dw).join(returned, "line_id", "left").join(dw.dim_sku.select("sku_id", "product_id"), "sku_id", "left")
    products = lines.groupBy(_month("delivered_date_key").alias("delivery_month"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("delivered_units"),
        F.coalesce(F.sum("returned"), F.lit(0)).alias("returned_units"),
        F.count_distinct(F.when(F.col("returned").isNotNull(), F.col("order_id"))).alias("returned_order_count"),
    )
    months = products.groupBy("delivery_month").agg(F.sum("delivered_units").alias("delivered"), F.sum("returned_units").alias("returned"))
    months = months.select("delivery_month", _rate("returned", "delivered").alias("month_return_rate"))
    return products.join(months, "delivery_month").select(
        *products.columns, _rate("returned_units", "delivered_units").alias("return_rate"), "month_return_rate"
    )


def oversold_stock(dw: Warehouse) -> DataFrame:
    """SKUs that the channels together offer in greater number than the shop has available.

    A channel offers what its marketplace shows, else its target, by its latest day.
    """
    latest = latest_by_agg(
        dw.fact_channel_inventory_daily.select(
            "sku_id", "channel_id", "date_key", "captured_at", "remote_quantity", "target_quantity", "available_quantity", "is_active"
        ),
        ["sku_id", "channel_id"],
        ["date_key"],
    ).where("is_active")
    offered = F.greatest(F.coalesce("remote_quantity", "target_quantity"), F.lit(0))
    skus = latest.withColumn("offered", offered).groupBy("sku_id").agg(
        F.count_if(F.col("offered") > 0).alias("channel_count"),
        F.sum("offered").alias("offered_quantity"),
        F.max_by("available_quantity", "captured_at").alias("available_quantity"),
        F.min("captured_at").alias("oldest_captured_at"),
    )
    return skus.where("offered_quantity > available_quantity").select(
        "sku_id",
        "channel_count",
        "offered_quantity",
        "available_quantity",
        (F.col("offered_quantity") - F.col("available_quantity")).alias("oversold_quantity"),
        "oldest_captured_at",
    )


def promotion_terms_audit(dw: Warehouse, promotions: DataFrame) -> DataFrame:
    """Booked lines whose promotion is unknown, not valid at the order's time or not for their category.

    An open end of a promotion's dates sets no bound; an empty category list covers none.
    """
    orders = dw.fact_order.where(M.booked_order()).select("order_id", "order_at")
    lines = dw.fact_order_line.where("NOT is_deleted AND promotion_id IS NOT NULL").join(orders, "order_id")
    terms = latest_by(promotions, "id", F.col("updated_at").desc()).select(
        F.col("id").alias("promotion_id"), "start_date", "end_date", "categories", F.lit(True).alias("known")
    )
    category = F.col("promotion_category_id")
    listed = F.coalesce(F.exists("categories", lambda c: c["category_id"] == category), F.lit(False))
    outside = (F.col("order_at") < F.col("start_date")), (F.col("order_at") > F.col("end_date"))
    return lines.join(terms, "promotion_id", "left").select(
        "line_id",
        "order_id",
        "promotion_id",
        "promotion_category_id",
        "line_discount_amount",
        F.col("known").isNull().alias("is_unknown"),
        (F.coalesce(outside[0], F.lit(False)) | F.coalesce(outside[1], F.lit(False))).alias("is_outside_dates"),
        (F.col("known").isNotNull() & category.isNotNull() & ~listed).alias("is_wrong_category"),
    ).where("is_unknown OR is_outside_dates OR is_wrong_category")


def restricted_text_profile(source: Mapping[str, DataFrame]) -> DataFrame:
    """How often each value of the restricted free-text fields occurs, and in how many spellings.

    Case and outer spaces don't matter; NULL is a value of its own.  Equal texts are
    counted before they are folded, so a frequent value burdens no single task.
    """
    fields = (
        ("order_status_history", "reason", "created_at"),
        ("payment_transactions", "payment_method_name", "updated_at"),
        ("facebook_reserves", "keyword", "updated_at"),
    )
    texts = None
    for table, field, version in fields:
        rows = latest_by(source[table].select("id", version, field), "id", F.col(version).desc())
        part = rows.select(F.lit(field).alias("field_name"), F.col(field).alias("text"))
        texts = part if texts is None else texts.unionByName(part)
    spellings = texts.groupBy("field_name", "text").agg(F.count("*").alias("n"))
    totals = spellings.groupBy("field_name").agg(F.sum("n").alias("total"))
    values = spellings.groupBy("field_name", F.lower(F.btrim("text")).alias("value")).agg(
        F.sum("n").alias("row_count"), F.count("text").alias("spelling_count")
    )
    return values.join(F.broadcast(totals), "field_name").select(  # one row per field
        "field_name", "value", "row_count", "spelling_count", (F.col("row_count") / F.col("total")).alias("share")
    )


def changed_evidence(before: DataFrame, after: DataFrame, orders: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Stored orders whose delivery or return evidence differs between two states of the order fact.

    ``order_row_changed`` says whether the order's own row changed in that time as well.
    """
    names = {"delivered_at": "delivered_at", "delivery_timestamp_source": "delivery_source", "return_received_at": "return_received_at"}
    old = before.select("order_id", *(F.col(c).alias(f"{n}_before") for c, n in names.items()))
    new = after.select("order_id", *(F.col(c).alias(f"{n}_after") for c, n in names.items()))
    differs = F.lit(False)
    for name in names.values():
        differs = differs | ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    touched = orders.where((F.col("updated_at") > ts_lit(since)) & (F.col("updated_at") <= ts_lit(until)))
    touched = touched.select(F.col("id").alias("order_id"), F.lit(True).alias("touched")).distinct()
    return old.join(new, "order_id").where(differs).join(touched, "order_id", "left").select(
        "order_id",
        *(f"{name}_{side}" for name in names.values() for side in ("before", "after")),
        F.col("touched").isNotNull().alias("order_row_changed"),
    )
