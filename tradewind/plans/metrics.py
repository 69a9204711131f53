"""Consumer metrics over the marts: lifecycle, repeat buyers, stock cover, payment
outcomes, cohort rates, revenue shares, rankings, approximate counts and the masked export.

Windows are inclusive business-date ranges.  Rates are doubles and NULL when
their denominator is 0.  Distinct counts over a window are computed over the
window's rows, never summed from daily counts.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import business_date, date_of_key, money_sum
from tradewind.plans import marts as M
from tradewind.plans.warehouse import Warehouse


def _rate(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def _in_window(col: str | Column, start: date, end: date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c <= F.lit(end))


def customer_lifecycle(dw: Warehouse, start: date, end: date, as_of: date) -> DataFrame:
    """New, repeat and lapsed flags of known customers for a window; flags are independent."""
    prof = M.customer_profile(dw).select("customer_id", "first_order_date", "last_order_date")
    o = dw.fact_order.filter(M.booked_order() & (F.col("customer_id") != 0))
    bought = (
        o.filter(_in_window(date_of_key("order_date_key"), start, end))
        .select("customer_id")
        .distinct()
        .withColumn("__b", F.lit(True))
    )
    j = prof.join(bought, "customer_id", "left")
    in_win = F.coalesce(F.col("__b"), F.lit(False))
    return j.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        in_win.alias("bought_in_window"),
        _in_window("first_order_date", start, end).alias("is_new"),
        ((F.col("first_order_date") < F.lit(start)) & in_win).alias("is_repeat"),
        (F.col("last_order_date") < F.date_sub(F.lit(as_of), dw.settings.lapse_days)).alias("is_lapsed"),
    )


def product_repeat_buyers(dw: Warehouse, start: date, end: date) -> DataFrame:
    """Per product: distinct known buyers in the window and how many of them are repeat buyers.

    Two aggregation levels: (product, customer) first, then product.
    """
    lines = M.booked_lines(dw).filter(F.col("customer_id") != 0).join(dw.dim_sku.select("sku_id", "product_id"), "sku_id", "left")
    d = date_of_key("date_key")
    per_buyer = lines.groupBy("product_id", "customer_id").agg(
        F.count_distinct(F.when(_in_window(d, start, end), F.col("order_id"))).alias("__win_orders"),
        F.bool_or(d < F.lit(start)).alias("__before"),
    ).filter(F.col("__win_orders") > 0)
    return per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyer_count"),
        F.count_if((F.col("__win_orders") >= 2) | F.col("__before")).cast("bigint").alias("repeat_buyer_count"),
    )


def days_of_cover(dw: Warehouse, start: date, end: date, stock_of: Warehouse | None = None) -> DataFrame:
    """Days the available stock of each product lasts at the window's booked sales rate.

    The stock comes from ``stock_of`` if given, so that an earlier stock level can be
    held against all sales of the window.
    """
    days = (end - start).days + 1
    stock = M.product_stock_latest(stock_of or dw).select("product_id", "available_quantity")
    sold = (
        M.sales_product_daily(dw)
        .filter(_in_window("business_date", start, end))
        .groupBy("product_id")
        .agg(F.sum("units_sold").cast("bigint").alias("__u"))
    )
    j = stock.join(sold, stock["product_id"].eqNullSafe(sold["product_id"]), "left").select(
        stock["product_id"], "available_quantity", F.coalesce("__u", F.lit(0)).cast("bigint").alias("units_sold")
    )
    return j.select(
        "product_id",
        "available_quantity",
        "units_sold",
        F.when(F.col("units_sold") != 0, F.col("available_quantity").cast("double") / (F.col("units_sold").cast("double") / days)).alias(
            "days_of_cover"
        ),
    )


def social_payment_outcomes(dw: Warehouse, cutoff: datetime) -> DataFrame:
    """Per channel: eligible social orders due by the cutoff, and how many were overdue or paid late."""
    a = M.social_order_action(dw)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    matured = F.col("is_eligible") & (F.col("payment_due_at") <= cut)
    paid_by = F.coalesce(F.col("paid_in_full_at") <= cut, F.lit(False))
    overdue = matured & ~paid_by
    late = matured & paid_by & (F.col("paid_in_full_at") > F.col("payment_due_at"))
    agg = a.groupBy("channel_code").agg(
        F.count_if(matured).cast("bigint").alias("matured_count"),
        F.count_if(overdue).cast("bigint").alias("overdue_count"),
        F.count_if(late).cast("bigint").alias("late_count"),
        F.count_if(overdue | late).cast("bigint").alias("missed_count"),
    )
    return agg.withColumn("missed_rate", _rate("missed_count", "matured_count"))


def cohort_rates(dw: Warehouse, start: date, end: date) -> DataFrame:
    """Cancellation, delivery and return rates of the window's order-date population per channel."""
    c = M.order_cohort_daily(dw).filter(_in_window("business_date", start, end))
    agg = c.groupBy("channel_id").agg(
        *[
            F.sum(x).cast("bigint").alias(x)
            for x in ("order_count_all", "booked_order_count", "cancelled_order_count", "delivered_order_count", "returned_order_count")
        ]
    )
    return agg.select(
        "*",
        _rate("cancelled_order_count", "order_count_all").alias("cancel_rate"),
        _rate("delivered_order_count", "booked_order_count").alias("delivery_rate"),
        _rate("returned_order_count", "delivered_order_count").alias("return_rate"),
    )


def _delivered_window(dw: Warehouse, start: date, end: date, channel_code: str | None) -> DataFrame:
    d = M.delivered_sku_daily(dw).filter(_in_window("business_date", start, end))
    if channel_code is not None:
        d = d.filter(F.col("channel_code") == channel_code)
    return d


def revenue_shares(dw: Warehouse, start: date, end: date, channel_code: str | None = None) -> DataFrame:
    """Category share of delivered revenue, product share of its category, SKU share of its product.

    A product's total is a window over its few SKUs.  Category totals are aggregated and
    joined back; the grand total is one row.
    """
    d = _delivered_window(dw, start, end, channel_code).join(dw.dim_sku.select("sku_id", "category_id"), "sku_id", "left")
    sku = d.groupBy("category_id", "product_id", "sku_id").agg(money_sum("line_subtotal_amount").alias("sku_amount"))
    total = F.broadcast(sku.agg(money_sum("sku_amount").alias("total_amount")).withColumn("__one", F.lit(1)))
    wp = Window.partitionBy("category_id", "product_id")
    categories = sku.groupBy(F.col("category_id").alias("category")).agg(money_sum("sku_amount").alias("category_amount"))
    j = (
        sku.withColumn("product_amount", F.sum("sku_amount").over(wp).cast("decimal(18,2)"))
        .join(categories, F.col("category_id").eqNullSafe(F.col("category")))
        .withColumn("__one", F.lit(1))
        .join(total, "__one")
    )
    return j.select(
        "category_id",
        "product_id",
        "sku_id",
        "sku_amount",
        "product_amount",
        "category_amount",
        "total_amount",
        _rate("category_amount", "total_amount").alias("category_share"),
        _rate("product_amount", "category_amount").alias("product_share"),
        _rate("sku_amount", "product_amount").alias("sku_share"),
    )


def product_sku_ranking(
    dw: Warehouse, start: date, end: date, channel_code: str | None = None, rank_by: str = "units"
) -> DataFrame:
    """Every sold SKU ranked within its product by delivered units or revenue; no truncation."""
    if rank_by not in ("units", "revenue"):
        raise ValueError("rank_by must be 'units' or 'revenue'")
    d = _delivered_window(dw, start, end, channel_code)
    agg = d.groupBy("product_id", "sku_id").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"), money_sum("line_subtotal_amount").alias("line_subtotal_amount")
    )
    measure = "units_sold" if rank_by == "units" else "line_subtotal_amount"
    w = Window.partitionBy("product_id")
    return agg.select(
        "product_id",
        "sku_id",
        "units_sold",
        "line_subtotal_amount",
        F.row_number().over(w.orderBy(F.col(measure).desc(), F.col("sku_id").asc())).cast("int").alias("sku_rank"),
        F.sum("units_sold").over(w).cast("bigint").alias("product_units"),
        F.sum("line_subtotal_amount").over(w).cast("decimal(18,2)").alias("product_amount"),
    )


def province_ranking(dw: Warehouse, start: date, end: date, k: int = 10) -> DataFrame:
    """Top-k provinces by booked sales over a window, with period-wide distinct buyers (guests excluded)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    o = dw.fact_order.filter(
        F.col("province_name").isNotNull() & _in_window(date_of_key("order_date_key"), start, end)
    )
    agg = o.groupBy("province_name").agg(
        F.count_if(M.booked_order()).cast("bigint").alias("booked_order_count"),
        money_sum(F.when(M.booked_order(), F.col("total_amount"))).alias("booked_sales_amount"),
        F.count_distinct("buyer_id").cast("bigint").alias("distinct_buyer_count"),
    )
    ranked = agg.orderBy(F.col("booked_sales_amount").desc(), F.col("province_name").asc()).limit(k)
    w = Window.orderBy(F.col("booked_sales_amount").desc(), F.col("province_name").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("province_rank"),
        "province_name",
        "booked_order_count",
        "booked_sales_amount",
        "distinct_buyer_count",
    )


def approx_distinct_buyers_daily(dw: Warehouse, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per order date and province.

    The sketch lists the values of small groups one by one, which makes those estimates
    all but exact; large groups have a standard error near 0.8%.  Sketches are merged
    map-side, so memory per group is fixed however many orders it has.
    """
    o = dw.fact_order.filter(F.col("province_name").isNotNull())
    sketch = F.hll_sketch_agg("buyer_id", log_buckets)
    return o.groupBy(F.col("order_date_key").alias("date_key"), "province_name").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_buyer_count")
    )


def approx_order_value_quantiles(dw: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of booked order value per channel.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    map-side; accuracy 10000 bounds the rank error by 1/10000, well within 1%, and
    every returned value is one of the group's totals.
    """
    o = dw.fact_order.filter(M.booked_order())
    agg = o.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("booked_order_count"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "channel_id",
        "booked_order_count",
        F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(18,2)").alias("p99"),
    )


# Mask shown in place of a personal name: block characters only, so it carries no
# letter or digit that a name could be spelled with.
NAME_MASK = "\u2588" * 6


#: What an export does with each text column: ``mask`` hides personal names, ``drop``
#: leaves the column out, ``copy`` shares it.  A column that isn't listed is refused.
SHARING_POLICY = {
    "customer_name": "mask",
    "buyer_name": "mask",
    "recipient_name": "mask",
    "code": "drop",
    "order_number": "copy",
    "latest_province_name": "copy",
    "latest_postal_code": "copy",
    "province_name": "copy",
    "postal_code": "copy",
    "channel_code": "copy",
    "channel_name": "copy",
    "first_channel_code": "copy",
    "channel_codes": "copy",
    "promotion_name": "copy",
    "discount_type": "copy",
}


def for_sharing(report: DataFrame) -> DataFrame:
    """A report as people outside the analytics team may see it (``SHARING_POLICY``).

    NULL names stay NULL.  Raises ``ValueError`` for a text column without a policy.
    """
    columns = []
    for column in report.schema:
        policy = SHARING_POLICY.get(column.name) if "string" in column.dataType.simpleString() else "copy"
        if policy is None:
            raise ValueError(f"no sharing policy for column {column.name}")
        if policy == "mask":
            columns.append(F.when(F.col(column.name).isNotNull(), F.lit(NAME_MASK)).alias(column.name))
        elif policy == "copy":
            columns.append(F.col(column.name))
    return report.select(*columns)


SHARED_REPORTS = {"customer_profile": M.customer_profile, "sales_buyer_daily": M.sales_buyer_daily, "promotion_terms": M.promotion_terms}


def write_masked_exports(dw: Warehouse, folder: str) -> DataFrame:
    """Write all shared reports under a new ``folder``; returns a list of them (``report``, ``path``).

    The list is written last, to ``<folder>/reports``, so an export without it is unfinished.
    """
    spark = dw.fact_order.sparkSession
    shared = {name: for_sharing(report(dw)) for name, report in SHARED_REPORTS.items()}  # refuses before writing
    for name, report in shared.items():
        report.write.mode("errorifexists").parquet(f"{folder}/{name}")
    done = spark.createDataFrame([(name, f"{folder}/{name}") for name in shared], "report string, path string")
    done.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/reports")
    return done
