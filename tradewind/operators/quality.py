"""Validation and quarantine: column contracts, required values, repeated keys,
fatal business rules, source resets and orphaned references.

Findings are small DataFrames (one row per table, column, rule or key); a load
fails the batch on them before writing anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import bounded_broadcast, latest_by, ts_lit
from tradewind.sources.schemas import SOURCE_SCHEMAS

# Columns each staged dataset requires to be filled.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_channels": ("sales_id", "updated_at"),
    "skus": ("id", "stock_quantity", "reserved_quantity", "updated_at"),
    "promotions": ("id", "name", "discount_type", "discount_value", "usage_count", "is_active", "created_at", "updated_at"),
    "sku_on_channel": ("skus_id", "sales_channels_sales_id", "captured_at", "updated_at"),
    "shop_orders": ("id", "order_date", "status", "updated_at"),
    "order_details": ("id", "orders_id", "skus_id", "quantity", "unit_price", "subtotal", "updated_at"),
    "order_status_history": ("id", "orders_id", "new_status", "created_at"),
    "payment_transactions": ("id", "orders_id", "amount", "status", "updated_at"),
    "facebook_reserves": ("id", "created_at", "status", "updated_at"),
    "inventory_movements": (
        "id", "skus_id", "created_at", "on_hand_delta", "on_hand_before", "on_hand_after", "reserved_before",
        "reserved_after", "inventory_version", "operation", "reason", "source",
    ),
}

# Source id column and version column of each keyed source table.
ID_COLUMNS: dict[str, tuple[str, str]] = {
    "sales_channels": ("sales_id", "updated_at"),
    "products": ("id", "updated_at"),
    "skus": ("id", "updated_at"),
    "promotions": ("id", "updated_at"),
    "shop_orders": ("id", "updated_at"),
    "order_details": ("id", "updated_at"),
    "order_status_history": ("id", "created_at"),
    "payment_transactions": ("id", "updated_at"),
    "facebook_reserves": ("id", "updated_at"),
    "inventory_movements": ("id", "created_at"),
    "return_requests": ("id", "updated_at"),
}

# Declared references: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "sales_channels_sales_id", "sales_channels", "sales_id"),
    ("skus", "products_id", "products", "id"),
    ("order_details", "orders_id", "shop_orders", "id"),
    ("order_status_history", "orders_id", "shop_orders", "id"),
    ("payment_transactions", "orders_id", "shop_orders", "id"),
    ("facebook_reserves", "order_id", "shop_orders", "id"),
    ("return_requests", "orders_id", "shop_orders", "id"),
    ("order_details", "skus_id", "skus", "id"),
    ("facebook_reserves", "skus_id", "skus", "id"),
    ("inventory_movements", "skus_id", "skus", "id"),
    ("sku_on_channel", "skus_id", "skus", "id"),
    ("sku_on_channel", "sales_channels_sales_id", "sales_channels", "sales_id"),
    ("order_details", "promotion_id", "promotions", "id"),
)

# Columns whose equality makes two rows of a table copies of each other, so exact
# repeats can be collapsed on them instead of on every column.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "sku_on_channel": ("captured_at", "sales_channels_sales_id", "skus_id"),
    "shop_orders": ("id", "updated_at"),
    "order_details": ("id", "updated_at"),
    "order_status_history": ("id",),
    "payment_transactions": ("id", "updated_at"),
    "facebook_reserves": ("id", "updated_at"),
    "inventory_movements": ("id",),
}


class ContractError(ValueError):
    """A source table does not meet its declared column contract."""


def schema_conformance(
    spark: SparkSession,
    schemas: Mapping[str, T.StructType],
    declared: Mapping[str, T.StructType] = SOURCE_SCHEMAS,
) -> DataFrame:
    """One row per declared (table, column): the file's type and a status.

    ``missing``: no column of that exact name; ``zoned_time``: a declared zone-less
    time stored with a zone; ``type_mismatch``: any other difference.  Extra file
    columns are allowed.  Works on file schemas only, so no data is read.
    """
    rows = []
    for table, contract in declared.items():
        found = {f.name: f.dataType for f in schemas[table].fields} if table in schemas else {}
        table_rows = []
        for field in contract.fields:
            ft = found.get(field.name)
            if ft is None:
                status = "missing"
            elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(ft, T.TimestampType):
                status = "zoned_time"
            elif ft.simpleString() != field.dataType.simpleString():
                status = "type_mismatch"
            else:
                status = "ok"
            table_rows.append([table, field.name, field.dataType.simpleString(), ft.simpleString() if ft else None, status])
        ok = all(r[4] == "ok" for r in table_rows)
        rows.extend(r + [ok] for r in table_rows)
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("declared_type", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def conform_table(files: Mapping[str, DataFrame], contract: T.StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Files of different ages as one table with the columns and types of ``contract``.

    ``defaults`` names the columns that a file may lack, with the value its rows then get.
    Columns are found by name, and undeclared ones are left out.  A file that lacks any
    other column, or holds one in a type that doesn't hold the same values (such as a time
    with a zone), is refused by name before any row is read.
    """
    spark = next(iter(files.values())).sparkSession
    found = schema_conformance(spark, {name: df.schema for name, df in files.items()}, dict.fromkeys(files, contract))
    bad = found.where((F.col("status") != "ok") & ~((F.col("status") == "missing") & F.col("column_name").isin(*defaults)))
    refused = [f"{r.table_name}: {r.column_name} ({r.status})" for r in bad.collect()]
    if refused:
        raise ContractError(", ".join(refused))
    parts = [
        df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(defaults.get(f.name)).cast(f.dataType)).alias(f.name) for f in contract])
        for df in files.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def null_violations(src: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of every required column, repeats included: one aggregate per table."""
    parts = []
    for table, cols in required.items():
        df = src[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        stacked = agg.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("v"),
        ).select("table_name", "v.column_name", "v.null_count")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(src: Mapping[str, DataFrame], ids: Mapping[str, tuple[str, str]] = ID_COLUMNS) -> DataFrame:
    """Source ids held by two or more rows: row count, distinct rows and distinct versions.

    Ids are counted first, so that only rows of repeated ones are shuffled and compared
    in full (NULLs equal).
    """
    parts = []
    for table, (id_col, version) in ids.items():
        df = src[table]
        counted = df.groupBy(F.col(id_col).alias("__repeated")).count().where("count > 1").select("__repeated")
        df = df.join(counted, df[id_col].eqNullSafe(counted["__repeated"]), "left_semi")
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        agg = rows.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
            F.sum("__n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_row_count"),
            F.count_distinct(version).cast("bigint").alias("version_count"),
        )
        parts.append(agg.filter(F.col("row_count") > 1).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_keys(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Staged catalog datasets in which a key repeats, with the number of such keys.

    A repeated key would multiply rows in every join with the dimension.
    """
    keys = {"channels": "channel_id", "skus": "sku_id", "promotions": "promotion_id"}
    parts = [
        staged[dataset].groupBy(key).count().filter("count > 1").agg(F.count(F.lit(1)).alias("repeated")).select(
            F.lit(dataset).alias("dataset"), "repeated"
        )
        for dataset, key in keys.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).filter("repeated > 0")


def rule_violations(channels: DataFrame) -> DataFrame:
    """The load's fatal rule: every sales channel, deleted ones too, needs a non-blank code.

    Only spaces count as blank, as in SQL ``btrim``.
    """
    n = channels.agg(
        F.count_if(F.col("code").isNull() | (F.btrim("code") == "")).cast("bigint").alias("violation_count")
    )
    return n.select(F.lit("blank_channel_code").alias("rule"), "violation_count", (F.col("violation_count") > 0).alias("fails_batch"))


def reused_order_numbers(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Known order ids arriving with a different order number (NULL-safe): a source reset.

    ``stored`` and ``incoming`` hold (order_id, order_number), one row per id.
    """
    s = stored.select("order_id", F.col("order_number").alias("__s"))
    i = incoming.select("order_id", F.col("order_number").alias("__i"))
    n = s.join(i, "order_id", "inner").agg(F.count_if(~F.col("__s").eqNullSafe(F.col("__i"))).cast("bigint").alias("reused_count"))
    return n.select("reused_count", (F.col("reused_count") > 0).alias("fails_batch"))


def split_versions(orders: DataFrame, split: datetime) -> tuple[DataFrame, DataFrame]:
    """Latest order row per id at or before ``split`` (stored) and after it (incoming)."""
    at = ts_lit(split)
    cur = latest_by(orders.filter(F.col("updated_at") <= at), "id", [F.col("updated_at").desc()])
    inc = latest_by(orders.filter(F.col("updated_at") > at), "id", [F.col("updated_at").desc()])
    return cur, inc


def orphan_keys(src: Mapping[str, DataFrame], references=REFERENCES, copy_keys=COPY_KEYS) -> DataFrame:
    """Per declared reference: child rows (exact repeats once) whose non-NULL key has no parent."""
    parts = []
    for child, col, parent, pcol in references:
        c = src[child]
        keys = copy_keys.get(child)
        c = c.dropDuplicates(list(keys)) if keys else c
        p = src[parent].select(F.col(pcol).alias("__p")).distinct()
        o = c.filter(F.col(col).isNotNull()).join(p, F.col(col) == F.col("__p"), "left_anti")
        agg = o.agg(
            F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
            F.count_distinct(col).cast("bigint").alias("orphan_keys"),
        )
        parts.append(
            agg.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_channel_stock(
    channel_stock: DataFrame, sku_ids: DataFrame, channel_ids: DataFrame, broadcast_max_rows: int = 100_000
) -> DataFrame:
    """One reject per SKU having a staged pair whose SKU or channel is unknown;
    the payload is its lowest such channel. The channel ids are broadcast while
    they stay within ``broadcast_max_rows``."""
    s = sku_ids.select(F.col("sku_id").alias("__sid")).distinct()
    c = channel_ids.select(F.col("channel_id").alias("__cid")).distinct()
    c = bounded_broadcast(c, broadcast_max_rows, sized=channel_ids)
    j = channel_stock.select("sku_id", "channel_id").join(s, F.col("sku_id") == F.col("__sid"), "left").join(
        c, F.col("channel_id") == F.col("__cid"), "left"
    )
    bad = j.filter(F.col("__sid").isNull() | F.col("__cid").isNull()).select(
        "sku_id",
        "channel_id",
        F.col("__sid").isNotNull().alias("sku_known"),
        F.col("__cid").isNotNull().alias("channel_known"),
    )
    return latest_by(bad, "sku_id", [F.col("channel_id").asc()])
