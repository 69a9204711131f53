"""Structured Streaming jobs over the change extracts.

Change tables are read with ``readStream`` and drained with
``trigger(availableNow=True)``; progress lives in the query's checkpoint under
the session's shared checkpoint folder.  Results are kept as versioned Parquet
tables: each micro-batch writes a new version to a fresh path and then a commit
row, so a micro-batch replayed after a restart finds its commit and changes
nothing, and a crash before the commit leaves the previous version in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import bounded_broadcast, business_date, date_key, money_sum, norm_status
from tradewind.functions.columns import MONEY
from tradewind.settings import DEFAULT_SETTINGS, Settings
from tradewind.sources import SOURCE_SCHEMAS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_change_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of a source table; ``<table>.parquet`` may be one file or a folder of files."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    fs, p = _fs(spark, path)
    schema = SOURCE_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


class VersionedTable:
    """A table rewritten once per micro-batch epoch, committed by a commit row.

    Versions live at ``<root>/data/epoch=<n>/attempt=<id>``; commit rows (epoch,
    path) at ``<root>/commits``.  Nothing is overwritten or deleted.
    """

    COMMIT_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("path", T.StringType())])

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        fs, p = _fs(self.spark, f"{self.root}/commits")
        if not fs.exists(p):
            return None
        return self.spark.read.schema(self.COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def committed(self, epoch: int) -> bool:
        c = self._commits()
        return c is not None and c.filter(F.col("epoch") == epoch).limit(1).count() > 0

    def latest(self) -> DataFrame | None:
        c = self._commits()
        if c is None:
            return None
        row = c.orderBy(F.col("epoch").desc()).limit(1).collect()
        return self.spark.read.parquet(row[0]["path"]) if row else None

    def write(self, epoch: int, df: DataFrame) -> None:
        path = f"{self.root}/data/epoch={epoch}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        commit = self.spark.createDataFrame([(epoch, path)], self.COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def replace_by_key(current: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` replace the stored rows with the same key; other rows stay."""
    if current is None:
        return changed
    return current.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*current.columns))


def _drain(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str = "update") -> None:
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _stream_root(spark: SparkSession, name: str) -> str:
    from tradewind.plans.load import default_store_root

    return default_store_root(spark, name)


ORDER_STATE_COLUMNS = ["status", "deleted_at", "total_price", "order_date", "sales_channels_sales_id", "updated_at"]


def order_state_aggregate(changes: DataFrame) -> DataFrame:
    """Current version per order from a change stream, with the number of distinct versions.

    Exact repeats and re-sent versions are dropped by streaming deduplication on
    (id, updated_at); the aggregate keeps the row with the latest ``updated_at``,
    so a late, older row never rolls an order back.
    """
    d = changes.dropDuplicates(["id", "updated_at"])
    return d.groupBy("id").agg(
        F.max_by(F.struct(*ORDER_STATE_COLUMNS), F.col("updated_at")).alias("r"),
        F.count(F.lit(1)).cast("bigint").alias("version_count"),
    ).select(F.col("id").alias("order_id"), "r.*", "version_count")


def _booked_contributions(orders: DataFrame, channels: DataFrame, sign: int, settings: Settings) -> DataFrame:
    ch = bounded_broadcast(channels.select(F.col("sales_id").alias("__ch")), settings.broadcast_max_rows, sized=channels)
    o = orders.join(ch, F.col("sales_channels_sales_id") == F.col("__ch"), "left")
    st = norm_status("status")
    live = F.col("deleted_at").isNull()
    booked = live & (st != "cancelled")
    cancelled = live & (st == "cancelled")
    amt = F.col("total_price").cast(MONEY)
    s = F.lit(sign)
    return o.select(
        date_key(business_date("order_date", settings.zone)).alias("date_key"),
        F.when(F.col("__ch").isNotNull(), F.col("sales_channels_sales_id")).otherwise(F.lit(0)).cast("bigint").alias("channel_id"),
        (s * 1).cast("bigint").alias("order_count"),
        (s * F.when(booked, 1).otherwise(0)).cast("bigint").alias("booked_order_count"),
        (s * F.when(booked, amt).otherwise(F.lit(0))).alias("booked_sales_amount"),
        (s * F.when(cancelled, 1).otherwise(0)).cast("bigint").alias("cancelled_order_count"),
        (s * F.when(cancelled, amt).otherwise(F.lit(0))).alias("cancelled_sales_amount"),
    )


def _apply_deltas(current: DataFrame | None, deltas: DataFrame) -> DataFrame:
    keys = ["date_key", "channel_id"]
    parts = deltas if current is None else current.unionByName(deltas)
    agg = parts.groupBy(*keys).agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("booked_order_count").cast("bigint").alias("booked_order_count"),
        money_sum("booked_sales_amount").alias("booked_sales_amount"),
        F.sum("cancelled_order_count").cast("bigint").alias("cancelled_order_count"),
        money_sum("cancelled_sales_amount").alias("cancelled_sales_amount"),
    )
    return agg.filter(F.col("order_count") != 0)


def run_order_stream(
    spark: SparkSession, source_dir: str, root: str, settings: Settings = DEFAULT_SETTINGS, max_files: int | None = None
) -> tuple[VersionedTable, VersionedTable]:
    """Drain the order change stream into the per-order state and the daily booked sales.

    Each micro-batch replaces the changed orders' state and applies their daily
    sales deltas: the previous version of each changed order is retracted and the
    new one added, so an order moves between groups as its versions change.
    """
    state = VersionedTable(spark, f"{root}/order_state")
    daily = VersionedTable(spark, f"{root}/booked_sales_daily")
    channels = spark.read.parquet(f"{source_dir.rstrip('/')}/sales_channels.parquet")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        if state.committed(epoch) and daily.committed(epoch):
            return
        changed = batch.persist()
        prev = state.latest()
        new_state = replace_by_key(prev, changed, ["order_id"])
        new_contrib = _booked_contributions(changed, channels, 1, settings)
        if prev is not None:
            old = prev.join(changed.select("order_id"), "order_id", "left_semi")
            deltas = _booked_contributions(old, channels, -1, settings).unionByName(new_contrib)
        else:
            deltas = new_contrib
        if not daily.committed(epoch):
            daily.write(epoch, _apply_deltas(daily.latest(), deltas))
        if not state.committed(epoch):
            state.write(epoch, new_state)
        changed.unpersist()

    _drain(order_state_aggregate(read_change_stream(spark, source_dir, "shop_orders", max_files)), f"{root}/checkpoint", on_batch)
    return state, daily


def stream_order_state(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current state of every order after draining the order change stream."""
    state, _ = run_order_stream(spark, source_dir, root or _stream_root(spark, "order-stream"), max_files=max_files)
    df = state.latest()
    return df.select(
        "order_id",
        "status",
        (norm_status("status") == "cancelled").alias("is_cancelled"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("total_price").alias("total_amount"),
        "updated_at",
        "version_count",
    )


def stream_booked_sales_daily(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Booked and cancelled orders per order date and channel, kept from the order change stream."""
    _, daily = run_order_stream(spark, source_dir, root or _stream_root(spark, "order-stream"), max_files=max_files)
    return daily.latest().select(
        "date_key", "channel_id", "booked_order_count", "booked_sales_amount", "cancelled_order_count", "cancelled_sales_amount"
    )


def movement_daily_aggregate(changes: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Net stock changes per business day and SKU, each movement id counted once however late it arrives."""
    d = changes.dropDuplicates(["id"])
    return d.groupBy(date_key(business_date("created_at", settings.zone)).alias("date_key"), F.col("skus_id").alias("sku_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("movement_count"),
        F.sum("on_hand_delta").cast("bigint").alias("on_hand_change"),
        F.sum("reserved_delta").cast("bigint").alias("reserved_change"),
    )


def stream_movement_daily(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain the movement stream into the daily per-SKU stock change table."""
    root = root or _stream_root(spark, "movement-stream")
    table = VersionedTable(spark, f"{root}/movement_daily")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        if not table.committed(epoch):
            table.write(epoch, replace_by_key(table.latest(), batch, ["date_key", "sku_id"]))

    _drain(movement_daily_aggregate(read_change_stream(spark, source_dir, "inventory_movements", max_files)), f"{root}/checkpoint", on_batch)
    return table.latest()


#: Change tables, with the column that names a row's order where orders are worked out from them.
CHANGE_TABLES = {
    "shop_orders": "id",
    "order_details": "orders_id",
    "order_status_history": "orders_id",
    "return_requests": "orders_id",
    "payment_transactions": None,
    "facebook_reserves": None,
    "inventory_movements": None,
}
FIXED_TABLES = ("sales_channels", "products", "skus", "promotions", "sku_on_channel")


class LandedChanges:
    """The source rows that a stream has brought, cut into parts by order id.

    Lines, events and receipts may come before their order, and wait here for it.  A
    micro-batch reads only the parts of the orders that it touches, and finds there all
    that ever came for them.  Rows that are landed again after a failure are exact
    repeats, which the extracts collapse.
    """

    def __init__(self, spark: SparkSession, root: str, part_ids: int) -> None:
        self.spark, self.root, self.part_ids = spark, root, part_ids

    def _part(self, table: str) -> Column:
        order = CHANGE_TABLES[table]
        return F.coalesce(F.expr(f"{order} div {self.part_ids}") if order else F.lit(None), F.lit(0)).cast("bigint").alias("part")

    def _read(self, table: str, folders: str, parts: set[int] | None = None) -> DataFrame:
        schema = SOURCE_SCHEMAS[table]
        fs, pattern = _fs(self.spark, f"{self.root}/{table}/{folders}")
        found = [status.getPath() for status in fs.globStatus(pattern) or []]
        paths = [p.toString() for p in found if parts is None or int(p.getName().removeprefix("part=")) in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Without the base path, Spark takes the folders of several parts for tables of their own.
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return reader.parquet(*paths).select(*schema.fieldNames())

    def land(self, table: str, epoch: int, rows: DataFrame) -> DataFrame:
        """Store what a micro-batch brought of a table; returns it read back."""
        cut = rows.select("*", self._part(table), F.lit(epoch).alias("epoch")).hint("rebalance", "part")
        cut.write.mode("append").partitionBy("part", "epoch").parquet(f"{self.root}/{table}")
        return self._read(table, f"part=*/epoch={epoch}")

    def around(self, arrived: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Everything landed near the orders that the arrived rows belong to; of other tables, the arrived rows."""
        by_order = [t for t, order in CHANGE_TABLES.items() if order]
        touched = reduce(DataFrame.union, [arrived[t].select(self._part(t)) for t in by_order])
        parts = {r.part for r in touched.distinct().collect()}
        return {**arrived, **{t: self._read(t, "part=*", parts) for t in by_order}}


def stream_change_load(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Continuous warehouse load: change tables arrive as one tagged stream; each
    micro-batch lands its rows and runs the same incremental load as the batch job.

    A micro-batch stages the rows it brought, whatever their change time, so late ones
    count.  Lines and events that came before their order are staged with the order.
    Returns the distinct source ids the warehouse holds per dataset.
    """
    from tradewind.plans import load as L
    from tradewind.sources import Source

    root = (root or _stream_root(spark, "change-load")).rstrip("/")
    landed = LandedChanges(spark, f"{root}/landing", DEFAULT_SETTINGS.part_ids)
    store_root = f"{root}/warehouse"
    fixed = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in FIXED_TABLES}
    tagged = None
    for t in CHANGE_TABLES:
        s = read_change_stream(spark, source_dir, t, max_files).select(
            F.lit(t).alias("table_name"),
            *[(F.struct("*") if t == other else F.lit(None).cast(SOURCE_SCHEMAS[other])).alias(other) for other in CHANGE_TABLES],
        )
        tagged = s if tagged is None else tagged.unionByName(s)
    done = VersionedTable(spark, f"{root}/applied")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        if done.committed(epoch):
            return
        b = batch.persist()
        arrived = {t: landed.land(t, epoch, b.where(F.col("table_name") == t).select(f"{t}.*")) for t in CHANGE_TABLES}
        b.unpersist()
        src = Source(spark, frames={**fixed, **landed.around(arrived)})
        mode = "incremental" if L.WarehouseStore(spark, store_root).last_applied() else "full"
        L.run_load(spark, source_dir, store_root, mode, batch_id=f"stream-{epoch}", source=src, arrived=arrived)
        done.write(epoch, spark.createDataFrame([(epoch,)], "epoch bigint"))

    _drain(tagged, f"{root}/checkpoint", on_batch, mode="append")
    dw = L.WarehouseStore(spark, store_root).current()
    counts = [
        ("channels", dw.dim_channel.filter("channel_id != 0").select("channel_id")),
        ("skus", dw.dim_sku.filter("sku_id != 0").select("sku_id")),
        ("promotions", dw.dim_promotion.select("promotion_id")),
        ("promotion_categories", dw.bridge_promotion_category.select("promotion_id", "category_id")),
        ("orders", dw.fact_order.select("order_id")),
        ("status_history", dw.fact_status_event.select("event_id")),
        ("order_lines", dw.fact_order_line.select("line_id")),
        ("reserves", dw.fact_reserve.select("reserve_id")),
        ("payments", dw.fact_payment.select("payment_id")),
        ("movements", dw.fact_movement.select("movement_id")),
        ("channel_stock", dw.fact_channel_inventory_daily.select("sku_id", "channel_id")),
    ]
    out = None
    for name, ids in counts:
        part = ids.distinct().agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows")).select(
            F.lit(name).alias("dataset"), "stored_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
