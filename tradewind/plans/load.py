"""Load jobs: full and incremental batches into a stored warehouse, all or nothing.

A load stages the extracts, works out which stored rows they change and hands those to
the store (see ``plans.store`` for how it lies on disk).  An incremental load stages
changed rows only; the ids of the orders they touch then decide which orders, lines and
social facts are worked out anew.

Replaying a succeeded batch id changes nothing; a failed one may be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import date_key, latest_by, ts_lit, upsert
from tradewind.operators import dimensions as D
from tradewind.operators import extracts as X
from tradewind.operators import facts as FX
from tradewind.operators import payments as P
from tradewind.operators import quality as Q
from tradewind.plans.store import (
    SNAPSHOT_STATE_SCHEMA,
    TABLE_KEYS,
    WATERMARK_SCHEMA,
    StoredTable,
    WarehouseStore,
    changed_rows,
)
from tradewind.plans.warehouse import (
    STAGED_DATASETS,
    Warehouse,
    all_channel_captures,
    build_warehouse,
    observed_dates,
    stage,
)
from tradewind.settings import DEFAULT_SETTINGS, Settings
from tradewind.sources import SOURCE_SCHEMAS, SOURCE_TABLES, Source, latest_change
from tradewind.sources.tables import CHANGE_COLUMN

EPOCH = datetime(1970, 1, 1)


# Warehouse tables by when a load can fill them: each after those it is built from, those
# of one group side by side.
LOAD_GROUPS = (
    ("dim_channel", "dim_sku", "dim_promotion", "dim_customer"),
    ("fact_order",),
    (
        "dim_date",
        "bridge_promotion_category",
        "fact_order_line",
        "fact_reserve",
        "fact_payment",
        "fact_status_event",
        "fact_movement",
        "fact_inventory_daily",
        "fact_channel_inventory_daily",
        "fact_promotion_daily",
    ),
    ("fact_social_order",),
)
# Jobs of one load that run side by side.
AT_ONCE = 8


def at_once(*steps: Callable[[], Any]) -> list[Any]:
    """Results of steps that don't need each other; the first failure is raised.

    Most steps of a small load keep few cores busy, so they share the cluster.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(lambda step: step(), steps))


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


# Change datasets read incrementally: (dataset, watermark entity, id column of the staged rows).
CHANGE_DATASETS: tuple[tuple[str, str, str], ...] = (
    ("orders", "orders", "order_id"),
    ("status_history", "order_status_history", "event_id"),
    ("order_lines", "order_lines", "line_id"),
    ("reserves", "facebook_reserves", "reserve_id"),
    ("payments", "payment_transactions", "payment_id"),
    ("movements", "inventory_movements", "movement_id"),
)
# Snapshot datasets that also leave a watermark.
SNAPSHOT_WATERMARKS: tuple[tuple[str, str, str], ...] = (
    ("channels", "sales_channels", "channel_id"),
    ("skus", "skus", "sku_id"),
    ("channel_stock", "sku_on_channel", "sku_id"),
)
REJECTING_DATASETS = {"order_lines": "order_lines", "movements": "inventory_movements", "channel_stock": "sku_on_channel"}

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("entity_name", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.MapType(T.StringType(), T.LongType())),
    ]
)


def change_time(dataset: str, df: DataFrame):
    """Change time a watermark and an incremental window use for a staged dataset."""
    return F.col("movement_at") if dataset == "movements" else F.col("changed_at")


def keyset_window(df: DataFrame, ts: str, id_col: str, start: datetime, cursor_id: int, cutoff: datetime) -> DataFrame:
    """Rows after the (time, id) cursor and at or before the cutoff.

    Written as scalar comparisons so the time bounds push down to the Parquet scan.
    """
    s = ts_lit(start)
    return df.filter(
        (F.col(ts) >= s) & ((F.col(ts) > s) | (F.col(id_col) > F.lit(cursor_id))) & (F.col(ts) <= ts_lit(cutoff))
    )


def window_start(watermark: tuple[datetime, int] | None, overlap_minutes: int) -> tuple[datetime, int]:
    """Cursor of an incremental read: the watermark less the overlap; its id only without overlap."""
    if watermark is None:
        return EPOCH, 0
    t, i = watermark
    if overlap_minutes == 0:
        return t, int(i)
    return t - timedelta(minutes=overlap_minutes), 0


def incremental_orders_window(
    orders: DataFrame, cursor_time: datetime | None, cursor_id: int | None, overlap_minutes: int, cutoff: datetime
) -> DataFrame:
    """Order change rows an incremental extract reads, all versions and repeats included."""
    wm = None if cursor_time is None else (cursor_time, cursor_id or 0)
    start, cid = window_start(wm, overlap_minutes)
    return keyset_window(orders, "updated_at", "id", start, cid, cutoff)


#: Source table and columns of each change dataset whose changes carry its own time.
WINDOWED_TABLES = {
    "order_lines": "order_details",
    "reserves": "facebook_reserves",
    "payments": "payment_transactions",
    "movements": "inventory_movements",
}
#: Source table, key of a staged row, and whether a row may have waited for its order.
ARRIVING = {
    "orders": ("shop_orders", "order_id", False),
    "status_history": ("order_status_history", "event_id", True),
    "order_lines": ("order_details", "line_id", True),
    "reserves": ("facebook_reserves", "reserve_id", False),
    "payments": ("payment_transactions", "payment_id", False),
    "movements": ("inventory_movements", "movement_id", False),
}


def changed_since(src: Source, table: str, start: datetime) -> DataFrame:
    """Rows of a change table from ``start`` on.

    Taken before the latest row per id is chosen, so the bound reaches the Parquet
    scan; an id whose latest row is older has no row here either.
    """
    return src.raw(table).filter(F.col(CHANGE_COLUMN[table]) >= ts_lit(start))


def stage_changes(src: Source, at: datetime, watermarks: DataFrame | None, overlap_minutes: int) -> dict[str, DataFrame]:
    """Change datasets staged from each one's watermark less the overlap, up to ``at``.

    Source rows are left out before the latest row per id is chosen, so that old ones are
    neither sorted nor shuffled.
    """
    marks = {} if watermarks is None else {r[0]: (r[1], r[2]) for r in watermarks.collect()}
    starts = {dataset: window_start(marks.get(entity), overlap_minutes) for dataset, entity, _ in CHANGE_DATASETS}
    recent = {t: changed_since(src, t, starts[dataset][0]) for dataset, t in WINDOWED_TABLES.items()}
    staged = {dataset: stage(src.with_frames(recent), at)[dataset] for dataset in WINDOWED_TABLES}

    orders = src.with_frames({"shop_orders": changed_since(src, "shop_orders", starts["orders"][0])})
    window = keyset_window(X.order_versions(orders), "order_updated_at", "order_id", *starts["orders"], at)
    changed = X.extract_orders(orders).join(window.select("order_id"), "order_id", "left_semi")

    # An event counts as changed when its order is.
    since = starts["status_history"][0]
    touched = src["shop_orders"].where(F.col("updated_at") >= ts_lit(since)).select(F.col("id").alias("touched_id")).distinct()
    events = src["order_status_history"]
    near = events.join(touched, F.col("orders_id") == F.col("touched_id"), "left").where(
        (F.col("created_at") >= ts_lit(since)) | F.col("touched_id").isNotNull()
    )
    staged["status_history"] = X.extract_status_history(src.with_frames({"order_status_history": near.select(*events.columns)}))
    for dataset, _, id_col in CHANGE_DATASETS:
        if dataset != "orders":
            ts = "movement_at" if dataset == "movements" else "changed_at"
            staged[dataset] = keyset_window(staged[dataset], ts, id_col, *starts[dataset], at)
    return {"orders": changed, **staged}


def arrived_rows(dataset: str, staged: DataFrame, arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Staged rows whose source rows have just arrived, however old their change time.

    Events and lines also count as arrived when their order does: until then they
    couldn't be stored.
    """
    table, key, waits = ARRIVING[dataset]
    ids = arrived[table].select(F.col("id").cast("bigint").alias(key)).distinct()
    if not waits:
        return staged.join(ids, key, "left_semi")
    orders = arrived["shop_orders"].select(F.col("id").cast("bigint").alias("order_id")).distinct()
    marked = staged.join(orders.withColumn("order_came", F.lit(True)), "order_id", "left")
    marked = marked.join(ids.withColumn("came", F.lit(True)), key, "left")
    return marked.where("came OR order_came").select(*staged.columns)


def compute_watermarks(
    staged: Mapping[str, DataFrame], src: Mapping[str, DataFrame], reject_counts: Mapping[str, int]
) -> DataFrame:
    """Highest (change time, id) per entity among staged rows; entities with rejects are left out."""
    parts = []
    for dataset, entity, id_col in CHANGE_DATASETS + SNAPSHOT_WATERMARKS:
        if reject_counts.get(dataset, 0) > 0:
            continue
        df = staged[dataset]
        if dataset == "orders":
            rows = df.select(F.col(id_col).alias("id"), "changed_at").join(
                X.order_versions(src).select(F.col("order_id").alias("id"), F.col("order_updated_at").alias("t")), "id"
            )
            rows = rows.select("id", "t")
        else:
            rows = df.select(F.col(id_col).cast("bigint").alias("id"), change_time(dataset, df).alias("t"))
        best = rows.agg(F.max(F.struct("t", "id")).alias("m"))
        parts.append(
            best.filter(F.col("m").isNotNull()).select(
                F.lit(entity).alias("entity_name"), F.col("m.t").alias("last_changed_at"), F.col("m.id").alias("last_source_id")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advance_watermarks(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Keep, per entity, the greater of the stored and the new (time, id); strictly forward only."""
    if stored is None:
        return new
    both = stored.withColumn("__s", F.lit(1)).unionByName(new.withColumn("__s", F.lit(0)))
    best = latest_by(
        both, "entity_name", [F.col("last_changed_at").desc(), F.col("last_source_id").desc(), F.col("__s").desc()]
    )
    return best.drop("__s")


def admit_snapshots(
    spark: SparkSession,
    state: DataFrame | None,
    sizes: Mapping[str, int],
    cutoff: datetime,
    created_at: datetime,
) -> DataFrame:
    """Per snapshot entity: whether this batch's whole-table snapshot may be applied.

    It applies only if (cutoff, batch creation) is strictly after the stored marker.
    Empty id snapshots are skipped, so a failed export cannot delete everything; an
    empty pair snapshot applies and clears the pairs.
    """
    stored = {}
    if state is not None:
        for r in state.collect():
            stored[r["entity_name"]] = (r["snapshot_cutoff"], r["batch_created_at"])
    rows = []
    for entity in ("line_ids", "order_ids", "promotion_pairs"):
        n = int(sizes.get(entity, 0))
        marker = stored.get(entity)
        newer = marker is None or (cutoff, created_at) > marker
        if entity != "promotion_pairs" and n == 0:
            admitted, reason = False, "empty_snapshot"
        elif not newer:
            admitted, reason = False, "stale_snapshot"
        else:
            admitted, reason = True, "admitted"
        rows.append((entity, n, marker[0] if marker else None, marker[1] if marker else None, admitted, reason))
    schema = T.StructType(
        [
            T.StructField("entity_name", T.StringType()),
            T.StructField("snapshot_rows", T.LongType()),
            T.StructField("stored_cutoff", T.TimestampNTZType()),
            T.StructField("stored_created_at", T.TimestampNTZType()),
            T.StructField("admitted", T.BooleanType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def advance_snapshot_state(
    spark: SparkSession, state: DataFrame | None, admission: DataFrame, cutoff: datetime, created_at: datetime
) -> DataFrame:
    """Move the markers of admitted snapshots to this batch; others keep theirs."""
    admitted = admission.filter("admitted").select("entity_name").withColumns(
        {"snapshot_cutoff": ts_lit(cutoff), "batch_created_at": ts_lit(created_at)}
    )
    if state is None:
        return admitted
    return state.join(admitted.select("entity_name"), "entity_name", "left_anti").unionByName(admitted)


def _rejects_frame(lines_rej: DataFrame, mov_rej: DataFrame, stock_rej: DataFrame) -> DataFrame:
    reason_line = (
        F.when(~F.col("order_known") & ~F.col("sku_known"), "unknown_order_and_sku")
        .when(~F.col("order_known"), "unknown_order")
        .otherwise("unknown_sku")
    )
    a = lines_rej.select(
        F.lit("order_lines").alias("entity_name"),
        F.col("line_id").alias("source_id"),
        reason_line.alias("reason"),
        F.create_map(F.lit("order_id"), F.col("order_id"), F.lit("sku_id"), F.col("sku_id")).alias("payload"),
    )
    b = mov_rej.select(
        F.lit("inventory_movements").alias("entity_name"),
        F.col("movement_id").alias("source_id"),
        F.lit("unknown_sku").alias("reason"),
        F.create_map(F.lit("sku_id"), F.col("sku_id")).alias("payload"),
    )
    c = stock_rej.select(
        F.lit("sku_on_channel").alias("entity_name"),
        F.col("sku_id").alias("source_id"),
        F.when(~F.col("sku_known"), "unknown_sku").otherwise("unknown_channel").alias("reason"),
        F.create_map(F.lit("sku_id"), F.col("sku_id"), F.lit("channel_id"), F.col("channel_id")).alias("payload"),
    )
    return a.unionByName(b).unionByName(c)


class Batch:
    """One load attempt's view of the stored warehouse: the tables so far, and what it puts."""

    def __init__(self, store: WarehouseStore, batch_id: str, attempt: str, tables: Mapping[str, StoredTable]) -> None:
        self.store, self.batch_id, self.attempt = store, batch_id, attempt
        self.tables = dict(tables)
        self.kept: list[str] = []

    def read(self, name: str) -> DataFrame:
        return self.store.read(self.tables[name])

    def near(self, name: str, ids: DataFrame) -> DataFrame:
        return self.store.near(self.tables[name], ids)

    def keep_stored(self, name: str, ids: DataFrame) -> DataFrame:
        """Keep the stored rows of a table that have one of these ids, so that it is searched once."""
        return self.keep(f"stored_{name}", self.near(name, ids).join(ids, TABLE_KEYS[name][0], "left_semi"))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows for later steps of this batch; they are removed once it is published."""
        self.kept.append(name)
        return self.store.write("work", name, self.batch_id, self.attempt, df)

    def publish(self, watermarks: DataFrame, markers: DataFrame, **ledger: Any) -> None:
        """Make what the batch put the current warehouse, by a ledger row written last."""
        attempt = self.batch_id, self.attempt
        at_once(
            partial(self.store.write, "etl", "watermark", *attempt, watermarks),
            partial(self.store.write, "etl", "snapshot_state", *attempt, markers),
            partial(self.store.write_manifest, *attempt, self.tables),
        )
        self.store.append_ledger({"batch_id": self.batch_id, "attempt": self.attempt, "finished_at": utc_now(), **ledger})
        while self.kept:
            self.store.remove("work", self.kept.pop(), *attempt)

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Add or replace rows of a table; returns them read back."""
        table = self.tables.get(name) or self.store.new_table(name, rows)
        self.tables[name], changed = self.store.put(table, self.batch_id, self.attempt, rows)
        return changed

    def upsert(self, name: str, rows: DataFrame, version: str | None = None, stored: DataFrame | None = None) -> DataFrame:
        """Put the rows that are new or replace a stored one; the others are left alone.

        Give the ``stored`` rows with the same keys if they are at hand: to find them means to
        work out ``rows`` once more.
        """
        stored = self.near(name, rows) if stored is None else stored
        return self.put(name, changed_rows(stored, rows, TABLE_KEYS[name], version))


def apply_batch(
    batch: Batch,
    staged: Mapping[str, DataFrame],
    cutoff: datetime,
    captures: DataFrame,
    line_ids: DataFrame,
    order_ids: DataFrame,
    receipts: DataFrame,
    admission: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fold one staged batch into the stored warehouse; returns the rejected rows.

    Tables are put in an order in which each comes after those it is built from, so that
    later ones read stored rows instead of repeating their plans.
    """
    admitted = {r["entity_name"]: r["admitted"] for r in admission.collect()}
    known_orders, known_skus = staged["orders"].select("order_id"), staged["skus"].select("sku_id")
    known_channels, lines = staged["channels"].select("channel_id"), staged["order_lines"]
    if batch.tables:
        lines = batch.keep("unsettled_lines", unsettled_lines(lines, batch.near("fact_order_line", lines)))
        known_orders = known_orders.unionByName(batch.near("fact_order", lines).select("order_id"))
        known_skus = known_skus.unionByName(batch.read("dim_sku").where("sku_id != 0").select("sku_id"))
        known_channels = known_channels.unionByName(batch.read("dim_channel").where("channel_id != 0").select("channel_id"))
    rejects = _rejects_frame(
        FX.reject_order_lines(lines, known_orders, known_skus),
        FX.reject_movements(staged["movements"], known_skus),
        Q.reject_channel_stock(staged["channel_stock"], known_skus, known_channels, settings.broadcast_max_rows),
    )
    rejects = batch.store.write("etl", "rejected_row", batch.batch_id, batch.attempt, rejects)
    if not batch.tables:
        dw = build_warehouse(staged, cutoff, None, settings)
        dw.tables["fact_channel_inventory_daily"] = lambda: FX.build_channel_inventory(captures, dw.dim_sku, dw.dim_channel, settings)
        if not admitted["promotion_pairs"]:
            dw.tables["bridge_promotion_category"] = dw.bridge_promotion_category.limit(0)
        for group in LOAD_GROUPS:
            tables = [dw[name] for name in group]
            for name, table in zip(group, at_once(*map(partial(partial, batch.put), group, tables)), strict=True):
                dw.tables[name] = table
        return rejects

    upsert_versions = partial(partial, batch.upsert, version="source_updated_at")
    buyers = staged["orders"].select(F.col("buyer_id").alias("customer_id"))
    changed_channels, *_ = at_once(
        upsert_versions("dim_channel", D.channel_dimension(staged["channels"], settings).where("channel_id != 0")),
        upsert_versions("dim_sku", D.sku_dimension(staged["skus"], settings).where("sku_id != 0")),
        upsert_versions("dim_promotion", D.promotion_dimension(staged["promotions"])),
        upsert_versions("dim_customer", D.customer_versions(staged["orders"]), stored=batch.near("dim_customer", buyers)),
    )
    channels, promotions = batch.read("dim_channel"), batch.read("dim_promotion")
    gone = batch.keep("gone_orders", _missing_ids(batch.read("fact_order"), order_ids, "order_id", admitted["order_ids"]))
    changed_orders = _put_orders(batch, staged, channels, receipts, gone, cutoff, settings)

    def put_dates() -> None:
        dates = D.calendar_dimension(batch.store.spark, observed_dates(changed_orders, settings), settings)
        batch.put("dim_date", dates.join(batch.read("dim_date"), "date_key", "left_anti"))

    def put_pairs() -> None:
        pairs = D.resolve_late_promotions(batch.read("bridge_promotion_category"), promotions)
        if admitted["promotion_pairs"]:
            pairs = D.sync_promotion_categories(pairs, staged["promotion_categories"], promotions)
        batch.upsert("bridge_promotion_category", pairs)

    def put_captures() -> None:
        days = captures.select(F.to_date("captured_at").alias("day")).distinct()
        # The business day may be the day before or after.
        days = days.select(F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day"))
        stored = batch.near("fact_channel_inventory_daily", days.select(date_key("day").alias("date_key")))
        rows = FX.build_channel_inventory(captures, batch.read("dim_sku"), channels, settings)
        batch.upsert("fact_channel_inventory_daily", rows, "captured_at", stored)

    def put_movements() -> None:
        new = FX.build_movement_ledger(staged["movements"], known_skus, settings)
        stored = batch.near("fact_movement", staged["movements"]).select("movement_id")
        batch.put("fact_movement", new.join(stored, "movement_id", "left_anti"))

    line_parents = known_orders, known_skus, promotions
    upsert_captures = partial(partial, batch.upsert, version="captured_at")
    *touched, _, _, _, _, _, _, _ = at_once(
        partial(_put_evidence, batch, "fact_reserve", FX.build_reserve_fact(staged["reserves"], known_skus)),
        partial(_put_evidence, batch, "fact_payment", FX.build_payment_fact(staged["payments"])),
        partial(_put_evidence, batch, "fact_status_event", FX.build_status_event_fact(staged["status_history"])),
        partial(_put_lines, batch, lines, line_parents, line_ids if admitted["line_ids"] else None, gone, cutoff),
        put_dates,
        put_pairs,
        put_movements,
        upsert_captures("fact_inventory_daily", FX.build_inventory_snapshot(staged["skus"], cutoff, settings)),
        put_captures,
        upsert_captures("fact_promotion_daily", FX.build_promotion_snapshot(staged["promotions"], cutoff, settings)),
    )
    touched.append(batch.read("fact_order").join(changed_channels, "channel_id", "left_semi").select("order_id"))
    orders = changed_orders.select("order_id")
    for ids in touched:
        orders = orders.unionByName(ids)
    _put_social_orders(batch, batch.keep("touched_orders", orders.where("order_id IS NOT NULL").distinct()), gone, channels, cutoff, settings)
    return rejects


def unsettled_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged lines that are not stored with the same values.

    The others change nothing, and their orders and SKUs are known, as the warehouse keeps those.
    """
    values = {c: F.col(f"new.{c}") for c in stored.columns if c in lines.columns and c != "line_id"}
    values |= {"is_deleted": F.col("new.deleted_at").isNotNull(), "source_updated_at": F.col("new.changed_at")}
    differs = reduce(Column.__or__, [~value.eqNullSafe(F.col(f"stored.{c}")) for c, value in values.items()])
    both = lines.alias("new").join(stored.alias("stored"), F.col("new.line_id") == F.col("stored.line_id"), "left")
    return both.where(F.col("stored.line_id").isNull() | differs).select("new.*")


def _put_evidence(batch: Batch, name: str, rows: DataFrame) -> DataFrame:
    """Put reserves, payments or events; returns the orders that they belong or belonged to."""
    before = batch.near(name, rows)
    changed = batch.upsert(name, rows, "source_updated_at")
    moved = before.join(changed.select(*TABLE_KEYS[name]), list(TABLE_KEYS[name]), "left_semi")
    return changed.select("order_id").unionByName(moved.select("order_id"))


def _missing_ids(stored: DataFrame, present: DataFrame, key: str, admitted: bool) -> DataFrame:
    """Stored ids that an admitted snapshot of all ids doesn't name."""
    ids = stored.select(key)
    return ids.join(present, key, "left_anti") if admitted else ids.limit(0)


def _put_orders(batch: Batch, staged, channels, receipts, gone, cutoff, settings) -> DataFrame:
    """Work out the orders that the batch touches; returns those that changed."""
    stored = batch.read("fact_order").select("order_id", "return_received_at")
    earlier = F.col("return_received_at").isNull() | (F.col("received") < F.col("return_received_at"))
    late = receipts.select("order_id", F.col("return_received_at").alias("received")).join(stored, "order_id").where(earlier)
    touched = staged["orders"].select("order_id")
    for ids in (staged["status_history"], late, gone):
        touched = touched.unionByName(ids.select("order_id"))
    touched = batch.keep("affected_orders", touched.distinct())
    current = batch.keep_stored("fact_order", touched)
    orders = FX.merge_orders(current, FX.build_order_fact(staged["orders"], staged["status_history"], channels, settings), settings)
    orders = FX.apply_late_delivery(orders, staged["status_history"], channels, settings)
    orders = FX.apply_late_receipts(orders, receipts)
    return batch.upsert("fact_order", FX.mark_deleted(orders, gone, "order_id", cutoff), stored=current)


def _put_lines(batch: Batch, staged: DataFrame, known, line_ids: DataFrame | None, gone, cutoff) -> None:
    """Work out the lines that the batch brings, deletes or finds the promotion of."""
    lines, (orders, skus, promotions) = batch.read("fact_order_line"), known
    unresolved = lines.where("promotion_id IS NOT NULL AND NOT promotion_known")
    live = lines.where("NOT is_deleted")
    missing = batch.keep("gone_lines", _missing_ids(live, live if line_ids is None else line_ids, "line_id", line_ids is not None))
    new = FX.build_order_line_fact(staged, orders, skus, promotions)
    touched = staged.select("line_id").unionByName(missing)
    touched = touched.unionByName(unresolved.join(promotions, "promotion_id", "left_semi").select("line_id"))
    touched = batch.keep("affected_lines", touched.unionByName(lines.join(gone, "order_id", "left_semi").select("line_id")).distinct())
    current = batch.keep_stored("fact_order_line", touched)
    changed = D.resolve_late_promotions(upsert(current, new, "line_id", "source_updated_at"), promotions)
    changed = FX.mark_deleted(changed, missing, "line_id", cutoff)
    batch.upsert("fact_order_line", FX.mark_deleted(changed, gone, "order_id", cutoff), stored=current)


def _put_social_orders(batch: Batch, touched, gone, channels, cutoff, settings) -> None:
    """Work out the social facts of touched orders from the stored evidence."""
    evidence = [
        batch.read(name).join(touched, "order_id", "left_semi") for name in ("fact_reserve", "fact_payment", "fact_status_event")
    ]
    orders = batch.near("fact_order", touched).join(touched, "order_id", "left_semi")
    social = P.build_social_orders(orders, channels, *evidence, cutoff, settings)
    current = batch.keep_stored("fact_social_order", touched)
    batch.upsert("fact_social_order", P.merge_social_orders(FX.mark_deleted(current, gone, "order_id"), social), stored=current)


class LoadFailed(RuntimeError):
    """A batch failed a fatal check; nothing was applied."""


def run_load(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    mode: str = "full",
    cutoff: datetime | None = None,
    batch_id: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    now: datetime | None = None,
    source: Source | None = None,
    arrived: Mapping[str, DataFrame] | None = None,
) -> tuple[str, DataFrame]:
    """Load the extracts under ``source_dir`` into the store; returns (batch id, report).

    ``full`` stages every extract as of the cutoff; ``incremental`` re-reads change
    datasets from each entity's watermark less the overlap.  Neither truncates: a full
    load replays the source into the existing state.

    If ``arrived`` is given, exactly its source rows (by table) are staged, so that late
    ones are not missed.  ``source`` then needs to hold only the orders that they belong
    to, so an id that it lacks is not taken for deleted.

    Every check runs on the source before anything is staged, so a batch that fails
    one leaves only its ledger row.
    """
    if mode not in ("full", "incremental"):
        raise ValueError("mode must be 'full' or 'incremental'")
    store = WarehouseStore(spark, store_root, settings)
    batch_id = batch_id or uuid.uuid4().hex
    attempt = uuid.uuid4().hex[:12]
    created = now or utc_now()
    if store.is_applied(batch_id):
        return batch_id, store.report(batch_id)

    raw = source if source is not None else Source(spark, source_dir)
    conf = Q.schema_conformance(spark, {t: raw.raw(t).schema for t in SOURCE_TABLES}, SOURCE_SCHEMAS)
    bad = [r["table_name"] + "." + r["column_name"] for r in conf.filter(~F.col("ok") & (F.col("status") != "ok")).collect()]
    if bad:
        _fail(store, batch_id, attempt, mode, cutoff, created, "column contract: " + ", ".join(bad))
    last = store.last_applied()
    at = cutoff or latest_change(raw)
    if arrived is not None and last is not None:
        at = max(at, last["cutoff"])  # late changes don't turn the warehouse back
    src = raw.as_of(at)

    state = wm = markers = None
    if last is not None:
        state, wm, markers = store.read_state(last)
    staged = stage(src, at)
    if arrived is not None:
        for dataset in ARRIVING:
            staged[dataset] = arrived_rows(dataset, staged[dataset], arrived)
    elif mode == "incremental":
        for dataset, rows in stage_changes(src, at, wm, settings.overlap_minutes).items():
            staged[dataset] = rows
    _check_source(store, raw, staged, state, lambda message: _fail(store, batch_id, attempt, mode, at, created, message))

    stamped = {k: v.withColumn("batch_id", F.lit(batch_id)).withColumn("as_of_at", ts_lit(at)) for k, v in staged.items()}
    written = at_once(*(partial(store.write, "stg", k, batch_id, attempt, v) for k, v in stamped.items()))
    staged = {k: rows.drop("batch_id", "as_of_at") for k, rows in zip(stamped, written, strict=True)}

    line_ids = X.extract_order_line_ids(src)
    order_ids = X.extract_order_ids(src)
    if arrived is not None:
        line_ids, order_ids = line_ids.limit(0), order_ids.limit(0)
    counts, n_lines, n_orders = at_once(partial(_counts, spark, staged), line_ids.count, order_ids.count)
    sizes = {"line_ids": n_lines, "order_ids": n_orders, "promotion_pairs": counts["promotion_categories"]}
    admission = admit_snapshots(spark, markers, sizes, at, created)
    batch = Batch(store, batch_id, attempt, {} if last is None else store.tables_of(last))
    captures, receipts = all_channel_captures(src, at), X.return_receipts(src)
    rejects = apply_batch(batch, staged, at, captures, line_ids, order_ids, receipts, admission, settings)
    per_entity = {r["entity_name"]: int(r["n"]) for r in rejects.groupBy("entity_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    reject_counts = {ds: per_entity.get(ent, 0) for ds, ent in REJECTING_DATASETS.items()}
    store.write("etl", "snapshot_admission", batch_id, attempt, admission)
    batch.publish(
        advance_watermarks(wm, compute_watermarks(staged, src, reject_counts)),
        advance_snapshot_state(spark, markers, admission, at, created),
        mode=mode,
        cutoff=at,
        created_at=created,
        status="SUCCEEDED_WITH_REJECTS" if any(reject_counts.values()) else "SUCCEEDED",
        staged_counts=counts,
        rejected_counts=reject_counts,
    )
    return batch_id, store.report(batch_id)


def _check_source(
    store: WarehouseStore,
    raw: Source,
    staged: Mapping[str, DataFrame],
    state: Warehouse | None,
    fail: Callable[[str], None],
) -> None:
    """Fail the batch on missing values, repeated keys, blank channels or a reset source.

    Required values are checked on the source without a cutoff: a row whose change
    time is missing belongs to no cutoff and would otherwise vanish.
    """
    checks = [
        Q.null_violations(raw).filter(F.col("null_count") > 0).collect,
        Q.repeated_keys(staged).collect,
        Q.rule_violations(raw["sales_channels"]).first,
    ]
    if state is not None:
        checks.append(Q.reused_order_numbers(state.fact_order, staged["orders"]).first)
    nulls, repeated, blank, *reused = at_once(*checks)
    if nulls:
        fail("required values missing: " + ", ".join(f"{r[0]}.{r[1]}" for r in nulls))
    if repeated:
        fail("repeated keys: " + ", ".join(f"{r['dataset']} ({r['repeated']})" for r in repeated))
    if blank["fails_batch"]:
        fail("blank sales channel code")
    if reused and reused[0]["fails_batch"]:
        fail("known order ids arrived with a different order number")


def _counts(spark: SparkSession, staged: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of every staged dataset in one job."""
    parts = [staged[d].select(F.lit(d).alias("dataset")) for d in STAGED_DATASETS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    got = {r["dataset"]: int(r["n"]) for r in u.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {d: got.get(d, 0) for d in STAGED_DATASETS}


def _fail(store: WarehouseStore, batch_id, attempt, mode, cutoff, created, message: str):
    store.append_ledger(
        {
            "batch_id": batch_id,
            "attempt": attempt,
            "mode": mode,
            "cutoff": cutoff,
            "created_at": created,
            "finished_at": utc_now(),
            "status": "FAILED",
            "staged_counts": {},
            "rejected_counts": {},
            "error_text": message,
        }
    )
    raise LoadFailed(message)


def default_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a warehouse under the session's shared checkpoint folder.

    Without one, a local session uses its SQL warehouse folder; a cluster must name a
    folder that all executors share.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tradewind/{name}-{uuid.uuid4().hex[:12]}"
