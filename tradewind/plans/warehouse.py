"""Staging a batch and building the warehouse state from it.

``stage`` runs every extract as of a cutoff; ``build_warehouse`` turns one
staged batch into the full set of dimensions and facts, as a first load into an
empty warehouse does.  Everything stays lazy: each table is a DataFrame whose
plan Catalyst optimises when a mart or a writer asks for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import business_date
from tradewind.operators import dimensions as D
from tradewind.operators import extracts as X
from tradewind.operators import facts as FX
from tradewind.operators import payments as P
from tradewind.settings import DEFAULT_SETTINGS, Settings
from tradewind.sources import Source, latest_change

STAGED_DATASETS: tuple[str, ...] = (
    "channels",
    "skus",
    "promotions",
    "promotion_categories",
    "orders",
    "status_history",
    "order_lines",
    "reserves",
    "payments",
    "movements",
    "channel_stock",
)

WAREHOUSE_TABLES: tuple[str, ...] = (
    "dim_channel",
    "dim_sku",
    "dim_promotion",
    "dim_customer",
    "dim_date",
    "bridge_promotion_category",
    "fact_order",
    "fact_order_line",
    "fact_reserve",
    "fact_payment",
    "fact_status_event",
    "fact_social_order",
    "fact_movement",
    "fact_inventory_daily",
    "fact_channel_inventory_daily",
    "fact_promotion_daily",
)


class LazyTables(Mapping[str, DataFrame]):
    """Named DataFrames built on first use.

    Building a DataFrame makes Spark analyse its plan, so a report that reads two
    tables of the warehouse should not pay for planning all sixteen.
    """

    def __init__(self, builders: Mapping[str, DataFrame | Callable[[], DataFrame]] | None = None) -> None:
        self._builders: dict[str, DataFrame | Callable[[], DataFrame]] = dict(builders or {})
        self._built: dict[str, DataFrame] = {}

    def __setitem__(self, name: str, value: DataFrame | Callable[[], DataFrame]) -> None:
        self._builders[name] = value
        self._built.pop(name, None)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            b = self._builders[name]
            self._built[name] = b if isinstance(b, DataFrame) else b()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def stage(src: Mapping[str, DataFrame], as_of: datetime | Callable[[], datetime] | None = None) -> LazyTables:
    """Every extract over a source already cut at the batch's cutoff, built on first use."""
    cut = (lambda: as_of()) if callable(as_of) else (lambda: as_of)
    return LazyTables(
        {
            "channels": lambda: X.extract_channels(src),
            "skus": lambda: X.extract_skus(src),
            "promotions": lambda: X.extract_promotions(src),
            "promotion_categories": lambda: X.extract_promotion_categories(src),
            "orders": lambda: X.extract_orders(src),
            "status_history": lambda: X.extract_status_history(src),
            "order_lines": lambda: X.extract_order_lines(src),
            "reserves": lambda: X.extract_reserves(src),
            "payments": lambda: X.extract_payments(src),
            "movements": lambda: X.extract_movements(src),
            "channel_stock": lambda: X.extract_channel_stock(src, cut()),
        }
    )


class Warehouse:
    """The warehouse tables as DataFrames, by name (``dw.fact_order`` or ``dw["fact_order"]``).

    ``as_of`` is the load cutoff; it may be given as a function, evaluated only
    when a table stamped with it is read.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        as_of: datetime | Callable[[], datetime] | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.tables = tables if isinstance(tables, LazyTables) else LazyTables(tables)
        self._as_of = as_of
        self.settings = settings

    @property
    def as_of(self) -> datetime | None:
        if callable(self._as_of):
            self._as_of = self._as_of()
        return self._as_of

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables")
        if tables is not None and name in tables:
            return tables[name]
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def observed_dates(fact_order: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Business dates the orders and their deliveries need in the calendar."""
    a = fact_order.select(business_date("order_at", settings.zone).alias("d"))
    b = fact_order.select(business_date("delivered_at", settings.zone).alias("d"))
    return a.unionByName(b).filter(F.col("d").isNotNull()).distinct()


def build_warehouse(
    staged: Mapping[str, DataFrame],
    cutoff: datetime | Callable[[], datetime],
    src: Mapping[str, DataFrame] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Warehouse:
    """Warehouse state after loading one staged batch into an empty warehouse.

    ``cutoff`` stamps the stock and promotion captures and the social facts.
    ``src`` supplies every channel-stock capture for the per-day channel
    snapshot; without it only the staged latest captures are used.  Tables are
    built on first use.
    """
    w = Warehouse({}, cutoff, settings)
    t = w.tables

    def sku_ids() -> DataFrame:
        return staged["skus"].select("sku_id")

    def order_ids() -> DataFrame:
        return staged["orders"].select("order_id")

    def captures() -> DataFrame:
        return all_channel_captures(src, w.as_of) if src is not None else staged["channel_stock"]

    t["dim_channel"] = lambda: D.channel_dimension(staged["channels"], settings)
    t["dim_sku"] = lambda: D.sku_dimension(staged["skus"], settings)
    t["dim_promotion"] = lambda: D.promotion_dimension(staged["promotions"])
    t["dim_customer"] = lambda: D.customer_dimension(staged["orders"], settings)
    t["fact_order"] = lambda: FX.build_order_fact(staged["orders"], staged["status_history"], w.dim_channel, settings)
    t["dim_date"] = lambda: D.calendar_dimension(w.dim_channel.sparkSession, observed_dates(w.fact_order, settings), settings)
    t["bridge_promotion_category"] = lambda: D.promotion_category_bridge(staged["promotion_categories"], staged["promotions"])
    t["fact_order_line"] = lambda: FX.build_order_line_fact(staged["order_lines"], order_ids(), sku_ids(), staged["promotions"])
    t["fact_reserve"] = lambda: FX.build_reserve_fact(staged["reserves"], sku_ids())
    t["fact_payment"] = lambda: FX.build_payment_fact(staged["payments"])
    t["fact_status_event"] = lambda: FX.build_status_event_fact(staged["status_history"])
    t["fact_social_order"] = lambda: P.build_social_orders(
        w.fact_order, w.dim_channel, w.fact_reserve, w.fact_payment, w.fact_status_event, w.as_of, settings
    )
    t["fact_movement"] = lambda: FX.build_movement_ledger(staged["movements"], sku_ids(), settings)
    t["fact_inventory_daily"] = lambda: FX.build_inventory_snapshot(staged["skus"], w.as_of, settings)
    t["fact_channel_inventory_daily"] = lambda: FX.build_channel_inventory(captures(), w.dim_sku, w.dim_channel, settings)
    t["fact_promotion_daily"] = lambda: FX.build_promotion_snapshot(staged["promotions"], w.as_of, settings)
    return w


def all_channel_captures(src: Mapping[str, DataFrame], as_of: datetime | None) -> DataFrame:
    """Every channel-stock capture at or before ``as_of`` in extract_channel_stock's shape.

    Repeats stay; the daily snapshot keeps one capture per day and pair anyway.
    """
    soc = src["sku_on_channel"]
    if as_of is not None:
        soc = soc.filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp_ntz"))
    s = src["skus"].select(
        F.col("id").alias("s_id"),
        F.greatest(F.col("stock_quantity") - F.col("reserved_quantity"), F.lit(0)).cast("int").alias("available_quantity"),
        F.col("updated_at").alias("s_updated_at"),
    )
    j = soc.join(s, F.col("skus_id") == F.col("s_id"), "inner")
    return j.select(
        F.col("skus_id").cast("bigint").alias("sku_id"),
        F.col("sales_channels_sales_id").cast("bigint").alias("channel_id"),
        "captured_at",
        "allocated_quantity",
        F.col("allocated_reserved").alias("allocated_reserved_quantity"),
        F.col("safety_stock").alias("safety_stock_quantity"),
        "target_quantity",
        "remote_quantity",
        "available_quantity",
        "inventory_dirty",
        (F.col("is_active") & F.col("deleted_at").isNull()).alias("is_active"),
        "deleted_at",
        F.greatest("updated_at", "s_updated_at").alias("changed_at"),
    )


def source_warehouse(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[Source, Warehouse]:
    """Warehouse of a full load of the extracts under ``source_dir`` at ``cutoff``.

    Without a cutoff the load takes every change: the cutoff becomes the source's
    latest change instant (one scalar aggregate).
    """
    src = Source(spark, source_dir, cutoff)
    at = cutoff if cutoff is not None else (lambda: latest_change(src))
    staged = stage(src, at)
    return src, build_warehouse(staged, at, src, settings)
