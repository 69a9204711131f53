"""Reading the operational extracts, whole or as of a cutoff instant.

Growing tables are change extracts: a source id may appear once per captured
version, and re-read extracts repeat rows exactly.  Reading "as of" a cutoff
keeps the rows changed at or before it; the current row per id is chosen later
by the extracts.  Fixed tables (catalog, channels, promotions) are one export
and are read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES: tuple[str, ...] = (
    "sales_channels",
    "products",
    "skus",
    "promotions",
    "sku_on_channel",
    "shop_orders",
    "order_details",
    "order_status_history",
    "payment_transactions",
    "facebook_reserves",
    "inventory_movements",
    "return_requests",
)

# Column that dates a row's change for the as-of read; fixed tables have none.
CHANGE_COLUMN: dict[str, str] = {
    "shop_orders": "updated_at",
    "order_details": "updated_at",
    "order_status_history": "created_at",
    "payment_transactions": "updated_at",
    "facebook_reserves": "updated_at",
    "inventory_movements": "created_at",
    "return_requests": "updated_at",
    "sku_on_channel": "captured_at",
}


def ts_literal(value: datetime) -> Column:
    """A zone-less timestamp literal, so comparisons push down to the Parquet scan."""
    return F.lit(value).cast("timestamp_ntz")


class Source(Mapping[str, DataFrame]):
    """Lazy mapping from source table name to DataFrame, optionally as of a cutoff.

    Tables are read on first use from ``<root>/<name>.<fmt>`` or taken from
    ``frames``.  With a cutoff, change tables keep rows whose change column is at
    or before it; the filter is a plain comparison, so Spark pushes it into the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        cutoff: datetime | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root
        self.cutoff = cutoff
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with no cutoff applied."""
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise KeyError(name)
        df = self.spark.read.format(self.fmt).load(f"{self.root}/{name}.{self.fmt}")
        self._frames[name] = df
        return df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.raw(name)
            col = CHANGE_COLUMN.get(name)
            if self.cutoff is not None and col is not None:
                df = df.filter(F.col(col) <= ts_literal(self.cutoff))
            self._cache[name] = df
        return self._cache[name]

    def __iter__(self):
        names = list(SOURCE_TABLES) + [n for n in self._frames if n not in SOURCE_TABLES]
        return iter(names)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def as_of(self, cutoff: datetime | None) -> "Source":
        """The same source read as of another cutoff."""
        return Source(self.spark, self.root, cutoff, self._frames, self.fmt)

    def with_frames(self, frames: Mapping[str, DataFrame]) -> "Source":
        """A copy with some tables replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Source(self.spark, self.root, self.cutoff, merged, self.fmt)


def latest_change(source: Mapping[str, DataFrame], tables: Iterable[str] | None = None) -> datetime:
    """Greatest change instant across the source: a cutoff no earlier than the last change.

    One global aggregate per table; only the scalar reaches the driver.
    """
    names = list(tables) if tables is not None else list(SOURCE_TABLES)
    parts = []
    for name in names:
        col = CHANGE_COLUMN.get(name, "updated_at")
        df = source[name]
        cols = [c for c in {col, "updated_at"} if c in df.columns]
        if cols:
            parts.append(df.select(F.greatest(*[F.max(c) for c in cols]) if len(cols) > 1 else F.max(cols[0])))
    if not parts:
        raise ValueError("no change columns found")
    row = parts[0].toDF("t")
    for p in parts[1:]:
        row = row.unionByName(p.toDF("t"))
    return row.agg(F.max("t")).first()[0]
