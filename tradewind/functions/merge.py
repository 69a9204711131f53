"""Generic keyed building blocks: latest row per key and the guarded upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
_SIDE = "__incoming"


def _cols(cols: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column | str] | Column | str) -> DataFrame:
    """One row per key: the first row in ``order`` (pass ``F.desc`` columns for latest).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so only one candidate per key and map partition crosses the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_by_agg(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """One row per key with the greatest ``order`` tuple, as an aggregate.

    ``max_by`` combines map-side, so a key that holds a large share of all rows
    (a heavy buyer, the guest key) never gathers its rows in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in rest])


def first_by_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """One row per key with the smallest ``order`` tuple, combined map-side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("__row")
    )
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in rest])


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str] | str, version: str) -> DataFrame:
    """Guarded upsert: new keys are inserted; a stored row is replaced by an incoming
    row of equal or newer ``version``; an older incoming row is ignored.

    Incoming rows should already be one per key.
    """
    cur = current.withColumn(_SIDE, F.lit(0))
    inc = incoming.select(*current.columns).withColumn(_SIDE, F.lit(1))
    both = cur.unionByName(inc)
    return latest_by(both, keys, [F.col(version).desc_nulls_last(), F.col(_SIDE).desc()]).drop(_SIDE)
