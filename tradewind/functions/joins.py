"""Broadcast joins with a proven size bound."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Outcomes of the row-count check per DataFrame and bound, so a dimension reused by
# many joins of one plan is checked once.
_small: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however large
    the table has grown.
    """
    seen = _small.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def bounded_broadcast(df: DataFrame, max_rows: int, sized: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when ``sized`` (default ``df``) holds at most
    ``max_rows`` rows; otherwise ``df`` unchanged, so the join falls back to Spark's
    own size-checked choice or a shuffle join.

    Pass the stored table as ``sized`` when ``df`` is a projection of it, so every
    projection shares one check.
    """
    return F.broadcast(df) if within_rows(df if sized is None else sized, max_rows) else df
