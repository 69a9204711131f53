"""Stored loads: all-or-nothing batches, replay, failure, incremental windows,
watermarks and tombstones."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tradewind.plans import load as L

from rows import  T0, money

H = timedelta(hours=1)


def _line(id, order_id, sku, updated=T0, **kw):
    return {"id": id, "orders_id": order_id, "skus_id": sku, "quantity": 1, "unit_price": money(10),
            "discount": money(0), "subtotal": money(10), "updated_at": updated, **kw}


def _report(df):
    return {r["dataset"]: (r["staged_rows"], r["rejected_rows"], r["status"]) for r in df.collect()}


def test_watermark_window_and_overlap():
    assert L.window_start(None, 5) == (datetime(1970, 1, 1), 0)
    assert L.window_start((T0, 7), 5) == (T0 - timedelta(minutes=5), 0)
    assert L.window_start((T0, 7), 0) == (T0, 7)


def test_keyset_window_boundaries(spark):
    df = spark.createDataFrame([(1, T0), (2, T0), (3, T0 + H), (4, T0 + 2 * H)], "id bigint, t timestamp_ntz")
    got = sorted(r["id"] for r in L.keyset_window(df, "t", "id", T0, 1, T0 + H).collect())
    assert got == [2, 3]


def test_watermarks_move_only_forward(spark):
    older = spark.createDataFrame([("orders", T0, 5)], L.WATERMARK_SCHEMA)
    newer = spark.createDataFrame([("orders", T0 - H, 9), ("skus", T0, 1)], L.WATERMARK_SCHEMA)
    got = {r["entity_name"]: (r["last_changed_at"], r["last_source_id"]) for r in L.advance_watermarks(older, newer).collect()}
    assert got == {"orders": (T0, 5), "skus": (T0, 1)}


def test_snapshot_admission_rules(spark):
    marker = spark.createDataFrame([("line_ids", T0, T0), ("order_ids", T0, T0)], L.SNAPSHOT_STATE_SCHEMA)
    got = {
        r["entity_name"]: r["reason"]
        for r in L.admit_snapshots(spark, marker, {"line_ids": 0, "order_ids": 3, "promotion_pairs": 0}, T0, T0).collect()
    }
    assert got == {"line_ids": "empty_snapshot", "order_ids": "stale_snapshot", "promotion_pairs": "admitted"}
    later = L.admit_snapshots(spark, marker, {"line_ids": 2, "order_ids": 3, "promotion_pairs": 1}, T0 + H, T0)
    assert all(r["admitted"] for r in later.collect())


@pytest.mark.parametrize("mart", ["sales_daily", "social_order_action", "sales_sku_daily"])
def test_marts_read_the_same_from_a_stored_warehouse(spark, sample_dir, scratch_dir, mart):
    """A mart over a stored full load equals the same mart built straight from the source."""
    from tradewind.plans import marts as M
    from tradewind.plans.warehouse import source_warehouse

    cutoff = datetime(2100, 1, 1)
    store = os.path.join(scratch_dir, "store")
    L.run_load(spark, sample_dir, store, "full", cutoff)
    stored = getattr(M, mart)(L.WarehouseStore(spark, store).current())
    built = getattr(M, mart)(source_warehouse(spark, sample_dir, cutoff)[1])
    assert stored.count() > 0
    assert stored.exceptAll(built).count() == 0
    assert built.exceptAll(stored.select(*built.columns)).count() == 0
