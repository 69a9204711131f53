"""Breaks in the stock ledger and daily promotion use, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tradewind.plans import ledgers


@pytest.mark.parametrize("stretch", [1, 2, 1000])
def test_breaks_between_movements(spark, tmp_path, stretch):
    rows = [
        (1, 7, 10, 8, 2, 2, 1),
        (3, 7, 8, 5, 2, 2, 2),
        (2, 7, 6, 4, 2, 1, 3),  # starts one above where movement 3 ended
        (2, 7, 6, 4, 2, 1, 3),
        (5, 7, 4, 9, 1, 1, 8),
        (6, 7, 7, 7, 1, 1, 8),  # same version, starts two below where movement 5 ended
        (4, 9, 99, 98, 0, 0, 5),
    ]
    names = "id bigint, skus_id bigint, on_hand_before int, on_hand_after int, reserved_before int, reserved_after int, inventory_version int"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/stock_ledger.parquet")
    found = sorted(map(tuple, ledgers.stock_movement_reconcile(spark, str(tmp_path), stretch).collect()))
    assert found == [(2, 7, 3, 3, 2, 1, 0), (6, 7, 8, 5, 8, -2, 0)]


def test_usage_since_the_previous_capture_day(spark, tmp_path):
    day = lambda d, h: datetime(2026, 3, d, h)
    rows = [(1, day(1, 19), 5), (1, day(1, 20), 6), (1, day(4, 19), 9), (1, day(5, 19), 8), (2, day(1, 3), 1)]
    spark.createDataFrame(rows, "promotions_id bigint, captured_at timestamp_ntz, usage_count int").write.parquet(
        f"{tmp_path}/promotion_captures.parquet"
    )
    found = sorted(map(tuple, ledgers.promotion_usage_daily(spark, str(tmp_path)).collect()))
    assert found == [
        (1, date(2026, 3, 2), 6, None, None),
        (1, date(2026, 3, 5), 9, date(2026, 3, 2), 3),
        (1, date(2026, 3, 6), 8, date(2026, 3, 5), -1),
        (2, date(2026, 3, 1), 1, None, None),
    ]
