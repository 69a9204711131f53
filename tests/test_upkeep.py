"""Repairing, sharing and reading stored tables of different ages."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from rows import T0, order

from tradewind.functions import upsert
from tradewind.operators.quality import conform_table, duplicate_keys

H = timedelta(hours=1)
# Made-up buyers: one renamed, one whose last order was cancelled and a guest.
ORDERS = [
    order(1, "paid", customer=7, customer_name="Ann Ek", province="Phuket"),
    order(2, "paid", customer=7, customer_name="Ann Berg", updated=T0 + H),
    order(3, "cancelled", customer=8, customer_name="Bo Lind", updated=T0 + H),
    order(4, "paid", recipient_name="Cy Dahl"),
]


def test_status_signals_look_at_the_whole_history(spark):
    from tradewind.operators.payments import status_signals

    events = [(1, " PAID "), (1, "cancelled"), (2, "cod"), (2, None), (3, "unpaid")]
    found = status_signals(spark.createDataFrame(events, "order_id bigint, new_status string")).collect()
    assert {(r.order_id, bool(r.ever_cod), bool(r.ever_paid)) for r in found} == {(1, False, True), (2, True, False), (3, False, False)}
