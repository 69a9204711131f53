"""Column helpers and generic merge building blocks."""

from tradewind.functions.columns import (
    business_date,
    date_key,
    date_of_key,
    first_nonblank,
    money,
    money_sum,
    norm_code,
    norm_status,
    ts_lit,
)
from tradewind.functions.joins import bounded_broadcast, within_rows
from tradewind.functions.merge import first_by_key, latest_by, latest_by_agg, upsert

__all__ = [
    "business_date",
    "date_key",
    "date_of_key",
    "first_nonblank",
    "money",
    "money_sum",
    "norm_code",
    "norm_status",
    "ts_lit",
    "first_by_key",
    "latest_by",
    "latest_by_agg",
    "upsert",
    "bounded_broadcast",
    "within_rows",
]
