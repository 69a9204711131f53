"""Business settings of the warehouse: time zone, channel codes, status lists and labels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    # The shop's business day is the calendar date in this zone (UTC+7, no daylight saving).
    zone: str = "Asia/Bangkok"
    # Incremental extracts re-read this many minutes before the stored watermark.
    overlap_minutes: int = 5
    # A lookup table (such as the sales-channel list) is broadcast to a join only
    # when it holds at most this many rows; a larger one is shuffle-joined.
    broadcast_max_rows: int = 100_000
    # Rows whose ids lie within this range share a part of a stored table.
    part_ids: int = 1_000_000
    # Staged rows of finished batches are kept this many days.
    staging_retention_days: int = 30
    # Channel codes after trimming and upper-casing.
    pos_codes: tuple[str, ...] = ("POS",)
    social_codes: tuple[str, ...] = ("FACEBOOK", "FB", "1111")
    # A social order's payment is due this many hours after its first stock reserve.
    deadline_hours: int = 24
    # A customer whose last order is more than this many days old is lapsed.
    lapse_days: int = 60
    # Fixed calendar range of the date dimension.
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2035, 12, 31)
    # Version stamped on unknown members, older than any real change.
    unknown_version: datetime = datetime(1900, 1, 1)
    unknown_channel_code: str = "UNKNOWN"
    unknown_channel_name: str = "Unknown channel"
    unknown_sku_code: str = "UNKNOWN"
    unknown_sku_name: str = "Unknown SKU"
    unknown_customer_name: str = "Unknown customer"
    # Thai labels shown for a missing category ("category not specified") and a missing
    # payment method ("not specified").
    unknown_category_label: str = "ไม่ระบุหมวดหมู่"
    unknown_method_label: str = "ไม่ระบุ"
    delivered_sales_note: str = "Delivered Sales includes completed POS sales and is gross before returns."
    # Delivery evidence labels.
    history_source: str = "HISTORY"
    estimate_source: str = "ORDER_UPDATED_AT_ESTIMATE"
    # Current statuses (trimmed, lower-cased) that place an order in a fulfilment stage.
    return_statuses: tuple[str, ...] = ("return_requested", "return_under_review", "return_confirmed", "returned")
    in_transit_statuses: tuple[str, ...] = ("carrier_picked_up", "in_transit")
    awaiting_statuses: tuple[str, ...] = (
        "preparing_shipment",
        "ready_to_ship",
        "shipping_requested",
        "awaiting_carrier_pickup",
        "awaiting_shipment",
        "awaiting_collection",
    )
    cancel_event_statuses: tuple[str, ...] = ("cancelled", "cancel")


DEFAULT_SETTINGS = Settings()
