"""Source extracts: declared table contracts and as-of readers."""

from tradewind.sources.tables import (
    CHANGE_COLUMN,
    SOURCE_TABLES,
    Source,
    latest_change,
)

__all__ = ["CHANGE_COLUMN", "SOURCE_TABLES", "Source", "latest_change"]
