"""tradewind: a PySpark warehouse for a multi-channel shop.

Operational extracts (orders, lines, payments, stock reserves, movements,
catalog and promotions) are staged as of a cutoff, merged into a dimensional
warehouse with replay-safe guarded upserts, reported through daily marts and
reconciled against the source.  Every step is a DataFrame transformation, so
Catalyst plans the joins and shuffles and the same code runs on one core or a
cluster.
"""

from tradewind.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
