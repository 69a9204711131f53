"""Column expressions shared by every layer.

They stay inside Spark's code generation: no Python UDFs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.settings import DEFAULT_SETTINGS

MONEY = T.DecimalType(18, 2)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_status(col: Column | str) -> Column:
    """Status for comparison: spaces trimmed from both ends, lower-cased."""
    return F.lower(F.btrim(_c(col)))


def norm_code(col: Column | str) -> Column:
    """Channel code for comparison: spaces trimmed from both ends, upper-cased."""
    return F.upper(F.btrim(_c(col)))


def business_date(ts: Column | str, zone: str = DEFAULT_SETTINGS.zone) -> Column:
    """Calendar date of a zone-less UTC instant in the shop's zone; NULL stays NULL.

    ``convert_timezone`` on a ``timestamp_ntz`` does not read the session zone, so
    the result is the same whatever ``spark.sql.session.timeZone`` is.
    """
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(ts).cast("timestamp_ntz")))


def date_key(d: Column | str) -> Column:
    """Integer yyyymmdd key of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """The date a yyyymmdd key names."""
    return F.to_date(_c(key).cast("string"), "yyyyMMdd")


def first_nonblank(*cols: Column | str) -> Column:
    """First value that is not NULL or empty after trimming spaces, returned trimmed."""
    return F.coalesce(*[F.nullif(F.btrim(_c(c)), F.lit("")) for c in cols])


def money(col: Column | str) -> Column:
    return _c(col).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of money, cast back to decimal(18,2); 0 when there is nothing to sum."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast(MONEY)


def ts_lit(value: datetime) -> Column:
    """Zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")
