"""Calendar expressions used by the period reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(c: ColumnOrName) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months from one month to another."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
