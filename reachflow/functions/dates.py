"""UTC calendar helpers.

The run date is the only clock.  Cutoffs are UTC midnights relative to it
and are built as literals, so Catalyst folds them and pushes the range
predicates into the parquet scan.  Dates of timestamps are computed from
epoch microseconds, so they are UTC whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(d: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def midnight(d: dt.date | str, days: int = 0) -> dt.datetime:
    """UTC midnight of ``d + days`` as an aware datetime."""
    day = as_date(d) + dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def midnight_lit(d: dt.date | str, days: int = 0) -> Column:
    """UTC midnight of ``d + days`` as a timestamp literal."""
    return F.lit(midnight(d, days))


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(
        F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def midnight_of(date_col: Column | str, days: int = 0) -> Column:
    """UTC midnight of a date column plus ``days``, as a timestamp column."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_micros(
        (F.unix_date(c) + F.lit(days)).cast("long") * F.lit(MICROS_PER_DAY)
    )


def date_range(d1: dt.date | str, d2: dt.date | str) -> list[dt.date]:
    """Every date from ``d1`` to ``d2`` inclusive."""
    a, b = as_date(d1), as_date(d2)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
