"""Day arithmetic on zone-less timestamps.

Day filters are written as half-open timestamp ranges, which Spark pushes down
to Parquet row-group statistics; ``to_date(ts) = d`` or ``date_trunc`` would
not prune as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrid.functions._cols import as_col


def as_date(d: dt.date | str) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def day_start(d: dt.date | str) -> Column:
    """Midnight that opens day ``d``, as a timestamp_ntz literal."""
    return F.lit(as_date(d).isoformat() + " 00:00:00").cast("timestamp_ntz")


def day_end(d: dt.date | str) -> Column:
    """Midnight that closes day ``d`` (the next day's start)."""
    return day_start(as_date(d) + dt.timedelta(days=1))


def on_day(c: Column | str, d: dt.date | str) -> Column:
    """d 00:00 <= c < d+1 00:00; NULL never qualifies."""
    c = as_col(c)
    return (c >= day_start(d)) & (c < day_end(d))


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(as_col(c))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start)))


def date_lit(d: dt.date | str) -> Column:
    return F.lit(as_date(d).isoformat()).cast("date")
