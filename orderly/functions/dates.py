"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    wall_clock = ts.cast("timestamp_ntz")  # wall clock in the session zone
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), wall_clock))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def months_between_dates(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (month starts)."""
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def freshness_flag(df, date_col: str, threshold_days: int = 7, as_of=None, name: str = "is_fresh"):
    """``is_fresh`` = whole days from the UTC date of ``date_col`` to
    ``as_of`` are at most ``threshold_days``. Future dates are fresh; NULL
    stays NULL. ``as_of`` defaults to today."""
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.withColumn(
        name, F.datediff(as_of_col, utc_date(F.col(date_col))) <= F.lit(threshold_days)
    )
