"""Date and time expressions, always in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Lookback units of a source spec and their length in days.
LOOKBACK_UNIT_DAYS = {"day": 1, "month": 30, "year": 365}


def as_date(as_of: str | dt.date) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC of ``day`` as an aware datetime (a timestamp literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value (no time-zone lookup)."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_epoch(F.unix_seconds(ts))


def utc_wallclock(ts: Column) -> Column:
    """Shift a timestamp so the session renders it as UTC wall-clock time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd HH:mm:ss")


def days_until(as_of: str | dt.date, day: Column) -> Column:
    """Whole days from ``day`` to ``as_of`` (negative when ``day`` is later)."""
    return F.datediff(F.lit(as_date(as_of)), day)


def parse_lookback(spec: str) -> tuple[str, str, int]:
    """Parse 'field#unit#n' (e.g. 'modified#month#6')."""
    parts = [p.strip() for p in spec.split("#")]
    if len(parts) != 3:
        raise ValueError(f"lookback must be field#unit#n, got {spec!r}")
    field, unit, n = parts
    unit = unit.lower()
    if unit not in LOOKBACK_UNIT_DAYS:
        raise ValueError(f"unknown lookback unit {unit!r} in {spec!r}")
    return field, unit, int(n)


def lookback_bounds(unit: str, n: int, as_of: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window [as_of - n*unit days, as_of), both ends midnight UTC."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=n * LOOKBACK_UNIT_DAYS[unit.lower()])
    return utc_midnight(start), utc_midnight(end)


def lookback_condition(c: Column, unit: str, n: int, as_of: str | dt.date) -> Column:
    """Predicate for the lookback window; NULL fails.  Pushed to Parquet as a range."""
    lo, hi = lookback_bounds(unit, n, as_of)
    return (c >= F.lit(lo)) & (c < F.lit(hi))
