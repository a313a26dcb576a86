"""Trailing time windows anchored on an explicit ``as_of``.

Every report looks back from an instant the caller names rather than the
wall clock, so reruns and backfills give the same answer. A window keeps
rows strictly after ``as_of - span`` and has no upper bound: rows stamped
after ``as_of`` (clock skew, late loads) still count.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The end of the traffic the bundled tables cover; the default report instant.
DEFAULT_AS_OF = "2026-06-01 00:00:00"


def to_instant(value: str | datetime | date) -> datetime:
    """A timezone-aware UTC datetime from text, a naive UTC datetime or a date."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    if text.endswith("+00:00"):
        text = text[:-6]
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def instant_lit(value: str | datetime | date) -> Column:
    """A timestamp literal for ``value``; independent of the session time zone."""
    return F.lit(to_instant(value))


def window_start(as_of: str | datetime, days: float = 0, hours: float = 0) -> datetime:
    """The exclusive lower bound ``as_of - span`` of a trailing window."""
    return to_instant(as_of) - timedelta(days=days, hours=hours)


def trailing(df: DataFrame, as_of: str | datetime, days: float = 0, hours: float = 0,
             col: str = "ts", until: str | datetime | None = None,
             date_col: str = "ts_date") -> DataFrame:
    """Rows with ``col > as_of - span`` (and ``col <= until`` when given).

    The bound is a literal compared with the bare column, so it reaches the
    Parquet reader as a pushed filter. Tables partitioned by ``date_col`` also
    get the matching date bound, which prunes whole partitions.
    """
    start = window_start(as_of, days=days, hours=hours)
    cond = F.col(col) > F.lit(start)
    if until is not None:
        cond = cond & (F.col(col) <= instant_lit(until))
    if date_col in df.columns:
        cond = cond & (F.col(date_col) >= F.lit(start.date()))
    return df.where(cond)
