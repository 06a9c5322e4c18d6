"""Date and time expressions: strict ISO parsing and day / time-of-day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def parse_local_datetime(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as a timestamp without time zone; anything else gives null."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def day_text(ts: Column) -> Column:
    """The date as day/month/year text."""
    return F.date_format(ts, "dd/MM/yyyy")


def time_text(ts: Column) -> Column:
    """The time of day as 24-hour text."""
    return F.date_format(ts, "HH:mm:ss")


def utc_day(ts: Column) -> Column:
    """The day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def in_interval(ts: Column, lo, hi) -> Column:
    """Half-open interval ``lo <= ts < hi`` on the bare column, so the bounds reach the scan."""
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))
