"""Calendar and epoch expressions. All of them assume a UTC session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column | str) -> Column:
    """Year and month of a timestamp as 'yyyy-MM' (capital MM: months, not minutes)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Unix seconds (truncated to whole seconds) as a zone-less UTC timestamp."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(c.cast("long")).cast("timestamp_ntz")


def date_to_epoch(day: Column | str) -> Column:
    """A date or timestamp read as UTC, as whole Unix seconds (bigint)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_seconds(c.cast("timestamp")).cast("long")


def obs_date_of_epoch(epoch: Column | str) -> Column:
    """UTC calendar date of a Unix-seconds value."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.to_date(F.timestamp_seconds(c.cast("long")).cast("timestamp_ntz"))


def window_dates(as_of: str, days: int) -> Column:
    """The dates as_of - days .. as_of, both ends included, as an array column.

    A negative ``days`` is refused: ``sequence`` would count backwards.
    """
    if days < 0:
        raise ValueError(f"days must be >= 0, got {days}")
    end = F.to_date(F.lit(as_of))
    return F.sequence(F.date_sub(end, days), end)
