"""Small shared helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def desc_nulls_last(c: Column | str) -> Column:
    """Descending order with nulls last."""
    return as_col(c).desc_nulls_last()


def asc_nulls_last(c: Column | str) -> Column:
    """Ascending order with nulls last."""
    return as_col(c).asc_nulls_last()


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch at the start of the timestamp's UTC day."""
    return F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
