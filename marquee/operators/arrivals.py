"""Event-time operators on listings: daily scrape counts with an allowance for late loads.

A listing belongs to the UTC day of its ``scraped_at`` (event time). It counts
for that day when it was loaded before the end of the day plus the allowance;
later loads are routed to a side output instead. The rule depends only on each
row's own timestamps, so batch and streaming runs give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.common import MICROS_PER_DAY, utc_day, utc_day_start_micros

ALLOWANCE_DAYS = 7
MICROS_PER_HOUR = 3_600_000_000


def _deadline(allowance_days: int) -> Column:
    return utc_day_start_micros("scraped_at") + F.lit(MICROS_PER_DAY * (1 + allowance_days))


def on_time(allowance_days: int = ALLOWANCE_DAYS) -> Column:
    """True for a listing loaded before its scrape day's end plus the allowance."""
    return F.unix_micros(F.col("loaded_at")) < _deadline(allowance_days)


def is_final(day: str, loaded_to: str, allowance_days: int = ALLOWANCE_DAYS) -> Column:
    """True once loads reach the end of ``day`` plus the allowance."""
    deadline = F.unix_date(F.col(day)).cast("long") + F.lit(1 + allowance_days)
    return F.unix_micros(F.col(loaded_to)) >= deadline * F.lit(MICROS_PER_DAY)


def daily_counts(clean: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """On-time listings per (UTC scrape day, type)."""
    return (
        clean.filter(on_time(allowance_days))
        .groupBy(utc_day("scraped_at").alias("day"), "type")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def late_rows(clean: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Listings loaded at or after their day's end plus the allowance, with hours late."""
    late_by = F.unix_micros(F.col("loaded_at")) - _deadline(allowance_days)
    return clean.filter(~on_time(allowance_days)).select(
        "row_id",
        utc_day("scraped_at").alias("day"),
        "scraped_at",
        "loaded_at",
        F.floor(late_by / F.lit(MICROS_PER_HOUR)).cast("long").alias("hours_late"),
    )
