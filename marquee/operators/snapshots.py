"""Operators over the periodic rating and vote snapshots of tracked works.

A work is (title, year_text, certificate), nulls matching nulls. One long
running show holds a large share of all snapshots, so nothing here sorts a
whole work in one task:

- latest values and per-day first/last values are aggregates (``max_by`` /
  ``min_by``) combined map-side;
- "previous snapshot" lookups are windows over (work, day) only; the value
  before a day's first snapshot comes from a small per-(work, day) table of
  each day's last value, carried across days with a window over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.common import utc_day
from marquee.functions.parsing import listing_type, start_year, vote_count
from marquee.operators.ranking import top_n_per_group

WORK = ("title", "year_text", "certificate")


def type_snapshots(raw: DataFrame) -> DataFrame:
    """Typed snapshots from distinct raw rows: year, type and votes parsed as for listings."""
    return raw.select(
        "snapshot_id",
        "title",
        F.col("year").alias("year_text"),
        "certificate",
        start_year("year").alias("year"),
        listing_type("year", F.coalesce("certificate", F.lit("Unknown"))).alias("type"),
        "captured_at",
        "arrived_at",
        "rating",
        vote_count("votes").alias("votes"),
    )


def _order_key() -> Column:
    return F.struct("captured_at", "snapshot_id")


def latest_per_work(snaps: DataFrame) -> DataFrame:
    """Per work, the snapshot with the latest capture time (ties: largest snapshot_id)."""
    latest = F.max_by(
        F.struct("snapshot_id", "captured_at", "rating", "votes"), _order_key()
    )
    return snaps.groupBy(*WORK).agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("snapshots")
    ).select(
        *WORK,
        "_l.snapshot_id",
        "_l.captured_at",
        "_l.rating",
        "_l.votes",
        "snapshots",
    )


def daily_growth(snaps: DataFrame) -> DataFrame:
    """Per work and UTC capture day: snapshots, first and last votes and their difference."""
    voted = snaps.filter(F.col("votes").isNotNull()).withColumn("day", utc_day("captured_at"))
    return voted.groupBy(*WORK, "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("votes", _order_key()).alias("first_votes"),
        F.max_by("votes", _order_key()).alias("last_votes"),
    ).withColumn("growth", (F.col("last_votes") - F.col("first_votes")).cast("long"))


def join_per_day(rows: DataFrame, per_day: DataFrame) -> DataFrame:
    """Attach a per-(work, day) table to its rows, nulls in the work key matching."""
    keys = [*WORK, "day"]
    renamed = per_day.select(
        *[F.col(k).alias("_d_" + k) for k in keys],
        *[c for c in per_day.columns if c not in keys],
    )
    cond = [rows[k].eqNullSafe(renamed["_d_" + k]) for k in keys]
    return rows.join(renamed, cond).drop(*["_d_" + k for k in keys])


def _with_previous(rated: DataFrame, value: str) -> DataFrame:
    """Add ``previous`` (the value of the work's preceding snapshot) and ``next_at``.

    Windows run over (work, day); the boundaries between days come from the
    per-(work, day) first/last table, which is small (one row per work-day).
    """
    day_w = Window.partitionBy(*WORK, "day").orderBy("captured_at", "snapshot_id")
    inner = rated.withColumn("_prev_in_day", F.lag(value).over(day_w)).withColumn(
        "_next_in_day", F.lead("captured_at").over(day_w)
    )
    days = rated.groupBy(*WORK, "day").agg(
        F.max_by(value, _order_key()).alias("_day_last"),
        F.min("captured_at").alias("_day_first_at"),
    )
    across = Window.partitionBy(*WORK).orderBy("day")
    days = days.select(
        *WORK,
        "day",
        F.lag("_day_last").over(across).alias("_prev_day_last"),
        F.lead("_day_first_at").over(across).alias("_next_day_first_at"),
    )
    joined = join_per_day(inner, days)
    return joined.withColumn(
        "previous", F.coalesce("_prev_in_day", "_prev_day_last")
    ).withColumn("next_at", F.coalesce("_next_in_day", "_next_day_first_at")).drop(
        "_prev_in_day", "_prev_day_last", "_next_in_day", "_next_day_first_at"
    )


def rating_changes(snaps: DataFrame, threshold_tenths: int = 3) -> DataFrame:
    """Snapshots whose rating moved by at least ``threshold_tenths`` tenths from the previous one.

    Only snapshots with a rating take part; order is capture time, then
    snapshot_id, whatever the arrival order.
    """
    rated = snaps.filter(F.col("rating").isNotNull()).withColumn("day", utc_day("captured_at"))
    seq = _with_previous(rated, "rating")
    tenths = F.abs(F.round(F.col("rating") * 10) - F.round(F.col("previous") * 10))
    return seq.filter(F.col("previous").isNotNull() & (tenths >= threshold_tenths)).select(
        "snapshot_id",
        *WORK,
        "captured_at",
        F.col("previous").alias("previous_rating"),
        "rating",
    )


def rating_history(snaps: DataFrame) -> DataFrame:
    """Periods of unchanged rating per work: one row per run of equal consecutive ratings.

    A run starts where the rating differs from the previous snapshot's. Run
    numbers are running counts of starts: within a day by a window over
    (work, day), across days by a running sum over the small per-(work, day)
    table. ``valid_to`` is the capture time of the snapshot after the run's
    last one, i.e. the start of the next run.
    """
    rated = snaps.filter(F.col("rating").isNotNull()).withColumn("day", utc_day("captured_at"))
    seq = _with_previous(rated, "rating").withColumn(
        "_start",
        F.when(F.col("previous").isNull() | (F.col("previous") != F.col("rating")), 1).otherwise(0),
    )
    day_w = Window.partitionBy(*WORK, "day").orderBy("captured_at", "snapshot_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    seq = seq.withColumn("_in_day", F.sum("_start").over(day_w))
    per_day = seq.groupBy(*WORK, "day").agg(F.sum("_start").alias("_starts"))
    across = Window.partitionBy(*WORK).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        *WORK, "day", F.coalesce(F.sum("_starts").over(across), F.lit(0)).alias("_before")
    )
    runs = join_per_day(seq, per_day).withColumn(
        "_run", F.col("_before") + F.col("_in_day")
    )
    return runs.groupBy(*WORK, "_run").agg(
        F.min_by("snapshot_id", _order_key()).alias("first_snapshot_id"),
        F.first("rating").alias("rating"),
        F.min("captured_at").alias("valid_from"),
        F.max_by("next_at", _order_key()).alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(
        "first_snapshot_id", *WORK, "rating", "valid_from", "valid_to", "snapshots"
    )


def weekly_vote_leaders(snaps: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC week (starting Monday) of capture, the ``n`` works gaining the most votes.

    A work's gain in a week is the votes of its last snapshot minus those of
    its first (capture time, then snapshot_id), over snapshots with parsed
    votes. Ranked by gain descending, then title, year text and certificate
    ascending (nulls last); the rank filter sits on the window, so each map
    task forwards at most ``n`` works per week.
    """
    day = utc_day("captured_at").cast("timestamp_ntz")
    voted = snaps.filter(F.col("votes").isNotNull()).withColumn(
        "week", F.date_trunc("week", day).cast("date")
    )
    gains = voted.groupBy(*WORK, "week").agg(
        (F.max_by("votes", _order_key()).cast("long") - F.min_by("votes", _order_key()).cast("long")).alias(
            "gain"
        )
    )
    order = [F.col("gain").desc()] + [F.col(c).asc_nulls_last() for c in WORK]
    return top_n_per_group(gains, ["week"], order, n).select("week", "rank", *WORK, "gain")
