"""Forecasts of vote counts from the growth of tracked works."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.snapshots import WORK

# Daily growth, as a share of the votes at the start, that a work can have.
GROWTH_RATES = (0.0, *(1e-4 * 1.2**i for i in range(44)))
# Works borrow from others of their type as if they had so many more snapshots of average growth.
BORROWED_SNAPSHOTS = 20
SECONDS_PER_DAY = 86_400


def forecast_votes(snapshots: DataFrame, split: datetime.datetime) -> DataFrame:
    """``snapshot_id, votes, predicted_votes`` for the snapshots from ``split`` on.

    A work's votes grow by the same number each day: ``level * (1 + rate *
    days)``. Every rate of a fixed list is tried on the snapshots before
    ``split``; a work gets the one that fits its own snapshots and those of its
    type best together, so that works with few snapshots follow the others.
    Errors are relative, on a logarithmic scale. Works without a snapshot before
    ``split`` have no forecast.

    Each work is summed up in one aggregation with a partial step, whatever the
    number of its snapshots, and ``split`` is in UTC.
    """
    voted = snapshots.filter("votes is not null")
    border = int(split.replace(tzinfo=datetime.timezone.utc).timestamp())
    is_known = F.unix_micros("captured_at") < border * 1_000_000
    begin = voted.filter(is_known).agg(F.min(F.unix_micros("captured_at"))).first()[0] or 0
    days = (F.unix_micros("captured_at") - F.lit(begin)) / F.lit(SECONDS_PER_DAY * 1_000_000)

    def grown(rate):
        return F.log1p(F.lit(rate) * days)

    size = F.log1p(F.col("votes").cast("double"))
    levels = [size - grown(rate) for rate in GROWTH_RATES]
    known = voted.filter(is_known).groupBy(*WORK, "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(x) for x in levels]).alias("level"),
        F.array(*[F.var_pop(x) for x in levels]).alias("spread"),
    )
    count = len(GROWTH_RATES)
    by_type = known.groupBy("type").agg(
        F.array(*[F.sum(F.col("n") * F.col("spread")[i]) / F.sum("n") for i in range(count)]).alias("usual")
    )
    misfit = F.zip_with("spread", "usual", lambda own, usual: F.col("n") * own + BORROWED_SNAPSHOTS * usual)
    fitted = (
        known.join(F.broadcast(by_type), "type")
        .withColumn("misfit", misfit)
        .withColumn("best", F.array_position("misfit", F.array_min("misfit")).cast("int"))
        .select(
            *[F.col(c).alias(f"_{c}") for c in WORK],
            F.element_at("level", F.col("best")).alias("level"),
            F.element_at(F.array(*map(F.lit, GROWTH_RATES)), F.col("best")).alias("rate"),
        )
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in WORK]
    predicted = F.greatest(F.expm1(F.col("level") + F.log1p(F.col("rate") * days)), F.lit(0.0))
    return voted.filter(~is_known).join(fitted, same).select("snapshot_id", "votes", predicted.alias("predicted_votes"))
