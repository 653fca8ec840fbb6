"""The current state of every work, from all feeds that mention it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORK = ("title", "type", "year")


def merge_feeds(listings: DataFrame, file_records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per work that any feed scores: ``title, type, year``, rows per feed, rating, votes and their source.

    A snapshot has precedence over the catalog feeds, the latest captured one
    first (ties: the largest id). Without any, the best listing or file record
    counts: highest rating, then most votes. Rows without rating or votes take
    no part, nulls in the key match each other. All feeds are added up in one
    aggregation with a partial step before the shuffle, so a work with very many
    rows costs one row per task.
    """
    score = F.struct("rating", "votes")

    def feed(rows: DataFrame, counted: str, order) -> DataFrame:
        used = rows.filter(F.col("rating").isNotNull() & F.col("votes").isNotNull())
        counts = [F.lit(int(name == counted)).alias(name) for name in ("listings", "file_records", "snapshots")]
        return used.select(*WORK, *counts, score.alias("score"), order.alias("place"))

    # Places compare field by field: a snapshot's start with 1.
    catalog = F.struct(F.lit(0).alias("tier"), F.lit(0).cast("timestamp").alias("at"), F.lit(0).cast("long").alias("id"),
                       "rating", "votes")
    captured = F.struct(F.lit(1).alias("tier"), F.col("captured_at").alias("at"), F.col("snapshot_id").alias("id"),
                        "rating", "votes")
    rows = feed(listings, "listings", catalog).union(feed(file_records, "file_records", catalog)).union(
        feed(snapshots, "snapshots", captured)
    )
    merged = rows.groupBy(*WORK).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("listings", "file_records", "snapshots")],
        F.max(F.struct("place", "score")).alias("best"),
    )
    return merged.select(
        *WORK, "listings", "file_records", "snapshots", "best.score.rating", "best.score.votes",
        F.when(F.col("snapshots") > 0, "snapshot").otherwise("catalog").alias("source"),
    )
