"""Operators that bring catalog listings and score snapshots together, or compare states of either.

As in ``snapshots``, a long-running show may hold a large share of both tables,
so lookups in time run over (work, day) and only each day's last value is
carried from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.common import MICROS_PER_DAY, utc_day
from marquee.functions.parsing import listing_type, start_year
from marquee.functions.stats import exact_mean
from marquee.operators.genres import explode_genres
from marquee.operators.ranking import top_rated_by_genre, unique_movies_per_genre
from marquee.operators.snapshots import WORK, join_per_day

SCORES = ("rating", "votes")


def batch_freshness(listings: DataFrame, days: int = 7) -> DataFrame:
    """Per load batch, the share of listings scraped more than a day before, against the batches before it.

    ``batch_id`` is a day number. The share of the ``days`` days before is
    pooled over the batches present; it is null if there are none.
    """
    age = F.unix_micros("loaded_at") - F.unix_micros("scraped_at")
    batches = listings.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(age > MICROS_PER_DAY).alias("stale_listings")
    )
    # One row per day of loads, so a single window is small.
    before = Window.orderBy("batch_id").rangeBetween(-days, -1)
    share = F.col("stale_listings") / F.col("listings")
    previous = F.sum("stale_listings").over(before) / F.sum("listings").over(before)
    return batches.select(
        "*", share.alias("stale_share"), previous.alias("previous_week_share"), (share - previous).alias("change")
    )


def compare_with_listings(latest: DataFrame, works: DataFrame) -> DataFrame:
    """Each tracked work's latest scores beside those of the same work's best listing.

    ``latest`` comes from ``latest_per_work``, ``works`` from
    ``deduplicate_works``. Gaps are snapshot less listing; a work without a
    listing stays, with nulls.
    """
    tracked = latest.select(
        *WORK,
        "snapshot_id",
        F.col("rating").alias("snapshot_rating"),
        F.col("votes").alias("snapshot_votes"),
        start_year("year_text").alias("_year"),
        listing_type("year_text", F.coalesce("certificate", F.lit("Unknown"))).alias("_type"),
    )
    listed = works.select(
        F.col("title").alias("_title"),
        "type",
        "year",
        F.col("row_id").alias("listing_row_id"),
        F.col("rating").alias("listing_rating"),
        F.col("votes").alias("listing_votes"),
    )
    same = (F.col("title") == F.col("_title")) & (F.col("_type") == F.col("type"))
    return tracked.join(listed, same & F.col("_year").eqNullSafe(F.col("year")), "left").select(
        *WORK,
        "snapshot_id",
        "snapshot_rating",
        "snapshot_votes",
        "listing_row_id",
        "listing_rating",
        "listing_votes",
        (F.col("snapshot_rating") - F.col("listing_rating")).alias("rating_gap"),
        (F.col("snapshot_votes").cast("long") - F.col("listing_votes")).alias("votes_gap"),
    )


def weighted_top(works: DataFrame, n: int = 250, few_votes: int = 10_000) -> DataFrame:
    """The ``n`` best works by a rating that few votes pull towards the mean of all.

    Ties of the score (to nine decimals) are ordered by votes, then ``row_id``.
    """
    mean = works.agg(exact_mean("rating")).scalar()
    votes = F.col("votes").cast("double")
    score = (votes * F.col("rating") + few_votes * mean) / (votes + few_votes)
    order = [F.round("score", 9).desc(), F.col("votes").desc(), F.col("row_id").asc()]
    best = works.withColumn("score", score).orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "row_id", "title", "year", "rating", "votes", "score"
    )


def top_rated_changes(clean: DataFrame, until_batch: int = 182) -> DataFrame:
    """Movies that entered, left or moved in their genre's top ten since the load ``until_batch``."""

    def ranks(listings: DataFrame, old: str, new: str) -> DataFrame:
        top = top_rated_by_genre(unique_movies_per_genre(explode_genres(listings)))
        return top.select("genre", "title", F.expr(old).alias("old_rank"), F.expr(new).alias("new_rank"))

    none = "cast(null as int)"
    both = ranks(clean.filter(F.col("batch_id") <= until_batch), "rank", none).union(ranks(clean, none, "rank"))
    change = F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left").otherwise("moved")
    return (
        both.groupBy("genre", "title")
        .agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank"))
        .filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .withColumn("change", change)
    )


def gem_breakouts(snaps: DataFrame, min_rating: float = 8.0, few_votes: int = 10_000) -> DataFrame:
    """Works once rated above ``min_rating`` with few votes, and the first later snapshot with many.

    Per work and day: the first snapshot of a gem, the first with many votes,
    and the first with many votes after a gem of that day. Days after the first
    gem count with their first snapshot with many votes.
    """
    gem = F.when((F.col("rating") > min_rating) & (F.col("votes") < few_votes), F.col("captured_at"))
    many = F.when(F.col("votes") >= few_votes, F.struct("captured_at", "snapshot_id", "rating", "votes"))
    so_far = Window.partitionBy(*WORK, "day").orderBy("captured_at", "snapshot_id")
    marked = snaps.withColumns({"day": utc_day("captured_at"), "gem": gem, "many": many})
    marked = marked.filter("gem is not null or many is not null").withColumn("seen", F.min("gem").over(so_far))
    days = marked.groupBy(*WORK, "day").agg(
        F.min("gem").alias("gem"),
        F.min("many").alias("many"),
        F.min(F.when(F.col("seen").isNotNull(), F.col("many"))).alias("after_gem"),
    )
    earlier = Window.partitionBy(*WORK).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    breakout = F.when(F.min("gem").over(earlier).isNotNull(), F.col("many")).otherwise(F.col("after_gem"))
    return (
        days.withColumn("breakout", breakout)
        .groupBy(*WORK)
        .agg(F.min("gem").alias("gem_since"), F.min("breakout").alias("b"))
        .filter("b is not null")
        .select(*WORK, "gem_since", F.col("b.captured_at").alias("breakout_at"), "b.snapshot_id", "b.rating", "b.votes")
    )


def fill_scores(listings: DataFrame, snaps: DataFrame) -> DataFrame:
    """Fill null ratings and votes of listings from the work's latest snapshot before the scrape.

    Both tables have the raw ``title``, ``year_text`` and ``certificate``, which
    must be equal (nulls match, but for the title), and parsed votes. Rating and
    votes may come from different snapshots, named in ``rating_from`` and
    ``votes_from``. Listings that lack nothing skip the lookup.
    """
    complete = F.col("rating").isNotNull() & F.col("votes").isNotNull()
    unfilled = [F.lit(None).cast("long").alias(f"{score}_from") for score in SCORES]

    def known(score: str):
        return F.when(F.col("snapshot_id").isNotNull() & F.col(score).isNotNull(), F.struct(score, "snapshot_id"))

    asked = listings.filter(~complete).select(
        *WORK, F.col("scraped_at").alias("at"), *SCORES, "row_id", F.lit(None).cast("long").alias("snapshot_id")
    )
    offered = snaps.filter("title is not null").select(
        *WORK, F.col("captured_at").alias("at"), *SCORES, F.lit(None).cast("long").alias("row_id"), "snapshot_id"
    )
    events = asked.union(offered).withColumns({"day": utc_day("at"), **{f"_{score}": known(score) for score in SCORES}})
    # At equal times snapshots come before listings, the largest id last.
    so_far = Window.partitionBy(*WORK, "day").orderBy("at", F.col("snapshot_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    earlier = Window.partitionBy(*WORK).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_of_day = [
        F.max_by(f"_{s}", F.when(F.col(f"_{s}").isNotNull(), F.struct("at", "snapshot_id"))).alias(f"_{s}") for s in SCORES
    ]
    days = events.groupBy(*WORK, "day").agg(*last_of_day).select(
        *WORK, "day", *(F.last(f"_{s}", ignorenulls=True).over(earlier).alias(f"_{s}_before") for s in SCORES)
    )
    found = events.withColumns({f"_{s}": F.last(f"_{s}", ignorenulls=True).over(so_far) for s in SCORES})
    found = join_per_day(found.filter("row_id is not null"), days)
    best = {s: F.when(F.col(s).isNull(), F.coalesce(f"_{s}", f"_{s}_before")) for s in SCORES}
    filled = found.select(
        "row_id",
        *(F.coalesce(s, best[s][s]).alias(s) for s in SCORES),
        *(best[s]["snapshot_id"].alias(f"{s}_from") for s in SCORES),
    )
    return listings.filter(complete).select("row_id", *SCORES, *unfilled).union(filled)
