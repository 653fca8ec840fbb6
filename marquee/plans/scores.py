"""Jobs over listings and score snapshots together: gaps, fills, freshness and changes in the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import vote_count
from marquee.operators import scores
from marquee.operators.ranking import deduplicate_works
from marquee.plans.catalog import CORE_COLUMNS, clean_deliveries
from marquee.plans.monitoring import latest_work_scores, typed_snapshots
from marquee.sources.tables import read_listings


def catalog_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch, the share of stale listings and its change from the week before."""
    return scores.batch_freshness(read_listings(spark, data_dir, ["batch_id", "scraped_at", "loaded_at"]))


def snapshot_listing_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each tracked work's latest scores are from its best listing."""
    works = deduplicate_works(clean_deliveries(spark, data_dir))
    return scores.compare_with_listings(latest_work_scores(spark, data_dir), works)


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 250 best movies by vote-weighted rating."""
    works = deduplicate_works(clean_deliveries(spark, data_dir))
    return scores.weighted_top(works.filter(F.col("type") == "Movie"))


def top_rated_changes(spark: SparkSession, data_dir: str, until_batch: int = 182) -> DataFrame:
    """Changes in each genre's top ten since the load ``until_batch``."""
    return scores.top_rated_changes(clean_deliveries(spark, data_dir, (*CORE_COLUMNS, "batch_id")), until_batch)


def hidden_gem_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked movies that were hidden gems and later reached 10,000 votes."""
    return scores.gem_breakouts(typed_snapshots(spark, data_dir).filter(F.col("type") == "Movie"))


def backfill_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and votes of all listings, missing ones taken from earlier snapshots of the same work."""
    columns = ["title", "year", "certificate", "rating", "votes", "scraped_at"]
    listings = read_listings(spark, data_dir, columns).withColumnRenamed("year", "year_text")
    return scores.fill_scores(listings.withColumn("votes", vote_count("votes")), typed_snapshots(spark, data_dir))
