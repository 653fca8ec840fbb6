"""Jobs over the landed tables for monitoring: profiles, arrivals, event-time counts,
vote snapshots and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import approx, arrivals, quality, snapshots
from marquee.operators.cast import explode_cast
from marquee.operators.genres import explode_genres
from marquee.operators.ranking import unique_movies_per_genre
from marquee.operators.words import content_words
from marquee.plans.catalog import CORE_COLUMNS, clean_deliveries, clean_listings
from marquee.sources.tables import read_listings, read_table, read_vote_snapshots


def catalog_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listings column: values present, distinct values and text length range."""
    return quality.column_profile(read_listings(spark, data_dir))


def batch_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows, re-deliveries, late rows, arrival range and largest lag."""
    raw = read_table(spark, data_dir, "listings").select(
        "batch_id", "row_id", "loaded_at", "scraped_at"
    )
    return quality.batch_arrivals(raw)


ARRIVAL_COLUMNS = ("row_id", "year", "certificate", "scraped_at", "loaded_at")


def daily_scrape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time listings per UTC scrape day and type (seven-day allowance)."""
    return arrivals.daily_counts(clean_listings(spark, data_dir, ARRIVAL_COLUMNS))


def late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings loaded too late for their scrape day's count, with hours late."""
    return arrivals.late_rows(clean_listings(spark, data_dir, ARRIVAL_COLUMNS))


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vote snapshots with year, type and votes parsed."""
    return snapshots.type_snapshots(read_vote_snapshots(spark, data_dir))


def latest_work_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked work, the snapshot captured last and the number of snapshots."""
    return snapshots.latest_per_work(typed_snapshots(spark, data_dir))


def daily_vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked work and capture day, votes gained from first to last snapshot."""
    return snapshots.daily_growth(typed_snapshots(spark, data_dir))


def rating_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose rating moved by 0.3 or more from the previous one."""
    return snapshots.rating_changes(typed_snapshots(spark, data_dir))


def work_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged rating per tracked work, with their start and end."""
    return snapshots.rating_history(typed_snapshots(spark, data_dir))


def approx_distinct_actors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct actors per genre (HyperLogLog++, about 1% error)."""
    clean = clean_listings(spark, data_dir, CORE_COLUMNS + ("stars",))
    pairs = explode_cast(explode_genres(clean), keep=("genre",))
    est = approx.approx_distinct(pairs, ["genre"], "actor")
    return est.withColumnRenamed("distinct_actor", "distinct_actors")


def approx_rating_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles of movies per genre, values of the data."""
    movies = unique_movies_per_genre(explode_genres(clean_deliveries(spark, data_dir)))
    return approx.approx_quartiles(movies, "genre", "rating")


def approx_top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent title words from one-pass mergeable summaries."""
    words = content_words(read_listings(spark, data_dir, ["title"]))
    return approx.heavy_hitters(words, n=20)


def approx_distinct_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per type and start year."""
    clean = clean_listings(spark, data_dir).filter(
        F.col("year").isNotNull() & F.col("title").isNotNull()
    )
    est = approx.approx_distinct(clean, ["type", "year"], "title")
    return est.withColumnRenamed("distinct_title", "distinct_titles")


def vote_velocity_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten works gaining the most votes in each capture week."""
    return snapshots.weekly_vote_leaders(typed_snapshots(spark, data_dir))
