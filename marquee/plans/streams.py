"""Streaming jobs over the landed tables: each consumes what has landed, then returns its table.

The tables are read with ``readStream`` in file order. Sinks and progress lie in
a fresh folder under the checkpoint folder; give the functions of
``marquee.streaming`` fixed folders to resume from run to run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import snapshots
from marquee.session import new_run_dir
from marquee.sources.tables import table_path
from marquee.streaming import catalog
from marquee.streaming.snapshots import stream_snapshot_report


def _landed(data_dir: str, table: str) -> str:
    """The table's path as a pattern: a file stream takes a table stored as one file only so."""
    return table_path(data_dir, f"{{{table}}}")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_landed_listings(spark, _landed(data_dir, "listings"))


def streaming_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog, appended to as listings arrive."""
    root = new_run_dir(spark, "stream-catalog")
    return catalog.stream_clean_catalog(spark, _listings(spark, data_dir), f"{root}/sink", f"{root}/progress")


def streaming_certification_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean rating per certificate, kept current as listings arrive."""
    root = new_run_dir(spark, "stream-certificates")
    return catalog.stream_certification_ratings(
        spark, _listings(spark, data_dir), f"{root}/sink", f"{root}/progress"
    )


def streaming_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works and mean rating per type and year, kept current as listings arrive."""
    root = new_run_dir(spark, "stream-trends")
    return catalog.stream_type_trends(spark, _listings(spark, data_dir), f"{root}/works", f"{root}/progress")


def streaming_title_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent title words, kept current as listings arrive."""
    root = new_run_dir(spark, "stream-words")
    return catalog.stream_title_word_frequency(
        spark, _listings(spark, data_dir), f"{root}/sink", f"{root}/progress"
    )


def _daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    root = new_run_dir(spark, "stream-days")
    return catalog.stream_daily_scrape_counts(
        spark, _listings(spark, data_dir), f"{root}/counts", f"{root}/late", f"{root}/progress"
    )


def daily_scrape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time listings per scrape day and type, for the days that are final."""
    return _daily(spark, data_dir)[0]


def late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that arrived too late for the count of their scrape day."""
    return _daily(spark, data_dir)[1]


def _snapshot_report(
    spark: SparkSession, data_dir: str, label: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    root = new_run_dir(spark, label)
    landed = catalog.read_landed_snapshots(spark, _landed(data_dir, "vote_snapshots"))
    return stream_snapshot_report(spark, landed, report, f"{root}/tables", f"{root}/progress")


def latest_work_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and votes of every tracked work at its latest capture."""
    return _snapshot_report(spark, data_dir, "stream-scores", snapshots.latest_per_work)


def daily_vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes that every tracked work gained per capture day."""
    return _snapshot_report(spark, data_dir, "stream-growth", snapshots.daily_growth)


def rating_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on ratings that moved by 0.3 or more; a late snapshot corrects earlier ones."""
    return _snapshot_report(spark, data_dir, "stream-alerts", snapshots.rating_changes)


def work_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged rating of every tracked work; a late snapshot splits the one it falls into."""
    return _snapshot_report(spark, data_dir, "stream-history", snapshots.rating_history)
