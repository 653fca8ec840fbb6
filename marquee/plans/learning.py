"""Model jobs: predicted ratings, genres and votes, and similar movies."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import forecast, learn, similar
from marquee.operators.snapshots import type_snapshots
from marquee.plans.catalog import clean_listings
from marquee.session import work_dir
from marquee.sources.tables import read_listings, read_vote_snapshots

LAST_QUARTER = datetime.datetime(2024, 10, 1)


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of held-out listings (row_id mod 10 = 0) from a model fitted on the rest."""
    work_dir(spark)
    return learn.predict_rating(clean_listings(spark, data_dir))


def predict_genres_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """One guessed genre per held-out listing, from its description only."""
    listings = read_listings(spark, data_dir, ["description", "genre"])
    return learn.predict_genres(listings)


def forecast_votes(spark: SparkSession, data_dir: str, split: datetime.datetime = LAST_QUARTER) -> DataFrame:
    """Forecast votes of tracked works from ``split`` (UTC) on, learned from the snapshots before it."""
    return forecast.forecast_votes(type_snapshots(read_vote_snapshots(spark, data_dir)), split)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar movies of each movie, by cast, genres and description."""
    work_dir(spark)
    columns = ["title", "year", "certificate", "genre", "rating", "description", "stars", "votes"]
    return similar.similar_movies(clean_listings(spark, data_dir, columns))
