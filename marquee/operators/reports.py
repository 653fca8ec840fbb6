"""Report operators: filters and grouped statistics over the clean catalog.

Every aggregate is a hash aggregate with a map-side partial step, so hot groups
(a genre or type holding a large share of rows) are combined before the
shuffle. Means and deviations of ratings use exact integer sums (see
``marquee.functions.stats``), so they do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import MOVIE, UNKNOWN
from marquee.functions.stats import (
    RATING_SCALE,
    exact_mean,
    mean_of_ints,
    rating_mean,
    rating_stddev,
)
from marquee.operators.genres import explode_genres


def hidden_gems(
    clean: DataFrame, rating_above: float = 8.0, votes_below: int = 10000, kind: str = MOVIE
) -> DataFrame:
    """Well-rated listings of ``kind`` with few votes; strict bounds, nulls excluded.

    A title can appear more than once. Sorted by rating, then votes, descending.
    """
    return clean.filter(
        (F.col("type") == kind)
        & (F.col("rating") > rating_above)
        & (F.col("votes") < votes_below)
    ).orderBy(F.col("rating").desc(), F.col("votes").desc(), F.col("row_id"))


def genre_diversity(
    movies: DataFrame, min_count: int = 6, rating_scale: int | None = RATING_SCALE
) -> DataFrame:
    """Per genre of ``unique_movies_per_genre``: count and rating spread.

    Keeps genres with at least ``min_count`` rows (more than five by default).
    Sorted by deviation descending. ``rating_scale`` (see
    ``marquee.functions.stats``) makes the mean and deviation exact for
    ratings with that many steps per unit; None uses plain ``avg``/``stddev``.
    """
    stats = movies.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        rating_mean("rating", rating_scale).alias("avg_rating"),
        rating_stddev("rating", rating_scale).alias("rating_stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return (
        stats.filter(F.col("movie_count") >= min_count)
        .withColumn("rating_range", F.col("max_rating") - F.col("min_rating"))
        .orderBy(F.col("rating_stddev").desc_nulls_last(), "genre")
    )


def certification_ratings(
    clean: DataFrame, unknown: str = UNKNOWN, rating_scale: int | None = RATING_SCALE
) -> DataFrame:
    """Rated listings and their mean rating per certificate, movies and TV together.

    Certificates compare exactly; the filled ``unknown`` label is left out.
    Sorted by mean descending.
    """
    return (
        clean.filter(F.col("rating").isNotNull() & (F.col("certificate") != unknown))
        .groupBy("certificate")
        .agg(
            F.count(F.lit(1)).alias("movies_certificate_count"),
            rating_mean("rating", rating_scale).alias("certificate_avg_rating"),
        )
        .orderBy(F.col("certificate_avg_rating").desc(), "certificate")
    )


def type_summary(works: DataFrame, rating_scale: int | None = RATING_SCALE) -> DataFrame:
    """Per type of ``deduplicate_works``: works, rating statistics, mean and total votes."""
    return (
        works.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("count"),
            rating_mean("rating", rating_scale).alias("avg_rating"),
            rating_stddev("rating", rating_scale).alias("stddev_rating"),
            mean_of_ints("votes").alias("avg_votes"),
            F.sum(F.col("votes").cast("long")).alias("total_votes"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .orderBy("type")
    )


def type_trends(works: DataFrame, rating_scale: int | None = RATING_SCALE) -> DataFrame:
    """Per type and start year of ``deduplicate_works``: works, mean rating, votes.

    Works without a year are left out; missing years give no row.
    """
    return (
        works.filter(F.col("year").isNotNull())
        .groupBy("type", "year")
        .agg(
            F.count(F.lit(1)).alias("count"),
            rating_mean("rating", rating_scale).alias("avg_rating"),
            mean_of_ints("votes").alias("avg_votes"),
            F.sum(F.col("votes").cast("long")).alias("total_votes"),
        )
        .orderBy("year", "type")
    )


def certificate_type_crosstab(clean: DataFrame) -> DataFrame:
    """Listings per (certificate, type), rated or not, with the mean rating of rated ones."""
    return clean.groupBy("certificate", "type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("rating").alias("rated"),
        exact_mean("rating").alias("avg_rating"),
    )


def genre_counts(genres: DataFrame) -> DataFrame:
    """Per (genre, type) of ``explode_genres``: rows and their mean rating."""
    return genres.groupBy("genre", "type").agg(
        F.count(F.lit(1)).alias("listings"),
        exact_mean("rating").alias("avg_rating"),
    )


def genre_type_rollup(genres: DataFrame) -> DataFrame:
    """Rows and mean rating per (genre, type), per genre and overall, as one rollup.

    ``level`` names the grouping: 'genre_type', 'genre' or 'all'. Grouping ids
    tell a rolled-up null from a real null value.
    """
    rolled = genres.rollup("genre", "type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("listings"),
        exact_mean("rating").alias("avg_rating"),
    )
    level = (
        F.when(F.col("_gid") == 0, "genre_type")
        .when(F.col("_gid") == 1, "genre")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "genre", "type", "listings", "avg_rating")


def genre_year_trends(works: DataFrame) -> DataFrame:
    """Per (genre, type, year) of deduplicated works with a year: works and mean rating.

    A work naming a genre twice counts once in it.
    """
    pieces = (
        explode_genres(works.filter(F.col("year").isNotNull()))
        .select("row_id", "genre", "type", "year", "rating")
        .distinct()
    )
    return pieces.groupBy("genre", "type", "year").agg(
        F.count(F.lit(1)).alias("works"),
        exact_mean("rating").alias("avg_rating"),
    )


def decade_summary(works: DataFrame) -> DataFrame:
    """Per (type, decade) of deduplicated works with a year: works, mean and max rating, votes."""
    return (
        works.filter(F.col("year").isNotNull())
        .withColumn("decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int"))
        .groupBy("type", "decade")
        .agg(
            F.count(F.lit(1)).alias("works"),
            exact_mean("rating").alias("avg_rating"),
            F.sum(F.col("votes").cast("long")).alias("total_votes"),
            F.max("rating").alias("max_rating"),
        )
    )


def series_summary(clean: DataFrame, kind: str = "TV Show") -> DataFrame:
    """Per title of ``kind`` listings: episodes, rated episodes, rating, years and top votes."""
    return (
        clean.filter((F.col("type") == kind) & F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("rating").alias("rated_listings"),
            exact_mean("rating").alias("avg_rating"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("votes").alias("max_votes"),
        )
    )


def multi_listing_works(clean: DataFrame) -> DataFrame:
    """Works (title, type, year) listed more than once, with their rating and vote spread."""
    return (
        clean.groupBy("title", "type", "year")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("votes").alias("min_votes"),
            F.max("votes").alias("max_votes"),
        )
        .filter(F.col("listings") > 1)
    )


def rating_histogram(clean: DataFrame) -> DataFrame:
    """Rated listings per (type, rating value) and their share of the type's rated listings.

    The per-type totals are a second aggregate over the (small) histogram
    itself, joined back on type, not a pass over the listings.
    """
    hist = (
        clean.filter(F.col("rating").isNotNull())
        .groupBy("type", "rating")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    totals = hist.groupBy("type").agg(F.sum("listings").alias("_total"))
    return hist.join(totals, "type").select(
        "type",
        "rating",
        "listings",
        (F.col("listings").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def rating_votes_correlation(works: DataFrame) -> DataFrame:
    """Per type of deduplicated works: count and Pearson correlation of rating with ln(votes + 1).

    Null below two works or when either variable is constant.
    """
    lv = F.log1p(F.col("votes").cast("double"))
    agg = works.groupBy("type").agg(
        F.count(F.lit(1)).alias("works"),
        F.covar_pop(F.col("rating"), lv).alias("_cov"),
        (F.stddev_pop("rating") * F.stddev_pop(lv)).alias("_spread"),
        ((F.min("rating") < F.max("rating")) & (F.min("votes") < F.max("votes"))).alias("_varied"),
    )
    r = F.try_divide(F.col("_cov"), F.col("_spread"))
    return agg.select("type", "works", F.when(F.col("_varied"), r).alias("correlation"))


def rating_percentiles(movies: DataFrame, group: str = "genre") -> DataFrame:
    """Exact nearest-rank quartiles and median of ``rating`` per group.

    The q-quantile is the smallest rating r with at least q*N rows at or below
    r. Computed from the per-(group, rating) histogram: ratings have few
    distinct values, so the cumulative counts run over a small table and no
    group's rows are ever sorted or collected in one task.
    """
    hist = movies.groupBy(group, "rating").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )

    def q(frac: float) -> Column:
        # smallest rating whose cumulative count reaches ceil(q * N)
        need = F.ceil(F.col("_n") * F.lit(frac))
        return F.min(F.when(F.col("_cum") >= need, F.col("rating")))

    return cum.groupBy(group).agg(
        F.max("_n").alias("movies"),
        q(0.25).alias("p25"),
        q(0.5).alias("p50"),
        q(0.75).alias("p75"),
    )


def cross_type_titles(clean: DataFrame) -> DataFrame:
    """Titles listed both as a movie and as a TV show, with listings and mean rating per side."""
    is_movie = F.col("type") == MOVIE
    stats = clean.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.count(F.when(is_movie, 1)).alias("movie_listings"),
        F.count(F.when(~is_movie, 1)).alias("tv_listings"),
        exact_mean(F.when(is_movie, F.col("rating"))).alias("movie_avg_rating"),
        exact_mean(F.when(~is_movie, F.col("rating"))).alias("tv_avg_rating"),
    )
    return stats.filter((F.col("movie_listings") > 0) & (F.col("tv_listings") > 0))


def certificate_spellings(clean: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Raw certificate spellings grouped under an upper-cased, space-trimmed form.

    Per normalized certificate: how many distinct raw spellings and listings
    it has, and the most common spelling (ties to the first in code-point
    order). Missing certificates are left out.
    """
    rows = clean.filter(F.col("certificate") != unknown).withColumn(
        "normalized", F.upper(F.trim(F.col("certificate")))
    )
    per_spelling = rows.groupBy("normalized", "certificate").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("listings"),
        F.min_by("certificate", F.struct(-F.col("_n"), F.col("certificate"))).alias("most_common"),
    )


def genre_rating_drift(genres: DataFrame) -> DataFrame:
    """Per genre piece and UTC scrape month of rated listings: listings and mean rating."""
    month = F.date_format(F.date_from_unix_date(
        F.floor(F.unix_micros("scraped_at") / F.lit(86_400_000_000)).cast("int")), "yyyy-MM")
    return genres.groupBy("genre", month.alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        exact_mean("rating").alias("avg_rating"),
    )


def genre_spellings(genres: DataFrame) -> DataFrame:
    """Genre pieces grouped under a trimmed, lower-cased form.

    Per normalized genre: how many distinct raw spellings occur, how many
    genre rows (rated listings, one per piece) carry it, and the most common
    spelling (ties to the first in code-point order). Empty pieces are left out.
    """
    rows = genres.withColumn("normalized", F.lower(F.trim(F.col("genre")))).filter(
        F.col("normalized") != ""
    )
    per_spelling = rows.groupBy("normalized", "genre").agg(F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("listings"),
        F.min_by("genre", F.struct(-F.col("_n"), F.col("genre"))).alias("most_common"),
    )
