"""Catalog jobs: each reads the landed tables under ``data_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each composes the
lazy operators; Spark only runs when the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.stats import exact_mean
from marquee.operators import cast, cleaning, genres, ranking, reports, words
from marquee.plans.catalog_reports import run_reports
from marquee.session import new_run_dir
from marquee.sources.report_csv import read_report_csv
from marquee.sources.report_csv import write_report_csv as write_csv
from marquee.sources.tables import read_listings, read_table


# Raw columns most reports need; text-heavy columns are read only by the jobs using them.
CORE_COLUMNS = ("row_id", "title", "year", "certificate", "duration", "genre", "rating", "votes")
ALL_COLUMNS = None


def clean_listings(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = CORE_COLUMNS
) -> DataFrame:
    """Distinct listings, typed and cleaned, from the raw ``columns`` (None: all)."""
    return cleaning.clean_catalog(read_listings(spark, data_dir, columns))


def clean_deliveries(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = CORE_COLUMNS
) -> DataFrame:
    """Cleaned listings with their re-delivered copies, for rankings that keep one row anyway."""
    return cleaning.clean_catalog(read_listings(spark, data_dir, columns, merge_copies=False))


def clean_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalog, one row per distinct listing, and return the table.

    A rerun with the same ``out_dir`` replaces the table.
    """
    path = f"{out_dir or new_run_dir(spark, 'clean-catalog')}/catalog"
    clean = clean_listings(spark, data_dir, ALL_COLUMNS)
    clean.write.mode("overwrite").parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct listing: certificate, duration and genre with missing values as 'Unknown'."""
    raw = read_listings(spark, data_dir, cleaning.LABEL_COLUMNS)
    return cleaning.fill_missing(raw)


def parse_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct listing: the raw vote text and its parsed count (null unless a plain count)."""
    raw = read_listings(spark, data_dir, ["votes"]).withColumnRenamed(
        "votes", "votes_raw"
    )
    return cleaning.parse_votes(raw, "votes_raw", out="votes")


def classify_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct listing: 'TV Show' or 'Movie' from the raw year range and certificate."""
    raw = read_listings(spark, data_dir, ["year", "certificate"])
    return cleaning.classify_type(raw).select("row_id", "type")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct listing: the raw year text and the start year parsed from it."""
    raw = read_listings(spark, data_dir, ["year"]).withColumnRenamed("year", "year_raw")
    return cleaning.extract_year(raw, "year_raw", out="year")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre piece of each rated listing, 'Unknown' left out."""
    return genres.explode_genres(clean_listings(spark, data_dir)).select(
        "row_id", "pos", "genre", "title", "type", "rating"
    )


def unique_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-rated listing per genre and movie title: the base of the genre reports."""
    return ranking.unique_movies_per_genre(genres.explode_genres(clean_deliveries(spark, data_dir)))


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies per genre, one listing per title."""
    movies = ranking.unique_movies_per_genre(
        genres.explode_genres(clean_deliveries(spark, data_dir))
    )
    return ranking.top_rated_by_genre(movies, n=10)


def deduplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole listing per work (title, type, year) among listings with rating and votes."""
    return ranking.deduplicate_works(clean_deliveries(spark, data_dir, ALL_COLUMNS))


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie listings rated above 8.0 with fewer than 10,000 votes."""
    return reports.hidden_gems(clean_listings(spark, data_dir, ALL_COLUMNS))


def genre_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating spread per genre with more than five movies."""
    movies = ranking.unique_movies_per_genre(
        genres.explode_genres(clean_deliveries(spark, data_dir))
    )
    return reports.genre_diversity(movies)


def certification_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated listings and mean rating per known certificate, movies and TV together."""
    return reports.certification_ratings(clean_listings(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies against TV shows: works, rating statistics and votes per type."""
    return reports.type_summary(ranking.deduplicate_works(clean_deliveries(spark, data_dir)))


def type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies against TV shows per start year: works, mean rating and votes."""
    return reports.type_trends(ranking.deduplicate_works(clean_deliveries(spark, data_dir)))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lowercase ASCII-letter word occurrence in titles."""
    return words.tokenize(read_listings(spark, data_dir, ["title"]))


def title_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words without the fourteen stop words."""
    return words.content_words(read_listings(spark, data_dir, ["title"]))


def title_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent title words, without stop words."""
    return words.word_frequency(read_listings(spark, data_dir, ["title"]), n=20)


def description_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent description words, with the listings holding each."""
    listings = read_listings(spark, data_dir, ["description"])
    return words.description_word_frequency(listings, n=100)


def top_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent title words in each genre."""
    return words.top_words_by_genre(genres.explode_genres(clean_listings(spark, data_dir)), n=10)


def explode_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credited person of each listing, directors included."""
    return cast.explode_cast(read_listings(spark, data_dir, ["title", "stars"]))


def distinct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (title, actor) with the number of listings crediting it."""
    return cast.distinct_credits(explode_cast(spark, data_dir))


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of actors credited under the same title, once per title."""
    credits = explode_cast(spark, data_dir).select("title", "actor").distinct()
    return cast.cooccurrence_pairs(credits)


def actor_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of actors credited on a common title, with the number of shared titles."""
    listings = read_listings(spark, data_dir, ["title", "stars"], merge_copies=False)
    return cast.actor_collaborations(listings)


def certificate_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, rated listings and mean rating per certificate and type."""
    return reports.certificate_type_crosstab(clean_listings(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated listings and mean rating per genre piece and type."""
    return reports.genre_counts(genres.explode_genres(clean_listings(spark, data_dir)))


def genre_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated genre rows and mean rating per (genre, type), per genre and overall."""
    return reports.genre_type_rollup(genres.explode_genres(clean_listings(spark, data_dir)))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated works and mean rating per genre, type and start year."""
    return reports.genre_year_trends(ranking.deduplicate_works(clean_deliveries(spark, data_dir)))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, mean and best rating and total votes per type and decade."""
    return reports.decade_summary(ranking.deduplicate_works(clean_deliveries(spark, data_dir)))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per TV show title: episodes, rated episodes, mean rating, years and top votes."""
    return reports.series_summary(clean_listings(spark, data_dir))


def multi_listing_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works listed more than once, with the spread of their ratings and votes."""
    return reports.multi_listing_works(clean_listings(spark, data_dir))


def most_voted_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most voted works."""
    return ranking.most_voted_works(ranking.deduplicate_works(clean_deliveries(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated listings per type and rating value, with their share of the type."""
    return reports.rating_histogram(clean_listings(spark, data_dir))


def rating_votes_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, the correlation of a work's rating with the logarithm of its votes."""
    works = ranking.deduplicate_works(clean_deliveries(spark, data_dir))
    return reports.rating_votes_correlation(works)


def rating_percentiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank quartiles and median of movie ratings per genre."""
    movies = ranking.unique_movies_per_genre(
        genres.explode_genres(clean_deliveries(spark, data_dir))
    )
    return reports.rating_percentiles(movies)


def hidden_gems_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best hidden gems per genre, one listing per title."""
    gems = reports.hidden_gems(clean_listings(spark, data_dir))
    exploded = genres.explode_genres(gems)
    best = ranking.best_per_group(exploded, ["genre", "title"], ranking.rating_order(("row_id",)))
    top = ranking.top_n_per_group(best, ["genre"], ranking.rating_order(("title",)), 5)
    return top.select("genre", "rank", "title", "row_id", "rating", "votes", "year")


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genres on the same rated listing: listings and mean rating."""
    pairs = genres.genre_pairs(clean_listings(spark, data_dir))
    return pairs.groupBy("genre1", "genre2").agg(
        F.count(F.lit(1)).alias("listings"),
        exact_mean("rating").alias("avg_rating"),
    )


def director_star_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director and star credited together: titles, listings, rated listings and their mean rating."""
    clean = clean_listings(spark, data_dir, CORE_COLUMNS + ("stars",))
    return cast.director_star_pairs(clean, keep=("rating",)).groupBy("director", "star").agg(
        F.countDistinct("title").alias("titles"),
        F.count(F.lit(1)).alias("listings"),
        F.count("rating").alias("rated_listings"),
        exact_mean("rating").alias("avg_rating"),
    )


def actor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: titles, listings, rated listings, mean rating and year span.

    Rating and year travel with each credit, so one scan feeds the aggregate;
    a name repeated within a listing is counted once.
    """
    clean = clean_listings(spark, data_dir, CORE_COLUMNS + ("stars",))
    credits = cast.explode_cast(clean, keep=("rating", "year")).select(
        "row_id", "actor", "title", "rating", "year"
    ).distinct()
    return credits.groupBy("actor").agg(
        F.countDistinct("title").alias("titles"),
        F.count(F.lit(1)).alias("listings"),
        F.count("rating").alias("rated_listings"),
        exact_mean("rating").alias("avg_rating"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def top_actors_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actors with the most distinct titles in each genre.

    Each rated listing's genre pieces and credits are crossed inside the row
    (a few genres times a few names), so no join on row_id is needed.
    """
    clean = clean_listings(spark, data_dir, CORE_COLUMNS + ("stars",))
    pairs = cast.explode_cast(genres.explode_genres(clean), keep=("genre",))
    counts = (
        pairs.filter(F.col("title").isNotNull())
        .groupBy("genre", "actor")
        .agg(F.countDistinct("title").alias("titles"))
    )
    top = ranking.top_n_per_group(
        counts, ["genre"], [F.col("titles").desc(), F.col("actor").asc()], 10
    )
    return top.select("genre", "rank", "actor", "titles")


def top_collaborators_per_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each actor, the five partners sharing the most titles."""
    edges = cast.undirected_edges(
        cast.collaboration_pairs(read_listings(spark, data_dir, ["title", "stars"], merge_copies=False))
    )
    top = ranking.top_n_per_group(
        edges, ["actor"], [F.col("weight").desc(), F.col("partner").asc()], 5
    )
    return top.select("actor", "rank", "partner", F.col("weight").alias("shared_titles"))


def actor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: distinct collaborators and total shared titles."""
    edges = cast.undirected_edges(
        cast.collaboration_pairs(read_listings(spark, data_dir, ["title", "stars"], merge_copies=False))
    )
    return edges.groupBy("actor").agg(
        F.count(F.lit(1)).alias("collaborators"),
        F.sum("weight").alias("shared_titles_total"),
    )


def catalog_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalog and all nine distinct reports (ten folders).

    Folders go to ``out_dir``, or to a new folder under the checkpoint folder.
    Returns rows written per report folder.
    """
    target = out_dir or new_run_dir(spark, "catalog-reports-out")
    return run_reports(spark, read_table(spark, data_dir, "listings"), target)


def write_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalog as a CSV folder and read it back with its types."""
    target = out_dir or new_run_dir(spark, "report-csv")
    clean = clean_listings(spark, data_dir, ALL_COLUMNS)
    write_csv(clean, target)
    return read_report_csv(spark, target, clean.schema)


def cross_type_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles listed both as a movie and as a TV show."""
    return reports.cross_type_titles(clean_listings(spark, data_dir))


def certificate_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw certificate spellings grouped under a normalized certificate."""
    return reports.certificate_spellings(clean_listings(spark, data_dir))


def genre_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean rating per genre and scrape month."""
    clean = clean_listings(spark, data_dir, CORE_COLUMNS + ("scraped_at",))
    return reports.genre_rating_drift(genres.explode_genres(clean))


def actor_first_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the earliest start year among deduplicated works crediting them.

    The title giving that year is the first in code-point order among the
    actor's works of that year. Works without a year or title are left out.
    """
    works = ranking.deduplicate_works(clean_deliveries(spark, data_dir, CORE_COLUMNS + ("stars",)))
    works = works.filter(F.col("year").isNotNull() & F.col("title").isNotNull())
    credits = cast.explode_cast(works.select("row_id", "title", "stars", "year"), keep=("year",))
    return credits.groupBy("actor").agg(
        F.min("year").alias("first_year"),
        F.min_by("title", F.struct("year", "title")).alias("first_title"),
        F.countDistinct("row_id").alias("works"),
    )


def genre_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre pieces that differ only by outer spaces or case, grouped together."""
    return reports.genre_spellings(genres.explode_genres(clean_listings(spark, data_dir)))
