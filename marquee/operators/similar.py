"""Similar movies by cast, genres and description."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import MOVIE
from marquee.functions.text import STOP_WORDS, cast_pieces, genre_pieces, is_credit, word_pieces
from marquee.operators.ranking import best_per_group, rating_order, top_n_per_group

# What a perfect match in one field adds to the score.
WEIGHTS = {"cast": 0.5, "description": 0.3, "genres": 0.2}
# Names and words found in more movies than this say little about any two of them and are left out.
MOST_MOVIES = 200
# A movie has hundreds of candidates, which one task adds up and sorts.
MOVIES_PER_TASK = 2000


def _profiles(clean: DataFrame) -> DataFrame:
    """One row per movie with its sets of names, words and genres."""
    rows = clean.filter((F.col("type") == MOVIE) & F.col("title").isNotNull())
    movies = best_per_group(rows, ["title", "year"], rating_order())

    def pieces(split, keep):
        return F.array_distinct(F.filter(F.coalesce(split, F.array().cast("array<string>")), keep))

    profiles = movies.select(
        "row_id", "title", "year", "votes",
        pieces(cast_pieces("stars"), is_credit).alias("cast"),
        pieces(word_pieces("description"), lambda w: (w != "") & ~w.isin(*STOP_WORDS)).alias("description"),
        F.sort_array(pieces(genre_pieces("genre"), lambda g: g != "")).alias("genres"),
    )
    return profiles.withColumn("genre_set", F.xxhash64("genres"))


def _shared(movies: DataFrame, field: str, most_movies: int) -> DataFrame:
    """``row_id, other, genre_set, part`` for every telling name or word that two movies share.

    The parts of two movies add up to the cosine of their names or words, times
    the field's weight. A name in k movies weighs ln(1 + 1000 / k), so rare ones
    count most. ``genre_set`` is the other movie's.
    """
    terms = movies.select("row_id", "genre_set", F.explode(field).alias("term"))
    telling = terms.groupBy("term").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k").between(2, most_movies))
    weighed = terms.join(telling, "term").withColumn("w", F.log1p(1000 / F.col("k"))).drop("k")
    norms = weighed.groupBy("row_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = weighed.join(norms, "row_id").withColumn("w", F.col("w") / F.col("norm"))
    others = unit.select(F.col("row_id").alias("other"), "genre_set", "term", F.col("w").alias("v"))
    part = F.lit(WEIGHTS[field]) * F.col("w") * F.col("v")
    return (
        unit.select("row_id", "term", "w")
        .join(others, "term")
        .filter("row_id != other")
        .select("row_id", "other", "genre_set", part.alias("part"))
    )


def similar_movies(clean: DataFrame, n: int = 5, most_movies: int = MOST_MOVIES) -> DataFrame:
    """``row_id, title, year, rank, similar_row_id, similar_title, similar_year, score``: ``n`` rows per movie.

    A movie is a title and year, represented by its best listing. The score adds
    up the likeness of the casts, of the descriptions (each the cosine of its
    telling names or words) and of the genres (shared ones by all), weighed by
    ``WEIGHTS``. Candidates share a telling name or word, or are among the most
    voted movies of one of the movie's genres. So no movie is compared with all
    others, and next to none is left without ``n``. Ties go to the smaller row_id.
    """
    movies = _profiles(clean).checkpoint()
    genres = movies.select("row_id", "votes", "genre_set", F.explode("genres").alias("genre"))
    order = [F.col("votes").desc_nulls_last(), F.col("row_id")]
    known = top_n_per_group(genres, ["genre"], order, n + 1).select("genre", F.col("row_id").alias("other"), "genre_set")
    # A genre has n + 1 rows here, and the list of genres is short whatever the number of movies.
    popular = genres.select("row_id", "genre").join(known, "genre").filter("row_id != other")
    popular = popular.select("row_id", "other", "genre_set", F.lit(0.0).alias("part"))
    # There are far more pairs than movies. They are shuffled once, by movie, which serves all steps up to the ranking.
    parts = reduce(DataFrame.union, [_shared(movies, field, most_movies) for field in ("cast", "description")] + [popular])
    tasks = movies.count() // MOVIES_PER_TASK + 1
    pairs = parts.repartition(tasks, "row_id").groupBy("row_id", "other", "genre_set").agg(F.sum("part").alias("shared"))
    left = movies.select("row_id", "title", "year", "genres")
    # Movies combine genres in few ways, so these are looked up without a shuffle.
    sets = movies.groupBy("genre_set").agg(F.first("genres").alias("other_genres"))
    union = F.size(F.array_union("genres", "other_genres"))
    like_genres = F.when(union > 0, F.size(F.array_intersect("genres", "other_genres")) / union).otherwise(0.0)
    # Sums of products may differ in the last digits from run to run.
    score = F.round(F.col("shared") + WEIGHTS["genres"] * like_genres, 9)
    scored = pairs.join(left, "row_id").join(F.broadcast(sets), "genre_set").select("row_id", "title", "year", "other", score.alias("score"))
    best = top_n_per_group(scored, ["row_id"], [F.col("score").desc(), F.col("other")], n)
    right = movies.select(
        F.col("row_id").alias("similar_row_id"), F.col("title").alias("similar_title"), F.col("year").alias("similar_year")
    )
    return best.join(right, F.col("other") == F.col("similar_row_id")).select(
        "row_id", "title", "year", "rank", "similar_row_id", "similar_title", "similar_year", "score"
    )
