"""Best-row and top-n-per-group operators on ``row_number``.

The rank filter sits directly on the window, so Catalyst inserts a
``WindowGroupLimit``: each map task keeps only its best ``n`` rows per group
before the shuffle. A hot group (one title holding a large share of rows) then
sends at most ``n`` rows per map task, not all of its rows, to a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.common import as_col

# Rating, then votes, both descending with nulls last.
RATING_ORDER = ("rating", "votes")


def rating_order(tiebreak: Sequence[Column | str] = ("row_id",)) -> list[Column]:
    """Order by rating, votes (descending, nulls last), then the tie-breakers ascending."""
    return [F.col("rating").desc_nulls_last(), F.col("votes").desc_nulls_last()] + [
        as_col(t).asc_nulls_last() for t in tiebreak
    ]


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; ranks 1..n, never shared.

    Null group values form a group of their own. With ``rank_col=None`` the rank
    is dropped.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def best_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the single best row of each group (null keys grouping together)."""
    return top_n_per_group(df, group, order, 1, rank_col=None)


def unique_movies_per_genre(
    genres: DataFrame, kind: str = "Movie", tiebreak: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """One listing per (genre, title) among ``kind`` rows of ``explode_genres``.

    Highest rating, then most votes (nulls last), then the tie-breakers
    ascending (smallest row_id by default). The year is ignored, so remakes
    sharing a title collapse into one row.
    """
    movies = genres.filter(F.col("type") == kind)
    best = best_per_group(movies, ["genre", "title"], rating_order(tiebreak))
    return best.select("genre", "title", "row_id", "rating", "votes", "year")


def top_rated_by_genre(movies: DataFrame, n: int = 10, group: str = "genre") -> DataFrame:
    """Rank the rows of ``unique_movies_per_genre`` per genre and keep ``n``.

    Rating, votes (descending, nulls last), then title ascending (nulls last).
    Sorted by genre and rank.
    """
    top = top_n_per_group(movies, [group], rating_order(("title",)), n)
    return top.select(group, "rank", "title", "rating", "votes", "year").orderBy(
        F.col(group).asc_nulls_last(), "rank"
    )


def deduplicate_works(
    clean: DataFrame,
    keys: Sequence[str] = ("title", "type", "year"),
    tiebreak: Sequence[Column | str] = ("row_id",),
) -> DataFrame:
    """One listing per work among rows with both rating and parsed votes.

    The kept row is whole: its votes are never summed over the work's other
    listings. Highest rating, then votes, then the tie-breakers ascending
    (smallest row_id by default).
    """
    valid = clean.filter(F.col("rating").isNotNull() & F.col("votes").isNotNull())
    return best_per_group(valid, list(keys), rating_order(tiebreak))


def most_voted_works(works: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` works with most votes; ties by rating descending, then row_id.

    A global top-n: planned as a per-partition top-n and one small merge.
    """
    ordered = works.orderBy(
        F.col("votes").desc_nulls_last(), F.col("rating").desc_nulls_last(), F.col("row_id").asc()
    ).limit(n)
    w = Window.orderBy(
        F.col("votes").desc_nulls_last(), F.col("rating").desc_nulls_last(), F.col("row_id").asc()
    )
    return ordered.select(
        F.row_number().over(w).alias("rank"),
        "row_id",
        "title",
        "type",
        "year",
        "rating",
        "votes",
    )
