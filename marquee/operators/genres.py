"""Genre operators: one row per genre piece of a listing, and per-listing genre pairs.

Splitting and pairing happen inside each row with array functions, so none of
these operators shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import UNKNOWN
from marquee.functions.text import genre_pieces


def explode_genres(clean: DataFrame, col: str = "genre", drop_value: str = UNKNOWN) -> DataFrame:
    """One row per genre piece of each rated listing, without ``drop_value`` pieces.

    Pieces are kept exactly as the split leaves them. ``pos`` is the 0-based
    place of the piece in the split, counted before dropping. All other input
    columns pass through.
    """
    others = [c for c in clean.columns if c != col]
    rated = clean.filter(F.col("rating").isNotNull())
    exploded = rated.select(
        *others, F.posexplode(genre_pieces(F.col(col))).alias("pos", col)
    )
    return exploded.filter(F.col(col) != drop_value)


def genre_sets(clean: DataFrame, col: str = "genre", drop_value: str = UNKNOWN) -> DataFrame:
    """Per rated listing, the array of its distinct genre pieces (``genres``)."""
    pieces = F.filter(genre_pieces(F.col(col)), lambda g: g != drop_value)
    return clean.filter(F.col("rating").isNotNull()).withColumn(
        "genres", F.array_distinct(pieces)
    )


def genre_pairs(clean: DataFrame) -> DataFrame:
    """One row per listing and unordered pair of different genre pieces on it.

    Columns: the input columns plus ``genre1 < genre2`` (code-point order).
    """
    sets = genre_sets(clean)
    pairs = F.flatten(
        F.transform(
            F.col("genres"),
            lambda x: F.transform(
                F.filter(F.col("genres"), lambda y: x < y),
                lambda y: F.struct(x.alias("genre1"), y.alias("genre2")),
            ),
        )
    )
    return sets.select("*", F.explode(pairs).alias("pair")).select(
        *[c for c in sets.columns if c != "genres"], "pair.genre1", "pair.genre2"
    )
