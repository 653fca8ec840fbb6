"""Word operators over titles and descriptions: tokens, stop words and frequencies.

Tokens come from array functions inside each row; counting is a hash aggregate
with map-side combine; a global top-n is a per-partition top-n plus one small
merge (``TakeOrderedAndProject``), never a full sort of all words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import STOP_WORDS, word_pieces
from marquee.operators.ranking import top_n_per_group


def tokenize(df: DataFrame, col: str = "title", keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per word occurrence: lowercase ASCII letters of each whitespace piece.

    ``pos`` is the 0-based place of the piece in the split; pieces left empty
    are dropped. Columns: ``keep``, pos, word.
    """
    rows = df.filter(F.col(col).isNotNull()).select(
        *keep, F.posexplode(word_pieces(F.col(col))).alias("pos", "word")
    )
    return rows.filter(F.col("word") != "")


def remove_stop_words(tokens: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Drop tokens equal to a stop word (exact comparison on the lowercased word)."""
    return tokens.filter(~F.col("word").isin(list(stop_words)))


def content_words(
    df: DataFrame,
    col: str = "title",
    keep: Sequence[str] = ("row_id",),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Word occurrences of ``col`` without the stop words."""
    return remove_stop_words(tokenize(df, col, keep), stop_words)


def word_frequency(
    df: DataFrame,
    col: str = "title",
    n: int = 20,
    stop_words: Sequence[str] = STOP_WORDS,
    count_name: str = "word_frequency",
) -> DataFrame:
    """The ``n`` most frequent content words of ``col``; ties at the cut by word."""
    counts = (
        content_words(df, col, (), stop_words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counts.orderBy(F.col(count_name).desc(), F.col("word").asc()).limit(n)


def description_word_frequency(
    listings: DataFrame, n: int = 100, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """The ``n`` most frequent description words, with the listings containing each.

    ``listings`` has one row per listing. The words are sorted within each, so
    the first of equal ones is known there and only counts are shuffled.
    """
    words = listings.select(F.sort_array(word_pieces(F.col("description"))).alias("_words"))
    marked = F.transform(
        "_words",
        lambda word, i: F.struct(word.alias("word"), F.coalesce(F.get("_words", i - 1) != word, F.lit(True)).alias("first")),
    )
    counts = (
        remove_stop_words(words.select(F.inline(marked)).filter("word != ''"), stop_words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("listings"))
    )
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)


def top_words_by_genre(
    genre_rows: DataFrame, n: int = 10, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """The ``n`` most frequent title words per genre.

    ``genre_rows`` is ``explode_genres`` output (one row per listing and genre
    piece, with its title). Title words are split inside each row and carry
    the genre with them, so no join is needed; counts per (genre, word) are
    combined map-side before ranking.
    """
    words = content_words(genre_rows, "title", ("genre",), stop_words)
    counts = words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_n_per_group(
        counts, ["genre"], [F.col("occurrences").desc(), F.col("word").asc()], n
    )
    return ranked.select("genre", "rank", "word", "occurrences")
