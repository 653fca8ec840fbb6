"""Cleaning operators: from raw listing text to a typed catalog.

Every operator is one narrow projection, so a chain of them collapses into a
single generated stage over the scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.functions.parsing import (
    RANGE_MARK,
    TV_PREFIX,
    UNKNOWN,
    filled,
    listing_type,
    start_year,
    vote_count,
)

LABEL_COLUMNS = ("certificate", "duration", "genre")

CLEAN_COLUMNS = (
    "row_id",
    "title",
    "year",
    "certificate",
    "duration",
    "genre",
    "rating",
    "description",
    "stars",
    "votes",
    "type",
    "scraped_at",
    "loaded_at",
    "batch_id",
)


def fill_missing(
    df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS, value: str = UNKNOWN
) -> DataFrame:
    """Replace nulls in label columns by ``value``; empty strings stay as they are."""
    return df.withColumns({c: filled(c, value) for c in cols})


def parse_votes(df: DataFrame, col: str = "votes", out: str | None = None) -> DataFrame:
    """Turn comma-grouped vote text into an int; anything else becomes null."""
    return df.withColumn(out or col, vote_count(col))


def classify_type(
    df: DataFrame,
    year_col: str = "year",
    certificate_col: str = "certificate",
    range_mark: str = RANGE_MARK,
    tv_prefix: str = TV_PREFIX,
) -> DataFrame:
    """Add ``type``: 'TV Show' for a ranged raw year or a TV certificate, else 'Movie'.

    Must see the raw year text, before ``extract_year`` replaces it.
    """
    return df.withColumn(
        "type", listing_type(year_col, filled(certificate_col), range_mark, tv_prefix)
    )


def extract_year(df: DataFrame, col: str = "year", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the start year: first run of digits as an int."""
    return df.withColumn(out or col, start_year(col))


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Type and clean raw listings, dropping no row.

    Fills labels, parses votes, classifies the type from the raw year and the
    filled certificate, then parses the year. Columns come out in catalog order;
    any listing column may be left out of the input (row_id, year and
    certificate are needed), and then is left out of the output.
    """
    have = set(listings.columns)
    typed = listings.transform(fill_missing, [c for c in LABEL_COLUMNS if c in have])
    if "votes" in have:
        typed = typed.transform(parse_votes)
    typed = typed.transform(classify_type).transform(extract_year)
    return typed.select(*[c for c in CLEAN_COLUMNS if c in typed.columns])
