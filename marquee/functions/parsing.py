"""Column expressions that parse the scraper's text fields.

All are built-in Spark expressions, so they stay inside generated code and
never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.common import as_col

# The en dash U+2013 marks a year range such as "(2015–2019)"; an ASCII hyphen does not.
RANGE_MARK = "–"
# Certificates of TV programmes start with these two letters, case-sensitive.
TV_PREFIX = "TV"
UNKNOWN = "Unknown"
MOVIE = "Movie"
TV_SHOW = "TV Show"


def vote_count(votes: Column | str) -> Column:
    """Vote text to int: drop every comma; the rest must be ASCII digits fitting an int.

    Anything else (signs, spaces, dots, words, empty text, overflow) gives null,
    never an error, whatever the ANSI setting.
    """
    digits = F.regexp_replace(as_col(votes), ",", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def start_year(year: Column | str) -> Column:
    """The int value of the first run of ASCII digits, of any length; null if none."""
    digits = F.regexp_extract(as_col(year), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int")).otherwise(F.lit(None).cast("int"))


def filled(label: Column | str, value: str = UNKNOWN) -> Column:
    """A label with null replaced by ``value``; empty strings stay as they are."""
    return F.coalesce(as_col(label), F.lit(value))


def listing_type(
    raw_year: Column | str,
    certificate: Column | str,
    range_mark: str = RANGE_MARK,
    tv_prefix: str = TV_PREFIX,
) -> Column:
    """'TV Show' when the raw year holds a range mark or the certificate starts with
    the TV prefix (case-sensitive); otherwise 'Movie'. Never null."""
    is_tv = as_col(raw_year).contains(range_mark) | as_col(certificate).startswith(tv_prefix)
    return F.when(F.coalesce(is_tv, F.lit(False)), F.lit(TV_SHOW)).otherwise(F.lit(MOVIE))
