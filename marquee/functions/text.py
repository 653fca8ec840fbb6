"""Column expressions that split text fields into arrays of pieces.

Each returns an array column; operators explode it with positions so that
every piece keeps its place in the original text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.common import as_col

# The fourteen stop words removed from title and description words.
STOP_WORDS = ("the", "a", "an", "and", "or", "in", "on", "at", "to", "for", "with", "is", "of", "it")

# A genre list is split at each comma together with any whitespace right after it.
GENRE_SEPARATOR = r",\s*"
# Brackets, apostrophes and double quotes are deleted from the cast text before splitting.
CAST_DELETE = r"[\[\]'\"]"
# Cast pieces starting with this marker are dropped ("Star", "Stars:"; real names too).
CAST_MARKER = "Star"
# Title and description words: split at runs of ASCII whitespace, keep ASCII letters only.
WORD_SPLIT = r"[ \t\n\x0B\f\r]+"
NON_LETTERS = r"[^a-z]"


def genre_pieces(genre: Column | str) -> Column:
    """Split a genre list; pieces are kept exactly (leading, trailing spaces, empties)."""
    return F.split(as_col(genre), GENRE_SEPARATOR, -1)


def cast_pieces(stars: Column | str) -> Column:
    """Cast text to an array of names, ASCII spaces stripped from both ends.

    Pieces are not filtered here, so positions match the raw split; see
    ``is_credit`` for which pieces name a person.
    """
    cleaned = F.regexp_replace(as_col(stars), CAST_DELETE, "")
    return F.transform(F.split(cleaned, ",", -1), lambda p: F.trim(p, F.lit(" ")))


def is_credit(piece: Column | str, marker: str = CAST_MARKER) -> Column:
    """True for a cast piece that names a person: not empty, no pipe, no marker prefix."""
    p = as_col(piece)
    return (p != "") & ~p.contains("|") & ~p.startswith(marker)


def word_pieces(text: Column | str) -> Column:
    """Lowercase, split at ASCII whitespace, keep ASCII letters of each piece.

    Empty pieces stay in the array so that positions count every split piece.
    """
    return F.transform(
        F.split(F.lower(as_col(text)), WORD_SPLIT, -1),
        lambda p: F.regexp_replace(p, NON_LETTERS, ""),
    )
