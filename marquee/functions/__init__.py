"""Column expressions used by the operators: parsing, splitting and exact statistics."""

from marquee.functions.parsing import filled, listing_type, start_year, vote_count
from marquee.functions.stats import exact_mean, exact_stddev, mean_of_ints
from marquee.functions.text import (
    STOP_WORDS,
    cast_pieces,
    genre_pieces,
    is_credit,
    word_pieces,
)

__all__ = [
    "STOP_WORDS",
    "cast_pieces",
    "exact_mean",
    "exact_stddev",
    "filled",
    "genre_pieces",
    "is_credit",
    "listing_type",
    "mean_of_ints",
    "start_year",
    "vote_count",
    "word_pieces",
]
