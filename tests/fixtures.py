"""Small made-up catalogs for operator tests."""

from __future__ import annotations

import datetime

RAW_SCHEMA = (
    "row_id bigint, title string, year string, certificate string, duration string, "
    "genre string, rating double, description string, stars string, votes string, "
    "scraped_at timestamp, loaded_at timestamp, batch_id bigint"
)

T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)

# Made-up listings. Row 3 holds an en dash (U+2013); row 5 an ASCII hyphen.
SMALL = [
    (1, "The Long Road", "(2001)", "R", "101 min", "Drama, Action", 8.5, None, "['Ann Lee, ', 'Bo Diaz']", "9,999"),
    (2, "The Long Road", "(2001)", "R", None, "Drama", 7.0, None, "['Ann Lee, ', 'Cy Ng']", "50"),
    (3, "Night Shift", "(2015–2019)", None, "45 min", "Drama", 9.0, None, "['Ann Lee, ', 'Bo Diaz']", "1,200"),
    (4, "Night Road", "(I) (2020)", "TV-MA", "90 min", "Action", 6.0, None,
     "['Di Rector', '| ', '    Stars:', 'Bo Diaz, ', 'Starla Fox']", "300"),
    (5, "Café 24", "(2010-2012)", "PG", "88 min", "Action", 8.0, None, None, "10"),
    (6, "Road, Love", "(II)", None, None, None, 8.1, None, "[]", "10,000"),
    (7, "Untitled", None, None, None, "Drama", None, None, None, None),
    (8, "Sci-Fi Night", "(2001)", "PG", "95 min", "Drama", 8.5, None, "[\"Pat O'Neil, \", 'Cy Ng']", "n/a"),
]


def raw_rows(rows):
    out = []
    for i, r in enumerate(rows):
        ts = T0 + datetime.timedelta(hours=i)
        out.append(tuple(r) + (ts, ts + datetime.timedelta(hours=2), 1))
    return out


def listing(row_id, title="T", year="(2000)", certificate="R", duration="90 min", genre="Drama",
            rating=7.0, description=None, stars=None, votes="100"):
    return (row_id, title, year, certificate, duration, genre, rating, description, stars, votes)
