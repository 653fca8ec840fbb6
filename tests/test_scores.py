"""Jobs over listings and snapshots together: against reference SQL, and on small made-up rows."""

from __future__ import annotations

import os

import pytest

from marquee.operators import scores as operators
from marquee.plans import scores, scores_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("catalog_freshness", scores_sql.CATALOG_FRESHNESS_SQL),
    ("snapshot_listing_agreement", scores_sql.SNAPSHOT_LISTING_AGREEMENT_SQL),
    ("weighted_top_movies", scores_sql.WEIGHTED_TOP_MOVIES_SQL),
    ("top_rated_changes", scores_sql.TOP_RATED_CHANGES_SQL),
    ("hidden_gem_breakouts", scores_sql.HIDDEN_GEM_BREAKOUTS_SQL),
    ("backfill_missing_scores", scores_sql.BACKFILL_MISSING_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(scores, name)(spark, data_dir), duckdb_frame(data_dir, sql))


def _snapshots(spark, rows):
    return spark.createDataFrame(
        rows, "snapshot_id long, title string, year_text string, certificate string, at string, rating double, votes int"
    ).selectExpr("* except (at)", "cast(at as timestamp) as captured_at")


def test_breakout_is_the_first_after_the_gem(spark):
    snaps = _snapshots(
        spark,
        [
            # Many votes only before the gem, then on the gem's own day after it.
            (1, "a", None, None, "2024-01-01 08:00:00", 9.0, 20_000),
            (2, "a", None, None, "2024-01-01 09:00:00", 9.0, 50),
            (3, "a", None, None, "2024-01-01 10:00:00", None, 10_000),
            # The next many votes come days later.
            (4, "b", "(2020)", "R", "2024-01-01 09:00:00", 8.1, 9_999),
            (5, "b", "(2020)", "R", "2024-01-04 09:00:00", 7.0, 30_000),
            (6, "b", "(2020)", "R", "2024-01-05 09:00:00", 7.0, 40_000),
            # Never a gem: the rating must be above 8.
            (7, "c", None, None, "2024-01-01 09:00:00", 8.0, 10),
            (8, "c", None, None, "2024-01-02 09:00:00", 8.0, 10_000),
        ],
    )
    got = {r.title: (r.snapshot_id, r.rating, r.votes) for r in operators.gem_breakouts(snaps).collect()}
    assert got == {"a": (3, None, 10_000), "b": (5, 7.0, 30_000)}


def test_scores_are_filled_from_earlier_snapshots_only(spark):
    snaps = _snapshots(
        spark,
        [
            (1, "a", None, None, "2024-01-01 09:00:00", 5.0, 10),
            (2, "a", None, None, "2024-01-03 09:00:00", 6.0, None),
            (3, "a", None, None, "2024-01-03 09:00:00", 7.0, None),
            (4, "a", None, None, "2024-01-03 09:00:01", 8.0, 99),
        ],
    )
    listings = spark.createDataFrame(
        [
            (1, "a", None, None, None, None, "2024-01-03 09:00:00"),
            (2, "a", None, None, 1.0, None, "2024-01-09 09:00:00"),
            (3, "a", None, None, None, 5, "2023-01-09 09:00:00"),
            (4, None, None, None, None, None, "2024-01-09 09:00:00"),
            (5, "a", "(2020)", None, 2.0, 3, "2024-01-09 09:00:00"),
        ],
        "row_id long, title string, year_text string, certificate string, rating double, votes int, at string",
    ).selectExpr("* except (at)", "cast(at as timestamp) as scraped_at")
    got = {r.row_id: tuple(r)[1:] for r in operators.fill_scores(listings, snaps).collect()}
    assert got == {
        1: (7.0, 10, 3, 1),
        2: (1.0, 99, None, 4),
        3: (None, 5, None, None),
        4: (None, None, None, None),
        5: (2.0, 3, None, None),
    }
