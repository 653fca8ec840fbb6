"""Monitoring and snapshot jobs against reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from marquee.plans import monitoring, monitoring_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("typed_snapshots", monitoring_sql.TYPED_SNAPSHOTS_SQL),
    ("latest_work_scores", monitoring_sql.LATEST_WORK_SCORES_SQL),
    ("daily_vote_growth", monitoring_sql.DAILY_VOTE_GROWTH_SQL),
    ("rating_change_events", monitoring_sql.RATING_CHANGE_EVENTS_SQL),
    ("work_rating_history", monitoring_sql.WORK_RATING_HISTORY_SQL),
    ("batch_arrival_report", monitoring_sql.BATCH_ARRIVAL_REPORT_SQL),
    ("daily_scrape_counts", monitoring_sql.DAILY_SCRAPE_COUNTS_SQL),
    ("late_listings", monitoring_sql.LATE_LISTINGS_SQL),
    ("vote_velocity_leaders", monitoring_sql.VOTE_VELOCITY_LEADERS_SQL),
    ("catalog_data_quality", monitoring_sql.CATALOG_DATA_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_frame(data_dir, sql)
    got = getattr(monitoring, name)(spark, data_dir)
    assert_same_rows(got, expected)
