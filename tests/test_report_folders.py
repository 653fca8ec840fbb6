"""Report folders: CSV round trip and the whole batch job."""

from __future__ import annotations

import datetime
import os

from marquee.plans import catalog
from marquee.plans.catalog_reports import REPORTS, run_reports
from marquee.sources.report_csv import read_report_csv, write_report_csv
from marquee.sources.tables import read_table


def test_round_trip_of_awkward_values(spark, scratch):
    # made-up values: quotes, commas, line breaks, outer spaces, empty string and null
    rows = [
        (1, None, 1.5, datetime.datetime(2024, 1, 1, 1, 2, 3, 456789)),
        (2, "", None, None),
        (3, '  a "q", b\nline2\r\nx  ', 0.1 + 0.2, None),
        (4, "\\N", 1e300, None),
        (5, "é»Ω中", -0.0, None),
        (6, '"', 2.0, None),
        (7, " ", 3.0, None),
        (8, "#x", 4.0, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, s string, d double, t timestamp")
    path = os.path.join(scratch, "out")
    write_report_csv(df, path)
    write_report_csv(df.limit(3), path)  # replaces the old content
    write_report_csv(df, path)
    back = read_report_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_catalog_round_trip(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    back = catalog.write_report_csv(spark, data_dir, os.path.join(scratch, "clean"))
    want = catalog.clean_catalog(spark, data_dir)
    assert back.columns == want.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_all_reports_written_and_rerun(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "reports")
    listings = read_table(spark, data_dir, "listings")
    first = {r.report: r.rows for r in run_reports(spark, listings, out).collect()}
    assert list(first) == list(REPORTS)
    assert first["task7_certification_rating"] == first["task9_certification_rating"]
    assert first["task1_cleaned_data"] == catalog.clean_catalog(spark, data_dir).count()
    assert first["task2_top_rated_by_genre"] == catalog.top_rated_by_genre(spark, data_dir).count()
    assert first["task3_actor_collaboration_network"] == catalog.actor_collaborations(spark, data_dir).count()
    assert first["task10_tv_vs_movies_trends"] == catalog.type_trends(spark, data_dir).count()
    top = read_report_csv(spark, os.path.join(out, "task2_top_rated_by_genre"),
                          catalog.top_rated_by_genre(spark, data_dir).schema)
    assert sorted(map(tuple, top.collect()), key=str) == sorted(
        map(tuple, catalog.top_rated_by_genre(spark, data_dir).collect()), key=str
    )
    # a second run (as after a stop) ends with the same folders and counts
    again = {r.report: r.rows for r in run_reports(spark, listings, out).collect()}
    assert again == first
    subset = run_reports(spark, listings, os.path.join(scratch, "some"), ["task5_word_frequency"]).collect()
    assert [r.report for r in subset] == ["task5_word_frequency"]
