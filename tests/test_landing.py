"""Raw CSV landing: record splitting, header binding, validation and re-sent files."""

from __future__ import annotations

import csv
import datetime
import io
import os

import pandas as pd

FILES_SCHEMA = "file_id bigint, path string, received_at timestamp, body string"


def _python_csv(text):
    if text.startswith("﻿"):
        text = text[1:]
    return [row for row in csv.reader(io.StringIO(text, newline=""), strict=False) if row]


def _files(spark, bodies):
    t0 = datetime.datetime(2024, 3, 1)
    rows = [(100 + i, path, t0 + datetime.timedelta(hours=i), body) for i, (path, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


HEADER = "Title,year,certificate,duration,genre,rating,description,stars,votes,url"


def test_csv_files_to_reports(spark, scratch):
    from marquee.plans.catalog_reports import REPORTS, report_on_csv_folder

    folder, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    os.makedirs(folder)
    # Made-up listings; the second file has another column order.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("title,year,certificate,duration,genre,rating,description,stars,votes\n")
        f.write("Red Road,(2001),R,90 min,Drama,8.0,x,\"['Ann Lee, ', 'Bo Diaz']\",\"1,000\"\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("votes,rating,title,year,certificate,duration,genre,stars\n")
        f.write("500,6.0,Red Hill,(2002),R,80 min,Drama,\"['Ann Lee, ', 'Bo Diaz']\"\n")
        f.write("20,7.0,Far Shore,(2003– ),TV-MA,50 min,Drama,[]\n")
    written = {r.report: r.rows for r in report_on_csv_folder(spark, folder, out).collect()}
    assert set(written) == set(REPORTS) and written["task1_cleaned_data"] == 3

    def report(name):
        return [tuple(r) for r in spark.read.csv(os.path.join(out, name), header=True).collect()]

    assert [r[2] for r in report("task2_top_rated_by_genre")] == ["Red Road", "Red Hill"]
    assert report("task3_actor_collaboration_network") == [("Ann Lee", "Bo Diaz", "2")]
    assert ("R", "2", "7.0") in report("task7_certification_rating")
