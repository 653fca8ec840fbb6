"""From raw CSV files to typed tables and reports, extra columns included."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marquee.plans.catalog_reports import REPORTS, report_on_files

FILES = "file_id bigint, path string, received_at timestamp, body string"
HEADER = "title,year,certificate,duration,genre,rating,stars,votes"

# Made-up files: other orders and columns, a re-sent one, dirty values, one without a valid record, one with a header only.
BODIES = [
    f"{HEADER},url,File_ID\nA,(2001),R,90 min,Drama,8.5,\"['Ann Lee', 'Bo Diaz']\",100,http://a,7\nB,(2002),R,,Drama,9.0,,5,,\n",
    f"Score,{HEADER.upper()}\n1,A,(2001),R,90 min,Drama,8.5,,\"1,000\"\n2.5,C,(2003),TV-14,,Action,8.x,,7\n",
    f"{HEADER},lost\nD,(2001),R,,Drama,99,,5,x\n",
    f"{HEADER},empty\n",
]


@pytest.fixture()
def files(spark):
    rows = [(i, f"p{i}", b) for i, b in enumerate(BODIES)] + [(9, "p0", BODIES[0])]
    return spark.createDataFrame(rows, "file_id bigint, path string, body string").select(
        "file_id", "path", F.timestamp_seconds("file_id").alias("received_at"), "body"
    )


def test_extra_columns_reach_the_reports(spark, files, scratch):
    got = {r.report: r for r in report_on_files(spark, files, scratch).collect()}
    assert list(got) == list(REPORTS)
    for name, row in got.items():
        whole = name in ("task1_cleaned_data", "task4_hidden_gems")
        assert row.extra_columns == (["file_id", "score", "url"] if whole else [])
    assert (got["task1_cleaned_data"].rows, got["task4_hidden_gems"].rows, got["task3_actor_collaboration_network"].rows) == (3, 3, 1)
    back = spark.read.csv(os.path.join(scratch, "task4_hidden_gems"), header=True).collect()
    assert sorted((r.file_id, r.record_no, r.title, r.url, r.score, r.file_id_in_file) for r in back) == [
        ("0", "1", "A", "http://a", None, "7"), ("0", "2", "B", None, None, None), ("1", "1", "A", None, "1", None)
    ]
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert sorted((r.file_id, r.record_no, r.reason) for r in rejected) == [(1, 2, "bad_rating"), (2, 1, "bad_rating")]
    some = report_on_files(spark, files, scratch, ["task5_word_frequency"]).collect()
    assert [(r.report, r.extra_columns) for r in some] == [("task5_word_frequency", [])]
