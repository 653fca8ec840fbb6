"""The command-line entry point runs a job by name and writes its result."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.plans import catalog


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "top")
    assert main(["top_rated_by_genre", data_dir, out]) == 0
    got = spark.read.parquet(out)
    want = catalog.top_rated_by_genre(spark, data_dir)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
