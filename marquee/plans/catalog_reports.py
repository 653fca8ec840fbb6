"""The whole batch job: clean the listings once and write every catalog report.

Plan:

1. Distinct listings are cleaned once and written as a Parquet table in a fresh
   folder under the session's checkpoint folder. Every report reads that table,
   so the raw scan and cleaning run once, lineage is cut, and a lost executor
   only costs the tasks of the stage it was running.
2. The intermediates shared by two reports (one listing per genre and movie
   title, the deduplicated works, the certificate report) are persisted while
   the reports run, then released.
3. Each report is written as a headed CSV folder that replaces the old one, so
   a stopped run restarted from the start ends with the same folders. Small
   reports are written as one file; those that grow with the input are written
   in parallel.
4. The rows of each folder are counted while they are written, with an
   ``Observation`` on the written DataFrame, so no second pass is needed.

The staging folder is removed at the end of the run.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cast, cleaning, genres, landing, ranking, reports, words
from marquee.session import delete_own, new_run_dir
from marquee.sources.catalog_csv import read_catalog_csv_folder
from marquee.sources.report_csv import write_report_csv

REPORTS = (
    "task1_cleaned_data",
    "task2_top_rated_by_genre",
    "task3_actor_collaboration_network",
    "task4_hidden_gems",
    "task5_word_frequency",
    "task6_genre_diversity",
    "task7_certification_rating",
    "task8_tv_vs_movies_summary",
    "task9_certification_rating",
    "task10_tv_vs_movies_trends",
)

# Reports whose size grows with the input are written by all tasks in parallel.
PARALLEL_REPORTS = frozenset(
    {"task1_cleaned_data", "task3_actor_collaboration_network", "task4_hidden_gems"}
)
# Reports that hold listings as they are, with all their columns.
WHOLE_ROW_REPORTS = ("task1_cleaned_data", "task4_hidden_gems")


def write_counted(df: DataFrame, path: str, name: str, single_file: bool) -> int:
    """Write a report folder and return the rows written, counted in the same pass."""
    seen = Observation(name)
    write_report_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, single_file)
    return int(seen.get["rows"])


def run_reports(
    spark: SparkSession,
    listings: DataFrame,
    out_dir: str,
    reports_wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Write the wanted reports (default all ten) under ``out_dir``.

    ``listings`` are raw listings, possibly with re-delivered copies (equal
    row_id). Returns one row per folder written: report, rows.
    """
    wanted_reports(reports_wanted)
    stage = new_run_dir(spark, "catalog-reports")
    clean_path = os.path.join(stage, "clean_catalog")
    # Copies of a listing are equal in every column, so distinct rows are distinct row ids.
    cleaning.clean_catalog(listings.distinct()).write.mode("overwrite").parquet(clean_path)
    try:
        written = write_reports(spark.read.parquet(clean_path), out_dir, reports_wanted)
    finally:
        delete_own(spark, stage)
    return spark.createDataFrame(written, "report string, rows bigint")


def wanted_reports(names: Sequence[str] | None) -> list[str]:
    """The reports named, in their usual order; all if ``names`` is None."""
    unknown = [r for r in names or () if r not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    return [r for r in REPORTS if names is None or r in names]


def write_reports(
    clean: DataFrame,
    out_dir: str,
    reports_wanted: Sequence[str] | None = None,
    whole_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list[tuple[str, int]]:
    """Write the wanted reports on a clean catalog; return each folder's name and number of rows.

    ``clean`` is a stored table, read once per report. ``whole_rows`` shapes the
    rows of the reports that hold whole listings.
    """
    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(df)
        return df

    lazy: dict[str, DataFrame] = {}

    def movies() -> DataFrame:
        if "movies" not in lazy:
            lazy["movies"] = hold(
                ranking.unique_movies_per_genre(genres.explode_genres(clean))
            )
        return lazy["movies"]

    def works() -> DataFrame:
        if "works" not in lazy:
            lazy["works"] = hold(ranking.deduplicate_works(clean))
        return lazy["works"]

    def certs() -> DataFrame:
        if "certs" not in lazy:
            lazy["certs"] = hold(reports.certification_ratings(clean))
        return lazy["certs"]

    builders = {
        "task1_cleaned_data": lambda: whole_rows(clean),
        "task2_top_rated_by_genre": lambda: ranking.top_rated_by_genre(movies()),
        "task3_actor_collaboration_network": lambda: cast.actor_collaborations(clean),
        "task4_hidden_gems": lambda: whole_rows(reports.hidden_gems(clean)),
        "task5_word_frequency": lambda: words.word_frequency(clean, "title", n=20),
        "task6_genre_diversity": lambda: reports.genre_diversity(movies()),
        "task7_certification_rating": certs,
        "task8_tv_vs_movies_summary": lambda: reports.type_summary(works()),
        "task9_certification_rating": certs,
        "task10_tv_vs_movies_trends": lambda: reports.type_trends(works()),
    }

    written: list[tuple[str, int]] = []
    try:
        for name in wanted_reports(reports_wanted):
            path = os.path.join(out_dir, name)
            rows = write_counted(builders[name](), path, name, name not in PARALLEL_REPORTS)
            written.append((name, rows))
    finally:
        for df in held:
            df.unpersist()
    return written


def report_on_files(
    spark: SparkSession, files: DataFrame, out_dir: str, reports_wanted: Sequence[str] | None = None
) -> DataFrame:
    """Land raw CSV files and write the wanted reports on their valid records under ``out_dir``.

    Re-sent files are skipped. Rejected records go to the folder ``quarantine``
    beside the reports, with the reason. A file's number and the record's place
    in it identify a listing. Columns that no listing has by itself are carried
    as text into the reports that hold whole listings; one that is named like a
    column there gets the suffix ``_in_file``. Returns one row per report:
    ``report, rows, extra_columns``.
    """
    wanted_reports(reports_wanted)
    stage = new_run_dir(spark, "file-reports")
    records_path, clean_path = os.path.join(stage, "records"), os.path.join(stage, "clean")
    landing.classify_records(files, other_columns=True).write.parquet(records_path)
    records = spark.read.parquet(records_path)
    landing.quarantined(records).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    key = F.struct("file_id", "record_no").alias("row_id")
    landed = landing.landed(records)
    landed.select(key, *[c for c in landed.columns if c not in ("file_id", "record_no")]).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    # One name per column that some header has, however many files there are.
    names = clean.select(F.explode(F.map_keys("other")).alias("name")).distinct().orderBy("name").collect()
    extra = [r.name for r in names if r.name != "type"]
    own = ["row_id.file_id", "row_id.record_no", *[c for c in clean.columns if c not in ("row_id", "other")]]
    taken = {c.rpartition(".")[2] for c in own}

    def whole_rows(rows: DataFrame) -> DataFrame:
        others = [F.col("other")[c].alias(f"{c}_in_file" if c in taken else c) for c in extra]
        return rows.select(*own, *others)

    try:
        written = write_reports(clean, out_dir, reports_wanted, whole_rows)
    finally:
        delete_own(spark, stage)
    rows = [(name, n, extra if name in WHOLE_ROW_REPORTS else []) for name, n in written]
    return spark.createDataFrame(rows, "report string, rows bigint, extra_columns array<string>")


def report_on_csv_folder(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """All ten reports on the catalog CSV files of ``csv_dir``, written under ``out_dir``."""
    return run_reports(spark, read_catalog_csv_folder(spark, csv_dir), out_dir)
