"""Incremental loads and streaming jobs: stop, restart and rerun give the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.arrivals import is_final
from marquee.operators.cleaning import clean_catalog
from marquee.operators.ranking import deduplicate_works
from marquee.operators import snapshots
from marquee.plans import catalog, incremental
from marquee.sources.keyed_table import KeyedTable
from marquee.sources.tables import LISTINGS_SCHEMA, read_table
from marquee.streaming import catalog as streaming
from marquee.streaming.snapshots import stream_snapshot_report


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def few(spark, small):
    """The first thirty load batches."""
    listings = read_table(spark, small, "listings")
    days = sorted(r[0] for r in listings.select("batch_id").distinct().collect())
    return listings.filter(F.col("batch_id") <= days[29])


def test_incremental_catalog_load_resumes(spark, few, scratch):
    target, state = os.path.join(scratch, "t"), os.path.join(scratch, "s")
    part = incremental.load_catalog_incrementally(spark, few, target, state, stop_after=9)
    assert part.select("batch_id").distinct().count() == 9
    assert len(os.listdir(os.path.join(state, "commits"))) >= 9
    want = clean_catalog(few.distinct())
    loaded = incremental.load_catalog_incrementally(spark, few, target, state)
    assert loaded.dtypes == want.dtypes
    assert rows(loaded) == rows(want)
    # a run that had stopped before recording its batches loads them again
    again = few.filter(F.col("batch_id") <= few.agg(F.min("batch_id")).first()[0] + 3)
    incremental.load_catalog_incrementally(spark, again, target, os.path.join(scratch, "s2"))
    assert rows(incremental.load_catalog_incrementally(spark, few, target, state)) == rows(want)


def test_a_backlog_is_read_batch_by_batch(spark, few, scratch, monkeypatch):
    plans = []

    def note_plan(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return clean_catalog(rows)

    monkeypatch.setattr(incremental, "clean_catalog", note_plan)
    incremental.load_catalog_incrementally(spark, few, f"{scratch}/catalog", f"{scratch}/state", stop_after=2)
    assert all("PartitionFilters: [isnotnull(batch_id" in plan for plan in plans[:2])


def test_upsert_works_resumes_and_equals_deduplication(spark, few, scratch):
    want = rows(deduplicate_works(clean_catalog(few)))
    part = incremental.upsert_works_incrementally(spark, few, scratch, stop_after=9)
    assert part.count() == part.select("title", "type", "year").distinct().count() < len(want)
    assert rows(incremental.upsert_works_incrementally(spark, few, scratch, at_once=6)) == want
    # Batches that are recorded change nothing.
    assert rows(incremental.upsert_works_incrementally(spark, few, scratch)) == want


def test_keyed_table_goes_on_after_a_stop(spark, scratch):
    def rows_of(*values):
        return spark.createDataFrame(values, "k string, n int")

    table = KeyedTable(spark, scratch, ["k"], parts=4)
    first = rows_of(("a", 1), ("b", 1), (None, 1))
    table.replace(1, table.touched(first), first)
    # A run that stopped after the new rows were written, but before they were put in place.
    parts = table.touched(rows_of(("a", 0)))
    staged = table.with_part(rows_of(("a", 2))).withColumn("_held", F.lit(True))
    staged.write.partitionBy("_part").parquet(os.path.join(scratch, "staged", "2"))
    table.replace(2, parts, rows_of(("a", 99)))
    assert ("a", 2) in rows(table.read(first))
    table.replace(2, parts, rows_of(("a", 99)))
    assert ("a", 2) in rows(table.read(first))
    # A part without rows is emptied.
    table.replace(3, range(4), first.filter("k = 'b'"))
    assert rows(table.read(first)) == [("b", 1)]


def test_keyed_table_stores_rows_without_a_shuffle_of_its_own(spark, scratch):
    rows_in = spark.range(1000).selectExpr("id AS k").coalesce(1)
    table = KeyedTable(spark, scratch, ["k"], parts=4)
    spark.sparkContext.setJobGroup("store", "store")
    table.replace(1, range(4), rows_in)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("store")]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    assert table.read(rows_in).count() == 1000


def test_days_are_counted_once_they_are_final(spark, scratch):
    empty = spark.createDataFrame([], LISTINGS_SCHEMA)
    landing = os.path.join(scratch, "landing")

    def land_and_count(*loads):
        some = spark.createDataFrame(loads, "row_id bigint, scraped_at string, loaded_at string")
        some = some.select("row_id", *(F.col(c).cast("timestamp").alias(c) for c in ("scraped_at", "loaded_at")))
        empty.unionByName(some, allowMissingColumns=True).write.mode("append").parquet(landing)
        stream = streaming.read_landed_listings(spark, landing)
        folders = (os.path.join(scratch, x) for x in ("counts", "late", "progress"))
        counts, late = streaming.stream_daily_scrape_counts(spark, stream, *folders)
        return {str(r.day): r.listings for r in counts.collect()}, [r.row_id for r in late.collect()]

    assert land_and_count((1, "2024-03-01 10:00", "2024-03-01 12:00")) == ({}, [])
    assert land_and_count((2, "2024-03-01 11:00", "2024-03-08 12:00")) == ({}, [])
    last = land_and_count((3, "2024-03-08 23:00", "2024-03-09 00:00"), (4, "2024-03-01 09:00", "2024-03-09 00:00"))
    assert last == ({"2024-03-01": 2}, [4])


def _land(spark, listings, folder, days):
    part = listings.filter(F.col("batch_id").isin(days))
    part.write.mode("append").parquet(folder)


def test_streams_restart_without_loss_or_duplicates(spark, small, scratch):
    listings = read_table(spark, small, "listings")
    days = sorted(r[0] for r in listings.select("batch_id").distinct().collect())
    landing = os.path.join(scratch, "landing")
    half = len(days) // 2
    _land(spark, listings, landing, days[:half])

    def run():
        stream = streaming.read_landed(spark, landing, listings.schema, files_per_trigger=2)
        clean = streaming.stream_clean_catalog(
            spark, stream, os.path.join(scratch, "clean"), os.path.join(scratch, "ck1")
        )
        certs = streaming.stream_certification_ratings(
            spark, stream, os.path.join(scratch, "certs"), os.path.join(scratch, "ck2")
        )
        trends = streaming.stream_type_trends(
            spark, stream, os.path.join(scratch, "works"), os.path.join(scratch, "ck3")
        )
        top = streaming.stream_title_word_frequency(
            spark, stream, os.path.join(scratch, "words"), os.path.join(scratch, "ck4")
        )
        counts, late = streaming.stream_daily_scrape_counts(
            spark, stream, os.path.join(scratch, "counts"), os.path.join(scratch, "late"),
            os.path.join(scratch, "ck5"),
        )
        return clean, certs, trends, top, counts, late

    run()
    # more files land (with some re-delivered rows), then the jobs restart
    _land(spark, listings, landing, days[half:])
    _land(spark, listings, landing, days[:5])
    clean, certs, trends, top, counts, late = run()
    assert rows(clean) == rows(catalog.clean_catalog(spark, small))
    assert rows(certs) == rows(catalog.certification_ratings(spark, small))
    assert rows(trends) == rows(catalog.type_trends(spark, small))
    assert rows(top) == rows(catalog.title_word_frequency(spark, small))
    from marquee.plans import monitoring

    reached = listings.agg(F.max("loaded_at").alias("to"))
    days = monitoring.daily_scrape_counts(spark, small).join(reached, is_final("day", "to")).drop("to")
    assert rows(counts) == rows(days)
    assert rows(late) == rows(monitoring.late_listings(spark, small))


@pytest.mark.parametrize(
    "report", [snapshots.latest_per_work, snapshots.daily_growth, snapshots.rating_changes, snapshots.rating_history]
)
def test_snapshot_reports_take_late_rows(spark, small, scratch, report):
    raw = read_table(spark, small, "vote_snapshots")
    landing = os.path.join(scratch, "snaps")
    # Two of three captures land first; the others arrive late, with some sent again.
    late = F.pmod("snapshot_id", F.lit(3)) == 0
    raw.filter(~late).repartition(2).write.mode("append").parquet(landing)

    def run():
        stream = streaming.read_landed(spark, landing, raw.schema, files_per_trigger=1)
        return stream_snapshot_report(spark, stream, report, os.path.join(scratch, "t"), os.path.join(scratch, "ck"))

    assert rows(run()) == rows(report(snapshots.type_snapshots(raw.filter(~late).distinct())))
    raw.filter(late | (F.col("snapshot_id") < 50)).write.mode("append").parquet(landing)
    assert rows(run()) == rows(report(snapshots.type_snapshots(raw.distinct())))
