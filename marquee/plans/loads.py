"""Table loads: incremental catalog load, works upsert and the typed snapshot table.

Each job writes its tables in a fresh folder under the checkpoint folder
(or under ``out_dir`` when given) and returns the table as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import landing
from marquee.operators.cleaning import clean_catalog
from marquee.operators.snapshots import type_snapshots
from marquee.operators.works import merge_feeds
from marquee.plans import incremental
from marquee.session import new_run_dir
from marquee.sources.tables import read_listing_files, read_listings, read_table, read_vote_snapshots


def incremental_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned catalog batch by batch with a commit log; return the final table."""
    root = out_dir or new_run_dir(spark, "incremental-catalog")
    return incremental.load_catalog_incrementally(
        spark,
        read_table(spark, data_dir, "listings"),
        os.path.join(root, "catalog"),
        os.path.join(root, "state"),
    )


def upsert_works(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge listings batch by batch into the works table; return the final table.

    A first load has a backlog of batches, which it merges a month at a time.
    """
    root = out_dir or new_run_dir(spark, "works-upsert")
    return incremental.upsert_works_incrementally(
        spark,
        read_table(spark, data_dir, "listings"),
        os.path.join(root, "works"),
        at_once=30,
    )


def load_vote_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed, deduplicated snapshots as a Parquet table and return it."""
    path = os.path.join(out_dir or new_run_dir(spark, "vote-snapshots"), "snapshots")
    typed = type_snapshots(read_vote_snapshots(spark, data_dir))
    typed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*typed.columns)


def current_works(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current works table from listings, landed CSV files and snapshots, replacing the old one."""
    path = os.path.join(out_dir or new_run_dir(spark, "current-works"), "works")
    columns = ["row_id", "title", "year", "certificate", "rating", "votes"]
    works = merge_feeds(
        clean_catalog(read_listings(spark, data_dir, columns)),
        landing.landed(landing.classify_records(read_listing_files(spark, data_dir))),
        type_snapshots(read_vote_snapshots(spark, data_dir)),
    )
    works.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*works.columns)
