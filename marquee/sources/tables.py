"""Readers for the landed catalog tables, stored as Parquet under one folder.

Readers are lazy: column pruning and filter pushdown reach the Parquet scan
through whatever the caller selects afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared schemas of the landed tables, for readers that cannot infer one
# (file streams) and to avoid an inference pass.
LISTINGS_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("title", StringType()),
        StructField("year", StringType()),
        StructField("certificate", StringType()),
        StructField("duration", StringType()),
        StructField("genre", StringType()),
        StructField("rating", DoubleType()),
        StructField("description", StringType()),
        StructField("stars", StringType()),
        StructField("votes", StringType()),
        StructField("scraped_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)

VOTE_SNAPSHOTS_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("title", StringType()),
        StructField("year", StringType()),
        StructField("certificate", StringType()),
        StructField("captured_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        StructField("rating", DoubleType()),
        StructField("votes", StringType()),
    ]
)

LISTING_COLUMNS = (
    "title",
    "year",
    "certificate",
    "duration",
    "genre",
    "rating",
    "description",
    "stars",
    "votes",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop re-delivered copies: rows equal in ``key`` are exact copies, keep one.

    Because copies are equal in every column, a plain ``distinct`` gives the
    same rows as deduplicating on the key, and plans as a hash aggregate with
    a map-side partial step (``dropDuplicates`` on the key keeps the first
    value of each text column, which Spark can only plan as a sort
    aggregate). Columns the caller does not select are pruned before it.
    ``key`` names the identifying column(s) for readers of the call site.
    """
    del key
    return df.distinct()


def read_listings(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    merge_copies: bool = True,
) -> DataFrame:
    """Distinct raw listings, one row per ``row_id``, with ``columns`` (default all).

    The columns are selected before the copies are merged, so the Parquet scan
    reads only them. Callers whose next step keeps one row per group, or distinct
    values, save a shuffle with ``merge_copies=False``.
    """
    raw = read_table(spark, data_dir, "listings")
    if columns is not None:
        raw = raw.select("row_id", *[c for c in columns if c != "row_id"])
    return distinct_by_key(raw, "row_id") if merge_copies else raw


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV files, one row per file with its whole text in ``body``."""
    return read_table(spark, data_dir, "listing_files")


def read_vote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw vote snapshots (all columns): one row per ``snapshot_id``."""
    return distinct_by_key(read_table(spark, data_dir, "vote_snapshots"), "snapshot_id")
