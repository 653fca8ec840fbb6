"""Batch-by-batch loads that resume after a stop: the clean catalog and the works table.

Both jobs walk the listings' ``batch_id`` values in increasing order, one batch
per step, and record each batch that is done. A restart goes on with the next.
Re-delivered copies of a listing come in the same batch and are merged within it.

The catalog gets the rows of each batch as one partition, which loading the batch
again replaces. The works table is updated by key: a batch rewrites the parts of
the table that its works fall into, and the table has one row per work at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import CLEAN_COLUMNS, clean_catalog
from marquee.operators.ranking import deduplicate_works
from marquee.session import delete_own, list_names, new_run_dir, path_exists, touch
from marquee.sources.keyed_table import PART, KeyedTable

WORK_KEYS = ("title", "type", "year")


def load_catalog_incrementally(
    spark: SparkSession,
    listings: DataFrame,
    target: str,
    state_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Load cleaned listings batch by batch into ``target``; return the target table.

    ``stop_after`` ends the run after that many batches; the next run goes on there.
    """
    commits = os.path.join(state_dir, "commits")
    done = {int(n) for n in list_names(spark, commits) if n.isdigit()}
    # One value per load batch (a day), so the list stays small.
    known = sorted(r[0] for r in listings.select("batch_id").distinct().collect())
    waiting = [b for b in known if b not in done][:stop_after]
    staged, backlog = None, listings
    if len(waiting) > 1:
        # A backlog is first dealt to folders by batch, so that each step reads its own batch only.
        staged = new_run_dir(spark, "backlog")
        dealt = listings.filter(F.col("batch_id").between(waiting[0], waiting[-1])).hint("rebalance", "batch_id")
        dealt.write.partitionBy("batch_id").parquet(staged)
        backlog = spark.read.schema(listings.schema).parquet(staged).select(*listings.columns)
    for batch_id in waiting:
        (
            clean_catalog(backlog.filter(F.col("batch_id") == batch_id).distinct())
            .select(*CLEAN_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )
        touch(spark, os.path.join(commits, str(batch_id)))
    if staged:
        delete_own(spark, staged)
    empty = clean_catalog(listings).select(*CLEAN_COLUMNS)
    if not path_exists(spark, target):
        return empty.limit(0)
    return spark.read.schema(empty.schema).parquet(target).select(*CLEAN_COLUMNS)


def upsert_works_incrementally(
    spark: SparkSession, listings: DataFrame, target: str, stop_after: int | None = None, at_once: int = 1
) -> DataFrame:
    """Merge each batch into the works table ``target``; return the table, one row per work.

    Only listings with a rating and parsed votes take part. A work's listing
    gives way to a better one: higher rating, then more votes, then smaller
    row_id. ``stop_after`` ends the run after that many batches. Of a backlog,
    ``at_once`` batches can be merged per step, which gives the same table.
    """
    table = KeyedTable(spark, target, WORK_KEYS)
    clean = clean_catalog(listings).select(*CLEAN_COLUMNS)
    # At most one row per load batch (a day) and part of the table.
    touched: dict[int, list[int]] = {}
    for batch_id, part in table.with_part(clean).select("batch_id", PART).distinct().collect():
        touched.setdefault(batch_id, []).append(part)
    last = table.last_batch()
    waiting = [b for b in sorted(touched) if last is None or b > last][:stop_after]
    for start in range(0, len(waiting), at_once):
        step = waiting[start : start + at_once]
        parts = sorted({part for batch_id in step for part in touched[batch_id]})
        new = clean.filter(F.col("batch_id").between(step[0], step[-1]))
        table.replace(step[-1], parts, deduplicate_works(table.read(clean, parts).union(new)))
    return table.read(clean)
