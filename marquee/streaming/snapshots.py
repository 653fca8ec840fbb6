"""Reports on tracked works, kept current while their snapshots stream in.

A late snapshot can change what was reported before: it may split a period of
unchanged rating, or take back an alert. So the snapshots are stored by work, and
each micro-batch renews the report for those parts of the table that it touches.
Snapshots delivered again are dropped there, without any streaming state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.snapshots import WORK, type_snapshots
from marquee.sources.keyed_table import KeyedTable
from marquee.streaming.catalog import run_until_caught_up


def stream_snapshot_report(
    spark: SparkSession,
    raw_snapshots: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    folder: str,
    checkpoint: str,
) -> DataFrame:
    """Keep ``report`` current in a table under ``folder``; return the table.

    ``report`` maps typed snapshots to rows that name their work and depend on
    no other one, such as ``latest_per_work`` or ``rating_history``. The table
    equals the report over all snapshots, in whatever order they arrive.
    """
    snapshots = KeyedTable(spark, os.path.join(folder, "snapshots"), WORK)
    results = KeyedTable(spark, os.path.join(folder, "report"), WORK)
    none = type_snapshots(spark.createDataFrame([], raw_snapshots.schema))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        new = type_snapshots(batch)
        parts = snapshots.touched(new)
        snapshots.replace(epoch, parts, snapshots.read(none, parts).union(new).distinct())
        results.replace(epoch, parts, report(snapshots.read(none, parts)))

    run_until_caught_up(raw_snapshots, on_batch, checkpoint)
    return results.read(report(none))
