"""Idempotent sink for ``foreachBatch``, so a replayed micro-batch changes nothing.

Structured Streaming may run a micro-batch again after a restart (its output
was written but its commit was not recorded in the checkpoint).
``EpochPartitionedTable`` appends each epoch as its own partition (``_epoch=<id>``)
with a dynamic partition overwrite, so a replay overwrites, never adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists

EPOCH = "_epoch"


class EpochPartitionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def write(self, df: DataFrame, epoch: int) -> None:
        (
            df.withColumn(EPOCH, F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(self.path)
        )

    def read(self, like: DataFrame) -> DataFrame:
        """All rows written so far, with the columns of ``like``."""
        if not self.exists():
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(self.path).select(*like.columns)

    def read_latest(self, like: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The row written last for each key, with the columns of ``like``."""
        values = [c for c in like.columns if c not in keys]
        stored = self.read(like.withColumn(EPOCH, F.lit(0).cast("long")))
        latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("_latest"))
        return latest.select(*keys, "_latest.*").select(*like.columns)
