"""A Parquet table that batches update by key.

Rows are split into parts by a hash of their key, and a batch rewrites only the
parts that its keys fall into. The new rows of a batch are first written in full
beside the table, then put in place, then the batch is recorded. A run that
stopped in between goes on from there, and a recorded batch changes nothing when
it comes again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import delete_own, list_names, path_exists, touch

# Take as many as make a part a few hundred megabytes.
PARTS = 8
PART, HELD = "_part", "_held"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], parts: int = PARTS):
        self.spark, self.path, self.keys, self.parts = spark, path, list(keys), parts
        self.rows_path = os.path.join(path, "rows")

    def with_part(self, rows: DataFrame) -> DataFrame:
        """Add the part that each row's key falls into; null keys have one too."""
        return rows.withColumn(PART, F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int"))

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` fall into."""
        return sorted(r[0] for r in self.with_part(rows).select(PART).distinct().collect())

    def read(self, like: DataFrame, parts: Sequence[int] | None = None) -> DataFrame:
        """The stored rows (of some parts), with the columns of ``like``."""
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], like.schema)
        schema = like.select("*", F.lit(True).alias(HELD), F.lit(0).alias(PART)).schema
        stored = self.spark.read.schema(schema).parquet(self.rows_path).filter(HELD)
        if parts is not None:
            stored = stored.filter(F.col(PART).isin(list(parts)))
        return stored.select(*like.columns)

    def has(self, batch: int) -> bool:
        """Whether a batch is recorded."""
        return path_exists(self.spark, self._record(batch))

    def last_batch(self) -> int | None:
        """The largest number of a recorded batch."""
        return max((int(n) for n in list_names(self.spark, os.path.join(self.path, "batches")) if n.isdigit()), default=None)

    def _record(self, batch: int) -> str:
        return os.path.join(self.path, "batches", str(batch))

    def replace(self, batch: int, parts: Sequence[int], rows: DataFrame) -> None:
        """Make ``rows`` all that is stored in ``parts``, unless the batch is recorded.

        ``rows`` may be made from what the table holds; their keys must fall into ``parts``.
        """
        if self.has(batch):
            return
        staged = os.path.join(self.path, "staged", str(batch))
        own = not path_exists(self.spark, os.path.join(staged, "_SUCCESS"))
        if own:
            # A row that isn't held stands for each part, so that a part without rows is replaced as well.
            marks = self.spark.createDataFrame([(p, False) for p in parts], f"{PART} int, {HELD} boolean")
            held = self.with_part(rows).withColumn(HELD, F.lit(True))
            whole = held.unionByName(marks, allowMissingColumns=True)
            whole.write.mode("overwrite").option("compression", "zstd").partitionBy(PART).parquet(staged)
        (
            self.spark.read.parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(PART)
            .parquet(self.rows_path)
        )
        touch(self.spark, self._record(batch))
        if own:
            delete_own(self.spark, staged)
