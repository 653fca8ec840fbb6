"""Removal of lines that many documents share, with levelled sorted runs of line keys.

The corpus is taken in batches. What a batch says about its lines becomes a run:
a table sorted by line key, with the number of documents and the largest
``doc_id`` that hold each. A new batch is first merged against the runs there
are; lines on which they have the last word already are left out, and the rest
is added as a run of its own. As soon as ``FAN_OUT`` runs of a level exist, they
are compacted to one run of the next level. Runs are bucketed by key, so a new
batch meets them without shuffling what is stored. There are as many buckets as
Spark shuffles into, so each bucket comes from one task and is one file.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import delete_own, new_run_dir

BATCHES = 4
FAN_OUT = 3
# Keys in more than this share of all entries are joined without a shuffle; there can't be more such keys than this.
HOT_KEYS = 10_000
_RUN = "key binary, n bigint, last bigint"
BLANKS = " \t\n\x0b\f\r"


def line_key(line: str, min_length: int) -> bytes | None:
    """Digest of a line without outer blanks, A-Z lower-cased; None if it is shorter than ``min_length``."""
    bare = line.strip(BLANKS)
    return hashlib.blake2b(bare.encode().lower(), digest_size=16).digest() if len(bare) >= min_length else None


class LineRuns:
    """Runs of ``key, n, last``: line keys with their number of documents and the largest ``doc_id`` seen."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _store(self, run: DataFrame, level: int) -> None:
        """Write a run that was grouped by key, and so is partitioned by it."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.write.bucketBy(self.buckets, "key")
            .sortBy("key")
            .option("path", os.path.join(self.folder, name))
            .saveAsTable(name)
        )
        self.levels += [[]] * (level + 1 - len(self.levels))
        self.levels[level] = [*self.levels[level], name]

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            delete_own(self.spark, os.path.join(self.folder, name))

    def _merged(self, names: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for partitioned by key, which it is not.
        runs = self.spark.read.schema(_RUN).parquet(*[os.path.join(self.folder, name) for name in names])
        return runs.groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def add(self, entries: DataFrame) -> None:
        """Add a batch of ``doc_id, key``. A document must be in one batch only."""
        own = entries.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
        for name in [name for level in self.levels for name in level]:
            run = self.spark.table(name).filter(F.col("n") >= self.min_documents).alias("run")
            known = (F.col("own.key") == F.col("run.key")) & (F.col("run.last") > F.col("own.last"))
            own = own.alias("own").join(run, known, "left_anti")
        self._store(own, 0)
        level = 0
        while len(self.levels[level]) == FAN_OUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)
            self._drop(full)
            level += 1

    def frequent(self) -> DataFrame:
        """``key, n, last`` of the lines in at least ``min_documents`` documents; ``n`` may be too small above that."""
        names = [name for level in self.levels for name in level]
        return self._merged(names).filter(F.col("n") >= self.min_documents)

    def close(self) -> None:
        """Remove all runs."""
        self._drop([name for level in self.levels for name in level])
        self.levels = [[]]


def _entries(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {line_key(line, min_length) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [i] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return run


def _keep(min_length: int, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("keys")):
                text, keys = text.as_py() or "", set(keys.as_py() or ())
                lines = text.split("\n")
                left = [x for x in lines if line_key(x, min_length) not in keys] if keys else lines
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
                text = "\n".join(left)
                kept.append(hashlib.sha256(text.encode()).hexdigest() if digest else text)
            columns = [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
            names = ["doc_id", "n_lines", "n_dropped", "kept_sha256" if digest else "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def _repeats(entries: DataFrame, frequent: DataFrame) -> DataFrame:
    """The entries whose line a larger ``doc_id`` keeps.

    Lines found almost everywhere are looked up without a shuffle, so that no
    task receives all documents that hold one of them.
    """
    total = frequent.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(frequent.filter(F.col("n") * HOT_KEYS > total).select("key", "last"))
    met = entries.join(hot, "key", "left")
    rest = met.filter("last is null").drop("last").join(frequent.select("key", "last"), "key")
    return met.filter("last is not null").unionByName(rest).filter("doc_id != last").select("doc_id", "key")


def drop_shared_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3, digest: bool = False
) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``documents``.

    Lines are equal if they are so without outer blanks and with A-Z
    lower-cased. Those of at least ``min_length`` characters that occur in at
    least ``min_documents`` documents are dropped everywhere but in the largest
    ``doc_id`` that holds them, where every occurrence stays. ``kept`` joins the
    other lines, unchanged; with ``digest`` it is replaced by its SHA-256,
    ``kept_sha256``.

    A null or empty text is one empty line. Rows that share a ``doc_id`` count
    as one document. Rows with a null ``doc_id`` are returned untouched and not
    counted. Other columns are ignored; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text")
    folder = new_run_dir(spark, "line-runs")
    staged = os.path.join(folder, "entries")
    (
        rows.dropna()
        .mapInArrow(_entries(min_length), "doc_id bigint, key binary")
        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int"))
        .write.partitionBy("batch")
        .parquet(staged)
    )
    entries = spark.read.schema("doc_id bigint, key binary, batch int").parquet(staged)
    runs = LineRuns(spark, folder, min_documents)
    for batch in range(BATCHES):
        runs.add(entries.filter(F.col("batch") == batch).drop("batch"))
    frequent = runs.frequent().checkpoint()
    repeats = _repeats(entries.drop("batch"), frequent).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    repeats = repeats.checkpoint()
    runs.close()
    delete_own(spark, folder)
    last = "kept_sha256" if digest else "kept"
    nameless = rows.filter("doc_id is null").withColumn("keys", F.lit(None).cast("array<binary>"))
    judged = rows.filter("doc_id is not null").join(repeats, "doc_id", "left").unionByName(nameless)
    return judged.mapInArrow(
        _keep(min_length, digest), f"doc_id bigint, n_lines bigint, n_dropped bigint, {last} string"
    )
