"""Streaming catalog jobs: clean, report and count listings as they land.

Sources are folders of landed Parquet files (one or more per load batch), read
with ``readStream`` in file order, oldest first. Every job runs with
``trigger(availableNow=True)``: it consumes what has landed and stops, and the
next run resumes from its checkpoint. Progress lives in the checkpoint folder
given, state in Spark's state store or in the job's own sink tables.

Re-delivered listings (a row_id seen again) are dropped with a streaming
``dropDuplicates`` on row_id, whose state holds each row_id seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.stats import exact_mean
from marquee.operators import arrivals, reports
from marquee.operators.cleaning import CLEAN_COLUMNS, clean_catalog
from marquee.operators.ranking import deduplicate_works
from marquee.operators.words import content_words
from marquee.sources.keyed_table import KeyedTable
from marquee.sources.tables import LISTINGS_SCHEMA, VOTE_SNAPSHOTS_SCHEMA
from marquee.streaming.sinks import EpochPartitionedTable


def read_landed(
    spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landed in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_landed_listings(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of listings landed as Parquet files in ``folder``."""
    return read_landed(spark, folder, LISTINGS_SCHEMA, files_per_trigger)


def read_landed_snapshots(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of vote snapshots landed as Parquet files in ``folder``."""
    return read_landed(spark, folder, VOTE_SNAPSHOTS_SCHEMA, files_per_trigger)


def _no_rows(stream: DataFrame) -> DataFrame:
    """An empty table with the columns of a stream."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Run ``on_batch`` over every micro-batch available now, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_clean_catalog(
    spark: SparkSession, listings: DataFrame, sink_dir: str, checkpoint: str
) -> DataFrame:
    """Clean arriving listings and append each row_id once to the sink table.

    Row ids already seen are dropped by a streaming ``dropDuplicates`` whose
    state is versioned with the checkpoint, so a replayed micro-batch emits the
    same rows; each epoch writes its own partition, which a replay rewrites.
    A micro-batch costs its own rows only, however large the sink grows.
    Returns the sink table.
    """
    sink = EpochPartitionedTable(spark, sink_dir)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        sink.write(clean_catalog(batch), epoch)

    run_until_caught_up(listings.dropDuplicates(["row_id"]), on_batch, checkpoint)
    return sink.read(clean_catalog(_no_rows(listings))).select(*CLEAN_COLUMNS)


def stream_certification_ratings(
    spark: SparkSession, listings: DataFrame, sink_dir: str, checkpoint: str
) -> DataFrame:
    """Keep certificate counts and rating sums as streaming state; return the report.

    The aggregate state is one row per certificate. Each micro-batch appends
    the rows of the certificates it changes; the latest row of each counts.
    """
    clean = clean_catalog(listings.dropDuplicates(["row_id"]))
    running = (
        clean.filter(F.col("rating").isNotNull() & (F.col("certificate") != "Unknown"))
        .groupBy("certificate")
        .agg(
            F.count(F.lit(1)).alias("movies_certificate_count"),
            exact_mean("rating").alias("certificate_avg_rating"),
        )
    )
    sink = EpochPartitionedTable(spark, sink_dir)
    run_until_caught_up(running, lambda df, epoch: sink.write(df, epoch), checkpoint, "update")
    return sink.read_latest(_no_rows(running), ["certificate"])


def stream_title_word_frequency(
    spark: SparkSession, listings: DataFrame, sink_dir: str, checkpoint: str, n: int = 20
) -> DataFrame:
    """Keep counts of every title word as streaming state; return the current top ``n``.

    Each micro-batch appends the counts that it changes.
    """
    words = content_words(listings.select("row_id", "title").dropDuplicates(["row_id"]))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_frequency"))
    sink = EpochPartitionedTable(spark, sink_dir)
    run_until_caught_up(counts, lambda df, epoch: sink.write(df, epoch), checkpoint, "update")
    return sink.read_latest(_no_rows(counts), ["word"]).orderBy(F.col("word_frequency").desc(), F.col("word").asc()).limit(n)


def stream_type_trends(
    spark: SparkSession, listings: DataFrame, works_dir: str, checkpoint: str
) -> DataFrame:
    """Keep the best listing of every work in a table; return its yearly trends.

    A micro-batch merges its listings into the table by work: the highest rating
    stays, then most votes, then the smallest row_id.
    """
    works = KeyedTable(spark, works_dir, ["title", "type", "year"])
    none = clean_catalog(_no_rows(listings))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        new = clean_catalog(batch)
        parts = works.touched(new)
        works.replace(epoch, parts, deduplicate_works(works.read(none, parts).union(new)))

    run_until_caught_up(listings, on_batch, checkpoint)
    return reports.type_trends(works.read(none))


def stream_daily_scrape_counts(
    spark: SparkSession,
    listings: DataFrame,
    counts_dir: str,
    late_dir: str,
    checkpoint: str,
    allowance_days: int = arrivals.ALLOWANCE_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Count on-time listings per (scrape day, type) and route late ones to a side table.

    On time means loaded before the end of the scrape day plus the allowance;
    the rule reads only the row's own timestamps, so the counts do not depend
    on how rows are cut into micro-batches. Each epoch writes its partial
    counts and its late rows to its own partitions. A day is returned once it
    is final: when a listing loaded at or after its deadline has been seen.
    """
    counts_sink = EpochPartitionedTable(spark, counts_dir)
    late_sink = EpochPartitionedTable(spark, late_dir)

    def counted(clean: DataFrame) -> DataFrame:
        # The row without a day tells how far the epoch's loads reach.
        reach = clean.agg(F.max("loaded_at").alias("loaded_to")).filter("loaded_to is not null")
        return arrivals.daily_counts(clean, allowance_days).unionByName(reach, allowMissingColumns=True)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        counts_sink.write(counted(batch), epoch)
        late_sink.write(arrivals.late_rows(batch, allowance_days), epoch)

    run_until_caught_up(clean_catalog(listings.dropDuplicates(["row_id"])), on_batch, checkpoint)
    none = clean_catalog(_no_rows(listings))
    stored = counts_sink.read(counted(none))
    reached = stored.agg(F.max("loaded_to").alias("loaded_to"))
    counts = (
        stored.filter("day is not null")
        .groupBy("day", "type")
        .agg(F.sum("listings").cast("long").alias("listings"))
        .join(F.broadcast(reached), arrivals.is_final("day", "loaded_to", allowance_days))
        .drop("loaded_to")
    )
    return counts, late_sink.read(arrivals.late_rows(none, allowance_days))
