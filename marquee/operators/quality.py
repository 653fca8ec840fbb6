"""Data-quality and landing-monitoring operators over the raw listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

MICROS_PER_SECOND = 1_000_000
LATE_AFTER_MICROS = 24 * 3600 * MICROS_PER_SECOND


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null values, distinct non-null values, shortest and longest text.

    The table is unpivoted to (column, value) once; a first aggregate on
    (column, value) merges repeats map-side, a second one per column counts
    them. Lengths are in code points and only for string columns. Values of
    other types are compared through their exact text form.
    """
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (F.unix_micros(c) if c in times else F.col(c)).cast("string").alias("value"),
                    )
                    for c in df.columns
                ]
            )
        ).alias("cell")
    ).select("cell.column", "cell.value")
    per_value = (
        long.filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    is_text = F.col("column").isin(sorted(string_cols)) if string_cols else F.lit(False)
    length = F.when(is_text, F.char_length("value"))
    stats = per_value.groupBy("column").agg(
        F.sum("_n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(stats, "column", "left").select(
        "column",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_length",
        "max_length",
    )


def lag_micros(later: str, earlier: str) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def batch_arrivals(listings: DataFrame) -> DataFrame:
    """Per load batch: distinct rows, re-deliveries, late rows, arrival range and largest lag.

    Copies of a row share its batch, so rows are first merged per
    (batch_id, row_id) with their number of copies.
    """
    per_row = listings.groupBy("batch_id", "row_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("loaded_at").alias("loaded_at"),
        F.max(lag_micros("loaded_at", "scraped_at")).alias("_lag"),
    )
    return per_row.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("_lag") > LATE_AFTER_MICROS, 1)).alias("late_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.floor(F.max("_lag") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_lag_seconds"),
    )
