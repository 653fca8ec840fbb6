"""Approximate aggregates: distinct counts, quantiles and heavy hitters in one pass.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``); its sketches
  merge map-side, so a hot group costs one small sketch per task.
- Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
  answers are values of the data within 1/accuracy of the wanted rank.
- Frequent words use ``approx_top_k``, whose summaries of ``tracked`` words merge
  map-side; only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TRACKED_WORDS = 10_000


def approx_distinct(df: DataFrame, group: list[str], col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group, as a double."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(col, rsd).cast("double").alias("distinct_" + col)
    )


def approx_quartiles(
    df: DataFrame, group: str, col: str = "rating", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact row count and approximate 25th, 50th and 75th percentiles per group."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("movies"), q.alias("_q"))
        .select(
            group,
            "movies",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def heavy_hitters(words: DataFrame, n: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """The ``n`` most frequent words with their estimated counts, from a one-pass summary.

    The estimates are exact while there are fewer than about ``tracked`` words.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("estimated_count")
    )
