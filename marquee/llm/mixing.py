"""Mixing text sources to target sizes by entropy balancing.

Every document gets a rate: how often the mix takes it. Rates stay as close to
one as the targets allow, measured by entropy, which makes them an exponential
function of the document's size with one tilt per source. The tilts are the
minimum of a convex dual and are found by Newton steps over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# A tilt is found once its source is within this share of its target.
TOLERANCE = 1e-6
# Documents of a source are ordered in this many bins before one bin is cut exactly.
BINS = 4096


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target``: the total size shared out by weight.

    Sources in order of code points, null last, take the weights in turn. No
    target exceeds ``MAX_COPIES`` times the source's size; what is above is
    shared again by weight among the others until none is above. That ends at
    a level at which every target is the lesser of its cap and its weight times
    the level, so sources are ordered by the level that fills them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    cap = (MAX_COPIES * F.col("source_size")).cast("double")
    ordered = totals.withColumn("weight", weight).withColumns({"cap": cap, "full": cap / F.col("weight")})
    by_fill = Window.orderBy("full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    below = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = ordered.withColumn("level", (F.sum("source_size").over(everything) - below) / rest)
    # The level for the right number of full sources is the highest of all.
    return levels.withColumn("reached", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.col("reached")).alias("target")
    )


def _rate(tilt: Column, size: Column) -> Column:
    return F.exp(F.least(tilt * size, F.log(F.lit(float(MAX_COPIES)))))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``tilt`` to ``targets``: document rates ``min(3, exp(tilt * size))`` then meet the target.

    One Newton step per round for all sources at once, from sums over all
    documents; documents of the same source and size are counted together
    first. A step that leaves the interval known to hold the answer is replaced
    by its middle, so the rounds always end. A source that must be taken three
    times in full gets an infinite tilt.
    """
    counted = sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    least = counted.groupBy("source").agg(F.min("size").alias("_least"))
    least = least.withColumnRenamed("source", "_s")
    state = targets.join(least, F.col("source").eqNullSafe(F.col("_s")), "left")
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    full = ratio >= MAX_COPIES * (1 - 1e-12)
    state = state.select(
        "source",
        "source_size",
        "target",
        F.when(F.col("_least").isNull(), 0.0).when(full, float("inf")).otherwise(0.0).alias("tilt"),
        (F.least(F.log(ratio), F.lit(0.0)) / F.col("_least")).alias("low"),
        (F.log(F.lit(float(MAX_COPIES))) / F.col("_least")).alias("high"),
        (F.col("_least").isNull() | full).alias("done"),
    ).checkpoint()
    while state.filter("not done").limit(1).count():
        size, n = F.col("size"), F.col("n")
        words = n * size * _rate(F.col("tilt"), size)
        free = F.col("tilt") * size < F.log(F.lit(float(MAX_COPIES)))
        open_ones = state.filter("not done").select(F.col("source").alias("_s"), "tilt")
        sums = (
            counted.join(open_ones, F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("_s")
            .agg(F.sum(words).alias("got"), F.sum(F.when(free, words * size).otherwise(0.0)).alias("slope"))
        )
        gap = F.col("got") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        step = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        met = (F.abs(gap) <= TOLERANCE * F.col("target")) | (high - low <= 1e-15 * F.abs(high))
        left = state.join(sums, F.col("source").eqNullSafe(F.col("_s")), "left")
        state = left.select(
            "source",
            "source_size",
            "target",
            F.when(F.col("done") | met, F.col("tilt")).otherwise(step).alias("tilt"),
            F.when(F.col("done"), F.col("low")).otherwise(low).alias("low"),
            F.when(F.col("done"), F.col("high")).otherwise(high).alias("high"),
            (F.col("done") | met).alias("done"),
        ).checkpoint()
    return state.select("source", "source_size", "target", "tilt")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """How much of each document the mix takes, so that every source meets its target.

    Returns ``doc_id, size, source_size, target, taken, copies, part``, one row
    for each input row. ``size`` counts words. A document is taken ``copies``
    times in full; at most one document of each source is taken once more for
    its first ``part`` words, which makes the source's total exact to the word.
    ``taken`` is at most ``MAX_COPIES`` times the size. Documents without words
    are taken zero times.

    The rate's whole part gives sure copies. Its fraction is rounded up in the
    order of a hash of the document divided by the fraction, until the source's
    target is filled: likelier documents come first, and reruns agree. Rows
    that agree in id, source and size are interchangeable.
    """
    work_dir(documents.sparkSession)
    sizes = documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size")
    ).checkpoint()
    tilts = balance(sizes, source_targets(sizes, weights)).withColumnRenamed("source", "_s")
    rows = sizes.join(tilts, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    rate = F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size"))).otherwise(0.0)
    rows = rows.withColumn("rate", F.when(F.isnan(rate), 0.0).otherwise(rate))
    sure = F.floor(F.col("rate") + 1e-9)
    fraction = F.greatest(F.col("rate") - sure, F.lit(0.0))
    draw = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 52)) + 1) / float(1 << 52)
    turn = F.when((fraction > 0) & (sure < MAX_COPIES), draw / fraction)
    rows = rows.withColumns({"copies": sure.cast("long"), "turn": turn}).withColumn(
        "bin", F.floor(BINS * F.col("turn") / (1 + F.col("turn")))
    )
    bins = rows.groupBy("source", "bin").agg(
        F.sum(F.col("copies") * F.col("size")).alias("_sure"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("_open"),
        F.first("target").alias("_target"),
    )
    all_bins = Window.partitionBy("source")
    earlier = all_bins.orderBy(F.col("bin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    owed = F.round("_target").cast("long") - F.sum("_sure").over(all_bins)
    bins = bins.select(
        F.col("source").alias("_s"),
        F.col("bin").alias("_b"),
        (owed - F.coalesce(F.sum("_open").over(earlier), F.lit(0))).alias("room"),
        "_open",
    ).filter("_b is not null and room > 0")
    rows = rows.join(bins, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_b")), "left")
    whole = F.coalesce(F.col("room") >= F.col("_open"), F.lit(False))
    cut = F.col("room").isNotNull() & ~whole
    in_bin = Window.partitionBy("source", "bin").orderBy("turn", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(in_bin.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = rows.filter(cut).withColumn(
        "part", F.greatest(F.least(F.col("room") - before, F.col("size")), F.lit(0))
    )
    rest = rows.filter(~cut).withColumn("part", F.when(whole, F.col("size")).otherwise(F.lit(0)))
    full = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return rest.unionByName(last).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        (F.col("copies") + F.when(full, 1).otherwise(0)).cast("int").alias("copies"),
        F.when(full, 0).otherwise(F.col("part")).cast("long").alias("part"),
    )
