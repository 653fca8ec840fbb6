"""Cast operators: credits, distinct credits, co-credited pairs and the collaboration network.

Pairs within a title come from a self-join on the title. A title with a very
large cast would put m(m-1)/2 pair rows into one join task, so the join key is
salted for such titles only: the cast of a large title is cut into buckets by
a hash of the name, and each pair of buckets meets in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import CAST_MARKER, cast_pieces, is_credit

# A title with more distinct credits than this is split into buckets of about this size.
PAIR_BUCKET_SIZE = 256


def explode_cast(
    listings: DataFrame,
    col: str = "stars",
    marker: str = CAST_MARKER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per credited person of each listing with a cast, directors included.

    ``pos`` is the 0-based place in the split before dropping markers, empty
    pieces and pieces holding a pipe. Columns: row_id, pos, title, actor, then
    the ``keep`` columns of the listing, so facts of a listing travel with its
    credits without a join back on row_id.
    """
    rows = listings.filter(F.col(col).isNotNull()).select(
        "row_id", "title", *keep, F.posexplode(cast_pieces(F.col(col))).alias("pos", "actor")
    )
    return rows.filter(is_credit("actor", marker)).select("row_id", "pos", "title", "actor", *keep)


def director_star_pairs(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``row_id, title, director, star`` once per listing that credits two people in these roles.

    A cast text names its directors before the first piece that holds a pipe and
    its stars after it. Without such a piece, or with a null text, a listing
    names no director and has no rows. Pairs are made within a listing, so
    nothing is joined or shuffled. The ``keep`` columns travel along.
    """
    columns = ["row_id", "title", *keep]
    at = F.array_position(F.transform("_pieces", lambda p: p.contains("|")), True).cast("int")
    before = F.slice("_pieces", F.lit(1), F.greatest(F.col("_at") - 1, F.lit(0)))
    after = F.slice("_pieces", F.col("_at") + 1, F.size("_pieces"))
    split = listings.select(*columns, cast_pieces("stars").alias("_pieces")).withColumn("_at", at).filter("_at > 0")
    directed = split.select(
        *columns,
        F.explode(F.array_distinct(F.filter(before, lambda p: is_credit(p)))).alias("director"),
        F.array_distinct(F.filter(after, lambda p: is_credit(p))).alias("_stars"),
    )
    return directed.select("row_id", "title", "director", F.explode("_stars").alias("star"), *keep).filter(
        F.col("director") != F.col("star")
    )


def distinct_credits(credits: DataFrame) -> DataFrame:
    """One row per (title, actor): ``listings`` = distinct listings crediting the pair.

    Null title forms its own group. Two-phase aggregation: the (title, actor,
    row_id) copies are merged map-side before any shuffle.
    """
    return credits.groupBy("title", "actor").agg(
        F.countDistinct("row_id").alias("listings")
    )


def _bucket_counts(credits: DataFrame, group: str, bucket_size: int) -> DataFrame:
    """Per large group, how many buckets its items are split into (>= 2)."""
    sizes = credits.groupBy(group).agg(F.count(F.lit(1)).alias("_m"))
    return sizes.filter(F.col("_m") > bucket_size).select(
        group, F.ceil(F.col("_m") / F.lit(bucket_size)).cast("int").alias("_b")
    )


def cooccurrence_pairs(
    credits: DataFrame,
    group: str = "title",
    item: str = "actor",
    bucket_size: int = PAIR_BUCKET_SIZE,
) -> DataFrame:
    """Every unordered pair of different items within a group, once per group.

    ``credits`` must hold each (group, item) once; rows with a null group never
    pair. Output: group, ``Actor1 < Actor2`` in code-point order.

    Plan: groups with at most ``bucket_size`` items join on the group alone.
    A larger group with m items is split into b = ceil(m / bucket_size) buckets by
    a hash of the item; bucket pair (i, j), i <= j, becomes one join key, so each
    task compares at most two buckets. The list of large groups is small (at most
    rows / bucket_size); adaptive execution chooses how to join it.
    """
    base = credits.filter(F.col(group).isNotNull()).select(group, item)
    large = _bucket_counts(base, group, bucket_size)
    keyed = base.join(large, group, "left").withColumn("_b", F.coalesce("_b", F.lit(1)))
    keyed = keyed.withColumn("_s", F.pmod(F.xxhash64(item), F.col("_b")).cast("int"))
    left = keyed.select(
        group,
        F.col(item).alias("_l"),
        F.col("_s").alias("_i"),
        F.explode(F.sequence(F.col("_s"), F.col("_b") - 1)).alias("_j"),
    )
    right = keyed.select(
        group,
        F.col(item).alias("_r"),
        F.explode(F.sequence(F.lit(0), F.col("_s"))).alias("_i"),
        F.col("_s").alias("_j"),
    )
    joined = left.join(right, [group, "_i", "_j"]).where(
        F.when(F.col("_i") == F.col("_j"), F.col("_l") < F.col("_r")).otherwise(
            F.col("_l") != F.col("_r")
        )
    )
    return joined.select(
        group,
        F.least("_l", "_r").alias("Actor1"),
        F.greatest("_l", "_r").alias("Actor2"),
    )


def collaboration_pairs(listings: DataFrame, **pair_options) -> DataFrame:
    """Per unordered actor pair, the number of shared titles, in no order.

    Credits are deduplicated per (title, actor) first. There are many more pairs
    than credits and few repeat within a task, so they are dealt to all shuffle
    partitions before they are counted: none is held in memory where pairs are made.
    """
    credits = explode_cast(listings).select("title", "actor").distinct()
    partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = cooccurrence_pairs(credits, **pair_options).select("Actor1", "Actor2")
    return pairs.repartition(partitions, "Actor1", "Actor2").groupBy("Actor1", "Actor2").agg(F.count(F.lit(1)).alias("collaboration_count"))


def actor_collaborations(listings: DataFrame, **pair_options) -> DataFrame:
    """Collaboration network as a report: ``collaboration_pairs`` by count descending."""
    return collaboration_pairs(listings, **pair_options).orderBy(
        F.col("collaboration_count").desc(), "Actor1", "Actor2"
    )


def undirected_edges(collaborations: DataFrame) -> DataFrame:
    """Each pair seen from both sides: actor, partner, weight."""
    ends = [
        F.struct(F.col(a).alias("actor"), F.col(b).alias("partner"), F.col("collaboration_count").alias("weight"))
        for a, b in (("Actor1", "Actor2"), ("Actor2", "Actor1"))
    ]
    return collaborations.select(F.inline(F.array(*ends)))
