"""Connected groups of a link table, for any orderable node type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir


def _toward_least(pairs: DataFrame, keep: str) -> DataFrame:
    """Point each node's neighbours at the least node it knows, itself included.

    ``keep`` says which neighbours move: ``larger`` ones, or ``smaller`` ones
    together with the node itself.
    """
    if keep == "larger":
        known = pairs.union(pairs.select("parent", "node")).toDF("hub", "other")
        moving = F.col("other") > F.col("hub")
    else:
        known = pairs.toDF("hub", "other")
        moving = F.lit(True)
    least = known.groupBy("hub").agg(F.min("other").alias("_m")).select(
        "hub", F.least("hub", "_m").alias("least")
    )
    moved = known.filter(moving).join(least, "hub").select(F.col("other").alias("node"), "least")
    if keep == "smaller":
        moved = moved.union(least)
    return moved.filter(F.col("node") != F.col("least")).distinct().toDF("node", "parent")


def connected_groups(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links`` (its first two columns).

    The component is the least node reachable. Self-links and links with a
    null end name their node only. Each round hangs all larger neighbours of a
    node, then all smaller ones, below the least of them, which flattens every
    component to a star in a number of rounds that grows with the logarithm of
    its size, not with its diameter. Rounds run until the links stop changing.
    Nodes with very many neighbours meet only aggregates with map-side combine
    and joins on the node. Each round is checkpointed in the shared folder.
    """
    work_dir(links.sparkSession)
    raw = links.toDF("a", "b")
    pairs = (
        raw.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        seen = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
        ).first()
        if tuple(seen) == mark or seen[0] == 0:
            break
        mark = tuple(seen)
        pairs = _toward_least(_toward_least(pairs, "larger"), "smaller").checkpoint()
    alone = raw.select("a").union(raw.select("b")).toDF("node").dropna().distinct()
    return alone.join(pairs, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )
