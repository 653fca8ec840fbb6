"""Prefix tree of conversations: how many begin alike, and what sharing their beginnings would save.

Equal conversations are merged first. The distinct ones are sorted by their
turns and cut into range shards. Each shard encodes its turns by a dictionary
and builds a ternary search tree, in which the median of a range is inserted
first, so that it is balanced. A node that other shards may hold too lies on the
first or last conversation of its shard. Such boundary nodes are merged at the
end; all others are finished in their shard.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# A shard ends once its conversations have this many turns.
SHARD_TURNS = 1 << 18
# Ids written together before they are hashed.
ID_BLOCK = 1 << 12
# The children of one boundary node are dealt into so many parts when they look up its smallest member.
PARTS = 32
_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, words bigint, node string, parent string, path bigint"
)
_NO_IDS = hashlib.sha256(b"").hexdigest()


class TurnTree:
    """Ternary search tree over encoded turns; node 0 is the root, and parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.members, self.first = [0], [None]
        self.ends: dict[int, str] = {}

    def _add(self, turn: int, parent: int, words: int) -> int:
        for column, value in (
            (self.turn, turn), (self.lower, 0), (self.higher, 0), (self.below, 0), (self.parent, parent),
            (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0), (self.first, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, node: int, turn: int, words: int) -> int:
        """The child of ``node`` for a turn, added if it is missing."""
        links, at = self.below, node
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = self._add(turn, node, words)
        return links[at]

    def insert(self, turns: list[int], words: list[int], conv_id: int, count: int, ends: str) -> list[int]:
        """Add ``count`` equal conversations, the smallest id of which is ``conv_id``; return their nodes."""
        nodes = [0]
        for turn, size in zip(turns, words):
            nodes.append(self._child(nodes[-1], turn, size))
        for node in nodes:
            self.members[node] += count
            if self.first[node] is None or conv_id < self.first[node]:
                self.first[node] = conv_id
        self.ends[nodes[-1]] = ends
        return nodes


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that the middle of every range comes before the rest of it."""
    ranges = deque([(0, n)])
    while ranges:
        start, stop = ranges.popleft()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def _shard_nodes(rows: list[dict]) -> pa.RecordBatch:
    """The nodes of one shard: finished ones, and what it knows of its boundary nodes."""
    turns = [t for row in rows for t in row["turns"]]
    codes = np.unique(np.array(turns, str), return_inverse=True)[1].tolist()
    starts = np.cumsum([0] + [len(row["turns"]) for row in rows]).tolist()
    tree, edges = TurnTree(), {}
    for i in medians_first(len(rows)):
        row = rows[i]
        nodes = tree.insert(codes[starts[i] : starts[i + 1]], row["words"], row["conv_id"], row["n"], row["ends"])
        if i in (0, len(rows) - 1):
            edges[i] = nodes
    # Boundary nodes are named by a digest of all turns up to them.
    names: dict[int, str] = {}
    for i, nodes in edges.items():
        name = ""
        for node, turn in zip(nodes, ["", *rows[i]["turns"]]):
            name = names[node] = hashlib.md5((name + turn).encode()).hexdigest()
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    out = []
    for node in range(size - 1, -1, -1):
        if node in names:
            continue
        parent = tree.parent[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * tree.words[node]
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        out.append((
            tree.first[node], tree.depth[node], None if parent in names else tree.first[parent], tree.members[node],
            children[node], leaves[node], saved[node], tree.ends.get(node, _NO_IDS), None, None, names.get(parent), None,
        ))
    told = set()
    for i, nodes in edges.items():
        for node in nodes:
            # What both edges have in common is told once.
            new = node not in told
            told.add(node)
            out.append((
                tree.first[node], tree.depth[node], None, new * tree.members[node], new * children[node],
                new * leaves[node], new * saved[node], tree.ends.get(node), tree.words[node], names[node],
                names.get(tree.parent[node]), rows[i]["conv_id"],
            ))
    fields = [f.split() for f in _NODE.split(", ")]
    kinds = [pa.int64() if kind == "bigint" else pa.string() for _, kind in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], [name for name, _ in fields])


def _shards(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += 1 + len(row["turns"])
                if turns > shard_turns:
                    yield _shard_nodes(rows)
                    rows, turns = [], 0
        if rows:
            yield _shard_nodes(rows)

    return run


def _write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join ids that follow each other and have the same key to blocks of text."""
    names = ["key", "first", "n", "ids"]
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        blocks, start = [], 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start] or i - start == ID_BLOCK:
                blocks.append((keys[start], ids[start], i - start, ",".join(map(str, ids[start:i]))))
                start = i
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], names)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from its blocks in order; only the running digest is held."""
    names = ["conv_id", "n", "ends"]
    key = first = digest = None
    total = 0
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                if digest:
                    done.append((first, total, digest.hexdigest()))
                key, first, total, digest = row["key"], row["first"], 0, hashlib.sha256()
            digest.update(("," * (total > 0) + row["ids"]).encode())
            total += row["n"]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, total, digest.hexdigest())], names)


def _encode(turns: DataFrame) -> DataFrame:
    """``conv_id, turns, words``: digests and word counts of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("code"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return ordered.select("conv_id", F.col("t.code").alias("turns"), F.col("t.words").alias("words"))


def _merge_boundaries(told: DataFrame) -> DataFrame:
    """One finished row per boundary node from what the shards tell of it.

    ``told`` has a row for each node of each edge, the conversation (``path``)
    at the edge of a shard. A node belongs to the least edge through it. What
    lies below a node is then what its edge holds from there on, and all that
    belongs to the other edges through it.
    """
    merged = told.groupBy("node", "parent", "depth", "words").agg(
        F.min("path").alias("path"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    joint = merged.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    merged = merged.join(joint, "node", "left").withColumn("n_children", children)
    own = merged.select(
        "node", "parent", "depth", "path", "conv_id", "n_convs", "n_children", "ends_sha256",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ).checkpoint()
    downward = Window.partitionBy("path").orderBy(F.desc("depth"))
    along = own.withColumns({c: F.sum(c).over(downward) for c in ("n_leaves", "saved_tokens")})
    edges = own.groupBy("path").agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    others = (
        told.select("node", "path").distinct()
        .join(own.select("node", F.col("path").alias("owner")), "node")
        .filter("path != owner")
        .join(edges, "path")
        .groupBy("node")
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    )
    return along.join(others, "node", "left").withColumns({
        "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
    })


def build_prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; ``turn`` gives the order, null
    first. Null roles and texts count as empty. Turns with the same number are
    ordered by a digest of their content. ``conversations`` may list more
    ``conv_id`` values, those of conversations without turns. Rows with a null
    ``conv_id`` are ignored, other columns too; empty tables give an empty one.

    A node's members are the conversations that begin with its turns:

    * ``conv_id`` is the smallest member, ``n_convs`` their number, ``parent_conv_id``
      the ``conv_id`` of the node one turn shorter (null for the root);
    * ``n_children`` counts the nodes one turn longer, ``n_leaves`` the nodes
      without children in its subtree, itself included;
    * ``saved_tokens`` adds up, over the subtree, the words of a node's last turn
      times its members but one: what need not be processed again;
    * ``ends_sha256`` is the SHA-256 of the ids of members that end there,
      ascending and joined by commas.

    A task holds the digests of one conversation, never its texts, and one shard.
    """
    work_dir(turns.sparkSession)
    encoded = _encode(turns.filter("conv_id is not null").select("conv_id", "turn", "role", "text"))
    if conversations is not None:
        empty = conversations.select("conv_id").dropna().distinct().join(encoded.select("conv_id"), "conv_id", "left_anti")
        none = F.array()
        encoded = encoded.union(empty.select("conv_id", none.cast("array<string>"), none.cast("array<bigint>")))
    encoded = encoded.checkpoint()
    # Equal conversations have the same key. Their ids are written to blocks where they lie, then hashed in order.
    keyed = encoded.select(F.md5(F.array_join("turns", "").cast("binary")).alias("key"), "conv_id")
    blocks = (
        keyed.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(_write_ids, "key string, first bigint, n bigint, ids string")
    )
    ends = (
        blocks.repartition("key")
        .sortWithinPartitions("key", "first")
        .mapInArrow(_hash_ids, "conv_id bigint, n bigint, ends string")
    )
    distinct = encoded.join(ends, "conv_id").checkpoint()
    ranges = distinct.repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = ranges.mapInArrow(_shards(shard_turns), _NODE).checkpoint()
    boundary = _merge_boundaries(nodes.filter("node is not null")).checkpoint()
    names = boundary.select(F.col("node").alias("parent"), F.col("conv_id").alias("_smallest"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = nodes.filter("node is null")
    below = (
        finished.filter("parent is not null")
        .withColumn("part", F.pmod("conv_id", F.lit(PARTS)).cast("int"))
        .join(names.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["parent", "part"])
    )
    merged = boundary.join(names, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_IDS)))
    found = [part.withColumn("parent_conv_id", F.col("_smallest")).select(result) for part in (below, merged)]
    return finished.filter("parent is null").select(result).union(found[0]).union(found[1])
