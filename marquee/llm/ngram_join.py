"""Exact similarity join of whole texts on word n-grams, as groups of linked documents.

Two texts link when their sets of distinct n-word shingles have a Jaccard
similarity of at least ``percent``. The join is a grouped prefix join:

* The shingle hashes of a text are dealt into blocks by hash range. A pair that
  links differs in at most D shingles, so all but D blocks are equal. With the
  blocks of every text in one fixed order, the first D + 1 of two linked texts
  (their prefixes) must share a block. The order puts blocks with more shingles
  first: they are rarer, and a passage that many texts share fills no block.
* Texts with identical prefixes and sizes are collapsed into one group, and
  groups that share a prefix block meet at the least group having it.
* The members met there are expanded and verified on their full shingle sets.

D depends on the sizes, so sizes are cut into classes. A text takes part in its
own class and, if its size allows a larger partner there, in the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import mix, sequence_hashes, text_chunks, word_hashes
from marquee.operators.components import connected_groups
from marquee.session import work_dir

# Shingles verified together in one task; larger neighbourhoods are cut into tiles of half this.
TILE_SHINGLES = 1 << 19
# Groups a task remembers to pass on their prefixes once.
KNOWN_GROUPS = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words is one shingle; without words its set is empty.
    """
    for start, stop in text_chunks(texts):
        hashes, bounds = word_hashes(texts[start:stop], lower=True)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(sequence_hashes(hashes[a:b], min(words, b - a))) if b > a else hashes[:0]


def size_classes(percent: int, largest: int) -> list[tuple[int, int]]:
    """Upper size and greatest difference D of linked sets, for each class up to ``largest``."""
    classes, top = [], 0
    while top < largest:
        top = max(top + 1, int(top * max(2.0, 110 / percent)))
        while not classes and (100 - percent) * 2 * (top + 1) < 100 + percent:
            top += 1
        classes.append((top, (100 - percent) * 2 * top // (100 + percent)))
    return classes


def prefix_blocks(shingles: np.ndarray, label: int, differences: int, percent: int, largest: int) -> np.ndarray:
    """Signatures of a set's first blocks, in the order common to all sets.

    ``differences`` is the D of the size class, which all its sets are cut by.
    One more block than this set can differ in from a partner in the class,
    which has ``largest`` shingles at most, is enough.
    """
    n = len(shingles)
    own = (100 - percent) * (n + min(largest, 100 * n // percent)) // (100 + percent)
    blocks = 1 if not differences else differences + 2 + differences // 4
    ends = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64)
    ends = np.concatenate([[0], np.searchsorted(shingles, ends), [len(shingles)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(ends)
    place = (np.arange(blocks) * 1000 + label + 1).astype(np.uint64)
    signatures = mix(mix(place) + sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64))
    return signatures[np.lexsort([signatures, -sizes])[: min(own, differences) + 1]]


def _sign(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 1)
        known: set[int] = set()
        for batch in batches:
            counts, whole, groups, prefixes = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                n = len(shingles)
                if n > classes[-1][0]:
                    classes = size_classes(percent, 2 * n)
                own = next(i for i, (top, _) in enumerate(classes) if n <= top)
                prefix = [prefix_blocks(shingles, own, classes[own][1], percent, classes[own][0])] if n else []
                if n and 100 * n >= percent * (classes[own][0] + 1):
                    if own + 1 == len(classes):
                        classes = size_classes(percent, 2 * classes[-1][0])
                    top, most = classes[own + 1]
                    prefix.append(prefix_blocks(shingles, own + 1, most, percent, top))
                prefix = np.concatenate(prefix) if n else shingles
                sums = [np.add.reduce(mix(x + np.uint64(n)), dtype=np.uint64) for x in (shingles, prefix)]
                counts.append(n)
                whole.append(int(sums[0].view(np.int64)) if n else None)
                groups.append(int(sums[1].view(np.int64)) if n else None)
                # Texts with a prefix and size seen before belong to its group, which needs the prefix once.
                prefixes.append((prefix if groups[-1] not in known else prefix[:0]).view(np.int64))
                if len(known) == KNOWN_GROUPS:
                    known.clear()
                known.add(groups[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(whole, pa.int64()),
                    pa.array(groups, pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "whole", "group", "prefix"],
            )

    return run


def _verify(words: int, percent: int):
    """Link the texts of one neighbourhood (or of two of its tiles) exactly."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id")
        ids = frame["doc_id"].to_numpy()
        sets = list(shingle_sets(pa.array(frame["text"], pa.string()), words))
        sizes = np.array([len(s) for s in sets])
        values, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        shared = times[codes] > 1
        codes, owners = codes[shared], owners[shared]
        bounds = np.searchsorted(owners, np.arange(len(sets) + 1))
        marks = np.zeros(len(values), bool)
        group = np.arange(len(sets))
        for i in range(len(sets) - 1):
            mine, after = codes[bounds[i] : bounds[i + 1]], bounds[i + 1]
            marks[mine] = True
            common = np.bincount(owners[after:][marks[codes[after:]]], minlength=len(sets))
            marks[mine] = False
            linked = (common > 0) & (100 * common >= percent * (sizes + sizes[i] - common))
            if linked.any():
                joined = np.unique(np.append(group[linked], group[i]))
                group[np.isin(group, joined)] = joined[0]
        apart = group != np.arange(len(sets))
        return pd.DataFrame({"a": ids[apart], "b": ids[group[apart]]})

    return run


def link_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the least ``doc_id`` reachable by links, the row's own
    included. Texts that are null or have no words link with nothing. Rows that
    share a ``doc_id`` count as one document and must have the same text; a
    null ``doc_id`` stays null. Other columns are ignored.

    Equal sets are reduced to their least ``doc_id`` before anything is joined,
    so large groups of copies cost one row. A large neighbourhood of different
    texts is verified tile against tile.
    """
    texts = documents.select("doc_id", "text")
    work_dir(documents.sparkSession)
    signed = texts.filter("doc_id is not null").mapInArrow(
        _sign(words, percent),
        "doc_id bigint, n_shingles bigint, whole bigint, group bigint, prefix array<bigint>",
    ).checkpoint()
    marks = signed.drop("prefix")
    copies = (
        marks.filter("whole is not null")
        .groupBy("whole", "n_shingles", "group")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"))
    )
    # One exchange of the prefix rows serves both to find the least group of a block and to lead the others there.
    block = Window.partitionBy("block")
    met = (
        signed.select("group", F.explode("prefix").alias("block"))
        .withColumns({"hub": F.min("group").over(block), "_last": F.max("group").over(block)})
        .filter("hub != _last")
        .select("group", "hub")
    )
    several = copies.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = met.union(several.select("group", F.col("group").alias("hub"))).distinct()
    members = (
        copies.join(met, "group").select(F.col("first").alias("doc_id"), "hub", "n_shingles").distinct().checkpoint()
    )
    weight = F.greatest("n_shingles", F.lit(128))
    tiles = members.groupBy("hub").agg(F.ceil(2 * F.sum(weight) / TILE_SHINGLES).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("doc_id"), F.greatest(F.col("tiles") - 1, F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.greatest(F.col("tiles") - 2, F.lit(0)))
    placed = members.join(tiles, "hub").select("doc_id", "hub", tile.alias("tile"), F.explode(every).alias("other"))
    pairs = placed.select(
        "doc_id", "hub", F.least("tile", "other").alias("t1"), F.greatest("tile", "other").alias("t2")
    )
    links = (
        texts.join(pairs, "doc_id")
        .groupBy("hub", "t1", "t2")
        .applyInPandas(_verify(words, percent), "a bigint, b bigint")
        # Read more than once below; the texts are to be shuffled and verified only once.
        .checkpoint()
    )
    components = connected_groups(links)
    named = (
        copies.join(components, F.col("first") == F.col("node"), "left")
        .filter("component is not null or first != _last")
        .select("whole", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
    nameless = texts.filter("doc_id is null").mapInArrow(_sign(words, percent), signed.schema).drop("prefix")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return marks.union(nameless).join(named, ["whole", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    )
