"""Removal of passages that occur earlier in the corpus, found by difference-cover anchors.

A passage is a window of ``WINDOW`` words. Of every 13 word positions four are
cover positions, chosen so that any two positions, moved on together by 0 to 12
words, both reach one. Two equal windows thus hold equal anchors (8 words that
begin at a cover position) at the same place, and only windows around a repeated
anchor are hashed in full and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import mix, sequence_hashes, text_chunks, word_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
_SPACES = str.maketrans("\t\n\x0b\f\r", "     ")


def _batch(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, whole: bool) -> pa.RecordBatch:
    """Rows to compare by key, in their own order, which compresses well.

    A row that has its key in common with an earlier one of the same batch is
    known to repeat. It gets a key of its own, so that frequent keys spread
    out. With ``whole``, the first one of such rows is known to repeat too.
    Rows equal in key, document and place are one occurrence and sent once.
    """
    order = np.lexsort([places, ids, keys])
    later = np.zeros(len(order) + 1, bool)
    later[1:-1] = keys[order][1:] == keys[order][:-1]
    same = later[1:-1] & (ids[order][1:] == ids[order][:-1]) & (places[order][1:] == places[order][:-1])
    if same.any():
        once = np.ones(len(order), bool)
        once[order[1:][same]] = False
        return _batch(keys[once], ids[once], places[once], whole)
    repeats, known = np.zeros((2, len(order)), bool)
    repeats[order] = later[:-1]
    known[order] = later[:-1] | later[1:] if whole else later[:-1]
    own = mix(mix(ids.astype(np.uint64)) + places.astype(np.uint64))
    keys = np.where(repeats, own, keys)
    columns = [keys.view(np.int64), ids, (2 * places + known).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "spot"])


# ``spot`` is twice the word position, plus one if the row is known to repeat.
_ROWS = "key bigint, doc_id bigint, spot int"


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = batch.column("text"), batch.column("doc_id").to_numpy()
        for start, stop in text_chunks(texts):
            hashes, bounds = word_hashes(texts[start:stop])
            lengths = np.diff(bounds)
            places = np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)
            left = np.repeat(lengths, lengths)
            chosen = np.isin(places % PERIOD, COVER) & (places + ANCHOR <= left) & (left >= WINDOW)
            keys = np.append(sequence_hashes(hashes, ANCHOR), np.zeros(ANCHOR - 1, np.uint64))[: len(hashes)]
            yield _batch(keys[chosen], np.repeat(ids[start:stop], lengths)[chosen], places[chosen], True)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that hold a repeated anchor."""
    for batch in batches:
        texts, ids, anchors = (batch.column(c) for c in ("text", "doc_id", "places"))
        ids = ids.to_numpy()
        for start, stop in text_chunks(texts):
            hashes, bounds = word_hashes(texts[start:stop])
            parts = []
            for i in range(start, stop):
                words = hashes[bounds[i - start] : bounds[i - start + 1]]
                windows = sequence_hashes(words, WINDOW)
                near = np.zeros(len(words) + 1, np.int64)
                at = anchors[i].values.to_numpy()
                np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                places = np.flatnonzero(np.cumsum(near)[: len(windows)])
                parts.append((windows[places], np.full(len(places), ids[i]), places))
            yield _batch(*(np.concatenate(x) for x in zip(*parts)), False)


def _keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, starts in zip(frame["text"], frame["places"]):
            words = [w for w in (text or "").translate(_SPACES).split(" ") if w]
            removed = np.zeros(len(words) + 1, np.int64)
            if starts is not None and len(words) >= WINDOW:
                starts = np.unique(starts) if len(starts) else np.arange(len(words) - WINDOW + 1)
                removed[starts] += 1
                removed[starts + WINDOW] -= 1
            removed = np.cumsum(removed)[:-1] > 0
            kept = " ".join([w for w, r in zip(words, removed.tolist()) if not r])
            rows.append((len(words), int(removed.sum()), kept))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
        out.insert(0, "doc_id", frame["doc_id"])
        yield out


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _keep(frames):
        frame["kept"] = [hashlib.sha256(t.encode()).hexdigest() for t in frame["kept"]]
        yield frame.rename(columns={"kept": "kept_sha256"})


def remove_repeated_passages(documents: DataFrame, digest: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents``.

    A word is removed if it lies in a window whose words also start earlier: in
    a document with a smaller ``doc_id`` or earlier in the same one. Windows
    are judged on the input. ``kept`` joins the remaining words by one space;
    with ``digest`` it is replaced by its SHA-256, ``kept_sha256``. Null and
    empty texts have no words. Rows with a null ``doc_id`` are returned
    untouched and not compared; rows that share a ``doc_id`` must have the same
    text and count as one document, so each keeps what the others keep. Other
    columns are ignored.

    Exact copies of a text with a smaller ``doc_id`` are settled at once.
    Occurrences that already meet an earlier one within their task are settled
    there, so a passage found everywhere sends one row per block of texts.
    """
    rows = documents.select("doc_id", "text")
    named, nameless = rows.filter("doc_id is not null"), rows.filter("doc_id is null")
    # Both joins below read this one exchange of the texts.
    dealt = named.repartition("doc_id")
    alike = Window.partitionBy("key")
    place, known = F.shiftright("spot", 1).alias("place"), F.col("spot") % 2 == 1
    digests = named.select("doc_id", F.md5(F.col("text").cast("binary")).alias("sum")).dropna()
    firsts = digests.groupBy("sum").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (
        digests.join(firsts.filter("first != last"), "sum").filter("doc_id != first").select("doc_id").distinct()
    )
    anchors = (
        named.mapInArrow(_anchors, _ROWS)
        .withColumn("n", F.count(F.lit(1)).over(alike))
        .filter((F.col("n") > 1) | known)
        .groupBy("doc_id")
        .agg(F.collect_list(place).alias("places"))
    )
    repeats = (
        dealt.join(anchors.join(copies, "doc_id", "left_anti").hint("shuffle_hash"), "doc_id")
        .mapInArrow(_windows, _ROWS)
        .withColumn("n", F.rank().over(alike.orderBy("doc_id", "spot")))
        .filter((F.col("n") > 1) | known)
        .groupBy("doc_id")
        .agg(F.collect_list(place).alias("places"))
    )
    # An empty list stands for a copy, of which every window repeats.
    repeats = repeats.union(copies.select("doc_id", F.array().cast("array<int>")))
    judged = dealt.join(repeats.hint("shuffle_hash"), "doc_id", "left").unionByName(
        nameless.withColumn("places", F.lit(None).cast("array<int>"))
    )
    last = "kept_sha256" if digest else "kept"
    return judged.mapInPandas(
        _digest if digest else _keep, f"doc_id bigint, n_words bigint, n_removed bigint, {last} string"
    )
