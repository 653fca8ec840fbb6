"""Spelling variants of words, found with partition-and-enumerate signatures of their letters.

The letters of a word, with their number, are a binary vector: one place for the
first ``a``, one for the second, and so on. Replacing a letter changes two places
at most, inserting or deleting one changes one. The places are cut into parts, by
letter, and a signature is drawn from every choice of all parts but as many as
can differ. Two near words thus share a signature, which an equi-join finds.

One edit also leaves the first or the second half of a word as it was, so each
signature is combined with one half of the word. That keeps apart words that
merely hold the same letters. Words that share a signature are compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix
from marquee.session import work_dir

# Parts of the letters for words of equal length, and for words that differ by one letter in length.
REPLACE_PARTS, INSERT_PARTS = 4, 3
# Frequent letters go to different parts; all others are dealt by code point.
FREQUENT_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
# Distinct words counted in one task before they are passed on.
COUNTED_WORDS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_ROLES = {"replace": 0, "shorter": 1, "longer": 2}


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z lower-cased, with their number of occurrences."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                # Bytes are lower-cased in the ASCII range only.
                found.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    words = documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= min_count)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def signatures(words: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """``(role, signature of every word)``: near words have one in common.

    Words of equal length meet in the role ``replace``; else the one is
    ``shorter`` and the other ``longer``.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    order = sums(mix(letters + np.uint64(1)) * _powers(_STEP, len(letters)))
    back = _powers(_STEP_BACK, len(letters) + 1)

    def halves(length: np.ndarray) -> list[np.ndarray]:
        """Of words with ``length`` letters, or one more: a first part and a last part, one of which no edit touches."""
        first, last = starts + length // 2, stops - (length - length // 2)
        ends = (order[first] - order[starts]) * back[starts], (order[stops] - order[last]) * back[last]
        return [mix(end + mix((2 * length + side).astype(np.uint64))) for side, end in enumerate(ends)]

    def choices(parts: int, differ: int) -> list[np.ndarray]:
        """One value for each choice of all but ``differ`` parts."""
        dealt = letters % np.uint64(parts)
        for place, letter in enumerate(FREQUENT_LETTERS):
            dealt[letters == ord(letter)] = place % parts
        held = []
        for part in range(parts):
            own = sums(np.where(dealt == part, mix(letters + np.uint64(1000)), np.uint64(0)))
            held.append(mix(own[stops] - own[starts] + np.uint64(part)))
        return [
            mix(sum((held[i] for i in kept), np.full(len(words), number, np.uint64)))
            for number, kept in enumerate(combinations(range(parts), parts - differ))
        ]

    for role, length, parts in (
        ("replace", sizes, choices(REPLACE_PARTS, 2)),
        ("shorter", sizes, choices(INSERT_PARTS, 1)),
        ("longer", sizes - 1, choices(INSERT_PARTS, 1)),
    ):
        for half in halves(length):
            for part in parts:
                yield role, half ^ part


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            for role, found in signatures(batch.column("word").to_pylist()):
                columns = [pa.array(found.view(np.int64)), pa.array(np.full(len(batch), _ROLES[role], np.int8))]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["signature", "role", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words that one inserted, deleted or replaced character tells apart.

    ``words`` has distinct words of two characters or more and their ``n``. Each
    pair comes in both directions.
    """
    signed = words.select("word", "n").mapInArrow(_sign, "signature bigint, role byte, word string, n bigint")

    def met(role: str, other: str) -> DataFrame:
        left = signed.filter(F.col("role") == _ROLES[role]).select("signature", "word", "n")
        right = signed.filter(F.col("role") == _ROLES[other]).select(
            "signature", F.col("word").alias("near"), F.col("n").alias("near_n")
        )
        close = F.levenshtein("word", "near", 1) == 1
        one_way = F.col("word") < F.col("near") if role == other else F.lit(True)
        return left.join(right, "signature").filter(one_way & close).drop("signature")

    pairs = met("replace", "replace").union(met("shorter", "longer")).distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def group_spellings(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent enough word of the texts.

    A word is a run of Latin letters with A-Z lower-cased, at least
    ``min_length`` of them, that occurs ``min_count`` times or more. Its form is
    the most frequent word near it (the first in code-point order among equals)
    if that is at least ``ratio`` (2 or more) times as frequent, else null. ``root`` is where
    the forms end: the word itself if it has none. ``n_near`` counts near words.

    Null and empty texts have no words, and neither has an empty table. Repeated
    rows count again. Columns other than ``text`` are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    work_dir(documents.sparkSession)
    words = count_words(documents, min_length, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    form_n = -F.col("best.less")
    joined = joined.withColumn("form", F.when(form_n >= ratio * F.col("n"), F.col("best.near"))).checkpoint()
    roots = joined.filter("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow at each link, tenfold by default, so few doublings reach the end of every chain.
    links = 1
    while ratio**links < 2**63:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        links *= 2
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(F.col("form").isNotNull(), form_n).alias("form_n"),
    )
