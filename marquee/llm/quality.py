"""Quality rules for whole texts: counts, repetition, and distance from each language's usual text.

Everything is computed with Spark's own functions inside each row; only the
language references are aggregated over all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common_words import COMMON_WORDS
from marquee.session import work_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# The eight most common words of each language make the bins of the word histogram.
FREQUENT_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words[:8]})
# Texts with fewer words are never judged by their histograms.
MIN_WORDS_FOR_DISTANCE = 50
# Jensen-Shannon distance (0 to 1) from the nearest language reference.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.55

_CLASSES = {
    "lower": r"\p{Ll}\p{Lo}\p{Lm}",
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "stop": r".,;:!?'\"()\-",
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts of every text (null: no words).

    Words in repeated 3-word windows are found by sorting the hashes of all
    windows within the row, which takes n log n steps for a text of n words.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(text, "\n", -1), lambda x: _without(x, SPACES) != "")
    prose = F.regexp_replace(F.lower(text), r"\P{L}+", " ")
    rows = documents.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        F.transform(F.filter(F.split(spaced, " ", -1), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_w"),
        F.filter(F.split(prose, " ", -1), lambda w: w.isin(FREQUENT_WORDS)).alias("_hits"),
        F.char_length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("new")).alias("_lines"),
        *(
            F.char_length(F.regexp_replace(text, f"[^{members}]+", "")).alias(f"_c_{name}")
            for name, members in _CLASSES.items()
        ),
    )
    n = F.size("_w")

    def later(k: int) -> Column:
        return F.slice("_w", k + 1, F.greatest(n - 2, F.lit(0)))

    pairs = F.zip_with(later(0), later(1), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, later(2), lambda a, b: F.xxhash64(a, b))
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select("*", n.cast("long").alias("n_words"), placed.alias("_s"))
    following = F.slice("_s", 2, F.greatest(F.size("_s"), F.lit(1)))
    none = F.array().cast("array<int>")
    covered = F.zip_with(
        "_s",
        following,
        lambda x, y: F.when(
            x["h"] == y["h"],
            F.array(x["i"], x["i"] + 1, x["i"] + 2, y["i"], y["i"] + 1, y["i"] + 2),
        ).otherwise(none),
    )
    return rows.withColumns(
        {
            "n_repeat_words": F.size(F.array_distinct(F.flatten(covered))).cast("long"),
            "n_dup_lines": (F.col("_lines.all") - F.col("_lines.new")).cast("long"),
        }
    ).drop("_s", "_w", "_lines")


def _histograms(rows: DataFrame) -> DataFrame:
    """Add the shares of character classes (``_chars``) and of common words (``_common``)."""
    total = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    known = [F.col(f"_c_{name}") for name in _CLASSES]
    other = F.greatest(F.col("word_chars") - sum(known[1:], known[0]), F.lit(0))
    words = F.greatest(F.col("n_words"), F.size("_hits"), F.lit(1)).cast("double")

    def share(common: str) -> Column:
        return F.size(F.filter("_hits", lambda w: w == common)) / words

    return rows.withColumns(
        {
            "_chars": F.array(*(c / total for c in [*known, other])),
            "_common": F.array(*map(share, FREQUENT_WORDS), 1 - F.size("_hits") / words),
        }
    ).drop("_hits", *(f"_c_{name}" for name in _CLASSES))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal ones, 1 for disjoint ones."""

    def part(a: Column, m: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(rows: DataFrame) -> DataFrame:
    """Mean histograms of each language over all its documents that are long enough."""
    bins = {"_chars": len(_CLASSES) + 1, "_common": len(FREQUENT_WORDS) + 1}
    means = [F.avg(F.col(name)[i]).alias(f"{name}{i}") for name, n in bins.items() for i in range(n)]
    return (
        rows.filter((F.col("n_words") >= MIN_WORDS_FOR_DISTANCE) & F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(*means)
        .select(*(F.array(*(f"{name}{i}" for i in range(n))).alias(name) for name, n in bins.items()))
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    repeated 3-word windows. Others are kept unless their character classes or
    their common words lie too far from every language reference. With no
    reference (no language named anywhere) nothing is dropped for distance.
    Null and empty texts have no words and fail. Repeated rows stay.
    """
    work_dir(documents.sparkSession)
    rows = _histograms(text_counts(documents)).checkpoint()
    references = language_references(rows).agg(
        F.collect_list(F.struct("_chars", "_common")).alias("references")
    ).first()["references"]
    nearest = []
    for name, limit in (("_chars", MAX_CLASS_DISTANCE), ("_common", MAX_WORD_DISTANCE)):
        distances = [_distance(F.col(name), F.array(*map(F.lit, r[name]))) for r in references]
        least = F.array_min(F.array(*distances)) if distances else F.lit(0.0)
        nearest.append((name, least, limit))
    n = F.col("n_words")
    rows = rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((n < 50) | (100 * F.col("n_repeat_words") > 50 * n)).alias("base_failed"),
        nearest[0][1].alias("class_distance"),
        nearest[1][1].alias("word_distance"),
    )
    usual = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return rows.select(
        *rows.columns[:7],
        (~F.col("base_failed") & ((n < MIN_WORDS_FOR_DISTANCE) | usual)).alias("kept"),
        "class_distance",
        "word_distance",
    )
