"""Prepares a document table for training: five stages, each written before the next one reads it.

Stages take ``(spark, docs, sf_dir)``. All but the last return the columns of
``docs``, so any of them can be left out or run alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.bpe import encode_and_decode
from marquee.llm.language_mix import UNKNOWN, learn_languages, predict_languages
from marquee.llm.mixing import WORD, mix_sources
from marquee.llm.ngram_join import link_similar
from marquee.llm.queries import tokenizer_path
from marquee.llm.secrets import redact_secrets, scan_secrets
from marquee.session import new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of id, source and text as ``doc_id``; the id itself moves to ``_id``.

    Rows can then be joined whose id is null. Rows with the same key are alike.
    """
    key = F.md5(F.to_json(F.struct("doc_id", "source", "text")).cast("binary"))
    return docs.select("*", F.col("doc_id").alias("_id")).withColumn("doc_id", key)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; fill in missing ``lang`` values.

    The model learns from the documents whose language is known. If none is,
    nothing can be recognised and only texts without letters are dropped.
    An existing ``lang`` always wins over the predicted one.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)))
    judged = predict_languages(docs, model).filter(F.col("lang_pred") != UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the least id.

    Rows that share an id are one document and leave one row. Documents without
    an id are told apart by their text and come after all others.
    """
    # Numbers above 2 ** 62 stand for the missing ids.
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    keyed = docs.select("*", F.col("doc_id").alias("_id")).withColumn("doc_id", F.coalesce("doc_id", by_text))
    groups = link_similar(keyed, words=5, percent=80)
    others = groups.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "lang"))
    return (
        keyed.join(others, "doc_id", "left_anti")
        .withColumn("_turn", turn)
        .filter("_turn = 1")
        .withColumn("doc_id", F.col("_id"))
        .select(*docs.columns)
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    keyed = with_row_keys(docs)
    redacted = redact_secrets(keyed, scan_secrets(keyed))
    return redacted.withColumns({"doc_id": F.col("_id"), "n_chars": F.char_length("text").cast("long")}).select(
        *docs.columns
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources near their target sizes.

    Texts stay whole: a last partial copy counts if it is at least half of one.
    """
    keyed = with_row_keys(docs)
    copies = F.col("copies") + F.when(2 * F.col("part") >= F.col("size"), F.signum("part")).otherwise(0)
    shares = mix_sources(keyed).select("doc_id", copies.cast("int").alias("_copies")).filter("_copies > 0")
    # Rows that are alike share a key; each takes one entry of the key's list.
    taken = shares.groupBy("doc_id").agg(F.collect_list("_copies").alias("_taken"))
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return (
        keyed.filter(F.regexp_like("text", F.lit(WORD)))
        .withColumn("_turn", turn)
        .join(taken, "doc_id")
        .withColumn("_copies", F.get("_taken", F.col("_turn") - 1))
        .filter("_copies is not null")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("doc_id", F.col("_id"))
        .select(*docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_and_decode(docs, tokenizer_path(), keep_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
