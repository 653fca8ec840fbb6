"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import encode_and_decode
from marquee.llm.html_text import extract_main_text
from marquee.llm.language_mix import learn_languages, predict_languages
from marquee.llm.line_runs import drop_shared_lines
from marquee.llm.mixing import mix_sources
from marquee.llm.ngram_join import link_similar
from marquee.llm.quality import judge_quality
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.llm.secrets import scan_secrets
from marquee.llm.url_rules import judge_urls
from marquee.llm.vector_search import nearest_vectors

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    return encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_path())


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "part"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and score of every credential found in the documents."""
    return scan_secrets(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a 3-word shingle similarity of 0.9 or more."""
    return link_similar(_table(spark, data_dir, "documents"), words=3, percent=90)


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the allow and block rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occur earlier."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"), digest=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    )
    model = learn_languages(documents.filter(~F.col("held_out")))
    return predict_languages(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three documents share."""
    return drop_shared_lines(_table(spark, data_dir, "documents"), digest=True)
