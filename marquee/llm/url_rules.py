"""Allow and block rules for URLs, matched by short hashes of host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
# Hexadecimal digits of the digest that take part in the join.
SHORT_HASH = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    has = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(has, lower).otherwise(""), F.when(has, path).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all
    subdomains when the path starts with the rule's path. Of the fitting rules
    the longest (host and path together) wins, then the one with the longer
    host, then ``block``. Where none fits, ``rule`` is null and the verdict is
    ``allow``. Repeated rows stay, and columns of the same names are replaced.

    Rules come in few shapes: a number of host labels and a path length. Each
    distinct URL is expanded into one expression per shape it can fill, rules
    and expressions meet on the first digits of their SHA-256, and the full
    digest confirms. The shapes, not the rules, are known to the caller's
    process; there are at most as many as label counts times path lengths.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct().withColumns(
        {
            "labels": F.size(F.split("host", r"\.")),
            "digest": F.sha2(F.concat_ws("\n", "host", "path"), 256),
        }
    )
    shapes = rules.select("labels", F.char_length("path").alias("n")).distinct().collect()
    parts = pages.select(F.col(url).alias("_u")).filter("_u is not null").distinct()
    host, path = host_and_path(F.col("_u"))
    parts = parts.select("_u", host.alias("_h"), path.alias("_p"))
    found = [
        F.when(
            (F.size(F.split("_h", r"\.")) >= s["labels"]) & (F.char_length("_p") >= s["n"]),
            F.sha2(
                F.concat_ws("\n", F.substring_index("_h", ".", -s["labels"]), F.substring("_p", 1, s["n"])),
                256,
            ),
        )
        for s in shapes
    ]
    expressions = parts.select(
        "_u", F.explode(F.array_compact(F.array(*found or [F.lit(None).cast("string")]))).alias("_d")
    ).withColumn("_k", F.substring("_d", 1, SHORT_HASH))
    best = (
        expressions.join(rules.withColumn("_k", F.substring("digest", 1, SHORT_HASH)), "_k")
        .filter(F.col("_d") == F.col("digest"))
        .groupBy("_u")
        .agg(
            F.max(
                F.struct(
                    F.char_length(F.concat("host", "path")).alias("length"),
                    F.char_length("host").alias("host_length"),
                    F.col("verdict"),
                    F.concat("host", "path").alias("rule"),
                )
            ).alias("_best")
        )
    )
    judged = pages.withColumn("_u", F.col(url)).join(best, "_u", "left")
    return judged.withColumns(
        {
            "host": host,
            "path": path,
            "rule": F.col("_best.rule"),
            "verdict": F.coalesce("_best.verdict", F.lit(DEFAULT_VERDICT)),
        }
    ).drop("_u", "_best")
