"""Credentials in texts: candidate strings, and a random forest that removes false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common_words import ALL_COMMON_WORDS
from marquee.llm.secret_examples import invented_findings

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.@-]{20,}={0,2}")
CREDENTIAL_NAME = re.compile(
    r"(?:token(?!i[sz])|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|auth(?!or(?!i[sz]))|credential|private.?key)",
    re.I,
)
HARMLESS_NAME = re.compile(r"(?:example|sample|dummy|placeholder|commit|checksum|digest|uuid|revision)", re.I)
ASSIGNED = re.compile(r"""[=:]>?\s*["'`]?$""")
# A credential's name and the value assigned to it: all between quotes, or else all up to a blank.
NAMED_VALUE = re.compile(
    CREDENTIAL_NAME.pattern + r"""[\w-]{0,64}["'`\])]{0,2}[ \t]*(?::=|=>|={1,3}|:)[ \t]*"""
    r"""(?:(["'`])(?:(?:bearer|basic)[ ]+)?((?:\\.|(?!\1)[^\\\n])+)\1|["'`]?(?:(?:bearer|basic)[ ]+)?([^\s"'`]\S*))""",
    re.I,
)
# Values that stand for another one: fields to fill in and masks, and without quotes also variables, calls and types.
FILLED_IN = re.compile(r"[$%#]?(?:\(.*\)s?|\{.*\}|<.*>)|\$[A-Z_]+|\*+|[xX]+|\.+", re.S)
CODE = re.compile(r"\$\w+|[a-z_][\w.]*[(\[].*|none|null|nil|true|false|undefined|str|string|bytes", re.I | re.S)
DICTIONARY = re.compile("|".join(sorted((w for w in ALL_COMMON_WORDS if len(w) > 2), key=len, reverse=True)), re.I)
# Characters around a candidate that count as its neighbours.
NEAR = 32
FEATURES = [
    "length", "transitions", "digits", "dictionary", "separators", "symbols", "test_path", "assigned", "quoted",
    "credential", "harmless", "stands_in",
]
# At most this many labelled findings of each kind train the forest, chosen by a hash.
TRAINING_ROWS = 20_000
REPLACEMENT = "[SECRET]"


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def find_spans(text: str) -> list[tuple[int, int, bool]]:
    """``(start, stop, named)`` of every candidate: values assigned to a credential's name, and long unbroken strings.

    A long string that lies in a named value without blanks is part of it. One
    in a quoted phrase is a candidate of its own besides the phrase.
    """
    spans: dict[tuple[int, int], bool] = {}
    whole = []
    for m in NAMED_VALUE.finditer(text):
        start, stop = m.span(m.lastindex)
        if m.lastindex == 3:
            stop = start + (len(m[3].rstrip(",;\"'`")) or len(m[3]))
        spans[start, stop] = True
        if not re.search(r"\s", text[start:stop]):
            whole.append((start, m.end()))
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(whole) and whole[at][1] <= m.start():
            at += 1
        if at == len(whole) or m.end() <= whole[at][0]:
            spans.setdefault(m.span(), False)
    return [(*span, named) for span, named in sorted(spans.items())]


def describe(text: str, start: int, stop: int, path: str | None, named: bool = False) -> list[float]:
    """Features of one candidate, in the order of ``FEATURES``; ``named`` if it is assigned to a credential's name."""
    value, before, after = text[start:stop], text[max(0, start - NEAR) : start], text[stop : stop + NEAR]
    kinds = [_kind(c) for c in value]
    n = len(value)
    quoted = after[:1] in ("'", '"', "`")
    stands_in = FILLED_IN.fullmatch(value) or (not quoted and CODE.fullmatch(value))
    return [
        n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(n - 1, 1),
        kinds.count(0) / n,
        sum(map(len, DICTIONARY.findall(value))) / n,
        sum(value.count(c) for c in "/.@_- ") / n,
        sum(not c.isalnum() and c not in "/.@_- +=,;:'" for c in value) / n,
        float(bool(re.search(r"test|example|sample|docs?/", path or "", re.I))),
        float(named or bool(ASSIGNED.search(before))),
        float(quoted),
        float(named or bool(CREDENTIAL_NAME.search(before))),
        float(bool(HARMLESS_NAME.search(before + " " + after))),
        float(bool(stands_in)),
    ]


def find_candidates(documents: DataFrame, path: str | None = "source") -> DataFrame:
    """``doc_id, start, length`` and the features of every candidate in the texts (see ``find_spans``).

    ``start`` counts characters from 0. ``path`` names the column that tells
    where a text comes from. Null texts have no candidates; a null ``doc_id``
    stays null.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (i, start, *describe(text, start, stop, where, named))
                for i, text, where in zip(frame["doc_id"], frame["text"], frame["path"])
                for start, stop, named in find_spans(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", *FEATURES])

    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    schema = "doc_id string, start int, " + ", ".join(f"{name} double" for name in FEATURES)
    # As text, ids stay exact in pandas beside nulls.
    texts = documents.select(F.col("doc_id").cast("string"), "text", where.alias("path")).dropna(subset=["text"])
    return texts.mapInPandas(run, schema).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def describe_examples(examples: DataFrame) -> DataFrame:
    """The features of every candidate in labelled texts, and ``label``: 1 for the credential, else 0.

    ``examples`` has ``text``, ``source`` and ``secret``, the credential in the
    text or null if it holds none. Null texts are skipped.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (*describe(text, start, stop, where, named), float(text[start:stop] == secret))
                for text, where, secret in zip(frame["text"], frame["source"], frame["secret"])
                for start, stop, named in find_spans(text)
            ]
            yield pd.DataFrame(rows, columns=[*FEATURES, "label"])

    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    return examples.select("text", "source", "secret").dropna(subset=["text"]).mapInPandas(run, schema)


def keep_secrets(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """The candidates that a forest trained on ``labelled`` takes for secrets, with its ``score`` (0.5 to 1).

    ``labelled`` has the features and ``label`` (1 or 0); rows with a null label
    are skipped. It must hold findings of both kinds.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = labelled.filter("label is not null").select(*FEATURES, "label")
    order = F.xxhash64(*FEATURES)
    kinds = [labelled.filter(F.col("label") == k).orderBy(order).limit(TRAINING_ROWS) for k in (0.0, 1.0)]
    training = assembler.transform(kinds[0].union(kinds[1]).coalesce(1)).checkpoint()
    forest = RandomForestClassifier(numTrees=40, maxDepth=9, seed=7).fit(training)
    scored = forest.transform(assembler.transform(candidates)).withColumn("score", vector_to_array("probability")[1])
    return scored.filter("score >= 0.5").select("doc_id", "start", F.col("length").cast("int").alias("length"), "score")


def scan_secrets(documents: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, length, score`` of every secret in the texts.

    Candidates are values of any length and characters that are assigned to a
    credential's name, and other unbroken strings of 20 characters or more. A
    forest trained on ``examples`` (see ``describe_examples``; invented ones by
    default) decides about each of them. Texts without secrets have no row, nor
    has an empty table.
    """
    if examples is None:
        examples = invented_findings(documents.sparkSession)
    return keep_secrets(find_candidates(documents), describe_examples(examples))


def redact_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace the found strings in ``text``; all rows and columns stay.

    Strings that overlap are replaced as one.
    Rows that share a ``doc_id`` must have the same text; those with a null one
    have no findings to go by and stay as they are.
    """
    spots = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("_spots")
    )
    # What is done so far, and the place up to which the text is dealt with.
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    text = F.aggregate(
        "_spots",
        begin,
        lambda t, s: F.struct(
            F.when(s["start"] < t["at"], t["done"])
            .otherwise(F.concat(t["done"], F.substr("text", t["at"] + 1, s["start"] - t["at"]), F.lit(REPLACEMENT)))
            .alias("done"),
            F.greatest(t["at"], s["start"] + s["length"]).alias("at"),
        ),
        lambda t: F.concat(t["done"], F.substr("text", t["at"] + 1)),
    )
    joined = documents.join(spots, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_spots").isNull(), F.col("text")).otherwise(text)).select(
        *documents.columns
    )
