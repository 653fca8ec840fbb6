"""Language of whole texts, as a mixture of languages inferred from letter n-grams.

Per language, the library counts hashed letter trigrams of labelled texts. A
text's language shares are then the mixture that makes its trigrams most
likely, found by expectation-maximisation; languages that don't earn their
place by a penalised likelihood are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Trigrams are hashed to this many buckets, which bounds the model per language.
BUCKETS = 1 << 15
SMOOTHING = 0.5
_NO_LETTERS = re.compile(r"[\W\d_]+")


def trigram_buckets(text: str) -> np.ndarray:
    """Buckets of all letter trigrams; other characters count as one word break."""
    letters = _NO_LETTERS.sub(" ", text)
    # Patterns take fractions, raised digits and Roman numerals for word characters.
    if signs := [c for c in set(letters) if c != " " and not c.isalpha()]:
        letters = re.sub(f"[ {re.escape(''.join(signs))}]+", " ", letters)
    letters = f" {letters.strip()} ".lower()
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    keys = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


class LanguageModel:
    """Trigram likelihoods by language (rows: buckets, columns: languages)."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        self.likelihood = smooth / smooth.sum(axis=0) if languages else smooth

    def mixture(self, text: str | None) -> dict[str, float]:
        """Share of each language in the text; empty if it has no letters or nothing was learned.

        Starting from all languages, the weakest is dropped as long as that
        lowers ``languages * log(n) / 2 - log likelihood`` for n trigrams.
        """
        found = trigram_buckets(text or "")
        if not len(found) or not self.languages:
            return {}
        buckets, times = np.unique(found, return_counts=True)
        known = np.ascontiguousarray(self.likelihood[buckets].T)
        chosen = np.arange(len(self.languages))
        best: tuple[float, np.ndarray, np.ndarray] | None = None
        shares = np.full(len(chosen), 1 / len(chosen))
        while True:
            likely = known[chosen]
            moved = 1.0
            while moved >= 1e-3:
                new = shares * (likely @ (times / (shares @ likely))) / len(found)
                moved = np.abs(new - shares).max()
                shares = new
            cost = len(chosen) * np.log(len(found)) / 2 - times @ np.log(shares @ likely)
            if best is not None and cost > best[0]:
                break
            best = (cost, chosen, shares)
            if len(chosen) == 1:
                break
            rest = np.arange(len(chosen)) != shares.argmin()
            chosen, shares = chosen[rest], shares[rest] / max(shares[rest].sum(), 1e-300)
        return {self.languages[i]: float(s) for i, s in zip(best[1], best[2])}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share (the first by name among equals) and that share."""
        shares = self.mixture(text)
        if not shares:
            return UNKNOWN, 0.0
        name = min(shares, key=lambda x: (-shares[x], x))
        return name, min(1.0, shares[name])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every row of ``text, lang``; rows with a null in either are skipped.

    Counts are added up per task before they are shuffled. What reaches the
    calling process is one count per language and bucket.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                buckets, times = np.unique(trigram_buckets(text), return_counts=True)
                total[buckets] += times
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counted = (
        labelled.select("text", F.col("lang").cast("string").alias("lang"))
        .dropna()
        .mapInPandas(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    return LanguageModel(languages, counts)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the column ``text`` alone.

    ``und`` with score 0 where the text is null or has no letters. Existing
    columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for some in texts:
            yield pd.DataFrame([model.predict(t) for t in some], columns=["lang_pred", "score"])

    # A later filter on the result would otherwise be moved below this step and predict everything once more.
    predict = F.pandas_udf(run, "lang_pred string, score double").asNondeterministic()
    return documents.withColumn("_p", predict("text")).select(
        *documents.columns, F.col("_p.lang_pred"), F.col("_p.score")
    )
