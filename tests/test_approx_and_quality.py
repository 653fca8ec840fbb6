"""Approximate jobs against exact answers, and the column profile against pandas."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators import approx
from marquee.plans import catalog, monitoring


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_actors_within_five_percent(spark, data_dir):
    from marquee.operators.cast import explode_cast
    from marquee.operators.genres import explode_genres

    clean = catalog.clean_listings(spark, data_dir, catalog.CORE_COLUMNS + ("stars",))
    pairs = explode_genres(clean).select("row_id", "genre").join(
        explode_cast(clean.select("row_id", "title", "stars")).select("row_id", "actor"), "row_id"
    )
    exact = {r.genre: r.n for r in pairs.groupBy("genre").agg(F.countDistinct("actor").alias("n")).collect()}
    est = {r.genre: r.distinct_actors for r in monitoring.approx_distinct_actors_by_genre(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert abs(est[g] - n) <= 0.05 * n, (g, est[g], n)


def test_approx_distinct_titles_within_five_percent(spark, data_dir):
    clean = catalog.clean_listings(spark, data_dir).filter("year is not null and title is not null")
    exact = {(r.type, r.year): r.n for r in clean.groupBy("type", "year").agg(F.countDistinct("title").alias("n")).collect()}
    est = {(r.type, r.year): r.distinct_titles for r in monitoring.approx_distinct_titles_by_year(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_quartiles_within_one_percent_of_rank(spark, data_dir):
    movies = catalog.unique_movies_per_genre(spark, data_dir).toPandas()
    got = {r.genre: r for r in monitoring.approx_rating_quantiles_by_genre(spark, data_dir).collect()}
    for genre, grp in movies.groupby("genre"):
        values = sorted(grp.rating)
        n = len(values)
        r = got[genre]
        assert r.movies == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (genre, v)
            assert min(abs(k - want) for k in ranks) <= max(0.01 * n, 1), (genre, q, v)


def test_heavy_hitters_bounds(spark, data_dir):
    from marquee.operators.words import content_words
    from marquee.sources.tables import read_listings

    words = content_words(read_listings(spark, data_dir).select("row_id", "title"))
    exact = words.groupBy("word").count().toPandas().set_index("word")["count"]
    total = int(exact.sum())
    c20 = sorted(exact.values, reverse=True)[19]
    got = approx.heavy_hitters(words.repartition(4), 20).toPandas()
    assert len(got) == 20
    assert all(abs(exact[w] - est) <= 0.001 * total for w, est in zip(got.word, got.estimated_count))
    assert {w for w, c in exact.items() if c > c20 + 0.002 * total} <= set(got.word)
    assert all(exact[w] >= c20 - 0.002 * total for w in got.word)


def test_column_profile_matches_pandas(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.column: r for r in monitoring.catalog_data_quality(spark, data_dir).collect()}
    raw = pd.read_parquet(os.path.join(data_dir, "listings.parquet")).drop_duplicates("row_id")
    assert list(got) == list(raw.columns) or set(got) == set(raw.columns)
    for col in raw.columns:
        s = raw[col].dropna()
        r = got[col]
        assert r.non_null == len(s), col
        assert r.distinct_values == s.nunique(), col
        if raw[col].dtype == object:
            lengths = s.map(len)
            assert (r.min_length, r.max_length) == (lengths.min(), lengths.max()), col
        else:
            assert r.min_length is None and r.max_length is None
