"""Jobs with no reference SQL, checked against brute force or held-out quality on real tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import learn
from marquee.plans import catalog, learning
from marquee.sources.tables import read_listings
from tests import graph_brute


@pytest.fixture(scope="module")
def small_graph(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pairs = [
        (r.Actor1, r.Actor2, r.collaboration_count)
        for r in catalog.actor_collaborations(spark, data_dir).collect()
    ]
    return data_dir, graph_brute.adjacency(pairs)


def test_rating_model_beats_the_mean(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = learning.predict_rating(spark, data_dir).toPandas()
    clean = catalog.clean_catalog(spark, data_dir).filter(F.col("rating").isNotNull())
    held = clean.filter(learn.is_holdout()).count()
    train_mean = clean.filter(~learn.is_holdout()).agg(F.avg("rating")).first()[0]
    assert len(got) == held and got.row_id.is_unique
    assert got.predicted_rating.between(1.0, 10.0).all()
    rmse = math.sqrt(((got.rating - got.predicted_rating) ** 2).mean())
    base = math.sqrt(((got.rating - train_mean) ** 2).mean())
    assert rmse <= 0.9 * base


def test_genre_guesses_are_mostly_right(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = learning.predict_genres_from_description(spark, data_dir)
    labels = learn.genre_labels(read_listings(spark, data_dir)).filter(learn.is_holdout())
    joined = labels.join(got, "row_id", "left").select(
        F.coalesce(F.array_contains("labels", F.col("predicted_genre")), F.lit(False)).alias("ok")
    )
    assert got.count() == labels.count()
    assert joined.agg(F.avg(F.col("ok").cast("double"))).first()[0] >= 0.7


def test_rating_votes_correlation_matches_numpy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    works = catalog.deduplicate_works(spark, data_dir).toPandas()
    got = {r.type: (r.works, r.correlation) for r in catalog.rating_votes_correlation(spark, data_dir).collect()}
    for kind, grp in works.groupby("type"):
        r = np.corrcoef(grp.rating, np.log1p(grp.votes.astype(float)))[0, 1]
        assert got[kind][0] == len(grp)
        assert math.isclose(got[kind][1], r, rel_tol=1e-9)
