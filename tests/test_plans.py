"""Physical plans: scans read only needed columns, hot keys are limited before shuffles,
and no job evaluates Python per row or builds a Cartesian product."""

from __future__ import annotations

import os
import re

import pytest

from marquee.operators import learn, words
from marquee.operators.cast import collaboration_pairs
from marquee.operators.cleaning import clean_catalog
from marquee.operators.similar import similar_movies
from marquee.plans import catalog, monitoring
from tests.fixtures import RAW_SCHEMA, SMALL, listing, raw_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    jvm = df.sparkSession._jvm
    text = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


@pytest.mark.parametrize(
    "job,columns",
    [
        (catalog.title_word_frequency, {"row_id", "title"}),
        (catalog.actor_collaborations, {"title", "stars"}),
        (catalog.classify_type, {"row_id", "year", "certificate"}),
        (catalog.certification_ratings,
         {"row_id", "title", "year", "certificate", "duration", "genre", "rating", "votes"}),
    ],
)
def test_scans_read_only_needed_columns(spark, data_root, job, columns):
    schemas = _read_schemas(job(spark, os.path.join(data_root, "sf0.01")))
    assert schemas
    for s in schemas:
        got = set(re.findall(r"([a-z_]+):", s))
        assert got == columns, s


@pytest.mark.parametrize(
    "job",
    [catalog.top_rated_by_genre, catalog.hidden_gems_by_genre, catalog.top_actors_by_genre,
     catalog.deduplicate_works, catalog.unique_movies_per_genre],
)
def test_windows_are_limited_before_the_shuffle(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [catalog.clean_listings, catalog.top_rated_by_genre, catalog.actor_collaborations,
     catalog.genre_cooccurrence, catalog.type_trends, catalog.actor_profile,
     monitoring.rating_change_events, monitoring.work_rating_history, monitoring.latest_work_scores],
)
def test_no_python_rows_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_copies_merge_with_a_hash_aggregate(spark, data_root):
    plan = _plan(catalog.clean_listings(spark, os.path.join(data_root, "sf0.01"), None))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_works_are_ranked_with_one_shuffle(spark, data_root):
    plan = _plan(catalog.deduplicate_works(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_description_words_shuffle_only_counts(spark):
    listings = spark.createDataFrame([(1, "Rain, rain and ice"), (2, "ice"), (3, None)], "row_id long, description string")
    counts = words.description_word_frequency(listings)
    assert _plan(counts).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in counts.collect()] == [("ice", 2, 2), ("rain", 2, 1)]


def test_pairs_of_actors_are_dealt_before_they_are_counted(spark):
    rows = [(1, "M", "['Ann Lee', 'Bo Diaz']"), (2, "N", "['Ann Lee', 'Bo Diaz']")]
    pairs = collaboration_pairs(spark.createDataFrame(rows, "row_id long, title string, stars string"))
    dealt = re.findall(r"hashpartitioning\(Actor1#\d+, Actor2#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(pairs))
    assert dealt and {*dealt} == {spark.conf.get("spark.sql.shuffle.partitions")}
    assert [tuple(r) for r in pairs.collect()] == [("Ann Lee", "Bo Diaz", 2)]


def test_pairs_of_movies_are_shuffled_by_one_of_them_only(spark):
    plan = _plan(similar_movies(clean_catalog(spark.createDataFrame(raw_rows(SMALL), RAW_SCHEMA))))
    assert "hashpartitioning(row_id#" in plan
    assert not re.search(r"hashpartitioning\((row_id#\w+, other#|other#\w+, row_id#)", plan)


def test_training_rows_are_dealt_by_number(spark, monkeypatch):
    class Fitted(Exception):
        pass

    def fit(self, rows):
        raise Fitted(rows.count(), rows.rdd.getNumPartitions())

    monkeypatch.setattr(learn.Pipeline, "fit", fit)
    monkeypatch.setattr(learn, "ROWS_PER_TASK", 20)
    with pytest.raises(Fitted) as seen:
        rows = raw_rows([listing(i) for i in range(100)])
        learn.predict_rating(clean_catalog(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert seen.value.args == (90, 5)
