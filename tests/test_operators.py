"""Operators on small made-up catalogs, with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from marquee.operators import cast, cleaning, genres, ranking, reports, words
from tests.fixtures import RAW_SCHEMA, SMALL, listing, raw_rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(raw_rows(SMALL), RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_catalog(raw)


def by_id(df, col):
    return {r.row_id: r[col] for r in df.collect()}


def test_fill_parse_classify_extract(clean):
    rows = {r.row_id: r for r in clean.collect()}
    assert [rows[i].certificate for i in (3, 6, 7)] == ["Unknown"] * 3
    assert [rows[i].duration for i in (2, 6, 7)] == ["Unknown"] * 3
    assert rows[6].genre == "Unknown"
    assert [rows[i].votes for i in range(1, 9)] == [9999, 50, 1200, 300, 10, 10000, None, None]
    assert {i for i in rows if rows[i].type == "TV Show"} == {3, 4}
    assert [rows[i].year for i in range(1, 9)] == [2001, 2001, 2015, 2020, 2010, None, None, 2001]
    assert clean.columns == list(cleaning.CLEAN_COLUMNS)


@pytest.mark.parametrize(
    "text,want",
    [("1,2,3", 123), ("007", 7), ("-5", None), ("+5", None), ("5.7", None), (" 12", None),
     ("99,999,999,999", None), ("2147483647", 2147483647), ("2147483648", None), ("", None),
     ("12\n", None), ("１２", None), (None, None)],
)
def test_vote_parsing_edges(spark, text, want):
    df = spark.createDataFrame([(1, text)], "row_id bigint, votes string")
    assert by_id(cleaning.parse_votes(df), "votes")[1] == want


@pytest.mark.parametrize(
    "year,cert,kind",
    [(None, "TV-14", "TV Show"), ("(2020)", "tv-ma", "Movie"), ("(2010-2011)", None, "Movie"),
     ("(2015– )", None, "TV Show"), (None, None, "Movie"), ("(2020)", "TV", "TV Show")],
)
def test_type_edges(spark, year, cert, kind):
    df = spark.createDataFrame([(1, year, cert)], "row_id bigint, year string, certificate string")
    assert by_id(cleaning.classify_type(df), "type")[1] == kind


@pytest.mark.parametrize(
    "year,want",
    [("(Part 2) (2019)", 2), ("(II)", None), ("(2015–2019)", 2015), ("(I) (2020)", 2020),
     ("(99999999999)", None), (None, None)],
)
def test_year_edges(spark, year, want):
    df = spark.createDataFrame([(1, year)], "row_id bigint, year string")
    assert by_id(cleaning.extract_year(df), "year")[1] == want


def test_labels_keep_empty_strings(spark):
    df = spark.createDataFrame([(1, "", "  ", "Unknown")], "row_id bigint, certificate string, duration string, genre string")
    r = cleaning.fill_missing(df).first()
    assert (r.certificate, r.duration, r.genre) == ("", "  ", "Unknown")


def test_explode_genres(clean, spark):
    g = genres.explode_genres(clean).collect()
    assert sorted((r.row_id, r.genre) for r in g) == sorted(
        [(1, "Drama"), (2, "Drama"), (3, "Drama"), (8, "Drama"), (1, "Action"), (4, "Action"), (5, "Action")]
    )
    odd = spark.createDataFrame([(1, "A, B ,C,", 5.0)], "row_id bigint, genre string, rating double")
    assert [(r.pos, r.genre) for r in genres.explode_genres(odd).orderBy("pos").collect()] == [
        (0, "A"), (1, "B "), (2, "C"), (3, "")
    ]


def test_cast_credits_and_pairs(raw, spark):
    credits = cast.explode_cast(raw)
    assert credits.count() == 10
    distinct = cast.distinct_credits(credits).collect()
    assert len(distinct) == 9
    names = {r.actor for r in distinct}
    assert "Di Rector" in names and "Pat ONeil" in names and "Starla Fox" not in names
    pairs = cast.cooccurrence_pairs(credits.select("title", "actor").distinct())
    assert pairs.count() == 6
    collab = {(r.Actor1, r.Actor2): r.collaboration_count for r in cast.actor_collaborations(raw).collect()}
    assert collab == {
        ("Ann Lee", "Bo Diaz"): 2, ("Ann Lee", "Cy Ng"): 1, ("Bo Diaz", "Cy Ng"): 1,
        ("Bo Diaz", "Di Rector"): 1, ("Cy Ng", "Pat ONeil"): 1,
    }
    jr = spark.createDataFrame([(1, "X", "['Lee, Jr.']")], "row_id bigint, title string, stars string")
    assert [r.actor for r in cast.explode_cast(jr).orderBy("pos").collect()] == ["Lee", "Jr."]


def test_pairs_skip_null_titles_and_single_casts(spark):
    credits = spark.createDataFrame(
        [(None, "a"), (None, "b"), ("solo", "c")], "title string, actor string"
    )
    assert cast.cooccurrence_pairs(credits).count() == 0


def test_salted_pairs_equal_plain_pairs(spark):
    # made-up credits: one large title, several small ones and a null title
    rows = [("big", f"actor {i:03d}") for i in range(57)] + [
        ("small", "x"), ("small", "y"), ("small", "z"), (None, "p"), (None, "q")
    ]
    credits = spark.createDataFrame(rows, "title string, actor string")
    salted = {tuple(r) for r in cast.cooccurrence_pairs(credits, bucket_size=5).collect()}
    plain = {tuple(r) for r in cast.cooccurrence_pairs(credits, bucket_size=1000).collect()}
    assert salted == plain
    assert len(plain) == 57 * 56 // 2 + 3
    broadcast_off = {
        tuple(r) for r in cast.cooccurrence_pairs(credits, bucket_size=5).collect()
    }
    assert broadcast_off == plain


def test_words(raw):
    tokens = words.tokenize(raw)
    assert tokens.count() == 16
    assert words.content_words(raw).count() == 14
    top = [(r.word, r.word_frequency) for r in words.word_frequency(raw, n=20).collect()]
    assert top[:3] == [("road", 4), ("night", 3), ("long", 2)]
    assert sorted(w for w, c in top[3:]) == ["caf", "love", "scifi", "shift", "untitled"]


def test_word_ties_at_the_cut(spark):
    rows = [(i, w) for i, w in enumerate(["bee", "ant", "cat", "ant", "bee", "cat", "dog"])]
    df = spark.createDataFrame(rows, "row_id bigint, title string")
    got = [r.word for r in words.word_frequency(df, n=2).collect()]
    assert got == ["ant", "bee"]


def test_rankings(clean):
    g = genres.explode_genres(clean)
    movies = ranking.unique_movies_per_genre(g)
    assert sorted((r.genre, r.row_id) for r in movies.collect()) == [
        ("Action", 1), ("Action", 5), ("Drama", 1), ("Drama", 8)
    ]
    top = [(r.genre, r.rank, r.title) for r in ranking.top_rated_by_genre(movies).collect()]
    assert top == [("Action", 1, "The Long Road"), ("Action", 2, "Café 24"),
                   ("Drama", 1, "The Long Road"), ("Drama", 2, "Sci-Fi Night")]
    works = ranking.deduplicate_works(clean)
    assert sorted(r.row_id for r in works.collect()) == [1, 3, 4, 5, 6]


def test_ties_break_on_row_id_whatever_the_partitioning(spark):
    rows = [listing(i, title="Same", rating=7.0, votes="10") for i in (9, 4, 7)]
    df = cleaning.clean_catalog(spark.createDataFrame(rows, RAW_SCHEMA.split(", scraped_at")[0]))
    for parts in (1, 3, 7):
        got = ranking.deduplicate_works(df.repartition(parts)).collect()
        assert [r.row_id for r in got] == [4]


def test_top_ten_with_ties_at_the_cut(spark):
    rows = [listing(i, title=f"M{i:02d}", rating=9.0 if i < 10 else 5.0, votes="10") for i in range(12)]
    df = cleaning.clean_catalog(spark.createDataFrame(rows, RAW_SCHEMA.split(", scraped_at")[0]))
    top = ranking.top_rated_by_genre(ranking.unique_movies_per_genre(genres.explode_genres(df)))
    got = top.collect()
    assert len(got) == 10 and [r.rank for r in got] == list(range(1, 11))


def test_reports(clean):
    gems = reports.hidden_gems(clean).collect()
    assert [r.row_id for r in gems] == [1]
    certs = {r.certificate: (r.movies_certificate_count, r.certificate_avg_rating)
             for r in reports.certification_ratings(clean).collect()}
    assert certs == {"PG": (2, 8.25), "R": (2, 7.75), "TV-MA": (1, 6.0)}
    works = ranking.deduplicate_works(clean)
    summary = {r.type: r for r in reports.type_summary(works).collect()}
    m = summary["Movie"]
    assert (m["count"], m.total_votes, m.min_rating, m.max_rating) == (3, 20009, 8.0, 8.5)
    assert math.isclose(m.avg_rating, 8.2) and math.isclose(m.stddev_rating, 0.264575, rel_tol=1e-5)
    assert math.isclose(m.avg_votes, 20009 / 3)
    t = summary["TV Show"]
    assert (t["count"], t.total_votes) == (2, 1500)
    assert math.isclose(t.stddev_rating, 2.1213203, rel_tol=1e-6)
    trends = sorted((r.type, r.year, r["count"]) for r in reports.type_trends(works).collect())
    assert trends == [("Movie", 2001, 1), ("Movie", 2010, 1), ("TV Show", 2015, 1), ("TV Show", 2020, 1)]


def test_genre_diversity(clean, spark):
    movies = ranking.unique_movies_per_genre(genres.explode_genres(clean))
    assert reports.genre_diversity(movies).count() == 0
    rows = {r.genre: r for r in reports.genre_diversity(movies, min_count=1).collect()}
    a = rows["Action"]
    assert (a.movie_count, a.avg_rating, a.min_rating, a.max_rating, a.rating_range) == (2, 8.25, 8.0, 8.5, 0.5)
    assert math.isclose(a.rating_stddev, 0.3535534, rel_tol=1e-6)
    assert rows["Drama"].rating_stddev == 0.0
    # exactly five movies is left out, six is kept
    five = [listing(i, title=f"F{i}", genre="Five", rating=5.0 + i / 10) for i in range(5)]
    six = [listing(10 + i, title=f"S{i}", genre="Six", rating=5.0 + i / 10) for i in range(6)]
    df = cleaning.clean_catalog(spark.createDataFrame(five + six, RAW_SCHEMA.split(", scraped_at")[0]))
    kept = [r.genre for r in reports.genre_diversity(ranking.unique_movies_per_genre(genres.explode_genres(df))).collect()]
    assert kept == ["Six"]


def test_single_work_and_large_vote_sums(spark):
    rows = [listing(1, title="A", votes="2,000,000,000"), listing(2, title="B", votes="2,000,000,000"),
            listing(3, title="C", certificate="TV-14", votes="5")]
    df = cleaning.clean_catalog(spark.createDataFrame(rows, RAW_SCHEMA.split(", scraped_at")[0]))
    s = {r.type: r for r in reports.type_summary(ranking.deduplicate_works(df)).collect()}
    assert s["Movie"].total_votes == 4_000_000_000
    assert s["TV Show"].stddev_rating is None


def test_empty_input_keeps_schema(spark):
    empty = cleaning.clean_catalog(spark.createDataFrame([], RAW_SCHEMA))
    top = ranking.top_rated_by_genre(ranking.unique_movies_per_genre(genres.explode_genres(empty)))
    assert top.count() == 0 and top.columns == ["genre", "rank", "title", "rating", "votes", "year"]
    assert reports.type_summary(ranking.deduplicate_works(empty)).count() == 0
    assert cast.actor_collaborations(empty).count() == 0


def test_plans_have_no_python_and_no_cartesian(clean):
    movies = ranking.unique_movies_per_genre(genres.explode_genres(clean))
    for df in (ranking.top_rated_by_genre(movies), reports.genre_diversity(movies),
               words.word_frequency(clean), reports.type_trends(ranking.deduplicate_works(clean))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_per_group_limit_runs_before_the_shuffle(clean):
    movies = ranking.unique_movies_per_genre(genres.explode_genres(clean))
    plan = ranking.top_rated_by_genre(movies)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    top = words.word_frequency(clean)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_cleaning_is_the_same_with_ansi_on_and_off(spark, data_root):
    import os

    from marquee.plans import catalog

    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for flag in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", flag)
            results.append(sorted(map(tuple, catalog.clean_catalog(spark, data_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from marquee.plans import catalog

    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                sorted(map(tuple, catalog.type_summary(spark, data_dir).collect())),
                sorted(map(tuple, catalog.genre_diversity(spark, data_dir).collect())),
                sorted(map(tuple, catalog.top_rated_by_genre(spark, data_dir).collect()), key=str),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_correlation_of_constant_ratings_is_null(spark):
    from marquee.operators.reports import rating_votes_correlation

    works = spark.createDataFrame(
        [("Movie", 7.0, 10), ("Movie", 7.0, 20), ("TV Show", 6.0, 10), ("TV Show", 8.0, 1000)],
        "type string, rating double, votes int",
    )
    got = {r.type: r.correlation for r in rating_votes_correlation(works).collect()}
    assert got["Movie"] is None
    assert abs(got["TV Show"] - 1) < 1e-12


def test_deviation_of_very_large_groups(spark):
    from pyspark.sql import functions as F

    from marquee.functions.stats import exact_stddev

    # Ratings of 9.0 and 10.0 in equal numbers deviate by one half.
    rows = spark.range(60_000_000).select((F.col("id") % 2 + 9.0).alias("rating"))
    assert abs(rows.agg(exact_stddev("rating")).first()[0] - 0.5) < 1e-6
