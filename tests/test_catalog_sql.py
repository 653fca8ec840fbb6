"""Each catalog job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalog, catalog_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("clean_catalog", catalog_sql.CLEAN_CATALOG_SQL),
    ("fill_missing_labels", catalog_sql.FILL_MISSING_LABELS_SQL),
    ("parse_votes", catalog_sql.PARSE_VOTES_SQL),
    ("classify_type", catalog_sql.CLASSIFY_TYPE_SQL),
    ("extract_year", catalog_sql.EXTRACT_YEAR_SQL),
    ("explode_genres", catalog_sql.EXPLODE_GENRES_SQL),
    ("unique_movies_per_genre", catalog_sql.UNIQUE_MOVIES_PER_GENRE_SQL),
    ("top_rated_by_genre", catalog_sql.TOP_RATED_BY_GENRE_SQL),
    ("deduplicate_works", catalog_sql.DEDUPLICATE_WORKS_SQL),
    ("hidden_gems", catalog_sql.HIDDEN_GEMS_SQL),
    ("genre_diversity", catalog_sql.GENRE_DIVERSITY_SQL),
    ("certification_ratings", catalog_sql.CERTIFICATION_RATINGS_SQL),
    ("type_summary", catalog_sql.TYPE_SUMMARY_SQL),
    ("type_trends", catalog_sql.TYPE_TRENDS_SQL),
    ("title_tokens", catalog_sql.TITLE_TOKENS_SQL),
    ("title_content_words", catalog_sql.TITLE_CONTENT_WORDS_SQL),
    ("title_word_frequency", catalog_sql.TITLE_WORD_FREQUENCY_SQL),
    ("explode_cast", catalog_sql.EXPLODE_CAST_SQL),
    ("distinct_credits", catalog_sql.DISTINCT_CREDITS_SQL),
    ("cooccurrence_pairs", catalog_sql.COOCCURRENCE_PAIRS_SQL),
    ("actor_collaborations", catalog_sql.ACTOR_COLLABORATIONS_SQL),
    ("certificate_type_crosstab", catalog_sql.CERTIFICATE_TYPE_CROSSTAB_SQL),
    ("genre_counts", catalog_sql.GENRE_COUNTS_SQL),
    ("decade_summary", catalog_sql.DECADE_SUMMARY_SQL),
    ("series_summary", catalog_sql.SERIES_SUMMARY_SQL),
    ("multi_listing_works", catalog_sql.MULTI_LISTING_WORKS_SQL),
    ("rating_histogram", catalog_sql.RATING_HISTOGRAM_SQL),
    ("most_voted_works", catalog_sql.MOST_VOTED_WORKS_SQL),
    ("rating_percentiles_by_genre", catalog_sql.RATING_PERCENTILES_BY_GENRE_SQL),
    ("cross_type_titles", catalog_sql.CROSS_TYPE_TITLES_SQL),
    ("certificate_spellings", catalog_sql.CERTIFICATE_SPELLINGS_SQL),
    ("genre_rating_drift", catalog_sql.GENRE_RATING_DRIFT_SQL),
    ("actor_first_credit", catalog_sql.ACTOR_FIRST_CREDIT_SQL),
    ("genre_cooccurrence", catalog_sql.GENRE_COOCCURRENCE_SQL),
    ("genre_type_rollup", catalog_sql.GENRE_TYPE_ROLLUP_SQL),
    ("genre_year_trends", catalog_sql.GENRE_YEAR_TRENDS_SQL),
    ("director_star_teams", catalog_sql.DIRECTOR_STAR_TEAMS_SQL),
    ("actor_profile", catalog_sql.ACTOR_PROFILE_SQL),
    ("top_actors_by_genre", catalog_sql.TOP_ACTORS_BY_GENRE_SQL),
    ("top_collaborators_per_actor", catalog_sql.TOP_COLLABORATORS_PER_ACTOR_SQL),
    ("actor_degree", catalog_sql.ACTOR_DEGREE_SQL),
    ("description_word_frequency", catalog_sql.DESCRIPTION_WORD_FREQUENCY_SQL),
    ("top_words_by_genre", catalog_sql.TOP_WORDS_BY_GENRE_SQL),
    ("hidden_gems_by_genre", catalog_sql.HIDDEN_GEMS_BY_GENRE_SQL),
    ("genre_spellings", catalog_sql.GENRE_SPELLINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_frame(data_dir, sql)
    got = getattr(catalog, name)(spark, data_dir)
    assert_same_rows(got, expected)
