"""Reference SQL (DuckDB dialect) for the catalog jobs, used by the tests.

Each constant states what one job of ``marquee.plans.catalog`` returns, over
the raw tables registered as views under their own names (``listings``). The
tests run them in DuckDB and compare row for row with the Spark jobs.

Means and deviations are written the same exact way as in
``marquee.functions.stats`` (integer sums in tenths, one final division), so
both engines give the same doubles.
"""

# Distinct listings typed and cleaned; shared by every statement below.
CLEAN_CTE = r"""
distinct_listings AS (SELECT DISTINCT * FROM listings),
clean AS (
  SELECT
    row_id,
    title,
    TRY_CAST(NULLIF(regexp_extract(year, '([0-9]+)', 1), '') AS INTEGER) AS year,
    coalesce(certificate, 'Unknown') AS certificate,
    coalesce(duration, 'Unknown') AS duration,
    coalesce(genre, 'Unknown') AS genre,
    rating,
    description,
    stars,
    CASE WHEN regexp_full_match(replace(votes, ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(votes, ',', '') AS INTEGER) END AS votes,
    CASE WHEN contains(year, '–') OR starts_with(coalesce(certificate, 'Unknown'), 'TV')
         THEN 'TV Show' ELSE 'Movie' END AS type,
    scraped_at,
    loaded_at,
    batch_id
  FROM distinct_listings
)"""

GENRES_CTE = r"""
genre_split AS (
  SELECT row_id, title, type, rating, votes, year,
         regexp_split_to_array(genre, ',[ \t\n\v\f\r]*') AS parts
  FROM clean WHERE rating IS NOT NULL
),
genres AS (
  SELECT * FROM (
    SELECT row_id, title, type, rating, votes, year,
           CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
           unnest(parts) AS genre
    FROM genre_split
  ) WHERE genre <> 'Unknown'
)"""

UNIQUE_MOVIES_CTE = r"""
unique_movies AS (
  SELECT genre, title, row_id, rating, votes, year FROM genres
  WHERE type = 'Movie'
  QUALIFY row_number() OVER (
    PARTITION BY genre, title
    ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST, row_id ASC) = 1
)"""

WORKS_CTE = r"""
works AS (
  SELECT * FROM clean
  WHERE rating IS NOT NULL AND votes IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY title, type, year
    ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST, row_id ASC) = 1
)"""

CAST_CTE = r"""
cast_split AS (
  SELECT row_id, title,
         string_split(regexp_replace(stars, '[\[\]''"]', '', 'g'), ',') AS parts
  FROM distinct_listings WHERE stars IS NOT NULL
),
credits AS (
  SELECT row_id, pos, title, actor FROM (
    SELECT row_id, title,
           CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
           trim(unnest(parts), ' ') AS actor
    FROM cast_split
  ) WHERE actor <> '' AND NOT contains(actor, '|') AND NOT starts_with(actor, 'Star')
)"""

WORDS_CTE = r"""
word_split AS (
  SELECT row_id, regexp_split_to_array(lower(title), '[ \t\n\v\f\r]+') AS parts
  FROM distinct_listings WHERE title IS NOT NULL
),
tokens AS (
  SELECT row_id, pos, word FROM (
    SELECT row_id,
           CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos,
           regexp_replace(unnest(parts), '[^a-z]', '', 'g') AS word
    FROM word_split
  ) WHERE word <> ''
),
content_words AS (
  SELECT * FROM tokens
  WHERE word NOT IN ('the', 'a', 'an', 'and', 'or', 'in', 'on', 'at', 'to', 'for',
                     'with', 'is', 'of', 'it')
)"""


def _mean(col: str) -> str:
    return (
        f"CAST(sum(CAST(round({col} * 10) AS BIGINT)) AS DOUBLE)"
        f" / CAST(count({col}) * 10 AS DOUBLE)"
    )


def _stddev(col: str) -> str:
    x = f"CAST(round({col} * 10) AS BIGINT)"
    return (
        f"CASE WHEN count({col}) > 1 THEN sqrt("
        f"CAST(count({col}) * sum({x} * {x}) - sum({x}) * sum({x}) AS DOUBLE)"
        f" / (CAST(count({col}) * (count({col}) - 1) AS DOUBLE) * CAST(100 AS DOUBLE))) END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_CATALOG_SQL = _with(CLEAN_CTE) + "\nSELECT * FROM clean"

FILL_MISSING_LABELS_SQL = _with(CLEAN_CTE) + "\nSELECT row_id, certificate, duration, genre FROM clean"

PARSE_VOTES_SQL = (
    _with(CLEAN_CTE)
    + "\nSELECT c.row_id, d.votes AS votes_raw, c.votes FROM clean c"
    + " JOIN distinct_listings d USING (row_id)"
)

CLASSIFY_TYPE_SQL = _with(CLEAN_CTE) + "\nSELECT row_id, type FROM clean"

EXTRACT_YEAR_SQL = (
    _with(CLEAN_CTE)
    + "\nSELECT c.row_id, d.year AS year_raw, c.year FROM clean c"
    + " JOIN distinct_listings d USING (row_id)"
)

EXPLODE_GENRES_SQL = (
    _with(CLEAN_CTE, GENRES_CTE) + "\nSELECT row_id, pos, genre, title, type, rating FROM genres"
)

UNIQUE_MOVIES_PER_GENRE_SQL = (
    _with(CLEAN_CTE, GENRES_CTE, UNIQUE_MOVIES_CTE) + "\nSELECT * FROM unique_movies"
)

TOP_RATED_BY_GENRE_SQL = _with(CLEAN_CTE, GENRES_CTE, UNIQUE_MOVIES_CTE) + r"""
SELECT genre, CAST(rank AS INTEGER) AS rank, title, rating, votes, year FROM (
  SELECT *, row_number() OVER (
    PARTITION BY genre
    ORDER BY rating DESC NULLS LAST, votes DESC NULLS LAST, title ASC NULLS LAST) AS rank
  FROM unique_movies
) WHERE rank <= 10
ORDER BY genre, rank"""

DEDUPLICATE_WORKS_SQL = _with(CLEAN_CTE, WORKS_CTE) + "\nSELECT * FROM works"

HIDDEN_GEMS_SQL = _with(CLEAN_CTE) + r"""
SELECT * FROM clean
WHERE type = 'Movie' AND rating > 8.0 AND votes < 10000
ORDER BY rating DESC, votes DESC, row_id"""

GENRE_DIVERSITY_SQL = _with(CLEAN_CTE, GENRES_CTE, UNIQUE_MOVIES_CTE) + f"""
SELECT genre, count(*) AS movie_count, {_mean('rating')} AS avg_rating,
       {_stddev('rating')} AS rating_stddev,
       min(rating) AS min_rating, max(rating) AS max_rating,
       max(rating) - min(rating) AS rating_range
FROM unique_movies GROUP BY genre HAVING count(*) > 5
ORDER BY rating_stddev DESC NULLS LAST, genre"""

CERTIFICATION_RATINGS_SQL = _with(CLEAN_CTE) + f"""
SELECT certificate, count(*) AS movies_certificate_count,
       {_mean('rating')} AS certificate_avg_rating
FROM clean WHERE rating IS NOT NULL AND certificate <> 'Unknown'
GROUP BY certificate ORDER BY certificate_avg_rating DESC, certificate"""

_VOTE_MEAN = "CAST(sum(CAST(votes AS BIGINT)) AS DOUBLE) / CAST(count(votes) AS DOUBLE)"

TYPE_SUMMARY_SQL = _with(CLEAN_CTE, WORKS_CTE) + f"""
SELECT type, count(*) AS count, {_mean('rating')} AS avg_rating,
       {_stddev('rating')} AS stddev_rating,
       {_VOTE_MEAN} AS avg_votes,
       CAST(sum(votes) AS BIGINT) AS total_votes,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM works GROUP BY type ORDER BY type"""

TYPE_TRENDS_SQL = _with(CLEAN_CTE, WORKS_CTE) + f"""
SELECT type, year, count(*) AS count, {_mean('rating')} AS avg_rating,
       {_VOTE_MEAN} AS avg_votes, CAST(sum(votes) AS BIGINT) AS total_votes
FROM works WHERE year IS NOT NULL GROUP BY type, year ORDER BY year, type"""

TITLE_TOKENS_SQL = _with(CLEAN_CTE, WORDS_CTE) + "\nSELECT row_id, pos, word FROM tokens"

TITLE_CONTENT_WORDS_SQL = _with(CLEAN_CTE, WORDS_CTE) + "\nSELECT row_id, pos, word FROM content_words"

TITLE_WORD_FREQUENCY_SQL = _with(CLEAN_CTE, WORDS_CTE) + r"""
SELECT word, count(*) AS word_frequency FROM content_words
GROUP BY word ORDER BY word_frequency DESC, word ASC LIMIT 20"""

EXPLODE_CAST_SQL = _with(CLEAN_CTE, CAST_CTE) + "\nSELECT row_id, pos, title, actor FROM credits"

DISTINCT_CREDITS_SQL = _with(CLEAN_CTE, CAST_CTE) + r"""
SELECT title, actor, count(DISTINCT row_id) AS listings FROM credits GROUP BY title, actor"""

_PAIRS = r"""
pairs AS (
  SELECT a.title, a.actor AS Actor1, b.actor AS Actor2
  FROM (SELECT DISTINCT title, actor FROM credits WHERE title IS NOT NULL) a
  JOIN (SELECT DISTINCT title, actor FROM credits WHERE title IS NOT NULL) b
    ON a.title = b.title AND a.actor < b.actor
)"""

COOCCURRENCE_PAIRS_SQL = _with(CLEAN_CTE, CAST_CTE, _PAIRS) + "\nSELECT title, Actor1, Actor2 FROM pairs"

ACTOR_COLLABORATIONS_SQL = _with(CLEAN_CTE, CAST_CTE, _PAIRS) + r"""
SELECT Actor1, Actor2, count(*) AS collaboration_count FROM pairs
GROUP BY Actor1, Actor2 ORDER BY collaboration_count DESC, Actor1, Actor2"""

CERTIFICATE_TYPE_CROSSTAB_SQL = _with(CLEAN_CTE) + f"""
SELECT certificate, type, count(*) AS listings, count(rating) AS rated,
       CASE WHEN count(rating) > 0 THEN {_mean('rating')} END AS avg_rating
FROM clean GROUP BY certificate, type"""

GENRE_COUNTS_SQL = _with(CLEAN_CTE, GENRES_CTE) + f"""
SELECT genre, type, count(*) AS listings, {_mean('rating')} AS avg_rating
FROM genres GROUP BY genre, type"""

DECADE_SUMMARY_SQL = _with(CLEAN_CTE, WORKS_CTE) + f"""
SELECT type, CAST(year - (year % 10) AS INTEGER) AS decade, count(*) AS works,
       {_mean('rating')} AS avg_rating, CAST(sum(votes) AS BIGINT) AS total_votes,
       max(rating) AS max_rating
FROM works WHERE year IS NOT NULL GROUP BY 1, 2"""

SERIES_SUMMARY_SQL = _with(CLEAN_CTE) + f"""
SELECT title, count(*) AS listings, count(rating) AS rated_listings,
       CASE WHEN count(rating) > 0 THEN {_mean('rating')} END AS avg_rating,
       min(year) AS first_year, max(year) AS last_year, max(votes) AS max_votes
FROM clean WHERE type = 'TV Show' AND title IS NOT NULL GROUP BY title"""

MULTI_LISTING_WORKS_SQL = _with(CLEAN_CTE) + r"""
SELECT title, type, year, count(*) AS listings, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(votes) AS min_votes, max(votes) AS max_votes
FROM clean GROUP BY title, type, year HAVING count(*) > 1"""

RATING_HISTOGRAM_SQL = _with(CLEAN_CTE) + r"""
SELECT type, rating, listings,
       CAST(listings AS DOUBLE) / CAST(sum(listings) OVER (PARTITION BY type) AS DOUBLE) AS share
FROM (SELECT type, rating, count(*) AS listings FROM clean
      WHERE rating IS NOT NULL GROUP BY type, rating)"""

MOST_VOTED_WORKS_SQL = _with(CLEAN_CTE, WORKS_CTE) + r"""
SELECT CAST(row_number() OVER (ORDER BY votes DESC, rating DESC, row_id) AS INTEGER) AS rank,
       row_id, title, type, year, rating, votes
FROM works ORDER BY votes DESC, rating DESC, row_id LIMIT 100"""

RATING_PERCENTILES_BY_GENRE_SQL = _with(CLEAN_CTE, GENRES_CTE, UNIQUE_MOVIES_CTE) + r"""
SELECT genre, max(n) AS movies,
       min(CASE WHEN rn >= ceil(0.25 * n) THEN rating END) AS p25,
       min(CASE WHEN rn >= ceil(0.5 * n) THEN rating END) AS p50,
       min(CASE WHEN rn >= ceil(0.75 * n) THEN rating END) AS p75
FROM (SELECT genre, rating,
             row_number() OVER (PARTITION BY genre ORDER BY rating) AS rn,
             count(*) OVER (PARTITION BY genre) AS n
      FROM unique_movies)
GROUP BY genre"""

CROSS_TYPE_TITLES_SQL = _with(CLEAN_CTE) + f"""
SELECT title,
       count(*) FILTER (WHERE type = 'Movie') AS movie_listings,
       count(*) FILTER (WHERE type <> 'Movie') AS tv_listings,
       {_mean("CASE WHEN type = 'Movie' THEN rating END")} AS movie_avg_rating,
       {_mean("CASE WHEN type <> 'Movie' THEN rating END")} AS tv_avg_rating
FROM clean WHERE title IS NOT NULL GROUP BY title
HAVING count(*) FILTER (WHERE type = 'Movie') > 0 AND count(*) FILTER (WHERE type <> 'Movie') > 0"""

CERTIFICATE_SPELLINGS_SQL = _with(CLEAN_CTE) + r"""
, per_spelling AS (
  SELECT upper(trim(certificate, ' ')) AS normalized, certificate, count(*) AS n
  FROM clean WHERE certificate <> 'Unknown' GROUP BY 1, 2
)
SELECT normalized, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS listings,
       arg_min(certificate, (-n, certificate)) AS most_common
FROM per_spelling GROUP BY normalized"""

GENRE_RATING_DRIFT_SQL = _with(CLEAN_CTE, GENRES_CTE.replace(
    "SELECT row_id, title, type, rating, votes, year,\n         regexp_split",
    "SELECT row_id, title, type, rating, votes, year, scraped_at,\n         regexp_split").replace(
    "    SELECT row_id, title, type, rating, votes, year,\n           CAST(generate",
    "    SELECT row_id, title, type, rating, votes, year, scraped_at,\n           CAST(generate")) + f"""
SELECT genre, strftime(timezone('UTC', scraped_at), '%Y-%m') AS month, count(*) AS listings,
       {_mean('rating')} AS avg_rating
FROM genres GROUP BY 1, 2"""

ACTOR_FIRST_CREDIT_SQL = _with(CLEAN_CTE, WORKS_CTE) + r"""
, cast_split AS (
  SELECT row_id, title, year,
         string_split(regexp_replace(stars, '[\[\]''"]', '', 'g'), ',') AS parts
  FROM works WHERE stars IS NOT NULL AND year IS NOT NULL AND title IS NOT NULL
),
credits AS (
  SELECT * FROM (SELECT row_id, title, year, trim(unnest(parts), ' ') AS actor FROM cast_split)
  WHERE actor <> '' AND NOT contains(actor, '|') AND NOT starts_with(actor, 'Star')
)
SELECT actor, min(year) AS first_year, arg_min(title, (year, title)) AS first_title,
       count(DISTINCT row_id) AS works
FROM credits GROUP BY actor"""

_GENRE_SETS = r"""
, genre_sets AS (
  SELECT row_id, rating, list_distinct(list_filter(parts, lambda g: g <> 'Unknown')) AS gs
  FROM genre_split
),
genre_pairs AS (
  SELECT row_id, rating, g1 AS genre1, g2 AS genre2 FROM (
    SELECT row_id, rating, unnest(gs) AS g1, gs FROM genre_sets
  ), (SELECT unnest(gs) AS g2) WHERE g1 < g2
)"""

GENRE_COOCCURRENCE_SQL = _with(CLEAN_CTE, GENRES_CTE) + _GENRE_SETS + f"""
SELECT genre1, genre2, count(*) AS listings, {_mean('rating')} AS avg_rating
FROM genre_pairs GROUP BY genre1, genre2"""

GENRE_TYPE_ROLLUP_SQL = _with(CLEAN_CTE, GENRES_CTE) + f"""
SELECT 'genre_type' AS level, genre, type, count(*) AS listings, {_mean('rating')} AS avg_rating
FROM genres GROUP BY genre, type
UNION ALL
SELECT 'genre', genre, NULL, count(*), {_mean('rating')} FROM genres GROUP BY genre
UNION ALL
SELECT 'all', NULL, NULL, count(*), {_mean('rating')} FROM genres"""

GENRE_YEAR_TRENDS_SQL = _with(CLEAN_CTE, WORKS_CTE) + f"""
, work_genres AS (
  SELECT DISTINCT row_id, genre, type, year, rating FROM (
    SELECT row_id, type, year, rating,
           unnest(regexp_split_to_array(genre, ',[ \\t\\n\\v\\f\\r]*')) AS genre
    FROM works WHERE year IS NOT NULL
  ) WHERE genre <> 'Unknown'
)
SELECT genre, type, year, count(*) AS works, {_mean('rating')} AS avg_rating
FROM work_genres GROUP BY genre, type, year"""

DIRECTOR_STAR_TEAMS_SQL = _with(CLEAN_CTE, CAST_CTE) + f"""
, bars AS (
  SELECT row_id, min(pos) AS bar FROM (
    SELECT row_id, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS piece FROM cast_split
  ) WHERE contains(piece, '|') GROUP BY row_id
),
teams AS (
  SELECT DISTINCT row_id, d.actor AS director, s.actor AS star
  FROM bars JOIN credits d USING (row_id) JOIN credits s USING (row_id)
  WHERE d.pos < bar AND s.pos > bar AND d.actor <> s.actor
)
SELECT director, star, count(DISTINCT title) AS titles, count(*) AS listings, count(rating) AS rated_listings,
       CASE WHEN count(rating) > 0 THEN {_mean('rating')} END AS avg_rating
FROM teams JOIN clean USING (row_id) GROUP BY director, star"""

ACTOR_PROFILE_SQL = _with(CLEAN_CTE, CAST_CTE) + f"""
, actor_rows AS (
  SELECT DISTINCT c.row_id, c.actor, k.title, k.rating, k.year
  FROM credits c JOIN clean k USING (row_id)
)
SELECT actor, count(DISTINCT title) AS titles, count(*) AS listings,
       count(rating) AS rated_listings,
       CASE WHEN count(rating) > 0 THEN {_mean('rating')} END AS avg_rating,
       min(year) AS first_year, max(year) AS last_year
FROM actor_rows GROUP BY actor"""

TOP_ACTORS_BY_GENRE_SQL = _with(CLEAN_CTE, GENRES_CTE, CAST_CTE) + r"""
, per_actor AS (
  SELECT g.genre, c.actor, count(DISTINCT g.title) AS titles
  FROM genres g JOIN credits c USING (row_id)
  WHERE g.title IS NOT NULL GROUP BY g.genre, c.actor
)
SELECT genre, CAST(rank AS INTEGER) AS rank, actor, titles FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY titles DESC, actor ASC) AS rank
  FROM per_actor
) WHERE rank <= 10"""

_EDGES = r"""
, collab AS (
  SELECT Actor1, Actor2, count(*) AS w FROM pairs GROUP BY Actor1, Actor2
),
edges AS (
  SELECT Actor1 AS actor, Actor2 AS partner, w FROM collab
  UNION ALL SELECT Actor2, Actor1, w FROM collab
)"""

TOP_COLLABORATORS_PER_ACTOR_SQL = _with(CLEAN_CTE, CAST_CTE, _PAIRS) + _EDGES + r"""
SELECT actor, CAST(rank AS INTEGER) AS rank, partner, shared_titles FROM (
  SELECT actor, partner, w AS shared_titles,
         row_number() OVER (PARTITION BY actor ORDER BY w DESC, partner ASC) AS rank
  FROM edges
) WHERE rank <= 5"""

ACTOR_DEGREE_SQL = _with(CLEAN_CTE, CAST_CTE, _PAIRS) + _EDGES + r"""
SELECT actor, count(*) AS collaborators, CAST(sum(w) AS BIGINT) AS shared_titles_total
FROM edges GROUP BY actor"""

DESCRIPTION_WORD_FREQUENCY_SQL = _with(CLEAN_CTE) + r"""
, desc_split AS (
  SELECT row_id, regexp_split_to_array(lower(description), '[ \t\n\v\f\r]+') AS parts
  FROM distinct_listings WHERE description IS NOT NULL
),
desc_words AS (
  SELECT row_id, word FROM (
    SELECT row_id, regexp_replace(unnest(parts), '[^a-z]', '', 'g') AS word FROM desc_split
  ) WHERE word <> '' AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'in', 'on', 'at', 'to',
                                      'for', 'with', 'is', 'of', 'it')
)
SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS listings
FROM desc_words GROUP BY word ORDER BY occurrences DESC, word ASC LIMIT 100"""

TOP_WORDS_BY_GENRE_SQL = _with(CLEAN_CTE, GENRES_CTE, WORDS_CTE) + r"""
, per_word AS (
  SELECT g.genre, w.word, count(*) AS occurrences
  FROM genres g JOIN content_words w USING (row_id) GROUP BY g.genre, w.word
)
SELECT genre, CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY occurrences DESC, word ASC) AS rank
  FROM per_word
) WHERE rank <= 10"""

HIDDEN_GEMS_BY_GENRE_SQL = _with(CLEAN_CTE, GENRES_CTE) + r"""
, gems AS (
  SELECT * FROM genres WHERE type = 'Movie' AND rating > 8.0 AND votes < 10000
  QUALIFY row_number() OVER (PARTITION BY genre, title
                             ORDER BY rating DESC, votes DESC, row_id ASC) = 1
)
SELECT genre, CAST(rank AS INTEGER) AS rank, title, row_id, rating, votes, year FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
         ORDER BY rating DESC, votes DESC, title ASC NULLS LAST) AS rank
  FROM gems
) WHERE rank <= 5"""

GENRE_SPELLINGS_SQL = _with(CLEAN_CTE, GENRES_CTE) + r"""
, per_spelling AS (
  SELECT lower(trim(genre, ' ')) AS normalized, genre, count(*) AS n
  FROM genres GROUP BY 1, 2
)
SELECT normalized, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS listings,
       arg_min(genre, (-n, genre)) AS most_common
FROM per_spelling WHERE normalized <> '' GROUP BY normalized"""
