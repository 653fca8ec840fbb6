"""Reference SQL (DuckDB dialect) for the jobs over listings and snapshots together, used by the tests."""

from marquee.plans.catalog_sql import CLEAN_CATALOG_SQL, DEDUPLICATE_WORKS_SQL, TOP_RATED_BY_GENRE_SQL
from marquee.plans.monitoring_sql import LATEST_WORK_SCORES_SQL, SNAPSHOTS_CTE

CATALOG_FRESHNESS_SQL = r"""
WITH batches AS (
  SELECT batch_id, count(*) AS listings,
         count(*) FILTER (loaded_at - scraped_at > INTERVAL 24 HOURS) AS stale_listings
  FROM (SELECT DISTINCT row_id, batch_id, loaded_at, scraped_at FROM listings) GROUP BY batch_id
), weeks AS (
  SELECT b.batch_id, sum(p.stale_listings) / sum(p.listings) AS share
  FROM batches b JOIN batches p ON p.batch_id BETWEEN b.batch_id - 7 AND b.batch_id - 1 GROUP BY b.batch_id
)
SELECT batch_id, listings, stale_listings, stale_listings / listings AS stale_share,
       share AS previous_week_share, stale_listings / listings - share AS change
FROM batches LEFT JOIN weeks USING (batch_id)"""

SNAPSHOT_LISTING_AGREEMENT_SQL = f"""
WITH latest AS ({LATEST_WORK_SCORES_SQL}), works AS ({DEDUPLICATE_WORKS_SQL}), {SNAPSHOTS_CTE}
SELECT l.title, l.year_text, l.certificate, l.snapshot_id, l.rating AS snapshot_rating, l.votes AS snapshot_votes,
       w.row_id AS listing_row_id, w.rating AS listing_rating, w.votes AS listing_votes,
       l.rating - w.rating AS rating_gap, CAST(l.votes AS BIGINT) - w.votes AS votes_gap
FROM latest l JOIN snaps s USING (snapshot_id)
LEFT JOIN works w ON w.title = l.title AND w.type = s.type AND w.year IS NOT DISTINCT FROM s.year"""

WEIGHTED_TOP_MOVIES_SQL = f"""
WITH movies AS (SELECT * FROM ({DEDUPLICATE_WORKS_SQL}) WHERE type = 'Movie'),
scored AS (
  SELECT *, (votes * rating + 10000 * (SELECT avg(rating) FROM movies)) / (votes::DOUBLE + 10000) AS score FROM movies
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, votes DESC, row_id) AS rank,
       row_id, title, year, rating, votes, score
FROM scored QUALIFY rank <= 250"""

TOP_RATED_CHANGES_SQL = f"""
WITH old AS (
  WITH listings AS (SELECT * FROM main.listings WHERE batch_id <= 182) SELECT * FROM ({TOP_RATED_BY_GENRE_SQL})
), new AS ({TOP_RATED_BY_GENRE_SQL})
SELECT coalesce(o.genre, n.genre) AS genre, coalesce(o.title, n.title) AS title, o.rank AS old_rank, n.rank AS new_rank,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left' ELSE 'moved' END AS change
FROM old o FULL JOIN new n ON o.genre = n.genre AND o.title IS NOT DISTINCT FROM n.title
WHERE o.rank IS DISTINCT FROM n.rank"""

HIDDEN_GEM_BREAKOUTS_SQL = f"""
WITH {SNAPSHOTS_CTE}, placed AS (
  SELECT *, row_number() OVER (PARTITION BY title, year_text, certificate ORDER BY captured_at, snapshot_id) AS pos
  FROM snaps WHERE type = 'Movie'
), gems AS (
  SELECT title, year_text, certificate, min(pos) AS pos, arg_min(captured_at, pos) AS gem_since
  FROM placed WHERE rating > 8.0 AND votes < 10000 GROUP BY ALL
)
SELECT p.title, p.year_text, p.certificate, gem_since, p.captured_at AS breakout_at, snapshot_id, rating, votes
FROM placed p JOIN gems g ON p.title = g.title AND p.year_text IS NOT DISTINCT FROM g.year_text
  AND p.certificate IS NOT DISTINCT FROM g.certificate AND p.pos > g.pos
WHERE votes >= 10000
QUALIFY row_number() OVER (PARTITION BY p.title, p.year_text, p.certificate ORDER BY p.pos) = 1"""

BACKFILL_MISSING_SCORES_SQL = f"""
WITH {SNAPSHOTS_CTE}, clean AS ({CLEAN_CATALOG_SQL}),
raw AS (SELECT DISTINCT row_id, title, year, certificate, scraped_at FROM listings),
fitting AS (
  SELECT row_id, snapshot_id, captured_at, rating, votes
  FROM raw r JOIN snaps s ON r.title = s.title AND r.year IS NOT DISTINCT FROM s.year_text
    AND r.certificate IS NOT DISTINCT FROM s.certificate AND s.captured_at <= r.scraped_at
), ratings AS (
  SELECT row_id, rating, snapshot_id FROM fitting WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
), counts AS (
  SELECT row_id, votes, snapshot_id FROM fitting WHERE votes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT c.row_id, coalesce(c.rating, r.rating) AS rating, coalesce(c.votes, v.votes) AS votes,
       CASE WHEN c.rating IS NULL THEN r.snapshot_id END AS rating_from,
       CASE WHEN c.votes IS NULL THEN v.snapshot_id END AS votes_from
FROM clean c LEFT JOIN ratings r USING (row_id) LEFT JOIN counts v USING (row_id)"""
