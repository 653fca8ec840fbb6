"""Reference SQL (DuckDB dialect) for the monitoring and snapshot jobs, used by the tests.

The statements use plain windows over whole works; the Spark jobs split them by
day to spread a hot work, and the tests check both give the same rows.
"""

SNAPSHOTS_CTE = r"""
snaps AS (
  SELECT
    snapshot_id, title, year AS year_text, certificate,
    TRY_CAST(NULLIF(regexp_extract(year, '([0-9]+)', 1), '') AS INTEGER) AS year,
    CASE WHEN contains(year, '–') OR starts_with(coalesce(certificate, 'Unknown'), 'TV')
         THEN 'TV Show' ELSE 'Movie' END AS type,
    captured_at, arrived_at, rating,
    CASE WHEN regexp_full_match(replace(votes, ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(votes, ',', '') AS INTEGER) END AS votes
  FROM (SELECT DISTINCT * FROM vote_snapshots)
)"""

TYPED_SNAPSHOTS_SQL = "WITH " + SNAPSHOTS_CTE + "\nSELECT * FROM snaps"

LATEST_WORK_SCORES_SQL = "WITH " + SNAPSHOTS_CTE + r"""
SELECT title, year_text, certificate, snapshot_id, captured_at, rating, votes, snapshots FROM (
  SELECT *, count(*) OVER w AS snapshots,
         row_number() OVER (PARTITION BY title, year_text, certificate
                            ORDER BY captured_at DESC, snapshot_id DESC) AS rn
  FROM snaps
  WINDOW w AS (PARTITION BY title, year_text, certificate)
) WHERE rn = 1"""

DAILY_VOTE_GROWTH_SQL = "WITH " + SNAPSHOTS_CTE + r""",
voted AS (
  SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY title, year_text, certificate, CAST(timezone('UTC', captured_at) AS DATE)
                            ORDER BY captured_at, snapshot_id) AS up,
         row_number() OVER (PARTITION BY title, year_text, certificate, CAST(timezone('UTC', captured_at) AS DATE)
                            ORDER BY captured_at DESC, snapshot_id DESC) AS down
  FROM snaps WHERE votes IS NOT NULL
)
SELECT title, year_text, certificate, day, count(*) AS snapshots,
       max(CASE WHEN up = 1 THEN votes END) AS first_votes,
       max(CASE WHEN down = 1 THEN votes END) AS last_votes,
       CAST(max(CASE WHEN down = 1 THEN votes END) AS BIGINT)
         - CAST(max(CASE WHEN up = 1 THEN votes END) AS BIGINT) AS growth
FROM voted GROUP BY title, year_text, certificate, day"""

_SEQUENCE = r""",
seq AS (
  SELECT *,
         lag(rating) OVER w AS previous,
         lead(captured_at) OVER w AS next_at,
         row_number() OVER w AS pos
  FROM snaps WHERE rating IS NOT NULL
  WINDOW w AS (PARTITION BY title, year_text, certificate ORDER BY captured_at, snapshot_id)
)"""

RATING_CHANGE_EVENTS_SQL = "WITH " + SNAPSHOTS_CTE + _SEQUENCE + r"""
SELECT snapshot_id, title, year_text, certificate, captured_at,
       previous AS previous_rating, rating
FROM seq
WHERE previous IS NOT NULL AND abs(round(rating * 10) - round(previous * 10)) >= 3"""

WORK_RATING_HISTORY_SQL = "WITH " + SNAPSHOTS_CTE + _SEQUENCE + r""",
runs AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR previous <> rating THEN 1 ELSE 0 END) OVER (
           PARTITION BY title, year_text, certificate ORDER BY captured_at, snapshot_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM seq
),
bounds AS (
  SELECT title, year_text, certificate, run, min(pos) AS first_pos, max(pos) AS last_pos,
         count(*) AS snapshots
  FROM runs GROUP BY title, year_text, certificate, run
)
SELECT f.snapshot_id AS first_snapshot_id, f.title, f.year_text, f.certificate, f.rating,
       f.captured_at AS valid_from, l.next_at AS valid_to, b.snapshots
FROM bounds b
JOIN runs f ON f.title IS NOT DISTINCT FROM b.title AND f.year_text IS NOT DISTINCT FROM b.year_text
           AND f.certificate IS NOT DISTINCT FROM b.certificate AND f.pos = b.first_pos
JOIN runs l ON l.title IS NOT DISTINCT FROM b.title AND l.year_text IS NOT DISTINCT FROM b.year_text
           AND l.certificate IS NOT DISTINCT FROM b.certificate AND l.pos = b.last_pos"""

BATCH_ARRIVAL_REPORT_SQL = r"""
WITH per_row AS (
  SELECT batch_id, row_id, count(*) AS copies, min(loaded_at) AS loaded_at,
         max(epoch_us(loaded_at) - epoch_us(scraped_at)) AS lag
  FROM listings GROUP BY batch_id, row_id
)
SELECT batch_id, count(*) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE lag > 86400000000) AS late_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM per_row GROUP BY batch_id"""

_LISTING_DAYS = r"""
WITH d AS (
  SELECT DISTINCT * FROM listings
),
c AS (
  SELECT row_id, scraped_at, loaded_at,
         CASE WHEN contains(year, '–') OR starts_with(coalesce(certificate, 'Unknown'), 'TV')
              THEN 'TV Show' ELSE 'Movie' END AS type,
         CAST(timezone('UTC', scraped_at) AS DATE) AS day,
         (CAST(floor(epoch_us(scraped_at) / 86400000000) AS BIGINT) + 8) * 86400000000 AS deadline
  FROM d
)"""

DAILY_SCRAPE_COUNTS_SQL = _LISTING_DAYS + r"""
SELECT day, type, count(*) AS listings FROM c
WHERE epoch_us(loaded_at) < deadline GROUP BY day, type"""

LATE_LISTINGS_SQL = _LISTING_DAYS + r"""
SELECT row_id, day, scraped_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - deadline) / 3600000000) AS BIGINT) AS hours_late
FROM c WHERE epoch_us(loaded_at) >= deadline"""

VOTE_VELOCITY_LEADERS_SQL = "WITH " + SNAPSHOTS_CTE + r""",
voted AS (
  SELECT *, CAST(date_trunc('week', timezone('UTC', captured_at)) AS DATE) AS week
  FROM snaps WHERE votes IS NOT NULL
),
gains AS (
  SELECT title, year_text, certificate, week,
         CAST(arg_max(votes, (captured_at, snapshot_id)) AS BIGINT)
           - CAST(arg_min(votes, (captured_at, snapshot_id)) AS BIGINT) AS gain
  FROM voted GROUP BY title, year_text, certificate, week
)
SELECT week, CAST(rank AS INTEGER) AS rank, title, year_text, certificate, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY gain DESC,
         title ASC NULLS LAST, year_text ASC NULLS LAST, certificate ASC NULLS LAST) AS rank
  FROM gains
) WHERE rank <= 10"""

CATALOG_DATA_QUALITY_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM listings),
cells AS (
  UNPIVOT (
    SELECT CAST(row_id AS VARCHAR) AS row_id, title, year, certificate, duration, genre,
           CAST(rating AS VARCHAR) AS rating, description, stars, votes,
           CAST(scraped_at AS VARCHAR) AS scraped_at, CAST(loaded_at AS VARCHAR) AS loaded_at,
           CAST(batch_id AS VARCHAR) AS batch_id
    FROM d
  ) ON COLUMNS(*) INTO NAME "column" VALUE value
)
SELECT "column", count(*) AS non_null, count(DISTINCT value) AS distinct_values,
       CAST(CASE WHEN "column" IN ('title', 'year', 'certificate', 'duration', 'genre',
                                   'description', 'stars', 'votes')
                 THEN min(length(value)) END AS INTEGER) AS min_length,
       CAST(CASE WHEN "column" IN ('title', 'year', 'certificate', 'duration', 'genre',
                                   'description', 'stars', 'votes')
                 THEN max(length(value)) END AS INTEGER) AS max_length
FROM cells GROUP BY 1"""
