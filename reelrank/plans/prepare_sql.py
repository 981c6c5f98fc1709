"""Reference SQL (DuckDB dialect) for the preparation and statistics jobs in ``prepare.py``.

Each constant states in plain SQL what one job returns, over views named like the raw
tables (``ratings``, ``links``, ``rec_requests`` ...).  The tests run them against the
same Parquet files and compare the results with the Spark jobs.  "File order" is the
scan order of a single Parquet file, which ``row_number() OVER ()`` reproduces.
"""

# Shared common table expressions, composed into the statements below.
RATINGS_IN_FILE_ORDER = "ratings_pos AS (SELECT *, row_number() OVER () AS pos FROM ratings)"
LINKS_IN_FILE_ORDER = "links_pos AS (SELECT *, row_number() OVER () AS pos FROM links)"
CROSSWALK = f"""{LINKS_IN_FILE_ORDER},
crosswalk AS (
  SELECT movie_id, arg_max(tmdb_id, pos) AS item_id
  FROM links_pos WHERE tmdb_id IS NOT NULL GROUP BY movie_id)"""
VALID = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0"
CLEAN_RATINGS = f"""{RATINGS_IN_FILE_ORDER},
{CROSSWALK},
clean AS (
  SELECT r.user_id, c.item_id, r.rating, r.rated_at, r.pos
  FROM ratings_pos r JOIN crosswalk c USING (movie_id)
  WHERE {VALID.replace('rating', 'r.rating')})"""


def _sparse_pass(src: str, dst: str) -> str:
    return f"""{dst} AS (
  SELECT * FROM {src}
  WHERE user_id IN (SELECT user_id FROM {src} GROUP BY user_id HAVING count(*) >= 5)
    AND item_id IN (SELECT item_id FROM {src} GROUP BY item_id HAVING count(*) >= 10))"""


# Five chained passes; a pass that removes nothing leaves every later pass unchanged, so
# chaining all five equals stopping early.
FILTERED_RATINGS = CLEAN_RATINGS + ",\n" + ",\n".join(
    _sparse_pass(f"p{i}" if i else "clean", f"p{i + 1}") for i in range(5)
) + ",\nfiltered AS (SELECT * FROM p5)"

ID_INDEX = FILTERED_RATINGS + """,
id_index AS (
  SELECT 'user' AS side, user_id AS id, row_number() OVER (ORDER BY min(pos)) - 1 AS idx
  FROM filtered GROUP BY user_id
  UNION ALL
  SELECT 'item', item_id, row_number() OVER (ORDER BY min(pos)) - 1
  FROM filtered GROUP BY item_id)"""

RESOLVE_LINKS_SQL = f"WITH {CROSSWALK} SELECT movie_id, item_id FROM crosswalk"

INGEST_RATINGS_SQL = f"WITH {CLEAN_RATINGS} SELECT user_id, item_id, rating, rated_at FROM clean"

FILTER_SPARSE_SQL = f"WITH {FILTERED_RATINGS} SELECT user_id, item_id, rating, rated_at FROM filtered"

INTERACTION_COUNTS_SQL = f"""WITH {CLEAN_RATINGS}
SELECT 'user' AS side, user_id AS id, count(*) AS n_rows FROM clean GROUP BY user_id
UNION ALL
SELECT 'item', item_id, count(*) FROM clean GROUP BY item_id"""

ITEM_POPULARITY_SQL = f"""WITH {CLEAN_RATINGS},
counts AS (SELECT item_id, count(*) AS n_rows FROM clean GROUP BY item_id)
SELECT item_id, n_rows,
       CASE WHEN max(n_rows) OVER () > 0
            THEN ln(1 + n_rows) / ln(1 + max(n_rows) OVER ()) ELSE 0.0 END AS popularity
FROM counts"""

INDEX_IDS_SQL = f"WITH {ID_INDEX} SELECT side, id, idx FROM id_index"

FIRST_N_USERS_SQL = f"""WITH {ID_INDEX}
SELECT id AS user_id, idx FROM id_index WHERE side = 'user' AND idx < 500"""

SPLIT_USERS_SQL = f"""WITH {ID_INDEX},
pos_users AS (
  SELECT i.id AS user_id, i.idx FROM id_index i
  WHERE i.side = 'user' AND i.id IN (SELECT user_id FROM filtered WHERE rating >= 3.5)),
ranked AS (SELECT user_id, row_number() OVER (ORDER BY idx) - 1 AS r, count(*) OVER () AS n
           FROM pos_users)
SELECT user_id, CASE WHEN r < floor(0.9 * n) THEN 'train' ELSE 'validation' END AS split
FROM ranked"""

USER_POSITIVE_LISTS_SQL = f"""WITH {CLEAN_RATINGS}
SELECT user_id, list(item_id ORDER BY item_id) AS positives, CAST(count(*) AS INTEGER) AS n_positives
FROM clean WHERE rating >= 3.5 GROUP BY user_id"""

SEED_ITEMS_SQL = f"""WITH {CLEAN_RATINGS},
ranked AS (SELECT user_id, item_id, rating,
                  row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, pos) AS r
           FROM clean)
SELECT user_id, item_id, rating FROM ranked WHERE r = 1"""

ROUTE_USERS_SQL = f"""WITH {FILTERED_RATINGS}
SELECT q.request_id, q.user_id,
       CASE WHEN q.user_id IN (SELECT user_id FROM filtered) THEN 'warm'
            WHEN q.user_id IN (SELECT user_id FROM clean) THEN 'cold'
            ELSE 'unknown' END AS status
FROM rec_requests q"""

VALIDATE_REQUESTS_SQL = f"""WITH {FILTERED_RATINGS},
routed AS (
  SELECT q.request_id, q.user_id,
         lower(regexp_replace(q.mode, '^\\s+|\\s+$', '', 'g')) AS mode,
         CAST(coalesce(q.top_n, 10) AS INTEGER) AS n,
         CASE WHEN q.user_id IN (SELECT user_id FROM filtered) THEN 'warm'
              WHEN q.user_id IN (SELECT user_id FROM clean) THEN 'cold'
              ELSE 'unknown' END AS user_status
  FROM rec_requests q)
SELECT request_id, user_id, mode, n, user_status,
       CASE WHEN mode IS NULL OR mode NOT IN ('plain', 'hybrid') THEN 'bad_mode'
            WHEN n < 1 THEN 'bad_n'
            WHEN user_status = 'unknown' THEN 'unknown_user'
            WHEN user_status = 'cold' AND mode = 'plain' THEN 'cold_plain'
            ELSE 'ok' END AS status
FROM routed"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE {VALID} GROUP BY user_id"""

ITEM_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) END AS stddev_rating,
       count(*) FILTER (WHERE rating >= 3.5) / count(*) AS share_positive
FROM ratings WHERE {VALID} GROUP BY movie_id"""

WEEKLY_TOP_ITEMS_SQL = f"""WITH counts AS (
  SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week_start, movie_id, count(*) AS n_ratings
  FROM ratings
  WHERE {VALID} AND CAST(rated_at AS DATE) BETWEEN DATE '1996-01-01' AND DATE '2025-12-31'
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                                               ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank
           FROM counts)
SELECT week_start, rank, movie_id, n_ratings FROM ranked WHERE rank <= 10"""

RATING_VALUE_DISTRIBUTION_SQL = f"""WITH counts AS (
  SELECT CASE WHEN rated_at < TIMESTAMP '2003-02-18 00:00:00' THEN 'whole_stars'
              ELSE 'half_stars' END AS era, rating, count(*) AS n_rows
  FROM ratings WHERE {VALID} GROUP BY 1, 2)
SELECT era, rating, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY era) AS share FROM counts"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS arrival_day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > CAST(86400000000 AS BIGINT)) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(rated_at)) / 3.6e9 AS max_delay_hours
FROM ratings GROUP BY 1"""

RATING_QUALITY_REPORT_SQL = """WITH linked AS (
  SELECT DISTINCT movie_id FROM links WHERE tmdb_id IS NOT NULL),
counts AS (
  SELECT 'rows' AS "check", count(*) AS n_rows FROM ratings
  UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
  UNION ALL SELECT 'rating_out_of_range', count(*) FROM ratings
            WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5.0)
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM ratings)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
  UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM ratings)
            - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings))
  UNION ALL SELECT 'unlinked', count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM linked)
  UNION ALL SELECT 'late', count(*) FROM ratings WHERE loaded_at > rated_at + INTERVAL 24 HOURS
  UNION ALL SELECT 'time_outside_span', count(*) FROM ratings
            WHERE rated_at < TIMESTAMP '1996-01-01 00:00:00' OR rated_at > TIMESTAMP '2025-12-31 23:59:59')
SELECT "check", n_rows,
       CASE WHEN (SELECT n_rows FROM counts WHERE "check" = 'rows') > 0
            THEN n_rows / (SELECT n_rows FROM counts WHERE "check" = 'rows') END AS share
FROM counts"""

BIAS_BASELINE_SQL = f"""WITH {FILTERED_RATINGS},
mu AS (SELECT avg(rating) AS mu FROM filtered),
items AS (SELECT item_id, avg(rating - mu) AS bias FROM filtered, mu GROUP BY item_id),
users AS (SELECT f.user_id, avg(f.rating - mu.mu - i.bias) AS bias
          FROM filtered f JOIN items i USING (item_id), mu GROUP BY f.user_id)
SELECT 'user' AS side, user_id AS id, bias, mu FROM users, mu
UNION ALL
SELECT 'item', item_id, bias, mu FROM items, mu"""

# The q-quantile is the smallest rating with at least q of the movie's ratings at or below
# it; comparisons are kept in integers (2 * cum >= n, 10 * cum >= 9 * n).
RATING_QUANTILES_SQL = f"""WITH counts AS (
  SELECT movie_id, rating, count(*) AS c FROM ratings WHERE {VALID} GROUP BY 1, 2),
cum AS (SELECT movie_id, rating,
               sum(c) OVER (PARTITION BY movie_id ORDER BY rating) AS cum,
               sum(c) OVER (PARTITION BY movie_id) AS n
        FROM counts)
SELECT movie_id, CAST(max(n) AS BIGINT) AS n_ratings,
       min(rating) FILTER (WHERE 2 * cum >= n) AS median_rating,
       min(rating) FILTER (WHERE 10 * cum >= 9 * n) AS p90_rating
FROM cum GROUP BY movie_id"""
