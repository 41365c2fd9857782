"""Reference SQL (DuckDB dialect) for the listing-page ingestion jobs, used to test them.

Each constant computes, over views named after the raw tables (``listing_pages``,
``genre_labels``, ``catalog_rows``), the same rows as the job of the same name in
:mod:`playlens.jobs.ingest`.
"""

from playlens.plans.catalog_sql import CATALOG_REPORT_BODY, GAMES_CTE, _WS

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def _field(path: str) -> str:
    return f"json_extract_string(g, '{path}')"


def _trimmed(path: str) -> str:
    return f"regexp_replace({_field(path)}, '^{_WS}+|{_WS}+$', '', 'g')"


def _double(path: str) -> str:
    t = _trimmed(path)
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"


def _bigint(path: str) -> str:
    t = _trimmed(path)
    return f"CASE WHEN regexp_matches({t}, '{_INTEGER}') THEN TRY_CAST({t} AS BIGINT) END"


def _string(path: str) -> str:
    return f"CASE WHEN json_type(g, '{path}') = 'VARCHAR' THEN {_field(path)} END"


# Validity, the chosen fetch per page and its games.
PAGES_CTE = f"""
checked AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN json_type(body) END AS body_type,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.games') END AS games_type
  FROM listing_pages
),
parsed AS (
  SELECT *, coalesce(body_type = 'OBJECT', false) AND coalesce(games_type IN ('ARRAY', 'NULL'), true) AS valid
  FROM checked
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre_id, page_no ORDER BY fetched_at DESC, body DESC) AS r
  FROM parsed WHERE valid
),
chosen AS (
  SELECT genre_id, page_no, fetched_at, body,
         CASE WHEN games_type = 'ARRAY' THEN CAST(json_array_length(body, '$.games') AS BIGINT) ELSE 0 END AS n_games,
         CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM ranked WHERE r = 1
),
exploded AS (
  SELECT genre_id, page_no, CAST(i AS INTEGER) AS pos, json_extract(body, '$.games[' || i || ']') AS g
  FROM chosen, range(n_games) AS t(i)
),
ingested AS (
  SELECT e.genre_id, l.label AS type, e.page_no, e.pos,
         CAST(row_number() OVER (PARTITION BY e.genre_id ORDER BY e.page_no, e.pos) - 1 AS BIGINT) AS id,
         {_field('$.title')} AS name, {_double('$.star')} AS star, {_double('$.rating')} AS rating,
         {_string('$.platforms')} AS platforms, {_bigint('$.n_ratings')} AS n_ratings,
         {_string('$.genres')} AS genres, {_field('$.review.content')} AS content
  FROM exploded e LEFT JOIN genre_labels l ON l.genre_id = e.genre_id
),
first_totals AS (
  SELECT genre_id, arg_min(total, page_no) AS total FROM chosen GROUP BY genre_id
)"""

INGEST_LISTING_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT genre_id, type, page_no, pos, id, name, star, rating, platforms, n_ratings, genres, content FROM ingested"""

QUARANTINE_BAD_PAGES_SQL = f"""WITH {PAGES_CTE},
page_ok AS (SELECT genre_id, page_no, bool_or(valid) AS ok FROM parsed GROUP BY genre_id, page_no)
SELECT p.genre_id, p.page_no, p.fetched_at, p.body,
       CASE WHEN p.body_type IS NULL THEN 'not_json' ELSE 'not_listing' END AS reason, o.ok AS recovered
FROM parsed p JOIN page_ok o USING (genre_id, page_no) WHERE NOT p.valid"""

INGEST_COVERAGE_SQL = f"""WITH {PAGES_CTE},
running AS (
  SELECT genre_id, page_no, n_games,
         CAST(sum(n_games) OVER (PARTITION BY genre_id ORDER BY page_no) AS BIGINT) AS received
  FROM chosen
)
SELECT r.genre_id, r.page_no, r.n_games, r.received, f.total,
       CASE WHEN f.total <> 0 THEN round(100.0 * r.received / f.total, 2) END AS pct
FROM running r JOIN first_totals f USING (genre_id)"""

CRAWL_SHORTFALL_SQL = f"""WITH {PAGES_CTE},
seen AS (SELECT genre_id, max(page_no) AS max_page FROM listing_pages GROUP BY genre_id),
per_genre AS (
  SELECT genre_id, CAST(sum(n_games) AS BIGINT) AS received, CAST(count(*) AS BIGINT) AS n_pages,
         list_sort(list(page_no) FILTER (WHERE n_games = 0)) AS empty_pages
  FROM chosen GROUP BY genre_id
),
expected AS (SELECT genre_id, CAST(p AS INTEGER) AS page_no FROM seen, range(1, max_page + 1) AS t(p)),
missing AS (
  SELECT e.genre_id, list_sort(list(e.page_no)) AS missing_pages
  FROM expected e ANTI JOIN chosen c ON c.genre_id = e.genre_id AND c.page_no = e.page_no
  GROUP BY e.genre_id
)
SELECT s.genre_id, l.label, f.total, coalesce(g.received, 0) AS received, coalesce(g.n_pages, 0) AS n_pages,
       CAST(s.max_page AS INTEGER) AS max_page,
       coalesce(m.missing_pages, []::INTEGER[]) AS missing_pages,
       coalesce(g.empty_pages, []::INTEGER[]) AS empty_pages
FROM seen s
LEFT JOIN per_genre g USING (genre_id)
LEFT JOIN first_totals f USING (genre_id)
LEFT JOIN missing m USING (genre_id)
LEFT JOIN genre_labels l USING (genre_id)"""

PAGES_TO_REPORT_SQL = f"""WITH {PAGES_CTE},
games AS (
  SELECT l.file_no, i.id, i.name, i.star, i.platforms, i.n_ratings
  FROM ingested i JOIN genre_labels l ON l.genre_id = i.genre_id
),
{CATALOG_REPORT_BODY}"""

APPEND_CATALOG_BATCHES_SQL = f"""WITH {PAGES_CTE}, {GAMES_CTE}
SELECT 'csv' AS source, genre_id, type, name, star, rating, platforms, n_ratings, genres, content FROM games
UNION ALL
SELECT 'pages', genre_id, type, name, star, rating, platforms, n_ratings, genres, content FROM ingested"""
