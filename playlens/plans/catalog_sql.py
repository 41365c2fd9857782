"""Reference SQL (DuckDB dialect) for the catalog jobs, used to test them.

Each constant computes, over views named after the raw tables (``catalog_rows``,
``genre_labels``), the same rows as the function of the same name in
:mod:`playlens.plans.catalog`.
"""

# Unicode white space, as stripped by the plain-number rule.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _double(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({t} AS DOUBLE) END"


def _bigint(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"


GAMES_CTE = f"""
labels AS (
  SELECT file_no, min(genre_id) AS genre_id, arg_min(label, genre_id) AS label
  FROM genre_labels GROUP BY file_no
),
raw_games AS (
  SELECT *, CAST({_trim('row_no')} AS BIGINT) AS id
  FROM catalog_rows WHERE regexp_matches({_trim('row_no')}, '^[0-9]+$')
),
games AS (
  SELECT r.file_no, r.id, l.genre_id, l.label, r.name,
         {_double('r.star')} AS star, {_double('r.rating')} AS rating, r.platforms,
         {_bigint('r.n_ratings')} AS n_ratings, r.genres, r.content, r.type
  FROM raw_games r LEFT JOIN labels l USING (file_no)
)"""

LOAD_CATALOG_SQL = f"""WITH {GAMES_CTE}
SELECT file_no, id, genre_id, label, name, star, rating, platforms, n_ratings, genres, content, type FROM games"""

_SIZES_SELECT = """SELECT g.file_no, g.label, CAST(count(s.id) AS BIGINT) AS n
FROM genre_labels g LEFT JOIN games s ON s.file_no = g.file_no
GROUP BY g.file_no, g.label"""

GENRE_SIZES_SQL = f"""WITH {GAMES_CTE}
{_SIZES_SELECT}"""

RANK_GENRES_SQL = f"""WITH {GAMES_CTE},
sizes AS ({_SIZES_SELECT})
SELECT CAST(row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST, file_no) AS INTEGER) AS rank,
       file_no, label, n FROM sizes"""

POPULAR_GAME_COUNT_SQL = f"""WITH {GAMES_CTE}
SELECT g.file_no, g.label, CAST(count(s.id) FILTER (WHERE s.n_ratings > 100) AS BIGINT) AS n_popular
FROM genre_labels g LEFT JOIN games s ON s.file_no = g.file_no
GROUP BY g.file_no, g.label"""

POPULAR_GAMES_SQL = f"""WITH {GAMES_CTE}
SELECT file_no, id, name, n_ratings FROM games WHERE n_ratings > 100"""

PLATFORM_COUNTS_SQL = f"""WITH {GAMES_CTE}
SELECT file_no, label, platforms, CAST(count(*) AS BIGINT) AS n FROM games GROUP BY file_no, label, platforms"""

TOP_PLATFORMS_SQL = f"""WITH {GAMES_CTE},
counts AS (SELECT file_no, label, platforms, CAST(count(*) AS BIGINT) AS n FROM games GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY n DESC, platforms ASC NULLS LAST) AS r FROM counts
)
SELECT file_no, label, CAST(r AS INTEGER) AS rank, platforms, n FROM ranked WHERE r <= 5"""

TOP_GAMES_BY_RATERS_SQL = f"""WITH {GAMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY n_ratings DESC NULLS LAST, id) AS r FROM games
)
SELECT file_no, label, CAST(r AS INTEGER) AS rank, id, name, n_ratings FROM ranked WHERE r <= 10"""

TOP_GAMES_BY_STARS_SQL = f"""WITH {GAMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY star DESC NULLS LAST, id) AS r FROM games
)
SELECT file_no, label, CAST(r AS INTEGER) AS rank, id, name, star FROM ranked WHERE r <= 10"""

# The report over any ``games`` CTE with file_no, id, name, star, platforms and n_ratings.
CATALOG_REPORT_BODY = """sizes AS (
  SELECT g.file_no, g.label, CAST(count(s.id) AS BIGINT) AS n,
         CAST(count(s.id) FILTER (WHERE s.n_ratings > 100) AS BIGINT) AS n_popular
  FROM genre_labels g LEFT JOIN games s ON s.file_no = g.file_no GROUP BY g.file_no, g.label
),
plat AS (
  SELECT file_no, platforms, count(*) AS n,
         row_number() OVER (PARTITION BY file_no ORDER BY count(*) DESC, platforms ASC NULLS LAST) AS r
  FROM games GROUP BY file_no, platforms
),
rated AS (
  SELECT file_no, id, name, n_ratings,
         row_number() OVER (PARTITION BY file_no ORDER BY n_ratings DESC NULLS LAST, id) AS r FROM games
),
starred AS (
  SELECT file_no, id, name, star,
         row_number() OVER (PARTITION BY file_no ORDER BY star DESC NULLS LAST, id) AS r FROM games
)
SELECT s.file_no, s.label, s.n AS n_games,
       CAST(row_number() OVER (ORDER BY s.n DESC, s.label ASC NULLS LAST, s.file_no) AS INTEGER) AS size_rank,
       s.n_popular, p.platforms AS top_platform, CAST(p.n AS BIGINT) AS top_platform_n,
       ra.id AS most_rated_id, ra.name AS most_rated_name, ra.n_ratings AS most_rated_n,
       st.id AS top_star_id, st.name AS top_star_name, st.star AS top_star
FROM sizes s
LEFT JOIN plat p ON p.file_no = s.file_no AND p.r = 1
LEFT JOIN rated ra ON ra.file_no = s.file_no AND ra.r = 1
LEFT JOIN starred st ON st.file_no = s.file_no AND st.r = 1"""

CATALOG_REPORT_SQL = f"""WITH {GAMES_CTE},
{CATALOG_REPORT_BODY}"""

CATALOG_PARSE_ERRORS_SQL = f"""WITH {GAMES_CTE},
cells AS (
  SELECT file_no, id, 'star' AS "column", star AS raw, {_double('star')} IS NULL AS bad FROM raw_games
  UNION ALL
  SELECT file_no, id, 'rating', rating, {_double('rating')} IS NULL FROM raw_games
  UNION ALL
  SELECT file_no, id, 'n_ratings', n_ratings, {_bigint('n_ratings')} IS NULL FROM raw_games
)
SELECT file_no, id, "column", raw FROM cells WHERE raw IS NOT NULL AND {_trim('raw')} <> '' AND bad"""

GAMES_IN_SEVERAL_GENRES_SQL = f"""WITH {GAMES_CTE},
named AS (SELECT {_trim('name')} AS name, file_no FROM games WHERE name IS NOT NULL)
SELECT name, CAST(count(DISTINCT file_no) AS INTEGER) AS n_files,
       list_sort(list_distinct(list(file_no))) AS file_nos, CAST(count(*) AS BIGINT) AS n_rows
FROM named GROUP BY name HAVING count(DISTINCT file_no) >= 2"""

DOCUMENT_INDEX_SQL = f"""WITH {GAMES_CTE}
SELECT CAST(row_number() OVER (ORDER BY file_no, id) - 1 AS BIGINT) AS doc_id, file_no, id FROM games"""

SPLIT_TRAIN_TEST_SQL = f"""WITH {GAMES_CTE},
docs AS (SELECT CAST(row_number() OVER (ORDER BY file_no, id) - 1 AS BIGINT) AS doc_id, file_no, id FROM games)
SELECT doc_id, file_no, id,
       CASE WHEN ('0x' || substr(md5('11:' || CAST(doc_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 60
            THEN 'train' ELSE 'test' END AS split
FROM docs"""

GENRE_RATING_SUMMARY_SQL = f"""WITH {GAMES_CTE}
SELECT g.file_no, g.label, CAST(count(s.id) AS BIGINT) AS n_games,
       CAST(count(s.rating) AS BIGINT) AS n_rated, CAST(count(s.star) AS BIGINT) AS n_starred,
       avg(s.rating) AS mean_rating, min(s.rating) AS min_rating, max(s.rating) AS max_rating,
       stddev_samp(s.rating) AS sd_rating,
       avg(s.star) AS mean_star, min(s.star) AS min_star, max(s.star) AS max_star, stddev_samp(s.star) AS sd_star
FROM genre_labels g LEFT JOIN games s ON s.file_no = g.file_no
GROUP BY g.file_no, g.label"""
