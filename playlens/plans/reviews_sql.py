"""Reference SQL (DuckDB dialect) for the typed user reviews and their reports, used to
test them.  Each constant computes, over the ``user_reviews`` view, the same rows as the
job of the same name in :mod:`playlens.jobs.text`."""

from playlens.plans.catalog_sql import _WS


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _digits(col: str, to: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS {to}) END"


_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})$"


def _part(pattern: str, i: int) -> str:
    return f"CAST(regexp_extract(time, '{pattern}', {i}) AS INTEGER)"


_POSTED_AT = f"""CASE
    WHEN regexp_matches(time, '{_ISO}') THEN TRY(make_timestamp({_part(_ISO, 1)}, {_part(_ISO, 2)}, {_part(_ISO, 3)},
                                                                 {_part(_ISO, 4)}, {_part(_ISO, 5)}, {_part(_ISO, 6)}))
    WHEN regexp_matches(time, '{_SLASH}') THEN TRY(make_timestamp({_part(_SLASH, 1)}, {_part(_SLASH, 2)}, {_part(_SLASH, 3)},
                                                                   {_part(_SLASH, 4)}, {_part(_SLASH, 5)}, 0))
    WHEN regexp_matches(time, '^\\d{{13}}$') THEN epoch_ms(CAST(time AS BIGINT))
  END"""

TYPED_CTE = f"""
distinct_rows AS (SELECT DISTINCT * FROM user_reviews),
typed AS (
  SELECT {_digits('content_id', 'BIGINT')} AS content_id, user_id, user_name, {_digits('age', 'INTEGER')} AS age,
         sex, locate, content,
         CASE WHEN {_digits('rating', 'INTEGER')} BETWEEN 1 AND 5 THEN {_digits('rating', 'INTEGER')} END AS rating,
         {_POSTED_AT} AS posted_at, time AS time_text
  FROM distinct_rows
)"""

LOAD_USER_REVIEWS_SQL = f"""WITH {TYPED_CTE}
SELECT content_id, user_id, user_name, age, sex, locate, content, rating, posted_at, time_text FROM typed"""

REVIEW_MONTH_PROFILE_SQL = f"""WITH {TYPED_CTE}
SELECT make_date(year(posted_at), month(posted_at), 1) AS month, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_reviewers, CAST(count(rating) AS BIGINT) AS n_rated,
       avg(rating) AS mean_rating
FROM typed GROUP BY 1"""

REVIEWER_ACTIVITY_SQL = f"""WITH {TYPED_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews, min(posted_at) AS first_posted, max(posted_at) AS last_posted,
       avg(rating) AS mean_rating, count(*) / (SELECT count(*) FROM typed) AS share
FROM typed GROUP BY user_id"""

PREVIEW_REVIEWS_SQL = f"""WITH ids AS (
  SELECT content_id, {_trim('content_id')} AS cid FROM user_reviews
  WHERE regexp_matches({_trim('content_id')}, '^[0-9]+$')
),
keyed AS (
  SELECT DISTINCT content_id,
         CASE WHEN ltrim(cid, '0') = '' THEN '0' ELSE ltrim(cid, '0') END AS digits
  FROM ids
),
chosen AS (SELECT * FROM keyed ORDER BY length(digits), digits, content_id LIMIT 20),
texts AS (
  SELECT c.content_id, c.digits, min(r.content) AS content
  FROM chosen c JOIN user_reviews r ON r.content_id = c.content_id GROUP BY c.content_id, c.digits
)
SELECT CAST(row_number() OVER (ORDER BY length(digits), digits, content_id) AS INTEGER) AS rank, content_id,
       CASE WHEN length(content) <= 30 THEN content ELSE substr(content, 1, 27) || '...' END AS preview
FROM texts"""
