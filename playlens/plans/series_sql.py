"""Reference SQL (DuckDB dialect) for the sales-series jobs, used to test them.

Written independently of the Spark plans: validation with ``count(DISTINCT ...)``, the
moving average with a window frame and smoothing with a recursive CTE.  Views:
``outlet_sales``.
"""

VALIDATION_CTE = """
status AS (
  SELECT outlet_id, count(*) AS n_rows,
         CASE WHEN bool_or(x IS NULL) THEN 'null_value'
              WHEN max(conflicts) > 1 THEN 'conflicting_month'
              WHEN min(t) <> 1 OR max(t) <> count(DISTINCT t) THEN 'gap' END AS reason
  FROM (SELECT *, count(DISTINCT x) OVER (PARTITION BY outlet_id, t) AS conflicts FROM outlet_sales)
  GROUP BY outlet_id
),
valid AS (
  SELECT DISTINCT s.outlet_id, s.t, s.x FROM outlet_sales s JOIN status USING (outlet_id) WHERE reason IS NULL
)"""

LOAD_SALES_SERIES_SQL = f"""WITH {VALIDATION_CTE}
SELECT outlet_id, t, x FROM valid"""

QUARANTINED_SERIES_SQL = f"""WITH {VALIDATION_CTE}
SELECT outlet_id, reason, CAST(n_rows AS BIGINT) AS n_rows FROM status WHERE reason IS NOT NULL"""

MA_CTE = f"""{VALIDATION_CTE},
ma AS (
  SELECT outlet_id, t, x,
         CASE WHEN count(*) OVER w = 3 THEN (sum(x) OVER w) / 3.0 END AS ma
  FROM valid WINDOW w AS (PARTITION BY outlet_id ORDER BY t ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
),
ratios AS (
  SELECT outlet_id, t, x, ma, x / NULLIF(ma, 0) AS ratio,
         CAST((t - 1) % 12 + 1 AS INTEGER) AS season, CAST((t - 1) // 12 + 1 AS INTEGER) AS cycle
  FROM ma
),
summary AS (
  SELECT outlet_id, season, CAST(count(ratio) AS BIGINT) AS n_ratios, sum(ratio) AS ratio_sum,
         avg(ratio) AS ratio_mean
  FROM ratios GROUP BY outlet_id, season
)"""

CENTERED_MOVING_AVERAGE_SQL = f"""WITH {MA_CTE}
SELECT outlet_id, t, x, ma FROM ma"""

DETREND_RATIO_SQL = f"""WITH {MA_CTE}
SELECT outlet_id, t, ma, ratio FROM ratios"""

SEASON_SUMMARY_SQL = f"""WITH {MA_CTE}
SELECT outlet_id, season, n_ratios, ratio_sum, ratio_mean FROM summary"""

SEASONAL_INDEX_SQL = f"""WITH {MA_CTE}
SELECT outlet_id, season, ratio_sum / NULLIF(avg(ratio_sum) OVER (PARTITION BY outlet_id), 0) AS index
FROM summary"""

SEASONAL_INDEX_MEAN_SQL = f"""WITH {MA_CTE}
SELECT outlet_id, season, ratio_mean / NULLIF(avg(ratio_mean) OVER (PARTITION BY outlet_id), 0) AS index
FROM summary"""

SEASON_PIVOT_SQL = f"""WITH {MA_CTE},
cycles AS (SELECT outlet_id, max(cycle) AS last FROM ratios GROUP BY outlet_id)
SELECT r.outlet_id, r.season, list_resize(list(r.ratio ORDER BY r.cycle), any_value(c.last)) AS ratios
FROM ratios r JOIN cycles c USING (outlet_id) GROUP BY r.outlet_id, r.season"""

SEASONAL_REPORT_SQL = f"""WITH {MA_CTE},
cycles AS (SELECT outlet_id, max(cycle) AS last FROM ratios GROUP BY outlet_id),
pv AS (
  SELECT r.outlet_id, r.season, list_resize(list(r.ratio ORDER BY r.cycle), any_value(c.last)) AS ratios
  FROM ratios r JOIN cycles c USING (outlet_id) GROUP BY r.outlet_id, r.season
)
SELECT p.outlet_id, p.season, p.ratios, s.n_ratios, s.ratio_sum, s.ratio_mean,
       s.ratio_sum / NULLIF(avg(s.ratio_sum) OVER (PARTITION BY s.outlet_id), 0) AS index
FROM pv p JOIN summary s USING (outlet_id, season)"""

SMOOTH_CTE = f"""{VALIDATION_CTE},
smooth AS (
  WITH RECURSIVE sm(outlet_id, t, x, s1, s2) AS (
    SELECT outlet_id, t, x, x, x FROM valid WHERE t = 1
    UNION ALL
    SELECT v.outlet_id, v.t, v.x, 0.7 * v.x + 0.3 * sm.s1, 0.7 * (0.7 * v.x + 0.3 * sm.s1) + 0.3 * sm.s2
    FROM sm JOIN valid v ON v.outlet_id = sm.outlet_id AND v.t = sm.t + 1
  )
  SELECT * FROM sm
),
lengths AS (SELECT outlet_id, max(t) AS n FROM valid GROUP BY outlet_id),
coef AS (SELECT outlet_id, t, 2 * s1 - s2 AS a, (3.0 / 7.0) * (s1 - s2) AS b, (7.0 / 3.0) * (s1 - s2) AS b_brown FROM smooth)"""

EXP_SMOOTH_SQL = f"""WITH {SMOOTH_CTE}
SELECT outlet_id, t, x, s1 FROM smooth"""

DOUBLE_EXP_SMOOTH_SQL = f"""WITH {SMOOTH_CTE}
SELECT outlet_id, t, x, s1, s2 FROM smooth"""

SMOOTHING_MSE_SQL = f"""WITH {SMOOTH_CTE}
SELECT outlet_id, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) > 1 THEN sum((x - s1) * (x - s1)) / (count(*) - 1) END AS mse
FROM smooth GROUP BY outlet_id"""

TREND_COEFFICIENTS_SQL = f"""WITH {SMOOTH_CTE}
SELECT outlet_id, t, a, b FROM coef"""

ONE_STEP_FORECAST_SQL = f"""WITH {SMOOTH_CTE}
SELECT outlet_id, t, CAST(t + 1 AS INTEGER) AS target_t, a + b AS y FROM coef"""

TREND_FORECAST_SQL = f"""WITH {SMOOTH_CTE}
SELECT c.outlet_id, CAST(h AS INTEGER) AS h, CAST(c.t + h AS INTEGER) AS t, c.a + c.b * h AS yhat
FROM coef c JOIN lengths l ON l.outlet_id = c.outlet_id AND c.t = l.n - 2, range(1, 15) r(h)"""

BROWN_FORECAST_SQL = f"""WITH {SMOOTH_CTE}
SELECT c.outlet_id, CAST(h AS INTEGER) AS h, CAST(c.t + h AS INTEGER) AS t, c.a + c.b_brown * h AS yhat
FROM coef c JOIN lengths l ON l.outlet_id = c.outlet_id AND c.t = l.n, range(1, 15) r(h)"""

LABELED_FORECAST_SQL = f"""WITH {SMOOTH_CTE},
fc AS (
  SELECT c.outlet_id, CAST(h AS INTEGER) AS h, CAST(c.t + h AS INTEGER) AS t, c.a + c.b * h AS yhat
  FROM coef c JOIN lengths l ON l.outlet_id = c.outlet_id AND c.t = l.n - 2, range(1, 15) r(h)
)
SELECT outlet_id, h, t, CAST((t - 1) % 12 + 1 AS INTEGER) AS month_no,
       ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
        'October', 'November', 'December'][(t - 1) % 12 + 1] AS month, yhat
FROM fc WHERE h BETWEEN 3 AND 14"""

FORECAST_HOLDOUT_ERROR_SQL = f"""WITH {SMOOTH_CTE},
origin AS (
  SELECT c.* FROM coef c JOIN lengths l ON l.outlet_id = c.outlet_id AND c.t = l.n - 2 WHERE l.n - 2 >= 1
),
fc AS (
  SELECT o.outlet_id, m.method, r.h,
         o.a + (CASE m.method WHEN 'default' THEN o.b ELSE o.b_brown END) * r.h - v.x AS err
  FROM origin o
  CROSS JOIN (VALUES ('default'), ('brown')) m(method)
  CROSS JOIN range(1, 3) r(h)
  JOIN valid v ON v.outlet_id = o.outlet_id AND v.t = o.t + r.h
)
SELECT outlet_id, method, CAST(count(*) AS BIGINT) AS n_points, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) AS rmse, avg(err) AS bias
FROM fc GROUP BY outlet_id, method"""
