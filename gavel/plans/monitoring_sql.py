"""Reference SQL (DuckDB dialect) for the jobs in :mod:`gavel.plans.monitoring`."""

from gavel.plans.auctions_sql import FILTERED_FEATURES_SQL
from gavel.plans.modelling_sql import GRID_CATEGORICAL, GRID_NUMERIC

PREDICTION_INTERVALS_SQL = r"""
WITH s AS (
  SELECT auction_id, dv, model, TRY_CAST(regexp_extract(experiment, '^.*week-([0-9]*)', 1) AS INTEGER) AS week,
    CASE WHEN NOT isnan(prediction) THEN prediction END AS prediction,
    CASE WHEN isfinite(observed) AND isfinite(prediction) THEN abs(observed - prediction) END AS error
  FROM (SELECT DISTINCT * FROM stored_predictions WHERE dv <> 'auction_is_gross_sold')),
w AS (
  SELECT t.dv, t.model, t.week, count(e.error) AS n, list(e.error ORDER BY e.error) AS errors
  FROM (SELECT DISTINCT dv, model, week FROM s WHERE week IS NOT NULL) t
  LEFT JOIN s e ON e.dv = t.dv AND e.model = t.model AND e.week < t.week AND e.error IS NOT NULL
  GROUP BY t.dv, t.model, t.week),
h AS (SELECT dv, model, week, n, CASE WHEN (9 * (n + 1) + 9) // 10 <= n THEN errors[(9 * (n + 1) + 9) // 10] END AS half_width FROM w)
SELECT auction_id, dv, model, week, CAST(n AS BIGINT) AS calibration_rows, half_width,
  prediction - half_width AS lower, prediction + half_width AS upper, error <= half_width AS inside
FROM s JOIN h USING (dv, model, week)"""

_NUMBERS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, week_num, CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS value FROM f"
    for c in GRID_NUMERIC if c != "week_num")
_CATEGORIES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, week_num, CAST({c} AS VARCHAR) AS value FROM f" for c in GRID_CATEGORICAL)

# Each later week's values are laid beside all training values.
FEATURE_DRIFT_SQL = f"""
WITH f AS MATERIALIZED ({FILTERED_FEATURES_SQL}),
weeks AS (SELECT DISTINCT week_num AS week FROM f WHERE week_num > 55),
numbers AS (SELECT column_name, week, value, week_num <= 55 AS training FROM ({_NUMBERS}) v JOIN weeks ON week_num <= 55 OR week_num = week),
shares AS (
  SELECT column_name, week,
    count(value) FILTER (NOT training) OVER whole AS n,
    count(value) FILTER (training) OVER upto / nullif(count(value) FILTER (training) OVER whole, 0)
      - count(value) FILTER (NOT training) OVER upto / nullif(count(value) FILTER (NOT training) OVER whole, 0) AS gap
  FROM numbers
  WINDOW whole AS (PARTITION BY column_name, week), upto AS (PARTITION BY column_name, week ORDER BY value NULLS FIRST)),
categories AS (
  SELECT column_name, week, value, count(*) FILTER (training) AS t, count(*) FILTER (NOT training) AS n
  FROM (SELECT column_name, week, value, week_num <= 55 AS training FROM ({_CATEGORIES}) v JOIN weeks ON week_num <= 55 OR week_num = week) c
  GROUP BY column_name, week, value),
sizes AS (SELECT column_name, week, nullif(sum(t), 0) AS t, sum(n) AS n FROM categories GROUP BY column_name, week)
SELECT column_name, CAST(week AS INTEGER) AS week_num, CAST(max(n) AS BIGINT) AS n, max(abs(gap)) AS drift FROM shares GROUP BY column_name, week
UNION ALL
SELECT c.column_name, CAST(c.week AS INTEGER), CAST(any_value(s.n) AS BIGINT), sum(abs(c.t / s.t - c.n / s.n)) / 2
FROM categories c JOIN sizes s ON s.column_name = c.column_name AND s.week = c.week GROUP BY c.column_name, c.week"""
