"""Reference SQL (DuckDB dialect) for the jobs in :mod:`gavel.plans.modelling`.

Column lists that the Spark jobs resolve from the model configuration table
are written out here as the configuration resolves them, so each query
states the expected result on its own.
"""

from gavel.plans.auctions_sql import AUCTION_FEATURES_SQL, CONSOLIDATED_AUCTIONS_SQL, FILTERED_FEATURES_SQL
from gavel.schema import RESULTS_COLUMNS

_NAME = r"lower(regexp_replace(column_name, '^\s+|\s+$', '', 'g'))"

PROJECT_MODEL_COLUMNS_SQL = f"""
WITH r AS (
  SELECT config_name, role, {_NAME} AS name,
    row_number() OVER (PARTITION BY config_name ORDER BY
      CASE role WHEN 'misc' THEN 0 WHEN 'cat_controls' THEN 1 WHEN 'num_controls' THEN 2 WHEN 'dvs' THEN 3 END,
      ordinal, column_name) AS o
  FROM model_config),
f AS (SELECT config_name, name, arg_min(role, o) AS role, min(o) AS o FROM r GROUP BY config_name, name)
SELECT config_name, name AS column_name, role,
  CAST(row_number() OVER (PARTITION BY config_name ORDER BY o) - 1 AS INTEGER) AS position
FROM f"""

KEY_OVERLAP_SQL = f"""
WITH n AS (SELECT DISTINCT config_name, role, {_NAME} AS name FROM model_config
           WHERE role IN ('misc', 'cat_controls', 'num_controls')),
pairs AS (SELECT DISTINCT config_name, p.a AS role_a, p.b AS role_b FROM model_config,
          (VALUES ('cat_controls', 'misc'), ('cat_controls', 'num_controls'), ('misc', 'num_controls')) p(a, b))
SELECT pairs.config_name, role_a, role_b, CAST(count(y.name) AS BIGINT) AS overlap
FROM pairs
LEFT JOIN n x ON x.config_name = pairs.config_name AND x.role = pairs.role_a
LEFT JOIN n y ON y.config_name = x.config_name AND y.role = pairs.role_b AND y.name = x.name
GROUP BY pairs.config_name, role_a, role_b"""

_COLS = ", ".join(RESULTS_COLUMNS)

BEST_PER_GROUP_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY dv ORDER BY r2 DESC, sysdate, experiment, model, train_test) AS rk
  FROM grid_results WHERE dv IS NOT NULL AND r2 IS NOT NULL AND NOT isnan(r2)) x
WHERE rk = 1"""

LATEST_RESULTS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment, dv, model, train_test ORDER BY sysdate DESC) AS rk
  FROM grid_results) x
WHERE rk = 1"""

SEMI_JOIN_KEYS_SQL = f"""
SELECT * FROM stored_predictions
WHERE auction_id IN (SELECT auction_id FROM ({CONSOLIDATED_AUCTIONS_SQL}) a)"""

COMBINE_PREDICTIONS_SQL = """
WITH s AS (
  SELECT 'floor' AS s, * FROM stored_predictions WHERE dv = 'auction_floor_price' AND model = 'gbt_reg_b'
  UNION ALL SELECT 'bids', * FROM stored_predictions WHERE dv = 'auction_bid_count' AND model = 'gbt_reg_a'
  UNION ALL SELECT 'sale', * FROM stored_predictions WHERE dv = 'auction_sale_amount' AND model = 'gbt_reg_b'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY s, auction_id ORDER BY scored_at DESC) AS rk
                     FROM s) x WHERE rk = 1)
SELECT auction_id,
  max(observed) FILTER (WHERE s = 'floor') AS floor_observed,
  max(prediction) FILTER (WHERE s = 'floor') AS floor_prediction,
  max(observed) FILTER (WHERE s = 'bids') AS bids_observed,
  max(prediction) FILTER (WHERE s = 'bids') AS bids_prediction,
  max(observed) FILTER (WHERE s = 'sale') AS sale_observed,
  max(prediction) FILTER (WHERE s = 'sale') AS sale_prediction
FROM l GROUP BY auction_id"""

PREDICTION_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT auction_id FROM ({CONSOLIDATED_AUCTIONS_SQL}) a),
d AS (SELECT experiment, dv, model, count(*) AS nd FROM (SELECT DISTINCT * FROM stored_predictions) x
      GROUP BY experiment, dv, model)
SELECT p.experiment, p.dv, p.model,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT p.auction_id) AS BIGINT) AS distinct_auctions,
  CAST(count(*) - any_value(d.nd) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE p.prediction IS NULL) AS BIGINT) AS null_predictions,
  CAST(count(DISTINCT p.auction_id) FILTER (WHERE p.auction_id NOT IN (SELECT auction_id FROM k)) AS BIGINT)
    AS unknown_auctions,
  min(p.scored_at) AS first_scored_at, max(p.scored_at) AS last_scored_at
FROM stored_predictions p JOIN d USING (experiment, dv, model)
GROUP BY p.experiment, p.dv, p.model"""

REGRESSION_METRICS_SQL = """
WITH q AS (SELECT DISTINCT * FROM stored_predictions
           WHERE dv <> 'auction_is_gross_sold' AND observed IS NOT NULL AND prediction IS NOT NULL),
m AS (SELECT experiment, dv, model, avg(observed) AS mu FROM q GROUP BY experiment, dv, model),
s AS (SELECT experiment, dv, model, count(*) AS n, sum((observed - prediction) ^ 2) AS sse,
        sum((observed - mu) ^ 2) AS sst, avg(abs(observed - prediction)) AS mae
      FROM q JOIN m USING (experiment, dv, model) GROUP BY experiment, dv, model)
SELECT experiment, dv, model, CAST(n AS BIGINT) AS sample_size,
  CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, sse / n AS mse, sqrt(sse / n) AS rmse, mae
FROM s"""

BINARY_METRICS_SQL = """
WITH q AS (SELECT DISTINCT * FROM stored_predictions
           WHERE dv = 'auction_is_gross_sold' AND observed IS NOT NULL AND prediction IS NOT NULL
             AND prob IS NOT NULL),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY experiment, model, prob) - 1) / 2.0 AS midrank
      FROM q WINDOW w AS (PARTITION BY experiment, model ORDER BY prob)),
c AS (
  SELECT experiment, model, count(*) AS n,
    count(*) FILTER (WHERE observed = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE observed = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE observed = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE observed = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE observed = 1) AS pos, count(*) FILTER (WHERE observed = 0) AS neg,
    sum(midrank) FILTER (WHERE observed = 1) AS rank_sum,
    avg(-ln(CASE WHEN observed = 1 THEN greatest(least(prob, 1 - 2.220446049250313e-16), 2.220446049250313e-16)
                 ELSE 1 - greatest(least(prob, 1 - 2.220446049250313e-16), 2.220446049250313e-16) END)) AS log_loss,
    avg((prob - observed) ^ 2) AS brier
  FROM r GROUP BY experiment, model)
SELECT experiment, model, CAST(n AS BIGINT) AS sample_size, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  (tp + tn) / n AS accuracy,
  (coalesce(CASE WHEN pos > 0 THEN tp / pos END, 0) + coalesce(CASE WHEN neg > 0 THEN tn / neg END, 0))
    / ((pos > 0)::INTEGER + (neg > 0)::INTEGER) AS balanced_acc,
  log_loss,
  CASE WHEN pos > 0 AND neg > 0 THEN (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc,
  brier
FROM c"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH f AS ({FILTERED_FEATURES_SQL}),
w AS (SELECT unnest(range(55, (SELECT max(week_num) FROM f))) AS i)
SELECT CAST(i AS INTEGER) AS week, 'week-' || CAST(i AS VARCHAR) AS experiment_suffix,
  CAST(count(*) FILTER (WHERE week_num <= i) AS BIGINT) AS n_train,
  CAST(count(*) FILTER (WHERE week_num = i + 1) AS BIGINT) AS n_test,
  CAST(count(*) FILTER (WHERE week_num <= i AND auction_is_gross_sold = 1) AS BIGINT) AS n_train_sold,
  CAST(count(*) FILTER (WHERE week_num = i + 1 AND auction_is_gross_sold = 1) AS BIGINT) AS n_test_sold
FROM w, f GROUP BY i"""

# Inputs of config 'grid': cat_controls then num_controls, as the config resolves them.
GRID_CATEGORICAL = ["vehicle_vin", "auction_is_green_light", "auction_is_yellow_light", "auction_is_blue_light",
                    "auction_red_light_changed_to_green_in_past", "auction_hour_of_week",
                    "lister_dealer_territory", "auction_gross_run_number_calc", "is_holiday"]
GRID_NUMERIC = ["week_num", "auction_odometer", "auction_gross_run_number", "percentage", "between_auctions"]
GRID_DOUBLES = {"percentage", "between_auctions"}
GRID_COLUMNS = (["auction_id", "auction_end_time"] + GRID_CATEGORICAL + GRID_NUMERIC
                + ["auction_floor_price", "auction_sale_amount", "auction_ending_amount", "auction_bid_count",
                   "auction_distinct_bidding_users_count", "auction_distinct_viewing_users_count",
                   "auction_is_gross_sold"])


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in GRID_DOUBLES else f"({c} IS NULL)"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count "
    f"FROM ({FILTERED_FEATURES_SQL}) f"
    for c in GRID_CATEGORICAL + GRID_NUMERIC)

FEATURE_TABLE_JOB_SQL = f"SELECT {', '.join(GRID_COLUMNS)} FROM ({FILTERED_FEATURES_SQL}) f"

# cat_controls of config 'regression_table'.
TABLE_CATEGORICAL = ["vehicle_vin", "auction_is_green_light", "auction_is_yellow_light", "auction_is_blue_light",
                     "auction_red_light_changed_to_green_in_past", "week_num", "auction_hour_of_week"]

_FEATURES = f"WITH f AS ({AUCTION_FEATURES_SQL}) "

DUMMIES_DROP_FIRST_SQL = _FEATURES + " UNION ALL ".join(
    f"SELECT auction_id, '{c}_' || CAST({c} AS VARCHAR) AS indicator FROM f "
    f"WHERE {c} IS NOT NULL AND {c} > (SELECT min({c}) FROM f)"
    for c in TABLE_CATEGORICAL)

_REFERENCE = ("'auction_is_green_light_0', 'auction_is_yellow_light_0', 'auction_is_blue_light_0', "
              "'auction_red_light_changed_to_green_in_past_0'")

DUMMIES_REFERENCE_LEVEL_SQL = _FEATURES + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT auction_id, '{c}_' || CAST({c} AS VARCHAR) AS indicator FROM f WHERE {c} IS NOT NULL"
    for c in TABLE_CATEGORICAL) + f") d WHERE indicator NOT IN ({_REFERENCE})"

STANDARD_SCALE_SQL = _FEATURES + " UNION ALL ".join(
    f"SELECT auction_id, '{c}' AS column_name, CASE WHEN x IS NULL OR isnan(x) THEN NULL "
    f"WHEN s.sd = 0 THEN 0.0 ELSE (x - s.mu) / s.sd END AS z "
    f"FROM (SELECT auction_id, CAST({c} AS DOUBLE) AS x FROM f) v, "
    f"(SELECT avg(CAST({c} AS DOUBLE)) AS mu, stddev_pop(CAST({c} AS DOUBLE)) AS sd FROM f "
    f"WHERE week_num <= 55 AND NOT isnan(CAST({c} AS DOUBLE))) s"
    for c in GRID_NUMERIC)

ONE_HOT_UNKNOWN_SQL = _FEATURES + " UNION ALL ".join(
    f"SELECT auction_id, '{c}' AS column_name, {c} AS level FROM f "
    f"WHERE EXISTS (SELECT 1 FROM f t WHERE t.week_num <= 55 AND t.{c} IS NOT DISTINCT FROM f.{c})"
    for c in ["lister_dealer_territory", "vehicle_vin"])
