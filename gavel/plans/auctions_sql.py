"""Reference SQL (DuckDB dialect) for the auction jobs in :mod:`gavel.plans.auctions`.

Each constant is a complete query over the source tables registered as views
under their own names (auction_runs, early_extract, ...).  The tests run
these in DuckDB and compare with the Spark jobs; they state what each job
returns, independently of how Spark computes it.
"""

from gavel.schema import AUCTION_COLUMNS

_SPACE_TIME = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_MILLIS = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"


def _text_time(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_SPACE_TIME}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({c}, '{_ISO_MILLIS}') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') END")


_EARLY_COLUMNS = {
    "auction_lister_id": "CAST(NULL AS BIGINT)",
    "auction_private_lane": "CAST(NULL AS VARCHAR)",
    "auction_start_time": _text_time("auction_start_time"),
    "auction_end_time": _text_time("auction_end_time"),
    "auction_odometer": ("CASE WHEN regexp_full_match(auction_odometer, '\\d+|\\d{1,3}(,\\d{3})+') "
                         "THEN TRY_CAST(replace(auction_odometer, ',', '') AS BIGINT) END"),
}

# Every delivered row of both extracts, typed alike.
DELIVERED_ROWS_SQL = (
    "SELECT " + ", ".join(AUCTION_COLUMNS) + " FROM auction_runs UNION ALL SELECT "
    + ", ".join(f"{_EARLY_COLUMNS.get(c, c)} AS {c}" for c in AUCTION_COLUMNS)
    + " FROM early_extract"
)

# The latest delivered version of each auction.
CONSOLIDATED_AUCTIONS_SQL = f"""
SELECT {", ".join(AUCTION_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_id ORDER BY extracted_at DESC, extract_file) AS rk
  FROM ({DELIVERED_ROWS_SQL}) d) x
WHERE rk = 1"""

# US federal holiday dates and their observed days, 2015-2030, generated from
# the calendar rules (n-th weekday from the month's first day).
HOLIDAY_DATES_SQL = """
WITH y AS (SELECT unnest(range(2015, 2031)) AS y),
fixed AS (
  SELECT make_date(y, m, d) AS h FROM y,
    (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) f(m, d)
  WHERE NOT (m = 6 AND y < 2021)),
nth AS (
  SELECT make_date(y, m, 1)
         + CAST(((wd - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1) AS INTEGER) AS h
  FROM y, (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) r(m, wd, n)),
memorial AS (
  SELECT make_date(y, 5, 31) - CAST((isodow(make_date(y, 5, 31)) - 1 + 7) % 7 AS INTEGER) AS h FROM y)
SELECT h AS d FROM fixed
UNION SELECT CASE isodow(h) WHEN 6 THEN h - 1 WHEN 7 THEN h + 1 END FROM fixed WHERE isodow(h) IN (6, 7)
UNION SELECT h FROM nth
UNION SELECT h FROM memorial"""


def _us(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a}))"


def features_over(source_sql: str) -> str:
    """create_features over the rows of ``source_sql``."""
    return f"""
WITH a AS ({source_sql}),
hol AS ({HOLIDAY_DATES_SQL}),
t0 AS (SELECT min(auction_end_time) AS t0 FROM a),
b AS (
  SELECT a.*,
    CASE WHEN lister_user_id IS NOT NULL THEN CAST(row_number() OVER (
      PARTITION BY lister_user_id, auction_vehicle_id
      ORDER BY auction_start_time ASC NULLS LAST, auction_id) AS INTEGER) END AS rn,
    CASE WHEN lister_user_id IS NOT NULL THEN CAST(count(*) OVER (
      PARTITION BY lister_user_id, auction_vehicle_id) AS INTEGER) END AS rn_max
  FROM a),
c AS (
  SELECT b.*,
    CASE WHEN lister_user_id IS NOT NULL THEN max(CASE WHEN rn = 1 THEN auction_floor_price END)
      OVER (PARTITION BY lister_user_id, auction_vehicle_id) END AS first_price,
    CASE WHEN lister_user_id IS NOT NULL THEN max(auction_floor_price)
      OVER (PARTITION BY lister_user_id, auction_vehicle_id) END AS floor_max,
    CASE WHEN lister_user_id IS NOT NULL THEN min(auction_floor_price)
      OVER (PARTITION BY lister_user_id, auction_vehicle_id) END AS floor_min
  FROM b),
d AS (
  SELECT c.*, CASE WHEN first_price <> 0 THEN auction_floor_price / first_price END AS pct FROM c),
e AS (
  SELECT d.*,
    CASE WHEN lister_user_id IS NOT NULL THEN max(pct) OVER (PARTITION BY lister_user_id, auction_vehicle_id) END AS pct_max,
    CASE WHEN lister_user_id IS NOT NULL THEN min(pct) OVER (PARTITION BY lister_user_id, auction_vehicle_id) END AS pct_min,
    lead(auction_floor_price) OVER v AS next_floor,
    lag(auction_floor_price) OVER v AS prev_floor,
    lead(auction_end_time) OVER v AS next_end,
    lag(auction_end_time) OVER v AS prev_end
  FROM d
  WINDOW v AS (PARTITION BY auction_vehicle_id
               ORDER BY rn ASC NULLS LAST, auction_start_time ASC NULLS LAST, auction_id))
SELECT
  auction_id, auction_vehicle_id, lister_user_id, auction_lister_id, vehicle_vin,
  auction_start_time, auction_end_time, auction_floor_price, auction_high_bid,
  auction_ending_amount, auction_sale_amount,
  CAST(auction_is_gross_sold AS INTEGER) AS auction_is_gross_sold,
  auction_is_private, auction_is_bid_sale, auction_is_no_reserve,
  CAST(auction_is_green_light AS INTEGER) AS auction_is_green_light,
  CAST(auction_is_yellow_light AS INTEGER) AS auction_is_yellow_light,
  CAST(auction_is_blue_light AS INTEGER) AS auction_is_blue_light,
  CAST(auction_red_light_changed_to_green_in_past AS INTEGER) AS auction_red_light_changed_to_green_in_past,
  auction_bid_count, auction_view_count, auction_distinct_bidding_users_count,
  auction_distinct_viewing_users_count, auction_odometer, lister_dealer_territory,
  auction_gross_run_number, auction_status, auction_private_lane, extract_file, extracted_at,
  CAST(trunc({_us('auction_start_time', 'auction_end_time')} / 1e6) AS BIGINT) AS auction_time_seconds,
  monthname(auction_end_time) AS auction_end_month,
  CAST(isodow(auction_end_time) - 1 AS INTEGER) AS auction_dow,
  CAST(hour(auction_end_time) AS INTEGER) AS auction_hour,
  CAST(year(auction_end_time) AS INTEGER) AS auction_year,
  CAST(day(auction_end_time) AS INTEGER) AS day_of_month,
  CAST(week(auction_end_time) AS INTEGER) AS auction_week,
  CAST(week(auction_end_time) + CASE WHEN year(auction_end_time) = 2022 THEN 53 ELSE 0 END AS INTEGER) AS week_num,
  CAST((isodow(auction_end_time) - 1) * 24 + hour(auction_end_time) + 1 AS INTEGER) AS auction_hour_of_week,
  'Day' || CAST(isodow(auction_end_time) - 1 AS VARCHAR) || '_hour' || CAST(hour(auction_end_time) AS VARCHAR) AS day_hour,
  CASE WHEN auction_end_time IS NULL THEN NULL
       WHEN CAST(auction_end_time AS DATE) IN (SELECT d FROM hol) THEN 1 ELSE 0 END AS is_holiday,
  1 AS auctionnum,
  auction_ending_amount - auction_floor_price AS auction_premium,
  CASE WHEN auction_high_bid > auction_floor_price AND NOT isnan(auction_high_bid)
        AND auction_is_gross_sold = false THEN 1 ELSE 0 END AS failed,
  CASE WHEN auction_floor_price <= 1000 THEN 1 ELSE 0 END AS liquidation,
  CAST(floor({_us('t0', 'auction_end_time')} / 86400e6) AS INTEGER) AS days_since_start,
  CAST(floor({_us('t0', 'auction_end_time')} / 3600e6) AS INTEGER) AS hours_since_start,
  CAST(floor({_us('t0', 'auction_end_time')} / 86400e6) * 24 + hour(auction_end_time) AS INTEGER) AS hours_since_start2,
  rn AS auction_gross_run_number_calc, rn_max AS auction_gross_run_number_calc_max,
  first_price, floor_max AS auction_floor_price_max, floor_min AS auction_floor_price_min,
  pct AS percentage, pct_max AS percentage_max, pct_min AS percentage_min,
  CASE WHEN pct_max <= 1.0 THEN 1 ELSE 0 END AS time_discount,
  next_floor AS lagged_auction_floor_price, prev_floor AS previous_floor_price,
  next_end AS lagged_auction_end_time, prev_end AS previous_auction_end_time,
  {_us('prev_end', 'auction_end_time')} / 3600e6 AS between_auctions
FROM e, t0"""


# create_features over the consolidated auctions.
AUCTION_FEATURES_SQL = features_over(CONSOLIDATED_AUCTIONS_SQL)

_F = f"({AUCTION_FEATURES_SQL}) f"
_A = f"({CONSOLIDATED_AUCTIONS_SQL}) a"
_PUBLIC = f"(SELECT * FROM {_A} WHERE auction_is_private = false AND auction_is_bid_sale = false) p"

CALENDAR_FEATURES_SQL = (
    "SELECT auction_id, auction_time_seconds, auction_end_month, auction_dow, auction_hour, "
    "auction_year, day_of_month, auction_week, week_num, auction_hour_of_week, day_hour FROM " + _F)

HOLIDAY_FLAG_SQL = "SELECT auction_id, is_holiday FROM " + _F

FLAG_FEATURES_SQL = (
    "SELECT auction_id, auction_is_gross_sold, auction_is_green_light, auction_is_yellow_light, "
    "auction_is_blue_light, auction_red_light_changed_to_green_in_past, auctionnum, auction_premium, "
    "failed, liquidation FROM " + _F)

RUN_NUMBERING_SQL = (
    "SELECT auction_id, auction_vehicle_id, lister_user_id, auction_gross_run_number_calc, "
    "auction_gross_run_number_calc_max FROM " + _F)

PRICE_PATH_FEATURES_SQL = (
    "SELECT auction_id, first_price, auction_floor_price_max, auction_floor_price_min, percentage, "
    "percentage_max, percentage_min, time_discount FROM " + _F)

NEIGHBOUR_AUCTIONS_SQL = (
    "SELECT auction_id, lagged_auction_floor_price, previous_floor_price, lagged_auction_end_time, "
    "previous_auction_end_time, between_auctions FROM " + _F)

ELAPSED_FEATURES_SQL = "SELECT auction_id, days_since_start, hours_since_start, hours_since_start2 FROM " + _F

HOURLY_ROLLUP_SQL = f"""
SELECT hours_since_start,
  CAST(coalesce(sum(auction_ending_amount), 0) AS DOUBLE) AS auction_ending_amount,
  CAST(coalesce(sum(auction_premium), 0) AS DOUBLE) AS auction_premium,
  CAST(coalesce(sum(auction_bid_count), 0) AS BIGINT) AS auction_bid_count,
  CAST(coalesce(sum(auction_view_count), 0) AS BIGINT) AS auction_view_count,
  CAST(coalesce(sum(auction_distinct_bidding_users_count), 0) AS BIGINT) AS auction_distinct_bidding_users_count,
  CAST(coalesce(sum(auction_distinct_viewing_users_count), 0) AS BIGINT) AS auction_distinct_viewing_users_count,
  CAST(coalesce(sum(auction_is_gross_sold), 0) AS BIGINT) AS auction_is_gross_sold,
  CAST(count(auction_id) AS BIGINT) AS auction_id
FROM {_F} WHERE hours_since_start IS NOT NULL GROUP BY hours_since_start"""

DISTINCT_HOURS_SQL = f"SELECT DISTINCT hours_since_start FROM {_F}"

PRICE_PATH_SUBSETS_SQL = f"""
SELECT 'max_le_1.0' AS subset, CAST(count(*) FILTER (WHERE percentage_max <= 1.0) AS BIGINT) AS n FROM {_F}
UNION ALL
SELECT 'max_gt_1.2', CAST(count(*) FILTER (WHERE percentage_max > 1.2) AS BIGINT) FROM {_F}"""

MULTI_FILE_UNION_SQL = DELIVERED_ROWS_SQL

FILTER_PUBLIC_SQL = f"SELECT * FROM {_PUBLIC}"

VIN_FREQUENCY_SQL = f"""
SELECT vehicle_vin, CAST(count(*) AS BIGINT) AS n, count(*) > 500 AS frequent
FROM {_PUBLIC} WHERE vehicle_vin IS NOT NULL GROUP BY vehicle_vin"""

FILTER_FREQUENT_VIN_SQL = f"""
SELECT p.* FROM {_PUBLIC}
WHERE vehicle_vin IN (SELECT vehicle_vin FROM {_PUBLIC} WHERE vehicle_vin IS NOT NULL
                      GROUP BY vehicle_vin HAVING count(*) > 500)"""

FILTER_RANGES_SQL = f"""
SELECT * FROM {_A}
WHERE auction_odometer >= 1 AND auction_odometer <= 500000
  AND auction_floor_price > 500 AND NOT isnan(auction_floor_price)"""


def _missing(c: str, dtype: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if dtype == "double" else f"({c} IS NULL)"


def _missing_summary_sql(source: str) -> str:
    from gavel.schema import AUCTION_FIELDS

    parts = []
    for name, t in AUCTION_FIELDS:
        dtype = "double" if t.simpleString() == "double" else "other"
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(name, dtype)}) AS BIGINT) "
            f"AS null_count, 100.0 * count(*) FILTER (WHERE {_missing(name, dtype)}) / count(*) AS null_percent "
            f"FROM {source}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") s WHERE null_count > 0"


MISSING_SUMMARY_SQL = _missing_summary_sql(_A)


def _drop_rare_sql(source_cte: str) -> str:
    from gavel.schema import AUCTION_FIELDS

    checks = []
    for name, t in AUCTION_FIELDS:
        dtype = "double" if t.simpleString() == "double" else "other"
        checks.append(f"(NOT {_missing(name, dtype)} OR '{name}' NOT IN (SELECT column_name FROM rare))")
    return (f"WITH src AS ({source_cte}), "
            f"rare AS (SELECT column_name FROM ({_missing_summary_sql('src')}) m WHERE null_percent < 1) "
            f"SELECT * FROM src WHERE " + " AND ".join(checks))


DROP_RARE_MISSING_SQL = _drop_rare_sql(CONSOLIDATED_AUCTIONS_SQL)

FILTERED_RECORDS_SQL = _drop_rare_sql(FILTER_FREQUENT_VIN_SQL)

# create_features over the filtered auctions (the model jobs' design rows).
FILTERED_FEATURES_SQL = features_over(FILTERED_RECORDS_SQL)

_QUARANTINE_CODES = f"""list_filter([
  CASE WHEN auction_end_time IS NULL THEN 'end_time' END,
  CASE WHEN auction_is_gross_sold IS NULL OR auction_is_private IS NULL OR auction_is_bid_sale IS NULL THEN 'flag' END,
  CASE WHEN isnan(auction_high_bid) THEN 'high_bid' END,
  CASE WHEN lister_user_id IS NULL THEN 'lister' END,
  CASE WHEN auction_odometer IS NOT NULL AND NOT (auction_odometer BETWEEN 1 AND 2000000) THEN 'odometer' END,
  CASE WHEN auction_start_time > auction_end_time THEN 'start_after_end' END,
  CASE WHEN vehicle_vin IS NULL OR regexp_full_match(vehicle_vin, '\\s*') THEN 'vin' END], lambda x: x IS NOT NULL)"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT auction_id, extract_file, extracted_at, reasons FROM (
  SELECT *, {_QUARANTINE_CODES} AS reasons FROM ({DELIVERED_ROWS_SQL}) d) q
WHERE len(reasons) > 0"""

EXTRACT_DELIVERY_AUDIT_SQL = f"""
WITH d AS ({DELIVERED_ROWS_SQL}),
newest AS (SELECT auction_id, max(extracted_at) AS m FROM d GROUP BY auction_id),
full_rows AS (SELECT extract_file, count(*) AS n FROM (SELECT DISTINCT * FROM d) x GROUP BY extract_file)
SELECT d.extract_file,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT d.auction_id) AS BIGINT) AS distinct_auctions,
  CAST(count(*) - any_value(full_rows.n) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE d.extracted_at < newest.m) AS BIGINT) AS superseded_rows,
  CAST(count(*) FILTER (WHERE d.auction_end_time < make_timestamp(
      CAST(substr(d.extract_file, 10, 4) AS BIGINT), (CAST(substr(d.extract_file, 15, 1) AS BIGINT) - 1) * 3 + 1,
      1, 0, 0, 0)) AS BIGINT) AS late_rows
FROM d JOIN newest USING (auction_id) JOIN full_rows USING (extract_file)
GROUP BY d.extract_file"""

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM {_A} WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["auction_is_private", "auction_is_no_reserve", "auction_is_bid_sale",
              "auction_private_lane", "auction_status"])

WEEKLY_SELL_THROUGH_SQL = f"""
SELECT CAST(week(auction_end_time) + CASE WHEN year(auction_end_time) = 2022 THEN 53 ELSE 0 END AS INTEGER) AS week_num,
  lower(regexp_replace(lister_dealer_territory, '^\\s+|\\s+$', '', 'g')) AS territory,
  CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE auction_is_gross_sold) AS BIGINT) AS sold_runs,
  count(*) FILTER (WHERE auction_is_gross_sold) / count(*) AS sell_through,
  CAST(coalesce(sum(auction_sale_amount) FILTER (WHERE auction_is_gross_sold), 0) AS DOUBLE) AS gross_sales
FROM {_PUBLIC} WHERE auction_end_time IS NOT NULL GROUP BY ALL"""

RELIST_OUTCOMES_SQL = f"""
SELECT auction_gross_run_number_calc, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE auction_is_gross_sold = 1) AS BIGINT) AS sold_runs,
  count(*) FILTER (WHERE auction_is_gross_sold = 1) / count(*) AS sell_through,
  avg(percentage) AS avg_percentage, avg(auction_floor_price) AS avg_floor_price,
  CAST(count(*) FILTER (WHERE auction_gross_run_number_calc_max > auction_gross_run_number_calc) AS BIGINT) AS relisted_after
FROM {_F} WHERE auction_gross_run_number_calc IS NOT NULL GROUP BY auction_gross_run_number_calc"""

VEHICLE_HISTORY_SQL = f"""
SELECT auction_vehicle_id, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(DISTINCT lister_user_id) AS BIGINT) AS distinct_listers,
  min(auction_end_time) AS first_end_time, max(auction_end_time) AS last_end_time,
  coalesce(bool_or(auction_is_gross_sold = 1), false) AS ever_sold,
  list(auction_status ORDER BY auction_gross_run_number_calc ASC NULLS LAST,
       auction_start_time ASC NULLS LAST, auction_id)[-1] AS last_status
FROM {_F} GROUP BY auction_vehicle_id"""

LISTER_SUMMARY_SQL = f"""
SELECT lister_user_id, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(DISTINCT auction_vehicle_id) AS BIGINT) AS vehicles,
  CAST(count(*) - count(DISTINCT auction_vehicle_id) AS BIGINT) AS relists,
  CAST(count(*) FILTER (WHERE auction_is_gross_sold) AS BIGINT) AS sold_runs,
  count(*) FILTER (WHERE auction_is_gross_sold) / count(*) AS sell_through,
  CAST(coalesce(sum(auction_sale_amount) FILTER (WHERE auction_is_gross_sold), 0) AS DOUBLE) AS gross_sales,
  avg(auction_floor_price) FILTER (WHERE NOT isnan(auction_floor_price)) AS avg_floor_price
FROM {_A} WHERE lister_user_id IS NOT NULL GROUP BY lister_user_id"""

SORTED_AUCTIONS_SQL = f"""
SELECT auction_id, auction_vehicle_id, CAST(row_number() OVER (ORDER BY auction_vehicle_id ASC NULLS LAST,
  auction_gross_run_number_calc ASC NULLS LAST, auction_start_time ASC NULLS LAST, auction_id) AS BIGINT) AS position
FROM {_F}"""

WEEK_SPLIT_SQL = f"""
SELECT auction_id, week_num,
  CASE WHEN week_num <= 55 THEN 'train' WHEN week_num > 55 THEN 'test' END AS fold
FROM {_F}"""

CREATE_FEATURES_LEGACY_SQL = (
    "SELECT " + ", ".join(AUCTION_COLUMNS) + ", auctionnum, failed, liquidation, auction_time_seconds, "
    "auction_end_month, auction_dow, auction_hour, auction_year, auction_week, week_num, "
    "auction_hour_of_week, day_hour, auction_gross_run_number_calc, auction_gross_run_number_calc_max, "
    "first_price, auction_floor_price_max, auction_floor_price_min, percentage, percentage_max, "
    "percentage_min, time_discount, week_num AS week_num_cat, lagged_auction_floor_price AS lagged_floor_price "
    "FROM " + _F)

HOURLY_ROLLUP_STREAM_SQL = f"""
SELECT CAST(floor((epoch_us(auction_end_time) - epoch_us(TIMESTAMP '2021-01-01 00:00:00')) / 3600e6) AS INTEGER)
    AS hours_since_start,
  CAST(coalesce(sum(auction_ending_amount), 0) AS DOUBLE) AS auction_ending_amount,
  CAST(coalesce(sum(auction_ending_amount - auction_floor_price), 0) AS DOUBLE) AS auction_premium,
  CAST(coalesce(sum(auction_bid_count), 0) AS BIGINT) AS auction_bid_count,
  CAST(coalesce(sum(auction_view_count), 0) AS BIGINT) AS auction_view_count,
  CAST(coalesce(sum(auction_distinct_bidding_users_count), 0) AS BIGINT) AS auction_distinct_bidding_users_count,
  CAST(coalesce(sum(auction_distinct_viewing_users_count), 0) AS BIGINT) AS auction_distinct_viewing_users_count,
  CAST(coalesce(sum(CAST(auction_is_gross_sold AS INTEGER)), 0) AS BIGINT) AS auction_is_gross_sold,
  CAST(count(auction_id) AS BIGINT) AS auction_id
FROM {_A} WHERE auction_end_time IS NOT NULL GROUP BY 1"""

# The latest delivered version of the auctions of skewed_runs, with their vehicle features.
VEHICLE_SKEW_FEATURES_SQL = f"""
SELECT auction_id, auction_vehicle_id, lister_user_id, auction_gross_run_number_calc,
  auction_gross_run_number_calc_max, first_price, auction_floor_price_max, auction_floor_price_min, percentage,
  percentage_max, percentage_min, time_discount, lagged_auction_floor_price, previous_floor_price,
  lagged_auction_end_time, previous_auction_end_time, between_auctions
FROM ({features_over("SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY auction_id "
                     "ORDER BY extracted_at DESC, extract_file) AS rk FROM skewed_runs) WHERE rk = 1")}) f"""

# Every pair of a public auction and a sale of its vehicle code up to 90 days before its start.
COMPARABLE_SALES_SQL = f"""
SELECT a.auction_id, count(s.auction_id) AS comparable_count, avg(s.auction_sale_amount) AS avg_sale_amount,
  min(s.auction_sale_amount) AS min_sale_amount, max(s.auction_sale_amount) AS max_sale_amount
FROM {_PUBLIC.removesuffix("p")} a LEFT JOIN {_PUBLIC.removesuffix("p")} s
  ON s.vehicle_vin = a.vehicle_vin AND s.auction_id <> a.auction_id AND s.auction_is_gross_sold
  AND s.auction_sale_amount IS NOT NULL AND NOT isnan(s.auction_sale_amount)
  AND s.auction_end_time < a.auction_start_time
  AND s.auction_end_time >= a.auction_start_time - INTERVAL 90 DAY
GROUP BY a.auction_id"""

# Versions of the sale outcome over the deliveries of each auction.
SALE_OUTCOME_HISTORY_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (auction_id, extracted_at) auction_id, extracted_at, auction_is_gross_sold, auction_sale_amount, auction_status
  FROM ({DELIVERED_ROWS_SQL}) ORDER BY auction_id, extracted_at, extract_file),
c AS (
  SELECT *, row_number() OVER w = 1
      OR auction_is_gross_sold IS DISTINCT FROM lag(auction_is_gross_sold) OVER w
      OR auction_sale_amount IS DISTINCT FROM lag(auction_sale_amount) OVER w
      OR auction_status IS DISTINCT FROM lag(auction_status) OVER w AS changed
  FROM d WINDOW w AS (PARTITION BY auction_id ORDER BY extracted_at))
SELECT auction_id, CAST(row_number() OVER v AS INTEGER) AS version, auction_is_gross_sold, auction_sale_amount,
  auction_status, extracted_at AS valid_from, lead(extracted_at) OVER v AS valid_to
FROM c WHERE changed WINDOW v AS (PARTITION BY auction_id ORDER BY extracted_at)"""

# Hourly rollup with the auctions whose hour had ended by the latest end time of all earlier deliveries.
STREAM_LATE_ROWS_SQL = f"""
WITH d AS (
  SELECT extracted_at, max(max(auction_end_time)) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM ({DELIVERED_ROWS_SQL}) GROUP BY extracted_at),
h AS (
  SELECT CAST(floor((epoch_us(auction_end_time) - epoch_us(TIMESTAMP '2021-01-01 00:00:00')) / 3600e6) AS INTEGER) AS hours_since_start,
    count(*) FILTER (date_trunc('hour', auction_end_time) + INTERVAL 1 HOUR <= mark) AS late_auctions
  FROM {_A} LEFT JOIN d USING (extracted_at) WHERE auction_end_time IS NOT NULL GROUP BY 1)
SELECT r.*, CAST(late_auctions AS BIGINT) AS late_auctions FROM ({HOURLY_ROLLUP_STREAM_SQL}) r JOIN h USING (hours_since_start)"""


# Every pair of an auction and a run of its vehicle or lister that had ended by its start.
KNOWN_AT_START_SQL = f"""
WITH a AS (SELECT * FROM {_A}),
v AS (
  SELECT a.auction_id, count(*) AS runs, arg_max(struct_pack(f := r.auction_floor_price, b := r.auction_high_bid),
    struct_pack(t := r.auction_end_time, i := r.auction_id)) AS latest
  FROM a JOIN a r ON r.auction_vehicle_id = a.auction_vehicle_id AND r.auction_id <> a.auction_id
    AND r.auction_end_time <= a.auction_start_time GROUP BY 1),
l AS (
  SELECT a.auction_id, count(*) AS runs, count(*) FILTER (r.auction_is_gross_sold) AS sold
  FROM a JOIN a r ON r.lister_user_id = a.lister_user_id AND r.auction_id <> a.auction_id
    AND r.auction_end_time <= a.auction_start_time GROUP BY 1)
SELECT a.auction_id, coalesce(v.runs, 0) AS vehicle_runs, v.latest.f AS last_floor_price, v.latest.b AS last_high_bid,
  coalesce(l.runs, 0) AS lister_runs, coalesce(l.sold, 0) AS lister_sold_runs, l.sold / l.runs AS lister_sell_through
FROM a LEFT JOIN v USING (auction_id) LEFT JOIN l USING (auction_id)"""

# Kaplan-Meier estimate per vehicle code, each day's vehicles at risk counted anew.
TIME_TO_SALE_SQL = f"""
WITH v AS (
  SELECT vehicle_vin, min(auction_end_time) AS entry, max(auction_end_time) AS last,
    min(auction_end_time) FILTER (auction_is_gross_sold) AS sale
  FROM {_PUBLIC} WHERE vehicle_vin IS NOT NULL AND auction_end_time IS NOT NULL GROUP BY vehicle_vin, auction_vehicle_id),
d AS (
  SELECT vehicle_vin, sale IS NOT NULL AS is_sold,
    CAST((epoch_us(coalesce(sale, last)) - epoch_us(entry)) // 86400000000 AS INTEGER) AS days FROM v),
s AS (
  SELECT vehicle_vin, days, (SELECT count(*) FROM d r WHERE r.vehicle_vin = d.vehicle_vin AND r.days >= d.days) AS at_risk, count(*) AS sold
  FROM d WHERE is_sold GROUP BY vehicle_vin, days)
SELECT *, product(1 - sold / at_risk) OVER (PARTITION BY vehicle_vin ORDER BY days) AS unsold_share FROM s"""
