"""Operators on small hand-built tables with known answers, edge cases included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gavel.functions.columns import is_us_holiday, parse_odometer, parse_text_timestamp
from gavel.operators import config, encoding, features, quality, rollups
from tests.rows import auctions


def by_id(df, *cols):
    return {r["auction_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_calendar_edges(spark):
    ends = [datetime(2021, 1, 3, 9), datetime(2022, 1, 1, 9), datetime(2022, 1, 3, 9),
            datetime(2022, 12, 31, 9), datetime(2023, 1, 1, 9)]
    df = auctions(spark, [{"auction_end_time": e} for e in ends])
    got = by_id(features.calendar_features(df), "auction_dow", "auction_week", "week_num")
    assert [got[str(1000 + i)] for i in range(5)] == [(6, 53, 53), (5, 52, 105), (0, 1, 54),
                                                      (5, 52, 105), (6, 52, 52)]
    row = features.calendar_features(df).filter("auction_id = '1002'").first()
    assert row.auction_end_month == "January" and row.day_hour == "Day0_hour9"
    assert row.auction_hour_of_week == 10


def test_holidays(spark):
    days = ["2021-07-04", "2021-07-05", "2021-12-31", "2022-07-05", "2021-11-25", "2021-05-31",
            "2021-06-18", "2020-06-19", None]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        F.to_timestamp_ntz("d").alias("t"))
    got = [r[0] for r in df.select(is_us_holiday(F.col("t"))).collect()]
    assert got == [1, 1, 1, 0, 1, 1, 1, 0, None]


def test_text_parsing(spark):
    texts = ["2021-02-03 10:00:00", "2021-02-03T10:00:00.123", "2021-02-30 10:00:00", "31/01/2021 14:05",
             "n/a", "", None, "2021-02-03 24:00:00", "2021-02-03 10:00:00.123"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_timestamp(F.col("t"))).collect()]
    assert got[:2] == [datetime(2021, 2, 3, 10), datetime(2021, 2, 3, 10, 0, 0, 123000)]
    assert got[2:] == [None] * 7
    odo = spark.createDataFrame([(t,) for t in ["120,866", "111620", "", "1,23", "12a", None, "1,234,567"]],
                                "t string")
    assert [r[0] for r in odo.select(parse_odometer(F.col("t"))).collect()] == [
        120866, 111620, None, None, None, None, 1234567]


def test_price_path_and_neighbours(spark):
    starts = [datetime(2021, 3, d, 10) for d in (1, 2, 3)]
    df = auctions(spark, [{"auction_floor_price": f, "auction_start_time": s,
                           "auction_end_time": s.replace(hour=12)}
                          for f, s in zip([1000.0, 900.0, 1100.0], starts)])
    table = features.create_features(df)
    got = by_id(table, "auction_gross_run_number_calc", "percentage", "lagged_auction_floor_price",
                "previous_floor_price", "between_auctions")
    assert got["1000"] == (1, 1.0, 900.0, None, None)
    assert got["1001"] == (2, 0.9, 1100.0, 1000.0, 24.0)
    assert got["1002"] == (3, 1.1, None, 900.0, 24.0)
    row = table.first()
    assert (row.first_price, row.percentage_max, row.percentage_min, row.time_discount) == (1000.0, 1.1, 0.9, 0)
    falling = auctions(spark, [{"auction_floor_price": f, "auction_start_time": s}
                               for f, s in zip([1000.0, 900.0, 800.0], starts)])
    assert {r.time_discount for r in features.price_path_features(falling).collect()} == {1}


def test_null_lister_and_zero_first_price(spark):
    df = auctions(spark, [
        {"lister_user_id": None, "auction_vehicle_id": 5},
        {"auction_vehicle_id": 6, "auction_floor_price": 0.0, "auction_start_time": datetime(2021, 3, 1)},
        {"auction_vehicle_id": 6, "auction_floor_price": 500.0, "auction_start_time": datetime(2021, 3, 2)},
    ])
    got = by_id(features.create_features(df), "auction_gross_run_number_calc", "first_price", "percentage",
                "time_discount")
    assert got["1000"] == (None, None, None, 0)
    assert got["1001"] == (1, 0.0, None, 0) and got["1002"] == (2, 0.0, None, 0)


def test_flags(spark):
    df = auctions(spark, [
        {"auction_high_bid": 1200.0, "auction_floor_price": 1000.0},
        {"auction_high_bid": float("nan"), "auction_floor_price": 1000.0},
        {"auction_high_bid": 1200.0, "auction_is_gross_sold": True, "auction_floor_price": 1000.0},
        {"auction_floor_price": 999.0, "auction_is_green_light": None},
    ])
    got = by_id(features.flag_features(df), "failed", "liquidation", "auction_is_green_light", "auction_premium")
    assert got["1000"][:2] == (1, 1) and got["1001"][:2] == (0, 1) and got["1002"][:2] == (0, 1)
    assert got["1003"][1:3] == (1, None)


def test_filters_strict_and_inclusive(spark):
    df = auctions(spark, [
        {"auction_floor_price": 500.0, "auction_odometer": 100},
        {"auction_floor_price": 500.5, "auction_odometer": 1},
        {"auction_floor_price": 600.0, "auction_odometer": 500000},
        {"auction_floor_price": 600.0, "auction_odometer": None},
        {"auction_floor_price": float("nan"), "auction_odometer": 10},
    ])
    kept = {r.auction_id for r in quality.filter_ranges(df, 500, 1, 500000).collect()}
    assert kept == {"1001", "1002"}
    assert quality.filter_ranges(df).count() == 5


def test_frequency_is_strict(spark):
    rows = [{"vehicle_vin": "A"}] * 3 + [{"vehicle_vin": "B"}] * 2 + [{"vehicle_vin": None}] * 4
    df = auctions(spark, rows)
    kept = quality.filter_frequent_vin(df, 2)
    assert {r.vehicle_vin for r in kept.collect()} == {"A"}


def test_rare_missing(spark):
    rows = [{} for _ in range(200)]
    rows[0]["auction_odometer"] = None  # 0.5 % missing: qualifies
    rows[0]["auction_private_lane"] = "x"
    rows[1]["auction_private_lane"] = "x"
    for i in range(2, 200):
        rows[i]["auction_private_lane"] = "lane"
    rows[5]["lister_dealer_territory"] = None  # with the next, 1.0 % missing: kept
    rows[6]["lister_dealer_territory"] = None
    kept, summary = quality.drop_rare_missing(auctions(spark, rows))
    assert kept.count() == 199
    pct = {r.column_name: r.null_percent for r in summary.collect()}
    assert pct == {"auction_odometer": 0.5, "lister_dealer_territory": 1.0, "auction_sale_amount": 100.0}


def test_missing_summary_empty(spark):
    assert quality.missing_summary(auctions(spark, [{}]).limit(0)).count() == 0


def test_quarantine_codes(spark):
    df = auctions(spark, [
        {"auction_end_time": None, "vehicle_vin": "  "},
        {"auction_start_time": datetime(2021, 3, 2), "auction_odometer": 0, "lister_user_id": None},
        {"auction_high_bid": float("nan"), "auction_is_private": None},
        {"auction_start_time": None},
    ])
    got = by_id(quality.quarantine_bad_rows(df), "reasons")
    assert got == {"1000": (["end_time", "vin"],), "1001": (["lister", "odometer", "start_after_end"],),
                   "1002": (["flag", "high_bid"],)}


def test_dummies(spark):
    df = spark.createDataFrame([("1", "a"), ("2", None), ("3", "a"), ("4", "b")], "auction_id string, c string")
    assert [tuple(r) for r in encoding.dummies_drop_first(df, ["c"]).collect()] == [("4", "c_b")]
    ref = encoding.dummies_reference_level(df, ["c"], ["c_b"]).orderBy("auction_id").collect()
    assert [tuple(r) for r in ref] == [("1", "c_a"), ("3", "c_a")]


def test_hourly_rollup_all_null(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None, None, None, None, None)],
        "hours_since_start int, auction_ending_amount double, auction_premium double, auction_bid_count bigint, "
        "auction_view_count bigint, auction_distinct_bidding_users_count bigint, "
        "auction_distinct_viewing_users_count bigint, auction_is_gross_sold int, auction_id string")
    row = rollups.hourly_rollup(df).first()
    assert tuple(row) == (1, 0.0, 0.0, 0, 0, 0, 0, 0, 0)


def test_sorted_positions(spark):
    df = auctions(spark, [{"auction_vehicle_id": v, "auction_start_time": datetime(2021, 3, d)}
                          for v, d in [(3, 1), (1, 2), (1, 1), (2, 5), (None, 1)]])
    got = rollups.sorted_auctions(features.with_run_numbers(df))
    order = [r.auction_id for r in got.orderBy("position").collect()]
    assert order == ["1002", "1001", "1003", "1000", "1004"]
    assert sorted(r.position for r in got.collect()) == [1, 2, 3, 4, 5]


def test_low_variance_columns_name_the_removed_ones(spark):
    rows = spark.createDataFrame([(1.0, 5, None), (3.0, 5, 1.0), (None, 6, 1.5)], "a double, b int, c double")
    found = {r["column_name"]: r["kept"] for r in quality.low_variance_columns(rows, ["a", "b", "c"], 0.5).collect()}
    assert found == {"a": True, "b": False, "c": False}  # population variances 1, 2/9 and 1/16


def test_columns_in_two_roles_fail(spark):
    rows = [("grid", "misc", "auction_id", 0), ("grid", "cat_controls", "Colour ", 0), ("grid", "num_controls", "colour", 0),
            ("other", "num_controls", "price", 0), ("other", "dvs", "price", 0)]
    table = spark.createDataFrame(rows, "config_name string, role string, column_name string, ordinal int")
    with pytest.raises(ValueError, match="cat_controls/num_controls=1"):
        config.resolve_config(table, "grid")
    assert config.resolve_config(table, "other").num_controls == ["price"]
    with pytest.raises(ValueError, match="dvs/num_controls=1"):
        config.resolve_config(table, "other", roles=config.ROLES)


def test_legacy_matrix_encodes_text_and_declared_categories(spark):
    rows = spark.createDataFrame([("1", "a", 2, 7, 1.5), ("2", "b", 1, None, None), ("3", None, 1, 9, 0.0)],
                                 "auction_id string, colour string, week_num_cat int, flag int, price double")
    found = encoding.preprocess_legacy(rows, ["colour", "week_num_cat", "flag"], ["price"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("1", "week_num_cat_2", 1.0), ("2", "colour_b", 1.0), ("1", "flag", 7.0), ("2", "flag", None), ("3", "flag", 9.0),
        ("1", "price", 1.5), ("2", "price", None), ("3", "price", 0.0)], key=str)


def test_frequent_codes_do_not_move_the_auctions(spark):
    public = spark.range(3000).selectExpr("concat('code', id % 4) as vehicle_vin", "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        found = quality.filter_frequent_vin(public, 700)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_left_out_values_still_count_as_missing(spark):
    df = auctions(spark, [{"auction_private_lane": x, "auction_high_bid": y, "auction_odometer": z}
                          for x, y, z in [(None, 1.0, 5), ("a", float("nan"), 6), ("b", None, None), ("c", 2.0, 7)]])
    narrow = quality.outlined(df, ["auction_id", "auction_odometer"])
    assert narrow.columns == ["auction_id", "auction_odometer", "missing"]
    whole = quality.filled(narrow, df.schema)
    assert whole.dtypes == df.dtypes
    assert by_id(whole, "auction_odometer") == by_id(df, "auction_odometer")
    assert sorted(map(tuple, quality.missing_summary(whole).collect())) == sorted(map(tuple, quality.missing_summary(df).collect()))


def test_features_follow_from_their_source_columns(spark):
    df = auctions(spark, [{"auction_vehicle_id": i % 3, "lister_user_id": i % 2 or None, "auction_floor_price": 900.0 + 50 * i,
                           "auction_high_bid": 1000.0, "auction_is_gross_sold": i % 4 == 0,
                           "auction_start_time": datetime(2021, 3, 1 + i, 10), "auction_end_time": datetime(2021, 3, 1 + i, 11 + i)} for i in range(9)])
    whole = features.create_features(df)
    by_source = {}
    for c in whole.columns:
        if c not in df.columns:
            by_source.setdefault(tuple(features.source_columns([c])), []).append(c)
    assert len(by_source) > 3
    for source, made in by_source.items():
        narrow = quality.filled(quality.outlined(df, list(source)), df.schema)
        assert by_id(features.create_features(narrow), *made) == by_id(whole, *made)
