"""Windows over split vehicles, comparable sales and outcome versions against plain computations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gavel.operators import features, skewed
from gavel.operators.comparables import comparable_sales
from gavel.operators.history import version_history
from gavel.operators.known import known_at_start
from gavel.operators.survival import time_to_sale
from gavel.sources import extracts
from tests.conftest import normalise
from tests.rows import auctions as make_auctions

START = datetime(2022, 1, 1)


def plain_windows(rows):
    """The same features with every vehicle in one task."""
    runs, path, near = features.run_numbering(rows), features.price_path_features(rows), features.neighbour_auctions(rows)
    return runs.join(path, "auction_id").join(near, "auction_id").select(skewed.COLUMNS)


@pytest.mark.parametrize("ranges", [1, 9])
def test_split_vehicles_have_the_features_of_whole_ones(spark, mid_dir, ranges):
    rows = extracts.latest_version(spark.read.parquet(f"{mid_dir}/skewed_runs.parquet")).cache()
    found = skewed.vehicle_features(rows, ranges)
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, plain_windows(rows).collect()))


def test_split_vehicle_of_equal_and_missing_values(spark):
    r = random.Random(4)
    rows = make_auctions(spark, [{
        "lister_user_id": r.choice([10, 11, None]), "auction_start_time": r.choice([None, START, START + timedelta(days=r.randint(0, 3))]),
        "auction_floor_price": r.choice([float("nan"), 0.0, -50.0, 100.0, 120.5]), "auction_vehicle_id": r.choice([1, 1, 1, 2, 3]),
        "auction_end_time": START + timedelta(hours=r.randint(0, 90))} for _ in range(300)]).cache()
    found = skewed.vehicle_features(rows, 12)
    assert normalise(map(tuple, found.collect())) == normalise(map(tuple, plain_windows(rows).collect()))
    assert skewed.vehicle_features(rows.limit(0), 3).collect() == []


def test_no_range_holds_a_hot_vehicle_whole(spark):
    rows = make_auctions(spark, [{"auction_start_time": START + timedelta(minutes=i)} for i in range(400)])
    dealt = skewed.in_ranges(rows, [F.col("auction_vehicle_id"), *skewed._run_order()], 8, "ranges")
    assert dealt.groupBy("part").count().agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("days", [1, 2, 7])
def test_comparable_sales_equal_all_pairs(spark, days):
    r = random.Random(days)
    rows = [{"vehicle_vin": r.choice(["A", "A", "A", "B", None]), "auction_is_gross_sold": r.choice([True, True, False, None]),
             "auction_sale_amount": r.choice([None, float("nan"), 5.0, 7.0, 7.0, 9.5, 20.0]),
             "auction_start_time": r.choice([None, START + timedelta(hours=12 * r.randint(0, 30))]),
             "auction_end_time": START + timedelta(hours=12 * r.randint(0, 30))} for _ in range(300)]
    found = {row["auction_id"]: tuple(row)[1:] for row in comparable_sales(make_auctions(spark, rows), days).collect()}
    assert len(found) == len(rows)
    for i, a in enumerate(rows):
        amounts = [s["auction_sale_amount"] for j, s in enumerate(rows) if j != i and a["auction_start_time"] and a["vehicle_vin"]
                   and s["vehicle_vin"] == a["vehicle_vin"] and s["auction_is_gross_sold"] and s["auction_sale_amount"] is not None
                   and s["auction_sale_amount"] == s["auction_sale_amount"]
                   and timedelta(0) < a["auction_start_time"] - s["auction_end_time"] <= timedelta(days=days)]
        count, mean, low, high = found[str(1000 + i)]
        assert (count, low, high) == (len(amounts), min(amounts, default=None), max(amounts, default=None)), i
        assert mean == (pytest.approx(sum(amounts) / count) if amounts else None)


def test_outcomes_that_return_start_a_new_version(spark):
    outcomes = [(False, None), (False, None), (True, 900.0), (True, float("nan")), (True, float("nan")), (False, None)]
    days = [START + timedelta(days=i) for i in range(6)]
    rows = [{"auction_id": "7", "auction_is_gross_sold": s, "auction_sale_amount": a, "extracted_at": d}
            for (s, a), d in zip(outcomes, days)]
    found = version_history(make_auctions(spark, [*rows, rows[2], rows[2]]).repartition(4)).orderBy("version").collect()
    assert [(r["version"], r["valid_from"], r["valid_to"]) for r in found] == [
        (1, days[0], days[2]), (2, days[2], days[3]), (3, days[3], days[5]), (4, days[5], None)]
    assert found[3]["auction_sale_amount"] is None and found[3]["auction_is_gross_sold"] is False


@pytest.mark.parametrize("ranges", [1, 11])
def test_known_at_start_equals_all_pairs(spark, ranges):
    r = random.Random(ranges)
    rows = [{"auction_id": str(i), "auction_vehicle_id": r.choice([1, 1, 1, 2, 3]), "lister_user_id": r.choice([10, 10, 11, None]),
             "auction_floor_price": r.choice([None, 5.0, 7.0, 9.5]), "auction_high_bid": float(i),
             "auction_is_gross_sold": r.choice([True, False, None]),
             "auction_start_time": r.choice([None, *[START + timedelta(hours=r.randint(0, 40))] * 5]),
             "auction_end_time": START + timedelta(hours=r.randint(0, 40))} for i in range(250)]
    found = {row["auction_id"]: tuple(row)[1:] for row in known_at_start(make_auctions(spark, rows), ranges).collect()}
    assert len(found) == len(rows)
    for a in rows:
        earlier = [e for e in rows if e is not a and a["auction_start_time"] and e["auction_end_time"] <= a["auction_start_time"]]
        runs = [e for e in earlier if e["auction_vehicle_id"] == a["auction_vehicle_id"]]
        last = max(runs, key=lambda e: (e["auction_end_time"], e["auction_id"]), default={})
        listed = [e for e in earlier if e["lister_user_id"] == a["lister_user_id"] is not None]
        sold = sum(e["auction_is_gross_sold"] is True for e in listed)
        assert found[a["auction_id"]] == (len(runs), last.get("auction_floor_price"), last.get("auction_high_bid"),
                                          len(listed), sold, sold / len(listed) if listed else None), a


def test_unsold_share_by_hand(spark):
    # Vehicle: (days of its auctions, day of its sale); the auction after the first sale changes nothing.
    vehicles = {1: ([0, 3], 3), 2: ([0, 3, 9], 3), 3: ([2, 7], None), 4: ([1], 1), 5: ([0, 8], 8)}
    rows = [{"auction_vehicle_id": v, "auction_end_time": START + timedelta(days=d), "auction_is_gross_sold": sale is not None and d >= sale}
            for v, (days, sale) in vehicles.items() for d in days]
    found = time_to_sale(make_auctions(spark, rows)).orderBy("days").collect()
    assert [tuple(r)[1:4] for r in found] == [(0, 5, 1), (3, 4, 2), (8, 1, 1)]
    assert [r["unsold_share"] for r in found] == pytest.approx([0.8, 0.4, 0.0])
