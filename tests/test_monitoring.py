"""Prediction intervals, drift, re-run effects and replayed deliveries; all rows here are made up for the tests."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.operators.drift import category_drift, numeric_drift
from gavel.operators.intervals import prediction_intervals
from gavel.operators.rerun_effects import rerun_price_effect
from tests.rows import auctions


def test_interval_widths_over_many_ranges(spark):
    draw = random.Random(3)
    rows = [(str(i), f"week-9 price week-{draw.randint(50, 56)}", draw.choice(["price", "bids"]), "m",
             draw.choice([1.0, 5.0, 5.0, draw.random() * 9, math.nan, math.inf]), draw.choice([0.0, 0.0, 0.0, None])) for i in range(400)]
    rows += [("x", "price week-", "price", "m", 1.0, 0.0), ("y", "price", "price", "m", 1.0, 0.0), rows[0]]
    table = spark.createDataFrame(rows, "auction_id string, experiment string, dv string, model string, observed double, prediction double")
    got = {r.auction_id: r for r in prediction_intervals(table, ranges=7).collect()}
    assert set(got) == {str(i) for i in range(400)}
    for key, name, dv, _, observed, prediction in rows[:400]:
        week = int(name[-2:])
        errors = sorted(abs(o) for _, e, d, _, o, p in rows[:400] if d == dv and int(e[-2:]) < week and p is not None and math.isfinite(o))
        k = -(-9 * (len(errors) + 1) // 10)
        half = errors[k - 1] if k <= len(errors) else None
        assert (got[key].calibration_rows, got[key].half_width) == (len(errors), half)
        known = half is not None and prediction is not None
        assert got[key].upper == (half if known else None)
        assert got[key].inside == (observed <= half if known and math.isfinite(observed) else None)


def test_drift_over_many_ranges(spark):
    draw = random.Random(4)
    rows = [(draw.choice([0, 0, 60, 61]), draw.choice([None, math.nan, 1.0, 2.0, draw.gauss(0, 2)]), draw.choice(["a", "A", None, "b"])) for _ in range(500)]
    rows += [(62, None, "new")]
    table = spark.createDataFrame(rows, "period int, x double, kind string")
    for week, n, drift in numeric_drift(table, ["x"], ranges=6).select("week_num", "n", "drift").collect():
        old, new = (np.array([x for p, x, _ in rows if p == period and x is not None and x == x]) for period in (0, week))
        assert n == len(new)
        assert drift == (pytest.approx(max(abs((old <= x).mean() - (new <= x).mean()) for x in [*old, *new])) if n else None)
    found = {r.week_num: r for r in category_drift(table, ["kind"]).collect()}
    assert set(found) == {60, 61, 62} and found[62].drift == pytest.approx(1) and found[62].n == 1
    old, new = ([k for p, _, k in rows if p == period] for period in (0, 60))
    assert found[60].drift == pytest.approx(sum(abs(old.count(k) / len(old) - new.count(k) / len(new)) for k in ("a", "A", None, "b")) / 2)
    untrained = table.where("period > 0")
    assert {r.drift for r in numeric_drift(untrained, ["x"]).unionByName(category_drift(untrained, ["kind"])).collect()} == {None}


def bids(spark):
    draw = random.Random(5)
    rows = []
    for vehicle in range(40):
        for run in range(1, draw.choice([1, 2, 3, 4]) + 1):
            end = datetime(2021, 3, 1) + timedelta(days=draw.randint(0, 40))
            rows.append({"auction_vehicle_id": vehicle, "auction_gross_run_number": run, "auction_end_time": end, "auction_high_bid": draw.uniform(500, 900)})
    # A run number that one vehicle alone has, in a row of its own: its effect is not determined.
    rows.append({"auction_vehicle_id": 99, "auction_gross_run_number": 9, "auction_high_bid": 700.0})
    rows.append({"auction_vehicle_id": 0, "auction_gross_run_number": 2, "auction_high_bid": 0.0})
    rows.append({"auction_vehicle_id": 0, "auction_gross_run_number": 2, "auction_high_bid": math.nan})
    return auctions(spark, rows).withColumn("auction_gross_run_number_calc", F.col("auction_gross_run_number"))


def test_rerun_effects_equal_a_fit_with_all_columns(spark):
    table = bids(spark)
    got = {r.run_number: r for r in rerun_price_effect(table).collect()}
    rows = [r for r in table.collect() if r.auction_high_bid > 0]
    vehicles = np.array([r.auction_vehicle_id for r in rows])
    weeks = np.array([(r.auction_end_time - datetime(2021, 3, 1)).days // 7 for r in rows])
    runs = np.array([r.auction_gross_run_number for r in rows])
    y = np.log([r.auction_high_bid for r in rows])
    x = np.column_stack([runs == n for n in (2, 3, 4, 9)] + [weeks == w for w in set(weeks)] + [vehicles == v for v in set(vehicles)]).astype(float)
    inverse = np.linalg.pinv(x.T @ x)
    coef = inverse @ x.T @ y
    scores = np.array([x[vehicles == v].T @ (y - x @ coef)[vehicles == v] for v in set(vehicles)])
    se = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    assert set(got) == {2, 3, 4, 9} and (got[9].runs, got[9].coef, got[9].se) == (1, None, None)
    for i, n in enumerate((2, 3, 4)):
        assert got[n].runs == (runs == n).sum()
        assert got[n].coef == pytest.approx(coef[i]) and got[n].se == pytest.approx(se[i])
    dearer = table.withColumn("auction_high_bid", F.col("auction_high_bid") * F.when(F.col("auction_vehicle_id") == 3, 7.0).otherwise(1.0))
    assert {r.run_number: r.coef for r in rerun_price_effect(dearer).collect()} == pytest.approx({n: r.coef for n, r in got.items()})
    assert rerun_price_effect(table.limit(0)).collect() == []
