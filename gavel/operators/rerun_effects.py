"""How the highest bid changes from run to run of the same vehicle.

Least squares of the logarithm of the bid on the vehicle, the calendar week and
the run number.  Vehicles are too many for columns of their own: they are
taken out by working with differences from each vehicle's mean.  What is left
has one term per week and per run number, and only the products of two terms,
summed on the executors, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import stored

NONE = 1e-10  # eigenvalues of the scaled products below this count as zero


def _within_vehicles(rows: DataFrame, value: Column) -> DataFrame:
    """Per vehicle and term: its rows there (``count``), the vehicle's ``size``, and the sum of ``value`` less the vehicle's mean."""
    valued = rows.withColumn("value", value)
    vehicles = valued.groupBy("vehicle").agg(F.count("*").alias("size"), F.avg("value").alias("mean"))
    return (valued.select("vehicle", "value", F.explode(F.array_compact(F.array("run", "week"))).alias("term"))
            .groupBy("vehicle", "term").agg(F.count("*").alias("count"), F.sum("value").alias("value"))
            .join(vehicles, "vehicle")
            .select("vehicle", "term", "count", "size", (F.col("value") - F.col("count") * F.col("mean")).alias("value")))


def _products(entries: DataFrame, place: dict[str, int], x: Column) -> np.ndarray:
    """Sums over vehicles of the products of ``x`` at any two terms."""
    one = entries.select("vehicle", F.col("term").alias("a"), x.alias("x"))
    two = entries.select("vehicle", F.col("term").alias("b"), x.alias("y"))
    out = np.zeros((len(place), len(place)))
    for a, b, total in one.join(two, "vehicle").groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y"))).collect():
        out[place[a], place[b]] = total
    return out


def rerun_price_effect(auctions: DataFrame) -> DataFrame:
    """(run_number, runs, coef, se) for each run number above 1, measured against run 1.

    ``auctions`` carry run numbers.  Rows without a run number, an end time or
    a finite bid above 0 are left out.  Standard errors are clustered by
    vehicle.  Both are null where the data do not determine the effect.  The
    driver holds a square matrix with one row per week and run number.
    """
    bid, end, run = F.col("auction_high_bid"), F.col("auction_end_time"), F.col("auction_gross_run_number_calc")
    rows = stored(auctions.where(run.isNotNull() & end.isNotNull() & (bid > 0) & (bid < float("inf"))).select(
        F.col("auction_vehicle_id").alias("vehicle"), run.alias("number"), F.log(bid).alias("bid"),
        F.when(run > 1, F.concat(F.lit("run "), run)).alias("run"),
        F.concat(F.lit("week "), F.date_sub(F.to_date(end), F.weekday(end))).alias("week")), "bids")
    runs = dict(rows.where("number > 1").groupBy("number").count().collect())
    repeated = rows.groupBy("vehicle").count().where("count > 1")
    rows = stored(rows.join(repeated, "vehicle", "left_semi"), "repeated-bids")

    shared = rows.groupBy("run", "week").count().collect()
    place = {t: i for i, t in enumerate(sorted({t for r in shared for t in (r.run, r.week) if t}))}
    together = np.zeros((len(place), len(place)))
    for r in shared:
        terms = [place[t] for t in (r.run, r.week) if t]
        together[np.ix_(terms, terms)] += r["count"]
    entries = stored(_within_vehicles(rows, F.col("bid")), "vehicle-terms")
    products = together - _products(entries, place, F.col("count") / F.sqrt("size"))
    right = np.zeros(len(place))
    for term, total in entries.groupBy("term").agg(F.sum("value")).collect():
        right[place[term]] = total

    spread = np.diag(products)
    varies = spread > NONE * np.maximum(np.diag(together), 1)
    unit = np.where(varies, 1 / np.sqrt(np.where(varies, spread, 1)), 0)
    values, vectors = np.linalg.eigh(products * np.outer(unit, unit))
    kept = values > NONE
    determined = (vectors[:, ~kept] ** 2).sum(axis=1) < 1e-9
    inverse = np.outer(unit, unit) * ((vectors[:, kept] / values[kept]) @ vectors[:, kept].T)
    effects = inverse @ right

    effect = rows.sparkSession.createDataFrame([(t, float(effects[i])) for t, i in place.items()], "term string, effect double")
    left = rows
    for kind in ("run", "week"):
        left = left.join(F.broadcast(effect.select(F.col("term").alias(kind), F.col("effect").alias(f"{kind}_effect"))), kind, "left")
    errors = _within_vehicles(left, F.col("bid") - F.coalesce("run_effect", F.lit(0.0)) - F.col("week_effect"))
    variance = np.diag(inverse @ _products(stored(errors, "vehicle-errors"), place, F.col("value")) @ inverse)

    found = []
    for number, count in sorted(runs.items()):
        i = place.get(f"run {number}")
        known = i is not None and determined[i]
        found.append((number, count, float(effects[i]) if known else None, float(np.sqrt(max(variance[i], 0))) if known else None))
    return rows.sparkSession.createDataFrame(found, "run_number int, runs bigint, coef double, se double")
