"""Recent sales of the same vehicle code, summarised for every auction.

A sweep over sales and starts in the order of time instead of a join of all
pairs.  The days before a start are one part of the day of the start, whole
days, and one part of the earliest day: running totals within a day serve the
parts, totals of days the rest.  So the rows of a vehicle code are spread over its
days, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double

DAY = 86_400_000_000  # microseconds


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def _two(amounts: Column, descending: bool = False) -> Column:
    """The first two of an array of amounts in order, nulls left out."""
    ordered = F.sort_array(F.array_compact(amounts), asc=not descending)
    return F.slice(ordered, 1, 2)


def _running_totals(events: DataFrame) -> DataFrame:
    """Count, sum, two lowest and two highest amounts of the events so far, within each code, day and side."""
    order = Window.partitionBy("vehicle_vin", "day", "side").orderBy("key", "turn")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    # Whatever is not the lowest loses once against the lowest so far; the lowest loser is the second lowest.
    beaten = F.when(F.col("amount").isNotNull() & F.min("amount").over(before).isNotNull(), F.greatest("amount", F.min("amount").over(before)))
    outdone = F.when(F.col("amount").isNotNull() & F.max("amount").over(before).isNotNull(), F.least("amount", F.max("amount").over(before)))
    return (events.withColumn("beaten", beaten).withColumn("outdone", outdone)
            .withColumns({"sales": F.count("amount").over(so_far), "total": F.sum("amount").over(so_far),
                          "low": F.min("amount").over(so_far), "low2": F.min("beaten").over(so_far),
                          "high": F.max("amount").over(so_far), "high2": F.max("outdone").over(so_far)}))


def comparable_sales(auctions: DataFrame, days: int = 90) -> DataFrame:
    """For each auction, the sales of its vehicle code that ended up to ``days`` days before it started.

    ``auctions`` has distinct auction_ids.  Sales are its rows that are sold
    for a known amount.  Returns auction_id, comparable_count and the average,
    lowest and highest sale amount (null without comparables).  An auction is
    never its own comparable; one without a code or a start has none.
    """
    amount = clean_double(F.col("auction_sale_amount"))
    rows = auctions.select("auction_id", "vehicle_vin", _micros("auction_start_time").alias("start"), _micros("auction_end_time").alias("end"),
                           F.when(F.col("auction_is_gross_sold"), amount).alias("amount"))
    known = rows.where("vehicle_vin is not null")
    sales = known.where("amount is not null and end is not null")
    starts = known.where("start is not null").withColumn("day", F.expr(f"cast(floor(start / {DAY}) as long)"))

    def events(df: DataFrame, day: Column | str, side: int, key: str, turn: int, amount: Column) -> DataFrame:
        return df.select("vehicle_vin", F.expr(day).cast("long").alias("day"), F.lit(side).alias("side"), F.expr(key).alias("key"),
                         F.lit(turn).alias("turn"), amount.alias("amount"), (F.lit(None) if turn == side else F.col("auction_id")).alias("auction_id"))

    # Side 1 sums up a day's sales before a moment, side 0 those from a moment on.  A sale's turn equals its side:
    # at the same moment a start comes first on side 1, and the sale on side 0.
    none = F.lit(None).cast("double")
    totals = _running_totals(
        events(sales, f"floor(end / {DAY})", 1, "end", 1, F.col("amount")).unionByName(
            events(starts, "day", 1, "start", 0, none)).unionByName(
            events(sales, f"floor(end / {DAY})", 0, "-end", 0, F.col("amount"))).unionByName(
            events(starts, f"day - {days}", 0, f"-(start - {days * DAY})", 1, none)))
    parts = totals.where("auction_id is not null").select(
        "auction_id", "sales", "total", F.array("low", "low2").alias("lows"), F.array("high", "high2").alias("highs"))
    if days > 1:
        whole = totals.where("side = 1 and amount is not null").groupBy("vehicle_vin", "day").agg(
            F.count("*").alias("sales"), F.sum("amount").alias("total"), F.min("low").alias("low"), F.min("low2").alias("low2"),
            F.max("high").alias("high"), F.max("high2").alias("high2"))
        asked = starts.select("vehicle_vin", "day").distinct().withColumn("asked", F.lit(True))
        between = Window.partitionBy("vehicle_vin").orderBy("day").rangeBetween(1 - days, -1)  # a row per day
        spans = (whole.join(asked, ["vehicle_vin", "day"], "full").select(
            "vehicle_vin", "day", "asked", F.sum("sales").over(between).alias("sales"), F.sum("total").over(between).alias("total"),
            _two(F.flatten(F.collect_list(F.array("low", "low2")).over(between))).alias("lows"),
            _two(F.flatten(F.collect_list(F.array("high", "high2")).over(between)), True).alias("highs")).where("asked and sales > 0"))
        parts = parts.unionByName(starts.select("auction_id", "vehicle_vin", "day").join(spans, ["vehicle_vin", "day"])
                                  .select(parts.columns))
    own = F.when(F.expr(f"end < start and end >= start - {days * DAY} and vehicle_vin is not null"), F.col("amount"))
    found = (parts.withColumn("own", none).unionByName(rows.select("auction_id", own.alias("own")), allowMissingColumns=True)
             .groupBy("auction_id").agg(F.max("own").alias("own"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), F.sum("total").alias("total"),
                                        _two(F.flatten(F.collect_list("lows"))).alias("lows"),  # six at most
                                        _two(F.flatten(F.collect_list("highs")), True).alias("highs")))

    def without_own(amounts: str) -> Column:
        return F.when(F.get(amounts, F.lit(0)) == F.col("own"), F.get(amounts, F.lit(1))).otherwise(F.get(amounts, F.lit(0)))

    count = F.col("sales") - F.col("own").isNotNull().cast("int")
    return found.select("auction_id", count.alias("comparable_count"),
                        F.when(count > 0, (F.col("total") - F.coalesce("own", F.lit(0.0))) / count).alias("avg_sale_amount"),
                        without_own("lows").alias("min_sale_amount"), without_own("highs").alias("max_sale_amount"))
