"""Run numbers, price paths and neighbouring runs where one vehicle holds much of the table.

A window over a vehicle keeps all its rows in one task.  Here the table is dealt
into ranges of the windows' own order, so that a vehicle of any size spreads over
neighbouring ranges.  Windows work inside each range; what the ranges before and
after hold of the same group (counts, extremes, edge rows) is summed up in one
row per range and carried over.  Only the groups at the edges of a range can go
on in another: the carried rows are fewer than twice the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double, seconds_between
from gavel.sources.tables import stored

RUNS = ["auction_vehicle_id", "lister_user_id"]
VEHICLE = ["auction_vehicle_id"]
COLUMNS = ["auction_id", "auction_vehicle_id", "lister_user_id", "auction_gross_run_number_calc",
           "auction_gross_run_number_calc_max", "first_price", "auction_floor_price_max", "auction_floor_price_min",
           "percentage", "percentage_max", "percentage_min", "time_discount", "lagged_auction_floor_price",
           "previous_floor_price", "lagged_auction_end_time", "previous_auction_end_time", "between_auctions"]


def in_ranges(df: DataFrame, order: list[Column], ranges: int | None, name: str) -> DataFrame:
    """``df`` dealt by ranges of ``order`` and written, with the number of each row's range as ``part``."""
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return stored(dealt.withColumn("part", F.spark_partition_id()), name)


def across_ranges(rows: DataFrame, keys: list[str], summaries: dict[str, Column]) -> DataFrame:
    """(part, keys, summaries) of the groups that lie in more than one part; ``keys`` lead the order of the ranges."""
    edges = rows.groupBy("part").agg(F.min(F.struct(*keys)).alias("a"), F.max(F.struct(*keys)).alias("b"))
    split = (edges.select("part", F.explode(F.array("a", "b")).alias("k")).groupBy("k").agg(F.countDistinct("part").alias("parts"))
             .where("parts > 1").select("k.*").dropna())
    return rows.join(F.broadcast(split), keys).groupBy("part", *keys).agg(*(c.alias(n) for n, c in summaries.items()))


def _run_order() -> list[Column]:
    return [F.col("auction_start_time").asc_nulls_last(), F.col("auction_id").asc()]


def _with_price_path(df: DataFrame, ranges: int | None) -> DataFrame:
    """Run numbers and price extremes of each lister's runs of a vehicle."""
    rows = in_ranges(df.withColumn("floor", clean_double(F.col("auction_floor_price"))),
                      [*map(F.col, RUNS), *_run_order()], ranges, "runs")
    position = F.struct(F.col("auction_start_time").isNull(), "auction_start_time", "auction_id")
    parts = across_ranges(rows, RUNS, {"runs": F.count("*"), "highest": F.max("floor"), "lowest": F.min("floor"),
                                 "first": F.min_by("floor", position)})
    group = Window.partitionBy(*RUNS)
    in_turn = group.orderBy("part")
    carried = parts.select("part", *RUNS, F.coalesce(F.sum("runs").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("runs_before"),
                           F.struct(F.sum("runs").over(group).alias("runs"), F.max("highest").over(group).alias("highest"),
                                    F.min("lowest").over(group).alias("lowest"), F.first("first").over(in_turn).alias("first")).alias("whole"))
    within = Window.partitionBy("part", *RUNS)
    found = (rows.withColumn("number", F.row_number().over(within.orderBy(*_run_order())))
             .withColumn("own", F.struct(F.count("*").over(within).alias("runs"), F.max("floor").over(within).alias("highest"),
                                         F.min("floor").over(within).alias("lowest"),
                                         F.first("floor").over(within.orderBy(*_run_order())).alias("first")))
             .join(F.broadcast(carried), ["part", *RUNS], "left")
             .withColumn("runs", F.when(F.col("lister_user_id").isNotNull(), F.coalesce("whole", "own"))))
    first = F.when(F.col("runs.first") != 0, F.col("runs.first"))
    # Division by one price keeps the order of prices, or turns it round if that price is negative.
    top, bottom = (F.when(first > 0, F.col(a) / first).otherwise(F.col(b) / first)
                   for a, b in (("runs.highest", "runs.lowest"), ("runs.lowest", "runs.highest")))
    return found.select(
        "auction_id", *RUNS, "auction_start_time", "auction_end_time", "auction_floor_price",
        F.when(F.col("runs").isNotNull(), F.col("number") + F.coalesce("runs_before", F.lit(0))).cast("int").alias("auction_gross_run_number_calc"),
        F.col("runs.runs").cast("int").alias("auction_gross_run_number_calc_max"), F.col("runs.first").alias("first_price"),
        F.col("runs.highest").alias("auction_floor_price_max"), F.col("runs.lowest").alias("auction_floor_price_min"),
        (F.col("floor") / first).alias("percentage"), top.alias("percentage_max"), bottom.alias("percentage_min"),
        F.when(top <= 1.0, 1).otherwise(0).alias("time_discount"))


def _with_neighbours(df: DataFrame, ranges: int | None) -> DataFrame:
    """Floor price and end time of the vehicle's runs before and after each row, across listers."""
    order = [F.col("auction_gross_run_number_calc").asc_nulls_last(), *_run_order()]
    rows = in_ranges(df, [F.col("auction_vehicle_id"), *order], ranges, "vehicles")
    run = F.struct(F.col("auction_floor_price").alias("floor"), F.col("auction_end_time").alias("end"))
    position = F.struct(F.col("auction_gross_run_number_calc").isNull(), "auction_gross_run_number_calc",
                        F.col("auction_start_time").isNull(), "auction_start_time", "auction_id")
    in_turn = Window.partitionBy(*VEHICLE).orderBy("part")
    carried = across_ranges(rows, VEHICLE, {"first": F.min_by(run, position), "last": F.max_by(run, position)}).select(
        "part", *VEHICLE, F.lag("last").over(in_turn).alias("before_part"), F.lead("first").over(in_turn).alias("after_part"))
    within = Window.partitionBy("part", *VEHICLE).orderBy(*order)
    return (rows.withColumn("before", F.lag(run).over(within)).withColumn("after", F.lead(run).over(within))
            .join(F.broadcast(carried), ["part", *VEHICLE], "left")
            .withColumn("before", F.coalesce("before", "before_part")).withColumn("after", F.coalesce("after", "after_part"))
            .withColumns({"lagged_auction_floor_price": F.col("after.floor"), "previous_floor_price": F.col("before.floor"),
                          "lagged_auction_end_time": F.col("after.end"), "previous_auction_end_time": F.col("before.end")})
            .withColumn("between_auctions", seconds_between(F.col("previous_auction_end_time"), F.col("auction_end_time")) / 3600.0))


def vehicle_features(auctions: DataFrame, ranges: int | None = None) -> DataFrame:
    """Run numbers, price path and neighbouring runs of every auction, whatever one vehicle holds.

    The same values as :func:`gavel.operators.features.run_numbering`,
    ``price_path_features`` and ``neighbour_auctions`` give, for auctions with
    distinct ids.  ``ranges`` sets how many ranges the table is dealt into
    (default: the session's shuffle partitions).
    """
    needed = auctions.select("auction_id", *RUNS, "auction_start_time", "auction_end_time", "auction_floor_price")
    # Written first, as dealing by ranges reads its input twice.
    return _with_neighbours(_with_price_path(stored(needed, "auctions"), ranges), ranges).select(COLUMNS)
