"""What was known of an auction's vehicle and lister when the auction started.

Ends and starts are dealt into ranges of one order (vehicle or lister, then
time), so that a lister with much of the table spreads over many tasks.  Running
counts within a range are completed with what earlier ranges hold of the same
vehicle or lister.  No pairs of auctions are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.skewed import across_ranges, in_ranges

OWNER = ["kind", "owner"]
# What is read of an auction.
COLUMNS = ["auction_id", "auction_vehicle_id", "lister_user_id", "auction_start_time", "auction_end_time", "auction_floor_price",
           "auction_high_bid", "auction_is_gross_sold"]


def _events(auctions: DataFrame, kind: str, owner: str) -> DataFrame:
    """An end (turn 0) and a start (turn 1) of every auction with an ``owner`` and a start; other auctions only end."""
    end, start = F.col("auction_end_time"), F.col("auction_start_time")
    run = F.struct(end.alias("at"), "auction_id", "auction_floor_price", "auction_high_bid")
    moments = F.array(F.struct(end.alias("at"), F.lit(0).alias("turn")), F.struct(start.alias("at"), F.lit(1).alias("turn")))
    return (auctions.where(F.col(owner).isNotNull())
            .select(F.lit(kind).alias("kind"), F.col(owner).alias("owner"), "auction_id", run.alias("run"),
                    F.coalesce("auction_is_gross_sold", F.lit(False)).cast("int").alias("sold"),
                    F.coalesce(end <= start, F.lit(False)).alias("early"), F.explode(moments).alias("moment"))
            .select("*", "moment.*").drop("moment").where("at is not null")
            .withColumn("ended", F.when(F.col("turn") == 0, F.col("run"))).drop("run"))


def known_at_start(auctions: DataFrame, ranges: int | None = None) -> DataFrame:
    """Earlier runs of each auction's vehicle and lister: those that ended by the time it started.

    ``auctions`` has distinct auction_ids.  Returns auction_id, vehicle_runs,
    last_floor_price and last_high_bid (of the vehicle's earlier run that ended
    last), lister_runs, lister_sold_runs and lister_sell_through.  An auction
    is never its own earlier run, even if it ended before its start.  Without a
    start nothing is known: counts are 0, the rest is null.  ``ranges`` sets how
    many ranges the events are dealt into.
    """
    events = _events(auctions, "vehicle", "auction_vehicle_id").unionByName(_events(auctions, "lister", "lister_user_id"))
    rows = in_ranges(events, [*map(F.col, OWNER), F.col("at"), F.col("turn"), F.col("auction_id")], ranges, "known")

    sold = F.when(F.col("turn") == 0, F.col("sold"))
    parts = across_ranges(rows, OWNER, {"runs": F.count("ended"), "sold_runs": F.sum(sold), "latest": F.max("ended")})
    earlier = Window.partitionBy(*OWNER).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", *OWNER, F.sum("runs").over(earlier).alias("runs_before"),
                           F.sum("sold_runs").over(earlier).alias("sold_before"), F.max("latest").over(earlier).alias("latest_before"))
    so_far = (Window.partitionBy("part", *OWNER).orderBy("at", "turn", "auction_id")
              .rowsBetween(Window.unboundedPreceding, -1))

    def total(inside: Column, before: str) -> Column:
        return F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))

    known = (rows.withColumns({"runs": F.count("ended").over(so_far), "sold_runs": F.sum(sold).over(so_far),
                               "latest": F.max("ended").over(so_far)})
             .join(F.broadcast(carried), ["part", *OWNER], "left")  # two rows a range at most
             .where("turn = 1 or early")
             .select("auction_id", "kind", "turn", F.coalesce("latest", "latest_before").alias("latest"),
                     (total(F.col("runs"), "runs_before") - F.col("early").cast("int")).alias("runs"),
                     (total(F.col("sold_runs"), "sold_before") - F.when(F.col("early"), F.col("sold")).otherwise(0)).alias("sold_runs")))

    def of(kind: str, turn: int, column: str) -> Column:
        return F.max(F.when((F.col("kind") == kind) & (F.col("turn") == turn), F.col(column)))

    found = (known.unionByName(auctions.select("auction_id"), allowMissingColumns=True).groupBy("auction_id")
             .agg(of("vehicle", 1, "latest").alias("latest"), of("vehicle", 0, "latest").alias("before_own"),
                  *(F.coalesce(of(kind, 1, column), F.lit(0)).cast("long").alias(name) for name, kind, column in (
                      ("vehicle_runs", "vehicle", "runs"), ("lister_runs", "lister", "runs"), ("lister_sold_runs", "lister", "sold_runs")))))
    # Where the latest run is the auction itself, the one before its own end takes its place.
    latest = F.when(F.col("latest.auction_id") == F.col("auction_id"), F.col("before_own")).otherwise(F.col("latest"))
    return found.withColumn("latest", latest).select(
        "auction_id", "vehicle_runs", F.col("latest.auction_floor_price").alias("last_floor_price"),
        F.col("latest.auction_high_bid").alias("last_high_bid"), "lister_runs", "lister_sold_runs",
        F.when(F.col("lister_runs") > 0, F.col("lister_sold_runs") / F.col("lister_runs")).alias("lister_sell_through"))
