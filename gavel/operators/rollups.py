"""Grouped reports over auctions and their features.

All are hash aggregates with a partial (map-side) phase, so a hot key (one
vehicle code holds about a tenth of all rows, a few dealer groups list
several percent) shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double

ROLLUP_SUMS = [
    "auction_ending_amount",
    "auction_premium",
    "auction_bid_count",
    "auction_view_count",
    "auction_distinct_bidding_users_count",
    "auction_distinct_viewing_users_count",
    "auction_is_gross_sold",
]


def hourly_rollup(features: DataFrame, hour: str = "hours_since_start") -> DataFrame:
    """Money, bidding and sales activity per non-null hour bucket.

    Sums skip nulls and are 0 for an hour with no non-null value; auction_id
    is the count of non-null ids.  The sold flag is summed as 0/1.
    """
    sold = F.col("auction_is_gross_sold")
    if dict(features.dtypes)["auction_is_gross_sold"] == "boolean":
        sold = sold.cast("int")
    src = features.filter(F.col(hour).isNotNull()).select(
        F.col(hour).alias("hours_since_start"),
        *[F.col(c) for c in ROLLUP_SUMS if c != "auction_is_gross_sold"],
        sold.alias("auction_is_gross_sold"), "auction_id")
    money = ("auction_ending_amount", "auction_premium")
    aggs = [(F.coalesce(F.sum(c), F.lit(0.0)) if c in money
             else F.coalesce(F.sum(c), F.lit(0)).cast("bigint")).alias(c)
            for c in ROLLUP_SUMS]
    aggs.append(F.count("auction_id").alias("auction_id"))
    return src.groupBy("hours_since_start").agg(*aggs)


def distinct_hours(features: DataFrame) -> DataFrame:
    """Distinct hours_since_start values, null included when present."""
    return features.select("hours_since_start").distinct()


def price_path_subsets(features: DataFrame) -> DataFrame:
    """Rows whose percentage_max is <= 1.0, and rows whose percentage_max is > 1.2."""
    pmax = F.col("percentage_max")
    counts = features.agg(F.count_if(pmax <= 1.0).alias("max_le_1.0"),
                          F.count_if(pmax > 1.2).alias("max_gt_1.2"))
    return (counts.unpivot([], ["`max_le_1.0`", "`max_gt_1.2`"], "subset", "n")
            .select("subset", F.col("n").cast("bigint").alias("n")))


def normalised_territory(col: str = "lister_dealer_territory"):
    """Territory trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def weekly_sell_through(public_with_week: DataFrame) -> DataFrame:
    """Runs, sold runs, sell-through and gross sales per (week_num, territory)."""
    sold = F.col("auction_is_gross_sold") == F.lit(True)
    src = (public_with_week.filter(F.col("week_num").isNotNull())
           .select("week_num", normalised_territory().alias("territory"),
                   sold.alias("_sold"), "auction_sale_amount"))
    return (src.groupBy("week_num", "territory").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("_sold").alias("sold_runs"),
        F.coalesce(F.sum(F.when(F.col("_sold"), F.col("auction_sale_amount"))), F.lit(0.0))
        .alias("gross_sales"))
        .withColumn("sell_through", F.col("sold_runs") / F.col("runs"))
        .select("week_num", "territory", "runs", "sold_runs", "sell_through", "gross_sales"))


def relist_outcomes(features: DataFrame) -> DataFrame:
    """Sale rate and reserve level by run number of a vehicle with one lister."""
    run = F.col("auction_gross_run_number_calc")
    return (features.filter(run.isNotNull()).groupBy("auction_gross_run_number_calc").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("auction_is_gross_sold") == 1).alias("sold_runs"),
        F.avg(clean_double(F.col("percentage"))).alias("avg_percentage"),
        F.avg(clean_double(F.col("auction_floor_price"))).alias("avg_floor_price"),
        F.count_if(F.col("auction_gross_run_number_calc_max") > run).alias("relisted_after"))
        .withColumn("sell_through", F.col("sold_runs") / F.col("runs"))
        .select("auction_gross_run_number_calc", "runs", "sold_runs", "sell_through",
                "avg_percentage", "avg_floor_price", "relisted_after"))


def vehicle_history(with_runs: DataFrame) -> DataFrame:
    """Per vehicle: runs, listers, first and last end, ever sold, last status.

    ``with_runs`` carries auction_gross_run_number_calc.  The last status is
    taken by ``max_by`` over the vehicle's run order (run number, start time,
    auction_id, nulls last), so no window or sort over the vehicle is needed.
    """
    rn, start = F.col("auction_gross_run_number_calc"), F.col("auction_start_time")
    order_key = F.struct(rn.isNull(), rn, start.isNull(), start, F.col("auction_id"))
    return with_runs.groupBy("auction_vehicle_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("lister_user_id").alias("distinct_listers"),
        F.min("auction_end_time").alias("first_end_time"),
        F.max("auction_end_time").alias("last_end_time"),
        F.coalesce(F.bool_or(F.col("auction_is_gross_sold") == F.lit(True)), F.lit(False))
        .alias("ever_sold"),
        F.max_by("auction_status", order_key).alias("last_status"))


def lister_summary(auctions: DataFrame) -> DataFrame:
    """Per non-null lister: volume, vehicles, relists, sales and average reserve."""
    sold = F.col("auction_is_gross_sold") == F.lit(True)
    return (auctions.filter(F.col("lister_user_id").isNotNull()).groupBy("lister_user_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("auction_vehicle_id").alias("vehicles"),
        F.count_if(sold).alias("sold_runs"),
        F.coalesce(F.sum(F.when(sold, F.col("auction_sale_amount"))), F.lit(0.0)).alias("gross_sales"),
        F.avg(clean_double(F.col("auction_floor_price"))).alias("avg_floor_price"))
        .withColumn("relists", F.col("runs") - F.col("vehicles"))
        .withColumn("sell_through", F.col("sold_runs") / F.col("runs"))
        .select("lister_user_id", "runs", "vehicles", "relists", "sold_runs", "sell_through",
                "gross_sales", "avg_floor_price"))


def sorted_auctions(with_runs: DataFrame) -> DataFrame:
    """auction_id, vehicle and its 1-based position in vehicle-history order.

    The position comes from a global sort (range-partitioned, so it scales)
    followed by a row index; no single-partition window is used.
    """
    ordered = with_runs.orderBy(
        F.col("auction_vehicle_id").asc_nulls_last(),
        F.col("auction_gross_run_number_calc").asc_nulls_last(),
        F.col("auction_start_time").asc_nulls_last(),
        F.col("auction_id").asc())
    # Tag each sorted row with its partition and a per-partition increasing
    # id, and materialise that once (checkpoint), so the offsets below and
    # the rows they shift come from the same sort.
    indexed = ordered.select(
        "auction_id", "auction_vehicle_id",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id")).checkpoint()
    # One row per partition: its first id and the rows in earlier partitions.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_min"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return (indexed.join(F.broadcast(offsets.select("_part", "_min", "_offset")), on="_part")
            .select("auction_id", "auction_vehicle_id",
                    (F.col("_id") - F.col("_min") + F.col("_offset") + 1).cast("bigint").alias("position")))
