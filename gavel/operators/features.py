"""Auction features: calendar, flags, run numbering, price paths, neighbours.

Window features use two keys: G = (lister_user_id, auction_vehicle_id), the
runs of one vehicle by one lister, and V = auction_vehicle_id, the runs of a
vehicle across listers.  :func:`create_features` hash-partitions the input by
vehicle once; both window specs are clustered on a superset of that key, so
Spark sorts within those partitions and needs no second exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import (
    clean_double,
    floor_units_between,
    is_us_holiday,
    seconds_between,
    week_num,
)
from gavel.schema import AUCTION_COLUMNS, CONDITION_FLAGS

G = ["lister_user_id", "auction_vehicle_id"]
V = ["auction_vehicle_id"]


def _run_order() -> list[Column]:
    return [F.col("auction_start_time").asc_nulls_last(), F.col("auction_id").asc()]


def _g_window(ordered: bool = False) -> Window:
    w = Window.partitionBy(*G)
    return w.orderBy(*_run_order()) if ordered else w


def _v_window() -> Window:
    return Window.partitionBy(*V).orderBy(
        F.col("auction_gross_run_number_calc").asc_nulls_last(),
        F.col("auction_start_time").asc_nulls_last(),
        F.col("auction_id").asc(),
    )


def calendar_columns(end: str = "auction_end_time", start: str = "auction_start_time") -> dict[str, Column]:
    """Calendar parts of the end time and the auction duration."""
    e = F.col(end)
    dow = F.weekday(e)
    hour = F.hour(e)
    return {
        "auction_time_seconds": F.timestamp_diff("SECOND", F.col(start), e),
        "auction_end_month": F.date_format(e, "MMMM"),
        "auction_dow": dow.cast("int"),
        "auction_hour": hour.cast("int"),
        "auction_year": F.year(e).cast("int"),
        "day_of_month": F.dayofmonth(e).cast("int"),
        "auction_week": F.weekofyear(e).cast("int"),
        "week_num": week_num(e),
        "auction_hour_of_week": (dow * 24 + hour + 1).cast("int"),
        "day_hour": F.concat(F.lit("Day"), dow.cast("string"), F.lit("_hour"), hour.cast("string")),
    }


def calendar_features(df: DataFrame) -> DataFrame:
    """auction_id with calendar and duration columns of each auction."""
    return df.select("auction_id", *[c.alias(n) for n, c in calendar_columns().items()])


def holiday_flag(df: DataFrame) -> DataFrame:
    """auction_id with is_holiday: 1 on a US federal holiday or its observed day."""
    return df.select("auction_id", is_us_holiday(F.col("auction_end_time")).alias("is_holiday"))


def flag_columns() -> dict[str, Column]:
    """Integer flags, premium, failure and liquidation indicators."""
    floor = clean_double(F.col("auction_floor_price"))
    high = clean_double(F.col("auction_high_bid"))
    sold = F.col("auction_is_gross_sold")
    cols = {"auction_is_gross_sold": sold.cast("int")}
    cols.update({f: F.col(f).cast("int") for f in CONDITION_FLAGS})
    cols["auctionnum"] = F.lit(1)
    cols["auction_premium"] = F.col("auction_ending_amount") - F.col("auction_floor_price")
    cols["failed"] = F.when((high > floor) & (sold == F.lit(False)), 1).otherwise(0)
    cols["liquidation"] = F.when(floor <= 1000, 1).otherwise(0)
    return cols


def flag_features(df: DataFrame) -> DataFrame:
    """auction_id with integer flags and the derived indicators."""
    return df.select("auction_id", *[c.alias(n) for n, c in flag_columns().items()])


def with_run_numbers(df: DataFrame) -> DataFrame:
    """Add auction_gross_run_number_calc and _calc_max over G.

    Runs are ordered by start time (nulls last), then auction_id.  A null
    lister gives null: such rows are not a group.
    """
    has_lister = F.col("lister_user_id").isNotNull()
    return (df
            .withColumn("auction_gross_run_number_calc",
                        F.when(has_lister, F.row_number().over(_g_window(True))).cast("int"))
            .withColumn("auction_gross_run_number_calc_max",
                        F.when(has_lister, F.count(F.lit(1)).over(_g_window())).cast("int")))


def with_price_path(df: DataFrame) -> DataFrame:
    """Add first_price, floor and percentage ranges over G, and time_discount.

    Needs the run numbers of :func:`with_run_numbers`.
    """
    g = _g_window()
    has_lister = F.col("lister_user_id").isNotNull()
    floor = clean_double(F.col("auction_floor_price"))
    first = F.max(F.when(F.col("auction_gross_run_number_calc") == 1, floor)).over(g)
    out = (df
           .withColumn("first_price", F.when(has_lister, first))
           .withColumn("auction_floor_price_max", F.when(has_lister, F.max(floor).over(g)))
           .withColumn("auction_floor_price_min", F.when(has_lister, F.min(floor).over(g)))
           .withColumn("percentage", F.when(has_lister, F.try_divide(floor, F.col("first_price")))))
    out = out.withColumn("percentage", F.when(F.col("first_price") != 0, F.col("percentage")))
    return (out
            .withColumn("percentage_max", F.when(has_lister, F.max("percentage").over(g)))
            .withColumn("percentage_min", F.when(has_lister, F.min("percentage").over(g)))
            .withColumn("time_discount", F.when(F.col("percentage_max") <= 1.0, 1).otherwise(0)))


def with_neighbours(df: DataFrame) -> DataFrame:
    """Add next/previous floor price and end time over V, and hours between ends.

    ``lagged_*`` is the next run of the vehicle, ``previous_*`` the one before,
    in the order run number, start time, auction_id (nulls last).  Needs the
    run numbers of :func:`with_run_numbers`.
    """
    v = _v_window()
    return (df
            .withColumn("lagged_auction_floor_price", F.lead("auction_floor_price", 1).over(v))
            .withColumn("previous_floor_price", F.lag("auction_floor_price", 1).over(v))
            .withColumn("lagged_auction_end_time", F.lead("auction_end_time", 1).over(v))
            .withColumn("previous_auction_end_time", F.lag("auction_end_time", 1).over(v))
            .withColumn("between_auctions",
                        seconds_between(F.col("previous_auction_end_time"),
                                        F.col("auction_end_time")) / 3600.0))


def first_end_time(df: DataFrame) -> Column:
    """The earliest non-null end time of ``df`` as a scalar subquery column."""
    return df.select(F.min("auction_end_time")).scalar()


def elapsed_columns(t0: Column) -> dict[str, Column]:
    """Days and hours from ``t0`` to the end time."""
    end = F.col("auction_end_time")
    days = floor_units_between(t0, end, 86400)
    return {
        "days_since_start": days,
        "hours_since_start": floor_units_between(t0, end, 3600),
        "hours_since_start2": (days * 24 + F.hour(end)).cast("int"),
    }


def elapsed_features(df: DataFrame) -> DataFrame:
    """auction_id with days and hours since the earliest end time of ``df``."""
    t0 = first_end_time(df)
    return df.select("auction_id", *[c.alias(n) for n, c in elapsed_columns(t0).items()])


def run_numbering(df: DataFrame) -> DataFrame:
    """auction_id, vehicle, lister and the run number and count within G."""
    return with_run_numbers(df).select(
        "auction_id", "auction_vehicle_id", "lister_user_id",
        "auction_gross_run_number_calc", "auction_gross_run_number_calc_max")


def price_path_features(df: DataFrame) -> DataFrame:
    """auction_id with the reserve-price path of its (lister, vehicle) group."""
    return with_price_path(with_run_numbers(df)).select(
        "auction_id", "first_price", "auction_floor_price_max", "auction_floor_price_min",
        "percentage", "percentage_max", "percentage_min", "time_discount")


def neighbour_auctions(df: DataFrame) -> DataFrame:
    """auction_id with the previous and next run of the same vehicle."""
    return with_neighbours(with_run_numbers(df.repartition(*V))).select(
        "auction_id", "lagged_auction_floor_price", "previous_floor_price",
        "lagged_auction_end_time", "previous_auction_end_time", "between_auctions")


def row_features(df: DataFrame, t0: Column | None = None) -> DataFrame:
    """All auction columns with the features computed row by row (no windows).

    Flags become 0/1 integers; calendar, holiday, flag-derived and elapsed
    columns are added.  Needs no shuffle beyond the one-row minimum end time,
    so reports that use only these columns stay map-side.  Time elapses from
    ``t0``, by default the earliest end time of ``df``.
    """
    t0 = first_end_time(df) if t0 is None else t0
    flags = flag_columns()
    return df.select(
        *[flags[c].alias(c) if c in flags else F.col(c) for c in AUCTION_COLUMNS],
        *[c.alias(n) for n, c in calendar_columns().items()],
        is_us_holiday(F.col("auction_end_time")).alias("is_holiday"),
        *[flags[n].alias(n) for n in ("auctionnum", "auction_premium", "failed", "liquidation")],
        *[c.alias(n) for n, c in elapsed_columns(t0).items()],
    )


def create_features(df: DataFrame) -> DataFrame:
    """The model feature table: all auction columns plus every derived feature.

    :func:`row_features` plus the run-number, price-path and neighbour
    window features.  One output row per input row.
    """
    # One exchange on the vehicle serves both the G and the V windows.  It comes
    # first, so that it carries no derived columns.
    rows = row_features(df.repartition(*V), first_end_time(df))
    return with_neighbours(with_price_path(with_run_numbers(rows)))


# Auction columns that derived features are made from, where it is not all of RUN_COLUMNS.
RUN_COLUMNS = ["auction_vehicle_id", "lister_user_id", "auction_start_time", "auction_end_time", "auction_floor_price"]
MADE_FROM = {
    **dict.fromkeys(["week_num", "auction_hour_of_week", "is_holiday"], ["auction_end_time"]),
    "auction_premium": ["auction_ending_amount", "auction_floor_price"],
    "failed": ["auction_high_bid", "auction_floor_price", "auction_is_gross_sold"],
}


def source_columns(columns: list[str]) -> list[str]:
    """The auction columns whose values :func:`create_features` needs for ``columns``."""
    needed = {"auction_id"}.union(*([c] if c in AUCTION_COLUMNS else MADE_FROM.get(c, RUN_COLUMNS) for c in columns))
    return [c for c in AUCTION_COLUMNS if c in needed]


LEGACY_COLUMNS = AUCTION_COLUMNS + [
    "auctionnum", "failed", "liquidation", "auction_time_seconds", "auction_end_month",
    "auction_dow", "auction_hour", "auction_year", "auction_week", "week_num",
    "auction_hour_of_week", "day_hour", "auction_gross_run_number_calc",
    "auction_gross_run_number_calc_max", "first_price", "auction_floor_price_max",
    "auction_floor_price_min", "percentage", "percentage_max", "percentage_min",
    "time_discount", "week_num_cat", "lagged_floor_price",
]


def create_features_legacy(df: DataFrame) -> DataFrame:
    """The older feature table.

    Same rules as :func:`create_features`, without day of month, premium,
    holiday, the previous-run columns and elapsed time; adds week_num_cat
    and lagged_floor_price (the next run's floor price).
    """
    flags = flag_columns()
    cal = calendar_columns()
    base = df.select(
        *[flags[c].alias(c) if c in flags else F.col(c) for c in AUCTION_COLUMNS],
        *[flags[n].alias(n) for n in ("auctionnum", "failed", "liquidation")],
        *[cal[n].alias(n) for n in cal if n != "day_of_month"],
    )
    out = with_price_path(with_run_numbers(base.repartition(*V)))
    out = (out.withColumn("week_num_cat", F.col("week_num"))
              .withColumn("lagged_floor_price", F.lead("auction_floor_price", 1).over(_v_window())))
    return out.select(*LEGACY_COLUMNS)
