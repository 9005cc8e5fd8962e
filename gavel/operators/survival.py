"""How long vehicles stay unsold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import floor_units_between


def time_to_sale(auctions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per vehicle code, of the share of vehicles unsold some days after their first auction.

    A vehicle (code and vehicle id) is followed from its earliest auction end to
    that of its first sale, or else to its latest.  Returns a row for each code
    and number of full days after which vehicles were sold: at_risk (followed
    for as long or longer), sold and unsold_share.  Auctions without a code or
    an end are left out.
    """
    end = F.col("auction_end_time")
    vehicles = auctions.where("vehicle_vin is not null and auction_end_time is not null").groupBy("vehicle_vin", "auction_vehicle_id").agg(
        F.min(end).alias("entry"), F.max(end).alias("last"), F.min(F.when(F.col("auction_is_gross_sold"), end)).alias("sale"))
    days = vehicles.groupBy("vehicle_vin", floor_units_between(F.col("entry"), F.coalesce("sale", "last"), 86_400).alias("days")).agg(
        F.count("*").alias("vehicles"), F.count("sale").alias("sold"))
    # From here on a code has one row a day.
    code = Window.partitionBy("vehicle_vin")
    at_risk = days.withColumn("at_risk", F.sum("vehicles").over(code.orderBy(F.desc("days")))).where("sold > 0")
    unsold = F.product(1 - F.col("sold") / F.col("at_risk")).over(code.orderBy("days"))
    return at_risk.select("vehicle_vin", "days", "at_risk", "sold", unsold.alias("unsold_share"))
