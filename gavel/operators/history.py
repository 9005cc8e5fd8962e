"""Histories of values that later deliveries correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTCOME = ["auction_is_gross_sold", "auction_sale_amount", "auction_status"]


def version_history(rows: DataFrame, key: str = "auction_id", values: list[str] = OUTCOME,
                    delivered: str = "extracted_at", file: str = "extract_file") -> DataFrame:
    """The versions of ``values`` that deliveries gave each ``key``, with the time each was valid.

    A version starts with the delivery that changes a value (null and NaN equal
    themselves) and is valid until the next one starts; the last is still open
    (valid_to null).  Values that return start a new version.  Of several
    rows of one delivery time the one of the first file counts, as in the
    consolidated table.
    """
    in_turn = Window.partitionBy(key).orderBy(delivered, file)
    # Each column in a struct: a missing row before is no null value.
    changed = ~F.lag(F.struct(*values)).over(in_turn).eqNullSafe(F.struct(*values))
    deliveries = rows.select(key, *values, delivered, file)
    first = deliveries.withColumn("again", F.lag(delivered).over(in_turn).eqNullSafe(F.col(delivered))).where(~F.col("again"))
    return (first.withColumn("changed", changed).where("changed")
            .select(key, F.row_number().over(in_turn).cast("int").alias("version"), *values, F.col(delivered).alias("valid_from"),
                    F.lead(delivered).over(in_turn).alias("valid_to")))
