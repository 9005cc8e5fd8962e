"""Running totals over a table of any size, in the order of a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, keys: list[str], value: str, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys`` whose ``value`` is no greater.

    ``rows`` come from :func:`gavel.operators.skewed.in_ranges`, dealt by some
    of ``keys`` and then ``value``.  Sums run inside each range; what lower
    ranges hold is added from one row per range and key, so no task sees all
    rows of a key.  No key may be null.
    """
    lower = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("part", *keys).agg(F.sum(amount).alias("held"))
               .select("part", *keys, F.coalesce(F.sum("held").over(lower), F.lit(0)).alias("carried")))
    within = Window.partitionBy("part", *keys).orderBy(value)
    return (rows.withColumn(name, F.sum(amount).over(within)).join(carried, ["part", *keys])
            .withColumn(name, F.col(name) + F.col("carried")).drop("carried"))
