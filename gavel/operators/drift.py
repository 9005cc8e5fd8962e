"""How far the values of model columns have moved since training.

Rows carry ``period``: 0 for training, else the week after it.  Both measures
lie between 0 (the same distribution) and 1 (nothing in common), and both work on
counts per distinct value, which combine before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double
from gavel.operators.running import with_running_total
from gavel.operators.skewed import in_ranges


def _trained() -> Column:
    return F.when(F.col("period") == 0, F.col("n"))


def _with_totals(counts: DataFrame) -> DataFrame:
    """Add how many values the period (``total``) and training (``trained``) have of the column; null for none."""
    column = Window.partitionBy("column_name")
    totals = (counts.groupBy("column_name", "period").agg(F.sum("n").alias("n"))
              .select("column_name", "period", F.nullif("n", F.lit(0)).alias("total"),
                      F.nullif(F.sum(_trained()).over(column), F.lit(0)).alias("trained")))
    return counts.join(F.broadcast(totals), ["column_name", "period"])  # one row per column and week


def _per_week(measured: DataFrame, drift: Column) -> DataFrame:
    return (measured.where("period > 0").groupBy("column_name", F.col("period").cast("int").alias("week_num"))
            .agg(F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("n"), drift.alias("drift")))


def numeric_drift(rows: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Kolmogorov-Smirnov distance of each numeric column per week; null and NaN are left out.

    The two cumulative shares differ most at a value of the week or just
    before one, since only the training share changes in between.
    """
    values = rows.select("period", *[clean_double(F.col(c).cast("double")).alias(c) for c in columns])
    counts = (values.unpivot("period", columns, "column_name", "value")
              .groupBy("column_name", "value", "period").agg(F.count("value").alias("n")))
    dealt = in_ranges(counts, [F.col("column_name"), F.col("value")], ranges, "values")
    trained = F.coalesce(_trained(), F.lit(0))
    placed = with_running_total(dealt, ["column_name"], "value", trained, "training_upto")
    placed = with_running_total(placed, ["column_name", "period"], "value", F.col("n"), "week_upto")
    here = F.sum(trained).over(Window.partitionBy("part", "column_name", "value"))
    placed = _with_totals(placed.withColumn("training_here", here))
    upto = F.abs(F.col("training_upto") / F.col("trained") - F.col("week_upto") / F.col("total"))
    before = F.abs((F.col("training_upto") - F.col("training_here")) / F.col("trained")
                   - (F.col("week_upto") - F.col("n")) / F.col("total"))
    return _per_week(placed, F.max(F.greatest(upto, before)))


def category_drift(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Total variation distance of each categorical column per week; null is a value of its own.

    It is half the sum of all differences between shares, which equals the sum
    of those by which values gained: so values that a week lacks need no rows.
    """
    values = rows.select("period", *[F.col(c).cast("string").alias(c) for c in columns])
    counts = (values.unpivot("period", columns, "column_name", "value")
              .groupBy("column_name", "value", "period").agg(F.count("*").alias("n")))
    here = F.coalesce(F.sum(_trained()).over(Window.partitionBy("column_name", "value")), F.lit(0))
    gained = F.col("n") / F.col("total") - F.col("training_here") / F.col("trained")
    return _per_week(_with_totals(counts.withColumn("training_here", here)),
                     F.sum(F.when(gained > 0, gained).when(gained <= 0, 0.0)))
