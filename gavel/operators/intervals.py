"""Intervals around stored predictions, as wide as the errors of earlier weeks ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double
from gavel.operators.skewed import in_ranges
from gavel.sources.tables import stored

MODEL = ["dv", "model"]
COVERAGE = (9, 10)  # nine times in ten


def experiment_week(experiment: Column) -> Column:
    """The whole number after the last 'week-' of an experiment's name, else null."""
    return F.regexp_extract(experiment, r"(?s)^.*week-([0-9]*)", 1).try_cast("int")


def _finite(c: Column) -> Column:
    return F.when(F.abs(c) < float("inf"), c)  # NaN counts as greater


def half_widths(errors: DataFrame, weeks: DataFrame, ranges: int | None = None) -> DataFrame:
    """(dv, model, week, calibration_rows, half_width) for each row of ``weeks``.

    With n errors (dv, model, week, error) in lower weeks, the half width is the
    k-th smallest of them, k being the covered share of n + 1, rounded up; it
    is null if k exceeds n.  Errors are counted per value and dealt into
    ranges; the counts per range tell which range holds each week's k-th error,
    and only that range is read again for it.
    """
    counts = errors.groupBy(*MODEL, F.col("week").alias("earlier"), "error").agg(F.count("*").alias("n"))
    dealt = in_ranges(counts, [F.col(c) for c in (*MODEL, "error")], ranges, "errors")
    held = dealt.groupBy("part", *MODEL, "earlier").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*MODEL, "week")
    covered, of = COVERAGE
    placed = (weeks.join(held, MODEL).where("earlier < week").groupBy(*MODEL, "week", "part").agg(F.sum("n").alias("held"))
              .withColumn("upto", F.sum("held").over(group.orderBy("part")))
              .withColumn("calibration_rows", F.sum("held").over(group))
              .withColumn("k", F.expr(f"({covered} * (calibration_rows + 1) + {of - 1}) div {of}")))
    sought = placed.where("upto - held < k and k <= upto").select(*MODEL, "week", "part", (F.col("k") - F.col("upto") + F.col("held")).alias("k"))
    found = (dealt.join(F.broadcast(sought), [*MODEL, "part"]).where("earlier < week")  # one row per week of a model
             .withColumn("rank", F.sum("n").over(group.orderBy("error"))).where("rank >= k")
             .groupBy(*MODEL, "week").agg(F.min("error").alias("half_width")))
    sizes = placed.groupBy(*MODEL, "week").agg(F.max("calibration_rows").alias("calibration_rows"))
    return (weeks.join(sizes, [*MODEL, "week"], "left").join(found, [*MODEL, "week"], "left")
            .select(*MODEL, "week", F.coalesce("calibration_rows", F.lit(0)).cast("bigint").alias("calibration_rows"), "half_width"))


def prediction_intervals(predictions: DataFrame, sold_dv: str = "auction_is_gross_sold", ranges: int | None = None) -> DataFrame:
    """Each regression prediction with an interval meant to hold the true value nine times in ten.

    Only errors of the same target and model in earlier weeks set its width.
    Copies count once; experiments that name no week are left out.
    """
    kept = predictions.where(F.col("dv") != sold_dv).distinct().withColumn("week", experiment_week(F.col("experiment")))
    rows = stored(kept.where("week is not null").select(
        "auction_id", *MODEL, "week", clean_double(F.col("prediction")).alias("prediction"),
        F.abs(_finite(F.col("observed")) - _finite(F.col("prediction"))).alias("error")), "scored")
    widths = half_widths(rows.where("error is not null"), rows.select(*MODEL, "week").distinct(), ranges)
    half = F.col("half_width")
    return rows.join(F.broadcast(widths), [*MODEL, "week"]).select(  # one row per week of a model
        "auction_id", *MODEL, "week", "calibration_rows", "half_width", (F.col("prediction") - half).alias("lower"),
        (F.col("prediction") + half).alias("upper"), (F.col("error") <= half).alias("inside"))
