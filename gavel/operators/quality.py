"""Row filters and data-quality reports over auction tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from gavel.functions.columns import clean_double, is_missing


BROADCAST_FROM = 100  # rows per frequent code


def _double_columns(df: DataFrame) -> set[str]:
    return {n for n, t in df.dtypes if t in ("double", "float")}


def filter_public(df: DataFrame, strict: bool = False) -> DataFrame:
    """Public auctions that are not bid sales; a null flag drops the row.

    With ``strict`` the job fails when either flag is null instead.
    """
    if strict:
        bad = df.filter(F.col("auction_is_private").isNull() | F.col("auction_is_bid_sale").isNull())
        if bad.limit(1).count():
            raise ValueError("auction_is_private or auction_is_bid_sale has nulls")
    return df.filter((F.col("auction_is_private") == F.lit(False))
                     & (F.col("auction_is_bid_sale") == F.lit(False)))


def vin_frequency(public: DataFrame, n: int = 500) -> DataFrame:
    """Rows per non-null vehicle code and whether the count exceeds ``n``.

    A partial (map-side) count runs before the shuffle, so a code holding a
    large share of rows costs one row per task, not one per auction.
    """
    return (public.filter(F.col("vehicle_vin").isNotNull())
            .groupBy("vehicle_vin").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("frequent", F.col("n") > F.lit(n)))


def filter_frequent_vin(public: DataFrame, n: int = 500) -> DataFrame:
    """Rows whose vehicle code occurs more than ``n`` times among ``public``.

    The frequent codes are joined back with a left semi join: the row side
    is never multiplied.  There is at most one such code per ``n`` rows, so
    they are broadcast, and the auctions stay where they are; only with a low
    ``n`` is the way left to Spark.
    """
    frequent = vin_frequency(public, n).filter("frequent").select("vehicle_vin")
    if n >= BROADCAST_FROM:
        frequent = F.broadcast(frequent)
    return public.join(frequent, on="vehicle_vin", how="left_semi").select(*public.columns)


def filter_ranges(df: DataFrame, min_floor_price: float | None = None,
                  min_miles: float | None = None, max_miles: float | None = None) -> DataFrame:
    """Keep rows inside the active bounds; a missing value fails an active bound.

    Odometer bounds are inclusive, the floor-price bound is strict.
    """
    cond = F.lit(True)
    miles = F.col("auction_odometer")
    if min_miles is not None:
        cond = cond & (miles >= F.lit(min_miles))
    if max_miles is not None:
        cond = cond & (miles <= F.lit(max_miles))
    if min_floor_price is not None:
        cond = cond & (clean_double(F.col("auction_floor_price")) > F.lit(min_floor_price))
    return df.filter(F.coalesce(cond, F.lit(False)))


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column with missing values: null_count and null_percent of rows.

    Missing is null, or NaN in a DOUBLE column.  One aggregate pass counts
    every column at once; the single result row is unpivoted to one row per
    column.
    """
    doubles = _double_columns(df)
    counts = [F.count_if(is_missing(F.col(c), c in doubles)).alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    long = wide.unpivot("_rows", df.columns, "column_name", "null_count")
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", F.col("null_count").cast("bigint").alias("null_count"),
                    (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_percent")))


def outlined(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` and, as bits of ``missing``, which of its other columns have no value."""
    doubles = _double_columns(df)
    bits = [F.when(is_missing(F.col(c), c in doubles), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, c in enumerate(df.columns) if c not in columns]
    return df.select(*columns, reduce(Column.__add__, bits, F.lit(0).cast("long")).alias("missing"))


def filled(df: DataFrame, schema: StructType) -> DataFrame:
    """The rows of :func:`outlined` with all columns of ``schema``: a value that was left out is any value, or still missing."""
    def stand_in(place: int, column: StructField) -> Column:
        some = F.lit("2000-01-01" if isinstance(column.dataType, TimestampNTZType) else "0").cast(column.dataType)
        return F.when(F.getbit("missing", F.lit(place)) == 0, some)

    return df.select(*(F.col(c.name) if c.name in df.columns else stand_in(i, c).alias(c.name) for i, c in enumerate(schema)))


def rare_missing_columns(summary: DataFrame, below: float = 1.0) -> list[str]:
    """Columns whose missing percent is above 0 and strictly below ``below``.

    The summary holds at most one row per column, so it is safe to collect.
    """
    rows = summary.filter(F.col("null_percent") < below).select("column_name").collect()
    return [r[0] for r in rows]


def drop_rare_missing(df: DataFrame, below: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Drop rows missing a value in any column with under ``below`` percent missing.

    Returns the kept rows and the missing summary taken before the drop.
    """
    summary = missing_summary(df).cache()
    cols = rare_missing_columns(summary, below)
    doubles = _double_columns(df)
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(F.col(c), c in doubles)
    return df.filter(keep), summary


def filter_records(df: DataFrame, n: int = 500, min_floor_price: float | None = None,
                   min_miles: float | None = None, max_miles: float | None = None,
                   drop: bool = True, output_path: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The filtering job: public, frequent-code, in-range rows, rare-missing rows dropped.

    Steps run in that order; missing percentages are taken on the rows left
    before the drop.  When ``output_path`` is given the result is written
    there as parquet and read back, which also cuts the lineage for later
    jobs.  Returns the rows and the missing summary (None without ``drop``).
    """
    rows = filter_ranges(filter_frequent_vin(filter_public(df), n),
                         min_floor_price, min_miles, max_miles)
    summary = None
    if drop:
        rows, summary = drop_rare_missing(rows)
    if output_path:
        rows.write.parquet(output_path)
        rows = df.sparkSession.read.parquet(output_path)
    return rows, summary


# Rule codes of the row validation, in ascending order.
RULES = ["end_time", "flag", "high_bid", "lister", "odometer", "start_after_end", "vin"]


def _rule_checks() -> dict[str, Column]:
    start, end = F.col("auction_start_time"), F.col("auction_end_time")
    miles = F.col("auction_odometer")
    return {
        "end_time": end.isNull(),
        "flag": (F.col("auction_is_gross_sold").isNull() | F.col("auction_is_private").isNull()
                 | F.col("auction_is_bid_sale").isNull()),
        "high_bid": F.coalesce(F.isnan(F.col("auction_high_bid")), F.lit(False)),
        "lister": F.col("lister_user_id").isNull(),
        "odometer": miles.isNotNull() & ~miles.between(1, 2_000_000),
        "start_after_end": F.coalesce(start > end, F.lit(False)),
        "vin": F.col("vehicle_vin").isNull() | F.col("vehicle_vin").rlike(r"^\s*$"),
    }


def with_rule_breaches(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the rule codes a row breaks, ascending (empty if none)."""
    checks = _rule_checks()
    codes = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    return rows.withColumn("reasons", F.array_compact(codes))


def quarantine_bad_rows(rows: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the broken rule codes."""
    return (with_rule_breaches(rows).filter(F.size("reasons") > 0)
            .select("auction_id", "extract_file", "extracted_at", "reasons"))


def split_quarantine(rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Write breaching rows with their reasons to ``quarantine_path``; return clean rows."""
    checked = with_rule_breaches(rows)
    (checked.filter(F.size("reasons") > 0)
     .select("auction_id", "extract_file", "extracted_at", "reasons")
     .write.parquet(quarantine_path))
    return checked.filter(F.size("reasons") == 0).drop("reasons")


VALUE_COUNT_COLUMNS = ["auction_is_private", "auction_is_no_reserve", "auction_is_bid_sale",
                       "auction_private_lane", "auction_status"]


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per (column, non-null value) for several columns in one pass."""
    columns = columns or VALUE_COUNT_COLUMNS
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "column_name", "value")
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def numeric_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    """Integer and double columns, minus ``exclude``."""
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [n for n, t in df.dtypes if t in numeric and n not in (exclude or [])]


def low_variance_columns(df: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """Population variance of each column (NaN and null skipped) and kept = var > threshold."""
    doubles = _double_columns(df)
    aggs = [F.var_pop(clean_double(F.col(c)) if c in doubles else F.col(c).cast("double")).alias(c)
            for c in columns]
    long = df.agg(*aggs).unpivot([], columns, "column_name", "variance")
    return long.withColumn("kept", F.coalesce(F.col("variance") > F.lit(threshold), F.lit(False)))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values (null, or NaN in DOUBLE) per listed column, zeros included."""
    doubles = _double_columns(df)
    aggs = [F.count_if(is_missing(F.col(c), c in doubles)).alias(c) for c in columns]
    return (df.agg(*aggs).unpivot([], columns, "column_name", "null_count")
            .withColumn("null_count", F.col("null_count").cast("bigint")))


def _quarter_start(file_col: Column) -> Column:
    pattern = r"auctions_(\d{4})q([1-4])\.csv"
    year = F.regexp_extract(file_col, pattern, 1).try_cast("int")
    quarter = F.regexp_extract(file_col, pattern, 2).try_cast("int")
    return F.try_make_timestamp_ntz(year, (quarter - 1) * 3 + 1, F.lit(1), F.lit(0), F.lit(0),
                                    F.lit(0).cast("decimal(16,6)"))


def extract_delivery_audit(rows: DataFrame) -> DataFrame:
    """Per extract file: rows, distinct auctions, repeats, superseded and late rows.

    Exact repeats are collapsed first (a partial aggregate), so the window
    that finds each auction's newest delivery runs over distinct rows only.
    """
    grouped = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    newest = F.max("extracted_at").over(Window.partitionBy("auction_id"))
    flagged = (grouped
               .withColumn("_superseded", F.col("extracted_at") < newest)
               .withColumn("_late", F.coalesce(
                   F.col("auction_end_time") < _quarter_start(F.col("extract_file")), F.lit(False))))
    return (flagged.groupBy("extract_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct("auction_id").alias("distinct_auctions"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("_superseded"), F.col("_copies"))), F.lit(0)).cast("bigint")
        .alias("superseded_rows"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_copies"))), F.lit(0)).cast("bigint")
        .alias("late_rows"),
    ))
