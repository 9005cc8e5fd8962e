"""Batch jobs over the auction extracts: loading, quality, features, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import features as feat
from gavel.operators import comparables, history, known, quality, rollups, skewed, survival
from gavel.schema import AUCTION_COLUMNS, AUCTION_SCHEMA, ID_COLUMNS
from gavel.session import fresh_path
from gavel.sources import extracts
from gavel.sources.csv_io import csv_roundtrip as _csv_roundtrip
from gavel.sources.tables import read_table, stored


def multi_file_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered extract row, typed, repeats and corrections kept."""
    return extracts.union_extracts(extracts.read_extracts(spark, source_dir))


def load_csv_extracts(spark: SparkSession, folder: str, names: list[str] | None = None,
                      path: str | None = None) -> DataFrame:
    """Load CSV extract files with differing headers into one typed table, write it and read it back."""
    path = path or fresh_path(spark, "loaded")
    extracts.read_csv_extracts(spark, folder, names).write.parquet(path)
    return spark.read.parquet(path)


def consolidate_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered version of each auction."""
    return extracts.consolidate_extracts(extracts.read_extracts(spark, source_dir))


def write_consolidated(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Consolidate, write the auctions table as parquet, and read it back."""
    path = path or fresh_path(spark, "auctions")
    consolidate_extracts(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows breaking a validation rule, with the rule codes."""
    return quality.quarantine_bad_rows(multi_file_union(spark, source_dir))


def write_quarantine(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write breaching rows to ``quarantined`` and the others to ``clean`` in a new folder; return the first."""
    folder = folder or fresh_path(spark, "validated")
    clean = quality.split_quarantine(multi_file_union(spark, source_dir), f"{folder}/quarantined")
    clean.write.parquet(f"{folder}/clean")
    return spark.read.parquet(f"{folder}/quarantined")


def csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated auctions written as headed CSV and read back with the schema."""
    return _csv_roundtrip(consolidate_extracts(spark, source_dir), fresh_path(spark, "auctions-csv"))


def extract_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: rows, repeats, superseded and late rows."""
    return quality.extract_delivery_audit(multi_file_union(spark, source_dir))


def missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the consolidated auctions."""
    return quality.missing_summary(consolidate_extracts(spark, source_dir))


def drop_rare_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidated auctions without rows missing a rarely-missing value."""
    return quality.drop_rare_missing(consolidate_extracts(spark, source_dir))[0]


def filter_public(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public auctions that are not bid sales."""
    return quality.filter_public(consolidate_extracts(spark, source_dir))


def vin_frequency(spark: SparkSession, source_dir: str, n: int = 500) -> DataFrame:
    """Public non-bid-sale rows per vehicle code, and whether it is frequent."""
    return quality.vin_frequency(filter_public(spark, source_dir), n)


def filter_frequent_vin(spark: SparkSession, source_dir: str, n: int = 500) -> DataFrame:
    """Public non-bid-sale auctions of codes seen more than ``n`` times."""
    return quality.filter_frequent_vin(filter_public(spark, source_dir), n)


def filter_ranges(spark: SparkSession, source_dir: str, min_floor_price: float | None = 500,
                  min_miles: float | None = 1, max_miles: float | None = 500_000) -> DataFrame:
    """Consolidated auctions inside odometer and floor-price bounds."""
    return quality.filter_ranges(consolidate_extracts(spark, source_dir),
                                 min_floor_price, min_miles, max_miles)


def filter_records(spark: SparkSession, source_dir: str, n: int = 500,
                   min_floor_price: float | None = None, min_miles: float | None = None,
                   max_miles: float | None = None, drop: bool = True,
                   folder: str | None = None) -> DataFrame:
    """The filtering job over the consolidated auctions, which are written first and so computed once.

    Writes ``auctions`` and, with ``drop``, ``missing_summary`` (missing
    values before the drop) to a new folder and returns the auctions.
    """
    folder = folder or fresh_path(spark, "filtered")
    rows, summary = quality.filter_records(write_consolidated(spark, source_dir), n, min_floor_price,
                                           min_miles, max_miles, drop, output_path=f"{folder}/auctions")
    if summary is not None:
        summary.write.parquet(f"{folder}/missing_summary")
    return rows


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    """create_features over the consolidated auctions."""
    return feat.create_features(consolidate_extracts(spark, source_dir))


def row_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window-free part of create_features over the consolidated auctions."""
    return feat.row_features(consolidate_extracts(spark, source_dir))


def filtered_features(spark: SparkSession, source_dir: str, columns: list[str], n: int = 500) -> DataFrame:
    """``columns`` of create_features over the filtered auctions (no bounds, rare-missing rows dropped).

    Of auction columns that these are not made from, only what is missing takes
    part in the filters, so their values are neither shuffled nor written.
    """
    needed = {*feat.source_columns(columns), "vehicle_vin", "auction_is_private", "auction_is_bid_sale", "extract_file", "extracted_at"}
    delivered = quality.outlined(multi_file_union(spark, source_dir), [c for c in AUCTION_COLUMNS if c in needed])
    public = stored(quality.filter_public(extracts.latest_version(delivered)), "public")
    return feat.create_features(quality.filter_records(quality.filled(public, AUCTION_SCHEMA), n)[0]).select(*columns)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.calendar_features(consolidate_extracts(spark, source_dir))


def holiday_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.holiday_flag(consolidate_extracts(spark, source_dir))


def flag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.flag_features(consolidate_extracts(spark, source_dir))


def run_numbering(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.run_numbering(consolidate_extracts(spark, source_dir))


def price_path_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.price_path_features(consolidate_extracts(spark, source_dir))


def neighbour_auctions(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.neighbour_auctions(consolidate_extracts(spark, source_dir))


def vehicle_skew_features(spark: SparkSession, source_dir: str, ranges: int | None = None) -> DataFrame:
    """Run, price-path and neighbour features of the site whose catch-all vehicle holds a third of all rows."""
    rows = extracts.conform_extract(read_table(spark, source_dir, "skewed_runs"))
    return skewed.vehicle_features(extracts.latest_version(rows), ranges)


def comparable_sales(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Recent sales of the same vehicle code before each public auction."""
    return comparables.comparable_sales(filter_public(spark, source_dir), days)


def known_at_start_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What had happened to each auction's vehicle and lister before it started, for models that must not see the future."""
    return known.known_at_start(stored(consolidate_extracts(spark, source_dir).select(known.COLUMNS), "auctions"))


def time_to_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle code, the share of vehicles still unsold some days after their first public auction."""
    return survival.time_to_sale(filter_public(spark, source_dir))


def sale_outcome_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each auction's sale, and when."""
    return history.version_history(multi_file_union(spark, source_dir))


def elapsed_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.elapsed_features(consolidate_extracts(spark, source_dir))


def create_features_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.create_features_legacy(consolidate_extracts(spark, source_dir))


def hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per hour since the first auction end (the flagship report)."""
    return rollups.hourly_rollup(row_features(spark, source_dir))


def distinct_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.distinct_hours(row_features(spark, source_dir))


def price_path_subsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.price_path_subsets(features(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.value_counts(consolidate_extracts(spark, source_dir))


def low_variance_columns(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    table = features(spark, source_dir)
    return quality.low_variance_columns(table, quality.numeric_columns(table, ID_COLUMNS), threshold)


def weekly_sell_through(spark: SparkSession, source_dir: str) -> DataFrame:
    public = quality.filter_public(consolidate_extracts(spark, source_dir))
    from gavel.functions.columns import week_num

    return rollups.weekly_sell_through(public.withColumn("week_num", week_num(F.col("auction_end_time"))))


def relist_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.relist_outcomes(features(spark, source_dir))


def vehicle_history(spark: SparkSession, source_dir: str) -> DataFrame:
    auctions = consolidate_extracts(spark, source_dir).repartition("auction_vehicle_id")
    return rollups.vehicle_history(feat.with_run_numbers(auctions))


def lister_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.lister_summary(consolidate_extracts(spark, source_dir))


def sorted_auctions(spark: SparkSession, source_dir: str) -> DataFrame:
    auctions = consolidate_extracts(spark, source_dir)
    return rollups.sorted_auctions(feat.with_run_numbers(auctions))


def week_split(spark: SparkSession, source_dir: str, w: int = 55, k: int | None = None) -> DataFrame:
    from gavel.operators.experiments import week_fold

    return row_features(spark, source_dir).select("auction_id", "week_num",
                                              week_fold(F.col("week_num"), w, k).alias("fold"))


