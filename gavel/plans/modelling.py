"""Jobs over model configurations, results, stored predictions and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.operators import config as cfg
from gavel.operators import encoding, metrics, quality, results
from gavel.operators import features as feat
from gavel.plans.auctions import consolidate_extracts, features, filtered_features
from gavel.session import fresh_path
from gavel.sources.tables import read_table


def model_config(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "model_config")


def config_columns(spark: SparkSession, source_dir: str, name: str, check: bool = True) -> cfg.ModelColumns:
    """Resolved columns of configuration ``name`` (fails on overlapping roles with ``check``)."""
    return cfg.resolve_config(model_config(spark, source_dir), name, check)


def project_model_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return cfg.project_model_columns(model_config(spark, source_dir))


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return cfg.key_overlap(model_config(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per model input column of config 'grid' over the filtered features."""
    cols = config_columns(spark, source_dir, "grid")
    inputs = cols.cat_controls + [c for c in cols.num_controls if c not in cols.cat_controls]
    return quality.null_counts(filtered_features(spark, source_dir, inputs), inputs)


def best_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return results.best_per_group(read_table(spark, source_dir, "grid_results"))


def latest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return results.latest_results(read_table(spark, source_dir, "grid_results"))


def semi_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return results.semi_join_keys(read_table(spark, source_dir, "stored_predictions"),
                                  consolidate_extracts(spark, source_dir))


def combine_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return results.combine_predictions(read_table(spark, source_dir, "stored_predictions"))


def prediction_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return results.prediction_coverage(read_table(spark, source_dir, "stored_predictions"),
                                       consolidate_extracts(spark, source_dir))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.regression_metrics(read_table(spark, source_dir, "stored_predictions"))


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.binary_metrics(read_table(spark, source_dir, "stored_predictions"))


def dummies_drop_first(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = config_columns(spark, source_dir, "regression_table")
    return encoding.dummies_drop_first(features(spark, source_dir), cols.cat_controls)


# Reference levels dropped by default when encoding with named references:
# the "off" level of each condition flag.
DEFAULT_REFERENCE_LEVELS = [
    "auction_is_green_light_0",
    "auction_is_yellow_light_0",
    "auction_is_blue_light_0",
    "auction_red_light_changed_to_green_in_past_0",
]


def dummies_reference_level(spark: SparkSession, source_dir: str,
                            dropcol: list[str] | None = None) -> DataFrame:
    cols = config_columns(spark, source_dir, "regression_table")
    dropcol = DEFAULT_REFERENCE_LEVELS if dropcol is None else dropcol
    return encoding.dummies_reference_level(features(spark, source_dir), cols.cat_controls, dropcol)


def preprocess_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = config_columns(spark, source_dir, "legacy")
    table = feat.create_features_legacy(consolidate_extracts(spark, source_dir))
    return encoding.preprocess_legacy(table, cols.cat_controls, cols.num_controls)


def standard_scale(spark: SparkSession, source_dir: str, w: int = 55) -> DataFrame:
    cols = config_columns(spark, source_dir, "grid")
    return encoding.standard_scale(features(spark, source_dir), cols.num_controls, w)


def one_hot_unknown(spark: SparkSession, source_dir: str, w: int = 55,
                    columns: tuple[str, ...] = ("lister_dealer_territory", "vehicle_vin")) -> DataFrame:
    return encoding.one_hot_unknown(features(spark, source_dir), list(columns), w)


def weekly_folds(table: DataFrame, first_week: int = 55, sold: str = "auction_is_gross_sold") -> DataFrame:
    """Walk-forward folds: for each week i from ``first_week`` to max-1, train and test sizes.

    Rows are counted per week once (at most one row per calendar week),
    completed over a spine of weeks, and turned into running totals.
    """
    is_sold = F.col(sold) == 1
    weekly = (table.filter(F.col("week_num").isNotNull()).groupBy("week_num")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_sold).alias("n_sold")))
    bounds = weekly.agg(F.min("week_num").alias("lo"), F.max("week_num").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(F.least("lo", F.lit(first_week)), "hi")).alias("week_num"))
    full = spine.join(weekly, "week_num", "left").na.fill(0, ["n", "n_sold"])
    upto = Window.orderBy("week_num").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.orderBy("week_num")
    folds = (full
             .withColumn("n_train", F.sum("n").over(upto))
             .withColumn("n_train_sold", F.sum("n_sold").over(upto))
             .withColumn("n_test", F.lead("n").over(nxt))
             .withColumn("n_test_sold", F.lead("n_sold").over(nxt)))
    return (folds.filter((F.col("week_num") >= first_week) & F.col("n_test").isNotNull())
            .select(F.col("week_num").cast("int").alias("week"),
                    F.concat(F.lit("week-"), F.col("week_num").cast("string")).alias("experiment_suffix"),
                    F.col("n_train").cast("bigint").alias("n_train"),
                    F.col("n_test").cast("bigint").alias("n_test"),
                    F.col("n_train_sold").cast("bigint").alias("n_train_sold"),
                    F.col("n_test_sold").cast("bigint").alias("n_test_sold")))


def walk_forward_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_folds(filtered_features(spark, source_dir, ["week_num", "auction_is_gross_sold"]))


def feature_table_job(spark: SparkSession, source_dir: str, n: int = 500,
                      output_dir: str | None = None) -> DataFrame:
    """Raw extracts to the written model feature table of config 'grid'.

    Writes the consolidated auctions, the filtered auctions and the feature
    table under ``output_dir`` (a fresh folder under the work folder by
    default); each stage is read back from its written table, which cuts the
    lineage.  Fails when the configuration names a column in two roles.
    """
    out = output_dir or fresh_path(spark, "feature-table")
    cols = cfg.resolve_config(model_config(spark, source_dir), "grid", roles=cfg.ROLES)
    consolidate_extracts(spark, source_dir).write.parquet(f"{out}/auctions")
    auctions = spark.read.parquet(f"{out}/auctions")
    filtered, _ = quality.filter_records(auctions, n, output_path=f"{out}/filtered")
    table = feat.create_features(filtered).select(*cols.all)
    table.write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")
