"""Training, scoring and regression-table jobs.

The design table (features over the filtered auctions) is written once to
the shared work folder and read back, so every fit of a job starts from a
short lineage and survives losing executors.  Result rows are small (two
per experiment) and are collected, stamped, appended to a results table
and returned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double
from gavel.operators import encoding, inference, models, results
from gavel.operators.models import Experiment
from gavel.plans.auctions import consolidate_extracts, features, filter_records, filtered_features
from gavel.plans.modelling import config_columns
from gavel.schema import RESULTS_FIELDS
from gavel.session import fresh_path, work_dir
from gavel.sources.tables import read_table
from pyspark.sql import types as T

REGRESSION_TARGETS = ["auction_floor_price", "auction_sale_amount", "auction_ending_amount", "auction_bid_count",
                      "auction_distinct_bidding_users_count", "auction_distinct_viewing_users_count"]
GRID_REGRESSORS = ["linear", "ridge_a1", "gbt_reg_a", "gbt_reg_b", "gbt_reg_c"]
GRID_CLASSIFIERS = ["logit_l2", "gbt_clf_a", "gbt_clf_b", "gbt_clf_c"]
PARALLEL_FITS = 4

RESULTS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RESULTS_FIELDS])


def design_table(spark: SparkSession, source_dir: str, n: int = 500, columns: list[str] | None = None) -> DataFrame:
    """Features over the filtered auctions, written once under the work folder and read back.

    Besides auction_id, week_num and the sold flag it holds ``columns``, by default
    all targets and what the configurations of models name.
    """
    if columns is None:
        configured = [config_columns(spark, source_dir, name, check=False).all for name in ("grid", "regression_table")]
        columns = [*REGRESSION_TARGETS, *sum(configured, [])]
    path = fresh_path(spark, "design")
    filtered_features(spark, source_dir, list(dict.fromkeys(["auction_id", "week_num", models.SOLD, *columns])), n).write.parquet(path)
    return spark.read.parquet(path)


def results_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Result rows in the results-table layout (missing metrics are null)."""
    names = [f.name for f in RESULTS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], RESULTS_SCHEMA)


def append_results(spark: SparkSession, rows: list[dict], table_path: str | None = None) -> str:
    """Append result rows to the results table (parquet) and return its path."""
    path = table_path or f"{work_dir(spark)}/results_table"
    results_frame(spark, rows).coalesce(1).write.mode("append").parquet(path)
    return path


def _grid_experiment(spark, source_dir, dv, model, **kw) -> Experiment:
    cols = config_columns(spark, source_dir, "grid")
    return Experiment(experiment=kw.pop("experiment", dv), dv=dv, model=model,
                      cat=cols.cat_controls, num=cols.num_controls, **kw)


def run_and_record(spark: SparkSession, table: DataFrame, exp: Experiment,
                   predictions_path: str | None = None) -> list[dict]:
    """Fit and score an experiment, write its test predictions, append its results."""
    rows, scored, _ = models.run_experiment(table, exp)
    if predictions_path:
        cols = ["auction_id", "observed", "prediction"] + (["prob"] if exp.is_classifier else [])
        scored.filter(F.col("train_test") == "test").select(*cols).write.parquet(predictions_path)
    append_results(spark, rows)
    return rows


def _experiment_job(spark, source_dir, dv, model, columns, **kw) -> DataFrame:
    exp = _grid_experiment(spark, source_dir, dv, model, **kw)
    table = design_table(spark, source_dir, columns=[dv, *exp.cat, *exp.num])
    rows = run_and_record(spark, table, exp, fresh_path(spark, f"predictions-{dv}-{model}"))
    return results_frame(spark, rows).select(*columns)


def experiment_regression(spark: SparkSession, source_dir: str, dv: str = "auction_floor_price",
                          model: str = "linear", w: int = 55, k: int | None = None, experiment: str | None = None) -> DataFrame:
    """One regression experiment on the grid configuration: train and test rows.  Its name is the target by default."""
    return _experiment_job(spark, source_dir, dv, model, models.REGRESSION_RESULT_COLUMNS, w=w, k=k, experiment=experiment or dv)


def experiment_classification(spark: SparkSession, source_dir: str, model: str = "logit_l2",
                              w: int = 55, k: int | None = None, experiment: str = models.SOLD) -> DataFrame:
    """One sold-flag classification experiment: train and test rows."""
    return _experiment_job(spark, source_dir, models.SOLD, model, models.BINARY_RESULT_COLUMNS, w=w, k=k, experiment=experiment)


def gbt_regression_metrics(spark: SparkSession, source_dir: str, dv: str = "auction_floor_price") -> DataFrame:
    return experiment_regression(spark, source_dir, dv=dv, model="gbt_reg_a")


def rf_regression_metrics(spark: SparkSession, source_dir: str, dv: str = "auction_floor_price") -> DataFrame:
    return experiment_regression(spark, source_dir, dv=dv, model="rf")


def adaboost_metrics(spark: SparkSession, source_dir: str, dv: str = "auction_floor_price") -> DataFrame:
    return experiment_regression(spark, source_dir, dv=dv, model="adaboost")


def logreg_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiment_classification(spark, source_dir, model="logit_l2")


def gbt_classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiment_classification(spark, source_dir, model="gbt_clf_a")


GRID_COLUMNS = ["experiment", "dv", "model", "train_test", "sample_size", "r2", "mse", "rmse", "mae", "recall",
                "accuracy", "balanced_acc", "precision", "confusion_matrix", "log_loss", "roc_auc_score",
                "brier_score_loss"]


def experiment_grid(spark: SparkSession, source_dir: str, regressors: list[str] | None = None,
                    classifiers: list[str] | None = None) -> DataFrame:
    """Every target crossed with every model; all results written once at the end.

    Boosted trees of all targets grow side by side, in the same jobs.  Other
    fits run concurrently from a small thread pool: each is its own set of
    Spark jobs, so the cluster stays busy while the driver waits on a fit.
    """
    config_columns(spark, source_dir, "grid", check=True)
    table = design_table(spark, source_dir).cache()
    runs = [_grid_experiment(spark, source_dir, dv, m) for dv in REGRESSION_TARGETS
            for m in (regressors or GRID_REGRESSORS)]
    runs += [_grid_experiment(spark, source_dir, models.SOLD, m) for m in (classifiers or GRID_CLASSIFIERS)]
    together = [e for e in runs if e.model.startswith("gbt_")]
    fitted, seconds = models.fit_boosted(table, together) if together else ([], 0.0)
    trained = {(e.dv, e.model): m for e, m in zip(together, fitted)}

    def results_of(e: Experiment) -> list[dict]:
        model = trained.get((e.dv, e.model))
        return models.score_fitted(table, e, model, seconds) if model else models.run_experiment(table, e)[0]

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        outputs = list(pool.map(results_of, runs))
    rows = [r for out in outputs for r in out]
    path = fresh_path(spark, "grid-results")
    results_frame(spark, rows).coalesce(1).write.parquet(path)
    table.unpersist()
    return spark.read.parquet(path).select(*GRID_COLUMNS)


def best_models(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Best model per target by r2 in the stored results table (one row per target)."""
    best = results.best_per_group(read_table(spark, source_dir, "grid_results"))
    return {r.dv: r.model for r in best.select("dv", "model").collect()}


def save_models(spark: SparkSession, source_dir: str, model: str, targets: list[str], folder: str | None = None,
                table: DataFrame | None = None) -> str:
    """Train ``model`` for each target up to week 55 and save it with its preprocessing; returns the folder.

    ``table`` is the design table, if it is already written.
    """
    folder = folder or fresh_path(spark, "models")
    table = (table or design_table(spark, source_dir)).cache()
    runs = [_grid_experiment(spark, source_dir, dv, model) for dv in targets]
    if model.startswith("gbt_"):
        for dv, fitted in zip(targets, models.fit_boosted(table, runs)[0]):
            fitted.save(f"{folder}/{dv}")
    else:
        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            list(pool.map(lambda e: models.fit_experiment(table, e)[0].save(f"{folder}/{e.dv}"), runs))
    table.unpersist()
    return folder


def score_saved_models(spark: SparkSession, source_dir: str, folder: str, targets: dict[str, str],
                       table: DataFrame | None = None) -> DataFrame:
    """Score every design row with saved models and write the scores; trains nothing.

    ``targets`` maps each target to the prefix of its columns <prefix>observed
    and <prefix>prediction.  Rows need complete numeric inputs but no target.
    All models are applied in one pass.  ``table`` is the design table, if it is
    already written.
    """
    cols = config_columns(spark, source_dir, "grid")
    rows = models.complete_rows(table or design_table(spark, source_dir), cols.num_controls)
    kept = rows.columns
    for dv, prefix in targets.items():
        rows = PipelineModel.load(f"{folder}/{dv}").transform(rows).select(*kept, F.col("prediction").alias(f"{prefix}prediction"))
        kept = rows.columns
    out = fresh_path(spark, "scored")
    rows.select("auction_id", F.when(F.col("week_num") <= 55, "train").otherwise("test").alias("fold"),
                *(c for dv, prefix in targets.items() for c in (
                    clean_double(F.col(dv).cast("double")).alias(f"{prefix}observed"), F.col(f"{prefix}prediction")))).write.parquet(out)
    return spark.read.parquet(out)


def model_roundtrip_score(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Scores of the saved linear floor-price model, which is trained first unless ``folder`` holds it."""
    dv = "auction_floor_price"
    table = design_table(spark, source_dir)
    folder = folder or save_models(spark, source_dir, "linear", [dv], table=table)
    return score_saved_models(spark, source_dir, folder, {dv: ""}, table).where("observed is not null")


SCORED_TARGETS = {"auction_floor_price": "floor_price_", "auction_sale_amount": "sale_amount_", "auction_bid_count": "bid_count_"}


def score_all_targets(spark: SparkSession, source_dir: str, folder: str | None = None, model: str = "gbt_reg_b") -> DataFrame:
    """Predicted floor price, sale amount and bid count of every auction, sold or not.

    The models come from ``folder``; without it they are trained and saved first.
    """
    table = design_table(spark, source_dir)
    folder = folder or save_models(spark, source_dir, model, list(SCORED_TARGETS), table=table)
    return score_saved_models(spark, source_dir, folder, SCORED_TARGETS, table)


def legacy_training_metrics(spark: SparkSession, source_dir: str, dv: str = "auction_floor_price",
                            model: str = "linear", w: int = 55) -> DataFrame:
    """The older split-and-train job on the legacy model matrix: r2, mse, rmse per side."""
    from gavel.operators.features import create_features_legacy

    cols = config_columns(spark, source_dir, "legacy")
    table = create_features_legacy(consolidate_extracts(spark, source_dir))
    if dv == "auction_sale_amount":
        table = table.filter(F.col(models.SOLD) == 1)
    types = dict(table.dtypes)
    excluded = {dv, models.SOLD}
    cat = [c for c in cols.cat_controls if c not in excluded]
    encoded = [c for c in cat if types[c] == "string" or c in encoding.LEGACY_DECLARED_CATEGORIES]
    passed = [c for c in cat if c not in encoded] + [c for c in cols.num_controls
                                                    if c not in excluded and c not in cat]
    path = fresh_path(spark, "legacy-design")
    inference.complete_design_rows(table, passed + [dv, "week_num"]).select(
        F.col(dv).cast("double").alias("label"), *dict.fromkeys(["week_num", *encoded, *passed])).write.parquet(path)
    data = (encoding.sparse_matrix(spark.read.parquet(path), encoded, passed)
            .withColumn("train_test", F.when(F.col("week_num") <= w, "train").otherwise("test")))
    train = data.filter(F.col("train_test") == "train")
    st = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
    est = models.make_estimator(model, models.TrainingStats(st["n"], st["sd"] or 0.0))
    if est.hasParam("solver"):
        est.setSolver("auto")  # normal equations, or gradients where there are too many columns for them
    fitted = est.fit(train)
    scored = fitted.transform(data).select("train_test", F.col("label").alias("observed"), "prediction")
    from gavel.operators.metrics import score_regression

    return (score_regression(scored, ["train_test"])
            .select(F.lit(dv).alias("experiment"), F.lit(dv).alias("dv"), F.lit(model).alias("model"),
                    "train_test", "sample_size", "r2", "mse", "rmse", F.lit(None).cast("double").alias("mae")))


def linreg_fit(spark: SparkSession, source_dir: str, alpha: float = 0.0) -> DataFrame:
    """Coefficients of ending amount on floor price and odometer, training weeks, unscaled."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    predictors = ["auction_floor_price", "auction_odometer"]
    dv = "auction_ending_amount"
    rows = inference.complete_design_rows(
        features(spark, source_dir).filter(F.col("week_num") <= 55), predictors + [dv])
    data = VectorAssembler(inputCols=predictors, outputCol="features").transform(
        rows.select(F.col(dv).cast("double").alias("label"), *[F.col(c).cast("double") for c in predictors]))
    reg = 0.0
    if alpha:
        st = data.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
        reg = alpha * st["sd"] / st["n"]
    model = LinearRegression(solver="normal", regParam=reg, elasticNetParam=0.0, standardization=False,
                             tol=1e-12).fit(data)
    if not alpha:
        try:
            model.summary.coefficientStandardErrors
        except Exception as exc:
            raise ValueError("design has no full column rank") from exc
    terms = ["const"] + predictors
    coefs = [model.intercept] + list(model.coefficients)
    return spark.createDataFrame([(t, float(c)) for t, c in zip(terms, coefs)], "term string, coef double")


def ridge_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridge (alpha = 1, intercept free) coefficients of the linreg_fit design."""
    return linreg_fit(spark, source_dir, alpha=1.0)
