"""MLlib model registry, preprocessing pipelines and week-split experiments.

An experiment takes a feature table, keeps rows with a complete target and
numeric inputs, splits them by week, fits preprocessing (one-hot levels and
standardisation, both on training rows only) and an estimator as one
``PipelineModel``, and scores both sides with the distributed metric
aggregates of :mod:`gavel.operators.metrics`.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import clean_double
from gavel.operators.encoding import training_moments
from gavel.operators.experiments import week_fold
from gavel.operators.least_squares import LeastSquares
from gavel.operators.metrics import results_rows_binary, score_binary, score_regression
from gavel.operators.trees import BoostedTrees, Boosting, Forest, boosted

SOLD = "auction_is_gross_sold"
SALE = "auction_sale_amount"
NULL_LEVEL = "__null__"
SEED = 42

REGRESSION_MODELS = ["linear", "ridge_a1", "gbt_reg_a", "gbt_reg_b", "gbt_reg_c", "rf"]
# Penalty of the squared coefficients.
RIDGE = {"linear": 0.0, "ridge_a1": 1.0}
CLASSIFICATION_MODELS = ["logit_l2", "gbt_clf_a", "gbt_clf_b", "gbt_clf_c"]

# Boosted-tree presets: 'a' is the reference gradient boosting setting
# (100 rounds, rate 0.1, depth 3); 'b' and 'c' stand in for the project's
# other boosted learners with their usual defaults (deeper trees, higher rate;
# row subsampling).
BOOSTED_PRESETS = {
    "a": dict(maxIter=100, stepSize=0.1, maxDepth=3, seed=SEED),
    "b": dict(maxIter=100, stepSize=0.3, maxDepth=6, seed=SEED + 1),
    "c": dict(maxIter=100, stepSize=0.1, maxDepth=5, subsamplingRate=0.8, seed=SEED + 2),
}


@dataclass
class TrainingStats:
    """Statistics of the training target that some estimators are parameterised by."""

    n: int
    label_sd: float


def make_estimator(model: str, stats: TrainingStats):
    """An estimator of an MLlib model for a registry name, reading features/label columns."""
    common = dict(featuresCol="features", labelCol="label")
    if model == "linear":
        return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                                standardization=False, **common)
    if model == "ridge_a1":
        # Minimises SSE + alpha * |w|^2 (intercept free), alpha = 1: MLlib's
        # objective is SSE / 2n + regParam / (2 sd_y) |w|^2, so
        # regParam = alpha * sd_y / n.
        reg = 1.0 * stats.label_sd / stats.n if stats.label_sd > 0 else 0.0
        return LinearRegression(solver="normal", regParam=reg, elasticNetParam=0.0,
                                standardization=False, **common)
    if model.startswith(("gbt_reg_", "gbt_clf_")):
        return BoostedTrees(model.startswith("gbt_clf_"), **BOOSTED_PRESETS[model[-1]])
    if model == "rf":
        return Forest(trees=100, depth=12, seed=SEED)
    if model == "logit_l2":
        # Minimises C * sum(log loss) + |w|^2 / 2, C = 1: regParam = 1 / (C n).
        return LogisticRegression(regParam=1.0 / stats.n, elasticNetParam=0.0, standardization=False,
                                  maxIter=500, tol=1e-10, family="binomial", **common)
    raise ValueError(f"unknown model {model!r}")


def _lit_double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def preprocessing_stages(train: DataFrame, cat: list[str], num: list[str], dv: str | None) -> list:
    """Stages fitted on ``train``: scaling by training moments, null-safe levels, one-hot.

    Standardisation uses the population deviation of the training rows and
    is written into a SQL stage, so it is saved and loaded with the model.
    Null is a level of its own; levels unseen in training encode as zeros.
    """
    moments = training_moments(train, num, F.lit(True))
    exprs = []
    for c in num:
        mean, sd = moments[c]
        x = f"CAST(`{c}` AS DOUBLE)"
        if mean is None:
            z = "CAST(NULL AS DOUBLE)"
        elif not sd:
            z = "0.0D"
        else:
            z = f"({x} - {_lit_double(mean)}) / {_lit_double(sd)}"
        exprs.append(f"{z} AS `{c}__z`")
    for c in cat:
        exprs.append(f"coalesce(CAST(`{c}` AS STRING), '{NULL_LEVEL}') AS `{c}__lvl`")
    if dv is not None:
        exprs.append(f"CAST(`{dv}` AS DOUBLE) AS label")
    stages = [SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")]
    if cat:
        stages.append(StringIndexer(inputCols=[f"{c}__lvl" for c in cat], outputCols=[f"{c}__idx" for c in cat],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in cat], outputCols=[f"{c}__vec" for c in cat],
                                    dropLast=True, handleInvalid="error"))  # the indexer's last level is the unseen one
    stages.append(VectorAssembler(inputCols=[f"{c}__vec" for c in cat] + [f"{c}__z" for c in num],
                                  outputCol="features"))
    return stages


def complete_rows(table: DataFrame, num: list[str], dv: str | None = None) -> DataFrame:
    """Rows with non-null, non-NaN numeric inputs and target, if one is named; sold rows only for sale amount."""
    cond = F.lit(True)
    for c in [*([dv] if dv else []), *num]:
        x = F.col(c)
        cond = cond & x.isNotNull()
        if dict(table.dtypes)[c] in ("double", "float"):
            cond = cond & ~F.isnan(x)
    if dv == SALE:
        cond = cond & (F.col(SOLD) == 1)
    return table.filter(cond)


@dataclass
class Experiment:
    """One week-split experiment: target, model and the feature roles."""

    experiment: str
    dv: str
    model: str
    cat: list[str]
    num: list[str]
    w: int = 55
    k: int | None = None
    test_weeks: tuple[int, int] | None = None
    fold: str | None = None  # column that says 'train' or 'test', instead of a split by week
    extra: dict = field(default_factory=dict)

    @property
    def is_classifier(self) -> bool:
        return self.dv == SOLD


def split_column(exp: Experiment) -> Column:
    """'train' / 'test' / null for each row, by its week_num unless the experiment names a column."""
    if exp.fold is not None:
        return F.col(exp.fold)
    wk = F.col("week_num")
    if exp.test_weeks is not None:
        lo, hi = exp.test_weeks
        return F.when(wk <= exp.w, F.lit("train")).when((wk > lo) & (wk <= hi), F.lit("test"))
    return week_fold(wk, exp.w, exp.k)


def fit_experiment(table: DataFrame, exp: Experiment) -> tuple[PipelineModel, DataFrame, float]:
    """Fit preprocessing and model on training rows; return model, scored rows and fit seconds.

    Scored rows carry auction_id, train_test, observed and prediction (and
    prob for the sold flag).
    """
    rows = complete_rows(table, exp.num, exp.dv).withColumn("train_test", split_column(exp))
    rows = rows.filter(F.col("train_test").isNotNull())
    train = rows.filter(F.col("train_test") == "train")
    label = clean_double(F.col(exp.dv).cast("double"))
    st = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    if not st["n"]:
        raise ValueError(f"{exp.experiment}: no training rows")
    stats = TrainingStats(n=st["n"], label_sd=st["sd"] or 0.0)
    if exp.model == "adaboost":
        from gavel.operators.adaboost import AdaBoostR2

        estimator = AdaBoostR2(**exp.extra)
    elif exp.model in RIDGE:
        estimator = LeastSquares(RIDGE[exp.model])  # indicators of all levels are collinear
    else:
        estimator = make_estimator(exp.model, stats)
    pipeline = Pipeline(stages=preprocessing_stages(train, exp.cat, exp.num, exp.dv) + [estimator])
    started = time.time()
    fitted = pipeline.fit(train)
    seconds = time.time() - started
    return fitted, score_rows(fitted, rows, exp.dv, exp.is_classifier), seconds


def score_rows(model: PipelineModel, rows: DataFrame, dv: str, classifier: bool) -> DataFrame:
    """Apply a fitted pipeline; keep auction_id, train_test, observed, prediction[, prob]."""
    out = model.transform(rows)
    cols = [F.col("auction_id"), F.col("train_test"), F.col(dv).cast("double").alias("observed")]
    if classifier:
        prob = vector_to_array(F.col("probability"))[1]
        cols += [(prob >= 0.5).cast("double").alias("prediction"), prob.alias("prob")]
    else:
        cols += [F.col("prediction").cast("double").alias("prediction")]
    return out.select(*cols)


REGRESSION_RESULT_COLUMNS = ["experiment", "dv", "model", "train_test", "sample_size", "r2", "mse", "rmse", "mae"]
BINARY_RESULT_COLUMNS = ["experiment", "dv", "model", "train_test", "sample_size", "recall", "accuracy",
                         "balanced_acc", "precision", "confusion_matrix", "log_loss", "roc_auc_score",
                         "brier_score_loss"]


def experiment_scores(scored: DataFrame, exp: Experiment) -> DataFrame:
    """The results rows (train and test) of a scored experiment."""
    label = [F.lit(exp.experiment).alias("experiment"), F.lit(exp.dv).alias("dv"), F.lit(exp.model).alias("model")]
    if exp.is_classifier:
        s = results_rows_binary(score_binary(scored, ["train_test"]))
        return s.select(*label, *[c for c in BINARY_RESULT_COLUMNS if c not in ("experiment", "dv", "model")])
    s = score_regression(scored, ["train_test"])
    return s.select(*label, *[c for c in REGRESSION_RESULT_COLUMNS if c not in ("experiment", "dv", "model")])


def run_experiment(table: DataFrame, exp: Experiment) -> tuple[list[dict], DataFrame, PipelineModel]:
    """Fit and score one experiment.

    Returns the results rows as dicts (two rows: bounded, safe to collect),
    with sysdate and train_time added, the scored rows, and the model.
    """
    model, scored, seconds = fit_experiment(table, exp)
    return _stamped(scored, exp, seconds), scored, model


def _stamped(scored: DataFrame, exp: Experiment, seconds: float) -> list[dict]:
    extra = {"sysdate": datetime.now().replace(microsecond=0), "train_time": seconds if not exp.is_classifier else None}
    return [{**r.asDict(), **extra} for r in experiment_scores(scored, exp).collect()]


def fit_boosted(table: DataFrame, exps: list[Experiment]) -> tuple[list[PipelineModel], float]:
    """Models of boosted experiments with the same features and split, trained side by side, and the seconds it took.

    Levels and moments come from all training rows with complete numbers; a
    model's trees see those that have its target.
    """
    first, started = exps[0], time.time()
    train = complete_rows(table, first.num).where(split_column(first) == "train")
    value = {e.dv: clean_double(F.col(e.dv).cast("double")) for e in exps}
    if SALE in value:
        value[SALE] = F.when(F.col(SOLD) == 1, value[SALE])
    encoder = Pipeline(stages=preprocessing_stages(train, first.cat, first.num, None)).fit(train)
    data = encoder.transform(train).select("features", *(x.alias(dv) for dv, x in value.items()))
    fits = [Boosting(e.dv, e.is_classifier, **BOOSTED_PRESETS[e.model[-1]]) for e in exps]
    return [PipelineModel([*encoder.stages, m]) for m in boosted(data, fits)], time.time() - started


def score_fitted(table: DataFrame, exp: Experiment, model: PipelineModel, seconds: float) -> list[dict]:
    """The results rows of an experiment whose model is already trained."""
    rows = complete_rows(table, exp.num, exp.dv).withColumn("train_test", split_column(exp)).where("train_test is not null")
    return _stamped(score_rows(model, rows, exp.dv, exp.is_classifier), exp, seconds)
