"""Trees over indicators and numbers grow like MLlib's, row for row."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from gavel.operators import trees
from gavel.operators.trees import Boosting, BoostedTrees, Forest, boosted
from gavel.session import fresh_path


@pytest.fixture
def rows(spark):
    """Levels and small whole numbers, whose bins are their values in both learners; some targets are missing."""
    r = random.Random(3)
    data = [(r.choice("abcdefg"), r.choice("xyz"), float(r.randrange(9)), r.random()) for _ in range(400)]
    data = [(a, b, n, "adg".find(a) * 1.7 + n * (b == "x") + noise, float(n + 3 * (a == "b") + 4 * noise > 5)) for a, b, n, noise in data]
    table = spark.createDataFrame(data, "a string, b string, n double, label double, sold double").repartition(3).cache()
    return Pipeline(stages=[
        StringIndexer(inputCols=["a", "b"], outputCols=["ai", "bi"]), OneHotEncoder(inputCols=["ai", "bi"], outputCols=["av", "bv"], dropLast=False),
        VectorAssembler(inputCols=["av", "bv", "n"], outputCol="features")]).fit(table).transform(table)


def test_boosted_trees_predict_like_mllib(rows, monkeypatch):
    monkeypatch.setattr(trees, "REBUILD_EVERY", 3)
    monkeypatch.setattr(trees, "BLOCK_ROWS", 50)
    preset = {"maxIter": 8, "stepSize": 0.3, "maxDepth": 3, "seed": 1}
    number, flag = boosted(rows, [Boosting("label", False, **preset), Boosting("sold", True, **preset)])
    for model, known in ((number, GBTRegressor(**preset)), (flag, GBTClassifier(labelCol="sold", **preset))):
        name = "probability" if model is flag else "prediction"
        got = [r[name] for r in model.transform(rows).orderBy("a", "b", "n", "label").collect()]
        want = [r[name] for r in known.fit(rows).transform(rows).orderBy("a", "b", "n", "label").collect()]
        pairs = [(x[1], y[1]) if model is flag else (x, y) for x, y in zip(got, want)]
        assert sum(abs(x - y) < 1e-6 for x, y in pairs) > 0.97 * len(pairs)  # equal gains may be split either way


def test_boosted_trees_are_saved_and_loaded(spark, rows):
    path = fresh_path(spark, "model")
    model = Pipeline(stages=[BoostedTrees(False, maxIter=3, stepSize=0.5, maxDepth=2, seed=1, subsamplingRate=0.7)]).fit(rows)
    model.save(path)
    got, want = ([r.prediction for r in m.transform(rows).orderBy("label").collect()] for m in (PipelineModel.load(path), model))
    assert got == want and len(set(got)) > 3


def test_a_round_is_one_job_per_level_however_many_fits(spark, rows):
    fits = [Boosting(t, False, maxIter=2, stepSize=0.5, maxDepth=2, seed=i) for i, t in enumerate(["label", "sold", "n"] * 3)]
    spark.sparkContext.setJobGroup("many-fits", "")
    boosted(rows, fits)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-fits"))
    spark.sparkContext.setJobGroup("one-fit", "")
    boosted(rows, fits[:1])
    assert jobs == len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-fit"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_forest_predicts_like_mllib_and_is_saved_and_loaded(spark, rows, monkeypatch):
    monkeypatch.setattr(trees, "SUMS_AT_ONCE", 2000)  # several jobs a level
    path = fresh_path(spark, "model")
    model = Pipeline(stages=[Forest(trees=30, depth=6, seed=1)]).fit(rows)
    model.save(path)
    known = RandomForestRegressor(numTrees=30, maxDepth=6, featureSubsetStrategy="all", seed=1).fit(rows)
    got, again, want = ([r.prediction for r in m.transform(rows).orderBy("a", "b", "n", "label").collect()]
                        for m in (model, PipelineModel.load(path), known))
    assert got == again and len(set(got)) > 50
    assert sum(abs(x - y) for x, y in zip(got, want)) / len(got) < 0.1  # the draws of rows differ
    trained = model.stages[0]
    assert trained.getNumTrees == 30 and max(t.depth for t in trained.trees) == 6
