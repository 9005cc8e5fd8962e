"""Least squares from summed cross products, for designs of any rank."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.trees import entries

BLOCK_ROWS = 50_000
TINY = 1e-10  # eigenvalues below this share of the largest count as none


def _pair_sums(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products over the rows of a task, by place in the upper half of the square matrix."""
    width = size + 2

    def of_block(batches: list[pa.RecordBatch]) -> np.ndarray:
        label = np.concatenate([b.column("label").to_numpy() for b in batches])
        parts, low = [], 0
        for batch in batches:
            row, feature, value = entries(batch.column("features"), size)
            parts.append((row + low, feature, value))
            low += len(batch)
        row, feature, value = (np.concatenate(x) for x in zip(*parts))
        slot = np.arange(len(row)) - np.searchsorted(row, row) + 1
        places = np.zeros((low, int(slot.max(initial=0)) + 2), dtype=np.int64)
        values = np.zeros(places.shape)
        places[row, slot], values[row, slot] = feature + 1, value
        values[:, 0], places[:, -1], values[:, -1] = 1, width - 1, label
        first, second = np.triu_indices(places.shape[1])
        return np.bincount((places[:, first] * width + places[:, second]).ravel(), (values[:, first] * values[:, second]).ravel(), width ** 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting = np.zeros(width ** 2), []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                total += of_block(waiting)
                waiting = []
        if sum(map(len, waiting)):
            total += of_block(waiting)
        found = np.flatnonzero(total)
        for low in range(0, len(found), BLOCK_ROWS):
            some = found[low:low + BLOCK_ROWS]
            yield pa.RecordBatch.from_pydict({"place": some, "value": total[some]})
    return run


def cross_products(rows: DataFrame, size: int) -> np.ndarray:
    """Sums over ``rows`` (features, label) of the products of any two of: 1, the ``size`` features, the label.

    A row costs the square of the features it sets, however many there are.
    Tasks sum up their rows, a shuffle adds these sums, and the driver gets
    the square matrix only.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism  # each holds a matrix
    found = (rows.select("features", "label").coalesce(tasks).mapInArrow(_pair_sums(size), "place long, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    half = np.zeros((size + 2) ** 2)
    half[found.column("place").to_numpy()] = found.column("value").to_numpy()
    half = half.reshape(size + 2, size + 2)
    return half + np.triu(half, 1).T


def solve(products: np.ndarray, alpha: float = 0.0, scaled: list[int] | None = None) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise the squared errors plus ``alpha`` times the squared coefficients.

    Without ``alpha`` it is the solution of least norm, so a feature that never
    varies (such as a level that no row has) gets 0.  The features numbered in
    ``scaled`` are first brought to unit deviation; the intercept is free.
    """
    n = products[0, 0]
    mean = products[0, 1:] / n
    centred = products[1:, 1:] - n * np.outer(mean, mean)
    unit = np.ones(len(mean) - 1)
    if scaled:
        deviation = np.sqrt(np.maximum(np.diag(centred)[scaled], 0) / n)
        flat = deviation <= 1e-12 * np.maximum(1, np.abs(mean[scaled]))
        unit[scaled] = np.where(flat, 0, 1 / np.where(flat, 1, deviation))
    left, right = centred[:-1, :-1] * np.outer(unit, unit), centred[:-1, -1] * unit
    if alpha > 0:  # never singular
        coefficients = unit * np.linalg.solve(left + alpha * np.eye(len(left)), right)
        return coefficients, float(mean[-1] - mean[:-1] @ coefficients)
    values, vectors = np.linalg.eigh(left)
    kept = values > TINY * max(values.max(initial=0), 1e-300)
    vectors = vectors[:, kept]
    coefficients = unit * (vectors @ ((vectors.T @ right) / values[kept]))
    return coefficients, float(mean[-1] - mean[:-1] @ coefficients)


class LeastSquares(Estimator):
    """Exact fit of :func:`solve`; the model is MLlib's, to be saved and loaded like any other."""

    def __init__(self, alpha: float = 0.0):
        super().__init__()
        self.alpha = alpha

    def _fit(self, rows: DataFrame) -> LinearRegressionModel:
        size = len(rows.select("features").first()[0])
        coefficients, intercept = solve(cross_products(rows, size), self.alpha)
        sc = rows.sparkSession.sparkContext
        model = sc._jvm.org.apache.spark.ml.regression.LinearRegressionModel(
            "leastSquares", _py2java(sc, Vectors.dense(coefficients)), intercept, 1.0)
        return LinearRegressionModel(model)
