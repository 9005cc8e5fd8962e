"""Least squares and boosted trees of many training sets against plain computations."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from gavel.operators.least_squares import LeastSquares


def test_least_norm_fit_with_levels_that_no_row_has(spark):
    r = np.random.default_rng(1)
    level = r.integers(0, 3, 60)
    x = np.column_stack([np.eye(5)[level], r.normal(2, 3, 60), np.full(60, 4.0)])  # two empty levels, one constant
    y = x @ r.normal(0, 1, 7) + r.normal(0, 1, 60)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).repartition(3)
    centred = x - x.mean(0)
    want = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    model = LeastSquares().fit(rows)
    assert model.coefficients.toArray() == pytest.approx(want, abs=1e-8)
    assert model.intercept == pytest.approx(y.mean() - x.mean(0) @ want)
    assert model.transform(rows).count() == 60
    ridge = np.linalg.solve(centred.T @ centred + np.eye(7), centred.T @ (y - y.mean()))
    assert LeastSquares(1.0).fit(rows).coefficients.toArray() == pytest.approx(ridge, abs=1e-8)
    assert np.abs(ridge - want).max() > 1e-3


def plain_tree(bins, residual, starts, ordered, depth):
    """Predicted residual of every row by a tree grown on all of them."""
    out, best = np.full(len(residual), residual.mean()), None
    if depth == 0 or len(residual) < 2:
        return out
    for column in range(bins.shape[1]):
        for b in range(starts[column], starts[column + 1]):
            left = bins[:, column] <= b if ordered[column] else bins[:, column] == b
            if 0 < left.sum() < len(left):
                gain = residual[left].sum() ** 2 / left.sum() + residual[~left].sum() ** 2 / (~left).sum()
                if best is None or gain > best[0] + 1e-9:
                    best = gain, left
    if best is None or best[0] <= residual.sum() ** 2 / len(residual) + 1e-9:
        return out
    for side in (best[1], ~best[1]):
        out[side] = plain_tree(bins[side], residual[side], starts, ordered, depth - 1)
    return out
