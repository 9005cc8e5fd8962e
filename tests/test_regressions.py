"""Regression tables on sound, collinear and separated designs made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from gavel.operators import least_squares


def sales(spark, n=400):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(n):
        colour, week, miles = ["", "blue", "red"][i % 3], int(draw.integers(2, 12)), float(draw.normal(90_000, 20_000))
        rows.append((colour, week, miles, 100 * week - 0.01 * miles + 50 * (colour == "red") + float(draw.normal()), int(draw.random() < 0.5)))
    return spark.createDataFrame(rows, "colour string, week int, miles double, price double, sold int")


def test_cross_products_of_sparse_and_dense_rows(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(3)
    x = draw.integers(-2, 3, (60, 9)) * (draw.random((60, 9)) < 0.4)
    x[5] = 0
    y = draw.normal(size=60)
    rows = [(Vectors.dense(v) if i % 3 else Vectors.sparse(9, [(j, float(v[j])) for j in np.flatnonzero(v)]), float(y[i])) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, ["features", "label"])
    whole = np.column_stack([np.ones(60), x, y])
    assert np.allclose(least_squares.cross_products(table, 9), whole.T @ whole)
    assert not least_squares.cross_products(table.limit(0), 9).any()
