"""Tuning by scoring what a large model holds gives the table of fitting every grid point."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewater.models import regressors as R
from tidewater.models.tuning import cross_validate, cv_results, param_grid, predictions_by_depth, tune_boosting_rounds, tune_tree_depths


@pytest.fixture(scope="module")
def train(spark):
    """Made-up rows: two features that matter, one that doesn't, and noise."""
    random = np.random.default_rng(8)
    x = random.uniform(0, 10, (600, 3)).round(2)
    y = np.sin(x[:, 0]) * 3 + (x[:, 1] > 4) * 2 + random.normal(0, 0.5, 600)
    rows = [(*map(float, r), float(v), i % 3) for i, (r, v) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "a double, b double, c double, pH double, fold int")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table).cache()


def test_a_cut_tree_predicts_like_a_shallow_one(train):
    deep = R.tree("pH", max_depth=6, min_instances=3).fit(train)
    cut = train.withColumn("cut", predictions_by_depth(deep, 6))
    for depth in (0, 1, 3, 6):
        shallow = R.tree("pH", max_depth=depth, min_instances=3).fit(train)
        apart = F.max(F.abs(F.get("cut", F.lit(depth)) - F.col(R.PREDICTION)))
        assert shallow.transform(cut).agg(apart).first()[0] < 1e-9


def test_depths_are_tuned_as_by_fitting_each(spark, train):
    grid = {"maxDepth": [1, 2, 4], "minInstancesPerNode": [1, 7]}
    estimator = R.tree("pH")
    each = cross_validate(train, estimator, param_grid(estimator, grid), "pH")
    assert_same(tune_tree_depths(train, estimator, *grid.values(), "pH"), cv_results(spark, each, list(grid)).collect())


def test_rounds_are_tuned_as_by_fitting_each(spark, train):
    grid = {"maxDepth": [2, 3], "maxIter": [2, 5]}
    estimator = R.boosted("pH")
    each = cross_validate(train, estimator, param_grid(estimator, grid), "pH")
    assert_same(tune_boosting_rounds(train, estimator, *grid.values(), "pH"), cv_results(spark, each, list(grid)).collect())


def test_minimums_that_the_smallest_leaf_meets_share_one_fit(train, monkeypatch):
    fits, fit = [], DecisionTreeRegressor.fit
    monkeypatch.setattr(DecisionTreeRegressor, "fit", lambda self, *args: fits.append(self) or fit(self, *args))
    grid = tune_tree_depths(train, R.tree("pH"), [1, 2], [1, 2, 3, 4], "pH").collect()
    assert len(fits) == 3 and len({r["rmse"] for r in grid}) == 2
