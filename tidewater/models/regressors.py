"""The four regressors of the comparison, with their default settings made explicit.

Every estimator gets a fixed seed, so a rerun fits the same model.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession

PREDICTION = "predicted_pH"
SEED = 42


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack ``cols`` into one vector column; a NULL input is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def linear(label: str, features: str = "features", reg_param: float = 0.0) -> LinearRegression:
    """Least squares with an intercept; no penalty unless ``reg_param`` is set."""
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol=PREDICTION,
                            elasticNetParam=0.0, regParam=reg_param)


def tree(label: str, features: str = "features", max_depth: int = 5, max_bins: int = 32,
         min_instances: int = 1, seed: int = SEED) -> DecisionTreeRegressor:
    """Regression tree with variance impurity."""
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, predictionCol=PREDICTION,
                                 maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_instances,
                                 impurity="variance", seed=seed)


def forest(label: str, features: str = "features", num_trees: int = 20, max_depth: int = 5,
           seed: int = SEED) -> RandomForestRegressor:
    """Bootstrapped trees with a random feature subset per split, predictions averaged."""
    return RandomForestRegressor(featuresCol=features, labelCol=label, predictionCol=PREDICTION,
                                 numTrees=num_trees, maxDepth=max_depth, seed=seed)


def boosted(label: str, features: str = "features", max_iter: int = 20, step_size: float = 0.1,
            max_depth: int = 5, seed: int = SEED) -> GBTRegressor:
    """Gradient-boosted trees with squared loss, each round fitting the residuals."""
    return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=PREDICTION,
                        maxIter=max_iter, stepSize=step_size, maxDepth=max_depth, lossType="squared",
                        seed=seed)


def default_estimators(label: str, features: str = "features") -> dict:
    """The compared models, keyed by their report label."""
    return {
        "Ridge Regression": linear(label, features),
        "Decision Tree": tree(label, features),
        "Random Forest": forest(label, features),
        "Gradient Boosted Tree Regression": boosted(label, features),
    }


def fit_all(estimators: dict, train: DataFrame, parallelism: int = 4) -> dict:
    """Fit several estimators on the same (cached) table at once; label -> fitted model.

    Each fit is a series of distributed jobs; submitting them from a few threads keeps
    the executors busy between the short stages of each fit.
    """
    labels = list(estimators)

    def fit(label):
        return estimators[label].fit(train)

    with ThreadPool(max(1, min(parallelism, len(labels)))) as pool:
        models = pool.map(inheritable_thread_target(fit), labels)
    return dict(zip(labels, models))


def linear_coefficients(spark: SparkSession, model, headers: Sequence[str]) -> DataFrame:
    """One row: the coefficient of each feature under its header, then the intercept."""
    values = [float(v) for v in model.coefficients.toArray()] + [float(model.intercept)]
    names = list(headers) + ["Intercept"]
    schema = ", ".join(f"`{n}` double" for n in names)
    return spark.createDataFrame([tuple(values)], schema)
