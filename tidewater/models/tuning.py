"""Cross-validation over a parameter grid with reproducible folds.

Folds come from a hash of each row's key (a ``foldCol``), so they do not depend on
partitioning. Models are fitted ``parallelism`` at a time; each fit is itself a
distributed job. The result table has one row per grid point in grid order.

``cross_validate`` fits every grid point. Trees need less: a deep tree holds the shallower
ones as its upper part, and boosting holds the models of fewer rounds as its first trees.
``tune_tree_depths`` and ``tune_boosting_rounds`` fit the largest model once and score all it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.models.regressors import PREDICTION


def param_grid(estimator, axes: Mapping[str, Sequence]) -> list:
    """Grid over ``axes`` (param name -> values); the last axis varies fastest."""
    builder = ParamGridBuilder()
    for name, values in axes.items():
        builder = builder.addGrid(estimator.getParam(name), list(values))
    return builder.build()


def fit_parallelism(spark: SparkSession, cap: int = 8) -> int:
    """How many grid points to fit at once: the session's parallelism, at most ``cap``.

    Each fit is itself a distributed job; running a few at once keeps the executors busy
    between the short stages of small fits without flooding the scheduler.
    """
    return max(1, min(cap, spark.sparkContext.defaultParallelism))


def cross_validate(train: DataFrame, estimator, grid: list, label: str, fold_col: str = "fold",
                   folds: int = 3, parallelism: int | None = None) -> CrossValidatorModel:
    """Fit every grid point on each fold's complement and average the fold RMSEs."""
    if parallelism is None:
        parallelism = fit_parallelism(train.sparkSession)
    evaluator = RegressionEvaluator(predictionCol=PREDICTION, labelCol=label, metricName="rmse")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism)
    return cv.fit(train)


def predictions_by_depth(model: DecisionTreeRegressionModel, deepest: int, features: str = "features") -> Column:
    """What the tree predicts if it is cut at depth 0, 1 and so on up to ``deepest``, as an array.

    An inner node keeps the mean of its own training rows, which is what a tree that ends
    there predicts. The whole tree becomes one expression, so scoring runs without Python.
    """
    values = vector_to_array(features)

    def below(node, above: list[float]) -> Column:
        known = [*above, float(node.prediction())]
        if node.subtreeDepth() == 0:
            return F.lit(known + known[-1:] * (deepest + 1 - len(known)))
        split = node.split()
        goes_left = F.get(values, F.lit(split.featureIndex())) <= float(split.threshold())
        return F.when(goes_left, below(node.leftChild(), known)).otherwise(below(node.rightChild(), known))

    return below(model._java_obj.rootNode(), [])


def _mean_over_folds(train: DataFrame, settings: Sequence[int], errors: Callable[[int, DataFrame, DataFrame], list[float]],
                     fold_col: str, folds: int, parallelism: int | None) -> dict[int, list[float]]:
    """Per setting the means over the folds of the ``errors`` of (setting, fitted rows, held-out rows)."""
    tasks = [(setting, fold) for setting in settings for fold in range(folds)]

    def run(task: tuple[int, int]) -> list[float]:
        setting, fold = task
        return errors(setting, train.filter(F.col(fold_col) != fold), train.filter(F.col(fold_col) == fold))

    with ThreadPool(parallelism or fit_parallelism(train.sparkSession)) as pool:
        found = dict(zip(tasks, pool.map(inheritable_thread_target(run), tasks, chunksize=1)))
    return {s: [sum(each) / folds for each in zip(*(found[s, fold] for fold in range(folds)))] for s in settings}


def tune_tree_depths(train: DataFrame, estimator, max_depths: Sequence[int], min_instances: Sequence[int], label: str,
                     fold_col: str = "fold", folds: int = 3, parallelism: int | None = None) -> DataFrame:
    """Cross-validate trees over maxDepth by minInstancesPerNode, each fitted tree scored at every depth.

    A minimum only rules out splits with fewer rows on a side. A tree whose leaves all hold more
    rows than that is therefore the tree of every minimum up to its smallest leaf, and is fitted
    once for them. One row per grid point, the minimum varying fastest.
    """
    deepest = max(max_depths)

    def errors(_: int, fitted: DataFrame, held_out: DataFrame) -> list[float]:
        found, smallest, scores = {}, 0, []
        for minimum in sorted(set(min_instances)):
            if minimum > smallest:
                model = estimator.copy({estimator.maxDepth: deepest, estimator.minInstancesPerNode: minimum}).fit(fitted)
                smallest = smallest_leaf(model, fitted)
                scored = held_out.select(F.col(label).cast("double").alias("y"), predictions_by_depth(model, deepest).alias("p"))
                scores = list(scored.agg(*[F.sqrt(F.avg((F.get("p", F.lit(d)) - F.col("y")) ** 2)).alias(f"d{d}") for d in max_depths]).first())
            found[minimum] = scores
        return [found[m][i] for i in range(len(max_depths)) for m in min_instances]

    means = _mean_over_folds(train, [0], errors, fold_col, folds, parallelism)[0]
    points = [(d, m) for d in max_depths for m in min_instances]
    return _results(train.sparkSession, [(rmse, *point) for rmse, point in zip(means, points)], ("maxDepth", "minInstancesPerNode"))


def smallest_leaf(model: DecisionTreeRegressionModel, fitted: DataFrame) -> int:
    """How many of the rows that the tree was fitted on its smallest leaf holds."""
    leaves = model.copy().setLeafCol("_leaf").transform(fitted).groupBy("_leaf").agg(F.count(F.lit(1)).alias("n"))
    return leaves.agg(F.min("n")).first()[0]


def tune_boosting_rounds(train: DataFrame, estimator, max_depths: Sequence[int], rounds: Sequence[int], label: str,
                         fold_col: str = "fold", folds: int = 3, parallelism: int | None = None) -> DataFrame:
    """Cross-validate boosted trees over maxDepth by maxIter with one fit per fold and depth.

    Each fitted model is scored after every round. One row per grid point, the rounds varying fastest.
    """
    def errors(depth: int, fitted: DataFrame, held_out: DataFrame) -> list[float]:
        model = estimator.copy({estimator.maxDepth: depth, estimator.maxIter: max(rounds)}).fit(fitted)
        squared = model.evaluateEachIteration(held_out.withColumn(label, F.col(label).cast("double")), "squared")
        return [squared[r - 1] ** 0.5 for r in rounds]

    found = _mean_over_folds(train, max_depths, errors, fold_col, folds, parallelism)
    rows = [(found[d][i], d, r) for d in max_depths for i, r in enumerate(rounds)]
    return _results(train.sparkSession, rows, ("maxDepth", "maxIter"))


def _results(spark: SparkSession, rows: Sequence[tuple], params: Sequence[str]) -> DataFrame:
    schema = "grid_index int, rmse double, " + ", ".join(f"{p} int" for p in params)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)


def cv_results(spark: SparkSession, cv_model: CrossValidatorModel, params: Sequence[str]) -> DataFrame:
    """One row per grid point: grid_index, the mean fold RMSE and the grid parameters."""
    rows = []
    for metric, pmap in zip(cv_model.avgMetrics, cv_model.getEstimatorParamMaps()):
        by_name = {p.name: v for p, v in pmap.items()}
        rows.append((float(metric), *[int(by_name[p]) for p in params]))
    return _results(spark, rows, params)


def best_params(results: DataFrame, metric: str = "rmse") -> DataFrame:
    """The grid point with the lowest ``metric``; ties go to the smallest grid_index."""
    return results.orderBy(F.col(metric).asc(), F.col("grid_index").asc()).limit(1)
