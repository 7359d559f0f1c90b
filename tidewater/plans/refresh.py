"""Keeping a saved pH tree up to date as new results arrive.

A saved model is the tree and the samples it was fitted on, whose means replace zeros when it
scores others. Models are numbered; one counts only once it is written whole, so a
job stopped at any point leaves the model before it in use.
"""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.models import regressors as R
from tidewater.operators.impute import impute_group_mean
from tidewater.operators.metrics import regression_metrics
from tidewater.plans import methods as M
from tidewater.plans import presets as P
from tidewater.sources.snapshots import latest_snapshot, read_current, write_next


def _features(samples: DataFrame, fitted_on: DataFrame) -> DataFrame:
    """The samples with unscaled features, zeros replaced by the means of those a model is fitted on."""
    together = fitted_on.withColumn("_fitted", F.lit(True)).unionByName(samples.withColumn("_fitted", F.lit(False)))
    filled = impute_group_mean(together, P.IMPUTED, "State", F.col("_fitted")).filter(~F.col("_fitted"))
    return R.assemble(M.scale(filled, P.STATE_MEAN_RAW), list(M.SCALED.values()))


def _fit(train: DataFrame) -> DecisionTreeRegressionModel:
    return R.tree(P.LABEL).fit(_features(train, train))


def save_model(spark: SparkSession, root: str, tree: DecisionTreeRegressionModel, fitted_on: DataFrame) -> None:
    """Make a tree the current model at ``root``."""
    number = latest_snapshot(spark, f"{root}/samples")
    tree.write().overwrite().save(f"{root}/trees/{0 if number is None else number + 1}")
    # The tree counts from the moment that its samples are complete.
    write_next(spark, f"{root}/samples", fitted_on)


def load_model(spark: SparkSession, root: str) -> tuple[DecisionTreeRegressionModel, DataFrame] | None:
    """The current model at ``root`` and the samples it was fitted on, if there is one."""
    number = latest_snapshot(spark, f"{root}/samples")
    return None if number is None else (M.load_tree(f"{root}/trees/{number}"), read_current(spark, f"{root}/samples"))


def train_model(spark: SparkSession, root: str, samples: DataFrame) -> bool:
    """Fit a tree on the training samples and save it; without any, nothing is saved."""
    train = samples.filter("split = 'train'")
    if train.isEmpty():
        return False
    save_model(spark, root, _fit(train), train)
    return True


def refresh_model(spark: SparkSession, root: str, samples: DataFrame) -> DataFrame:
    """Retrain on all samples, and replace the saved model only if the new one predicts better.

    ``samples`` have their State and split. Both models are scored on the validation samples, and the report has a
    row for each: ``model``, ``train_samples``, ``RMSE``, ``R2`` and whether it is ``kept``. On a tie the saved one stays.
    """
    train, held_out = samples.filter("split = 'train'"), samples.filter("split = 'validation'")
    models = {"current": load_model(spark, root)}
    if not train.isEmpty():
        models["retrained"] = (_fit(train), train)
    scores = {}
    for name, model in models.items():
        if model is not None:
            tree, fitted_on = model
            found = regression_metrics(tree.transform(_features(held_out, fitted_on)), P.LABEL, R.PREDICTION).first()
            scores[name] = (fitted_on.count(), found["RMSE"], found["R2"])
    # The current model comes first, so it wins ties; without validation samples there is no error to compare.
    kept = min(scores, key=lambda name: scores[name][1] or 0.0, default=None)
    if kept == "retrained":
        save_model(spark, root, *models["retrained"])
    rows = [(name, *score, name == kept) for name, score in scores.items()]
    return spark.createDataFrame(rows, "model string, train_samples long, RMSE double, R2 double, kept boolean")
