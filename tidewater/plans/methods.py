"""The modelling methods: model inputs, comparison, tuning, reports and the saved tree.

Model inputs are written once to the job folder (cutting the lineage back to the raw
results) and cached for the fitting loops, so a lost executor recomputes from a table,
not from the raw exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.models.regressors import (PREDICTION, assemble, default_estimators, fit_all, linear_coefficients,
                                         tree)
from tidewater.models.tuning import best_params, tune_tree_depths
from tidewater.operators.geo import attach_state, geocode_states, resolve_site_locations
from tidewater.operators.impute import impute_global_mean, impute_group_mean
from tidewater.operators.metrics import regression_metrics
from tidewater.operators.scale import standardize_by, standardize_per_group
from tidewater.operators.split import assign_folds, assign_split
from tidewater.plans import presets as P
from tidewater.plans.samples import keep_plausible, prepare_samples, read_samples
from tidewater.sources.csv import read_report, write_report
from tidewater.session import path_exists
from tidewater.sources.snapshots import read_current, write_next

SCALED = {f: f"{f}_scaled" for f in P.FEATURES}
KEYS = list(P.KEYS)


def state_samples(samples: DataFrame, site_lookups: DataFrame, geocode_lookups: DataFrame) -> DataFrame:
    """Clean samples with the State of their site (NULL when it cannot be found)."""
    return attach_state(samples, resolve_site_locations(site_lookups), geocode_states(geocode_lookups))


def split_samples(samples: DataFrame) -> DataFrame:
    """Add the reproducible train / validation / test split."""
    return assign_split(samples, P.KEYS[0], P.KEYS[1], P.SPLIT_WEIGHTS, P.SPLIT_SEED)


def impute(samples: DataFrame, preset: P.Preset) -> DataFrame:
    """Fill the preset's missing feature values from training statistics."""
    is_train = F.col("split") == "train"
    if preset.imputation == "state":
        return impute_group_mean(samples, P.IMPUTED, "State", is_train, missing="zero")
    return impute_global_mean(samples, P.IMPUTED, is_train, missing="null")


def scale(imputed: DataFrame, preset: P.Preset) -> DataFrame:
    """Add ``<feature>_scaled`` columns as the preset says (raw features are copied)."""
    if preset.scaling == "per_split":
        return standardize_per_group(imputed, SCALED, "split")
    if preset.scaling == "train":
        return standardize_by(imputed, SCALED, F.col("split") == "train")
    return imputed.withColumns({out: F.col(c).cast("double") for c, out in SCALED.items()})


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back (lineage cut here)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_model_samples(spark: SparkSession, results: DataFrame, site_lookups: DataFrame | None,
                        geocode_lookups: DataFrame | None, preset: P.Preset, folder: str,
                        pivoted: DataFrame | None = None) -> DataFrame:
    """The preset's clean samples with State and split, written under ``folder``.

    ``pivoted`` are the results' pivoted samples, if they are at hand: they are the same for every preset.

    The clean samples are written first: they are read again to find the distinct
    sites, to join the States back, and by every statistic of the imputation and the
    scaling, and re-running the pivot over the raw results for each would cost a full
    shuffle of the results every time.
    """
    clean = prepare_samples(results, preset) if pivoted is None else keep_plausible(read_samples(pivoted, preset), preset)
    samples = materialize(spark, clean, f"{folder}/clean_samples")
    if preset.imputation == "state":
        samples = state_samples(samples, site_lookups, geocode_lookups)
    else:
        samples = samples.withColumn("State", F.lit(None).cast("string"))
    return materialize(spark, split_samples(samples), f"{folder}/split_samples")


def model_table(spark: SparkSession, samples: DataFrame, preset: P.Preset, path: str) -> DataFrame:
    """Samples imputed and scaled as the preset says, with folds and the ``features`` vector.

    Written as the next snapshot at ``path`` and cached, since every model fit and fold reads it.
    """
    prepared = scale(impute(samples, preset), preset)
    prepared = assign_folds(prepared, KEYS, folds=3, seed=P.SPLIT_SEED)
    return write_next(spark, path, assemble(prepared, list(SCALED.values()))).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Outputs:
    """Where a method run wrote its reports and model."""

    folder: str

    @property
    def comparison(self) -> str:
        return f"{self.folder}/model_comparison"

    @property
    def coefficients(self) -> str:
        return f"{self.folder}/linear_coefficients"

    @property
    def tuning(self) -> str:
        return f"{self.folder}/tree_tuning"

    @property
    def final(self) -> str:
        return f"{self.folder}/final_model"

    @property
    def model(self) -> str:
        return f"{self.folder}/best_tree"

    @property
    def inputs(self) -> str:
        return f"{self.folder}/model_inputs"

    def complete(self, spark: SparkSession) -> bool:
        """Whether a run has finished; its model inputs can then be read again for scoring."""
        return path_exists(spark, f"{self.final}/_SUCCESS") and read_current(spark, self.inputs) is not None


def compare(spark: SparkSession, table: DataFrame, split_of: dict, method: int | None,
            label: str = P.LABEL) -> tuple[DataFrame, object]:
    """Fit the four default regressors on train and score each on its split.

    Returns the report (Model, samples, RMSE, R2[, Method]) in model order, and the
    fitted linear model. Only the four metric rows reach the driver.
    """
    train = table.filter(F.col("split") == "train")
    models = fit_all(default_estimators(label), train)
    rows = []
    for order, (name, model) in enumerate(models.items()):
        scored = model.transform(table.filter(F.col("split") == split_of[name]))
        m = regression_metrics(scored, label, PREDICTION).first()
        rows.append((order, name, int(m["samples"]), m["RMSE"], m["R2"]))
    lin = models["Ridge Regression"]
    report = spark.createDataFrame(rows, "_order int, Model string, samples long, RMSE double, R2 double")
    if method is not None:
        report = report.withColumn("Method", F.lit(method))
    return report, lin


def tune_tree(table: DataFrame, max_depths: Sequence[int], min_instances: Sequence[int],
              label: str = P.LABEL) -> tuple[DecisionTreeRegressionModel, DataFrame]:
    """The tree fitted on train with the best grid point of a 3-fold cross-validation, and the grid."""
    train = table.filter(F.col("split") == "train")
    grid = tune_tree_depths(train, tree(label), max_depths, min_instances, label)
    best = best_params(grid).first()
    return tree(label, max_depth=best["maxDepth"], min_instances=best["minInstancesPerNode"]).fit(train), grid


def run_method(spark: SparkSession, table: DataFrame, preset: P.Preset, out: Outputs) -> DataFrame:
    """Compare the four models, tune the tree, write the four reports and save the tree."""
    split_of = {name: preset.tree_split for name in P.MODEL_LABELS}
    split_of["Ridge Regression"] = preset.linear_split
    report, lin = compare(spark, table, split_of, preset.method)
    cols = ["Model", "RMSE", "R2"] + (["Method"] if preset.method is not None else [])
    write_report(report.select("_order", *cols), out.comparison, ["_order"], drop=["_order"])
    write_report(linear_coefficients(spark, lin, P.FEATURE_HEADERS), out.coefficients, ["Intercept"])

    best, grid = tune_tree(table, preset.max_depths, preset.min_instances)
    write_report(grid.select("grid_index", "rmse", "maxDepth", "minInstancesPerNode"), out.tuning, ["grid_index"], drop=["grid_index"])
    best.write().overwrite().save(out.model)
    final = final_evaluation(spark, best, table, preset.method)
    write_report(final, out.final, ["Model"])
    return report.select(*cols)


def final_evaluation(spark: SparkSession, model, table: DataFrame, method: int | None) -> DataFrame:
    """Test RMSE and R2 of a tree fitted on train with the tuned parameters."""
    scored = model.transform(table.filter(F.col("split") == "test"))
    m = regression_metrics(scored, P.LABEL, PREDICTION)
    out = m.select(F.lit("Decision Tree").alias("Model"), "RMSE", "R2")
    return out.withColumn("Method", F.lit(method)) if method is not None else out


def load_tree(path: str) -> DecisionTreeRegressionModel:
    return DecisionTreeRegressionModel.load(path)


TUNING_SCHEMA = T.StructType([
    T.StructField("grid_index", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("maxDepth", T.IntegerType()),
    T.StructField("minInstancesPerNode", T.IntegerType()),
])


def report_schema(with_method: bool) -> T.StructType:
    fields = [T.StructField("Model", T.StringType()), T.StructField("RMSE", T.DoubleType()),
              T.StructField("R2", T.DoubleType())]
    return T.StructType(fields + ([T.StructField("Method", T.IntegerType())] if with_method else []))


def read_tuning(spark: SparkSession, out: Outputs) -> DataFrame:
    """The tuning grid report of a finished run."""
    return read_report(spark, out.tuning, T.StructType(TUNING_SCHEMA.fields[1:]), index="grid_index")


def read_final(spark: SparkSession, out: Outputs, with_method: bool = True) -> DataFrame:
    """The final test report of a finished run."""
    return read_report(spark, out.final, report_schema(with_method))
