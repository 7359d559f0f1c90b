"""Laws the model jobs must satisfy on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.plans import methods as M
from tidewater.plans import presets as P
from tidewater.plans import samples
from tidewater.plans.samples import unbounded_samples
from tidewater.session import job_folder
from tidewater.sources.snapshots import read_current
from tidewater.sources.tables import read_results


def test_compare_methods_laws(spark, sf001):
    rows = jobs.compare_methods(spark, sf001).collect()
    assert len(rows) == 8
    for method in (1, 2):
        mine = [r for r in rows if r["Method"] == method]
        variances = {round(r["RMSE"] ** 2 / (1 - r["R2"]), 9) for r in mine}
        assert len(variances) == 1
        assert all(r["RMSE"] >= 0 and r["R2"] <= 1 for r in mine)
        assert len({r["samples"] for r in mine}) == 1
    one = next(r["samples"] for r in rows if r["Method"] == 1)
    two = next(r["samples"] for r in rows if r["Method"] == 2)
    assert one >= two
    # Every default model beats the constant predictor on the state-mean preparation.
    assert all(r["R2"] > 0.0 for r in rows if r["Method"] == 2)


def test_compare_methods_pivots_the_results_once(spark, sf001, monkeypatch):
    pivots, pivot = [], samples.pivot_first
    monkeypatch.setattr(samples, "pivot_first", lambda *args, **named: pivots.append(1) or pivot(*args, **named))

    def count(spark, table, split_of, method):
        return table.selectExpr(f"{method} AS Method", "'' AS Model", "1 AS samples", "0 AS RMSE", "0 AS R2"), None

    monkeypatch.setattr(M, "compare", count)
    found = {r["Method"]: r["count"] for r in jobs.compare_methods(spark, sf001).groupBy("Method").count().collect()}
    assert found == {1: jobs.impute_global_mean(spark, sf001).count(), 2: jobs.clean_samples(spark, sf001).count()}
    assert len(pivots) == 3  # One for the comparison, and one for each count.


def test_missing_ph_is_predicted_from_one_pivot(spark, sf001, monkeypatch):
    jobs.best_tree_params(spark, sf001)  # The model run has a pivot of its own.
    pivots, pivot = [], samples.pivot_first
    monkeypatch.setattr(samples, "pivot_first", lambda *args, **named: pivots.append(1) or pivot(*args, **named))
    assert jobs.predict_missing_ph(spark, sf001).count() > 0
    assert len(pivots) == 1


def test_tree_predictions_are_leaf_means_of_training_rows(spark, sf001):
    pred = jobs.fit_decision_tree(spark, sf001)
    assert pred.select(F.countDistinct("predicted_pH")).first()[0] <= 32
    train = jobs.scale_features_per_split(spark, sf001).filter(F.col("split") == "train")
    lo, hi = train.agg(F.min("pH"), F.max("pH")).first()
    p_lo, p_hi = pred.agg(F.min("predicted_pH"), F.max("predicted_pH")).first()
    assert lo - 1e-6 <= p_lo and p_hi <= hi + 1e-6
    assert set(r[0] for r in pred.select("split").distinct().collect()) == {"validation", "test"}


def test_state_mean_run_writes_reports_and_tuned_tree(spark, sf001):
    report = jobs.state_mean_model_run(spark, sf001).collect()
    assert [r["Model"] for r in report] == ["Ridge Regression", "Decision Tree", "Random Forest",
                                           "Gradient Boosted Tree Regression"]
    assert all(r["Method"] == 2 for r in report)
    grid = jobs.tune_tree_cv(spark, sf001).orderBy("grid_index").collect()
    assert len(grid) == 48 and all(r["rmse"] > 0 for r in grid)
    assert [(r["maxDepth"], r["minInstancesPerNode"]) for r in grid[:9]] == [(1, m) for m in range(1, 9)] + [(2, 1)]
    best = jobs.best_tree_params(spark, sf001).first()
    assert best["rmse"] == min(r["rmse"] for r in grid)
    final = jobs.final_tree_evaluation(spark, sf001).first()
    assert final["Model"] == "Decision Tree" and final["Method"] == 2 and final["RMSE"] > 0
    scored = jobs.score_samples(spark, sf001)
    assert scored.count() == jobs.scale_features_per_split(spark, sf001).count()
    errors = jobs.state_model_errors(spark, sf001).collect()
    total = sum(r["samples"] for r in errors)
    weighted = sum(r["samples"] * r["RMSE"] ** 2 for r in errors) / total
    test = scored.filter(F.col("split") == "test")
    overall = test.agg(F.avg((F.col("predicted_pH") - F.col("pH")) ** 2)).first()[0]
    assert math.isclose(weighted, overall, rel_tol=1e-9)


def test_tuned_tree_scores_every_split(spark, sf001):
    scores = {r["split"]: r for r in jobs.tuned_tree_split_scores(spark, sf001).collect()}
    final = jobs.final_tree_evaluation(spark, sf001).first()
    assert set(scores) == {"train", "validation", "test"}
    assert math.isclose(scores["test"]["RMSE"], final["RMSE"]) and math.isclose(scores["test"]["R2"], final["R2"])
    constant = {r["split"]: r["RMSE"] for r in jobs.baseline_metrics(spark, sf001).collect()}
    assert scores["train"]["RMSE"] <= constant["train"]
    assert sum(r["samples"] for r in scores.values()) == jobs.clean_samples(spark, sf001).count()


def test_missing_ph_is_predicted_for_samples_without_one(spark, sf001):
    keys = ["ActivityStartDate", "MonitoringLocationIdentifier"]
    found = jobs.predict_missing_ph(spark, sf001)
    wanted = unbounded_samples(read_results(spark, sf001)).filter(
        "pH IS NULL AND temperature <= 80 AND conductance <= 100000 AND oxygen <= 100")
    assert found.count() == wanted.count() == found.join(wanted, keys).count() > 0
    clean = jobs.scale_features_per_split(spark, sf001)
    assert found.join(clean, keys).count() == 0
    low, high = clean.filter("split = 'train'").agg(F.min("pH"), F.max("pH")).first()
    least, most, distinct = found.agg(F.min("predicted_pH"), F.max("predicted_pH"), F.countDistinct("predicted_pH")).first()
    assert low - 1e-6 <= least <= most <= high + 1e-6 and distinct <= 64


def check_run(spark, folder, job, preset, grid_rows):
    """A model run's report and files: every model is scored on validation, and the saved tree is the reported one."""
    report = {r["Model"]: r for r in getattr(jobs, job)(spark, folder).collect()}
    assert list(report) == list(P.MODEL_LABELS)
    assert len({round(r["RMSE"] ** 2 / (1 - r["R2"]), 9) for r in report.values()}) == 1
    out = M.Outputs(job_folder(spark, job, folder))
    written = spark.read.option("header", True).option("inferSchema", True).csv(out.comparison).collect()
    assert [r[0] for r in written] == [0, 1, 2, 3]
    assert all(math.isclose(r["RMSE"], report[r["Model"]]["RMSE"]) for r in written)
    assert len(spark.read.option("header", True).csv(out.coefficients).columns) == 6
    grid = M.read_tuning(spark, out).orderBy("grid_index").collect()
    assert len(grid) == grid_rows and min(r["rmse"] for r in grid) > 0
    best = min(grid, key=lambda r: (r["rmse"], r["grid_index"]))
    tree = M.load_tree(out.model)
    assert (tree.getMaxDepth(), tree.getMinInstancesPerNode()) == (best["maxDepth"], best["minInstancesPerNode"])
    final = M.read_final(spark, out, preset.method is not None).first()
    scored = tree.transform(read_current(spark, out.inputs)).filter("split = 'test'")
    assert math.isclose(final["RMSE"], scored.agg(F.sqrt(F.avg((F.col("predicted_pH") - F.col("pH")) ** 2))).first()[0])


def test_global_mean_run_writes_reports_and_tuned_tree(spark, sf001):
    check_run(spark, sf001, "global_mean_model_run", P.GLOBAL_MEAN, 48)


def test_raw_feature_run_writes_reports_and_tuned_tree(spark, sf001):
    check_run(spark, sf001, "raw_feature_model_run", P.STATE_MEAN_RAW, 20)


def test_coefficients_predict_as_the_compared_linear_model(spark, sf001):
    found = jobs.fit_linear_model(spark, sf001).first()
    scaled = ["temperature_scaled", "conductance_scaled", "oxygen_scaled", "storm_scaled"]
    held_out = jobs.scale_features_per_split(spark, sf001).filter("split = 'validation'").toPandas()
    predicted = sum(c * held_out[x] for c, x in zip(tuple(found), scaled)) + found["Intercept"]
    rmse = math.sqrt(((predicted - held_out["pH"]) ** 2).mean())
    compared = {r["Model"]: r for r in jobs.compare_models(spark, sf001).collect()}
    assert math.isclose(rmse, compared["Ridge Regression"]["RMSE"], rel_tol=1e-6)
    assert len(compared) == 4 and all(r["R2"] > 0 for r in compared.values())


def test_boosting_is_tuned_over_depths_and_rounds(spark, sf001):
    grid = jobs.tune_boosting_cv(spark, sf001).orderBy("grid_index").collect()
    assert [(r["maxDepth"], r["maxIter"]) for r in grid] == [(d, n) for d in (3, 4, 5, 6) for n in (10, 20, 40)]
    assert all(r["rmse"] > 0 for r in grid)
    # Few shallow trees beat the constant prediction; many deep ones may overfit so few rows.
    constant = {r["split"]: r["RMSE"] for r in jobs.baseline_metrics(spark, sf001).collect()}
    assert grid[0]["rmse"] < constant["train"], [tuple(r) for r in grid]
