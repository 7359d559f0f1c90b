"""Refreshing a saved model. All samples are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from tidewater.plans.refresh import load_model, refresh_model, train_model

SCHEMA = ("ActivityStartDate date, MonitoringLocationIdentifier string, temperature float, conductance float, oxygen float, "
          "storm float, pH float, State string, split string")


def samples(spark, count, noise, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        warm = rng.choice([0.0, *map(float, range(1, 30))])
        rows.append((dt.date(2023, 1, 1), f"S{seed}-{i}", warm, 100.0, 8.0, 0.0, 6 + (warm > 15) + rng.gauss(0, noise), "A",
                     ["train", "train", "validation", "test"][i % 4]))
    return spark.createDataFrame(rows, SCHEMA)


def test_only_a_better_model_replaces_the_saved_one(spark, tmp_path):
    root, good = f"{tmp_path}/model", samples(spark, 400, 0.05, 1)
    first = refresh_model(spark, root, samples(spark, 80, 2.0, 2)).collect()
    assert [(r["model"], r["train_samples"], r["kept"]) for r in first] == [("retrained", 40, True)]
    second = {r["model"]: r for r in refresh_model(spark, root, good).collect()}
    assert second["retrained"]["kept"] and not second["current"]["kept"] and second["current"]["RMSE"] > second["retrained"]["RMSE"]
    tree, fitted_on = load_model(spark, root)
    assert fitted_on.count() == 200 == second["retrained"]["train_samples"]
    # The same samples give an equal model, so the saved one stays.
    third = {r["model"]: r for r in refresh_model(spark, root, good).collect()}
    assert third["current"]["kept"] and not third["retrained"]["kept"]
    assert math.isclose(third["current"]["RMSE"], second["retrained"]["RMSE"])
    # A tree whose samples were never completed doesn't count.
    tree.write().overwrite().save(f"{root}/trees/9")
    assert load_model(spark, root)[0].numNodes == tree.numNodes and load_model(spark, root)[1].count() == 200


def test_without_training_samples_nothing_is_saved(spark, tmp_path):
    assert not train_model(spark, f"{tmp_path}/none", samples(spark, 0, 1, 3))
    assert refresh_model(spark, f"{tmp_path}/none", samples(spark, 0, 1, 3)).count() == 0
    assert load_model(spark, f"{tmp_path}/none") is None
