"""Nearest places against brute force, and the jobs that retrain models. All places are made up."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tidewater.operators.geo import nearest_places
from tidewater.operators.harmonise import harmonise
from tidewater.plans import jobs
from tidewater.plans import presets as P


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_places_equal_comparing_all(spark):
    rng = random.Random(9)
    places = {f"p{i:03}": (rng.gauss(-90, 3), rng.gauss(40, 2)) for i in range(250)}
    places |= {f"same{i:02}": (10.0, 50.0) for i in range(20)}
    places |= {"west": (179.9, 0.0), "east": (-179.9, 0.0), "pole": (0.0, 90.0), "near pole": (180.0, 89.9), "south": (20.0, -85.0)}
    table = spark.createDataFrame([(k, *p) for k, p in places.items()], "site string, lon double, lat double")
    found = {}
    for r in nearest_places(table, "site", 4).collect():
        found.setdefault(r["site"], []).append((r["km"], r["neighbour"]))
    assert set(found) == set(places)
    for site, near in found.items():
        want = sorted((round(km(places[site], p), 6), k) for k, p in places.items() if k != site)[:4]
        assert sorted((round(d, 6), k) for d, k in near) == want
    few = table.filter("site in ('west', 'pole')")
    assert sorted((r["site"], r["neighbour"]) for r in nearest_places(few, "site", 4).collect()) == [("pole", "west"), ("west", "pole")]
    assert nearest_places(table.limit(0), "site", 4).count() == 0


def test_measures_are_left_out_one_by_one(spark, sf001):
    found = {r["left_out"]: r for r in jobs.measure_importance(spark, sf001).collect()}
    assert list(found) == ["none", "temperature", "conductance", "oxygen", "storm"]
    whole = next(r for r in jobs.tuned_tree_split_scores(spark, sf001).collect() if r["split"] == "validation")
    assert math.isclose(found["none"]["RMSE"], whole["RMSE"]) and math.isclose(found["none"]["R2"], whole["R2"])
    assert len({round(r["RMSE"] ** 2 / (1 - r["R2"]), 9) for r in found.values()}) == 1
    assert all(math.isclose(r["RMSE_increase"], r["RMSE"] - whole["RMSE"], abs_tol=1e-12) for r in found.values())


def test_every_site_is_predicted_by_models_that_have_not_seen_it(spark, sf001):
    found = jobs.unseen_site_errors(spark, sf001).collect()
    samples, sites, spread = jobs.clean_samples(spark, sf001).agg(
        F.count("pH"), F.count_distinct("MonitoringLocationIdentifier"), F.var_pop(F.col("pH").cast("double"))).first()
    assert len(found) == 4
    for r in found:
        assert (r["samples"], r["sites"]) == (samples, sites)
        assert math.isclose(r["RMSE"] ** 2, (1 - r["R2"]) * spread, rel_tol=1e-9)


def test_unit_conversion_is_small_enough_for_the_jvm_to_compile(spark, capsys):
    rows = [(" PH\t", "std units", "Mild"), ("Temperature, water", "Deg F", " 50 "), ("Oxygen", None, "1"), ("other", "mg/l", "1")]
    found = harmonise(spark.createDataFrame(rows, "n string, u string, v string"), "n", "u", "v", P.CONVERSIONS, {"pH": P.PH_WORDS})
    assert sorted(r[3:] for r in found.collect()) == [("Oxygen", None, "bad_unit"), ("Temperature, water", 10.0, None), ("pH", 3.0, None)]
    found.explain("codegen")
    # The JVM only interprets methods of more than 8000 bytes.
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
