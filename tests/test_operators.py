"""Operators on small hand-made inputs: imputation, responses, splits, quantiles, versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.functions.responses import geocode_outcome, geocode_state, site_outcome, site_point
from tidewater.functions.values import row_digest
from tidewater.operators.audit import audit_exports, latest_versions, merge_latest, revision_history, row_counts
from tidewater.operators.impute import impute_global_mean, impute_group_mean
from tidewater.operators.metrics import regression_metrics
from tidewater.operators.profile import exact_quantiles, sorted_counts
from tidewater.operators.scale import standardize_by, standardize_per_group
from tidewater.operators.split import assign_folds, assign_split, unit_hash

# Made-up samples: (id, split, state, x).
IMPUTE_ROWS = [
    (1, "train", "PA", 8.0), (2, "train", "PA", 0.0), (3, "train", "PA", 10.0), (4, "train", None, 4.0),
    (5, "train", None, 8.0), (6, "train", "OH", 0.0), (7, "train", None, 3.0), (8, "validation", "PA", 0.0),
    (9, "validation", "TX", 0.0), (10, "test", "OH", 0.0), (11, "test", "PA", None), (12, "test", "PA", 1000.0),
]


@pytest.fixture(scope="module")
def impute_input(spark):
    return spark.createDataFrame(IMPUTE_ROWS, "id int, split string, state string, x double")


def _by_id(df):
    return {r["id"]: r["x"] for r in df.collect()}


def test_group_mean_replaces_zeros_with_training_state_mean(impute_input):
    got = _by_id(impute_group_mean(impute_input, ["x"], "state", F.col("split") == "train", missing="zero"))
    assert got[2] == 6.0 and got[8] == 6.0 and got[9] == 5.0
    assert got[6] == 0.0 and got[10] == 0.0 and got[11] is None and got[12] == 1000.0


def test_group_mean_null_mode(impute_input):
    got = _by_id(impute_group_mean(impute_input, ["x"], "state", F.col("split") == "train", missing="null"))
    assert got[11] == 6.0 and got[2] == 0.0


def test_group_mean_falls_back_to_global_mean_without_unknown_group(impute_input):
    known = impute_input.filter(~F.col("id").isin(4, 5, 7))
    got = _by_id(impute_group_mean(known, ["x"], "state", F.col("split") == "train", missing="zero"))
    assert got[2] == 6.0 and got[8] == 6.0 and got[9] == 4.5


def test_global_mean_fills_nulls_with_training_mean(impute_input):
    got = _by_id(impute_global_mean(impute_input, ["x"], F.col("split") == "train", missing="null"))
    assert math.isclose(got[11], 33 / 7) and got[2] == 0.0


def test_held_out_rows_do_not_change_training_statistics(impute_input):
    edited = impute_input.withColumn("x", F.when(F.col("split") != "train", F.lit(5e6)).otherwise(F.col("x")))
    a = _by_id(impute_group_mean(impute_input, ["x"], "state", F.col("split") == "train"))
    b = _by_id(impute_group_mean(edited, ["x"], "state", F.col("split") == "train"))
    assert all(a[i] == b[i] for i in range(1, 8))


def test_standardize_uses_sample_stddev_and_zero_for_constant(spark):
    df = spark.createDataFrame([("train", 1.0, 5.0), ("train", 2.0, 5.0), ("train", 3.0, 5.0), ("test", 10.0, 1.0)],
                               "split string, a double, c double")
    by_train = standardize_by(df, {"a": "a_s", "c": "c_s"}, F.col("split") == "train").collect()
    assert [r["a_s"] for r in by_train] == [-1.0, 0.0, 1.0, 8.0]
    assert all(r["c_s"] == 0.0 for r in by_train)
    per = standardize_per_group(df, {"a": "a_s"}, "split").orderBy("a").collect()
    assert [r["a_s"] for r in per][:3] == [-1.0, 0.0, 1.0] and per[3]["a_s"] == 0.0


SITE_BODIES = [
    (200, '{"features":[{"geometry":{"coordinates":[-77.5,40.5]}}]}', "ok", (-77.5, 40.5)),
    (200, '{"address":{"state":"Ohio"}}', "no_features", None),
    (200, "{}", "no_features", None),
    (200, '{"features":[]}', "no_features", None),
    (200, '{"features":[{"geometry":{"coordinates":[-77.5]}}]}', "no_features", None),
    (200, '{"type":"FeatureCollection","features":[{"type":"Feat', "bad_json", None),
    (200, '{"features":[{"geometry":{"coordinates":[-77.5, 40.5, "m"]}}]}', "ok", (-77.5, 40.5)),
    (200, '{"features":[{"geometry":{"coordinates":["-77.5","40.5"]}}]}', "no_features", None),
    (200, '{"features":[{"geometry":{"coordinates":[-77.5,40.5]}}]} and more', "bad_json", None),
    (200, "oops", "bad_json", None),
    (200, None, "no_body", None),
    (503, "<html><body>Service Unavailable</body></html>", "http_error", None),
    (404, '{"features":[{"geometry":{"coordinates":[1,2]}}]}', "http_error", None),
]


def test_site_responses(spark):
    df = spark.createDataFrame([(s, b) for s, b, _, _ in SITE_BODIES], "status int, body string")
    got = df.select(site_outcome("status", "body").alias("o"), site_point("status", "body").alias("p")).collect()
    for (status, body, outcome, point), row in zip(SITE_BODIES, got):
        assert row["o"] == outcome, body
        assert (None if row["p"] is None else (row["p"]["lon"], row["p"]["lat"])) == point, body


GEO_BODIES = [
    (200, '{"address":{"state":"Ohio","county":"X"}}', "ok", "Ohio"),
    (200, '{"address":{"state":"OHIO "}}', "ok", "OHIO "),
    (200, '{"address":{"county":"X"}}', "no_state", None),
    (200, '{"address":{"state":5}}', "no_state", None),
    (200, '{"address":{"state":{"name":"Ohio"}}}', "no_state", None),
    (200, "<html>", "no_state", None),
    (200, None, "no_state", None),
    (200, '{"error":"Unable to geocode"}', "error", None),
    (429, '{"error":"Too Many Requests"}', "http_error", None),
    (500, '{"address":{"state":"Ohio"}}', "http_error", None),
]


def test_geocode_responses(spark):
    df = spark.createDataFrame([(s, b) for s, b, _, _ in GEO_BODIES], "status int, body string")
    got = df.select(geocode_outcome("status", "body").alias("o"), geocode_state("status", "body").alias("s")).collect()
    for (_, body, outcome, state), row in zip(GEO_BODIES, got):
        assert (row["o"], row["s"]) == (outcome, state), body


def test_split_hash_matches_md5_rule(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 5), "S1")], "d date, s string")
    u = df.select(unit_hash(123, "d", "s")).first()[0]
    assert u == 1541590940 / 2 ** 32
    assert assign_split(df, "d", "s").first()["split"] == "train"


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = [(dt.date(2022, 1, 1) + dt.timedelta(days=i % 300), f"S{i % 97}") for i in range(3000)]
    df = spark.createDataFrame(rows, "d date, s string").distinct()
    a = assign_folds(assign_split(df, "d", "s"), ["d", "s"])
    b = assign_folds(assign_split(df.repartition(5), "d", "s"), ["d", "s"])
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    weights = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    total = sum(weights.values())
    assert abs(weights["train"] / total - 0.6) < 0.05 and abs(weights["test"] / total - 0.2) < 0.05
    folds = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert len(folds) == 3 and max(folds) - min(folds) < 0.1 * total


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 30))) for g in ("a", "b", None) for _ in range(rng.randint(1, 60))]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q2"]) for r in exact_quantiles(sorted_counts(df, ["g"], "v"), ["g"], "v", {"q1": 0.25, "q2": 0.5}).collect()}
    for g in ("a", "b", None):
        values = sorted(v for k, v in rows if k == g and v is not None)
        want = tuple(values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5))
        assert got[g] == want
    assert "c" not in got or got["c"] == (None, None)


def test_exact_quantiles_split_a_group_that_holds_most_rows(spark):
    df = spark.range(40_000).selectExpr("if(id % 50 = 0, 'small', 'big') AS g", "cast(pmod(hash(id), 20000) AS double) AS v")
    found = exact_quantiles(sorted_counts(df, ["g"], "v"), ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    got = {r["g"]: (r["q1"], r["q2"], r["q3"]) for r in found.collect()}
    for g in ("big", "small"):
        values = sorted(r["v"] for r in df.filter(F.col("g") == g).collect())
        assert got[g] == tuple(values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75))
    windows = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    # Values are ranked within one part of a group; only the parts' sizes meet in a window of the whole group.
    by_value = [line for line in windows if "[v#" in line]
    assert by_value and all(re.search(r"\], \[g#\d+, _part#\d+\], \[v#", line) for line in by_value)


def test_exact_quantiles_of_many_small_groups_need_no_shuffled_join(spark):
    df = spark.range(3000).selectExpr("id % 900 AS g", "cast(pmod(hash(id), 50) AS double) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(sorted_counts(df, ["g"], "v"), ["g"], "v", {"q2": 0.5}, size="n")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = {r["g"]: (r["q2"], r["n"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    values = {}
    for r in df.collect():
        values.setdefault(r["g"], []).append(r["v"])
    assert got == {g: (sorted(v)[math.ceil(len(v) / 2) - 1], len(v)) for g, v in values.items()}


def test_row_digest_tells_nulls_and_microseconds_apart(spark):
    time = dt.datetime(2022, 1, 1, 0, 0, 0, 1)
    rows = [("a", None, time), ("a", "", time), (None, "a", time), ("a", None, time + dt.timedelta(microseconds=1)), ("a", None, time)]
    df = spark.createDataFrame(rows, "x string, y string, t timestamp")
    digests = [bytes(r[0]) for r in df.select(row_digest(df, df.columns)).collect()]
    assert digests[0] == digests[4] and len(set(digests)) == 4 and len(digests[0]) == 32


def test_regression_metrics(spark):
    df = spark.createDataFrame([(6.0, 6.5), (7.0, 7.0), (8.0, 7.5), (9.0, 9.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    assert math.isclose(m["RMSE"], 0.3535533906, rel_tol=1e-9) and math.isclose(m["R2"], 0.9, rel_tol=1e-9)
    const = spark.createDataFrame([(7.0, 6.0), (7.0, 8.0)], "y double, p double")
    assert regression_metrics(const, "y", "p").first()["R2"] is None


T0 = dt.datetime(2023, 1, 1)


def _result(rid, hours, value, export="e1"):
    return (rid, value, T0 + dt.timedelta(hours=hours), export)


def test_latest_versions_and_late_older_version(spark):
    schema = "ResultIdentifier long, ResultMeasureValue string, LastUpdated timestamp, export_file string"
    current = spark.createDataFrame([_result(1, 10, "7.0"), _result(2, 1, "6.0")], schema).drop("export_file")
    late = spark.createDataFrame([_result(1, 5, "9.9"), _result(2, 3, "6.5"), _result(3, 1, None)], schema)
    merged = {r[0]: r["ResultMeasureValue"] for r in merge_latest(current, late.drop("export_file")).collect()}
    assert merged == {1: "7.0", 2: "6.5", 3: None}
    # Copies of one version in two exports are one version.
    copies = spark.createDataFrame([_result(1, 1, None, "e1"), _result(1, 1, None, "e2"), _result(1, 2, "7", "e2")],
                                   schema)
    assert latest_versions(copies).count() == 1
    history = revision_history(copies).first()
    assert history["versions"] == 2 and history["first_value"] is None and history["value_changed"] is True


def test_audit_exports_counts_repeats_and_overlap(spark):
    schema = "a string, b long, export_file string"
    rows = [("x", 1, "e1"), ("x", 1, "e1"), ("y", None, "e1"), ("x", 1, "e2"), ("z", 2, "e2"), ("y", None, "e2")]
    got = {r["export_file"]: tuple(r)[1:] for r in audit_exports(row_counts(spark.createDataFrame(rows, schema))).collect()}
    assert got["e1"] == (3, 2, 1, 3)
    assert got["e2"] == (3, 3, 0, 2)
    assert got[None] == (6, 5, 1, 2)
