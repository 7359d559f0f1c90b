"""Region assignment, models, CSV round trips, export appends and streams on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import shutil
import tempfile

import pytest
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.models.regressors import assemble, linear, tree
from tidewater.models.tuning import best_params, cross_validate, cv_results, param_grid
from tidewater.operators.geo import region_cells, region_rows, shape_states
from tidewater.plans.samples import quarantine_reason
from tidewater.sources.csv import read_csv, read_report, write_csv, write_report
from tidewater.sources.exports import append_export, read_consolidated, read_exports
from tidewater.sources.tables import RESULTS_SCHEMA, STATE_SHAPES_SCHEMA
from tidewater.streaming import results_stream as S


def ring(*points):
    pts = [{"x": float(x), "y": float(y)} for x, y in points]
    return pts + [pts[0]]


# Made-up regions: an L shape, a square with a square hole, the enclave filling the hole,
# a region of two separate squares (one wound the other way), and a plain neighbour.
SHAPES = [
    (1, "Ell", "EL", [ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4))]),
    (2, "Ring", "RI", [ring((10, 0), (16, 0), (16, 6), (10, 6)), ring((12, 2), (14, 2), (14, 4), (12, 4))]),
    (3, "Enclave", "EN", [ring((12, 2), (14, 2), (14, 4), (12, 4))]),
    (4, "Islands", "IS", [ring((20, 0), (22, 0), (22, 2), (20, 2)), ring((25, 0), (25, 2), (27, 2), (27, 0))]),
    (5, "East", "EA", [ring((4, 0), (8, 0), (8, 4), (4, 4))]),
]


def brute_force(x, y):
    """The even-odd rule of the specification, written out directly."""
    inside = []
    for region_id, _, _, rings in SHAPES:
        crossings = 0
        for r in rings:
            for p, q in zip(r, r[1:]):
                if (p["y"] > y) != (q["y"] > y):
                    cx = (q["x"] - p["x"]) * (y - p["y"]) / (q["y"] - p["y"]) + p["x"]
                    if x < cx:
                        crossings += 1
        if crossings % 2 == 1:
            inside.append(region_id)
    return min(inside) if inside else None


@pytest.mark.parametrize("cell_size", [0.3, 1.0, 50.0])
def test_shape_states_matches_brute_force(spark, cell_size):
    rng = random.Random(11)
    points = [(rng.uniform(-1, 29), rng.uniform(-1, 7)) for _ in range(400)]
    # Points on edges and corners: shared edges, hole edges, the L's inner corner.
    points += [(4.0, 1.0), (4.0, 3.0), (2.0, 3.0), (3.0, 2.0), (12.0, 3.0), (14.0, 3.0), (13.0, 2.0),
               (13.0, 4.0), (0.0, 0.0), (8.0, 2.0), (10.0, 6.0), (22.0, 1.0), (25.0, 1.0), (2.0, 2.0)]
    locations = spark.createDataFrame([(f"P{i}", float(x), float(y)) for i, (x, y) in enumerate(points)],
                                      "MonitoringLocationIdentifier string, lon double, lat double")
    shapes = spark.createDataFrame(SHAPES, STATE_SHAPES_SCHEMA)
    got = {r[0]: r["region_id"] for r in shape_states(locations, shapes, cell_size).collect()}
    assert len(got) == len(points)
    for i, (x, y) in enumerate(points):
        assert got[f"P{i}"] == brute_force(x, y), (x, y)
    # The shared edge x = 4 belongs to the region east of it; the hole to the enclave.
    assert got[f"P{len(points) - 14}"] == 5 and got[f"P{len(points) - 10}"] == 3


def test_inner_cells_hold_no_edge(spark):
    shapes = spark.createDataFrame(SHAPES, STATE_SHAPES_SCHEMA)
    cells = {(r["region_id"], r["cx"], r["cy"]): r["edges"] is None for r in region_cells(region_rows(shapes, 0.5), 0.5).collect()}
    assert cells[1, 1, 1] and cells[2, 21, 5] and not cells[1, 0, 3]
    # The hole's inside belongs to the enclave alone.
    assert (2, 25, 5) not in cells and cells[3, 25, 5]


def _grid_rows():
    return [(float(a), float(b), 1.0 + 2 * a - b) for a in (0, 1, 2) for b in (0, 1)]


def test_linear_model_recovers_known_coefficients(spark):
    df = assemble(spark.createDataFrame(_grid_rows(), "x1 double, x2 double, y double"), ["x1", "x2"])
    model = linear("y").fit(df)
    assert [round(c, 6) for c in model.coefficients] == [2.0, -1.0] and round(model.intercept, 6) == 1.0
    ridge = linear("y", reg_param=1.0).fit(df)
    assert abs(ridge.coefficients[0]) < 2.0


def test_saved_tree_predicts_the_same(spark):
    df = assemble(spark.createDataFrame(_grid_rows(), "x1 double, x2 double, y double"), ["x1", "x2"])
    model = tree("y").fit(df)
    path = tempfile.mkdtemp(prefix="tidewater-model-")
    model.write().overwrite().save(path)
    loaded = DecisionTreeRegressionModel.load(path)
    a = [r[0] for r in model.transform(df).select("predicted_pH").collect()]
    b = [r[0] for r in loaded.transform(df).select("predicted_pH").collect()]
    assert a == b == [r[2] for r in _grid_rows()]
    shutil.rmtree(path)


def test_cross_validation_ties_go_to_earliest_grid_point(spark):
    rows = [(float(i % 4), float(i % 4), i % 3) for i in range(24)]
    df = assemble(spark.createDataFrame(rows, "x double, y double, fold int"), ["x"])
    estimator = tree("y")
    grid = param_grid(estimator, {"maxDepth": [1, 2, 3]})
    results = cv_results(spark, cross_validate(df, estimator, grid, "y", "fold", 3, 2), ["maxDepth"])
    got = [round(r["rmse"], 6) for r in results.orderBy("grid_index").collect()]
    assert got == [0.5, 0.0, 0.0]
    assert best_params(results).first()["maxDepth"] == 2


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up comments with quotes, commas, line breaks, padding and non-ASCII letters.
    texts = ['say "a, b" ok', "line one\nline two", "  padded  ", "Débit über Ærø", "x" * 5000, None]
    df = spark.createDataFrame([(i, t, dt.datetime(2023, 5, 1, 1, 2, 3, 456789)) for i, t in enumerate(texts)],
                               "id long, t string, ts timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_report_has_leading_index(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 1.0)], "Model string, RMSE double")
    path = os.path.join(tempfile.mkdtemp(prefix="tidewater-report-"), "report")
    write_report(df, path, ["RMSE"])
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    lines = open(os.path.join(path, files[0])).read().splitlines()
    assert lines[1].startswith("0,a") and lines[2].startswith("1,b")
    assert [tuple(r) for r in read_report(spark, path, df.schema).collect()] == [("a", 1.0), ("b", 2.0)]


def _results(spark, rows):
    return spark.createDataFrame(rows, RESULTS_SCHEMA)


def _row(rid, hours, value, export, name="pH", unit="std units", event="Routine sample"):
    return (rid, "ORG", "PROV", dt.date(2022, 1, 1), "S1", name, value, unit, event, None,
            dt.datetime(2022, 2, 1) + dt.timedelta(hours=hours), export)


def test_append_export_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tidewater-append-"), "consolidated")
    first = _results(spark, [_row(1, 1, "7.0", "a"), _row(1, 1, "7.0", "a")])
    second = _results(spark, [_row(2, 2, "6.0", "b")])
    assert append_export(spark, table, first, "a")
    assert append_export(spark, table, second, "b")
    assert not append_export(spark, table, second, "b")
    cols = [c if c != "ResultMeasureUnitCode" else "ResultMeasureUnits" for c in RESULTS_SCHEMA.fieldNames()]
    assert read_consolidated(spark, table, cols).count() == 3


def test_export_names_of_digits_stay_text(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tidewater-append-"), "consolidated")
    assert append_export(spark, table, _results(spark, [_row(1, 1, "7.0", "007")]), "007")
    assert append_export(spark, table, _results(spark, [_row(2, 2, "6.0", "202201")]), "202201")
    assert not append_export(spark, table, _results(spark, [_row(1, 1, "7.0", "007")]), "007")
    names = read_consolidated(spark, table, ["export_file"]).collect()
    assert sorted(r["export_file"] for r in names) == ["007", "202201"]


def test_csv_exports_are_read_by_their_headers(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-exports-")
    for name, text in {"a": "site,value\nS1,7\n", "b": 'site,value\n"S\n2",8\n', "swapped": "value,site\n7,S1\n"}.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("value", T.StringType())])
    rows = read_exports(spark, [f"{folder}/a.csv", f"{folder}/b.csv"], schema, "csv").collect()
    assert sorted(map(tuple, rows)) == [("S\n2", "8", "b"), ("S1", "7", "a")]
    with pytest.raises(Exception, match="(?i)header"):
        read_exports(spark, [f"{folder}/swapped.csv"], schema, "csv").collect()


def test_streams_restart_without_loss_or_doubles(spark):
    base = tempfile.mkdtemp(prefix="tidewater-stream-")
    landing = os.path.join(base, "landing")
    batches = [
        [_row(1, 1, "7.0", "a"), _row(1, 1, "7.0", "b"), _row(2, 2, "ND", "a")],
        [_row(1, 30, "7.5", "b"), _row(3, 3, None, "b", unit="deg F")],
        [_row(1, 10, "7.2", "a")],  # an older version arriving late
    ]
    out, ck = os.path.join(base, "latest"), os.path.join(base, "latest_ck")
    for i, rows in enumerate(batches):
        _results(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        latest = S.latest_versions_stream(spark, landing, out, ck)
    current = {r["ResultIdentifier"]: r["ResultMeasureValue"] for r in latest.collect()}
    assert current == {1: "7.5", 2: "ND", 3: None}
    # Rerun after success: nothing changes.
    again = S.latest_versions_stream(spark, landing, out, ck)
    assert again.count() == 3
    dedup = S.consolidate_stream(spark, landing, os.path.join(base, "dedup"), os.path.join(base, "dedup_ck"))
    assert dedup.count() == 5
    routed = S.quarantine_stream(spark, landing, os.path.join(base, "q"), os.path.join(base, "q_ck"),
                                 quarantine_reason())
    reasons = sorted((r["ResultIdentifier"], r["reason"] or "") for r in routed.collect())
    assert reasons == [(1, ""), (1, ""), (1, ""), (1, ""), (2, "unreadable"), (3, "bad_unit")]
    counts = S.daily_site_counts_stream(spark, landing, os.path.join(base, "c"), os.path.join(base, "c_ck"))
    assert [tuple(r)[2:] for r in counts.collect()] == [(6, 1)]


def test_snapshots_take_the_latest_complete_one(spark):
    from tidewater.sources.snapshots import read_current, write_next

    root = os.path.join(tempfile.mkdtemp(prefix="tidewater-snap-"), "table")
    assert read_current(spark, root) is None
    write_next(spark, root, spark.createDataFrame([(1,)], "v int"))
    write_next(spark, root, spark.createDataFrame([(2,), (3,)], "v int"))
    # A snapshot stopped before its commit marker is not current.
    os.makedirs(os.path.join(root, "snapshot=00000009"))
    assert sorted(r[0] for r in read_current(spark, root).collect()) == [2, 3]


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    write_csv(spark.range(250_000).coalesce(1), f"{tmp_path}/csv")
    files = [name for name in os.listdir(f"{tmp_path}/csv") if name.endswith(".csv")]
    assert len(files) == 3 and read_csv(spark, f"{tmp_path}/csv", spark.range(0).schema).distinct().count() == 250_000
