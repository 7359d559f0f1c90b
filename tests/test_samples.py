"""The sample build on a small hand-made table of results, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.values import parse_number
from tidewater.plans import presets as P
from tidewater.plans.samples import filter_results, pivot_samples, prepare_samples, quarantine_reason
from tidewater.sources.tables import RESULTS_SCHEMA

# Made-up results: (id, date, site, name, value, event, unit). Dates are January 2022.
ROWS = [
    (1, 5, "S1", "Temperature, water", "10.5", "Routine sample", "deg C"),
    (2, 5, "S1", "Specific conductance", "250", "Routine sample", "uS/cm @25C"),
    (3, 5, "S1", "Oxygen", "9.5", "Routine sample", "mg/l"),
    (4, 5, "S1", "pH", "7.25", "Routine sample", "std units"),
    (5, 5, "S1", "pH", "6.0", "Routine sample", "std units"),
    (6, 5, "S2", "Temperature, water", "-1.5", "Routine sample", "deg C"),
    (7, 5, "S2", "Specific conductance", "100000", "Routine sample", "uS/cm @25C"),
    (8, 5, "S2", "Oxygen", "0", "Routine sample", "mg/l"),
    (9, 5, "S2", "pH", "Mild", "Routine sample", "std units"),
    (10, 5, "S2", "Nitrate", "1.5", "Storm", "mg/l"),
    (11, 6, "S1", "Temperature, water", None, "Routine sample", "deg C"),
    (12, 6, "S1", "Oxygen", "8.0", "Routine sample", "mg/l"),
    (13, 6, "S1", "pH", "6.5", "Routine sample", "std units"),
    (14, 6, "S2", "Temperature, water", "80", "Routine sample", "deg C"),
    (15, 6, "S2", "Specific conductance", "300", "Routine sample", "uS/cm @25C"),
    (16, 6, "S2", "Oxygen", "100", "Routine sample", "mg/l"),
    (17, 6, "S2", "pH", "15", "Routine sample", "std units"),
    (18, 7, "S3", "Oxygen", "95", "Storm", "% saturatn"),
    (19, 7, "S3", "Oxygen", "12", "Routine sample", "deg C"),
    (20, 7, "S3", "pH", "7.0", "Flood", "std units"),
    (21, 7, "S3", "pH", "ND", "Routine sample", "std units"),
    (22, None, "S4", "pH", "7.0", "Routine sample", "std units"),
    (23, 8, None, "pH", "7.0", "Routine sample", "std units"),
]


@pytest.fixture(scope="module")
def results(spark):
    loaded = dt.datetime(2022, 3, 1, 12, 0, 0)
    data = [
        (i, "ORG", "PROV", dt.date(2022, 1, d) if d else None, site, name, value, unit, event, None, loaded, "e1")
        for i, d, site, name, value, event, unit in ROWS
    ]
    return spark.createDataFrame(data, RESULTS_SCHEMA)


def by_key(rows):
    return {(r["ActivityStartDate"].day, r["MonitoringLocationIdentifier"]): r for r in rows}


def test_filters_keep_rows_with_keys_event_and_unit(results):
    assert filter_results(results).count() == 19


def test_pivot_takes_first_value_and_flags_storm_from_any_characteristic(results):
    got = by_key(pivot_samples(filter_results(results)).collect())
    assert set(got) == {(5, "S1"), (5, "S2"), (6, "S1"), (6, "S2"), (7, "S3")}
    assert got[(5, "S1")]["pH"] == "7.25"
    assert got[(5, "S2")]["storm"] == 1 and got[(5, "S2")]["pH"] == "Mild"
    # A NULL reading does not shift later values onto the wrong measure.
    assert got[(6, "S1")]["temperature"] is None and got[(6, "S1")]["oxygen"] == "8.0"
    # An unpaired unit passes; a filtered storm row sets no flag; the junk label stays text.
    assert got[(7, "S3")]["oxygen"] == "12" and got[(7, "S3")]["storm"] == 0 and got[(7, "S3")]["pH"] == "ND"


def test_state_mean_preset_recodes_words_and_applies_bounds(results):
    got = by_key(prepare_samples(results, P.STATE_MEAN).collect())
    assert set(got) == {(5, "S1"), (5, "S2")}
    s2 = got[(5, "S2")]
    assert s2["pH"] == 3.0 and s2["conductance"] == 100000.0 and s2["oxygen"] == 0.0 and s2["storm"] == 1.0


def test_global_mean_preset_keeps_out_of_range_and_null_features(results):
    got = by_key(prepare_samples(results, P.GLOBAL_MEAN).collect())
    assert set(got) == {(5, "S1"), (6, "S1"), (6, "S2")}
    assert got[(6, "S2")]["pH"] == 15.0


def test_value_parsing(spark):
    texts = [" 7.2 ", "7.2.1", "1,250", "NaN", "-0", "1e3", "7.5f", "inf", None, "<0.5", "1e400", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_number("v", "double")).collect()]
    assert got == [7.2, None, None, None, -0.0, 1000.0, None, None, None, None, None, 0.5, 5.0]


def test_quarantine_reason_is_the_first_failure(results, spark):
    tagged = {r[RESULTS_SCHEMA.fieldNames()[0]]: r["reason"] for r in
              results.withColumn("reason", quarantine_reason()).collect()}
    assert tagged[22] == "no_date" and tagged[23] == "no_site"
    assert tagged[20] == "bad_event" and tagged[18] == "bad_unit"
    assert tagged[11] == "no_value" and tagged[21] == "unreadable"
    assert tagged[9] is None and tagged[1] is None


def test_pivot_is_one_shuffle(results):
    plan = prepare_samples(results, P.STATE_MEAN)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_sample_count_unchanged_by_repartitioning(results):
    a = prepare_samples(results, P.GLOBAL_MEAN).select(F.sort_array(F.collect_list("pH"))).first()[0]
    b = prepare_samples(results.repartition(7), P.GLOBAL_MEAN).select(F.sort_array(F.collect_list("pH"))).first()[0]
    assert a == b
