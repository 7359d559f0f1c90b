"""Values of jobs that reference SQL can't state: estimates, scaling and region agreement."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions.values import parse_number
from tidewater.plans import jobs
from tidewater.sources.tables import DATE, NAME, RAW_UNIT, SITE, VALUE, read_results


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return jobs.samples_with_state(spark, sf001).toPandas()


def holds_share(values, cut, share, tolerance=0.005):
    """Whether the cut splits the values at the share, give or take the sketch's error or one value."""
    room = max(tolerance, 1 / len(values))
    return np.mean(values < cut) - room <= share <= np.mean(values <= cut) + room


def test_approximate_quartiles_split_the_values(spark, sf001):
    rows = read_results(spark, sf001).filter(F.col(DATE).isNotNull() & F.col(SITE).isNotNull())
    groups = defaultdict(list)
    for name, unit, x in rows.select(NAME, RAW_UNIT, parse_number(VALUE)).collect():
        groups[name, unit].append(x)
    found = jobs.characteristic_quantiles_approx(spark, sf001).collect()
    assert len(found) == len(groups)
    for r in found:
        every = groups[r[NAME], r["unit"]]
        values = np.array([x for x in every if x is not None])
        assert (r["rows"], r["values"]) == (len(every), len(values))
        if len(values):
            assert all(holds_share(values, r[q], share) for q, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
        else:
            assert r["median"] is None


def test_approximate_ph_quantiles_and_site_counts_by_state(spark, sf001, samples):
    states = samples["State"].fillna("")
    medians = {r["State"] or "": r for r in jobs.approx_median_ph_by_state(spark, sf001).collect()}
    assert set(medians) == set(states)
    for state, r in medians.items():
        values = samples["pH"][states == state].to_numpy()
        assert r["samples"] == len(values) and holds_share(values, r["p50"], 0.5) and holds_share(values, r["p90"], 0.9)
    months = samples[DATE].map(lambda day: day.replace(day=1))
    exact = samples[SITE].groupby([states, months]).nunique().to_dict()
    found = {(r["State"] or "", r["month"]): r["approx_sites"] for r in jobs.approx_distinct_sites_by_state(spark, sf001).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_global_scaling_follows_the_training_rows(spark, sf001):
    keys = [DATE, SITE]
    raw = jobs.impute_global_mean(spark, sf001).toPandas().set_index(keys).sort_index()
    scaled = jobs.scale_features_train(spark, sf001).toPandas().set_index(keys).sort_index()
    assert raw.index.equals(scaled.index)
    train = (raw["split"] == "train").to_numpy()
    for column in ("temperature", "conductance", "oxygen"):
        x = raw[column].to_numpy(dtype=float)
        want = (x - x[train].mean()) / x[train].std(ddof=1)
        np.testing.assert_allclose(scaled[f"{column}_scaled"].to_numpy(), want, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("job", [jobs.fit_random_forest, jobs.fit_gradient_boosting])
def test_ensembles_beat_the_constant_prediction(spark, sf001, job):
    found = job(spark, sf001).toPandas()
    assert set(found["split"]) == {"validation", "test"}
    error = np.mean((found["pH"] - found["predicted_pH"]) ** 2)
    assert error < found["pH"].var(ddof=0)


def test_zeros_become_the_training_mean_of_their_state(spark, sf001, samples):
    found = jobs.impute_state_mean(spark, sf001).toPandas().set_index([DATE, SITE]).sort_index()
    known = samples.set_index([DATE, SITE]).sort_index()
    assert known.index.equals(found.index)
    state, train = known["State"].fillna(""), found["split"] == "train"
    for column in ("temperature", "conductance", "oxygen"):
        x = known[column].astype(float)
        by_state = x[train].groupby(state[train]).mean()
        means = state.map(by_state).fillna(by_state.get("", x[train].mean()))
        assert (x == 0).any()
        np.testing.assert_allclose(found[column], x.where(x != 0, means), rtol=1e-6)


def test_region_agreement_follows_both_sources(spark, sf001):
    found = jobs.geocode_shape_agreement(spark, sf001).collect()
    places = {r[SITE]: (r["lat"], r["lon"]) for r in jobs.resolve_site_locations(spark, sf001).collect()}
    shapes = {r[SITE]: r["state_name"] for r in jobs.shape_states(spark, sf001).collect()}
    states = {(r["latitude"], r["longitude"]): r["state"] for r in jobs.geocode_states(spark, sf001).collect()}
    assert {r[SITE] for r in found} == set(places) and len(found) == len(places)
    for r in found:
        geocoded, drawn = states.get(places[r[SITE]]), shapes[r[SITE]]
        if geocoded and drawn:
            want = "agree" if geocoded.strip().lower() == drawn.strip().lower() else "disagree"
        else:
            want = {(True, False): "geocode_only", (False, True): "shape_only", (False, False): "both_null"}[bool(geocoded), bool(drawn)]
        assert (r["geocoded_state"], r["shape_state"], r["verdict"]) == (geocoded, drawn, want)
    assert len({r["verdict"] for r in found}) >= 3
