"""Filled and compared samples against the jobs and plain means they build on."""

from __future__ import annotations

import numpy as np

from tidewater.plans import jobs
from tidewater.sources.tables import DATE, SITE

KEYS = [DATE, SITE]
MEASURES = ["temperature", "conductance", "oxygen"]


def table(df):
    return df.toPandas().set_index(KEYS).sort_index()


def test_complete_samples_agree_with_filled_and_predicted_ones(spark, sf001):
    found = table(jobs.complete_samples(spark, sf001))
    assert found.index.is_unique and not found[MEASURES].isna().any().any()
    assert (found["pH"].isna() == found["predicted_pH"].notna()).all()
    filled = table(jobs.impute_state_mean(spark, sf001))
    columns = [*MEASURES, "HydrologicEvent", "pH"]
    np.testing.assert_allclose(found.loc[filled.index, columns].astype(float), filled[columns].astype(float), rtol=1e-6)
    predicted = table(jobs.predict_missing_ph(spark, sf001))
    np.testing.assert_allclose(found.loc[predicted.index, "predicted_pH"], predicted["predicted_pH"])
    assert len(found) > len(filled) + len(predicted)
    reported = table(jobs.samples_with_state(spark, sf001))
    names = found.loc[reported.index, "filled"]
    assert [list(x) for x in names] == [[m for m in MEASURES if row[m] == 0] for _, row in reported.iterrows()]


def test_imputations_are_compared_on_known_validation_values(spark, sf001):
    samples = table(jobs.samples_with_state(spark, sf001)).join(table(jobs.split_samples(spark, sf001))).reset_index()
    samples["State"] = samples["State"].fillna("")
    samples["month"] = samples[DATE].map(lambda day: day.month)
    train, held_out = (samples[samples["split"] == s] for s in ("train", "validation"))
    found = {(r["measure"], r["method"]): r for r in jobs.compare_imputations(spark, sf001).collect()}
    assert len(found) == 12
    for measure in MEASURES:
        known = held_out[held_out[measure] != 0]
        means = {by: train.astype({measure: float}).groupby(list(by))[measure].mean().to_dict() for by in (("State",), ("State", "month"), (SITE,))}
        overall = float(train[measure].astype(float).mean())
        by_state = [means["State",].get(s, means["State",].get("", overall)) for s in known["State"]]
        estimates = {
            "global": [overall] * len(known),
            "state": by_state,
            "state_month": [means["State", "month"].get(k, e) for k, e in zip(zip(known["State"], known["month"]), by_state)],
            "site": [means[SITE,].get(k, e) for k, e in zip(known[SITE], by_state)],
        }
        for method, estimate in estimates.items():
            row = found[measure, method]
            error = np.sqrt(np.mean((np.array(estimate) - known[measure].astype(float)) ** 2))
            assert row["samples"] == len(known) and np.isclose(row["RMSE"], error, rtol=1e-6)
