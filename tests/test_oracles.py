"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tidewater.plans import jobs
from tidewater.plans.oracles import ORACLES


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, con, name):
    result = getattr(jobs, name)(spark, sf001)
    expected = con.execute(ORACLES[name]).fetchall()
    assert_same(result, expected)
