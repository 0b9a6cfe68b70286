"""Every job with reference SQL returns exactly the rows of that SQL."""

import pytest

from reachflow import jobs, oracles
from reachflow.streaming import jobs as stream_jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

NAMES = sorted(oracles.all_sql())
STREAM_TWINS = {"rolling_error_rates": "rolling_error_rates_stream", "sustained_threshold": "sustained_threshold_stream"}


def job_for(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    got = job_for(name)(spark, folder)
    assert_same(got, duck(folder, oracles.sql_for(name)))


@pytest.mark.parametrize("name", sorted(STREAM_TWINS))
def test_stream_alerts_match_reference_sql(spark, name):
    folder = f"{data_root()}/sf0.01"
    got = getattr(stream_jobs, STREAM_TWINS[name])(spark, folder)
    assert_same(got, duck(folder, oracles.sql_for(name)))
