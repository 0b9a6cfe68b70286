"""Runs that retry or skip unusually often, on small rows made up for the tests."""

import datetime as dt

from reachflow import schemas
from reachflow.operators import alerts as AL


def day(n):
    return dt.date(2026, 10, n)


def test_retries_far_above_the_usual_are_a_spike(spark):
    def batch(date, number, codes):
        return [("c", day(date), f"r{date}", number, i, 10, code, None, None, 5.0, None) for i, code in enumerate(codes)]

    calls = batch(1, 0, [429, 200]) + batch(1, 1, [200]) + batch(2, 0, [429, 200]) + batch(3, 0, [429, 429, 500, 200])
    rows = AL.retry_spikes(spark.createDataFrame(calls + calls[:2], schemas.ATTEMPT_LOG)).collect()
    assert {(r.dag_run_id, r.cause): (r.retries, r.retry_rate, r.baseline, r.spike) for r in rows} == {
        ("r1", "429"): (1, 0.5, None, False), ("r1", "5xx"): (0, 0.0, None, False), ("r1", "exception"): (0, 0.0, None, False),
        # Exactly twice the baseline is no spike.
        ("r2", "429"): (1, 1.0, 0.5, False), ("r2", "5xx"): (0, 0.0, 0.0, False), ("r2", "exception"): (0, 0.0, 0.0, False),
        ("r3", "429"): (2, 2.0, 0.75, True), ("r3", "5xx"): (1, 1.0, 0.0, True), ("r3", "exception"): (0, 0.0, 0.0, False),
    }


def test_skips_far_above_the_usual_are_a_spike(spark):
    runs = [
        (1, 100, 10, "a", "success"), (2, 100, 20, "b", "success"), (3, 100, 5, "c", "success"), (3, 100, 95, "d", "success"),
        (4, 0, 0, "e", "success"), (5, 100, None, "f", "success"), (6, 100, 100, "g", "failed"), (30, 100, 90, "h", "success"),
    ]
    report = [("c", day(d), audience, 0, 0, skipped, 1.0, run, status) for d, audience, skipped, run, status in runs]
    rows = {r.dag_run_id: r for r in AL.skip_spikes(spark.createDataFrame(report, schemas.RUN_REPORT)).collect()}
    assert {run: (r.spike, r.rerun) for run, r in rows.items()} == {
        "a": (False, False), "b": (False, False), "c": (False, True), "d": (True, True),
        "e": (False, False), "f": (False, False), "h": (False, False),
    }
    assert rows["a"].baseline is None and rows["h"].baseline is None and rows["e"].skipped_share is None
