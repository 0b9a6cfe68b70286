"""Merged alerts and drifting audiences on rows with stated answers, made up for the tests."""

import datetime as dt

from reachflow import jobs, schemas
from reachflow.operators import alerts as AL
from reachflow.operators import runs as R
from tests.rows import ts


def test_windows_merge_where_they_overlap_or_touch(spark):
    def at(minute):
        return ts(f"2026-10-20 05:{minute:02}:00")

    shares = [("c", "r", 0, 5, 0.2), ("c", "r", 3, 8, 0.4), ("c", "r", 8, 13, 0.1), ("c", "r", 14, 19, 0.3), ("c", "other", 4, 9, 0.9)]
    provider = spark.createDataFrame([(c, r, at(a), at(b), 10, 1, x, "P1") for c, r, a, b, x in shares], AL.ROLLING_SCHEMA)
    gauges = [("h", 0, 20, 5.0, 9.0), ("h", 2, 7, 3.0, 8.0), ("h", 18, 23, 4.0, 9.5)]  # one window inside another
    hosts = spark.createDataFrame([(h, "low", at(a), at(b), 5, x, y, "P2") for h, a, b, x, y in gauges], AL.SUSTAINED_SCHEMA)
    rules = spark.createDataFrame(
        [("r", "", ">", 0.0, 5, "P1"), ("other", "", ">", 0.0, 5, "P1"), ("low", "", "<", 10.0, 5, "P2")], schemas.ALERT_RULES
    )
    incidents = AL.alert_incidents(provider, hosts, rules)
    found = {(r.source, r.rule_id, r.started_at.minute, r.ended_at.minute, r.windows, r.peak) for r in incidents.collect()}
    assert found == {("c", "r", 0, 13, 3, 0.4), ("c", "r", 14, 19, 1, 0.3), ("c", "other", 4, 9, 1, 0.9), ("h", "low", 0, 23, 3, 3.0)}
    assert AL.incident_messages(incidents).count() == 4


def test_every_alert_window_is_in_one_incident(spark, sf01):
    windows = jobs.rolling_error_rates(spark, sf01).count() + jobs.sustained_threshold(spark, sf01).count()
    assert jobs.alert_incidents(spark, sf01).agg({"windows": "sum"}).first()[0] == windows


def test_slow_drift_is_reported_and_noise_is_not(spark):
    start = dt.date(2026, 9, 1)

    def runs(campaign, sizes, status="success"):
        return [(campaign, start + dt.timedelta(days=i), n, 0, 0, 0, 0.0, "", status) for i, n in enumerate(sizes) if n]

    drift = [100] * 14 + [130] * 6 + [130] * 14 + [130]
    noise = [100, 110, 90] * 10 + [1000] + [100] * 5
    exact = [100] * 14 + [150, 150, 130]  # 0.4 + 0.4 + 0.2 is 1 up to rounding
    rows = runs("drift", drift) + runs("noise", noise) + runs("exact", exact) + runs("down", [100] * 14 + [40] * 3)
    rows += runs("drift", [50] * 40, "failed") + runs("drift", [60] * 14) + runs("short", [5] * 14)
    shifts = R.audience_shift(spark.createDataFrame(rows, schemas.RUN_REPORT))
    found = {(r.campaign_id, (r.run_date - start).days): r for r in shifts.collect()}
    assert {key: r.shift for key, r in found.items() if r.shift} == {("drift", 19): "up", ("down", 16): "down"}
    assert found["drift", 13].level is None and found["drift", 14].level == 100 and found["drift", 33].level is None
    assert (found["drift", 34].level, found["drift", 34].rise) == (130, 0)
    assert len(found) == len(drift) + len(noise) + len(exact) + 17 + 14
    assert R.shift_messages(shifts).count() == 2
