"""Keys, holdouts, quantiles and sketches against brute-force answers."""

import numpy as np
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.operators import quantiles as Q
from reachflow.operators import reconcile as RC
from reachflow.sources.tables import SchemaMismatch, conform


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.random(3000), np.full(500, 0.3), rng.random(10) * 1e-9])
    groups = [("m1", float(v)) for v in vals] + [("m2", 5.0), ("m2", 7.0), ("m3", None)]
    df = spark.createDataFrame(groups, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p95) for r in Q.exact_quantiles(df, ["g"], "v", [0.5, 0.95], ["p50", "p95"]).collect()}
    assert got["m1"][0] == len(vals)
    assert np.isclose(got["m1"][1], np.percentile(vals, 50)) and np.isclose(got["m1"][2], np.percentile(vals, 95))
    assert got["m2"] == (2, 6.0, 6.9) or np.allclose(got["m2"][1:], (6.0, 6.9))
    assert "m3" not in got


def test_approx_quantiles_are_values_of_near_rank(spark):
    rng = np.random.default_rng(3)
    vals = np.sort(rng.random(5000))
    df = spark.createDataFrame([("m", float(v)) for v in vals], "g string, v double")
    r = Q.approx_quantiles(df, ["g"], "v", [0.5, 0.99], ["p50", "p99"]).first()
    for q, v in ((0.5, r.p50), (0.99, r.p99)):
        rank = int(np.searchsorted(vals, v))
        assert vals[rank] == v and abs(rank - q * len(vals)) <= 0.01 * len(vals)


def test_approx_reach_within_five_percent(spark):
    rows = [(f"m{i}", "c1", None, f"r{i % 7000}", None, None) for i in range(12000)]
    df = spark.createDataFrame(rows, "message_id string, campaign_id string, run_date date, renter_id string, delivery_status string, accepted_at timestamp")
    r = RC.approx_reach(df).first()
    assert r.messages == 12000 and abs(r.reach_estimate - 7000) <= 0.05 * 7000


def test_conform_rejects_missing_and_mistyped(spark):
    ok = spark.createDataFrame([("r", "search", None, None, None, None)], schemas.RENTER_ACTIVITY)
    assert conform(ok, schemas.RENTER_ACTIVITY).columns == [f.name for f in schemas.RENTER_ACTIVITY.fields]
    for bad in (ok.drop("channel"), ok.withColumn("event_timestamp", F.lit("2026-10-01"))):
        try:
            conform(bad, schemas.RENTER_ACTIVITY)
        except SchemaMismatch:
            continue
        raise AssertionError("mismatch not detected")


def test_exact_quantiles_with_crowded_values_and_an_outlier(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.random(4000) * 1e-6, [1e9], np.full(300, 5e-7)])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    r = Q.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.999], ["a", "b", "c"]).first()
    for q, got in ((0.25, r.a), (0.5, r.b), (0.999, r.c)):
        assert np.isclose(got, np.percentile(vals, q * 100), rtol=1e-12, atol=0)

