"""Reconciliation, alerts and resumed runs on small rows made up for the tests, with stated results."""

import datetime as dt
import functools
from pyspark.sql import functions as F

from reachflow import jobs, schemas
from reachflow.operators import alerts as AL
from reachflow.operators import reconcile as RC
from reachflow.plans import audience as PA
from reachflow.streaming import jobs as SJ
from tests.rows import ts

D = dt.date(2026, 10, 28)


def test_every_reconciliation_state_and_the_flags(spark):
    ledger = spark.createDataFrame(
        [("c1", D, "both"), ("c1", D, "both"), ("c1", D, "twice"), ("c1", D, "lost"), ("c2", D, "fine")], schemas.SENT_LEDGER
    )
    sent = [("m1", "c1", "both"), ("m1", "c1", "both"), ("m2", "c1", "twice"), ("m3", "c1", "twice"), ("m4", "c1", "extra"), ("m5", "c2", "fine")]
    deliveries = spark.createDataFrame([(m, c, D, r, "delivered", None) for m, c, r in sent], schemas.PROVIDER_DELIVERIES)
    rows = RC.reconcile_deliveries(ledger, deliveries)
    assert {r.renter_id: (r.state, r.messages) for r in rows.collect()} == {
        "both": ("matched", 1), "twice": ("duplicate", 2), "lost": ("missing", 0), "extra": ("unrecorded", 1), "fine": ("matched", 1)
    }
    flags = {r.campaign_id: (r["keys"], r.unmatched, r.unmatched_share, r.flagged) for r in RC.reconcile_flags(rows, 0.5).collect()}
    assert flags == {"c1": (4, 3, 0.75, True), "c2": (1, 0, 0.0, False)}


def test_reconciliation_job_stores_its_flags(spark, sf001, scratch):
    jobs.reconcile_deliveries(spark, sf001, flags=f"{scratch}/flags")
    stored, expected = spark.read.parquet(f"{scratch}/flags"), jobs.reconcile_flags(spark, sf001)
    assert stored.count() == expected.count() > 0 and stored.exceptAll(expected).count() == 0


def test_gauge_alert_needs_every_reading_beyond_its_limit(spark):
    gauges = spark.createDataFrame(
        [("h", "cpu_pct", ts(f"2026-10-28 05:0{m}:30"), value) for m, value in enumerate([90.0, 91.0, 95.0, 85.0, 99.0])],
        schemas.HOST_GAUGES,
    )
    rules = spark.createDataFrame([("cpu", "cpu_pct", ">", 85.0, 3, "P3")], schemas.ALERT_RULES)
    row, = AL.sustained_threshold(gauges, rules).withColumn("minute", F.minute("window_start")).collect()
    assert (row.minute, row.readings, row.min_reading, row.max_reading) == (0, 3, 90.0, 95.0)


def test_two_day_windows_alert_alike_in_stream_and_batch(spark, scratch):
    source = f"{scratch}/live"
    rules = spark.createDataFrame([("slow", "error_5xx_rate", ">", 0.6, 2880, "P1")], schemas.ALERT_RULES)
    rules.coalesce(1).write.parquet(f"{source}/alert_rules.parquet")
    for day, code in ((26, 503), (28, 200), (27, 503)):  # the middle day arrives last
        call = ("c1", D, "run", day, 0, 100, code, None, None, 5.0, ts(f"2026-10-{day} 05:00:00"))
        spark.createDataFrame([call], schemas.ATTEMPT_LOG).coalesce(1).write.mode("append").parquet(f"{source}/attempt_log.parquet")
    stream, batch = SJ.rolling_error_rates_stream(spark, source), jobs.rolling_error_rates(spark, source)
    # Those that end by 05:00 on the 28th hold failed calls only; each later one holds the good call and at most one failed.
    assert batch.count() == 2880
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_dated_activity_and_profile_filters_reach_the_scans(spark, sf001, scratch):
    for name in ("renter_profiles", "suppression_list"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    jobs.ingest_activity(spark, sf001).write.partitionBy("event_date").parquet(f"{scratch}/renter_activity.parquet")
    found = jobs.build_audience(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert any("event_date" in part[:120] for part in plan.split("PartitionFilters: [")[1:])
    pushed = " ".join(part.split("ReadSchema")[0] for part in plan.split("PushedFilters: [")[1:])
    assert "sms_consent" in pushed and "last_login" in pushed
    assert found.exceptAll(jobs.build_audience(spark, sf001)).count() == 0


def test_campaign_ids_without_campaigns_are_empty(spark):
    config = spark.createDataFrame([], schemas.CAMPAIGN_CONFIG)
    assert spark.range(3).select(F.explode(PA.campaign_ids(config))).count() == 0
