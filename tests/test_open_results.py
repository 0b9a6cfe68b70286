"""Jobs whose exact output is open, checked by brute force on the sample tables."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reachflow import jobs
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def folder(scale):
    return f"{data_root()}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_approx_score_quantiles_are_near_rank_values(spark, scale):
    scores = pd.read_parquet(f"{folder(scale)}/renter_send_scores.parquet")
    scores = scores.dropna(subset=["predicted_conversion_probability"])
    scores["score_date"] = pd.to_datetime(scores["scored_at"], utc=True).dt.date
    got = jobs.approx_score_quantiles(spark, folder(scale)).toPandas()
    assert len(got) == scores.groupby(["model_version", "score_date"], dropna=False).ngroups
    for r in got.itertuples():
        same = lambda column, value: column.isna() if pd.isna(value) else column == value
        vals = np.sort(scores[same(scores.model_version, r.model_version) & same(scores.score_date, r.score_date)]
                       ["predicted_conversion_probability"].to_numpy())
        assert r.n == len(vals) and r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert hi > lo, "not a value of the group"
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_reach_within_five_percent(spark, scale):
    d = pd.read_parquet(f"{folder(scale)}/provider_deliveries.parquet")
    exact = d.groupby("campaign_id").agg(messages=("message_id", "nunique"), renters=("renter_id", "nunique"))
    for r in jobs.approx_reach(spark, folder(scale)).collect():
        assert r.messages == exact.loc[r.campaign_id, "messages"]
        assert abs(r.reach_estimate - exact.loc[r.campaign_id, "renters"]) <= 0.05 * exact.loc[r.campaign_id, "renters"]


@pytest.mark.parametrize("scale", SCALES)
def test_idempotency_keys_one_per_tuple(spark, scale):
    keys = jobs.idempotency_keys(spark, folder(scale)).toPandas()
    ledger = pd.read_parquet(f"{folder(scale)}/sent_ledger.parquet").drop_duplicates()
    assert len(keys) == len(ledger) and keys["idempotency_key"].notna().all()
    assert keys["idempotency_key"].nunique() == len(keys)
    again = jobs.idempotency_keys(spark, folder(scale)).toPandas()
    assert keys.sort_values("idempotency_key").reset_index(drop=True).equals(
        again.sort_values("idempotency_key").reset_index(drop=True))
    camp = jobs.idempotency_keys(spark, folder(scale), scope="campaign").toPandas()
    per_pair = camp.groupby(["campaign_id", "renter_id"])["idempotency_key"].nunique()
    assert (per_pair == 1).all() and camp.groupby("idempotency_key")[["campaign_id", "renter_id"]].nunique().max().max() == 1


@pytest.mark.parametrize("scale", SCALES)
def test_assign_batches_laws(spark, scale):
    b = jobs.assign_batches(spark, folder(scale)).toPandas()
    pending = jobs.exclude_already_sent(spark, folder(scale)).where(F.col("state") == "pending").count()
    n = len(b)
    assert n == pending and b["renter_id"].is_unique
    sizes = b.groupby("batch_id").size()
    assert list(sizes.index) == list(range(-(-n // 100)))
    assert (sizes.iloc[:-1] == 100).all() and sizes.iloc[-1] == n - 100 * (len(sizes) - 1)
    assert (b.groupby("batch_id")["batch_size"].first() == sizes).all()
    again = jobs.assign_batches(spark, folder(scale)).toPandas()
    assert b.sort_values("renter_id").reset_index(drop=True).equals(again.sort_values("renter_id").reset_index(drop=True))


def test_holdout_split_stable_and_near_share(spark):
    f = folder("sf0.01")
    a = jobs.holdout_split(spark, f).toPandas()
    b = jobs.holdout_split(spark, f).toPandas()
    audience = jobs.build_audience(spark, f).count()
    campaigns = pd.read_parquet(f"{f}/campaign_config.parquet")["campaign_id"].nunique()
    assert len(a) == audience * campaigns
    assert a.sort_values(["campaign_id", "renter_id"]).reset_index(drop=True).equals(
        b.sort_values(["campaign_id", "renter_id"]).reset_index(drop=True))
    assert 0.0 < a["holdout"].mean() < 0.25


@pytest.mark.parametrize("scale", SCALES)
def test_export_ledger_json_law(spark, scale):
    rows = jobs.export_ledger_json(spark, folder(scale)).collect()
    ledger = pd.read_parquet(f"{folder(scale)}/sent_ledger.parquet").drop_duplicates()
    assert len(rows) == ledger["run_date"].nunique()
    seen = set()
    for r in rows:
        obj = json.loads(r.ledger_json)
        for campaign, ids in obj.items():
            assert ids == sorted(set(ids))
            seen |= {(campaign, r.run_date, i) for i in ids}
    assert seen == set(map(tuple, ledger[["campaign_id", "run_date", "renter_id"]].itertuples(index=False)))


@pytest.mark.parametrize("scale", SCALES)
def test_run_summaries_name_the_run_and_counts(spark, scale):
    report = pd.read_parquet(f"{folder(scale)}/run_report.parquet")
    got = jobs.run_summaries(spark, folder(scale)).toPandas()
    assert len(got) == len(report)
    for r in got.itertuples():
        assert r.campaign_id in r.message and str(r.run_date) in r.message
        assert r.kind in ("completed", "skipped", "failed")
    done = report[report.status == "success"].iloc[0]
    msg = got[(got.campaign_id == done.campaign_id) & (got.run_date == done.run_date) & (got.kind == "completed")].message.iloc[0]
    assert f"audience {int(done.audience_count)}" in msg


def test_stored_batches_equal_planned_batches(spark, scratch):
    f = folder("sf0.01")
    stored = jobs.store_assign_batches(spark, f, store=f"{scratch}/batches")
    planned = jobs.assign_batches(spark, f)
    assert stored.exceptAll(planned).count() == 0 and planned.exceptAll(stored).count() == 0


def test_ingest_rerun_replaces_rather_than_doubles(spark, scratch):
    f = folder("sf0.01")
    first = jobs.ingest_activity(spark, f, f"{scratch}/act").count()
    again = jobs.ingest_activity(spark, f, f"{scratch}/act").count()
    total = spark.read.parquet(f"{f}/renter_activity.parquet").count()
    quarantined = spark.read.parquet(f"{scratch}/act/quarantine").count()
    assert first == again and first + quarantined == total
