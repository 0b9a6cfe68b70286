from reachflow import jobs
from reachflow.sources import snapshot as SN


def test_flagship_and_scored_snapshots_are_logged(spark, sf01, scratch):
    store = f"{scratch}/snap"
    full = jobs.store_build_audience(spark, sf01, store=store, campaign_id="plain")
    scored = jobs.store_scored_audience(spark, sf01, store=store, campaign_id="scored")
    log = {r.campaign_id: (r.audience_count, r.ml_filtered) for r in SN.read_snapshot_log(spark, store).collect()}
    assert log == {"plain": (full.count(), False), "scored": (scored.count(), True)}
    assert scored.exceptAll(full).count() == 0
