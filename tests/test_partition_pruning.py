"""Audiences built from the ingested, date-partitioned activity table prune days."""

import datetime as dt

from reachflow import jobs
from reachflow.plans import audience as PA
from reachflow.sources import ingest as IG
from reachflow.sources.tables import read_source


def test_ingested_activity_prunes_and_matches(spark, sf01, scratch):
    events = jobs.ingest_activity(spark, sf01, f"{scratch}/act")
    profiles = read_source(spark, sf01, "renter_profiles")
    sup = read_source(spark, sf01, "suppression_list")
    from_events = PA.build_audience(events, profiles, sup, jobs.RUN_DATE)
    plan = from_events._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan or "event_date#" in plan.split("PartitionFilters")[1][:300]
    direct = jobs.build_audience(spark, sf01)
    assert from_events.exceptAll(direct).count() == 0 and direct.exceptAll(from_events).count() == 0
    back = PA.audience_backfill(IG.read_events(spark, f"{scratch}/act/events"), profiles, sup,
                                dt.date(2026, 10, 27), dt.date(2026, 10, 28))
    assert back.count() == jobs.audience_backfill(spark, sf01, dt.date(2026, 10, 27), dt.date(2026, 10, 28)).count()
