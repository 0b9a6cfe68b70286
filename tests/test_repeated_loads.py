"""Stores that several loads or runs share."""

import datetime as dt

import pytest

from reachflow import jobs
from reachflow.functions import responses as RS
from reachflow.sources import ingest as IG

DAY = dt.datetime(2026, 10, 1, 12)


def activity(spark, *rows):
    from reachflow import schemas

    return spark.createDataFrame([(r, "search", t, None, None, None) for r, t in rows], schemas.RENTER_ACTIVITY)


def test_a_late_row_joins_the_earlier_rows_of_its_day(spark, scratch):
    stores = f"{scratch}/events", f"{scratch}/quarantine"
    first = activity(spark, ("a", DAY), ("b", DAY), (None, DAY))
    second = activity(spark, ("late", DAY), ("c", DAY + dt.timedelta(days=1)), ("d", None))
    for load, rows in (("one", first), ("two", second), ("two", second), ("one", first)):
        IG.ingest_activity(rows, *stores, load)
    assert sorted(r.renter_id for r in IG.read_events(spark, stores[0]).collect()) == ["a", "b", "c", "late"]
    assert IG.read_quarantine(spark, stores[1]).count() == 2


def test_appending_to_a_kept_ledger_twice_changes_nothing(spark, sf001, scratch):
    first = jobs.append_ledger(spark, sf001, store=f"{scratch}/ledger").count()
    assert jobs.append_ledger(spark, sf001, store=f"{scratch}/ledger").count() == first


def test_retry_after_takes_decimal_numbers_only(spark):
    values = {"2": 2.0, " 1.5 ": 1.5, "1e1": 10.0, "2d": None, "0x1p3": None, "1_0": None, "-1": None, "NaN": None, "": None}
    rows = spark.createDataFrame([(v,) for v in values], "retry_after string")
    found = {r[0]: r[1] for r in rows.select("retry_after", RS.retry_after_seconds()).collect()}
    assert found == values == {v: RS.parse_retry_after(v) for v in values}
