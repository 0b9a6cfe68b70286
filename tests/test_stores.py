"""Snapshot, ledger and report stores: replace, append and fail as promised."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.sources import snapshot as SN

D = dt.date(2026, 10, 28)


def audience(spark, ids):
    rows = [(i, f"{i}@x", "+1555", dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc), 3, 57) for i in ids]
    return spark.createDataFrame(rows, schemas.AUDIENCE)


def test_snapshot_replaced_even_by_empty(spark, scratch):
    store = f"{scratch}/snap"
    SN.write_snapshot(audience(spark, ["a", "b"]), store, "c1", D)
    SN.write_snapshot(audience(spark, ["z"]), store, "c2", D)
    assert SN.read_snapshot(spark, store, "c1", D).count() == 2
    SN.write_snapshot(audience(spark, []), store, "c1", D)
    assert SN.read_snapshot(spark, store, "c1", D).count() == 0
    assert [r.renter_id for r in SN.read_recipients(spark, store, "c2", D).collect()] == ["z"]
    assert SN.read_snapshot(spark, store, "c3", D).count() == 0


def test_snapshots_by_date_clear_dates_without_rows(spark, scratch):
    store = f"{scratch}/snap"
    d2 = D + dt.timedelta(days=1)
    SN.write_snapshot(audience(spark, ["old"]), store, "c1", d2)
    rows = audience(spark, ["a"]).withColumn("run_date", F.lit(D))
    SN.write_snapshots(spark, rows, store, "c1", [D, d2])
    assert [r.renter_id for r in SN.read_snapshot(spark, store, "c1", D).collect()] == ["a"]
    assert SN.read_snapshot(spark, store, "c1", d2).count() == 0


def ids(spark, names):
    return spark.createDataFrame([(n,) for n in names], "renter_id string")


def test_snapshot_with_id_that_needs_escaping(spark, scratch):
    store = f"{scratch}/snap"
    odd_id = "promo 10%/sms: fall"
    SN.write_snapshot(audience(spark, ["a", "b"]), store, odd_id, D)
    got = SN.read_snapshot(spark, store, odd_id, D).collect()
    assert sorted(r.renter_id for r in got) == ["a", "b"] and {r.campaign_id for r in got} == {odd_id}
    SN.write_snapshot(audience(spark, []), store, odd_id, D)
    assert SN.read_snapshot(spark, store, odd_id, D).count() == 0
    rows = audience(spark, ["q"]).withColumn("run_date", F.lit(D))
    SN.write_snapshots(spark, rows, store, odd_id, [D])
    assert [r.renter_id for r in SN.read_snapshot(spark, store, odd_id, D).collect()] == ["q"]


def test_snapshots_gather_the_rows_of_a_date(spark, scratch):
    dates = [D, D + dt.timedelta(days=1)]
    rows = spark.range(80).repartition(8).selectExpr("cast(id as string) as renter_id", "id % 2 as odd").select(
        F.when(F.col("odd") == 0, F.lit(dates[0])).otherwise(F.lit(dates[1])).alias("run_date"),
        *(F.col("renter_id") if f.name == "renter_id" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.AUDIENCE.fields),
    )
    SN.write_snapshots(spark, rows, f"{scratch}/snapshots", "c1", dates)
    stored = SN.read_snapshots(spark, f"{scratch}/snapshots")
    assert stored.count() == 80 and len(stored.inputFiles()) == 2
