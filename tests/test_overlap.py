"""Estimated overlaps of campaigns against exact sets of renters."""

import itertools
import os

import pytest

from reachflow import jobs
from reachflow.operators import overlap as OV


def exact(spark, folder, first, last):
    rows = spark.read.parquet(f"{folder}/provider_deliveries.parquet").where(f"run_date BETWEEN '{first}' AND '{last}'")
    renters = {}
    for row in rows.where("campaign_id IS NOT NULL").select("campaign_id", "renter_id").distinct().collect():
        renters.setdefault(row.campaign_id, set()).update({row.renter_id} - {None})
    return {(a, b): (renters[a], renters[b]) for a, b in itertools.combinations(sorted(renters), 2)}


def check(found, expected):
    rows = {(r.campaign_a, r.campaign_b): r[2:] for r in found.collect()}
    assert rows.keys() == expected.keys() and rows
    for pair, (a, b) in expected.items():
        for estimate, count in zip(rows[pair], (len(a), len(b), len(a & b)), strict=True):
            assert abs(estimate - count) <= 0.05 * len(a | b)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_any_range_comes_from_one_store(spark, request, folder, scratch):
    source = request.getfixturevalue(folder)
    for first, last in (("2026-10-25", "2026-10-31"), ("2026-10-27", "2026-10-28")):
        found = jobs.audience_overlap(spark, source, first, last, store=f"{scratch}/sketches")
        check(found, exact(spark, source, first, last))


def test_large_audiences_stay_within_the_error(spark):
    """Made-up campaigns of 300,000 and 200,000 renters that share 50,000."""
    renters = spark.range(450_000).selectExpr(
        "date'2026-10-25' AS run_date", "explode(if(id < 250000, array('a'), if(id < 300000, array('a', 'b'), array('b')))) AS campaign_id",
        "concat('rnt_', id) AS renter_id",
    )
    row = OV.audience_overlap(OV.renter_sketches(renters)).first()
    for estimate, count in zip(row[2:], (300_000, 200_000, 50_000), strict=True):
        assert abs(estimate - count) <= 0.05 * 450_000


def test_a_new_day_leaves_earlier_days_alone(spark, scratch):
    rows = "run_date string, campaign_id string, renter_id string"
    def day(date, *pairs):
        frame = spark.createDataFrame([(date, *pair) for pair in pairs], rows)
        OV.store_sketches(frame.withColumn("run_date", frame.run_date.cast("date")), scratch)

    day("2026-10-25", ("a", "x"), ("a", "x"), ("b", ""), ("c", None))
    files = os.listdir(f"{scratch}/run_date=2026-10-25")
    day("2026-10-26", ("b", "x"), ("a", "y"), (None, "z"))
    assert os.listdir(f"{scratch}/run_date=2026-10-25") == files
    found = OV.audience_overlap(OV.read_sketches(spark, scratch, "2026-10-25", "2026-10-26")).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 2, 1), ("a", "c", 2, 0, 0), ("b", "c", 2, 0, 0)]
