"""Send scenarios with scripted providers (made-up recipients and answers)."""

import datetime as dt
import functools

import pytest

D = dt.date(2026, 10, 28)


def recipients(spark, n, start=0):
    return spark.createDataFrame([(f"r{i}", f"+1555{i:07d}") for i in range(start, start + n)], "renter_id string, phone string")


def totals(result):
    return result.totals.first().asDict()


def test_command_line_runs_a_job(spark, sf001, scratch):
    from reachflow.__main__ import main

    assert main(["activity_counts", "--source", sf001, "--out", f"{scratch}/out", "--param", "min_searches=2"]) == 0
    assert spark.read.parquet(f"{scratch}/out").where("search_count < 2").count() == 0
