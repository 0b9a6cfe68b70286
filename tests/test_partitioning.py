"""Results do not depend on how Spark partitions the work."""

import pytest

from reachflow import jobs

JOBS = ["build_audience", "audience_backfill", "failure_streaks", "score_distribution"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_with_one_or_many_shuffle_partitions(spark, sf01, name):
    fn = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, fn(spark, sf01).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, fn(spark, sf01).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    assert one == many and len(one) > 0
