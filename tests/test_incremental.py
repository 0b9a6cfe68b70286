"""The audience carried from day to day equals one built anew, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reachflow.plans.audience import build_audience
from reachflow.plans.incremental import incremental_audience
from tests.rows import activity, profile, profiles, suppressions

FIRST = dt.date(2026, 10, 2)


def test_late_rows_restarts_and_repeats(spark, scratch):
    draw = random.Random(2)
    rows, late = [], []
    for i in range(600):
        day = FIRST + dt.timedelta(days=draw.choice([*range(-94, -84), *range(-5, 6)]))
        rows.append((f"r{draw.randint(0, 25)}", "search", f"{day} {draw.randint(0, 23):02}:00:00"))
        late.append(draw.choice([0, 0, 0, 2, 5, 100]))
    done = activity(spark, [*rows, (None, "search", "2026-10-01 00:00:00"), ("r1", "search", None), ("r1", "Search", rows[0][2])])
    # Each row's delay follows from its place in the list above.
    delays = spark.createDataFrame([(r, t, d) for (r, _, t), d in zip(rows, late)], "renter_id string, at string, late int")
    joined = done.withColumn("at", F.date_format("event_timestamp", "yyyy-MM-dd HH:mm:ss")).join(
        delays.groupBy("renter_id", "at").agg(F.min("late").alias("late")), ["renter_id", "at"], "left"
    )
    arriving = joined.withColumn("arrived", F.date_add("event_timestamp", F.coalesce("late", F.lit(0)) + 1)).cache()
    tables = profiles(spark, [profile(f"r{i}") for i in range(24)]), suppressions(spark, ["r3"])

    def run(days):
        last = FIRST + dt.timedelta(days=days)
        return incremental_audience(spark, arriving, *tables, FIRST, last, scratch, "c").collect()

    run(1)
    found = run(4)
    assert sorted(found) == sorted(run(4))
    for i in range(5):
        day = FIRST + dt.timedelta(days=i)
        expected = build_audience(arriving.where(F.col("arrived") <= F.lit(day)), *tables, day).collect()
        assert expected and sorted(tuple(r)[1:] for r in found if r.run_date == day) == sorted(map(tuple, expected))
