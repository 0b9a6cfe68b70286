"""The circuit breaker on made-up calls, and its stream stopped in mid-streak and restarted."""

import datetime as dt
import os

import pytest

from reachflow import schemas
from reachflow.operators import breaker as BR
from reachflow.operators import delivery as DL
from reachflow.streaming import jobs as SJ
from tests.rows import ts
from tests.test_streaming import land, split_table

START = ts("2026-10-20 09:00:00")


def calls(spark, batches, run="r1", campaign="c1"):
    """One call for each (batch_id, second, status); a second of None has no time."""
    rows = [
        (campaign, START.date(), run, batch, 0, 100, status, None, None, 5.0,
         None if second is None else START + dt.timedelta(seconds=second))
        for batch, second, status in batches
    ]
    return spark.createDataFrame(rows, schemas.ATTEMPT_LOG)


def openings(frame):
    return sorted(
        (r.dag_run_id, r.trip_batch_id, r.opened_at and r.opened_at.strftime("%M:%S"), *r[4:]) for r in frame.collect()
    )


def test_breaker_opens_probes_and_closes(spark):
    log = calls(spark, [
        (0, 0, 500), (1, 1, 500), (2, 2, 200), (3, 3, 500), (4, 4, None), (5, 5, 400),  # opens at 5 s
        (6, 6, 200), (7, 64, 503),  # held back
        (8, 65, 503),  # the cooldown has just ended: a failed probe
        (9, 70, 200), (10, 125, 200),  # held back, then a probe that closes it
        (11, 126, 500), (12, 127, 500), (13, 128, 500), (14, 129, 500),  # opens again and stays open
    ])
    other = calls(spark, [(0, 0, 500), (1, 1, 500), (2, 2, 200)], run=None)
    found = BR.breaker_openings(log.union(log).union(other))
    assert openings(found) == [("r1", 5, "00:05", 3, 2, 2, 10), ("r1", 13, "02:08", 1, 0, 0, None)]


def test_batches_without_times_and_empty_logs(spark):
    log = calls(spark, [(0, 0, 500), (1, 9, 500), (2, None, 500), (3, None, 200), (None, 1, 500)])
    assert openings(BR.breaker_openings(log)) == [("r1", 2, "00:09", 1, 1, 0, None)]
    assert openings(BR.breaker_openings(log.limit(0))) == []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_first_trip_is_that_of_the_streaks(spark, request, folder):
    attempts = spark.read.parquet(f"{request.getfixturevalue(folder)}/attempt_log.parquet").where("batch_id IS NOT NULL")
    first = {}
    for row in BR.breaker_openings(attempts).collect():
        key = row.campaign_id, row.dag_run_id
        first[key] = min(row.trip_batch_id, first.get(key, row.trip_batch_id))
    streaks = DL.failure_streaks(DL.batch_outcomes(attempts)).where("trip_batch_id IS NOT NULL").collect()
    assert first == {(r.campaign_id, r.dag_run_id): r.trip_batch_id for r in streaks}
    assert first


def test_restart_in_mid_streak_and_late_calls(spark, scratch):
    source, store = f"{scratch}/live", f"{scratch}/store"
    os.makedirs(f"{source}/attempt_log.parquet")

    def arrive(*batches):
        calls(spark, batches).coalesce(1).write.mode("append").parquet(f"{source}/attempt_log.parquet")
        return openings(SJ.live_failure_streaks(spark, source, store))

    assert arrive((0, 0, 500), (1, 1, 500)) == []
    assert arrive((2, 2, 500), (3, 3, 200)) == [("r1", 2, "00:02", 1, 1, 0, None)]
    assert arrive((4, 70, 200)) == [("r1", 2, "00:02", 1, 1, 1, 4)]
    assert [r.trip_batch_id for r in SJ.breaker_notifications(spark, store).collect()] == [2]
    # A late success of batch 1 cancels the opening.
    assert arrive((1, 1, 200)) == []


def test_stream_in_pieces_equals_batch(spark, sf01, scratch):
    pieces = split_table(sf01, "attempt_log", scratch, 3)
    source, store = f"{scratch}/live", f"{scratch}/store"
    os.makedirs(f"{source}/attempt_log.parquet")
    moved = [(t, p.replace(f"{scratch}/staged", source)) for t, p in pieces]
    land(moved[:2])
    SJ.live_failure_streaks(spark, source, store)
    land(moved[2:])
    final = SJ.live_failure_streaks(spark, source, store)
    expected = BR.breaker_openings(spark.read.parquet(f"{sf01}/attempt_log.parquet"))
    assert sorted(map(str, final.collect())) == sorted(map(str, expected.collect()))
