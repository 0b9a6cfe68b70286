"""Gates, run history and delivery-log rules on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions import responses as RS
from reachflow.operators import delivery as DL
from reachflow.operators import runs as R


def report(spark, rows):
    full = [(c, d, n, 0, 0, 0, 1.0, rid, st) for c, d, n, rid, st in rows]
    return spark.createDataFrame(full, schemas.RUN_REPORT)


def day(n):
    return dt.date(2026, 10, 1) + dt.timedelta(days=n - 1)


def test_gate_skip_pass_fail_around_twice_the_mean(spark):
    rows = [("c", day(20), 100, "h", "success")]
    rows += [("c", day(21), n, f"r{n}", "x") for n in (0, 200, 201)]
    got = {r.dag_run_id: (r.hist_avg, r.decision) for r in R.audience_gate(report(spark, rows)).collect()}
    assert got["r0"] == (100.0, "skip") and got["r200"] == (100.0, "pass") and got["r201"] == (100.0, "fail")
    first = R.audience_gate(report(spark, [("n", day(5), 50, "f", "success")])).first()
    assert first.decision == "pass"


def test_history_window_has_no_upper_bound(spark):
    rows = [("c", dt.date(2026, 10, 13), 10, "a", "success"), ("c", dt.date(2026, 10, 14), 20, "b", "success"),
            ("c", dt.date(2026, 10, 29), 40, "c", "success"), ("c", dt.date(2026, 10, 28), 0, "d", "skipped")]
    h = {r.run_date: (r.hist_avg, r.history_rows) for r in R.historical_average(report(spark, rows)).collect()}
    assert h[dt.date(2026, 10, 28)] == (30.0, 2)


def test_response_classes():
    cases = {None: RS.EXCEPTION, 100: RS.PERMANENT, 200: RS.SUCCESS, 204: RS.SUCCESS, 302: RS.PERMANENT,
             404: RS.PERMANENT, 429: RS.RATE_LIMITED, 500: RS.TRANSIENT, 599: RS.TRANSIENT, 600: RS.PERMANENT}
    for code, cls in cases.items():
        assert RS.classify_status(code) == cls


def calls(spark, rows):
    """Rows of (batch_id, attempt, status_code, retry_after)."""
    ts = dt.datetime(2026, 10, 28, 5, tzinfo=dt.timezone.utc)
    full = [("c", dt.date(2026, 10, 28), "run", b, a, 100, s, ra, None, 10.0, ts + dt.timedelta(seconds=b * 10 + a))
            for b, a, s, ra in rows]
    return spark.createDataFrame(full, schemas.ATTEMPT_LOG)


def test_classes_match_between_python_and_sql(spark):
    codes = [None, 100, 200, 204, 302, 404, 429, 500, 599, 600]
    df = calls(spark, [(i, 0, c, None) for i, c in enumerate(codes)])
    got = {r.batch_id: r.response_class for r in DL.classify_responses(df).collect()}
    assert got == {i: RS.classify_status(c) for i, c in enumerate(codes)}


def test_retry_plan_reads_only_usable_retry_after(spark):
    rows = [(0, 0, 429, "2"), (1, 0, 429, "1.5"), (2, 0, 429, "soon"), (3, 0, 429, "-1"), (4, 0, 429, "NaN"),
            (5, 0, 429, "Infinity"), (6, 0, 429, "Wed, 21 Oct 2026 07:28:00 GMT"), (7, 4, 503, None), (8, 2, 400, None)]
    plan = {r.batch_id: (r.retry, r.delay_min_s, r.delay_max_s) for r in DL.retry_plan(calls(spark, rows)).collect()}
    assert plan[0] == (True, 2.0, 3.0) and plan[1] == (True, 1.5, 2.5)
    for b in (2, 3, 4, 5, 6):
        assert plan[b] == (True, 1.0, 2.0)
    assert plan[7] == (False, None, None) and plan[8] == (False, None, None)


def test_outcomes_and_streaks(spark):
    # fail, fail, sent, fail, fail, fail: the streak reaches three at batch 5.
    rows = [(0, 0, 400, None), (1, 0, 400, None), (2, 0, 200, None), (3, 0, 400, None), (4, 0, 400, None)]
    rows += [(5, a, 503, None) for a in range(5)] + [(6, 0, 503, None)]
    out = {r.batch_id: r.outcome for r in DL.batch_outcomes(calls(spark, rows + rows[:2])).collect()}
    assert out[5] == DL.RETRIES_EXHAUSTED and out[6] == DL.INCOMPLETE and out[2] == DL.SENT
    s = DL.failure_streaks(DL.batch_outcomes(calls(spark, rows))).first()
    assert (s.batches, s.longest_streak, s.trip_batch_id) == (7, 4, 5)


def test_events_for_exhausted_and_permanent(spark):
    rows = [(0, a, 503, None) for a in range(5)] + [(1, 0, 400, None), (2, 0, None, None), (2, 1, 200, None)]
    ev = DL.delivery_events(calls(spark, rows))
    by = {}
    for r in ev.collect():
        by.setdefault((r.batch_id, r.attempt), []).append(r.event)
    assert sorted(by[(0, 4)]) == ["batch_attempt", "batch_dropped", "batch_retries_exhausted", "transient_error"]
    assert sorted(by[(1, 0)]) == ["batch_attempt", "batch_dropped", "batch_permanent_failure"]
    assert by[(2, 0)] == ["batch_exception"]


def test_rolling_failure_rate_needs_a_full_window(spark):
    rows = [(b, 0, 400 if b % 2 else 200, None) for b in range(25)]
    out = DL.rolling_failure_rate(DL.batch_outcomes(calls(spark, rows))).orderBy("batch_id").collect()
    assert [r.batch_id for r in out] == list(range(19, 25))
    assert all(r.failed_in_window == 10 and r.tripped for r in out)


def test_metrics_retries_by_cause(spark):
    rows = [(0, 0, 429, None), (0, 1, 503, None), (0, 2, None, None), (0, 3, 200, None), (1, 0, 200, None)]
    m = DL.delivery_metrics(calls(spark, rows + rows)).first()
    assert (m.batches, m.attempts, m.retries, m.retries_429, m.retries_5xx, m.retries_exception) == (2, 5, 3, 1, 1, 1)


def test_prior_only_history_ignores_same_and_later_days(spark):
    rows = [("c", dt.date(2026, 10, 20), 10, "a", "success"), ("c", dt.date(2026, 10, 28), 30, "b", "success"),
            ("c", dt.date(2026, 10, 29), 50, "c", "success")]
    h = {r.run_date: r.hist_avg for r in R.historical_average(report(spark, rows), prior_only=True).collect()}
    assert h[dt.date(2026, 10, 28)] == 10.0 and h[dt.date(2026, 10, 20)] == 0.0


def test_unrecorded_sent_batches_are_relabelled(spark):
    rows = [(0, 0, 200, None), (1, 0, 200, None), (2, 0, 400, None)]
    outcomes = DL.batch_outcomes(calls(spark, rows))
    members = spark.createDataFrame(
        [("c", dt.date(2026, 10, 28), "run", b, f"r{b}{i}") for b in range(3) for i in range(2)],
        "campaign_id string, run_date date, dag_run_id string, batch_id long, renter_id string",
    )
    ledger = spark.createDataFrame([("c", dt.date(2026, 10, 28), "r00"), ("c", dt.date(2026, 10, 28), "r01"),
                                    ("c", dt.date(2026, 10, 28), "r10")], schemas.SENT_LEDGER)
    got = {r.batch_id: r.outcome for r in DL.mark_unrecorded(outcomes, members, ledger).collect()}
    assert got == {0: DL.SENT, 1: DL.SENT_UNRECORDED, 2: DL.PERMANENT_FAILURE}


def test_plan_and_breaker_messages(spark):
    plan = spark.createDataFrame(
        [("a", "skip", None, 0.0, "skip"), ("b", "filter", 500, 102.25, "fail"), ("c", "filter", 0, 0.0, "skip"),
         ("d", "send_unfiltered", 10, 9.0, "pass")],
        "campaign_id string, score_decision string, audience_count long, hist_avg double, gate string",
    )
    msgs = {r.campaign_id: (r.kind, r.message) for r in R.plan_messages(plan, dt.date(2026, 10, 28)).collect()}
    assert set(msgs) == {"a", "b", "c"}
    assert msgs["a"][0] == "scores_late" and msgs["c"][0] == "skipped"
    assert msgs["b"][0] == "anomaly" and "102.2" in msgs["b"][1]
    rows = [(b, 0, 400, None) for b in range(4)]
    br = R.breaker_messages(DL.failure_streaks(DL.batch_outcomes(calls(spark, rows)))).collect()
    assert len(br) == 1 and br[0].kind == "breaker_open"
