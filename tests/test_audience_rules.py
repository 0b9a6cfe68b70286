"""Boundary rows of every audience rule, on frames built here (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from reachflow.operators import audience as A
from reachflow.plans import audience as PA
from tests.rows import activity, profile, profiles, suppressions

D = dt.date(2026, 10, 28)


def ids(df):
    return sorted(r.renter_id for r in df.select("renter_id").collect())


def test_activity_window_edges(spark):
    act = activity(spark, [
        ("a", "search", "2026-07-30 00:00:00"),
        ("b", "search", "2026-10-28 00:00:00"),
        ("c", "Search", "2026-10-01 00:00:00"),
        ("d", " search", "2026-10-01 00:00:00"),
        ("e", "search", None),
        (None, "search", "2026-10-01 00:00:00"),
        ("f", "search", "2026-07-29 23:59:59"),
    ])
    kept = A.activity_window(act, D).collect()
    assert sorted((r.renter_id or "") for r in kept) == ["", "a"]


def test_counts_need_three_and_count_repeats(spark):
    rows = [("two", "search", "2026-10-01 00:00:00")] * 2 + [("three", "search", "2026-10-01 00:00:00")] * 3
    rows += [(None, "search", "2026-10-01 00:00:00")] * 5
    counts = {r.renter_id: r.search_count for r in A.activity_counts(activity(spark, rows), D).collect()}
    assert counts == {"three": 3}


def test_inactivity_and_dnd_edges(spark):
    p = profiles(spark, [
        profile("in", last_login="2026-09-27 23:59:59"),
        profile("out", last_login="2026-09-28 00:00:00"),
        profile("null", last_login=None),
    ])
    assert ids(A.inactivity_filter(p, D)) == ["in"]
    q = profiles(spark, [
        profile("free"),
        profile("ended", dnd="2026-10-27 23:59:59"),
        profile("today", dnd="2026-10-28 00:00:00"),
        profile("later", dnd="2026-11-02 12:00:00"),
    ])
    assert ids(A.dnd_filter(q, D)) == ["ended", "free"]


def test_blank_phones_fail_and_others_pass_untrimmed(spark):
    phones = {"empty": "", "spaces": "   ", "tab": "\t", "nbsp": "\u00a0", "em": "\u2003",
              "none": None, "paren": "(212) 555-0101", "padded": " +12125550101 "}
    p = profiles(spark, [profile(k, phone=v) for k, v in phones.items()])
    kept = {r.renter_id: r.phone for r in A.contactable_filter(p).collect()}
    assert kept == {"paren": "(212) 555-0101", "padded": " +12125550101 "}


def test_status_and_consent_are_exact(spark):
    p = profiles(spark, [
        profile("ok"), profile("caps", status="Churned"), profile("pad", status=" churned"),
        profile("nostatus", status=None), profile("noconsent", sms=None), profile("declined", sms=False),
    ])
    assert ids(A.eligibility_filter(p, D)) == ["ok"]


def test_older_eligible_row_qualifies_and_latest_first_does_not(spark):
    act = activity(spark, [("r1", "search", "2026-10-01 00:00:00")] * 3)
    p = profiles(spark, [
        profile("r1", last_login="2026-09-01 00:00:00"),
        profile("r1", last_login="2026-09-20 00:00:00", sms=False),
    ])
    none = suppressions(spark, [])
    assert ids(PA.build_audience(act, p, none, D)) == ["r1"]
    assert ids(PA.audience_latest_first(act, p, none, D)) == []


def test_ties_go_to_smaller_phone_then_email(spark):
    p = profiles(spark, [
        profile("r1", phone="+19", email="a@x"),
        profile("r1", phone="+11", email="z@x"),
        profile("r1", phone="+11", email="b@x"),
        profile("r1", phone=None),
    ])
    row = A.latest_profile(p, D).collect()
    assert [(r.phone, r.email) for r in row] == [("+11", "b@x")]


def test_suppression_excludes_once_and_nulls_match_nothing(spark):
    p = profiles(spark, [profile("s"), profile("s"), profile("k"), profile(None)])
    sup = suppressions(spark, ["s", "s", None])
    kept = A.exclude_suppressed(p, sup).collect()
    assert sorted((r.renter_id or "") for r in kept) == ["", "k"]


def test_days_since_login_counts_calendar_days(spark):
    p = profiles(spark, [profile("r", last_login="2026-09-27 23:59:59"), profile("f", last_login="2026-10-30 01:00:00")])
    got = {r.renter_id: r.days_since_login for r in A.audience_projection(p, D).collect()}
    assert got == {"r": 31, "f": -2}


def test_backfill_day_equals_single_day(spark, sf01):
    from reachflow import jobs

    first, last = dt.date(2026, 10, 20), dt.date(2026, 10, 28)
    back = jobs.audience_backfill(spark, sf01, first, last)
    for d in (first, last):
        single = jobs.build_audience(spark, sf01, d)
        day = back.where(F.col("run_date") == F.lit(d)).drop("run_date")
        assert day.exceptAll(single).count() == 0 and single.exceptAll(day).count() == 0


def test_backfill_unfolds_dates_after_every_join_and_aggregation(spark, sf01):
    """A sort or aggregation over a row per date would need memory for every date of the range at once."""
    from reachflow import jobs

    plan = jobs.audience_backfill(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence(") < min(plan.index("Aggregate"), plan.index("Join"))


def test_backfill_follows_changes_of_count_and_profile(spark):
    """Made-up renter whose newer profile row becomes eligible within the range."""
    searches = activity(spark, [("a", "search", "2026-07-10 12:00:00")] * 3 + [("a", "search", "2026-09-03 12:00:00")] * 3)
    rows = profiles(spark, [
        profile("a", "+1", "2026-06-01 10:00:00"),
        profile("a", "+2", "2026-08-10 10:00:00"),
        profile("a", "+3", "2026-08-09 10:00:00", dnd="2026-10-01 10:00:00"),
    ])
    found = PA.audience_backfill(searches, rows, suppressions(spark, []), "2026-09-01", "2026-12-31").collect()
    got = {r.run_date.isoformat(): (r.phone, r.search_count) for r in found}
    assert len(found) == len(got) == 93
    assert (min(got), max(got)) == ("2026-09-01", "2026-12-02")
    assert [got[f"2026-{d}"] for d in ("09-03", "09-04", "09-09", "09-10", "10-08", "10-09")] == [
        ("+1", 3), ("+1", 6), ("+1", 6), ("+2", 6), ("+2", 6), ("+2", 3)
    ]
