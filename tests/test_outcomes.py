"""Attribution, audit, calibration and exclusions on rows with stated answers, made up for the tests."""

import datetime as dt

from reachflow import schemas
from reachflow.operators.contact_audit import contact_audit
from reachflow.operators.outcomes import conversion_attribution, score_calibration, suggested_thresholds
from reachflow.plans.audience import audience_exclusions, build_audience
from tests.rows import activity, profile, profiles, suppressions, ts

DAY = dt.date(2026, 10, 1)


def deliveries(spark, rows):
    """Rows of (message_id, campaign_id, renter_id, 'accepted_at')."""
    full = [(m, c, DAY, r, None, ts(t)) for m, c, r, t in rows]
    return spark.createDataFrame(full, schemas.PROVIDER_DELIVERIES)


def test_events_are_credited_to_the_last_message_once(spark):
    sent = deliveries(spark, [
        ("m1", "a", "r1", "2026-10-01 12:00:00"), ("m1", "a", "r1", "2026-10-01 12:00:00"),
        ("m3", "b", "r1", "2026-10-03 12:00:00"), ("m2", "c", "r1", "2026-10-03 12:00:00"),
        ("m4", "a", "r2", "2026-10-01 12:00:00"), ("m5", "d", "r9", "2026-10-01 12:00:00"),
    ])
    done = activity(spark, [
        ("r1", "application_start", "2026-10-01 11:59:59"),  # before any message
        ("r1", "application_start", "2026-10-01 12:00:00"),  # at the message
        ("r1", "application_start", "2026-10-03 11:59:59"),
        ("r1", "lease_signed", "2026-10-03 12:00:00"), ("r1", "lease_signed", "2026-10-03 12:00:00"),  # tie: m2
        ("r1", "application_complete", "2026-10-10 11:59:59"),
        ("r1", "application_complete", "2026-10-10 12:00:00"),  # seven days later to the second
        ("r2", "Application_start", "2026-10-02 12:00:00"), ("r2", "search", "2026-10-02 12:00:00"),
        (None, "lease_signed", "2026-10-02 12:00:00"), ("r2", "lease_signed", None), ("r3", "lease_signed", "2026-10-02 12:00:00"),
    ])
    assert {tuple(r) for r in conversion_attribution(sent, done).collect()} == {
        ("a", 2, 2, 2, 0, 0, 1), ("b", 1, 1, 0, 0, 0, 0), ("c", 1, 1, 0, 1, 2, 1), ("d", 1, 1, 0, 0, 0, 0),
    }


def test_every_breach_fires_only_where_it_should(spark):
    at = "2026-10-01 12:00:00"
    ids = ["fine", "late", "early", "undated", "no_sms", "unknown", "quiet", "one_quiet", "quiet_before"]
    sent = deliveries(spark, [(f"s-{r}", "sms", r, at) for r in ids] + [("e-no_sms", "mail", "no_sms", at), ("x", "gone", "fine", at)])
    config = spark.createDataFrame(
        [("sms", None, "sms", None, None, None, None), ("mail", None, "email", None, None, None, None)], schemas.CAMPAIGN_CONFIG
    )
    people = [profile(r) for r in ("fine", "fine", "late", "early", "undated")]
    people += [profile("no_sms", sms=None), profile("no_sms", sms=False), profile("quiet", dnd="2026-10-01 00:00:00")]
    people += [profile("one_quiet", dnd="2026-12-01 00:00:00"), profile("one_quiet"), profile("quiet_before", dnd="2026-09-30 23:59:59")]
    listed = [("late", "2026-10-01 12:00:01"), ("early", at), ("early", "2026-10-05 00:00:00"), ("undated", None)]
    rows = spark.createDataFrame([(r, None, t and ts(t)) for r, t in listed], schemas.SUPPRESSION_LIST)
    found = contact_audit(sent, config, profiles(spark, people), rows).collect()
    assert sorted((r.message_id, r.breach) for r in found) == [
        ("s-early", "suppressed"), ("s-no_sms", "no_consent"), ("s-quiet", "dnd"), ("s-undated", "suppressed"),
        ("s-unknown", "no_consent"),
    ]


def test_calibration_bands_and_outcome_windows(spark):
    rows = [
        ("r1", 0.3, "2026-10-01 06:00:00"), ("r1", 0.9, "2026-10-01 05:00:00"),  # the later score of the day counts
        ("r2", 0.29999999999999993, "2026-10-01 06:00:00"), ("r3", 1.0, "2026-10-01 06:00:00"),
        ("r4", float("nan"), "2026-10-01 06:00:00"), ("r4", 0.5, "2026-10-01 05:00:00"), ("r5", None, "2026-10-01 06:00:00"),
        ("r6", 0.0, "2026-10-25 00:00:00"), ("r6", 0.0, "2026-10-25 00:00:01"), ("r7", 0.0, "2026-10-25 00:00:00"),
    ]
    scores = spark.createDataFrame([(r, p, "v1", ts(t)) for r, p, t in rows], schemas.RENTER_SEND_SCORES)
    done = activity(spark, [
        ("r1", "application_start", "2026-10-08 06:00:00"), ("r1", "application_start", "2026-10-08 06:00:00"),
        ("r2", "application_start", "2026-10-01 06:00:00"), ("r2", "application_start", "2026-10-08 06:00:01"),
        ("r3", "application_start", "2026-10-01 06:00:01"), ("r7", "lease_signed", "2026-10-26 00:00:00"),
    ])
    found = {r.band: r for r in score_calibration(scores, done, ts("2026-11-01 00:00:00")).collect()}
    assert {b: (r.scores, r.converted) for b, r in found.items()} == {0: (1, 0), 2: (1, 0), 3: (1, 1), 9: (1, 1)}
    assert found[3].gap == 0.3 - 1


def test_thresholds_ignore_a_lucky_band(spark):
    bands = [("v1", 0, 100, 1), ("v1", 1, 2, 1), ("v1", 2, 100, 4), ("v1", 5, 100, 10), ("v2", 3, 10, 0)]
    table = spark.createDataFrame(bands, "model_version string, band int, scores bigint, converted bigint")
    found = dict(map(tuple, suggested_thresholds(table, 0.05).collect()))
    assert found == {"v1": 0.5, "v2": None}  # bands 1 and 2 pool to 5 of 102
    assert dict(map(tuple, suggested_thresholds(table, 0.04).collect()))["v1"] == 0.1


def test_exclusions_name_the_rule_that_the_best_row_failed(spark):
    people = [
        profile("two", status="active"), profile("two", phone=" "), profile("in"), profile("in", status=None), profile("in"),
        profile("consent", sms=None), profile("login", last_login=None), profile("dnd", dnd="2026-10-28 00:00:00"),
        profile("quiet"), profile("off"), profile("off_quiet"), profile("status", status="Churned"), profile(None),
    ]
    searches = activity(spark, [(r, "search", "2026-10-01 00:00:00") for r in ("in", "off", "two", "dnd") for _ in range(3)])
    tables = searches, profiles(spark, people), suppressions(spark, ["off", "off_quiet", None])
    found = {r.renter_id: r.stopped_at for r in audience_exclusions(*tables, "2026-10-28").collect()}
    assert found == {
        "two": "phone", "in": None, "consent": "consent", "login": "login", "dnd": "dnd", "quiet": "searches",
        "off": "suppressed", "off_quiet": "searches", "status": "status",
    }
    assert {r.renter_id for r in build_audience(*tables, "2026-10-28").collect()} == {"in"}
