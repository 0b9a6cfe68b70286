"""Jobs over a folder of source tables: ``job(spark, source_dir, **params)``.

Each job reads the parquet tables it needs from ``source_dir`` with their
declared schemas and returns a lazy DataFrame.  Jobs that store results
(snapshots, ledgers, reports, stream outputs) take a ``store`` folder; when
it is omitted they use a fresh folder under the cluster's shared
checkpoint directory.  Defaults: run date 2026-10-28, model v1,
threshold 0.3, backfill range 2026-09-01 to 2026-10-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions.dates import as_date, date_range, midnight
from reachflow.operators import alerts as AL
from reachflow.operators import audience as A
from reachflow.operators import batching as BT
from reachflow.operators import contact_audit as CA
from reachflow.operators import delivery as DL
from reachflow.operators import outcomes as OC
from reachflow.operators import overlap as OV
from reachflow.operators import reconcile as RC
from reachflow.operators import runs as R
from reachflow.operators import scoring as S
from reachflow.plans import audience as PA
from reachflow.plans import conversion_model as CM
from reachflow.session import materialize, new_store, path_exists, use_utc
from reachflow.sources import ingest as IG
from reachflow.sources import ledger as LG
from reachflow.sources import report as RP
from reachflow.sources import snapshot as SN
from reachflow.sources.tables import read_activity, read_source, scan_sources as scan

RUN_DATE = dt.date(2026, 10, 28)
BACKFILL_FROM = dt.date(2026, 9, 1)
BACKFILL_TO = dt.date(2026, 10, 31)
SCORING_DATE = dt.date(2026, 10, 25)
OUTCOMES_UNTIL = dt.date(2026, 11, 1)
MODEL = "v1"
THRESHOLD = 0.3
CAMPAIGN = "reactivation_sms"


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, name)


def audience_tables(spark: SparkSession, source_dir: str):
    return (
        read_activity(spark, source_dir),
        _t(spark, source_dir, "renter_profiles"),
        _t(spark, source_dir, "suppression_list"),
    )


def first_ledger_campaign(spark: SparkSession, source_dir: str) -> str:
    """The smallest campaign id in the sent ledger (one value)."""
    row = _t(spark, source_dir, "sent_ledger").agg(F.min("campaign_id").alias("c")).first()
    return row["c"] if row and row["c"] is not None else CAMPAIGN


# -- sources ----------------------------------------------------------------


def ingest_activity(
    spark: SparkSession, source_dir: str, store: str | None = None, load_id: str = "initial"
) -> DataFrame:
    """Load activity into an event-date table plus quarantine; returns the table.

    Later deliveries need a ``load_id`` of their own; repeating one replaces its rows.
    """
    store = store or new_store(spark, "activity")
    IG.ingest_activity(_t(spark, source_dir, "renter_activity"), f"{store}/events", f"{store}/quarantine", load_id)
    return IG.read_events(spark, f"{store}/events")


def scan_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan(*audience_tables(spark, source_dir))


# -- audience ---------------------------------------------------------------


def build_audience(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return PA.build_audience(*audience_tables(spark, source_dir), run_date)


def store_build_audience(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, campaign_id: str = CAMPAIGN, store: str | None = None
) -> DataFrame:
    """The flagship audience, stored as the campaign's snapshot and logged with its size.

    Returns the six audience columns read back from the snapshot.
    """
    store = store or new_store(spark, "snapshots")
    stored, _ = SN.store_audience(spark, build_audience(spark, source_dir, run_date), store, campaign_id, run_date, False)
    return stored.select(*schemas.AUDIENCE_COLUMNS)


def store_scored_audience(
    spark: SparkSession,
    source_dir: str,
    run_date=RUN_DATE,
    model_version=MODEL,
    threshold=THRESHOLD,
    campaign_id: str = CAMPAIGN,
    store: str | None = None,
) -> DataFrame:
    """The score-narrowed audience, stored as the snapshot and logged as score-filtered."""
    store = store or new_store(spark, "snapshots")
    audience = scored_audience(spark, source_dir, run_date, model_version, threshold)
    stored, _ = SN.store_audience(spark, audience, store, campaign_id, run_date, True)
    return stored.select(*schemas.AUDIENCE_COLUMNS)


def audience_latest_first(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return PA.audience_latest_first(*audience_tables(spark, source_dir), run_date)


def scored_audience(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_version=MODEL, threshold=THRESHOLD
) -> DataFrame:
    audience = build_audience(spark, source_dir, run_date)
    scores = _t(spark, source_dir, "renter_send_scores")
    return PA.scored_audience(audience, scores, run_date, model_version, threshold)


def audience_backfill(
    spark: SparkSession, source_dir: str, first=BACKFILL_FROM, last=BACKFILL_TO
) -> DataFrame:
    return PA.audience_backfill(*audience_tables(spark, source_dir), first, last)


def store_audience_backfill(
    spark: SparkSession,
    source_dir: str,
    first=BACKFILL_FROM,
    last=BACKFILL_TO,
    campaign_id: str = CAMPAIGN,
    store: str | None = None,
) -> DataFrame:
    """Backfill and store one snapshot per run date; returns the stored rows."""
    store = store or new_store(spark, "snapshots")
    rows = audience_backfill(spark, source_dir, first, last)
    SN.write_snapshots(spark, rows, store, campaign_id, date_range(first, last))
    stored = SN.read_snapshots(spark, store).where(
        (F.col("campaign_id") == F.lit(campaign_id))
        & F.col("run_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    )
    return stored.select("run_date", "renter_id", "email", "phone", "last_login", "search_count", "days_since_login")


def write_snapshot(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, campaign_id: str = CAMPAIGN, store: str | None = None
) -> DataFrame:
    """Store the day's audience as the campaign's snapshot; returns it read back."""
    store = store or new_store(spark, "snapshots")
    SN.write_snapshot(build_audience(spark, source_dir, run_date), store, campaign_id, run_date)
    return SN.read_snapshot(spark, store, campaign_id, run_date)


def audience_exclusions(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, report: str | None = None
) -> DataFrame:
    """Why each renter is not in the day's audience.

    Stores how many renters each rule stopped in the new folder ``report``.
    """
    rows = materialize(PA.audience_exclusions(*audience_tables(spark, source_dir), run_date))
    counts = rows.groupBy("stopped_at").agg(F.count("*").alias("renters"))
    counts.write.parquet(report or new_store(spark, "audience-exclusions"))
    return rows


def audience_size(spark: SparkSession, source_dir: str, first=BACKFILL_FROM, last=BACKFILL_TO) -> DataFrame:
    return PA.audience_size(spark, audience_backfill(spark, source_dir, first, last), first, last)


def segment_targeting(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    audience = materialize(build_audience(spark, source_dir, run_date))
    return PA.segment_targeting(
        audience,
        _t(spark, source_dir, "renter_send_scores"),
        _t(spark, source_dir, "campaign_config"),
        run_date,
    )


def daily_campaign_plan(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return PA.daily_campaign_plan(
        materialize(build_audience(spark, source_dir, run_date)),
        _t(spark, source_dir, "renter_send_scores"),
        _t(spark, source_dir, "campaign_config"),
        _t(spark, source_dir, "run_report"),
        run_date,
    )


def plan_messages(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Notification rows for the day's plan: scores late, size anomaly, empty audience."""
    return R.plan_messages(daily_campaign_plan(spark, source_dir, run_date), run_date)


def activity_window(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return A.activity_window(_t(spark, source_dir, "renter_activity"), run_date)


def activity_counts(spark: SparkSession, source_dir: str, run_date=RUN_DATE, min_searches=3) -> DataFrame:
    return A.activity_counts(_t(spark, source_dir, "renter_activity"), run_date, min_searches)


def status_filter(spark: SparkSession, source_dir: str, status: str = A.CHURNED) -> DataFrame:
    return A.status_filter(_t(spark, source_dir, "renter_profiles"), status)


def consent_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.consent_filter(_t(spark, source_dir, "renter_profiles"))


def contactable_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.contactable_filter(_t(spark, source_dir, "renter_profiles"))


def inactivity_filter(spark: SparkSession, source_dir: str, run_date=RUN_DATE, days=30) -> DataFrame:
    return A.inactivity_filter(_t(spark, source_dir, "renter_profiles"), run_date, days)


def dnd_filter(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return A.dnd_filter(_t(spark, source_dir, "renter_profiles"), run_date)


def latest_profile(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return A.latest_profile(_t(spark, source_dir, "renter_profiles"), run_date)


def join_activity(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    activity, profiles, _ = audience_tables(spark, source_dir)
    return A.join_activity(A.latest_profile(profiles, run_date), A.activity_counts(activity, run_date))


def exclude_suppressed(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.exclude_suppressed(
        _t(spark, source_dir, "renter_profiles"), _t(spark, source_dir, "suppression_list")
    )


def audience_projection(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return A.audience_projection(_t(spark, source_dir, "renter_profiles"), run_date)


def run_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.run_windows(_t(spark, source_dir, "run_report"))


# -- scoring ----------------------------------------------------------------


def scores_for_day(spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_version=MODEL) -> DataFrame:
    return S.scores_for_day(_t(spark, source_dir, "renter_send_scores"), run_date, model_version)


def latest_score(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return S.latest_score(_t(spark, source_dir, "renter_send_scores"), run_date)


def score_threshold(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_version=MODEL, threshold=THRESHOLD
) -> DataFrame:
    return S.passing_scores(_t(spark, source_dir, "renter_send_scores"), run_date, model_version, threshold)


def join_scores(
    spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_version=MODEL, threshold=THRESHOLD
) -> DataFrame:
    passing = score_threshold(spark, source_dir, run_date, model_version, threshold)
    return S.join_scores(build_audience(spark, source_dir, run_date), passing)


def score_freshness(spark: SparkSession, source_dir: str, run_date=RUN_DATE, min_rows=1) -> DataFrame:
    return S.score_freshness(
        _t(spark, source_dir, "campaign_config"), _t(spark, source_dir, "renter_send_scores"), run_date, min_rows
    )


def score_fallback(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    config = _t(spark, source_dir, "campaign_config")
    return S.score_fallback(config, score_freshness(spark, source_dir, run_date))


def score_funnel(spark: SparkSession, source_dir: str, run_date=RUN_DATE, model_version=MODEL) -> DataFrame:
    latest = S.latest_score(_t(spark, source_dir, "renter_send_scores"), run_date, model_version)
    return S.score_funnel(build_audience(spark, source_dir, run_date), latest)


def score_distribution(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return S.score_distribution(latest_score(spark, source_dir, run_date))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.approx_score_quantiles(_t(spark, source_dir, "renter_send_scores"))


def score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.score_drift(_t(spark, source_dir, "renter_send_scores"))


def holdout_split(spark: SparkSession, source_dir: str, run_date=RUN_DATE, share=0.1) -> DataFrame:
    config = _t(spark, source_dir, "campaign_config")
    return BT.holdout_split(build_audience(spark, source_dir, run_date), PA.campaign_ids(config), share)


def holdout_lift(spark: SparkSession, source_dir: str, run_date=RUN_DATE, share=0.1, days=7) -> DataFrame:
    """Application starts within ``days`` of the run, messaged against held out, in each campaign's own audience."""
    split = segment_targeting(spark, source_dir, run_date).withColumn("holdout", BT.holdout_flag(share))
    deliveries, activity = _t(spark, source_dir, "provider_deliveries"), _t(spark, source_dir, "renter_activity")
    return BT.holdout_lift(split, deliveries, activity, run_date, days)


def conversion_scores(
    spark: SparkSession, source_dir: str, run_date=SCORING_DATE, model_version="v4", store: str | None = None
) -> DataFrame:
    """Each renter's probability to start an application within a week, from a model learned on earlier weeks."""
    activity, profiles, _ = audience_tables(spark, source_dir)
    return CM.conversion_scores(
        spark, activity, profiles, run_date, model_version, store or new_store(spark, "conversion-model")
    )


def score_calibration(spark: SparkSession, source_dir: str, cutoff=OUTCOMES_UNTIL) -> DataFrame:
    """Predicted against actual conversions, of scores whose outcome is known at midnight of ``cutoff``."""
    scores, activity = _t(spark, source_dir, "renter_send_scores"), _t(spark, source_dir, "renter_activity")
    return OC.score_calibration(scores, activity, midnight(cutoff))


def suggested_thresholds(spark: SparkSession, source_dir: str, share=0.05, cutoff=OUTCOMES_UNTIL) -> DataFrame:
    """Per model, the lowest score from which at least ``share`` of the renters convert."""
    return OC.suggested_thresholds(score_calibration(spark, source_dir, cutoff), share)


# -- run history ------------------------------------------------------------


def historical_average(spark: SparkSession, source_dir: str, window_days=14, prior_only=False) -> DataFrame:
    return R.historical_average(_t(spark, source_dir, "run_report"), window_days, prior_only)


def audience_gate(spark: SparkSession, source_dir: str, factor=2.0) -> DataFrame:
    return R.audience_gate(_t(spark, source_dir, "run_report"), factor=factor)


def duplicate_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.duplicate_runs(_t(spark, source_dir, "run_report"))


def completion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.completion_rates(_t(spark, source_dir, "run_report"))


def run_durations(spark: SparkSession, source_dir: str, deadline_hours=3.0) -> DataFrame:
    return R.run_durations(_t(spark, source_dir, "stage_runs"), deadline_hours)


def audience_baseline(spark: SparkSession, source_dir: str, window_days=14) -> DataFrame:
    return R.audience_baseline(_t(spark, source_dir, "run_report"), window_days)


def weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.weekly_trend(_t(spark, source_dir, "run_report"))


def run_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.run_summaries(_t(spark, source_dir, "run_report"))


def run_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return AL.run_alerts(
        _t(spark, source_dir, "run_report"),
        _t(spark, source_dir, "stage_runs"),
        _t(spark, source_dir, "attempt_log"),
        _t(spark, source_dir, "alert_rules"),
    )


def retry_spikes(spark: SparkSession, source_dir: str, window_days=14, factor=2.0) -> DataFrame:
    """Runs with far more retried provider calls than their campaign's usual."""
    return AL.retry_spikes(_attempts(spark, source_dir), window_days, factor)


def skip_spikes(spark: SparkSession, source_dir: str, window_days=14, factor=2.0) -> DataFrame:
    """Runs that skipped unusually many recipients messaged before."""
    return AL.skip_spikes(_t(spark, source_dir, "run_report"), window_days, factor)


def audience_shift(spark: SparkSession, source_dir: str, notices: str | None = None) -> DataFrame:
    """Drift of each campaign's audience size; stores a notification per shift in the new folder ``notices``."""
    rows = materialize(R.audience_shift(_t(spark, source_dir, "run_report")))
    R.shift_messages(rows).write.parquet(notices or new_store(spark, "shift-notices"))
    return rows


def append_report(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Append the report table's rows as run results to a report store."""
    store = store or new_store(spark, "report")
    RP.append_report(_t(spark, source_dir, "run_report"), store)
    return RP.read_report(spark, store)


# -- delivery log -----------------------------------------------------------


def _attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "attempt_log")


def classify_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.classify_responses(_attempts(spark, source_dir))


def retry_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.retry_plan(_attempts(spark, source_dir))


def delivery_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.delivery_events(_attempts(spark, source_dir))


def batch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.batch_outcomes(_attempts(spark, source_dir))


def send_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.send_totals(batch_outcomes(spark, source_dir))


def failure_streaks(spark: SparkSession, source_dir: str, threshold=3) -> DataFrame:
    return DL.failure_streaks(batch_outcomes(spark, source_dir), threshold)


def breaker_messages(spark: SparkSession, source_dir: str, threshold=3) -> DataFrame:
    """Notification rows for runs whose batches failed ``threshold`` times in a row."""
    return R.breaker_messages(failure_streaks(spark, source_dir, threshold))


def rolling_failure_rate(spark: SparkSession, source_dir: str, window=20, rate=0.5) -> DataFrame:
    return DL.rolling_failure_rate(batch_outcomes(spark, source_dir), window, rate)


def delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.delivery_metrics(_attempts(spark, source_dir))


def latency_histogram(spark: SparkSession, source_dir: str, width_ms=100.0) -> DataFrame:
    return DL.latency_histogram(_attempts(spark, source_dir), width_ms)


def rolling_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch form of the provider error alert over the whole attempt log."""
    return AL.rolling_error_rates(
        DL.distinct_calls(_attempts(spark, source_dir)), _t(spark, source_dir, "alert_rules")
    )


def sustained_threshold(spark: SparkSession, source_dir: str, min_readings=3) -> DataFrame:
    """Batch form of the host gauge alert over the whole gauge table."""
    gauges = _t(spark, source_dir, "host_gauges").dropDuplicates(["host", "metric", "ts"])
    return AL.sustained_threshold(gauges, _t(spark, source_dir, "alert_rules"), min_readings)


def alert_incidents(spark: SparkSession, source_dir: str, notices: str | None = None) -> DataFrame:
    """Provider and host alerts merged into incidents; stores a notification per incident in the new folder ``notices``."""
    rows = materialize(
        AL.alert_incidents(
            rolling_error_rates(spark, source_dir), sustained_threshold(spark, source_dir), _t(spark, source_dir, "alert_rules")
        )
    )
    AL.incident_messages(rows).write.parquet(notices or new_store(spark, "incident-notices"))
    return rows


# -- ledger -----------------------------------------------------------------


def _reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.reconcile_deliveries(
        _t(spark, source_dir, "sent_ledger"), _t(spark, source_dir, "provider_deliveries")
    )


def reconcile_deliveries(
    spark: SparkSession, source_dir: str, threshold=0.01, flags: str | None = None
) -> DataFrame:
    """State of every send key.

    Stores the share of unmatched keys of each campaign and run date, flagged
    above ``threshold``, in the new folder ``flags``.
    """
    rows = materialize(_reconciled(spark, source_dir))
    RC.reconcile_flags(rows, threshold).write.parquet(flags or new_store(spark, "reconcile-flags"))
    return rows


def reconcile_flags(spark: SparkSession, source_dir: str, threshold=0.01) -> DataFrame:
    return RC.reconcile_flags(_reconciled(spark, source_dir), threshold)


def conversion_attribution(spark: SparkSession, source_dir: str, days=7) -> DataFrame:
    """Applications and leases that each campaign's messages brought in within ``days``."""
    return OC.conversion_attribution(
        _t(spark, source_dir, "provider_deliveries"), _t(spark, source_dir, "renter_activity"), days
    )


def contact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that went to renters who had not agreed to them."""
    names = ("provider_deliveries", "campaign_config", "renter_profiles", "suppression_list")
    return CA.contact_audit(*(_t(spark, source_dir, name) for name in names))


def cross_run_double_sends(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.cross_run_double_sends(_t(spark, source_dir, "provider_deliveries"))


def rerun_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.rerun_guard(_t(spark, source_dir, "run_report"), _t(spark, source_dir, "sent_ledger"))


def approx_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.approx_reach(_t(spark, source_dir, "provider_deliveries"))


def audience_overlap(
    spark: SparkSession, source_dir: str, first="2026-10-25", last="2026-10-31", store: str | None = None
) -> DataFrame:
    """Renters that each two campaigns both messaged between two run dates, estimated from daily sketches.

    A ``store`` that holds sketches already is read as it is; otherwise every run date is sketched first.
    """
    store = store or new_store(spark, "renter-sketches")
    if not path_exists(spark, store):
        OV.store_sketches(_t(spark, source_dir, "provider_deliveries"), store)
    return OV.audience_overlap(OV.read_sketches(spark, store, first, last))


def reach_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.reach_by_channel(_t(spark, source_dir, "provider_deliveries"), _t(spark, source_dir, "campaign_config"))


def union_sent_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return RC.union_sent_ids(_t(spark, source_dir, "sent_ledger"), _t(spark, source_dir, "provider_deliveries"))


def idempotency_keys(spark: SparkSession, source_dir: str, scope: str = "run_date") -> DataFrame:
    return BT.idempotency_keys(_t(spark, source_dir, "sent_ledger"), scope)


def seed_ledger(spark: SparkSession, source_dir: str, store: str | None = None) -> str:
    """Copy the sent ledger table into a ledger store, unless it holds rows already; returns the store."""
    store = store or new_store(spark, "ledger")
    if not path_exists(spark, store):
        LG.write_ledger_rows(_t(spark, source_dir, "sent_ledger"), store)
    return store


def read_ledger(
    spark: SparkSession, source_dir: str, campaign_id: str | None = None, run_date=RUN_DATE, scope="run_date"
) -> DataFrame:
    campaign_id = campaign_id or first_ledger_campaign(spark, source_dir)
    rows = _t(spark, source_dir, "sent_ledger")
    return LG.ledger_scope(rows, campaign_id, run_date, scope).select("renter_id").where(
        F.col("renter_id").isNotNull()
    ).distinct()


def append_ledger(
    spark: SparkSession, source_dir: str, campaign_id: str | None = None, run_date=RUN_DATE, store: str | None = None
) -> DataFrame:
    """Seed a ledger store from the table, append the day's audience, read back."""
    campaign_id = campaign_id or first_ledger_campaign(spark, source_dir)
    store = seed_ledger(spark, source_dir, store)
    LG.append_ledger(spark, store, campaign_id, run_date, build_audience(spark, source_dir, run_date))
    return LG.read_ledger_rows(spark, store)


def export_ledger_json(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the ledger as per-date JSON files and return them as rows."""
    folder = folder or new_store(spark, "ledger-json")
    LG.export_ledger_json(spark, _t(spark, source_dir, "sent_ledger"), folder)
    return LG.read_ledger_json_files(spark, folder)


def exclude_already_sent(
    spark: SparkSession, source_dir: str, campaign_id: str | None = None, run_date=RUN_DATE, scope="run_date"
) -> DataFrame:
    campaign_id = campaign_id or first_ledger_campaign(spark, source_dir)
    recorded = read_ledger(spark, source_dir, campaign_id, run_date, scope)
    return BT.exclude_already_sent(build_audience(spark, source_dir, run_date), recorded)


def assign_batches(
    spark: SparkSession, source_dir: str, campaign_id: str | None = None, run_date=RUN_DATE, batch_size=100
) -> DataFrame:
    pending = exclude_already_sent(spark, source_dir, campaign_id, run_date).where(
        F.col("state") == F.lit(BT.PENDING)
    )
    return BT.assign_batches(pending, batch_size)


def store_assign_batches(
    spark: SparkSession,
    source_dir: str,
    campaign_id: str | None = None,
    run_date=RUN_DATE,
    batch_size=100,
    store: str | None = None,
) -> DataFrame:
    """Number the pending recipients into batches and store the batch table.

    The table is written before anything could be sent, with an
    idempotency key per recipient, and returned read back.
    """
    from reachflow.plans import send as SEND

    campaign_id = campaign_id or first_ledger_campaign(spark, source_dir)
    store = store or new_store(spark, "batches")
    pending = exclude_already_sent(spark, source_dir, campaign_id, run_date).where(
        F.col("state") == F.lit(BT.PENDING)
    )
    table = SEND.build_batch_table(pending, campaign_id, run_date, "planned", batch_size)
    stored = SEND.store_batch_table(spark, table, store)
    return stored.select("renter_id", "phone", "batch_id", "batch_size")
