"""Declared schemas of the source tables and of the stores the jobs write.

Sources declare no keys or NOT NULL constraints, so every field is
nullable.  Timestamps are UTC instants (``TimestampType``).
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, TS, D, B, L, I, DB = (
    T.StringType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
)

RENTER_ACTIVITY = _schema(
    ("renter_id", S),
    ("event_type", S),
    ("event_timestamp", TS),
    ("property_id", S),
    ("channel", S),
    ("utm_source", S),
)

RENTER_PROFILES = _schema(
    ("renter_id", S),
    ("email", S),
    ("phone", S),
    ("last_login", TS),
    ("subscription_status", S),
    ("sms_consent", B),
    ("email_consent", B),
    ("dnd_until", TS),
    ("created_at", TS),
)

SUPPRESSION_LIST = _schema(
    ("renter_id", S),
    ("suppression_reason", S),
    ("suppressed_at", TS),
)

RENTER_SEND_SCORES = _schema(
    ("renter_id", S),
    ("predicted_conversion_probability", DB),
    ("model_version", S),
    ("scored_at", TS),
)

CAMPAIGN_CONFIG = _schema(
    ("campaign_id", S),
    ("campaign_name", S),
    ("channel", S),
    ("model_version", S),
    ("score_threshold", DB),
    ("on_missing", S),
    ("created_at", TS),
)

RUN_REPORT = _schema(
    ("campaign_id", S),
    ("run_date", D),
    ("audience_count", L),
    ("total_sent", L),
    ("total_failed", L),
    ("total_skipped", L),
    ("elapsed_seconds", DB),
    ("dag_run_id", S),
    ("status", S),
)

STAGE_RUNS = _schema(
    ("campaign_id", S),
    ("run_date", D),
    ("dag_run_id", S),
    ("stage", S),
    ("try_number", I),
    ("started_at", TS),
    ("ended_at", TS),
    ("state", S),
)

ATTEMPT_LOG = _schema(
    ("campaign_id", S),
    ("run_date", D),
    ("dag_run_id", S),
    ("batch_id", L),
    ("attempt", I),
    ("batch_size", I),
    ("status_code", I),
    ("retry_after", S),
    ("error", S),
    ("latency_ms", DB),
    ("event_ts", TS),
)

SENT_LEDGER = _schema(
    ("campaign_id", S),
    ("run_date", D),
    ("renter_id", S),
)

PROVIDER_DELIVERIES = _schema(
    ("message_id", S),
    ("campaign_id", S),
    ("run_date", D),
    ("renter_id", S),
    ("delivery_status", S),
    ("accepted_at", TS),
)

HOST_GAUGES = _schema(
    ("host", S),
    ("metric", S),
    ("ts", TS),
    ("reading", DB),
)

ALERT_RULES = _schema(
    ("rule_id", S),
    ("metric", S),
    ("comparison", S),
    ("threshold", DB),
    ("window_minutes", I),
    ("severity", S),
)

SOURCES: dict[str, T.StructType] = {
    "renter_activity": RENTER_ACTIVITY,
    "renter_profiles": RENTER_PROFILES,
    "suppression_list": SUPPRESSION_LIST,
    "renter_send_scores": RENTER_SEND_SCORES,
    "campaign_config": CAMPAIGN_CONFIG,
    "run_report": RUN_REPORT,
    "stage_runs": STAGE_RUNS,
    "attempt_log": ATTEMPT_LOG,
    "sent_ledger": SENT_LEDGER,
    "provider_deliveries": PROVIDER_DELIVERIES,
    "host_gauges": HOST_GAUGES,
    "alert_rules": ALERT_RULES,
}

AUDIENCE = _schema(
    ("renter_id", S),
    ("email", S),
    ("phone", S),
    ("last_login", TS),
    ("search_count", L),
    ("days_since_login", L),
)

AUDIENCE_COLUMNS = [f.name for f in AUDIENCE.fields]

SNAPSHOT = T.StructType(
    AUDIENCE.fields
    + [T.StructField("campaign_id", S, True), T.StructField("run_date", D, True)]
)

BATCHES = _schema(
    ("renter_id", S),
    ("phone", S),
    ("batch_id", L),
    ("batch_size", I),
    ("idempotency_key", S),
)
