"""Streaming jobs over a source folder: ``job(spark, source_dir, store=None)``.

Each job reads its table as a stream, processes everything available
(``availableNow``), keeps its progress in a checkpoint inside ``store`` so
a restart resumes where it stopped, and returns its result table read
back.  A later call with the same ``store`` picks up only new files.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow import schemas
from reachflow.functions.dates import utc_date
from reachflow.operators import alerts as AL
from reachflow.operators import breaker as BR
from reachflow.operators import delivery as DL
from reachflow.session import list_dirs, new_store, use_utc
from reachflow.sources import ingest as IG
from reachflow.sources.tables import read_source
from reachflow.streaming import incremental as INC
from reachflow.streaming.sources import stream_table

DAY = "_day"
WINDOW_DAY = "_wday"
MINUTES_A_DAY = 24 * 60


def ingest_activity_stream(
    spark: SparkSession, source_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream renter activity into the event-date table and the quarantine.

    Both outputs are file sinks, which commit each micro-batch exactly once
    through their own metadata logs; late rows are never dropped because no
    watermark is involved.  Rows are gathered by day before they are written, so
    the number of files grows with the days, not with days times tasks.
    """
    use_utc(spark)
    store = store or new_store(spark, "activity-stream")
    source = stream_table(spark, source_dir, "renter_activity", max_files_per_trigger)
    salt = F.pmod(F.xxhash64("renter_id", "event_timestamp"), F.lit(INC.FILES_PER_PARTITION))
    events = (
        IG.usable(source)
        .repartition("event_date", salt)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", f"{store}/events")
        .option("checkpointLocation", f"{store}/_checkpoints/events")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        IG.quarantined(source)
        .writeStream.format("parquet")
        .option("path", f"{store}/quarantine")
        .option("checkpointLocation", f"{store}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    for q in (events, quarantine):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return IG.read_events(spark, f"{store}/events")


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return IG.read_quarantine(spark, f"{store}/quarantine")


METRICS = T.StructType(
    [T.StructField(c, T.StringType() if c in ("campaign_id", "dag_run_id") else (T.DateType() if c == "run_date" else T.LongType()), True)
     for c in DL.METRIC_COLUMNS]
)


def delivery_metrics_stream(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Per-run delivery metrics kept current while the attempt log streams in.

    Each micro-batch recomputes the metrics of the (campaign, run date)
    partitions it touched from all calls stored for them, so repeated
    calls count once even when they arrive apart.
    """
    use_utc(spark)
    store = store or new_store(spark, "delivery-metrics-stream")
    raw, result = f"{store}/calls", f"{store}/metrics"
    # Partitions are run dates: a micro-batch rebuilds the metrics of every
    # run on the dates it touched, from all calls stored for those dates.
    parts = [T.StructField("run_date", T.DateType())]
    call_schema = T.StructType([f for f in schemas.ATTEMPT_LOG.fields if f.name != "run_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            INC.store_batch(batch, batch_id, raw, ["run_date"])
            dates = [r["run_date"] for r in batch.select("run_date").distinct().collect()]
            calls = INC.read_raw(batch.sparkSession, raw, call_schema, parts).where(F.col("run_date").isin(dates))
            metrics = DL.delivery_metrics(calls.select(*[f.name for f in schemas.ATTEMPT_LOG.fields]))
            INC.overwrite_partitions(metrics, result, ["run_date"])
        finally:
            batch.unpersist()

    INC.run_to_end(stream_table(spark, source_dir, "attempt_log"), handle, f"{store}/_checkpoint")
    return INC.read_result(spark, result, METRICS).select(*DL.METRIC_COLUMNS)


def _window_alert_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    ts_col: str,
    rules: DataFrame,
    compute,
    out_schema: str,
    store: str,
) -> DataFrame:
    """Shared driver for minute-window alerts over a day-partitioned store.

    Rows of day ``e`` affect windows that start on ``e`` or as many days before
    it as the longest window of ``rules`` reaches back; those result days are
    rebuilt from the stored rows of the days around them.  Days that still have alerts are
    replaced in one dynamic-overwrite job; a stored day whose alerts a late
    row cancelled is replaced by an empty folder, so stale alerts vanish.
    """
    raw, result = f"{store}/rows", f"{store}/alerts"
    schema = schemas.SOURCES[table]
    day_part = [T.StructField(DAY, T.DateType())]
    longest = rules.agg(F.max("window_minutes")).first()[0] or 0
    reach = [dt.timedelta(days=k) for k in range(-(-longest // MINUTES_A_DAY) + 1)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(ts_col).isNotNull()).withColumn(DAY, utc_date(ts_col)).persist()
        try:
            if rows.isEmpty():
                return
            INC.store_batch(rows, batch_id, raw, [DAY])
            days = sorted(r[DAY] for r in rows.select(DAY).distinct().collect())
            result_days = sorted({e - k for e in days for k in reach})
            need = sorted({d + k for d in result_days for k in reach})
            stored = INC.read_raw(rows.sparkSession, raw, schema, day_part).where(
                F.col(DAY).isin(need)
            ).drop(DAY)
            alerts = compute(stored).withColumn(WINDOW_DAY, utc_date("window_start")).where(
                F.col(WINDOW_DAY).isin(result_days)
            ).persist()
            try:
                with_alerts = {r[WINDOW_DAY] for r in alerts.select(WINDOW_DAY).distinct().collect()}
                if with_alerts:
                    INC.overwrite_partitions(alerts, result, [WINDOW_DAY])
                stored_days = {
                    name.split("=", 1)[1]
                    for name in list_dirs(rows.sparkSession, result)
                    if name.startswith(f"{WINDOW_DAY}=")
                }
                empty = alerts.limit(0).drop(WINDOW_DAY)
                for d in result_days:
                    if d not in with_alerts and d.isoformat() in stored_days:
                        empty.write.mode("overwrite").parquet(f"{result}/{WINDOW_DAY}={d.isoformat()}")
            finally:
                alerts.unpersist()
        finally:
            rows.unpersist()

    INC.run_to_end(stream_table(spark, source_dir, table), handle, f"{store}/_checkpoint")
    full = T._parse_datatype_string(out_schema)
    with_day = T.StructType(full.fields + [T.StructField(WINDOW_DAY, T.DateType())])
    return INC.read_result(spark, result, with_day).drop(WINDOW_DAY)


def rolling_error_rates_stream(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Streaming provider alerts: 5xx over 5% in 10 minutes, 429s over 15% in 5."""
    use_utc(spark)
    rules = read_source(spark, source_dir, "alert_rules")
    return _window_alert_stream(
        spark, source_dir, "attempt_log", "event_ts", rules,
        lambda rows: AL.rolling_error_rates(DL.distinct_calls(rows), rules),
        AL.ROLLING_SCHEMA, store or new_store(spark, "rolling-error-rates"),
    )


def sustained_threshold_stream(
    spark: SparkSession, source_dir: str, store: str | None = None, min_readings: int = 3
) -> DataFrame:
    """Streaming host alerts: a gauge beyond its limit for a whole window."""
    use_utc(spark)
    rules = read_source(spark, source_dir, "alert_rules")
    return _window_alert_stream(
        spark, source_dir, "host_gauges", "ts", rules,
        lambda rows: AL.sustained_threshold(rows.dropDuplicates(["host", "metric", "ts"]), rules, min_readings),
        AL.SUSTAINED_SCHEMA, store or new_store(spark, "sustained-threshold"),
    )


RUN_GROUP = "_runs"
RUN_GROUPS = 64
MESSAGE_SCHEMA = "campaign_id string, dag_run_id string, trip_batch_id bigint, kind string, message string"


def live_failure_streaks(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    failures: int = 3,
    cooldown_seconds: float = 60,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Circuit breakers of all runs, kept current while the attempt log streams in.

    Runs are dealt into groups by their hash.  A micro-batch stores its calls,
    then replays the breakers of the groups that it touched, so late calls
    count and a restart in mid-streak trips at the same batch.  Each opening
    seen for the first time leaves a notification (:func:`breaker_notifications`).
    """
    use_utc(spark)
    store = store or new_store(spark, "live-failure-streaks")
    raw, result, messages = f"{store}/calls", f"{store}/openings", f"{store}/notifications"
    group = T.StructField(RUN_GROUP, T.IntegerType())
    group_of_run = F.pmod(F.xxhash64(*DL.RUN_KEY), F.lit(RUN_GROUPS)).cast("int")
    opening_schema = T.StructType([*T._parse_datatype_string(BR.OPENING_SCHEMA).fields, group])

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.withColumn(RUN_GROUP, group_of_run).persist()
        try:
            touched = batch.select(RUN_GROUP).distinct().collect()
            if not touched:
                return
            INC.store_batch(batch, batch_id, raw, [RUN_GROUP])
        finally:
            batch.unpersist()
        calls = INC.read_raw(session, raw, schemas.ATTEMPT_LOG, [group])
        calls = calls.where(F.col(RUN_GROUP).isin([r[0] for r in touched]))
        openings = BR.breaker_openings(calls, failures, cooldown_seconds).withColumn(RUN_GROUP, group_of_run).persist()
        try:
            told = INC.read_result(session, messages, _with_batch(MESSAGE_SCHEMA)).where(F.col(INC.BATCH_COL) != batch_id)
            key = [*DL.RUN_KEY, "trip_batch_id"]
            news = BR.opening_messages(openings).alias("new").join(
                told.alias("old"),
                functools.reduce(operator.and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key)),
                "left_anti",
            )
            INC.overwrite_partitions(news.withColumn(INC.BATCH_COL, F.lit(batch_id)), messages, [INC.BATCH_COL], files=1)
            # An empty row for each group replaces openings that late calls have cancelled.
            blank = session.createDataFrame(touched, T.StructType([group]))
            INC.overwrite_partitions(
                openings.unionByName(blank, allowMissingColumns=True), result, [RUN_GROUP], files=1
            )
        finally:
            openings.unpersist()

    INC.run_to_end(stream_table(spark, source_dir, "attempt_log", max_files_per_trigger), handle, f"{store}/_checkpoint")
    return INC.read_result(spark, result, opening_schema).where(F.col("trip_batch_id").isNotNull()).drop(RUN_GROUP)


def _with_batch(schema: str) -> T.StructType:
    return T.StructType([*T._parse_datatype_string(schema).fields, T.StructField(INC.BATCH_COL, T.LongType())])


def breaker_notifications(spark: SparkSession, store: str) -> DataFrame:
    """Notifications that :func:`live_failure_streaks` left in ``store``."""
    return INC.read_result(spark, f"{store}/notifications", _with_batch(MESSAGE_SCHEMA)).drop(INC.BATCH_COL)
