"""Alert rules: per-run checks and time-windowed provider and host alerts.

Rules are data (the ``alert_rules`` table): a metric, a comparison, a
threshold, a window length for windowed rules, and a severity from P1
(highest) to P3.  The windowed operators work on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.operators import delivery as DL
from reachflow.operators import runs as R

PROVIDER_METRICS = ("error_5xx_rate", "rate_limited_rate")
GAUGE_METRICS = ("cpu_pct", "mem_usable_pct", "disk_pct", "io_wait_ms")
RUN_METRICS = ("audience_ratio", "completion_rate", "run_hours", "retry_ratio", "run_failed")


def holds(value: Column, comparison: Column, threshold: Column) -> Column:
    """Whether ``value <comparison> threshold``; unknown comparisons never hold."""
    return (
        F.when(comparison == ">", value > threshold)
        .when(comparison == ">=", value >= threshold)
        .when(comparison == "<", value < threshold)
        .when(comparison == "<=", value <= threshold)
        .when(comparison == "=", value == threshold)
        .otherwise(F.lit(False))
    )


def per_run_metrics(
    report: DataFrame, stage_runs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Report rows with the five per-run metrics (NULL when unavailable)."""
    ok = F.col("status") == F.lit(R.SUCCESS)
    # The same trailing mean as audience_baseline, computed on the report
    # rows themselves so repeated rows keep their own metric values.
    w = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-R.HISTORY_DAYS, -1)
    )
    baseline = F.avg(F.when(ok, F.col("audience_count").cast("double"))).over(w)
    durations = R.run_durations(stage_runs).select(
        "campaign_id", "dag_run_id", (F.col("run_seconds") / 3600.0).alias("run_hours")
    )
    metrics = DL.delivery_metrics(attempts).select(
        "campaign_id",
        "dag_run_id",
        F.try_divide(F.col("retries").cast("double"), F.col("batches")).alias("retry_ratio"),
    )
    rows = report.select(
        "campaign_id", "run_date", "dag_run_id", "status", "audience_count", "total_sent",
        F.when(ok, baseline).alias("_baseline"),
    )
    return (
        rows.join(durations, ["campaign_id", "dag_run_id"], "left")
        .join(metrics, ["campaign_id", "dag_run_id"], "left")
        .select(
            "campaign_id",
            "run_date",
            "dag_run_id",
            F.when(ok, F.try_divide(F.col("audience_count").cast("double"), F.col("_baseline"))).alias(
                "audience_ratio"
            ),
            F.when(
                ok, F.try_divide(F.col("total_sent").cast("double"), F.col("audience_count").cast("double"))
            ).alias("completion_rate"),
            "run_hours",
            "retry_ratio",
            F.when(F.col("status") == F.lit("failed"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("run_failed"),
        )
    )


def run_alerts(
    report: DataFrame, stage_runs: DataFrame, attempts: DataFrame, rules: DataFrame
) -> DataFrame:
    """One row per report row and broken per-run rule.

    Metrics are unpivoted to (metric, value) rows and matched with the
    per-run rules (those without a window) on the metric name.
    """
    metrics = per_run_metrics(report, stage_runs, attempts)
    long = metrics.unpivot(
        ["campaign_id", "run_date", "dag_run_id"], list(RUN_METRICS), "metric", "metric_value"
    ).where(F.col("metric_value").isNotNull())
    per_run_rules = rules.where(F.col("window_minutes").isNull()).select(
        "rule_id", "metric", "comparison", "threshold", "severity"
    )
    joined = long.join(per_run_rules, "metric")
    return joined.where(holds(F.col("metric_value"), F.col("comparison"), F.col("threshold"))).select(
        "campaign_id", "run_date", "dag_run_id", "rule_id", "metric_value", "threshold", "severity"
    )


def _with_spike(runs: DataFrame, value: str, group: list[str], window_days: int, factor: float) -> DataFrame:
    """Add ``baseline``, the group's mean of ``value`` over the days before a run, and ``spike``.

    ``spike`` is false without a baseline or a value; values that exceed the
    limit by rounding only are none.
    """
    days = Window.partitionBy(*group).orderBy(F.unix_date("run_date")).rangeBetween(-window_days, -1)
    baseline = F.when(F.col("run_date").isNotNull(), F.avg(value).over(days))
    limit = factor * F.col("baseline") * (1 + 1e-9)
    return runs.withColumn("baseline", baseline).withColumn("spike", F.coalesce(F.col(value) > limit, F.lit(False)))


def retry_spikes(attempts: DataFrame, window_days: int = R.HISTORY_DAYS, factor: float = 2.0) -> DataFrame:
    """Runs that retried provider calls far more often than their campaign usually does.

    One row per run and cause of retries (429, 5xx, exception).  A run spikes
    when its retries per batch exceed ``factor`` times the mean of the
    campaign's runs in the ``window_days`` days before it.
    """
    runs = DL.delivery_metrics(attempts).select(
        "campaign_id", "run_date", "dag_run_id", "batches",
        F.col("retries_429").alias("429"), F.col("retries_5xx").alias("5xx"), F.col("retries_exception").alias("exception"),
    )
    causes = runs.unpivot(
        ["campaign_id", "run_date", "dag_run_id", "batches"], ["429", "5xx", "exception"], "cause", "retries"
    )
    rates = causes.withColumn("retry_rate", F.col("retries") / F.col("batches"))
    return _with_spike(rates, "retry_rate", ["campaign_id", "cause"], window_days, factor).select(
        "campaign_id", "run_date", "dag_run_id", "cause", "retries", "retry_rate", "baseline", "spike"
    )


def skip_spikes(report: DataFrame, window_days: int = R.HISTORY_DAYS, factor: float = 2.0) -> DataFrame:
    """Successful runs that skipped unusually many recipients messaged before.

    ``rerun`` marks days with several successful runs of a campaign: there the
    send guard skips whom the first run reached.  A spike without it needs a look.
    """
    same_day = Window.partitionBy("campaign_id", "run_date")
    runs = report.where(F.col("status") == F.lit(R.SUCCESS)).select(
        "campaign_id", "run_date", "dag_run_id", "total_skipped",
        F.try_divide(F.col("total_skipped").cast("double"), F.col("audience_count")).alias("skipped_share"),
        (F.count("*").over(same_day) > 1).alias("rerun"),
    )
    return _with_spike(runs, "skipped_share", ["campaign_id"], window_days, factor).select(
        "campaign_id", "run_date", "dag_run_id", "total_skipped", "skipped_share", "baseline", "spike", "rerun"
    )


def _over_windows(minutes: DataFrame, rules: DataFrame, key: str, totals: list[Column]) -> DataFrame:
    """Totals of per-minute rows over every window, one row per window and rule on its metric.

    ``minutes`` has ``key``, ``metric`` and ``minute``.  Windows start on every
    whole UTC minute.  Only minutes are copied into windows, never single
    readings, and only once for rules of equal length.
    """
    windowed = rules.where(F.col("window_minutes") > 0)
    lengths = windowed.select("metric", "window_minutes").distinct()
    earliest = F.col("minute") - F.make_dt_interval(mins=F.col("window_minutes") - 1)
    starts = F.sequence(earliest, F.col("minute"), F.expr("interval 1 minute"))
    return (
        minutes.join(lengths, "metric")
        .withColumn("window_start", F.explode(starts))
        .groupBy(key, "metric", "window_minutes", "window_start")
        .agg(*totals)
        .join(windowed, ["metric", "window_minutes"])
        .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.col("window_minutes")))
    )


def rolling_error_rates(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per campaign, rule and minute-aligned window: error share over the limit.

    Responses are calls with a status code; raised calls are not responses.
    """
    code = F.col("status_code")
    per_minute = (
        attempts.where(code.isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("campaign_id", F.date_trunc("minute", "event_ts").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(code.between(500, 599)).alias("error_5xx_rate"),
            F.count_if(code == 429).alias("rate_limited_rate"),
        )
        .unpivot(["campaign_id", "minute", "calls"], list(PROVIDER_METRICS), "metric", "failed")
    )
    totals = [F.sum("calls").alias("responses"), F.sum("failed").alias("errors")]
    share = F.col("errors").cast("double") / F.col("responses")
    return (
        _over_windows(per_minute, rules, "campaign_id", totals)
        .where(holds(share, F.col("comparison"), F.col("threshold")))
        .select(
            "campaign_id", "rule_id", "window_start", "window_end", "responses", "errors",
            share.alias("error_share"), "severity",
        )
    )


def sustained_threshold(gauges: DataFrame, rules: DataFrame, min_readings: int = 3) -> DataFrame:
    """Host windows in which every reading of a metric breaks its limit.

    A window needs at least ``min_readings`` non-NULL readings, all of them
    beyond the rule's threshold.
    """
    per_minute = (
        gauges.where(F.col("reading").isNotNull() & F.col("ts").isNotNull() & F.col("metric").isin(*GAUGE_METRICS))
        .groupBy("host", "metric", F.date_trunc("minute", "ts").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("reading").alias("low"), F.max("reading").alias("high"))
    )
    totals = [F.sum("n").alias("readings"), F.min("low").alias("min_reading"), F.max("high").alias("max_reading")]
    # A limit that the lowest and the highest reading break is broken by all.
    broken = [holds(F.col(c), F.col("comparison"), F.col("threshold")) for c in ("min_reading", "max_reading")]
    return (
        _over_windows(per_minute, rules, "host", totals)
        .where((F.col("readings") >= min_readings) & broken[0] & broken[1])
        .select(
            "host", "rule_id", "window_start", "window_end", "readings", "min_reading", "max_reading", "severity"
        )
    )


def alert_incidents(provider_alerts: DataFrame, host_alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert windows of one source and rule that overlap or touch, merged into incidents.

    Takes the rows of :func:`rolling_error_rates` and :func:`sustained_threshold`.
    ``peak`` is the worst value of an incident: the lowest where the rule
    fires below its limit, else the highest.  A source has at most one window
    per rule and minute, so its windows are few.
    """
    windows = ["rule_id", "window_start", "window_end", "severity"]
    alerts = provider_alerts.select(
        F.col("campaign_id").alias("source"), *windows, F.col("error_share").alias("low"), F.col("error_share").alias("high")
    ).unionByName(
        host_alerts.select(
            F.col("host").alias("source"), *windows, F.col("min_reading").alias("low"), F.col("max_reading").alias("high")
        )
    )
    order = Window.partitionBy("source", "rule_id").orderBy("window_start", "window_end")
    earlier_end = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("window_start") > earlier_end, F.lit(True)).cast("int")
    numbered = alerts.withColumn("starts", starts).withColumn("incident", F.sum("starts").over(order))
    merged = numbered.groupBy("source", "rule_id", "incident").agg(
        F.min("window_start").alias("started_at"),
        F.max("window_end").alias("ended_at"),
        F.count("*").alias("windows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("severity").alias("severity"),
    )
    return merged.join(rules.select("rule_id", "comparison"), "rule_id", "left").select(
        "source", "rule_id", "started_at", "ended_at", "windows",
        F.when(F.col("comparison").isin("<", "<="), F.col("low")).otherwise(F.col("high")).alias("peak"), "severity",
    )


def incident_messages(incidents: DataFrame) -> DataFrame:
    """One notification row per incident."""
    text = F.format_string(
        "%s: %s on %s from %s to %s, at worst %.4g",
        F.col("severity"), F.col("rule_id"), F.col("source"), F.col("started_at").cast("string"),
        F.col("ended_at").cast("string"), F.col("peak"),
    )
    return incidents.select("source", "rule_id", "started_at", F.lit("incident").alias("kind"), text.alias("message"))


ROLLING_SCHEMA = (
    "campaign_id string, rule_id string, window_start timestamp, window_end timestamp, "
    "responses bigint, errors bigint, error_share double, severity string"
)
SUSTAINED_SCHEMA = (
    "host string, rule_id string, window_start timestamp, window_end timestamp, "
    "readings bigint, min_reading double, max_reading double, severity string"
)
