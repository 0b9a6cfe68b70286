"""Run history: size gate, duplicate runs, completion, durations, trends.

These read the run report (one row per finished or stopped campaign run)
and the stage log.  Gates return a decision column and raise nothing, so
one job can judge many campaigns.  Windows are partitioned by campaign and
run over days, so a partition holds at most one row per run.
"""

from __future__ import annotations

import datetime as dt
import statistics

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.dates import as_date, midnight_of

SUCCESS = "success"
HISTORY_DAYS = 14
GATE_FACTOR = 2.0
DEADLINE_HOURS = 3.0
STAGES = ("build", "validate", "send", "report")


def _successful(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == F.lit(SUCCESS))


def historical_average(
    report: DataFrame, window_days: int = HISTORY_DAYS, prior_only: bool = False
) -> DataFrame:
    """Mean audience of a campaign's successful runs dated ``d - w`` onward.

    One row per distinct (campaign_id, run_date).  By default there is no
    upper date bound: same-day reruns and later days count.  With
    ``prior_only`` only days before ``d`` count.  Daily sums per campaign
    form a small table; a range frame over it replaces a self-join of every
    run with every other.
    """
    keys = report.select("campaign_id", "run_date").distinct()
    daily = (
        _successful(report)
        .groupBy("campaign_id", "run_date")
        .agg(
            F.sum("audience_count").alias("s"),
            F.count(F.lit(1)).alias("c"),
        )
    )
    days = keys.join(daily, ["campaign_id", "run_date"], "full")
    w = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-window_days, -1 if prior_only else Window.unboundedFollowing)
    )
    hist = days.select(
        "campaign_id",
        "run_date",
        F.sum("s").over(w).alias("s"),
        F.coalesce(F.sum("c").over(w), F.lit(0)).cast("long").alias("history_rows"),
    )
    return hist.select(
        "campaign_id",
        "run_date",
        F.coalesce(F.try_divide(F.col("s").cast("double"), F.col("history_rows")), F.lit(0.0)).alias(
            "hist_avg"
        ),
        "history_rows",
    )


def history_for_date(
    report: DataFrame, run_date: dt.date | str, window_days: int = HISTORY_DAYS
) -> DataFrame:
    """Per campaign, the historical average as seen from one run date."""
    since = as_date(run_date) - dt.timedelta(days=window_days)
    return (
        _successful(report)
        .where(F.col("run_date") >= F.lit(since))
        .groupBy("campaign_id")
        .agg(
            F.avg(F.col("audience_count").cast("double")).alias("hist_avg"),
            F.count(F.lit(1)).cast("long").alias("history_rows"),
        )
    )


def gate_decision(count, hist_avg, factor: float = GATE_FACTOR):
    """``skip`` when empty, ``fail`` above ``factor`` times a positive mean."""
    return (
        F.when(count == 0, F.lit("skip"))
        .when((hist_avg > 0) & (count > F.lit(float(factor)) * hist_avg), F.lit("fail"))
        .otherwise(F.lit("pass"))
    )


def audience_gate(
    report: DataFrame, window_days: int = HISTORY_DAYS, factor: float = GATE_FACTOR
) -> DataFrame:
    """Judge every report row's audience size against its history."""
    hist = historical_average(report, window_days)
    joined = report.join(hist, ["campaign_id", "run_date"], "left")
    avg = F.coalesce("hist_avg", F.lit(0.0))
    return joined.select(
        "campaign_id",
        "run_date",
        "dag_run_id",
        "audience_count",
        avg.alias("hist_avg"),
        gate_decision(F.col("audience_count"), avg, factor).alias("decision"),
    )


def duplicate_runs(report: DataFrame) -> DataFrame:
    """Campaign dates reported as successful more than once."""
    return (
        _successful(report)
        .groupBy("campaign_id", "run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sort_array(F.collect_set("dag_run_id")).alias("run_ids"),
        )
        .where(F.col("runs") > 1)
    )


def completion_rates(report: DataFrame) -> DataFrame:
    """Per successful run: sent over audience and sent over attempted."""
    sent = F.col("total_sent").cast("double")
    return _successful(report).select(
        "campaign_id",
        "run_date",
        "dag_run_id",
        F.try_divide(sent, F.col("audience_count").cast("double")).alias("sent_share"),
        F.try_divide(sent, (F.col("total_sent") + F.col("total_failed")).cast("double")).alias(
            "delivery_share"
        ),
    )


def _seconds(end, start):
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)


def run_durations(stage_runs: DataFrame, deadline_hours: float = DEADLINE_HOURS) -> DataFrame:
    """Time per stage and per run, and whether a run broke its deadline.

    Stage times span the earliest start to the latest end of the stage's
    tries, so retries and waits count.  Conditional aggregates pivot the
    four stages in one pass.
    """
    aggs = [
        F.min("run_date").alias("run_date"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    for s in STAGES:
        is_s = F.col("stage") == F.lit(s)
        aggs.append(F.min(F.when(is_s, F.col("started_at"))).alias(f"{s}_start"))
        aggs.append(F.max(F.when(is_s, F.col("ended_at"))).alias(f"{s}_end"))
    runs = stage_runs.groupBy("campaign_id", "dag_run_id").agg(*aggs)
    run_seconds = _seconds(F.col("ended_at"), F.col("started_at"))
    return runs.select(
        "campaign_id",
        "run_date",
        "dag_run_id",
        "started_at",
        "ended_at",
        run_seconds.alias("run_seconds"),
        *[_seconds(F.col(f"{s}_end"), F.col(f"{s}_start")).alias(f"{s}_seconds") for s in STAGES],
        (run_seconds > F.lit(float(deadline_hours) * 3600.0)).alias("over_deadline"),
    )


def audience_baseline(report: DataFrame, window_days: int = HISTORY_DAYS) -> DataFrame:
    """Each successful run's audience over its campaign's trailing mean.

    The baseline averages the campaign's successful rows dated in
    ``[d - w, d - 1]``; earlier days only.
    """
    w = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-window_days, -1)
    )
    ok = _successful(report)
    baseline = F.avg(F.col("audience_count").cast("double")).over(w)
    return ok.select(
        "campaign_id",
        "run_date",
        "dag_run_id",
        "audience_count",
        baseline.alias("baseline"),
    ).withColumn("ratio", F.try_divide(F.col("audience_count").cast("double"), F.col("baseline")))


def weekly_trend(report: DataFrame) -> DataFrame:
    """Week-over-week change in each campaign's audience and sends."""
    weeks = (
        _successful(report)
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("run_date"))))
        .groupBy("campaign_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.coalesce(F.sum("audience_count"), F.lit(0)).alias("audience_total"),
            F.coalesce(F.sum("total_sent"), F.lit(0)).alias("sent_total"),
            F.coalesce(F.sum("total_failed"), F.lit(0)).alias("failed_total"),
        )
    )
    w = Window.partitionBy("campaign_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_sent = F.when(
        prev_week == F.date_sub(F.col("week_start"), 7), F.lag("sent_total").over(w)
    )
    return weeks.select(
        "campaign_id",
        "week_start",
        F.col("runs").cast("long").alias("runs"),
        F.col("audience_total").cast("long").alias("audience_total"),
        F.col("sent_total").cast("long").alias("sent_total"),
        F.col("failed_total").cast("long").alias("failed_total"),
        prev_sent.cast("long").alias("prev_sent_total"),
        (F.col("sent_total") - prev_sent).cast("long").alias("sent_change"),
    )


def run_summaries(report: DataFrame) -> DataFrame:
    """One notification text per report row: completed, skipped or failed."""
    kind = F.when(F.col("status") == F.lit(SUCCESS), F.lit("completed")).otherwise(F.col("status"))

    def n(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    completed = F.format_string(
        "Campaign %s for %s completed: audience %d, sent %d, failed %d, skipped %d",
        F.col("campaign_id"),
        F.col("run_date").cast("string"),
        n("audience_count"),
        n("total_sent"),
        n("total_failed"),
        n("total_skipped"),
    )
    other = F.format_string(
        "Campaign %s for %s %s",
        F.col("campaign_id"),
        F.col("run_date").cast("string"),
        F.coalesce(F.col("status"), F.lit("unknown")),
    )
    return report.select(
        "campaign_id",
        "run_date",
        "dag_run_id",
        kind.alias("kind"),
        F.when(F.col("status") == F.lit(SUCCESS), completed).otherwise(other).alias("message"),
    )


def _avg_text(col: str):
    # Round half to even before formatting, as Python's round() does.
    return F.format_string("%.1f", F.bround(F.col(col), 1))


def plan_messages(plan: DataFrame, run_date) -> DataFrame:
    """Notification rows for a day's campaign plan decisions.

    ``scores_late`` when a scored campaign lacks fresh scores and skips or
    fails, ``anomaly`` when the size gate fails, ``skipped`` for an empty
    audience; campaigns that pass produce no message.
    """
    d = F.lit(as_date(run_date)).cast("string")
    late = F.col("score_decision").isin("skip", "fail")
    kind = (
        F.when(late, F.lit("scores_late"))
        .when(F.col("gate") == "fail", F.lit("anomaly"))
        .when(F.col("gate") == "skip", F.lit("skipped"))
    )
    text = (
        F.when(late, F.format_string("Campaign %s for %s: no fresh scores, %s", F.col("campaign_id"), d, F.col("score_decision")))
        .when(
            F.col("gate") == "fail",
            F.format_string(
                "Campaign %s for %s: audience %d is over twice the recent mean %s",
                F.col("campaign_id"), d, F.col("audience_count"), _avg_text("hist_avg"),
            ),
        )
        .otherwise(F.format_string("Campaign %s for %s: empty audience, skipped", F.col("campaign_id"), d))
    )
    return plan.where(kind.isNotNull()).select(
        "campaign_id", F.lit(as_date(run_date)).alias("run_date"), kind.alias("kind"), text.alias("message")
    )


LEVEL_SIZES = 14
#: Change per run that counts as noise, the most that one run counts, and the sum at which a drift is reported.
DRIFT_SLACK, DRIFT_CAP, DRIFT_LIMIT = 0.1, 0.5, 1.0


def _drift(sizes: pd.DataFrame) -> pd.DataFrame:
    """Cumulative sums of one campaign's changes against its level, started afresh after each shift."""
    sizes = sizes.sort_values("run_date")
    counts, rows = sizes["audience_count"].tolist(), []
    start, rise, fall = 0, 0.0, 0.0
    for place, count in enumerate(counts):
        if place < start + LEVEL_SIZES:
            rows.append((None, None, None, None))
            continue
        level = statistics.median(counts[start : start + LEVEL_SIZES])
        change = min(max(count / level - 1, -DRIFT_CAP), DRIFT_CAP)
        rise, fall = max(0.0, rise + change - DRIFT_SLACK), max(0.0, fall - change - DRIFT_SLACK)
        # A sum that reaches the limit by rounding only is no shift.
        shift = next((name for name, total in (("up", rise), ("down", fall)) if total > DRIFT_LIMIT + 1e-9), None)
        rows.append((float(level), rise, fall, shift))
        if shift:
            start, rise, fall = place + 1, 0.0, 0.0
    drift = pd.DataFrame(rows, columns=["level", "rise", "fall", "shift"], index=sizes.index, dtype=object)
    return pd.concat([sizes, drift], axis=1)


def audience_shift(report: DataFrame) -> DataFrame:
    """Slow drifts of each campaign's audience size, which a limit on single days misses.

    The median of 14 successful runs sets a level.  From then on changes
    beyond a tenth add up in either direction; where they reach a whole level
    the audience has shifted ``up`` or ``down``, and the next 14 runs set a new
    level.  A campaign has one size per day, so its history fits one task.
    """
    sizes = (
        _successful(report).where("audience_count > 0")
        .groupBy("campaign_id", "run_date").agg(F.max("audience_count").alias("audience_count"))
    )
    return sizes.groupBy("campaign_id").applyInPandas(
        _drift,
        "campaign_id string, run_date date, audience_count bigint, level double, rise double, fall double, shift string",
    )


def shift_messages(shifts: DataFrame) -> DataFrame:
    """One notification row per shift."""
    text = F.format_string(
        "Audience of %s has shifted %s from about %.0f to %d by %s",
        F.col("campaign_id"), F.col("shift"), F.col("level"), F.col("audience_count"), F.col("run_date").cast("string"),
    )
    return shifts.where("shift is not null").select(
        "campaign_id", "run_date", F.lit("audience_shift").alias("kind"), text.alias("message")
    )


def breaker_messages(streaks: DataFrame) -> DataFrame:
    """``breaker_open`` notification rows for runs whose failure streak tripped."""
    return streaks.where(F.col("trip_batch_id").isNotNull()).select(
        "campaign_id",
        "dag_run_id",
        F.lit("breaker_open").alias("kind"),
        F.format_string(
            "Run %s of %s: %d failed batches in a row, first reached at batch %d",
            F.col("dag_run_id"), F.col("campaign_id"), F.col("longest_streak"), F.col("trip_batch_id"),
        ).alias("message"),
    )


def run_windows(report: DataFrame) -> DataFrame:
    """Every reported run date's UTC cutoffs."""
    dates = report.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    return dates.select(
        "run_date",
        midnight_of("run_date", -90).alias("activity_from"),
        midnight_of("run_date").alias("activity_until"),
        midnight_of("run_date", -30).alias("login_before"),
        midnight_of("run_date").alias("scores_from"),
        midnight_of("run_date", 1).alias("scores_until"),
        F.date_sub("run_date", HISTORY_DAYS).alias("history_from"),
    )
