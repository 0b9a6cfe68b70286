"""Audience plans built from the operators, each one lazy Spark plan.

``build_audience`` is the flagship: lapsed, contactable, unsuppressed
churned renters with at least three searches in the 90 days before the
run date.  The other plans narrow it by score, give each campaign its own
audience, or build it for a whole range of run dates in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions.dates import as_date, midnight, utc_date
from reachflow.functions.text import is_present
from reachflow.operators import audience as A
from reachflow.operators import runs as R
from reachflow.operators import scoring as S


def build_audience(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: dt.date | str,
    min_searches: int = A.MIN_SEARCHES,
) -> DataFrame:
    """The flagship audience for one run date.

    Plan: search counts per renter (aggregated before any join), eligible
    profile rows reduced to the latest per renter, an inner join of the
    two, an anti join against suppressions, and the six output columns.
    Every join is on ``renter_id``, so the exchanges line up.
    """
    counts = A.activity_counts(activity, run_date, min_searches)
    return audience_from_counts(counts, profiles, suppressions, run_date)


def audience_from_counts(
    counts: DataFrame, profiles: DataFrame, suppressions: DataFrame, run_date: dt.date | str
) -> DataFrame:
    """The flagship audience from renters with enough searches (renter_id, search_count)."""
    latest = A.latest_profile(profiles, run_date, ["renter_id", "email", "phone", "last_login"])
    joined = A.join_activity(latest, counts)
    kept = A.exclude_suppressed(joined, suppressions)
    return A.audience_projection(kept, run_date).select(*schemas.AUDIENCE_COLUMNS)


def audience_latest_first(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: dt.date | str,
    min_searches: int = A.MIN_SEARCHES,
) -> DataFrame:
    """Variant that takes each renter's latest profile row before filtering.

    A newer opted-out row then excludes a renter whom an older consenting
    row would qualify; the result is a subset of :func:`build_audience`.
    """
    counts = A.activity_counts(activity, run_date, min_searches)
    latest = A.latest_first_profile(profiles, run_date)
    joined = A.join_activity(latest, counts)
    kept = A.exclude_suppressed(joined, suppressions)
    return A.audience_projection(kept, run_date).select(*schemas.AUDIENCE_COLUMNS)


def scored_audience(
    audience: DataFrame,
    scores: DataFrame,
    run_date: dt.date | str,
    model_version: str = "v1",
    threshold: float = 0.3,
) -> DataFrame:
    """The audience narrowed to renters whose latest same-day score passes."""
    passing = S.passing_scores(scores, run_date, model_version, threshold)
    return audience.join(passing.select("renter_id"), "renter_id", "left_semi").select(
        *schemas.AUDIENCE_COLUMNS
    )


#: Eligibility rules in the order in which they are applied.
RULES = ("status", "consent", "phone", "login", "dnd", "searches", "suppressed")


def audience_exclusions(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_date: dt.date | str,
    min_searches: int = A.MIN_SEARCHES,
) -> DataFrame:
    """For every renter with a profile, the first rule that kept them out; NULL for the audience itself.

    A profile row passes so many of the first five rules before one stops it;
    the renter counts with the row that gets furthest.  The renters without a
    rule are those of :func:`build_audience`.
    """
    rules = [A.status_is(), A.has_consent(), A.is_contactable(), A.is_inactive(run_date), A.not_on_dnd(run_date)]
    passed = F.lit(len(rules))
    for place, rule in reversed(list(enumerate(rules))):
        passed = F.when(F.coalesce(rule, F.lit(False)), passed).otherwise(place)
    furthest = profiles.where("renter_id is not null").groupBy("renter_id").agg(F.max(passed).alias("passed"))
    searching = A.activity_counts(activity, run_date, min_searches).select("renter_id", F.lit(True).alias("searching"))
    suppressed = A.suppressed_ids(suppressions).withColumn("suppressed", F.lit(True))
    stopped = (
        F.when(F.col("passed") < len(rules), F.get(F.array(*map(F.lit, RULES)), F.col("passed")))
        .when(F.col("searching").isNull(), "searches")
        .when(F.col("suppressed"), "suppressed")
    )
    return (
        furthest.join(searching, "renter_id", "left")
        .join(suppressed, "renter_id", "left")
        .select("renter_id", stopped.alias("stopped_at"))
    )


# -- many run dates in one job ---------------------------------------------


def count_periods(
    activity: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    min_searches: int = A.MIN_SEARCHES,
    days: int = A.WINDOW_DAYS,
) -> DataFrame:
    """Run dates ``since`` .. ``until`` on which a renter has the same, high enough ``search_count``.

    The searches of a day ``e`` count towards the run dates ``e + 1 .. e + days``,
    so a renter's count changes at most twice per active day.  Work grows with
    active renter-days, whatever the length of the range.
    """
    d1, d2 = as_date(first), as_date(last)
    daily = (
        activity.where(
            A.event_date_range(activity, d1 - dt.timedelta(days=days), d2)
            & (F.col("event_type") == F.lit(A.SEARCH))
            & (F.col("event_timestamp") >= F.lit(midnight(d1, -days)))
            & (F.col("event_timestamp") < F.lit(midnight(d2)))
            & F.col("renter_id").isNotNull()
        )
        .groupBy("renter_id", utc_date("event_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    start = F.greatest(F.date_add("day", 1), F.lit(d1))
    changes = daily.select(
        "renter_id",
        F.inline(F.array(
            F.struct(start.alias("since"), F.col("n").alias("change")),
            F.struct(F.date_add("day", days + 1).alias("since"), (-F.col("n")).alias("change")),
        )),
    )
    per_date = changes.where(F.col("since") <= F.lit(d2)).groupBy("renter_id", "since").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("renter_id").orderBy("since")
    return per_date.select(
        "renter_id",
        "since",
        _until(order, d2).alias("until"),
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("search_count"),
    ).where(F.col("search_count") >= F.lit(max(min_searches, 1)))


def _until(order: WindowSpec, last: dt.date) -> Column:
    """The day before the next row's ``since``, or the last day."""
    return F.coalesce(F.date_sub(F.lead("since").over(order), 1), F.lit(last))


def profile_periods(profiles: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Run dates ``since`` .. ``until`` on which a profile row is its renter's latest eligible one.

    A row that meets the date-independent rules is eligible from some date on:
    once the login is long enough ago and do-not-disturb is over.
    """
    d1, d2 = as_date(first), as_date(last)
    picked = ["email", "phone", "last_login"]
    since = F.greatest(
        F.date_add(utc_date("last_login"), A.INACTIVE_DAYS + 1), F.date_add(utc_date("dnd_until"), 1), F.lit(d1)
    )
    static = profiles.where(
        A.status_is() & A.has_consent() & is_present("phone") & F.col("last_login").isNotNull()
    ).select("renter_id", *picked, since.alias("since"))
    latest = A.pick_latest_profile(static.where(F.col("since") <= F.lit(d2)), ["since"])
    order = Window.partitionBy("renter_id").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return latest.select(
        "renter_id",
        "since",
        _until(order, d2).alias("until"),
        F.min_by(F.struct(*picked), A.profile_order(picked)).over(so_far).alias("profile"),
    ).select("renter_id", "since", "until", "profile.*")


def audience_backfill(
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    min_searches: int = A.MIN_SEARCHES,
) -> DataFrame:
    """The flagship audience for every run date in ``[first, last]``.

    Rows for a single date equal :func:`build_audience` for that date.
    Counts and profiles are matched as periods of run dates; single dates are
    unfolded at the very end, so no sort or aggregation holds a row per date.
    """
    counts = count_periods(activity, first, last, min_searches)
    kept = A.exclude_suppressed(profile_periods(profiles, first, last), suppressions)
    start = F.greatest(kept["since"], counts["since"])
    stop = F.least(kept["until"], counts["until"])
    matched = kept.join(counts, (kept["renter_id"] == counts["renter_id"]) & (start <= stop)).select(
        F.explode(F.sequence(start, stop)).alias("run_date"),
        kept["renter_id"],
        "email",
        "phone",
        "last_login",
        F.col("search_count").cast("long").alias("search_count"),
    )
    return matched.withColumn("days_since_login", F.datediff("run_date", utc_date("last_login")).cast("long"))


def date_frame(spark: SparkSession, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row per date of an inclusive range, built on the executors."""
    d1, d2 = as_date(first), as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(d1), F.lit(d2))).alias("run_date")
    )


def audience_size(
    spark: SparkSession,
    backfill: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
) -> DataFrame:
    """Audience size per run date of the range, zero for empty audiences."""
    counts = backfill.groupBy("run_date").agg(F.count(F.lit(1)).alias("audience_count"))
    return date_frame(spark, first, last).join(counts, "run_date", "left").select(
        "run_date", F.coalesce("audience_count", F.lit(0)).cast("long").alias("audience_count")
    )


# -- per-campaign audiences -------------------------------------------------


def campaign_ids(config: DataFrame) -> Column:
    """All campaign ids of a configuration table as one array, found within the plan that uses it."""
    return config.agg(F.array_sort(F.collect_set("campaign_id"))).scalar()


def segment_targeting(
    audience: DataFrame,
    scores: DataFrame,
    config: DataFrame,
    run_date: dt.date | str,
) -> DataFrame:
    """Each configured campaign's audience, narrowed by its model and threshold.

    Campaigns without a model keep the whole audience with a NULL score.
    Scored campaigns match the audience's latest same-day scores on the
    model name and keep probabilities at or above their threshold.
    """
    cfg = S.model_threshold_config(config)
    unscored = campaign_ids(cfg.where(F.col("model_version").isNull()))
    scored_cfg = cfg.where(F.col("model_version").isNotNull())
    models = scored_cfg.select("model_version").distinct()
    latest = S.pick_latest_score(
        S.scores_for_day(scores, run_date).join(models, "model_version", "left_semi")
    )
    members = latest.join(audience.select("renter_id"), "renter_id", "left_semi")
    scored = (
        members.join(scored_cfg, "model_version", "inner")
        .where(F.col(S.PROB) >= F.col("score_threshold"))
        .select("campaign_id", "renter_id", "model_version", S.PROB)
    )
    plain = audience.select(
        F.explode(unscored).alias("campaign_id"),
        "renter_id",
        F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("double").alias(S.PROB),
    )
    return scored.unionByName(plain)


def daily_campaign_plan(
    audience: DataFrame,
    scores: DataFrame,
    config: DataFrame,
    report: DataFrame,
    run_date: dt.date | str,
    window_days: int = R.HISTORY_DAYS,
    factor: float = R.GATE_FACTOR,
) -> DataFrame:
    """Every campaign's score decision, audience size and size-gate verdict."""
    decisions = S.score_fallback(config, S.score_freshness(config, scores, run_date))
    filtered_sizes = (
        segment_targeting(audience, scores, config.where(F.col("model_version").isNotNull()), run_date)
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("filtered_count"))
    )
    full_size = audience.agg(F.count(F.lit(1))).scalar()
    hist = R.history_for_date(report, run_date, window_days)
    joined = (
        decisions.join(filtered_sizes, "campaign_id", "left")
        .join(hist, "campaign_id", "left")
        .withColumn("full_count", full_size)
    )
    count = (
        F.when(F.col("decision") == F.lit(S.FILTER), F.coalesce("filtered_count", F.lit(0)))
        .when(F.col("decision") == F.lit(S.SEND_UNFILTERED), F.col("full_count"))
        .cast("long")
    )
    avg = F.coalesce(F.col("hist_avg"), F.lit(0.0))
    gate = F.when(F.col("decision").isin(S.SKIP, S.FAIL), F.col("decision")).otherwise(
        R.gate_decision(count, avg, factor)
    )
    return joined.select(
        "campaign_id",
        F.col("decision").alias("score_decision"),
        count.alias("audience_count"),
        avg.alias("hist_avg"),
        gate.alias("gate"),
    )
