"""Model scores: same-day selection, latest score, thresholds and checks.

A campaign may narrow its audience with a model's same-day conversion
probability.  The latest score per renter and model is chosen first and
the threshold applied after, so a later lower score overrides an earlier
passing one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.dates import midnight_lit, utc_date
from reachflow.operators.quantiles import approx_quantiles, exact_quantiles

PROB = "predicted_conversion_probability"
DEFAULT_THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def same_day(run_date: dt.date | str):
    """``d 00:00 <= scored_at < d+1 00:00`` UTC, a pushable range."""
    return (F.col("scored_at") >= midnight_lit(run_date)) & (
        F.col("scored_at") < midnight_lit(run_date, 1)
    )


def scores_for_day(
    scores: DataFrame, run_date: dt.date | str, model_version: str | None = None
) -> DataFrame:
    """Scores made on the run date, optionally of one model (exact match)."""
    cond = same_day(run_date)
    if model_version is not None:
        cond = cond & (F.col("model_version") == F.lit(model_version))
    return scores.where(cond)


def score_order():
    """Latest ``scored_at`` first, then the higher probability, NULL last."""
    return F.struct(
        F.col("scored_at").isNull().alias("a"),
        (-F.unix_micros("scored_at")).alias("b"),
        F.col(PROB).isNull().alias("c"),
        (-F.col(PROB)).alias("d"),
    )


def pick_latest_score(scores: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per renter and model (and ``extra_keys``): the latest score.

    A ``min_by`` aggregation, combined map-side before the shuffle.
    """
    keys = ["renter_id", "model_version", *extra_keys]
    picked = (
        scores.where(F.col("renter_id").isNotNull() & F.col("model_version").isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.struct(PROB, "scored_at"), score_order()).alias("_s"))
    )
    return picked.select(*keys, F.col(f"_s.{PROB}").alias(PROB), F.col("_s.scored_at").alias("scored_at"))


def latest_score(
    scores: DataFrame, run_date: dt.date | str, model_version: str | None = None
) -> DataFrame:
    """Latest same-day score per renter and model."""
    return pick_latest_score(scores_for_day(scores, run_date, model_version)).select(
        "renter_id", "model_version", PROB, "scored_at"
    )


def score_threshold(latest: DataFrame, threshold: float) -> DataFrame:
    """Latest scores at or above the threshold; NULL fails."""
    return latest.where(F.col(PROB) >= F.lit(float(threshold)))


def passing_scores(
    scores: DataFrame, run_date: dt.date | str, model_version: str, threshold: float
) -> DataFrame:
    """Renters whose latest same-day score of one model passes."""
    return score_threshold(latest_score(scores, run_date, model_version), threshold)


def join_scores(audience: DataFrame, passing: DataFrame) -> DataFrame:
    """Audience members with a passing score, exposing the score used."""
    return audience.join(passing.select("renter_id", PROB), "renter_id", "inner")


def score_freshness(
    config: DataFrame, scores: DataFrame, run_date: dt.date | str, min_rows: int = 1
) -> DataFrame:
    """Whether each configured model has at least ``min_rows`` same-day rows.

    Counts are per model (a handful of rows) and joined to the campaigns.
    """
    counts = (
        scores.where(same_day(run_date) & F.col("model_version").isNotNull())
        .groupBy("model_version")
        .agg(F.count(F.lit(1)).alias("score_rows"))
    )
    return (
        config.where(F.col("model_version").isNotNull())
        .select("campaign_id", "model_version")
        .join(counts, "model_version", "left")
        .select(
            "campaign_id",
            "model_version",
            F.coalesce("score_rows", F.lit(0)).cast("long").alias("score_rows"),
        )
        .withColumn("fresh", F.col("score_rows") >= F.lit(min_rows))
    )


SKIP, SEND_UNFILTERED, FAIL, FILTER = "skip", "send_unfiltered", "fail", "filter"


def score_fallback(config: DataFrame, freshness: DataFrame) -> DataFrame:
    """Per campaign: filter by score, skip, send unfiltered or fail.

    Without a model the campaign is sent unfiltered; with fresh scores it
    is filtered; otherwise its configured action applies, NULL meaning skip.
    """
    joined = config.select("campaign_id", "model_version", "on_missing").join(
        freshness.select("campaign_id", "fresh"), "campaign_id", "left"
    )
    has_model = F.col("model_version").isNotNull()
    fresh = F.when(has_model, F.coalesce("fresh", F.lit(False)))
    action = F.coalesce(F.col("on_missing"), F.lit(SKIP))
    decision = (
        F.when(~has_model, F.lit(SEND_UNFILTERED))
        .when(fresh, F.lit(FILTER))
        .otherwise(action)
    )
    return joined.select(
        "campaign_id",
        fresh.alias("fresh"),
        decision.alias("decision"),
        (decision == F.lit(FILTER)).alias("ml_filtered"),
    )


def score_funnel(
    audience: DataFrame,
    latest: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Audience size before and after scoring, for each candidate threshold.

    One pass over the audience joined to its latest scores computes every
    threshold's count; the small result is then unpivoted to one row per
    threshold.
    """
    joined = audience.select("renter_id").join(
        latest.select("renter_id", PROB), "renter_id", "left"
    )
    p = F.col(PROB)
    aggs = [
        F.count(F.lit(1)).alias("audience_pre"),
        F.count(p).alias("scored"),
    ] + [F.count_if(p >= F.lit(float(t))).alias(f"t{i}") for i, t in enumerate(thresholds)]
    totals = joined.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"t{i}").cast("long").alias("audience_post"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return totals.select(
        "audience_pre", "scored", rows.alias("r")
    ).select(
        F.col("r.threshold").alias("threshold"),
        F.col("audience_pre").cast("long").alias("audience_pre"),
        F.col("scored").cast("long").alias("scored"),
        F.col("r.audience_post").alias("audience_post"),
        F.try_divide(F.col("r.audience_post"), F.col("audience_pre").cast("double")).alias(
            "kept_ratio"
        ),
    )


def score_distribution(latest: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of the latest scores per model."""
    return exact_quantiles(
        latest, ["model_version"], PROB, [0.5, 0.95], names=["p50", "p95"]
    ).select("model_version", F.col("n").cast("long").alias("n"), "p50", "p95")


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 per model and UTC scoring day.

    Scores without a model or a time form groups of their own."""
    with_day = scores.withColumn("score_date", utc_date("scored_at"))
    return approx_quantiles(
        with_day,
        ["model_version", "score_date"],
        PROB,
        [0.5, 0.95, 0.99],
        names=["p50", "p95", "p99"],
        accuracy=accuracy,
    ).select("model_version", "score_date", F.col("n").cast("long").alias("n"), "p50", "p95", "p99")


def score_drift(scores: DataFrame) -> DataFrame:
    """Day-over-day change in each model's mean latest score.

    The latest score is chosen per renter, model and UTC day; the daily
    means form a small table on which ``lag`` finds the previous scored day.
    """
    daily = pick_latest_score(
        scores.where(F.col("scored_at").isNotNull()).withColumn("score_date", utc_date("scored_at")),
        ["score_date"],
    ).where(F.col(PROB).isNotNull())
    means = daily.groupBy("model_version", "score_date").agg(
        F.count(F.lit(1)).alias("renters"), F.avg(PROB).alias("mean_score")
    )
    w = Window.partitionBy("model_version").orderBy("score_date")
    return means.select(
        "model_version",
        "score_date",
        F.col("renters").cast("long").alias("renters"),
        "mean_score",
        F.lag("score_date").over(w).alias("prev_date"),
        (F.col("mean_score") - F.lag("mean_score").over(w)).alias("mean_change"),
    )


def model_threshold_config(config: DataFrame) -> DataFrame:
    """Configured campaigns with their model and threshold (possibly NULL)."""
    return config.select("campaign_id", "model_version", F.col("score_threshold").cast("double"))
