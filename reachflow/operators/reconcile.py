"""Ledger checks: reconciliation with the provider, double sends, reruns.

The provider's delivery table may miss sends, record a send twice (two
message ids) or hold sends the ledger never recorded; replayed callbacks
repeat a message id.  All comparisons are exact on the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEND_KEY = ["campaign_id", "run_date", "renter_id"]
MATCHED, MISSING, UNRECORDED, DUPLICATE = "matched", "missing", "unrecorded", "duplicate"


def _messages(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    # Copies share their message id, so one row per message id first; then
    # a plain count per key is the number of distinct messages.
    return (
        deliveries.select("message_id", *keys)
        .where(F.col("message_id").isNotNull())
        .dropDuplicates(["message_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def reconcile_deliveries(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per send key in either table: matched, missing, unrecorded or duplicate."""
    recorded = ledger.select(*SEND_KEY).distinct().withColumn("in_ledger", F.lit(True))
    sent = _messages(deliveries, SEND_KEY)
    joined = recorded.join(sent, SEND_KEY, "full")
    in_ledger = F.coalesce("in_ledger", F.lit(False))
    messages = F.coalesce("messages", F.lit(0)).cast("long")
    state = (
        F.when(messages >= 2, F.lit(DUPLICATE))
        .when(in_ledger & (messages == 1), F.lit(MATCHED))
        .when(in_ledger, F.lit(MISSING))
        .otherwise(F.lit(UNRECORDED))
    )
    return joined.select(*SEND_KEY, in_ledger.alias("in_ledger"), messages.alias("messages"), state.alias("state"))


def reconcile_flags(reconciled: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per campaign and run date: the share of keys not matched, and a flag."""
    per_run = reconciled.groupBy("campaign_id", "run_date").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("state") == F.lit(MISSING)).alias("missing"),
        F.count_if(F.col("state") == F.lit(UNRECORDED)).alias("unrecorded"),
        F.count_if(F.col("state") == F.lit(DUPLICATE)).alias("duplicate"),
        F.count_if(F.col("state") != F.lit(MATCHED)).alias("unmatched"),
    )
    share = F.try_divide(F.col("unmatched").cast("double"), F.col("keys"))
    return per_run.withColumn("unmatched_share", share).withColumn(
        "flagged", F.coalesce(share > F.lit(float(threshold)), F.lit(False))
    )


def cross_run_double_sends(deliveries: DataFrame) -> DataFrame:
    """Renters a campaign messaged more than once, on one date or across dates."""
    per_date = _messages(deliveries, ["campaign_id", "renter_id", "run_date"])
    return (
        per_date.groupBy("campaign_id", "renter_id")
        .agg(
            F.sum("messages").cast("long").alias("messages"),
            F.count(F.lit(1)).cast("long").alias("run_dates"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
        )
        .where(F.col("messages") >= 2)
    )


def rerun_guard(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag reported runs whose campaign and date already have ledger rows."""
    runs = report.select("campaign_id", "run_date").distinct()
    rows = ledger.groupBy("campaign_id", "run_date").agg(F.count(F.lit(1)).alias("ledger_rows"))
    joined = runs.join(rows, ["campaign_id", "run_date"], "left")
    n = F.coalesce("ledger_rows", F.lit(0)).cast("long")
    return joined.select("campaign_id", "run_date", n.alias("ledger_rows"), (n > 0).alias("already_sent"))


def approx_reach(deliveries: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact messages and an approximate count of distinct renters per campaign.

    The renter count is a HyperLogLog++ sketch, merged across tasks; its
    relative standard deviation is ``relative_error``.
    """
    messages = (
        deliveries.select("campaign_id", "message_id")
        .where(F.col("message_id").isNotNull())
        .distinct()
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).cast("long").alias("messages"))
    )
    reach = deliveries.groupBy("campaign_id").agg(
        F.approx_count_distinct("renter_id", relative_error).cast("double").alias("reach_estimate")
    )
    return reach.join(messages, "campaign_id", "left").select(
        "campaign_id", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "reach_estimate"
    )


def union_sent_ids(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct (campaign_id, renter_id) pairs of both tables and where each is found."""
    left = ledger.select("campaign_id", "renter_id", F.lit(1).alias("_l"), F.lit(0).alias("_d"))
    right = deliveries.select("campaign_id", "renter_id", F.lit(0).alias("_l"), F.lit(1).alias("_d"))
    pairs = left.unionByName(right).groupBy("campaign_id", "renter_id").agg(
        F.max("_l").alias("_l"), F.max("_d").alias("_d")
    )
    source = (
        F.when((F.col("_l") == 1) & (F.col("_d") == 1), F.lit("both"))
        .when(F.col("_l") == 1, F.lit("ledger"))
        .otherwise(F.lit("deliveries"))
    )
    return pairs.select("campaign_id", "renter_id", source.alias("pair_source"))


def reach_by_channel(deliveries: DataFrame, config: DataFrame) -> DataFrame:
    """Distinct renters, messages and campaigns reached per channel and week.

    Weeks start on Monday (of the run date).  Deliveries of campaigns
    missing from the configuration form a NULL channel.  Counts are exact;
    each distinct count is a two-level aggregation keyed down to the id.
    """
    channels = config.select("campaign_id", "channel")
    tagged = deliveries.select("campaign_id", "run_date", "renter_id", "message_id").join(
        channels, "campaign_id", "left"
    ).withColumn("week_start", F.to_date(F.date_trunc("week", F.col("run_date"))))
    return tagged.groupBy("channel", "week_start").agg(
        F.count_distinct("campaign_id").cast("long").alias("campaigns"),
        F.count_distinct("message_id").cast("long").alias("messages"),
        F.count_distinct("renter_id").cast("long").alias("renters"),
    )
