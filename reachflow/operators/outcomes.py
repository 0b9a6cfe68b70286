"""What renters did after a message or a score: attribution and calibration.

Both questions match two streams of a renter's rows by time.  Time is cut into
buckets as long as the window that matters, so a match lies in the same or the
neighbouring bucket and no range join is needed; a renter with very many rows
is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.dates import MICROS_PER_DAY, utc_date
from reachflow.operators.scoring import PROB, pick_latest_score

START, COMPLETE, LEASE = "application_start", "application_complete", "lease_signed"
WINDOW_DAYS = 7
BANDS = 10


def _bucket(time: str, days: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(days * MICROS_PER_DAY))


def distinct_messages(deliveries: DataFrame) -> DataFrame:
    """Provider deliveries with copies of a message counted once."""
    return deliveries.dropDuplicates(["message_id"])


def credited_events(messages: DataFrame, events: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each event with the message that last reached its renter less than ``days`` before.

    ``messages`` has campaign_id, message_id, renter_id and accepted_at,
    ``events`` renter_id, event_type and event_timestamp.  A message sent at
    the very time of the event counts; of messages sent together, the smallest id does.
    Events that no message precedes in time are left out, and so are rows
    without a renter or a time.

    An as-of join: messages and events are sorted together, and the last
    message is carried forward.  Messages also enter the next bucket, where
    they may still count.
    """
    sent = messages.where("renter_id is not null and accepted_at is not null").select(
        "renter_id",
        F.explode(F.array(_bucket("accepted_at", days), _bucket("accepted_at", days) + 1)).alias("bucket"),
        F.col("accepted_at").alias("time"),
        F.struct("accepted_at", "message_id", "campaign_id").alias("message"),
    )
    done = events.where("renter_id is not null and event_timestamp is not null").select(
        "renter_id", _bucket("event_timestamp", days).alias("bucket"), F.col("event_timestamp").alias("time"), "event_type"
    )
    order = Window.partitionBy("renter_id", "bucket").orderBy(
        "time", F.col("message").isNull(), F.desc("message.message_id")
    )
    carried = sent.unionByName(done, allowMissingColumns=True).withColumn(
        "last", F.last("message", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    recent = F.unix_micros("time") - F.unix_micros("last.accepted_at") < days * MICROS_PER_DAY
    return carried.where(F.col("message").isNull() & recent).select(
        "renter_id", "event_type", F.col("time").alias("event_timestamp"), "last.message_id", "last.campaign_id"
    )


def conversion_attribution(deliveries: DataFrame, activity: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per campaign: messages, renters messaged, and applications and leases credited to it.

    An event is credited to one message at most (:func:`credited_events`);
    repeated event rows all count.
    """
    messages = distinct_messages(deliveries).select("campaign_id", "message_id", "renter_id", "accepted_at")
    events = activity.where(F.col("event_type").isin(START, COMPLETE, LEASE)).select(
        "renter_id", "event_type", "event_timestamp"
    )
    credited = credited_events(messages, events, days)
    # One row per campaign and renter first, so that distinct renters are plain counts.
    both = messages.select("campaign_id", "renter_id", F.lit("message").alias("kind")).unionByName(
        credited.select("campaign_id", "renter_id", F.col("event_type").alias("kind"))
    )
    kinds = {"messages": "message", "application_starts": START, "application_completes": COMPLETE, "leases": LEASE}
    per_renter = both.groupBy("campaign_id", "renter_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()),
        F.max(F.col("kind") != "message").alias("converted"),
    )
    totals = per_renter.groupBy("campaign_id").agg(
        *(F.sum(name).alias(name) for name in kinds),
        F.count("renter_id").alias("renters"),
        F.count_if("converted").alias("converted_renters"),
    )
    return totals.select(
        "campaign_id", "messages", "renters", "application_starts", "application_completes", "leases", "converted_renters"
    )


def with_outcome(scores: DataFrame, activity: DataFrame, event_type: str = START, days: int = WINDOW_DAYS) -> DataFrame:
    """Add ``converted``: whether the renter has such an event after ``scored_at``, ``days`` later at most.

    Each renter's events are reduced to the last one of every bucket and the
    first one of the bucket after it, which answer the question for any time.
    """
    events = activity.where((F.col("event_type") == event_type) & F.col("renter_id").isNotNull())
    time, none = F.col("event_timestamp"), F.lit(None).cast("timestamp")

    def entry(bucket: Column, here: Column, following: Column) -> Column:
        return F.struct(bucket.alias("bucket"), here.alias("here"), following.alias("next"))

    bucket = _bucket("event_timestamp", days)
    times = events.select("renter_id", F.inline(F.array(entry(bucket, time, none), entry(bucket - 1, none, time))))
    known = times.groupBy("renter_id", "bucket").agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
    soon = F.unix_micros("first_next") - F.unix_micros("scored_at") <= days * MICROS_PER_DAY
    converted = F.coalesce(F.col("last_here") > F.col("scored_at"), F.lit(False)) | F.coalesce(soon, F.lit(False))
    return (
        scores.withColumn("bucket", _bucket("scored_at", days))
        .join(known, ["renter_id", "bucket"], "left")
        .select(*scores.columns, converted.alias("converted"))
    )


def score_calibration(scores: DataFrame, activity: DataFrame, cutoff, days: int = WINDOW_DAYS) -> DataFrame:
    """Mean predicted probability against the share that converted, per model and tenth of the score range.

    Takes each renter's latest score of every UTC scoring date whose outcome
    is known at ``cutoff``.  Scores that are NULL, NaN or outside 0 to 1 drop out.
    """
    dated = scores.withColumn("score_date", utc_date("scored_at"))
    known = F.unix_micros("scored_at") + days * MICROS_PER_DAY <= F.unix_micros(F.lit(cutoff))
    latest = pick_latest_score(dated, ["score_date"]).where(F.col(PROB).between(0.0, 1.0) & known)
    # Compared with the bounds themselves, so that rounding moves no score into another band.
    band = sum((F.col(PROB) >= F.lit(b / BANDS)).cast("int") for b in range(1, BANDS))
    bands = (
        with_outcome(latest, activity, START, days)
        .groupBy("model_version", band.alias("band"))
        .agg(F.count("*").alias("scores"), F.avg(PROB).alias("mean_score"), F.count_if("converted").alias("converted"))
    )
    share = F.col("converted") / F.col("scores")
    return bands.select("*", share.alias("converted_share"), (F.col("mean_score") - share).alias("gap"))


def suggested_thresholds(calibration: DataFrame, share: float) -> DataFrame:
    """Per model, the lowest score from which at least ``share`` convert; NULL if no band reaches it.

    Observed shares need not rise with the score.  Neighbouring bands that
    fall are pooled until they rise (monotone regression), so a lucky small band
    doesn't set the threshold.  A model has at most ten bands.
    """
    listed = calibration.groupBy("model_version").agg(
        F.array_sort(F.collect_list(F.struct("band", "scores", "converted"))).alias("bands")
    )
    places = F.sequence(F.lit(1), F.size("bands"))

    def pooled(first: Column, last: Column) -> Column:
        part = F.slice("bands", first, last - first + 1)
        none = F.lit(0).cast("bigint")
        converted = F.aggregate(part, none, lambda total, band: total + band["converted"])
        return converted / F.aggregate(part, none, lambda total, band: total + band["scores"])

    # The fit of a band is the highest over all starts of the lowest mean over all ends around it.
    def fitted(place: Column) -> Column:
        starts, ends = F.sequence(F.lit(1), place), F.sequence(place, F.size("bands"))
        return F.array_max(F.transform(starts, lambda a: F.array_min(F.transform(ends, lambda b: pooled(a, b)))))

    enough = F.filter(places, lambda place: fitted(place) >= share)
    first = F.get("bands", F.get(enough, F.lit(0)) - 1)["band"]
    return listed.select("model_version", (first / BANDS).alias("threshold"))
