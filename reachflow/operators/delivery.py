"""Delivery log analytics: classes, retries, events, outcomes and breakers.

The attempt log has one row per provider call.  Log shipping may repeat
rows; rows that agree on (campaign_id, dag_run_id, batch_id, attempt) are
copies of one call, so every operator first keeps one row per call.
Per-batch work is keyed by the batch, and per-run results are aggregated
from per-batch partials, so no run is gathered whole before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions import responses as RS
from reachflow.session import materialize

CALL_KEY = ["campaign_id", "dag_run_id", "batch_id", "attempt"]
BATCH_KEY = ["campaign_id", "dag_run_id", "batch_id"]
RUN_KEY = ["campaign_id", "dag_run_id"]

SENT = "sent"
PERMANENT_FAILURE = "permanent_failure"
RETRIES_EXHAUSTED = "retries_exhausted"
INCOMPLETE = "incomplete"
NOT_ATTEMPTED = "not_attempted"


def distinct_calls(attempts: DataFrame) -> DataFrame:
    """One row per provider call."""
    return attempts.dropDuplicates(CALL_KEY)


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Label every call with its response class and whether it is retried."""
    calls = distinct_calls(attempts).withColumn("response_class", RS.response_class())
    return calls.select(
        *CALL_KEY[:3],
        "attempt",
        "status_code",
        "response_class",
        RS.is_retryable().alias("retryable"),
    )


def retry_plan(attempts: DataFrame, max_attempts: int = RS.MAX_ATTEMPTS) -> DataFrame:
    """For each call: whether a retry follows and the bounds of its wait.

    A 429 with a usable Retry-After waits that many seconds plus jitter in
    [0, 1); every other retry backs off exponentially, 2^a to 2^(a+1) s.
    """
    calls = distinct_calls(attempts).withColumn("response_class", RS.response_class())
    retry = RS.is_retryable() & (F.col("attempt") < F.lit(max_attempts - 1))
    header = RS.retry_after_seconds()
    use_header = (F.col("status_code") == 429) & header.isNotNull()
    base = F.pow(F.lit(2.0), F.col("attempt").cast("double"))
    low = F.when(use_header, header).otherwise(base)
    high = F.when(use_header, header + F.lit(1.0)).otherwise(base * 2)
    return calls.select(
        *CALL_KEY,
        retry.alias("retry"),
        F.when(retry, low).alias("delay_min_s"),
        F.when(retry, high).alias("delay_max_s"),
    )


def delivery_events(attempts: DataFrame, max_attempts: int = RS.MAX_ATTEMPTS) -> DataFrame:
    """Leveled events per call, as a structured delivery log records them.

    ``batch_attempt`` (INFO) for every answered call; a WARNING per
    retryable class; ERROR ``batch_permanent_failure`` and ``batch_dropped``
    on a permanent failure, and ``batch_retries_exhausted`` with
    ``batch_dropped`` when the last allowed attempt is retryable.
    """
    calls = distinct_calls(attempts).withColumn("response_class", RS.response_class())
    cls = F.col("response_class")

    def ev(cond, name: str, level: str):
        return F.when(cond, F.struct(F.lit(name).alias("event"), F.lit(level).alias("level")))

    last = F.col("attempt") >= F.lit(max_attempts - 1)
    events = F.array_compact(
        F.array(
            ev(F.col("status_code").isNotNull(), "batch_attempt", "INFO"),
            ev(cls == RS.RATE_LIMITED, "rate_limited", "WARNING"),
            ev(cls == RS.TRANSIENT, "transient_error", "WARNING"),
            ev(cls == RS.EXCEPTION, "batch_exception", "WARNING"),
            ev(cls == RS.PERMANENT, "batch_permanent_failure", "ERROR"),
            ev(cls == RS.PERMANENT, "batch_dropped", "ERROR"),
            ev(RS.is_retryable(cls) & last, "batch_retries_exhausted", "ERROR"),
            ev(RS.is_retryable(cls) & last, "batch_dropped", "ERROR"),
        )
    )
    return calls.select(
        "campaign_id", "run_date", "dag_run_id", "batch_id", "attempt", "event_ts",
        F.explode(events).alias("e"),
    ).select(
        "campaign_id", "run_date", "dag_run_id", "batch_id", "attempt",
        F.col("e.event").alias("event"), F.col("e.level").alias("level"), "event_ts",
    )


def batch_outcomes(attempts: DataFrame, max_attempts: int = RS.MAX_ATTEMPTS) -> DataFrame:
    """Final state of every logged batch.

    ``sent`` if any call succeeded; else ``permanent_failure`` if any was
    permanent; else ``retries_exhausted`` after all attempts; else
    ``incomplete`` (the run stopped mid-batch).
    """
    calls = distinct_calls(attempts).withColumn("response_class", RS.response_class())
    cls = F.col("response_class")
    per_batch = calls.groupBy(*BATCH_KEY).agg(
        F.max("run_date").alias("run_date"),
        F.max("batch_size").alias("batch_size"),
        F.count_distinct("attempt").alias("attempts"),
        F.max_by("status_code", "attempt").alias("final_status_code"),
        F.max((cls == RS.SUCCESS).cast("int")).alias("_ok"),
        F.max((cls == RS.PERMANENT).cast("int")).alias("_perm"),
    )
    outcome = (
        F.when(F.col("_ok") == 1, F.lit(SENT))
        .when(F.col("_perm") == 1, F.lit(PERMANENT_FAILURE))
        .when(F.col("attempts") >= max_attempts, F.lit(RETRIES_EXHAUSTED))
        .otherwise(F.lit(INCOMPLETE))
    )
    return per_batch.select(
        "campaign_id", "run_date", "dag_run_id", "batch_id",
        F.col("batch_size").cast("int").alias("batch_size"),
        F.col("attempts").cast("int").alias("attempts"),
        F.col("final_status_code").cast("int").alias("final_status_code"),
        outcome.alias("outcome"),
    )


SENT_UNRECORDED = "sent_unrecorded"


def mark_unrecorded(outcomes: DataFrame, batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Relabel sent batches whose members the ledger lacks as ``sent_unrecorded``.

    ``batches`` is a stored batch table (campaign_id, run_date, dag_run_id,
    batch_id, renter_id).  Such a batch reached the provider but a rerun
    would send it again, so it counts as failed and carries a duplicate
    risk.
    """
    recorded = ledger.select("campaign_id", "run_date", "renter_id").distinct().withColumn("_rec", F.lit(1))
    members = batches.select("campaign_id", "run_date", "dag_run_id", "batch_id", "renter_id").join(
        recorded, ["campaign_id", "run_date", "renter_id"], "left"
    )
    missing = (
        members.groupBy(*BATCH_KEY)
        .agg(F.count_if(F.col("_rec").isNull()).alias("_missing"))
        .where(F.col("_missing") > 0)
        .withColumn("_unrecorded", F.lit(True))
        .select(*BATCH_KEY, "_unrecorded")
    )
    joined = outcomes.join(missing, BATCH_KEY, "left")
    outcome = F.when(
        (F.col("outcome") == F.lit(SENT)) & F.coalesce("_unrecorded", F.lit(False)), F.lit(SENT_UNRECORDED)
    ).otherwise(F.col("outcome"))
    return joined.withColumn("outcome", outcome).drop("_unrecorded")


def send_totals(outcomes: DataFrame) -> DataFrame:
    """Recipients sent and failed per run, from batch outcomes."""
    sent = F.col("outcome") == F.lit(SENT)
    return outcomes.groupBy(*RUN_KEY).agg(
        F.max("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum(F.when(sent, F.col("batch_size"))), F.lit(0)).cast("long").alias("recipients_sent"),
        F.coalesce(F.sum(F.when(~sent, F.col("batch_size"))), F.lit(0)).cast("long").alias("recipients_failed"),
    ).select("campaign_id", "run_date", "dag_run_id", "batches", "recipients_sent", "recipients_failed")


def _failed_flags(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(*BATCH_KEY, (F.col("outcome") != F.lit(SENT)).cast("int").alias("failed"))


POSITION_CHUNK = 4096


def run_positions(flags: DataFrame, chunk: int = POSITION_CHUNK) -> DataFrame:
    """Each batch's position among its run's logged batches, and failures so far.

    ``pos`` counts from 0 in ``batch_id`` order; ``failed_upto`` counts failed
    batches at positions up to and including ``pos``.  Batches are ranked
    inside chunks of ``chunk`` consecutive ids, and each chunk is shifted by
    the sizes of the run's earlier chunks, so a run with a very large share
    of all batches is still spread over many tasks.
    """
    tagged = materialize(flags.withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(chunk))))
    w_in = Window.partitionBy(*RUN_KEY, "_chunk").orderBy("batch_id")
    ranked = tagged.withColumn("_rn", F.row_number().over(w_in)).withColumn(
        "_frun", F.sum("failed").over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    )
    sizes = tagged.groupBy(*RUN_KEY, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("failed").alias("_f")
    )
    w_before = Window.partitionBy(*RUN_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *RUN_KEY,
        "_chunk",
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_noff"),
        F.coalesce(F.sum("_f").over(w_before), F.lit(0)).alias("_foff"),
    )
    return ranked.join(offsets, RUN_KEY + ["_chunk"]).select(
        *BATCH_KEY,
        "failed",
        (F.col("_noff") + F.col("_rn") - 1).cast("long").alias("pos"),
        (F.col("_foff") + F.col("_frun")).cast("long").alias("failed_upto"),
    )


def failure_streaks(outcomes: DataFrame, threshold: int = 3) -> DataFrame:
    """Where each run first has ``threshold`` failed batches in a row.

    Batches are ordered by ``batch_id``; a sent batch ends a streak.  A
    failed batch's streak is identified by the number of sent batches
    before it, so streaks are groups of an ordinary aggregation; the trip
    is the batch ``threshold - 1`` places after the start of the first long
    enough streak.
    """
    flags = _failed_flags(outcomes)
    pos = run_positions(flags)
    failed = pos.where(F.col("failed") == 1).withColumn(
        "_streak", F.col("pos") + 1 - F.col("failed_upto")
    )
    streaks = failed.groupBy(*RUN_KEY, "_streak").agg(
        F.count(F.lit(1)).alias("_len"), F.min("pos").alias("_start")
    )
    longest = streaks.groupBy(*RUN_KEY).agg(F.max("_len").alias("longest_streak"))
    trips = (
        failed.join(streaks.where(F.col("_len") >= threshold), RUN_KEY + ["_streak"])
        .where(F.col("pos") - F.col("_start") == F.lit(threshold - 1))
        .groupBy(*RUN_KEY)
        .agg(F.min("batch_id").alias("trip_batch_id"))
    )
    batches = pos.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("batches"))
    return (
        batches.join(longest, RUN_KEY, "left")
        .join(trips, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            F.col("batches").cast("long").alias("batches"),
            F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
            F.col("trip_batch_id").cast("long").alias("trip_batch_id"),
        )
    )


def rolling_failure_rate(outcomes: DataFrame, window: int = 20, rate: float = 0.5) -> DataFrame:
    """Failed batches among each batch and the ``window - 1`` logged before it.

    With running failure counts per position, the count over a window is
    the running count here minus the running count ``window`` places back,
    found by an equi-join on the position.  Only batches with a full window
    are returned; ``tripped`` marks those where at least ``rate * window``
    failed.
    """
    pos = run_positions(_failed_flags(outcomes))
    back = pos.select(
        *RUN_KEY, (F.col("pos") + F.lit(window)).alias("pos"), F.col("failed_upto").alias("_back")
    )
    full = pos.where(F.col("pos") >= F.lit(window - 1)).join(back, RUN_KEY + ["pos"], "left")
    failed_in_window = (F.col("failed_upto") - F.coalesce("_back", F.lit(0))).cast("long")
    return full.select(
        *BATCH_KEY,
        failed_in_window.alias("failed_in_window"),
        (failed_in_window >= F.lit(rate * window)).alias("tripped"),
    )


def delivery_metrics(attempts: DataFrame) -> DataFrame:
    """Per run: batches, calls, responses by class and retries by cause.

    A retry's cause is the class of the call before it in the same batch
    (attempt - 1).  The previous call is found within its batch, then
    per-batch partial sums are combined per run.
    """
    calls = distinct_calls(attempts).withColumn("response_class", RS.response_class())
    w = Window.partitionBy(*BATCH_KEY).orderBy("attempt")
    prev_cls = F.when(F.lag("attempt").over(w) == F.col("attempt") - 1, F.lag("response_class").over(w))
    with_prev = calls.withColumn("_prev", prev_cls)
    cls, prev = F.col("response_class"), F.col("_prev")
    per_run = with_prev.groupBy(*RUN_KEY).agg(
        F.max("run_date").alias("run_date"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(cls == RS.SUCCESS).alias("success"),
        F.count_if(cls == RS.RATE_LIMITED).alias("rate_limited"),
        F.count_if(cls == RS.TRANSIENT).alias("transient_error"),
        F.count_if(cls == RS.PERMANENT).alias("permanent_failure"),
        F.count_if(cls == RS.EXCEPTION).alias("exceptions"),
        F.count_if(prev == RS.RATE_LIMITED).alias("retries_429"),
        F.count_if(prev == RS.TRANSIENT).alias("retries_5xx"),
        F.count_if(prev == RS.EXCEPTION).alias("retries_exception"),
    )
    counts = ["batches", "attempts", "success", "rate_limited", "transient_error",
              "permanent_failure", "exceptions"]
    return per_run.select(
        "campaign_id", "run_date", "dag_run_id",
        *[F.col(c).cast("long").alias(c) for c in counts],
        (F.col("attempts") - F.col("batches")).cast("long").alias("retries"),
        *[F.col(c).cast("long").alias(c) for c in ("retries_429", "retries_5xx", "retries_exception")],
    )


METRIC_COLUMNS = [
    "campaign_id", "run_date", "dag_run_id", "batches", "attempts", "success", "rate_limited",
    "transient_error", "permanent_failure", "exceptions", "retries", "retries_429",
    "retries_5xx", "retries_exception",
]


def latency_histogram(attempts: DataFrame, width_ms: float = 100.0, last_bucket: int = 20) -> DataFrame:
    """Calls per status code and latency bucket; the last bucket is open-ended."""
    calls = distinct_calls(attempts).where(F.col("latency_ms").isNotNull())
    bucket = F.least(F.floor(F.col("latency_ms") / F.lit(float(width_ms))), F.lit(last_bucket)).cast("int")
    return (
        calls.groupBy("status_code", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("attempts"))
        .select(
            "status_code",
            "bucket",
            (F.col("bucket") * F.lit(float(width_ms))).alias("bucket_from_ms"),
            F.col("attempts").cast("long").alias("attempts"),
        )
    )


def failed_recipients(membership: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Members of batches that were not delivered, with the cause.

    Members of batches missing from the log are ``not_attempted``.  Repeated
    members are dropped last, when those of sent batches are gone.
    """
    joined = membership.select(*BATCH_KEY, "renter_id").join(
        outcomes.select(*BATCH_KEY, "outcome", "final_status_code"), BATCH_KEY, "left"
    )
    return joined.where(F.col("outcome").isNull() | (F.col("outcome") != F.lit(SENT))).select(
        *BATCH_KEY,
        "renter_id",
        F.coalesce(F.col("outcome"), F.lit(NOT_ATTEMPTED)).alias("outcome"),
        "final_status_code",
    ).distinct()


SKIPPED = "skipped"


def recipient_outcomes(
    audience: DataFrame, batches: DataFrame, outcomes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Each audience member's fate in one send.

    Members of a batch take the batch's outcome (``sent_unrecorded`` when
    the ledger lacks them); members without a batch were already recorded
    and are ``skipped``; members of batches that never reached the log are
    ``not_attempted``.
    """
    marked = mark_unrecorded(outcomes, batches, ledger).select(*BATCH_KEY, "outcome", "final_status_code")
    placed = batches.select(*BATCH_KEY, "renter_id").join(marked, BATCH_KEY, "left")
    members = audience.select("renter_id").where(F.col("renter_id").isNotNull()).distinct()
    joined = members.join(placed, "renter_id", "left")
    outcome = (
        F.when(F.col("batch_id").isNull(), F.lit(SKIPPED))
        .when(F.col("outcome").isNull(), F.lit(NOT_ATTEMPTED))
        .otherwise(F.col("outcome"))
    )
    return joined.select("renter_id", "batch_id", outcome.alias("outcome"), "final_status_code")
