"""The daily campaign run as one function chaining Spark jobs.

Steps: the campaign's score decision (when it has a model), the audience
(scored or not), its snapshot, the size gate against the report history,
the send, and one report row.  A skip or a fail sends nothing and is still
reported, with its status.  Any scheduler can call :func:`campaign_run`;
it reads no clock for its logic, only to time itself.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.dates import as_date
from reachflow.operators import runs as R
from reachflow.operators import scoring as S
from reachflow.plans import audience as PA
from reachflow.plans import send as SEND
from reachflow.session import materialize, new_store
from reachflow.sources import report as RP
from reachflow.sources import snapshot as SN
from reachflow.sources.tables import read_activity, read_source

TABLES = ("renter_activity", "renter_profiles", "suppression_list", "renter_send_scores", "campaign_config")


@dataclass
class RunStores:
    snapshots: str
    ledger: str
    attempts: str
    batches: str
    report: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "RunStores":
        return cls(*(new_store(spark, n) for n in ("snapshots", "ledger", "attempts", "batches", "report")))

    def send_stores(self) -> SEND.SendStores:
        return SEND.SendStores(ledger=self.ledger, attempts=self.attempts, batches=self.batches)


def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = {name: read_source(spark, source_dir, name) for name in TABLES}
    return tables | {"renter_activity": read_activity(spark, source_dir)}


def _report_row(
    spark: SparkSession,
    campaign_id: str,
    run_date: dt.date,
    dag_run_id: str,
    status: str,
    audience_count: int = 0,
    totals: DataFrame | None = None,
    elapsed: float = 0.0,
) -> DataFrame:
    if totals is not None:
        return totals.select(
            "campaign_id", "run_date", "audience_count", "total_sent", "total_failed", "total_skipped",
            F.lit(float(elapsed)).alias("elapsed_seconds"), F.lit(dag_run_id).alias("dag_run_id"),
            F.lit(status).alias("status"),
        )
    return spark.createDataFrame(
        [(campaign_id, run_date, int(audience_count), 0, 0, 0, float(elapsed), dag_run_id, status)],
        "campaign_id string, run_date date, audience_count bigint, total_sent bigint, total_failed bigint, "
        "total_skipped bigint, elapsed_seconds double, dag_run_id string, status string",
    )


def _shared_audience(tables: dict[str, DataFrame], run_date: dt.date) -> DataFrame:
    return PA.build_audience(
        tables["renter_activity"], tables["renter_profiles"], tables["suppression_list"], run_date
    )


def campaign_run(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    campaign_id: str,
    run_date: dt.date | str,
    dag_run_id: str,
    client_factory: SEND.ProviderFactory,
    stores: RunStores,
    window_days: int = R.HISTORY_DAYS,
    factor: float = R.GATE_FACTOR,
    sleep: Callable[[float], None] | None = time.sleep,
    audience: DataFrame | None = None,
    **send_options,
) -> DataFrame:
    """Run one campaign for one date and return its report row, as stored.

    A campaign and date with a stored snapshot is resumed: its audience stays
    as it was, whatever the sources hold now.  ``audience`` is the date's
    audience before scores, if the caller has it already.
    """
    if not dag_run_id:
        raise ValueError("a run id is required")
    started = time.monotonic()
    d = as_date(run_date)
    snapshot = SN.logged_audience(spark, stores.snapshots, campaign_id, d)
    config = tables["campaign_config"].where(F.col("campaign_id") == F.lit(campaign_id))
    if config.limit(1).count() == 0:
        config = spark.createDataFrame(
            [(campaign_id, None, None, None, None, None, None)], tables["campaign_config"].schema
        )
    scores = tables["renter_send_scores"]
    decision = None
    if snapshot is None:
        decision = S.score_fallback(config, S.score_freshness(config, scores, d)).first()["decision"]

    def finish(status: str, count: int = 0, totals: DataFrame | None = None) -> DataFrame:
        row = _report_row(spark, campaign_id, d, dag_run_id, status, count, totals, time.monotonic() - started)
        RP.append_report(row, stores.report)
        return RP.read_report(spark, stores.report).where(
            (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(d))
            & (F.col("dag_run_id") == F.lit(dag_run_id))
        )

    if decision in (S.SKIP, S.FAIL):
        return finish("skipped" if decision == S.SKIP else "failed")
    if snapshot is None:
        members = _shared_audience(tables, d) if audience is None else audience
        if decision == S.FILTER:
            cfg = config.first()
            # No score reaches a missing threshold.
            threshold = math.inf if cfg["score_threshold"] is None else cfg["score_threshold"]
            members = PA.scored_audience(members, scores, d, cfg["model_version"], threshold)
        snapshot, count = SN.store_audience(spark, members, stores.snapshots, campaign_id, d, decision == S.FILTER)
    else:
        count = snapshot.count()
    hist = R.history_for_date(RP.read_report(spark, stores.report), d, window_days).where(
        F.col("campaign_id") == F.lit(campaign_id)
    ).first()
    hist_avg = float(hist["hist_avg"]) if hist and hist["hist_avg"] is not None else 0.0
    if count == 0:
        return finish("skipped")
    if hist_avg > 0 and count > factor * hist_avg:
        return finish("failed", count)
    result = SEND.campaign_send(
        spark, snapshot, campaign_id, d, dag_run_id, client_factory, stores.send_stores(),
        sleep=sleep, **send_options,
    )
    return finish("success" if result.stopped_at_wave is None else "failed", count, result.totals)


def run_campaigns(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    run_date: dt.date | str,
    dag_run_id: str,
    client_factory: SEND.ProviderFactory,
    stores: RunStores,
    **options,
) -> DataFrame:
    """Run every configured campaign for one date, one after another.

    Campaigns run in turn because they share the provider's rate limit.  The
    audience that they have in common is built once.
    Returns the report rows of this run id for the date.
    """
    d = as_date(run_date)
    audience = materialize(_shared_audience(tables, d))
    named = tables["campaign_config"].select("campaign_id").where("campaign_id is not null").distinct()
    for row in named.orderBy("campaign_id").toLocalIterator():
        campaign_run(
            spark, tables, row["campaign_id"], d, dag_run_id, client_factory, stores, audience=audience, **options
        )
    return RP.read_report(spark, stores.report).where(
        (F.col("run_date") == F.lit(d)) & (F.col("dag_run_id") == F.lit(dag_run_id))
    )
