"""Audience snapshots: one stored audience per campaign and run date.

A snapshot freezes the audience a run sends to, so later stages and
restarts read it instead of rebuilding it.  The store is one parquet
dataset partitioned by ``campaign_id`` and ``run_date``.  Writing a pair
overwrites exactly that pair's leaf folder, so an empty audience also
replaces a stale one, and other pairs are never touched.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions.dates import as_date
from reachflow.session import partition_folder, path_exists

def _leaf(store: str, campaign_id: str, run_date: dt.date | str) -> str:
    if not campaign_id:
        raise ValueError("a campaign id is required")
    return partition_folder(store, [("campaign_id", campaign_id), ("run_date", as_date(run_date))])


def write_snapshot(
    audience: DataFrame, store: str, campaign_id: str, run_date: dt.date | str
) -> str:
    """Store ``audience`` as the snapshot of one campaign and run date.

    The pair's folder is overwritten as a whole; an empty audience leaves
    an empty snapshot, never the earlier rows.  Returns the folder written.
    """
    leaf = _leaf(store, campaign_id, run_date)
    audience.select(*schemas.AUDIENCE_COLUMNS).write.mode("overwrite").parquet(leaf)
    return leaf


def write_snapshots(
    spark: SparkSession,
    by_date: DataFrame,
    store: str,
    campaign_id: str,
    dates: list[dt.date],
) -> None:
    """Store one snapshot per run date of ``by_date`` for ``dates`` only.

    Rows are written in one job with dynamic partition overwrite, which
    replaces exactly the dates that have rows; dates of the list without
    rows get an empty snapshot, so no stale audience survives for them.
    The rows are checkpointed first so the audience is computed once, and
    gathered by date in parts of bounded size, as the writer sorts each part.
    """
    _leaf(store, campaign_id, dates[0] if dates else dt.date(1970, 1, 1))
    rows = by_date.select("run_date", *schemas.AUDIENCE_COLUMNS)
    frozen = rows.hint("rebalance", F.col("run_date")).checkpoint()
    present = {r["run_date"] for r in frozen.select("run_date").distinct().collect()}
    base = partition_folder(store, [("campaign_id", campaign_id)])
    (
        frozen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(base)
    )
    empty = spark.createDataFrame([], schemas.AUDIENCE)
    for d in dates:
        if as_date(d) not in present:
            write_snapshot(empty, store, campaign_id, d)


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Every stored snapshot row, tagged with campaign_id and run_date."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schemas.SNAPSHOT)
    return spark.read.schema(schemas.SNAPSHOT).parquet(store)


def read_snapshot(
    spark: SparkSession, store: str, campaign_id: str, run_date: dt.date | str
) -> DataFrame:
    """The snapshot rows of one pair; none when the pair was never stored.

    Reads the pair's folder only (partition pruning on both columns).
    """
    leaf = _leaf(store, campaign_id, run_date)
    if not path_exists(spark, leaf):
        return spark.createDataFrame([], schemas.SNAPSHOT).select(
            "campaign_id", "run_date", *schemas.AUDIENCE_COLUMNS
        )
    return (
        read_snapshots(spark, store)
        .where((F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(as_date(run_date))))
        .select("campaign_id", "run_date", *schemas.AUDIENCE_COLUMNS)
    )


def read_recipients(
    spark: SparkSession, store: str, campaign_id: str, run_date: dt.date | str
) -> DataFrame:
    """Renter id and phone of one snapshot, exactly as stored."""
    return read_snapshot(spark, store, campaign_id, run_date).select("renter_id", "phone")


SNAPSHOT_LOG = "_snapshot_log"
LOG_SCHEMA = "campaign_id string, run_date date, audience_count bigint, ml_filtered boolean"


def record_snapshot(
    spark: SparkSession,
    store: str,
    campaign_id: str,
    run_date: dt.date | str,
    audience_count: int,
    ml_filtered: bool,
) -> None:
    """Append what a stored snapshot holds: its size and whether scores narrowed it.

    The log lives in a hidden folder of the store, which snapshot reads skip.
    """
    row = spark.createDataFrame(
        [(campaign_id, as_date(run_date), int(audience_count), bool(ml_filtered))], LOG_SCHEMA
    )
    row.write.mode("append").parquet(f"{store.rstrip('/')}/{SNAPSHOT_LOG}")


def read_snapshot_log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store.rstrip('/')}/{SNAPSHOT_LOG}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def logged_audience(
    spark: SparkSession, store: str, campaign_id: str, run_date: dt.date | str
) -> DataFrame | None:
    """The snapshot of one pair if it was stored to the end, else ``None``."""
    logged = read_snapshot_log(spark, store).where(
        (F.col("campaign_id") == F.lit(campaign_id)) & (F.col("run_date") == F.lit(as_date(run_date)))
    )
    return None if logged.isEmpty() else read_snapshot(spark, store, campaign_id, run_date)


def store_audience(
    spark: SparkSession,
    audience: DataFrame,
    store: str,
    campaign_id: str,
    run_date: dt.date | str,
    ml_filtered: bool,
) -> tuple[DataFrame, int]:
    """Write the snapshot, count it from storage and log it; returns (rows, count)."""
    write_snapshot(audience, store, campaign_id, run_date)
    stored = read_snapshot(spark, store, campaign_id, run_date)
    count = stored.count()
    record_snapshot(spark, store, campaign_id, run_date, count, ml_filtered)
    return stored, count
