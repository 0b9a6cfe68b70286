"""The flagship audience kept current from day to day.

Each renter's searches in the 90-day window are carried from one run date to the
next: searches that arrived since are added, and those of the day that leaves
the window are taken off.  A day then costs its new rows and one row per active
renter, not a scan of 90 days.  Late rows count from the run date at which they
are there, and change no audience built before.

State lies in one folder: ``daily`` (searches per renter and day, by the run
date at which they arrived), ``counts`` (the carried counts per run date) and
``snapshots``.  Each date is written from the one before and replaces only its own
folders, so a date can be redone, and a stopped job goes on after the last
finished date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow import schemas
from reachflow.functions.dates import as_date, date_range, utc_date
from reachflow.operators import audience as A
from reachflow.plans.audience import audience_from_counts
from reachflow.session import partition_folder, path_exists
from reachflow.sources import snapshot as SN

DAILY = "renter_id string, day date, searches bigint, arrived date"
COUNTS = "renter_id string, search_count bigint"


def store_arrivals(activity: DataFrame, store: str, first: dt.date, begin: dt.date, last: dt.date) -> None:
    """Count the searches that arrive for the run dates ``begin`` to ``last``, in one pass.

    What arrived before ``first``, the date at which the state begins, counts from then on.
    """
    day = utc_date("event_timestamp")
    arrived = F.greatest(F.col("arrived"), F.date_add(day, 1), F.lit(first))
    searches = activity.where((F.col("event_type") == A.SEARCH) & F.col("renter_id").isNotNull() & day.isNotNull())
    daily = (
        searches.select("renter_id", day.alias("day"), arrived.alias("arrived"))
        .where(F.col("arrived").between(F.lit(begin), F.lit(last)) & (F.col("day") >= F.lit(first - dt.timedelta(days=A.WINDOW_DAYS))))
        .groupBy("renter_id", "day", "arrived")
        .agg(F.count("*").alias("searches"))
    )
    (
        daily.repartitionByRange("arrived", "day", "renter_id")
        .sortWithinPartitions("arrived", "day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrived").parquet(f"{store}/daily")
    )


def carried_counts(spark: SparkSession, store: str, first: dt.date, run_date: dt.date) -> DataFrame:
    """Searches per renter in the window of ``run_date``, from those of the day before; stored and read back."""
    daily = spark.read.schema(DAILY).parquet(f"{store}/daily")
    start = run_date - dt.timedelta(days=A.WINDOW_DAYS)
    came = daily.where((F.col("arrived") == F.lit(run_date)) & (F.col("day") >= F.lit(start)))
    changes = came.select("renter_id", "searches")
    if run_date > first:
        yesterday = run_date - dt.timedelta(days=1)
        gone = daily.where((F.col("day") == F.lit(start - dt.timedelta(days=1))) & (F.col("arrived") <= F.lit(yesterday)))
        before = spark.read.schema(COUNTS).parquet(partition_folder(f"{store}/counts", [("run_date", yesterday)]))
        changes = changes.union(before).union(gone.select("renter_id", -F.col("searches")))
    counts = changes.groupBy("renter_id").agg(F.sum("searches").alias("search_count")).where("search_count > 0")
    folder = partition_folder(f"{store}/counts", [("run_date", run_date)])
    counts.write.mode("overwrite").parquet(folder)
    return spark.read.schema(COUNTS).parquet(folder)


def incremental_audience(
    spark: SparkSession,
    activity: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    store: str,
    campaign_id: str,
    min_searches: int = A.MIN_SEARCHES,
) -> DataFrame:
    """Audiences of the run dates ``first`` to ``last``, one snapshot each; returns them with their date.

    ``activity`` has a column ``arrived``: the first run date for which a row is
    there.  ``first`` is the date at which the state in ``store`` begins; dates that are
    finished there are kept as they are.
    """
    first, last = as_date(first), as_date(last)
    snapshots = f"{store}/snapshots"

    def finished(day: dt.date) -> bool:
        parts = [("campaign_id", campaign_id), ("run_date", day)]
        return path_exists(spark, f"{partition_folder(snapshots, parts)}/_SUCCESS")

    due = [day for day in date_range(first, last) if not finished(day)]
    if due:
        due = date_range(due[0], last)
        store_arrivals(activity, store, first, due[0], last)
    for day in due:
        counts = carried_counts(spark, store, first, day).where(F.col("search_count") >= min_searches)
        SN.write_snapshot(audience_from_counts(counts, profiles, suppressions, day), snapshots, campaign_id, day)
    stored = SN.read_snapshots(spark, snapshots).where(
        (F.col("campaign_id") == campaign_id) & F.col("run_date").between(F.lit(first), F.lit(last))
    )
    return stored.select("run_date", *schemas.AUDIENCE_COLUMNS)
