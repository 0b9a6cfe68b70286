"""Loading raw renter activity into a table partitioned by event date.

Rows without a renter id or an event time cannot be used by any window;
they are set aside in a quarantine with the reason instead of being
dropped silently.  Values are stored as they arrived (no trimming or case
folding) and repeated rows are kept: the source has no event id, so every
row is an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow import schemas
from reachflow.functions.dates import utc_date
from reachflow.session import path_exists

EVENTS = T.StructType(schemas.RENTER_ACTIVITY.fields + [T.StructField("event_date", T.DateType(), True)])
QUARANTINE = T.StructType(schemas.RENTER_ACTIVITY.fields + [T.StructField("reason", T.StringType(), True)])


def usable(activity: DataFrame) -> DataFrame:
    """Rows with a renter id and an event time, tagged with their UTC date."""
    return activity.where(
        F.col("renter_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).withColumn("event_date", utc_date("event_timestamp"))


def quarantined(activity: DataFrame) -> DataFrame:
    """Rows that no window can use, with the reason."""
    no_id, no_ts = F.col("renter_id").isNull(), F.col("event_timestamp").isNull()
    reason = (
        F.when(no_id & no_ts, F.lit("missing renter_id and event_timestamp"))
        .when(no_id, F.lit("missing renter_id"))
        .otherwise(F.lit("missing event_timestamp"))
    )
    return activity.where(no_id | no_ts).withColumn("reason", reason)


FILES_PER_DAY = 8


def clustered_by_day(events: DataFrame, files_per_day: int = FILES_PER_DAY) -> DataFrame:
    """Spread each event date over ``files_per_day`` files, sorted for pruning.

    The salt hashes renter and time, so one busy renter is spread too; rows
    are sorted by event type and renter inside each file, so parquet
    statistics let a ``search`` filter skip whole row groups.
    """
    salt = F.pmod(F.xxhash64("renter_id", "event_timestamp"), F.lit(files_per_day))
    return events.repartition(F.col("event_date"), salt).sortWithinPartitions(
        "event_date", "event_type", "renter_id", "event_timestamp"
    )


def ingest_activity(
    activity: DataFrame, events_store: str, quarantine_store: str, load_id: str, files_per_day: int = FILES_PER_DAY
) -> None:
    """Store usable rows by event date and quarantine the rest.

    ``load_id`` names one delivery of the source.  Only partitions of that
    load are replaced, so rerunning it stores the same rows rather than twice
    as many, and a late row joins the earlier rows of its own event date.
    """
    (
        clustered_by_day(usable(activity), files_per_day)
        .withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "load_id")
        .parquet(events_store)
    )
    (
        quarantined(activity)
        .withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(quarantine_store)
    )


def read_events(spark: SparkSession, events_store: str) -> DataFrame:
    if not path_exists(spark, events_store):
        return spark.createDataFrame([], EVENTS)
    return spark.read.schema(EVENTS).parquet(events_store).select(EVENTS.names)


def read_quarantine(spark: SparkSession, quarantine_store: str) -> DataFrame:
    if not path_exists(spark, quarantine_store):
        return spark.createDataFrame([], QUARANTINE)
    return spark.read.schema(QUARANTINE).parquet(quarantine_store).select(QUARANTINE.names)
