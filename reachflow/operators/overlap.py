"""How many renters any two campaigns both messaged, from stored daily sketches.

A theta sketch per campaign and run date is all that is stored.  Sketches
merge and intersect, so any stretch of days is answered without reading the
deliveries again, and a new day only adds its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.dates import as_date

#: A sketch keeps 2^14 hashes (128 KB).  The standard error is then below 1% of both campaigns' renters together.
SKETCH_SIZE = 14
#: Pairs are formed in BLOCKS x BLOCKS tasks, for which every sketch is copied BLOCKS times.
BLOCKS = 4


def renter_sketches(deliveries: DataFrame) -> DataFrame:
    """One sketch of the distinct renters per run date and campaign; rows without either are left out."""
    renter = F.when(F.col("renter_id").isNotNull(), F.xxhash64("renter_id"))
    return (
        deliveries.where(F.col("run_date").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("run_date", "campaign_id")
        .agg(F.theta_sketch_agg(renter, SKETCH_SIZE).alias("renters"))
    )


def store_sketches(deliveries: DataFrame, store: str) -> None:
    """Store the sketches of the run dates in ``deliveries``, replacing those dates and no others."""
    (
        renter_sketches(deliveries)
        .repartition("run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(store)
    )


def read_sketches(spark: SparkSession, store: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Stored sketches of the run dates from ``first`` to ``last``, both included."""
    stored = spark.read.schema("campaign_id string, renters binary, run_date date").parquet(store)
    return stored.where(F.col("run_date").between(F.lit(as_date(first)), F.lit(as_date(last))))


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimated renters of every two campaigns, and how many of them both messaged.

    Pairs that share nobody have a row too.  ``campaign_a`` is the smaller id.
    """
    merged = sketches.groupBy("campaign_id").agg(F.theta_union_agg("renters", SKETCH_SIZE).alias("renters"))
    own = F.pmod(F.xxhash64("campaign_id"), F.lit(BLOCKS)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    left = merged.select(
        own.alias("row"), each.alias("column"), F.col("campaign_id").alias("campaign_a"), F.col("renters").alias("a")
    )
    right = merged.select(
        each.alias("row"), own.alias("column"), F.col("campaign_id").alias("campaign_b"), F.col("renters").alias("b")
    )
    return (
        left.join(right, ["row", "column"])
        .where(F.col("campaign_a") < F.col("campaign_b"))
        .select(
            "campaign_a",
            "campaign_b",
            F.theta_sketch_estimate("a").cast("double").alias("renters_a"),
            F.theta_sketch_estimate("b").cast("double").alias("renters_b"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared"),
        )
    )
