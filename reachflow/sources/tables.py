"""Typed reads of the source tables.

Each source is read with its declared column names and types.  A missing
column or a column of another type fails the read instead of silently
turning into NULLs.  Two physical encodings are accepted because they
carry the same values: a UTC wall-clock ``timestamp_ntz`` for a declared
timestamp, and a narrower integer for a declared ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow import schemas
from reachflow.session import use_utc


class SchemaMismatch(ValueError):
    """A source does not carry its declared columns and types."""


_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.TimestampType(): (T.TimestampNTZType(),),
    T.DoubleType(): (T.FloatType(),),
}


def conform(df: DataFrame, schema: T.StructType, name: str = "source", also: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of ``df`` with their declared types, and those of ``also`` that it has.

    Raises :class:`SchemaMismatch` for a missing column or a column whose
    type is neither the declared one nor a lossless encoding of it.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have = actual[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif have in _WIDENING.get(field.dataType, ()):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*cols, *(c for c in also if c in actual))


def table_path(root: str, name: str) -> str:
    """Location of a source table below a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    use_utc(spark)
    schema = schemas.SOURCES[name]
    return conform(spark.read.parquet(table_path(root, name)), schema, name)


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """Renter activity, with ``event_date`` where the table is partitioned by it, so that scans can skip days."""
    use_utc(spark)
    name = "renter_activity"
    return conform(spark.read.parquet(table_path(root, name)), schemas.SOURCES[name], name, ("event_date",))


def scan_sources(
    activity: DataFrame, profiles: DataFrame, suppressions: DataFrame
) -> DataFrame:
    """What each audience source holds: rows, NULL ids and distinct renters.

    ``distinct_renters`` is exact; each branch is one aggregation whose
    partial step runs before the shuffle on ``renter_id``.
    """

    def summary(df: DataFrame, source: str) -> DataFrame:
        per_renter = df.groupBy("renter_id").agg(F.count(F.lit(1)).alias("n"))
        return per_renter.agg(
            F.lit(source).alias("source"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("renter_id").isNull(), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("null_renter_ids"),
            F.count("renter_id").cast("long").alias("distinct_renters"),
        )

    return (
        summary(activity, "renter_activity")
        .unionByName(summary(profiles, "renter_profiles"))
        .unionByName(summary(suppressions, "suppression_list"))
    )
