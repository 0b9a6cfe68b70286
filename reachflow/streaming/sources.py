"""Streaming reads of source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachflow import schemas
from reachflow.session import path_exists
from reachflow.sources.tables import conform


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``name`` from ``folder`` as a stream, files in arrival order.

    All files that wait form one micro-batch, unless ``max_files_per_trigger``
    is given.  A micro-batch writes or rebuilds every day that it touches, which
    costs nearly as much for one file as for all of them.

    The table may be one ``<name>.parquet`` file or a ``<name>.parquet``
    folder that keeps receiving files.  The files present at the start are
    checked against the declared schema first, so a missing or mistyped
    column fails the job instead of streaming NULLs.
    """
    schema = schemas.SOURCES[name]
    target = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, target):
        if path_exists(spark, target):
            conform(spark.read.parquet(target), schema, name)
        return reader.parquet(target)
    conform(spark.read.parquet(target), schema, name)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
