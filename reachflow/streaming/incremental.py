"""Exact streaming results by recomputing only what each micro-batch touches.

Each micro-batch's raw rows are stored in partitions keyed by the batch id
(a replayed batch overwrites its own partitions, so a restart never stores
rows twice).  The result partitions the batch can affect are then
recomputed from every stored row of the partitions they depend on and
replaced with dynamic partition overwrite.  The final result therefore
equals the batch computation over all rows, late rows included, while each
micro-batch only reads the partitions it touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow.session import path_exists

BATCH_COL = "_batch"
FILES_PER_PARTITION = 4


def overwrite_partitions(df: DataFrame, path: str, cols: list[str], files: int = FILES_PER_PARTITION) -> None:
    """Replace the partitions present in ``df``, at most ``files`` files each.

    The salt hashes every column, so a partition with a very large share of
    the rows is still written by several tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files))
    (
        df.repartition(*[F.col(c) for c in cols], salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def store_batch(batch: DataFrame, batch_id: int, raw_store: str, part_cols: list[str]) -> None:
    """Store one micro-batch's rows under its own batch partitions."""
    overwrite_partitions(batch.withColumn(BATCH_COL, F.lit(int(batch_id))), raw_store, part_cols + [BATCH_COL])


def read_raw(spark: SparkSession, raw_store: str, schema: T.StructType, part_types: list[T.StructField]) -> DataFrame:
    full = T.StructType(schema.fields + part_types + [T.StructField(BATCH_COL, T.LongType(), True)])
    return spark.read.schema(full).parquet(raw_store).drop(BATCH_COL)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, keeping progress in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_result(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)
