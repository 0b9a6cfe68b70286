"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reachflow.session import new_store

#: Folders made by each running function that :func:`tidy` wraps, the innermost last.
_FOLDERS: list[list[str]] = []


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_folder(spark: SparkSession, label: str) -> str:
    """A new shared folder that the file system deletes when the application ends."""
    path = new_store(spark, label)
    place, files = _file_system(spark, path)
    files.mkdirs(place)
    files.deleteOnExit(place)
    if _FOLDERS:
        _FOLDERS[-1].append(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as parquet to the shared folder and read it back.

    Later steps read the table instead of computing ``df`` again, so a lost
    executor costs them one stage.
    """
    path = f"{new_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``job`` returns and delete the folders that it made on the way."""

    @functools.wraps(job)
    def run(*args, **options) -> DataFrame:
        _FOLDERS.append([])
        try:
            result = job(*args, **options)
        finally:
            made = _FOLDERS.pop()
        result = stored(result)
        for path in made:
            place, files = _file_system(result.sparkSession, path)
            files.delete(place, True)
        return result

    return run
