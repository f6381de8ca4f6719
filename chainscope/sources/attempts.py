"""Folders of jobs that can be stopped at any time and run again.

Every write goes to a folder of its own, where Spark leaves a marker once all
rows are there.  Readers take folders with a marker only, so what an
interrupted write left behind is neither read nor in the way of the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_attempt(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/attempt=a{uuid.uuid4().hex}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``; none if its folder doesn't exist.  Any other storage error is raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def finished_attempts(spark: SparkSession, folders: str) -> list[str]:
    """The complete writes in the folders that match a pattern."""
    return [path.removesuffix("/_SUCCESS") for path in matching(spark, f"{folders}/attempt=*/_SUCCESS")]
