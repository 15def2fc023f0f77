"""Intermediate tables in the session's shared folder.

A staged table is computed once, is read back as plain Parquet (so a lost
executor costs a re-read, not a recomputation of what led there) and lies where
all executors see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropcast.session import job_dir


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared folder and return it as a table read from there."""
    spark = frame.sparkSession
    path = job_dir(spark, f"stage/{name}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
