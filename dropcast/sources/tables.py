"""Readers for the source tables.

Every reader declares its schema, so Spark skips schema inference and the
Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA, COURSES_SCHEMA, ENROLLMENTS_SCHEMA
from dropcast.sources.sinks import EXPORT_CSV


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_enrollments(spark: SparkSession, path: str) -> DataFrame:
    """The raw learner-course export, one row per stored row, values as stored.

    ``path`` holds Parquet, or CSV if it ends in ``.csv``: UTF-8 with a header
    line, a null as an empty field and empty text as a quoted empty field.  As
    text may hold line breaks, one task reads a CSV file from start to end: large
    exports should come as a folder of several files.
    """
    if path.rstrip("/").endswith(".csv"):
        return csv_scan(spark, path, ENROLLMENTS_SCHEMA, **EXPORT_CSV, multiLine=True, nullValue="\0", emptyValue="")
    return spark.read.schema(ENROLLMENTS_SCHEMA).parquet(path)


def read_activity_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw platform clickstream, one row per delivered event."""
    return spark.read.schema(ACTIVITY_LOG_SCHEMA).parquet(path)


def read_courses(spark: SparkSession, path: str) -> DataFrame:
    """The course-run catalog."""
    return spark.read.schema(COURSES_SCHEMA).parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` the declared types are used and no inference pass runs;
    without it Spark infers the types from the data (one extra scan).
    ``options`` go to the reader as they are; with Spark's defaults an empty
    field reads as null, so an export that must keep empty text apart from
    missing values should mark nulls with its own ``nullValue``.
    """
    reader = spark.read.options(**{"header": True, **options})
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
