"""CSV scan and report sink round trips."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import types as T

from dropcast.sources.schemas import ENROLLMENTS_SCHEMA
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import csv_scan

# Made-up export rows with the dirt a real export carries: nulls, empty text, NaN, commas and quotes in text.
ROWS = [
    (1, 10, "A/X.1x/2013_Spring", 1, 1, 0, 10, 200, 50, 12, 2, "0.9", 0.8, 0.7, "m", "1/9/12", "11/9/12", "high", 0.5),
    (2, 10, "A/X.1x/2013_Spring ", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    (3, 11, "a/x.1x/2013_spring", 0, 1, 1, 0, 0, 197757, 0, 0, "", float("nan"), 0.1, " m", "31/2/13", "", "medium ", 0.0),
    (4, 12, "B/Y.2x/2012_Fall", 0, 0, 0, 3, 5, 1, 1, 0, '1,0 "approx"', 0.25, float("nan"), "F", "4/3/2013", None, "LOW", None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_csv_scan_with_declared_schema_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="csv-scan-")
    df = spark.createDataFrame(ROWS, ENROLLMENTS_SCHEMA)
    # Spark's CSV writer trims surrounding white space unless told not to; a distinct null marker keeps
    # empty text apart from missing values.
    df.write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue="\\N"
    ).csv(folder)
    back = csv_scan(spark, folder, ENROLLMENTS_SCHEMA, nullValue="\\N")
    assert back.schema == ENROLLMENTS_SCHEMA
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    for g, e in zip(got, sorted(ROWS, key=lambda r: r[0])):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_csv_scan_infers_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-infer-")
    spark.createDataFrame(ROWS, ENROLLMENTS_SCHEMA).write.mode("overwrite").option("header", True).csv(folder)
    types = dict((f.name, f.dataType) for f in csv_scan(spark, folder).schema.fields)
    assert isinstance(types["ndays_act"], T.IntegerType)
    assert isinstance(types["e_value"], T.DoubleType)
    assert isinstance(types["grade"], T.StringType)


def test_report_sink_overwrites(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    report_sink(first, folder, "t")
    second = spark.createDataFrame([("b", 3)], "k string, n bigint")
    path = report_sink(second, folder, "t")
    assert [tuple(r) for r in read_report(spark, path).collect()] == [("b", 3)]
    assert read_report(spark, report_sink(first, folder, "t")).count() == 2


def test_csv_report_keeps_text_exact(spark):
    folder = tempfile.mkdtemp(prefix="sink-csv-")
    df = spark.createDataFrame([(" m", 1), ("medium ", 2)], "k string, n int")
    path = report_sink(df, folder, "t", fmt="csv")
    back = csv_scan(spark, path, T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())]))
    assert sorted(tuple(r) for r in back.collect()) == [(" m", 1), ("medium ", 2)]
