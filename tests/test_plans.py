"""Physical-plan properties: pushed filters, pruned columns, no row-at-a-time Python, partitioned row windows."""

from __future__ import annotations

import os
import re

import pytest

from dropcast.plans import activity_rates as A
from dropcast.plans import enrollment_tables as T


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_cleaning_filters_reach_the_scan(spark, data_dir):
    plan = _plan(T.clean_enrollments_table(spark, data_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for expected in ("IsNotNull(Completed_or_Not)", "GreaterThanOrEqual(ndays_act,0)", "GreaterThanOrEqual(nevents,0)"):
        assert expected in pushed


def test_breakdowns_read_only_their_columns(spark, data_dir):
    plan = _plan(T.course_outcome_pivot_table(spark, data_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"course_id", "Completed_or_Not", "ndays_act", "nevents"}


@pytest.mark.parametrize(
    "table",
    [
        T.engagement_features_table,
        T.correlation_matrix_table,
        T.activity_histograms_table,
        T.cleaning_rule_audit_table,
        A.late_event_audit_table,
        A.event_rate_table,
    ],
)
def test_no_row_at_a_time_python(spark, data_dir, table):
    plan = _plan(table(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_row_level_windows_are_partitioned(spark, data_dir):
    late = _plan(A.late_event_audit_table(spark, data_dir))
    # The running maximum over log rows is partitioned by arrival range; only the per-range table is unpartitioned.
    assert re.search(r"Window \[max\(event_time#\d+\) windowspecdefinition\(_range#\d+", late)

    from pyspark.sql import functions as F

    from dropcast.operators.evaluate import roc_curve

    scored = spark.range(0, 500).select(
        (F.col("id") % 5 == 0).cast("int").alias("label"), (F.col("id") % 97 / 97.0).alias("score")
    )
    roc = _plan(roc_curve(scored, buckets=4))
    assert re.search(r"windowspecdefinition\(bucket#\d+, threshold#\d+ DESC", roc)
