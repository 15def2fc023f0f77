"""The writing jobs end to end on sf0.01: outputs exist and agree with recomputation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dropcast.plans import completion_model as M
from dropcast.plans import enrollment_tables as T
from dropcast.plans.activity_rates import activity_rate_job
from dropcast.plans.prepare import prepare_job
from dropcast.sources.tables import table_path


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_prepare_job_reports_and_writes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="prepare-job-")
    result = prepare_job(spark, table_path(small_dir, "enrollments"), out)
    audit = T.row_audit_table(spark, small_dir).first()
    assert (result["n_loaded"], result["n_clean"]) == (audit["n_loaded"], audit["n_clean"])
    written = spark.read.parquet(result["prepared_path"])
    assert written.count() == audit["n_clean"]
    assert spark.read.parquet(result["row_audit_path"]).first()["n_clean"] == audit["n_clean"]
    weights = {r["label"]: r["weight"] for r in T.class_weights_table(spark, small_dir).collect()}
    assert result["weight_completed"] == pytest.approx(weights[1])
    assert result["weight_dropout"] == pytest.approx(weights[0])


def test_completion_model_job_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="model-job-")
    metrics = {r["metric"]: r["value"] for r in M.completion_model_job(spark, table_path(small_dir, "enrollments"), out).collect()}
    for name in ("prepared", "row_audit", "model", "model_parameters", "scored_test", "metrics", "reports"):
        assert os.path.isdir(os.path.join(out, name)), name
    scored = spark.read.parquet(os.path.join(out, "scored_test")).toPandas()
    assert metrics["accuracy"] == pytest.approx((scored["label"] == scored["prediction"]).mean())
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
    if (scored["label"] == 1).sum() >= 50:
        assert metrics["roc_auc"] >= 0.75
    assert ((scored["score"] > 0.5) == (scored["prediction"] == 1.0)).all()

    rescored = M.score_new_enrollments_job(
        spark, os.path.join(out, "prepared"), os.path.join(out, "model"), tempfile.mkdtemp(prefix="score-job-")
    )
    test_ids = spark.read.parquet(os.path.join(out, "scored_test")).select("enrollment_id", F.col("score").alias("s0"))
    joined = rescored.join(test_ids, "enrollment_id").select((F.abs(F.col("score") - F.col("s0")) < 1e-12).alias("ok"))
    assert joined.filter(~F.col("ok")).count() == 0


def test_activity_rate_job_writes_both_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="rate-job-")
    rates = activity_rate_job(spark, table_path(small_dir, "activity_log"), out)
    summary = spark.read.parquet(os.path.join(out, "rate_summary")).first()
    assert summary["total_events"] == rates.agg(F.sum("n")).first()[0]
    assert summary["peak_rate"] == rates.agg(F.max("n")).first()[0]


def test_command_line_prepare(spark, small_dir):
    from dropcast.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-prepare-")
    result = main(["prepare", "--input", table_path(small_dir, "enrollments"), "--out", out])
    assert spark.read.parquet(result["prepared_path"]).count() == result["n_clean"]


def test_prepare_job_writes_the_rule_audit(spark, small_dir):
    out = tempfile.mkdtemp(prefix="prepare-rules-")
    result = prepare_job(spark, table_path(small_dir, "enrollments"), out)
    written = {r["rule"]: (r["n_all"], r["n_kept"]) for r in spark.read.parquet(result["cleaning_rule_audit_path"]).collect()}
    lazy = {r["rule"]: (r["n_all"], r["n_kept"]) for r in T.cleaning_rule_audit_table(spark, small_dir).collect()}
    assert written == lazy and len(written) == 7


def test_changed_enrollments_give_a_new_model(spark, sf001, tmp_path):
    def coefficients():
        return [r["coefficient"] for r in M.fit_completion_model_table(spark, str(tmp_path)).collect()]

    stored = spark.read.parquet(f"{sf001}/enrollments.parquet")
    path = str(tmp_path / "enrollments.parquet")
    stored.write.parquet(path)
    first, scored = coefficients(), M.predict_test_rows_table(spark, str(tmp_path)).count()
    assert coefficients() == first
    # More rows arrive: the same learners again, with more events.
    stored.withColumn("nevents", stored["nevents"] * 3 + 1).write.mode("append").parquet(path)
    assert coefficients() != first
    assert M.predict_test_rows_table(spark, str(tmp_path)).count() == 2 * scored
