"""Cross-validation of the regularization strength."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.evaluate import roc_auc
from dropcast.operators.model import predict
from dropcast.plans.enrollment_tables import training_rows
from dropcast.plans.completion_model import model_ready_rows
from dropcast.plans.tuning import tune_regularization, tune_regularization_job


def test_test_rows_take_no_part_in_the_choice(spark, sf01):
    train, test = training_rows(spark, sf01), model_ready_rows(spark, sf01, "test")
    results, model = tune_regularization(train, test, strengths=(0.01, 1.0))
    other, _ = tune_regularization(train, test.withColumn(R.LABEL, 1 - F.col(R.LABEL)), strengths=(0.01, 1.0))
    rows, others = (sorted(frame.collect()) for frame in (results, other))
    assert [row[:3] for row in rows] == [row[:3] for row in others]
    assert [row["is_best"] for row in rows].count(True) == 1
    best = max(rows, key=lambda row: row["mean_auc"])
    assert best["is_best"] and [row["test_auc"] is None for row in rows] == [not row["is_best"] for row in rows]
    assert best["test_auc"] == roc_auc(predict(model, test, keep=[R.LABEL]), R.LABEL, "p1").first()[0]


def test_folds_without_a_class_are_skipped(spark, sf01):
    train = training_rows(spark, sf01)
    ids = [row[0] for row in train.where(F.col(R.LABEL) == 1).select(R.ENROLLMENT_ID).distinct().orderBy(R.ENROLLMENT_ID).limit(1).collect()]
    one = train.where((F.col(R.LABEL) == 0) | F.col(R.ENROLLMENT_ID).isin(ids))
    rows = tune_regularization(one, model_ready_rows(spark, sf01, "test"), strengths=(0.1, 0.01))[0].collect()
    assert {row["reg"]: (row["mean_auc"], row["is_best"]) for row in rows} == {0.1: (None, False), 0.01: (None, True)}


def test_job_saves_the_best_model(spark, sf01, tmp_path):
    results = tune_regularization_job(spark, f"{sf01}/enrollments.parquet", str(tmp_path)).collect()
    saved = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert [row["reg"] for row in results if row["is_best"]] == [saved.getRegParam()]
