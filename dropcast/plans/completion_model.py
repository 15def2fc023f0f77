"""Train, apply and evaluate the course-completion model.

One model is fitted per Spark application and state of the stored enrollments
and shared by the model tables below (fitting is the expensive, iterative step; every table
derived from it is a cheap lazy plan).  The fitted pipeline is saved below the
session's shared folder.
"""

from __future__ import annotations

import logging
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.evaluate import (
    calibration,
    group_metrics,
    metrics_summary,
    roc_curve,
)
from dropcast.operators.model import feature_importance, fit_logistic, model_parameters, predict, standardize
from dropcast.plans.enrollment_tables import MODEL_READY_SQL, TRAIN_SQL, training_rows, with_split
from dropcast.plans.prepare import PREPARED_SQL, engagement_features, load_clean, model_ready, prepare_job
from dropcast.plans.reports import report_tables_job, write_report_tables
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import table_path

LOG = logging.getLogger("dropcast")
_LOCK = threading.RLock()
_MODELS: dict[tuple, PipelineModel] = {}
_SCORED: dict[tuple, str] = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Identifies the application and the stored enrollments: each file's name, size and time of change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "enrollments"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    stored = sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files)
    return spark.sparkContext.applicationId, *stored


def fit_prepared(train: DataFrame) -> PipelineModel:
    """Fit the recipe's model on model-ready training rows."""
    return fit_logistic(train, R.FEATURES, R.LABEL, R.WEIGHT, R.MAX_ITER, R.REG_PARAM, R.ELASTIC_NET)


def fitted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model fitted on ``data_dir``'s training rows, fitted again only if the stored rows change, and saved."""
    key = _input_state(spark, data_dir)
    with _LOCK:
        model = _MODELS.get(key)
        if model is None:
            model = fit_prepared(training_rows(spark, data_dir))
            path = f"{job_dir(spark, 'completion_model')}/model"
            model.write().overwrite().save(path)
            LOG.info("completion model for %s fitted and saved to %s", data_dir, path)
            _MODELS[key] = model
    return model


def model_ready_rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Clean, model-ready rows with their features, optionally only one split ('train' or 'test').

    Scoring needs no class weight, so this skips the weight aggregate.
    """
    df = with_split(engagement_features(load_clean(spark, data_dir))).filter(model_ready())
    return df if split is None else df.filter(F.col("split") == split)


def standardized_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, scaled)`` for all model-ready rows, scaled with the training statistics."""
    return standardize(fitted_model(spark, data_dir), model_ready_rows(spark, data_dir), keep=[R.ENROLLMENT_ID])


def _standardized_sql() -> str:
    stats = ", ".join(
        f"avg(CAST({f} AS DOUBLE)) AS m{i}, stddev_samp(CAST({f} AS DOUBLE)) AS s{i}" for i, f in enumerate(R.FEATURES)
    )
    scaled = ", ".join(
        f"CASE WHEN s{i} > 0 THEN (CAST({f} AS DOUBLE) - m{i}) / s{i} ELSE CAST(0 AS DOUBLE) END"
        for i, f in enumerate(R.FEATURES)
    )
    return f"""
WITH ready AS (SELECT * FROM ({PREPARED_SQL}) p WHERE {MODEL_READY_SQL}),
st AS (SELECT {stats} FROM ready WHERE {TRAIN_SQL})
SELECT enrollment_id, [{scaled}] AS scaled FROM ready, st
"""


# Check SQL: every model-ready row scaled with the training rows' means and sample deviations.
STANDARDIZED_FEATURES_SQL = _standardized_sql()


def fit_completion_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted parameters: per-feature mean, std and coefficient, plus the intercept."""
    return model_parameters(spark, fitted_model(spark, data_dir), R.FEATURES)


def scored_test_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the scored test rows, written once per fitted model and read by every table that needs them."""
    key = _input_state(spark, data_dir)
    with _LOCK:
        path = _SCORED.get(key)
        if path is None:
            test = model_ready_rows(spark, data_dir, "test")
            scored = predict(fitted_model(spark, data_dir), test, keep=[R.ENROLLMENT_ID, R.LABEL]).select(
                R.ENROLLMENT_ID, F.col(R.LABEL).cast("int").alias("label"), "margin", "p0", "p1", "prediction"
            )
            path = report_sink(scored, job_dir(spark, "scored_test_rows"), "scored_test")
            _SCORED[key] = path
    return path


def predict_test_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, label, margin, p0, p1, prediction)`` for the model-ready test rows."""
    return read_report(spark, scored_test_path(spark, data_dir))


def completion_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, label, score)`` with score the probability of completion."""
    return predict_test_rows_table(spark, data_dir).select(R.ENROLLMENT_ID, "label", F.col("p1").alias("score"))


def feature_importance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute standardized coefficient, the largest flagged."""
    return feature_importance(fit_completion_model_table(spark, data_dir))


def evaluation_table(scored: DataFrame) -> DataFrame:
    """``(metric, value)``: accuracy, weighted F1, ROC AUC and the four confusion counts."""
    return metrics_summary(scored, "label", "score", "prediction", cells=True)


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with ``label``, ``score`` = p1 and ``prediction``."""
    return predict_test_rows_table(spark, data_dir).select(
        R.ENROLLMENT_ID, "label", F.col("p1").alias("score"), "prediction"
    )


def model_evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted F1, AUC and confusion counts on the test split."""
    return evaluation_table(scored_test_rows(spark, data_dir))


def model_roc_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the completion probability on the test rows, plus the origin."""
    return roc_curve(scored_test_rows(spark, data_dir), "label", "score")


def model_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability and observed completion rate per decile of the scored test rows."""
    return calibration(scored_test_rows(spark, data_dir))


def model_group_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model finds completions equally well for each gender and each motivation label."""
    test = model_ready_rows(spark, data_dir, "test")
    scored = predict(fitted_model(spark, data_dir), test, keep=[R.LABEL, R.GENDER, R.MOTIVATION])
    return group_metrics(scored, [R.GENDER, R.MOTIVATION], R.LABEL)


def score_enrollments(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """``(enrollment_id, margin, score, prediction)`` for every model-ready prepared row."""
    ready = prepared.filter(model_ready())
    return predict(model, ready, keep=[R.ENROLLMENT_ID]).select(
        R.ENROLLMENT_ID, "margin", F.col("p1").alias("score"), "prediction"
    )


def score_new_enrollments_job(spark: SparkSession, prepared_path: str, model_path: str, out_dir: str) -> DataFrame:
    """Apply a saved model to a written prepared table; write and return the scored rows."""
    model = PipelineModel.load(model_path)
    prepared = spark.read.parquet(prepared_path)
    path = report_sink(score_enrollments(model, prepared), out_dir, "scored")
    return read_report(spark, path)


def score_new_enrollments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every prepared row of ``data_dir`` with the fitted model; written, then read back."""
    out_dir = job_dir(spark, "score_new_enrollments")
    scored = score_enrollments(fitted_model(spark, data_dir), engagement_features(load_clean(spark, data_dir)))
    return read_report(spark, report_sink(scored, out_dir, "scored"))


def completion_model_job(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """End to end: prepare, split 80/20 by key, fit, score the test rows, evaluate and write reports.

    Writes below ``out_dir``: ``prepared``, ``row_audit``, ``model`` (MLlib
    pipeline), ``model_parameters``, ``scored_test``, ``metrics`` and
    ``reports/<name>``.  The prepared and scored tables are read back from
    storage before they are reused, which cuts the lineage and makes every
    later stage restartable from durable files.  Returns the metrics table
    ``(metric, value)`` for accuracy, weighted F1 and ROC AUC.
    """
    prep = prepare_job(spark, input_path, out_dir)
    prepared = with_split(spark.read.parquet(prep["prepared_path"]))
    ready = prepared.filter(model_ready())
    model = fit_prepared(ready.filter(F.col("split") == "train"))
    model.write().overwrite().save(f"{out_dir.rstrip('/')}/model")
    report_sink(model_parameters(spark, model, R.FEATURES), out_dir, "model_parameters")
    scored = predict(model, ready.filter(F.col("split") == "test"), keep=[R.ENROLLMENT_ID, R.LABEL]).select(
        R.ENROLLMENT_ID,
        F.col(R.LABEL).cast("int").alias("label"),
        "margin",
        "p0",
        "p1",
        F.col("p1").alias("score"),
        "prediction",
    )
    scored = read_report(spark, report_sink(scored, out_dir, "scored_test"))
    metrics = metrics_summary(scored, "label", "score", "prediction")
    metrics_path = report_sink(metrics, out_dir, "metrics")
    write_report_tables(spark, prepared, scored, model, f"{out_dir.rstrip('/')}/reports")
    return read_report(spark, metrics_path)


def completion_model_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`completion_model_job` on ``data_dir``'s export into a fresh folder below the shared folder."""
    return completion_model_job(spark, table_path(data_dir, "enrollments"), job_dir(spark, "completion_model_job"))


def enrollment_prepare_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on ``data_dir``'s export and return the written prepared table."""
    result = prepare_job(spark, table_path(data_dir, "enrollments"), job_dir(spark, "enrollment_prepare_job"))
    return spark.read.parquet(result["prepared_path"])


def report_tables_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables for ``data_dir`` (prepared rows, fitted model, scored test rows); return the manifest."""
    prepared = engagement_features(load_clean(spark, data_dir))
    scored = read_report(spark, scored_test_path(spark, data_dir)).withColumn("score", F.col("p1"))
    model = fitted_model(spark, data_dir)
    return report_tables_job(spark, prepared, scored, model, f"{job_dir(spark, 'report_tables_job')}/reports")
