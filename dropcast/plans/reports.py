"""The report tables behind the completion charts, written as Parquet tables.

Each chart of the completion report is one table under ``out_dir/<name>``:
class shares, outcome pivots by motivation and by course, feature
correlations, per-class activity histograms, the confusion matrix, the ROC
curve and the feature importances.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dropcast import recipe as R
from dropcast.operators.evaluate import confusion_matrix, roc_curve
from dropcast.operators.model import feature_importance, model_parameters
from dropcast.operators.profile import class_histogram, class_share, correlation_matrix, outcome_pivot
from dropcast.sources.sinks import report_sink


def report_tables(spark: SparkSession, prepared: DataFrame, scored: DataFrame, model: PipelineModel) -> dict:
    """The report tables as lazy DataFrames, by name."""
    return {
        "class_share": class_share(prepared, R.LABEL),
        "motivation_outcome_pivot": outcome_pivot(prepared, R.MOTIVATION, R.LABEL),
        "course_outcome_pivot": outcome_pivot(prepared, R.COURSE_ID, R.LABEL),
        "correlation_matrix": correlation_matrix(prepared, (*R.FEATURES, R.LABEL)),
        "activity_histograms": class_histogram(prepared, R.HISTOGRAM_FEATURES, R.LABEL, R.HISTOGRAM_BINS),
        "confusion_matrix": confusion_matrix(scored, "label", "prediction"),
        "roc_curve": roc_curve(scored, "label", "score"),
        "feature_importance": feature_importance(model_parameters(spark, model, R.FEATURES)),
    }


def report_tables_job(
    spark: SparkSession, prepared: DataFrame, scored: DataFrame, model: PipelineModel, out_dir: str
) -> DataFrame:
    """Write every report table under ``out_dir`` and return a manifest ``(table, path, n_rows)``.

    The row counts are read back from the written tables, so the manifest
    describes what is in storage.
    """
    paths = write_report_tables(spark, prepared, scored, model, out_dir)
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in sorted(paths.items())]
    return spark.createDataFrame(rows, "table string, path string, n_rows bigint")


def write_report_tables(
    spark: SparkSession,
    prepared: DataFrame,
    scored: DataFrame,
    model: PipelineModel,
    out_dir: str,
    parallel_jobs: int = 4,
) -> dict:
    """Write every report table under ``out_dir``; return name -> path.

    The tables are independent small jobs, so up to ``parallel_jobs`` of them
    are submitted at once from driver threads and share the cluster's cores.
    """
    tables = report_tables(spark, prepared, scored, model)
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {name: pool.submit(report_sink, df, out_dir, name) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}
