"""How sure the completion model's metrics are, and how it compares with other treatments of the rare class."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.functions.hashing import TWO_POW_32, keyed_uniform
from dropcast.operators.evaluate import metrics_summary
from dropcast.operators.intervals import metric_intervals
from dropcast.operators.model import predict
from dropcast.plans.completion_model import fit_prepared, fitted_model, model_ready_rows, scored_test_rows
from dropcast.plans.enrollment_tables import training_rows
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink

COMPARISON = "treatment string, n_train long, n_train_completed long, accuracy double, weighted_f1 double, roc_auc double"


def metric_intervals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% confidence intervals of the fitted model's metrics on the test rows."""
    return metric_intervals(scored_test_rows(spark, data_dir), R.ENROLLMENT_ID)


def undersampled(train: DataFrame, rare: int, ratio: float) -> DataFrame:
    """All rows of the class ``rare``, and one in ``ratio`` of the other, chosen by key."""
    chosen = keyed_uniform("under", R.SEED, R.ENROLLMENT_ID) < F.lit(TWO_POW_32 / ratio)
    return train.where((F.col(R.LABEL) == rare) | chosen)


def oversampled(train: DataFrame, rare: int, ratio: float) -> DataFrame:
    """Every row of the class ``rare`` on average ``ratio`` times, the other class as it is."""
    whole = int(ratio)
    once_more = keyed_uniform("over", R.SEED, R.ENROLLMENT_ID) < F.lit(TWO_POW_32 * (ratio - whole))
    times = F.when(F.col(R.LABEL) == rare, whole + once_more.cast("int")).otherwise(1)
    return train.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")


def compare_resampling(train: DataFrame, test: DataFrame, weighted: PipelineModel | None = None) -> DataFrame:
    """Class weights, undersampling and oversampling, all rated on the same ``test`` rows.

    ``weighted`` is the model with class weights, if it is already fitted.  The
    metrics are null where the rows to fit on lack a class.
    """
    train = train.select(R.ENROLLMENT_ID, R.LABEL, R.WEIGHT, *R.FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    completed = F.count_if(F.col(R.LABEL) == R.POSITIVE)
    table = []
    try:
        n, positive = train.agg(F.count("*"), completed).first()
        rare = R.POSITIVE if positive <= n - positive else R.NEGATIVE
        fewer = min(positive, n - positive)
        ratio = (n - fewer) / fewer if fewer else 1.0
        equal = train.withColumn(R.WEIGHT, F.lit(1.0))
        treatments = {
            "weighted": train,
            "undersampled": undersampled(equal, rare, ratio),
            "oversampled": oversampled(equal, rare, ratio),
        }
        for name, rows in treatments.items():
            size, hits = rows.agg(F.count("*"), completed).first()
            metrics = {}
            if 0 < hits < size:
                model = weighted if name == "weighted" and weighted is not None else fit_prepared(rows)
                scored = predict(model, test, keep=[R.LABEL])
                metrics = dict(map(tuple, metrics_summary(scored, R.LABEL, "p1", "prediction").collect()))
            table.append((name, size, hits, *(metrics.get(metric) for metric in ("accuracy", "weighted_f1", "roc_auc"))))
    finally:
        train.unpersist()
    return train.sparkSession.createDataFrame(table, COMPARISON)


def resampling_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the remedies for rare completions on ``data_dir``'s export; written, then read back."""
    test = model_ready_rows(spark, data_dir, "test")
    compared = compare_resampling(training_rows(spark, data_dir), test, fitted_model(spark, data_dir))
    return read_report(spark, report_sink(compared, job_dir(spark, "resampling_comparison"), "comparison"))
