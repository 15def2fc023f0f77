"""Tree models beside the logistic model, on the same training and test rows."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.evaluate import metrics_summary
from dropcast.operators.model import predict
from dropcast.operators.trees import fit_trees
from dropcast.plans.completion_model import fit_prepared
from dropcast.plans.enrollment_tables import with_split
from dropcast.plans.prepare import model_ready, prepare_job
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import table_path


def score_with_all(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """``(enrollment_id, label, p_<name>, prediction_<name>...)``: every model applied to ``rows`` in one pass."""
    for name, model in models.items():
        scored = predict(model, rows, keep=rows.columns).drop("margin", "p0")
        rows = scored.withColumnsRenamed({"p1": f"p_{name}", "prediction": f"prediction_{name}"})
    results = [f"{kind}_{name}" for name in models for kind in ("p", "prediction")]
    return rows.select(R.ENROLLMENT_ID, F.col(R.LABEL).cast("int").alias("label"), *results)


def tree_model_job(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """Fit a random forest and boosted trees beside the logistic model; compare all three on the test rows.

    Writes below ``out_dir``: ``prepared`` with its audits, ``models/<name>``,
    ``scored_test`` (repeated rows included) and ``metrics`` (model, metric,
    value).  Returns one row per enrollment: ``(enrollment_id, label,
    p_logistic, p_forest, p_boosted)``.
    """
    base = out_dir.rstrip("/")
    prepared = spark.read.parquet(prepare_job(spark, input_path, base)["prepared_path"])
    ready = with_split(prepared).where(model_ready())
    train, test = ready.where("split = 'train'"), ready.where("split = 'test'")
    models = {"logistic": fit_prepared(train), **fit_trees(train, R.FEATURES, R.LABEL, R.WEIGHT, R.SEED)}
    for name, model in models.items():
        model.write().overwrite().save(f"{base}/models/{name}")
    scored = read_report(spark, report_sink(score_with_all(models, test.select(R.ENROLLMENT_ID, R.LABEL, *R.FEATURES)), base, "scored_test"))
    metrics = [
        metrics_summary(scored, "label", f"p_{name}", f"prediction_{name}").select(F.lit(name).alias("model"), "metric", "value")
        for name in models
    ]
    report_sink(reduce(DataFrame.unionByName, metrics), base, "metrics")
    return scored.select(R.ENROLLMENT_ID, "label", *(f"p_{name}" for name in models)).dropDuplicates([R.ENROLLMENT_ID])


def tree_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`tree_model_job` on ``data_dir``'s export into a fresh folder."""
    return tree_model_job(spark, table_path(data_dir, "enrollments"), job_dir(spark, "tree_model_job"))
