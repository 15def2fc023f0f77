"""Choosing the model's regularization strength by cross-validation on the training rows.

A row's fold follows from a hash of its id, so copies of a row never lie on both
sides, and a rerun tests on the same rows.  Test rows take no part in the choice.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.functions.hashing import keyed_uniform
from dropcast.operators.evaluate import roc_auc
from dropcast.operators.model import fit_logistic, predict
from dropcast.plans.enrollment_tables import with_split
from dropcast.plans.prepare import model_ready, prepare_enrollments
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import read_enrollments, table_path

STRENGTHS = (0.001, 0.01, 0.1, 1.0)
FOLDS = 3
FOLD_PURPOSE = "fold"
RESULTS = "reg double, mean_auc double, is_best boolean, test_auc double"


def _fit(train: DataFrame, reg: float) -> PipelineModel:
    return fit_logistic(train, R.FEATURES, R.LABEL, R.WEIGHT, R.MAX_ITER, reg, R.ELASTIC_NET)


def _auc(model: PipelineModel, rows: DataFrame) -> float | None:
    return roc_auc(predict(model, rows, keep=[R.LABEL]), R.LABEL, "p1").first()["roc_auc"]


def tune_regularization(
    train: DataFrame, test: DataFrame, strengths: Sequence[float] = STRENGTHS, folds: int = FOLDS, parallel_fits: int = 4
) -> tuple[DataFrame, PipelineModel]:
    """Compare ``strengths`` by the mean area under the ROC curve over ``folds``; refit the best one on all of ``train``.

    Returns ``(reg, mean_auc, is_best, test_auc)`` and the refitted model.  A fold
    is skipped if it, or what it leaves for training, lacks a class.
    """
    fold = F.pmod(keyed_uniform(FOLD_PURPOSE, R.SEED, R.ENROLLMENT_ID), F.lit(folds)).alias("_fold")
    rows = train.select(R.LABEL, R.WEIGHT, *R.FEATURES, fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        completed = F.count_if(F.col(R.LABEL) == R.POSITIVE)
        sizes = {row[0]: row[1:] for row in rows.groupBy("_fold").agg(completed, F.count("*") - completed).collect()}
        whole = tuple(map(sum, zip(*sizes.values(), strict=True)))
        usable = [k for k, own in sizes.items() if all(0 < n < total for n, total in zip(own, whole, strict=True))]

        def score(case: tuple[float, int]) -> float:
            reg, k = case
            return _auc(_fit(rows.where(F.col("_fold") != k), reg), rows.where(F.col("_fold") == k))

        cases = [(reg, k) for reg in strengths for k in sorted(usable)]
        # The fits are small jobs of their own; several share the cluster's cores.
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            scores = dict(zip(cases, pool.map(score, cases), strict=True))
        means = {reg: sum(scores[reg, k] for k in usable) / len(usable) if usable else None for reg in strengths}
        best = min(strengths, key=lambda reg: (-(means[reg] or 0.0), reg))
        model = _fit(rows, best)
    finally:
        rows.unpersist()
    test_auc = _auc(model, test)
    table = [(reg, means[reg], reg == best, test_auc if reg == best else None) for reg in strengths]
    return train.sparkSession.createDataFrame(table, RESULTS), model


def tune_regularization_job(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """Tune the model on the export at ``input_path``; write the best model and the table of results, return the latter."""
    ready = with_split(prepare_enrollments(read_enrollments(spark, input_path))).where(model_ready())
    results, model = tune_regularization(ready.where("split = 'train'"), ready.where("split = 'test'"))
    model.write().overwrite().save(f"{out_dir.rstrip('/')}/model")
    return read_report(spark, report_sink(results, out_dir, "tuning"))


def tune_regularization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`tune_regularization_job` on ``data_dir``'s export into a fresh folder."""
    return tune_regularization_job(spark, table_path(data_dir, "enrollments"), job_dir(spark, "tune_regularization_job"))
