"""Confidence intervals against plain resampling, and the treatments of the rare class."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators import intervals
from dropcast.operators.intervals import metric_intervals
from dropcast.plans.comparison import compare_resampling, resampling_comparison_table
from dropcast.plans.completion_model import model_evaluation_table, model_ready_rows
from dropcast.plans.enrollment_tables import training_rows

SCORED = "id long, label int, score double, prediction double"


def plain_metrics(label: np.ndarray, score: np.ndarray) -> tuple[float, float, float]:
    hit = score > 0.5
    f1 = 0.0
    for kind in (0, 1):
        both = ((label == kind) & (hit == kind)).sum()
        f1 += (label == kind).mean() * 2 * both / max((label == kind).sum() + (hit == kind).sum(), 1)
    a, b = score[label == 1][:, None], score[label == 0][None]
    return (label == hit).mean(), f1, ((a > b) + 0.5 * (a == b)).mean()


def test_intervals_agree_with_plain_resampling(spark):
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.arange(500), np.arange(0, 500, 5)])  # every fifth key has a copy
    label = (rng.random(500) < 0.25).astype(int)[ids]
    score = np.round(np.clip(0.35 + 0.25 * label + 0.2 * rng.normal(size=500)[ids], 0, 1), 2)
    rows = [(int(i), int(a), float(s), float(s > 0.5)) for i, a, s in zip(ids, label, score, strict=True)]
    scored = spark.createDataFrame(rows, SCORED)
    got = {row["metric"]: row for row in metric_intervals(scored, "id").collect()}
    again = metric_intervals(spark.createDataFrame(rows[::-1], SCORED).repartition(5), "id").collect()
    assert {row["metric"]: row[2:] for row in again} == {name: row[2:] for name, row in got.items()}
    places = [np.flatnonzero(ids == k) for k in range(500)]
    drawn = [np.concatenate([places[k] for k in rng.integers(0, 500, 500)]) for _ in range(2000)]
    plain = np.array([plain_metrics(label[own], score[own]) for own in drawn])
    for name, values, value in zip(("accuracy", "weighted_f1", "roc_auc"), plain.T, plain_metrics(label, score), strict=True):
        assert got[name]["value"] == pytest.approx(value)
        assert 0.01 <= (values < got[name]["lower"]).mean() <= 0.05
        assert 0.01 <= (values > got[name]["upper"]).mean() <= 0.05


def test_intervals_without_a_class_or_rows(spark):
    one = {row["metric"]: row[1:] for row in metric_intervals(spark.createDataFrame([(1, 0, 0.2, 0.0)], SCORED), "id").collect()}
    assert one == {"accuracy": (1.0, 1.0, 1.0), "weighted_f1": (1.0, 1.0, 1.0), "roc_auc": (None, None, None)}
    assert all(row[1:] == (None, None, None) for row in metric_intervals(spark.createDataFrame([], SCORED), "id").collect())


def test_treatments_balance_the_classes(spark, sf01):
    rows = {row["treatment"]: row for row in resampling_comparison_table(spark, sf01).collect()}
    expected = {row["metric"]: row["value"] for row in model_evaluation_table(spark, sf01).collect()}
    assert all(rows["weighted"][name] == pytest.approx(expected[name]) for name in ("accuracy", "weighted_f1", "roc_auc"))
    n, completed = rows["weighted"][1:3]
    assert rows["undersampled"]["n_train_completed"] == completed
    assert rows["oversampled"]["n_train"] - rows["oversampled"]["n_train_completed"] == n - completed
    for name in ("undersampled", "oversampled"):
        assert rows[name]["n_train_completed"] / rows[name]["n_train"] == pytest.approx(0.5, abs=0.1)


def test_treatments_without_completions(spark, sf01):
    none = training_rows(spark, sf01).where(F.col(R.LABEL) == 0)
    for row in compare_resampling(none, model_ready_rows(spark, sf01, "test")).collect():
        assert row["n_train_completed"] == 0 and row[3:] == (None, None, None)


def test_sums_of_a_task_leave_in_small_batches():
    n = 5000
    keys, scores = np.arange(n), np.arange(n) / n
    columns = [pa.array(keys), pa.array(keys % 2), pa.array(scores), pa.array((scores >= 0.5).astype(int))]
    rows = pa.record_batch(columns, ["key", "label", "score", "prediction"])
    starts = [cell / 200 for cell in range(200)]
    sent = list(intervals.partial_sums(starts, 40)(iter([rows.slice(0, 3000), rows.slice(3000)])))
    assert max(batch.num_rows for batch in sent) <= intervals.SENT < sum(batch.num_rows for batch in sent) == 400
    weights = sum(np.frombuffer(row, np.int64) for batch in sent for row in batch["weights"].to_pylist())
    assert (weights == intervals.resample_weights(keys, 40).sum(axis=0, dtype=np.int64)).all()
