"""Evaluators on a tiny scored table with known answers, and against MLlib's evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from dropcast.operators import evaluate as E

TINY = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (1, 0.4), (0, 0.3), (0, 0.2), (0, 0.2), (0, 0.1)]


@pytest.fixture
def tiny(spark):
    df = spark.createDataFrame(TINY, "label int, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def test_tiny_confusion(tiny):
    cells = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(tiny).collect()}
    assert cells == {(0, 0): 5, (0, 1): 1, (1, 0): 1, (1, 1): 3}


def test_tiny_metrics(tiny):
    m = {r["metric"]: r["value"] for r in E.metrics_summary(tiny).collect()}
    assert m["accuracy"] == pytest.approx(0.8)
    assert m["weighted_f1"] == pytest.approx(0.8)
    assert m["roc_auc"] == pytest.approx(0.854167, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_roc_curve_independent_of_buckets(tiny, buckets):
    rows = E.roc_curve(tiny, buckets=buckets).collect()
    assert len(rows) == 9
    pts = sorted(((r["threshold"] is not None, -(r["threshold"] or 0)), r["fpr"], r["tpr"]) for r in rows)
    assert pts[0][1:] == (0.0, 0.0)
    assert pts[-1][1:] == (1.0, 1.0)
    fprs, tprs = [p[1] for p in pts], [p[2] for p in pts]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)
    auc = E.roc_auc(tiny, buckets=buckets).first()["roc_auc"]
    assert auc == pytest.approx(0.854167, abs=1e-6)


def test_one_class_gives_null_and_no_curve(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, score double")
    assert E.roc_auc(df).first()["roc_auc"] is None
    assert E.roc_curve(df).count() == 0
    assert E.roc_auc_binned(df).first()["roc_auc"] is None


def test_empty_accuracy_is_null(spark):
    df = spark.createDataFrame([], "label int, score double, prediction double")
    assert E.accuracy(df).first()["accuracy"] is None


def test_against_mllib(spark):
    df = spark.range(0, 4000).select(
        (F.col("id") % 7 == 0).cast("int").alias("label"),
        F.round(F.abs(F.sin(F.col("id") * 1.7)) + (F.col("id") % 7 == 0).cast("double") * 0.3, 3).alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    data = df.withColumn("label", F.col("label").cast("double"))
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(data)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(data)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(data)
    m = {r["metric"]: r["value"] for r in E.metrics_summary(df).collect()}
    assert m["accuracy"] == pytest.approx(acc)
    assert m["weighted_f1"] == pytest.approx(f1)
    assert m["roc_auc"] == pytest.approx(auc)
    binned = E.roc_auc_binned(df).first()["roc_auc"]
    assert binned == pytest.approx(auc, rel=1e-3)


def test_empty_scored_table(spark):
    df = spark.createDataFrame([], "label int, score double, prediction double")
    assert E.roc_curve(df).count() == 0
    assert E.roc_auc(df).first()["roc_auc"] is None
    assert E.weighted_f1(df).first()["weighted_f1"] is None
    assert sorted(r["n"] for r in E.confusion_matrix(df).collect()) == [0, 0, 0, 0]


def test_auc_of_very_large_classes(spark):
    # Counts of six and 194 billion rows: their product doesn't fit a long.
    p, n = 6_000_000_000, 194_000_000_000
    rows = [(0.9, p, 0, p, 0, p, n), (0.1, 0, n, p, n, p, n)]
    table = spark.createDataFrame(rows, "threshold double, p long, n long, tp long, fp long, total_p long, total_n long")
    assert E.area_under_curve(table).first()["roc_auc"] == pytest.approx(1.0)


def test_many_score_ranges(spark):
    df = spark.range(20_000).select((F.col("id") % 3 == 0).cast("int").alias("label"), F.rand(3).alias("score"))
    few, many = (E.roc_auc(df, buckets=k).first()["roc_auc"] for k in (2, 5_000))
    assert many == pytest.approx(few, abs=1e-12)


def test_calibration_by_hand(spark):
    # Twenty rows; the five lowest scores are equal and share the first group.
    rows = [(int(i % 4 == 0), max(i, 4) / 20) for i in range(20)]
    got = {r["decile"]: tuple(r)[1:] for r in E.calibration(spark.createDataFrame(rows, "label int, score double")).collect()}
    assert got[1] == pytest.approx((5, 2, 0.2, 0.4))
    assert got[3] == pytest.approx((1, 0, 0.25, 0.0))
    assert got[10] == pytest.approx((2, 0, 0.925, 0.0))
    assert sum(n for n, *_ in got.values()) == 20 and 2 not in got


def test_group_metrics_by_hand(spark):
    rows = [("m", 1, 1.0), ("m", 1, 0.0), ("m", 0, 1.0), ("m", 0, 0.0), ("M", 0, 0.0), (None, 1, 1.0)]
    scored = spark.createDataFrame(rows, "gender string, label int, prediction double")
    got = {r["group_value"]: tuple(r)[2:] for r in E.group_metrics(scored, ["gender"]).collect()}
    assert got == {"m": (4, 2, 2, 0.5, 0.5), "M": (1, 0, 0, None, 0.0), None: (1, 1, 1, 1.0, None)}
