"""The fitted model against an independent Newton solver of its objective, and its derived tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.plans import completion_model as M
from dropcast.plans import enrollment_tables as T


def newton_fit(x, y, w, reg, iters=60):
    """Minimize sum(w*logloss)/sum(w) + reg/2 * sum((beta*s)^2), s = weighted std of each column of x."""
    wsum = w.sum()
    mean_w = (w[:, None] * x).sum(0) / wsum
    var_w = (w[:, None] * (x - mean_w) ** 2).sum(0) / (wsum - (w**2).sum() / wsum)
    s2 = var_w
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    theta = np.zeros(xa.shape[1])
    pen = np.concatenate([[0.0], s2])
    for _ in range(iters):
        z = xa @ theta
        p = 1 / (1 + np.exp(-z))
        grad = xa.T @ (w * (p - y)) / wsum + reg * pen * theta
        hess = (xa.T * (w * p * (1 - p))) @ xa / wsum + reg * np.diag(pen)
        theta -= np.linalg.solve(hess, grad)
    return theta


@pytest.fixture(scope="module")
def sf01_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_coefficients_match_newton(spark, sf01_dir):
    params = {r["feature"]: r for r in M.fit_completion_model_table(spark, sf01_dir).collect()}
    train = T.training_rows(spark, sf01_dir).select(R.LABEL, R.WEIGHT, *R.FEATURES).toPandas()
    x = train[list(R.FEATURES)].to_numpy(dtype=float)
    mean, std = x.mean(0), x.std(0, ddof=1)
    scaled = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1.0), 0.0)
    theta = newton_fit(scaled, train[R.LABEL].to_numpy(float), train[R.WEIGHT].to_numpy(float), R.REG_PARAM)
    assert params["(intercept)"]["coefficient"] == pytest.approx(theta[0], rel=0, abs=2e-5)
    for j, f in enumerate(R.FEATURES):
        assert params[f]["mean"] == pytest.approx(mean[j], rel=1e-9)
        assert params[f]["std"] == pytest.approx(std[j], rel=1e-9)
        assert params[f]["coefficient"] == pytest.approx(theta[j + 1], rel=0, abs=2e-5)


def test_statistics_agree_with_scaler(spark, sf01_dir):
    stats = {r["feature"]: r for r in T.feature_statistics_table(spark, sf01_dir).collect()}
    params = {r["feature"]: r for r in M.fit_completion_model_table(spark, sf01_dir).collect()}
    for f in R.FEATURES:
        assert stats[f]["mean"] == pytest.approx(params[f]["mean"], rel=1e-9)
        assert stats[f]["std"] == pytest.approx(params[f]["std"], rel=1e-9)


def test_predictions_follow_margin(spark, sf01_dir):
    rows = M.predict_test_rows_table(spark, sf01_dir).collect()
    assert rows
    for r in rows:
        assert r["p1"] == pytest.approx(1 / (1 + math.exp(-r["margin"])))
        assert r["p0"] == pytest.approx(1 - r["p1"])
        assert r["prediction"] == (1.0 if r["p1"] > 0.5 else 0.0)


def test_scaled_features_use_training_statistics(spark, sf01_dir):
    params = {r["feature"]: r for r in M.fit_completion_model_table(spark, sf01_dir).collect()}
    ready = T.model_ready_rows_table(spark, sf01_dir).limit(50)
    scaled = M.standardized_features_table(spark, sf01_dir)
    for r in ready.join(scaled, R.ENROLLMENT_ID).collect():
        for j, f in enumerate(R.FEATURES):
            m, s = params[f]["mean"], params[f]["std"]
            expect = (r["features"][j] - m) / s if s > 0 else 0.0
            assert r["scaled"][j] == pytest.approx(expect, abs=1e-9)


def test_importance_ranks(spark, sf01_dir):
    rows = sorted(M.feature_importance_table(spark, sf01_dir).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 13))
    imps = [r["importance"] for r in rows]
    assert imps == sorted(imps)
    assert rows[-1]["is_top"] and sum(r["is_top"] for r in rows) >= 1


def test_evaluation_laws(spark, sf01_dir):
    m = {r["metric"]: r["value"] for r in M.model_evaluation_table(spark, sf01_dir).collect()}
    scored = M.scored_test_rows(spark, sf01_dir)
    n = scored.count()
    assert m["tn"] + m["fp"] + m["fn"] + m["tp"] == n
    assert m["accuracy"] == pytest.approx((m["tn"] + m["tp"]) / n)
    assert 0.75 <= m["roc_auc"] <= 1.0
    curve = M.model_roc_curve_table(spark, sf01_dir).orderBy(F.col("threshold").desc_nulls_first()).collect()
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(m["roc_auc"], abs=1e-9)


def test_fit_requires_both_classes(spark, sf01_dir):
    only_dropouts = T.training_rows(spark, sf01_dir).filter(F.col(R.LABEL) == 0)
    with pytest.raises(ValueError, match="both classes"):
        M.fit_prepared(only_dropouts)


def test_report_tables_job_writes_every_table(spark, sf01_dir):
    manifest = {r["table"]: r["n_rows"] for r in M.report_tables_job_table(spark, sf01_dir).collect()}
    assert set(manifest) == {
        "class_share", "motivation_outcome_pivot", "course_outcome_pivot", "correlation_matrix",
        "activity_histograms", "confusion_matrix", "roc_curve", "feature_importance",
    }
    assert manifest["correlation_matrix"] == 169
    assert manifest["confusion_matrix"] == 4
    assert manifest["feature_importance"] == 12
    assert manifest["activity_histograms"] == 4 * 2 * 40


def test_assemble_features_skips_incomplete_rows(spark):
    from dropcast.operators.model import assemble_features

    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert assemble_features(df, ["a", "b"]).count() == 1


def test_standardized_features_match_check_sql(spark, sf01_dir):
    from tests.sql_check import assert_same_rows

    assert_same_rows(
        M.standardized_features_table(spark, sf01_dir), M.STANDARDIZED_FEATURES_SQL, sf01_dir, rel_tol=1e-9
    )
