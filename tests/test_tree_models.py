"""The tree models and their comparison with the logistic one."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.trees import fit_trees
from dropcast.plans.completion_model import model_evaluation_table, predict_test_rows_table
from dropcast.plans.enrollment_tables import training_rows
from dropcast.plans.tree_models import tree_model_job
from dropcast.sources.tables import table_path

MODELS = ("logistic", "forest", "boosted")


def test_models_are_compared_on_the_test_rows(spark, sf01):
    out = tempfile.mkdtemp(prefix="tree-models-")
    got = tree_model_job(spark, table_path(sf01, "enrollments"), out).toPandas()
    expected = predict_test_rows_table(spark, sf01).toPandas().drop_duplicates("enrollment_id")
    both = got.merge(expected, on="enrollment_id", suffixes=("", "_expected"))
    assert len(both) == len(got) == len(expected)
    assert (both["label"] == both["label_expected"]).all()
    assert both["p_logistic"].to_numpy() == pytest.approx(both["p1"].to_numpy(), abs=1e-6)
    assert got[[f"p_{name}" for name in MODELS]].stack().between(0, 1).all()
    metrics = {tuple(row[:2]): row[2] for row in spark.read.parquet(f"{out}/metrics").collect()}
    assert len(metrics) == 9
    for row in model_evaluation_table(spark, sf01).where("metric in ('accuracy', 'weighted_f1', 'roc_auc')").collect():
        assert metrics["logistic", row["metric"]] == pytest.approx(row["value"], abs=1e-6)
    assert all(metrics[name, "roc_auc"] >= 0.75 for name in MODELS)
    assert all(PipelineModel.load(f"{out}/models/{name}").stages for name in MODELS)


def test_a_missing_class_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="both classes"):
        fit_trees(training_rows(spark, sf001).where(F.col(R.LABEL) == 0), R.FEATURES, R.LABEL, R.WEIGHT, R.SEED)
