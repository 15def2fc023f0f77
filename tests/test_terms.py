"""The backtest and the feature drift between terms, on rows made up for the tests and against plain recounts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.balance import class_weights
from dropcast.operators.evaluate import metrics_summary
from dropcast.operators.model import fit_logistic, predict
from dropcast.plans import terms as S
from dropcast.plans.prepare import load_features, model_ready
from dropcast.sources import read_courses, table_path

CATALOG = [
    ("A/1", "Spring", dt.date(2013, 2, 1)),
    ("B/2", "Fall", dt.date(2012, 9, 1)),
    ("a/1 ", "Summer", dt.date(2013, 6, 1)),
    ("C/3", None, dt.date(2012, 1, 1)),
]


def test_terms_follow_their_first_launch(spark):
    courses = spark.createDataFrame(CATALOG, "course_id string, term string, launch_date date")
    assert S.term_order(courses) == ["Fall", "Spring", "Summer"]
    rows = spark.createDataFrame([(1, " a/1"), (2, "b/2 "), (3, "C/3"), (4, "D/4"), (5, None)], "id long, course_id string")
    got = {row["id"]: row["term"] for row in S.with_terms(rows, courses).collect()}
    assert got == {1: "Spring", 2: "Fall"}  # of two matching courses the first by id counts


def test_backtest_row_matches_a_fit_by_hand(spark, sf01):
    courses = read_courses(spark, table_path(sf01, "courses"))
    rows = S.with_terms(load_features(spark, sf01), courses).cache()
    order = S.term_order(courses)
    got = {row["term"]: row for row in S.term_backtest(rows, order).collect()}
    assert list(got) == order[1:]
    term = order[2]
    earlier, own = rows.where(F.col("term").isin(order[:2])), rows.where((F.col("term") == term) & model_ready())
    weights = {row["label"]: row["weight"] for row in class_weights(earlier, R.LABEL).collect()}
    train = earlier.where(model_ready()).withColumn("w", F.when(F.col(R.LABEL) == 1, weights[1]).otherwise(weights[0]))
    scored = predict(fit_logistic(train, R.FEATURES, R.LABEL, "w"), own, keep=[R.LABEL])
    expected = {row["metric"]: row["value"] for row in metrics_summary(scored, R.LABEL, "p1").collect()}
    assert (got[term]["n_train"], got[term]["n_test"]) == (train.count(), own.count())
    assert {name: got[term][name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_backtest_without_a_class_gives_nulls(spark, sf01):
    rows = load_features(spark, sf01).limit(500).withColumn("term", F.lit("one"))
    one_class = rows.where(F.col(R.LABEL) == 0).unionByName(rows.withColumn("term", F.lit("two")))
    first, second = S.term_backtest(one_class, ["one", "two", "three"]).collect()
    assert first["n_train"] > 0 and first["n_test"] > 0 and first["accuracy"] is None and first["roc_auc"] is None
    assert (second["n_test"], second["weighted_f1"]) == (0, None)


def features_of(spark, terms: dict[str, np.ndarray]):
    """Rows whose every feature is the given value."""
    rows = [(term, float(value)) for term, values in terms.items() for value in values]
    values = spark.createDataFrame(rows, "term string, value double")
    return values.select("term", *(F.col("value").alias(name) for name in R.FEATURES))


def test_drift_is_the_largest_gap_between_the_distributions(spark):
    rng = np.random.default_rng(3)
    terms = {
        "first": rng.normal(size=4000),
        "same": np.concatenate([rng.normal(size=4000), [np.nan] * 50]),
        "moved": rng.normal(size=3000) + 1,
        "counts": rng.poisson(1, 5000),
        "none": np.array([np.nan]),
    }
    order = list(terms)
    drift = S.feature_drift(S.summarize_terms(features_of(spark, terms)), [*order, "absent"])
    got = {row["term"]: row for row in drift.where(F.col("feature") == R.FEATURES[3]).collect()}
    assert set(got) == {*order[1:], "absent"} and drift.count() == 5 * len(R.FEATURES)
    for k, term in enumerate(order[1:4], 1):
        before = np.sort(np.concatenate([terms[t][~np.isnan(terms[t])] for t in order[:k]]))
        own = np.sort(terms[term][~np.isnan(terms[term])])
        at = np.concatenate([before, own])
        exact = np.abs(np.searchsorted(before, at, "right") / len(before) - np.searchsorted(own, at, "right") / len(own)).max()
        assert got[term]["drift"] == pytest.approx(exact, abs=0.005)
        assert (got[term]["n_earlier"], got[term]["n_term"]) == (len(before), len(own))
        assert (own < got[term]["median_term"]).mean() <= 0.505 >= (own > got[term]["median_term"]).mean()
    assert got["same"]["drift"] < 0.05 < 0.3 < got["moved"]["drift"]
    assert all(got[term]["drift"] is None and got[term]["median_term"] is None for term in ("none", "absent"))


def test_stored_summaries_are_not_made_again(spark, sf001, tmp_path):
    paths = [table_path(sf001, name) for name in ("enrollments", "courses")]
    first = S.feature_drift_job(spark, *paths, str(tmp_path)).collect()
    stored = {name: os.path.getmtime(tmp_path / "term_summaries" / name) for name in os.listdir(tmp_path / "term_summaries")}
    again = S.feature_drift_job(spark, *paths, str(tmp_path)).collect()
    assert sorted(again) == sorted(first) and len(first) == 3 * len(R.FEATURES)
    assert all(os.path.getmtime(tmp_path / "term_summaries" / name) == at for name, at in stored.items() if name.startswith("term="))
