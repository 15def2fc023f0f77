"""Histograms against NumPy and correlations against pandas, including null, NaN and constant columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from dropcast.operators.profile import class_histogram, correlation_matrix

# Small made-up feature rows: a NaN, nulls, a constant column and values on bin edges.
ROWS = [
    (0, 1.0, 5.0, 2.0, 0.0),
    (0, 2.0, None, 2.0, 0.25),
    (0, 3.0, 7.0, 2.0, 0.5),
    (0, float("nan"), 8.0, 2.0, 0.75),
    (0, 10.0, 1.0, 2.0, 1.0),
    (1, 4.0, 2.0, 2.0, None),
    (1, 4.0, 3.0, 2.0, 0.1),
    (1, 6.0, 3.0, 2.0, 0.3),
]
SCHEMA = "label int, a double, b double, c double, d double"


def test_histogram_matches_numpy(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = class_histogram(df, ["a", "b", "c", "d"], "label", bins=4).toPandas()
    pdf = pd.DataFrame(ROWS, columns=["label", "a", "b", "c", "d"])
    for (feature, label), part in got.groupby(["feature", "label"]):
        vals = pdf.loc[pdf.label == label, feature].dropna().to_numpy()
        lo, hi = vals.min(), vals.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, _ = np.histogram(vals, bins=4, range=(lo, hi))
        part = part.sort_values("bin")
        assert part["n"].tolist() == counts.tolist()
        width = part["hi"] - part["lo"]
        assert (part["density"] * width).sum() == pytest.approx(1.0)


def test_correlation_matches_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cols = ["a", "b", "c", "d", "label"]
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, cols).collect()}
    assert len(got) == len(cols) ** 2
    expected = pd.DataFrame(ROWS, columns=["label", "a", "b", "c", "d"])[cols].astype(float).corr()
    for a in cols:
        for b in cols:
            e = expected.loc[a, b]
            if a == "c" or b == "c":
                assert got[(a, b)] is None
            elif math.isnan(e):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(e, abs=1e-12)
            assert got[(a, b)] == got[(b, a)]


def test_correlation_of_empty_input_has_every_cell(spark):
    df = spark.createDataFrame([], SCHEMA)
    rows = correlation_matrix(df, ["a", "b", "label"]).collect()
    assert len(rows) == 9 and all(r["r"] is None for r in rows)
