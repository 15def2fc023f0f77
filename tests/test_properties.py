"""Property checks on random small inputs: exact AUC against brute force, ROC shape, histogram mass."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dropcast.operators.evaluate import roc_auc, roc_curve
from dropcast.operators.profile import class_histogram

scored_rows = st.lists(
    st.tuples(st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
    min_size=2,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(rows=scored_rows, buckets=st.integers(1, 5))
def test_auc_equals_pairwise_count(spark, rows, buckets):
    df = spark.createDataFrame(rows, "label int, score double")
    got = roc_auc(df, buckets=buckets).first()["roc_auc"]
    expected = brute_auc(rows)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-12)


@SETTINGS
@given(rows=scored_rows)
def test_roc_is_monotone_from_origin_to_corner(spark, rows):
    df = spark.createDataFrame(rows, "label int, score double")
    points = roc_curve(df, buckets=3).collect()
    if brute_auc(rows) is None:
        assert points == []
        return
    ordered = sorted(points, key=lambda r: (r["threshold"] is not None, -(r["threshold"] or 0.0)))
    assert (ordered[0]["fpr"], ordered[0]["tpr"]) == (0.0, 0.0)
    assert (ordered[-1]["fpr"], ordered[-1]["tpr"]) == (1.0, 1.0)
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(ordered, ordered[1:]))
    assert len(points) == len({s for _, s in rows}) + 1


@SETTINGS
@given(
    values=st.lists(
        st.tuples(st.integers(0, 1), st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))), min_size=1, max_size=50
    ),
    bins=st.integers(1, 7),
)
def test_histogram_mass_is_one(spark, values, bins):
    df = spark.createDataFrame(values, "label int, x double")
    rows = class_histogram(df, ["x"], "label", bins=bins).collect()
    for label in (0, 1):
        present = [v for y, v in values if y == label and v is not None]
        mine = [r for r in rows if r["label"] == label]
        if not present:
            assert mine == []
            continue
        assert len(mine) == bins
        assert sum(r["n"] for r in mine) == len(present)
        assert sum(r["density"] * (r["hi"] - r["lo"]) for r in mine) == pytest.approx(1.0)


# Random text built from digits, separators, white space, line terminators and non-ASCII digits (made up for the test).
TEXT_ALPHABET = st.sampled_from(list("0123456789./ -,\t\n\r") + ["\x0b", "\x0c", "\u0085", " ", "７", "e"])
texts = st.lists(st.text(TEXT_ALPHABET, max_size=9), min_size=1, max_size=25)


def python_decimal(text):
    import re

    if text is None:
        return 0.0
    m = re.fullmatch(r"[\t\n\r\f\x0b ]*([0-9]+\.?[0-9]*|\.[0-9]+)[\t\n\r\f\x0b ]*", text, re.ASCII)
    return float(m.group(1)) if m else 0.0


def python_date(text):
    import datetime
    import re

    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", text or "", re.ASCII)
    if not m:
        return None
    try:
        return datetime.date(2000 + int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


@SETTINGS
@given(values=texts)
def test_decimal_text_matches_python(spark, values):
    from dropcast.functions.numeric import decimal_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    got = {r["i"]: r["v"] for r in df.select("i", decimal_text("g").alias("v")).collect()}
    assert got == {i: python_decimal(v) for i, v in enumerate(values)}


@SETTINGS
@given(values=st.lists(st.text(st.sampled_from(list("0123456789/ ") + ["\n", "\u0085"]), max_size=9), min_size=1, max_size=25))
def test_dates_match_python(spark, values):
    from dropcast.functions.dates import parse_day_month_year

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_day_month_year("s").alias("d")).collect()}
    assert got == {i: python_date(v) for i, v in enumerate(values)}
