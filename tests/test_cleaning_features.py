"""Edge rows through cleaning and feature derivation, with ANSI mode on and off."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.functions.dates import parse_day_month_year
from dropcast.functions.numeric import decimal_text
from dropcast.operators.balance import attach_weights, class_weights
from dropcast.plans.prepare import clean_enrollments, engagement_features, model_ready, prepare_enrollments
from dropcast.sources.schemas import ENROLLMENTS_SCHEMA

# Hand-made export rows covering each null policy (all values invented for the test).
EDGE_ROWS = [
    (1, 10, "A", 1, 1, None, 10, 200, 50, 12, 2, "0.9", 0.8, 0.7, "m", "1/9/12", "11/9/12", "high", None),
    (2, 10, "A", None, 1, None, 3, 9, 1, 1, 0, "0.1", 0.2, 0.2, "f", "1/9/12", "2/9/12", "low", None),
    (3, 10, "A", 0, 1, None, -1, 9, 1, 1, 0, "0.1", 0.2, 0.2, "f", "1/9/12", "2/9/12", "low", None),
    (4, 10, "A", 0, 1, None, 2, None, 1, 1, 0, "0.1", 0.2, 0.2, "f", "1/9/12", "2/9/12", "low", None),
    (5, 11, "B", 0, 1, None, 4, 10, 197757, None, None, "NA", 0.1, 0.3, "f", "5/3/13", "1/3/13", "low", None),
    (6, 11, "B", 0, 0, None, 0, 0, None, 0, 0, None, 0.2, 0.1, None, "31/2/13", None, None, None),
    (7, 11, "B", 0, 1, None, 2, 5, 3, 1, 1, "0", None, 0.5, "M", "19/12/2012", "20/12/12", "low", None),
]

# id -> grade, active_span_days, video_per_day, events_per_day, log_nevents, forum_active, gender_bin, weight, ready
EXPECTED = {
    1: (0.9, 10, 5.0, 20.0, 5.303305, 1.0, 1.0, 2.0, True),
    5: (0.0, -4, 0.0, 2.5, 2.397895, 0.0, 0.0, 0.666667, True),
    6: (0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.666667, True),
    7: (0.0, 0, 1.5, 2.5, 1.791759, 1.0, 0.0, 0.666667, False),
}


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_edge_rows(spark, ansi):
    raw = spark.createDataFrame(EDGE_ROWS, ENROLLMENTS_SCHEMA)
    prepared = prepare_enrollments(raw).withColumn("ready", model_ready())
    got = {r[R.ENROLLMENT_ID]: r for r in prepared.collect()}
    assert sorted(got) == sorted(EXPECTED)
    for k, (grade, span, vpd, epd, lne, forum, gender, weight, ready) in EXPECTED.items():
        r = got[k]
        assert r["grade"] == pytest.approx(grade)
        assert r["active_span_days"] == span
        assert r["video_per_day"] == pytest.approx(vpd)
        assert r["events_per_day"] == pytest.approx(epd)
        assert r["log_nevents"] == pytest.approx(lne, abs=1e-6)
        assert r["forum_active"] == forum and r["gender_bin"] == gender
        assert r[R.WEIGHT] == pytest.approx(weight, abs=1e-6)
        assert r["ready"] is ready


def test_clean_keeps_other_nulls(spark):
    raw = spark.createDataFrame(EDGE_ROWS, ENROLLMENTS_SCHEMA)
    clean = {r[R.ENROLLMENT_ID]: r for r in clean_enrollments(raw).collect()}
    assert clean[5]["nplay_video"] == 0 and clean[5]["nchapters"] == 0 and clean[5]["nforum_posts"] == 0
    assert clean[7]["e_value"] is None
    assert clean[6]["gender"] is None


def test_weights_balance_classes(spark):
    raw = spark.createDataFrame(EDGE_ROWS, ENROLLMENTS_SCHEMA)
    clean = clean_enrollments(raw)
    weighted = attach_weights(clean, R.LABEL).groupBy(R.LABEL).agg(F.sum(R.WEIGHT).alias("w")).collect()
    total = clean.count()
    for r in weighted:
        assert r["w"] == pytest.approx(total / 2)


def test_single_class_weights_fail(spark):
    raw = spark.createDataFrame([row for row in EDGE_ROWS if row[3] == 0], ENROLLMENTS_SCHEMA)
    with pytest.raises(Exception, match="both classes"):
        class_weights(clean_enrollments(raw), R.LABEL).collect()


def test_empty_export(spark):
    raw = spark.createDataFrame([], ENROLLMENTS_SCHEMA)
    assert engagement_features(clean_enrollments(raw)).count() == 0


@pytest.mark.parametrize(
    "text,expected",
    [
        ("0.85", 0.85), (".5", 0.5), ("1", 1.0), ("0.", 0.0), (" 0.4", 0.4), ("0.7 ", 0.7), ("1,0", 0.0),
        ("NA", 0.0), ("-", 0.0), ("７", 0.0), ("", 0.0), (None, 0.0), ("1e3", 0.0), ("n/a", 0.0),
        ("0.5\u0085", 0.0), ("0.5\u2028", 0.0), ("0.5\n", 0.5),
    ],
)
def test_decimal_text(spark, ansi, text, expected):
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(decimal_text("g")).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("4/3/13", "2013-03-04"), ("04/03/13", "2013-03-04"), ("29/2/12", "2012-02-29"), ("31/2/13", None),
        ("29/2/13", None), ("0/3/13", None), (" 4/3/13", None), ("4/3/2013", None), ("2013-03-04", None),
        ("", None), (None, None), ("unknown", None), ("4/3/13\n", None), ("4/3/13\u0085", None),
    ],
)
def test_parse_day_month_year(spark, ansi, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_day_month_year("s").cast("string")).first()[0]
    assert got == expected


def test_date_round_trip(spark):
    df = spark.createDataFrame([(f"{d}/{m}/{y}",) for d in (1, 9, 28) for m in (1, 7, 12) for y in (12, 13, 99)], "s string")
    rows = df.select("s", F.date_format(parse_day_month_year("s"), "d/M/yy").alias("back")).collect()
    assert all(r["s"] == r["back"] for r in rows)


def test_log_count_exact(spark):
    df = spark.createDataFrame([(0,), (200,)], "n int")
    vals = [r[0] for r in df.select(F.log1p(F.col("n").cast("double"))).collect()]
    assert vals[0] == 0.0 and math.isclose(vals[1], math.log(201))


def test_cast_or_default(spark, ansi):
    from dropcast.operators.cleaning import cast_or_default

    df = spark.createDataFrame([("1.5",), ("x",), (None,), ("NaN",)], "v string")
    got = [r["v"] for r in cast_or_default(df, "v", "double", 0.0).collect()]
    assert got == [1.5, 0.0, 0.0, 0.0]


def test_parse_date_other_formats(spark, ansi):
    from dropcast.functions.dates import parse_date

    df = spark.createDataFrame([("2013-03-04",), ("2013-02-31",), ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_date("s", "yyyy-MM-dd").cast("string")).collect()]
    assert got == ["2013-03-04", None, None]
