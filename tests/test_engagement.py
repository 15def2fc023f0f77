"""Sessions, survival, class weights and CSV input on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dropcast.__main__ import main
from dropcast.operators.balance import class_weights
from dropcast.operators.evaluate import roc_auc
from dropcast.operators.model import fit_logistic
from dropcast.plans.catalog_activity import learner_course_activity
from dropcast.plans.engagement import SESSION_ACTIVITY_SQL, session_activity_table, sessions, survival
from dropcast.plans.prepare import prepare_enrollments
from dropcast.sources import ENROLLMENTS_SCHEMA, read_enrollments, write_csv_export
from tests.sql_check import assert_same_rows


def test_sessions_split_after_more_than_thirty_minutes(spark):
    start = dt.datetime(2013, 3, 4, 23, 50)
    minutes = [(1, 0), (2, 30), (2, 30), (3, 60), (4, 91)]
    rows = [(e, start + dt.timedelta(minutes=m), 7, "c") for e, m in minutes] + [(9, start, None, "c")]
    got = sessions(spark.createDataFrame(rows, "event_id long, event_time timestamp, learner_id long, course_id string"))
    assert sorted(row["n_events"] for row in got.collect()) == [1, 3]


def test_sessions_match_sql(spark, sf001):
    assert_same_rows(session_activity_table(spark, sf001), SESSION_ACTIVITY_SQL, sf001)


def test_survival(spark):
    rows = [(0, 0), (0, 1), (1, 0), (1, 0), (3, 1)]
    got = [tuple(row) for row in survival(spark.createDataFrame(rows, "week int, label int")).orderBy("week").collect()]
    assert [row[:4] for row in got] == [(0, 5, 1, 1), (1, 3, 2, 0), (3, 1, 0, 1)]
    assert [row[4] for row in got] == pytest.approx([0.8, 0.8 / 3, 0.8 / 3])


def test_a_third_label_has_no_part_in_the_class_sizes(spark):
    labels = spark.createDataFrame([(x,) for x in [0] * 4 + [1] * 2 + [2] * 2], "y int")
    assert {row["label"]: row["weight"] for row in class_weights(labels, "y").collect()} == {0: 1.0, 1: 2.0}
    with pytest.raises(ValueError, match="0 or 1"):
        fit_logistic(labels.withColumn("x", F.rand(1)).withColumn("w", F.lit(1.0)), ["x"], "y", "w")


def test_redelivered_event_counts_once(spark):
    at = dt.datetime(2013, 3, 4)
    log = spark.createDataFrame(
        [(1, at, 7, "c", "video_play"), (1, at, 7, "c", "video_play")],
        "event_id long, event_time timestamp, learner_id long, course_id string, event_type string",
    )
    row = learner_course_activity(log).first()
    assert (row["n_events"], row["n_video_plays"]) == (1, 1)


def test_auc_of_separated_scores(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.2), (1, 0.3)], "label int, score double")
    assert roc_auc(scored).first()["roc_auc"] == 1.0


def test_csv_export_reads_like_parquet(spark, sf001, tmp_path):
    stored = read_enrollments(spark, os.path.join(sf001, "enrollments.parquet"))
    read = read_enrollments(spark, write_csv_export(stored, f"{tmp_path}/export.csv"))
    text = lambda df: df.select(*(F.col(c).cast("string") for c in df.columns))
    assert read.dtypes == stored.dtypes
    assert text(read).exceptAll(text(stored)).count() == 0 == text(stored).exceptAll(text(read)).count()


def test_csv_export_loses_no_text(spark, tmp_path):
    # Text made up to upset a CSV parser.
    odd = [None, "", " ", '"', '""', "a,b", "\\", '\\"', "a\nb", "a\r\nb", "\r", "#x", "é 中", "NaN", "null", "\\N", " x ", "'", '",\n"']
    rows = [(k, text, [float("nan"), None, 1e-300, float("inf")][k % 4]) for k, text in enumerate(odd)] * 2
    export = spark.createDataFrame(rows, "enrollment_id long, grade string, e_value double")
    missing = [field for field in ENROLLMENTS_SCHEMA if field.name not in export.columns]
    export = export.select("*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in missing)).select(*ENROLLMENTS_SCHEMA.names)
    back = read_enrollments(spark, write_csv_export(export.repartition(2), f"{tmp_path}/export.csv"))
    key = lambda row: (row[0], row[1] or "", repr(row[2]))
    got = [(row["enrollment_id"], row["grade"], repr(row["e_value"])) for row in back.collect()]
    assert sorted(got, key=key) == sorted(((k, text, repr(value)) for k, text, value in rows), key=key)


def test_command_line_goes_from_csv_to_reports(spark, sf01, tmp_path):
    stored = read_enrollments(spark, os.path.join(sf01, "enrollments.parquet"))
    export = write_csv_export(stored, f"{tmp_path}/export.csv")
    metrics = main(["model", "--input", export, "--out", f"{tmp_path}/out"])["metrics"]
    assert set(metrics) == {"accuracy", "weighted_f1", "roc_auc"}
    prepared = spark.read.parquet(f"{tmp_path}/out/prepared")
    same = prepare_enrollments(stored)
    text = lambda df: df.select(*(F.col(c).cast("string") for c in df.columns if c != "classWeight"))
    assert text(prepared).exceptAll(text(same)).count() == 0 and prepared.count() == same.count()
    assert len(os.listdir(f"{tmp_path}/out/reports")) == 8


def test_sessions_run_on_across_parts_of_time(spark):
    start = dt.datetime(2013, 3, 4)
    minutes = [0, 29, 61, 75, 95, 140, 165, 185, 400, 420, 421, 445, 470, 500, 529, 600]
    rows = [(k, start + dt.timedelta(minutes=m), who, "c") for who in (1, 2) for k, m in enumerate(minutes[who - 1 :])]
    events = spark.createDataFrame(rows, "event_id long, event_time timestamp, learner_id long, course_id string")
    whole = sorted(sessions(events, part_seconds=10**9).collect())
    assert len(whole) == 10
    for part in (60, 1200, 3600, 7200):
        assert sorted(sessions(events, part_seconds=part).collect()) == whole
