"""Live scores: batch cuts, repeats and restarts don't change them, and they equal scores worked out at once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dropcast.plans.completion_model import fitted_model, score_enrollments
from dropcast.plans.live_scores import enrolled_events, read_live_scores, run_live_scores
from dropcast.plans.prepare import engagement_features
from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA, ENROLLMENTS_SCHEMA

# Made-up enrollments: a plain one, its stored copy, one with a missing feature, one without a label, one without events.
EXPORT = [
    (1, 7, "A/x/T ", 0, 1, 0, 3, 40, 197757, 2, None, "0", 0.5, 0.5, "m", "4/3/13", None, "low", None),
    (1, 7, "A/x/T ", 0, 1, 0, 3, 40, 197757, 2, None, "0", 0.5, 0.5, "m", "4/3/13", None, "low", None),
    (2, 7, "a/x/t", 1, 1, 0, 0, 0, 5, 2, 1, "1", None, 0.5, "f", "unknown", "9/9/13", "low", None),
    (3, 8, "A/x/T", None, 1, 0, 3, 40, 5, 2, 0, "0", 0.5, 0.5, "m", "4/3/13", "5/3/13", "low", None),
    (4, 9, "A/x/T", 0, 1, 0, 3, 40, 5, 2, 0, "0", 0.5, 0.5, "m", "4/3/13", "5/3/13", "low", None),
]
# Made-up events: (id, minute received, learner, type, day). Event 1 comes three times, once in a later batch.
EVENTS = [
    (1, 0, 7, "video_play", 5),
    (1, 0, 7, "video_play", 5),
    (2, 1, 7, "forum_post", 5),
    (3, 2, None, "page_view", 5),
    (4, 3, 8, "page_view", 5),
    (1, 9, 7, "video_play", 5),
    (5, 10, 7, "page_view", 6),
    (6, 100, 7, "video_play", 4),
]


def test_only_events_of_enrollments_are_remembered(spark):
    clean = spark.createDataFrame([(7, "a/x/t"), (9, "A/x/T "), (9, "b/x/t")], "learner_id long, course_id string")
    events = [(1, 7, "A/x/T "), (2, 7, "b/x/t"), (3, None, "a/x/t"), (4, 8, "a/x/t"), (5, 9, "a/x/t"), (5, 9, "a/x/t")]
    log = spark.createDataFrame(events, "event_id long, learner_id long, course_id string")
    assert sorted(row.event_id for row in enrolled_events(log, clean).collect()) == [1, 5, 5]


@pytest.mark.parametrize("cuts", [[8], [4, 8], [1, 2, 5, 6, 8]])
def test_scores_follow_the_events(spark, sf01, cuts):
    base = tempfile.mkdtemp(prefix="live-scores-")
    model = fitted_model(spark, sf01)
    model.write().save(f"{base}/model")
    export = spark.createDataFrame(EXPORT, ENROLLMENTS_SCHEMA)
    export.write.parquet(f"{base}/enrollments")
    log = spark.createDataFrame(EVENTS, "event_id long, minute int, learner_id long, event_type string, day int").select(
        "*",
        F.lit("A/x/T").alias("course_id"),
        F.make_timestamp(F.lit(2013), F.lit(3), "day", F.lit(23), F.lit(0), F.lit(0)).alias("event_time"),
        F.expr("timestamp'2013-03-08 00:00:00' + make_interval(0, 0, 0, 0, 0, minute, 0)").alias("received_at"),
        *(F.lit(None).cast(ACTIVITY_LOG_SCHEMA[name].dataType).alias(name) for name in ("session_id", "platform", "detail")),
    )
    rows = log.collect()
    for start, end in zip([0, *cuts], cuts):
        spark.createDataFrame(rows[start:end], log.schema).select(*ACTIVITY_LOG_SCHEMA.names).coalesce(1).write.mode(
            "append"
        ).parquet(f"{base}/landing")
        query = run_live_scores(
            spark, f"{base}/landing", f"{base}/enrollments", f"{base}/model", f"{base}/scores", f"{base}/checkpoint"
        )
    totals = query.lastProgress["stateOperators"][0]
    assert totals["numRowsTotal"] == 1  # learner 7's; learner 8 has no enrollment to score
    got = {row[0]: row[1:] for row in read_live_scores(spark, f"{base}/scores").collect()}
    assert set(got) == {1, 2}
    assert got[2] == (4, None)
    # The same enrollment as an export from after the events would hold it.
    after = (1, 7, "A/x/T", 0, 1, 0, 6, 44, 2, 2, 1, "0", 0.5, 0.5, "m", "4/3/13", "6/3/13", "low", None)
    expected = score_enrollments(model, engagement_features(spark.createDataFrame([after], ENROLLMENTS_SCHEMA))).first()
    assert got[1] == (4, pytest.approx(expected["score"]))
