"""Joins of the learner export with the course catalog and the clickstream.

Both joins aggregate first and join after: the export is reduced to one row
per course before it meets the catalog, and the clickstream is reduced to one
row per (learner, course) before it meets the enrollments.  A hot course or a
very active learner is therefore combined inside each task (partial
aggregation) and never becomes one oversized join key.

Course ids in the export carry stray trailing spaces and lower-cased copies;
the join key is the trimmed, lower-cased id, which is unique in the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.plans.prepare import CLEAN_ENROLLMENTS_SQL, load_clean
from dropcast.sources.tables import read_activity_log, read_courses, table_path


def course_key(col: str) -> Column:
    """Catalog join key: course id without surrounding spaces, lower-cased."""
    return F.lower(F.trim(F.col(col)))


def course_catalog_completion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog course run: institution, term, self-paced flag, clean enrollments, completions and rate.

    Export ids that match no catalog entry keep a row with null catalog columns.
    """
    per_course = load_clean(spark, data_dir).groupBy(course_key(R.COURSE_ID).alias("course_key")).agg(
        F.count(F.lit(1)).alias("enrolled"), F.count_if(F.col(R.LABEL) == R.POSITIVE).alias("completed")
    )
    catalog = read_courses(spark, table_path(data_dir, "courses")).select(
        course_key("course_id").alias("course_key"), "course_id", "institution", "term", "self_paced"
    )
    return per_course.join(catalog, "course_key", "left").select(
        "course_key",
        "course_id",
        "institution",
        "term",
        "self_paced",
        "enrolled",
        "completed",
        (F.col("completed") / F.col("enrolled")).alias("completion_rate"),
    )


COURSE_CATALOG_COMPLETION_SQL = f"""
WITH per AS (SELECT lower(trim(course_id)) AS course_key, COUNT(*) AS enrolled,
                    COUNT(*) FILTER (WHERE Completed_or_Not = 1) AS completed
             FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1)
SELECT per.course_key, k.course_id, k.institution, k.term, k.self_paced, enrolled, completed,
       completed / enrolled AS completion_rate
FROM per LEFT JOIN courses k ON per.course_key = lower(trim(k.course_id))
"""


def learner_course_activity(log: DataFrame) -> DataFrame:
    """One row per (learner, course key) with event counts, active UTC days and first/last event time.

    An event that was delivered several times counts once.
    """
    known = log.filter(F.col("learner_id").isNotNull())
    events = known.select(
        "event_id", "learner_id", course_key("course_id").alias("course_key"), R.EVENT_TIME, R.EVENT_TYPE
    ).distinct()
    return (
        events.groupBy("learner_id", "course_key")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct(F.floor(F.unix_seconds(F.col(R.EVENT_TIME)) / 86400)).alias("n_active_days"),
            F.count_if(F.col(R.EVENT_TYPE) == "video_play").alias("n_video_plays"),
            F.count_if(F.col(R.EVENT_TYPE) == "forum_post").alias("n_forum_posts"),
            F.min(R.EVENT_TIME).alias("first_event"),
            F.max(R.EVENT_TIME).alias("last_event"),
        )
    )


def enrollment_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean enrollment row: clickstream events, active days, video plays, forum posts, first and last event.

    Enrollments without logged activity get zero counts and null times.
    Repeated export rows stay repeated.
    """
    enrollments = load_clean(spark, data_dir).select(
        R.ENROLLMENT_ID, R.LEARNER_ID, R.COURSE_ID, course_key(R.COURSE_ID).alias("course_key")
    )
    activity = learner_course_activity(read_activity_log(spark, table_path(data_dir, "activity_log")))
    joined = enrollments.join(activity, [R.LEARNER_ID, "course_key"], "left")
    counts = ["n_events", "n_active_days", "n_video_plays", "n_forum_posts"]
    return joined.select(
        R.ENROLLMENT_ID,
        R.LEARNER_ID,
        R.COURSE_ID,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "first_event",
        "last_event",
    )


ENROLLMENT_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT learner_id, course_key, COUNT(*) AS n_events,
         COUNT(DISTINCT floor(epoch(event_time) / 86400)) AS n_active_days,
         COUNT(*) FILTER (WHERE event_type = 'video_play') AS n_video_plays,
         COUNT(*) FILTER (WHERE event_type = 'forum_post') AS n_forum_posts,
         min(event_time) AS first_event, max(event_time) AS last_event
  FROM (SELECT DISTINCT event_id, learner_id, lower(trim(course_id)) AS course_key, event_time, event_type
        FROM activity_log WHERE learner_id IS NOT NULL) GROUP BY 1, 2)
SELECT c.enrollment_id, c.learner_id, c.course_id,
       CAST(COALESCE(a.n_events, 0) AS BIGINT) AS n_events, CAST(COALESCE(a.n_active_days, 0) AS BIGINT) AS n_active_days,
       CAST(COALESCE(a.n_video_plays, 0) AS BIGINT) AS n_video_plays,
       CAST(COALESCE(a.n_forum_posts, 0) AS BIGINT) AS n_forum_posts, a.first_event, a.last_event
FROM ({CLEAN_ENROLLMENTS_SQL}) c
LEFT JOIN a ON c.learner_id = a.learner_id AND lower(trim(c.course_id)) = a.course_key
"""
