"""When learners are active: sessions in the clickstream, and how long they stay before they drop out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.plans.prepare import load_features
from dropcast.sources import read_activity_log
from dropcast.sources.tables import table_path

SESSION_GAP_SECONDS = 30 * 60
#: Stretch of time whose events of one learner and course are sorted together.
PART_SECONDS = 24 * 3600


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, part_seconds: int = PART_SECONDS) -> DataFrame:
    """Sessions of (event_id, event_time, learner_id, course_id): a longer pause than ``gap_seconds`` starts a new one.

    Time is cut into parts, and sessions are found within each, so that no task
    sorts the whole history of a learner who is always there.  Only the first and
    last session of a part can go on in its neighbours; these are then joined up.
    Rows without a learner are left out.  An event that was delivered several
    times counts once.
    """
    own = ["learner_id", "course_id"]
    known = events.where("learner_id is not null").select("event_id", "event_time", *own).distinct()
    known = known.withColumn("_part", F.floor(F.unix_seconds("event_time") / part_seconds))
    in_part = _numbered(known, [*own, "_part"], "event_time", "event_time", gap_seconds)
    found = in_part.groupBy(*own, "_part", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count_distinct("event_id").alias("n_events"),
    )
    last = F.max("_session").over(Window.partitionBy(*own, "_part"))
    found = found.withColumn("_at_border", (F.col("_session") == 0) | (F.col("_session") == last))
    result = [*own, "session_start", "session_end", "n_events"]
    # Two rows per part at most.
    borders = _numbered(found.where("_at_border").select(*result), own, "session_start", "session_end", gap_seconds)
    joined = borders.groupBy(*own, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events")
    )
    return found.where("not _at_border").select(*result).unionByName(joined.select(*result))


def _numbered(rows: DataFrame, own: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number the sessions of each group from 0: a new one opens where ``start`` is too long after the ``end`` before it."""
    in_time = Window.partitionBy(*own).orderBy(start)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(in_time))
    opens = F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(0))
    upto = in_time.rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(upto)).drop("_opens")


def session_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every learner in every course, online and offline events together."""
    columns = ["event_id", "event_time", "learner_id", "course_id"]
    online = read_activity_log(spark, table_path(data_dir, "activity_log")).select(*columns)
    offline = spark.read.parquet(table_path(data_dir, "offline_log")).select(*columns)
    return sessions(online.unionByName(offline))


SESSION_ACTIVITY_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_time, learner_id, course_id FROM (
    SELECT event_id, event_time, learner_id, course_id FROM activity_log
    UNION ALL SELECT event_id, event_time, learner_id, course_id FROM offline_log) WHERE learner_id IS NOT NULL),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM e WINDOW w AS (PARTITION BY learner_id, course_id ORDER BY event_time)),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY learner_id, course_id ORDER BY event_time) AS session FROM g)
SELECT learner_id, course_id, min(event_time) AS session_start, max(event_time) AS session_end,
       COUNT(DISTINCT event_id) AS n_events
FROM s GROUP BY learner_id, course_id, session
"""


def survival(learners: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate over (week, label): who is still active after each week; label 1 never drops out."""
    weeks = learners.groupBy("week").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 0).alias("n_dropped"),
        F.count_if(F.col("label") == 1).alias("n_completed"),
    )
    # One row per week: a few hundred at most.
    by_week = Window.orderBy("week")
    at_risk = F.sum("n").over(by_week.rowsBetween(0, Window.unboundedFollowing))
    stays = F.product(1 - F.col("n_dropped") / F.col("n_at_risk")).over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    return weeks.withColumn("n_at_risk", at_risk).select(
        "week", "n_at_risk", "n_dropped", "n_completed", stays.alias("still_active")
    )


def dropout_survival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of learners still active after each week since their first activity, each enrollment counted once."""
    once = load_features(spark, data_dir).select(R.ENROLLMENT_ID, F.col(R.LABEL).alias("label"), "active_span_days")
    once = once.where("active_span_days >= 0").dropDuplicates([R.ENROLLMENT_ID])
    return survival(once.select(F.floor(F.col("active_span_days") / 7).cast("int").alias("week"), "label"))
