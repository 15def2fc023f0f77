"""Completion probabilities that follow the clickstream while a course runs.

One streaming query counts the events of each enrolled learner in the course.  Events
that belong to no enrollment change no score and are left out before anything is
remembered.  An event that is delivered again within an hour counts once; what has to
be remembered is an hour of event ids, and one small row of totals per enrollment.  After each
batch, only the enrollments with new events are scored again: the totals are
added to their stored export rows, and the features are derived from these as in
any other job.

The score table is a folder with one partition per batch.  A batch that is run
again after a stop replaces its own partition, so a restart repeats nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropcast import recipe as R
from dropcast.functions.dates import parse_day_month_year
from dropcast.operators.model import predict
from dropcast.plans.catalog_activity import course_key
from dropcast.plans.prepare import clean_enrollments, engagement_features, model_ready
from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA
from dropcast.sources.sinks import report_sink
from dropcast.sources.tables import read_enrollments

REPEATS_WITHIN = "1 hour"


def enrolled_events(events: DataFrame, clean: DataFrame) -> DataFrame:
    """The ``events`` that belong to an enrollment of ``clean``."""
    enrolled = clean.select(F.col(R.LEARNER_ID).alias("_learner"), course_key(R.COURSE_ID).alias("_course"))
    belongs = (F.col(R.LEARNER_ID) == F.col("_learner")) & (course_key(R.COURSE_ID) == F.col("_course"))
    return events.join(enrolled, belongs, "left_semi")


def counted_once(stream: DataFrame) -> DataFrame:
    """The signed-in events of ``stream``, which come in order of ``received_at``, without repeats within an hour."""
    columns = (R.EVENT_ID, R.RECEIVED_AT, R.LEARNER_ID, R.COURSE_ID, R.EVENT_TYPE, R.EVENT_TIME)
    signed_in = stream.where(F.col(R.LEARNER_ID).isNotNull()).select(*columns)
    return signed_in.withWatermark(R.RECEIVED_AT, REPEATS_WITHIN).dropDuplicatesWithinWatermark([R.EVENT_ID])


def course_totals(events: DataFrame) -> DataFrame:
    """Totals of ``events`` per learner and course: ``(learner_id, course_key, n_events, n_videos, n_posts,
    n_days, last_day)``; days are UTC dates."""
    day = F.to_date(F.to_utc_timestamp(R.EVENT_TIME, F.current_timezone()))
    return events.groupBy(R.LEARNER_ID, course_key(R.COURSE_ID).alias("course_key")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col(R.EVENT_TYPE) == "video_play").alias("n_videos"),
        F.count_if(F.col(R.EVENT_TYPE) == "forum_post").alias("n_posts"),
        F.size(F.collect_set(day)).alias("n_days"),
        F.max(day).alias("last_day"),
    )


def advance_enrollments(clean: DataFrame, totals: DataFrame) -> DataFrame:
    """The enrollments of ``clean`` that have ``totals``, brought up to date by them, with ``n_events``; each once."""
    last = F.greatest(parse_day_month_year(R.LAST_DATE_TEXT), "last_day")
    rows = clean.withColumn("course_key", course_key(R.COURSE_ID)).join(totals, [R.LEARNER_ID, "course_key"])
    return rows.dropDuplicates([R.ENROLLMENT_ID]).withColumns(
        {
            "nevents": F.col("nevents") + F.col("n_events"),
            "nplay_video": F.col("nplay_video") + F.col("n_videos"),
            "nforum_posts": F.col("nforum_posts") + F.col("n_posts"),
            "ndays_act": F.col("ndays_act") + F.col("n_days"),
            R.LAST_DATE_TEXT: F.date_format(last, "d/M/yy"),
        }
    )


def score_advanced(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(enrollment_id, n_events, score)``; the score is null where a feature is missing."""
    features = engagement_features(rows).select(R.ENROLLMENT_ID, "n_events", model_ready().alias("ready"), *R.FEATURES)
    scored = predict(model, features.na.fill(0.0, list(R.FEATURES)), keep=[R.ENROLLMENT_ID, "n_events", "ready"])
    return scored.select(R.ENROLLMENT_ID, "n_events", F.when(F.col("ready"), F.col("p1")).alias("score"))


def run_live_scores(
    spark: SparkSession,
    source_dir: str,
    enrollments_path: str,
    model_path: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the scores at ``out_dir`` current with the events of new Parquet files in ``source_dir``.

    ``enrollments_path`` is the export from before the stream and must stay as it
    is while the checkpoint is in use, since the totals are added to it.  With
    ``available_now`` the query stops once everything that has landed is scored;
    the next call goes on from the checkpoint.  Read the result with
    :func:`read_live_scores`.
    """
    model = PipelineModel.load(model_path)
    clean = clean_enrollments(read_enrollments(spark, enrollments_path))

    def score_batch(totals: DataFrame, batch: int) -> None:
        report_sink(score_advanced(model, advance_enrollments(clean, totals)), out_dir, f"batch={batch}")

    stream = spark.readStream.schema(ACTIVITY_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    totals = course_totals(counted_once(enrolled_events(stream, clean)))
    writer = totals.writeStream.outputMode("update").foreachBatch(score_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_live_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest ``(enrollment_id, n_events, score)`` of every enrollment that has had events."""
    schema = "enrollment_id bigint, n_events bigint, score double, batch bigint"
    latest = F.max_by(F.struct("n_events", "score"), "batch").alias("latest")
    return spark.read.schema(schema).parquet(out_dir).groupBy(R.ENROLLMENT_ID).agg(latest).select(R.ENROLLMENT_ID, "latest.*")
