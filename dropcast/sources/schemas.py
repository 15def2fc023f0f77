"""Declared schemas of the three source tables.

Declaring the schema avoids an inference pass over the data and pins the types
the rest of the library relies on (counts are integers, grade and the two
activity dates are text exactly as exported).
"""

from pyspark.sql import types as T

ENROLLMENTS_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("Completed_or_Not", T.IntegerType()),
        T.StructField("viewed", T.IntegerType()),
        T.StructField("explored", T.IntegerType()),
        T.StructField("ndays_act", T.IntegerType()),
        T.StructField("nevents", T.IntegerType()),
        T.StructField("nplay_video", T.IntegerType()),
        T.StructField("nchapters", T.IntegerType()),
        T.StructField("nforum_posts", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("e_value", T.DoubleType()),
        T.StructField("v_value", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("start_time_DI", T.StringType()),
        T.StructField("last_event_DI", T.StringType()),
        T.StructField("Motivation_Label", T.StringType()),
        T.StructField("normalized_Pa", T.DoubleType()),
    ]
)

ACTIVITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("learner_id", T.LongType()),
        T.StructField("course_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

COURSES_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.StringType()),
        T.StructField("institution", T.StringType()),
        T.StructField("course_code", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("wrap_date", T.DateType()),
        T.StructField("self_paced", T.BooleanType()),
    ]
)
