"""Names and constants of the course-completion recipe.

The operators in :mod:`dropcast.operators` know no column names; the jobs in
:mod:`dropcast.plans` bind them to the learner export through this module.
"""

# Columns of the learner export.
ENROLLMENT_ID = "enrollment_id"
LEARNER_ID = "learner_id"
COURSE_ID = "course_id"
LABEL = "Completed_or_Not"
MOTIVATION = "Motivation_Label"
GRADE = "grade"
START_DATE_TEXT = "start_time_DI"
LAST_DATE_TEXT = "last_event_DI"
GENDER = "gender"

# Label values: 1 = completed the course, 0 = dropped out.
POSITIVE = 1
NEGATIVE = 0

# Activity counts that must be present and non-negative for a row to be kept.
REQUIRED_COUNTS = ("ndays_act", "nevents")

# Play count the export uses for "unknown".
VIDEO_PLACEHOLDER_COLUMN = "nplay_video"
VIDEO_PLACEHOLDER = 197757

# Null fills applied after the filters: activity counts become 0, a missing grade the text "0".
COUNT_DEFAULTS = {
    "nevents": 0,
    "ndays_act": 0,
    "nplay_video": 0,
    "nchapters": 0,
    "nforum_posts": 0,
}
GRADE_DEFAULT_TEXT = "0"
GRADE_DEFAULT = 0.0

# The twelve model features, in model order.
FEATURES = (
    "viewed",
    "ndays_act",
    "nchapters",
    "nforum_posts",
    "e_value",
    "v_value",
    "active_span_days",
    "video_per_day",
    "events_per_day",
    "log_nevents",
    "forum_active",
    "gender_bin",
)

# Columns that leak the label and never enter the model.
LEAKAGE = ("grade", "explored", "normalized_Pa")

# Class-weight column attached to every prepared row.
WEIGHT = "classWeight"

# Reproducible split and sample: seed, purposes and fractions.
SEED = 42
SPLIT_PURPOSE = "split"
SAMPLE_PURPOSE = "sample"
TRAIN_FRACTION = 0.8
SAMPLE_FRACTION = 0.3

# Logistic regression settings.
MAX_ITER = 100
REG_PARAM = 0.01
ELASTIC_NET = 0.0

# Activity histograms: the four charted features and the bin count.
HISTOGRAM_FEATURES = ("ndays_act", "log_nevents", "video_per_day", "active_span_days")
HISTOGRAM_BINS = 40

# Activity log columns.
EVENT_TIME = "event_time"
RECEIVED_AT = "received_at"
EVENT_ID = "event_id"
EVENT_TYPE = "event_type"
LATE_DELAY = "10 minutes"
