"""Report and preparation tables over the learner export.

Each ``*_table(spark, data_dir)`` reads ``data_dir/enrollments.parquet`` with
its declared schema and returns a lazy DataFrame.  Repeated export rows count
each time everywhere (the export's duplicates are real deliveries of the same
record and the class balance is computed over them as stored).

Beside each table is its check SQL (DuckDB dialect, tables as views named
after the Parquet files) that the tests run as an independent check.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.functions.dates import parse_day_month_year, span_days
from dropcast.functions.numeric import decimal_text
from dropcast.operators.balance import attach_weights
from dropcast.operators.cleaning import drop_missing, fill_defaults, filter_non_negative, null_sentinel, select_features
from dropcast.operators.profile import (
    class_counts,
    class_histogram,
    class_share,
    completion_rates,
    correlation_matrix,
    outcome_counts,
    outcome_pivot,
    row_audit,
    rule_audit,
)
from dropcast.operators.sampling import assign_split, keyed_sample
from dropcast.plans.prepare import (
    CLEAN_ENROLLMENTS_SQL,
    DECIMAL_TEXT_SQL,
    FEATURES_SQL,
    GRADE_VALUE_SQL,
    LAST_DATE_SQL,
    PREPARED_SQL,
    START_DATE_SQL,
    cleaning_rules,
    engagement_features,
    feature_array,
    feature_columns,
    keep_predicate,
    load_clean,
    load_features,
    load_prepared,
    model_ready,
    weights_table,
)
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import read_enrollments, table_path
from dropcast.session import job_dir

LOG = logging.getLogger("dropcast")

RAW_COLUMNS_SQL = (
    "enrollment_id, learner_id, course_id, Completed_or_Not, viewed, explored, ndays_act, nevents, nplay_video, "
    "nchapters, nforum_posts, grade, e_value, v_value, gender, start_time_DI, last_event_DI, Motivation_Label, "
    "normalized_Pa"
)
FEATURE_LIST_SQL = ", ".join(R.FEATURES)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_enrollments(spark, table_path(data_dir, "enrollments"))


# -- scan and cleaning steps ---------------------------------------------------


def enrollment_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored export row with the declared names and types, values untouched.

    Reports the number of rows loaded; on Parquet the count comes from the
    file footers, so it costs no data scan.
    """
    df = _raw(spark, data_dir)
    LOG.info("enrollment export %s: %d rows loaded", data_dir, df.count())
    return df


ENROLLMENT_SCAN_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM enrollments"


def drop_missing_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows that carry a completion label."""
    return drop_missing(_raw(spark, data_dir), [R.LABEL])


DROP_MISSING_LABEL_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM enrollments WHERE Completed_or_Not IS NOT NULL"


def filter_non_negative_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose active-day and event counts are present and non-negative."""
    return filter_non_negative(_raw(spark, data_dir), list(R.REQUIRED_COUNTS))


FILTER_NON_NEGATIVE_SQL = f"SELECT {RAW_COLUMNS_SQL} FROM enrollments WHERE ndays_act >= 0 AND nevents >= 0"


def video_sentinel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with the play-count placeholder turned into null."""
    return null_sentinel(_raw(spark, data_dir), R.VIDEO_PLACEHOLDER_COLUMN, R.VIDEO_PLACEHOLDER)


VIDEO_SENTINEL_SQL = "SELECT " + RAW_COLUMNS_SQL.replace(
    "nplay_video,", "CASE WHEN nplay_video <> 197757 THEN nplay_video END AS nplay_video,"
) + " FROM enrollments"


def fill_count_defaults_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with missing counts as 0 and a missing grade as the text '0'."""
    return fill_defaults(_raw(spark, data_dir), {**R.COUNT_DEFAULTS, R.GRADE: R.GRADE_DEFAULT_TEXT})


FILL_COUNT_DEFAULTS_SQL = (
    "SELECT enrollment_id, learner_id, course_id, Completed_or_Not, viewed, explored, COALESCE(ndays_act, 0) AS ndays_act, "
    "COALESCE(nevents, 0) AS nevents, COALESCE(nplay_video, 0) AS nplay_video, COALESCE(nchapters, 0) AS nchapters, "
    "COALESCE(nforum_posts, 0) AS nforum_posts, COALESCE(grade, '0') AS grade, e_value, v_value, gender, "
    "start_time_DI, last_event_DI, Motivation_Label, normalized_Pa FROM enrollments"
)


def grade_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, grade_value)``: grade text as a number, unreadable or missing as 0.0."""
    return _raw(spark, data_dir).select(R.ENROLLMENT_ID, decimal_text(R.GRADE, R.GRADE_DEFAULT).alias("grade_value"))


GRADE_VALUE_TABLE_SQL = f"SELECT enrollment_id, {GRADE_VALUE_SQL} AS grade_value FROM enrollments"


def clean_enrollments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully cleaned export (grade as a double)."""
    return load_clean(spark, data_dir)


def row_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_loaded, n_clean)`` in one pass over the export."""
    return row_audit(_raw(spark, data_dir), keep_predicate())


ROW_AUDIT_SQL = (
    "SELECT COUNT(*) AS n_loaded, COUNT(*) FILTER (WHERE Completed_or_Not IS NOT NULL AND ndays_act >= 0 "
    "AND nevents >= 0) AS n_clean FROM enrollments"
)


def cleaning_rule_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning rule: rows flagged among all rows and among the rows the cleaning keeps."""
    return rule_audit(_raw(spark, data_dir), cleaning_rules(), keep_predicate())


def _rule_sql() -> str:
    keep = "(Completed_or_Not IS NOT NULL AND ndays_act >= 0 AND nevents >= 0)"
    rules = {
        "label_missing": "Completed_or_Not IS NULL",
        "ndays_invalid": "(ndays_act IS NULL OR ndays_act < 0)",
        "nevents_invalid": "(nevents IS NULL OR nevents < 0)",
        "video_placeholder": "COALESCE(nplay_video = 197757, false)",
        "grade_unreadable": f"(grade IS NULL OR NOT regexp_matches(grade, '{DECIMAL_TEXT_SQL}'))",
        "start_date_unparsed": f"(({START_DATE_SQL}) IS NULL)",
        "last_date_unparsed": f"(({LAST_DATE_SQL}) IS NULL)",
    }
    parts = [
        f"SELECT '{name}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS n_all, "
        f"COUNT(*) FILTER (WHERE {cond} AND {keep}) AS n_kept FROM enrollments"
        for name, cond in rules.items()
    ]
    return "\nUNION ALL\n".join(parts)


CLEANING_RULE_AUDIT_SQL = _rule_sql()


# -- features ------------------------------------------------------------------


def parse_activity_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, start_dt, last_dt)`` for clean rows; unparseable text gives null."""
    return load_clean(spark, data_dir).select(
        R.ENROLLMENT_ID,
        parse_day_month_year(R.START_DATE_TEXT).alias("start_dt"),
        parse_day_month_year(R.LAST_DATE_TEXT).alias("last_dt"),
    )


PARSE_ACTIVITY_DATES_SQL = (
    f"SELECT enrollment_id, {START_DATE_SQL} AS start_dt, {LAST_DATE_SQL} AS last_dt FROM ({CLEAN_ENROLLMENTS_SQL}) c"
)


def active_span_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, active_span_days)`` for clean rows."""
    return load_clean(spark, data_dir).select(
        R.ENROLLMENT_ID,
        span_days(parse_day_month_year(R.START_DATE_TEXT), parse_day_month_year(R.LAST_DATE_TEXT)).alias(
            "active_span_days"
        ),
    )


ACTIVE_SPAN_DAYS_SQL = f"SELECT enrollment_id, active_span_days FROM ({FEATURES_SQL}) f"


def _feature_subset(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    cols = feature_columns()
    return load_clean(spark, data_dir).select(R.ENROLLMENT_ID, *[cols[n].alias(n) for n in names])


def per_day_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, video_per_day, events_per_day)`` for clean rows."""
    return _feature_subset(spark, data_dir, ["video_per_day", "events_per_day"])


PER_DAY_RATES_SQL = f"SELECT enrollment_id, video_per_day, events_per_day FROM ({FEATURES_SQL}) f"


def log_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, log_nevents)`` for clean rows."""
    return _feature_subset(spark, data_dir, ["log_nevents"])


LOG_EVENTS_SQL = f"SELECT enrollment_id, log_nevents FROM ({FEATURES_SQL}) f"


def forum_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, forum_active)`` for clean rows."""
    return _feature_subset(spark, data_dir, ["forum_active"])


FORUM_FLAG_SQL = f"SELECT enrollment_id, forum_active FROM ({FEATURES_SQL}) f"


def gender_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, gender_bin)`` for clean rows."""
    return _feature_subset(spark, data_dir, ["gender_bin"])


GENDER_FLAG_SQL = f"SELECT enrollment_id, gender_bin FROM ({FEATURES_SQL}) f"


def engagement_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve model features for every clean row."""
    return load_clean(spark, data_dir).transform(engagement_features).select(R.ENROLLMENT_ID, *R.FEATURES)


ENGAGEMENT_FEATURES_SQL = f"SELECT enrollment_id, {FEATURE_LIST_SQL} FROM ({FEATURES_SQL}) f"


# -- class balance and breakdowns ---------------------------------------------


def class_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n)`` over clean rows."""
    return class_counts(load_clean(spark, data_dir), R.LABEL)


CLASS_COUNTS_SQL = (
    f"SELECT Completed_or_Not AS label, COUNT(*) AS n FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1 ORDER BY 1"
)


def class_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n, pct)`` over clean rows."""
    return class_share(load_clean(spark, data_dir), R.LABEL)


CLASS_SHARE_SQL = (
    f"SELECT label, n, 100.0::DOUBLE * n / SUM(n) OVER () AS pct FROM ({CLASS_COUNTS_SQL}) t"
)


def class_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, weight)``, weight = clean rows / (2 * rows of the class)."""
    return weights_table(load_clean(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT l.label, (t.n_total / (2.0 * CASE l.label WHEN 1 THEN t.n_pos ELSE t.n_neg END))::DOUBLE AS weight
FROM (SELECT COUNT(*) AS n_total, COUNT(*) FILTER (WHERE Completed_or_Not = 1) AS n_pos,
             COUNT(*) FILTER (WHERE Completed_or_Not = 0) AS n_neg
      FROM ({CLEAN_ENROLLMENTS_SQL}) c) t, (VALUES (0), (1)) l(label)
"""


def attach_class_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, Completed_or_Not, classWeight)`` for every clean row."""
    clean = load_clean(spark, data_dir).select(R.ENROLLMENT_ID, R.LABEL)
    return attach_weights(clean, R.LABEL, out=R.WEIGHT)


ATTACH_CLASS_WEIGHTS_SQL = f"SELECT enrollment_id, Completed_or_Not, classWeight FROM ({PREPARED_SQL}) p"


def motivation_outcome_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(Motivation_Label, label, n)`` over clean rows; the raw text is the group."""
    return outcome_counts(load_clean(spark, data_dir), R.MOTIVATION, R.LABEL)


MOTIVATION_OUTCOME_COUNTS_SQL = (
    f"SELECT Motivation_Label, Completed_or_Not AS label, COUNT(*) AS n FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1, 2"
)


def course_outcome_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(course_id, label, n)`` over clean rows; the raw text is the group."""
    return outcome_counts(load_clean(spark, data_dir), R.COURSE_ID, R.LABEL)


COURSE_OUTCOME_COUNTS_SQL = (
    f"SELECT course_id, Completed_or_Not AS label, COUNT(*) AS n FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1, 2"
)


def motivation_outcome_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(Motivation_Label, dropout, completed)`` over clean rows."""
    return outcome_pivot(load_clean(spark, data_dir), R.MOTIVATION, R.LABEL)


def _pivot_sql(by: str) -> str:
    return (
        f"SELECT {by}, COUNT(*) FILTER (WHERE Completed_or_Not = 0) AS dropout, "
        f"COUNT(*) FILTER (WHERE Completed_or_Not = 1) AS completed FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1"
    )


MOTIVATION_OUTCOME_PIVOT_SQL = _pivot_sql("Motivation_Label")


def course_outcome_pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(course_id, dropout, completed)`` over clean rows."""
    return outcome_pivot(load_clean(spark, data_dir), R.COURSE_ID, R.LABEL)


COURSE_OUTCOME_PIVOT_SQL = _pivot_sql("course_id")


def course_completion_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: enrolled, completed, completion rate and rank by enrolment."""
    return completion_rates(load_clean(spark, data_dir), R.COURSE_ID, R.LABEL)


COURSE_COMPLETION_RATES_SQL = f"""
SELECT course_id, enrolled, completed, completed / enrolled AS completion_rate,
       CAST(row_number() OVER (ORDER BY enrolled DESC, course_id ASC) AS INTEGER) AS rank
FROM (SELECT course_id, COUNT(*) AS enrolled, COUNT(*) FILTER (WHERE Completed_or_Not = 1) AS completed
      FROM ({CLEAN_ENROLLMENTS_SQL}) c GROUP BY 1) g
"""


# -- prepared rows, splits and samples ----------------------------------------


def select_model_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows projected to id, label, weight and the twelve features (no leakage columns)."""
    return select_features(
        load_prepared(spark, data_dir), R.FEATURES, keep=(R.ENROLLMENT_ID, R.LABEL, R.WEIGHT), exclude=R.LEAKAGE
    )


SELECT_MODEL_COLUMNS_SQL = (
    f"SELECT enrollment_id, Completed_or_Not, classWeight, {FEATURE_LIST_SQL} FROM ({PREPARED_SQL}) p"
)


def _split_sql(purpose: str) -> str:
    return f"CAST('0x' || substr(md5(concat('{purpose}:{R.SEED}:', enrollment_id)), 1, 8) AS BIGINT)"


TRAIN_SQL = f"({_split_sql(R.SPLIT_PURPOSE)} < {R.TRAIN_FRACTION} * 4294967296)"
SAMPLE_SQL = f"({_split_sql(R.SAMPLE_PURPOSE)} < {R.SAMPLE_FRACTION} * 4294967296)"
MODEL_READY_SQL = " AND ".join(
    f"{f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))" for f in R.FEATURES
)


def with_split(df: DataFrame) -> DataFrame:
    """Add ``split`` ('train' or 'test') by the keyed hash of enrollment_id."""
    return assign_split(df, R.ENROLLMENT_ID, R.TRAIN_FRACTION, R.SEED, R.SPLIT_PURPOSE)


def train_test_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(enrollment_id, Completed_or_Not, split)`` for every prepared row."""
    return with_split(load_features(spark, data_dir)).select(R.ENROLLMENT_ID, R.LABEL, "split")


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT enrollment_id, Completed_or_Not, CASE WHEN {TRAIN_SQL} THEN 'train' ELSE 'test' END AS split "
    f"FROM ({PREPARED_SQL}) p"
)


def sampled_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 30% sample of prepared rows (without the class weight, which it does not need)."""
    return keyed_sample(load_features(spark, data_dir), R.ENROLLMENT_ID, R.SAMPLE_FRACTION, R.SEED, R.SAMPLE_PURPOSE)


def keyed_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, label and features of the reproducible 30% sample."""
    return sampled_prepared(spark, data_dir).select(R.ENROLLMENT_ID, R.LABEL, *R.FEATURES)


KEYED_SAMPLE_SQL = (
    f"SELECT enrollment_id, Completed_or_Not, {FEATURE_LIST_SQL} FROM ({PREPARED_SQL}) p WHERE {SAMPLE_SQL}"
)


def split_class_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and completions per split, for all clean rows and for the model-ready ones."""
    df = with_split(load_features(spark, data_dir)).select(
        "split", (F.col(R.LABEL) == R.POSITIVE).alias("pos"), model_ready().alias("ready")
    )
    # One global aggregate, so that a split without rows still has its two rows.
    cells = []
    for split in ("train", "test"):
        for stage, rows in (("clean", F.lit(True)), ("model_ready", F.col("ready"))):
            inside = (F.col("split") == split) & rows
            counts = F.count_if(inside).alias("n"), F.count_if(inside & F.col("pos")).alias("completed")
            cells.append(F.struct(F.lit(split).alias("split"), F.lit(stage).alias("stage"), *counts))
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


SPLIT_CLASS_BALANCE_SQL = f"""
WITH s AS (SELECT CASE WHEN {TRAIN_SQL} THEN 'train' ELSE 'test' END AS split, Completed_or_Not = 1 AS pos,
                  ({MODEL_READY_SQL}) AS ready FROM ({PREPARED_SQL}) p)
SELECT split, 'clean' AS stage, COUNT(*) AS n, COUNT(*) FILTER (WHERE pos) AS completed FROM s GROUP BY 1
UNION ALL
SELECT split, 'model_ready' AS stage, COUNT(*) FILTER (WHERE ready) AS n,
       COUNT(*) FILTER (WHERE ready AND pos) AS completed FROM s GROUP BY 1
"""


def model_ready_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows the model sees: all twelve features present and not NaN, as one array."""
    return (
        load_prepared(spark, data_dir)
        .filter(model_ready())
        .select(R.ENROLLMENT_ID, R.LABEL, R.WEIGHT, feature_array().alias("features"))
    )


FEATURE_ARRAY_SQL = "[" + ", ".join(f"CAST({f} AS DOUBLE)" for f in R.FEATURES) + "]"
MODEL_READY_ROWS_SQL = (
    f"SELECT enrollment_id, Completed_or_Not, classWeight, {FEATURE_ARRAY_SQL} AS features "
    f"FROM ({PREPARED_SQL}) p WHERE {MODEL_READY_SQL}"
)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready prepared rows of the training split (all prepared columns)."""
    return with_split(load_prepared(spark, data_dir)).filter((F.col("split") == "train") & model_ready())


def weighted_training_set_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact rows and weights the model is fitted on."""
    return training_rows(spark, data_dir).select(
        R.ENROLLMENT_ID, R.LABEL, R.WEIGHT, feature_array().alias("features")
    )


WEIGHTED_TRAINING_SET_SQL = (
    f"SELECT enrollment_id, Completed_or_Not, classWeight, {FEATURE_ARRAY_SQL} AS features "
    f"FROM ({PREPARED_SQL}) p WHERE {MODEL_READY_SQL} AND {TRAIN_SQL}"
)


def feature_statistics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation per feature over the training rows, in one pass."""
    train = with_split(load_features(spark, data_dir)).filter((F.col("split") == "train") & model_ready())
    aggs = []
    for i, f in enumerate(R.FEATURES):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = train.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.lit(i).alias("position"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"),
                    )
                    for i, f in enumerate(R.FEATURES)
                ]
            )
        )
    )


FEATURE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {i} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({f} AS DOUBLE)) AS std FROM ({PREPARED_SQL}) p WHERE {MODEL_READY_SQL} AND {TRAIN_SQL}"
    for i, f in enumerate(R.FEATURES)
)


# -- correlations and histograms ---------------------------------------------

CORRELATION_COLUMNS = (*R.FEATURES, R.LABEL)


def correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for all 169 ordered pairs of the twelve features and the label, over all prepared rows."""
    return correlation_matrix(load_features(spark, data_dir), CORRELATION_COLUMNS)


def sampled_correlation_matrix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix over the reproducible 30% sample."""
    return correlation_matrix(sampled_prepared(spark, data_dir), CORRELATION_COLUMNS)


def _correlation_sql(where: str) -> str:
    cols = list(CORRELATION_COLUMNS)
    v = ", ".join(
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS c{i}" for i, c in enumerate(cols)
    )
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            y, x = f"c{i}", f"c{j}"
            if i == j:
                aggs.append(
                    f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN 1.0::DOUBLE END AS r_{i}_{j}"
                )
            else:
                aggs.append(
                    f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r_{i}_{j}"
                )
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, r_{lo}_{hi} AS r FROM w")
    return (
        f"WITH v AS (SELECT {v} FROM ({PREPARED_SQL}) p {where}), w AS (SELECT {', '.join(aggs)} FROM v)\n"
        + "\nUNION ALL\n".join(cells)
    )


CORRELATION_MATRIX_SQL = _correlation_sql("")
SAMPLED_CORRELATION_MATRIX_SQL = _correlation_sql(f"WHERE {SAMPLE_SQL}")


def activity_histograms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class 40-bin density histograms of four activity features over all prepared rows."""
    return class_histogram(load_features(spark, data_dir), R.HISTOGRAM_FEATURES, R.LABEL, R.HISTOGRAM_BINS)


def sampled_activity_histograms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity histograms over the reproducible 30% sample."""
    return class_histogram(sampled_prepared(spark, data_dir), R.HISTOGRAM_FEATURES, R.LABEL, R.HISTOGRAM_BINS)


def _histogram_sql(where: str) -> str:
    b = R.HISTOGRAM_BINS
    unions = "\nUNION ALL\n".join(
        f"SELECT Completed_or_Not AS label, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM p" for f in R.HISTOGRAM_FEATURES
    )
    return f"""
WITH p AS (SELECT * FROM ({PREPARED_SQL}) p0 {where}),
long AS ({unions}),
vals AS (SELECT * FROM long WHERE x IS NOT NULL AND NOT isnan(x) AND label IN (0, 1)),
rng AS (SELECT feature, label, COUNT(*) AS n_class, MIN(x) AS mn, MAX(x) AS mx FROM vals GROUP BY 1, 2),
r AS (SELECT feature, label, n_class,
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0 FROM rng),
r2 AS (SELECT *, (hi0 - lo0) / CAST({b} AS DOUBLE) AS w FROM r),
g AS (SELECT v.feature, v.label, x, lo0, w,
             least(CAST(floor(CAST({b} AS DOUBLE) * (x - lo0) / (hi0 - lo0)) AS INTEGER), {b - 1}) AS guess
      FROM vals v JOIN r2 USING (feature, label)),
fixed AS (SELECT feature, label,
                 CASE WHEN x < lo0 + guess * w THEN guess - 1
                      WHEN guess < {b - 1} AND x >= lo0 + (guess + 1) * w THEN guess + 1
                      ELSE guess END AS bin FROM g),
cnt AS (SELECT feature, label, bin, COUNT(*) AS n FROM fixed GROUP BY 1, 2, 3),
grid AS (SELECT r2.*, CAST(t.range AS INTEGER) AS bin FROM r2, range(0, {b}) t),
out AS (SELECT grid.feature, CAST(grid.label AS INTEGER) AS label, grid.bin,
               lo0 + grid.bin * w AS lo,
               CASE WHEN grid.bin = {b - 1} THEN hi0 ELSE lo0 + (grid.bin + 1) * w END AS hi,
               CAST(COALESCE(cnt.n, 0) AS BIGINT) AS n, n_class
        FROM grid LEFT JOIN cnt ON grid.feature = cnt.feature AND grid.label = cnt.label AND grid.bin = cnt.bin)
SELECT feature, label, bin, lo, hi, n, n / (n_class * (hi - lo)) AS density FROM out
"""


ACTIVITY_HISTOGRAMS_SQL = _histogram_sql("")
SAMPLED_ACTIVITY_HISTOGRAMS_SQL = _histogram_sql(f"WHERE {SAMPLE_SQL}")


# -- report sink ----------------------------------------------------------------


def report_sink_roundtrip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the course pivot as Parquet in a folder of this run and read it back."""
    out_dir = job_dir(spark, "reports")
    path = report_sink(course_outcome_pivot_table(spark, data_dir), out_dir, "course_outcome_pivot")
    return read_report(spark, path)


REPORT_SINK_ROUNDTRIP_SQL = COURSE_OUTCOME_PIVOT_SQL
