"""Cleaning and feature derivation for the learner export.

Order matters and follows the export's null policies:

1. rows without a label are dropped;
2. rows whose ``ndays_act`` or ``nevents`` is null or negative are dropped
   (so those two counts are never zero-filled);
3. the play-count placeholder 197757 becomes null, then the remaining count
   nulls become 0 and a missing grade the text "0";
4. grade text becomes a double, unreadable text 0.0.

``viewed``, ``e_value`` and ``v_value`` keep their nulls and NaN: such rows stay
in every report and in the class weights; only the model skips them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.functions.dates import parse_day_month_year, span_days
from dropcast.functions.numeric import decimal_text, flag_above, flag_equals, guarded_ratio, log_count
from dropcast.operators.balance import attach_weights, class_totals, weight_literal, weights_from_totals
from dropcast.operators.cleaning import (
    drop_missing,
    fill_defaults,
    filter_non_negative,
    non_negative,
    null_sentinel,
    text_to_number,
)
from dropcast.sources.sinks import report_sink
from dropcast.sources.tables import read_enrollments, table_path

LOG = logging.getLogger("dropcast")

PREPARED_COLUMNS = (
    R.ENROLLMENT_ID,
    R.LEARNER_ID,
    R.COURSE_ID,
    R.MOTIVATION,
    R.LABEL,
    R.GRADE,
    *R.FEATURES,
    R.WEIGHT,
)


def keep_predicate() -> Column:
    """True for export rows the cleaning keeps: a label, and both required counts present and >= 0."""
    return F.col(R.LABEL).isNotNull() & non_negative(R.REQUIRED_COUNTS)


def clean_enrollments(raw: DataFrame) -> DataFrame:
    """The cleaned export: same columns, with grade as a double."""
    return (
        raw.transform(drop_missing, [R.LABEL])
        .transform(filter_non_negative, list(R.REQUIRED_COUNTS))
        .transform(null_sentinel, R.VIDEO_PLACEHOLDER_COLUMN, R.VIDEO_PLACEHOLDER)
        .transform(fill_defaults, {**R.COUNT_DEFAULTS, R.GRADE: R.GRADE_DEFAULT_TEXT})
        .transform(text_to_number, R.GRADE, R.GRADE_DEFAULT)
    )


def feature_columns() -> dict[str, Column]:
    """The derived features as Column expressions over the cleaned export."""
    start, last = parse_day_month_year(R.START_DATE_TEXT), parse_day_month_year(R.LAST_DATE_TEXT)
    return {
        "active_span_days": span_days(start, last),
        "video_per_day": guarded_ratio("nplay_video", "ndays_act"),
        "events_per_day": guarded_ratio("nevents", "ndays_act"),
        "log_nevents": log_count("nevents"),
        "forum_active": flag_above("nforum_posts", 0),
        "gender_bin": flag_equals(R.GENDER, "m"),
    }


def engagement_features(clean: DataFrame) -> DataFrame:
    """Add the six derived features; the other six are cleaned export columns."""
    return clean.withColumns(feature_columns())


def prepare_rows(raw: DataFrame, weight: Column) -> DataFrame:
    """Clean, derive features and attach ``weight`` as the class-weight column."""
    return (
        clean_enrollments(raw)
        .transform(engagement_features)
        .withColumn(R.WEIGHT, weight)
        .select(*PREPARED_COLUMNS)
    )


def prepare_enrollments(raw: DataFrame) -> DataFrame:
    """The prepared table as a lazy plan: clean rows, twelve features and class weights.

    Weights come from one global aggregate over all clean rows (two numbers),
    broadcast back to the rows.
    """
    clean = clean_enrollments(raw).transform(engagement_features)
    weighted = attach_weights(clean, R.LABEL, out=R.WEIGHT, positive=R.POSITIVE, negative=R.NEGATIVE)
    return weighted.select(*PREPARED_COLUMNS)


def model_ready() -> Column:
    """True when all twelve features are present and not NaN (the rows the model sees)."""
    cond = F.lit(True)
    for f in R.FEATURES:
        c = F.col(f)
        cond = cond & c.isNotNull() & ~F.isnan(c.cast("double"))
    return cond


def feature_array(features=R.FEATURES) -> Column:
    """The features as one ``array<double>`` in model order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def load_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows computed from ``data_dir``'s raw export (lazy)."""
    return prepare_enrollments(read_enrollments(spark, table_path(data_dir, "enrollments")))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the twelve features: the prepared rows without the class weight (lazy, one scan)."""
    return engagement_features(load_clean(spark, data_dir))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows computed from ``data_dir``'s raw export (lazy)."""
    return clean_enrollments(read_enrollments(spark, table_path(data_dir, "enrollments")))


def prepare_job(spark: SparkSession, input_path: str, out_dir: str) -> dict:
    """Read the export, clean it, derive features and weights, write the prepared table.

    Two passes over the export: one aggregate yields the row audit, the
    per-rule cleaning audit and both class counts at once (so the weights come
    from all clean rows, before any split), then the row pass writes the
    prepared table with the weights as constants.  Writes ``prepared``,
    ``row_audit`` and ``cleaning_rule_audit`` below ``out_dir``; returns the
    audit numbers, the weights and the written paths.
    """
    raw = read_enrollments(spark, input_path)
    keep = keep_predicate()
    rules = cleaning_rules()
    rule_aggs = []
    for i, cond in enumerate(rules.values()):
        flagged = F.coalesce(cond, F.lit(False))
        rule_aggs += [F.count_if(flagged).alias(f"a{i}"), F.count_if(flagged & keep).alias(f"k{i}")]
    totals_row = raw.agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count_if(keep).alias("n_clean"),
        F.count_if(keep & (F.col(R.LABEL) == R.POSITIVE)).alias("n_positive"),
        F.count_if(keep & (F.col(R.LABEL) == R.NEGATIVE)).alias("n_negative"),
        *rule_aggs,
    ).first()
    n_loaded, n_clean, n_pos = totals_row["n_loaded"], totals_row["n_clean"], totals_row["n_positive"]
    n_neg = totals_row["n_negative"]
    LOG.info("enrollment export %s: %d rows loaded, %d kept by the cleaning", input_path, n_loaded, n_clean)
    if n_pos == 0 or n_neg == 0:
        raise ValueError(f"class weights need both classes; clean rows: {n_pos} completed, {n_neg} dropped out")
    w_pos, w_neg = n_clean / (2.0 * n_pos), n_clean / (2.0 * n_neg)
    prepared = prepare_rows(raw, weight_literal(R.LABEL, w_pos, w_neg, R.POSITIVE))
    path = report_sink(prepared, out_dir, "prepared")
    audit = spark.createDataFrame([(int(n_loaded), int(n_clean))], "n_loaded bigint, n_clean bigint")
    report_sink(audit, out_dir, "row_audit")
    rule_rows = [(name, int(totals_row[f"a{i}"]), int(totals_row[f"k{i}"])) for i, name in enumerate(rules)]
    report_sink(
        spark.createDataFrame(rule_rows, "rule string, n_all bigint, n_kept bigint"), out_dir, "cleaning_rule_audit"
    )
    base = out_dir.rstrip("/")
    return {
        "n_loaded": int(n_loaded),
        "n_clean": int(n_clean),
        "weight_completed": w_pos,
        "weight_dropout": w_neg,
        "prepared_path": path,
        "row_audit_path": f"{base}/row_audit",
        "cleaning_rule_audit_path": f"{base}/cleaning_rule_audit",
    }


def cleaning_rules() -> dict[str, Column]:
    """Each cleaning rule as a predicate over the raw export."""
    grade = F.col(R.GRADE)
    return {
        "label_missing": F.col(R.LABEL).isNull(),
        "ndays_invalid": ~non_negative(["ndays_act"]),
        "nevents_invalid": ~non_negative(["nevents"]),
        "video_placeholder": F.col(R.VIDEO_PLACEHOLDER_COLUMN) == R.VIDEO_PLACEHOLDER,
        "grade_unreadable": grade.isNull() | decimal_text(grade, None).isNull(),
        "start_date_unparsed": parse_day_month_year(R.START_DATE_TEXT).isNull(),
        "last_date_unparsed": parse_day_month_year(R.LAST_DATE_TEXT).isNull(),
    }


def weights_table(clean: DataFrame) -> DataFrame:
    """``(label, weight)`` for both classes over the clean rows."""
    return weights_from_totals(class_totals(clean, R.LABEL, R.POSITIVE, R.NEGATIVE), R.POSITIVE, R.NEGATIVE).select(
        "label", "weight"
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) for the tables above, used by the tests to
# check the Spark plans against an independent engine.  Tables are views named
# after the Parquet files.

DECIMAL_TEXT_SQL = r"^[\t\n\r\f\x0B ]*([0-9]+\.?[0-9]*|\.[0-9]+)[\t\n\r\f\x0B ]*\z"
DAY_MONTH_YEAR_SQL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def _grade_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT_SQL}') "
        f"THEN CAST(regexp_extract({col}, '{DECIMAL_TEXT_SQL}', 1) AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"
    )


def _date_sql(col: str) -> str:
    p = DAY_MONTH_YEAR_SQL
    return (
        f"CASE WHEN regexp_matches({col}, '{p}') THEN TRY_CAST(('20' || regexp_extract({col}, '{p}', 3) || '-' "
        f"|| lpad(regexp_extract({col}, '{p}', 2), 2, '0') || '-' || lpad(regexp_extract({col}, '{p}', 1), 2, '0')) "
        "AS DATE) END"
    )


GRADE_VALUE_SQL = _grade_sql("grade")
START_DATE_SQL = _date_sql("start_time_DI")
LAST_DATE_SQL = _date_sql("last_event_DI")

# Clean rows of the export, all columns, grade as a double.
CLEAN_ENROLLMENTS_SQL = f"""
SELECT enrollment_id, learner_id, course_id, Completed_or_Not, viewed, explored, ndays_act, nevents,
       COALESCE(CASE WHEN nplay_video <> 197757 THEN nplay_video END, 0) AS nplay_video,
       COALESCE(nchapters, 0) AS nchapters, COALESCE(nforum_posts, 0) AS nforum_posts,
       {_grade_sql("COALESCE(grade, '0')")} AS grade,
       e_value, v_value, gender, start_time_DI, last_event_DI, Motivation_Label, normalized_Pa
FROM enrollments
WHERE Completed_or_Not IS NOT NULL AND ndays_act >= 0 AND nevents >= 0
"""

# Clean rows with the twelve features.
FEATURES_SQL = f"""
SELECT *,
       CAST(COALESCE(({LAST_DATE_SQL}) - ({START_DATE_SQL}), 0) AS INTEGER) AS active_span_days,
       CASE WHEN ndays_act > 0 THEN CAST(nplay_video AS DOUBLE) / ndays_act ELSE CAST(0 AS DOUBLE) END AS video_per_day,
       CASE WHEN ndays_act > 0 THEN CAST(nevents AS DOUBLE) / ndays_act ELSE CAST(0 AS DOUBLE) END AS events_per_day,
       ln(1 + CAST(nevents AS DOUBLE)) AS log_nevents,
       CASE WHEN nforum_posts > 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS forum_active,
       CASE WHEN gender = 'm' THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS gender_bin
FROM ({CLEAN_ENROLLMENTS_SQL}) c
"""

# Prepared rows: clean rows, features and the class weight from all clean rows.
PREPARED_SQL = f"""
SELECT f.enrollment_id, f.learner_id, f.course_id, f.Motivation_Label, f.Completed_or_Not, f.grade,
       f.viewed, f.ndays_act, f.nchapters, f.nforum_posts, f.e_value, f.v_value, f.active_span_days,
       f.video_per_day, f.events_per_day, f.log_nevents, f.forum_active, f.gender_bin,
       CASE WHEN f.Completed_or_Not = 1 THEN t.n_total / (2.0 * t.n_pos) ELSE t.n_total / (2.0 * (t.n_total - t.n_pos)) END
         ::DOUBLE AS classWeight
FROM ({FEATURES_SQL}) f,
     (SELECT COUNT(*) AS n_total, COUNT(*) FILTER (WHERE Completed_or_Not = 1) AS n_pos
      FROM ({CLEAN_ENROLLMENTS_SQL}) c0) t
"""
