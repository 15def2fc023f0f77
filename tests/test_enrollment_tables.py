"""Each enrollment table against its check SQL run in DuckDB, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from dropcast.plans import enrollment_tables as T
from dropcast.plans import prepare as P
from tests.sql_check import assert_same_rows

CASES = {
    "enrollment_scan": (T.enrollment_scan_table, T.ENROLLMENT_SCAN_SQL),
    "drop_missing_label": (T.drop_missing_label_table, T.DROP_MISSING_LABEL_SQL),
    "filter_non_negative": (T.filter_non_negative_table, T.FILTER_NON_NEGATIVE_SQL),
    "video_sentinel": (T.video_sentinel_table, T.VIDEO_SENTINEL_SQL),
    "fill_count_defaults": (T.fill_count_defaults_table, T.FILL_COUNT_DEFAULTS_SQL),
    "grade_value": (T.grade_value_table, T.GRADE_VALUE_TABLE_SQL),
    "clean_enrollments": (T.clean_enrollments_table, P.CLEAN_ENROLLMENTS_SQL),
    "row_audit": (T.row_audit_table, T.ROW_AUDIT_SQL),
    "cleaning_rule_audit": (T.cleaning_rule_audit_table, T.CLEANING_RULE_AUDIT_SQL),
    "parse_activity_dates": (T.parse_activity_dates_table, T.PARSE_ACTIVITY_DATES_SQL),
    "active_span_days": (T.active_span_days_table, T.ACTIVE_SPAN_DAYS_SQL),
    "per_day_rates": (T.per_day_rates_table, T.PER_DAY_RATES_SQL),
    "log_events": (T.log_events_table, T.LOG_EVENTS_SQL),
    "forum_flag": (T.forum_flag_table, T.FORUM_FLAG_SQL),
    "gender_flag": (T.gender_flag_table, T.GENDER_FLAG_SQL),
    "engagement_features": (T.engagement_features_table, T.ENGAGEMENT_FEATURES_SQL),
    "class_counts": (T.class_counts_table, T.CLASS_COUNTS_SQL),
    "class_share": (T.class_share_table, T.CLASS_SHARE_SQL),
    "class_weights": (T.class_weights_table, T.CLASS_WEIGHTS_SQL),
    "attach_class_weights": (T.attach_class_weights_table, T.ATTACH_CLASS_WEIGHTS_SQL),
    "motivation_outcome_counts": (T.motivation_outcome_counts_table, T.MOTIVATION_OUTCOME_COUNTS_SQL),
    "course_outcome_counts": (T.course_outcome_counts_table, T.COURSE_OUTCOME_COUNTS_SQL),
    "motivation_outcome_pivot": (T.motivation_outcome_pivot_table, T.MOTIVATION_OUTCOME_PIVOT_SQL),
    "course_outcome_pivot": (T.course_outcome_pivot_table, T.COURSE_OUTCOME_PIVOT_SQL),
    "course_completion_rates": (T.course_completion_rates_table, T.COURSE_COMPLETION_RATES_SQL),
    "select_model_columns": (T.select_model_columns_table, T.SELECT_MODEL_COLUMNS_SQL),
    "train_test_split": (T.train_test_split_table, T.TRAIN_TEST_SPLIT_SQL),
    "keyed_sample": (T.keyed_sample_table, T.KEYED_SAMPLE_SQL),
    "split_class_balance": (T.split_class_balance_table, T.SPLIT_CLASS_BALANCE_SQL),
    "model_ready_rows": (T.model_ready_rows_table, T.MODEL_READY_ROWS_SQL),
    "weighted_training_set": (T.weighted_training_set_table, T.WEIGHTED_TRAINING_SET_SQL),
    "feature_statistics": (T.feature_statistics_table, T.FEATURE_STATISTICS_SQL),
    "correlation_matrix": (T.correlation_matrix_table, T.CORRELATION_MATRIX_SQL),
    "sampled_correlation_matrix": (T.sampled_correlation_matrix_table, T.SAMPLED_CORRELATION_MATRIX_SQL),
    "activity_histograms": (T.activity_histograms_table, T.ACTIVITY_HISTOGRAMS_SQL),
    "sampled_activity_histograms": (T.sampled_activity_histograms_table, T.SAMPLED_ACTIVITY_HISTOGRAMS_SQL),
    "report_sink_roundtrip": (T.report_sink_roundtrip_table, T.REPORT_SINK_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_matches_check_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), sql, data_dir, rel_tol=1e-7)
