"""Activity-log rate reports against their check SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from dropcast.plans import activity_rates as A
from tests.sql_check import assert_same_rows

CASES = {
    "event_rate": (A.event_rate_table, A.EVENT_RATE_SQL),
    "hourly_event_rate": (A.hourly_event_rate_table, A.HOURLY_EVENT_RATE_SQL),
    "rate_summary": (A.rate_summary_table, A.RATE_SUMMARY_SQL),
    "late_event_audit": (A.late_event_audit_table, A.LATE_EVENT_AUDIT_SQL),
    "activity_rate_job": (A.activity_rate_job_table, A.ACTIVITY_RATE_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_match_check_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), sql, data_dir, rel_tol=1e-9)
