"""Catalog and clickstream joins against their check SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from dropcast.plans import catalog_activity as C
from tests.sql_check import assert_same_rows

CASES = {
    "course_catalog_completion": (C.course_catalog_completion_table, C.COURSE_CATALOG_COMPLETION_SQL),
    "enrollment_activity": (C.enrollment_activity_table, C.ENROLLMENT_ACTIVITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_matches_check_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} not present")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), sql, data_dir)
