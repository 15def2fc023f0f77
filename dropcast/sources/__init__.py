"""Table readers with declared schemas, and report sinks."""

from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA, COURSES_SCHEMA, ENROLLMENTS_SCHEMA
from dropcast.sources.sinks import read_report, report_sink, write_csv_export
from dropcast.sources.tables import (
    csv_scan,
    read_activity_log,
    read_courses,
    read_enrollments,
    table_path,
)

__all__ = [
    "ACTIVITY_LOG_SCHEMA",
    "COURSES_SCHEMA",
    "ENROLLMENTS_SCHEMA",
    "csv_scan",
    "read_activity_log",
    "read_courses",
    "read_enrollments",
    "read_report",
    "report_sink",
    "table_path",
    "write_csv_export",
]
