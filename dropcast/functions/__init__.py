"""Column-level helpers; each returns a ``pyspark.sql.Column`` built from built-in functions."""

from dropcast.functions.buckets import bucket_index
from dropcast.functions.dates import parse_date, parse_day_month_year, span_days
from dropcast.functions.hashing import keyed_uniform
from dropcast.functions.numeric import (
    decimal_text,
    flag_above,
    flag_equals,
    guarded_ratio,
    log_count,
    nan_to_null,
)

__all__ = [
    "bucket_index",
    "decimal_text",
    "flag_above",
    "flag_equals",
    "guarded_ratio",
    "keyed_uniform",
    "log_count",
    "nan_to_null",
    "parse_date",
    "parse_day_month_year",
    "span_days",
]
