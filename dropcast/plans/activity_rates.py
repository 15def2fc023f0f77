"""Ingestion-rate reports over the platform activity log.

Every delivered row counts (redeliveries included); windows are tumbling,
aligned to the epoch in UTC, over the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropcast import recipe as R
from dropcast.operators.rates import event_rate, late_event_audit, rate_summary
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import read_activity_log, table_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_activity_log(spark, table_path(data_dir, "activity_log"))


def event_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-second window of event time."""
    return event_rate(_log(spark, data_dir), R.EVENT_TIME, "1 second")


EVENT_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS window_start, COUNT(*) AS n, COUNT(*)::DOUBLE AS events_per_second
FROM activity_log GROUP BY 1
"""


def hourly_event_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-hour window of event time, with the mean rate per second."""
    return event_rate(_log(spark, data_dir), R.EVENT_TIME, "1 hour")


HOURLY_EVENT_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, COUNT(*) AS n, COUNT(*) / 3600.0::DOUBLE AS events_per_second
FROM activity_log GROUP BY 1
"""


def rate_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak one-second rate from the first to the last non-empty second."""
    return rate_summary(event_rate_table(spark, data_dir), 1.0)


RATE_SUMMARY_SQL = f"""
WITH r AS ({EVENT_RATE_SQL})
SELECT CAST(epoch(max(window_start)) - epoch(min(window_start)) + 1 AS BIGINT) AS n_windows,
       CAST(sum(n) AS BIGINT) AS total_events,
       sum(n) / (epoch(max(window_start)) - epoch(min(window_start)) + 1) AS mean_rate,
       CAST(max(n) AS BIGINT) AS peak_rate,
       arg_min(window_start, (-n, window_start)) AS peak_window_start
FROM r
"""


def late_event_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: events, and events later than a ten-minute watermark in arrival order."""
    return late_event_audit(_log(spark, data_dir), R.EVENT_TYPE, R.EVENT_TIME, R.RECEIVED_AT, R.EVENT_ID, R.LATE_DELAY)


LATE_EVENT_AUDIT_SQL = """
WITH o AS (
  SELECT event_type, event_time,
         max(event_time) OVER (ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM activity_log)
SELECT event_type, COUNT(*) AS n, COUNT(*) FILTER (WHERE event_time < prior - INTERVAL 10 MINUTE) AS n_late,
       COUNT(*) FILTER (WHERE event_time < prior - INTERVAL 10 MINUTE) / COUNT(*) AS late_share
FROM o GROUP BY 1
"""


def activity_rate_job(spark: SparkSession, input_path: str, out_dir: str) -> DataFrame:
    """Batch ingestion-rate report: write the per-second table and its summary row; return the per-second table."""
    log = read_activity_log(spark, input_path)
    rates_path = report_sink(event_rate(log, R.EVENT_TIME, "1 second"), out_dir, "event_rate")
    rates = read_report(spark, rates_path)
    report_sink(rate_summary(rates, 1.0), out_dir, "rate_summary")
    return rates


def activity_rate_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`activity_rate_job` on ``data_dir``'s activity log into a fresh folder."""
    return activity_rate_job(spark, table_path(data_dir, "activity_log"), job_dir(spark, "activity_rate_job"))


ACTIVITY_RATE_JOB_SQL = EVENT_RATE_SQL
