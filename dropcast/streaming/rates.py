"""Ingestion rate over an unbounded activity log.

The stream reads new Parquet files of a landing folder with the declared
schema, counts events per tumbling event-time window with a watermark (state
for a window is dropped once the watermark passes its end, and events older
than the watermark are dropped as late), and appends each window once it is
closed to a Parquet table.  The checkpoint folder records progress and state,
so a stopped job resumes where it left off and the file sink's commit log
guarantees that no window is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA


def windowed_counts(events: DataFrame, ts: str, window: str, watermark: str) -> DataFrame:
    """``(window_start, n)`` per tumbling window of ``ts`` with a ``watermark`` delay (works on streams and batches)."""
    w = F.window(F.col(ts), window)
    return (
        events.withWatermark(ts, watermark)
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "n")
    )


def event_rate_stream(stream: DataFrame, ts: str, window: str = "1 second", watermark: str = "10 minutes") -> DataFrame:
    """Per-window counts of an unbounded event stream with bounded state; events behind the watermark are dropped."""
    return windowed_counts(stream, ts, window, watermark)


def rate_stream(
    spark: SparkSession,
    source_dir: str,
    ts: str = "event_time",
    window: str = "1 second",
    watermark: str = "10 minutes",
    schema: StructType = ACTIVITY_LOG_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming per-window counts over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return windowed_counts(reader.parquet(source_dir), ts, window, watermark)


def run_rate_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    ts: str = "event_time",
    window: str = "1 second",
    watermark: str = "10 minutes",
    available_now: bool = True,
    trigger_interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the rate stream, appending closed windows to ``out_dir``.

    With ``available_now`` the query processes everything that has landed and
    stops (call it again later to continue from the checkpoint); otherwise it
    keeps running with a ``trigger_interval`` processing-time trigger and the
    caller stops it.  ``max_files_per_trigger`` bounds a micro-batch, so that a
    first run doesn't take a whole backlog at once; files are taken oldest first.
    """
    counts = rate_stream(spark, source_dir, ts, window, watermark, max_files_per_trigger=max_files_per_trigger)
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
