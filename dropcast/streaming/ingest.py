"""Ingesting the clickstream into a stored log that holds each event once.

The platform delivers some events again.  A stateful operator keeps the delivery
that was received first, however early or late the event itself happened, and
drops repeats received within ``within`` of it.  Event ids are dealt over a fixed
number of buckets; a bucket remembers the ids it has kept for that long and no
longer, so the state depends on the traffic of an hour, not on the length of the
log.  The log is written by the file sink, partitioned by event date: its commit
log and the checkpoint make a restart neither lose nor repeat an event.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA

BUCKETS = 64
HOUR = 3600
EVENT_DATE = "event_date"
REMEMBERED = "ids array<string>, received array<bigint>"


def _as_text(field: T.StructField) -> Column:
    """A column as text that keeps every value; pandas would turn whole numbers with nulls into rounded ones."""
    value = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
    return value.cast("string").alias(field.name)


def _from_text(field: T.StructField) -> Column:
    text = F.col(field.name)
    value = F.timestamp_micros(text.cast("bigint")) if isinstance(field.dataType, T.TimestampType) else text.cast(field.dataType)
    return value.alias(field.name)


def first_deliveries(
    stream: DataFrame, key: str = "event_id", received: str = "received_at", within: int = HOUR, buckets: int = BUCKETS
) -> DataFrame:
    """The rows of ``stream`` without repeats of a ``key`` received within ``within`` seconds of the one kept.

    ``stream`` arrives in order of ``received``, up to the order within a batch,
    and has columns of plain types.  Rows without a key are all kept.
    """
    fields = stream.schema.fields
    text = stream.select(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket"), *map(_as_text, fields))
    names, keep_for = [field.name for field in fields], within * 1_000_000

    def new_rows(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(parts)
        rows["_at"] = rows[received].astype("int64")
        rows = rows.sort_values("_at", kind="stable")
        ids, times = state.get if state.exists else ([], [])
        known = rows[key].notna()
        rows = rows[~known | ~(rows[key].duplicated() | rows[key].isin(ids))]
        fresh = rows[rows[key].notna()]
        held = pd.DataFrame({"id": [*ids, *fresh[key]], "at": [*times, *fresh["_at"]]})
        held = held[held["at"] >= held["at"].max() - keep_for]
        state.update((held["id"].tolist(), held["at"].tolist()))
        yield rows[names]

    kept = text.groupBy("_bucket").applyInPandasWithState(
        new_rows, ", ".join(f"{name} string" for name in names), REMEMBERED, "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(*map(_from_text, fields))


def run_activity_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Add the events of new Parquet files in ``source_dir`` to the log at ``out_dir``, each once.

    A batch takes at most ``max_files_per_trigger`` files, oldest first.  With
    ``available_now`` the query stops once everything that has landed is stored;
    the next call goes on from the checkpoint.
    """
    stream = spark.readStream.schema(ACTIVITY_LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    dated = first_deliveries(stream).withColumn(EVENT_DATE, F.to_date(F.to_utc_timestamp("event_time", F.current_timezone())))
    writer = dated.writeStream.format("parquet").outputMode("append").partitionBy(EVENT_DATE)
    writer = writer.option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored log with its original columns; filters on ``event_date`` belong on ``spark.read.parquet(out_dir)``."""
    return spark.read.parquet(out_dir).select(*ACTIVITY_LOG_SCHEMA.names)
