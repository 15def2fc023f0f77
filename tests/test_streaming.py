"""The rate stream on small made-up files: late events are dropped and restarts never repeat a window."""

from __future__ import annotations

import datetime as dt
import tempfile

from dropcast.sources.schemas import ACTIVITY_LOG_SCHEMA
from dropcast.streaming.ingest import read_ingested, run_activity_ingest
from dropcast.streaming.rates import run_rate_stream, windowed_counts

T0 = dt.datetime(2013, 3, 4, 0, 0, 0)


def _land(spark, landing, seconds, first_id):
    rows = [
        (first_id + i, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), None, "c", "page_view", None, None, None)
        for i, s in enumerate(seconds)
    ]
    spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_late_events_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="rate-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    runs = [[0, 0, 1, 3, 3, 3], [2, 20], [1, 21], [59]]
    seen = []
    next_id = 0
    for seconds in runs:
        _land(spark, landing, seconds, next_id)
        next_id += len(seconds)
        run_rate_stream(spark, landing, out, ckpt, "event_time", "1 second", "5 seconds")
        rows = spark.read.parquet(out).collect()
        seen.append({int((r["window_start"] - T0).total_seconds()): r["n"] for r in rows})
    final = seen[-1]
    # The out-of-order event at 2 counts; the late event at 1 (after the watermark passed 15) is dropped.
    assert final == {0: 2, 1: 1, 2: 1, 3: 3, 20: 1, 21: 1}
    assert seen[0] == {}
    # Each run only adds windows; none is rewritten.
    for before, after in zip(seen, seen[1:]):
        assert all(after[k] == v for k, v in before.items())


def test_windowed_counts_on_a_batch(spark):
    rows = [(i, T0 + dt.timedelta(seconds=s), T0, None, "c", "x", None, None, None) for i, s in enumerate([0, 0.5, 61])]
    df = spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA)
    got = {r["window_start"]: r["n"] for r in windowed_counts(df, "event_time", "1 minute", "10 minutes").collect()}
    assert got == {T0: 2, T0 + dt.timedelta(minutes=1): 1}


def test_continuous_mode_resumes_from_checkpoint(spark):
    base = tempfile.mkdtemp(prefix="rate-stream-live-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    _land(spark, landing, [0, 1, 1, 30], 0)
    query = run_rate_stream(
        spark, landing, out, ckpt, "event_time", "1 second", "5 seconds", available_now=False, trigger_interval="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    # A later periodic run continues from the same checkpoint and closes the open windows.
    _land(spark, landing, [90], 10)
    run_rate_stream(spark, landing, out, ckpt, "event_time", "1 second", "5 seconds")
    got = {int((r["window_start"] - T0).total_seconds()): r["n"] for r in spark.read.parquet(out).collect()}
    assert got == {0: 1, 1: 2, 30: 1}


def test_batch_limit(spark):
    base = tempfile.mkdtemp(prefix="rate-stream-limit-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    for k, seconds in enumerate([[0, 1], [20], [40]]):
        _land(spark, landing, seconds, 10 * k)
    query = run_rate_stream(spark, landing, out, ckpt, "event_time", "1 second", "5 seconds", max_files_per_trigger=1)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [2, 1, 1]


def _deliver(spark, landing, deliveries):
    """Land made-up deliveries (event id, minute received, learner); the events themselves happened long before or later."""
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    rows = [(e, at(-5000 * (e or 0) % 7919), at(m), who, "c", "x", 2**60 + 1, None, f"{e}") for e, m, who in deliveries]
    spark.createDataFrame(rows, ACTIVITY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_keeps_the_first_delivery_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    paths = f"{base}/landing", f"{base}/log", f"{base}/ckpt"
    batches = [
        [(1, 3, 9), (1, 0, 7), (2, 1, None), (2, 1, None), (None, 2, 1)],
        [(1, 15, 7), (3, 16, 8), (2, 60, None)],
        [(3, 70, 8), (4, 200, 1)],
        [(1, 220, 7), (5, 221, 5), (4, 230, 1)],
    ]
    for deliveries in batches:  # every batch restarts the query
        _deliver(spark, paths[0], deliveries)
        run_activity_ingest(spark, *paths)
    stored = read_ingested(spark, paths[1])
    assert stored.schema == ACTIVITY_LOG_SCHEMA
    got = sorted((row["event_id"] or 0, (row["received_at"] - T0).seconds // 60, row["learner_id"]) for row in stored.collect())
    first = [(0, 2, 1), (1, 0, 7), (2, 1, None), (3, 16, 8), (4, 200, 1), (5, 221, 5)]
    # Event 1 came again after more than an hour, when it may be stored again.
    assert [row for row in got if row != (1, 220, 7)] == first
    assert {row["session_id"] for row in stored.collect()} == {2**60 + 1}
    assert "event_date" in spark.read.parquet(paths[1]).columns


def test_what_ingest_remembers_stays_bounded(spark):
    base = tempfile.mkdtemp(prefix="ingest-state-")
    paths = f"{base}/landing", f"{base}/log", f"{base}/ckpt"
    for hour in range(0, 8, 2):
        _deliver(spark, paths[0], [(1000 * hour + k, 60 * hour + k % 30, k) for k in range(500)])
        run_activity_ingest(spark, *paths)
    state = spark.read.format("statestore").load(paths[2])
    assert state.selectExpr("sum(size(value.groupState.ids))").first()[0] == 500
    assert read_ingested(spark, paths[1]).count() == 2000
