"""Event rates, the rate summary and lateness flags on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dropcast.operators.rates import event_rate, flag_late, rate_summary

T0 = dt.datetime(2013, 3, 4, 0, 0, 0)


def test_rate_summary_counts_empty_seconds(spark):
    times = [T0, T0, T0 + dt.timedelta(seconds=1, microseconds=5), T0 + dt.timedelta(seconds=4)]
    df = spark.createDataFrame([(t,) for t in times], "event_time timestamp")
    rates = event_rate(df, "event_time")
    assert sorted((r["window_start"], r["n"]) for r in rates.collect())[0] == (T0, 2)
    s = rate_summary(rates).first()
    assert (s["n_windows"], s["total_events"], s["peak_rate"]) == (5, 4, 2)
    assert s["mean_rate"] == pytest.approx(0.8)
    assert s["peak_window_start"] == T0


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_late_flags_match_brute_force(spark, ranges):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        arrival = T0 + dt.timedelta(seconds=i * 5)
        event = arrival - dt.timedelta(seconds=rnd.choice([0, 1, 30, 700, 1500, 4000]))
        rows.append((i, event, arrival))
    rows.append(rows[10])  # a stored duplicate
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp")
    got = {
        (r["event_id"], r["is_late"])
        for r in flag_late(df, "event_time", "received_at", "event_id", "10 minutes", ranges=ranges).collect()
    }
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    expected, best = set(), None
    for r in ordered:
        late = best is not None and r[1] < best - dt.timedelta(minutes=10)
        expected.add((r[0], late))
        best = r[1] if best is None else max(best, r[1])
    assert got == expected


def test_audit_counts_every_copy(spark):
    from dropcast.operators.rates import late_event_audit

    base = [
        (1, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=30), "a"),
        (2, T0, T0 + dt.timedelta(minutes=31), "a"),
        (3, T0 + dt.timedelta(minutes=31), T0 + dt.timedelta(minutes=32), "b"),
    ]
    # One late event stored 50 times, as a hot group of identical copies.
    rows = base + [base[1]] * 49
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp, event_type string")
    got = {r["event_type"]: (r["n"], r["n_late"]) for r in late_event_audit(
        df, "event_type", "event_time", "received_at", "event_id").collect()}
    assert got == {"a": (51, 50), "b": (1, 0)}


def test_late_flags_with_a_heavy_arrival_time(spark):
    from dropcast.operators.rates import _arrival_range

    rnd = random.Random(11)
    rows = []
    stamp = T0 + dt.timedelta(hours=1)
    for i in range(900):
        # A third of the events share one arrival time, as after a bulk load.
        arrival = stamp if i % 3 == 0 else T0 + dt.timedelta(seconds=i * 7)
        event = arrival - dt.timedelta(seconds=rnd.choice([0, 5, 900, 2000]))
        rows.append((i, event, arrival))
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp")
    got = {
        (r["event_id"], r["is_late"])
        for r in flag_late(df, "event_time", "received_at", "event_id", "10 minutes", ranges=6).collect()
    }
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    expected, best = set(), None
    for r in ordered:
        expected.add((r[0], best is not None and r[1] < best - dt.timedelta(minutes=10)))
        best = r[1] if best is None else max(best, r[1])
    assert got == expected
    sizes = [r["count"] for r in df.groupBy(_arrival_range(df, "received_at", "event_id", 6).alias("g")).count().collect()]
    assert max(sizes) <= 2 * len(rows) / 6


def test_empty_log(spark):
    from dropcast.operators.rates import late_event_audit

    df = spark.createDataFrame([], "event_id long, event_time timestamp, received_at timestamp, event_type string")
    assert event_rate(df, "event_time").count() == 0
    summary = rate_summary(event_rate(df, "event_time")).first()
    assert summary["n_windows"] is None and summary["total_events"] is None
    assert late_event_audit(df, "event_type", "event_time", "received_at", "event_id").count() == 0


def test_audit_with_a_third_of_rows_as_copies(spark):
    from dropcast.operators.rates import _arrival_cuts, late_event_audit

    rnd = random.Random(5)
    rows = []
    for i in range(600):
        arrival = T0 + dt.timedelta(seconds=i * 3)
        event = arrival - dt.timedelta(seconds=rnd.choice([0, 2, 700, 1800]))
        rows.append((i, event, arrival, "t%d" % (i % 3)))
    # One event stored 300 times: a third of the rows are copies of it.
    rows += [rows[100]] * 300
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp, received_at timestamp, event_type string")
    got = {r["event_type"]: (r["n"], r["n_late"]) for r in late_event_audit(
        df, "event_type", "event_time", "received_at", "event_id", ranges=6).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    expected, best = {}, None
    for r in ordered:
        late = best is not None and r[1] < best - dt.timedelta(minutes=10)
        n, n_late = expected.get(r[3], (0, 0))
        expected[r[3]] = (n + 1, n_late + int(late))
        best = r[1] if best is None else max(best, r[1])
    assert got == expected
    _, hot = _arrival_cuts(df, "received_at", "event_id", 6)
    assert len(hot) == 1
