"""Event rates over time windows and lateness against a watermark, in batch.

``event_rate`` is a map-side-combined count per tumbling window.  The
lateness audit needs, for every event, the largest event time among all
events that arrived before it -- a running maximum in arrival order.  A
single ordered window would put the whole log into one task; instead the
arrival axis is cut into balanced ranges at approximate quantiles, each range
computes its own running maximum in parallel, and the maxima of all earlier
ranges (one row per range) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropcast.functions.buckets import pair_bucket_index

#: Ranges per shuffle partition; several small ones even out the tasks they are dealt over.
RANGES_PER_PARTITION = 4


def event_rate(df: DataFrame, ts: str, window: str = "1 second") -> DataFrame:
    """``(window_start, n, events_per_second)`` per non-empty tumbling window of ``ts`` (epoch-aligned, UTC)."""
    w = F.window(F.col(ts), window)
    counts = df.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
    seconds = (F.unix_micros(F.col("w.end")) - F.unix_micros(F.col("w.start"))) / F.lit(1_000_000.0)
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("n"), (F.col("n") / seconds).alias("events_per_second")
    )


def rate_summary(rates: DataFrame, window_seconds: float = 1.0) -> DataFrame:
    """One row from a per-window count table ``(window_start, n)``.

    ``n_windows`` counts every window from the first non-empty one to the last
    (empty windows as 0), ``mean_rate`` = total / n_windows, ``peak_rate`` is
    the largest count and ``peak_window_start`` the earliest window with it.
    """
    first, last = F.min("window_start"), F.max("window_start")
    span = (F.unix_micros(last) - F.unix_micros(first)) / F.lit(window_seconds * 1_000_000.0)
    n_windows = (F.floor(span) + 1).cast("bigint")
    total = F.sum("n").cast("bigint")
    peak = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("window_start").alias("ws")))
    summary = rates.agg(
        n_windows.alias("n_windows"),
        total.alias("total_events"),
        F.max("n").cast("bigint").alias("peak_rate"),
        peak.alias("peak"),
    )
    return summary.select(
        "n_windows",
        "total_events",
        (F.col("total_events") / F.col("n_windows")).alias("mean_rate"),
        "peak_rate",
        F.col("peak.ws").alias("peak_window_start"),
    )


def _delay_micros(delay: str) -> Column:
    return F.unix_micros(F.lit("1970-01-01 00:00:00").cast("timestamp") + F.expr(f"INTERVAL {delay}"))


def _arrival_cuts(df: DataFrame, arrival: str, tiebreak: str, k: int) -> tuple[list, list]:
    """Cut points of about k balanced ranges in (arrival, tiebreak) order, and the heavy (arrival, tiebreak) keys.

    Cut points come from approximate quantiles of the arrival time.  An
    arrival time that fills more than one range (many events stamped with the
    same time) would otherwise land whole in one range; such a time gets
    ranges of its own, cut at quantiles of the tie-break among its rows.  A
    tie-break value that repeats among those quantiles marks a single key
    holding more than a range's worth of rows (a group of stored copies); it
    is returned so callers can collapse it.  Only cut points reach the driver
    (at most about 2k numbers).
    """
    if k <= 1:
        return [], []
    t = F.unix_micros(F.col(arrival)).cast("double")
    probs = [i / k for i in range(1, k)]
    raw = [c for c in df.select(t.alias("t")).approxQuantile("t", probs, 1.0 / (4 * k)) if c is not None]
    heavy = sorted({c for c in raw if raw.count(c) > 1})
    # A row lies after a cut (time, tie) when its own (time, tie-break) is not smaller.
    anything = float("inf")
    cuts = [(c, -anything) for c in sorted(set(raw))]
    hot = []
    for c in heavy:
        rows = df.filter(t == F.lit(c)).select(F.col(tiebreak).cast("double").alias("e"))
        ties = [v for v in rows.approxQuantile("e", probs, 1.0 / (4 * k)) if v is not None]
        hot += [(c, v) for v in sorted(set(ties)) if ties.count(v) > 1]
        cuts += [(c, v) for v in sorted(set(ties))] + [(c, anything)]
    return sorted(cuts), hot


def _range_column(cuts: list[tuple[float, float]], arrival: str, tiebreak: str) -> Column:
    """Range number: how many cuts lie at or before the row."""
    return pair_bucket_index(F.unix_micros(F.col(arrival)).cast("double"), F.col(tiebreak), cuts)


def _arrival_range(df: DataFrame, arrival: str, tiebreak: str, k: int) -> Column:
    """Range number 0.. in (arrival, tiebreak) order, with ranges of about len(df) / k rows each."""
    bounds, _ = _arrival_cuts(df, arrival, tiebreak, k)
    return _range_column(bounds, arrival, tiebreak)


def _range_count(df: DataFrame) -> int:
    return RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def flag_late(
    df: DataFrame,
    event_time: str,
    arrival: str,
    tiebreak: str,
    delay: str = "10 minutes",
    ranges: int | None = None,
    out: str = "is_late",
    bounds: list | None = None,
) -> DataFrame:
    """Add ``out``: the event time is more than ``delay`` before the largest event time of earlier arrivals.

    Arrival order is ``(arrival, tiebreak)``.  Plan: approximate quantiles cut
    the arrival order into about ``ranges`` balanced ranges (only the cut
    points reach the driver, and a heavily repeated arrival time is split by
    the tie-break); one small aggregate gives each range's maximum and a window
    over those few rows the maximum of all earlier ranges; the running maximum
    inside each range is a window partitioned by range.  ``bounds`` takes cut
    points computed beforehand (see :func:`late_event_audit`).
    """
    if bounds is None:
        bounds, _ = _arrival_cuts(df, arrival, tiebreak, ranges or _range_count(df))
    ranged = df.withColumn("_range", _range_column(bounds, arrival, tiebreak))
    range_max = ranged.groupBy("_range").agg(F.max(event_time).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior_ranges = range_max.select("_range", F.max("_range_max").over(earlier).alias("_before_range"))
    inside = Window.partitionBy("_range").orderBy(F.col(arrival), F.col(tiebreak)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = F.greatest(F.col("_before_range"), F.max(event_time).over(inside))
    late = F.coalesce(
        F.unix_micros(F.col(event_time)) < F.unix_micros(prior) - _delay_micros(delay), F.lit(False)
    )
    return ranged.join(F.broadcast(prior_ranges), "_range").withColumn(out, late).drop("_range", "_before_range")


def late_event_audit(
    df: DataFrame,
    by: str,
    event_time: str,
    arrival: str,
    tiebreak: str,
    delay: str = "10 minutes",
    ranges: int | None = None,
) -> DataFrame:
    """``(by, n, n_late, late_share)``: events per group and how many a ``delay`` watermark would drop.

    Identical stored copies share one verdict (same arrival key, same event
    time).  A key whose copies would fill more than a range (found by the
    cut-point pass) is collapsed to one row with a copy count by a partially
    aggregated group-by over just those rows; every other row goes straight
    into the ranged window, so the log is shuffled once.
    """
    keys = [by, event_time, arrival, tiebreak]
    slim = df.select(*keys)
    bounds, hot = _arrival_cuts(slim, arrival, tiebreak, ranges or _range_count(df))
    t = F.unix_micros(F.col(arrival)).cast("double")
    e = F.col(tiebreak).cast("double")
    is_hot = F.lit(False)
    for c, v in hot:
        is_hot = is_hot | ((t == F.lit(c)) & (e == F.lit(v)))
    is_hot = F.coalesce(is_hot, F.lit(False))
    single = slim.filter(~is_hot).withColumn("_copies", F.lit(1).cast("bigint"))
    collapsed = slim.filter(is_hot).groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    rows = single.unionByName(collapsed) if hot else single
    flagged = flag_late(rows, event_time, arrival, tiebreak, delay, bounds=bounds)
    return flagged.groupBy(by).agg(
        F.sum("_copies").alias("n"), F.sum(F.when(F.col("is_late"), F.col("_copies")).otherwise(0)).alias("n_late")
    ).withColumn("late_share", F.col("n_late") / F.col("n"))
