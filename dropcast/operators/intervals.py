"""Confidence intervals for the metrics of a scored table, by resampling its keys.

Every key gets, in each resample, a Poisson(1) weight from a hash of the key: that
is how often drawing as many keys as there are, with replacement, picks one.  All
resamples are taken in one pass, copies of a key stay together, and a rerun gives
the same interval in any row order.

What is kept is the weight per resample, label, prediction and score cell.  Cells
split the rows by score into ``CELLS`` equal parts, so the sums have the same size
for any number of rows; within a cell, scores count as ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropcast.operators.evaluate import metrics_summary, roc_table

RESAMPLES = 2000
CELLS = 1000
#: Rows that a task draws for at once, and sums that it sends on at once.
CHUNK = 512
SENT = 64
LEVEL = 0.95
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 65536


def _spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def resample_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each of the integer ``keys`` is drawn in each resample: one row per key."""
    places = _spread(np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64))
    draws = _spread(_spread(keys.astype(np.int64).view(np.uint64))[:, None] + places).view(np.uint16)[:, :resamples]
    return np.searchsorted(_POISSON, np.arange(65536), side="right").astype(np.uint8)[draws]


def _cell_starts(scored: DataFrame, label: str, score: str) -> list[float]:
    """The lowest score of each cell, ascending: at most ``CELLS`` numbers."""
    total = F.col("total_p") + F.col("total_n")
    cell = F.floor((F.col("tp") + F.col("fp") - 1) * CELLS / total)
    starts = roc_table(scored, label, score).where(total > 0).groupBy(cell.alias("cell")).agg(F.min("threshold").alias("start"))
    return sorted(row["start"] for row in starts.collect())


def partial_sums(starts: list[float], resamples: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum up a task's weights per code and resample, in the same memory for any number of rows; sent in small batches."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(((len(starts) + 1) * 4, resamples), np.int64)
        met = np.zeros(len(sums), bool)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                keys, labels, scores, predictions = (column.to_numpy(zero_copy_only=False) for column in batch.slice(at, CHUNK))
                codes = np.searchsorted(starts, scores, side="right") * 4 + labels * 2 + predictions
                order = np.argsort(codes)
                own, first = np.unique(codes[order], return_index=True)
                sums[own] += np.add.reduceat(resample_weights(keys[order], resamples), first, axis=0, dtype=np.int64)
                met[own] = True
        found = np.flatnonzero(met)
        for at in range(0, len(found), SENT):
            sent = found[at : at + SENT]
            columns = [pa.array(sent, pa.int64()), pa.array([sums[code].tobytes() for code in sent], pa.binary())]
            yield pa.record_batch(columns, ["code", "weights"])

    return add_up


def _resampled_metrics(codes: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Each metric in every resample, from the summed weights per code (cell * 4 + label * 2 + prediction)."""
    order = np.argsort(-codes)
    codes, weights = codes[order], weights[order].astype(float)
    label, prediction = codes // 2 % 2, codes % 2
    with np.errstate(invalid="ignore", divide="ignore"):
        total = weights.sum(axis=0)
        f1 = np.zeros_like(total)
        for kind in (0, 1):
            support, predicted = weights[label == kind].sum(axis=0), weights[prediction == kind].sum(axis=0)
            hits = weights[(label == kind) & (prediction == kind)].sum(axis=0)
            f1 += support * np.where(hits > 0, 2 * hits / (support + predicted), 0.0)
        cells, first = np.unique(-(codes // 4), return_index=True)
        positive = np.add.reduceat(weights * (label == 1)[:, None], first, axis=0)
        negative = np.add.reduceat(weights * (label == 0)[:, None], first, axis=0)
        area = (negative * (np.cumsum(positive, axis=0) - positive / 2)).sum(axis=0)
        auc = area / (positive.sum(axis=0) * negative.sum(axis=0))
        return {"accuracy": weights[label == prediction].sum(axis=0) / total, "weighted_f1": f1 / total, "roc_auc": auc}


def metric_intervals(
    scored: DataFrame, key: str, label: str = "label", score: str = "score", prediction: str = "prediction", resamples: int = RESAMPLES
) -> DataFrame:
    """``(metric, value, lower, upper)`` for accuracy, weighted F1 and ROC AUC, each null where the metric is.

    ``key`` is an integer column, labels and predictions are 0 or 1.  Resamples in
    which a metric is undefined are left out for it.
    """
    starts = _cell_starts(scored, label, score)

    def total(code: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = sum(np.frombuffer(row, np.int64) for batch in rows for row in batch["weights"].to_pylist())
        yield pa.record_batch([pa.array([code[0].as_py()], pa.int64()), pa.array([whole.tobytes()], pa.binary())], ["code", "weights"])

    schema = "code long, weights binary"
    rows = scored.select(F.col(key).cast("long"), F.col(label).cast("long"), F.col(score).cast("double"), F.col(prediction).cast("long"))
    sums = rows.dropna().mapInArrow(partial_sums(starts, resamples), schema).groupBy("code").applyInArrow(total, schema).collect()
    resampled = {}
    if sums:
        weights = np.stack([np.frombuffer(row["weights"], np.int64) for row in sums])
        resampled = _resampled_metrics(np.array([row["code"] for row in sums]), weights)
    table = []
    for metric, value in metrics_summary(scored, label, score, prediction).collect():
        found = resampled.get(metric, np.zeros(0))
        found = found[np.isfinite(found)]
        bounds = [None, None]
        if value is not None and len(found):
            bounds = [float(x) for x in np.clip(np.quantile(found, [(1 - LEVEL) / 2, (1 + LEVEL) / 2]), 0, 1)]
        table.append((metric, value, *bounds))
    return scored.sparkSession.createDataFrame(table, "metric string, value double, lower double, upper double")
