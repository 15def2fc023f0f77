"""A quality classifier trained on two views of a document that teach each other.

One classifier sees the text (how often which pairs of bytes occur, and how
varied they are), the other the page's metadata (source, language, length,
layout).  Both start from the labelled documents.  In every round each labels
all other documents that it is sure of, and the other learns from these as well.
Each is calibrated on labelled documents held out from training, and a small
model of the two calibrated outputs scores the whole corpus.

At most ``LABELLED`` labels are used; labelled documents beyond these count as
unlabelled.  The classifiers are linear and fitted by least squares, so a round
over the corpus is one pass that adds up products of features, and what comes
back has the same size whatever the number of documents.

Defined results for odd rows: a null text counts as empty; null source or
language is a value of its own; labels without a document, or null, are left
out; repeated rows are scored alike; without labels of both kinds every score is
0.5; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import stage, table

LABELLED = 8_000
ROUNDS = 3
#: A classifier teaches the other what it gives at least these log odds, for or against,
#: unless the other leans the other way.
SURE = 3.0
#: What was taught weighs this much of what the labelled documents do.
TAUGHT = 0.25
RIDGE = 0.01
PAIRS = 512
NAMES = 64
CHUNK_BYTES = 2_000_000
#: Kinds of bytes: control and space, punctuation, digits, capitals, small letters, everything beyond ASCII.
KINDS = np.select(
    [np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)))],
    [2, 3, 4],
    np.where(np.arange(256) <= 32, 0, np.where(np.arange(256) < 128, 1, 5)),
)
N_KINDS = 6
SIZES = {"by_text": PAIRS + N_KINDS + 3, "by_page": 2 * NAMES + 5}
BATCH = 4096


def text_features(texts: list[bytes]) -> np.ndarray:
    """Per text: frequencies of hashed byte pairs (square roots), their entropy, the share of the commonest pair, shares
    of the kinds of bytes, and how many of the words are different ones."""
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8).astype(np.int64)
    sizes = np.array([len(text) for text in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    pair = (data[:-1] * 7919 + data[1:] * 104729) % 65521 % PAIRS
    counts = np.bincount(text * PAIRS + pair, minlength=len(texts) * PAIRS).reshape(len(texts), PAIRS)
    share = counts / np.maximum(sizes, 1)[:, None]
    entropy = -(share * np.log(np.maximum(share, 1e-12))).sum(axis=1)
    kinds = np.bincount(text * N_KINDS + KINDS[data[:-1]], minlength=len(texts) * N_KINDS).reshape(len(texts), N_KINDS)
    kinds = kinds / np.maximum(sizes, 1)[:, None]
    words = [text.split() for text in texts]
    varied = [len(set(own)) / max(len(own), 1) for own in words]
    return np.column_stack([np.sqrt(share), entropy, share.max(axis=1), np.sqrt(kinds), varied]).astype(np.float32)


def page_features(texts: list[bytes], langs: list[str | None], sources: list[str | None]) -> np.ndarray:
    """Per page: its source and language (hashed), length, number of lines and words, and their mean lengths."""
    out = np.zeros((len(texts), SIZES["by_page"]), np.float32)
    for k, (text, *names) in enumerate(zip(texts, langs, sources, strict=True)):
        for at, name in enumerate(names):
            out[k, at * NAMES + zlib.crc32(repr(name).encode()) % NAMES] = 1
        size, lines, words = len(text), text.count(b"\n") + 1, text.count(b" ") + 1
        logs = [math.log1p(x) for x in (size, lines, words, size / lines, size / words)]
        out[k, 2 * NAMES :] = logs
    return out


def _views(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The two feature tables of runs of the batch's rows."""
    texts, langs, sources = (batch[name].to_pylist() for name in ("text", "lang", "source"))
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES or k + 1 == len(texts):
            rows = slice(first, k + 1)
            held = [(t or "").encode() for t in texts[rows]]
            yield rows, text_features(held), page_features(held, langs[rows], sources[rows])
            first, size = k + 1, 0


def describe(docs: DataFrame) -> DataFrame:
    """Both views of every document: (doc_id, by_text, by_page), each a row of 16-bit floats."""

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *tables in _views(batch):
                own = batch["doc_id"].slice(rows.start, rows.stop - rows.start)
                columns = [pa.array([row.tobytes() for row in table.astype("<f2")], pa.binary()) for table in tables]
                yield pa.record_batch([own, *columns], ["doc_id", *SIZES])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(views, "doc_id long, by_text binary, by_page binary")


def _features(rows: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), "<f2").reshape(-1, size).astype(np.float32)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of described documents with their two feature tables."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            yield part, [_features(part[name].to_pylist(), size) for name, size in SIZES.items()]


@dataclass
class Linear:
    """A linear classifier on standardized features, whose output is calibrated to log odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """The features that the weights apply to, after a column of ones."""
        x = np.clip((features - self.mean) / self.scale, -10, 10)
        return np.column_stack([np.ones(len(x), np.float32), x]).astype(np.float32)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (self.standardized(features) @ self.weights) + self.shift


def unfitted(features: np.ndarray) -> Linear:
    """A classifier that knows the features' means and scales only."""
    return Linear(features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros(features.shape[1] + 1))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> Linear:
    """Logistic regression on a few features by Newton's method."""
    model = unfitted(features)
    x = model.standardized(features).astype(float)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (p - labels) / len(x) + ridge * model.weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
        model.weights = model.weights - np.linalg.solve(bend, slope)
    return model


def solve(model: Linear, products: dict[int, np.ndarray], taught: dict[int, np.ndarray]) -> None:
    """Least-squares weights from summed products of features, by label (0, 1).

    ``taught`` comes from the other classifier; per label it weighs ``TAUGHT``
    of what the labelled documents do, however many documents it covers.
    """
    total, aim = np.zeros_like(products[0]), np.zeros(len(products[0]))
    for label, own in products.items():
        told = taught.get(label)
        both = own if told is None else own + told * (TAUGHT * own[0, 0] / told[0, 0])
        total += both
        aim += both[0] if label else -both[0]
    model.weights = np.linalg.solve(total / total[0, 0] + RIDGE * np.eye(len(total)), aim / total[0, 0])


def calibrate(model: Linear, features: np.ndarray, labels: np.ndarray) -> None:
    """Set slope and shift so that the output is the log odds seen on ``features``."""
    model.slope, model.shift = 1.0, 0.0
    line = fit_logistic(model.log_odds(features)[:, None], labels)
    model.slope = float(line.weights[1] / line.scale[0])
    model.shift = float(line.weights[0] - model.slope * line.mean[0])


def teach(views: DataFrame, models: list[Linear]) -> list[dict[int, np.ndarray]]:
    """What each classifier learns from the other about ``views``: summed products of its features, by label."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for _, tables in _batches(batches):
            odds = [model.log_odds(table) for model, table in zip(models, tables, strict=True)]
            for k, (model, table) in enumerate(zip(models, tables, strict=True)):
                for label, side in ((0, -1), (1, 1)):
                    sure = (side * odds[1 - k] >= SURE) & (side * odds[k] >= 0)
                    if sure.any():
                        x = model.standardized(table[sure])
                        sums[k, label] = sums.get((k, label), 0.0) + (x.T @ x).astype(float)
        for (k, label), products in sums.items():
            n = len(products)
            columns = [pa.array([k] * n, pa.int32()), pa.array([label] * n, pa.int32()), pa.array(range(n), pa.int32())]
            columns.append(pa.array([row.tobytes() for row in products], pa.binary()))
            yield pa.record_batch(columns, ["view", "label", "place", "products"])

    def total(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = sum(np.frombuffer(row) for batch in rows for row in batch["products"].to_pylist())
        columns = [pa.array([value.as_py()], pa.int32()) for value in key]
        yield pa.record_batch([*columns, pa.array([whole.tobytes()], pa.binary())], ["view", "label", "place", "products"])

    schema = "view int, label int, place int, products binary"
    sums = views.mapInArrow(add_up, schema).groupBy("view", "label", "place").applyInArrow(total, schema).collect()
    out: list[dict[int, np.ndarray]] = [{}, {}]
    for row in sums:
        size = len(models[row["view"]].weights)
        out[row["view"]].setdefault(row["label"], np.zeros((size, size)))[row["place"]] = np.frombuffer(row["products"])
    return out


def train(views: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> list[Linear] | None:
    """Let two classifiers teach each other, from ``labels`` (doc_id, label 0 or 1) on.

    Returns one calibrated model per view and one that combines their outputs;
    None if a kind of label is missing.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select(F.col("doc_id").alias("_doc"), "label")
    sample = F.broadcast(known.orderBy(F.xxhash64("_doc"), "_doc", "label").limit(labelled))
    here = F.col("doc_id") == F.col("_doc")
    rows = views.join(sample, here).select("doc_id", "label", *SIZES).collect()
    rows.sort(key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["doc_id"], row["label"]))
    y = np.array([row["label"] for row in rows])
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[held].tolist())) < 2 or len(set(y[~held].tolist())) < 2:
        return None
    tables = [_features([row[name] for row in rows], size) for name, size in SIZES.items()]
    models = [unfitted(table[~held]) for table in tables]
    own = []
    for model, table in zip(models, tables, strict=True):
        x = model.standardized(table[~held]).astype(float)
        own.append({label: x[y[~held] == label].T @ x[y[~held] == label] for label in (0, 1)})
    taught: list[dict[int, np.ndarray]] = [{}, {}]
    for turn in range(rounds + 1):
        if turn:
            taught = teach(views.join(sample, here, "left_anti"), models)
        for k, model in enumerate(models):
            solve(model, own[k], taught[k])
            calibrate(model, tables[k][held], y[held])
    outputs = [model.log_odds(table[held]) for model, table in zip(models, tables, strict=True)]
    return [*models, fit_logistic(np.column_stack(outputs), y[held])]


def score(views: DataFrame, models: list[Linear] | None) -> DataFrame:
    """Per document the probability of good quality: by text, by page, and by both (``quality``)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tables in _batches(batches):
            odds = [np.zeros(batch.num_rows)] * 3
            if models:
                odds = [model.log_odds(table) for model, table in zip(models, tables, strict=False)]
                odds.append(models[-1].log_odds(np.column_stack(odds)))
            columns = [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))), pa.float64()) for x in odds]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *SIZES, "quality"])

    return views.mapInArrow(judge, "doc_id long, by_text double, by_page double, quality double")


def classify(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> DataFrame:
    """Train on ``labels`` (doc_id, label) and all ``docs``, then score all ``docs``."""
    views = stage(describe(docs), "document_views")
    return score(views, train(views, labels, labelled, rounds))


def classified_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probability of good quality by text, by page metadata and by both, and whether it is kept."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return classify(table(spark, data_dir, "documents"), labels).withColumn("kept", F.col("quality") >= 0.5)
