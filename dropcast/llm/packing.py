"""Packing documents into sequences of a fixed window with little padding.

A document longer than the window is cut into full windows and a rest.  What
remains is a histogram: how many pieces there are of each length.  Patterns of
one to three lengths that fill a window exactly are enumerated, non-negative
least squares finds how often to repeat each so that together they use up the
histogram, and the rounded-down counts are carried out; the pieces left over are
packed greedily, largest first.  All of this works on at most ``window`` numbers,
however large the corpus.  Then each piece, by its rank among those of its
length, is joined with the place that the plan holds for it.

A sequence shorter than the window is padded, unless its length is a power of
two, which needs no padding.

Defined results for odd rows: a null or empty text has one piece, the end token;
repeated rows are packed each on its own; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.ranks import running_total
from dropcast.llm.staging import stage, table
from dropcast.llm.tokens import default_vocabulary, encoder

WINDOW = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SWEEPS = 60
#: Smaller than the encoder's own: packing follows other stages, whose workers already hold memory.
CACHED_WORDS = 100_000
CHUNK_CHARS = 1_000_000


def fill_patterns(window: int) -> list[tuple[int, ...]]:
    """Combinations of up to three lengths that need no padding."""
    powers = [(1 << k,) for k in range(window.bit_length()) if 1 << k <= window]
    full = [] if window & (window - 1) == 0 else [(window,)]
    pairs = [(a, window - a) for a in range((window + 1) // 2, window)]
    triples = [(a, a, window - 2 * a) for a in range(1, (window - 1) // 2 + 1) if 3 * a != window]
    return [*full, *powers, *pairs, *triples]


def repeat_counts(histogram: np.ndarray, patterns: list[tuple[int, ...]]) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to repeat each pattern to match ``histogram``."""
    left = histogram.astype(float)
    counts = np.zeros(len(patterns))
    columns = [sorted({length: pattern.count(length) for length in pattern}.items()) for pattern in patterns]
    for _ in range(SWEEPS):
        for k, column in enumerate(columns):
            step = sum(left[length] * n for length, n in column) / sum(n * n for _, n in column)
            step = max(-counts[k], step)
            counts[k] += step
            for length, n in column:
                left[length] -= step * n
    return counts


def plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) that use every piece of ``histogram`` (number of pieces by length) exactly once."""
    left = [int(n) for n in histogram]
    out = []
    patterns = fill_patterns(window)
    for pattern, count in zip(patterns, repeat_counts(histogram, patterns), strict=True):
        times = min(int(count + 1e-6), *(left[length] // pattern.count(length) for length in pattern))
        if times > 0:
            out.append((pattern, times))
            for length in pattern:
                left[length] -= times
    present = sum(1 << length for length, n in enumerate(left) if n)
    while present:
        pattern, used, room, open_ = [], {}, window, present
        while fits := open_ & ((1 << (room + 1)) - 1):
            length = fits.bit_length() - 1
            pattern.append(length)
            used[length] = used.get(length, 0) + 1
            room -= length
            if used[length] == left[length]:
                open_ &= ~(1 << length)
        times = min(left[length] // n for length, n in used.items())
        out.append((tuple(pattern), times))
        for length, n in used.items():
            left[length] -= times * n
            if not left[length]:
                present &= ~(1 << length)
    return out


def places(planned: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first, offset): where the pieces of a length go, by rank."""
    out, ranks, sequence = [], {}, 0
    for pattern, times in planned:
        offset = 0
        for length in pattern:
            rank = ranks.get(length, 0)
            out.append((length, rank, rank + times, sequence, offset))
            ranks[length], offset = rank + times, offset + length
        sequence += times
    return out


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, start, length, ...); lengths are 1 to ``window``."""
    spark = pieces.sparkSession
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    where = pa.schema([(name, pa.int64()) for name in ("_length", "low", "high", "first", "offset")])
    planned = np.array(places(plan(histogram, window)), np.int64).reshape(-1, len(where))
    # As an Arrow table the places need no Python workers beside those that encoded.
    rows = spark.createDataFrame(pa.table(list(planned.T.copy()), schema=where))
    ranked = running_total(
        pieces, "length", ["doc_id", "start", "ids_crc32"], F.lit(1), "_rank", int(histogram.sum())
    )
    # The places are a few thousand rows at most: they depend on the window, not on the corpus.
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    return (
        ranked.join(F.broadcast(rows), here)
        .withColumn("sequence_id", F.col("first") + F.col("_rank") - F.col("low"))
        .drop("_length", "_rank", "low", "high", "first")
    )


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Encode whole texts (doc_id, text), close each with ``end_id`` and cut them into windows and a rest."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, CACHED_WORDS, CHUNK_CHARS).encode
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch["text"])  # one by one: a batch may hold many megabytes
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(texts), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            if columns:
                yield pa.record_batch(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cut and pack ``docs`` (doc_id, text): one row per piece with its place."""
    return pack(stage(token_pieces(docs, vocabulary), "pieces"))


def packed_sequences_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: where it starts, its length and checksum, and its place in a sequence."""
    return pack_documents(table(spark, data_dir, "documents"), default_vocabulary()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
