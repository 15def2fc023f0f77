"""Removing passages that already occur earlier in the corpus, byte by byte.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

Every window of that length is known by the smallest hash of the short grams in
it, which depends on nothing but the window's content.  Equal windows therefore
share that key, wherever they are.  Keys found once are dropped; around the
others, the text is cut into segments, and segments with the same key meet in
one task.  Of segments that are equal as a whole only the earliest stays, before
and after the shuffle, so a passage found in very many documents is no hot spot.
Where different segments share a key, as at the ends of every passage, a
Burrows-Wheeler transform yields the windows that they have in common (see
``bwt``).

Defined results for odd rows: a null text is empty; nothing is removed from
texts shorter than ``LENGTH`` bytes; documents without an id come before all
others, in an order that their texts decide; rows that share an id count as one
document and must hold the same text; an empty table gives an empty result.  Every
row of the input gives one row, with its other columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropcast.llm.bwt import repeated_earlier
from dropcast.llm.ngram_join import RUNS, bucket_of, column_ids, deal_columns, joined, shared_columns
from dropcast.llm.shingles import mixed
from dropcast.llm.staging import table

LENGTH = 100
GRAM = 40
WIDTH = LENGTH - GRAM + 1
#: Bytes of text hashed at once; a worker keeps two tables of powers of that length.
CHUNK_BYTES = 500_000
#: Bytes of text for one bucket.
BUCKET_BYTES = 12_000_000
LEAST_BUCKETS = 64

_BASE = 0xD6E8FEB86659FD93
_BYTE = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes of segments that one transform holds.
TRANSFORM_BYTES = 750_000
SPANS = "docs binary, starts binary, ends binary"


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return np.multiply.accumulate(steps, axis=1)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the joined ``texts``: gram hashes, each window's key, which windows lie within a text, where texts begin."""
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), begins
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    keys = _sliding(grams, WIDTH, np.minimum)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, (begins + sizes - LENGTH + 1)[long], -1)
    return grams, keys, np.cumsum(inside)[: len(keys)] > 0, begins


def key_sets(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, keys per text, keys), with a key as often as its gram occurs."""
    for first, held in _chunks(texts):
        grams, keys, inside, begins = _keys(held)
        if not len(keys):
            yield first, np.zeros(len(held), np.int64), keys
            continue
        edge = np.zeros(WIDTH - 1, np.uint64)
        covering = _sliding(np.concatenate([edge, np.where(inside, keys, np.uint64(0)), edge]), WIDTH, np.maximum)
        at = np.flatnonzero((covering == grams) & (covering > 0))
        yield first, np.diff(np.append(np.searchsorted(at, begins), len(at))), grams[at]


def _segments(buckets: int):
    """Cut the segments around keys that occur more than once; deal them over ``buckets`` by key."""

    def cut(key: tuple, docs: pa.Table, marks: pa.Table) -> pa.Table:
        shared = np.unique(joined(marks, "codes", "<u8"))
        ids = docs["doc_id"].to_numpy()
        first: dict[bytes, tuple[int, int, int, int]] = {}
        removed = []
        for begin, held in _chunks(docs["text"].to_pylist()):
            _, keys, inside, begins = _keys(held)
            if not len(keys) or not len(shared):
                continue
            change = keys[1:] != keys[:-1]
            opens = np.flatnonzero(inside & np.concatenate([[True], change | ~inside[:-1]]))
            closes = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]])) + LENGTH
            own = keys[opens]
            place = bucket_of(own, buckets)
            codes = column_ids(own, place)
            known = shared[np.minimum(np.searchsorted(shared, codes), len(shared) - 1)] == codes
            text = np.searchsorted(begins, opens[known], side="right") - 1
            joined_text = b"".join(held)
            found = (opens[known], closes[known], ids[begin + text], opens[known] - begins[text], place[known], own[known])
            for a, b, doc, start, to, own_key in zip(*(x.tolist() for x in found), strict=True):
                content, here = joined_text[a:b], (doc, start, to, own_key)
                there = first.setdefault(content, here)
                if there[:2] != here[:2]:
                    later = max(here, there)
                    first[content] = min(here, there)
                    removed.append((later[0], later[1], later[1] + b - a))
        rows: dict[int, list] = {}
        for content, (doc, start, to, own_key) in first.items():
            rows.setdefault(to, []).append((doc, start, own_key, content))
        out = []
        for to, found in rows.items():
            docs_, starts, own_keys, contents = zip(*found, strict=True)
            numbers = ((docs_, "<i8"), (starts, "<i8"), ([len(content) for content in contents], "<i8"), (own_keys, "<u8"))
            out.append((to, *(np.array(x, kind).tobytes() for x, kind in numbers), b"".join(contents)))
        if removed:
            spans = np.array(removed, "<i8").T
            out.append((key[0].as_py() % buckets, *(np.ascontiguousarray(x).tobytes() for x in spans), None, None))
        columns = list(zip(*out, strict=True)) or [[]] * 6
        names = ["bucket", "docs", "starts", "ends", "keys", "contents"]
        kinds = [pa.int64(), *[pa.binary()] * 5]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return cut


def _repeats_itself(segment: bytes) -> bool:
    """Whether two windows of ``segment`` may be equal: then a gram that lies in all of its windows occurs twice."""
    last = len(segment) - LENGTH
    return last > LENGTH - GRAM or segment.find(segment[last : last + GRAM], last + 1) >= 0


def _transforms(segments: list[bytes], keys: np.ndarray) -> Iterator[list[bytes]]:
    """Segments that may have windows in common, in parts that keep those of a key together."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1], [True]]))
    held, size = [], 0
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if len(keys) else ():
        own = [segments[k] for k in order[a:b]]
        if len(own) > 1 or _repeats_itself(own[0]):
            held += own
            size += sum(map(len, own))
        if size >= TRANSFORM_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _repeats(doc_buckets: int):
    """The removed spans of one bucket's segments, dealt back to the documents."""

    def find(rows: pa.Table) -> pa.Table:
        known = pc.is_valid(rows["contents"])
        passed, rows = rows.filter(pc.invert(known)), rows.filter(known)
        spans = [np.stack([joined(passed, name, "<i8") for name in ("docs", "starts", "ends")])]
        docs, starts, sizes = (joined(rows, name, "<i8") for name in ("docs", "starts", "ends"))
        keys = joined(rows, "keys", "<u8")
        text, ends = b"".join(rows["contents"].to_pylist()), np.cumsum(sizes)
        first: dict[bytes, int] = {}
        again = []
        for k in np.lexsort((starts, docs)).tolist():
            if first.setdefault(text[ends[k] - sizes[k] : ends[k]], k) != k:
                again.append(k)
        spans.append(np.stack([docs[again], starts[again], starts[again] + sizes[again]]))
        for contents in _transforms(list(first), keys[list(first.values())]):
            own = np.array([first[content] for content in contents])
            segment, offset = repeated_earlier(contents, docs[own], starts[own], LENGTH)
            new = np.concatenate([[True], (np.diff(segment) != 0) | (np.diff(offset) != 1)])[: len(segment)]
            opens, closes = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[: len(segment)])
            at = starts[own][segment[opens]]
            spans.append(np.stack([docs[own][segment[opens]], at + offset[opens], at + offset[closes] + LENGTH]))
        spans = np.concatenate(spans, axis=1).astype("<i8")
        to = spans[0] % doc_buckets
        spans = spans[:, np.argsort(to, kind="stable")]
        to = np.sort(to)
        cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
        parts = [(int(to[a]), *(x[a:b].tobytes() for x in spans)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = list(zip(*parts, strict=True)) or [[]] * 4
        kinds = [pa.int64(), *[pa.binary()] * 3]
        names = ["bucket", "docs", "starts", "ends"]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return find


def _cut(key: tuple, docs: pa.Table, marks: pa.Table) -> pa.Table:
    """Take the spans out of the documents' texts."""
    ids, starts, ends = (joined(marks, name, "<i8") for name in ("docs", "starts", "ends"))
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    columns: dict[str, list] = {name: [] for name in ("n_bytes", "starts", "ends", "kept")}
    for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True):
        data = (text or "").encode()
        a, b = np.searchsorted(ids, doc), np.searchsorted(ids, doc, side="right")
        merged: list[list[int]] = []
        for start, end in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        edges = [0, *(edge for span in merged for edge in span), len(data)]
        columns["n_bytes"].append(len(data))
        columns["starts"].append([start for start, _ in merged])
        columns["ends"].append([end for _, end in merged])
        columns["kept"].append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
    lists = pa.list_(pa.int64())
    kinds = {"n_bytes": pa.int64(), "starts": lists, "ends": lists, "kept": pa.binary()}
    return pa.table({"row": docs["row"]} | {name: pa.array(columns[name], kind) for name, kind in kinds.items()})


def _place(doc_id: Column, text: Column) -> Column:
    """A number that orders documents: their id, or one far below all others for documents without one."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)) + F.pmod(F.xxhash64(text), F.lit(1 << 48)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) without repeated passages: ``row`` (a struct of their columns but the text), n_bytes,
    starts, ends (of what went), kept (bytes)."""
    rest = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text"))
    whole = docs.select(_place(F.col("doc_id"), F.col("text")).alias("doc_id"), "text", rest.alias("row"))
    docs = whole.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    keys = docs.mapInArrow(deal_columns(buckets, key_sets), f"bucket long, {RUNS}")
    marks = keys.groupBy("bucket").applyInArrow(shared_columns(buckets), f"bucket long, {RUNS}, found binary")
    dealt = lambda frame: frame.withColumn("bucket", F.pmod("doc_id", F.lit(buckets))).groupBy("bucket")
    # Both cogroups take the same columns, so the texts are shuffled once.
    segments = dealt(whole).cogroup(marks.select("bucket", "codes").groupBy("bucket")).applyInArrow(
        _segments(buckets), f"bucket long, {SPANS}, keys binary, contents binary"
    )
    spans = segments.groupBy("bucket").applyInArrow(_repeats(buckets), f"bucket long, {SPANS}")
    numbers = T.ArrayType(T.LongType())
    kept = T.StructType([whole.schema["row"]]).add("n_bytes", T.LongType()).add("starts", numbers).add("ends", numbers)
    return dealt(whole).cogroup(spans.groupBy("bucket")).applyInArrow(_cut, kept.add("kept", T.BinaryType()))


def repeated_passages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier text, in how many spans, and a digest of the rest."""
    cut = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select(
        "row.doc_id",
        "n_bytes",
        removed.cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def trimmed_documents(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out; those of which nothing is left go.

    A character that a cut goes through becomes U+FFFD; ``n_chars`` follows the text.
    """
    cut = without_repeats(docs).where("octet_length(kept) > 0 or n_bytes = 0")
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": text}
    return cut.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))
