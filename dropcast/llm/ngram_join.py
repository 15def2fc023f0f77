"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse 0/1 matrix; its product with its own
transpose holds the overlap of every two documents.  Only the few cells that can
reach the threshold are worked out:

1. Columns: n-grams are dealt over buckets and counted.  An n-gram found in one
   document adds to no overlap and goes.
2. Rows: a document that shares less than the threshold's part of its n-grams
   with anybody can't have a partner and goes.  Equal sets become one row.
3. Two rows above the threshold share one of their rarest n-grams (how many must
   be looked at follows from the set's size).  Rows connected that way form
   groups; no similar pair lies across two groups.
4. Each group's rows are cut into blocks, and each task multiplies two blocks,
   column range by column range, dropping pairs that their sizes and the columns
   still to come keep below the threshold.

A task returns links that connect its similar rows, not all pairs; connected
components join them up.

Defined results for odd rows: a document without words (null or blank text) has
an empty set and no links; equal texts are linked; rows that repeat a document
count once; a null id has no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.components import connected_components
from dropcast.llm.shingles import mixed, shingle_sets
from dropcast.llm.staging import stage, table

PERCENT = 75
#: Characters of text for one bucket of n-grams (about two million n-grams).
BUCKET_CHARS = 12_000_000
LEAST_BUCKETS = 64
#: Hashes that are dealt over the buckets together.
DEALT_HASHES = 300_000
BLOCK_ROWS = 128
BLOCK_COLUMNS = 4096
#: Bits of an n-gram's hash kept beside its bucket.
CODE_BITS = 48

RUNS = "docs binary, sizes binary, counts binary, codes binary"


def column_ids(codes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """64-bit ids of columns, made of their codes and buckets."""
    return mixed(codes & np.uint64((1 << CODE_BITS) - 1) ^ mixed(buckets))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(16)) % np.uint64(buckets)


def _gathered(found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join neighbouring runs of hash sets, so that each bucket gets few and long rows."""
    held, n = [], 0
    for run in found:
        held.append(run)
        n += len(run[2])
        if n >= DEALT_HASHES:
            yield held[0][0], *(np.concatenate([run[k] for run in held]) for k in (1, 2))
            held, n = [], 0
    if held:
        yield held[0][0], *(np.concatenate([run[k] for run in held]) for k in (1, 2))


def deal_columns(buckets: int, sets: Callable = shingle_sets):
    """Deal the hashes that ``sets`` finds in texts over ``buckets``: runs of one document's hashes, packed."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, sizes, hashes in _gathered(sets(text.as_py() for text in batch["text"])):
                doc = np.repeat(np.arange(first, first + len(sizes)), sizes)
                bucket = bucket_of(hashes, buckets)
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                bucket, doc, codes = bucket[order], doc[order], hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)
                new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (bucket[1:] != bucket[:-1])])[: len(doc)])
                counts = np.diff(np.append(new, len(doc)))
                cuts = np.append(np.flatnonzero(np.diff(bucket[new], prepend=-1)), len(new))
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    runs, at, end = new[a:b], new[a], new[b] if b < len(new) else len(doc)
                    own = doc[runs]
                    packed = (ids[own], sizes[own - first].astype("<u4"), counts[a:b].astype("<u4"))
                    rows.append((int(bucket[at]), *(x.tobytes() for x in packed), codes[at:end, : CODE_BITS // 8].tobytes()))
                yield packed_rows(rows, ["bucket", "docs", "sizes", "counts", "codes"])

    return deal


def packed_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), *[pa.binary()] * (len(names) - 1)]
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def joined(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def shared_columns(doc_buckets: int):
    """Of one bucket's n-grams keep those of several documents; send them back to the documents, with their counts."""

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        docs, sizes, counts = joined(rows, "docs", "<i8"), joined(rows, "sizes", "<u4"), joined(rows, "counts", "<u4")
        raw = joined(rows, "codes", "u1").reshape(-1, CODE_BITS // 8)
        codes = np.zeros((len(raw), 8), np.uint8)
        codes[:, : CODE_BITS // 8] = raw
        codes = codes.view("<u8").ravel()
        order = np.argsort(codes)
        ordered = codes[order]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        found = np.empty(len(codes), np.int64)
        found[order] = np.repeat(times := np.diff(np.append(new, len(codes))), times)
        keep = found > 1
        run = np.repeat(np.arange(len(docs)), counts)[keep]
        codes, found = column_ids(codes[keep], np.array([key[0].as_py()], np.uint64)), found[keep]
        to = (docs[run] % doc_buckets).astype(np.int64)
        order = np.argsort(to, kind="stable")
        to, run, codes, found = to[order], run[order], codes[order], found[order]
        cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
        out = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            new = np.flatnonzero(np.diff(run[a:b], prepend=-1))
            own, n = run[a:b][new], np.diff(np.append(new, b - a))
            packed = (docs[own], sizes[own], n.astype("<u4"), codes[a:b], found[a:b].astype("<u4"))
            out.append((int(to[a]), *(x.tobytes() for x in packed)))
        return pa.Table.from_batches([packed_rows(out, ["bucket", "docs", "sizes", "counts", "codes", "found"])])

    return count


def _rows(rows: pa.Table) -> pa.Table:
    """Documents that share enough of their n-grams: the shared ones, rarest first, and how many of them to look at."""
    docs, sizes, counts = joined(rows, "docs", "<i8"), joined(rows, "sizes", "<u4"), joined(rows, "counts", "<u4")
    doc, size = np.repeat(docs, counts), np.repeat(sizes, counts).astype(np.int64)
    codes, found = joined(rows, "codes", "<i8"), joined(rows, "found", "<u4")
    order = np.lexsort((codes, found, doc))
    doc, size, codes = doc[order], size[order], codes[order]
    once = np.concatenate([[True], (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])])[: len(doc)]
    doc, size, codes = doc[once], size[once], codes[once]
    new = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])[: len(doc)])
    shared = np.diff(np.append(new, len(doc)))
    need = (size[new] * PERCENT + 99) // 100
    keep = shared >= need
    lists = [codes[a : a + n] for a, n in zip(new[keep], shared[keep], strict=True)]
    return pa.table(
        {
            "doc": pa.array(doc[new][keep], pa.int64()),
            "size": pa.array(size[new][keep], pa.int64()),
            "look": pa.array((shared - need + 1)[keep], pa.int64()),
            "codes": pa.array(lists, pa.list_(pa.int64())),
        }
    )


def _links(rows: pa.Table) -> pa.Table:
    """Links that connect the similar rows within each pair of blocks."""
    keys = np.stack([rows[name].to_numpy() for name in ("component", "i", "j")])
    order = np.lexsort(keys)
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(keys[:, order]) != 0).any(axis=0), [True]]))
    docs, sizes, blocks = (rows[name].to_numpy() for name in ("doc", "size", "block"))
    lists = rows["codes"].combine_chunks()
    codes, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    found = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[a:b]
        parts = [codes[ends[k - 1] if k else 0 : ends[k]] for k in own]
        apart = keys[1, own[0]] != keys[2, own[0]]
        label = similar_rows(parts, sizes[own], blocks[own] if apart else None)
        other = label != np.arange(len(own))
        found.append(np.stack([docs[own][other], docs[own][label[other]]]))
    pairs = np.concatenate(found, axis=1)
    return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})


def similar_rows(parts: list[np.ndarray], sizes: np.ndarray, blocks: np.ndarray | None = None) -> np.ndarray:
    """Per row the first row that it is connected with by similar pairs; with ``blocks``, by pairs across blocks.

    ``parts``: each row's columns that other rows have too.  The overlaps are
    added up over ranges of columns.
    """
    lengths = np.array([len(part) for part in parts])
    _, columns = np.unique(np.concatenate(parts), return_inverse=True)
    row = np.repeat(np.arange(len(parts)), lengths)
    order = np.argsort(columns, kind="stable")
    row, columns = row[order], columns[order]
    need = -(-PERCENT * (sizes[:, None] + sizes[None, :]) // (100 + PERCENT))  # the least overlap of a similar pair
    open_ = need <= np.minimum(sizes[:, None], sizes[None, :])
    if blocks is not None:
        open_ &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(open_, False)
    overlap, left = np.zeros(need.shape, np.int64), lengths.copy()
    for start in range(0, columns[-1] + 1 if len(columns) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(columns, [start, start + BLOCK_COLUMNS])
        dense = np.zeros((len(parts), BLOCK_COLUMNS), np.float32)
        dense[row[a:b], columns[a:b] - start] = 1
        overlap += (dense @ dense.T).astype(np.int64)
        left -= np.bincount(row[a:b], minlength=len(parts))
        open_ &= overlap + np.minimum(left[:, None], left[None, :]) >= need
        if not open_.any():
            break
    label, before = np.arange(len(parts)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(open_, label[None, :], len(parts)).min(axis=1))
    return label


def block_pairs(rows: DataFrame, group: str, key: str, least: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each group over blocks and repeat them for every pair of blocks (i <= j) they belong to.

    Blocks grow with the square root of a group, so that neither their number nor
    their size gets out of hand.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows"))
    blocks = F.ceil(F.col("_rows") / F.greatest(F.lit(least), 4 * F.sqrt("_rows")))
    dealt = rows.join(sizes.where("_rows > 1"), F.col(group) == F.col("_group")).withColumn("_blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")))
    dealt = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return (
        dealt.withColumn("i", F.least("block", "_with"))
        .withColumn("j", F.greatest("block", "_with"))
        .drop("_group", "_rows", "_blocks", "_with")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with a similar one: (doc_id, component_id), the smallest id of each class."""
    known = docs.where("doc_id is not null").select("doc_id", "text")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, chars // BUCKET_CHARS)
    dealt = known.mapInArrow(deal_columns(buckets), f"bucket long, {RUNS}").groupBy("bucket")
    shared = dealt.applyInArrow(shared_columns(max(LEAST_BUCKETS, buckets // 8)), f"bucket long, {RUNS}, found binary")
    rows = shared.groupBy("bucket").applyInArrow(_rows, "doc long, size long, look long, codes array<long>")
    # Equal sets are shared whole; a document with n-grams of its own is like no other.
    own = F.when(F.size("codes") < F.col("size"), F.col("doc"))
    prints: list[Column] = [F.xxhash64("codes", own).alias("p"), F.xxhash64("size", "codes", own).alias("q")]
    rows = stage(rows.select("*", *prints), "ngram_rows")
    same = rows.groupBy("p", "q").agg(F.min("doc").alias("first"))
    copies = rows.select("doc", "p", "q").join(same, ["p", "q"]).select("doc", "first")
    single = stage(rows.join(same, ["p", "q"]).where("doc = first").select("doc", "size", "look", "codes"), "ngram_rows")
    looked = single.select("doc", F.explode(F.slice("codes", F.lit(1), F.col("look").cast("int"))).alias("code"))
    lowest = looked.groupBy("code").agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(looked.join(lowest, "code").select(F.col("doc").alias("a"), "b"))
    grouped = single.join(groups, F.col("doc") == F.col("node")).drop("node", "look")
    pairs = stage(block_pairs(grouped, "component", "doc"), "ngram_blocks")
    tasks = max(LEAST_BUCKETS, pairs.count() // (2 * BLOCK_ROWS))
    deal = F.pmod(F.xxhash64("component", "i", "j"), F.lit(tasks))
    links = pairs.groupBy(deal.alias("task")).applyInArrow(_links, "a long, b long")
    classes = connected_components(links.unionByName(copies.select(F.col("doc").alias("a"), F.col("first").alias("b"))))
    return classes.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [n for _, own, _ in shingle_sets(batch["text"].to_pylist()) for n in own.tolist()]
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_shingles"])


def near_duplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its n-grams and the smallest id in its class of near duplicates."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    classes = near_duplicates(docs).withColumnRenamed("doc_id", "_doc")
    sizes = docs.mapInArrow(_sizes, "doc_id long, n_shingles long")
    joined = sizes.join(classes, F.col("doc_id") == F.col("_doc"), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    others = near_duplicates(docs).where("component_id != doc_id").select(F.col("doc_id").alias("_doc"))
    return docs.join(others, F.col("doc_id") == F.col("_doc"), "left_anti")
