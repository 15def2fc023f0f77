"""Token ids in compact binary files: patched frame-of-reference blocks.

Ids are stored in blocks of 4,096.  A block keeps its smallest id, the
differences to it packed at a width that suits most of them, and a list of the
few that need more bits.  Documents lie in ascending order of their ids, each
closed by an end token.  The container is Parquet: a row holds the blocks of a
run of documents, the byte where each block starts, and the documents' lengths,
so that Spark reads and writes the files on any store.

Defined results for odd rows: a null or empty text is just the end token;
repeated ids follow each other; a null id comes first; an empty table gives
files without rows.  Other columns are not stored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropcast.functions.buckets import bucket_index
from dropcast.llm.staging import table
from dropcast.llm.tokens import default_vocabulary, encoder
from dropcast.session import job_dir

BLOCK = 4096
#: Ids after which a row of the file is closed.
ROW_IDS = 1 << 18
PERCENTILE = 98
HEADER = "<IIBI"
ROWS = "shard int, row int, doc_ids array<long>, lengths array<long>, block_starts array<long>, data binary"


def pack_block(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ``ids``: header, packed differences, places and values of the exceptions."""
    low = int(ids.min())
    gaps = ids - np.uint32(low)
    common = np.partition(gaps, k := (len(gaps) - 1) * PERCENTILE // 100)[k]
    width = max(1, int(common).bit_length())
    odd = np.flatnonzero(gaps >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    kind, bits = (">u2", 16) if width <= 16 else (">u4", 32)
    packed = np.unpackbits(gaps.astype(kind).view(np.uint8)).reshape(-1, bits)[:, bits - width :]
    header = struct.pack(HEADER, len(ids), low, width, len(odd))
    return header + np.packbits(packed).tobytes() + odd.astype("<u2").tobytes() + gaps[odd].astype("<u4").tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    n, low, width, n_odd = struct.unpack_from(HEADER, data, start)
    at = start + struct.calcsize(HEADER)
    size = (n * width + 7) // 8
    kind, bits = (">u2", 16) if width <= 16 else (">u4", 32)
    wide = np.zeros((n, bits), np.uint8)
    wide[:, bits - width :] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    gaps = np.packbits(wide).view(kind).astype("<u4")
    odd = np.frombuffer(data, "<u2", n_odd, at + size)
    gaps[odd] = np.frombuffer(data, "<u4", n_odd, at + size + 2 * n_odd)
    return gaps + np.uint32(low)


def encoded(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """The ids of ``docs`` (doc_id, text), each closed by ``end_id``: as 16-bit numbers where all of a text's ids allow it."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide, values = [], []
            for ids in encoder(vocabulary).encode(batch["text"].to_pylist()):
                ids = np.frombuffer(ids + end, "<u4")
                wide.append(bool(ids.max() >> 16))
                values.append(ids.tobytes() if wide[-1] else ids.astype("<u2").tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(wide, pa.bool_()), pa.array(values, pa.binary())], ["doc_id", "wide", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, wide boolean, ids binary")


def in_order(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Sort ``rows`` by doc_id over all partitions, cut at quantiles of ``doc_ids``: finding them reads no other column."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cuts = doc_ids.approxQuantile("doc_id", [k / n for k in range(1, n)], 1 / (4 * n)) if n > 1 else []
    shard = F.coalesce(bucket_index(F.col("doc_id"), cuts), F.lit(0)).cast("int")
    return rows.repartitionById(n, shard).sortWithinPartitions("doc_id")


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them to ``path`` in ascending order of doc_id."""

    def row(shard: int, number: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts).astype("<u4")
        blocks = [pack_block(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)]
        starts = np.cumsum([0, *map(len, blocks[:-1])]).tolist()
        values = [[shard], [number], [doc_ids], [[len(part) for part in parts]], [starts], [b"".join(blocks)]]
        lists = pa.list_(pa.int64())
        kinds = [pa.int32(), pa.int32(), lists, lists, lists, pa.binary()]
        names = ["shard", "row", "doc_ids", "lengths", "block_starts", "data"]
        return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, wide, ids in zip(*(batch[name].to_pylist() for name in ("doc_id", "wide", "ids")), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, "<u4" if wide else "<u2"))
                size += len(parts[-1])
                if size >= ROW_IDS:
                    yield row(shard, number, doc_ids, parts)
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield row(shard, number, doc_ids, parts)

    # Texts are encoded where they are read; only their ids are shuffled.
    in_order(encoded(docs, vocabulary, end_id), docs).mapInArrow(pack, ROWS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files at ``path``: doc_id, n_tokens, ids (little-endian 32-bit), and where they lie: the
    shard, its row, and the ids ``inside`` the row before the document."""
    stored = spark.read.schema(ROWS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                shard, number, doc_ids, lengths, starts, data = (column[k].as_py() for column in batch.columns)
                ids = np.concatenate([unpack_block(data, start) for start in starts])
                cuts = np.cumsum([0, *lengths])
                columns = [
                    pa.array([shard] * len(doc_ids), pa.int32()),
                    pa.array([number] * len(doc_ids), pa.int32()),
                    pa.array(doc_ids, pa.int64()),
                    pa.array(cuts[:-1], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                ]
                yield pa.record_batch(columns, ["shard", "row", "doc_id", "inside", "n_tokens", "ids"])

    return stored.mapInArrow(unpack, "shard int, row int, doc_id long, inside long, n_tokens long, ids binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the ids of all documents before this one, to rows of :func:`read_tokens`.

    Rows may be shuffled for this, so drop or digest the ids first where they aren't needed.
    """
    stored = documents.sparkSession.read.schema(ROWS).parquet(path)
    # The ids before a row: those in the shards before its own (one number per shard), and in its shard's rows before it.
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("long")
    sizes = stored.select("shard", "row", F.aggregate("lengths", nothing, lambda a, b: a + b).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before("shard")), nothing).alias("base"))
    in_shard = Window.partitionBy("shard").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumn("ahead", F.coalesce(F.sum("n").over(in_shard), nothing)).join(shards, "shard")
    rows = rows.select("shard", "row", (F.col("base") + F.col("ahead")).alias("at"))
    placed = documents.join(rows, ["shard", "row"]).withColumn("start", F.col("at") + F.col("inside"))
    return placed.drop("shard", "row", "inside", "at")


def token_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, length and checksum."""
    path = job_dir(spark, "token_files")
    write_tokens(table(spark, data_dir, "documents"), path, default_vocabulary())
    digests = read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(digests, path).select("doc_id", "start", "n_tokens", "ids_crc32")
