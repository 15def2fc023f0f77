"""Aligning two tokenizers on a corpus: which tokens of one stand for which tokens of the other.

A text is encoded with a byte-level vocabulary (A) and a piece vocabulary (B).
Wherever a token of both ends at the same byte, the texts' tokens are cut into
groups, and the two tokens that end there are linked.  How often each pair is
linked over the whole corpus says how well it matches.

Most links join two tokens of the same bytes.  A table made from the vocabularies
alone gives the B id for each such A id, so these links are counted in one number
per A id.  Only the other links are counted by pair and shuffled, and of these
each chunk of texts sends every pair once.

Defined results for odd rows: a null or empty text has no tokens, nor has one
that either tokenizer doesn't reproduce byte by byte (such as one with U+2581,
which B writes for a space); repeated rows count each time; a null id stays null;
an empty table gives an empty result.  Other columns are left out.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import stage, table
from dropcast.llm.tokens import SPACE, Encoder, PieceEncoder, default_vocabulary

PIECES = "piece_bpe_32k.model"
#: Characters of text that are aligned at once.
CHUNK_CHARS = 400_000
#: Words whose ids a Python worker keeps for each tokenizer.
CACHED_WORDS = 150_000

CHUNKS = (
    "chunk long, docs array<long>, sizes_a array<long>, sizes_b array<long>, ids_a binary, ids_b binary,"
    " pairs array<long>, times array<long>, same array<long>"
)
DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_best long, count_sum long, groups string"


def default_pieces() -> str:
    """The piece vocabulary used where none is given: ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Vocabularies:
    """Two tokenizers, the bytes of their tokens, and for each A id the B id of the same bytes (-1 if there is none)."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a = Encoder(path_a, CACHED_WORDS)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = PieceEncoder(path_b, CACHED_WORDS)
        spelled, ids = byte_of_character(), self.a.tokenizer.get_vocab()
        with open(path_a, encoding="utf-8") as file:
            special = {token["id"] for token in json.load(file)["added_tokens"]}
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            self.bytes_a[k] = token.encode() if k in special else bytes(spelled[c] for c in token)
        self.bytes_b = [self._piece(k) for k in range(len(self.b.pieces))]
        by_bytes = {}
        for k in sorted(range(len(self.bytes_b)), key=lambda k: (not self.b.tokenizer.is_byte(k), k)):
            by_bytes[self.bytes_b[k]] = k  # a piece comes before the fallback for its byte
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.bytes_a])
        self.sizes_a, self.sizes_b = (np.array([*map(len, tokens)]) for tokens in (self.bytes_a, self.bytes_b))
        self.kind_a, self.kind_b = ("<u2" if len(tokens) <= 1 << 16 else "<u4" for tokens in (self.bytes_a, self.bytes_b))

    def _piece(self, k: int) -> bytes:
        piece, kinds = self.b.pieces[k], self.b.tokenizer
        if kinds.is_byte(k):
            return bytes([int(piece[1:-1], 16)])
        return b"" if kinds.is_control(k) or kinds.is_unknown(k) else piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The A and B ids of each text with a space in front; none where either doesn't give back the text's bytes."""
        # A letter in front is a token of its own, and makes the first word one that follows a space.
        spaced = ["x " + text if text else "" for text in texts]
        for text, *coded in zip(spaced, self.a.encode(spaced), self.b.encode(spaced), strict=True):
            a, b = (np.frombuffer(ids, "<u4")[1:] for ids in coded)
            written = (b"".join(map(tokens.__getitem__, ids.tolist())) for tokens, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            data = text[1:].encode()
            yield (a, b) if all(data == own for own in written) else (a[:0], b[:0])

    def common_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of the tokens that end at the same byte: the last ones of each group."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.zeros((2, (int(ends_a[-1]) if len(a) else 0) + 1), bool)
        ends[0, ends_a], ends[1, ends_b] = True, True
        return np.flatnonzero(ends[1, ends_a]), np.flatnonzero(ends[0, ends_b])


@lru_cache(maxsize=1)
def vocabularies(path_a: str, path_b: str) -> Vocabularies:
    """This Python worker's tokenizers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Vocabularies(path_a, path_b)


@lru_cache(maxsize=1)
def _spellings(n_a: int, n_b: int) -> list[str]:
    """Each id with the mark that follows it: A ids inside and at the end of a group's first half, then B ids."""
    return [f"{k}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for k in range(n) for mark in marks]


def encoded_chunks(docs: DataFrame, path_a: str, path_b: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The compressed ids of ``docs`` (doc_id, text) in both vocabularies, a run of documents per row, with the run's links:
    different pairs of unlike tokens (``pairs``, ``times``).  The last row of a task counts the links of tokens with the
    same bytes by A id (``same``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, task, number = vocabularies(path_a, path_b), TaskContext.get().partitionId(), 0
        same = np.zeros(len(both.bytes_a), np.int64)

        def chunk(docs: list, texts: list) -> pa.RecordBatch:
            coded = list(both.encode(texts))
            a, b = (np.concatenate(side) for side in zip(*coded, strict=True))
            last_a, last_b = both.common_ends(a, b)
            a_linked, b_linked = a[last_a].astype(np.int64), b[last_b].astype(np.int64)
            alike = both.same[a_linked] == b_linked
            same[:] += np.bincount(a_linked[alike], minlength=len(same))
            pairs, times = np.unique((a_linked[~alike] << 32) + b_linked[~alike], return_counts=True)
            sizes = [[len(ids) for ids in side] for side in zip(*coded, strict=True)]
            ids = (pa.compress(x.astype(kind).tobytes(), "zstd", asbytes=True) for x, kind in ((a, both.kind_a), (b, both.kind_b)))
            return row((task << 32) + number, docs, *sizes, *ids, pairs, times, None)

        docs, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                docs.append(doc)
                texts.append(text)
                size += len(text or "")
                if size >= chunk_chars:
                    yield chunk(docs, texts)
                    docs, texts, size, number = [], [], 0, number + 1
        if docs:
            yield chunk(docs, texts)
            yield row(None, None, None, None, None, None, None, None, same)
        elif number:
            yield row(None, None, None, None, None, None, None, None, same)

    def row(*values) -> pa.RecordBatch:
        numbers = pa.list_(pa.int64())
        kinds = [pa.int64(), numbers, numbers, numbers, pa.binary(), pa.binary(), numbers, numbers, numbers]
        names = ["chunk", "docs", "sizes_a", "sizes_b", "ids_a", "ids_b", "pairs", "times", "same"]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(encode, CHUNKS)


def align(docs: DataFrame, path_a: str, path_b: str, chunk_chars: int = CHUNK_CHARS) -> tuple[DataFrame, DataFrame]:
    """Align the two tokenizers on ``docs`` (doc_id, text).

    Returns the documents (doc_id, n_a, n_b, n_groups, n_best, count_sum, groups) and the linked pairs (a, b, n) of
    unlike tokens followed by those of tokens with the same bytes.  ``groups`` spells the groups as ``a1,a2|b1;a3|b2``.
    ``n_best`` counts a document's links whose pair is its B id's most frequent one, ``count_sum`` adds up the pairs' counts.
    """
    spark = docs.sparkSession
    both = vocabularies(path_a, path_b)
    chunks = stage(encoded_chunks(docs, path_a, path_b, chunk_chars), "aligned")
    alike = chunks.select(F.posexplode("same").alias("a", "n")).groupBy("a").agg(F.sum("n").alias("n")).where("n > 0")
    same = np.zeros(len(both.bytes_a), np.int64)
    for a, n in alike.collect():  # one row per A id at most
        same[a] = n
    sent = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("of")).select("chunk", "of.*")
    pairs = stage(sent.groupBy("pairs").agg(F.sum("times").alias("n")), "aligned_pairs")
    highest = np.zeros(len(both.bytes_b), np.int64)
    by_b = pairs.groupBy(F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")).agg(F.max("n").alias("n"))
    for b, n in by_b.collect():  # one row per B id at most
        highest[b] = n
    np.maximum.at(highest, both.same[same > 0], same[same > 0])
    known = spark.sparkContext.broadcast((same, highest))

    counted = sent.join(pairs, "pairs").groupBy(F.col("chunk").alias("_chunk"))
    counted = counted.agg(F.sort_array(F.collect_list(F.struct("pairs", "n"))).alias("of"))
    counted = counted.select("_chunk", F.col("of.n").alias("counts"))
    back = chunks.where("chunk is not null").join(counted, F.col("chunk") == F.col("_chunk"), "left")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):  # a row at a time, as each holds many documents
                yield _documents(batch.slice(k, 1).to_pylist()[0], vocabularies(path_a, path_b), *known.value)

    numbers = ["docs", "sizes_a", "sizes_b", "ids_a", "ids_b", "pairs", "counts"]
    alike = spark.createDataFrame([(int(a), int(both.same[a]), int(same[a])) for a in np.flatnonzero(same)], "a long, b long, n long")
    unlike = pairs.select(F.shiftright("pairs", 32).alias("a"), F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "n")
    return back.select(*numbers).mapInArrow(judge, DOCUMENTS), unlike.unionByName(alike)


def _unpacked(data: bytes, n: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind).astype(np.int64)


def _documents(row: dict, both: Vocabularies, same: np.ndarray, highest: np.ndarray) -> pa.RecordBatch:
    """The documents of one chunk, with the corpus-wide counts of their links."""
    a, b = (_unpacked(row[f"ids_{x}"], sum(row[f"sizes_{x}"]), kind) for x, kind in (("a", both.kind_a), ("b", both.kind_b)))
    last_a, last_b = both.common_ends(a, b)
    a_linked, b_linked = a[last_a], b[last_b]
    counts = same[a_linked]
    unlike = both.same[a_linked] != b_linked
    if unlike.any():
        place = np.searchsorted(np.array(row["pairs"]), (a_linked[unlike] << 32) + b_linked[unlike])
        counts[unlike] = np.array(row["counts"])[place]
    # Running sums over the links, read off where each document begins and ends.
    tokens_a, tokens_b = (np.cumsum([0, *row[name]]) for name in ("sizes_a", "sizes_b"))
    cuts = np.searchsorted(last_a, tokens_a)
    totals = [np.diff(np.concatenate([[0], np.cumsum(x)])[cuts]) for x in (counts == highest[b_linked], counts)]
    # A token's place in the spelling: after all tokens of its own side before it, and the other side's of finished groups.
    first_b = np.concatenate([[0], last_b + 1])
    group_a = np.searchsorted(last_a, np.arange(len(a)))
    group_b = np.searchsorted(last_b, np.arange(len(b)))
    spelled = np.empty(len(a) + len(b), np.int64)
    ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    spelled[np.arange(len(a)) + first_b[group_a]] = 2 * a + ends_a
    spelled[np.arange(len(b)) + last_a[group_b] + 1] = 2 * (len(both.bytes_a) + b) + ends_b
    names = _spellings(len(both.bytes_a), len(both.bytes_b))
    edges = (tokens_a + tokens_b).tolist()
    groups = ["".join(map(names.__getitem__, spelled[i:j].tolist()))[:-1] for i, j in zip(edges[:-1], edges[1:], strict=True)]
    columns = [row["docs"], row["sizes_a"], row["sizes_b"], np.diff(cuts), *totals]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"]
    return pa.record_batch([*(pa.array(column, pa.int64()) for column in columns), pa.array(groups, pa.string())], names)


def aligned_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its tokens in both vocabularies, their groups and links, and how common its links are in the corpus."""
    docs = align(table(spark, data_dir, "documents"), default_vocabulary(), default_pieces())[0]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # One pair of tokens ends at each end of a group, so there are as many links as groups.
    return docs.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", digest.alias("groups_sha256")
    )
