"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points ("pivots"), in order of
nearness.  Vectors that point almost the same way have almost the same list, so
an inverted list per pivot brings them together; pairs that share several pivots
are then compared exactly, by cosine in double precision.

The pivots come from a bounded sample, every vector is indexed.  Equal vectors
are held once.  A pair is looked at in the list of the first pivot that it
shares, so it counts once; long lists are cut into blocks that tasks compare two
at a time.  Lists get no longer with the corpus as long as the number of pivots
may grow (see ``MOST_PIVOTS``), and only slowly after that.  A large group of near
copies is the exception: it meets in the lists of a few pivots, as all of its pairs
count.

Defined results for odd rows: vectors that are null, zero or hold a null or
non-finite component have no links, nor have those without an id; vectors of
different lengths are never linked, and each length has an index of its own; rows
that repeat an id are separate vectors under that id; an empty table gives an
empty result.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.components import connected_components
from dropcast.llm.ngram_join import block_pairs
from dropcast.llm.staging import stage, table

COSINE = 0.9
#: Pivots a vector is listed under, and how many a pair must share to be compared.
LISTED, SHARED = 8, 2
LEAST_PIVOTS, MOST_PIVOTS = 64, 4096
#: Pivots are less alike than this; of many close ones, near copies would each list others.
PIVOT_COSINE = 0.7
BLOCK_ROWS = 512
TASK_ROWS = 4096


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Reference points that lie apart, out of the ``n`` vectors with the smallest hashes, a sample that reruns agree on."""
    rows = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(n).collect()
    points = np.array([row["vector"] for row in rows], dtype=np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    apart = np.ones(len(points), bool)
    for k in range(len(points)):
        if apart[k]:
            apart[k + 1 :] &= points[k + 1 :] @ points[k] < PIVOT_COSINE
    return points[apart]


def with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``near``: the numbers of the nearest pivots, nearest first."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # at most MOST_PIVOTS rows
    listed = min(LISTED, len(pivots))

    def order(batches):
        for batch in batches:
            column = batch["vector"]
            data = column.flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
            near = np.argsort(-(data @ shared.value.T), axis=1, kind="stable")[:, :listed]
            lists = pa.array(list(near.astype(np.int64)), pa.list_(pa.int64()))
            yield pa.record_batch([batch["vec"], column, batch["copies"], lists], ["vec", "vector", "copies", "near"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("vec", "vector", "copies").mapInArrow(order, f"vec long, vector {kind}, copies long, near array<long>")


def _first_connected(linked: np.ndarray) -> np.ndarray:
    """Per row the first row that it is connected with, over any number of links."""
    label, fresh = np.arange(len(linked)), linked.any(axis=1)
    for first in np.flatnonzero(fresh).tolist():
        reached = np.array([first] if fresh[first] else [], np.int64)
        while len(reached):
            label[reached], fresh[reached] = first, False
            reached = np.flatnonzero(linked[reached].any(axis=0) & fresh)
    return label


def _compare(rows: pa.Table) -> pa.Table:
    """Within pairs of blocks: how many vectors each one is linked with, and the first of all that it is connected with."""
    keys = np.stack([rows[name].to_numpy() for name in ("pivot", "i", "j")])
    order = np.lexsort(keys)
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(keys[:, order]) != 0).any(axis=0), [True]]))
    vec, copies, block = (rows[name].to_numpy() for name in ("vec", "copies", "block"))
    flat = lambda name: rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    data, near = flat("vector").astype(np.float64), flat("near")
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    out = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        own = order[a:b]
        pivot, i, j = keys[:, own[0]]
        names, column = np.unique(near[own], return_inverse=True)
        listed = np.zeros((len(own), len(names)), np.float32)
        listed[np.arange(len(own))[:, None], column.reshape(len(own), -1)] = 1
        earlier = listed[:, names < pivot]
        linked = (listed @ listed.T >= min(SHARED, near.shape[1])) & (earlier @ earlier.T == 0)
        if i != j:
            linked &= block[own][:, None] != block[own][None, :]
        np.fill_diagonal(linked, False)
        x, y = np.nonzero(linked)
        for k in range(0, len(x), 1 << 18):  # verify
            part = slice(k, k + (1 << 18))
            cosine = np.einsum("ij,ij->i", data[own][x[part]], data[own][y[part]])
            linked[x[part], y[part]] = cosine >= COSINE
        some = linked.any(axis=1)
        if some.any():
            n = linked[some] @ copies[own]
            out.append(np.stack([vec[own][some], n, vec[own][_first_connected(linked)[some]]]))
    found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(("vec", "n", "other"), found, strict=True)})


def _similar(single: DataFrame, n: int) -> DataFrame:
    """Links between ``n`` different vectors of one length: (vec, n, other)."""
    pivots = choose_pivots(single, min(MOST_PIVOTS, max(LEAST_PIVOTS, 2 * math.isqrt(n))))
    listed = stage(with_pivots(single, pivots), "vector_lists").withColumn("pivot", F.explode("near"))
    pairs = stage(block_pairs(listed, "pivot", "vec", BLOCK_ROWS), "vector_blocks")
    tasks = F.pmod(F.xxhash64("pivot", "i", "j"), F.lit(max(64, pairs.count() // TASK_ROWS)))
    found = pairs.groupBy(tasks.alias("task")).applyInArrow(_compare, "vec long, n long, other long")
    return stage(found, "vector_links")


def vector_classes(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): (vec_id, n_links, component_id), a vector without links being
    a class of its own."""
    double = vectors.schema["embedding"].dataType.simpleString() != "array<float>"
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>" if double else "array<float>").alias("vector"))
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = rows.withColumn("_usable", F.coalesce(whole & (norm > 0) & (norm < float("inf")), F.lit(False)))
    usable = rows.where("_usable").drop("_usable")
    alone = rows.where("not _usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    single = stage(usable.groupBy("vector").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "vectors")
    lengths = single.groupBy(F.size("vector").alias("length")).count().collect()  # one, or a few
    if not lengths:
        return alone
    found = [_similar(single.where(F.size("vector") == length), n) for length, n in lengths]
    found = functools.reduce(DataFrame.unionByName, found)
    classes = connected_components(found.select(F.col("vec").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec").agg(F.sum("n").alias("n"))
    classes = (
        single.join(links, "vec", "left")
        .join(classes, F.col("vec") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec").alias("component_id"),
        )
    )
    return usable.join(classes, "vector").select("vec_id", "n_links", "component_id").unionByName(alone)


def vector_links(vectors: DataFrame) -> DataFrame:
    """The rows of :func:`vector_classes` that have a link."""
    return vector_classes(vectors).where("n_links > 0")


def near_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its links, the smallest id of its class, and whether it stands for the class."""
    classes = vector_classes(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return classes.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
