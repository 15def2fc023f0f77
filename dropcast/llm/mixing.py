"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot *i* takes the *i*-th van der Corput point
and maps it through the cumulative weights of the sources, so every stretch of
the mix, short or long, holds each source close to its weight.  The slots of a
source are ranked; its documents are shuffled, laid end to end and cut into
blocks of equal word counts; slot rank and block number are joined.  A source
that must give more than it has is gone through again, up to a limit.

Targets: every source gets its share by weight of all words, but no more than
``repeats`` times what it holds; the excess goes to the others by weight.

Defined results for odd rows: a null source is a source of its own; documents
without words (null or blank texts) take part with size 0; repeated rows are
separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropcast.llm.ranks import running_total
from dropcast.llm.staging import stage, table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
REPEATS = 3
#: Cells that the unit interval is cut into, to find a point's source by an equality join.
CELLS = 1024
#: Slots that are ranked together.
CHUNK = 1024


def n_words(text: Column) -> Column:
    """Number of words in the whole text; 0 for null."""
    marks = F.regexp_replace(F.regexp_replace(text, WORD, "w"), "[^w]+", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    Sources are ordered by how soon they run out (size over weight).  With the
    first k at their limit, the rest share what is left by weight; the first k
    for which nobody else is above the limit is the answer.
    """
    limit = (F.col("source_size") * repeats).cast("double")
    order = [F.col("source_size") / F.col("weight"), F.col("source")]
    everyone = Window.partitionBy(F.lit(0))
    upto = Window.partitionBy(F.lit(0)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    level = (
        sources.withColumn("_limit", limit)
        .withColumn("_left", F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(upto), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(upto), F.lit(0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    fits = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level"))).over(everyone)
    share = F.least(F.col("_limit"), F.coalesce(fits, F.lit(0.0)) * F.col("weight"))
    return level.withColumn("target", share).drop("_limit", "_left", "_open", "_level")


def _mirrored(i: Column) -> Column:
    """The lowest 32 bits of ``i`` in reverse order."""
    for mask, step in ((0x55555555, 1), (0x33333333, 2), (0x0F0F0F0F, 4), (0x00FF00FF, 8), (0x0000FFFF, 16)):
        low = F.shiftleft(i.bitwiseAND(F.lit(mask)), step)
        i = low.bitwiseOR(F.shiftright(i, step).bitwiseAND(F.lit(mask)))
    return i.cast("double")


def van_der_corput(i: Column) -> Column:
    """The points 0, 1/2, 1/4, 3/4, ...: the bits of ``i`` mirrored at the binary point."""
    return _mirrored(i) / 2.0**32 + _mirrored(F.shiftright(i, 32)) / 2.0**64


def schedule(shares: DataFrame, n_slots: int) -> DataFrame:
    """Ranked slots (slot, source, rank) for sources with ``n`` slots each, ``n_slots`` in all.

    A source gets the slots whose points fall into its stretch of [0, 1).  The
    few that chance to be missing at the end are added, the surplus is dropped.
    """
    spark = shares.sparkSession
    order = Window.partitionBy(F.lit(0)).orderBy("source")
    upto = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0))
    bounds = shares.where("n > 0").select(
        "source", "n", ((upto - F.col("n")) / n_slots).alias("low"), (upto / n_slots).alias("high")
    )
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    bounds = bounds.withColumn("cell", F.explode(cells))
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(bounds, "cell")
    slots = slots.where("point >= low and point < high").select(
        "slot", "source", "n", F.floor(F.col("slot") / CHUNK).alias("chunk")
    )
    per_chunk = slots.groupBy("source", "chunk").count()
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(
        F.col("source").alias("_source"),
        F.col("chunk").alias("_chunk"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"),
    )
    within = Window.partitionBy("chunk", "source").orderBy("slot")
    ranked = slots.repartition("chunk").withColumn("place", F.row_number().over(within) - 1)
    ranked = ranked.join(
        per_chunk, F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk"))
    ).select("slot", "source", "n", (F.col("base") + F.col("place")).alias("rank"))
    have = slots.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("have"))
    missing = (
        shares.join(have, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("have", F.coalesce("have", F.lit(0)))
        .where("have < n")
        .select("source", F.explode(F.sequence(F.col("have"), F.col("n") - 1)).alias("rank"))
        .select((F.lit(n_slots) + F.col("rank")).alias("slot"), "source", F.col("rank").cast("long").alias("rank"))
    )
    return ranked.where("rank < n").select("slot", "source", "rank").unionByName(missing)


def mix(
    docs: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = REPEATS
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, size) by ``weights`` (source, weight).

    Returns the pieces of the mix (slot, doc_id, source, start, length: the words
    ``start`` to ``start + length`` of a document) and the sources with their
    sizes and targets.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = source_targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), repeats)
    # A source in blocks: n slots take its target, the last one only what is missing.
    size, target, block = F.col("source_size"), F.round("target").cast("long"), F.lit(block_words)
    in_blocks = lambda words: F.ceil(words / block)
    rounds = F.when(size > 0, F.floor(target / size)).otherwise(0)
    sources = (
        sources.withColumn("take", target)
        .withColumn("blocks", in_blocks(size))
        .withColumn("n", F.when(size > 0, rounds * in_blocks(size) + in_blocks(target - rounds * size)).otherwise(0))
    )
    sources = stage(sources, "mix_sources")
    total = sources.agg(F.sum("n").alias("slots"), F.sum("n_docs").alias("docs")).first()
    slots = schedule(sources.select("source", "n"), total["slots"] or 0)
    laid = running_total(docs.where("size > 0"), "source", ["doc_id", "size"], F.col("size"), "at", total["docs"] or 0)
    pieces = laid.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block)))
    )
    plan = sources.select(F.col("source").alias("_of"), "source_size", "take", "blocks")
    slots = (
        slots.join(plan, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .withColumn("upto", F.col("take") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size"))
        .select("slot", F.col("source").alias("_source"), F.col("block").alias("_block"), "upto")
    )
    first = F.greatest(F.col("at"), F.col("block") * block)
    last = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block, F.col("upto"))
    mixed = (
        pieces.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .where(last > first)
        .select("slot", "doc_id", "source", (first - F.col("at")).alias("start"), (last - first).alias("length"))
    )
    return mixed, sources


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in order of their names, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of documents with a text."""
    return docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))


def source_mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    # Rows are told apart by a number that is stored with them, whatever their ids are.
    sizes = sized(table(spark, data_dir, "documents")).withColumn("_row", F.monotonically_increasing_id())
    docs = stage(sizes, "mix_sizes")
    mixed, sources = mix(docs.select(F.col("_row").alias("doc_id"), "source", "size"), cycling_weights(docs))
    taken = mixed.groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("length").alias("taken"))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        docs.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, F.col("_row") == F.col("_doc"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the mix takes it, to the nearest whole number.

    Rows that agree in id, source and text share what the mix takes of them evenly.
    """
    same = F.xxhash64("doc_id", "source", "text")
    sizes = stage(docs.select(same.alias("doc_id"), "source", n_words(F.col("text")).alias("size")), "mix_sizes")
    taken = mix(sizes, cycling_weights(sizes))[0].groupBy("doc_id").agg(F.sum("length").alias("_taken"))
    whole = sizes.groupBy("doc_id").agg(F.sum("size").alias("_size"))
    times = taken.join(whole, "doc_id").select(F.col("doc_id").alias("_doc"), F.round(F.col("_taken") / F.col("_size")).alias("_times"))
    repeated = docs.withColumn("_same", same).join(times.where("_times > 0"), F.col("_same") == F.col("_doc"))
    repeated = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
    return repeated.select(*(F.col(f"`{name}`") for name in docs.columns))
