"""Finding benchmark passages in training documents by winnowing.

An item counts as found where ``WINDOW`` consecutive words of it occur, or all of
its words if it has fewer.  Of the short word grams in such a window the one with
the smallest hash is its fingerprint, which depends on nothing but the window's
words.  A document's windows have fingerprints too; neighbouring windows mostly
share theirs, so only about two in five words carry one.  Documents and items are
joined by fingerprints, behind a Bloom filter of the items' ones, and each hit is
extended to the windows around it and compared word by word.  No occurrence of a
window is missed, and no other passage is reported.

Long texts are handled in pieces that overlap by one word less than a window.

Defined results for odd rows: a null text has no words and is never hit, and as
an item never found; repeated documents are judged alike, and repeated items with
one id count as one; an item without an id is listed as an empty string; empty
tables work.  Other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import stage, table
from dropcast.llm.url_filter import LOWER, UPPER, look_up

WINDOW = 10
GRAM = 5
PIECE_WORDS = 5_000
#: What lies between words: ASCII characters that are neither digits nor letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of the whole text, A-Z lower-cased; none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.array_remove(parts, "")


def with_fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Add ``prints``: for each window of ``window`` words, in order, the smallest hash of the grams in it.

    ``texts`` have an array ``words``; rows with fewer words go.
    """
    gram = min(GRAM, window)
    n, grams = F.size("words"), F.size("_grams")
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    texts = texts.where(n >= window).select("*", hashes.alias("_hashes"))
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - gram),
        lambda i: F.xxhash64(F.lit(window), *(F.get("_hashes", i + k) for k in range(gram))),
    )
    texts = texts.select("*", hashed.alias("_grams"))
    lowest = F.transform(
        F.sequence(F.lit(0), grams - (window - gram + 1)),
        lambda i: F.array_min(F.array(*(F.get("_grams", i + k) for k in range(window - gram + 1)))),
    )
    return texts.select("*", lowest.alias("prints")).drop("_hashes", "_grams")


def item_windows(items: DataFrame) -> DataFrame:
    """The different windows of ``items`` (item_id, text): (length, key, window, items), ``key`` being the fingerprint."""
    known = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
    known = stage(known.where(F.size("words") > 0), "item_words")
    lengths = known.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()  # ten at most
    schema = "length int, key long, window array<string>, items array<string>"
    found = known.sparkSession.createDataFrame([], schema)
    for length in sorted(row["n"] for row in lengths):
        own = known if length == WINDOW else known.where(F.size("words") == length)
        each = with_fingerprints(own, length).select("item", "words", F.posexplode_outer("prints").alias("at", "key"))
        each = each.select("item", "key", F.slice("words", F.col("at") + 1, F.lit(length)).alias("window"))
        each = each.groupBy("key", "window").agg(F.collect_set("item").alias("items"))
        found = found.unionByName(each.select(F.lit(length).alias("length"), "key", "window", "items"))
    return stage(found, "item_windows")


def occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``windows`` (see :func:`item_windows`) occur in ``docs``: the documents' columns but ``text``, with ``start``,
    ``length`` and ``items`` of each occurrence.  One may be reported twice."""
    kept = [name for name in docs.columns if name != "text"]
    whole = docs.select(*kept, words(F.col("text")).alias("_words"))
    piece = lambda at: F.struct(at.alias("piece_at"), F.slice("_words", at + 1, F.lit(PIECE_WORDS + WINDOW - 1)).alias("words"))
    last = F.greatest(F.size("_words") - 1, F.lit(0))
    # The outer forms keep Spark from testing the generated arrays' sizes first, which would work them out twice.
    pieces = whole.select(*kept, F.inline_outer(F.transform(F.sequence(F.lit(0), last, F.lit(PIECE_WORDS)), piece)))
    found = None
    for length in sorted(row["length"] for row in windows.select("length").distinct().collect()):
        # Neighbours with one fingerprint are looked up once, but no more of them than share a gram.
        reach = length - min(GRAM, length) + 1
        new = lambda i: (i % reach == 0) | (F.get("prints", i) != F.get("prints", i - 1))
        around = lambda i: F.struct(
            i.alias("at"), F.get("prints", i).alias("key"), F.slice("words", i + 1, F.lit(length + reach - 1)).alias("around")
        )
        places = F.filter(F.sequence(F.lit(0), F.size("prints") - 1), new)
        hits = with_fingerprints(pieces, length).select(*kept, "piece_at", F.inline_outer(F.transform(places, around)))
        hits = look_up(hits, windows.where(F.col("length") == length))
        hits = hits.select("*", F.explode(F.sequence(F.lit(0), F.lit(reach - 1))).alias("_step"))
        hits = hits.where(F.slice("around", F.col("_step") + 1, F.lit(length)) == F.col("window"))
        hits = hits.select(*kept, (F.col("piece_at") + F.col("at") + F.col("_step")).alias("start"), "length", "items")
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else docs.select(*kept, F.lit(0).alias("start"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("items")).limit(0)


def merged_spans(places: Column) -> Column:
    """Spans (start, end) that cover the same words as ``places``, sorted structs of start and length."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    own = lambda at: F.struct(at["start"].alias("start"), (at["start"] + at["length"]).alias("end"))

    def add(spans: Column, at: Column) -> Column:
        last = F.element_at(spans, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], at["start"] + at["length"]).alias("end"))
        before = F.slice(spans, F.lit(1), F.size(spans) - 1)
        touches = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= at["start"])
        return F.when(touches, F.concat(before, F.array(longer))).otherwise(F.concat(spans, F.array(own(at))))

    return F.aggregate(places, nothing, add)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): ``n_words``, the ``spans`` of words (start, end) that also stand in
    ``items`` (item_id, text), and the ids of the ``items`` found there, as sorted strings."""
    own = [F.col("doc_id"), F.xxhash64("text").alias("_text")]
    found = occurrences(docs.select(*own, "text"), item_windows(items)).groupBy("doc_id", "_text").agg(
        merged_spans(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    found = found.select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_of"), "spans", "items")
    sizes = docs.select(*own, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_of"))
    none = lambda name: F.coalesce(name, F.array()).alias(name)
    return sizes.join(found, same, "left").select("doc_id", "n_words", none("spans"), none("items"))


def contaminated_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them lie in benchmark passages, and which items these come from."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
