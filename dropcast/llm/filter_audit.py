"""How filters interact: what each one removes, depending on which ones ran before it.

Every filter leaves a sorted list of the ids that fail it, per part of the corpus
and range of ids, next to lists of all ids and of labelled ones.  The lists are
stored once.  Merging the lists of a part and range jumps from one id at which
they meet to the next ("galloping"), and counts the ids in between by the set of
lists that hold them.  Sizes of all unions and differences are sums of these
counts, so every order of the filters is audited without reading a text again.

Ranges are cut by Spark while it sorts the ids, so a part that holds most of the
corpus is spread over as many ranges as its size asks for.

Defined results for odd rows: a null text is empty and a null part the empty
string; an id is one document of a part: rows that repeat it fail a filter if one
of them does, and are a copy if none of their texts appears there first; rows
without an id count as one document per part, which comes before all others; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropcast.llm.staging import stage, table

CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: Ids that are merged at once.
RANGE_IDS = 100_000
NO_ID = -(1 << 63)

#: Lists besides those of the filters: all ids of a part, ids where a text appears first, and labelled ones.
ALL, FIRST, GOOD, TOXIC = "all", "first", "good", "toxic"
COPIES = "E"
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
LISTS = "parts array<string>, names array<string>, ids array<array<bigint>>"


def failed_filters(text: str | None) -> str:
    """The filters that a text fails by itself: A too short, B repetitive, C too many capitals, D odd characters."""
    data = (text or "").encode()
    words = data.split()  # at the ASCII white space
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * len(text or ""),
        "D": len(data.translate(None, MARKS)) < len(data),
    }
    return "".join(name for name, failed in fails.items() if failed)


def merge(lists: dict[str, Sequence[int]]) -> Counter:
    """How many ids lie in exactly which of the sorted ``lists``: names in order -> number of ids.

    The list with the smallest next id is followed up to where another one goes on.
    """
    counts: Counter = Counter()
    places = {name: 0 for name, ids in lists.items() if len(ids)}
    while places:
        heads = {name: lists[name][at] for name, at in places.items()}
        low = min(heads.values())
        here = [name for name in places if heads[name] == low]
        if len(here) == 1:
            own, at = lists[here[0]], places[here[0]]
            others = [head for name, head in heads.items() if name != here[0]]
            end = gallop(own, min(others), at + 1) if others else len(own)
            counts[(here[0],)] += end - at
            places[here[0]] = end
        else:
            counts[tuple(here)] += 1
            for name in here:
                places[name] += 1
        places = {name: at for name, at in places.items() if at < len(lists[name])}
    return counts


def gallop(ids: Sequence[int], to: int, start: int) -> int:
    """The first place from ``start`` on where ``ids`` reaches ``to``, by steps that double and a search in the last one."""
    step = 1
    while start + step < len(ids) and ids[start + step] < to:
        start, step = start + step, 2 * step
    return bisect_left(ids, to, start, min(start + step + 1, len(ids)))


def failing_entries(docs: DataFrame, failed: Callable[[str | None], str] = failed_filters) -> DataFrame:
    """One row (id, part, list) per document and list it is in; ``list`` names one or more lists by a letter each.

    ``docs``: doc_id, text, part.  Of equal texts only the smallest id is in the list ``first``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            columns = [pa.array([*map(failed, texts)], pa.string())]
            columns.append(pa.array([hashlib.sha256((text or "").encode()).digest() for text in texts], pa.binary()))
            yield pa.record_batch([batch["id"], batch["part"], *columns], ["id", "part", "failed", "digest"])

    own = F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("part", F.lit("")).alias("part"), "text"
    judged = stage(docs.select(*own).mapInArrow(judge, "id long, part string, failed string, digest binary"), "failed_filters")
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(None).alias("part"), F.lit(FIRST).alias("list"))
    return judged.select("id", "part", F.col("failed").alias("list")).unionByName(first)


def posting_lists(entries: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Sorted lists of ids from ``entries`` (id, part, list), all lists of a range of ids in one row.

    An entry with a part belongs to the part's list of all ids, and to one list per letter of ``list``.  One without a
    part belongs to the list that ``list`` names, which holds for all parts.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[tuple, list[int]] = {}
        last, size = None, 0
        for batch in batches:
            for own, part, names in zip(*(batch[name].to_pylist() for name in ("id", "part", "list")), strict=True):
                if size >= range_ids and own != last:
                    yield row(lists)
                    lists, size = {}, 0
                for name in (names,) if part is None else (ALL, *names):
                    ids = lists.setdefault((part, name), [])
                    if not ids or ids[-1] != own:
                        ids.append(own)
                last, size = own, size + 1
        if lists:
            yield row(lists)

    def row(lists: dict[tuple, list[int]]) -> pa.RecordBatch:
        parts, names = zip(*lists, strict=True)
        kinds = pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.list_(pa.int64()))
        columns = [pa.array([value], kind) for value, kind in zip((parts, names, [*lists.values()]), kinds, strict=True)]
        return pa.record_batch(columns, ["parts", "names", "ids"])

    ordered = entries.select("id", "part", "list").repartitionByRange("id").sortWithinPartitions("id")
    return ordered.mapInArrow(collect, LISTS)


def overlaps(lists: DataFrame) -> DataFrame:
    """How many ids of each part fail exactly which filters: (part, failed, n, n_good, n_toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts, names, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield pa.RecordBatch.from_pylist(list(merged(parts, names, ids)), schema)

    def merged(parts: list, names: list, ids: list) -> Iterator[dict]:
        lists: dict[str | None, dict] = {}
        for part, name, own in zip(parts, names, ids, strict=True):
            lists.setdefault(part, {})[name] = own
        shared = lists.pop(None, {})
        for part, own in lists.items():
            for held, n in merge(own | shared).items():
                if ALL in held:  # other ids belong to other parts
                    failed = "".join(sorted(name for name in held if name not in (ALL, FIRST, GOOD, TOXIC)))
                    failed += "" if FIRST in held else COPIES
                    yield {"part": part, "failed": failed, "n": n, "n_good": n * (GOOD in held), "n_toxic": n * (TOXIC in held)}

    sums = ["n", "n_good", "n_toxic"]
    schema = pa.schema([("part", pa.string()), ("failed", pa.string()), *((name, pa.int64()) for name in sums)])
    found = lists.mapInArrow(count, "part string, failed string, n long, n_good long, n_toxic long")
    return found.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in sums))


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Apply ``filters`` in every order to the ``counts`` of :func:`overlaps`: one row per part, order and step.

    ``kept`` and ``removed`` after and by this step; ``redundant``: failing, but gone before; ``unique_fails``: failing
    nothing else; ``good_lost`` and ``toxic_lost``: labelled documents removed by this step; ``shapley``: what the filter
    removes, summed over all orders.
    """
    steps = [("".join(order), k + 1, "".join(sorted(order[:k])), order[k]) for order in permutations(filters) for k in range(len(order))]
    cases = Counter((before, name) for _, _, before, name in steps)  # 80 cases for five filters, each met in several orders
    case = F.array(*(F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter"), F.lit(n).alias("orders")) for (b, f), n in cases.items()))
    each = counts.select("*", F.inline(case))
    rest = F.call_function("translate", "failed", "before", F.lit(""))
    gone, fails = F.length(rest) < F.length("failed"), F.contains("failed", "filter")
    total = lambda name, where: F.sum(F.when(where, F.col(name)).otherwise(0))
    judged = each.groupBy("part", "before", "filter", "orders").agg(
        total("n", ~gone & ~fails).alias("kept"),
        total("n", ~gone & fails).alias("removed"),
        total("n", gone & fails).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("n_good", ~gone & fails).alias("good_lost"),
        total("n_toxic", ~gone & fails).alias("toxic_lost"),
    )
    over_all = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    plan = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before string, filter string")
    return judged.withColumn("shapley", over_all).join(plan, ["before", "filter"]).select("part", "filter_order", "step", *COUNTS)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters on ``docs`` (doc_id, text, part); ``labels`` (doc_id, list) puts ids on the good or toxic list."""
    marked = labels.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.lit(None).alias("part"), "list")
    lists = stage(posting_lists(failing_entries(docs).unionByName(marked)), "posting_lists")
    return audit_orders(overlaps(lists), FILTERS)


def filter_interactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order, and how much of it is labelled good or toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.col("source").alias("part"))
    labels = table(spark, data_dir, "labels")
    chosen = F.array(F.when(F.col("quality") == 1, GOOD), F.when(F.col("toxic") == 1, TOXIC))
    labels = labels.select("doc_id", F.explode(F.array_compact(chosen)).alias("list"))
    return audit(docs, labels)
