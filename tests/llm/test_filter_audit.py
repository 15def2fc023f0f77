"""Filter interactions, against applying the filters one after the other to texts made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from dropcast.llm.filter_audit import filter_interactions_table, gallop, merge, overlaps, posting_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list:
    """(doc_id, text, source): nulls, copies across sources, repetitive, capital and marked texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghé", k=6))
    kinds = [
        lambda: " ".join(word() for _ in range(210)),
        lambda: " ".join([word()] * 205),
        lambda: " ".join(word().upper() for _ in range(220)),
        lambda: word() + " #1 & more",
        lambda: rng.choice([None, "", "same text", "SAME"]),
    ]
    rows = [(3 * k + 1, rng.choice(kinds)(), rng.choice(["a", "a", "a", "b", None, ""])) for k in range(300)]
    return rows + [(10_000 + k, text, source) for k, (_, text, source) in enumerate(rows[:40])]


def fails(name: str, text: str, copied: bool) -> bool:
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": copied,
    }[name]


def test_every_order_matches_applying_the_filters(spark, tmp_path):
    rows = made_up_rows()
    rng = random.Random(6)
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k, *_ in rng.sample(rows, 200)}
    random.Random(7).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    marked = [(k, *both) for k, both in labels.items()] + [(77_777, 1, 1), (None, 1, 1)]
    spark.createDataFrame(marked, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first, expected = {}, {}
    docs = []
    for k, text, source in sorted(rows):
        copied = first.setdefault(text or "", k) != k
        docs.append((k, source or "", {name for name in "ABCDE" if fails(name, text or "", copied)}))
    shapley = Counter()
    for order in permutations("ABCDE"):
        for part in ("a", "b", ""):
            left = [(k, failed) for k, own, failed in docs if own == part]
            everyone = [failed for _, failed in left]
            for step, name in enumerate(order, 1):
                gone = [k for k, failed in left if name in failed]
                left = [(k, failed) for k, failed in left if name not in failed]
                failing = sum(name in failed for failed in everyone)
                good, toxic = (sum(labels.get(k, (0, 0))[i] == 1 for k in gone) for i in (0, 1))
                unique = sum(failed == {name} for failed in everyone)
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), unique, good, toxic)
    expected = {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    result = filter_interactions_table(spark, str(tmp_path))
    assert {tuple(row[:3]): tuple(row[3:]) for row in result.collect()} == expected
    assert [kind for _, kind in result.dtypes[2:]] == ["int", *["bigint"] * 7]


@pytest.mark.parametrize("seed", range(5))
def test_merge_counts_every_id_once(seed):
    rng = random.Random(seed)
    lists = {name: sorted(rng.sample(range(300), rng.choice([0, 3, 50, 290]))) for name in "abcd"}
    held = Counter(tuple(name for name in lists if k in lists[name]) for k in range(300))
    del held[()]
    assert merge(lists) == held
    ids = lists["d"]
    assert all(gallop(ids, to, 0) == sum(k < to for k in ids) for to in range(301))


def test_repeated_and_missing_ids_across_ranges(spark):
    rows = [(k, "a", "A") for k in range(50)] + [(7, "a", "B"), (7, "a", ""), (-(1 << 63), "a", "D"), (3, None, "first")]
    lists = posting_lists(spark.createDataFrame(rows, "id long, part string, list string"), range_ids=4)
    assert lists.count() > 8
    got = {row["failed"]: row["n"] for row in overlaps(lists).collect()}
    assert got == {"AE": 48, "ABE": 1, "A": 1, "DE": 1}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions_table(spark, str(tmp_path)).count() == 0
