"""Benchmark passages in documents, against looking up every window of words."""

import hashlib
import random
import re

import pytest

from dropcast.llm.decontamination import contaminated_documents_table, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def made_up_tables() -> tuple[list, list]:
    """Items of all lengths, also null, blank and repeated; documents that hold parts of them, up to a very long one."""
    rng = random.Random(8)
    names = ["".join(rng.choices("abcÉ1", k=rng.randint(1, 3))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(names, k=n))
    items = [(k, text(rng.choice([1, 2, 4, 5, 7, 9, 10, 11, 30]))) for k in range(5, 45)]
    items += [(45, None), (46, ""), (47, " - "), (5, items[0][1]), (48, items[-1][1]), (49, "same " * 14), (None, text(12))]
    docs = [None, "", "?!", "same", "same " * 50, items[0][1]]
    for _ in range(80):
        passage = (rng.choice(items)[1] or "").split(" ")
        cut = passage[rng.randint(0, 2) : len(passage) - rng.randint(0, 2)]
        docs.append(f"{text(rng.randint(0, 30))}, {', '.join(cut).upper()}\n{text(rng.randint(0, 9))}")
    long_one = text(11_000).split(" ")
    for at in (4_985, 4_993, 4_999, 5_000, 9_998):
        long_one[at : at + 30] = (items[-1][1] + " | " + text(15)).split(" ")
    return items, [*enumerate([*docs, " ".join(long_one)]), (3, "same"), (3, items[1][1])]


def plainly_found(items: list, text: str | None) -> tuple:
    windows: dict[tuple, set] = {}
    for item, own in items:
        own = words(own)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add("" if item is None else str(item))
    own, hit, found = words(text), set(), set()
    for length in {len(window) for window in windows}:
        for i in range(len(own) - length + 1):
            if names := windows.get(tuple(own[i : i + length])):
                hit |= set(range(i, i + length))
                found |= names
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_look_up_of_every_window(spark, tmp_path):
    items, docs = made_up_tables()
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, items string").write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda row: (row[0], row[1:])
    expected = sorted(((k, *plainly_found(items, text)) for k, text in docs), key=key)
    got = sorted((tuple(row) for row in contaminated_documents_table(spark, str(tmp_path)).collect()), key=key)
    assert got == expected
    assert 20 < sum(row[-1] for row in got) < len(got)


def test_spans(spark):
    item = " ".join("abcdefghijkl")
    docs = spark.createDataFrame([(1, f"x x {item} y {item[:19]} z"), (None, item), (2, "a b c")], "doc_id long, text string")
    got = {row["doc_id"]: row for row in contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert [tuple(span) for span in got[1]["spans"]] == [(2, 14), (15, 25)]
    assert (got[None]["spans"], got[None]["items"], got[2]["spans"]) == ([(0, 12)], ["7"], [])


@pytest.mark.parametrize("some", ["docs", "items", None])
def test_empty_tables(spark, some):
    rows = lambda name: spark.createDataFrame([(1, "a b")] if name == some else [], ("doc_id" if name == "docs" else "item_id") + " long, text string")
    found = contamination(rows("docs"), rows("items")).collect()
    assert [(row["n_words"], row["items"]) for row in found] == ([(2, [])] if some == "docs" else [])
