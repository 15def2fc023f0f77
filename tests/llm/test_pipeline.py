"""The corpus pipeline and its stages on documents with missing and repeated ids, made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from dropcast.llm import mixing, ngram_join, quality_rules, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def made_up_documents() -> list:
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(k, text(rng.randint(60, 120)), "en", "ab"[k % 2], None, "x") for k in range(60)]
    rows += [(None, text(80), "en", "a", 1, "x"), (None, text(80), None, None, 1, "x"), rows[3], rows[3], (7, rows[7][1] + " end", "en", "b", 1, "y")]
    passage = text(40)
    rows += [(k, f"{text(70)} {passage} {text(30)}", "en", "b", None, "x") for k in (100, 101, 102)]
    return rows + [(200, None, "en", "a", 0, "x"), (201, "", "en", "a", 0, "x"), (202, text(40_000), "en", "b", 9, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(4)


def rows_of(frame) -> Counter:
    return Counter(tuple(row) for row in frame.collect())


def test_quality_rules_drop_whole_rows_only(docs):
    before, after = rows_of(docs), rows_of(quality_rules.keep_good(docs))
    assert not after - before
    assert sum((before - after).values()) == 2  # the null and the empty text


def test_one_document_of_each_class_stays(docs):
    before, after = rows_of(docs), rows_of(ngram_join.distinct_documents(docs))
    assert not after - before
    assert all(after[row] for row in before if row[0] is None or row[0] >= 100)


def test_trimming_gives_a_row_for_each_row(docs):
    trimmed = suffix_dedup.trimmed_documents(docs)
    assert trimmed.schema == docs.schema
    got = trimmed.collect()
    assert Counter(row["doc_id"] for row in got) + Counter() == Counter(row[0] for row in made_up_documents())
    texts = {row["doc_id"]: row["text"] for row in got}
    whole = {row[0]: row[1] for row in made_up_documents()}
    assert texts[100] == whole[100] and len(texts[101]) < len(whole[101]) - 200 and texts[202] == whole[202]
    assert sorted(row["text"] for row in got if row["doc_id"] is None) == sorted(row[1] for row in made_up_documents() if row[0] is None)


def test_mix_takes_rows_without_an_id(docs):
    before, after = rows_of(docs), rows_of(mixing.mixed_documents(docs))
    assert set(after) <= set(before)
    assert all(after[row] <= 3 * before[row] for row in after)
    assert any(row[0] is None for row in after)


def test_mix_table_has_each_row_once(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.source_mix_table(spark, str(tmp_path)).collect()
    expected = Counter((row[0], len((row[1] or "").split())) for row in made_up_documents())
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    assert sum(row["taken"] for row in rows if row["doc_id"] is None) > 0


@pytest.mark.parametrize("rows", [None, 0])
def test_whole_pipeline(spark, docs, tmp_path, rows):
    (docs if rows is None else docs.limit(rows)).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    assert [name for name, _ in STAGES] == ["quality_rules", "near_duplicates", "repeated_passages", "source_mix", "packing"]
    assert (len(pieces) > 60) == (rows is None)
    ends = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])):
        assert piece["offset"] == ends[piece["sequence_id"]]
        ends[piece["sequence_id"]] += piece["length"]
    assert max(ends.values(), default=0) <= 1024
