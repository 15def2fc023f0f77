"""The corpus operators against plain versions of themselves, on small texts made up for the tests."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dropcast.llm import (
    embedding_dedup,
    mixing,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    token_counts,
    token_files,
    url_filter,
)
from dropcast.llm.components import connected_components
from dropcast.llm.tokens import default_vocabulary, encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def made_up_texts() -> list:
    """Nulls, blanks, copies, near copies, a shared passage, repeated lines and a long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(40)
    near = [base.replace(" ", "  ", 1), base + " more words", base.replace(base.split()[5], "Other", 1)]
    return [
        None, "", " \n\t ", "one", "one two three four five six", base, base, base.upper(), *near,
        text(60) + "\n" + passage, passage + "\n" + text(70), "line of words\n" * 40, "x " * 300, text(5000), text(30),
    ]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Written tables, with a column whose name clashes with a result, and the same table without rows."""
    rows = [(k, t, "en" if k % 3 else None, ["a", "b", None][k % 3], None, "x") for k, t in enumerate(made_up_texts())]
    out = tmp_path_factory.mktemp("corpus")
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, SCHEMA).repartition(3).write.parquet(f"{out}/{name}/documents.parquet")
        labels = [(k, k % 2) for k, *_ in some]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{out}/{name}/labels.parquet")
    return out


def result(table, spark, folder) -> dict:
    return {row[0]: tuple(row[1:]) for row in table(spark, str(folder / "full")).collect()}


TABLES = [
    mixing.source_mix_table,
    ngram_join.near_duplicate_table,
    packing.packed_sequences_table,
    quality_classifier.classified_documents_table,
    quality_rules.quality_rules_table,
    suffix_dedup.repeated_passages_table,
    token_counts.token_totals_table,
    token_files.token_files_table,
]


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.__name__)
def test_empty_table_gives_empty_result(spark, documents, table):
    assert table(spark, str(documents / "empty")).count() == 0


def test_near_duplicates_match_all_pairs(spark, documents):
    sets = []
    for text in made_up_texts():
        words = WORD.findall((text or "").translate(str.maketrans(url_filter.UPPER, url_filter.LOWER)))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a & b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = result(ngram_join.near_duplicate_table, spark, documents)
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_repeated_passages_match_a_scan_of_all_windows(spark, documents):
    seen, expected = set(), {}
    for k, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[k] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert result(suffix_dedup.repeated_passages_table, spark, documents) == expected


@pytest.mark.parametrize("texts", [[""], [" ".join(map(str, range(400_000))), "short"]], ids=["empty", "after_a_long_one"])
def test_texts_too_short_for_a_passage_stay_whole(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    kept = {row["row"]["doc_id"]: bytes(row["kept"]).decode() for row in suffix_dedup.without_repeats(docs).collect()}
    assert kept == dict(enumerate(texts))


def test_passages_are_found_and_cut_from_one_shuffle_of_the_texts(spark, documents, capsys):
    cut = suffix_dedup.without_repeats(spark.read.parquet(f"{documents}/full/documents.parquet"))
    cut.collect()
    cut.explain()
    final = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 1


def encoded() -> list:
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in made_up_texts()]


def test_token_files_round_trip(spark, documents):
    at, expected = 0, {}
    for k, ids in enumerate(encoded()):
        expected[k] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert result(token_files.token_files_table, spark, documents) == expected


@pytest.mark.parametrize("top", [1, 40, 50_000, 2**32 - 1])
def test_block_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 1000, dtype=np.uint64, endpoint=True).astype("<u4")
    ids[::200] = top
    assert (token_files.unpack_block(b"-" + token_files.pack_block(ids), 1) == ids).all()


def test_packed_pieces_are_whole_and_gapless(spark, documents):
    ids = encoded()
    rows = packing.packed_sequences_table(spark, str(documents / "full")).collect()
    assert sum(row["length"] for row in rows) == sum(map(len, ids))
    ends = Counter()
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(part.tobytes())
    assert max(ends.values()) <= packing.WINDOW


def test_mix_meets_its_targets(spark, documents):
    rows = mixing.source_mix_table(spark, str(documents / "full")).collect()
    assert sum(row["target"] for row in rows if row["doc_id"] < 3) == pytest.approx(sum(row["size"] for row in rows))
    taken = Counter()
    for row in rows:
        assert row["taken"] <= 3 * row["size"]
        taken[row["target"]] += row["taken"]
    assert all(abs(n - target) <= 1 for target, n in taken.items())


def test_quality_measures(spark, documents):
    expected = {}
    for k, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + j for i in range(len(words) - 7) for j in range(8) if windows[tuple(words[i : i + 8])] > 1}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[k] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed)
    got = result(quality_rules.quality_rules_table, spark, documents)
    assert {k: row[:6] for k, row in got.items()} == expected
    assert not any(row[5] and row[6] for row in got.values())


def test_signed_changes_and_repeated_commits(spark, tmp_path):
    store, schema = f"{tmp_path}/totals", "sign int, source string, lang string, text string"
    added = spark.createDataFrame([(1, "a", "en", "one two"), (1, "a", "en", None), (1, None, "en", "x")], schema)
    revised = spark.createDataFrame([(-1, "a", "en", "one two"), (1, "a", "en", "one"), (-1, None, "en", "x")], schema)
    for batch, changes in (("1", added), ("1", added), ("2", revised)):
        token_counts.commit_batch(changes, store, batch, default_vocabulary())
    token_counts.commit_batch(added, store, "2", default_vocabulary())  # the batch's first commit counts
    rows = [(row["source"], row["documents"], row["tokens"]) for row in token_counts.totals(spark, store).collect()]
    assert rows == [("a", 2, 1)]


def test_url_rules(spark):
    urls = [None, "no host", "http://A.Example.ORG/en/12?x", "https://example.org/es", "http://b.com/de/#t", "x://www.n.net/p/"]
    rules = spark.createDataFrame(url_filter.HOST_RULES, "host string, path string, verdict string")
    listed = spark.createDataFrame([("n.net/p",)], "key string")
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    got = {row["url"]: row[1:] for row in url_filter.judge_urls(pages, rules, listed, [1, 2], [1, 4, 5]).collect()}
    assert got == {
        urls[1]: ("", "", None, "allow"),
        urls[2]: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        urls[3]: ("example.org", "/es", "org/", "allow"),
        urls[4]: ("b.com", "/de/", "com/de/", "block"),
        urls[5]: ("www.n.net", "/p/", None, "block"),
    }


def test_vector_links_have_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    points = (centres[rng.integers(0, 60, 600)] + 0.25 * rng.normal(size=(600, 16))).astype(np.float32)
    points[1] = points[0]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [])]
    rows = [(k, point.tolist()) for k, point in enumerate(points)] + odd
    links = embedding_dedup.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {row["vec_id"]: row["n_links"] for row in links.collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(n <= exact[k] for k, n in found.items())
    assert sum(found.values()) >= 0.9 * exact.sum()


def test_links_in_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(12_000, 64))
    points[:4000] = points[0] + 0.23 * points[:4000]  # cosines about 0.95
    points = points.astype(np.float32)
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<float>")
    found = sum(row["n_links"] for row in embedding_dedup.vector_links(rows).where("vec_id < 4000").collect())
    unit = points[:4000].astype(float) / np.linalg.norm(points[:4000].astype(float), axis=1, keepdims=True)
    exact = int((unit @ unit.T >= 0.9).sum()) - 4000
    assert 0.97 * exact <= found <= exact


def test_each_vector_has_one_row_whatever_its_id_and_length(spark, tmp_path):
    a, b = [1.0, 0.0, 2.0], [0.5, 1.0]
    rows = [(1, a), (1, a), (2, b), (3, b), (4, [2.0, 0.01, 4.0]), (5, None), (None, a), (6, [0.0, 0.0]), (7, [1e-200, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(row) for row in embedding_dedup.near_vectors_table(spark, str(tmp_path)).collect()]
    expected = [(1, 2, 1, True)] * 2 + [(2, 1, 2, True), (3, 1, 2, False), (4, 2, 1, False)]
    expected += [*((k, 0, k, True) for k in (5, 6, 7)), (None, 0, None, False)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_vector_classes_of_chains_are_whole(spark):
    angles = np.radians([*range(0, 151, 25), *range(190, 316, 25)])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)[np.random.default_rng(7).permutation(len(angles))]
    linked = points @ points.T >= 0.9
    expected = (np.linalg.matrix_power(linked.astype(int), len(points)) > 0).argmax(axis=1)
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    got = {row["vec_id"]: row["component_id"] for row in embedding_dedup.vector_links(rows).collect()}
    assert got == dict(enumerate(expected.tolist()))


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(60))
    rows = [(k, good() if k % 2 else good().replace(" ", "%% "), "en", "s", 0, "") for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, label int")
    scores = quality_classifier.classify(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([(row["quality"] >= 0.5) == row["doc_id"] % 2 for row in scores]) > 0.95


def test_all_sure_documents_teach_the_other_view(spark):
    rng = np.random.default_rng(8)
    tables = [rng.normal(size=(9000, size)).astype("<f2") for size in quality_classifier.SIZES.values()]
    models = [quality_classifier.unfitted(table.astype(np.float32)) for table in tables]
    for model in models:
        model.weights[1] = 3.0
    rows = [(k, *(table[k].tobytes() for table in tables)) for k in range(9000)]
    views = spark.createDataFrame(rows, "doc_id long, by_text binary, by_page binary").repartition(3)
    odds = [model.log_odds(table.astype(np.float32)) for model, table in zip(models, tables, strict=True)]
    for k, taught in enumerate(quality_classifier.teach(views, models)):
        for label, side in ((0, -1), (1, 1)):
            sure = (side * odds[1 - k] >= quality_classifier.SURE) & (side * odds[k] >= 0)
            x = models[k].standardized(tables[k][sure].astype(np.float32)).astype(float)
            assert np.allclose(taught[label], x.T @ x, rtol=1e-3, atol=0.1)


def test_a_rule_that_stands_alone_is_outvoted():
    # Made-up votes: junk fails two rules at once; the third often speaks against documents that the others like.
    patterns = [((1, 1, 1), 800), ((1, 1, -1), 150), ((-1, -1, 1), 40), ((-1, -1, -1), 10)]
    rules = ["a", "b", "strict"]
    votes = [(dict(zip(rules, vote, strict=True)), n) for vote, n in patterns]
    model = quality_rules.estimate(votes, rules)
    odds = [np.log(model.prior / (1 - model.prior)) + sum(model.log_odds[r][v] for r, v in vote.items()) for vote, _ in votes]
    assert [value > 0 for value in odds] == [True, True, False, False]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 160)}


def test_encoding_by_word_equals_encoding_whole_texts():
    encode = encoder(default_vocabulary())
    # Made-up texts with the white space that decides where a tokenizer splits.
    texts = ["", None, "\n", "a", " a", "a ", "a  b", "a\n\nb", "x\n", "\nx", "\ta b", "é ñ\nü", "don't stop\nI'll go", "a b a\nb a"]
    whole = [np.array(encode.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(encode.encode(texts)) == whole
    assert list(encode.encode([])) == []


@pytest.mark.parametrize(("step", "megabytes"), [("shingles", 60), ("passages", 60), ("packing", 25)])
def test_a_worker_needs_little_memory_for_a_large_batch(step, megabytes):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(5000)]  # made-up words
    texts = [" ".join(rng.choice(words, 400)) for _ in range(2500)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    frame = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda run, _: run))
    run = {
        "shingles": lambda: ngram_join.deal_columns(64),
        "passages": lambda: ngram_join.deal_columns(64, suffix_dedup.key_sets),
        "packing": lambda: packing.token_pieces(frame, default_vocabulary()),
    }[step]()
    del texts
    for _ in run(iter([batch.slice(0, 1)])):  # what is loaded once doesn't count
        pass
    tracemalloc.start()
    try:
        for _ in run(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < megabytes * 1e6
    finally:
        tracemalloc.stop()
