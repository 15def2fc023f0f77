"""Aligning tokenizers, against a plain version that walks through the bytes of each text."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from dropcast.llm.token_alignment import align, aligned_documents_table, default_pieces
from dropcast.llm.tokens import default_vocabulary


def made_up_texts() -> list:
    """Null, blank, odd white space, the spelling of special tokens, a character that stands for a space, and long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéßthing", k=rng.randint(1, 9))) for _ in range(80)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    odd = [None, "", " ", "\n", "a  b", "the\n\nend ", "x\ty", "a ▁ b", "<|endoftext|>", "<s> <0x41> </s>", "\U0001f600 中文", "a\0b"]
    return [*odd, text(40), text(40) + "\n" + text(3), text(500), *["same text"] * 2]


def plainly_aligned(texts: list) -> list[tuple]:
    a, b = Tokenizer.from_file(default_vocabulary()), sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}
    token_a = lambda k: bytes(spelled[c] for c in a.id_to_token(k))
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    found = []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(map(token_a, ids_a)) != data or b"".join(map(piece, ids_b)) != data:
            found.append((0, 0, []))
            continue
        groups, own_a, own_b, at_a, at_b, left = [], [], [], 0, 0, list(ids_b)
        for k in ids_a:
            own_a.append(k)
            at_a += len(token_a(k))
            while at_b < at_a:
                own_b.append(left.pop(0))
                at_b += len(piece(own_b[-1]))
            if at_a == at_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
        found.append((len(ids_a), len(ids_b), groups))
    return found


def test_alignment_matches_a_walk_through_the_bytes(spark, tmp_path):
    texts = made_up_texts()
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    plain = plainly_aligned(texts)
    links = Counter((a[-1], b[-1]) for *_, groups in plain for a, b in groups)
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    expected = {}
    for k, (n_a, n_b, groups) in enumerate(plain):
        own = [(links[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        expected[k] = (n_a, n_b, len(own), len(own), sum(n == top for n, top in own), sum(n for n, _ in own), digest)
    got = {row[0]: tuple(row[1:]) for row in aligned_documents_table(spark, str(tmp_path)).collect()}
    assert got == expected
    assert sum(n_a == 0 for n_a, *_ in got.values()) == 3
    in_chunks, pairs = align(spark.read.parquet(f"{tmp_path}/documents.parquet"), default_vocabulary(), default_pieces(), 100)
    assert {(row["a"], row["b"]): row["n"] for row in pairs.collect()} == links
    assert {row["doc_id"]: (row["n_a"], row["count_sum"]) for row in in_chunks.collect()} == {k: (v[0], v[5]) for k, v in expected.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert [frame.count() for frame in align(docs, default_vocabulary(), os.fspath(default_pieces()))] == [0, 0]


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (3, None)], "doc_id long, text string")
    got = sorted((row["doc_id"] or 0, row["n_groups"]) for row in align(docs, default_vocabulary(), default_pieces())[0].collect())
    assert got == [(0, 1), (0, 1), (3, 0)]
