"""Encoding whole texts to token ids inside Spark tasks.

A byte-level vocabulary never merges across the space in front of a word, so a
text's ids are those of its words, one after the other; nor does a vocabulary of
pieces without spaces inside.  Each Python worker keeps the ids of words it has
met lately, and only new words go through the tokenizer.  Texts with unusual white
space, and vocabularies of another kind, are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
CACHED_WORDS = 200_000
CHUNK_CHARS = 3_000_000
SPACE = "\u2581"  # how a vocabulary of pieces writes a space


def default_vocabulary() -> str:
    """The tokenizer file used where none is given: ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes texts with the tokenizer file ``path`` of the tokenizers library."""

    chunk_chars = CHUNK_CHARS

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            kind = json.load(file)
        split = kind.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not kind.get("normalizer")
        #: Words at the start of a line, and after a space.
        self.first, self.later = _Words(self, "\n"), _Words(self, " ")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; a null text has none."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= self.chunk_chars:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        if not self.by_word:
            yield from map(self._whole, texts)
            return
        lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
        words = pc.split_pattern(lines.flatten(), " ")
        coded = words.flatten().dictionary_encode()
        names, n = coded.dictionary.to_numpy(zero_copy_only=False), len(coded.dictionary)
        # A word has one code where it follows a space, and another, higher by n, where it opens a line.
        codes, opening = coded.indices.to_numpy().astype(np.int64), words.offsets.to_numpy()
        codes[opening[:-1]] += n
        used = np.bincount(codes, minlength=2 * n) > 0
        after_space = names[used[:n]].tolist()
        after_break = names[used[n:]].tolist()
        later, first = self.later.learn(after_space), self.first.learn(after_break)
        found = [*map(later.__getitem__, after_space), *map(first.__getitem__, after_break)]
        sizes, starts, odd = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64), np.zeros(2 * n, bool)
        odd[used] = [ids is None for ids in found]  # words without ids of their own
        sizes[used] = [len(ids or b"") // 4 for ids in found]
        starts[used] = np.cumsum(sizes[used]) - sizes[used]
        # Lay the words' ids end to end, in the order of the texts.
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        ids = np.frombuffer(b"".join([part or b"" for part in found]), "<u4")
        ids = ids[np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(ends[-1])]
        first_words = opening[lines.offsets.to_numpy()]
        whole = np.add.reduceat(odd[codes], first_words[:-1], dtype=np.int64) > 0
        cuts = np.concatenate([[0], ends])[first_words]
        for text, a, b, alone in zip(texts, cuts[:-1].tolist(), cuts[1:].tolist(), whole.tolist(), strict=True):
            if not text:
                yield b""
            else:  # the break before the text's first line isn't part of it
                yield self._whole(text) if alone else ids[a + 1 : b].tobytes()

    def _whole(self, text: str) -> bytes:
        return self.ids(text).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text``, encoded as a whole."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def opening(self, before: str) -> np.ndarray:
        """Per id whether its token begins with the character ``before``, a space or a line break."""
        mark = "\u0120" if before == " " else "\u010a"  # how a byte-level vocabulary writes the two characters
        tokens = self.tokenizer.get_vocab()
        opens = np.zeros(max(tokens.values()) + 1, dtype=bool)
        opens[[i for token, i in tokens.items() if token.startswith(mark)]] = True
        return opens


class PieceEncoder(Encoder):
    """Encodes texts with the vocabulary file ``path`` of the sentencepiece library, which puts a space in front."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        self.cached_words = cached_words
        self.tokenizer = SentencePieceProcessor(model_file=path)
        self.pieces = [self.tokenizer.id_to_piece(k) for k in range(self.tokenizer.get_piece_size())]
        self.by_word = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.pieces)
        self.first, self.later = _Words(self, "\n"), _Words(self, " ")

    def ids(self, text: str) -> np.ndarray:
        ids = self.tokenizer.encode(text[1:] if text[:1] == " " else text)
        return np.array(ids[1:] if text[:1] == "\n" else ids, dtype="<u4")

    def opening(self, before: str) -> np.ndarray:
        return np.array([piece.startswith(SPACE) if before == " " else piece == "<0x0A>" for piece in self.pieces])


class _Words:
    """Ids of the words met so far with the character ``before`` in front of them.

    When the newer half of the store is full, the older half goes; words that
    are still in use have moved over by then.
    """

    def __init__(self, encoder: Encoder, before: str) -> None:
        self.encoder, self.before = encoder, before
        self.new: dict[str, bytes | None] = {}
        self.old: dict[str, bytes | None] = {}
        self.opens = encoder.opening(before)

    def learn(self, words: list[str]) -> dict[str, bytes | None]:
        """Ids of at least ``words``; None where the text around a word must be encoded whole."""
        if len(self.new) > self.encoder.cached_words:
            self.old, self.new = self.new, {}
        unmet = []
        for word in [word for word in words if word not in self.new]:
            if word in self.old:
                self.new[word] = self.old[word]
            else:
                self.new[word] = None
                unmet.append(word)
        plain = [word for word in unmet if word and not word[0].isspace() and not word[-1].isspace()]
        for k in range(0, len(plain), 1000):
            self.new.update(self._encode(plain[k : k + 1000]))
        return self.new

    def _encode(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode ``words`` as one text and cut it where a token opens with the character before a word."""
        ids = self.encoder.ids("".join([self.before + word for word in words]))
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(words):
            return iter(())
        cuts, data = [*(starts * 4).tolist(), 4 * len(ids)], ids.tobytes()
        return ((word, data[a:b]) for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True))


@lru_cache(maxsize=2)
def encoder(path: str, cached_words: int = CACHED_WORDS, chunk_chars: int = CHUNK_CHARS) -> Encoder:
    """This Python worker's encoder for ``path``; it keeps about ``cached_words`` words and encodes ``chunk_chars`` at once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
    made = Encoder(path, cached_words)
    made.chunk_chars = chunk_chars
    return made
