"""Sets of word n-grams of whole texts, as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

N_WORDS = 5
#: Bytes of text hashed at once; a worker keeps two tables of powers of that length.
CHUNK_BYTES = 500_000

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_PLACE = _RANDOM.integers(1, 1 << 63, N_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    steps = np.full((2, n), [[_BASE], [inverse]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def shingle_sets(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, set sizes, hashes) for runs of ``texts``; a set's hashes are sorted.

    Words are runs of anything but ASCII white space; A-Z count as a-z.  A text
    with fewer words than an n-gram is one n-gram; one without words has none.
    """
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1]) + 1
        if size >= CHUNK_BYTES:
            yield first, *_sets(held)
            first, held, size = k + 1, [], 0
    if held:
        yield first, *_sets(held)


def _sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:])
    words = mixed((sums[ends] - sums[starts - 1]) * down[starts])
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, offsets)  # the words of each text
    grams = np.zeros(max(0, len(words) - N_WORDS + 1), np.uint64)
    for k in range(N_WORDS):
        grams += words[k : k + len(grams)] * _PLACE[k]
    grams = mixed(grams)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= N_WORDS:
            own = np.sort(grams[a : b - N_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            terms = np.append(words[a:b], np.uint64(b - a)) * np.append(_PLACE[: b - a], _PLACE[N_WORDS])
            sets.append(mixed(terms.sum(keepdims=True, dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.array([len(s) for s in sets], np.int64), np.concatenate(sets)
