"""Repeated substrings of a minimum length by backward extension on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``symbols`` (0 to 511) in the order of the next ``depth`` symbols or more; the text ends in zeros."""
    n, known = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(known, np.int64)]).astype(np.int64)
    key = padded[:n].copy()
    for k in range(1, known):
        key = (key << 9) | padded[k : n + k]
    while True:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if known >= depth or rank[order[-1]] == n - 1:
            return order
        later = np.zeros(n, np.int64)
        later[: n - known] = rank[known:] + 1
        key, known = rank * (n + 1) + later, 2 * known


def common_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): suffixes in sorted order, numbered alike where they share their first ``length`` symbols.

    Common prefixes are found by increasing value.  All intervals of suffixes
    that begin with the same string of k symbols are extended to the left by
    every symbol that precedes them; where a new interval ends at a border not
    seen before, the suffixes on its two sides share exactly k symbols.  The
    search stops at ``length``: borders still unseen lie within a group.
    """
    n = len(symbols)
    order = suffix_order(symbols, length)
    before = symbols[order - 1]  # the transform; position 0 is preceded by the closing zero
    step = np.empty(n, np.int64)
    step[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(n)
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        ends = np.cumsum(sizes)
        inside = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        owner = np.repeat(np.arange(len(low)), sizes)
        to = step[inside]
        if 8 * len(to) > n:
            held = np.full(n, -1, np.int64)
            held[to] = owner * 512 + before[inside]
            to = np.flatnonzero(held >= 0)
            held = held[to]
        else:
            by = np.argsort(to)
            to, held = to[by], owner[by] * 512 + before[inside[by]]
        new = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1], [True]]))
        low, high = to[new[:-1]], to[new[1:] - 1] + 1
        unseen = ~border[high]
        low, high = low[unseen], high[unseen]
        border[high] = True
    return order, np.cumsum(border[:n]) - 1


def repeated_earlier(segments: list[bytes], documents: np.ndarray, starts: np.ndarray, length: int) -> tuple:
    """Windows of ``length`` bytes that also start earlier: (segment, offset) of each, in order.

    A segment lies in ``documents[k]`` at byte ``starts[k]``; earlier means in a
    smaller document, or at a smaller place in the same one.
    """
    sizes = np.array([len(segment) for segment in segments])
    text = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1)
    text[ends - 1] = 0
    order, group = common_prefix_groups(text, length)
    segment = np.repeat(np.arange(len(segments)), sizes + 1)
    offset = np.arange(len(text)) - np.repeat(ends - sizes - 1, sizes + 1)
    whole = (offset + length <= sizes[segment])[order]
    order, group = order[whole], group[whole]
    _, document = np.unique(documents, return_inverse=True)
    place = (document[segment[order]].astype(np.int64) << 40) + starts[segment[order]] + offset[order]
    new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[: len(group)])
    if not len(new):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.repeat(np.minimum.reduceat(place, new), np.diff(np.append(new, len(group))))
    found = np.sort(order[place > first])
    return segment[found], offset[found]
