"""A run-length compressed Burrows-Wheeler index and the matching statistics it yields.

The suffixes of a text are sorted, and the characters before them written in
that order. In a repetitive text these characters form few runs. It is enough
to keep, for the row at the start of each run, its text position, the position
in the row above, and the length both agree on: for every other position the
row above and the agreed length follow from the sample to its left, shifted by
the distance (each step right moves both positions on and shortens the match).
"""

from __future__ import annotations

import numpy as np

SEPARATOR = b"\xff"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; compares 8 bytes, then twice as many in each round."""
    size = len(text)
    keys = _words(text)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
    width = 8
    while True:
        tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        beyond = at + width
        keys = rank[at] * (size + 1) + np.where(beyond < size, rank[np.minimum(beyond, size - 1)] + 1, 0)
        by = np.argsort(keys, kind="stable")
        order[tied], keys = at[by], keys[by]
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
        starts[tied] = fresh
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, tied, 0))
        width *= 2


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def _agreed(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the texts from a[i] and from b[i] on have in common."""
    size, length = len(words), np.zeros(len(a), np.int64)
    open_ = np.arange(len(a))
    while len(open_):
        x, y = a[open_] + length[open_], b[open_] + length[open_]
        inside = np.maximum(x, y) < size
        open_, x, y = open_[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        same = sum((differ < np.uint64(1 << shift)).astype(np.int64) for shift in range(0, 64, 8))
        length[open_] += np.minimum(same, size - np.maximum(x, y))
        open_ = open_[same == 8]
    return length


def run_samples(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of the transform, by text position: the first row's position, the position above it (-1: none), the agreed length."""
    order = suffix_array(text)
    before = text[order - 1]
    head = np.concatenate(([True], before[1:] != before[:-1]))
    first = int(np.flatnonzero(order == 0)[0])
    head[first : first + 2] = True  # nothing stands before the whole text
    rows = np.flatnonzero(head)
    at, above = order[rows], np.where(rows > 0, order[rows - 1], -1)
    agreed = np.zeros(len(rows), np.int64)
    agreed[above >= 0] = _agreed(_words(text), at[above >= 0], above[above >= 0])
    by = np.argsort(at)
    return at[by], above[by], agreed[by]


def matching_statistics(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the position of its neighbour in suffix order and the length of their match, from the samples."""
    at, above, agreed = run_samples(text)
    spans, position = np.diff(np.append(at, len(text))), np.arange(len(text))
    return np.repeat(above - at, spans) + position, np.repeat(agreed + at, spans) - position


def repeated_starts(passages: list[bytes], length: int) -> np.ndarray:
    """Positions in the joined passages (one separator after each) whose next `length` bytes also start at a smaller position.

    Equal strings are neighbours in suffix order, so following long matches
    from neighbour to neighbour leads all of them to one position. Strings
    that run over a separator count too; the caller leaves them out."""
    text = np.frombuffer(SEPARATOR.join(passages) + SEPARATOR, np.uint8)
    neighbour, match = matching_statistics(text)
    position = np.arange(len(text))
    group = np.where(match >= length, neighbour, position)
    while not np.array_equal(further := group[group], group):
        group = further
    first = position.copy()
    first[group[::-1]] = position[::-1]  # the smallest is written last
    return np.flatnonzero(first[group] < position)
