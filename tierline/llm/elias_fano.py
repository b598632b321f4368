"""Monotone numbers in two to three bits each, readable at any place."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold ascending non-negative numbers: the low bits as they are, the rest as gaps in a row of bits.

    `rank` counts the set bits before every 64 bits, which is where `get`
    starts to look."""
    values = np.asarray(values, np.uint64)
    room = int(values[-1]) // max(1, len(values)) if len(values) else 0
    width = next(w for w in (0, 8, 16, 32) if w >= room.bit_length() - 4 or w == 32)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").view("<u8")
    rank = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))[:-1]
    low = (values & np.uint64((1 << width) - 1)).astype(f"u{max(1, width // 8)}") if width else np.zeros(0, np.uint8)
    return {"high": high, "rank": rank.astype(np.uint32 if len(values) < 1 << 32 else np.uint64), "low": low}


def get(coded: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The numbers at the places `at`."""
    high, rank, low = coded["high"], coded["rank"], coded["low"]
    word = np.searchsorted(rank, at, "right") - 1
    left = at - rank[word].astype(np.int64)  # set bits to pass inside the word
    bits, place = high[word], np.zeros(len(at), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        under = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
        beyond = left >= under
        left -= np.where(beyond, under, 0)
        place += np.where(beyond, half, 0)
        bits = np.where(beyond, bits >> np.uint64(half), bits)
    upper = word * 64 + place - at
    return upper << 8 * low.itemsize | low[at].astype(np.int64) if len(low) else upper
