"""Hash many stretches of one byte string at once, with NumPy."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

#: The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))
#: Longer stretches are hashed one by one.
_SHORT_XXH64, _SHORT_CRC32 = 32, 40


def lanes(data: bytes) -> np.ndarray:
    """The eight bytes from every position of `data` on, as little-endian numbers; zeros follow the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64_each(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 with seed 0 of every stretch."""
    at, size = lanes(data), ends - starts
    h = size.astype(np.uint64) + _P5
    short = size < _SHORT_XXH64
    for done in range(0, _SHORT_XXH64 - 8, 8):
        own = np.flatnonzero(short & (size >= done + 8))
        h[own] = _turn(h[own] ^ (_turn(at[starts[own] + done] * _P2, 31) * _P1), 27) * _P1 + _P4
    own = np.flatnonzero(short & (size & 4 > 0))
    h[own] = _turn(h[own] ^ ((at[starts[own] + (size[own] & ~7)] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
    for done in range(3):
        own = np.flatnonzero(short & (size & 3 > done))
        h[own] = _turn(h[own] ^ ((at[starts[own] + (size[own] & ~3) + done] & np.uint64(0xFF)) * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    long = np.flatnonzero(~short)
    h[long] = np.fromiter((xxh64_intdigest(data[i:j]) for i, j in zip(starts[long].tolist(), ends[long].tolist())), np.uint64, len(long))
    return h


_CRC_TABLE = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def crc32_each(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every stretch."""
    size = ends - starts
    order = np.argsort(-np.where(size < _SHORT_CRC32, size, 0), kind="stable")
    place, length, values = starts[order], size[order], np.frombuffer(data, np.uint8)
    crc = np.full(len(size), 0xFFFFFFFF, np.uint32)
    counts = len(size) - np.cumsum(np.bincount(np.where(length < _SHORT_CRC32, length, 0), minlength=_SHORT_CRC32))
    for done, n in enumerate(counts.tolist()):  # the first n stretches are longer than `done`
        if n:
            own = crc[:n]
            crc[:n] = _CRC_TABLE[(own ^ values[place[:n] + done]) & 0xFF] ^ (own >> np.uint32(8))
    found = np.empty(len(size), np.int64)
    found[order] = crc ^ np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size >= _SHORT_CRC32).tolist():
        found[i] = crc32(data[starts[i] : ends[i]])
    return found


def same_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the stretches numbered `a` and `b` hold equal bytes."""
    at, size = lanes(data), ends[a] - starts[a]
    same = size == ends[b] - starts[b]
    live, done = np.flatnonzero(same & (a != b)), 0
    while len(live):
        left = size[live] - done
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        # Eight unused bytes cannot be shifted out in one step; stretches without bytes do not differ.
        differ = ((at[starts[a[live]] + done] ^ at[starts[b[live]] + done]) << unused != 0) & (left > 0)
        same[live[differ]] = False
        live, done = live[~differ & (left > 8)], done + 8
    return same
