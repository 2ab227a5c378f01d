"""XXH64 of many short byte strings at once.

Hashing strings one by one takes longer in the calls than in the hash. Here each step of
the hash runs over a block of strings, all of them slices of one buffer.
"""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579,
    2870177450012600261))
# From this length on the hash has four sums, and strings are hashed one by one.
LONG = 32
# Strings hashed together, so that their sums stay in a core's cache.
BLOCK = 1 << 14


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _short(octets: np.ndarray, lanes: np.ndarray, at: np.ndarray, length: np.ndarray,
           seed: int) -> np.ndarray:
    """Hashes of strings under ``LONG`` bytes; ``lanes`` has the 8 bytes from each place on."""
    sums = length.astype(np.uint64) + np.uint64((seed + int(P5)) % (1 << 64))
    for full in range(8, LONG, 8):
        more = length >= full
        mixed = _turned(sums ^ _turned(lanes[at] * P2, 31) * P1, 27) * P1 + P4
        sums, at = np.where(more, mixed, sums), at + 8 * more
    more = length & 4 > 0
    mixed = _turned(sums ^ (lanes[at] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
    sums, at = np.where(more, mixed, sums), at + 4 * more
    for rest in range(3):
        more = length & 3 > rest
        sums = np.where(more, _turned(sums ^ octets[at] * P5, 11) * P1, sums)
        at = at + more
    sums = (sums ^ sums >> np.uint64(33)) * P2
    sums = (sums ^ sums >> np.uint64(29)) * P3
    return sums ^ sums >> np.uint64(32)


def xxh64_slices(data: bytes, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """Unsigned XXH64 of ``data[start:end]`` for each pair of places."""
    padded = np.frombuffer(data + bytes(LONG), np.uint8)
    lanes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = np.empty(len(start), np.uint64)
    for i in range(0, len(start), BLOCK):
        at = start[i:i + BLOCK]
        length = end[i:i + BLOCK] - at
        hashes[i:i + BLOCK] = _short(padded, lanes, at, np.minimum(length, LONG - 1), seed)
    for i in np.flatnonzero(end - start >= LONG):
        hashes[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]], seed)
    return hashes
