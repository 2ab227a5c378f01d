"""Suffix order of a block of bytes by two-stage sorting, and common prefixes in it."""

from __future__ import annotations

import numpy as np


def rises(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the one after it.

    That is settled by the next byte that differs; the end counts as smaller than any byte.
    """
    ends = np.append(np.flatnonzero(np.diff(data)), len(data) - 1)
    up = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    return np.repeat(up, np.diff(ends, prepend=-1))


def _directly_sorted(text: str, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the first ``depth`` characters from each on."""
    keys = [text[i:i + depth] for i in places.tolist()]
    return places[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """All places of ``text`` in the order of their suffixes' first ``depth`` bytes.

    Only suffixes smaller than their successors are compared with each other. One scan over
    the buckets of first bytes places the rest: a suffix that is larger than its successor
    comes into its bucket in the order in which the scan meets the successors.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.array([], np.int64)
    up = np.flatnonzero(rises(data))
    up = up[np.argsort(data[up], kind="stable")]
    cuts = np.searchsorted(data[up], np.arange(257))
    letters = text.decode("latin-1")  # one character a byte, which compares fastest
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        found = waiting[byte]
        newest = np.concatenate(found) if found else np.array([], np.int64)
        while len(newest):
            # Larger suffixes that start with this byte too, one step further ahead.
            before = newest[newest > 0] - 1
            newest = before[data[before] == byte]
            found.append(newest)
        found.append(_directly_sorted(letters, up[cuts[byte]:cuts[byte + 1]], depth))
        bucket = np.concatenate(found)
        waiting[byte] = []
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(data[before], prepend=0))
        for part in np.split(before, firsts)[1:]:
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix of ``order`` but the first shares with the one
    before it, ``depth`` at most."""
    padded = text + bytes(depth + 8)
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    one, two = order[:-1], order[1:]
    shared = np.zeros(len(two), np.int64)
    open_ = np.arange(len(two))
    for at in range(0, depth, 8):
        differ = words[one[open_] + at] ^ words[two[open_] + at]
        apart = differ != 0
        lowest = differ[apart] & -differ[apart]
        shared[open_[apart]] = at + np.log2(lowest.astype(float)).astype(int) // 8
        open_ = open_[~apart]
    shared[open_] = depth
    return np.minimum(shared, np.minimum(depth, len(text) - np.maximum(one, two)))
