"""A hierarchical index over fingerprints in Gray order, for Hamming-distance search.

Sorted by Gray rank, neighbouring fingerprints share most of their bits. A node of the
tree covers a run of fingerprints and stores the bits that all of them share, less those
its parent already stores. Going down the tree adds up the differences between a query
and these shared bits; once they exceed the limit, the node's whole run is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 8
# Pairs of query and node held at once.
FRONTIER = 1 << 20


class Level(NamedTuple):
    """Nodes of one level: the shared bits that are new here, their mask, the last leaf."""

    bits: np.ndarray
    mask: np.ndarray
    last: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build(codes: np.ndarray) -> list[Level]:
    """Levels from the leaves up to at most ``FANOUT`` nodes; ``codes`` in Gray order."""
    every, some = codes, codes
    last = np.arange(len(codes))
    shared = [(codes, np.full(len(codes), ~np.uint64(0)), last)]
    while len(every) > FANOUT:
        starts = np.arange(0, len(every), FANOUT)
        every = np.bitwise_and.reduceat(every, starts)
        some = np.bitwise_or.reduceat(some, starts)
        last = last[np.minimum(starts + FANOUT, len(last)) - 1]
        mask = ~(every ^ some)
        shared.append((every & mask, mask, last))
    levels = []
    for depth, (bits, mask, last) in enumerate(shared):
        if depth + 1 < len(shared):
            mask = mask & ~np.repeat(shared[depth + 1][1], FANOUT)[:len(mask)]
        levels.append(Level(bits, mask, last))
    return levels


def near_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of codes that differ in at most ``max_bits`` bits."""
    levels = build(codes)
    block = max(1, FRONTIER // max(1, len(codes)))
    for start in range(0, len(codes), block):
        queries = np.arange(start, min(len(codes), start + block))
        top = len(levels[-1].bits)
        query, node = np.repeat(queries, top), np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            differences = differences + np.bitwise_count(
                (codes[query] ^ level.bits[node]) & level.mask[node])
            near = (differences <= max_bits) & (level.last[node] > query)
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                query, differences = np.repeat(query, FANOUT), np.repeat(differences, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(levels[depth - 1].bits)
                query, node, differences = query[there], node[there], differences[there]
        yield query, node


def link_forest(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the first index of the group that near pairs connect it to.

    Only this forest leaves the index, never the pairs, so a dense group of n codes
    gives n - 1 links.
    """
    label = np.arange(len(codes))
    for a, b in near_pairs(codes, max_bits):
        while True:
            roots_a, roots_b = label[a], label[b]
            apart = roots_a != roots_b
            if not apart.any():
                break
            a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
            np.minimum.at(label, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
            while (up := label[label]).tobytes() != label.tobytes():
                label = up
    return label
