"""Hashes of many slices against the library's hash of each."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from chanlake.llm.short_hashes import xxh64_slices


def test_slices_of_every_length_have_the_hash_of_their_bytes():
    data = random.Random(1).randbytes(300)
    places = [(at, at + n) for n in range(80) for at in (0, 1, 7, len(data) - n)]
    start, end = (np.array(side) for side in zip(*places))
    for seed in (0, 42):
        assert xxh64_slices(data, start, end, seed).tolist() == [
            xxhash.xxh64_intdigest(data[a:b], seed) for a, b in places]
