"""Nearest vectors against brute force over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from chanlake.llm import vector_search

INF, NAN = float("inf"), float("nan")


def plain(rows, k):
    usable = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, q in usable:
        if query % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable
                            if i != query and len(v) == len(q))
            out += [(query, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.05, 1.0])
def test_matches_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 60)
    chance = random.Random(6)
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(7)]
    rows = [(i, [c + chance.gauss(0, spread) for c in chance.choice(centres)])
            for i in range(700)]
    rows += [(1000, None), (1005, [1.0, None] * 3), (1010, [NAN] * 6), (1015, [INF] * 6),
             (1020, [1.0, 2.0]), (1021, [3.0, -1.0]), (1025, []), (1030, [1e6] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(df, F.col("vec_id") % 5 == 0, k=4).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4)


def test_empty_table_and_repeated_rows(spark):
    ddl = "vec_id long, embedding array<float>, score string"
    assert vector_search.nearest(spark.createDataFrame([], ddl), F.lit(True)).count() == 0
    rows = spark.createDataFrame([(0, [1.0], "x"), (0, [1.0], "x"), (1, [2.0], "y"),
                                  (None, [2.0], "z")], ddl)
    assert [tuple(r) for r in vector_search.nearest(rows, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 1024 * 2048)]


def test_a_candidate_given_twice_counts_once(spark):
    rows = [(0, [1.0]), *[(1, [3.0])] * 5, (2, [2.0]), (3, [1.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                  F.col("vec_id") == 0, k=2)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [1, 2]
