"""Whitened embeddings against a plain computation over all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from chanlake.llm import whitening

DDL = "vec_id long, embedding array<float>, n long, whitened string"


def embeddings(spark, folder, rows):
    spark.createDataFrame([(*r, 0, "x") for r in rows], DDL).repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return folder


def test_table_matches_a_plain_computation(spark, scratch):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0, 1 + j) for j in range(10)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [(200, rows[0][1])]
    odd = [(300, None), (301, [1.0, None] * 5), (302, [math.nan] * 10), (303, [math.inf] * 10)]
    found = whitening.whitened_table(spark, embeddings(spark, scratch, rows + odd)).collect()

    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    apart = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    assert len(found) == 8 * n
    plain = {(r[0], k + 1): (apart[i], expected[i, k]) for i, r in enumerate(rows) for k in range(8)}
    signs = {r["component"]: np.sign(r["whitened"] * plain[r["vec_id"], r["component"]][1])
             for r in found if r["vec_id"] == 1}
    for r in found:
        deviation, value = plain[r["vec_id"], r["component"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert r["whitened"] * signs[r["component"]] == pytest.approx(value, abs=1e-8)
        assert r["explained"] == pytest.approx(
            variances[::-1][r["component"] - 1] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_copies_count_once_on_request(spark):
    rows = [(i, [float(i % 3), float(i % 3 == 0)]) for i in range(30)] + [(99, [2.0, 0.0])] * 50
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    fits = [whitening.whiten(vectors, count_copies=c)[1].collect()[0] for c in (True, False)]
    assert [f["n"] for f in fits] == [80, 3]
    assert fits[1]["sums"] == [3.0, 1.0]


def test_vectors_without_variance_and_of_other_lengths(spark):
    rows = [(i, [5, i, 5]) for i in range(4)] + [(9, [1, 2]), (10, []), (11, None)]
    whitened, fits = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<int>"))
    found = {r["id"]: r["whitened"] for r in whitened.collect()}
    assert set(found) == {0, 1, 2, 3, 9}
    assert found[9] == [0.0, 0.0] and found[0][1:] == [0.0, 0.0]
    assert abs(found[0][0]) == pytest.approx(1.5 / math.sqrt(1.25))
    assert {r["length"]: r["n"] for r in fits.collect()} == {2: 1, 3: 4}


def test_empty_table(spark, scratch):
    assert whitening.whitened_table(spark, embeddings(spark, scratch, [])).count() == 0
