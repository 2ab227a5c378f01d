"""Repeated strings against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from chanlake.llm import suffix_dedup as sd
from chanlake.llm.suffix_sort import common_prefixes, suffix_order

CHANCE = random.Random(5)


def letters(n, alphabet="abcdefghij äß"):
    return "".join(CHANCE.choices(alphabet, k=n))


def plain(rows, window):
    """doc_id, removed runs and remaining bytes, by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (key, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        runs = [r for r in bytes(gone).split(b"\0") if r]
        out.append((key, len(runs), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def found(docs, **options):
    return sorted(((r["doc"]["doc_id"], len(r["removed"]), bytes(r["kept"]))
                   for r in sd.without_repeats(docs, **options).collect()), key=str)


def odd_rows():
    shared, line = letters(500), letters(230)
    rows = [(i, letters(CHANCE.randrange(400)) + shared[:CHANCE.randrange(150, 500)]
             + letters(CHANCE.randrange(100))) for i in range(25)]
    rows += [(30 + i, letters(90) + line + letters(90) + line) for i in range(6)]
    rows += [(40, None), (41, ""), (42, "short"), (42, "short"), (43, "x" * 3000),
             (44, "x" * 201), (45, "y" * 200), (46, "ab" * 900), (None, shared), (47, letters(200))]
    return rows + [(50 + i, rows[3][1]) for i in range(4)] + [(60, rows[-1][1])]


def test_matches_a_count_of_all_windows(make_docs):
    rows = odd_rows()
    assert found(make_docs(rows).repartition(4)) == plain(rows, 200)


def test_small_blocks_and_crowded_grams_find_the_same(make_docs, monkeypatch):
    monkeypatch.setattr(sd, "GRAM_LIMIT", 2000)
    monkeypatch.setattr(sd, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(sd, "PIECE_WINDOWS", 50)
    rows = odd_rows()
    assert found(make_docs(rows).repartition(4)) == plain(rows, 200)


def test_table_columns(make_docs, spark, scratch):
    rows = [(1, letters(100) + "z" * 250), (2, None), (3, letters(300))]
    make_docs(rows).write.parquet(f"{scratch}/documents.parquet")
    table = sd.without_repeats_table(spark, scratch)
    assert dict(table.dtypes) == {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint",
                                  "n_spans": "bigint", "kept_sha256": "string"}
    sizes = {key: len((text or "").encode()) for key, text in rows}
    assert sorted(map(tuple, table.collect())) == [
        (key, sizes[key], sizes[key] - len(kept), runs, hashlib.sha256(kept).hexdigest())
        for key, runs, kept in plain(rows, 200)]


def test_columns_may_have_any_name(make_docs):
    docs = make_docs([(1, "a", "b", "c")], "doc_id long, text string, kept string, places string")
    row = sd.without_repeats(docs).first()
    assert (row["doc"]["kept"], row["kept"], row["removed"]) == ("b", b"a", [])


def test_empty_table(make_docs):
    assert sd.without_repeats(make_docs([])).count() == 0


@pytest.mark.parametrize("alphabet", ["a", "ab", "abc\x00\x7f", "äöü"])
def test_suffix_order_matches_plain_sorting(alphabet):
    for n in (0, 1, 2, 60, 400):
        text = letters(n, alphabet).encode()
        order = suffix_order(text, len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        if n:
            for a, b, shared in zip(order, order[1:], common_prefixes(text, order, 24)):
                one, two = text[a:a + 24], text[b:b + 24]
                assert shared == next((i for i, (x, y) in enumerate(zip(one, two)) if x != y),
                                      min(len(one), len(two)))
