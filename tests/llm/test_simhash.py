"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from chanlake.llm import gray_index, simhash
from chanlake.llm.components import components


def plain_fingerprint(text, words=3):
    tokens = [t for t in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
              .translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if t]
    runs = [tokens[i:i + words] for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), 42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(codes, max_bits):
    root = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def close_codes(seed, n):
    chance = random.Random(seed)
    codes = [chance.getrandbits(64) for _ in range(n // 2)]
    while len(codes) < n:
        code = chance.choice(codes)
        for _ in range(chance.randint(0, 5)):
            code ^= 1 << chance.randrange(64)
        codes.append(code)
    return codes


def test_fingerprints_match_their_definition():
    chance = random.Random(1)
    texts = ["", " \t", "One", "one TWO", "Ünï CÖDE wörds here Ok", "a b c " * 900] + [
        " ".join(chance.choices("abcdefg", k=n)) for n in (3, 4, 50, 700)]
    for text in texts:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)
    assert simhash.fingerprints([t.encode() for t in texts]).tolist() == [
        plain_fingerprint(t) for t in texts]


def test_index_finds_exactly_the_near_pairs():
    codes = np.unique(np.array(close_codes(2, 300), np.uint64))
    codes = codes[np.argsort(gray_index.gray_rank(codes))]
    found = {(int(i), int(j)) for a, b in gray_index.near_pairs(codes, 3) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
                     if (int(codes[i]) ^ int(codes[j])).bit_count() <= 3}


def groups_of(spark, codes):
    df = spark.createDataFrame([(simhash._signed(c),) for c in set(codes)], "code long")
    roots = {r["node"] % 2**64: r["root"] % 2**64 for r in
             components(simhash.near_codes(df)).collect()}
    return {c: roots.get(c, c) for c in codes}


def same_partition(a, b):
    return len({(a[c], b[c]) for c in a}) == len(set(a.values())) == len(set(b.values()))


def test_groups_match_brute_force_also_when_buckets_are_split(spark, monkeypatch):
    codes = close_codes(4, 240)
    want = plain_roots(codes, 3)
    assert same_partition(groups_of(spark, codes), want)
    monkeypatch.setattr(simhash, "BUCKET_CODES", 12)
    assert same_partition(groups_of(spark, codes), want)


def test_one_row_of_each_group_stays(make_docs):
    base = " ".join("w%d" % i for i in range(400))
    rows = [(7, base), (3, base + " more"), (3, base), (None, base), (5, "other words entirely"),
            (6, None), (8, "")]
    docs = make_docs(rows, "doc_id long, text string, row int, code string")
    kept = simhash.drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 6]
    assert simhash.drop_near_copies(make_docs([])).count() == 0


def test_texts_are_not_moved_to_drop_few_near_copies(make_docs, capsys):
    base = " ".join("w%d" % i for i in range(400))
    simhash.drop_near_copies(make_docs([(1, base), (2, base + " more"), (3, "other")])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
