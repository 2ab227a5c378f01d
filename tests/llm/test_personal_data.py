"""Identifiers against their plain patterns; revealing terms on small corpora.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from chanlake.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": lambda: True,
                "ip": lambda: all(int(p) < 256 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19
                    and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": lambda: 8 <= len(digits) <= 15}[kind]():
                found.append((kind, *m.span()))
    return found


def test_identifiers_match_the_plain_patterns():
    chance = random.Random(8)
    texts = ["4111 1111 1111 1111, 4111-1111-1111-1112", "a@b@c.de.f x..y@z-1.com_q@r.st",
             "1.2.3.4.5.6.7.8 256.1.1.1 +1 (555) 010-9999.", "é" * 9 + " me@here.org", ""]
    texts += ["".join(chance.choices("a0123456789 .-+@(", k=chance.randint(5, 90)))
              for _ in range(4000)]
    texts += ["".join(chance.choices("ab.@-_", k=30)) for _ in range(2000)]
    assert sum(len(plain(t)) for t in texts) > 500
    for text in texts:
        assert pd.identifiers(text) == plain(text), text


def test_long_words_take_linear_time():
    assert pd.identifiers("a" * 400_000 + " x@y") == []
    assert pd.identifiers("1" * 400_000) == []


def corpus():
    chance = random.Random(4)
    filler = lambda: " ".join(chance.choices([a + b for a in "abcdef" for b in ("alm", "iver", "one")], k=9))
    rows = [(i, f"{filler()} captain Zorro wrote ana@mail.example {filler()}") for i in range(6)]
    rows += [(i, f"captain {filler()} and bob{i}@mail.example {filler()}") for i in range(10, 60)]
    return rows + [(70, None), (71, ""), (None, "captain " * 5000)]


def test_terms_that_reveal_an_identifier_are_masked_with_it(make_docs):
    docs = make_docs(corpus(), "doc_id long, text string, masked int, spans string, row int")
    masked = {r["doc_id"]: r["text"] for r in pd.mask_personal_data(docs).collect()}
    assert pd.mask_personal_data(docs).schema == docs.schema
    assert len(masked) == len(corpus())
    for i in range(6):
        assert "Zorro" not in masked[i] and "[TERM]" in masked[i] and "[EMAIL]" in masked[i]
        assert "captain" in masked[i] and "@" not in masked[i]
    assert all("[TERM]" not in masked[i] and "captain" in masked[i] for i in range(10, 60))
    assert masked[70] is None and masked[71] == "" and masked[None] == "captain " * 5000


def test_copies_are_no_evidence_and_empty_tables_pass(make_docs):
    rows = [(i, "agent Smithson of eve@mail.example") for i in range(40)]
    docs = pd.protect(make_docs(rows + [(i, "nothing here") for i in range(50, 90)]))
    assert {s["kind"] for r in docs.collect() for s in r["spans"]} == {"email"}
    assert pd.protect(make_docs([])).count() == 0


def test_copies_do_not_hide_a_term(make_docs):
    """A name in three texts with an address, one of them copied many times."""
    rows = [(i, f"{w} Smithson of eve@mail.example") for i, w in enumerate(["one", "two", "six"])]
    rows += [(i, rows[0][1]) for i in range(10, 200)]
    rows += [(i, f"nothing here {'abcdefghij'[i % 10] * (3 + i // 10)}") for i in range(200, 500)]
    masked = pd.mask_personal_data(make_docs(rows)).where("doc_id < 200").collect()
    assert len(masked) == 193 and all("Smithson" not in r["text"] for r in masked)


def test_a_term_far_from_the_identifier_is_masked(make_docs):
    far = " ".join(["filler"] * 60)
    rows = [(i, f"Smithson {far} {'abcdef'[i] * 4} eve@mail.example") for i in range(6)]
    rows += [(i, f"filler {'abcdefghij'[i % 10] * (5 + i // 10)}") for i in range(100, 300)]
    masked = pd.mask_personal_data(make_docs(rows)).where("doc_id < 100").collect()
    assert all("Smithson" not in r["text"] and "filler" in r["text"] for r in masked)


def test_numbers_of_any_length():
    long = "9" * 5000
    assert pd.identifiers(f"1.1.1.{long} x") == []
    assert pd.identifiers(f"1.1.{'0' * 5000}255.0") == [("ip", 0, 5009)]


def test_table_columns(make_docs, spark, scratch):
    texts = ["write to me@here.example or 10.0.0.1", None, "é +1 555 010 9999", ""]
    make_docs(list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in pd.personal_data_table(spark, scratch).collect()}
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        base = plain(text or "")
        listed = ",".join(":".join(map(str, span)) for span in base)
        assert found[key]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[key][f"n_{kind}"] for kind in PLAIN] == [
            sum(span[0] == kind for span in base) for kind in PLAIN]
