"""Exact deduplication against a plain grouping of the same rows."""

from __future__ import annotations

import hashlib
import random
import re

from chanlake.llm import exact_dedup as ed

ODD = [(1, "a b"), (2, "ab"), (3, "a\tb\n"), (4, None), (5, ""), (6, " \x0b\x0c\r"), (7, "ab "),
       (2, "ab"), (None, "a  b "), (None, None), (9, "long " * 30_000), (8, "long" * 30_000)]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((key, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(key, keep, len(members), hashlib.sha256(content.encode()).hexdigest())
                for key, _ in members]
    return sorted(out, key=str)


def tagged(docs, **options):
    rows, groups = ed.group_copies(docs, **options)
    return rows.join(groups, "leader").select(
        "doc.doc_id", "keep_key", "group_size", "text_sha256", "row", "keep_row").collect()


def test_groups_match_a_plain_grouping(make_docs):
    chance = random.Random(3)
    rows = ODD + [(i, chance.choice(["x y", "xy ", "hot text", "w%d" % (i % 9)]))
                  for i in range(20, 300)]
    found = tagged(make_docs(rows).repartition(5))
    assert sorted([tuple(r[:4]) for r in found], key=str) == expected(rows)
    kept = [r for r in found if r["row"] == r["keep_row"]]
    assert len(kept) == len({r["text_sha256"] for r in found})


def test_crowded_buckets_are_split_again(make_docs):
    rows = [(i, "text number %d " % (i // 2) * 20) for i in range(600)]
    found = tagged(make_docs(rows).repartition(3), table_bytes=400)
    assert sorted([tuple(r[:4]) for r in found], key=str) == expected(rows)


def test_dropping_copies_keeps_columns_and_one_row_each(make_docs):
    docs = make_docs([(1, "a b", "en"), (1, "a b", "en"), (2, "ab", "de"), (3, "c", None)],
                     "doc_id long, text string, row string, leader int, doc string")
    kept = ed.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_empty_table(make_docs):
    assert ed.drop_copies(make_docs([])).count() == 0


def test_texts_are_not_moved_to_drop_few_copies(make_docs, capsys):
    ed.drop_copies(make_docs([(i, "text %d" % (i % 90)) for i in range(100)])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
