"""Language identification on small invented languages."""

from __future__ import annotations

import random

from chanlake.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "ber"],
             "cc": ["ção", "nh", "ões", "que"]}


def texts(seed, n):
    chance = random.Random(seed)
    for i in range(n):
        lang = chance.choice(list(SYLLABLES))
        words = ["".join(chance.choices(SYLLABLES[lang], k=3)) for _ in range(chance.randint(2, 30))]
        yield i, " ".join(words), lang


def test_held_out_accuracy(make_docs):
    model = language_id.fit(make_docs(texts(1, 300)))
    test = list(texts(2, 200))
    found = language_id.identified(make_docs([t[:2] for t in test]), model).collect()
    right = sum(r["lang_pred"] == test[r["doc"]["doc_id"]][2] for r in found)
    assert right >= 0.98 * len(test)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts(make_docs):
    rows = [*texts(1, 60), (100, None, "aa"), (101, "text", None)]
    model = language_id.fit(make_docs(rows))
    docs = make_docs([(1, None), (2, ""), (2, "12 + !?"), (None, "É"), (5, "SCHUNG " * 300_000)],
                     "doc_id long, text string, score int, lang_pred int")
    found = {(r["doc"]["doc_id"], r["doc"]["text"] and r["doc"]["text"][:3]): r["lang_pred"]
             for r in language_id.identified(docs, model).collect()}
    assert [found[k] for k in ((1, None), (2, ""), (2, "12 "))] == ["und"] * 3
    assert found[(5, "SCH")] == "bb" and found[(None, "É")] in SYLLABLES


def test_nothing_to_learn_from(make_docs):
    model = language_id.fit(make_docs([]))
    assert language_id.identified(make_docs([(1, "word")]), model).first()["lang_pred"] == "und"
    assert language_id.identified(make_docs([]), model).count() == 0
