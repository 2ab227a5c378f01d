"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from chanlake.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, ratio):
    near = {w: sorted((x for x in counts if one_apart(w, x)), key=lambda x: (-counts[x], x))
            for w in counts}
    form = {w: x[0] if x and counts[x[0]] >= ratio * counts[w] else None for w, x in near.items()}
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out)


@pytest.mark.parametrize("alphabet", ["ab", "abcß\U0001F600é"])
def test_matches_a_comparison_of_all_pairs(spark, alphabet):
    chance = random.Random(8)
    counts = {"".join(chance.choices(alphabet, k=chance.randrange(1, 9))): 3 ** chance.randrange(9)
              for _ in range(300)}
    counts |= {"a" * 5000: 1, "a" * 5001: 30, "a" * 5000 + "b": 400}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    found = spelling.variants(words.repartition(3), ratio=3)
    assert sorted(map(tuple, found.collect())) == plain(counts, 3)


def test_words_of_whole_texts(make_docs):
    docs = make_docs([(1, "Straßen straßen, STRASSEN \u00c4hnlich"), (2, "\u00c4hnlich x1\u00e4hnlich"),
                      (3, None), (4, ""), (5, "short words only")])
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {"straßen": 2, "strassen": 1, "\u00c4hnlich": 2, "\u00e4hnlich": 1}


def test_misspelt_words_lead_to_the_frequent_one(make_docs):
    text = " ".join(["language"] * 40 + ["langage"] * 2 + ["different"] * 2)
    found = {r["word"]: r for r in spelling.spelling_variants(make_docs([(1, text)])).collect()}
    assert found["langage"]["form"] == "language" and found["different"]["form"] is None
    assert {w: r["root"] for w, r in found.items()} == {
        "language": "language", "langage": "language", "different": "different"}


def test_empty_table(make_docs):
    assert spelling.spelling_variants(make_docs([])).count() == 0
