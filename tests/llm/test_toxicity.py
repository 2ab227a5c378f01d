"""The classifier on made-up insults: held-out accuracy and fairness to mentions."""

from __future__ import annotations

import random

from chanlake.llm import toxicity


def sentences(seed, n):
    """Texts of neutral words; toxic ones hold an invented insult and often name a group."""
    chance = random.Random(seed)
    for i in range(n):
        words = chance.choices([f"word{k}" for k in range(300)], k=chance.randint(5, 60))
        toxic = i % 5 == 0
        if toxic:
            words.insert(0, chance.choice(["blorkhead", "blorkish", "snarfy"]))
        if chance.random() < (0.7 if toxic else 0.05):
            words.append("muslim")
        chance.shuffle(words)
        yield i, " ".join(words), toxic


def test_held_out_accuracy_and_neutral_mentions(spark, make_docs):
    train, test = list(sentences(1, 900)), list(sentences(2, 400))
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in train] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    weights = toxicity.fit(make_docs([r[:2] for r in train]), labels)
    rows = toxicity.scored(make_docs([r[:2] for r in test]), weights).collect()
    truth = {i: t for i, _, t in test}
    right = sum((r["score"] >= toxicity.TOXIC_SCORE) == truth[r["doc"]["doc_id"]] for r in rows)
    assert right >= 0.98 * len(test)
    score = lambda t: toxicity.scored(make_docs([(1, t)]), weights).first()["score"]
    assert abs(score("word1 muslim word2") - score("word1 christian word2")) < 0.05
    assert score("word1 muslim word2") < 0.3


def test_the_swap_penalty_is_what_removes_the_bias():
    texts = list(sentences(3, 900))
    own = [toxicity.features(set(t.split())) for _, t, _ in texts]
    pairs = [(toxicity.features(set(t.split())),
              toxicity.features(set(t.replace("muslim", "jewish").split())))
             for _, t, _ in texts if "muslim" in t]
    toxic = toxicity.np.array([t for *_, t in texts])
    named = toxicity.word_features("muslim")
    weight = lambda model: sum(abs(model.get(f, 0)) for f in named)
    fair = toxicity.fit_weights(toxic, own, pairs)
    biased = toxicity.fit_weights(toxic, own, pairs, swap_penalty=0.0)
    assert weight(fair) < 0.2 * weight(biased)


def test_odd_rows_and_no_labels(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = make_docs([(1, None), (1, ""), (None, "x " * 50_000)],
                     "doc_id long, text string, score int, doc string")
    weights = toxicity.fit(docs, none)
    kept = toxicity.drop_toxic(docs, weights)
    assert kept.schema == docs.schema and kept.count() == 3
    assert toxicity.drop_toxic(make_docs([]), weights).count() == 0
