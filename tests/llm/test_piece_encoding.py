"""Piece encoding: exact round trips, and scores against an exhaustive search."""

from __future__ import annotations

import os
import random

import sentencepiece

from chanlake.llm import piece_encoding as pe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "a", "  two  gaps ", "Hello world", "a▁b ▁", "日本語 🙂 \U0010fffe",
         "tab\tnew\nline", "<s> </s> <0x41>", "x" * 3000, None]


def best_score(text, score, cache):
    """Highest total score over all ways to cut ``text`` into pieces."""
    if not text:
        return 0.0
    if text not in cache:
        cache[text] = max((score[text[:n]] + best_score(text[n:], score, cache)
                           for n in range(1, len(text) + 1) if text[:n] in score),
                          default=float("-inf"))
    return cache[text]


def test_segmentation_has_the_highest_score():
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    score = {vocabulary.id_to_piece(i): vocabulary.get_score(i)
             for i in range(259, vocabulary.get_piece_size())}
    chance = random.Random(2)
    for _ in range(200):
        text = "".join(chance.choices("thea in", k=chance.randint(1, 25)))
        ids = pe.pieces(MODEL).encode(text)
        found = sum(vocabulary.get_score(i) for i in ids)
        assert abs(found - best_score("▁" + text.replace(" ", "▁"), score, {})) < 1e-3


def test_round_trip(make_docs):
    docs = make_docs(list(enumerate(TEXTS)), "doc_id long, text string, ids int, decoded int")
    back = pe.decoded(pe.encoded(docs, MODEL), MODEL).select("doc.doc.doc_id", "decoded")
    assert {r[0]: r[1] for r in back.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert pe.encoded(make_docs([]), MODEL).count() == 0


def test_ids_cut_inside_a_character_decode():
    ids = pe.pieces(MODEL).encode("a\U0010fffe")
    assert pe.pieces(MODEL).decode(ids[:-1]) == "a\ufffd"
    assert pe.pieces(MODEL).decode(ids[-1:]) == "\ufffd"
