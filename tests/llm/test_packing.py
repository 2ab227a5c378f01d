"""Packed pieces put back together, and their ids against the tokenizer's own."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chanlake.llm import packing
from chanlake.llm.tokens import encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  two  gaps ", "a\n\n b", "a \n b", "tab\t end ", "it's <|endoftext|> here",
       "éa ½ ² Ⅷ x", "日本語 テスト", "  b", "a\x1c b", "don't stop 123 ,,, !", "a   b", None]


def test_ids_equal_the_tokenizers():
    own, encode = Tokenizer.from_file(FILE), encoder(FILE)
    chance = random.Random(5)
    texts = [t or "" for t in ODD] + ["".join(chance.choices("ab 's,.\n\t1é½", k=40))
                                      for _ in range(500)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == own.encode(
            text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size,windows", [(64, 3), (64, 50), (2048, 4)])
def test_pieces_rebuild_every_document_and_fill_sequences(make_docs, size, windows):
    chance = random.Random(size + windows)
    texts = ODD + ["word%d " % i * chance.randint(1, 90) for i in range(150)] + ["long " * 9000]
    docs = make_docs(list(enumerate(texts))).repartition(4)
    rows = packing.pack(docs, FILE, size=size, open_windows=windows).collect()
    own = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    assert len(by_doc) == len(texts)
    for key, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == own.encode(texts[key] or "", add_special_tokens=False).ids + [1]
        starts = np.cumsum([0] + [len(r["ids"]) // 4 for r in pieces])
        assert [r["start"] for r in pieces] == starts[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size


def test_empty_table_and_repeated_ids(make_docs):
    assert packing.pack(make_docs([]), FILE).count() == 0
    assert packing.pack(make_docs([(1, "a"), (1, "a"), (None, "b")]), FILE).count() == 3
