"""SentencePiece encoding by an Aho-Corasick automaton, and decoding.

One pass over a word visits, at every position, all pieces that end there: the automaton's
state gives the longest and its output links the shorter ones. Each relaxes the best score
up to its end, so the pass is at once the Viterbi search for the segmentation with the
highest total score. Characters outside the vocabulary become byte pieces, which makes
every text decode to itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.stored import map_rows, small_batches
from chanlake.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 400_000


class Pieces:
    """Encoder and decoder of one SentencePiece model with byte pieces."""

    def __init__(self, model: str) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for number in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(number)
            if vocabulary.is_byte(number):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = number
                self.bytes_of.append(bytes([value]))
            elif vocabulary.is_control(number) or vocabulary.is_unknown(number):
                self.bytes_of.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), vocabulary.get_score(number), number))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        # No piece has a space after another character, so words can be encoded one by one.
        if any(SPACE in piece.lstrip(SPACE) for piece in self.automaton.keys()):
            raise ValueError("the model has pieces that span words")
        self.words: dict[str, tuple[int, ...]] = {}

    def _known(self, word: str) -> list[int]:
        """Ids of the best segmentation of characters that are all pieces themselves."""
        best = [0.0] + [-np.inf] * len(word)
        last = [(0, 0)] * (len(word) + 1)
        for end, (length, score, number) in self.automaton.iter(word):
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, (length, number)
        ids, at = [], len(word)
        while at:
            length, number = last[at]
            ids.append(number)
            at -= length
        return ids[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        ids: list[int] = []
        known = ""
        for char in word:
            if char in self.automaton:
                known += char
            else:
                ids += self._known(known) + [self.byte_ids[b] for b in char.encode()]
                known = ""
        return (*ids, *self._known(known))

    def encode(self, text: str) -> list[int]:
        """Ids of a text, which is read as if a space stood before it."""
        ids: list[int] = []
        for n, part in enumerate(f" {text}".split(SPACE)):
            if n:  # the text itself has the character that stands for spaces
                ids += [self.byte_ids[b] for b in SPACE.encode()]
            for word in re.findall(r" *[^ ]+| +", part):
                found = self.words.get(word)
                if found is None:
                    found = self._word(word.replace(" ", SPACE))
                    if len(self.words) < CACHED_WORDS:
                        self.words[word] = found
                ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space before it. Ids that begin or end inside a
        character give U+FFFD for its part."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def pieces(model: str) -> Pieces:
    """The encoder of a model file, loaded once per Python worker."""
    return Pieces(model)


def _encode(model: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pieces(model).encode
        for batch in small_batches(batches):
            doc = batch.column(0)
            found = [np.array(encode(t.as_py()), np.int32) for t in pc.fill_null(doc.field(text), "")]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.array([], np.int32)]))
            yield pa.RecordBatch.from_arrays([doc, ids], ["doc", "ids"])
    return run


def _decode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pieces(model).decode
        for batch in small_batches(batches):
            ids = batch.column(0).field("ids")
            texts = [decode(i.values.to_numpy()) if i.is_valid else None for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["doc", "decoded"])
    return run


def encoded(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Each whole row of ``docs`` in the struct ``doc``, and the piece ``ids`` of its text.

    Null texts encode as empty ones. ``model`` is a SentencePiece model file.
    """
    return map_rows(docs, _encode(model, text), "ids array<int>")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """Each whole row of ``rows`` in the struct ``doc``, and the text that its ``ids`` give."""
    return map_rows(rows, _decode(model), "decoded string")


def encoded_table(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its exact text.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decoded(encoded(docs, model), model).select(
        "doc.doc.doc_id", "doc.ids", F.size("doc.ids").alias("n_ids"),
        (F.coalesce("doc.doc.text", F.lit("")) == F.col("decoded")).alias("round_trip"))
