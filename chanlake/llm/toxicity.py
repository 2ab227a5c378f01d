"""A toxicity classifier that does not react to who is mentioned.

A logistic model over words and word beginnings learns from labelled documents. For each
labelled text that names a group of people, a counterfactual is made in which the name is
swapped for others of the same kind; the model is penalised for every change this makes
to its score. Mentions of a group alone so add nothing, even where the labelled toxic
texts mention it more often. An L1 penalty leaves weight only on telling features, which
keeps very long clean texts from adding up to a high score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.sampling import bounded_sample
from chanlake.llm.stored import map_rows
from chanlake.sources.tables import read_table

# Names of groups that take each other's place in a counterfactual, one kind per line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
)
SWAPS = {t: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, t in enumerate(kind)}

WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6)
FEATURES = 1 << 22
# Labelled documents the model is fitted on, chosen by a hash of their id.
TRAINING_DOCS = 8000
# Features kept for fitting: those whose share of toxic and other texts differs most.
SCREENED = 1 << 14
SWAP_PENALTY = 1.0
L1 = 5e-4
STEPS = 300
TOXIC_SCORE = 0.7
# Words that a task remembers while it scores.
SEEN_WORDS = 400_000


@lru_cache(maxsize=200_000)
def start_features(start: str) -> tuple[int, ...]:
    """Hashed features of the beginnings of a word, given as far as the longest of them."""
    return tuple(crc32(f"{start[:n]}-".encode()) % FEATURES for n in PREFIXES if n <= len(start))


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its beginnings."""
    return crc32(word.encode()) % FEATURES, *start_features(word[:PREFIXES[-1]])


def features(words: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((f for w in words for f in word_features(w)), np.int32))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature ids of each text, and of its counterfactual if it names a group."""
    for batch in batches:
        own, swapped = [], []
        for text in pc.fill_null(batch.column("text"), ""):
            words = set(WORD.findall(text.as_py().lower()))
            own.append(features(words).tobytes())
            named = words & SWAPS.keys()
            swapped.append(features((words - named) | {SWAPS[w] for w in named}).tobytes()
                           if named else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(own, pa.binary()), pa.array(swapped, pa.binary())],
            ["toxic", "own", "swapped"])


class Rows:
    """A binary matrix by its set entries, over the screened features."""

    def __init__(self, rows: list[np.ndarray], position: np.ndarray) -> None:
        column = position[np.concatenate(rows)] if rows else np.array([], np.int64)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.row, self.column, self.n = row[column >= 0], column[column >= 0], len(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.n)

    def transposed(self, values: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.column, values[self.row], width)


def fit_weights(toxic: np.ndarray, own: list[np.ndarray], pairs: list[tuple], *,
                swap_penalty: float = SWAP_PENALTY, l1: float = L1) -> dict[int | None, float]:
    """Weight by feature id; None holds the constant. ``pairs``: (own, swapped) features.

    Accelerated proximal gradient descent on the balanced logistic loss, plus
    ``swap_penalty`` times the mean squared score change over counterfactual pairs.
    """
    if not len(toxic) or toxic.all() or not toxic.any():
        return {None: 4.0 if len(toxic) and toxic.all() else -4.0}
    ids = np.concatenate(own)
    in_toxic = np.repeat(toxic, [len(r) for r in own])
    share = np.abs(np.bincount(ids[in_toxic], minlength=FEATURES) / toxic.sum()
                   - np.bincount(ids[~in_toxic], minlength=FEATURES) / (~toxic).sum())
    kept = np.flatnonzero(share >= np.partition(share, -SCREENED)[-SCREENED])
    kept = kept[share[kept] > 0]
    position = np.full(FEATURES, -1)
    position[kept] = np.arange(len(kept))
    x = Rows(own, position)
    before, after = (Rows([p[i] for p in pairs], position) for i in (0, 1))
    each = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights = np.zeros(len(kept) + 1)
    ahead, momentum = weights.copy(), 1.0
    # The largest curvature, by power iteration, bounds the step.
    probe = np.ones(len(kept) + 1)

    def curve(v: np.ndarray) -> np.ndarray:
        return gradient(v, 0.25 * each * (x.times(v[:-1]) + v[-1]))

    def gradient(v: np.ndarray, error: np.ndarray) -> np.ndarray:
        out = np.append(x.transposed(error, len(kept)), error.sum())
        if pairs:
            change = 2 * swap_penalty / len(pairs) * (before.times(v[:-1]) - after.times(v[:-1]))
            out[:-1] += before.transposed(change, len(kept)) - after.transposed(change, len(kept))
        return out

    for _ in range(20):
        probe = curve(probe / np.linalg.norm(probe))
    step = 0.9 / np.linalg.norm(probe)
    for _ in range(STEPS):
        score = 1 / (1 + np.exp(-(x.times(ahead[:-1]) + ahead[-1])))
        moved = ahead - step * gradient(ahead, each * (score - toxic))
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * l1, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    used = np.flatnonzero(weights[:-1])
    return {None: float(weights[-1]), **{int(kept[i]): float(weights[i]) for i in used}}


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
        training_docs: int = TRAINING_DOCS) -> dict[int | None, float]:
    """Fit the model on about ``training_docs`` of the labelled documents.

    ``labels`` has ``key`` and ``toxic``; rows with a null in either are left out. Only
    hashed features of the chosen documents reach the driver.
    """
    known = labels.select(key, F.col("toxic").cast("boolean").alias("toxic")).dropna()
    chosen = bounded_sample(known, key, training_docs)
    examples = docs.select(key, F.col(text).alias("text")).join(
        F.broadcast(chosen), key).select("toxic", "text").mapInArrow(
        _examples, "toxic boolean, own binary, swapped binary").toArrow()
    decode = lambda value: np.frombuffer(value, np.int32)
    own = [decode(v) for v in examples["own"].to_pylist()]
    pairs = [(mine, decode(v)) for mine, v in zip(own, examples["swapped"].to_pylist()) if v]
    return fit_weights(np.array(examples["toxic"].to_pylist(), bool), own, pairs)


def _scores(weights: dict[int | None, float], text: str):
    constant = weights[None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most words have no weight: they are looked up once, then passed over as a set.
        seen: set[str] = set()
        telling: dict[str, list[int]] = {}
        for batch in batches:
            doc = batch.column(0)
            sums = []
            for value in pc.fill_null(doc.field(text), ""):
                words = set(WORD.findall(value.as_py().lower()))
                if len(seen) > SEEN_WORDS:
                    seen.clear()
                    telling.clear()
                for word in words - seen:
                    if weighted := [f for f in word_features(word) if f in weights]:
                        telling[word] = weighted
                seen |= words
                found = {f for w in words if w in telling for f in telling[w]}
                sums.append(constant + sum(weights[f] for f in sorted(found)))
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))
            yield pa.RecordBatch.from_arrays([doc, pa.array(score)], ["doc", "score"])
    return run


def scored(docs: DataFrame, weights: dict[int | None, float], text: str = "text") -> DataFrame:
    """Each whole row of ``docs`` in the struct ``doc``, and its text's ``score`` in 0 to 1.

    Null texts score as empty ones.
    """
    return map_rows(docs, _scores(weights, text), "score double")


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from learning, by a checksum of their id; a null id is none of them."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_tables(spark: SparkSession, tables_dir: str) -> dict[int | None, float]:
    """The model fitted on the labelled documents that are not held out."""
    return fit(read_table(spark, tables_dir, "documents"),
               read_table(spark, tables_dir, "labels").where(~held_out()))


def drop_toxic(docs: DataFrame, weights: dict[int | None, float], text: str = "text") -> DataFrame:
    """``docs`` without rows that score as toxic, all columns unchanged."""
    return scored(docs, weights, text).where(F.col("score") < TOXIC_SCORE).select("doc.*")


def toxicity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, the decision, and whether learning left it out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scored(docs, fit_tables(spark, tables_dir)).select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
