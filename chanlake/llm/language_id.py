"""Language identification by multinomial naive Bayes over hashed character trigrams.

Texts are lower-cased and everything but letters becomes a gap, so trigrams cover words
and their edges. Counts from a sample of labelled documents give one log-probability per
trigram bucket and language; a text's score for a language is the sum over its trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.sampling import bounded_sample
from chanlake.llm.stored import map_rows
from chanlake.sources.tables import read_table

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Labelled documents the model is fitted on, and the tasks that count their trigrams.
TRAINING_DOCS = 20_000
COUNTING_TASKS = 8
CHARS_AT_ONCE = 1 << 20
SMOOTHING = 0.1
UNKNOWN = "und"


class Model(NamedTuple):
    """Languages, their log priors, and log-probabilities by language and bucket."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at each place of the joined texts, where each text starts, and
    whether it has a letter. Trigrams of gaps alone get the bucket after the last."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) for t in lowered[:-1]])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0)
    following = np.append(codes[1:], [0, 0]).astype(np.uint32)
    mixed = (codes * np.uint32(0x9E3779B1) + following[:-1]) * np.uint32(0x85EBCA77) \
        + following[1:]
    buckets = ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    buckets[(codes == 0) & (following[:-1] == 0)] = BUCKETS
    return buckets, starts, np.logical_or.reduceat(letter, starts)


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in lists of about ``CHARS_AT_ONCE`` characters; a longer text stands alone."""
    chunk, chars = [], 0
    for value in pc.fill_null(texts, ""):
        chunk.append(value.as_py())
        chars += len(chunk[-1])
        if chars >= CHARS_AT_ONCE:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in set(languages):
            own = batch.column("text").filter(pa.array(languages == language))
            total = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            docs[language] = docs.get(language, 0) + len(own)
            for chunk in _chunks(own):
                total += np.bincount(trigrams(chunk)[0], minlength=BUCKETS + 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(list(docs.values()), pa.int64()),
         pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        ["lang", "docs", "counts"])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        training_docs: int = TRAINING_DOCS) -> Model:
    """Fit on about ``training_docs`` rows of ``labelled`` that have a text and a language.

    Without such a row the model knows no language.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    parts = bounded_sample(known, key, training_docs).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")).repartition(
        COUNTING_TASKS).mapInArrow(_count, "lang string, docs long, counts binary").collect()
    languages = sorted({p["lang"] for p in parts})
    counts = np.zeros((len(languages), BUCKETS + 1))
    docs = np.zeros(len(languages))
    for part in parts:
        row = languages.index(part["lang"])
        counts[row] += np.frombuffer(part["counts"], np.int64)
        docs[row] += part["docs"]
    smooth = counts[:, :BUCKETS] + SMOOTHING
    weights = np.zeros((len(languages), BUCKETS + 1), np.float32)
    weights[:, :BUCKETS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return Model(languages, np.log(docs / max(1.0, docs.sum())), weights)


def _predict(broadcast, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for batch in batches:
            doc = batch.column(0)
            found, scores = [], []
            for chunk in _chunks(doc.field(text)):
                buckets, starts, written = trigrams(chunk)
                if not model.languages:
                    written[:] = False
                    sums = np.zeros((1, len(chunk)))
                else:
                    sums = np.stack([np.add.reduceat(w[buckets], starts, dtype=np.float64) + p
                                     for w, p in zip(model.weights, model.priors)])
                best = sums.argmax(axis=0)
                sure = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
                found += [model.languages[b] if w else UNKNOWN for b, w in zip(best, written)]
                scores += np.where(written, sure, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                ["doc", "lang_pred", "score"])
    return run


def identified(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Each whole row of ``docs`` in the struct ``doc``, its ``lang_pred`` and ``score``.

    The score is the language's share of the posterior. A null text, or one without a
    letter, is ``und`` with score 0.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs, _predict(broadcast, text), "lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """Rows kept from learning, by a checksum of their id; a null id is none of them."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, and whether learning left the document out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "lang_pred", "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
