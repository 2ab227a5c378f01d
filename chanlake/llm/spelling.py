"""Spelling variants: rare words grouped under the frequent word they differ from by a letter.

Every prefix of a word is a node of a trie over all words, and every suffix one of a trie
over the reversed words. Both are numbered. Leaving out or skipping one letter of a word
then gives a pair of numbers (node before, node after), and words are one letter apart
exactly where such pairs are equal: no texts are compared. Few words share a pair, for they
differ in the one letter between its nodes, so groups stay as small as the alphabet.

Tries are numbered from sorted words, in parallel: a node is known by where the first word
that has it lies. Tasks number their own words; nodes that reach over the border between
two tasks are then given the number they have in the earlier one.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.llm.stored import stored, whole_groups

# Letters of a word, A-Z being lowered first: a-z and the letters of Latin-1 (with the
# multiplication and division signs between them).
LETTERS = "a-zÀ-ÿ"
WORD_LETTERS = 7
# A word's form is at least so many times as frequent.
RATIO = 10
# Different words that a task counts before it sends them on.
COUNTED_WORDS = 1 << 17
# Bytes of pairs that a task compares at once, at least.
BLOCK_BYTES = 4 << 20
NO_ROW = np.iinfo(np.int64).max


def _count(letters: int):
    pattern = re.compile(f"[{LETTERS}]{{{letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for text in chain.from_iterable(batch.column("text") for batch in batches):
            found.update(pattern.findall(text.as_py().encode().lower().decode()))
            if len(found) >= COUNTED_WORDS:
                yield _counts(found)
                found.clear()
        yield _counts(found)
    return run


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text: str = "text", letters: int = WORD_LETTERS) -> DataFrame:
    """``word`` and its number ``n`` over whole texts; words are maximal runs of letters.

    A-Z is lowered, other letters stay. Shorter words and null texts do not count.
    """
    texts = docs.select(F.col(f"`{text}`").alias("text")).where("text is not null")
    return texts.mapInArrow(_count(letters), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the trie nodes on the path of each word ``spelled``; words come sorted.

    A node's number is the place of the first word that has it, plus the node's depth.
    """
    at, before, nodes = TaskContext.get().partitionId() << 40, "", np.array([], np.int64)
    for batch in batches:
        paths = []
        for word in batch.column("spelled").to_pylist():
            own = np.arange(at, at + len(word) + 1)
            shared = len(os.path.commonprefix((before, word))) + 1
            own[:min(shared, len(nodes))] = nodes[:shared]
            at, before, nodes = at + len(own), word, own
            paths.append(own)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(paths, pa.list_(pa.int64()))], [*batch.schema.names, "nodes"])


def _numbered(words: DataFrame, spelled: str, name: str) -> tuple[DataFrame, dict[int, int]]:
    """``words`` with the trie nodes of column ``spelled`` in ``name``, and the earlier
    numbers of nodes that a later task numbered again.

    The driver gets the first and last word of each task.
    """
    in_order = words.withColumn("spelled", F.col(spelled)).repartitionByRange(
        "spelled").sortWithinPartitions("spelled")
    numbered = stored(in_order.mapInArrow(_number, T.StructType(
        [*in_order.schema.fields, *T.StructType.fromDDL("nodes array<long>").fields])), "trie-nodes")
    word, place = F.struct("spelled", "nodes"), F.element_at("nodes", -1)
    ends = numbered.groupBy(F.shiftright(place, 40).alias("task")).agg(
        F.min_by(word, place), F.max_by(word, place)).orderBy("task").collect()
    same: dict[int, int] = {}
    for (_, _, earlier), (_, later, _) in zip(ends, ends[1:]):
        shared = len(os.path.commonprefix((earlier["spelled"], later["spelled"]))) + 1
        same |= {new: same.get(old, old)
                 for new, old in zip(later["nodes"][:shared], earlier["nodes"])}
    return numbered.withColumnRenamed("nodes", name).drop("spelled"), same


def _renumbered(nodes: np.ndarray, same: dict[int, int]) -> np.ndarray:
    old = np.array(sorted(same), np.int64)
    if len(old):
        at = np.minimum(np.searchsorted(old, nodes), len(old) - 1)
        there = np.flatnonzero(old[at] == nodes)
        nodes = nodes.copy()
        nodes[there] = [same[n] for n in nodes[there].tolist()]
    return nodes


def _node_pairs(same_before: dict[int, int], same_after: dict[int, int]):
    """Pairs (node before, node after) of each word with no letter (``whole``) or one letter
    between. Of equal letters in a row only the first is ``left_out``, for leaving out
    another gives the same word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words, ids = part.column("word").to_pylist(), part.column("id").to_numpy()
                sizes = np.array([len(w) + 1 for w in words])
                ends = sizes.cumsum()
                before = _renumbered(part.column("before").flatten().to_numpy(), same_before)
                # Nodes of the reversed word, from the whole word down to none of it.
                at = np.repeat(ends + ends - sizes - 1, sizes) - np.arange(ends[-1])
                after = _renumbered(part.column("after").flatten().to_numpy(), same_after)[at]
                letters = np.array([*"\n".join(words), "\n"])
                skipped = np.delete(np.arange(ends[-1]), ends - 1)
                first = letters != np.append("\n", letters[:-1])
                first[ends - sizes] = True
                word = np.repeat(np.arange(len(words)), sizes)
                word = np.append(word, word[skipped])
                whole = np.arange(len(word)) < ends[-1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                    np.append(before, before[skipped]), np.append(after, after[skipped + 1]),
                    part.column("n").to_numpy()[word], ids[word], whole,
                    np.append(whole[:ends[-1]], first[skipped]))],
                    ["before", "after", "n", "id", "whole", "left_out"])
    return run


def _neighbours(pairs: pa.Table) -> pa.RecordBatch:
    """For each word of a pair's group the number of its near words there and the first of
    them; the most frequent come first in a group."""
    before, after, n, ids, whole, left_out = (c.to_numpy() for c in pairs.columns)
    starts = np.flatnonzero(np.append(True, (np.diff(before) != 0) | (np.diff(after) != 0)))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(ids)))
    row = np.arange(len(ids))

    def first(there: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(np.where(there, row, NO_ROW), starts)[group]

    def number(there: np.ndarray) -> np.ndarray:
        return np.add.reduceat(there.astype(np.int64), starts)[group]

    # Words with one letter between differ in that letter; the word with none lacks it.
    other = np.where(first(~whole) == row, first(~whole & (first(~whole) != row)), first(~whole))
    lacking = np.where(left_out, first(whole), NO_ROW)
    longer = ~whole & left_out
    best = np.where(whole, first(longer), np.minimum(other, lacking))
    near = np.where(whole, number(longer), number(~whole) - 1 + (lacking < NO_ROW))
    there = np.flatnonzero(near)
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (ids[there], near[there], n[best[there]], ids[best[there]])],
        ["id", "near", "best_n", "best_id"])


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and the last word ``root`` that its forms lead to.

    Every step doubles the way covered. Ways are short, for each form is far more frequent
    than the word before it.
    """
    links = stored(forms.select("id", F.col("form_id").alias("root")), "word-forms")
    while True:
        on = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        further = stored(links.join(on, "root", "left"), "word-forms")
        if further.where("further is not null").isEmpty():
            return links
        links = further.select("id", F.coalesce("further", "root").alias("root"))


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word of ``words`` (distinct ``word``, and ``n``) with its form and root.

    Words are near if exactly one letter is inserted, deleted or replaced; ``n_near`` counts
    them. ``form`` is the near word of largest n (``form_n``), of equal ones the first in
    code-point order, if that is at least ``ratio`` times the word's n, else null. ``root``
    is where forms lead in the end: the word itself if it has none. Null words take no part;
    an empty table gives no rows.
    """
    forward, same_before = _numbered(words.where("word is not null").select("word", "n"), "word", "before")
    # Numbers of whole words are in the order of the words.
    known = forward.withColumn("id", F.element_at("before", -1))
    both, same_after = _numbered(known.withColumn("reversed", F.reverse("word")), "reversed", "after")
    pairs = both.select("word", "n", "id", "before", "after").mapInArrow(
        _node_pairs(same_before, same_after),
        "before long, after long, n long, id long, whole boolean, left_out boolean")
    near = pairs.repartition("before", "after").sortWithinPartitions(
        "before", "after", F.desc("n"), "id").mapInArrow(
        lambda batches: map(_neighbours, whole_groups(batches, ["before", "after"], BLOCK_BYTES)),
        "id long, near long, best_n long, best_id long").groupBy("id").agg(
        F.sum("near").alias("n_near"),
        F.max(F.struct("best_n", (-F.col("best_id")).alias("best_id"))).alias("best"))
    far = F.col("best.best_n") >= ratio * F.col("n")
    found = stored(known.select("id", "word", "n").join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(far, F.col("best.best_n")).alias("form_n"),
        F.when(far, -F.col("best.best_id")).alias("form_id")), "near-words")
    roots = _roots(found.where("form_id is not null"))
    text = known.select("id", "word")
    of_form = text.toDF("form_id", "form")
    of_root = roots.join(text.toDF("root", "root_word"), "root").select("id", "root_word")
    return found.join(of_form, "form_id", "left").join(of_root, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = WORD_LETTERS,
                      least: int = 2, ratio: int = RATIO) -> DataFrame:
    """The ``variants`` among all words of whole texts that occur ``least`` times or more."""
    return variants(count_words(docs, text, letters).where(F.col("n") >= least), ratio)
