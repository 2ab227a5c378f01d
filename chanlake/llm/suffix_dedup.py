"""Removal of long strings that occur more than once, by suffix arrays.

A string of ``window`` bytes that also starts anywhere else, in the same or another text,
is a repeat; every byte that a repeat covers goes.

One suffix array over a whole corpus fits no task, so the windows are dealt out first: each
goes by the lowest hash among its grams, which equal windows share. Windows next to each
other mostly have the same lowest gram and travel as one piece of text. Pieces whose gram
occurs once cannot hold a repeat and stay behind. Tasks sort the suffixes of the remaining
pieces, a bounded block of whole grams at a time (``suffix_sort``), and find repeats by the
prefixes that neighbours share. Equal pieces are sorted once. A gram with more text than a
block may hold is dealt out again by longer grams; equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.llm.stored import stored, whole_groups
from chanlake.llm.suffix_sort import common_prefixes, suffix_order
from chanlake.sources.tables import read_table

WINDOW_BYTES = 200
GRAM_BYTES = 32
# Least bytes sorted together, and the most that the pieces of one gram may have.
BLOCK_BYTES = 1 << 20
GRAM_LIMIT = 1 << 20
# Windows in one piece: long runs of one gram, as in a text of one letter, are cut.
PIECE_WINDOWS = 1024

ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def gram_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes (at least eight) from each place on."""
    if len(text) < width:
        return np.array([], np.int64)
    hashes, done = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * ODD[0], 8
    hashes ^= hashes >> np.uint64(32)
    while done < width:
        step = min(done, width - done)
        hashes = hashes[:-step] * ODD[1] + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        done += step
    return (hashes * ODD[0]).view(np.int64)


def pieces(hashes: np.ndarray, grams: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``grams`` grams with one lowest hash: that, the first window, the end."""
    if len(hashes) < grams:
        return (np.array([], np.int64),) * 3
    lowest, done = hashes, 1
    while done < grams:
        step = min(done, grams - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    starts = np.append(0, np.flatnonzero(np.diff(lowest)) + 1)
    sizes = np.diff(starts, append=len(lowest))
    if sizes.max() > PIECE_WINDOWS:
        parts = -(-sizes // PIECE_WINDOWS)
        number = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
        starts = np.repeat(starts, parts) + number * PIECE_WINDOWS
    return lowest[starts], starts, np.append(starts[1:], len(lowest))


def _grams(window: int):
    """The grams by which a text's windows are dealt out, and how often all its copies have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, times = [], [], []
            for row, (text, copies) in enumerate(zip(batch.column("text"), batch.column("copies"))):
                hashes = gram_hashes(text.as_py(), GRAM_BYTES)
                own = np.unique(pieces(hashes, window - GRAM_BYTES + 1)[0])
                # No other gram counts, and most have a higher hash than these.
                hashes = np.sort(hashes[hashes <= own.max(initial=-1 << 63)])
                rows.append(np.full(len(own), row))
                grams.append(own)
                times.append(copies.as_py() * (np.searchsorted(hashes, own, "right")
                                               - np.searchsorted(hashes, own)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(np.concatenate(rows))),
                     pa.array(np.concatenate(grams)), pa.array(np.concatenate(times))],
                    ["id", "gram", "times"])
    return run


def _cut(window: int, width: int):
    """Pieces of each text (``text``, from ``start`` on), of the grams in ``wanted`` if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column("id"), batch.column("copies")
            starts = batch.column("start").to_numpy()
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                grams, first, end = pieces(gram_hashes(text, width), window - width + 1)
                if "wanted" in batch.schema.names:
                    there = np.isin(grams, batch.column("wanted")[i].values.to_numpy())
                    grams, first, end = grams[there], first[there], end[there]
                n = len(grams)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i].as_py()] * n, pa.binary()),
                    pa.array((first + starts[i]).astype(np.int32)),
                    pa.array([copies[i].as_py()] * n, pa.int64()), pa.array(grams),
                    pa.array([text[a:b + window - 1] for a, b in zip(first, end)], pa.binary())],
                    ["id", "start", "copies", "gram", "piece"])
    return run


def _repeats(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    """For each piece of a block the windows that are repeats, as places [from, to, from, ...].

    A piece that occurs more than once is a repeat as a whole. It is still sorted with the
    others of its gram, which may have parts of it; without others there is nothing to sort.
    """
    _, gram, size = np.unique(table["gram"].to_numpy(), return_inverse=True, return_counts=True)
    often = table["copies"].to_numpy() > 1
    alone = often & (size[gram] == 1)
    for rows, places in ((np.flatnonzero(alone), _all_windows),
                         (np.flatnonzero(~alone), _repeated_windows)):
        texts = [t.as_py() for t in table["piece"].take(pa.array(rows))]
        if texts:
            found = places(texts, often[rows], window)
            yield pa.RecordBatch.from_arrays(
                [table["piece_id"].take(pa.array(rows)).combine_chunks(), found],
                ["piece_id", "places"])


def _all_windows(texts: list[bytes], often: np.ndarray, window: int) -> pa.ListArray:
    return pa.array([[0, len(t) - window + 1] for t in texts], pa.list_(pa.int32()))


def _repeated_windows(texts: list[bytes], often: np.ndarray, window: int) -> pa.ListArray:
    """By the common prefixes of neighbours in the suffix array of all ``texts``."""
    sizes = np.array([len(t) for t in texts])
    bases = sizes.cumsum() - sizes
    text = b"".join(texts)
    # A window starts everywhere but in the last bytes of a piece.
    steps = np.zeros(len(text) + 1, np.int8)
    steps[bases] += 1
    steps[bases + sizes - window + 1] -= 1
    starts = steps[:-1].cumsum(dtype=np.int8).astype(bool)
    order = suffix_order(text, window)
    order = order[starts[order]]
    same = common_prefixes(text, order, window) >= window
    repeat = np.zeros(len(text) + 2, bool)
    repeat[order[1:][same] + 1] = True
    repeat[order[:-1][same] + 1] = True
    repeat[1:-1] |= np.repeat(often, sizes) & starts
    edges = np.flatnonzero(np.diff(repeat))
    piece = np.repeat(np.searchsorted(bases, edges[::2], "right") - 1, 2)
    offsets = np.append(0, np.bincount(piece, minlength=len(texts)).cumsum())
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                    pa.array((edges - bases[piece]).astype(np.int32)))


def _id_of(text: str | Column) -> Column:
    return F.unhex(F.md5(text))


def _placed(rows: DataFrame, window: int, width: int) -> DataFrame:
    """The pieces of ``rows`` with their places, stored."""
    cut = rows.mapInArrow(_cut(window, width),
                          "id binary, start int, copies long, gram long, piece binary")
    return stored(cut.withColumns({"piece_id": _id_of("piece"), "bytes": F.octet_length("piece")}),
                  "text-pieces")


def _dealt(placed: DataFrame, window: int) -> Iterator[DataFrame]:
    """``placed`` in parts in which the distinct pieces of no gram exceed GRAM_LIMIT.

    Grams that have more are taken again, at a length that halves the windows of a piece.
    At the length of a window, a gram has equal windows only.
    """
    width = GRAM_BYTES
    while True:
        sizes = placed.select("gram", "piece_id", "bytes").distinct().groupBy("gram").agg(
            F.sum("bytes").alias("bytes"))
        crowded = stored(sizes.where(F.col("bytes") > GRAM_LIMIT).select("gram"), "crowded-grams")
        if width == window or crowded.isEmpty():
            yield placed
            return
        yield placed.join(crowded, "gram", "left_anti")
        width = window + 1 - (window + 1 - width) // 2
        placed = _placed(placed.join(crowded, "gram", "left_semi").select(
            "id", "copies", "start", F.col("piece").alias("text")), window, width)


def repeats(texts: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The repeats in ``texts`` (column ``text``, binary or string, no nulls).

    One row for each distinct text that has any: its ``id`` (MD5) and ``places``, byte
    offsets [from, to, from, to, ...] at which repeats start, ends exclusive.
    """
    known = texts.select(_id_of("text").alias("id"), F.col("text").cast("binary").alias("text"))
    # Both uses of the distinct texts read one shuffle, for they have the same filters.
    distinct = known.where((F.octet_length("text") >= window) & F.col("id").isNotNull()).groupBy("id").agg(
        F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    grams = distinct.mapInArrow(_grams(window), "id binary, gram long, times long")
    often = grams.groupBy("gram").agg(F.sum("times").alias("times")).where("times > 1")
    wanted = grams.join(often, "gram", "left_semi").groupBy("id").agg(
        F.collect_list("gram").alias("wanted"))
    placed = _placed(distinct.join(wanted, "id").withColumn("start", F.lit(0)), window, GRAM_BYTES)
    found = None
    for part in _dealt(placed, window):
        once = part.groupBy("gram", "piece_id", "piece").agg(F.sum("copies").alias("copies"))
        sorted_ = once.repartition("gram").sortWithinPartitions("gram").mapInArrow(
            lambda batches: (found for block in whole_groups(batches, ["gram"], BLOCK_BYTES)
                             for found in _repeats(block, window)), "piece_id binary, places array<int>")
        here = part.select("id", "start", "piece_id").join(
            sorted_.where("size(places) > 0"), "piece_id").select(
            "id", F.transform("places", lambda x: x + F.col("start")).alias("places"))
        found = here if found is None else found.unionAll(here)
    return found.groupBy("id").agg(F.flatten(F.collect_list("places")).alias("places"))


def _removed(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                text = text.as_py()
                gone = np.zeros(len(text) + 2, np.int32)
                if places.is_valid:
                    edges = places.values.to_numpy()
                    np.add.at(gone, edges[::2] + 1, 1)
                    np.add.at(gone, edges[1::2] + window, -1)
                edges = np.flatnonzero(np.diff(gone.cumsum() > 0)).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *edges[1::2]],
                                                               [*edges[::2], len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], ["doc", "removed", "kept"])
    return run


def without_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW_BYTES) -> DataFrame:
    """Every row of ``docs``, whole in the struct ``doc``, without its repeats.

    ``removed`` lists the maximal runs of removed bytes (start, end) and ``kept`` has the
    remaining bytes of the text, which may begin or end inside a character. All copies of a
    repeat go, the first one too. Null text counts as empty; rows may repeat, and an empty
    table gives an empty result.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       content.alias("text"))
    found = stored(repeats(rows, window), "repeats")
    joined = rows.withColumn("id", _id_of("text")).join(found, "id", "left")
    return joined.select("doc", "text", "places").mapInArrow(_removed(window), T.StructType(
        [*rows.select("doc").schema.fields, *T.StructType.fromDDL(
            "removed array<struct<start int, end int>>, kept binary").fields]))


def without_repeats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and the digest of what remains.

    Columns: doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = without_repeats(docs)
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return found.select(
        "doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
