"""Packing tokenised documents into training sequences of one length.

Each task keeps a fixed number of open windows. A document's full windows leave at once;
its remainder goes to the open window it fills best. When it fits none, the fullest window
is emitted and a new one opened. What is open at the end of the tasks is merged: leftover
windows are dealt into groups of bounded size and packed again, largest first.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.stored import stored
from chanlake.llm.tokens import encoder
from chanlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
OPEN_WINDOWS = 256
MERGED_WINDOWS = 8192
ID_BYTES = 4
ROWS_PER_BATCH = 2000

PIECE_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                ("leftover", pa.bool_())]
PIECE_DDL = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, "
             "offset long, leftover boolean")


class Windows:
    """Open windows of one task, ordered by free room; placed pieces come out per window."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.free: list[tuple[int, int]] = []
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, doc: int | None, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        """Put one piece into its best window; yields the pieces of windows that are done."""
        length = len(ids) // ID_BYTES
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                yield from self.pieces.pop(self.free.pop(0)[1])
            room, window = self.size, self.next_id
            self.next_id += 1
            self.pieces[window] = []
        self.pieces[window].append((doc, start, ids, total, window, self.size - room, False))
        if room > length:
            insort(self.free, (room - length, window))
        else:
            yield from self.pieces.pop(window)

    def leftovers(self) -> Iterator[tuple]:
        for pieces in self.pieces.values():
            yield from ((*piece[:-1], True) for piece in pieces)


def _pack(tokenizer: str, size: int, most: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = encoder(tokenizer)
        end = END_ID.to_bytes(ID_BYTES, "little")
        windows = Windows(size, most, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for row, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // ID_BYTES
                for start in range(0, total, size):
                    cut = ids[start * ID_BYTES:(start + size) * ID_BYTES]
                    yield from windows.place(row, start, cut, total)
        yield from windows.leftovers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pieces(batches)
        while rows := list(islice(found, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, (_, t) in zip(zip(*rows), PIECE_FIELDS)],
                [n for n, _ in PIECE_FIELDS])
    return run


def _merge(size: int):
    def run(windows: pd.DataFrame) -> pd.DataFrame:
        """Whole leftover windows into sequences, largest first, each where it fits best."""
        free: list[tuple[int, int]] = []
        moved = []
        ordered = windows.sort_values(["tokens", "sequence_id"], ascending=[False, True])
        for window, tokens in zip(ordered["sequence_id"], ordered["tokens"]):
            at = bisect_left(free, (tokens, -1))
            room, target = free.pop(at) if at < len(free) else (size, window)
            moved.append((window, target, size - room))
            if room > tokens:
                insort(free, (room - tokens, target))
        return pd.DataFrame(moved, columns=["sequence_id", "target", "shift"])
    return run


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
         size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``size`` tokens.

    Columns: doc_id, start (its document's tokens before it), ids (little-endian uint32),
    doc_tokens, sequence_id and offset (its place in the sequence, without gaps). A
    document is its text's ids and then id 1; only documents longer than a sequence are
    cut. Null and empty texts are that one id. An empty table gives no pieces.
    """
    whole = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(whole.mapInArrow(_pack(tokenizer, size, open_windows),
                                     PIECE_DDL), "pieces")
    leftovers = pieces.where("leftover")
    windows = stored(leftovers.groupBy("sequence_id").agg(
        F.sum(F.octet_length("ids") / ID_BYTES).cast("long").alias("tokens")), "open-windows")
    groups = max(1, windows.count() // MERGED_WINDOWS)
    merged = windows.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(
        _merge(size), "sequence_id long, target long, shift long")
    columns = [c for c, _ in PIECE_FIELDS[:-1]]
    return pieces.where("not leftover").select(columns).unionAll(
        leftovers.join(merged, "sequence_id").withColumn("sequence_id", F.col("target"))
        .withColumn("offset", F.col("offset") + F.col("shift")).select(columns))


def packed_table(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document: where it lies, and a checksum of its ids.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
