"""Exact deduplication of texts by Grace hashing.

Texts are equal when they are identical after removing ASCII white space. The
work is a partitioned hash join of the corpus with itself:

1. While reading, every Arrow batch goes through its own hash table, so a text that
   fills a third of the corpus leaves each batch once, with its best row and a count.
2. The distinct texts of all batches are partitioned by leading hash bits. A bucket
   with more text than one table may hold is partitioned again by further bits.
3. Each bucket goes through one open-addressing table (a Python ``dict``) keyed by
   the complete text, which settles the row to keep and the size of every group.
4. Rows find their group through the row that led their batch's table entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.stored import map_rows, stored
from chanlake.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of text that one bucket's hash table is planned for.
TABLE_BYTES = 32 << 20
BITS_PER_SPLIT = 4

LEADER_FIELDS = [("row", pa.int64()), ("leader", pa.int64()), ("hash", pa.int64()),
                 ("chars", pa.int64()), ("bytes", pa.int64()), ("copies", pa.int64()),
                 ("text_sha256", pa.string())]
LEADER_DDL = ("row long, leader long, hash long, chars long, bytes long, copies long, "
              "text_sha256 string")


def _better(a: tuple, b: tuple) -> bool:
    """Whether row ``a`` is kept over ``b``; both are (chars, key, row), null keys last."""
    rank = lambda r: (-r[0], r[1] is None, r[1] if r[1] is not None else 0, r[2])
    return rank(a) < rank(b)


def _batch_tables(text: str, key: str):
    """Number the rows of each batch and name the best row of each distinct text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc = batch.column(0)
            texts = pc.fill_null(doc.field(text), "")
            chars = pc.utf8_length(texts).to_pylist()
            sizes = pc.binary_length(texts).to_pylist()
            keys = doc.field(key).to_pylist()
            best: dict[bytes, tuple] = {}
            copies: dict[bytes, int] = {}
            contents = []
            for i, raw in enumerate(texts.cast(pa.binary()).to_pylist()):
                content = raw.translate(None, WHITE_SPACE)
                contents.append(content)
                row = (chars[i], keys[i], next_row + i)
                if content not in best or _better(row, best[content]):
                    best[content] = row
                copies[content] = copies.get(content, 0) + 1
            digests = {c: hashlib.sha256(c) for c in best}
            rows = [(next_row + i, best[c][2],
                     int.from_bytes(digests[c].digest()[:8], "big", signed=True),
                     chars[i], sizes[i], copies[c], digests[c].hexdigest())
                    for i, c in enumerate(contents)]
            columns = [pa.array(v, t) for v, (_, t) in
                       zip(zip(*rows), LEADER_FIELDS)] if rows else \
                [pa.array([], t) for _, t in LEADER_FIELDS]
            yield pa.RecordBatch.from_arrays([doc, *columns],
                                             ["doc", *(n for n, _ in LEADER_FIELDS)])
            next_row += batch.num_rows
    return run


def _bucket_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group one bucket's leaders by complete text."""
    groups: dict[bytes, int] = {}
    best: list[tuple] = []
    size: list[int] = []
    leaders: list[tuple[int, int]] = []
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("row", "key", "chars", "copies")]
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for row, key, chars, copies, raw in zip(*columns, texts):
            group = groups.setdefault(raw.translate(None, WHITE_SPACE), len(groups))
            candidate = (chars, key, row)
            if group == len(best):
                best.append(candidate)
                size.append(0)
            elif _better(candidate, best[group]):
                best[group] = candidate
            size[group] += copies
            leaders.append((row, group))
    yield pa.RecordBatch.from_arrays([
        pa.array([row for row, _ in leaders], pa.int64()),
        pa.array([best[g][2] for _, g in leaders], pa.int64()),
        pa.array([best[g][1] for _, g in leaders], pa.int64()),
        pa.array([size[g] for _, g in leaders], pa.int64()),
    ], ["leader", "keep_row", "keep_key", "group_size"])


def _buckets(leaders: DataFrame, table_bytes: int) -> list[DataFrame]:
    """Leaders with a ``bucket``, partitioned again until every bucket fits a table.

    A bucket of a single hash value is not split further: its rows share one text,
    which takes one table entry however many batches it came from.
    """
    spark = leaders.sparkSession
    total = leaders.agg(F.sum("bytes")).first()[0] or 0
    wanted = max(2 * total // table_bytes, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits, done, pending = max(1, wanted.bit_length()), [], leaders
    while True:
        pending = pending.withColumn("bucket", F.shiftrightunsigned("hash", max(0, 64 - bits)))
        crowded = stored(
            pending.groupBy("bucket")
            .agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("lo"), F.max("hash").alias("hi"))
            .where((F.col("bytes") > table_bytes) & (F.col("lo") < F.col("hi"))).select("bucket"),
            "crowded-buckets")
        if crowded.isEmpty():
            return [*done, pending]
        done.append(pending.join(crowded, "bucket", "left_anti"))
        pending = pending.join(crowded, "bucket", "left_semi")
        bits += BITS_PER_SPLIT


def group_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 table_bytes: int = TABLE_BYTES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs``, numbered and stored, and the group of each batch's leaders.

    The first result has each whole input row in the struct ``doc`` (so no column name
    can clash), its ``row`` number, its ``leader`` row and the hash of its text. The
    second has per leader the row and key to keep and the size of the group.

    Of equal texts the longest original stays, then the smallest key, null keys last;
    of fully equal rows exactly one stays. Null text counts as empty, and empty texts
    are equal to each other. An empty table gives empty results.
    """
    rows = stored(map_rows(docs, _batch_tables(text, key), LEADER_DDL), "exact-rows")
    leaders = rows.where("row = leader").select(
        "row", "hash", "chars", "bytes", "copies",
        F.col("doc").getField(key).cast("long").alias("key"),
        F.coalesce(F.col("doc").getField(text), F.lit("")).alias("text"))
    groups = [bucketed.groupBy("bucket").applyInArrow(
        _bucket_table, "leader long, keep_row long, keep_key long, group_size long")
        for bucketed in _buckets(leaders, table_bytes)]
    union = groups[0]
    for more in groups[1:]:
        union = union.unionAll(more)
    return rows, union


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows, groups = group_copies(docs, text, key)
    # Only the ids of the few leaders that go meet the texts, which so need not be moved.
    dropped = stored(groups.where("leader <> keep_row").select(F.col("leader").alias("row")),
                     "exact-copies")
    return rows.where("row = leader").join(dropped, "row", "left_anti").select("doc.*")


def exact_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text: doc_id, keep_id,
    group_size, kept and the SHA-256 of the text without white space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows, groups = group_copies(docs)
    return rows.select("doc.doc_id", "row", "leader", "text_sha256").join(groups, "leader").select(
        "doc_id", F.col("keep_key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
