"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of the shingles' 64-bit hashes, set where more
than half of them have it. Fingerprints that differ in few bits are linked, and linked
documents form groups.

Two fingerprints within k bits agree on at least one of k + 1 blocks of bits, so each
distinct fingerprint goes to one bucket per block. A bucket that grows large is dealt out
again by k + 1 blocks of its remaining bits, which loses no link for the same reason.
Buckets are searched with a hierarchical index in Gray order (``gray_index``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.components import components
from chanlake.llm.gray_index import gray_rank, link_forest
from chanlake.llm.short_hashes import xxh64_slices
from chanlake.llm.stored import map_rows, stored
from chanlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Text whose shingles are hashed together.
SLICE_BYTES = 1 << 18
# Distinct fingerprints searched together, and the most that one bucket may add to them.
GROUP_CODES = 4096
BUCKET_CODES = 16384

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each UTF-8 text: A-Z lowered, words split at ASCII white space.

    Shingles count as often as they occur. A text of fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    plain = [b" ".join(t.translate(LOWER).split()) for t in texts]
    codes = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero([len(p) > 0 for p in plain])
    if not len(filled):
        return codes
    data = b" ".join(plain[i] for i in filled)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    tokens = np.array([plain[i].count(b" ") + 1 for i in filled])
    runs = np.maximum(1, tokens - words + 1)
    word, run = np.cumsum(tokens) - tokens, np.cumsum(runs) - runs
    first = np.arange(runs.sum()) + np.repeat(word - run, runs)
    last = np.minimum(first + words - 1, np.repeat(word + tokens - 1, runs))
    hashes = xxh64_slices(data, starts[first], ends[last], HASH_SEED)
    # Counts per bit: eight one-byte lanes at a time, added up before a lane can overflow.
    parts = -(-runs // 255)
    part = np.cumsum(parts) - parts
    cuts = np.repeat(run - 255 * part, parts) + 255 * np.arange(parts.sum())
    counts = np.empty((len(filled), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        counts[:, :, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), part, axis=0,
                                            dtype=np.int64)
    codes[filled] = np.packbits((2 * counts > runs[:, None, None]).reshape(-1, 64), axis=1,
                                bitorder="little").view(np.uint64).ravel()
    return codes


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text."""
    return int(fingerprints([text], words)[0])


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about ``SLICE_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    yield held


def _fingerprints(text: str, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 36
        for batch in batches:
            doc = batch.column(0)
            texts = pc.fill_null(doc.field(text), "").cast(pa.binary())
            codes = np.concatenate([fingerprints(held, words) for held in _slices(texts)])
            rows = np.arange(next_row, next_row + batch.num_rows)
            next_row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(rows), pa.array(codes.view(np.int64))], ["doc", "row", "code"])
    return run


def fingerprinted(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Each whole input row in the struct ``doc``, its ``row`` number and its ``code``.

    Null text counts as empty and has code 0.
    """
    return map_rows(docs, _fingerprints(text, words), "row long, code long")


def _sub_masks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` equal runs of the bits it leaves free."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    cuts = [round(i * len(free) / parts) for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(codes: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """One row per code and mask one step finer than the mask it came with."""
    finer = F.create_map(*[x for m in masks for x in (
        F.lit(m), F.array(*[F.lit(_signed(s)) for s in _sub_masks(m % (1 << 64), parts)]))])
    return codes.select("code", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
        "value", F.col("code").bitwiseAND(F.col("mask")))


def _buckets(codes: DataFrame, max_bits: int) -> DataFrame:
    """code, mask and value: buckets in which all near codes meet at least once.

    Every split fixes a quarter or more of the free bits, so a bucket of distinct codes
    soon holds few of them. Only the masks of crowded buckets, a handful, reach the driver.
    """
    pending, masks, done = codes.select("code", F.lit(0).cast("long").alias("mask")), [0], None
    while masks:
        pending = _deal(pending, masks, max_bits + 1)
        crowded = stored(pending.groupBy("mask", "value").count()
                         .where(F.col("count") > BUCKET_CODES).drop("count"), "crowded-codes")
        masks = [r[0] for r in crowded.select("mask").distinct().collect()]
        fits = pending.join(crowded, ["mask", "value"], "left_anti") if masks else pending
        done = fits if done is None else done.unionAll(fits)
        pending = pending.join(crowded, ["mask", "value"], "left_semi")
    return done


def _forest(max_bits: int):
    def run(group: pa.Table) -> pa.Table:
        codes = np.unique(group.column("code").to_numpy().view(np.uint64))
        mask = group.column("mask")[0].as_py() & (1 << 64) - 1
        # Turned so that the bits a bucket shares lead, Gray order keeps buckets together.
        turn = next(b for b in range(64, 0, -1) if mask >> (b - 1) & 1)
        left, right = np.uint64((64 - turn) % 64), np.uint64(turn % 64)
        turned = (codes << left) | (codes >> right) if turn < 64 else codes
        order = np.argsort(gray_rank(turned))
        codes = codes[order].view(np.int64)
        label = link_forest(turned[order], max_bits)
        linked = label != np.arange(len(label))
        return pa.table({"a": codes[linked], "b": codes[label[linked]]})
    return run


def near_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct codes (column ``code``) that differ in at most ``max_bits``
    bits: enough of them, as columns a and b, to connect all codes that links connect."""
    buckets = stored(_buckets(codes, max_bits), "code-buckets")
    groups = max(1, buckets.count() // GROUP_CODES)
    together = F.pmod(F.xxhash64("mask", "value"), F.lit(groups))
    return buckets.groupBy("mask", together.alias("part")).applyInArrow(
        _forest(max_bits), "a long, b long")


def near_groups(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """The fingerprinted, stored rows of ``docs``, and ``node``, ``root`` for every code
    that is linked to another code."""
    rows = stored(fingerprinted(docs, text, words), "simhash-rows")
    codes = stored(rows.select("code").distinct(), "codes")
    return rows, components(near_codes(codes, max_bits))


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, F.col("code") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "code"))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group, all columns unchanged.

    The row with the smallest key stays, null keys last; of equal keys exactly one.
    """
    rows, roots = near_groups(docs, text, words, max_bits)
    id_ = F.col("doc").getField(key)
    kept = _with_root(rows.select("row", "code", id_.alias("key")), roots).groupBy("root").agg(
        F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first")).select("first.row")
    # Only the ids of the few rows that go meet the texts, which so need not be moved.
    dropped = stored(rows.select("row").join(kept, "row", "left_anti"), "near-copies")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def near_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows, roots = near_groups(docs)
    tagged = _with_root(rows.select("doc.doc_id", "code"), roots)
    smallest = _with_root(rows.groupBy("code").agg(F.min("doc.doc_id").alias("id")), roots) \
        .groupBy("root").agg(F.min("id").alias("component_id"))
    return tagged.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
