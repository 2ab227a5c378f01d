"""Exact nearest vectors by inner product, for a stated set of queries against all rows.

Queries are taken in blocks of bounded size. A block's vectors go to every task, which
searches its own rows with two cover trees (``cover_tree``); the best of all tasks are then
merged per query. No row of the searched table is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm.cover_tree import NONE, Search
from chanlake.llm.stored import stored
from chanlake.sources.tables import read_table

SCALE = 1024
NEIGHBOURS = 10
# Queries sent to the tasks at once, and candidates in one tree.
QUERY_BLOCK = 4096
TREE_ROWS = 1024


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` in whole numbers, floor(scale * x), of all usable rows.

    Null vectors and those with a null, NaN or infinite component are left out.
    """
    limit = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return rows.where(F.col(vector).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length, which alone can be compared."""
    table = pa.table(batch) if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks()
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    lengths = np.diff(values.offsets.to_numpy())
    starts = values.offsets.to_numpy()[:-1]
    flat = values.values.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield ids[own], flat[starts[own][:, None] + np.arange(length)].astype(np.int64)


def _search(broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {v.shape[1]: Search(ids, v, k) for ids, v in broadcast.value}
        for batch in batches:
            for ids, vectors in _by_length(batch):
                if search := searches.get(vectors.shape[1]):
                    for start in range(0, len(ids), TREE_ROWS):
                        search.add(ids[start:start + TREE_ROWS], vectors[start:start + TREE_ROWS])
        for search in searches.values():
            there = search.scores > NONE
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(search.ids, k)[there.ravel()]),
                 pa.array(search.found[there]), pa.array(search.scores[there])],
                ["query_id", "vec_id", "score"])
    return run


def _once(vectors: DataFrame) -> DataFrame:
    """``vectors`` with one row per id; only the rows of repeated ids are moved."""
    often = stored(vectors.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    if often.isEmpty():
        return vectors
    return vectors.join(often, "id", "left_anti").unionByName(
        vectors.join(often, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector")))


def nearest(rows: DataFrame, is_query: Column, k: int = NEIGHBOURS, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row of ``rows``.

    Columns: query_id, rank from 1, vec_id, score. Scores are inner products of the
    vectors in whole numbers; ties go to the smaller id. Rows are known by their id: a
    query is not its own neighbour, and one given twice counts once. Only vectors of
    equal length are compared. Without queries or rows there is no result.
    """
    spark = rows.sparkSession
    vectors = _once(whole_vectors(rows, key, vector).where("id is not null"))
    queries = whole_vectors(rows.where(is_query), key, vector).where("id is not null").groupBy(
        "id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = []
    for number in range(blocks):
        held = list(_by_length(queries.where(block == number).toArrow()))
        found.append(vectors.mapInArrow(
            _search(spark.sparkContext.broadcast(held), k),
            "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every embedding whose id is divisible by 100."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
