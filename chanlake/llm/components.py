"""Connected components of a graph given as edges between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.stored import stored


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(smallest, "a")
    if keep_larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for nodes with an edge.

    ``edges`` has long columns a and b, in any direction, repeats allowed. Large-star
    and small-star steps alternate until every edge points at its component's smallest
    node; each round is stored, so no round recomputes the one before. Minima are
    combined before the shuffle, so a node with very many neighbours costs no single
    task all its edges.
    """
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (after := now.agg(state).first()[0]) != before:
        before = after
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = stored(_to_smallest(_to_smallest(both, True), False), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
