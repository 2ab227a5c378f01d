"""Row numbering, latest row per key and top-N per group.

The first three use ``row_number`` over a window. When the result is filtered to
small numbers, Catalyst inserts ``WindowGroupLimit`` on both sides of the
shuffle, so each map task ships at most N rows per key: a key holding a third
of all rows costs one sorted pass per partition, not one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def number_rows(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column],
    name: str = "rn",
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each partition; ties get distinct numbers."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))


def latest_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each key under ``order_by``; columns unchanged."""
    rn = "__rn"
    return number_rows(df, key, order_by, rn).where(F.col(rn) == 1).drop(rn)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep at most ``n`` rows per group, numbered 1..n in ``rank_col`` (bigint)."""
    return number_rows(df, group_by, order_by, rank_col).where(F.col(rank_col) <= n)


def number_rows_by_range(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column],
    name: str,
    folder: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each value of ``group`` under ``order_by``.

    Unlike a window, no group has to fit in one task. Rows are range-partitioned
    on (group, order) so a large group spans many partitions; each partition is
    sorted and its rows indexed in place, and the indexed rows are stored under
    ``folder`` so the index is fixed. A small table of row counts per
    (partition, group) then gives each run of a group the number of its rows in
    earlier partitions. Ties get distinct numbers in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the row spreads equal values over several partitions.
    keys = [F.col(group), *order_by, F.xxhash64(*df.columns)]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    indexed = ordered.select("*", F.spark_partition_id().alias("__part"),
                             F.monotonically_increasing_id().alias("__pos"))
    path = f"{folder}/numbered"
    indexed.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(indexed.schema).parquet(path)

    runs = stored.groupBy("__part", group).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col("__part").alias("__run_part"), F.col(group).alias("__run_group"), "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    joined = stored.join(
        offsets,
        (stored["__part"] == offsets["__run_part"])
        & stored[group].eqNullSafe(offsets["__run_group"]),
    )
    number = (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("bigint")
    return joined.select(*df.columns, number.alias(name))
