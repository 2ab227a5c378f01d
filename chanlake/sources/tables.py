"""Parquet tables: scans, full replacement, and per-day partition overwrite."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanlake.schemas import LOAD_DATE
from chanlake.sources.files import children, cleared, exists, move, staging_folder


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table over all its files and partitions."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's tables, under the session's checkpoint folder.

    ``spark.checkpoint.dir`` names storage every executor shares, so tables
    written here survive the loss of any executor. Each call returns a path no
    earlier run used. Only a session whose executors are threads of the driver
    gets a new temporary folder when the setting is missing.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="chanlake-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/chanlake/{purpose}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, replacing what was there.

    The new rows are written beside the old table and moved in when they are complete. So a
    failed write leaves the old rows, and ``df`` may itself read the table at ``path``.
    Returns the table read back, so later steps start from stored rows rather than
    recomputing the lineage.

    With ``key`` the rows are stored in buckets by that column, one for each shuffle
    partition. Tables returned with the same key are joined on it without moving rows.
    """
    spark, schema = df.sparkSession, df.schema
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write = (lambda place: _write_buckets(df, place, key, buckets)) if key else df.write.parquet
    if exists(spark, path):
        with staging_folder(spark, path) as staged:
            write(staged)
            cleared(spark, path)
            for part in children(spark, staged):
                move(spark, part, f"{path}/{part.rsplit('/', 1)[1]}")
    else:
        write(path)
    # Spark may have listed the files of the table before.
    spark.catalog.refreshByPath(path)
    return _read_buckets(spark, path, schema, key, buckets) if key else \
        spark.read.schema(schema).parquet(path)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    """A name in the session's catalog, which Spark needs to know a table's buckets. Only the
    name goes at the end; the files stay."""
    name = f"buckets_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE {name}")


def _write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    with _table_name(df.sparkSession) as name:
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format(
            "parquet").option("path", path).saveAsTable(name)


def _read_buckets(spark: SparkSession, path: str, schema: StructType, key: str,
                  buckets: int) -> DataFrame:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("'", "\\'")
    with _table_name(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY "
                  f"(`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        return spark.table(name)


def write_partitioned(df: DataFrame, path: str, column: str = LOAD_DATE,
                      gathered: bool = False) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, one folder per ``column`` value.

    Rows are gathered by ``column`` first, unless they are ``gathered`` in few tasks already.
    """
    rows = df if gathered else df.hint("rebalance", column)
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def days_with_rows(df: DataFrame, column: str = LOAD_DATE) -> set[date]:
    """The distinct days of ``column`` in ``df``: one small aggregate, days only."""
    return {r[0] for r in df.select(column).distinct().collect()}


def guard_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """``df`` unchanged, except that a row dated outside ``days`` fails the job."""
    day_values = [F.lit(d).cast("date") for d in sorted(set(days))]
    return df.withColumn(
        LOAD_DATE,
        F.when(F.col(LOAD_DATE).isin(*day_values), F.col(LOAD_DATE)).otherwise(
            F.raise_error(F.concat(F.lit("row dated outside the target days: "),
                                   F.col(LOAD_DATE).cast("string")))
        ),
    )


def write_dynamic(df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Overwrite only the partitions that ``df`` has rows for; others stay.

    Rows are gathered by partition first, so a partition gets few files.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**(options or {})).partitionBy(*partition_by).format(fmt).save(path))


def overwrite_days(df: DataFrame, path: str, days: Iterable[date], present: Iterable[date],
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Replace the ``load_date`` partitions ``days`` of the table at ``path`` by ``df``.

    ``present`` names the days that ``df`` has rows for. They are written once, in one
    dynamic overwrite that leaves every other partition as it was; a row dated outside
    ``days`` fails it before the table changes. The other days are emptied.
    """
    days = sorted(set(days))
    if not days:
        return
    write_dynamic(guard_days(df, days), path, (LOAD_DATE,), fmt, options)
    empty = df.sparkSession.createDataFrame([], df.drop(LOAD_DATE).schema)
    for day in sorted(set(days) - set(present)):
        empty.write.mode("overwrite").options(**(options or {})).format(fmt).save(
            f"{path.rstrip('/')}/{LOAD_DATE}={day.isoformat()}")


def read_days(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Rows of a day-partitioned table with ``first <= load_date <= last``.

    The bounds are a partition filter, so only the folders in range are listed
    and read.
    """
    return spark.read.parquet(path).where(
        F.col(LOAD_DATE).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
