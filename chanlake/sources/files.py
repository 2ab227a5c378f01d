"""Finished files moved into place, on any store that Spark can write to.

Only names change hands here; the files' contents stay with the tasks that write them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str) -> tuple:
    """The store's handle and the path in its own form."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    store, located = _located(spark, path)
    return store.exists(located)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files and folders in ``folder``, hidden ones left out."""
    store, located = _located(spark, folder)
    names = [status.getPath().getName() for status in store.listStatus(located)]
    return [f"{folder}/{name}" for name in sorted(names) if name[0] not in "_."]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name, making the folders above it. The target must
    not exist."""
    store, located = _located(spark, target)
    store.mkdirs(located.getParent())
    if not store.rename(_located(spark, source)[1], located):
        raise OSError(f"cannot move {source} to {target}")


def cleared(spark: SparkSession, folder: str) -> None:
    """Make ``folder``, or replace what it holds by nothing."""
    store, located = _located(spark, folder)
    if store.exists(located):
        spark.createDataFrame([], "value string, part int").write.mode("overwrite").partitionBy(
            "part").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(folder)
    store.mkdirs(located)


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """A new hidden folder next to ``beside``, on the same store.

    It is removed once its files are in place. After a failure it stays, for it may hold the
    only copy of what was about to be replaced.
    """
    parent, name = beside.rstrip("/").rsplit("/", 1)
    folder = f"{parent}/_staged-{name}-{uuid.uuid4().hex}"
    yield folder
    store, located = _located(spark, folder)
    store.delete(located, True)
