"""Intermediate tables in shared storage, and Arrow functions over whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.sources.tables import work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the session's shared work folder and read back.

    Later steps start from the stored rows, so a lost executor costs a reread
    rather than a recomputation, and Spark knows the table's size when it plans joins.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             ddl: str) -> DataFrame:
    """Run an Arrow function over ``docs``, each input row held whole in the struct ``doc``.

    The function gets batches with the one column ``doc`` and returns it followed by the
    columns of ``ddl``. New columns so never clash with a name in ``docs``.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return whole.mapInArrow(run, T.StructType([*whole.schema.fields,
                                               *T.StructType.fromDDL(ddl).fields]))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices, for functions whose results take much memory while they form."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 least_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by the number columns ``keys`` in blocks that split no group.

    A block has ``least_bytes`` or more, except for the last one.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes >= least_bytes:
            # The last group may go on in the next batch.
            changes = np.flatnonzero(np.any([np.diff(held[k].to_numpy()) for k in keys], axis=0))
            if len(changes):
                end = int(changes[-1]) + 1
                yield held.slice(0, end)
                held = held.slice(end)
    if held is not None and held.num_rows:
        yield held
