"""Deliveries with malformed data: good records go on, bad ones are set aside with a reason."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import clean_cell, double_or_null, int64_or_null
from chanlake.schemas import BRONZE_TYPES, LOAD_DATE
from chanlake.sources import csv_records
from chanlake.sources.deliveries import KEYS_DDL, TEXT_COLUMNS, spread_files

READERS = {"bigint": int64_or_null, "double": double_or_null}
SIFTED_DDL = KEYS_DDL + "record_index bigint, raw array<string>, reason string"


def _sift(wanted: list[str]):
    """Records of each file with a reason against those that have too many cells. A row with
    record_index 0 opens each file; if the file cannot be read, that row has the reason and
    no record follows."""
    columns = [csv_records.INDEX, pa.field("raw", pa.list_(pa.string())),
               pa.field("reason", pa.string()), *(pa.field(c, pa.string()) for c in wanted)]
    nothing = [None] * len(wanted)

    def rows(content: bytes, encoding: str, where: str) -> Iterator[tuple]:
        try:
            header, records = csv_records.open_lines(content, encoding)
            if not header:
                raise ValueError("no header line")
            names = csv_records.safe_names(header, where)
            for _ in records:  # the whole file has to be readable before any record counts
                pass
        except (ValueError, LookupError, csv_records.csv.Error) as error:
            yield (0, None, str(error), *nothing)
            return
        yield (0, header, None, *nothing)
        places = [names.index(c) if c in names else len(names) for c in wanted]
        records = filter(None, csv_records.open_lines(content, encoding)[1])
        for n, record in enumerate(records, start=1):
            if len(record) > len(names):
                yield (n, record, f"{len(record)} cells, header has {len(names)}", *nothing)
            else:
                cells = record + [None] * (len(names) + 1 - len(record))
                yield (n, record, None, *map(cells.__getitem__, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(name) for name in csv_records.DELIVERY_KEYS]
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i].as_py()
                yield from csv_records.batches_of(
                    [value(name) for name in csv_records.DELIVERY_KEYS], types,
                    rows(value("content"), value("encoding"), f"file {value('file_id')}"), columns)
    return run


def sifted_files(files: DataFrame) -> DataFrame:
    """The records of ``files`` cleaned, each with the ``reason`` against it, NULL for none.

    Columns: file keys, record_index, raw (the cells as written), reason, the 25 text columns,
    notes, load_date. A file that cannot be read has one row, of record_index 0.
    """
    cols = files.select("file_id", "snapshot_date", "file_name", "arrived_at", "encoding", "content")
    ddl = ", ".join([SIFTED_DDL, *(f"`{c}` string" for c in TEXT_COLUMNS)])
    cleaned = spread_files(cols, "file_id").mapInArrow(_sift(TEXT_COLUMNS), ddl).withColumns(
        {c: clean_cell(c) for c in TEXT_COLUMNS})
    refused = [F.when(F.col(c).isNotNull() & READERS[kind](c).isNull(),
                      F.concat(F.lit(f"{c} is not a number: "), c))
               for c, kind in BRONZE_TYPES if kind in READERS]
    return cleaned.withColumn("reason", F.coalesce("reason", *refused)).withColumnRenamed(
        "snapshot_date", LOAD_DATE)


def account(sifted: DataFrame) -> DataFrame:
    """One row per delivery: whether it was rejected, and how many records were read, loaded
    and set aside (NULL for a rejected one)."""
    is_record, bad = F.col("record_index") > 0, F.col("reason").isNotNull()
    counts = sifted.groupBy("file_id", F.col(LOAD_DATE).alias("snapshot_date"), "file_name").agg(
        F.max(~is_record & bad).alias("rejected"), F.count_if(is_record).alias("records"),
        F.count_if(is_record & bad).alias("bad"))
    known = lambda n: F.when(~F.col("rejected"), n)
    return counts.select(
        "file_id", "snapshot_date", "file_name", "rejected", known(F.col("records")).alias("record_count"),
        known(F.col("records") - F.col("bad")).alias("loaded_count"),
        known(F.col("bad")).alias("quarantined_count"))
