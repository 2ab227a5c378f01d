"""Executor-side splitting of raw CSV bytes into records.

A raw file arrives as one binary cell, large ones cut into parts (``csv_ranges``). Each is
split by one task, with Python's C-implemented ``csv`` module; everything after the split (names,
cleaning, typing, writing) is Spark expressions. Output goes out in Arrow
batches of bounded size, so a large file never materialises whole.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

RECORDS_PER_BATCH = 8192

# Parsed records: record_index from 1, with the file's header beside each record.
RECORDS_DDL = "record_index bigint, header array<string>, fields array<string>"

DELIVERY_KEYS = ("file_id", "snapshot_date", "file_name", "arrived_at")


def _codec(encoding: str) -> str:
    name = encoding.strip().lower().replace("_", "-")
    return "utf-8-sig" if name in ("utf-8", "utf8") else name


def open_lines(content: bytes, encoding: str) -> tuple[list[str] | None, Iterator[list[str]]]:
    """The header of CSV bytes, None without one, and the lines after it. Fields may have any
    length; quotes that do not close fail."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), _codec(encoding), newline="")
    reader = csv.reader(text, strict=True)
    return next(reader, None), reader


def open_csv(content: bytes, encoding: str, where: str,
             before: int = 0) -> tuple[list[str] | None, Iterator]:
    """The header of CSV bytes, None without one, and an iterator over the data records.
    ``before`` is how many records of the file come before them, for messages.

    Empty fields become None, blank lines are skipped and
    a short record is padded with None; a record with more fields than the header
    fails, naming ``where``.
    """
    header, reader = open_lines(content, encoding)

    def records() -> Iterator[list[str | None]]:
        for number, row in enumerate(reader, start=before + 1):
            if len(row) > len(header):
                raise ValueError(
                    f"{where}: record {number} has {len(row)} fields, header has {len(header)}")
            if row:
                yield [v or None for v in row] + [None] * (len(header) - len(row))
    return header, records()


def safe_names(header: list[str], where: str) -> list[str]:
    """Header names as lower-case identifiers: their runs of a-z and 0-9, joined by
    underscores, or ``col``. Two headers that give one name fail."""
    names = ["_".join(re.findall("[a-z0-9]+", raw.lower())) or "col" for raw in header]
    clashing = [raw for raw, name in zip(header, names) if names.count(name) > 1]
    if clashing:
        raise ValueError(f"headers {clashing} normalise to one name in {where}")
    return names


def batches_of(keys: list, key_types: list[pa.Field], rows: Iterator[tuple],
             columns: list[pa.Field]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from one file's rows, its keys repeated."""
    while chunk := list(islice(rows, RECORDS_PER_BATCH)):
        arrays = [pa.array([key] * len(chunk), kind.type) for key, kind in zip(keys, key_types)]
        arrays += [pa.array(c, kind.type) for c, kind in zip(zip(*chunk), columns)]
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*key_types, *columns]))


class _Part(NamedTuple):
    """A delivered file, or one part of a large one."""

    keys: list
    types: list[pa.Field]
    header: list[str]
    records: Iterator[tuple[int, list]]
    where: str
    is_first: bool


def _deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    """Delivered files with their records, numbered over all parts of a file from 1."""
    for batch in batches:
        types = [batch.schema.field(name) for name in DELIVERY_KEYS]
        for i in range(batch.num_rows):
            value = lambda name: batch.column(name)[i].as_py()
            where, before = f"file {value('file_id')}", value("before")
            header, records = open_csv(value("content"), value("encoding"), where, before)
            if header is not None:
                yield _Part([value(name) for name in DELIVERY_KEYS], types, header,
                            enumerate(records, start=before + 1), where, value("part") == 0)


HEADER = pa.field("header", pa.list_(pa.string()))
NAMES = pa.field("names", pa.list_(pa.string()))
INDEX = pa.field("record_index", pa.int64())
FIELDS = pa.field("fields", pa.list_(pa.string()))
EXTRA = ("extra_names", "extra_values")


def parse_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each delivered file as written, each with its file's header."""
    for file in _deliveries(batches):
        rows = ((n, file.header, record) for n, record in file.records)
        yield from batches_of(file.keys, file.types, rows, [INDEX, HEADER, FIELDS])


def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The raw header and safe names of each delivered file; its records are not read."""
    for file in _deliveries(batches):
        if file.is_first:
            names = safe_names(file.header, file.where)
            yield from batches_of(file.keys, file.types, iter([(file.header, names)]), [HEADER, NAMES])


def parse_columns(wanted: list[str], dropped: str | None = None):
    """A parser that gives each delivered file's ``wanted`` columns, by their safe names.

    With ``dropped``, each record also lists its other columns, by name and without the
    one called ``dropped``, in ``extra_names`` and ``extra_values``.

    Each file starts with a row of record_index 0 that holds its column names in
    ``names``; records follow from 1. A column that the file lacks is None.
    """
    columns = [INDEX, NAMES, *(pa.field(name, pa.string()) for name in wanted)]
    if dropped:
        columns += [pa.field(name, pa.list_(pa.string())) for name in EXTRA]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _deliveries(batches):
            names = safe_names(file.header, file.where)
            places = [names.index(c) if c in names else len(names) for c in wanted]
            extra = sorted({*names} - {*wanted, dropped}) if dropped else []
            extra_places = [names.index(c) for c in extra]
            rows = ((n, None, *map([*record, None].__getitem__, places),
                     *([extra, [record[i] for i in extra_places]] if dropped else []))
                    for n, record in file.records)
            first = [(0, names, *[None] * (len(columns) - 2))] if file.is_first else []
            yield from batches_of(file.keys, file.types, chain(first, rows), columns)
    return run


# One CSV member of an archive, as packed there; ``method`` is how.
MEMBER_DDL = ("archive_id bigint, member string, uploaded_at timestamp, changed date, "
              "method int, packed binary")


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every ``.csv`` member of each zip archive (archive_id, uploaded_at, content).

    Only the archive's directory is read; members are cut out as they are, so that unpacking
    them can be spread over tasks. Other members, such as a README, are skipped.
    """
    for batch in batches:
        arrived = batch.schema.field("uploaded_at")
        for archive_id, uploaded_at, content in zip(*(batch.column(c) for c in (
                "archive_id", "uploaded_at", "content"))):
            content = content.as_py()
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir() or not info.filename.endswith(".csv"):
                        continue
                    method = info.compress_type
                    if method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED) and not info.flag_bits & 1:
                        # The member's own header has two more names of any length.
                        start = info.header_offset + 30 + sum(struct.unpack_from(
                            "<HH", content, info.header_offset + 26))
                        packed = content[start:start + info.compress_size]
                    else:
                        method, packed = zipfile.ZIP_STORED, archive.read(info)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([archive_id.as_py()], pa.int64()), pa.array([info.filename]),
                         pa.array([uploaded_at.as_py()], arrived.type),
                         pa.array([date(*info.date_time[:3])]), pa.array([method], pa.int32()),
                         pa.array([packed], pa.binary())],
                        ["archive_id", "member", "uploaded_at", "changed", "method", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    for method, packed in zip(batch.column("method").to_pylist(), batch.column("packed")):
        data = packed.as_py()
        yield zlib.decompress(data, -15) if method == zipfile.ZIP_DEFLATED else data


def unpack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archive members as delivered files of the day on which they were last changed."""
    for batch in batches:
        for i, data in enumerate(_unpacked(batch)):
            keys = [batch.column(c).slice(i, 1) for c in (
                "archive_id", "changed", "member", "uploaded_at")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(["utf-8"]), pa.array([data], pa.binary())],
                [*DELIVERY_KEYS, "encoding", "content"])


def parse_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of archive members as written, each with its member's header."""
    for batch in batches:
        types = [batch.schema.field(c) for c in ("archive_id", "member")]
        for i, data in enumerate(_unpacked(batch)):
            keys = [batch.column(c)[i].as_py() for c in ("archive_id", "member")]
            header, records = open_csv(data, "utf-8", "archive {} member {}".format(*keys))
            rows = ((n, header, r) for n, r in enumerate(records, start=1))
            yield from batches_of(keys, types, rows if header else iter([]), [INDEX, HEADER, FIELDS])
