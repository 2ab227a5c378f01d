"""Large CSV files cut between records, so that several tasks parse one file.

Whether a line end separates records depends on the quotes before it. Quotes are counted a
range of bytes at a time, each range starting with the parity that the ones before it leave;
that takes a small part of the time of parsing. Every range then gets the file's header and
is a CSV file of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RANGE_BYTES = 32 << 20

COMMA, QUOTE, LF, CR = b",\"\n\r"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
RANGE_DDL = "part int, before long"


def cuts(content: bytes, size: int) -> list[tuple[int, int]]:
    """Places at which records start, one in each range of ``size`` bytes but the first, with
    the number of records before each, the header included. The end of the header comes first.

    There are none if the file is small, or if its quotes do not all open at the start of a
    field and close again, for then only the parser can tell where records end.
    """
    data = np.frombuffer(content, np.uint8)
    first = len(BYTE_ORDER_MARK) if content.startswith(BYTE_ORDER_MARK) else 0
    if len(data) <= size or data[first] in (LF, CR):
        return []
    found: list[tuple[int, int]] = []
    header_end, records, quoted, ended, last = None, 0, False, True, LF
    for low in range(first, len(data), size):
        part = data[low:low + size]
        quotes = part == QUOTE
        inside = np.logical_xor.accumulate(quotes) ^ quoted
        before = np.append(np.uint8(last), part[:-1])
        if not np.isin(before[quotes & inside], (COMMA, QUOTE, LF, CR)).all():
            return []
        ends = ((part == LF) | (part == CR)) & ~inside
        starts = low + np.flatnonzero(np.append(ended, ends[:-1]) & ~ends)
        if header_end is None and records + len(starts) > 1:
            header_end = int(starts[1 - records])
        if low > first and len(starts):
            found.append((int(starts[0]), records))
        records += len(starts)
        quoted, ended, last = bool(inside[-1]), bool(ends[-1]), part[-1]
    return [] if quoted or not found else [(header_end, 1), *found]


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delivered files, large ones in parts: ``part`` counts them from 0, and ``before`` is the
    number of data records before each."""
    for batch in batches:
        at = batch.schema.get_field_index("content")
        for i in range(batch.num_rows):
            content = batch.column(at)[i].as_py()
            row = batch.slice(i, 1)
            (header_end, _), *places = cuts(content, RANGE_BYTES) or [(0, 1)]
            ends = [place for place, _ in places] + [len(content)]
            for part, (start, records) in enumerate([(header_end, 1), *places]):
                piece = content if not places else content[:header_end] + content[start:ends[part]]
                columns = [*row.columns, pa.array([part], pa.int32()), pa.array([records - 1])]
                columns[at] = pa.array([piece], pa.binary())
                yield pa.RecordBatch.from_arrays(columns, [*row.schema.names, "part", "before"])
