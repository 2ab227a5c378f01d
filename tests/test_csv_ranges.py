"""Large CSV files in parts against one reading of the whole file."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from chanlake.sources import csv_ranges, deliveries
from chanlake.sources.csv_records import open_csv

CELLS = ["a", "", '"x,y"', '"two\nlines"', '"say ""hi""\r\n"', '""', '"\n\n"', '"end"""', "é"]


def made_up_file(end="\n", mark="", stray=""):
    chance = random.Random(3)
    lines = ['"na\nme",b,c'] + [",".join(chance.choices(CELLS, k=3)) for _ in range(40)]
    lines[20:20] = ["", stray] if stray else [""]
    return (mark + end.join(lines) + end).encode()


def records(content, size):
    """Every record with its number, read part by part."""
    (header_end, _), *places = csv_ranges.cuts(content, size) or [(0, 1)]
    ends = [p for p, _ in places] + [len(content)]
    out = []
    for (start, before), end in zip([(header_end, 1), *places], ends):
        part = content[:header_end] + content[start:end]
        header, rows = open_csv(part, "utf-8", "made up")
        out += [(n, header, row) for n, row in enumerate(rows, start=before)]
    return out


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_every_size_of_parts_gives_the_same_records(end, mark):
    content = made_up_file(end, mark)
    whole = records(content, len(content))
    assert len(whole) == 40
    for size in range(1, len(content)):
        assert records(content, size) == whole, size
    assert len(csv_ranges.cuts(content, 30)) > 10


def test_files_with_other_quotes_are_not_cut():
    for content in (made_up_file(stray='5" disk,b,c'), made_up_file() + b'"open', b"\n" + made_up_file()):
        assert csv_ranges.cuts(content, 50) == []


def test_parts_of_one_file_are_parsed_in_several_tasks(spark, monkeypatch):
    content = made_up_file()
    row = (1, dt.date(2024, 1, 1), "a.csv", dt.datetime(2024, 1, 1), "utf-8", content)
    files = spark.createDataFrame([row], deliveries.KEYS_DDL + "encoding string, content binary")
    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", 40)
    found = deliveries.parse_files(files).selectExpr(
        "record_index", "header", "fields", "spark_partition_id() AS task").collect()
    assert sorted((r[0], r[1], r[2]) for r in found) == records(content, len(content))
    assert len({r["task"] for r in found}) > 3
    cleaned = deliveries.clean_files(files)
    assert cleaned.where("record_index = 0").count() == 1 and cleaned.count() == 41
    assert deliveries.normalized_headers(files).count() == 3
