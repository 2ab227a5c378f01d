"""A plain-Python reading of delivered files, used as the expected answer in tests.

Everything here runs on the test process over the small test tables only; it
states what the Spark jobs must return, file by file, without Spark.
"""

from __future__ import annotations

import csv
import io
import zipfile
from decimal import ROUND_HALF_UP, Decimal

BRONZE_TYPES = [
    ("rank", "bigint"), ("youtuber", "string"), ("subscribers", "bigint"),
    ("video_views", "double"), ("category", "string"), ("title", "string"),
    ("uploads", "bigint"), ("country", "string"), ("abbreviation", "string"),
    ("channel_type", "string"), ("video_views_for_the_last_30_days", "double"),
    ("lowest_monthly_earnings", "double"), ("highest_monthly_earnings", "double"),
    ("lowest_yearly_earnings", "double"), ("highest_yearly_earnings", "double"),
    ("subscribers_for_last_30_days", "double"), ("created_year", "double"),
    ("created_month", "string"), ("created_date", "double"),
    ("gross_tertiary_education_enrollment", "double"), ("population", "double"),
    ("unemployment_rate", "double"), ("urban_population", "double"),
    ("latitude", "double"), ("longitude", "double"),
]
BRONZE_COLUMNS = [name for name, _ in BRONZE_TYPES]

# Cell texts read as missing, matched exactly (case and spaces included).
NA_TOKENS = {
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def parse_csv(text: str) -> tuple[list[str], list[list[str | None]]]:
    """Header and records of one CSV text; an empty field is None."""
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return [], []
    header, body = rows[0], rows[1:]
    records = [[(r[i] if i < len(r) and r[i] != "" else None) for i in range(len(header))]
               for r in body]
    return header, records


def parse_file(content: bytes, encoding: str):
    return parse_csv(content.decode(encoding))


# Safe column names of delivered headers that are not such a name already.
HEADER_NAMES = {
    "gross tertiary education enrollment (%)": "gross_tertiary_education_enrollment",
    "unemployment rate": "unemployment_rate",
    "video views": "video_views",
}


def column_name(header: str) -> str:
    """The expected name of a delivered header; letter case and spaces vary."""
    plain = " ".join(header.lower().split())
    name = HEADER_NAMES.get(plain, plain)
    assert name in {*BRONZE_COLUMNS, "notes"}, header
    return name


def is_blank(value: str) -> bool:
    return all(ch.isspace() or "\x1c" <= ch <= "\x1f" for ch in value)


def clean_value(value: str | None) -> str | None:
    if value is None or value in NA_TOKENS or is_blank(value):
        return None
    return value


def cells(files) -> list[tuple]:
    """(file_id, record_index, column_name, value) of every delivered file."""
    out = []
    for f in files:
        header, records = parse_file(f["content"], f["encoding"])
        for i, rec in enumerate(records, start=1):
            out.extend((f["file_id"], i, name, value) for name, value in zip(header, rec))
    return out


def cleaned_records(f) -> list[dict]:
    """Cleaned text records of one delivery keyed by bronze column (plus notes)."""
    header, records = parse_file(f["content"], f["encoding"])
    names = [column_name(h) for h in header]
    out = []
    for i, rec in enumerate(records, start=1):
        row = {c: None for c in [*BRONZE_COLUMNS, "notes"]}
        for name, value in zip(names, rec):
            if name in row:
                row[name] = clean_value(value)
        row["record_index"] = i
        out.append(row)
    return out


def current_files(files) -> list:
    """Per (snapshot_date, file_name), the delivery that arrived last."""
    best = {}
    for f in files:
        key = (f["snapshot_date"], f["file_name"])
        if key not in best or f["arrived_at"] > best[key]["arrived_at"]:
            best[key] = f
    return list(best.values())


def to_int64(text: str) -> int:
    return int(Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def typed_bronze(files) -> list[tuple]:
    """Bronze rows (25 columns, notes, load_date) of the current deliveries."""
    out = []
    for f in current_files(files):
        for rec in cleaned_records(f):
            row = []
            for name, kind in BRONZE_TYPES:
                v = rec[name]
                if v is None:
                    row.append(None)
                elif kind == "bigint":
                    row.append(to_int64(v))
                elif kind == "double":
                    row.append(float(v))
                else:
                    row.append(v)
            out.append((*row, rec["notes"], f["snapshot_date"]))
    return out


def zip_cells(archives) -> list[tuple]:
    """(archive_id, member, record_index, column_name, value) of every .csv member."""
    out = []
    for a in archives:
        with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
            for member in zf.namelist():
                if not member.endswith(".csv"):
                    continue
                header, records = parse_csv(zf.read(member).decode("utf-8"))
                for i, rec in enumerate(records, start=1):
                    out.extend((a["archive_id"], member, i, name, value)
                               for name, value in zip(header, rec))
    return out
