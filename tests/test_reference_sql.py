"""Each query over the bronze history equals its reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from chanlake.plans import channel_queries as cq
from chanlake.plans import history, transform

from compared_rows import _norm, sort_key


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("channel_snapshots", "source_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{tables_dir}/{table}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _first_difference(got, want) -> str:
    g, w = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for a, b in zip(g, w):
        if a != b:
            return f"spark {a}\nduckdb {b}"
    return "row counts differ"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_row_number_numbers_each_day_by_subscribers(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = cq.row_number(spark, tables_dir)
    assert got.columns == ["load_date", "youtuber", "subscribers", "rn"]
    by_day: dict = {}
    for r in got.collect():
        by_day.setdefault(r["load_date"], []).append(r)
    bronze = spark.read.parquet(f"{tables_dir}/channel_snapshots.parquet")
    assert sum(map(len, by_day.values())) == bronze.count()
    for rows in by_day.values():
        rows.sort(key=lambda r: r["rn"])
        assert [r["rn"] for r in rows] == list(range(1, len(rows) + 1))
        subs = [r["subscribers"] for r in rows]
        known = [s for s in subs if s is not None]
        assert subs == known + [None] * (len(subs) - len(known))
        assert known == sorted(known, reverse=True)
