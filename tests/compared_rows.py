"""Rows of two engines in one form, so that tests can compare them."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12e}")
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sortable, float-rounded tuples."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=sort_key) == sorted(b, key=sort_key)
