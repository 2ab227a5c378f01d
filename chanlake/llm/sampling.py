"""Samples of a bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The same keys are chosen on every run, and no row is moved or sorted for it.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.shiftrightunsigned(F.xxhash64(key), 1) <= min(int(share * 2**63), 2**63 - 1))
