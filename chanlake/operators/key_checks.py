"""Checks of the keys in the gold tables: unique, present, and known to their dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {"dim_country": "country_key", "dim_category": "category_key",
        "dim_channel": "channel_key", "fact_channel_metrics": "channel_key"}
FACT = "fact_channel_metrics"


def _result(rows: DataFrame, failing, table: str, key: str, check: str) -> DataFrame:
    return rows.agg(F.coalesce(failing, F.lit(0)).cast("bigint").alias("failing_rows")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.lit(check).alias("check_name"), "failing_rows")


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with the number of rows that fail it, 0 when it passes.

    ``tables`` holds the fact and the three dimensions by name. ``unique`` counts every
    row whose key occurs more than once, ``not_null`` the rows without a key, and
    ``relationship`` the fact rows whose key its dimension lacks.
    """
    results = []
    for table, key in KEYS.items():
        per_key = tables[table].groupBy(key).count()
        repeated = F.col(key).isNotNull() & (F.col("count") > 1)
        results += [
            _result(per_key, F.sum(F.when(repeated, F.col("count"))), table, key, "unique"),
            _result(per_key, F.sum(F.when(F.col(key).isNull(), F.col("count"))), table, key,
                    "not_null")]
        if table != FACT:
            unknown = tables[FACT].where(F.col(key).isNotNull()).join(
                tables[table].select(key), key, "left_anti")
            results.append(_result(unknown, F.count(F.lit(1)), FACT, key, "relationship"))
    return reduce(DataFrame.unionByName, results)
