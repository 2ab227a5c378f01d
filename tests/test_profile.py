"""Column profiles against a plain count of the same rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chanlake.functions import UNICODE_WHITESPACE
from chanlake.operators.profile import by_day
from chanlake.plans import history
from chanlake.schemas import BRONZE_TYPES


def test_profile_matches_a_plain_count(spark, odd_dir, scratch):
    bronze = spark.read.parquet(f"{odd_dir}/channel_snapshots.parquet")
    strange = bronze.limit(3).selectExpr("*").replace(float("nan"), None)
    strange = strange.withColumns({"latitude": strange["latitude"] * 0 * -1, "category": strange["rank"] * 0})
    strange = strange.selectExpr(*[
        "double('NaN') AS longitude" if c == "longitude" else "'\u00a0 ' AS title" if c == "title"
        else "string(category) AS category" if c == "category" else c for c in bronze.columns])
    bronze.unionByName(strange).write.parquet(f"{scratch}/channel_snapshots.parquet")
    days = {}
    for row in spark.read.parquet(f"{scratch}/channel_snapshots.parquet").collect():
        days.setdefault(row["load_date"], []).append(row)
    found = history.profile_snapshots(spark, scratch).collect()
    assert len(found) == 25 * len(days)
    for r in found:
        kind = dict(BRONZE_TYPES)[r["column_name"]]
        cells = [row[r["column_name"]] for row in days[r["load_date"]]]
        there = [c for c in cells if c is not None and not (
            isinstance(c, float) and math.isnan(c)) and (kind != "string" or c.strip(UNICODE_WHITESPACE))]
        assert (r["row_count"], r["missing_count"], r["distinct_count"]) == (
            len(cells), len(cells) - len(there), len(set(there)))
        if kind == "string" or not there:
            assert (r["min_value"], r["max_value"], r["mean_value"]) == (None, None, None)
        else:
            assert (r["min_value"], r["max_value"]) == (min(there), max(there))
            assert r["mean_value"] == pytest.approx(math.fsum(there) / len(there), rel=1e-12)


def test_a_task_profiles_a_bounded_number_of_rows_of_few_days(spark):
    bronze = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS rank", "date_add(DATE'2024-01-01', int(id % 20)) AS load_date")
    tasks = by_day(bronze, 200).selectExpr("spark_partition_id() AS task", "load_date").groupBy(
        "task").agg(F.count("*").alias("n"), F.count_distinct("load_date").alias("days")).collect()
    assert sum(r["n"] for r in tasks) == 4000
    assert max(r["n"] for r in tasks) < 800 and max(r["days"] for r in tasks) < 6
