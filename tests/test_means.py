"""Means that give the same bits for any order of the rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from chanlake.operators import gold
from chanlake.operators.means import group_with_means
from chanlake.operators.silver import stg_channel

INF, NAN = math.inf, math.nan


def bits(df):
    return sorted((tuple(v.hex() if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=str)


def test_means_are_exact_sums_over_counts(spark):
    chance = random.Random(2)
    rows = [(i % 5, chance.gauss(0, 1) * 2.0 ** chance.randrange(-60, 60)) for i in range(3000)]
    rows += [(5, x) for x in (5e-324, 1e-310, 0.0, -0.0)] + [(6, 2.0 ** k) for k in range(-20, 20)]
    rows += [(7, 1e308), (7, -1e308), (7, 1.0), (8, None)]
    df = spark.createDataFrame(rows, "k int, x double")
    found = [{r["k"]: r["m"] for r in group_with_means(
        df.repartition(n), ["k"], {"m": "x"}).collect()} for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2]
    for k in range(8):
        values = [x for key, x in rows if key == k]
        assert found[0][k] == pytest.approx(math.fsum(values) / len(values), rel=1e-15, abs=0)
    assert found[0][8] is None


def test_values_that_are_not_finite_and_further_aggregates(spark):
    rows = [("a", 1.0, 3), ("a", INF, 4), ("b", INF, 1), ("b", -INF, 1), ("c", NAN, 1), (None, 2.0, 7),
            (None, 4.0, 8)]
    df = spark.createDataFrame(rows, "k string, x double, n int")
    found = {r["k"]: tuple(r)[1:] for r in group_with_means(df, ["k"], {"m": "x"}, {
        "rows": (F.count(F.lit(1)), F.sum), "most": (F.max("n"), F.max)}).collect()}
    assert found["a"] == (INF, 2, 4) and found[None] == (3.0, 2, 8)
    assert math.isnan(found["b"][0]) and math.isnan(found["c"][0])


def test_gold_tables_do_not_depend_on_partitioning(spark, small_dir):
    silver = stg_channel(spark.read.parquet(f"{small_dir}/channel_snapshots.parquet")).cache()
    tables = []
    for n in (3, 7):
        rows = silver.repartition(n)
        fact = gold.fact_channel_metrics(rows)
        countries = gold.dim_country(rows)
        tables.append([bits(countries), bits(gold.mart_country_performance(fact, countries)),
                       bits(gold.mart_category_performance(fact, gold.dim_category(rows)))])
    assert tables[0] == tables[1] and all(tables[0])
