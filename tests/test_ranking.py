"""Row numbering spread over range partitions, against a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chanlake.operators.ranking import number_rows_by_range


def test_numbers_match_a_plain_sort_with_a_hot_group(spark, scratch):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # Group "hot" holds most rows; None is a group of its own; values tie often.
        group = "hot" if i % 10 < 7 else rnd.choice(["a", "b", None])
        value = rnd.choice([None, *range(20)])
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id bigint, grp string, v bigint")
    got = number_rows_by_range(df, "grp", [F.col("v").desc_nulls_last()], "rn", scratch,
                               partitions=6).collect()
    assert len(got) == len(rows)
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["grp"], []).append((r["rn"], r["v"]))
    for group, numbered in by_group.items():
        numbered.sort()
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1)), group
        values = [v for _, v in numbered]
        want = sorted((v for v in values if v is not None), reverse=True)
        assert values == want + [None] * (len(values) - len(want)), group
