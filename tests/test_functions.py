"""Column functions and header names on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chanlake.functions import double_to_int64, is_integer_literal
from chanlake.sources.csv_records import safe_names


@pytest.mark.parametrize("raw,name", [
    ("video views", "video_views"), (" Unemployment rate ", "unemployment_rate"),
    ("Gross tertiary education enrollment (%)", "gross_tertiary_education_enrollment"),
    ("Año", "a_o"), ("%%%", "col"), ("", "col"), ("__x__y__", "x_y"), ("1 2", "1_2")])
def test_header_names(raw, name):
    assert safe_names([raw], "a file") == [name]


def test_doubles_convert_exactly(spark):
    values = [2.0**60, -2.0**63, 2.5, -2.5, 0.49, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(double_to_int64("v")).collect()] == [
        2**60, -2**63, 3, -3, 0, None]
    for bad in (2.0**63, float("nan"), float("inf")):
        with pytest.raises(Exception, match="64-bit"):
            spark.createDataFrame([(bad,)], "v double").select(double_to_int64("v")).collect()


def test_a_line_end_is_no_part_of_an_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("+7",), ("1.0",)], "v string")
    assert [r[0] for r in df.select(is_integer_literal(F.col("v"))).collect()] == [
        True, False, True, False]
