"""A profile of every bronze column per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import clean_text
from chanlake.operators.means import group_with_means
from chanlake.schemas import BRONZE_TYPES, LOAD_DATE

# Rows whose different values one task counts at once.
TASK_ROWS = 250_000


def by_day(bronze: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``bronze`` dealt to tasks of about ``task_rows`` rows, each with rows of few days.

    A day that is larger takes several tasks: rows of a day are ordered by a hash.
    """
    tasks = -(-bronze.count() // task_rows)
    return bronze.repartitionByRange(
        tasks, LOAD_DATE, F.xxhash64(*bronze.columns)) if tasks > 1 else bronze


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Per load day and column: rows, missing and distinct values, smallest, largest and mean.

    A value is missing if it is NULL, NaN or blank text. Equal values of a day are counted
    first, within each task, so a value that fills a column is moved once a task. Tasks are
    bounded in rows, and so is the memory that their counts take.
    """
    cells = []
    for name, kind in BRONZE_TYPES:
        value = F.col(name)
        if kind == "string":
            key = F.when(clean_text(value).isNotNull(), value)
        elif kind == "double":
            key = F.when(~F.isnan(value), value + F.lit(0.0)).cast("string")  # -0.0 becomes 0.0
        else:
            key = value.cast("string")
        cells.append(F.struct(F.lit(name).alias("column_name"), key.alias("value"),
                              F.lit(kind != "string").alias("is_number")))
    counted = by_day(bronze).select(LOAD_DATE, F.inline(F.array(*cells))).groupBy(
        LOAD_DATE, "column_name", "value", "is_number").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("is_number"), F.col("value")).cast("double")
    values = counted.withColumn("number", number).withColumn("total", F.col("number") * F.col("n"))
    found = group_with_means(values, [LOAD_DATE, "column_name"], {"mean_total": "total"}, {
        "row_count": (F.sum("n"), F.sum),
        "missing_count": (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)), F.sum),
        "distinct_count": (F.count("value"), F.sum),
        "min_value": (F.min("number"), F.min), "max_value": (F.max("number"), F.max)})
    there = F.col("row_count") - F.col("missing_count")
    return found.select(
        LOAD_DATE, "column_name", "row_count", "missing_count", "distinct_count", "min_value",
        "max_value", F.try_divide(F.col("mean_total") * F.col("distinct_count"), there).alias("mean_value"))
