"""CSV in the source dialect: commas, double quotes doubled inside quoted
fields, newlines inside quotes, NULL written as an empty field.

Spark's defaults differ on every point (backslash escapes, trimming on write,
one record per line), so every read and write here sets them explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              dynamic: bool = False) -> None:
    """Write ``df`` as CSV with a header; text is written exactly, never trimmed."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_csv_files(records: DataFrame, path: str, key: str, columns: Sequence[str]) -> None:
    """Write one CSV file per value of ``key``, in the folder ``<key>=<value>``.

    The row with ``record_index`` 0 becomes the file's header, so that a file without
    records is written too; the others follow by their index.
    """
    options = {name: value for name, value in CSV_WRITE_OPTIONS.items() if name != "header"}
    line = F.when(F.col("record_index") == 0, F.lit(",".join(columns))).otherwise(
        F.to_csv(F.struct(*columns), options))
    records.repartition(key).sortWithinPartitions(key, "record_index").select(
        key, line.alias("value")).write.mode("overwrite").partitionBy(key).text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             multi_line: bool = True) -> DataFrame:
    """Read CSV written in the source dialect with the given schema.

    ``multi_line`` allows newlines inside quoted fields; it reads each file in
    one task, so callers with one-line records may turn it off to split files.
    """
    return (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
            .schema(schema).csv(path))
