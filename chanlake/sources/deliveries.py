"""Raw deliveries: from binary CSV cells to cleaned, landed and typed records.

``source_files`` holds one row per delivered file. Splitting a file into
records runs on executors (``chanlake.sources.csv_records``); header names,
cell cleaning, typing and writing are Spark expressions on the result.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions import clean_cell, to_double, to_int64
from chanlake.operators.ranking import latest_per_key
from chanlake.schemas import BRONZE_COLUMNS, BRONZE_TYPES, LOAD_DATE, NOTES
from chanlake.sources import csv_ranges, csv_records

# The splitter travels with its tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(csv_ranges)
cloudpickle.register_pickle_by_value(csv_records)

TEXT_COLUMNS = [*BRONZE_COLUMNS, NOTES]

KEYS_DDL = "file_id bigint, snapshot_date date, file_name string, arrived_at timestamp, "
ARCHIVE_PARSED_DDL = "archive_id bigint, member string, " + csv_records.RECORDS_DDL


def current_deliveries(files: DataFrame) -> DataFrame:
    """Per (snapshot_date, file_name), the delivery that arrived last.

    A later delivery of the same file is a corrected replacement. The choice is
    made on the small metadata columns; file contents are read once, by the
    semi-join that keeps the chosen ids. Equal arrival times go to the larger
    file_id.
    """
    meta = files.select("file_id", "snapshot_date", "file_name", "arrived_at")
    chosen = latest_per_key(
        meta, ["snapshot_date", "file_name"],
        [F.col("arrived_at").desc(), F.col("file_id").desc()],
    ).select("file_id")
    return files.join(chosen, "file_id", "left_semi")


def delivery_summary(files: DataFrame) -> DataFrame:
    """Per snapshot day: deliveries, distinct file names, late and superseded deliveries.

    A delivery is late when it arrived on a later day than the one it belongs
    to, and superseded when a later delivery of the same file name replaced
    it. Only metadata columns are read; file contents stay on storage.
    """
    late = F.col("arrived_at") >= F.to_timestamp(F.date_add("snapshot_date", 1))
    return files.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("file_names"),
        F.count(F.when(late, 1)).alias("late_deliveries"),
        F.max("arrived_at").alias("last_arrival"),
    ).withColumn("superseded_deliveries", F.col("deliveries") - F.col("file_names"))


def spread_files(files: DataFrame, *key: str) -> DataFrame:
    """``files`` hashed on ``key``, so that parsing, the costly step, runs on all task slots."""
    spark = files.sparkSession
    partitions = max(spark.sparkContext.defaultParallelism,
                     int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(partitions, *key)


def _parsed(files: DataFrame, parser, columns: str) -> DataFrame:
    cols = files.select("file_id", "snapshot_date", "file_name", "arrived_at", "encoding",
                        "content")
    parts = cols.mapInArrow(csv_ranges.cut_files, T.StructType(
        [*cols.schema.fields, *T.StructType.fromDDL(csv_ranges.RANGE_DDL).fields]))
    # Members of one archive share its file_id.
    return spread_files(parts, "file_id", "file_name", "part").mapInArrow(parser, KEYS_DDL + columns)


def parse_files(files: DataFrame) -> DataFrame:
    """Records of every delivered file as written (see ``csv_records``)."""
    return _parsed(files, csv_records.parse_deliveries, csv_records.RECORDS_DDL)


def archive_members(archives: DataFrame) -> DataFrame:
    """The CSV members of zip archives, still packed, spread over tasks one by one."""
    cols = archives.select("archive_id", "uploaded_at", "content")
    return spread_files(cols.mapInArrow(csv_records.list_members, csv_records.MEMBER_DDL),
                        "archive_id", "member")


def parse_archives(archives: DataFrame) -> DataFrame:
    """Header and records of every CSV member of every zip archive."""
    return archive_members(archives).mapInArrow(csv_records.parse_members, ARCHIVE_PARSED_DDL)


def cells(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (record, header column): column_name as written, value verbatim."""
    exploded = records.select(*keys, "record_index", "fields",
                              F.posexplode("header").alias("pos", "column_name"))
    return exploded.select(*keys, "record_index", "column_name",
                           F.get(F.col("fields"), F.col("pos")).alias("value"))


def normalized_headers(files: DataFrame) -> DataFrame:
    """One row per header column of each file: position, raw and normalised name."""
    heads = _parsed(files, csv_records.parse_headers, "header array<string>, names array<string>")
    return heads.select("file_id", F.posexplode(F.arrays_zip("header", "names")).alias(
        "pos", "h")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("h.header").alias("raw_name"), F.col("h.names").alias("column_name"))


def archived_files(archives: DataFrame) -> DataFrame:
    """The CSV members of zip archives as deliveries, ``file_id`` being the archive's."""
    return archive_members(archives).mapInArrow(
        csv_records.unpack_members, KEYS_DDL + "encoding string, content binary")


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The UTF-8 files of a folder as deliveries; each lies in a subfolder yyyy-MM-dd, its day."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*/*")
    day = F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)
    return files.select(
        F.xxhash64("path").alias("file_id"), day.cast("date").alias("snapshot_date"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.lit("utf-8").alias("encoding"),
        "content", F.col("modificationTime").alias("arrived_at"))


def clean_files(files: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Every delivered file cleaned, in one pass over its bytes.

    Columns: file keys, record_index, names, 25 text columns, notes, load_date. A row
    with record_index 0 opens each file and lists its column names; it has no data. A
    cell is NULL when empty, blank or a missing-value token, and otherwise kept
    verbatim. ``load_date`` is the delivery's snapshot_date; a load_date column in the
    file is not kept. Two headers of one file that normalise to one name fail.

    ``keep_extra`` gives ``extra_columns`` in place of notes: name and cleaned value of
    every column of the file beside the 25, ordered by name.
    """
    wanted = BRONZE_COLUMNS if keep_extra else TEXT_COLUMNS
    columns = ["record_index bigint, names array<string>", *(f"`{c}` string" for c in wanted)]
    extra = []
    if keep_extra:
        columns += [f"{c} array<string>" for c in csv_records.EXTRA]
        extra = [F.zip_with(*csv_records.EXTRA, lambda name, value: F.struct(
            name.alias("name"), clean_cell(value).alias("value"))).alias("extra_columns")]
    parser = csv_records.parse_columns(wanted, LOAD_DATE if keep_extra else None)
    return _parsed(files, parser, ", ".join(columns)).select(
        "file_id", "file_name", "arrived_at", "record_index", "names",
        *[clean_cell(c).alias(c) for c in wanted], *extra, F.col("snapshot_date").alias(LOAD_DATE))


def records_of(cleaned: DataFrame) -> DataFrame:
    """The data records of ``clean_files``."""
    return cleaned.where("record_index > 0").drop("names")


def type_bronze(landed: DataFrame, extra: str = NOTES) -> DataFrame:
    """Cast landed text to bronze's pinned types.

    rank, subscribers and uploads become bigint, rounded half away from zero
    ('2006.0' is 2006, '2.28E+11' is 228000000000); other numbers become
    double; text and the column ``extra`` are unchanged. A malformed or out-of-range
    number fails.
    """
    typed = []
    for name, dtype in BRONZE_TYPES:
        if dtype == "bigint":
            typed.append(to_int64(name).alias(name))
        elif dtype == "double":
            typed.append(to_double(name).alias(name))
        else:
            typed.append(F.col(name))
    return landed.select(*typed, F.col(extra), F.col(LOAD_DATE))
