"""The ingest half: raw deliveries to cleaned CSV, dated landing folders and bronze.

Each delivered file is one row of ``source_files`` (its bytes in ``content``).
Files are split into records on executors; everything after the split is
Spark expressions and writes, and no record passes through the driver. The
driver only sees small metadata: the list of days a run touches.

Layout under a run folder:

* ``cleaned/``                                     parsed and cleaned deliveries
* ``raw/channel_stats/<day>/<file name>``          landed CSV, one file a delivery
* ``bronze/channel_snapshots/load_date=<day>/``    typed Parquet
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions import blank_to_null as blank_cell_to_null
from chanlake.functions import na_tokens_to_null as token_cell_to_null
from chanlake.functions import is_integer_literal, is_number_literal
from chanlake.operators import corrections
from chanlake.operators.silver import best_rows_per_day, channel_key_text, stg_channel
from chanlake.plans import transform
from chanlake.schemas import BRONZE_COLUMNS, LOADED_BRONZE_TYPES, LOAD_DATE, NOTES, ddl
from chanlake.sources import deliveries as dv
from chanlake.sources.csv_files import CSV_READ_OPTIONS, read_csv, write_csv, write_csv_files
from chanlake.sources.files import children, cleared, move, staging_folder
from chanlake.sources.quarantine import account, sifted_files
from chanlake.streaming import deliveries_stream
from chanlake.sources.tables import (
    days_with_rows,
    overwrite_days,
    read_days,
    read_table,
    replace_table,
    table_path,
    work_folder,
    write_partitioned,
)

SOURCE_FILES = "source_files"
ARCHIVES = "archive_uploads"
LANDING = "raw/channel_stats"
BRONZE = "bronze/channel_snapshots"

# Text columns of a cleaned record, in file order.
CLEANED_TEXT = [*BRONZE_COLUMNS, NOTES]
LANDED_COLUMNS = ["record_index", *CLEANED_TEXT]
LANDED_DDL = ("file_name string, record_index bigint, "
              + ", ".join(f"`{c}` string" for c in CLEANED_TEXT) + f", {LOAD_DATE} date")
CLEANED_DDL = ("record_index bigint, " + ", ".join(f"`{c}` string" for c in CLEANED_TEXT)
               + f", {LOAD_DATE} date, file_id bigint")

# Rows of one day that a task takes when best rows are stored.
PART_ROWS = 250_000

DEFAULT_FIRST_DAY = date(2024, 3, 1)
DEFAULT_LAST_DAY = date(2024, 3, 31)


def read_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE_FILES)


def delivery_days(files: DataFrame) -> list[date]:
    """The distinct snapshot days of a set of deliveries (one small aggregate)."""
    return sorted(r[0] for r in files.select("snapshot_date").distinct().collect())


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day, how many deliveries came, how many late or replaced."""
    return dv.delivery_summary(read_source_files(spark, tables_dir))


def correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels and cells that each corrected delivery changed against the one it replaced."""
    files, folder = read_source_files(spark, tables_dir), work_folder(spark, "corrections")
    pairs = replace_table(corrections.replacements(files), f"{folder}/pairs")
    compared = files.join(pairs.select(F.explode(F.array("file_id", "replaced_file_id")).alias(
        "file_id")), "file_id", "left_semi")
    # Each delivery can be compared twice, as the new one and as the old one, but is parsed once.
    cleaned = write_partitioned(dv.clean_files(compared), f"{folder}/cleaned")
    return corrections.correction_report(pairs, dv.records_of(cleaned))


# Raw scans and cell-level cleaning.

def raw_cells(files: DataFrame) -> DataFrame:
    """One row per (data record, header column) of every delivery, verbatim."""
    records = dv.parse_files(files)
    return dv.cells(records, ["file_id"]).select("file_id", "record_index", "column_name",
                                                  "value")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file read as CSV with a header; values as text, uncleaned."""
    return raw_cells(read_source_files(spark, tables_dir))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised header names of every delivered file, by position."""
    return dv.normalized_headers(read_source_files(spark, tables_dir))


def na_tokens_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = csv_scan(spark, tables_dir)
    return cells.withColumn("value", token_cell_to_null("value"))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = csv_scan(spark, tables_dir)
    return cells.withColumn("value", blank_cell_to_null("value"))


def stamp_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data record's load_date: its delivery's snapshot day."""
    cleaned = dv.records_of(dv.clean_files(read_source_files(spark, tables_dir)))
    return cleaned.select("file_id", "record_index", LOAD_DATE)


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV cells of every ``.csv`` member of every uploaded zip archive."""
    parsed = dv.parse_archives(read_table(spark, tables_dir, ARCHIVES))
    return dv.cells(parsed, ["archive_id", "member"]).select(
        "archive_id", "member", "record_index", "column_name", "value")


# Clean, land, load.

def write_cleaned(files: DataFrame, folder: str) -> DataFrame:
    """Clean every delivery and write it as one CSV file, in a folder per file_id.

    A file without records is written with its header only. Returns the cleaned files read
    back: file_id, record_index, the 25 bronze columns and notes as text, load_date.
    """
    path = f"{folder}/cleaned"
    write_csv_files(dv.clean_files(files), path, "file_id", [*LANDED_COLUMNS, LOAD_DATE])
    back = read_csv(files.sparkSession, path, CLEANED_DDL)
    return back.select("file_id", *LANDED_COLUMNS, LOAD_DATE)


def clean_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw file cleaned alone, written as a cleaned CSV, and read back."""
    return write_cleaned(read_source_files(spark, tables_dir), work_folder(spark, "clean"))


def current_cleaned(files: DataFrame, days: list[date], folder: str) -> DataFrame:
    """The cleaned current deliveries of ``days``, parsed once and stored under ``folder``."""
    day_values = [F.lit(d).cast("date") for d in days]
    current = dv.current_deliveries(files.where(F.col("snapshot_date").isin(*day_values)))
    return write_partitioned(dv.clean_files(current), f"{folder}/cleaned")


def _landed_name(file_name: str) -> str:
    """``file_name``, with marks in place of what hides a file from readers or is no path."""
    name = file_name.replace(":", "%3A")
    return "/".join(f"%{ord(part[0]):02X}{part[1:]}" if part[:1] in ("_", ".") else part
                    for part in name.split("/"))


def land_days(cleaned: DataFrame, landing_root: str, days: list[date]) -> None:
    """Land cleaned deliveries as CSV, replacing the folders of ``days`` whole.

    A day's folder is named yyyy-MM-dd and holds exactly its current deliveries, each under
    its file name, also those without records. All files are complete before the first
    folder changes. The driver gets the names of the deliveries.
    """
    spark = cleaned.sparkSession
    names = cleaned.where("record_index = 0").select("file_id", LOAD_DATE, "file_name").collect()
    outside = sorted({row[LOAD_DATE] for row in names} - set(days))
    if outside:
        raise ValueError(f"deliveries dated outside the target days: {outside}")
    with staging_folder(spark, landing_root) as staged:
        write_csv_files(cleaned, staged, "file_id", ["file_name", *LANDED_COLUMNS, LOAD_DATE])
        for day in days:
            cleared(spark, f"{landing_root}/{day}")
        for row in names:
            part, = children(spark, f"{staged}/file_id={row['file_id']}")
            move(spark, part, f"{landing_root}/{row[LOAD_DATE]}/{_landed_name(row['file_name'])}")


def read_landing(spark: SparkSession, landing_root: str,
                 days: list[date] | None = None) -> DataFrame:
    """The landed records of ``days`` (default: all) read back: load_date, file_name,
    record_index, text columns."""
    folders = [f"{landing_root}/{day}" for day in days] if days else landing_root
    landed = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
              .option("recursiveFileLookup", "true").schema(LANDED_DDL).csv(folders))
    return landed.select(LOAD_DATE, "file_name", *LANDED_COLUMNS)


def land_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's current deliveries under dated folders and read them back."""
    files = read_source_files(spark, tables_dir)
    folder, days = work_folder(spark, "land"), delivery_days(files)
    root = f"{folder}/{LANDING}"
    land_days(current_cleaned(files, days, folder), root, days)
    return read_landing(spark, root)


def load_days(spark: SparkSession, landing_root: str, bronze_path: str, days: list[date]) -> None:
    """Type the landed records of ``days`` and replace those bronze partitions."""
    landed = read_landing(spark, landing_root, days)
    overwrite_days(dv.type_bronze(landed), bronze_path, days, days_with_rows(landed))


def read_bronze_table(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The day-partitioned bronze table, columns in bronze order."""
    return (spark.read.schema(ddl(LOADED_BRONZE_TYPES)).parquet(bronze_path)
            .select(*[name for name, _ in LOADED_BRONZE_TYPES]))


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, then load every delivered day into a day-partitioned bronze table."""
    files = read_source_files(spark, tables_dir)
    folder = work_folder(spark, "load")
    days = delivery_days(files)
    land_days(current_cleaned(files, days, folder), f"{folder}/{LANDING}", days)
    load_days(spark, f"{folder}/{LANDING}", f"{folder}/{BRONZE}", days)
    return read_bronze_table(spark, f"{folder}/{BRONZE}")


def typed_current_records(files: DataFrame) -> DataFrame:
    """Bronze rows straight from deliveries: current files, cleaned and typed."""
    current = dv.current_deliveries(files)
    return dv.type_bronze(dv.records_of(dv.clean_files(current)))


def backfill(files: DataFrame, bronze_path: str) -> DataFrame:
    """Write the whole bronze history from every delivery, one partition per day."""
    return write_partitioned(typed_current_records(files), bronze_path)


def backfill_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_folder(spark, 'backfill')}/{BRONZE}"
    backfill(read_source_files(spark, tables_dir), path)
    return read_bronze_table(spark, path)


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every current delivery, whatever it holds, and account for each.

    Records that bronze can take go to ``bronze/channel_snapshots`` by day; the others, and
    deliveries that cannot be read at all, to ``quarantine`` with their cells and the reason.
    """
    folder = work_folder(spark, "quarantine")
    sifted = write_partitioned(
        sifted_files(dv.current_deliveries(read_source_files(spark, tables_dir))), f"{folder}/sifted")
    good = sifted.where("record_index > 0 and reason is null")
    write_partitioned(dv.type_bronze(good), f"{folder}/{BRONZE}")
    replace_table(sifted.where("reason is not null").select(
        "file_id", LOAD_DATE, "file_name", "record_index", "raw", "reason"), f"{folder}/quarantine")
    return account(sifted)


def load_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze from every CSV member of all zip archives, by the day the member was changed."""
    path = f"{work_folder(spark, 'archives')}/{BRONZE}"
    members = dv.archived_files(read_table(spark, tables_dir, ARCHIVES))
    write_partitioned(dv.type_bronze(dv.records_of(dv.clean_files(members))), path)
    return read_bronze_table(spark, path)


def load_csv_folder(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Bronze from the raw CSV files under ``csv_folder``, one subfolder yyyy-MM-dd a day.

    ``extra_columns`` lists the columns of a record's file that bronze has no place for.
    """
    cleaned = dv.clean_files(dv.folder_files(spark, csv_folder), keep_extra=True)
    return write_partitioned(dv.type_bronze(dv.records_of(cleaned), "extra_columns"),
                             f"{work_folder(spark, 'csv-folder')}/{BRONZE}")


# The bronze history as a day-partitioned table.

def store_bronze(history: DataFrame, bronze_path: str) -> DataFrame:
    """Store a bronze history by load_date, adding an empty notes column if absent."""
    if NOTES not in history.columns:
        history = history.withColumn(NOTES, F.lit(None).cast("string"))
    names = [name for name, _ in LOADED_BRONZE_TYPES]
    return write_partitioned(history.select(*names), bronze_path)


def _stored_history(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[str, str]:
    folder = work_folder(spark, purpose)
    path = f"{folder}/{BRONZE}"
    store_bronze(transform.read_bronze(spark, tables_dir), path)
    return folder, path


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze history stored by day, then scanned over all partitions."""
    _, path = _stored_history(spark, tables_dir, "scan")
    return read_bronze_table(spark, path).drop(NOTES)


def bronze_days_scan(spark: SparkSession, tables_dir: str, first: date = DEFAULT_FIRST_DAY,
                     last: date = DEFAULT_LAST_DAY) -> DataFrame:
    """Rows of the bronze history whose load_date lies in [first, last].

    The bounds reach the scan, as a partition filter where the table is stored by day.
    """
    names = [name for name, _ in LOADED_BRONZE_TYPES if name != NOTES]
    return read_days(spark, table_path(tables_dir, "channel_snapshots"), first, last).select(*names)


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace, in the stored bronze history, every day that has deliveries."""
    folder, path = _stored_history(spark, tables_dir, "overwrite")
    replace_delivered_days(read_source_files(spark, tables_dir), path, folder)
    return read_bronze_table(spark, path)


def replace_delivered_days(files: DataFrame, bronze_path: str, folder: str) -> DataFrame:
    """Replace every day of ``files`` in the bronze table; returns the cleaned new records."""
    days = delivery_days(files)
    records = dv.records_of(current_cleaned(files, days, folder))
    overwrite_days(dv.type_bronze(records), bronze_path, days, days_with_rows(records))
    return records


def store_best_rows(bronze: DataFrame, best_path: str) -> DataFrame:
    """Store each day's best row per channel by day, moving every row only once."""
    largest = bronze.groupBy(LOAD_DATE).count().agg(F.max("count")).first()[0] or 0
    return write_partitioned(best_rows_per_day(bronze, 1 + largest // PART_ROWS), best_path,
                             gathered=True)


def merge_deliveries(files: DataFrame, bronze_path: str, best_path: str, silver_path: str,
                     folder: str) -> DataFrame:
    """Replace the days of ``files`` in bronze and merge the change into stored silver.

    ``best_path`` holds each day's best row per channel, by day; the days of ``files`` are
    replaced there too. Silver is worked out again from these rows, without the other days
    of bronze, and only for channels that the new records name or whose silver row came from
    a replaced day. All other rows of silver stay.
    """
    spark, days = files.sparkSession, delivery_days(files)
    records = replace_delivered_days(files, bronze_path, folder)
    best = best_rows_per_day(dv.type_bronze(records))
    overwrite_days(best, best_path, days, days_with_rows(records.where("youtuber is not null")))
    silver = spark.read.parquet(silver_path)
    name = F.coalesce(F.lower("channel_name"), F.lit(""))
    replaced = silver.where(F.col(LOAD_DATE).isin(days)).select(name)
    named = records.where("youtuber is not null").select(channel_key_text().alias("channel"))
    touched = replace_table(named.union(replaced).distinct(), f"{folder}/touched")
    again = read_bronze_table(spark, best_path).join(
        touched, channel_key_text() == touched["channel"], "left_semi")
    kept = silver.join(touched, name == touched["channel"], "left_anti")
    return replace_table(kept.unionByName(stg_channel(again)), silver_path)


def merge_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver of the bronze history, brought up to date with all deliveries."""
    folder, path = _stored_history(spark, tables_dir, "merge")
    best = store_best_rows(read_bronze_table(spark, path), f"{folder}/best")
    transform.write_silver(best, folder)
    return merge_deliveries(read_source_files(spark, tables_dir), path, f"{folder}/best",
                            f"{folder}/silver/stg_channel", folder)


# Type detection.

def detected_types(landed: DataFrame, present: DataFrame) -> DataFrame:
    """Per landed day and present column: bigint, double or string, from all values.

    One aggregation pass per day computes, for every column, how many values
    are non-NULL, integer literals within 64 bits, and number literals; the
    small result is then unpivoted. ``present`` lists (load_date, column_name).
    """
    aggs = []
    for c in CLEANED_TEXT:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count(F.when(is_integer_literal(v), 1)).alias(f"{c}__int"),
            F.count(F.when(is_number_literal(v), 1)).alias(f"{c}__num"),
        ]
    per_day = landed.groupBy(LOAD_DATE).agg(*aggs)
    stacked = per_day.select(LOAD_DATE, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__int").alias("n_int"), F.col(f"{c}__num").alias("n_num"))
        for c in CLEANED_TEXT])).alias("s")).select(LOAD_DATE, "s.*")
    detected = present.join(stacked, [LOAD_DATE, "column_name"], "left")
    kind = (F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, "string")
            .when(F.col("n_int") == F.col("n"), "bigint")
            .when(F.col("n_num") == F.col("n"), "double")
            .otherwise("string"))
    return detected.select(LOAD_DATE, "column_name", kind.alias("detected_type"))


def load_autodetect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types of each landed day, detected from that day's values."""
    files = read_source_files(spark, tables_dir)
    folder, days = work_folder(spark, "detect"), delivery_days(files)
    root = f"{folder}/{LANDING}"
    cleaned = current_cleaned(files, days, folder)
    land_days(cleaned, root, days)
    heads = cleaned.where("record_index = 0").select(
        LOAD_DATE, F.explode("names").alias("column_name"))
    present = heads.where(F.col("column_name").isin(*CLEANED_TEXT)).distinct()
    return detected_types(read_landing(spark, root), present)


# Silver sinks.

def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as CSV with a header and read back with silver's types."""
    silver = transform.stg_channel(spark, tables_dir)
    path = f"{work_folder(spark, 'csv')}/stg_channel"
    write_csv(silver, path)
    return read_csv(spark, path, silver.schema)


def replace_table_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver materialised twice at one path; the second write replaces the first."""
    silver = transform.stg_channel(spark, tables_dir)
    path = f"{work_folder(spark, 'replace')}/stg_channel"
    replace_table(silver, path)
    return replace_table(silver, path)


# The daily run.

def daily_refresh(spark: SparkSession, files: DataFrame, bronze_path: str, folder: str,
                  day: date) -> DataFrame:
    """One logical day: land and load its deliveries, then rebuild the transform half.

    Bronze day ``day`` is replaced; other days stay. Silver, dimensions, fact
    and marts are rebuilt from the whole bronze table as full replacements.
    Returns one row per written table with its row count.
    """
    landing = f"{folder}/{LANDING}"
    land_days(current_cleaned(files, [day], folder), landing, [day])
    load_days(spark, landing, bronze_path, [day])
    bronze = read_bronze_table(spark, bronze_path)
    tables = transform.build_gold(spark, bronze, folder)
    marts = transform.write_marts(tables)
    written = [("bronze", bronze), ("stg_channel", tables.silver),
               ("dim_country", tables.dim_country), ("dim_category", tables.dim_category),
               ("dim_channel", tables.dim_channel), ("fact_channel_metrics", tables.fact),
               *marts.items()]
    return transform.table_counts(written)


def run_daily_refresh(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """The daily run for ``day`` (default: the newest delivered day) over the stored history."""
    files = read_source_files(spark, tables_dir)
    if day is None:
        day = files.agg(F.max("snapshot_date")).first()[0]
    folder, path = _stored_history(spark, tables_dir, "daily")
    return daily_refresh(spark, files, path, folder, day)


# Streaming.

def ingest_new_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every delivery of ``source_files`` into a fresh bronze table; read it back.

    The stream stops once all present deliveries are processed; started again
    with the same folder it would resume from its checkpoint.
    """
    folder = work_folder(spark, "stream")
    bronze_path = f"{folder}/{BRONZE}"
    # As a pattern, the path takes a single file as well as a folder of files.
    deliveries_stream.ingest_available(
        spark, table_path(tables_dir, SOURCE_FILES) + "*", bronze_path, f"{folder}/state",
        f"{folder}/checkpoint")
    return read_bronze_table(spark, bronze_path)
