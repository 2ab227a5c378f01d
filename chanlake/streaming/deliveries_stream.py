"""Stream newly arrived snapshot files into the day-partitioned bronze table.

A file-source stream over the folder where deliveries land as Parquet (the
``source_files`` layout) feeds ``foreachBatch``. A state folder keeps, by snapshot day, the
current deliveries seen so far (latest ``arrived_at`` per file name, ``deliveries/``) and
their cleaned records (``records/``). Each micro-batch works out the current deliveries of
the days it touches, parses those that are new, and replaces these days whole in the state
and then in bronze, typed. So batches may come in any order of arrival, a file delivered
again and again takes no more room, and a replayed batch gives the same days again.

The stream's checkpoint records which source files were processed, so a
restart resumes after the last finished batch and never reads a processed
delivery again. After the whole source has streamed, bronze equals a backfill over the
same files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanlake.operators.ranking import latest_per_key
from chanlake.schemas import LOAD_DATE, SOURCE_FILES_TYPES, ddl
from chanlake.sources import deliveries as dv
from chanlake.sources.files import exists
from chanlake.sources.tables import days_with_rows, overwrite_days, replace_table

def _held(spark: SparkSession, path: str, like: DataFrame, days: list[date]) -> DataFrame:
    """The rows of ``days`` in a state table with the columns of ``like``; none at first."""
    if not exists(spark, path):
        return like.limit(0)
    day_values = [F.lit(d).cast("date") for d in days]
    return spark.read.schema(like.schema).parquet(path).where(F.col(LOAD_DATE).isin(*day_values))


def ingest_batch(batch: DataFrame, batch_id: int, state_dir: str, bronze_path: str) -> None:
    """Bring state and bronze up to date with one micro-batch of deliveries."""
    spark = batch.sparkSession
    new = batch.select("file_id", "file_name", "arrived_at", F.col("snapshot_date").alias(LOAD_DATE))
    days = sorted(days_with_rows(new))
    if not days:
        return
    # A replayed batch may be in the state already; its deliveries count once.
    held = _held(spark, f"{state_dir}/deliveries", new, days).join(new, "file_id", "left_anti")
    current = replace_table(latest_per_key(
        held.unionByName(new), [LOAD_DATE, "file_name"],
        [F.col("arrived_at").desc(), F.col("file_id").desc()]), f"{state_dir}/current")
    fresh = dv.records_of(dv.clean_files(batch.join(current, "file_id", "left_semi")))
    kept = _held(spark, f"{state_dir}/records", fresh, days).join(
        new, "file_id", "left_anti").join(current, "file_id", "left_semi")
    records = replace_table(kept.unionByName(fresh), f"{state_dir}/changed")
    there = days_with_rows(records)
    overwrite_days(records, f"{state_dir}/records", days, there)
    overwrite_days(current, f"{state_dir}/deliveries", days, days)
    overwrite_days(dv.type_bronze(records), bronze_path, days, there)


def start_ingest(spark: SparkSession, source_dir: str, bronze_path: str, state_dir: str,
                 checkpoint_path: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream from the files matching ``file_glob`` in ``source_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = (spark.readStream.schema(ddl(SOURCE_FILES_TYPES))
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, state_dir, bronze_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_available(spark: SparkSession, source_dir: str, bronze_path: str, state_dir: str,
                     checkpoint_path: str, file_glob: str = "*.parquet") -> None:
    """Process every delivery not yet processed, then stop."""
    query = start_ingest(spark, source_dir, bronze_path, state_dir, checkpoint_path, file_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
