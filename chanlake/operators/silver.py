"""Silver: one cleaned, typed row per channel, the newest over all history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import clean_text, double_to_int64, to_int64, trim_whitespace
from chanlake.operators.ranking import latest_per_key
from chanlake.schemas import BRONZE_COLUMNS


def channel_key_text():
    """The deduplication key: the raw name trimmed and lower-cased."""
    return F.lower(trim_whitespace("youtuber"))


def latest_snapshot_rows(bronze: DataFrame) -> DataFrame:
    """One whole bronze row per normalised channel name.

    Rows without a name are dropped (a blank name is a name: all blank names
    form one group). Each group keeps its newest ``load_date``, then its lowest
    ``rank`` with NULL first; remaining ties go to the raw columns in source
    order, so the choice is repeatable. No date filter: a channel missing from
    newer days keeps its older row.
    """
    return _first_rows(bronze, [channel_key_text()])


def best_rows_per_day(bronze: DataFrame, parts: int | None = None) -> DataFrame:
    """One whole bronze row per day and normalised channel name: the one that silver would
    take if there were no other day. Silver over these rows equals silver over ``bronze``.

    With ``parts`` each day's rows end in at most so many tasks, so they can be stored by day
    without moving again.
    """
    if parts is None:
        return _first_rows(bronze, ["load_date", channel_key_text()])
    part = "__part"
    dealt = bronze.withColumn(part, F.pmod(F.xxhash64(channel_key_text()), F.lit(parts)))
    return _first_rows(dealt.repartition("load_date", part),
                       ["load_date", part, channel_key_text()]).drop(part)


def _first_rows(bronze: DataFrame, key: list) -> DataFrame:
    order = [F.col(s.name).desc() if s.direction == "DESC" else F.col(s.name).asc_nulls_first()
             for s in silver_order()]
    return latest_per_key(bronze.where(F.col("youtuber").isNotNull()), key, order)


class SortKey(NamedTuple):
    name: str
    direction: str  # SQL spelling: "DESC" or "ASC NULLS FIRST"


def silver_order() -> list[SortKey]:
    """Order within a channel name: newest day, lowest rank, then every raw column."""
    keys = [SortKey("load_date", "DESC"), SortKey("rank", "ASC NULLS FIRST")]
    return keys + [SortKey(c, "ASC NULLS FIRST") for c in BRONZE_COLUMNS if c != "rank"]


def to_silver(rows: DataFrame) -> DataFrame:
    """Project bronze rows into silver's names, order and types."""
    return rows.select(
        F.col("rank").cast("bigint").alias("rank"),
        clean_text("youtuber").alias("channel_name"),
        clean_text("title").alias("channel_title"),
        clean_text("category").alias("category"),
        clean_text("channel_type").alias("channel_type"),
        clean_text("country").alias("country"),
        clean_text("abbreviation").alias("country_code"),
        to_int64("subscribers").alias("subscribers"),
        double_to_int64("video_views").alias("video_views"),
        to_int64("uploads").alias("uploads"),
        double_to_int64("video_views_for_the_last_30_days").alias("video_views_last_30_days"),
        double_to_int64("subscribers_for_last_30_days").alias("subscribers_last_30_days"),
        F.col("lowest_monthly_earnings"),
        F.col("highest_monthly_earnings"),
        F.col("lowest_yearly_earnings"),
        F.col("highest_yearly_earnings"),
        double_to_int64("created_year").alias("created_year"),
        clean_text("created_month").alias("created_month"),
        double_to_int64("created_date").alias("created_day"),
        F.col("gross_tertiary_education_enrollment").alias("education_enrollment_pct"),
        double_to_int64("population").alias("country_population"),
        F.col("unemployment_rate").alias("country_unemployment_rate"),
        double_to_int64("urban_population").alias("country_urban_population"),
        F.col("latitude").alias("country_latitude"),
        F.col("longitude").alias("country_longitude"),
        F.col("load_date"),
    )


def stg_channel(bronze: DataFrame) -> DataFrame:
    """Silver over a bronze history: deduplicate, then clean and cast."""
    return to_silver(latest_snapshot_rows(bronze))
