"""Trend queries over the whole bronze history, one row per channel per day.

All take ``(spark, tables_dir)`` and read ``channel_snapshots.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import history
from chanlake.operators.profile import profile_columns
from chanlake.plans.transform import read_bronze
from chanlake.sources.tables import replace_table, work_folder


def country_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day and country: channels listed and their subscriber total."""
    return history.country_daily_totals(read_bronze(spark, tables_dir))


def channel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's subscriber and view change since its previous listed day."""
    return history.channel_growth(read_bronze(spark, tables_dir))


def channel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when, and until when, each channel had its title, category, type and country."""
    return replace_table(history.channel_history(read_bronze(spark, tables_dir)),
                         f"{work_folder(spark, 'history')}/gold/channel_history")


def fact_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's figures on every listed day, with the start of its period then."""
    return replace_table(history.fact_channel_daily(read_bronze(spark, tables_dir)),
                         f"{work_folder(spark, 'history')}/gold/fact_channel_daily")


def country_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country performance mart as it stood after every load day."""
    return replace_table(history.country_mart_history(read_bronze(spark, tables_dir)),
                         f"{work_folder(spark, 'history')}/gold/country_mart_history")


def profile_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct, smallest, largest and mean values of every column per load day."""
    return profile_columns(read_bronze(spark, tables_dir))
