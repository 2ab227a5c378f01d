"""The transform half: bronze history to silver, gold star schema, marts, reports.

Every table is written as a full replacement into a run folder and read back,
so each later step starts from stored Parquet rather than recomputing the
lineage; a lost executor costs one stage, never the whole chain.

The query functions take ``(spark, tables_dir)``: ``tables_dir`` holds the
bronze history as ``channel_snapshots.parquet``. Gold tables go under the
session's shared checkpoint folder (``chanlake.sources.tables.work_folder``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chanlake.operators import gold, reports
from chanlake.operators.key_checks import check_keys
from chanlake.operators.silver import stg_channel as silver_rows
from chanlake.sources.tables import read_table, replace_table, work_folder

BRONZE_TABLE = "channel_snapshots"

# The two tables as large as silver are stored by this key, so that joins move neither.
CHANNEL_KEY = "channel_key"
BY_CHANNEL = ("dim_channel", "fact_channel_metrics")


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned bronze history, all partitions."""
    return read_table(spark, tables_dir, BRONZE_TABLE)


@dataclass
class GoldTables:
    """Stored silver, dimension and fact tables of one build."""

    folder: str
    silver: DataFrame
    dim_channel: DataFrame
    dim_country: DataFrame
    dim_category: DataFrame
    fact: DataFrame


def write_silver(bronze: DataFrame, folder: str) -> DataFrame:
    """Silver from a bronze history, written as a full replacement."""
    return replace_table(silver_rows(bronze), f"{folder}/silver/stg_channel")


def write_dims(silver: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three dimensions from stored silver, each a full replacement."""
    return (
        replace_table(gold.dim_channel(silver), f"{folder}/gold/dim_channel", CHANNEL_KEY),
        replace_table(gold.dim_country(silver), f"{folder}/gold/dim_country"),
        replace_table(gold.dim_category(silver), f"{folder}/gold/dim_category"),
    )


def write_fact(silver: DataFrame, folder: str) -> DataFrame:
    return replace_table(gold.fact_channel_metrics(silver), f"{folder}/gold/fact_channel_metrics",
                         CHANNEL_KEY)


def build_gold(spark: SparkSession, bronze: DataFrame, folder: str | None = None) -> GoldTables:
    """Silver, dimensions and fact from a bronze history, all stored."""
    folder = folder or work_folder(spark, "gold")
    silver = write_silver(bronze, folder)
    dim_channel, dim_country, dim_category = write_dims(silver, folder)
    fact = write_fact(silver, folder)
    return GoldTables(folder, silver, dim_channel, dim_country, dim_category, fact)


def write_marts(tables: GoldTables) -> dict[str, DataFrame]:
    """The three marts from stored fact and dimensions, each a full replacement."""
    folder = tables.folder
    top = gold.mart_top_channels_by_country(
        tables.fact, tables.dim_channel, tables.dim_country, tables.dim_category)
    country = gold.mart_country_performance(tables.fact, tables.dim_country)
    category = gold.mart_category_performance(tables.fact, tables.dim_category)
    return {
        "mart_top_channels_by_country":
            replace_table(top, f"{folder}/gold/mart_top_channels_by_country"),
        "mart_country_performance":
            replace_table(country, f"{folder}/gold/mart_country_performance"),
        "mart_category_performance":
            replace_table(category, f"{folder}/gold/mart_category_performance"),
    }


# Queries of (spark, tables_dir) over the bronze history in tables_dir.

def stg_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver: one cleaned, typed row per channel, the newest over all history."""
    return write_silver(read_bronze(spark, tables_dir), work_folder(spark, "silver"))


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    folder = work_folder(spark, "gold")
    return write_silver(read_bronze(spark, tables_dir), folder), folder


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, folder = _silver(spark, tables_dir)
    return replace_table(gold.dim_country(silver), f"{folder}/gold/dim_country")


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, folder = _silver(spark, tables_dir)
    return replace_table(gold.dim_category(silver), f"{folder}/gold/dim_category")


def dim_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, folder = _silver(spark, tables_dir)
    return replace_table(gold.dim_channel(silver), f"{folder}/gold/dim_channel")


def fact_channel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, folder = _silver(spark, tables_dir)
    return write_fact(silver, folder)


def build_gold_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the three dimensions as one task; returns a row count per table."""
    silver, folder = _silver(spark, tables_dir)
    dims = write_dims(silver, folder)
    return table_counts(zip(("dim_channel", "dim_country", "dim_category"), dims))


def build_gold_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the three marts from fact and dimensions as one task; row counts."""
    marts = write_marts(build_gold(spark, read_bronze(spark, tables_dir)))
    return table_counts(marts.items())


def table_counts(tables) -> DataFrame:
    """One row per written table: its name and row count (counted on executors)."""
    frames = [df.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
              for name, df in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _gold(spark: SparkSession, tables_dir: str) -> GoldTables:
    return build_gold(spark, read_bronze(spark, tables_dir))


GOLD_BUILDERS = {
    "dim_channel": gold.dim_channel,
    "dim_country": gold.dim_country,
    "dim_category": gold.dim_category,
    "fact_channel_metrics": gold.fact_channel_metrics,
}


def _some_gold(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    """Silver, then only the named gold tables, each stored and read back."""
    silver, folder = _silver(spark, tables_dir)
    return {name: replace_table(GOLD_BUILDERS[name](silver), f"{folder}/gold/{name}",
                                CHANNEL_KEY if name in BY_CHANNEL else None) for name in names}


def mart_top_channels_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _gold(spark, tables_dir)
    mart = gold.mart_top_channels_by_country(t.fact, t.dim_channel, t.dim_country, t.dim_category)
    return replace_table(mart, f"{t.folder}/gold/mart_top_channels_by_country")


def mart_country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _some_gold(spark, tables_dir, "fact_channel_metrics", "dim_country")
    mart = gold.mart_country_performance(t["fact_channel_metrics"], t["dim_country"])
    return replace_table(mart, f"{work_folder(spark, 'gold')}/gold/mart_country_performance")


def mart_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _some_gold(spark, tables_dir, "fact_channel_metrics", "dim_category")
    mart = gold.mart_category_performance(t["fact_channel_metrics"], t["dim_category"])
    return replace_table(mart, f"{work_folder(spark, 'gold')}/gold/mart_category_performance")


def report_top_channels(spark: SparkSession, tables_dir: str,
                        countries: Sequence[str] = reports.DEFAULT_COUNTRIES) -> DataFrame:
    return reports.report_top_channels(mart_top_channels_by_country(spark, tables_dir), countries)


def report_subs_per_capita(spark: SparkSession, tables_dir: str,
                           k: int = reports.TOP_COUNTRIES) -> DataFrame:
    return reports.report_subs_per_capita(mart_country_performance(spark, tables_dir), k)


def report_views_per_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_views_per_upload(mart_category_performance(spark, tables_dir))


def join_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact joined to dim_channel on channel_key (inner)."""
    t = _some_gold(spark, tables_dir, "fact_channel_metrics", "dim_channel")
    f, d = t["fact_channel_metrics"], t["dim_channel"]
    return f.join(d, f["channel_key"] == d["channel_key"], "inner").select(
        d["channel_name"], d["channel_title"], f["load_date"], f["subscribers"],
        f["video_views"])


def join_using(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact joined to dim_country on the shared country_key, emitted once."""
    t = _some_gold(spark, tables_dir, "fact_channel_metrics", "dim_country")
    countries = t["dim_country"].select("country_key", "country",
                                                            "population")
    return t["fact_channel_metrics"].select("country_key", "subscribers", "video_views").join(
        countries, "country_key").select("country_key", "country", "population",
                                         "subscribers", "video_views")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _gold(spark, tables_dir)
    return gold.star_join(t.fact, t.dim_channel, t.dim_country, t.dim_category)


def rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver, dimensions, fact and marts whole from the bronze history.

    Returns one row per written table with its row count; every table is a
    full replacement, so rerunning after a stop gives the same tables.
    """
    t = _gold(spark, tables_dir)
    marts = write_marts(t)
    written = [("stg_channel", t.silver), ("dim_channel", t.dim_channel),
               ("dim_country", t.dim_country), ("dim_category", t.dim_category),
               ("fact_channel_metrics", t.fact), *marts.items()]
    return table_counts(written)


def category_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of a country's subscribers in the latest silver."""
    return gold.category_share_by_country(_silver(spark, tables_dir)[0])


def check_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dimensions and the fact, then count the rows that fail each key check."""
    return check_keys(_some_gold(spark, tables_dir, *GOLD_BUILDERS))
