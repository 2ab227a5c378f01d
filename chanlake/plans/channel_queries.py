"""Single-operator queries over the bronze history and silver.

Each shows one building block of the pipeline (a projection, filter, join key,
aggregate, window or sort) on the real tables, with the same expressions the
pipeline uses. All take ``(spark, tables_dir)`` and read
``channel_snapshots.parquet`` from ``tables_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions import (
    checked_sum,
    clean_text,
    null_safe_key,
    round_half_away,
    safe_divide,
    surrogate_key,
    double_to_int64,
    trim_whitespace,
)
from chanlake.operators.means import group_with_means
from chanlake.operators.ranking import number_rows_by_range
from chanlake.operators.ranking import top_n_per_group as keep_top_n
from chanlake.operators.silver import (
    channel_key_text,
    latest_snapshot_rows,
    silver_order,
    to_silver,
)
from chanlake.operators.silver import stg_channel as silver_rows
from chanlake.plans.transform import read_bronze
from chanlake.schemas import BRONZE_COLUMNS, LOAD_DATE, SILVER_COLUMNS
from chanlake.sources.tables import work_folder

DEFAULT_COUNTRIES = ("United States", "India", "Brazil")

# Bronze source names that silver renames; every other column keeps its name.
SILVER_NAMES = {
    "youtuber": "channel_name",
    "title": "channel_title",
    "abbreviation": "country_code",
    "video_views_for_the_last_30_days": "video_views_last_30_days",
    "subscribers_for_last_30_days": "subscribers_last_30_days",
    "created_date": "created_day",
    "gross_tertiary_education_enrollment": "education_enrollment_pct",
    "population": "country_population",
    "unemployment_rate": "country_unemployment_rate",
    "urban_population": "country_urban_population",
    "latitude": "country_latitude",
    "longitude": "country_longitude",
}


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bronze(spark, tables_dir).select(*BRONZE_COLUMNS, LOAD_DATE)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_rows(read_bronze(spark, tables_dir))


# Projections and filters over bronze.

def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze columns under silver's names and in silver's order, values unchanged."""
    bronze = _bronze(spark, tables_dir)
    by_silver_name = {SILVER_NAMES.get(c, c): c for c in bronze.columns}
    return bronze.select(*[F.col(by_silver_name[n]).alias(n) for n in SILVER_COLUMNS])


def select_except(spark: SparkSession, tables_dir: str,
                  drop: Sequence[str] = ("title", "rank")) -> DataFrame:
    return _bronze(spark, tables_dir).drop(*drop)


def filter_not_null(spark: SparkSession, tables_dir: str, column: str = "youtuber") -> DataFrame:
    return _bronze(spark, tables_dir).where(F.col(column).isNotNull())


def filter_any_not_null(spark: SparkSession, tables_dir: str,
                        columns: Sequence[str] = ("category", "channel_type")) -> DataFrame:
    return _bronze(spark, tables_dir).dropna(how="all", subset=list(columns))


def filter_in_list(spark: SparkSession, tables_dir: str,
                   countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    return _bronze(spark, tables_dir).where(F.col("country").isin(*countries))


def filter_compare(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return _bronze(spark, tables_dir).where(F.col("rank") <= F.lit(n))


# The silver query with a named intermediate result: numbered rows, then the
# first of each key. {bronze} is the bronze history with its key column added.
SILVER_WITH_NUMBERED_ROWS = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY {order}) AS rn
  FROM {{bronze}}
  WHERE youtuber IS NOT NULL
)
SELECT * EXCEPT (rn, name_key) FROM numbered WHERE rn = 1
"""


def cte_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver through a named intermediate result; equals ``stg_channel``."""
    order = ", ".join(f"`{c.name}` {c.direction}" for c in silver_order())
    keyed = _bronze(spark, tables_dir).withColumn("name_key", channel_key_text())
    latest = spark.sql(SILVER_WITH_NUMBERED_ROWS.format(order=order), bronze=keyed)
    return to_silver(latest)


# Scalar functions, one row per bronze row.

def fn_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "youtuber", trim_whitespace("youtuber").alias("trimmed"))


def fn_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("youtuber", F.lower("youtuber").alias("lowered"))


def fn_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "category", "channel_type",
        F.concat("category", F.lit("|"), "channel_type").alias("joined"))


def fn_nullif(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "title", F.nullif("title", F.lit("")).alias("title_or_null"),
        "uploads", F.nullif("uploads", F.lit(0)).alias("uploads_or_null"))


def fn_ifnull(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "country", F.coalesce("country", F.lit("?")).alias("country_or_mark"))


def clean_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("country", clean_text("country").alias("cleaned"))


def cast_int64(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "video_views", double_to_int64("video_views").alias("views_int"),
        "created_year", double_to_int64("created_year").alias("year_int"))


def safe_divide_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "video_views", "subscribers",
        safe_divide("video_views", "subscribers").alias("views_per_subscriber"))


def fn_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratios = _bronze(spark, tables_dir).select(
        safe_divide("video_views", "subscribers").alias("ratio"))
    return ratios.select("ratio", round_half_away("ratio", 4).alias("ratio_4"),
                         round_half_away("ratio", 0).alias("ratio_0"))


def surrogate_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "youtuber", surrogate_key("youtuber").alias("channel_key"))


def null_safe_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select(
        "category", "channel_type",
        null_safe_key("category", "channel_type").alias("category_key"))


# Windows.

def row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows numbered within each load day by subscribers, most first, NULL last.

    A day can hold a large share of the history, so the numbering is spread
    over range partitions rather than one window task per day.
    """
    bronze = _bronze(spark, tables_dir).select(LOAD_DATE, "youtuber", "subscribers")
    return number_rows_by_range(bronze, LOAD_DATE, [F.col("subscribers").desc_nulls_last()],
                                "rn", work_folder(spark, "row_number"))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole bronze row per normalised channel name."""
    return latest_snapshot_rows(_bronze(spark, tables_dir))


def top_n_per_group(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-subscribed silver channels of each non-NULL country."""
    silver = _silver(spark, tables_dir).where(F.col("country").isNotNull())
    order = [F.col("subscribers").desc_nulls_last(), F.col("channel_name").asc_nulls_first()]
    ranked = keep_top_n(silver.select("country", "channel_name", "subscribers"),
                        ["country"], order, n, "country_rank")
    return ranked


# Sorts.

def sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir).select("country", "channel_name", "subscribers").orderBy(
        F.col("country").asc_nulls_first(), F.col("channel_name").asc_nulls_first())


def sort_desc_nulls_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver names by subscribers, most first, NULL last; ties by name, so reruns agree."""
    return _silver(spark, tables_dir).select("channel_name", "subscribers").orderBy(
        F.col("subscribers").desc_nulls_last(), F.col("channel_name").asc_nulls_first())


def top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` silver rows with most views in the last 30 days; that column not shown."""
    return (_silver(spark, tables_dir)
            .orderBy(F.col("video_views_last_30_days").desc_nulls_last(),
                     F.col("channel_name").asc_nulls_first())
            .limit(k)
            .select("channel_name", "country", "subscribers"))


# Aggregations.

def group_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir).groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("channel_count"),
        checked_sum("subscribers").alias("total_subscribers"))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (category, channel_type) pairs, NULL parts included."""
    return _silver(spark, tables_dir).select("category", "channel_type").distinct()


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).groupBy(LOAD_DATE).agg(
        F.count(F.lit(1)).alias("row_count"))


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).groupBy(LOAD_DATE).agg(
        checked_sum("subscribers").alias("total_subscribers"),
        checked_sum("uploads").alias("total_uploads"))


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per country, the same for any order of the rows."""
    return group_with_means(_bronze(spark, tables_dir), ["country"], {
        "avg_unemployment_rate": "unemployment_rate", "avg_latitude": "latitude"})


def agg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir).groupBy("country").agg(
        F.max("country_population").alias("max_population"),
        F.max("country_urban_population").alias("max_urban_population"))


def agg_any_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One representative country_code per non-NULL country (the smallest)."""
    return (_silver(spark, tables_dir).where(F.col("country").isNotNull())
            .groupBy("country").agg(F.min("country_code").alias("country_code")))


def agg_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    grouped = _silver(spark, tables_dir).groupBy("country", "country_population").agg(
        checked_sum("subscribers").alias("total"))
    return grouped.select("country", "country_population",
                          safe_divide("total", "country_population").alias(
                              "subscribers_per_capita"))
