"""Gold star schema: three dimensions, one fact and three marts.

Keys are recomputed from text (``chanlake.functions.keys``) in dimensions and
fact alike, so the fact is a projection of silver with no lookup join.
Dimensions group on the exact text but key the lower-cased text, so spellings
that differ only in case are separate rows sharing one key; a fact row joins
every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import checked_sum, null_safe_key, safe_divide, surrogate_key
from chanlake.operators.means import group_with_means
from chanlake.operators.ranking import top_n_per_group

TOP_CHANNELS_PER_COUNTRY = 10


def channel_key():
    return surrogate_key("channel_name")


def country_key():
    return null_safe_key("country")


def category_key():
    return null_safe_key("category", "channel_type")


def dim_country(silver: DataFrame) -> DataFrame:
    """One row per distinct non-NULL country, case-sensitive.

    ``country_code`` is one of the group's codes (the smallest, so reruns
    agree); populations take the maximum and the rates and coordinates the
    mean of non-NULL values, the same for any order of the rows.
    """
    grouped = group_with_means(
        silver.where(F.col("country").isNotNull()), ["country"],
        {"unemployment_rate": "country_unemployment_rate",
         "education_enrollment_pct": "education_enrollment_pct",
         "latitude": "country_latitude", "longitude": "country_longitude"},
        {"country_code": (F.min("country_code"), F.min),
         "population": (F.max("country_population"), F.max),
         "urban_population": (F.max("country_urban_population"), F.max)})
    return grouped.select(
        country_key().alias("country_key"),
        "country", "country_code", "population", "urban_population",
        "unemployment_rate", "education_enrollment_pct", "latitude", "longitude",
    )


def dim_category(silver: DataFrame) -> DataFrame:
    """Distinct (category, channel_type) pairs with at least one part present."""
    pairs = (
        silver.select("category", "channel_type")
        .dropna(how="all", subset=["category", "channel_type"])
        .distinct()
    )
    return pairs.select(category_key().alias("category_key"), "category", "channel_type")


def dim_channel(silver: DataFrame) -> DataFrame:
    """One row per silver row: its own key and its country and category keys."""
    return silver.select(
        channel_key().alias("channel_key"),
        "channel_name",
        "channel_title",
        country_key().alias("country_key"),
        category_key().alias("category_key"),
        "created_year",
        "created_month",
        "created_day",
    )


def fact_channel_metrics(silver: DataFrame) -> DataFrame:
    """One metrics row per silver row, with two per-channel ratios."""
    return silver.select(
        channel_key().alias("channel_key"),
        country_key().alias("country_key"),
        category_key().alias("category_key"),
        "load_date",
        F.col("rank").alias("overall_rank"),
        "subscribers",
        "video_views",
        "uploads",
        "subscribers_last_30_days",
        "video_views_last_30_days",
        "lowest_monthly_earnings",
        "highest_monthly_earnings",
        "lowest_yearly_earnings",
        "highest_yearly_earnings",
        safe_divide("video_views", "subscribers").alias("views_per_subscriber"),
        safe_divide("video_views", "uploads").alias("avg_views_per_upload"),
    )


def star_join(
    fact: DataFrame, dim_channel: DataFrame, dim_country: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """The fact joined to all three dimensions; inner joins on its keys.

    Spark broadcasts the two small dimensions where their stored size allows it, so the
    only shuffle join is fact to ``dim_channel``, which are both silver-sized.
    """
    countries = dim_country.select("country_key", "country", "country_code")
    categories = dim_category.select("category_key", "category", "channel_type")
    return (
        fact.select("channel_key", "country_key", "category_key",
                    "subscribers", "video_views", "uploads")
        .join(countries, "country_key")
        .join(categories, "category_key")
        .join(dim_channel.select("channel_key", "channel_name"), "channel_key")
        .select("channel_name", "country", "country_code", "category", "channel_type",
                "subscribers", "video_views", "uploads")
    )


def mart_top_channels_by_country(
    fact: DataFrame,
    dim_channel: DataFrame,
    dim_country: DataFrame,
    dim_category: DataFrame,
    n: int = TOP_CHANNELS_PER_COUNTRY,
) -> DataFrame:
    """The ``n`` most-subscribed joined rows of each country.

    Ranking happens after the joins, so a repeated dimension key repeats a
    channel and uses up rank slots. Ties go to name, category and type.
    """
    joined = star_join(fact, dim_channel, dim_country, dim_category)
    order = [
        F.col("subscribers").desc_nulls_last(),
        F.col("channel_name").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
        F.col("channel_type").asc_nulls_first(),
    ]
    ranked = top_n_per_group(joined, ["country"], order, n, "country_rank")
    return ranked.select(
        "country", "country_code", "channel_name", "category", "channel_type",
        "subscribers", "video_views", "uploads", "country_rank",
    )


def channel_totals() -> dict:
    """What the performance marts add up over channels, for ``group_with_means``."""
    return {"channel_count": (F.count(F.lit(1)), F.sum),
            "total_subscribers": (checked_sum("subscribers"), checked_sum),
            "total_video_views": (checked_sum("video_views"), checked_sum)}


def mart_country_performance(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Per dimension country: counts, totals, subscribers per capita, mean ratio."""
    countries = dim_country.select("country_key", "country", "country_code", "population")
    joined = fact.select("country_key", "subscribers", "video_views", "views_per_subscriber").join(
        countries, "country_key")
    grouped = group_with_means(joined, ["country", "country_code", "population"],
                               {"avg_views_per_subscriber": "views_per_subscriber"}, channel_totals())
    return grouped.select(
        "country", "country_code", "population", "channel_count",
        "total_subscribers", "total_video_views",
        safe_divide("total_subscribers", "population").alias("subscribers_per_capita"),
        "avg_views_per_subscriber",
    )


def mart_category_performance(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per dimension (category, channel_type): counts, totals and two means."""
    categories = dim_category.select("category_key", "category", "channel_type")
    joined = fact.select("category_key", "subscribers", "video_views", "avg_views_per_upload").join(
        categories, "category_key")
    return group_with_means(
        joined, ["category", "channel_type"],
        {"avg_subscribers": "subscribers", "avg_views_per_upload": "avg_views_per_upload"},
        channel_totals()).select("category", "channel_type", "channel_count", "total_subscribers",
                       "total_video_views", "avg_subscribers", "avg_views_per_upload")


def category_share_by_country(silver: DataFrame) -> DataFrame:
    """Each category's subscribers in a country, and their share of the country's.

    Channels without a category form a row of their own; those without a country are
    left out. The share is NULL when either sum is, or when the country's is 0.
    """
    totals = silver.where(F.col("country").isNotNull()).groupBy("country", "category").agg(
        checked_sum("subscribers").alias("total_subscribers"))
    of_country = F.sum("total_subscribers").over(Window.partitionBy("country"))
    return totals.withColumn("subscriber_share", safe_divide("total_subscribers", of_country))
