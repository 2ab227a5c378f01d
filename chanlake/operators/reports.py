"""The three reports over the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions import round_half_away

DEFAULT_COUNTRIES = ("United States", "India", "Brazil")
TOP_COUNTRIES = 20


def report_top_channels(
    mart_top: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Top channels of the chosen countries (exact match), by country and rank."""
    return (
        mart_top.where(F.col("country").isin(*countries))
        .select("country", "country_rank", "channel_name", "category",
                "subscribers", "video_views")
        .orderBy("country", "country_rank")
    )


def report_subs_per_capita(mart_country: DataFrame, k: int = TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries of known population with most subscribers per capita.

    Sorted on the unrounded value (ties by country), shown to 4 places.
    """
    return (
        mart_country.where(F.col("population").isNotNull())
        .orderBy(F.col("subscribers_per_capita").desc_nulls_last(), F.col("country").asc())
        .limit(k)
        .select("country", "channel_count", "total_subscribers",
                round_half_away("subscribers_per_capita", 4).alias("subs_per_capita"))
    )


def report_views_per_upload(mart_category: DataFrame) -> DataFrame:
    """Every category row with its mean views per upload to 0 places.

    Sorted on the rounded value, NULL last. ``channel_type`` is not shown and
    rows are not regrouped, so a category can appear more than once.
    """
    rounded = mart_category.withColumn(
        "avg_views_per_upload", round_half_away("avg_views_per_upload", 0)
    )
    return rounded.orderBy(
        F.col("avg_views_per_upload").desc_nulls_last(),
        F.col("category").asc_nulls_first(),
        F.col("channel_type").asc_nulls_first(),
    ).select("category", "channel_count", "avg_views_per_upload")
