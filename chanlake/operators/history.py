"""Day-by-day views of the bronze history: one row per channel per day, trends.

A channel can be listed twice on one day under another spelling; the daily
view keeps one row per (day, normalised name), the one of lowest rank, with
the same tie order silver uses. Trends then compare a channel's row with its
previous day in the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import checked_sum, clean_text, safe_divide
from chanlake.operators.gold import channel_totals, country_key
from chanlake.operators.means import group_with_means
from chanlake.operators.ranking import latest_per_key
from chanlake.operators.silver import channel_key_text, silver_order, to_silver
from chanlake.schemas import LOAD_DATE


def daily_channel_rows(bronze: DataFrame) -> DataFrame:
    """One bronze row per (load_date, normalised channel name), plus ``channel``.

    Rows without a name are dropped; within a day the lowest rank wins (NULL
    first), then the raw columns in source order. The first-row filter lets
    each map task send at most one row per (day, channel), so even a name
    repeated across a large share of the rows shuffles little.
    """
    order = [F.col(s.name).asc_nulls_first() for s in silver_order() if s.name != LOAD_DATE]
    named = bronze.where(F.col("youtuber").isNotNull()).withColumn("channel", channel_key_text())
    return latest_per_key(named, [LOAD_DATE, "channel"], order)


def country_daily_totals(bronze: DataFrame) -> DataFrame:
    """Per load day and cleaned country (NULL its own group): channels listed
    and their subscriber total, counting each channel once a day."""
    daily = daily_channel_rows(bronze).select(
        LOAD_DATE, clean_text("country").alias("country"), "subscribers")
    return daily.groupBy(LOAD_DATE, "country").agg(
        F.count(F.lit(1)).alias("channel_count"),
        checked_sum("subscribers").alias("total_subscribers"),
    )


def channel_growth(bronze: DataFrame) -> DataFrame:
    """Each channel's daily row with the change since its previous listed day.

    ``prev_load_date`` is the channel's previous day in the history (NULL on
    its first day); the changes are NULL there or when either value is NULL.
    The window is partitioned by channel after the daily dedupe, when a
    channel has at most one row per day, so no partition grows with the size
    of a country, a day or a much-repeated name.
    """
    daily = daily_channel_rows(bronze).select(
        "channel", LOAD_DATE, "subscribers", "video_views")
    w = Window.partitionBy("channel").orderBy(LOAD_DATE)
    return daily.select(
        "channel", LOAD_DATE, "subscribers", "video_views",
        F.lag(LOAD_DATE).over(w).alias("prev_load_date"),
        (F.col("subscribers") - F.lag("subscribers").over(w)).alias("subscriber_change"),
        (F.col("video_views") - F.lag("video_views").over(w)).alias("video_views_change"),
    )


HISTORY_VALUES = ["channel_title", "category", "channel_type", "country"]


def channel_history(bronze: DataFrame) -> DataFrame:
    """Periods in which a channel's title, category, type and country stayed the same.

    A period starts on the channel's first listed day with its values and ends
    (``valid_to``, exclusive) where the next one starts; the last one is open. Days
    without the channel do not end a period. Blank names are dropped.
    """
    daily = _listed_days(bronze).select("channel", *HISTORY_VALUES, LOAD_DATE)
    days = Window.partitionBy("channel").orderBy(LOAD_DATE)
    values = F.struct(*HISTORY_VALUES)
    starts = daily.withColumn("before", F.lag(values).over(days)).where(
        ~F.col("before").eqNullSafe(values))
    return starts.select("channel", *HISTORY_VALUES, F.col(LOAD_DATE).alias("valid_from"),
                         F.lead(LOAD_DATE).over(days).alias("valid_to"))


def _daily_silver(bronze: DataFrame, ties: list[Column]) -> DataFrame:
    """One row per channel and day in silver's columns, plus ``channel``: the one of lowest
    rank (NULL first), then by ``ties``."""
    silver = to_silver(bronze.where(F.col("youtuber").isNotNull())).withColumn(
        "channel", F.coalesce(F.lower("channel_name"), F.lit("")))
    return latest_per_key(silver, ["channel", LOAD_DATE], [F.col("rank").asc_nulls_first(), *ties])


def _listed_days(bronze: DataFrame) -> DataFrame:
    """The row of each channel with a name for each day it was listed."""
    most = [F.col(c).desc_nulls_last() for c in ("subscribers", "video_views", "uploads")]
    first = [F.col(c).asc_nulls_last() for c in HISTORY_VALUES]
    return _daily_silver(bronze, most + first).where("channel_name is not null")


def fact_channel_daily(bronze: DataFrame) -> DataFrame:
    """Each channel's figures on every day it was listed.

    ``valid_from`` names the period of ``channel_history`` that holds the day: the first
    listed day since which title, category, type and country are as they are on it. So
    trends can use a day's own category and country. Blank names are dropped.
    """
    daily = _listed_days(bronze)
    days = Window.partitionBy("channel").orderBy(LOAD_DATE)
    values = F.struct(*HISTORY_VALUES)
    start = F.when(~F.coalesce(F.lag(values).over(days).eqNullSafe(values), F.lit(False)),
                   F.col(LOAD_DATE))
    return daily.withColumn("start", start).select(
        "channel", LOAD_DATE, F.last("start", ignorenulls=True).over(days).alias("valid_from"),
        F.col("rank").alias("overall_rank"), "subscribers", "video_views", "uploads",
        "subscribers_last_30_days", "video_views_last_30_days", "lowest_monthly_earnings",
        "highest_monthly_earnings", "lowest_yearly_earnings", "highest_yearly_earnings",
        safe_divide("video_views", "subscribers").alias("views_per_subscriber"),
        safe_divide("video_views", "uploads").alias("avg_views_per_upload"))


def country_mart_history(bronze: DataFrame) -> DataFrame:
    """The country performance mart as it stood after every load day (``as_of_date``).

    A channel counts with its newest row up to the day, also when it is not listed on it. So
    each of its rows stands for the days until its next one, and all days are worked out in
    one pass over the history; the driver gets the list of days.
    """
    dates = sorted(r[0] for r in bronze.select(LOAD_DATE).distinct().collect())
    most = [F.col(c).desc_nulls_last() for c in ("subscribers", "video_views", "country_population")]
    daily = _daily_silver(bronze, [*most, F.col("country").asc_nulls_last()])
    until = F.lead(LOAD_DATE).over(Window.partitionBy("channel").orderBy(LOAD_DATE))
    standing = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: (
        day >= F.col(LOAD_DATE)) & (F.col("until").isNull() | (day < F.col("until"))))
    as_of = daily.select(
        LOAD_DATE, "country", "country_code", "country_population", "subscribers", "video_views",
        country_key().alias("country_key"), until.alias("until"),
        safe_divide("video_views", "subscribers").alias("views_per_subscriber"),
    ).withColumn("as_of_date", F.explode(standing))
    countries = as_of.where("country is not null").groupBy("as_of_date", "country_key", "country").agg(
        F.min("country_code").alias("country_code"), F.max("country_population").alias("population"))
    # Spellings of a country share its key, and every one gets the figures of all.
    figures = group_with_means(as_of, ["as_of_date", "country_key"],
                               {"avg_views_per_subscriber": "views_per_subscriber"}, channel_totals())
    return countries.join(figures, ["as_of_date", "country_key"]).select(
        "as_of_date", "country", "country_code", "population", "channel_count",
        "total_subscribers", "total_video_views",
        safe_divide("total_subscribers", "population").alias("subscribers_per_capita"),
        "avg_views_per_subscriber")
