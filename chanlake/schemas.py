"""Column names and pinned types of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze source columns in source order, with their pinned types.
BRONZE_TYPES: list[tuple[str, str]] = [
    ("rank", "bigint"),
    ("youtuber", "string"),
    ("subscribers", "bigint"),
    ("video_views", "double"),
    ("category", "string"),
    ("title", "string"),
    ("uploads", "bigint"),
    ("country", "string"),
    ("abbreviation", "string"),
    ("channel_type", "string"),
    ("video_views_for_the_last_30_days", "double"),
    ("lowest_monthly_earnings", "double"),
    ("highest_monthly_earnings", "double"),
    ("lowest_yearly_earnings", "double"),
    ("highest_yearly_earnings", "double"),
    ("subscribers_for_last_30_days", "double"),
    ("created_year", "double"),
    ("created_month", "string"),
    ("created_date", "double"),
    ("gross_tertiary_education_enrollment", "double"),
    ("population", "double"),
    ("unemployment_rate", "double"),
    ("urban_population", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
]
BRONZE_COLUMNS: list[str] = [name for name, _ in BRONZE_TYPES]

# An optional free-text column some deliveries add; kept in bronze as text.
NOTES = "notes"
LOAD_DATE = "load_date"

# Bronze as loaded from landed files: source columns, notes, then the load day.
LOADED_BRONZE_TYPES: list[tuple[str, str]] = BRONZE_TYPES + [(NOTES, "string"), (LOAD_DATE, "date")]

SILVER_COLUMNS: list[str] = [
    "rank", "channel_name", "channel_title", "category", "channel_type", "country",
    "country_code", "subscribers", "video_views", "uploads", "video_views_last_30_days",
    "subscribers_last_30_days", "lowest_monthly_earnings", "highest_monthly_earnings",
    "lowest_yearly_earnings", "highest_yearly_earnings", "created_year", "created_month",
    "created_day", "education_enrollment_pct", "country_population",
    "country_unemployment_rate", "country_urban_population", "country_latitude",
    "country_longitude", "load_date",
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as 'rank bigint, youtuber string'."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(columns))


# Source-file deliveries: one row per delivered CSV file.
SOURCE_FILES_TYPES = [
    ("file_id", "bigint"), ("snapshot_date", "date"), ("file_name", "string"),
    ("encoding", "string"), ("content", "binary"), ("arrived_at", "timestamp"),
]
