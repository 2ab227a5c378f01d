"""Silver, star schema, marts and reports of nine made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from chanlake.operators import gold
from chanlake.operators.silver import stg_channel as silver_rows
from chanlake.plans import history, transform
from chanlake.schemas import BRONZE_TYPES, LOAD_DATE

FIELDS = ("rank", "youtuber", "category", "channel_type", "country", "abbreviation",
          "subscribers", "video_views", "uploads", "population")
ROWS = [
    (1, 1, "Alpha", "Music", "Music", "India", "IN", 90, 900.0, 9, 1000.0),
    (2, 2, " ALPHA ", "Music", "Music", "India", "IN", 100, 1000.0, 10, 1000.0),
    (2, 5, "alpha", "Music", "Music", "India", "IN", 1, 1.0, 1, 1000.0),
    (1, 3, "Beta", "Music", "Music", "India", "IN", 50, 1500.0, 0, 1000.0),
    (2, 4, "Gamma", "Games", None, "Brazil", "BR", 0, 2.5, 3, 200.0),
    (2, 6, "Delta", None, None, "Brazil", "BR", 80, 400.0, 4, 200.0),
    (2, 7, "Echo", "Games", None, None, None, 70, 700.0, 7, None),
    (2, 8, None, "Music", "Music", "India", "IN", 999, 999.0, 9, 1000.0),
    (2, 9, "Foxtrot", "Music", "Film", "Samoa", "WS", 20, 100.0, 5, None),
]


@pytest.fixture()
def tables(spark, scratch):
    """Write the rows, with (row, field, value) changes and more rows, as a table folder."""
    def make(changes=(), more=()):
        rows = []
        for n, (day, *values) in enumerate([*ROWS, *more], start=1):
            row = dict(zip(FIELDS, values)) | {f: v for r, f, v in changes if r == n}
            rows.append((*(row.get(c) for c, _ in BRONZE_TYPES if c != LOAD_DATE),
                         dt.date(2024, 1, day)))
        ddl = ", ".join(f"`{c}` {t}" for c, t in BRONZE_TYPES if c != LOAD_DATE)
        spark.createDataFrame(rows, f"{ddl}, {LOAD_DATE} date").write.mode("overwrite").parquet(
            f"{scratch}/channel_snapshots.parquet")
        return scratch
    return make


def picked(df, *columns):
    return [tuple(r) for r in df.selectExpr(*columns).collect()]


def test_dimensions_and_fact(spark, tables):
    folder = tables()
    counts = {"stg_channel": 6, "dim_channel": 6, "fact_channel_metrics": 6, "dim_country": 3,
              "dim_category": 3}
    for name, rows in counts.items():
        assert getattr(transform, name)(spark, folder).count() == rows, name
    star = transform.join_on(spark, folder)
    assert {r["channel_name"] for r in star.collect()} == {
        "ALPHA", "Beta", "Gamma", "Delta", "Echo", "Foxtrot"}
    fact = picked(transform.fact_channel_metrics(spark, folder), "subscribers",
                  "views_per_subscriber", "avg_views_per_upload")
    assert set(fact) == {(100, 10.0, 100.0), (50, 30.0, None), (0, None, 1.0), (80, 5.0, 100.0),
                         (70, 10.0, 100.0), (20, 5.0, 20.0)}


def test_marts(spark, tables):
    folder = tables()
    assert set(picked(transform.mart_top_channels_by_country(spark, folder), "country",
                      "country_rank", "channel_name")) == {
        ("India", 1, "ALPHA"), ("India", 2, "Beta"), ("Brazil", 1, "Gamma"),
        ("Samoa", 1, "Foxtrot")}
    assert set(picked(
        transform.mart_country_performance(spark, folder), "country", "country_code",
        "population", "channel_count", "total_subscribers", "total_video_views",
        "subscribers_per_capita", "avg_views_per_subscriber")) == {
        ("India", "IN", 1000, 2, 150, 2500, 0.15, 20.0), ("Brazil", "BR", 200, 2, 80, 403, 0.4, 5.0),
        ("Samoa", "WS", None, 1, 20, 100, None, 5.0)}
    assert set(picked(
        transform.mart_category_performance(spark, folder), "category", "channel_type",
        "channel_count", "total_subscribers", "total_video_views", "avg_subscribers",
        "avg_views_per_upload")) == {
        ("Music", "Music", 2, 150, 2500, 75.0, 100.0), ("Games", None, 2, 70, 703, 35.0, 50.5),
        ("Music", "Film", 1, 20, 100, 20.0, 20.0)}


INDIA = [(9, "country", "india")]  # Foxtrot's country, in another case than in the other rows.


def test_joins_with_names_that_differ_in_case(spark, tables):
    folder = tables(INDIA)
    both = [("India", 1000), ("india", None)]
    # Both spellings share a key, so a channel of either joins both rows of the dimension.
    assert sorted(picked(transform.join_using(spark, folder), "country", "population", "subscribers"),
                  key=str) == sorted([("Brazil", 200, 0), ("Brazil", 200, 80)] + [
                      (*c, n) for c in both for n in (100, 50, 20)], key=str)
    assert transform.join_using(spark, folder).columns.count("country_key") == 1
    star = picked(transform.star_join(spark, folder), "channel_name", "country", "country_code",
                  "category", "channel_type", "subscribers", "video_views", "uploads")
    assert set(star) == {("Gamma", "Brazil", "BR", "Games", None, 0, 3, 3)} | {
        (*row[:1], *country, *row[1:]) for country in (("India", "IN"), ("india", "WS")) for row in (
            ("ALPHA", "Music", "Music", 100, 1000, 10), ("Beta", "Music", "Music", 50, 1500, 0),
            ("Foxtrot", "Music", "Film", 20, 100, 5))}
    assert len(star) == 7


def test_fact_and_channels_join_without_moving_rows(spark, tables):
    folder, setting = tables(), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joined = transform.join_on(spark, folder)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert set(picked(joined, "channel_name", "subscribers")) == {
            ("ALPHA", 100), ("Beta", 50), ("Gamma", 0), ("Delta", 80), ("Echo", 70), ("Foxtrot", 20)}
    finally:
        spark.conf.set(setting, before)


def test_marts_count_a_channel_for_every_spelling_of_its_country(spark, tables):
    folder = tables(INDIA)
    found = picked(transform.mart_country_performance(spark, folder).where(
        "lower(country) = 'india'"), "country", "population", "channel_count", "total_subscribers")
    assert set(found) == {("India", 1000, 3, 170), ("india", None, 3, 170)}
    top = picked(transform.mart_top_channels_by_country(spark, folder).where("country = 'india'"),
                 "country_rank", "channel_name")
    assert sorted(top) == [(1, "ALPHA"), (2, "Beta"), (3, "Foxtrot")]


def test_country_figures(spark, tables):
    changes = [(2, "unemployment_rate", 4.0), (4, "unemployment_rate", 5.0), (2, "latitude", 20.5),
               (4, "latitude", None), (2, "urban_population", 7.0), (4, "urban_population", 9.0),
               (4, "abbreviation", "AA"), (4, "population", 2000.0)]
    found = picked(transform.dim_country(spark, tables(changes)).where("country = 'India'"),
                   "country_code", "population", "urban_population", "unemployment_rate",
                   "education_enrollment_pct", "latitude", "longitude")
    assert found == [("AA", 2000, 9, 4.5, None, 20.5, None)]


def test_builds_count_their_tables(spark, tables):
    folder = tables()
    dims = {"dim_channel": 6, "dim_country": 3, "dim_category": 3}
    marts = {"mart_top_channels_by_country": 4, "mart_country_performance": 3,
             "mart_category_performance": 3}
    assert dict(transform.build_gold_dims(spark, folder).collect()) == dims
    assert dict(transform.build_gold_marts(spark, folder).collect()) == marts
    assert dict(transform.rebuild_from_bronze(spark, folder).collect()) == {
        **dims, **marts, "stg_channel": 6, "fact_channel_metrics": 6}


def test_reports_in_order(spark, tables):
    folder = tables()
    assert [tuple(r) for r in transform.report_top_channels(spark, folder).collect()] == [
        ("Brazil", 1, "Gamma", "Games", 0, 3), ("India", 1, "ALPHA", "Music", 100, 1000),
        ("India", 2, "Beta", "Music", 50, 1500)]
    assert [tuple(r) for r in transform.report_subs_per_capita(spark, folder).collect()] == [
        ("Brazil", 2, 80, 0.4), ("India", 2, 150, 0.15)]
    assert [tuple(r) for r in transform.report_views_per_upload(spark, folder).collect()] == [
        ("Music", 2, 100.0), ("Games", 2, 51.0), ("Music", 1, 20.0)]


def test_changed_rows(spark, tables):
    silver = lambda *changes: picked(transform.stg_channel(spark, tables(changes)),
                                     "channel_name", "subscribers")
    assert ("alpha", 1) in silver((3, "rank", None))
    assert (None, 999) in silver((8, "youtuber", "  "))
    assert ("ALPHA", 100) in silver((2, "youtuber", "\tALPHA\u00a0"))
    with pytest.raises(Exception, match="64-bit"):
        silver((9, "video_views", 1e19))
    country = transform.mart_country_performance(spark, tables([(9, "country", "?")]))
    assert ("?", 2, 90) in picked(country, "country", "channel_count", "total_subscribers")


def test_ties_in_a_country_go_by_name_and_end_at_ten(spark, tables):
    more = [(2, 20, f"T{n:02}", "Music", "Music", "Chile", "CL", 5, 5.0, 1, 9.0)
            for n in range(12, 0, -1)]
    top = transform.mart_top_channels_by_country(spark, tables(more=more)).where(
        "country = 'Chile'").orderBy("country_rank")
    assert picked(top, "channel_name") == [(f"T{n:02}",) for n in range(1, 11)]


def test_category_shares(spark, tables):
    shares = transform.category_share_by_country(spark, tables([(9, "subscribers", None)]))
    assert set(map(tuple, shares.collect())) == {
        ("India", "Music", 150, 1.0), ("Brazil", "Games", 0, 0.0), ("Brazil", None, 80, 1.0),
        ("Samoa", "Music", None, None)}


def test_key_checks(spark, tables):
    def failing(folder):
        found = transform.check_gold(spark, folder).collect()
        assert len(found) == 11
        return {tuple(r) for r in found if r["failing_rows"]}
    # Echo has no country; Delta has neither category nor channel type.
    unknown = {("fact_channel_metrics", key, "relationship", 1) for key in (
        "country_key", "category_key")}
    assert failing(tables()) == unknown
    assert failing(tables([(9, "country", "INDIA"), (8, "youtuber", " ")])) == unknown | {
        ("dim_country", "country_key", "unique", 2), ("dim_channel", "channel_key", "not_null", 1),
        ("fact_channel_metrics", "channel_key", "not_null", 1)}


def test_channel_history(spark, tables):
    more = [(3, 1, "ALPHA", "Games", "Music", "India", "IN", 1, 1.0, 1, 1.0),
            (5, 1, "Alpha", " Games", "Music", "India", "IN", 1, 1.0, 1, 1.0),
            (7, 1, "Alpha", "Music", "Music", "India", "IN", 1, 1.0, 1, 1.0),
            (7, 1, " ", "Music", "Music", "India", "IN", 1, 1.0, 1, 1.0)]
    found = history.channel_history(spark, tables(more=more))
    assert found.where("channel = ''").count() == 0
    assert picked(found.where("channel = 'alpha'").orderBy("valid_from"), "category",
                  "day(valid_from)", "day(valid_to)") == [
        ("Music", 1, 3), ("Games", 3, 7), ("Music", 7, None)]


def test_mart_history_equals_the_mart_of_every_day(spark, tables, small_dir):
    more = [(3, 1, "ALPHA", "Music", "Music", "india", None, 5, 50.0, 2, 1100.0),
            (5, 1, "Beta", "Music", "Music", None, "IN", 7, 0.0, 1, 1.0),
            (6, 1, " ", "Music", "Music", "India", "IN", 11, 1.0, 1, 1.0)]
    for folder in (tables(more=more), small_dir):
        bronze = spark.read.parquet(f"{folder}/channel_snapshots.parquet")
        found = history.country_mart_history(spark, folder)
        days = sorted({r[0] for r in found.select("as_of_date").collect()})
        for day in (days[0], days[len(days) // 2], days[-1]):
            silver = silver_rows(bronze.where(bronze[LOAD_DATE] <= day))
            mart = gold.mart_country_performance(gold.fact_channel_metrics(silver), gold.dim_country(silver))
            then = found.where(found["as_of_date"] == day).drop("as_of_date")
            assert sorted(then.collect(), key=str) == sorted(mart.collect(), key=str)


def test_daily_fact_names_the_period_of_each_day(spark, tables):
    more = [(3, 1, "ALPHA", "Games", "Music", "India", "IN", 8, 4.0, 2, 1.0),
            (3, 1, "alpha", "Games", "Music", "India", "IN", 6, 9.0, 9, 1.0),
            (5, 1, "Alpha", " Games", "Music", "India", "IN", 0, 5.0, 0, 1.0),
            (7, 1, "Alpha", "Music", "Music", "India", "IN", 1, 1.0, 1, 1.0)]
    folder = tables(more=more)
    daily = history.fact_channel_daily(spark, folder)
    assert picked(daily.where("channel = 'alpha'").orderBy(LOAD_DATE), "day(load_date)",
                  "day(valid_from)", "subscribers", "views_per_subscriber", "avg_views_per_upload") == [
        (1, 1, 90, 10.0, 100.0), (2, 1, 100, 10.0, 100.0), (3, 3, 8, 0.5, 2.0), (5, 3, 0, None, None),
        (7, 7, 1, 1.0, 1.0)]
    periods = history.channel_history(spark, folder)
    assert daily.join(periods, ["channel", "valid_from"]).count() == daily.count() == 10
