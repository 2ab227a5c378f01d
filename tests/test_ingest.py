"""Ingest jobs against a plain-Python reading of the same delivered files."""

from __future__ import annotations

import datetime as dt
import io
import pathlib
import re
import zipfile
from collections import Counter
from pathlib import Path

import pytest

from chanlake.plans import ingest, transform
from compared_rows import _norm, rows_of, same_rows

import raw_files as rf

FOLDERS = ["small_dir", "odd_dir"]


def _files(spark, tables_dir):
    return [r.asDict() for r in spark.read.parquet(f"{tables_dir}/source_files.parquet").collect()]


@pytest.fixture(params=FOLDERS)
def tables(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, _files(spark, tables_dir)


def _bag(rows):
    """Rows as a multiset, floats rounded as in the other comparisons."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def test_csv_scan(spark, tables):
    tables_dir, files = tables
    got = ingest.csv_scan(spark, tables_dir)
    assert got.columns == ["file_id", "record_index", "column_name", "value"]
    assert _bag(rows_of(got)) == _bag(rf.cells(files))


def test_normalize_columns(spark, tables):
    tables_dir, files = tables
    want = []
    for f in files:
        header, _ = rf.parse_file(f["content"], f["encoding"])
        want.extend((f["file_id"], i, h, rf.column_name(h)) for i, h in enumerate(header, start=1))
    got = ingest.normalize_columns(spark, tables_dir)
    assert got.columns == ["file_id", "position", "raw_name", "column_name"]
    assert _bag(rows_of(got)) == _bag(want)


def test_na_tokens_to_null(spark, tables):
    tables_dir, files = tables
    want = [(f, i, c, None if v in rf.NA_TOKENS else v) for f, i, c, v in rf.cells(files)]
    assert _bag(rows_of(ingest.na_tokens_to_null(spark, tables_dir))) == _bag(want)


def test_blank_to_null(spark, tables):
    tables_dir, files = tables
    want = [(f, i, c, None if v is not None and rf.is_blank(v) else v)
            for f, i, c, v in rf.cells(files)]
    assert _bag(rows_of(ingest.blank_to_null(spark, tables_dir))) == _bag(want)


def test_stamp_load_date(spark, tables):
    tables_dir, files = tables
    want = []
    for f in files:
        _, records = rf.parse_file(f["content"], f["encoding"])
        want.extend((f["file_id"], i, f["snapshot_date"]) for i in range(1, len(records) + 1))
    got = ingest.stamp_load_date(spark, tables_dir)
    assert got.columns == ["file_id", "record_index", "load_date"]
    assert _bag(rows_of(got)) == _bag(want)


def test_zip_csv_scan(spark, request):
    for folder in FOLDERS:
        tables_dir = request.getfixturevalue(folder)
        archives = [r.asDict() for r in
                    spark.read.parquet(f"{tables_dir}/archive_uploads.parquet").collect()]
        got = ingest.zip_csv_scan(spark, tables_dir)
        assert got.columns == ["archive_id", "member", "record_index", "column_name", "value"]
        assert _bag(rows_of(got)) == _bag(rf.zip_cells(archives))


def test_clean_snapshot(spark, tables):
    tables_dir, files = tables
    want = []
    for f in files:
        for rec in rf.cleaned_records(f):
            want.append((f["file_id"], rec["record_index"],
                         *[rec[c] for c in rf.BRONZE_COLUMNS], rec["notes"], f["snapshot_date"]))
    got = ingest.clean_snapshot(spark, tables_dir)
    assert got.columns == ["file_id", "record_index", *rf.BRONZE_COLUMNS, "notes", "load_date"]
    assert _bag(rows_of(got)) == _bag(want)


def test_land_snapshot(spark, tables):
    tables_dir, files = tables
    want = []
    for f in rf.current_files(files):
        for rec in rf.cleaned_records(f):
            want.append((f["snapshot_date"], f["file_name"], rec["record_index"],
                         *[rec[c] for c in rf.BRONZE_COLUMNS], rec["notes"]))
    got = ingest.land_snapshot(spark, tables_dir)
    assert got.columns[:3] == ["load_date", "file_name", "record_index"]
    assert _bag(rows_of(got)) == _bag(want)


def _expected_types(files):
    by_day: dict = {}
    present: dict = {}
    for f in rf.current_files(files):
        header, _ = rf.parse_file(f["content"], f["encoding"])
        names = {rf.column_name(h) for h in header} & {*rf.BRONZE_COLUMNS, "notes"}
        present.setdefault(f["snapshot_date"], set()).update(names)
        for rec in rf.cleaned_records(f):
            for name in names:
                if rec[name] is not None:
                    by_day.setdefault((f["snapshot_date"], name), []).append(rec[name])
    out = []
    for day, names in present.items():
        for name in names:
            values = by_day.get((day, name), [])
            out.append((day, name, _detect(values)))
    return out


def _detect(values):
    if not values:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in values):
        return "bigint"
    number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if all(re.fullmatch(number, v) for v in values):
        return "double"
    return "string"


def test_load_autodetect(spark, tables):
    tables_dir, files = tables
    got = ingest.load_autodetect(spark, tables_dir)
    assert got.columns == ["load_date", "column_name", "detected_type"]
    assert _bag(rows_of(got)) == _bag(_expected_types(files))


def test_backfill_bronze(spark, tables):
    tables_dir, files = tables
    got = ingest.backfill_bronze(spark, tables_dir)
    assert got.columns == [*rf.BRONZE_COLUMNS, "notes", "load_date"]
    assert _bag(rows_of(got)) == _bag(rf.typed_bronze(files))


def test_load_bronze_equals_backfill(spark, tables):
    tables_dir, files = tables
    assert _bag(rows_of(ingest.load_bronze(spark, tables_dir))) == _bag(rf.typed_bronze(files))


def test_partition_overwrite(spark, tables):
    tables_dir, files = tables
    new_days = {f["snapshot_date"] for f in files}
    kept = [(*r, None, d) for *r, d in
            (tuple(row) for row in spark.read.parquet(
                f"{tables_dir}/channel_snapshots.parquet").collect())
            if d not in new_days]
    want = kept + rf.typed_bronze(files)
    got = ingest.partition_overwrite(spark, tables_dir)
    assert got.columns == [*rf.BRONZE_COLUMNS, "notes", "load_date"]
    assert _bag(rows_of(got)) == _bag(want)


def test_ingest_new_snapshots_equals_backfill(spark, tables):
    tables_dir, files = tables
    got = ingest.ingest_new_snapshots(spark, tables_dir)
    assert got.columns == [*rf.BRONZE_COLUMNS, "notes", "load_date"]
    assert _bag(rows_of(got)) == _bag(rf.typed_bronze(files))


def test_csv_sink_and_replace_table_round_trip(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        silver = rows_of(transform.stg_channel(spark, tables_dir))
        assert same_rows(rows_of(ingest.csv_sink(spark, tables_dir)), silver)
        assert same_rows(rows_of(ingest.replace_table_twice(spark, tables_dir)), silver)


def test_run_daily_refresh_counts(spark, odd_dir):
    files = _files(spark, odd_dir)
    day = max(f["snapshot_date"] for f in files)
    got = dict(ingest.run_daily_refresh(spark, odd_dir).collect())
    history = spark.read.parquet(f"{odd_dir}/channel_snapshots.parquet")
    kept = history.where(history.load_date != dt.date.fromisoformat(str(day))).count()
    new = [r for r in rf.typed_bronze(files) if r[-1] == day]
    assert got["bronze"] == kept + len(new)
    assert set(got) == {"bronze", "stg_channel", "dim_country", "dim_category", "dim_channel",
                        "fact_channel_metrics", "mart_top_channels_by_country",
                        "mart_country_performance", "mart_category_performance"}
    assert got["fact_channel_metrics"] == got["stg_channel"] == got["dim_channel"]
    again = dict(ingest.run_daily_refresh(spark, odd_dir).collect())
    assert again == got


def test_stream_restarts_from_checkpoint(spark, odd_dir, scratch):
    """Deliveries land in three drops; the stream stops and restarts between them."""
    from pyspark.sql import functions as F
    from chanlake.streaming import deliveries_stream

    files = _files(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/source_files.parquet")
    times = sorted(f["arrived_at"] for f in files)
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    drops = [source.where(F.col("arrived_at") < cut1),
             source.where((F.col("arrived_at") >= cut1) & (F.col("arrived_at") < cut2)),
             source.where(F.col("arrived_at") >= cut2)]
    landing, bronze = f"{scratch}/landing", f"{scratch}/bronze"
    args = (spark, landing, bronze, f"{scratch}/state", f"{scratch}/checkpoint")

    def seen_so_far(n):
        return [f for f in files if f["arrived_at"] < (cut1, cut2, None)[n - 1]] if n < 3 \
            else files

    for n, drop in enumerate(drops, start=1):
        drop.coalesce(1).write.parquet(f"{landing}/drop={n}")
        deliveries_stream.ingest_available(*args, file_glob="*.parquet")
        got = rows_of(ingest.read_bronze_table(spark, bronze))
        assert _bag(got) == _bag(rf.typed_bronze(seen_so_far(n)))
    # A restart with nothing new neither loses nor doubles a day.
    deliveries_stream.ingest_available(*args, file_glob="*.parquet")
    assert _bag(rows_of(ingest.read_bronze_table(spark, bronze))) == \
        _bag(rf.typed_bronze(files))


def _one_file_table(spark, folder, header: str, line: str):
    """A made-up one-delivery source_files table for failure cases."""
    content = f"{header}\n{line}\n".encode()
    row = [(1, dt.date(2024, 1, 5), "made_up.csv", "utf-8", content,
            dt.datetime(2024, 1, 5, 6, 0))]
    schema = ("file_id bigint, snapshot_date date, file_name string, encoding string, "
              "content binary, arrived_at timestamp")
    spark.createDataFrame(row, schema).write.parquet(f"{folder}/source_files.parquet")
    return folder


def test_duplicate_normalised_headers_fail_naming_both(spark, scratch):
    folder = _one_file_table(spark, scratch, "Video Views,video_views,Youtuber", "1,2,a")
    with pytest.raises(Exception) as err:
        ingest.normalize_columns(spark, folder).collect()
    assert "Video Views" in str(err.value) and "video_views" in str(err.value)


def test_malformed_number_fails_the_load(spark, scratch):
    folder = _one_file_table(spark, scratch, "rank,Youtuber,subscribers", "1,a,12x")
    with pytest.raises(Exception):
        ingest.backfill_bronze(spark, folder).collect()


def test_half_rounds_away_from_zero(spark, scratch):
    folder = _one_file_table(spark, scratch, "rank,Youtuber,subscribers,uploads",
                             '2.5,a,2.28E+11,"-2.5"')
    row = ingest.backfill_bronze(spark, folder).collect()[0]
    assert (row["rank"], row["subscribers"], row["uploads"]) == (3, 228000000000, -3)


def _deliver(spark, folder, files):
    """A made-up source_files table from (file_id, day of January, name, text, hour)."""
    rows = [(i, dt.date(2024, 1, day), name, "utf-8", text.encode(), dt.datetime(2024, 1, 9, hour))
            for i, day, name, text, hour in files]
    spark.createDataFrame(rows, "file_id bigint, snapshot_date date, file_name string, "
                          "encoding string, content binary, arrived_at timestamp").write.mode(
        "overwrite").parquet(f"{folder}/source_files.parquet")
    return spark.read.parquet(f"{folder}/source_files.parquet")


def test_landing_a_day_again_replaces_it_whole(spark, scratch):
    line = "rank,youtuber\n1,"
    root = f"{scratch}/raw"

    def land(n, days, files):
        files = _deliver(spark, f"{scratch}/{n}", files)
        days = [dt.date(2024, 1, d) for d in days]
        ingest.land_days(ingest.current_cleaned(files, days, f"{scratch}/{n}"), root, days)
        return sorted((r["load_date"].day, r["file_name"], r["youtuber"])
                      for r in ingest.read_landing(spark, root).collect())

    first = land(1, [1, 2], [(1, 1, "a.csv", line + "x", 1), (2, 1, "stats#2.csv", line + "y", 1),
                             (3, 2, "c.csv", line + "z", 1)])
    assert first == [(1, "a.csv", "x"), (1, "stats#2.csv", "y"), (2, "c.csv", "z")]
    assert land(2, [1], [(1, 1, "a.csv", line + "x", 1)]) == [(1, "a.csv", "x"), (2, "c.csv", "z")]
    replaced = [(1, 1, "stats#2.csv", line + "y", 1), (2, 1, "stats#2.csv", "rank,youtuber\n", 2)]
    assert land(3, [1], replaced) == [(2, "c.csv", "z")]


def test_landed_files_have_their_own_names(spark, scratch):
    names = ["a.csv", "empty.csv", "_hidden.csv", "x/y:z %.csv"]
    text = ["rank,youtuber\n1,\"a\n\"\"b\"\"\"\n", "rank\n", "rank\n7", "rank\n8"]
    files = _deliver(spark, scratch, [(i, 1, *f, 1) for i, f in enumerate(zip(names, text))])
    days = [dt.date(2024, 1, 1)]
    for n in range(2):
        ingest.land_days(ingest.current_cleaned(files, days, f"{scratch}/{n}"), f"{scratch}/raw", days)
        landed = {str(p.relative_to(f"{scratch}/raw")) for p in Path(scratch, "raw").rglob("*.csv")}
        assert landed == {f"2024-01-01/{name}" for name in (
            "a.csv", "empty.csv", "%5Fhidden.csv", "x/y%3Az %.csv")}
    found = ingest.read_landing(spark, f"{scratch}/raw", days).collect()
    assert sorted((r["file_name"], r["youtuber"], r["rank"]) for r in found) == [
        ("_hidden.csv", None, "7"), ("a.csv", 'a\n"b"', "1"), ("x/y:z %.csv", None, "8")]
    assert Path(scratch, "raw/2024-01-01/empty.csv").read_text().startswith("file_name,record_index")
    assert not list(Path(scratch).glob("_staged*"))


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    table = ingest.replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        ingest.replace_table(table.selectExpr(
            "if(id = 3, raise_error('broken'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 5
    assert ingest.replace_table(table.union(table), path).count() == 10


def test_stream_keeps_current_deliveries_only(spark, scratch):
    from chanlake.streaming.deliveries_stream import ingest_batch

    head, state, bronze = "rank,youtuber\n", f"{scratch}/state", f"{scratch}/bronze"
    # First a file without records, then its correction, then an older one that comes late.
    for n, (text, hour) in enumerate([(head, 3), (head + "1,new\n2,x", 5), (head + "1,old", 4)]):
        batch = _deliver(spark, f"{scratch}/{n}", [(n, 1, "a.csv", text, hour)])
        for _ in range(2):  # the second run replays the batch
            ingest_batch(batch, n, state, bronze)
        names = {r["youtuber"] for r in ingest.read_bronze_table(spark, bronze).collect()}
        assert names == (set() if n == 0 else {"new", "x"})
        assert spark.read.parquet(f"{state}/deliveries").count() == 1
        assert n == 0 or spark.read.parquet(f"{state}/records").count() == 2


def test_correction_report(spark, scratch):
    head, other = "rank,youtuber,subscribers,category\n", "Subscribers,Youtuber,Rank,Notes\n"
    _deliver(spark, scratch, [
        (1, 1, "a.csv", head + "1,Ann,2006.0,Music\n2, Bo ,5,x\n3,Cy,1,\n4,,9,z\nN/A,Cy,2,y", 1),
        (2, 1, "a.csv", other + "2006,ann,1,\n6,bo,2,new\n7,Dee,3,", 2),
        (3, 1, "a.csv", other + "2006,ann,1,\n6,bo,2,new\n7,Dee,3,", 3),
        (4, 1, "a.csv", other, 3), (5, 2, "a.csv", head + "1,Ann,1,", 9), (6, 1, "b.csv", head, 9)])
    found = ingest.correction_report(spark, scratch)
    assert sorted((r[:2] + r[4:] for r in map(tuple, found.collect())), key=str) == sorted([
        (2, 1, "ann", "changed", "youtuber", "Ann", "ann"),
        (2, 1, "ann", "changed", "category", "Music", None),
        (2, 1, "bo", "changed", "youtuber", " Bo ", "bo"),
        (2, 1, "bo", "changed", "subscribers", "5", "6"),
        (2, 1, "bo", "changed", "category", "x", None), (2, 1, "bo", "changed", "notes", None, "new"),
        (2, 1, "cy", "removed", None, None, None), (2, 1, "dee", "added", None, None, None),
        *[(4, 3, c, "removed", None, None, None) for c in ("ann", "bo", "dee")]], key=str)
    # Of two records of a channel, the one without a rank counts.
    _deliver(spark, f"{scratch}/again", [(1, 1, "a.csv", head + "1,Cy,1,\nN/A,Cy,2,", 1),
                                         (2, 1, "a.csv", head + "1,Cy,1,", 2)])
    assert {r["column_name"]: (r["old_value"], r["new_value"]) for r in ingest.correction_report(
        spark, f"{scratch}/again").collect()} == {"rank": (None, "1"), "subscribers": ("2", "1")}


def test_quarantine_load(spark, scratch, monkeypatch):
    """Deliveries that are broken on purpose, each in another way."""
    head = "rank,youtuber,subscribers\n"
    texts = [head + "1,Ann,5\n2,Bo\n\n3,Cy,12x\n4,Dee,1,extra\nnan,Eve,1e999", head, "", head + '1,"open',
             "a b,a_b\n1,2", head + "1,Ann,5\n1,Ann,5", "\n1,2"]
    files = _deliver(spark, scratch, [(i, 1, f"{i}.csv", t, 1) for i, t in enumerate(texts)])
    broken = files.where("file_id = 1").selectExpr(
        "9L AS file_id", "snapshot_date", "'9.csv' AS file_name", "encoding", "X'FF0A' AS content", "arrived_at")
    files.unionByName(broken).write.parquet(f"{scratch}/all/source_files.parquet")
    monkeypatch.setattr(ingest, "work_folder", lambda *_: f"{scratch}/work")
    found = ingest.quarantine_load(spark, f"{scratch}/all").collect()
    assert {r["file_id"]: tuple(r)[3:] for r in found} == {
        0: (False, 5, 2, 3), 1: (False, 0, 0, 0), 5: (False, 2, 2, 0),
        **{i: (True, None, None, None) for i in (2, 3, 4, 6, 9)}}
    aside = spark.read.parquet(f"{scratch}/work/quarantine").collect()
    assert {(r["file_id"], r["record_index"]) for r in aside} == {
        (0, 3), (0, 4), (0, 5), (2, 0), (3, 0), (4, 0), (6, 0), (9, 0)}
    assert next(r["raw"] for r in aside if r["record_index"] == 4) == ["4", "Dee", "1", "extra"]
    loaded = ingest.read_bronze_table(spark, f"{scratch}/work/{ingest.BRONZE}").collect()
    assert sorted((r["youtuber"], r["subscribers"]) for r in loaded if r["youtuber"] == "Ann") == [("Ann", 5)] * 3


def test_quarantine_load_of_good_files_equals_a_backfill(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "work_folder", lambda *_: f"{scratch}/work")
    counts = ingest.quarantine_load(spark, small_dir).groupBy().sum(
        "quarantined_count", "loaded_count").first()
    loaded = rows_of(ingest.read_bronze_table(spark, f"{scratch}/work/{ingest.BRONZE}"))
    monkeypatch.undo()
    assert counts["sum(quarantined_count)"] == 0 and counts["sum(loaded_count)"] == len(loaded)
    assert _bag(loaded) == _bag(rows_of(ingest.backfill_bronze(spark, small_dir)))


def test_long_fields_and_clashing_headers_without_records(spark, scratch):
    _deliver(spark, scratch, [(1, 1, "a.csv", f'rank,youtuber\n1,"{"x" * 200_000}"', 1)])
    assert len(ingest.clean_snapshot(spark, scratch).first()["youtuber"]) == 200_000
    plan = ingest.dv.clean_files(ingest.read_source_files(spark, scratch))
    stages = re.findall(r"MapInArrow (\w+)", plan._jdf.queryExecution().executedPlan().toString())
    assert stages == ["run", "cut_files"]  # cut once, parsed once
    _deliver(spark, f"{scratch}/clash", [(1, 1, "a.csv", "Video Views,video_views\n", 1)])
    with pytest.raises(Exception, match="normalise to one name"):
        ingest.clean_snapshot(spark, f"{scratch}/clash")


@pytest.mark.parametrize("number", ["12d", "0x1p3", "1e999", "Infinity", "NaN1"])
def test_other_text_than_a_finite_number_fails_the_load(spark, scratch, number):
    _deliver(spark, scratch, [(1, 1, "a.csv", f"rank,video views\n1,{number}", 1)])
    with pytest.raises(Exception, match="not a number"):
        ingest.backfill_bronze(spark, scratch)


def test_each_day_gets_few_files(spark, small_dir):
    files = ingest.table_scan(spark, small_dir).inputFiles()
    days = Counter(re.search("load_date=([0-9-]+)", f)[1] for f in files)
    assert len(days) > 50 and max(days.values()) <= 2


def test_load_archives(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        members = []
        for a in spark.read.parquet(f"{tables_dir}/archive_uploads.parquet").collect():
            with zipfile.ZipFile(io.BytesIO(a["content"])) as archive:
                members += [{"file_name": (a["archive_id"], n), "arrived_at": 0, "encoding": "utf-8",
                             "snapshot_date": dt.date(*m.date_time[:3]), "content": archive.read(m)}
                            for n, m in enumerate(archive.infolist())
                            if m.filename.endswith(".csv")]
        got = ingest.load_archives(spark, tables_dir)
        assert got.columns == [*rf.BRONZE_COLUMNS, "notes", "load_date"]
        assert _bag(rows_of(got)) == _bag(rf.typed_bronze(members))


def test_members_of_one_archive_are_parsed_in_several_tasks(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for i in range(40):
            method = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2)[i % 3]
            archive.writestr(f"part/{i}.csv", f"rank,youtuber\n{i},a", method)
        archive.writestr("README.txt", "not data")
    archives = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), packed.getvalue())],
                                     "archive_id long, uploaded_at timestamp, content binary")
    parsed = ingest.dv.parse_archives(archives).selectExpr(
        "member", "fields[0] AS rank", "spark_partition_id() AS task").collect()
    assert {(r["member"], r["rank"]) for r in parsed} == {(f"part/{i}.csv", str(i)) for i in range(40)}
    assert len({r["task"] for r in parsed}) > 3


def test_load_csv_folder_keeps_extra_columns(spark, scratch):
    """Made-up files of two days."""
    texts = {"2024-01-01/a.csv": "Rank,Zone,youtuber,Notes,load date\n1,N/A,x,hé,2020-01-01\n",
             "2024-01-02/a.csv": "youtuber,rank\n y ,2\n y ,2\n", "2024-01-02/b.csv": "rank\n"}
    for name, text in texts.items():
        path = pathlib.Path(scratch, "raw", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, "utf-8")
    got = ingest.load_csv_folder(spark, f"{scratch}/raw").select(
        "rank", "youtuber", "extra_columns", "load_date").orderBy("rank").collect()
    second = (2, " y ", [], dt.date(2024, 1, 2))
    assert [tuple(r) for r in got] == [
        (1, "x", [("notes", "hé"), ("zone", None)], dt.date(2024, 1, 1)), second, second]


def test_merge_silver_equals_a_rebuild(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        rebuilt = ingest.stg_channel(ingest.partition_overwrite(spark, tables_dir))
        assert same_rows(rows_of(ingest.merge_silver(spark, tables_dir)), rows_of(rebuilt))


def test_best_rows_are_stored_by_day_after_one_shuffle(spark, scratch):
    """Made-up files of three days, in which names repeat."""
    lines = "".join(f"{i},{'Ann' if i % 3 else f'Bo{i % 7}'},{i * 5}\n" for i in range(60))
    files = _deliver(spark, f"{scratch}/files", [
        (day, day, "a.csv", f"rank,youtuber,subscribers\n{lines},,\n9, ann ,1", 1) for day in (1, 2, 3)])
    bronze = ingest.backfill(files, f"{scratch}/bronze")
    for parts in (1, 3):
        best = ingest.best_rows_per_day(bronze, parts)
        plan = best._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
        assert same_rows(rows_of(best), rows_of(ingest.best_rows_per_day(bronze)))
    stored = ingest.store_best_rows(bronze, f"{scratch}/best").select(*bronze.columns)
    assert same_rows(rows_of(stored), rows_of(ingest.best_rows_per_day(bronze)))
    assert all(len(list(day.glob("*.parquet"))) == 1
               for day in pathlib.Path(scratch, "best").glob("load_date=*"))


def test_merging_again_changes_nothing_and_lost_channels_go(spark, scratch):
    head = "rank,youtuber,subscribers\n"
    old = _deliver(spark, f"{scratch}/old", [(1, 1, "a.csv", head + "1,Ann,5\n2,Bo,6", 1),
                                             (2, 2, "a.csv", head + "1,ann,7\n2,Cy,8", 1)])
    bronze = f"{scratch}/bronze"
    best = ingest.write_partitioned(ingest.best_rows_per_day(ingest.backfill(old, bronze)),
                                    f"{scratch}/best")
    ingest.replace_table(ingest.stg_channel(best), f"{scratch}/silver")
    new = _deliver(spark, f"{scratch}/new", [(3, 2, "a.csv", head + "1,Dee,9", 2)])
    for n in range(2):
        ingest.merge_deliveries(new, bronze, f"{scratch}/best", f"{scratch}/silver",
                                f"{scratch}/merge{n}")
        silver = spark.read.parquet(f"{scratch}/silver")
        assert sorted(silver.select("channel_name", "subscribers").collect()) == [
            ("Ann", 5), ("Bo", 6), ("Dee", 9)]
