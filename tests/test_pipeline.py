"""Whole-pipeline jobs from the raw trees: reset, reloads by file date, date ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag, spark_rows, write_file
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from listenhouse import schemas
from listenhouse.plans import raw
from listenhouse.sources import typed_load
from listenhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def paths(spark, sf):
    return typed_load.event_paths_from_table(spark.read.parquet(f"{sf}/event_paths.parquet"))


def _full_dated_load(spark, trees, paths):
    wh = Warehouse.fresh(spark)
    raw.create_dated_staging(wh)
    raw.load_dated_staging(spark, trees[0], paths, wh)
    return wh


def test_reload_replaces_only_the_chosen_dates(spark, trees, paths):
    full = spark_rows(_full_dated_load(spark, trees, paths).table(raw.DATED_STAGING))
    wh = _full_dated_load(spark, trees, paths)
    dates = [("2025", "12", "15"), ("2026", "01", "02")]
    for _ in range(2):
        raw.reload_file_dates(spark, trees[0], paths, wh, dates)
    assert bag(spark_rows(wh.table(raw.DATED_STAGING))) == bag(full)
    # Reloading a date that has no files changes nothing.
    raw.reload_file_dates(spark, trees[0], paths, wh, [("1999", "01", "01")])
    assert bag(spark_rows(wh.table(raw.DATED_STAGING))) == bag(full)
    # A staged date whose files are gone ends up empty; the others stay.
    stray = spark.createDataFrame([tuple([None] * 18 + ["1999", "01", "02"])], schemas.LOG_DATA_WITH_FILE_DATE)
    wh.append(raw.DATED_STAGING, stray)
    raw.reload_file_dates(spark, trees[0], paths, wh, [("1999", "01", "02")])
    assert bag(spark_rows(wh.table(raw.DATED_STAGING))) == bag(full)


def test_date_range_reads_only_its_folders(spark, trees, paths, tmp_path):
    out = str(tmp_path / "dated")
    raw.compact_events(spark, trees[0], out, str(tmp_path / "q"), by_file_date=True)
    first, last = dt.date(2025, 12, 24), dt.date(2026, 1, 3)
    rows, rejects = raw.load_file_date_range(spark, out, paths, first, last)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    full = _full_dated_load(spark, trees, paths).table(raw.DATED_STAGING)
    day = F.to_date(F.concat_ws("-", *schemas.FILE_DATE_COLUMNS))
    expected = full.where(day.between(F.lit(first), F.lit(last))).drop(*schemas.FILE_DATE_COLUMNS)
    assert bag(spark_rows(rows)) == bag(spark_rows(expected))
    assert rejects.columns == ["record", "column_name"]


def test_compact_raw_trees_counts_and_skips(spark, trees, tmp_path):
    args = [str(tmp_path / n) for n in ("e", "s", "qe", "qs")]
    first = {r.tree: r for r in raw.compact_raw_trees(spark, trees[0], trees[1], *args).collect()}
    assert first["events"].written and first["songs"].written
    again_args = args[:2] + [str(tmp_path / "qe2"), str(tmp_path / "qs2")]
    second = {r.tree: r for r in raw.compact_raw_trees(spark, trees[0], trees[1], *again_args).collect()}
    assert not second["events"].written and not second["songs"].written
    for t in ("events", "songs"):
        assert (second[t].records, second[t].rejected) == (first[t].records, first[t].rejected)
    assert not (tmp_path / "qe2").exists()


def test_rebuild_sees_new_files_and_keeps_the_tables_when_inputs_fail(spark, paths, tmp_path):
    # Made-up event and song files.
    write_file(str(tmp_path), "log_data/2025-12-01-events.json", '{"userId": "1", "page": "Home"}\n')
    write_file(str(tmp_path), "song_data/a.json", '{"song_id": "S1", "title": "T"}')
    events, songs, work = (str(tmp_path / n) for n in ("log_data", "song_data", "work"))
    wh = Warehouse.fresh(spark)
    raw.compact_raw_trees(spark, events, songs, f"{work}/events", f"{work}/songs", f"{work}/rejects/event_lines", f"{work}/rejects/song_documents")
    raw.rebuild_warehouse(spark, events, songs, paths, wh, work)
    assert wh.table("log_data").count() == 1
    write_file(str(tmp_path), "log_data/2025-12-02-events.json", '{"userId": "2", "page": "Home"}\n')
    raw.rebuild_warehouse(spark, events, songs, paths, wh, work)
    assert wh.table("log_data").count() == 2
    with pytest.raises(AnalysisException):
        raw.rebuild_warehouse(spark, events, f"{songs}_missing", paths, wh, work)
    assert wh.table("log_data").count() == 2 and wh.table("dim_songs").count() == 1


def test_reload_reads_all_files_of_a_date(spark, paths, tmp_path):
    # Made-up event files; the second name holds the suffix twice and has the same date.
    for name, user in (("2025-12-15-events.json", "1"), ("2025-12-15-events.json-events.json", "2"), ("2025-12-16-events.json", "3")):
        write_file(str(tmp_path), f"log_data/{name}", f'{{"userId": "{user}"}}\n')
    tree = str(tmp_path / "log_data")
    wh = _full_dated_load(spark, (tree,), paths)
    raw.reload_file_dates(spark, tree, paths, wh, [("2025", "12", "15")])
    assert sorted(r.userid for r in wh.table(raw.DATED_STAGING).collect()) == ["1", "2", "3"]


def test_staging_counts_with_rejects(spark, trees, paths, tmp_path, raw_tables):
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=list(schemas.STAGING_TABLES))
    got = {r.table_name: (r.rows, r.rejected) for r in raw.raw_to_staging(spark, trees[0], trees[1], paths, wh, str(tmp_path / "w")).collect()}
    lines, files = raw_tables
    non_blank = sum(1 for f, _, line in lines if f.endswith(".json") and line.strip())
    non_empty = sum(1 for f, body in files if f.endswith(".json") and body.strip())
    assert got["log_data"][0] + got["log_data"][1] == non_blank
    assert got["song_data"][0] + got["song_data"][1] == non_empty


def test_command_line_jobs(spark, sf, trees, tmp_path):
    from listenhouse.__main__ import main

    db = f"cli_{tmp_path.name.replace('-', '_')}"
    counts = main(
        ["rebuild", "--events", trees[0], "--songs", trees[1], "--paths", f"{sf}/event_paths.parquet",
         "--database", db, "--location", str(tmp_path / "db"), "--work", str(tmp_path / "work")],
        spark,
    )
    assert {r.table_name for r in counts.collect()} == set(schemas.TABLES)
    report = main(["audit", "--database", db, "--report", str(tmp_path / "report.md")], spark)
    assert report.count() == 73
    top = main(["top-songs", "--database", db, "--k", "5", "--count-once"], spark)
    assert [r["rank"] for r in top.collect()] == [1, 2, 3, 4, 5]
    compacted = {r.tree: r for r in main(["compact", "--events", trees[0], "--songs", trees[1], "--out", str(tmp_path / "c")], spark).collect()}
    assert compacted["events"].written and compacted["songs"].written


def test_command_line_stream_load_restarts(spark, sf, trees, tmp_path):
    from listenhouse.__main__ import main

    wh = Warehouse.create(spark, f"cli_stream_{tmp_path.name.replace('-', '_')}", str(tmp_path / "db"))
    wh.create_tables(tables=list(schemas.STAGING_TABLES))
    args = ["stream-load", "--events", trees[0], "--songs", trees[1], "--paths", f"{sf}/event_paths.parquet",
            "--database", wh.database, "--work", str(tmp_path / "work"), "--once"]
    first = {r.table_name: r.row_count for r in main(args, spark).collect()}
    again = {r.table_name: r.row_count for r in main(args, spark).collect()}
    assert first == again and first["log_data"] > 0 and first["song_data"] > 0
