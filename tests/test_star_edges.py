"""Star schema, rankings and audit on small made-up rows with every edge case.

The songs and events below are invented for the test: a second song for one artist,
two catalog rows with the same title and artist, a second artist name under one id,
NULL join keys, a negative epoch, a daylight-saving gap and ISO week 53.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from listenhouse import schemas
from listenhouse.operators import approx, quality, star
from listenhouse.plans import staged
from listenhouse.sources.warehouse import Warehouse

SONGS = [
    ("S1", "Alpha", "A1", "Ann", None),
    ("S2", "Beta", "A1", "Ann", None),
    ("S3", "Gamma", "A2", "Bo", Decimal("40.71455")),
    ("S4", "Gamma", "A2", "Bo", Decimal("40.71455")),
    ("S5", "Delta", "A1", "Ann feat. Bo", None),
]

EVENTS = [
    (1541289600999, "1", "NextSong", 200, "Alpha", "Ann"),
    (1541289600001, "1", "NextSong", 200, "Alpha", "Ann"),
    (1546300799000, "2", "NextSong", 200, "Gamma", "Bo"),
    (1609459200000, None, "NextSong", 200, "Beta", "Ann"),
    (1520735400000, "2", "Error", 404, "Alpha", "Ann"),
    (1541289601000, "", "NextSong", 200, "alpha", "Ann"),
    (None, "", "Home", 200, None, None),
    (-1500, "3", "NextSong", 307, "Beta", "Bo"),
]


@pytest.fixture(scope="module")
def songs(spark):
    rows = [
        {
            "song_id": s, "num_songs": 1, "title": t, "artist_name": n, "artist_latitude": lat, "year": 2000,
            "duration": Decimal("200.00000"), "artist_id": a, "artist_longitude": None, "artist_location": "",
        }
        for s, t, a, n, lat in SONGS
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.SONG_DATA.fields) for r in rows], schemas.SONG_DATA)


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for ts, user, page, status, song, artist in EVENTS:
        r = dict.fromkeys(schemas.LOG_DATA.fieldNames())
        r.update(ts=ts, userid=user, page=page, status=status, song=song, artist=artist, level="free", sessionid=7)
        rows.append(tuple(r[c] for c in schemas.LOG_DATA.fieldNames()))
    return spark.createDataFrame(rows, schemas.LOG_DATA)


def test_row_counts(events, songs):
    t = star.star_tables(events, songs)
    assert {k: v.count() for k, v in t.items()} == {
        "fact_songplays": 6, "dim_users": 4, "dim_songs": 5, "dim_artists": 5, "dim_time": 8,
    }


def test_time_parts(spark, events):
    got = [tuple(r) for r in star.dim_time(events).collect()]
    d = dt.date
    assert got == [
        (d(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (d(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (d(2018, 12, 31), 23, 31, 1, 12, 2018, 1),
        (d(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
        (d(2018, 3, 11), 2, 11, 10, 3, 2018, 0),
        (d(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (None,) * 7,
        (d(1969, 12, 31), 23, 31, 1, 12, 1969, 3),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(r) for r in star.dim_time(events).collect()] == got
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_play_keys(events, songs):
    keys = sorted((r.songplay_id or "") for r in star.fact_songplays(events, songs).collect())
    assert keys == sorted(
        [
            "2018-11-04 00:00:00-1-S1",
            "2018-11-04 00:00:00-1-S1",
            "2018-12-31 23:59:59-2-S3",
            "2018-12-31 23:59:59-2-S4",
            "",
            "2018-03-11 02:30:00-2-S1",
        ]
    )


def test_null_verdicts(spark):
    profile = spark.createDataFrame(
        [("t", "a", 0, 5), ("t", "b", 1, 4), ("t", "c", 3, 2), ("t", "d", 5, 0), ("e", "x", 0, 0)],
        "table_name string, column_name string, null_count bigint, non_null_count bigint",
    )
    got = {r.column_name: (r.passed, r.within_threshold) for r in quality.null_verdicts(profile).collect()}
    assert got == {"a": (True, True), "b": (True, True), "c": (True, False), "d": (True, False), "x": (False, False)}


@pytest.fixture(scope="module")
def built(spark, events, songs):
    wh = Warehouse.fresh(spark)
    wh.create_tables(buckets=4)
    staged.load_staging(wh, events, songs)
    staged.build_star_schema_into(wh)
    return wh


def test_catalog_skips_temporary_views(spark, built):
    spark.range(1).createOrReplaceTempView("scratch_view")
    pairs = quality.catalog_pairs(spark, built.database)
    assert len(pairs) == 59 and ("log_data", "firstname") in pairs and ("log_data", "sessionid") in pairs
    assert not any(t == "scratch_view" for t, _ in pairs)


def test_count_and_null_checks(spark, built):
    counts = {r.table_name: (r.row_count, r.passed) for r in quality.count_check(spark, built.database).collect()}
    assert counts["fact_songplays"] == (6, True) and counts["dim_time"] == (8, True)
    nulls = {(r.table_name, r.column_name): r for r in quality.null_check(spark, built.database).collect()}
    assert len(nulls) == 59
    assert all(r.null_count + r.non_null_count == counts[t][0] for (t, _), r in nulls.items())
    assert nulls[("dim_artists", "latitude")].null_count == 3
    assert nulls[("fact_songplays", "songplay_id")].null_count == 1


def test_report_layout(spark, built, tmp_path):
    lines = staged.audit(spark, built.database, str(tmp_path / "report.md"))
    text = [r.line for r in lines.orderBy("line_number").collect()]
    assert len(text) == 73
    assert text[:4] == ["# Data Quality Report", "# Count Check", "|Table|Count|Passed|", "|-----|-----|------|"]
    assert text[4] == "|dim_artists|5|True|" and text[11] == "# Null Check"
    assert text[14] == "|dim_artists|artist_id|0|5|True|"
    again = staged.audit(spark, built.database, str(tmp_path / "report.md"), "within_threshold")
    assert again.count() == 73
    assert os.path.isfile(tmp_path / "report.md")
    assert (tmp_path / "report.md").read_text(encoding="utf-8").splitlines() == [
        r.line for r in again.orderBy("line_number").collect()
    ]


def test_buckets_hold_one_file_each(spark, built):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {built.name('dim_songs')}").where("col_name = 'Location'").first()
    folder = location.data_type.replace("file:", "")
    files = [p for p in os.listdir(folder) if p.endswith(".parquet")]
    buckets = [p.split("_")[-1].split(".")[0] for p in files]
    assert len(buckets) == len(set(buckets)) <= 4
    assert built.bucket_spec("dim_songs") == (4, "song_id")
    assert built.bucket_spec("dim_time") is None


def test_rerun_appends(spark, events, songs):
    wh = Warehouse.fresh(spark)
    wh.create_tables()
    for _ in range(2):
        staged.load_staging(wh, events, songs)
        staged.build_star_schema_into(wh)
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert counts == {
        "log_data": 16, "song_data": 10, "fact_songplays": 30, "dim_users": 12, "dim_songs": 15,
        "dim_artists": 15, "dim_time": 24,
    }
    laws = {r.law: r.holds for r in staged.row_invariants(wh).collect()}
    assert laws["dim_users_rows_at_most"]


def test_null_profile_scans_each_table_once(spark, built):
    profile = quality.null_profile(spark, built.database)
    profile.write.format("noop").mode("overwrite").save()
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(quality.catalog_tables(spark, built.database)) == 7
    assert "CartesianProduct" not in plan and "EvalPython" not in plan


def test_a_third_of_events_on_one_text_is_split(spark):
    # Made-up rows: one song text carries a third of all events.
    names = schemas.LOG_DATA.fieldNames()
    rows = []
    for i in range(300):
        r = dict.fromkeys(names)
        song, artist = ("Hot", "Star") if i % 3 == 0 else (f"Song {i % 50}", f"Artist {i % 7}")
        r.update(ts=1_764_550_000_000 + i, userid=str(i % 11), song=song, artist=artist, page="NextSong", status=200)
        rows.append(tuple(r[c] for c in names))
    ev = spark.createDataFrame(rows, schemas.LOG_DATA)
    catalog = [("H1", "Hot", "AH", "Star"), ("H2", "Hot", "AH", "Star")] + [
        (f"S{j}", f"Song {j}", f"A{j % 7}", f"Artist {j % 7}") for j in range(50)
    ]
    full = [(s, 1, t, n, None, 2000, None, a, None, None) for s, t, a, n in catalog]
    songs = spark.createDataFrame(full, schemas.SONG_DATA)
    hot = star.hot_texts(ev)
    assert hot[("Hot", "Star")] == 100
    keyed = ev.selectExpr("ts", "userid", "song song_key", "artist artist_key")
    catalog_keys = songs.selectExpr("song_id", "title song_key", "artist_name artist_key")
    for split_events, splits in ((5, 21), (60, 2)):
        e, s = star.salt_hot_texts(keyed, catalog_keys, {("Hot", "Star"): 100}, split_events)
        assert e.count() == 300 and s.count() == 50 + 2 * splits
        assert e.where("song_key = 'Hot'").select("_salt").distinct().count() > splits / 2
    for trimmed in (False, True):
        salted = star.match_events(ev, songs, trimmed, split_hot=True, split_events=5)
        plain = star.match_events(ev, songs, trimmed, split_hot=False)
        assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        assert salted.where("song = 'Hot'").count() == 200


def test_null_ratio_compares_exactly(spark):
    """29 of 100 rows are at most 0.29 of them."""
    counts = spark.createDataFrame([(29, 100), (30, 100), (0, 0)], "n long, rows long")
    found = counts.select(quality.within_ratio(counts.n, counts.rows, 0.29)).collect()
    assert [r[0] for r in found] == [True, False, False]
