"""Raw trees, compaction and typed loads against the plain-Python rules in ``brute``.

The trees are written from the ``event_lines`` and ``song_files`` test tables into a
temporary folder; a second, hand-made tree holds the odd cases one by one.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

import brute
import pytest
from conftest import bag, write_file

from listenhouse import schemas
from listenhouse.plans import raw
from listenhouse.sources import compaction, drift, intake, raw_files, typed_load


def canon(v):
    """A hashable form of a parsed JSON value; numbers compare by value."""
    if isinstance(v, dict):
        return ("O",) + tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("L",) + tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, (int, float, Decimal)):
        return ("N", format(Decimal(v).normalize(), "f"))
    if v is None:
        return ("Z",)
    return ("S", v)


def parsed(text: str):
    return json.loads(text, parse_float=Decimal)


def test_scan_event_lines(spark, trees, raw_tables):
    got = raw.scan_event_lines(spark, trees[0]).collect()
    want = brute.scan_lines(raw_tables[0])
    assert sorted((r.file_path, r.line_number, canon(parsed(r.record))) for r in got) == sorted(
        (f, n, canon(v)) for f, n, v in want
    )


def test_event_line_rejects(spark, trees, raw_tables, tmp_path):
    got = raw.event_line_rejects(spark, trees[0], str(tmp_path / "q")).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute.line_rejects(raw_tables[0]))


def test_file_date_enrichment(spark, trees, raw_tables):
    got = raw.file_date_enrichment(spark, trees[0]).collect()
    want = [(f, n, *brute.date_parts(f)) for f, n, _ in brute.scan_lines(raw_tables[0]) if len(brute.date_parts(f)) == 3]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_song_documents_and_rejects(spark, trees, raw_tables, tmp_path):
    docs = raw.scan_song_documents(spark, trees[1]).collect()
    assert sorted((r.file_path, canon(parsed(r.document))) for r in docs) == sorted(
        (f, canon(v)) for f, v in brute.scan_documents(raw_tables[1])
    )
    rejects = raw.song_document_rejects(spark, trees[1], str(tmp_path / "q")).collect()
    assert sorted(tuple(r) for r in rejects) == sorted(brute.document_rejects(raw_tables[1]))


def test_compacted_events_round_trip(spark, trees, raw_tables, tmp_path):
    out = str(tmp_path / "events")
    got = raw.compact_event_files(spark, trees[0], out, str(tmp_path / "q"), files=3).collect()
    assert len([p for p in os.listdir(out) if p.endswith(".txt")]) == 3
    assert sorted(canon(parsed(r.record)) for r in got) == sorted(
        canon(rec) for _, _, rec in brute.compacted_events(raw_tables[0])
    )


def test_compacted_songs_round_trip(spark, trees, raw_tables, tmp_path):
    got = raw.compact_song_files(spark, trees[1], str(tmp_path / "s"), str(tmp_path / "q")).collect()
    assert sorted(canon(parsed(r.record)) for r in got) == sorted(canon(v) for _, v in brute.scan_documents(raw_tables[1]))


def test_skip_existing_leaves_output_alone(spark, trees, tmp_path):
    out = str(tmp_path / "events")
    first = sorted(r.record for r in raw.compact_skip_existing(spark, trees[0], out, str(tmp_path / "q1")).collect())
    before = {p: os.path.getsize(os.path.join(out, p)) for p in os.listdir(out)}
    second = sorted(r.record for r in raw.compact_skip_existing(spark, trees[1], out, str(tmp_path / "q2")).collect())
    assert first == second
    assert before == {p: os.path.getsize(os.path.join(out, p)) for p in os.listdir(out)}
    assert not os.path.exists(str(tmp_path / "q2"))


def test_load_by_paths_and_rejects(spark, sf, trees, raw_tables, tmp_path):
    paths = typed_load.event_paths_from_table(spark.read.parquet(f"{sf}/event_paths.parquet"))
    out = str(tmp_path / "events")
    raw.compact_events(spark, trees[0], out, str(tmp_path / "q"))
    loaded = raw.load_events(spark, out, paths).collect()
    rejects = raw.event_load_rejects(spark, trees[0], paths).collect()
    rules = brute.event_rules(paths)
    results = [(f, n, *brute.load(rec, rules)) for f, n, rec in brute.compacted_events(raw_tables[0])]
    assert bag(tuple(r) for r in loaded) == bag(row for _, _, row, bad in results if bad is None)
    assert sorted(tuple(r) for r in rejects) == sorted((f, n, bad) for f, n, _, bad in results if bad is not None)


def test_load_by_name_and_rejects(spark, trees, raw_tables, tmp_path):
    out = str(tmp_path / "songs")
    raw.compact_songs(spark, trees[1], out, str(tmp_path / "q"))
    loaded = raw.load_songs(spark, out).collect()
    rejects = raw.song_load_rejects(spark, trees[1]).collect()
    rules = brute.song_rules()
    results = [(f, *brute.load(doc, rules)) for f, doc in brute.scan_documents(raw_tables[1])]
    assert bag(tuple(r) for r in loaded) == bag(row for _, row, bad in results if bad is None)
    assert sorted(tuple(r) for r in rejects) == sorted((f, bad) for f, _, bad in results if bad is not None)


# Made-up files for the odd cases; none of it is real listening data.
ODD_EVENTS = {
    "log_data/2018/11/2018-11-05-events.json": "\n".join(
        [
            '{"userId": 26, "registration": 1540919166796.0, "length": 218.5, "song": null, "ctx": {"k": [1, 2]}}',
            '{"userId": "", "event_day": "99", "unknown": true}',
            "",
            "   ",
            '{"status": "x"}',
            '{"gender": "FF"}',
            '{"itemInSession": 1.5}',
            '{"sessionId": {"a": 1}}',
            '{"song": "' + "s" * 256 + '"}',
            '{"userid": "7", "length": -218.5}',
            "null",
            "[1, 2]",
            '"text"',
            '{"truncated": ',
            '{"a": 1} {"b": 2}',
            '{"a": NaN}',
            '{"a": 1, "a": 2}',
        ]
    ),
    "log_data/notes.txt": "not read\n",
    "log_data/extra.json": '{"a": 1}\n',
    "log_data/2018/11/2018-11-06-events.json.tmp": '{"a": 1}\n',
}

ODD_SONGS = {
    "song_data/A/B/x.json": '{\n  "song_id": "S1",\n  "title": "Alpha",\n  "duration": 253.1203629,\n  "year": 0\n}\n',
    "song_data/A/B/two.json": '{"song_id": "S2"}\n{"song_id": "S3"}\n',
    "song_data/A/B/trunc.json": '{"song_id": "S4", ',
    "song_data/A/B/list.json": "[1]",
    "song_data/A/B/empty.json": "",
    "song_data/A/B/blank.json": "  \n ",
    "song_data/A/B/title.json": '{"song_id": "S5", "Title": "Beta", "tags": ["x"]}',
    "song_data/A/B/big.json": '{"song_id": "S6", "duration": 123456.1}',
    "song_data/A/B/garbage.json": '{"song_id": "S7"} x',
}


@pytest.fixture(scope="module")
def odd_trees(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd"))
    for rel, text in {**ODD_EVENTS, **ODD_SONGS}.items():
        write_file(root, rel, text)
    return f"{root}/log_data", f"{root}/song_data"


def _odd_rows():
    rows = []
    for f, text in ODD_EVENTS.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((f, i, line))
    return rows


def test_odd_event_lines(spark, odd_trees, tmp_path):
    rows = _odd_rows()
    rejects = raw.event_line_rejects(spark, odd_trees[0], str(tmp_path / "q")).collect()
    assert sorted(tuple(r) for r in rejects) == sorted(brute.line_rejects(rows))
    reasons = {(r.file_path.rsplit("/", 1)[-1], r.line_number): r.reason for r in rejects}
    assert reasons[("extra.json", 1)] == "bad_file_name"
    assert reasons[("2018-11-05-events.json", 11)] == "not_an_object"
    assert reasons[("2018-11-05-events.json", 15)] == "malformed"
    assert reasons[("2018-11-05-events.json", 16)] == "malformed"
    assert not any(f.endswith((".txt", ".tmp")) for f, _ in reasons)

    records = raw.compact_event_files(spark, odd_trees[0], str(tmp_path / "e"), str(tmp_path / "q2")).collect()
    first = [parsed(r.record) for r in records if parsed(r.record).get("userId") == 26][0]
    assert first["ctx"] == {"k": [1, 2]} and first["song"] is None and "song" in first
    assert (first["event_year"], first["event_month"], first["event_day"]) == ("2018", "11", "05")
    second = [parsed(r.record) for r in records if parsed(r.record).get("userId") == ""][0]
    assert second["event_day"] == "05" and second["unknown"] is True


def test_odd_event_loads(spark, odd_trees, tmp_path):
    out = str(tmp_path / "e")
    raw.compact_events(spark, odd_trees[0], out, str(tmp_path / "q"))
    loaded = {r.userid: r for r in raw.load_events(spark, out, list(typed_load.schemas.DEFAULT_EVENT_PATHS)).collect()}
    assert loaded["26"].registration == 1540919166796 and loaded["26"].length == Decimal("219")
    assert "" in loaded
    assert any(r.userid is None and r.length == Decimal("-219") for r in raw.load_events(
        spark, out, list(typed_load.schemas.DEFAULT_EVENT_PATHS)).collect())
    bad = {r.column_name for r in raw.event_load_rejects(spark, odd_trees[0], list(typed_load.schemas.DEFAULT_EVENT_PATHS)).collect()}
    assert bad == {"status", "gender", "iteminsession", "sessionid", "song"}


def test_odd_songs(spark, odd_trees, tmp_path):
    rejects = dict(tuple(r) for r in raw.song_document_rejects(spark, odd_trees[1], str(tmp_path / "q")).collect())
    names = {k.rsplit("/", 1)[-1]: v for k, v in rejects.items()}
    assert names == {
        "two.json": "multiple_documents",
        "trunc.json": "malformed",
        "list.json": "not_an_object",
        "garbage.json": "malformed",
    }
    out = str(tmp_path / "s")
    raw.compact_songs(spark, odd_trees[1], out, str(tmp_path / "q2"))
    songs = {r.song_id: r for r in raw.load_songs(spark, out).collect()}
    assert songs["S1"].duration == Decimal("253.12036") and songs["S1"].title == "Alpha"
    assert songs["S5"].title is None
    assert "S6" not in songs
    assert [tuple(r)[1] for r in raw.song_load_rejects(spark, odd_trees[1]).collect()] == ["duration"]


def test_file_name_parts(spark):
    df = spark.createDataFrame(
        [("a/2025-12-01-events.json",), ("a/manifest.json",), ("a/2025-12-01-events.json-events.json",)], "p string"
    )
    got = [r[0] for r in df.select(raw_files.file_date_parts(df["p"])).collect()]
    assert got == [["2025", "12", "01"], ["manifest.json"], ["2025", "12", "01"]]


def test_partitioned_compaction_keeps_text_dates(spark, trees, tmp_path):
    out = str(tmp_path / "dated")
    counts = raw.compact_events_by_file_date(spark, trees[0], out, str(tmp_path / "q")).collect()
    assert all(len(r.event_month) == 2 and len(r.event_day) == 2 for r in counts)
    assert os.path.isdir(os.path.join(out, "event_year=2025", "event_month=12"))
    total = compaction.read_records(spark, out).count()
    assert sum(r.records for r in counts) == total


def test_text_after_a_json_value_is_never_dropped(spark):
    """Made-up lines; the last line of an exported array looks like the first."""
    lines = {
        '{"a":1}]': "trailing",
        '{"a":1}] x': "trailing",
        '{"a":1}] {"b":2}': "trailing",
        '{"a":1}} x': "trailing",
        '1, "b": 2': "malformed",
        ' {"a": [1, {"b": "]"}]} ': "object",
        "[1]": "not_an_object",
    }
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r._state for r in raw_files.classify_json(frame, "line").collect()} == lines


def test_large_event_files_are_read_in_splits(spark, tmp_path):
    # Made-up lines, some of them blank or broken, in one file of many splits.
    lines = [("" if i % 7 == 0 else "{" if i % 11 == 0 else f'{{"n": {i}}}') for i in range(1, 2001)]
    write_file(str(tmp_path), "log_data/2025-12-01-events.json", "\n".join(lines))
    write_file(str(tmp_path), "log_data/2025-12-02-events.json", '{"n": 1}\n{')
    tree = str(tmp_path / "log_data")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        numbered = raw_files.read_event_files(spark, tree)
        assert raw_files.read_event_lines(spark, tree).select("split_start").distinct().count() > 5
        got = {(r.file_path, r.line_number): r.line for r in numbered.collect()}
        rejects = raw.event_line_rejects(spark, tree, str(tmp_path / "q")).collect()
    finally:
        spark.conf.set(key, before)
    assert len(got) == 2002
    assert [line for (_, _), line in sorted(got.items())][:2000] == lines
    assert {r.line_number for r in rejects if "12-01" in r.file_path} == {i for i, x in enumerate(lines, 1) if x == "{"}


def test_paths_come_back_as_in_the_tree(spark, tmp_path):
    name = "log_data/a b+c%20d/2025--04-events.json"
    write_file(str(tmp_path), name, '{"userId": 1}\n')
    tree = str(tmp_path / "log_data")
    assert [r.file_path for r in raw.scan_event_lines(spark, tree).collect()] == [name]
    dates = raw.compact_events_by_file_date(spark, tree, str(tmp_path / "out"), str(tmp_path / "q")).collect()
    assert [tuple(r) for r in dates] == [("2025", "", "04", 1)]


def test_whole_numbers_beyond_64_bits_load_as_text(spark):
    records = spark.createDataFrame([('{"title": 1e19, "year": 2000}',), ('{"title": "t", "year": 1e19}',)], "record string")
    assert [r.title for r in typed_load.load_records(records, typed_load.song_rules()).collect()] == ["1" + "0" * 19]
    bad = typed_load.load_rejects(records, typed_load.song_rules(), ["record"]).collect()
    assert [r.column_name for r in bad] == ["year"]


def test_files_and_folders_with_hidden_names_are_read(spark, tmp_path):
    names = ["_a/x-1-1-events.json", "_a/.b/2025-12-02-events.json", "c/_2025-12-03-events.json", ".2025-12-04-events.json"]
    names += ["e/2025-12-05-events.json", "_a/_f.txt"]
    for i, name in enumerate(names):
        write_file(str(tmp_path), f"log_data/{name}", f'{{"n": {i}}}\n\n{{"n": {i}, "é": 1}}')
    got = raw.scan_event_lines(spark, str(tmp_path / "log_data")).collect()
    assert {(r.file_path, r.line_number) for r in got} == {(f"log_data/{n}", k) for n in names[:5] for k in (1, 3)}
    write_file(str(tmp_path), "song_data/_A/.x.json", '{"title":\n "t"}')
    write_file(str(tmp_path), "song_data/_y.json", "{")
    tree = str(tmp_path / "song_data")
    assert [r.file_path for r in raw.scan_song_documents(spark, tree).collect()] == ["song_data/_A/.x.json"]
    assert [r.file_path for r in raw.song_document_rejects(spark, tree, str(tmp_path / "q")).collect()] == ["song_data/_y.json"]


def test_line_numbers_hold_when_later_scans_split_files_elsewhere(spark, tmp_path):
    lines = [f'{{"n": {i}}}' for i in range(1, 1001)]
    write_file(str(tmp_path), "log_data/2025-12-01-events.json", "\n".join(lines))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "900")
    try:
        scanned = raw.scan_event_lines(spark, str(tmp_path / "log_data"))
        spark.conf.set(key, "1700")
        got = scanned.collect()
    finally:
        spark.conf.set(key, before)
    assert {r.line_number: parsed(r.record)["n"] for r in got} == {i: i for i in range(1, 1001)}


def accounts(raw_tables):
    """``{(tree, file): (items, ignored, blank, bad_json, bad_values, loaded)}`` by the plain rules."""
    lines, files = raw_tables
    found = {}

    def add(tree, path, kind):
        counts = found.setdefault((tree, path), [0] * 6)
        counts[0] += 1
        counts[kind] += 1

    for path, _, line in lines:
        state = brute.state(line)
        if not brute.is_json_file(path):
            add("events", path, 1)
        elif state == "blank":
            add("events", path, 2)
        elif state != "object" or len(brute.date_parts(path)) != 3:
            add("events", path, 3)
        else:
            add("events", path, 5 if brute.load(brute.strict_loads(line), EVENT_RULES)[1] is None else 4)
    rejected = dict(brute.document_rejects(files))
    documents = dict(brute.scan_documents(files))
    for path, body in files:
        if not brute.is_json_file(path):
            add("songs", path, 1)
        elif path in rejected:
            add("songs", path, 3)
        elif path in documents:
            add("songs", path, 5 if brute.load(documents[path], brute.song_rules())[1] is None else 4)
        else:
            add("songs", path, 2)
    return {key: tuple(counts) for key, counts in found.items()}


EVENT_RULES = brute.event_rules(schemas.DEFAULT_EVENT_PATHS)


def test_account_for_files(spark, trees, raw_tables):
    got = intake.account_for_files(spark, *trees, schemas.DEFAULT_EVENT_PATHS).collect()
    assert {(r.tree, r.file_path): tuple(r)[2:] for r in got} == accounts(raw_tables)
    assert all(sum(tuple(r)[3:]) == r["items"] for r in got)


def test_accounts_cover_odd_files(spark, tmp_path):
    files = {
        "log_data/2025-12-01-events.json": '{"userId": 1}\n \n{"ts": "x"}\n{',
        "log_data/_2025-12-01-events.json": '{"userId": 1}\n',
        "log_data/.hidden/notes.txt": "one\ntwo\n",
        "log_data/2025-12-02-events.json": "",
        "log_data/2025-12-03-events.JSON": "{}",
        "song_data/a.json": "",
        "song_data/_a.json": '{"title": "t"}',
        "song_data/b.json.tmp": "",
    }
    for name, text in files.items():
        write_file(str(tmp_path), name, text)
    got = intake.account_for_files(
        spark, str(tmp_path / "log_data"), str(tmp_path / "song_data"), schemas.DEFAULT_EVENT_PATHS
    ).collect()
    assert {r.file_path: tuple(r)[2:] for r in got} == {
        "log_data/2025-12-01-events.json": (4, 0, 1, 1, 1, 1),
        "log_data/_2025-12-01-events.json": (1, 0, 0, 0, 0, 1),
        "log_data/.hidden/notes.txt": (2, 2, 0, 0, 0, 0),
        "log_data/2025-12-02-events.json": (0, 0, 0, 0, 0, 0),
        "log_data/2025-12-03-events.JSON": (1, 1, 0, 0, 0, 0),
        "song_data/a.json": (1, 0, 1, 0, 0, 0),
        "song_data/_a.json": (1, 0, 0, 0, 0, 1),
        "song_data/b.json.tmp": (1, 1, 0, 0, 0, 0),
    }


def test_schema_drift(spark, trees, raw_tables):
    kinds = {"B": "boolean", "N": "number", "Z": "null", "S": "string", "O": "object", "L": "array"}
    dated = [("-".join(brute.date_parts(f)), v) for f, _, v in brute.scan_lines(raw_tables[0]) if len(brute.date_parts(f)) == 3]
    songs = [(None, v) for _, v in brute.scan_documents(raw_tables[1])]
    event_keys = [path[len("$['") : -len("']")] for path in schemas.DEFAULT_EVENT_PATHS]
    want = []
    for tree, objects, loaded in (("events", dated, event_keys), ("songs", songs, [f.name for f in schemas.SONG_DATA.fields])):
        dates = {}
        for date, value in objects:
            for key in value:
                dates.setdefault((key, kinds[canon(value[key])[0]]), []).append(date)
            for key in set(loaded) - set(value):
                dates.setdefault((key, "missing"), []).append(date)
        for (key, kind), found in dates.items():
            ends = (None, None) if tree == "songs" else (min(found), max(found))
            want.append((tree, key, kind, len(found), key in loaded, *ends))
    assert {"missing", "null", "object"} <= {row[2] for row in want}
    assert bag(drift.raw_schema_drift(spark, *trees, schemas.DEFAULT_EVENT_PATHS).collect()) == bag(want)


def test_many_small_song_files_share_tasks(spark, tmp_path):
    bodies = {f"song_data/{i % 40}/{'_' * (i % 7 == 0)}{i}.json": f'{{"year": {i}}}' * (i % 5 > 0) for i in range(400)}
    for name, body in bodies.items():
        write_file(str(tmp_path), name, body)
    write_file(str(tmp_path), "song_data/top.json", "[]")
    write_file(str(tmp_path), "song_data/1/notes.txt", "not a song")
    files = raw_files.read_song_files(spark, f"{tmp_path}/song_data")
    assert {tuple(r) for r in files.collect()} == {*bodies.items(), ("song_data/top.json", "[]")}
    assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_schema_drift_reads_each_object_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = spark.createDataFrame([("2025-12-01", '{"a": 1, "b": "x"}'), ("2025-12-02", '{"b": null}'), (None, "{}")], "file_date string, text string")
    objects = texts.mapInPandas(counted, texts.schema).selectExpr("file_date", "parse_json(text) AS _v")
    got = drift.key_types(objects, ["a"]).select("key_name", "json_type", "records", "first_date", "last_date", "loaded").collect()
    assert bag(got) == bag(
        [
            ("a", "number", 1, "2025-12-01", "2025-12-01", True),
            ("a", "missing", 2, "2025-12-02", "2025-12-02", True),
            ("b", "string", 1, "2025-12-01", "2025-12-01", False),
            ("b", "null", 1, "2025-12-02", "2025-12-02", False),
        ]
    )
    assert read.value == 3
