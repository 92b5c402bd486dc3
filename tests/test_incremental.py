"""Loading files as they arrive gives the tables of one load of everything."""

from __future__ import annotations

import json

import pytest
from conftest import bag, write_file

from listenhouse import schemas
from listenhouse.plans import incremental, raw
from listenhouse.sources.warehouse import Warehouse
from listenhouse.workspace import fresh_location

SONGS = ["Amber", "Birch", "Cedar", "Amber"]


def song_file(i):
    body = {"song_id": f"S{i}", "title": SONGS[i % 4], "artist_name": "A", "artist_id": f"A{i % 2}", "year": 0}
    return f"song_data/{i}.json", json.dumps(body, indent=1)


def event_file(i):
    # Made-up events; the last lines are broken, blank, and of a bad type.
    lines = [
        json.dumps({"ts": 1_764_550_327_093 + k, "userId": str(k % 3), "page": "NextSong", "status": 200, "level": "free",
                    "song": SONGS[(i + k) % 4], "artist": "A", "sessionId": i})
        for k in range(5)
    ]
    return f"log_data/{i}/2025-12-0{i}-events.json", "\n".join([*lines, "{", "", '{"ts": "x"}']) + "\n"


ARRIVALS = [
    [event_file(1), song_file(0)],
    [song_file(1), song_file(2), ("song_data/bad.json", "{")],
    [event_file(2), event_file(3), ("log_data/3/_2025-12-03-events.json", event_file(3)[1])],
    [event_file(4), song_file(3), ("song_data/late.json", '{"title": "Birch", "artist_name": "A", "year": "x"}')],
]


class Arriving:
    """A warehouse and the trees that it is loaded from."""

    def __init__(self, spark, root):
        self.spark, self.root, self.wh, self.journal = spark, root, Warehouse.fresh(spark), f"{root}/journal"
        incremental.create_run_tables(self.wh)
        self.trees = f"{root}/log_data", f"{root}/song_data"
        write_file(root, "song_data/README.txt", "not a song")

    def arrive(self, files):
        for name, text in files:
            write_file(self.root, name, text)

    def load(self, **options):
        return incremental.load_new_files(self.wh, *self.trees, schemas.DEFAULT_EVENT_PATHS, self.journal, **options)

    def rejects(self, kind):
        return self.spark.read.parquet(f"{self.journal}/rejects/{kind}").drop(incremental.RUN)

    def check(self):
        """All tables and quarantines equal those of a single load."""
        whole, work = Warehouse.fresh(self.spark), fresh_location(self.spark, "work")
        whole.create_tables()
        raw.load_and_transform(self.spark, *self.trees, schemas.DEFAULT_EVENT_PATHS, whole, work)
        for table in schemas.TABLES:
            assert bag(self.wh.table(table).drop(incremental.RUN).collect()) == bag(whole.table(table).collect()), table
        kinds = {"event_json": "event_lines", "event_values": "event_loads", "song_json": "song_documents", "song_values": "song_loads"}
        for ours, theirs in kinds.items():
            assert bag(self.rejects(ours).collect()) == bag(self.spark.read.parquet(f"{work}/*/rejects/{theirs}").collect()), ours


def test_runs_add_up_to_one_load(spark, tmp_path):
    arriving = Arriving(spark, str(tmp_path))
    (tmp_path / "log_data").mkdir()
    arriving.arrive(ARRIVALS[0] + ARRIVALS[1])
    assert arriving.load(files_per_run=3) == 2
    arriving.arrive(ARRIVALS[2] + ARRIVALS[3])
    assert arriving.load() == 1
    assert arriving.load() == 0
    arriving.check()


@pytest.mark.parametrize("stop_at", ["fact_songplays", "finished"])
def test_a_stopped_run_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop_at):
    arriving = Arriving(spark, str(tmp_path))
    arriving.arrive(ARRIVALS[0])
    arriving.load()
    arriving.arrive(ARRIVALS[1] + ARRIVALS[2])
    replace, write = incremental.replace_run, incremental.Journal.write

    def stop_after_table(wh, table, run, rows):
        replace(wh, table, run, rows)
        if table == stop_at:
            raise RuntimeError("stopped")

    def stop_before_mark(book, kind, run, rows):
        if kind == stop_at:
            raise RuntimeError("stopped")
        write(book, kind, run, rows)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(incremental, "replace_run", stop_after_table)
        patched.setattr(incremental.Journal, "write", stop_before_mark)
        arriving.load()
    arriving.arrive(ARRIVALS[3])  # left to a run of its own
    assert arriving.load() == 2
    arriving.check()
