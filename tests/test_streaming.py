"""Streaming jobs: files arrive in two waves and the job restarts from its checkpoint
in between; the final tables must equal the batch results, with nothing lost or
written twice."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from conftest import bag, spark_rows

from listenhouse import schemas
from listenhouse.operators import quality, star
from listenhouse.plans import raw, staged
from listenhouse.sources import compaction
from listenhouse.sources.warehouse import Warehouse
from listenhouse.streaming import jobs


@pytest.fixture()
def event_waves(sf, tmp_path):
    """The staged events split into four Parquet files, to be revealed two at a time."""
    table = pq.read_table(f"{sf}/play_log.parquet")
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    hidden = tmp_path / "hidden"
    hidden.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, hidden / f"part{i}.parquet")
    live = tmp_path / "live"
    live.mkdir()
    return hidden, live


def _reveal(hidden, live, names):
    for name in names:
        shutil.copy(hidden / name, live / name)


def _events_stream(spark, folder):
    return jobs.parquet_table_stream(spark, str(folder), "part*.parquet", schemas.LOG_DATA, files_per_batch=1)


def test_fact_stream_survives_restart(spark, sf, event_waves, tmp_path):
    hidden, live = event_waves
    songs = staged.read_songs(spark, sf)
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=["fact_songplays", "dim_time"])
    ckpt = str(tmp_path / "ckpt")
    for wave in (["part0.parquet", "part1.parquet"], ["part2.parquet", "part3.parquet"]):
        _reveal(hidden, live, wave)
        events = _events_stream(spark, live)
        jobs.append_transform(star.fact_songplays(events, songs), wh.name("fact_songplays"), f"{ckpt}/f").awaitTermination()
        jobs.append_transform(star.dim_time(events), wh.name("dim_time"), f"{ckpt}/t").awaitTermination()
    batch_events = staged.read_events(spark, sf)
    assert bag(spark_rows(wh.table("fact_songplays"))) == bag(spark_rows(star.fact_songplays(batch_events, songs)))
    assert bag(spark_rows(wh.table("dim_time"))) == bag(spark_rows(star.dim_time(batch_events)))


def test_running_counts_survive_restart(spark, sf, event_waves, tmp_path):
    hidden, live = event_waves
    songs = staged.read_songs(spark, sf)
    wh = Warehouse.fresh(spark)
    spark.sql(f"CREATE TABLE {wh.name('counts')} ({jobs.RESULT_SCHEMAS['play_counts']}) USING parquet")
    spark.sql(f"CREATE TABLE {wh.name('top')} ({jobs.RESULT_SCHEMAS['top_songs']}) USING parquet")
    spark.sql(f"CREATE TABLE {wh.name('nulls')} ({jobs.RESULT_SCHEMAS['null_profile']}) USING parquet")
    ckpt = str(tmp_path / "ckpt")
    for wave in (["part0.parquet"], ["part1.parquet", "part2.parquet", "part3.parquet"]):
        _reveal(hidden, live, wave)
        jobs.maintain_play_counts(spark, _events_stream(spark, live), songs, wh.name("counts"), f"{ckpt}/c").awaitTermination()
        jobs.maintain_top_songs(spark, _events_stream(spark, live), songs, wh.name("top"), f"{ckpt}/t").awaitTermination()
        jobs.maintain_null_profile(spark, _events_stream(spark, live), wh.name("nulls"), f"{ckpt}/n").awaitTermination()
    assert bag(spark_rows(wh.table("counts"))) == bag(spark_rows(staged.play_counts(spark, sf)))
    assert [tuple(r) for r in wh.table("top").orderBy("rank").collect()] == [
        tuple(r) for r in staged.top_songs(spark, sf).orderBy("rank").collect()
    ]
    batch = Warehouse.fresh(spark)
    batch.create_tables(tables=["log_data"])
    batch.append("log_data", staged.read_events(spark, sf))
    assert bag(spark_rows(wh.table("nulls"))) == bag(spark_rows(quality.null_check(spark, batch.database)))


def test_tree_streams_survive_restart(spark, sf, tmp_path):
    lines = pq.read_table(f"{sf}/event_lines.parquet").to_pylist()
    by_file: dict[str, dict[int, str]] = {}
    for r in lines:
        by_file.setdefault(r["file_path"], {})[r["line_number"]] = r["line"]
    names = sorted(by_file)
    tree = tmp_path / "root" / "log_data"

    def write(subset):
        for f in subset:
            target = tmp_path / "root" / f
            target.parent.mkdir(parents=True, exist_ok=True)
            numbered = by_file[f]
            target.write_text("\n".join(numbered.get(i, "") for i in range(1, max(numbered) + 1)) + "\n")

    out, q, ckpt = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=["log_data"])
    paths = list(schemas.DEFAULT_EVENT_PATHS)
    for subset in (names[: len(names) // 2], names[len(names) // 2:]):
        write(subset)
        jobs.await_all(jobs.compact_events(spark, str(tree), out, q, f"{ckpt}/c", files_per_batch=5))
        jobs.await_all(
            jobs.load_events(
                spark, str(tree), paths, wh.name("log_data"), str(tmp_path / "ql"), str(tmp_path / "qp"),
                f"{ckpt}/l", files_per_batch=5,
            )
        )
    batch_out = str(tmp_path / "batch")
    raw.compact_events(spark, str(tree), batch_out, str(tmp_path / "bq"))
    assert sorted(r.record for r in compaction.read_records(spark, out).collect()) == sorted(
        r.record for r in compaction.read_records(spark, batch_out).collect()
    )
    assert bag(spark_rows(spark.read.parquet(q))) == bag(spark_rows(spark.read.parquet(str(tmp_path / "bq"))))
    assert bag(spark_rows(wh.table("log_data"))) == bag(spark_rows(raw.load_events(spark, batch_out, paths)))
    assert os.path.isdir(os.path.join(out, "_spark_metadata"))



def test_song_streams_take_each_file_once(spark, tmp_path):
    tree = tmp_path / "root" / "song_data"
    # Made up for the test: songs of which some are broken, blank or have a value that doesn't fit.
    bodies = {f"{i % 3}/{i}.json": f'{{"song_id": "S{i}", "title": "T",\n "year": {i}}}' for i in range(20)}
    bodies |= {"0/bad.json": "{", "1/blank.json": " ", "2/year.json": '{"song_id": "S", "year": "soon"}', "2/two.json": "{} {}"}
    out, q, ckpt = str(tmp_path / "out"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    ql, qp = str(tmp_path / "ql"), str(tmp_path / "qp")
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=["song_data"])
    names = sorted(bodies)
    for wave in (names[::2], names[1::2]):
        for name in wave:
            (tree / name).parent.mkdir(parents=True, exist_ok=True)
            (tree / name).write_text(bodies[name])
        for queries in (
            jobs.compact_songs(spark, str(tree), out, q, f"{ckpt}/c", files_per_batch=5),
            jobs.load_songs(spark, str(tree), wh.name("song_data"), ql, qp, f"{ckpt}/l", files_per_batch=5),
        ):
            jobs.await_all(queries)
            sources = [(s["description"], p["numInputRows"]) for x in queries for p in x.recentProgress for s in p["sources"]]
            assert sum(rows for source, rows in sources if source.endswith("/song_data]")) == len(wave)
    batch_out, bq, bl = (str(tmp_path / name) for name in ("batch", "bq", "bl"))
    raw.compact_songs(spark, str(tree), batch_out, bq, load_quarantine=bl)
    found, expected = (sorted(r.record for r in compaction.read_records(spark, path).collect()) for path in (out, batch_out))
    assert found == expected and len(found) == 21
    assert bag(spark_rows(wh.table("song_data"))) == bag(spark_rows(raw.load_songs(spark, batch_out)))
    for streamed, batch in ((q, bq), (ql, bq), (qp, bl)):
        assert bag(spark_rows(spark.read.parquet(streamed))) == bag(spark_rows(spark.read.parquet(batch)))
