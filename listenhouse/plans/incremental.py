"""Keep a warehouse up to date with the files that arrive, without rebuilding it.

Each run takes the files that no earlier run took and appends what they bring to all seven
tables. Rows carry the number of the run that added them, ``load_run``, as the tables'
partition column. A journal folder holds what must outlast a run: the files it took, the
items it had to leave out, and whether it finished. A run that was stopped is repeated by the
next call with the same files and under the same number, and replaces its own partitions, so
nothing is lost or added twice wherever it stopped.

    journal/taken/load_run=7       the files of run 7, written before anything else
    journal/rejects/<kind>/load_run=7
    journal/finished/load_run=7    written last
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenhouse import schemas
from listenhouse.operators import star
from listenhouse.sources import intake, raw_files
from listenhouse.sources.warehouse import Warehouse
from listenhouse.workspace import fresh_location, path_exists

RUN = "load_run"
TAKEN = "tree string, file_path string, path string"


def create_run_tables(wh: Warehouse) -> None:
    """The seven warehouse tables, each with ``load_run`` as its last column and partition."""
    for name, schema in schemas.TABLES.items():
        wh.create_table(name, T.StructType([*schema.fields, T.StructField(RUN, T.IntegerType())]), partition_columns=[RUN])


class Journal:
    """The lasting record of all runs, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def part(self, kind: str, run: int) -> str:
        return f"{self.folder}/{kind}/{RUN}={run}"

    def finished(self, run: int) -> bool:
        return path_exists(self.spark, self.part("finished", run))

    def next_run(self) -> int:
        """The first run that hasn't finished; runs are numbered from 1 without gaps."""
        low, high = 0, 1
        while self.finished(high):
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.finished(middle) else (low, middle)
        return high

    def write(self, kind: str, run: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.part(kind, run))

    def taken(self) -> DataFrame:
        """The files of all runs, with their ``load_run``."""
        folder = f"{self.folder}/taken"
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], f"{TAKEN}, {RUN} int")
        return self.spark.read.schema(f"{TAKEN}, {RUN} int").parquet(folder)


def _take_files(journal: Journal, run: int, trees: dict[str, str], limit: int | None) -> DataFrame:
    """The run's files: those it took before it was stopped, or the next new ones."""
    taken = journal.taken()
    mine = taken.where(F.col(RUN) == run)
    if not mine.isEmpty():
        return mine
    listed = [raw_files.list_files(journal.spark, root, ".json").select(F.lit(name).alias("tree"), "*") for name, root in trees.items()]
    new = listed[0].unionByName(listed[1]).join(taken, ["tree", "file_path"], "left_anti").select("tree", "file_path", "path")
    if limit:
        new = new.orderBy("tree", "file_path").limit(limit)
    if new.isEmpty():
        return new
    journal.write("taken", run, new)
    return journal.taken().where(F.col(RUN) == run)


def replace_run(wh: Warehouse, table: str, run: int, rows: DataFrame) -> None:
    """Make ``rows`` the only ones that ``run`` added to ``table``."""
    target = [f for f in wh.table(table).schema.fields if f.name != RUN]
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
    wh.spark.sql(f"INSERT OVERWRITE TABLE {wh.name(table)} PARTITION ({RUN} = {int(run)}) SELECT * FROM {{rows}}", rows=rows)


def _add_run(wh: Warehouse, journal: Journal, run: int, files: DataFrame, trees: dict[str, str], paths: Sequence[str]) -> None:
    spark, stage = wh.spark, fresh_location(wh.spark, "intake")
    # Spark's driver lists the event files of every scan anyway.
    paths_of_events = [r["path"] for r in files.where("tree = 'events'").select("path").collect()]
    lines = raw_files.read_event_lines(spark, trees["events"], files=paths_of_events)
    events = raw_files.number_lines(intake.sort_event_lines(lines, paths).drop("record", *schemas.FILE_DATE_COLUMNS))
    documents = raw_files.read_whole_files(spark, trees["songs"], files=files.where("tree = 'songs'"))
    intake.sort_song_files(documents).drop("record").write.parquet(stage)
    songs = spark.read.parquet(stage)

    for name, items, keys in (("event", events, ["file_path", "line_number"]), ("song", songs, ["file_path"])):
        journal.write(f"rejects/{name}_json", run, items.where("outcome = 'bad_json'").select(*keys, "reason"))
        journal.write(f"rejects/{name}_values", run, items.where("outcome = 'bad_values'").select(*keys, "column_name"))
    replace_run(wh, "log_data", run, events.where("outcome = 'loaded'"))
    replace_run(wh, "song_data", run, songs.where("outcome = 'loaded'"))

    staged = {t: wh.table(t) for t in schemas.STAGING_TABLES}
    new = {t: rows.where(F.col(RUN) == run) for t, rows in staged.items()}
    # New events pair with all songs known by now, and earlier events with the new songs.
    plays = star.fact_songplays(new["log_data"], staged["song_data"].where(F.col(RUN) <= run))
    if run > 1 and not new["song_data"].isEmpty():
        earlier = staged["log_data"].where(F.col(RUN) < run)
        plays = plays.unionByName(star.fact_songplays(earlier, new["song_data"]))
    replace_run(wh, "fact_songplays", run, plays)
    replace_run(wh, "dim_users", run, star.dim_users(new["log_data"]))
    replace_run(wh, "dim_songs", run, star.dim_songs(new["song_data"]))
    replace_run(wh, "dim_artists", run, star.dim_artists(new["song_data"]))
    replace_run(wh, "dim_time", run, star.dim_time(new["log_data"]))


def load_new_files(
    wh: Warehouse, event_tree: str, song_tree: str, paths: Sequence[str], journal: str, files_per_run: int | None = None
) -> int:
    """Add all files of both trees that no run has taken yet; return the number of runs it took.

    ``wh`` has the tables of ``create_run_tables``, and ``journal`` is a folder that only loads
    of this warehouse use. One call at a time may run. Whatever the order in which files arrive
    and runs take them, the tables end up with the rows of one load of everything. A file
    counts by its path: one that changes after it was taken isn't read again. A run takes all new
    files, or ``files_per_run`` of them at most, so that less has to be repeated after a stop.
    """
    book, trees, runs = Journal(wh.spark, journal), {"events": event_tree, "songs": song_tree}, 0
    while True:
        run = book.next_run()
        files = _take_files(book, run, trees, files_per_run)
        if files.isEmpty():
            return runs
        _add_run(wh, book, run, files, trees, paths)
        book.write("finished", run, wh.spark.range(1))
        runs += 1
