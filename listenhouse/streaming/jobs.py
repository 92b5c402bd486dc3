"""Structured Streaming versions of the loads, transforms and running audits.

Every job reads a file stream (new files are picked up once each, in batches) and
writes through checkpointed sinks: file sinks and table appends commit each batch
exactly once through their metadata logs, so a job stopped at any point and
restarted from its checkpoint neither loses nor repeats a row. Aggregating jobs
(play counts, top songs, null profile) keep their running totals in checkpointed
state; their result tables are replaced with the complete totals after each batch.

Jobs over raw trees take each file once: one stream parses new files and stores the rows
below the job's checkpoint folder, and a stream for each output follows those rows.

No watermark or window is used anywhere: counts never expire, and late events are
handled like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenhouse import schemas
from listenhouse.operators import quality, ranking, star
from listenhouse.plans import staged
from listenhouse.sources import intake, raw_files
from listenhouse.sources.warehouse import Warehouse
from listenhouse.workspace import checkpoint_root, fresh_location

# -- sources ----------------------------------------------------------------------


def parquet_table_stream(
    spark: SparkSession, folder: str, table_file: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files named ``table_file`` that appear in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", table_file)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def events_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Staged listening events as a stream."""
    return parquet_table_stream(spark, data_dir, f"{staged.EVENTS_TABLE}.parquet", schemas.LOG_DATA, files_per_batch)


def whole_files_stream(
    spark: SparkSession, tree: str, glob: str = "*.json", files_per_batch: int | None = None
) -> DataFrame:
    """``(file_path, body)`` of each file that lands below ``tree``, taken once."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    whole = reader.text(tree, wholetext=True)
    return whole.select(raw_files.relative_path(spark, tree).alias("file_path"), F.col("value").alias("body"))


# -- running ----------------------------------------------------------------------


def _start(df: DataFrame, checkpoint: str, until_caught_up: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    if "table" in sink:
        return writer.outputMode("append").toTable(sink["table"])
    if "batch" in sink:
        return writer.outputMode(sink.get("mode", "complete")).foreachBatch(sink["batch"]).start()
    return writer.outputMode("append").format(sink["format"]).start(sink["path"])


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped (all available input taken, when caught up)."""
    for q in queries:
        q.awaitTermination()


# -- file-tree jobs -----------------------------------------------------------------

LISTING_TASKS = 32


def _small_files_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for batches of many small files.

    By default Spark lists each file of a batch in a task of its own, which takes longer than
    reading them, and gives a task few of them to read.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    session.conf.set("spark.sql.files.openCostInBytes", 1 << 16)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def _follow_tree(
    spark: SparkSession,
    tree: str,
    parse: Callable[[DataFrame], DataFrame],
    outputs: Callable[[DataFrame], dict[str, tuple[DataFrame, dict[str, str]]]],
    checkpoint: str,
    files_per_batch: int | None,
    until_caught_up: bool,
) -> list[StreamingQuery]:
    """Parse each new file below ``tree`` once and write all ``outputs`` of the parsed rows.

    ``outputs`` gives the rows and the sink of each output by name. When the job runs until it
    has caught up, all files are parsed before the outputs start.
    """
    session = _small_files_session(spark)
    parsed, stored = parse(whole_files_stream(session, tree, files_per_batch=files_per_batch)), f"{checkpoint}/parsed"
    intake_query = _start(parsed, f"{checkpoint}/files", until_caught_up, format="parquet", path=stored)
    if until_caught_up:
        intake_query.awaitTermination()
    rows = session.readStream.schema(parsed.schema).parquet(stored)
    return [intake_query] + [
        _start(df, f"{checkpoint}/outputs/{name}", until_caught_up, **sink) for name, (df, sink) in outputs(rows).items()
    ]


def _rejected(rows: DataFrame, column: str, quarantine: str) -> tuple[DataFrame, dict[str, str]]:
    """Where each row with a value in ``column`` comes from, and that value, for ``quarantine``."""
    place = [c for c in ("file_path", "line_number") if c in rows.columns]
    return rows.where(F.col(column).isNotNull()).select(*place, column), {"format": "parquet", "path": quarantine}


def _compacted(out: str, quarantine: str) -> Callable[[DataFrame], dict[str, tuple[DataFrame, dict[str, str]]]]:
    return lambda rows: {
        "records": (rows.where(F.col("record").isNotNull()).select("record"), {"format": "text", "path": out}),
        "rejects": _rejected(rows, "reason", quarantine),
    }


def _loaded(
    table: str, columns: list[str], quarantine: str, load_quarantine: str
) -> Callable[[DataFrame], dict[str, tuple[DataFrame, dict[str, str]]]]:
    return lambda rows: {
        "rows": (rows.where(F.col("outcome") == "loaded").select(*columns), {"table": table}),
        "rejects": _rejected(rows, "reason", quarantine),
        "loads": _rejected(rows, "column_name", load_quarantine),
    }


def compact_events(
    spark: SparkSession,
    tree: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Compact event files as they land; bad lines go to ``quarantine`` as Parquet."""

    def parse(files: DataFrame) -> DataFrame:
        return intake.parse_event_lines(raw_files.event_lines_of(files))

    return _follow_tree(spark, tree, parse, _compacted(out, quarantine), checkpoint, files_per_batch, until_caught_up)


def compact_songs(
    spark: SparkSession,
    tree: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Compact song documents as they land; bad files go to ``quarantine``."""
    outputs = _compacted(out, quarantine)
    return _follow_tree(spark, tree, intake.parse_song_files, outputs, checkpoint, files_per_batch, until_caught_up)


def load_events(
    spark: SparkSession,
    tree: str,
    paths: list[str],
    table: str,
    line_quarantine: str,
    load_quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Append loadable events of newly landed files to ``table``; quarantine the rest."""

    def parse(files: DataFrame) -> DataFrame:
        return intake.sort_event_lines(raw_files.event_lines_of(files), paths).drop("record")

    outputs = _loaded(table, schemas.LOG_DATA.names, line_quarantine, load_quarantine)
    return _follow_tree(spark, tree, parse, outputs, checkpoint, files_per_batch, until_caught_up)


def load_songs(
    spark: SparkSession,
    tree: str,
    table: str,
    file_quarantine: str,
    load_quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Append loadable song documents of newly landed files to ``table``."""

    def parse(files: DataFrame) -> DataFrame:
        return intake.sort_song_files(files).drop("record")

    outputs = _loaded(table, schemas.SONG_DATA.names, file_quarantine, load_quarantine)
    return _follow_tree(spark, tree, parse, outputs, checkpoint, files_per_batch, until_caught_up)


# -- event-stream transforms --------------------------------------------------------


def append_transform(events: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True) -> StreamingQuery:
    """Append a stateless transform of the event stream to ``table``."""
    return _start(events, checkpoint, until_caught_up, table=table)


def text_weights(songs: DataFrame) -> DataFrame:
    """What one event of each ``(song, artist)`` text adds to each ``(title, name)`` group.

    An event matches every catalog row of its text; each match becomes a fact row
    that joins every ``dim_songs`` row of its song id and every ``dim_artists`` row of
    its artist id. Computed once from the fixed catalog.
    """
    songs_dim, artists_dim = star.dim_songs(songs), star.dim_artists(songs)
    s = songs_dim.where(F.col("song_id").isNotNull()).groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("sc"))
    a = (
        artists_dim.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "name")
        .agg(F.count(F.lit(1)).alias("ac"))
    )
    catalog = songs.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    ).select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id")
    return (
        catalog.join(s, "song_id")
        .join(a, "artist_id")
        .groupBy("song", "artist", "title", "name")
        .agg(F.sum(F.col("sc") * F.col("ac")).alias("weight"))
    )


def fixed_text_weights(songs: DataFrame) -> DataFrame:
    """``text_weights`` computed once and stored in the checkpoint folder.

    A stream-static join re-reads its static side on every micro-batch; storing the
    weights (one row per catalog text and group) keeps each batch to a plain join.
    """
    checkpoint_root(songs.sparkSession)
    return text_weights(songs).checkpoint(eager=True)


def running_play_counts(events: DataFrame, songs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Streaming ``(title, name, cnt)`` totals of the most-played measure.

    Events are matched to the fixed per-text weights (a stream-static join, no
    state), and only the per-group sums are kept as state: one row per
    ``(title, name)`` group of the catalog, however long the stream runs.
    """
    played = events.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select("song", "artist")
    w = weights if weights is not None else text_weights(songs)
    return played.join(w, ["song", "artist"]).groupBy("title", "name").agg(F.sum("weight").cast("long").alias("cnt"))


def _replace_table(spark: SparkSession, table: str, transform=None):
    def write(batch: DataFrame, _batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.insertInto(table, overwrite=True)

    return write


def maintain_play_counts(
    spark: SparkSession, events: DataFrame, songs: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the running play counts after every batch."""
    counts = running_play_counts(events, songs, fixed_text_weights(songs))
    return _start(counts, checkpoint, until_caught_up, batch=_replace_table(spark, table))


def maintain_top_songs(
    spark: SparkSession,
    events: DataFrame,
    songs: DataFrame,
    table: str,
    checkpoint: str,
    k: int = 10,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Rewrite ``table`` with the ``k`` leading groups of the running counts after every batch."""
    return _start(
        running_play_counts(events, songs, fixed_text_weights(songs)),
        checkpoint,
        until_caught_up,
        batch=_replace_table(spark, table, lambda b: ranking.top_k(b, k)),
    )


def running_null_profile(events: DataFrame) -> DataFrame:
    """Streaming row count and non-NULL count of every event column (one state row)."""
    cols = [f.name for f in schemas.LOG_DATA.fields]
    return events.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])


def profile_rows(totals: DataFrame, table_name: str = "log_data") -> DataFrame:
    """The running totals as ``null_check`` rows."""
    cols = [f.name for f in schemas.LOG_DATA.fields]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null_count")) for c in cols])
    ).alias("p")
    profile = totals.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"), stacked).select(
        "table_name",
        "p.column_name",
        (F.col("row_count") - F.col("p.non_null_count")).alias("null_count"),
        "p.non_null_count",
    )
    return quality.null_verdicts(profile)


def maintain_null_profile(
    spark: SparkSession, events: DataFrame, table: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the null check of all events read so far."""
    return _start(
        running_null_profile(events), checkpoint, until_caught_up, batch=_replace_table(spark, table, profile_rows)
    )


# -- (spark, data_dir) jobs over the staged event table ----------------------------------


def _stream_into(spark: SparkSession, data_dir: str, table: str, build) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=[table])
    events = events_stream(spark, data_dir)
    q = append_transform(build(events, staged.read_songs(spark, data_dir)), wh.name(table), fresh_location(spark, "checkpoint"))
    q.awaitTermination()
    return wh.table(table)


def stream_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_into(spark, data_dir, "fact_songplays", star.fact_songplays)


def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_into(spark, data_dir, "dim_users", lambda e, s: star.dim_users(e))


def stream_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_into(spark, data_dir, "dim_time", lambda e, s: star.dim_time(e))


RESULT_SCHEMAS = {
    "play_counts": "title string, name string, cnt bigint",
    "top_songs": "rank int, title string, name string, cnt bigint",
    "null_profile": "table_name string, column_name string, null_count bigint, non_null_count bigint, "
    "passed boolean, within_threshold boolean",
}


def _result_table(spark: SparkSession, kind: str) -> tuple[Warehouse, str]:
    wh = Warehouse.fresh(spark)
    spark.sql(f"CREATE TABLE {wh.name(kind)} ({RESULT_SCHEMAS[kind]}) USING parquet")
    return wh, wh.name(kind)


def stream_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, table = _result_table(spark, "play_counts")
    maintain_play_counts(
        spark, events_stream(spark, data_dir), staged.read_songs(spark, data_dir), table, fresh_location(spark, "checkpoint")
    ).awaitTermination()
    return spark.table(table)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, table = _result_table(spark, "top_songs")
    maintain_top_songs(
        spark, events_stream(spark, data_dir), staged.read_songs(spark, data_dir), table, fresh_location(spark, "checkpoint")
    ).awaitTermination()
    return spark.table(table)


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, table = _result_table(spark, "null_profile")
    maintain_null_profile(spark, events_stream(spark, data_dir), table, fresh_location(spark, "checkpoint")).awaitTermination()
    return spark.table(table)
