"""Jobs from raw JSON trees to the warehouse.

The raw side of the pipeline: scan the event and song trees, quarantine what would
stop a load, compact the rest into a few JSON-lines files, load the compacted records
into the typed staging tables, and build the star schema from there. Every path is an
argument: trees to read, folders to write, quarantine locations.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse import schemas
from listenhouse.functions.timeparts import event_time
from listenhouse.operators import ranking
from listenhouse.plans import staged
from listenhouse.sources import compaction, intake, raw_files, typed_load
from listenhouse.sources.warehouse import Warehouse
from listenhouse.workspace import fresh_location

# -- scans and rejects -----------------------------------------------------------


def scan_event_lines(spark: SparkSession, tree: str) -> DataFrame:
    """Every valid line of every event file below ``tree``: ``file_path, line_number, record``."""
    return raw_files.scan_lines(raw_files.read_event_files(spark, tree))


def file_date_enrichment(spark: SparkSession, tree: str) -> DataFrame:
    """The file date of every valid line of a file named ``<y>-<m>-<d>-events.json``."""
    return raw_files.file_dates(raw_files.read_event_files(spark, tree))


def event_line_rejects(spark: SparkSession, tree: str, quarantine: str) -> DataFrame:
    """Write the lines that would stop the compaction to ``quarantine`` and return them."""
    compaction.write_quarantine(raw_files.line_rejects(raw_files.read_event_files(spark, tree)), quarantine)
    return spark.read.parquet(quarantine)


def scan_song_documents(spark: SparkSession, tree: str) -> DataFrame:
    """Every song file below ``tree`` that holds exactly one JSON object."""
    return raw_files.scan_documents(raw_files.read_song_files(spark, tree))


def song_document_rejects(spark: SparkSession, tree: str, quarantine: str) -> DataFrame:
    """Write the song files that would stop the compaction to ``quarantine`` and return them."""
    compaction.write_quarantine(raw_files.document_rejects(raw_files.read_song_files(spark, tree)), quarantine)
    return spark.read.parquet(quarantine)


# -- compaction ------------------------------------------------------------------


def compact_events(
    spark: SparkSession,
    tree: str,
    out: str,
    quarantine: str,
    files: int | None = None,
    by_file_date: bool = False,
    load_paths: Sequence[str] | None = None,
    load_quarantine: str | None = None,
) -> None:
    """Compact the event tree into JSON lines under ``out`` and quarantine bad lines.

    Each record is its line's object with ``event_year``, ``event_month`` and
    ``event_day`` set from the file name. With ``by_file_date`` the output has one
    folder per file date (``event_year=2025/event_month=12/event_day=05``), text parts
    kept with their leading zeros; each date is written by as few tasks as adaptive
    rebalancing allows, splitting only oversized dates. With ``load_paths`` and
    ``load_quarantine``, records that would fail the typed load are quarantined too.

    The tree is scanned and parsed once, into a stored table from which all outputs are written.
    """
    lines = raw_files.read_event_lines(spark, tree)
    if load_paths is not None and load_quarantine:
        sorted_lines = intake.sort_event_lines(lines, load_paths).drop(*schemas.LOG_DATA.names)
    else:
        sorted_lines = intake.parse_event_lines(lines)
    numbered = raw_files.number_lines(sorted_lines)
    records = numbered.where("record IS NOT NULL")
    if by_file_date:
        parts = list(schemas.FILE_DATE_COLUMNS)
        compaction.write_records(records.hint("rebalance", *parts), out, files, partition_by=parts)
    else:
        compaction.write_records(records, out, files)
    compaction.write_quarantine(numbered.where("reason IS NOT NULL").select("file_path", "line_number", "reason"), quarantine)
    if "column_name" in numbered.columns:
        bad = numbered.where("column_name IS NOT NULL").select("file_path", "line_number", "column_name")
        compaction.write_quarantine(bad, load_quarantine)


def compact_songs(
    spark: SparkSession,
    tree: str,
    out: str,
    quarantine: str,
    files: int | None = None,
    load_quarantine: str | None = None,
) -> None:
    """Compact the song tree, one document per line, and quarantine bad files.

    With ``load_quarantine``, documents that would fail the typed load are
    quarantined too. The tree is scanned and parsed once, into a stored table.
    """
    docs = raw_files.read_song_files(spark, tree)
    parsed = intake.sort_song_files(docs).drop(*schemas.SONG_DATA.names) if load_quarantine else intake.parse_song_files(docs)
    path = fresh_location(spark, "songs")
    parsed.write.parquet(path)
    stored = spark.read.parquet(path)
    compaction.write_records(stored.where("record IS NOT NULL"), out, files)
    compaction.write_quarantine(stored.where("reason IS NOT NULL").select("file_path", "reason"), quarantine)
    if load_quarantine:
        compaction.write_quarantine(stored.where("column_name IS NOT NULL").select("file_path", "column_name"), load_quarantine)


def compact_event_files(
    spark: SparkSession, tree: str, out: str, quarantine: str, files: int | None = None
) -> DataFrame:
    compact_events(spark, tree, out, quarantine, files)
    return compaction.read_records(spark, out)


def compact_song_files(
    spark: SparkSession, tree: str, out: str, quarantine: str, files: int | None = None
) -> DataFrame:
    compact_songs(spark, tree, out, quarantine, files)
    return compaction.read_records(spark, out)


def compact_skip_existing(
    spark: SparkSession, tree: str, out: str, quarantine: str, files: int | None = None
) -> DataFrame:
    """Compact events only when nothing exists at ``out``; return the records there."""
    if not compaction.skip_if_present(spark, out):
        compact_events(spark, tree, out, quarantine, files)
    return compaction.read_records(spark, out)


def compact_raw_trees(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    events_out: str,
    songs_out: str,
    events_quarantine: str,
    songs_quarantine: str,
    files: int | None = None,
    load_paths: Sequence[str] | None = None,
    load_quarantines: tuple[str, str] | None = None,
) -> DataFrame:
    """Compact both trees, each skipped when its output exists.

    One row per tree: ``records`` at its output after the run, ``rejected`` lines or
    files (counted from the input even when skipped) and ``written``.
    """
    rows = []
    for name, tree, out, quarantine in (
        ("events", event_tree, events_out, events_quarantine),
        ("songs", song_tree, songs_out, songs_quarantine),
    ):
        written = not compaction.skip_if_present(spark, out)
        if written:
            if name == "events":
                compact_events(
                    spark, tree, out, quarantine, files,
                    load_paths=load_paths, load_quarantine=load_quarantines[0] if load_quarantines else None,
                )
            else:
                compact_songs(
                    spark, tree, out, quarantine, files, load_quarantine=load_quarantines[1] if load_quarantines else None
                )
            rejected = spark.read.parquet(quarantine).count()
        elif name == "events":
            rejected = raw_files.line_rejects(raw_files.read_event_files(spark, tree)).count()
        else:
            rejected = raw_files.document_rejects(raw_files.read_song_files(spark, tree)).count()
        records = compaction.read_records(spark, out).count()
        rows.append((name, records, rejected, written))
    return spark.createDataFrame(rows, "tree string, records bigint, rejected bigint, written boolean")


def compact_events_by_file_date(
    spark: SparkSession, tree: str, out: str, quarantine: str, files: int | None = None
) -> DataFrame:
    """Compact events into one folder per file date; count the records of each date."""
    compact_events(spark, tree, out, quarantine, files, by_file_date=True)
    return (
        compaction.read_dated_records(spark, out)
        .groupBy(*schemas.FILE_DATE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("records"))
    )


# -- typed loads -------------------------------------------------------------------


def load_events(spark: SparkSession, compacted: str, paths: Sequence[str]) -> DataFrame:
    """Typed ``log_data`` rows from a compacted event folder; bad records left out."""
    return typed_load.load_records(compaction.read_records(spark, compacted), typed_load.event_rules(list(paths)))


def load_songs(spark: SparkSession, compacted: str) -> DataFrame:
    """Typed ``song_data`` rows from a compacted song folder; bad documents left out."""
    return typed_load.load_records(compaction.read_records(spark, compacted), typed_load.song_rules())


def event_load_rejects(spark: SparkSession, tree: str, paths: Sequence[str]) -> DataFrame:
    """``(file_path, line_number, column_name)`` of compacted events that fail the load."""
    dated = raw_files.dated_lines(raw_files.read_event_files(spark, tree))
    return typed_load.load_rejects(
        dated, typed_load.event_rules(list(paths)), ["file_path", "line_number"], record_col="_v"
    )


def song_load_rejects(spark: SparkSession, tree: str) -> DataFrame:
    """``(file_path, column_name)`` of song documents that fail the load."""
    docs = raw_files.scan_documents(raw_files.read_song_files(spark, tree))
    return typed_load.load_rejects(docs, typed_load.song_rules(), ["file_path"], record_col="document")


def _file_day():
    return F.try_to_date(F.concat_ws("-", *schemas.FILE_DATE_COLUMNS), "yyyy-M-d")


def file_date_lateness(spark: SparkSession, tree: str, paths: Sequence[str]) -> DataFrame:
    """Per file date: loaded events, and those whose own day is earlier, later or unknown."""
    dated = raw_files.dated_lines(raw_files.read_event_files(spark, tree))
    typed = typed_load.typed_records(dated, "_v", typed_load.event_rules(list(paths)))
    loaded = typed.where(F.col("_bad_column").isNull())
    event_day = event_time("ts").cast("date")
    file_day = _file_day()
    return loaded.groupBy(*schemas.FILE_DATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(event_day < file_day).alias("late"),
        F.count_if(event_day > file_day).alias("early"),
        F.count_if(F.col("ts").isNull()).alias("missing_ts"),
    )


# -- whole pipeline ------------------------------------------------------------------


def _compact_for_load(
    spark: SparkSession, event_tree: str, song_tree: str, paths: Sequence[str], work: str, files: int | None
) -> str:
    """Compact both trees into a new run folder under ``work``, with all four quarantines."""
    run = f"{work}/run-{uuid.uuid4().hex[:12]}"
    compact_raw_trees(
        spark,
        event_tree,
        song_tree,
        f"{run}/events",
        f"{run}/songs",
        f"{run}/rejects/event_lines",
        f"{run}/rejects/song_documents",
        files,
        load_paths=paths,
        load_quarantines=(f"{run}/rejects/event_loads", f"{run}/rejects/song_loads"),
    )
    return run


def raw_to_staging(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    work: str,
    files: int | None = None,
) -> DataFrame:
    """Compact both trees under ``work``, then load ``log_data`` and ``song_data``.

    Every run has a folder of its own under ``work``, with its compacted records and
    quarantines. One row per staging table: ``rows`` loaded and ``rejected`` lines or
    files left out at any stage.
    """
    return _load_staging(spark, _compact_for_load(spark, event_tree, song_tree, paths, work, files), paths, wh)


def _load_staging(spark: SparkSession, run: str, paths: Sequence[str], wh: Warehouse) -> DataFrame:
    wh.append_all({"log_data": load_events(spark, f"{run}/events", paths), "song_data": load_songs(spark, f"{run}/songs")})
    rejected = {
        "log_data": spark.read.parquet(f"{run}/rejects/event_lines").count()
        + spark.read.parquet(f"{run}/rejects/event_loads").count(),
        "song_data": spark.read.parquet(f"{run}/rejects/song_documents").count()
        + spark.read.parquet(f"{run}/rejects/song_loads").count(),
    }
    counts = {r["table_name"]: r["row_count"] for r in wh.row_counts(schemas.STAGING_TABLES).collect()}
    return spark.createDataFrame(
        [(t, counts[t], rejected[t]) for t in schemas.STAGING_TABLES],
        "table_name string, rows bigint, rejected bigint",
    )


def load_and_transform(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    work: str,
    files: int | None = None,
) -> DataFrame:
    """Load both staging tables from the raw trees, then append the star schema."""
    raw_to_staging(spark, event_tree, song_tree, paths, wh, work, files)
    staged.build_star_schema_into(wh)
    return wh.row_counts()


def rebuild_warehouse(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    work: str,
    files: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Drop and recreate the seven tables, then load and transform from the raw trees.

    The trees are read, checked and compacted first, so a failure there leaves the old
    tables as they were.
    """
    run = _compact_for_load(spark, event_tree, song_tree, paths, work, files)
    wh.reset(buckets)
    _load_staging(spark, run, paths, wh)
    staged.build_star_schema_into(wh)
    return wh.row_counts()


def raw_to_top_songs(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    work: str,
    k: int = 10,
) -> DataFrame:
    """Rebuild from the raw trees, then rank the most played songs of the star tables."""
    rebuild_warehouse(spark, event_tree, song_tree, paths, wh, work)
    return ranking.top_songs(wh.table("fact_songplays"), wh.table("dim_songs"), wh.table("dim_artists"), k)


def elt_with_audit(
    spark: SparkSession,
    event_tree: str,
    song_tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    work: str,
    report_path: str,
) -> DataFrame:
    """Rebuild from the raw trees and audit the seven tables into a report."""
    rebuild_warehouse(spark, event_tree, song_tree, paths, wh, work)
    return staged.audit(spark, wh.database, report_path, "passed")


# -- staging by file date ----------------------------------------------------------

DATED_STAGING = "log_data_by_file_date"


def create_dated_staging(wh: Warehouse, table: str = DATED_STAGING) -> None:
    """``log_data`` plus the file-date parts, partitioned by file date (text)."""
    wh.create_table(table, schemas.LOG_DATA_WITH_FILE_DATE, partition_columns=schemas.FILE_DATE_COLUMNS)


def _dated_rows(
    spark: SparkSession, tree: str, paths: Sequence[str], dates: Sequence[tuple[str, str, str]] | None = None
) -> DataFrame:
    """Loadable events with their file date, of all files or of those with one of ``dates``."""
    lines = raw_files.read_event_lines(spark, tree)
    if dates is not None:
        parts = raw_files.file_date_parts(F.col("file_path"))
        lines = lines.where(parts.isin([F.array(*map(F.lit, date)) for date in dates]))
    dated = raw_files.dated_lines(lines)
    rules = typed_load.event_rules(list(paths))
    typed = typed_load.typed_records(dated, "_v", rules)
    return typed.where(F.col("_bad_column").isNull()).select(
        *[r.name for r in rules], *schemas.FILE_DATE_COLUMNS
    )


def load_dated_staging(
    spark: SparkSession, tree: str, paths: Sequence[str], wh: Warehouse, table: str = DATED_STAGING
) -> None:
    """Append every loadable event of the tree with its file date."""
    wh.append(table, _dated_rows(spark, tree, paths))


def reload_file_dates(
    spark: SparkSession,
    tree: str,
    paths: Sequence[str],
    wh: Warehouse,
    dates: Iterable[tuple[str, str, str]],
    table: str = DATED_STAGING,
) -> None:
    """Replace the staged rows of the given file dates with a fresh load of their files.

    Only files whose names carry one of the dates are read. The new rows replace
    their dates' partitions through dynamic partition overwrite, so each date
    switches from old to new rows at commit; a requested date that no longer has any
    loadable rows is dropped. Rows of other dates stay untouched.
    """
    wanted = sorted(set(dates))
    if not wanted:
        return
    rows = wh.conform(table, _dated_rows(spark, tree, paths, wanted))
    # At most one row per requested date reaches the driver.
    present = {tuple(r) for r in rows.select(*schemas.FILE_DATE_COLUMNS).distinct().collect()}
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        if present:
            rows.write.insertInto(wh.name(table), overwrite=True)
    finally:
        spark.conf.set(mode_key, previous)
    for y, m, d in wanted:
        if (y, m, d) not in present:
            spark.sql(
                f"ALTER TABLE {wh.name(table)} DROP IF EXISTS PARTITION "
                f"(event_year='{y}', event_month='{m}', event_day='{d}')"
            )


def load_file_date_range(
    spark: SparkSession,
    compacted_by_date: str,
    paths: Sequence[str],
    first: dt.date,
    last: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of the records filed between ``first`` and ``last``.

    Reads a folder written by ``compact_events_by_file_date``. The date range is a
    filter on the partition columns only, so folders outside it are never listed
    for reading. Rejects are ``(record, column_name)``.
    """
    records = compaction.read_dated_records(spark, compacted_by_date)
    in_range = records.where(_file_day().between(F.lit(first), F.lit(last)))
    rules = typed_load.event_rules(list(paths))
    typed = typed_load.typed_records(in_range, "record", rules)
    rows = typed.where(F.col("_bad_column").isNull()).select(*[r.name for r in rules])
    rejects = typed.where(F.col("_bad_column").isNotNull()).select(
        "record", F.col("_bad_column").alias("column_name")
    )
    return rows, rejects
