"""Sort the content of raw files by what becomes of it, in one parse.

An item is a line of an event file or a whole song file. Its ``outcome`` is the first that
applies: ``ignored`` (the file's name doesn't end in ``.json``), ``blank``, ``bad_json`` (it
would stop a compaction; ``reason`` tells why), ``bad_values`` (it doesn't fit the staging
table; ``column_name`` is the first failing column) or ``loaded``. Compaction, loads,
quarantines and the accounts per file all follow from these rows, so they can't disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse import schemas
from listenhouse.sources import raw_files, typed_load

OUTCOMES = ("ignored", "blank", "bad_json", "bad_values", "loaded")


def _outcome() -> Column:
    return (
        F.when(~F.col("file_path").endswith(".json"), F.lit("ignored"))
        .when(F.col("_state") == "blank", F.lit("blank"))
        .when(F.col("reason").isNotNull(), F.lit("bad_json"))
        .when(F.col("_bad_column").isNotNull(), F.lit("bad_values"))
        .otherwise(F.lit("loaded"))
        .alias("outcome")
    )


def _for_json_files(text: str) -> Column:
    # Other files are counted only, so their text needn't be parsed.
    return F.when(F.col("file_path").endswith(".json"), F.col(text)).otherwise(F.lit(""))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Lines with the ``reason`` that would stop a compaction, or their ``record`` and file date.

    ``lines`` comes from ``read_event_lines``; its other columns stay. ``record`` is the line's
    object with its file date, as compactions keep it. Both are NULL for blank lines.
    """
    return _parsed_lines(lines).drop("_v", "_state")


def _parsed_lines(lines: DataFrame) -> DataFrame:
    usable = (F.col("_state") == "object") & F.col("_dated")
    parsed = raw_files.classified_lines(lines.withColumn("line", _for_json_files("line"))).select(
        *[c for c in lines.columns if c != "line"],
        "_state",
        raw_files.line_reason().alias("reason"),
        F.when(usable, F.col("_v")).alias("_v"),
        *[F.get("_parts", F.lit(i)).alias(name) for i, name in enumerate(schemas.FILE_DATE_COLUMNS)],
    )
    return raw_files.with_file_date(parsed)


def sort_event_lines(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """``parse_event_lines`` with ``outcome``, ``column_name`` and the ``log_data`` columns."""
    return _sorted(_parsed_lines(lines), typed_load.event_rules(list(paths)))


def parse_song_files(files: DataFrame) -> DataFrame:
    """Files with the ``reason`` that would stop a compaction, or their document in one line, ``record``.

    ``files`` comes from ``read_whole_files``. Both are NULL for blank files.
    """
    return _parsed_files(files).drop("_v", "_state")


def _parsed_files(files: DataFrame) -> DataFrame:
    usable, rejected = F.col("_state") == "object", ~F.col("_state").isin("blank", "object")
    parsed = raw_files.classified_documents(files.withColumn("body", _for_json_files("body")))
    # Python sees only the files with text after their first value.
    return parsed.withColumn("_unclear", F.when(F.col("_state") == "trailing", F.col("body"))).select(
        "file_path",
        "_state",
        F.when(rejected, raw_files.document_reason_of("_unclear")).alias("reason"),
        F.when(usable, F.col("_v")).alias("_v"),
        F.when(usable, F.col("_json")).alias("record"),
    )


def sort_song_files(files: DataFrame) -> DataFrame:
    """``parse_song_files`` with ``outcome``, ``column_name`` and the ``song_data`` columns."""
    return _sorted(_parsed_files(files), typed_load.song_rules())


def _sorted(parsed: DataFrame, rules: list[typed_load.ColumnRule]) -> DataFrame:
    typed = typed_load.typed_records(parsed, "_v", rules)
    others = [c for c in parsed.columns if c not in ("_v", "_state")]
    return typed.select(*others, _outcome(), F.col("_bad_column").alias("column_name"), *[r.name for r in rules])


def account_for_files(spark: SparkSession, event_tree: str, song_tree: str, paths: Sequence[str]) -> DataFrame:
    """How many items of every file of both trees have each outcome; they add up to ``items``.

    Files without any line are listed with no items, and a song file is one item, if only an empty one.
    """
    columns = ["tree", "file_path", "items", *OUTCOMES]
    lines = sort_event_lines(raw_files.read_event_lines(spark, event_tree, names="*"), paths)
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    found = lines.groupBy("file_path").agg(F.count("*").alias("items"), *counts)
    events = raw_files.list_files(spark, event_tree).join(found, "file_path", "left").withColumn("tree", F.lit("events"))
    songs = sort_song_files(raw_files.read_whole_files(spark, song_tree, suffix=""))
    flags = [(F.col("outcome") == name).cast("long").alias(name) for name in OUTCOMES]
    songs = songs.select(F.lit("songs").alias("tree"), "file_path", F.lit(1).cast("long").alias("items"), *flags)
    return events.select(columns).fillna(0).unionByName(songs)
