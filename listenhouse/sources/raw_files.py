"""Raw trees of small JSON files: event logs and song documents.

An event tree holds JSON-lines files named ``<year>-<month>-<day>-events.json`` at
any depth; a song tree holds one JSON document per file, possibly pretty-printed.
Only names ending in ``.json`` are read (``.json.tmp``, ``.txt`` and the like are
ignored), those of files and folders that start with ``_`` or ``.`` as well. Event files are
read line by line in splits, so one large file feeds many tasks; lines get their 1-based
numbers from the line counts of the splits before them. Song files are small and many: tasks
list their folders and read them whole, one row per file, and the driver sees no names.

Validity is strict JSON: exactly one value, no ``NaN``, single quotes, trailing
commas, leading zeros or duplicate keys. Instead of stopping at the first bad line
or file, every bad one is diverted to a reject set with a reason, and the rest goes
on. Parsing and checks run as built-in expressions; only the rare song file whose
first value parses but is followed by more text is classified in Python, to tell
several whole documents from trailing garbage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenhouse.functions.pyhelpers import document_reason_udf, file_bodies, file_lines, folder_content
from listenhouse.schemas import FILE_DATE_COLUMNS
from listenhouse.workspace import fresh_location, is_passed_over, passed_over, path_exists, qualified

EVENT_FILE_SUFFIX = "-events.json"


def below_tree(spark: SparkSession, tree: str, path: Column) -> Column:
    """A file's path from the tree's own folder name on (``log_data/2025/12/...``)."""
    parent = qualified(spark, tree).rsplit("/", 1)[0] + "/"
    return F.when(path.startswith(parent), F.substring(path, len(parent) + 1, 1 << 30)).otherwise(path)


def _scanned_path() -> Column:
    # The path comes URL-encoded, but for "+", which stands for itself.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, tree: str) -> Column:
    """``below_tree`` of the file that a scan reads."""
    return below_tree(spark, tree, _scanned_path())


def _glob_literal(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


FOLDERS_AT_ONCE = 32
"""From so many folders of one depth on, each is listed with all below it."""
FILES_PER_TASK = 2000


def list_files(spark: SparkSession, tree: str, suffix: str = "") -> DataFrame:
    """``(file_path, path)`` of every file below ``tree`` whose name ends in ``suffix``; no content is read.

    Tasks list the folders, and the names are stored, so they don't pass through the driver.
    A missing ``tree`` is an error, as for Spark's readers.
    """
    if not path_exists(spark, tree):
        raise AnalysisException(f"Path does not exist: {tree}")
    stored = fresh_location(spark, "names")
    folders, levels, recursive = spark.createDataFrame([(qualified(spark, tree),)], "path string"), [], False
    while not recursive and (number := folders.count()):
        recursive = number >= FOLDERS_AT_ONCE
        level = f"{stored}/{len(levels)}"
        tasks = folders.repartition(min(number, 1000))
        tasks.mapInPandas(folder_content(recursive), "path string, is_folder boolean").write.parquet(level)
        levels.append(level)
        folders = spark.read.parquet(level).where("is_folder")
    found = spark.read.schema("path string, is_folder boolean").parquet(*levels).where(~F.col("is_folder") & F.col("path").endswith(suffix))
    return found.select(below_tree(spark, tree, F.col("path")).alias("file_path"), "path")


def read_whole_files(spark: SparkSession, tree: str, suffix: str = ".json", files: DataFrame | None = None) -> DataFrame:
    """``(file_path, body)`` per file of ``list_files``, or per row of ``files``, some of its result."""
    files = list_files(spark, tree, suffix) if files is None else files
    tasks = max(spark.sparkContext.defaultParallelism, -(-files.count() // FILES_PER_TASK))
    bodies = files.select("path").repartition(tasks).mapInPandas(file_bodies, "path string, value binary")
    return bodies.select(below_tree(spark, tree, F.col("path")).alias("file_path"), F.col("value").cast("string").alias("body"))


def read_event_lines(
    spark: SparkSession, tree: str, names: str = "*.json", files: Sequence[str] | None = None
) -> DataFrame:
    """``(file_path, split_start, line)`` for every line of every event file below ``tree``.

    ``split_start`` is the byte at which the line's split of the file begins.
    """
    if files is None:
        folders, hidden = passed_over(spark, tree)
        roots = [_glob_literal(p) for p in (qualified(spark, tree), *folders)]
        hidden = [p for p in hidden if fnmatchcase(p.rsplit("/", 1)[-1], names)]
    else:
        hidden = [p for p in files if is_passed_over(p.rsplit("/", 1)[-1])]
        roots = [_glob_literal(p) for p in files if not is_passed_over(p.rsplit("/", 1)[-1])]
    columns = ["file_path", "split_start", "line"]
    found = spark.createDataFrame([], "file_path string, split_start long, line string")
    if roots:
        text = spark.read.options(recursiveFileLookup="true", pathGlobFilter=names).text(roots, lineSep="\n")
        found = text.select(
            relative_path(spark, tree).alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("line")
        )
    if hidden:
        paths = spark.createDataFrame([(p,) for p in hidden], "path string").repartition(min(len(hidden), 1000))
        rows = paths.mapInPandas(file_lines, "path string, line string")
        rows = rows.select(below_tree(spark, tree, F.col("path")).alias("file_path"), F.lit(0).cast("long").alias("split_start"), "line")
        found = found.unionByName(rows) if roots else rows
    return found.select(columns)


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``split_start`` by ``line_number`` in the result of ``read_event_lines``.

    Other columns may have been derived from the lines, but no row added, moved or left out.
    The lines of a split have consecutive ids, so its first id and the line counts of the
    splits before it give their numbers. The rows are stored first, so that they are scanned
    and parsed once: a second scan of the files could split them in other places, as that
    depends on the cluster's cores.
    """
    spark = lines.sparkSession
    path = fresh_location(spark, "lines")
    lines.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("file_path", "split_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    splits = splits.select("file_path", "split_start", shift.alias("_shift"))
    others = [c for c in lines.columns if c not in ("file_path", "split_start")]
    number = (F.col("_id") + F.col("_shift")).cast("int").alias("line_number")
    return placed.join(splits, ["file_path", "split_start"]).select("file_path", number, *others)


def read_event_files(
    spark: SparkSession, tree: str, names: str = "*.json", files: Sequence[str] | None = None
) -> DataFrame:
    """``(file_path, line_number, line)`` for every line of every event file below ``tree``."""
    return number_lines(read_event_lines(spark, tree, names, files))


def event_lines_of(files: DataFrame) -> DataFrame:
    """Split whole event files ``(file_path, body)`` into numbered lines."""
    lines = files.select("file_path", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "line")


def read_song_files(spark: SparkSession, tree: str) -> DataFrame:
    """``(file_path, body)`` for every song file below ``tree``."""
    return read_whole_files(spark, tree)


def is_blank(text: Column) -> Column:
    """Empty or white space only."""
    return text.rlike(r"^\s*$")


def _single_value(text: Column) -> Column:
    # Text after the first value shows inside a wrapper: as more elements in an array, and as
    # an error in an object, which a "]" can't close early.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return alone & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def classify_json(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_v`` (parsed variant), ``_json`` (canonical text) and ``_state``.

    ``_state`` is ``blank``, ``object`` (exactly one JSON object), ``not_an_object``
    (exactly one other JSON value), ``trailing`` (a first value followed by more
    text) or ``malformed``.
    """
    text = F.col(text_col)
    v = F.try_parse_json(text)
    with_v = df.withColumn("_v", v).withColumn("_json", F.to_json(F.col("_v")))
    state = (
        F.when(is_blank(text), F.lit("blank"))
        .when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~F.coalesce(_single_value(text), F.lit(False)), F.lit("trailing"))
        .when(F.col("_json").startswith("{"), F.lit("object"))
        .otherwise(F.lit("not_an_object"))
    )
    return with_v.withColumn("_state", state)


def file_date_parts(file_path: Column) -> Column:
    """The base name without every ``-events.json``, split on ``-`` (array of text)."""
    base = F.element_at(F.split(file_path, "/"), -1)
    return F.split(F.replace(base, F.lit(EVENT_FILE_SUFFIX), F.lit("")), "-", -1)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Event lines with their parse (``_v``, ``_json``, ``_state``) and file-date parts.

    Compute this once and derive both the valid records (``dated_lines``) and the
    rejects (``line_rejects``) from it, so each line is parsed once.
    """
    if "_state" in lines.columns:
        return lines
    c = classify_json(lines, "line")
    parts = file_date_parts(F.col("file_path"))
    return c.withColumn("_parts", parts).withColumn("_dated", F.size("_parts") == 3)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Valid event lines as ``(file_path, line_number, record)``, record re-serialized."""
    c = classify_json(lines, "line")
    return c.where(F.col("_state") == "object").select("file_path", "line_number", F.col("_json").alias("record"))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Valid event lines of files with a three-part date name, with the parsed record.

    Columns: ``file_path``, ``line_number`` if the lines have it, ``_v`` and the text
    parts ``event_year``, ``event_month``, ``event_day`` (unchecked, leading zeros kept).
    Accepts raw or already classified lines.
    """
    c = classified_lines(lines).where((F.col("_state") == "object") & F.col("_dated"))
    return c.select(
        *[name for name in ("file_path", "line_number") if name in c.columns],
        "_v",
        *[F.col("_parts")[i].alias(name) for i, name in enumerate(FILE_DATE_COLUMNS)],
    )


def file_dates(lines: DataFrame) -> DataFrame:
    """``(file_path, line_number, event_year, event_month, event_day)`` of valid dated lines."""
    return dated_lines(lines).drop("_v")


def line_reason() -> Column:
    """Why a classified line would stop a compaction; NULL for blank and usable lines."""
    return F.when(F.col("_state") == "blank", F.lit(None)).otherwise(
        F.when(~F.col("_dated"), F.lit("bad_file_name"))
        .when(F.col("_state").isin("malformed", "trailing"), F.lit("malformed"))
        .when(F.col("_state") == "not_an_object", F.lit("not_an_object"))
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that would stop a compaction, with the first reason that applies.

    ``bad_file_name`` (the name does not give three date parts; every non-blank line
    of that file), ``malformed`` (not exactly one strict JSON value) or
    ``not_an_object``. Accepts raw or already classified lines.
    """
    c = classified_lines(lines)
    return c.select("file_path", "line_number", line_reason().alias("reason")).where(F.col("reason").isNotNull())


def with_file_date(dated: DataFrame) -> DataFrame:
    """Compacted record text: the line's object with the three file-date keys set.

    Keys of the same names inside the record are replaced; every other key and
    value, nulls and nested values included, is kept.
    """
    as_map = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: ~k.isin(*FILE_DATE_COLUMNS))
    date_map = F.to_variant_object(F.struct(*[F.col(c) for c in FILE_DATE_COLUMNS])).try_cast(
        "map<string,variant>"
    )
    return dated.withColumn("record", F.to_json(F.map_concat(kept, date_map)))


def classified_documents(files: DataFrame) -> DataFrame:
    """Song files with their parse; derive documents and rejects from one pass."""
    return files if "_state" in files.columns else classify_json(files, "body")


def scan_documents(files: DataFrame) -> DataFrame:
    """Song files holding exactly one JSON object, as ``(file_path, document)``."""
    c = classified_documents(files)
    return c.where(F.col("_state") == "object").select("file_path", F.col("_json").alias("document"))


def document_rejects(files: DataFrame) -> DataFrame:
    """Non-empty song files that are not exactly one JSON object, with a reason.

    One pass: the filter keeps only rejected files, so the Python classifier that
    tells several documents from trailing garbage sees those rows alone.
    """
    c = classified_documents(files).where(~F.col("_state").isin("blank", "object"))
    return c.select("file_path", document_reason_of("body").alias("reason"))


def document_reason_of(body: str) -> Column:
    """Why a classified song file would stop a compaction; for rejected files only."""
    return (
        F.when(F.col("_state") == "malformed", F.lit("malformed"))
        .when(F.col("_state") == "not_an_object", F.lit("not_an_object"))
        .otherwise(document_reason_udf(body))
    )
