"""Data-quality audit: catalog discovery, row counts, null profiles and the report.

Tables and columns are discovered from the catalog of one database, never from a
fixed list. Each table is scanned once: a single aggregate computes its row count
and the non-NULL count of every column, and the null counts are the difference.

Two null verdicts are offered. ``passed`` is the report's established formula,
``null_count * 0.2 < null_count + non_null_count``, which any non-empty table
passes; ``within_threshold`` is the intended rule, at most ``max_null_ratio`` of a
non-empty table's rows NULL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())]
)


def catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the permanent tables of ``database``; temporary views are excluded."""
    return sorted({t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary})


def catalog_pairs(spark: SparkSession, database: str) -> list[tuple[str, str]]:
    """Distinct lower-case ``(table, column)`` pairs of ``database``'s catalog."""
    pairs = set()
    for t in catalog_tables(spark, database):
        for c in spark.catalog.listColumns(f"`{database}`.`{t}`"):
            pairs.add((t, c.name.lower()))
    return sorted(pairs)


def catalog_columns(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, column_name)`` for every column of every table of ``database``."""
    return spark.createDataFrame(catalog_pairs(spark, database), PAIR_SCHEMA)


def _table_profile(spark: SparkSession, database: str, table: str, columns: list[str]) -> DataFrame:
    df = spark.table(f"`{database}`.`{table}`")
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null_count"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("p")
    return wide.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"), stacked).select(
        "table_name", "p.column_name", "row_count", "p.non_null_count"
    )


def null_profile(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count, non_null_count)`` per column.

    One aggregate per table. An empty string is not NULL; an empty table gives 0 and 0.
    """
    by_table: dict[str, list[str]] = {}
    for t, c in catalog_pairs(spark, database):
        by_table.setdefault(t, []).append(c)
    parts = [_table_profile(spark, database, t, cols) for t, cols in sorted(by_table.items())]
    if not parts:
        empty = "table_name string, column_name string, row_count bigint, null_count bigint, non_null_count bigint"
        return spark.createDataFrame([], empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
        "non_null_count",
    )


def count_check(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, row_count, passed)`` for every table; passes when not empty.

    A failed check is a row with ``passed`` false, never an exception.
    """
    tables = catalog_tables(spark, database)
    parts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, passed boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", (F.col("row_count") != 0).alias("passed"))


def within_ratio(null_count, row_count, ratio: float):
    """True when the table is not empty and at most ``ratio`` of its rows are NULL."""
    return (row_count > 0) & (null_count <= F.lit(Decimal(str(ratio))) * row_count)


def null_verdicts(profile: DataFrame, max_null_ratio: float = 0.2) -> DataFrame:
    total = F.col("null_count") + F.col("non_null_count")
    return profile.select(
        "table_name",
        "column_name",
        "null_count",
        "non_null_count",
        (F.col("null_count") * F.lit(0.2) < total).alias("passed"),
        within_ratio(F.col("null_count"), total, max_null_ratio).alias("within_threshold"),
    )


def null_check(spark: SparkSession, database: str, max_null_ratio: float = 0.2) -> DataFrame:
    """Null profile of every column with the established and the intended verdict."""
    return null_verdicts(null_profile(spark, database), max_null_ratio)


def null_threshold_check(spark: SparkSession, database: str, ratio: float) -> DataFrame:
    """``null_ratio`` (NULL for an empty table) and ``within_threshold`` for ``ratio``."""
    if not 0 <= ratio <= 1:
        raise ValueError("ratio must lie between 0 and 1")
    p = null_profile(spark, database)
    return p.select(
        "table_name",
        "column_name",
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).cast("double").alias("null_ratio"),
        within_ratio(F.col("null_count"), F.col("row_count"), ratio).alias("within_threshold"),
    )


def _bool_text(c):
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def report_lines(counts: DataFrame, nulls: DataFrame, verdict_column: str = "passed") -> DataFrame:
    """The Markdown report as ``(line_number, line)``, numbered from 1.

    Title, count section ordered by table, null section ordered by table then
    column, with the null verdict taken from ``verdict_column``. No padding and no
    blank lines. The report has one line per table and per column plus seven fixed
    lines, so numbering it in one partition is bounded by the catalog's size.
    """
    spark = counts.sparkSession
    fixed = spark.createDataFrame(
        [
            (0, 0, "", "", "# Data Quality Report"),
            (1, 0, "", "", "# Count Check"),
            (1, 1, "", "", "|Table|Count|Passed|"),
            (1, 2, "", "", "|-----|-----|------|"),
            (2, 0, "", "", "# Null Check"),
            (2, 1, "", "", "|Table|Column|Null|Non-Null|Passed|"),
            (2, 2, "", "", "|-----|------|----|--------|------|"),
        ],
        "section int, part int, t string, c string, line string",
    )
    count_rows = counts.select(
        F.lit(1).alias("section"),
        F.lit(3).alias("part"),
        F.col("table_name").alias("t"),
        F.lit("").alias("c"),
        F.concat(
            F.lit("|"), F.col("table_name"), F.lit("|"), F.col("row_count").cast("string"), F.lit("|"),
            _bool_text(F.col("passed")), F.lit("|"),
        ).alias("line"),
    )
    null_rows = nulls.select(
        F.lit(2).alias("section"),
        F.lit(3).alias("part"),
        F.col("table_name").alias("t"),
        F.col("column_name").alias("c"),
        F.concat(
            F.lit("|"), F.col("table_name"), F.lit("|"), F.col("column_name"), F.lit("|"),
            F.col("null_count").cast("string"), F.lit("|"), F.col("non_null_count").cast("string"), F.lit("|"),
            _bool_text(F.col(verdict_column)), F.lit("|"),
        ).alias("line"),
    )
    lines = fixed.unionByName(count_rows).unionByName(null_rows)
    order = Window.orderBy("section", "part", "t", "c")
    return lines.select(F.row_number().over(order).cast("int").alias("line_number"), "line")


MAX_REPORT_LINES = 1_000_000
"""Sanity bound on report size: one line per table and per column, plus seven."""


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as the single text file ``path``, rewriting it if present.

    The report has one line per table and per column of the catalog, so it is
    small enough to assemble on the driver and write as one file, like any report.
    """
    rows = lines.orderBy("line_number").select("line").limit(MAX_REPORT_LINES + 1).collect()
    if len(rows) > MAX_REPORT_LINES:
        raise ValueError(f"report exceeds {MAX_REPORT_LINES} lines")
    text = "".join(r["line"] + "\n" for r in rows)
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``(line_number, line)`` of a written report, numbered by position in the file."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_number"), "line")
