"""Small-file compaction: many raw JSON files into a few JSON-lines files.

Record text is written as is, one object per line. With ``files`` set, the records
are spread round-robin over exactly that many files (one shuffle); without it the
scan's own packing of small files into read partitions decides, and no shuffle
happens at all. Writes never replace an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse.schemas import FILE_DATE_COLUMNS
from listenhouse.workspace import path_exists


def write_records(
    records: DataFrame,
    out: str,
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the ``record`` column as JSON lines under ``out``, optionally partitioned."""
    df = records.select("record", *partition_by)
    if files:
        df = df.repartition(int(files))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(out)


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """Records of a compacted folder, one row per line, column ``record``."""
    return spark.read.text(out).select(F.col("value").alias("record"))


def read_dated_records(spark: SparkSession, out: str) -> DataFrame:
    """Records of a folder partitioned by file date, with the date parts kept as text."""
    schema = "value string, " + ", ".join(f"{c} string" for c in FILE_DATE_COLUMNS)
    # A folder name can't tell an empty part from a missing one; file names only have empty ones.
    parts = [F.coalesce(c, F.lit("")).alias(c) for c in FILE_DATE_COLUMNS]
    return spark.read.schema(schema).text(out).select(F.col("value").alias("record"), *parts)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected rows as Parquet; the folder must not exist yet."""
    rejects.write.mode("errorifexists").parquet(path)


def skip_if_present(spark: SparkSession, out: str) -> bool:
    """True when anything exists at ``out``: the compaction must then write nothing."""
    return path_exists(spark, out)
