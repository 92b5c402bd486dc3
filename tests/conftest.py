"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

TABLES = ("play_log", "song_catalog", "event_lines", "song_files", "event_paths")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("listenhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="listenhouse-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and v != v:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        return (2, repr(round(v, 9)))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples, for order-insensitive comparison."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_bag(spark_df, con, sql):
    left = bag(spark_rows(spark_df))
    right = bag(duck_rows(con, sql))
    assert len(left) == len(right), (len(left), len(right))
    assert left == right


def write_file(root: str, rel: str, text: str) -> None:
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture(scope="session")
def raw_tables(sf):
    """The raw trees of the test tables as Python rows: lines and whole files."""
    lines = pq.read_table(f"{sf}/event_lines.parquet").to_pylist()
    files = pq.read_table(f"{sf}/song_files.parquet").to_pylist()
    return (
        [(r["file_path"], r["line_number"], r["line"]) for r in lines],
        [(r["file_path"], r["body"]) for r in files],
    )


@pytest.fixture(scope="session")
def trees(raw_tables, tmp_path_factory):
    """The raw trees written as files: ``(event tree, song tree)``."""
    root = str(tmp_path_factory.mktemp("trees"))
    lines, files = raw_tables
    by_file: dict[str, dict[int, str]] = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    for f, numbered in by_file.items():
        write_file(root, f, "\n".join(numbered.get(i, "") for i in range(1, max(numbered) + 1)) + "\n")
    for f, body in files:
        write_file(root, f, body)
    return f"{root}/log_data", f"{root}/song_data"
