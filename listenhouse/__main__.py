"""Command-line entry point for the end-to-end jobs.

Run with ``spark-submit -m listenhouse`` or ``python -m listenhouse``::

    python -m listenhouse compact --events RAW/log_data --songs RAW/song_data --out WORK
    python -m listenhouse rebuild --events RAW/log_data --songs RAW/song_data \\
        --paths CONFIG/event_paths.parquet --database music --work WORK [--buckets 512]
    python -m listenhouse audit --database music --report REPORTS/data-quality-report.md
    python -m listenhouse top-songs --database music [--k 10] [--count-once]
    python -m listenhouse stream-load --events RAW/log_data --songs RAW/song_data \\
        --paths CONFIG/event_paths.parquet --database music --work WORK [--once]

Each command prints its small result table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from listenhouse.operators import ranking
from listenhouse.plans import raw, staged
from listenhouse.sources.typed_load import event_paths_from_table
from listenhouse.sources.warehouse import Warehouse
from listenhouse.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="listenhouse", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("compact", help="compact both raw trees, each skipped if its output exists")
    c.add_argument("--events", required=True)
    c.add_argument("--songs", required=True)
    c.add_argument("--out", required=True, help="folder for compacted output and quarantines")
    c.add_argument("--files", type=int, default=None, help="number of output files per tree")

    r = sub.add_parser("rebuild", help="reset the warehouse and load it from the raw trees")
    r.add_argument("--events", required=True)
    r.add_argument("--songs", required=True)
    r.add_argument("--paths", required=True, help="Parquet table of (position, json_path)")
    r.add_argument("--database", required=True)
    r.add_argument("--location", default=None, help="database location, when it is created")
    r.add_argument("--work", required=True, help="folder for compacted output and quarantines")
    r.add_argument("--files", type=int, default=None)
    r.add_argument("--buckets", type=int, default=None)

    a = sub.add_parser("audit", help="count and null checks of every table, written as a report")
    a.add_argument("--database", required=True)
    a.add_argument("--report", required=True, help="report file to write")
    a.add_argument("--verdict", choices=["passed", "within_threshold"], default="passed")

    s = sub.add_parser("stream-load", help="load event and song files into staging as they land")
    s.add_argument("--events", required=True)
    s.add_argument("--songs", required=True)
    s.add_argument("--paths", required=True, help="Parquet table of (position, json_path)")
    s.add_argument("--database", required=True, help="database holding log_data and song_data")
    s.add_argument("--work", required=True, help="folder for checkpoints and quarantines; keep it across restarts")
    s.add_argument("--once", action="store_true", help="take the files present now, then stop")

    t = sub.add_parser("top-songs", help="the most played songs of the star schema")
    t.add_argument("--database", required=True)
    t.add_argument("--k", type=int, default=10)
    t.add_argument("--count-once", action="store_true")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None):
    """Run one command; returns its result DataFrame after printing it."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"listenhouse-{args.command}").getOrCreate()
    if args.command == "compact":
        out = raw.compact_raw_trees(
            spark,
            args.events,
            args.songs,
            f"{args.out}/events",
            f"{args.out}/songs",
            f"{args.out}/rejects/event_lines",
            f"{args.out}/rejects/song_documents",
            args.files,
        )
    elif args.command == "rebuild":
        wh = Warehouse.create(spark, args.database, args.location)
        paths = event_paths_from_table(spark.read.parquet(args.paths))
        out = raw.rebuild_warehouse(spark, args.events, args.songs, paths, wh, args.work, args.files, args.buckets)
    elif args.command == "stream-load":
        wh = Warehouse(spark, args.database)
        paths = event_paths_from_table(spark.read.parquet(args.paths))
        w = args.work
        queries = streams.load_events(
            spark, args.events, paths, wh.name("log_data"), f"{w}/rejects/event_lines",
            f"{w}/rejects/event_loads", f"{w}/checkpoints/events", until_caught_up=args.once,
        ) + streams.load_songs(
            spark, args.songs, wh.name("song_data"), f"{w}/rejects/song_documents",
            f"{w}/rejects/song_loads", f"{w}/checkpoints/songs", until_caught_up=args.once,
        )
        streams.await_all(queries)
        out = wh.row_counts(["log_data", "song_data"])
    elif args.command == "audit":
        out = staged.audit(spark, args.database, args.report, args.verdict)
    else:
        wh = Warehouse(spark, args.database)
        out = ranking.top_songs(
            wh.table("fact_songplays"), wh.table("dim_songs"), wh.table("dim_artists"), args.k, args.count_once
        )
    out.show(truncate=False, n=1000)
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
