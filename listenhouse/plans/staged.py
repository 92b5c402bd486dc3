"""Jobs over the typed staging tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the staging
tables as Parquet (``play_log.parquet`` typed like ``log_data`` and
``song_catalog.parquet`` typed like ``song_data``), and returns a DataFrame. Jobs
whose purpose is to write warehouse tables create a fresh database under the
session's shared checkpoint folder, write there, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenhouse import schemas
from listenhouse.operators import approx, listening, quality, ranking, star
from listenhouse.sources.warehouse import Warehouse
from listenhouse.workspace import checkpoint_root, fresh_location

EVENTS_TABLE = "play_log"
SONGS_TABLE = "song_catalog"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged listening events, typed like ``log_data``."""
    return spark.read.schema(schemas.LOG_DATA).parquet(f"{data_dir}/{EVENTS_TABLE}.parquet")


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged song catalog, typed like ``song_data``."""
    return spark.read.schema(schemas.SONG_DATA).parquet(f"{data_dir}/{SONGS_TABLE}.parquet")


# -- transforms, computed in place ----------------------------------------------


def successful_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.successful_plays(read_events(spark, data_dir))


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.event_time_parts(read_events(spark, data_dir))


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.match_events(read_events(spark, data_dir), read_songs(spark, data_dir))


def match_events_rtrim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.match_events(read_events(spark, data_dir), read_songs(spark, data_dir), ignore_trailing_spaces=True)


def match_events_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.match_events_loose(read_events(spark, data_dir), read_songs(spark, data_dir))


def _star_inputs(spark: SparkSession, data_dir: str):
    events, songs = read_events(spark, data_dir), read_songs(spark, data_dir)
    return star.fact_songplays(events, songs), star.dim_songs(songs), star.dim_artists(songs)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.star_join(*_star_inputs(spark, data_dir))


def _staged_counts(spark: SparkSession, data_dir: str, count_once: bool = False) -> DataFrame:
    events, songs = read_events(spark, data_dir), read_songs(spark, data_dir)
    songs_dim, artists_dim = star.dim_songs(songs), star.dim_artists(songs)
    if count_once:
        songs_dim, artists_dim = ranking.reduce_to_one_name(songs_dim, artists_dim)
    return ranking.counts_from_pairs(ranking.staged_pair_counts(events, songs), songs_dim, artists_dim)


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played measure per ``(title, name)``, aggregated below both joins."""
    return _staged_counts(spark, data_dir)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_k(_staged_counts(spark, data_dir), 10)


def top_k_songs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ranking.top_k(_staged_counts(spark, data_dir), k)


def top_songs_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_k(_staged_counts(spark, data_dir, count_once=True), 10)


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-id partial measures, materialized once in the shared checkpoint folder.

    The sketch, the group list and the exact recount all read them; the rows are
    bounded by the catalog's id combinations, not by the number of events.
    """
    checkpoint_root(spark)
    events, songs = read_events(spark, data_dir), read_songs(spark, data_dir)
    pairs = ranking.staged_pair_counts(events, songs)
    return approx.weighted_groups(pairs, star.dim_songs(songs), star.dim_artists(songs)).checkpoint(eager=True)


def approx_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of the measure, within 0.001 of the total per group."""
    return approx.approx_play_counts(_weighted(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading groups, chosen with the sketch and confirmed by exact counts."""
    return approx.approx_top(_weighted(spark, data_dir), 10)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.unmatched_plays(read_events(spark, data_dir), read_songs(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.user_level_history(read_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.user_sessions(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.weekly_retention(read_events(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.songs_played_together(read_events(spark, data_dir))


def artist_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.artist_rollup(read_events(spark, data_dir), read_songs(spark, data_dir))


def artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.artist_royalties(read_events(spark, data_dir), read_songs(spark, data_dir))


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.recommend_songs(read_events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.shared_accounts(read_events(spark, data_dir))


# -- jobs that write warehouse tables -------------------------------------------


def load_staging(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append staged events to ``log_data`` and songs to ``song_data``."""
    wh.append_all({"log_data": events, "song_data": songs})


def build_star_schema_into(wh: Warehouse) -> None:
    """Append the five star tables, each computed from the warehouse's staging tables."""
    wh.append_all(star.star_tables(wh.table("log_data"), wh.table("song_data")))


def staged_warehouse(spark: SparkSession, data_dir: str, buckets: int | None = None) -> Warehouse:
    """A fresh warehouse: tables created, staging loaded, star schema built once."""
    wh = Warehouse.fresh(spark)
    wh.create_tables(buckets)
    load_staging(wh, read_events(spark, data_dir), read_songs(spark, data_dir))
    build_star_schema_into(wh)
    return wh


def _single_table(spark: SparkSession, data_dir: str, table: str, build) -> DataFrame:
    wh = Warehouse.fresh(spark)
    wh.create_tables(tables=[table])
    wh.append(table, build(read_events(spark, data_dir), read_songs(spark, data_dir)))
    return wh.table(table)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_table(spark, data_dir, "dim_songs", lambda e, s: star.dim_songs(s))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_table(spark, data_dir, "dim_artists", lambda e, s: star.dim_artists(s))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_table(spark, data_dir, "dim_users", lambda e, s: star.dim_users(e))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_table(spark, data_dir, "dim_time", lambda e, s: star.dim_time(e))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_table(spark, data_dir, "fact_songplays", star.fact_songplays)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five star tables after one build from staging."""
    wh = staged_warehouse(spark, data_dir)
    return wh.row_counts(schemas.STAR_TABLES)


def append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts after one load-and-transform and after a second one without reset."""
    wh = Warehouse.fresh(spark)
    wh.create_tables()
    events, songs = read_events(spark, data_dir), read_songs(spark, data_dir)

    def run():
        load_staging(wh, events, songs)
        build_star_schema_into(wh)

    run()
    first = [(r["table_name"], r["row_count"]) for r in wh.row_counts().collect()]
    run()
    first_df = spark.createDataFrame(first, "table_name string, first_count bigint")
    return first_df.join(wh.row_counts(), "table_name").select("table_name", "first_count", "row_count")


def bucketed_star_tables(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Write the fact and three dimensions bucketed by their keys; report their sizes."""
    wh = staged_warehouse(spark, data_dir, buckets=buckets)
    keyed = list(schemas.DISTRIBUTION_KEYS)
    keys = spark.createDataFrame(list(schemas.DISTRIBUTION_KEYS.items()), "table_name string, bucket_column string")
    return keys.join(wh.row_counts(keyed), "table_name").select("table_name", "bucket_column", "row_count")


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the seven tables of a loaded warehouse; all come back empty."""
    wh = staged_warehouse(spark, data_dir)
    wh.reset()
    return wh.row_counts()


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return quality.catalog_columns(spark, wh.database)


def count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return quality.count_check(spark, wh.database)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return quality.null_check(spark, wh.database)


def null_threshold_check(spark: SparkSession, data_dir: str, ratio: float = 0.05) -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return quality.null_threshold_check(spark, wh.database, ratio)


def audit(spark: SparkSession, database: str, report_path: str, verdict_column: str = "passed") -> DataFrame:
    """Audit every table of ``database`` and write the report to ``report_path``.

    Check results never raise; a failed check prints ``False``. Returns the lines of
    the written report.
    """
    # One aggregate per table answers both checks; the profile is one row per column.
    profile = quality.null_profile(spark, database).persist()
    try:
        counts = profile.select("table_name", "row_count").distinct()
        counts = counts.select("table_name", "row_count", (F.col("row_count") != 0).alias("passed"))
        lines = quality.report_lines(counts, quality.null_verdicts(profile), verdict_column)
        quality.write_report(lines, report_path)
    finally:
        profile.unpersist()
    return quality.read_report(spark, report_path)


def quality_report(spark: SparkSession, data_dir: str, verdict_column: str = "within_threshold") -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return audit(spark, wh.database, fresh_location(spark, "report") + ".md", verdict_column)


def audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = staged_warehouse(spark, data_dir)
    return audit(spark, wh.database, fresh_location(spark, "report") + ".md", "passed")


def row_invariants(wh: Warehouse) -> DataFrame:
    """Row-count laws between staging and star tables, one row per law."""
    spark = wh.spark
    counts = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    events, songs = wh.table("log_data"), wh.table("song_data")
    plays = star.successful_plays(events).count()
    matches = star.match_events(events, songs).count()
    laws = [
        ("dim_time_rows", counts["log_data"], counts["dim_time"], "eq"),
        ("dim_songs_rows", counts["song_data"], counts["dim_songs"], "eq"),
        ("dim_artists_rows", counts["song_data"], counts["dim_artists"], "eq"),
        ("dim_users_rows_at_most", counts["log_data"], counts["dim_users"], "le"),
        ("dim_users_rows", plays, counts["dim_users"], "eq"),
        ("fact_rows", matches, counts["fact_songplays"], "eq"),
    ]
    df = spark.createDataFrame(laws, "law string, expected bigint, actual bigint, kind string")
    holds = F.when(F.col("kind") == "le", F.col("actual") <= F.col("expected")).otherwise(
        F.col("actual") == F.col("expected")
    )
    return df.select("law", "expected", "actual", holds.alias("holds"))


def star_row_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_invariants(staged_warehouse(spark, data_dir))


# Reference SQL (DuckDB) over play_log and song_catalog: the seven warehouse tables
# after one clean build, as common table expressions, and the checks over them.
_WAREHOUSE_CTES = f"""
WITH log_data AS (SELECT * FROM play_log),
song_data AS (SELECT * FROM song_catalog),
fact_songplays AS ({star.FACT_SONGPLAYS_SQL}),
dim_users AS ({star.DIM_USERS_SQL}),
dim_songs AS ({star.DIM_SONGS_SQL}),
dim_artists AS ({star.DIM_ARTISTS_SQL}),
dim_time AS ({star.DIM_TIME_SQL})
"""


def _counts_sql(tables) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in tables)


def _profile_sql() -> str:
    parts = []
    for t, schema in schemas.TABLES.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"(count(*) - count({f.name}))::BIGINT AS null_count, count({f.name})::BIGINT AS non_null_count FROM {t}"
            )
    return " UNION ALL ".join(parts)


BUILD_STAR_SCHEMA_SQL = _WAREHOUSE_CTES + _counts_sql(schemas.STAR_TABLES)

COUNT_CHECK_SQL = (
    _WAREHOUSE_CTES
    + f"SELECT table_name, row_count, row_count <> 0 AS passed FROM ({_counts_sql(schemas.TABLES)})"
)

NULL_CHECK_SQL = (
    _WAREHOUSE_CTES
    + "SELECT table_name, column_name, null_count, non_null_count, "
    + "null_count * 0.2 < null_count + non_null_count AS passed, "
    + "(null_count + non_null_count > 0 AND null_count <= 0.2 * (null_count + non_null_count)) AS within_threshold "
    + f"FROM ({_profile_sql()})"
)

NULL_THRESHOLD_CHECK_SQL = (
    _WAREHOUSE_CTES
    + "SELECT table_name, column_name, "
    + "CASE WHEN null_count + non_null_count > 0 THEN null_count / (null_count + non_null_count) END::DOUBLE AS null_ratio, "
    + "(null_count + non_null_count > 0 AND null_count <= 0.05 * (null_count + non_null_count)) AS within_threshold "
    + f"FROM ({_profile_sql()})"
)

CATALOG_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name" for t, s in schemas.TABLES.items() for f in s.fields
)

RESET_TABLES_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, 0::BIGINT AS row_count" for t in schemas.TABLES)

BUCKETED_STAR_TABLES_SQL = (
    _WAREHOUSE_CTES
    + "SELECT c.table_name, k.bucket_column, c.row_count FROM ("
    + _counts_sql(schemas.DISTRIBUTION_KEYS)
    + ") c JOIN (VALUES "
    + ", ".join(f"('{t}', '{k}')" for t, k in schemas.DISTRIBUTION_KEYS.items())
    + ") k(table_name, bucket_column) USING (table_name)"
)

APPEND_RERUN_SQL = (
    _WAREHOUSE_CTES
    + "SELECT table_name, row_count AS first_count, "
    + "(CASE WHEN table_name IN ('log_data', 'song_data') THEN 2 "
    + "WHEN table_name = 'fact_songplays' THEN 5 ELSE 3 END * row_count)::BIGINT AS row_count "
    + f"FROM ({_counts_sql(schemas.TABLES)})"
)

STAR_ROW_INVARIANTS_SQL = (
    _WAREHOUSE_CTES
    + """
, c AS (SELECT
    (SELECT count(*) FROM log_data) AS log_rows, (SELECT count(*) FROM song_data) AS song_rows,
    (SELECT count(*) FROM dim_time) AS time_rows, (SELECT count(*) FROM dim_songs) AS songs_rows,
    (SELECT count(*) FROM dim_artists) AS artists_rows, (SELECT count(*) FROM dim_users) AS users_rows,
    (SELECT count(*) FROM fact_songplays) AS fact_rows,
    (SELECT count(*) FROM play_log WHERE userid IS NOT NULL AND page = 'NextSong' AND status = 200) AS plays,
    (SELECT count(*) FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name) AS matches)
SELECT law, expected::BIGINT AS expected, actual::BIGINT AS actual,
       CASE WHEN law = 'dim_users_rows_at_most' THEN actual <= expected ELSE actual = expected END AS holds
FROM (
  SELECT 'dim_time_rows' AS law, log_rows AS expected, time_rows AS actual FROM c
  UNION ALL SELECT 'dim_songs_rows', song_rows, songs_rows FROM c
  UNION ALL SELECT 'dim_artists_rows', song_rows, artists_rows FROM c
  UNION ALL SELECT 'dim_users_rows_at_most', log_rows, users_rows FROM c
  UNION ALL SELECT 'dim_users_rows', plays, users_rows FROM c
  UNION ALL SELECT 'fact_rows', matches, fact_rows FROM c)
"""
)


def report_sql(verdict_column: str) -> str:
    """Reference SQL of the report lines with the given null verdict."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY section, part, t, c) AS INTEGER) AS line_number, line FROM (
  SELECT * FROM (VALUES
    (0, 0, '', '', '# Data Quality Report'), (1, 0, '', '', '# Count Check'),
    (1, 1, '', '', '|Table|Count|Passed|'), (1, 2, '', '', '|-----|-----|------|'),
    (2, 0, '', '', '# Null Check'), (2, 1, '', '', '|Table|Column|Null|Non-Null|Passed|'),
    (2, 2, '', '', '|-----|------|----|--------|------|')) v(section, part, t, c, line)
  UNION ALL
  SELECT 1, 3, table_name, '', '|' || table_name || '|' || row_count || '|' ||
         CASE WHEN passed THEN 'True' ELSE 'False' END || '|' FROM ({COUNT_CHECK_SQL})
  UNION ALL
  SELECT 2, 3, table_name, column_name, '|' || table_name || '|' || column_name || '|' || null_count || '|' ||
         non_null_count || '|' || CASE WHEN {verdict_column} THEN 'True' ELSE 'False' END || '|'
  FROM ({NULL_CHECK_SQL}))
"""


QUALITY_REPORT_SQL = report_sql("within_threshold")
AUDIT_TABLES_SQL = report_sql("passed")

STREAM_NULL_PROFILE_SQL = (
    "WITH log_data AS (SELECT * FROM play_log) SELECT table_name, column_name, null_count, non_null_count, "
    + "null_count * 0.2 < null_count + non_null_count AS passed, "
    + "(null_count + non_null_count > 0 AND null_count <= 0.2 * (null_count + non_null_count)) AS within_threshold "
    + "FROM ("
    + " UNION ALL ".join(
        f"SELECT 'log_data' AS table_name, '{f.name}' AS column_name, (count(*) - count({f.name}))::BIGINT AS null_count, "
        f"count({f.name})::BIGINT AS non_null_count FROM log_data"
        for f in schemas.LOG_DATA.fields
    )
    + ")"
)
