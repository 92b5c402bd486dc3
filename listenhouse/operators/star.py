"""Star schema transforms: one song-play fact and four dimensions from staging.

Each transform is a pure function from staging DataFrames to a DataFrame shaped
like its target table. None of them deduplicates: the dimensions keep one row per
staging row (per successful play for users), just as their inserts select them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenhouse.functions.pyhelpers import near_key
from listenhouse.functions.timeparts import (
    calendar_parts,
    epoch_seconds,
    event_text,
    event_time,
    play_key,
)

MATCH_COLUMNS = (
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
    "song",
    "artist",
    "song_id",
    "artist_id",
)


def successful_plays(events: DataFrame) -> DataFrame:
    """Events that are successful song plays by a known user.

    ``userid`` not NULL, ``page`` exactly ``NextSong`` and ``status`` 200. A NULL
    page or status rejects the row; ``userid = ''`` passes. All columns unchanged.
    """
    return events.where(
        F.col("userid").isNotNull() & (F.col("page") == "NextSong") & (F.col("status") == 200)
    )


def dim_users(events: DataFrame) -> DataFrame:
    """One row per successful play: a user who plays 500 songs has 500 rows."""
    return successful_plays(events).select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per catalog row: id, title, artist id, year and duration."""
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per catalog row, not per artist, with the artist columns renamed."""
    return songs.select(
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_time(events: DataFrame) -> DataFrame:
    """Date and calendar parts of every event's time, unfiltered."""
    return events.select(*calendar_parts(event_time("ts")))


def event_time_parts(events: DataFrame) -> DataFrame:
    """Per event: ``ts``, whole ``seconds``, zone-less ``event_time`` and its text form."""
    t = event_time("ts")
    return events.select(
        F.col("ts"),
        epoch_seconds("ts").alias("seconds"),
        t.alias("event_time"),
        event_text(t).alias("event_text"),
    )


HOT_TEXT_SHARE = 0.001
"""A ``(song, artist)`` text with at least this share of all events is split."""

HOT_SPLIT_EVENTS = 1_000_000
"""Events of one hot text that are joined in the same task."""


def hot_texts(events: DataFrame, share: float = HOT_TEXT_SHARE) -> dict[tuple[str, str], int]:
    """Text pairs holding at least ``share`` of the events, with their event counts.

    At most ``1 / share`` pairs can qualify, so the list brought to the driver is
    bounded whatever the data size. The total is the table's row count (free for
    Parquet); the per-pair counts are one partially aggregated pass.
    """
    total = events.count()
    if total == 0:
        return {}
    limit = int(1 / share)
    counts = (
        events.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(share * total))
    )
    return {(r["song"], r["artist"]): r["n"] for r in counts.limit(limit).collect()}


def salt_hot_texts(e: DataFrame, s: DataFrame, hot: dict[tuple[str, str], int], split_events: int = HOT_SPLIT_EVENTS):
    """Add ``_salt`` to both join sides so that hot texts spread over several tasks.

    Both sides have the join keys ``song_key`` and ``artist_key``. A hot text gets a salt
    for about every ``split_events`` of its events. Its events are salted by a hash of the
    whole row (deterministic, so a retried task salts alike), and its catalog rows are
    copied once per salt. Every other row gets salt 0 on both sides.
    """
    rows = [(song, artist, 1 + n // split_events) for (song, artist), n in hot.items()]
    keys = e.sparkSession.createDataFrame(rows, "song_key string, artist_key string, _splits bigint")
    # The hot list is bounded by hot_texts, so broadcasting it is safe.
    row_hash = F.xxhash64(*e.columns)
    splits = F.coalesce("_splits", F.lit(1))
    e = e.withColumn("_hash", row_hash).join(F.broadcast(keys), ["song_key", "artist_key"], "left")
    e = e.withColumn("_salt", F.pmod("_hash", splits)).drop("_hash", "_splits")
    s = s.join(F.broadcast(keys), ["song_key", "artist_key"], "left")
    s = s.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), splits - 1))).drop("_splits")
    return e, s


def broadcastable(df: DataFrame) -> bool:
    """True when Spark's size estimate of ``df`` is within the broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    threshold = conf.autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size <= threshold


def match_events(
    events: DataFrame,
    songs: DataFrame,
    ignore_trailing_spaces: bool = False,
    split_hot: bool | None = None,
    split_events: int = HOT_SPLIT_EVENTS,
) -> DataFrame:
    """Every (event, catalog row) pair whose song and artist texts are equal.

    An inner equi-join on two keys, compared by code point: case, trailing spaces
    (unless ``ignore_trailing_spaces``) and Unicode form all matter, and NULL keys
    never match. Repeated rows on either side multiply. No page, status or user
    filter is applied.

    Hot texts: when the catalog is too large to broadcast (or with ``split_hot``
    set), matching on batch input spreads each text holding a large share of all events
    over one salt for every ``split_events`` of its events, and copies only the catalog
    rows of those texts once per salt; other texts join as they are. A broadcast
    join needs no such split, and streams rely on per-batch bounds instead.
    """

    def key(text: str) -> Column:
        return F.rtrim(F.col(text)) if ignore_trailing_spaces else F.col(text)

    e = events.select("ts", "userid", "level", "sessionid", "location", "useragent", "song", "artist")
    s = songs.select("title", "artist_name", "song_id", "artist_id")
    if split_hot is None:
        split_hot = not events.isStreaming and not broadcastable(s)
    keys = ["song_key", "artist_key"]
    hot = {}
    if split_hot and not events.isStreaming:
        hot = hot_texts(e.select(key("song").alias("song"), key("artist").alias("artist")))
    e = e.withColumns({"song_key": key("song"), "artist_key": key("artist")})
    s = s.withColumns({"song_key": key("title"), "artist_key": key("artist_name")})
    if hot:
        e, s = salt_hot_texts(e, s, hot, split_events)
        keys.append("_salt")
    return e.join(s, keys).select(*MATCH_COLUMNS)


def loose_key(text: str) -> Column:
    """The text in lower case, without trailing spaces, in Unicode's composed form (NFC).

    Only texts with other than ASCII characters go through Python.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.rtrim(F.lower(text))).otherwise(near_key(F.when(~plain, F.col(text))))


def match_events_loose(
    events: DataFrame, songs: DataFrame, split_hot: bool | None = None, split_events: int = HOT_SPLIT_EVENTS
) -> DataFrame:
    """``match_events`` that ignores case, trailing spaces and Unicode form.

    ``recovered`` is true for the pairs that the exact comparison loses. Accents, leading and
    inner spaces matter, NULL never matches, and repeated rows multiply. Hot texts are split
    as in ``match_events``, after all their spellings are counted as one.
    """
    e = events.select("ts", "userid", "level", "sessionid", "location", "useragent", "song", "artist")
    s = songs.select("title", "artist_name", "song_id", "artist_id")
    e = e.withColumns({"song_key": loose_key("song"), "artist_key": loose_key("artist")})
    if split_hot is None:
        split_hot = not broadcastable(s)
    hot = hot_texts(e.select(F.col("song_key").alias("song"), F.col("artist_key").alias("artist"))) if split_hot else {}
    s = s.withColumns({"song_key": loose_key("title"), "artist_key": loose_key("artist_name")})
    keys = ["song_key", "artist_key"]
    if hot:
        e, s = salt_hot_texts(e, s, hot, split_events)
        keys.append("_salt")
    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    return e.join(s, keys).select(*MATCH_COLUMNS, (~same).alias("recovered"))


def fact_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One fact row per matching (event, catalog row) pair, with its text play key."""
    m = match_events(events, songs)
    t = event_time("ts")
    return m.select(
        play_key(event_text(t), F.col("userid"), F.col("song_id")).alias("songplay_id"),
        t.cast("date").alias("start_time"),
        F.col("userid").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionid").alias("session_id"),
        F.col("location"),
        F.col("useragent").alias("user_agent"),
    )


def star_tables(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The five star tables, each computed from staging only, in insert order."""
    return {
        "fact_songplays": fact_songplays(events, songs),
        "dim_users": dim_users(events),
        "dim_songs": dim_songs(songs),
        "dim_artists": dim_artists(songs),
        "dim_time": dim_time(events),
    }


# Reference SQL (DuckDB) over the staging tables registered as play_log and
# song_catalog; the tests compare each transform with its statement.
SUCCESSFUL_PLAYS_SQL = """
SELECT * FROM play_log
WHERE userid IS NOT NULL AND page = 'NextSong' AND status = 200
"""

DIM_USERS_SQL = """
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM play_log
WHERE userid IS NOT NULL AND page = 'NextSong' AND status = 200
"""

DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_catalog
"""

DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

_EVENT_TIME_SQL = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(trunc(ts / 1000)::BIGINT))"

DIM_TIME_SQL = f"""
SELECT CAST(t AS DATE) AS start_time, CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT {_EVENT_TIME_SQL} AS t FROM play_log)
"""

EVENT_TIME_PARTS_SQL = f"""
SELECT ts, trunc(ts / 1000)::BIGINT AS seconds, t AS event_time,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS event_text
FROM (SELECT ts, {_EVENT_TIME_SQL} AS t FROM play_log)
"""

MATCH_EVENTS_SQL = """
SELECT e.ts, e.userid, e.level, e.sessionid, e.location, e.useragent, e.song, e.artist,
       s.song_id, s.artist_id
FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
"""

MATCH_EVENTS_RTRIM_SQL = """
SELECT e.ts, e.userid, e.level, e.sessionid, e.location, e.useragent, e.song, e.artist,
       s.song_id, s.artist_id
FROM play_log e JOIN song_catalog s
  ON rtrim(e.song, ' ') = rtrim(s.title, ' ') AND rtrim(e.artist, ' ') = rtrim(s.artist_name, ' ')
"""

FACT_SONGPLAYS_SQL = f"""
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') || '-' || userid || '-' || song_id AS songplay_id,
       CAST(t AS DATE) AS start_time, userid AS user_id, level, song_id, artist_id,
       sessionid AS session_id, location, useragent AS user_agent
FROM (SELECT e.*, s.song_id, s.artist_id, {_EVENT_TIME_SQL} AS t
      FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name)
"""
