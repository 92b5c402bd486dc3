"""Table layouts of the listening-event warehouse.

Two staging tables (``log_data``, ``song_data``) receive the typed loads, and a
star schema of one fact and four dimensions is built from them. Every column is
nullable and no table declares a key: tables are bags of rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING_BYTES = 255
"""Byte limit of every text column of the staging tables."""

GENDER_BYTES = 1
"""Byte limit of ``log_data.gender``."""

LOG_DATA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("iteminsession", T.IntegerType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("length", T.DecimalType(18, 0)),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.LongType()),
        T.StructField("sessionid", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("useragent", T.StringType()),
        T.StructField("userid", T.StringType()),
    ]
)

SONG_DATA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_latitude", T.DecimalType(10, 5)),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DecimalType(10, 5)),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_longitude", T.DecimalType(10, 5)),
        T.StructField("artist_location", T.StringType()),
    ]
)

FACT_SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.StringType()),
        T.StructField("start_time", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

DIM_USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

DIM_SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DecimalType(10, 5)),
    ]
)

DIM_ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DecimalType(10, 5)),
        T.StructField("longitude", T.DecimalType(10, 5)),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("start_time", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "log_data": LOG_DATA,
    "song_data": SONG_DATA,
    "fact_songplays": FACT_SONGPLAYS,
    "dim_users": DIM_USERS,
    "dim_songs": DIM_SONGS,
    "dim_artists": DIM_ARTISTS,
    "dim_time": DIM_TIME,
}
"""The seven warehouse tables in creation order."""

STAGING_TABLES = ("log_data", "song_data")
STAR_TABLES = ("fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time")

DISTRIBUTION_KEYS: dict[str, str] = {
    "fact_songplays": "songplay_id",
    "dim_users": "user_id",
    "dim_songs": "song_id",
    "dim_artists": "artist_id",
}
"""Bucket column of the key-distributed tables; ``dim_time`` has none."""

FILE_DATE_COLUMNS = ("event_year", "event_month", "event_day")
"""Text parts of an event file's date, taken from its name."""

# JSON path of each log_data column, in column order: the keys of a raw event.
DEFAULT_EVENT_PATHS = (
    "$['artist']",
    "$['auth']",
    "$['firstName']",
    "$['gender']",
    "$['itemInSession']",
    "$['lastName']",
    "$['length']",
    "$['level']",
    "$['location']",
    "$['method']",
    "$['page']",
    "$['registration']",
    "$['sessionId']",
    "$['song']",
    "$['status']",
    "$['ts']",
    "$['userAgent']",
    "$['userId']",
)

LOG_DATA_WITH_FILE_DATE = T.StructType(
    list(LOG_DATA.fields) + [T.StructField(c, T.StringType()) for c in FILE_DATE_COLUMNS]
)
"""``log_data`` plus the file-date parts, for staging partitioned by file date."""


def ddl(schema: T.StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
