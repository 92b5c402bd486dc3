"""Calendar parts of epoch-millisecond event times.

Every expression stays in ``TIMESTAMP_NTZ``: an event time is 1970-01-01 00:00:00
plus whole seconds, with no time zone, so no result depends on the session zone
and no daylight-saving gap can move a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts_ms: Column | str) -> Column:
    """Milliseconds to whole seconds, truncated toward zero (-1500 gives -1)."""
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    # Integral division truncates toward zero (-1500 gives -1); floor would give -2.
    return F.call_function("div", ms.cast("long"), F.lit(1000))


def event_time(ts_ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus the whole seconds of ``ts_ms``, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", epoch_seconds(ts_ms), _epoch())


def event_text(t: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, 24-hour, zero-padded; whole seconds print no fraction."""
    return t.cast("string")


def calendar_parts(t: Column) -> list[Column]:
    """``start_time`` (the date) and hour, day, ISO week, month, year, weekday (Sunday 0)."""
    return [
        t.cast("date").alias("start_time"),
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]


def play_key(text: Column, user: Column, song_id: Column) -> Column:
    """``<event text>-<user>-<song id>``; NULL when any part is NULL."""
    return F.concat(text, F.lit("-"), user, F.lit("-"), song_id)
