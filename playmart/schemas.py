"""Typed schemas of the inputs, the staging rows and the five star tables.

Every schema is explicit: scans never infer types, and writes bind columns by
name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()

# One song document, as its JSON fields are named.
SONG_FIELDS = _struct(
    [
        ("song_id", S),
        ("title", S),
        ("year", I),
        ("duration", D),
        ("artist_id", S),
        ("artist_name", S),
        ("artist_location", S),
        ("artist_latitude", D),
        ("artist_longitude", D),
        ("num_songs", I),
    ]
)

# One listening-log event, as its JSON fields are named (alphabetical, as logged).
LOG_FIELDS = _struct(
    [
        ("artist", S),
        ("auth", S),
        ("firstName", S),
        ("gender", S),
        ("itemInSession", I),
        ("lastName", S),
        ("length", D),
        ("level", S),
        ("location", S),
        ("method", S),
        ("page", S),
        ("registration", L),
        ("sessionId", L),
        ("song", S),
        ("status", I),
        ("ts", L),
        ("userAgent", S),
        ("userId", S),
    ]
)

# A parsed log row keeps where it came from.
LOG_ROW = _struct([("source_file", S), ("line_no", I)] + [(f.name, f.dataType) for f in LOG_FIELDS])

# Raw inbox rows: one line of a log file, or one whole song file.
LOG_INBOX = _struct([("source_file", S), ("line_no", I), ("arrived_at", TS), ("line", S)])
SONG_INBOX = _struct([("source_file", S), ("arrived_at", TS), ("body", S)])

# Plays staged for fact resolution: six fact attributes and three match keys.
STAGED_PLAYS = _struct(
    [
        ("ts", TS),
        ("userId", S),
        ("level", S),
        ("sessionId", S),
        ("location", S),
        ("userAgent", S),
        ("song", S),
        ("artist", S),
        ("length", D),
    ]
)

SONGPLAYS = _struct(
    [
        ("songplay_id", L),
        ("start_time", TS),
        ("user_id", S),
        ("level", S),
        ("song_id", S),
        ("artist_id", S),
        ("session_id", S),
        ("location", S),
        ("user_agent", S),
    ]
)
USERS = _struct([("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)])
SONGS = _struct([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)])
ARTISTS = _struct([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)])
TIME = _struct(
    [
        ("start_time", TS),
        ("hour", I),
        ("day", I),
        ("week", I),
        ("month", I),
        ("year", I),
        ("weekday", I),
    ]
)

# The star tables in creation order, with their keys and required columns.
STAR_TABLES: dict[str, T.StructType] = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
REQUIRED = {
    "songplays": ["user_id", "song_id", "artist_id", "session_id"],
    "users": ["user_id"],
    "songs": ["song_id", "artist_id", "year"],
    "artists": ["artist_id"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}

FACT_COLUMNS = [f.name for f in SONGPLAYS.fields if f.name != "songplay_id"]


def ddl_type(dtype: T.DataType) -> str:
    """Type name as written in table definitions (bigint, int, string, ...)."""
    return {
        "LongType": "bigint",
        "IntegerType": "int",
        "StringType": "string",
        "DoubleType": "double",
        "TimestampNTZType": "timestamp_ntz",
        "BooleanType": "boolean",
    }[type(dtype).__name__]
