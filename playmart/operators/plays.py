"""Filters and projections over listening-log rows and song records.

These are narrow transformations: Catalyst pushes the filters into the scan and
prunes the columns that are not projected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefuncs import epoch_ms_to_timestamp

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """A song play: page is exactly ``NextSong`` (a null page is not)."""
    return F.col("page") == F.lit(PLAY_PAGE)


def is_loadable() -> Column:
    """A play can be loaded only with its event time, listener and session."""
    return F.col("ts").isNotNull() & F.col("userId").isNotNull() & F.col("sessionId").isNotNull()


def filter_plays(log: DataFrame) -> DataFrame:
    """Keep song-play events, all columns unchanged, repeats kept."""
    return log.where(is_play())


def valid_plays(log: DataFrame) -> DataFrame:
    """Plays that the load accepts: page ``NextSong`` with ts, userId and sessionId."""
    return log.where(is_play() & is_loadable())


def rejected_plays(log: DataFrame) -> DataFrame:
    """Plays refused by the load, each with the reason it was refused."""
    reason = F.concat_ws(
        ",",
        F.when(F.col("ts").isNull(), F.lit("null_ts")),
        F.when(F.col("userId").isNull(), F.lit("null_userId")),
        F.when(F.col("sessionId").isNull(), F.lit("null_sessionId")),
    )
    return log.where(is_play() & ~is_loadable()).withColumn("reason", reason)


def project_songs(records: DataFrame) -> DataFrame:
    """Song records onto the songs columns, one row per record."""
    return records.select("song_id", "title", "artist_id", "year", "duration")


def project_artists(records: DataFrame) -> DataFrame:
    """Song records onto the artists columns, one row per record."""
    return records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def user_columns() -> list[Column]:
    return [
        F.col("userId").cast("string").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ]


def project_users(log: DataFrame) -> DataFrame:
    """Plays onto the users columns, one row per play."""
    return filter_plays(log).select(*user_columns())


def staged_columns() -> list[Column]:
    """The staged fact attributes and match keys of one play."""
    return [
        epoch_ms_to_timestamp("ts").alias("ts"),
        F.col("userId").cast("string").alias("userId"),
        F.col("level"),
        F.col("sessionId").cast("string").alias("sessionId"),
        F.col("location"),
        F.col("userAgent"),
        F.col("song"),
        F.col("artist"),
        F.col("length"),
    ]


def project_plays(log: DataFrame) -> DataFrame:
    """Plays onto the staged fact attributes and catalogue match keys, nulls kept."""
    return filter_plays(log).select(*staged_columns())


def staged_plays(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged plays of loadable plays only, with the columns to ``keep``."""
    return valid_plays(log).select(*staged_columns(), *keep)


# The same results in DuckDB SQL over the raw tables, used by the tests.
FILTER_PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"
PROJECT_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"
PROJECT_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records"""
PROJECT_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'"""
PROJECT_PLAYS_SQL = """
SELECT epoch_ms(ts) AS ts, userId, level, CAST(sessionId AS VARCHAR) AS sessionId,
       location, userAgent, song, artist, length
FROM listen_log WHERE page = 'NextSong'"""
REJECTED_PLAYS_SQL = """
SELECT *, concat_ws(',', CASE WHEN ts IS NULL THEN 'null_ts' END, CASE WHEN userId IS NULL THEN 'null_userId' END,
                      CASE WHEN sessionId IS NULL THEN 'null_sessionId' END) AS reason
FROM listen_log
WHERE page = 'NextSong' AND (ts IS NULL OR userId IS NULL OR sessionId IS NULL)"""
