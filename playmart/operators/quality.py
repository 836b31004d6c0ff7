"""Data-quality counts and pre-write constraint checks.

Each check is one ungrouped aggregate (partial counts per task, one tiny final
merge), so it costs a scan of the columns it reads and nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans.star_sql import on_star
from playmart.schemas import PRIMARY_KEYS, REQUIRED


class ConstraintViolation(Exception):
    """Raised when a batch would break a required column or a key."""


def count_invalid_years(songs: DataFrame) -> DataFrame:
    """Songs whose year is null or before 1900 (1900 is valid, 0 is not)."""
    return songs.agg(F.count_if(F.col("year").isNull() | (F.col("year") < 1900)).cast("long").alias("violations"))


def count_unnamed_artists(artists: DataFrame) -> DataFrame:
    """Artists with a null name; an empty name does not count."""
    return artists.agg(F.count_if(F.col("name").isNull()).cast("long").alias("violations"))


def count_incomplete_songplays(songplays: DataFrame) -> DataFrame:
    """Facts with a null artist_id or a null songplay_id."""
    cond = F.col("artist_id").isNull()
    if "songplay_id" in songplays.columns:
        cond = cond | F.col("songplay_id").isNull()
    return songplays.agg(F.count_if(cond).cast("long").alias("violations"))


def quality_report(songs: DataFrame, artists: DataFrame, songplays: DataFrame) -> DataFrame:
    """The three checks as (check_name, violations); a non-zero count fails nothing."""
    parts = [
        ("invalid_years", count_invalid_years(songs)),
        ("unnamed_artists", count_unnamed_artists(artists)),
        ("incomplete_songplays", count_incomplete_songplays(songplays)),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("check_name"), "violations") for name, df in parts],
    )


def not_null_checks(table: str, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(table_name, check_name, violations) for each required column, in one pass."""
    columns = columns if columns is not None else REQUIRED[table]
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    stack = ", ".join(f"'not_null:{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (check_name, violations)").select(
        F.lit(table).alias("table_name"), "check_name", "violations"
    )


def unique_check(table: str, rows: DataFrame, key: str | None = None) -> DataFrame:
    """(table_name, 'unique:<key>', number of keys held by more than one row)."""
    key = key or PRIMARY_KEYS[table]
    dupes = rows.groupBy(key).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"unique:{key}").alias("check_name"), "violations"
    )


def dense_check(table: str, rows: DataFrame, key: str, after: int) -> DataFrame:
    """(table_name, 'dense:<key>', 0 if the keys are after + 1 .. after + n, else 1), without moving any row."""
    n, first, last = F.count(F.lit(1)), F.min(key), F.max(key)
    total = F.sum(F.col(key).cast("decimal(38,0)"))
    dense = (first == after + 1) & (last == after + n) & (2 * total == (first + last) * n)
    return rows.agg(F.when((n == 0) | dense, 0).otherwise(1).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"dense:{key}").alias("check_name"), "violations"
    )


def violations_of(checks: DataFrame) -> list[tuple[str, str, int]]:
    """The failing checks; the check table is tiny (one row per check)."""
    return [(r.table_name, r.check_name, r.violations) for r in checks.where("violations > 0").collect()]


def enforce(checks: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if any check has violations."""
    bad = violations_of(checks)
    if bad:
        raise ConstraintViolation("; ".join(f"{t} {c}: {n}" for t, c, n in bad))


# The same results in DuckDB SQL over the raw tables, used by the tests.
COUNT_INVALID_YEARS_SQL = on_star(
    "SELECT count(*) FILTER (WHERE year IS NULL OR year < 1900) AS violations FROM songs"
)
COUNT_UNNAMED_ARTISTS_SQL = on_star("SELECT count(*) FILTER (WHERE name IS NULL) AS violations FROM artists")
COUNT_INCOMPLETE_SONGPLAYS_SQL = on_star(
    "SELECT count(*) FILTER (WHERE artist_id IS NULL) AS violations FROM facts"
)
QUALITY_REPORT_SQL = on_star(
    """SELECT 'invalid_years' AS check_name, count(*) FILTER (WHERE year IS NULL OR year < 1900) AS violations
FROM songs
UNION ALL SELECT 'unnamed_artists', count(*) FILTER (WHERE name IS NULL) FROM artists
UNION ALL SELECT 'incomplete_songplays', count(*) FILTER (WHERE artist_id IS NULL) FROM facts"""
)
CHECK_CONSTRAINTS_SQL = on_star(
    """, all_plays AS (SELECT epoch_ms(ts) AS start_time, userId, CAST(sessionId AS VARCHAR) AS sessionId,
                         song, artist, length FROM listen_log WHERE page = 'NextSong'),
all_facts AS (SELECT p.userId AS user_id, s.song_id, a.artist_id, p.sessionId AS session_id FROM all_plays p
              JOIN songs s ON p.song = s.title AND p.length = s.duration JOIN artists a ON p.artist = a.name)
SELECT 'songs' AS table_name, 'not_null:song_id' AS check_name, count(*) FILTER (WHERE song_id IS NULL) AS violations
FROM song_records
UNION ALL SELECT 'songs', 'not_null:artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL SELECT 'songs', 'not_null:year', count(*) FILTER (WHERE year IS NULL) FROM song_records
UNION ALL SELECT 'artists', 'not_null:artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_records
UNION ALL SELECT 'users', 'not_null:user_id', count(*) FILTER (WHERE userId IS NULL) FROM listen_log
  WHERE page = 'NextSong'
UNION ALL SELECT 'time', 'not_null:start_time', count(*) FILTER (WHERE start_time IS NULL) FROM all_plays
UNION ALL SELECT 'songplays', 'not_null:user_id', count(*) FILTER (WHERE user_id IS NULL) FROM all_facts
UNION ALL SELECT 'songplays', 'not_null:song_id', count(*) FILTER (WHERE song_id IS NULL) FROM all_facts
UNION ALL SELECT 'songplays', 'not_null:artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM all_facts
UNION ALL SELECT 'songplays', 'not_null:session_id', count(*) FILTER (WHERE session_id IS NULL) FROM all_facts
UNION ALL SELECT 'songs', 'unique:song_id', count(*) FROM (SELECT song_id FROM songs GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'artists', 'unique:artist_id',
  count(*) FROM (SELECT artist_id FROM artists GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'users', 'unique:user_id', count(*) FROM (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'time', 'unique:start_time',
  count(*) FROM (SELECT start_time FROM time GROUP BY 1 HAVING count(*) > 1)"""
)
