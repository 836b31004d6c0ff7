"""Data diagnostics: why plays fail to match, where the catalogue conflicts, and
which log rows are late, repeated or refused.

The matching diagnostics first reduce the plays to their distinct match keys
(a map-side combined aggregate), compare those keys with the catalogue, and
only then return to play rows, so the large side crosses the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefuncs import utc_date
from playmart.operators.catalogue import build_artists
from playmart.operators.facts import MATCH_KEYS
from playmart.operators.plays import is_loadable, is_play, valid_plays
from playmart.plans.activity import distinct_lines
from playmart.plans.star_sql import on_star
from playmart.schemas import LOG_FIELDS


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def unmatched_plays(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Valid plays with no matching song, no matching artist, or neither."""
    song_keys = songs.select(F.col("title").alias("song"), F.col("duration").alias("length")).distinct()
    artist_keys = artists.select(F.col("name").alias("artist")).distinct()
    rows = valid_plays(log).select("source_file", "line_no", *MATCH_KEYS)
    flagged = rows.join(song_keys.withColumn("_song", F.lit(True)), ["song", "length"], "left").join(
        artist_keys.withColumn("_artist", F.lit(True)), ["artist"], "left"
    )
    has_song = F.col("_song").isNotNull()
    has_artist = F.col("_artist").isNotNull()
    reason = (
        F.when(~has_song & ~has_artist, "neither").when(~has_song, "no_song").when(~has_artist, "no_artist")
    )
    return flagged.where(~has_song | ~has_artist).select(
        "source_file", "line_no", "song", "artist", "length", reason.alias("reason")
    )


UNMATCHED_PLAYS_SQL = on_star(
    """SELECT source_file, line_no, song, artist, length,
       CASE WHEN NOT hs AND NOT ha THEN 'neither' WHEN NOT hs THEN 'no_song' ELSE 'no_artist' END AS reason
FROM (SELECT v.*,
        EXISTS (SELECT 1 FROM songs s WHERE s.title = v.song AND s.duration = v.length) AS hs,
        EXISTS (SELECT 1 FROM artists a WHERE a.name = v.artist) AS ha
      FROM valid_plays v)
WHERE NOT hs OR NOT ha"""
)


def match_fanout(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Play keys that match several songs or artists, with the facts they multiply into."""
    keys = valid_plays(log).groupBy(*MATCH_KEYS).agg(_count().alias("plays"))
    m = songs.groupBy(F.col("title").alias("song"), F.col("duration").alias("length")).agg(
        _count().alias("song_matches")
    )
    n = artists.groupBy(F.col("name").alias("artist")).agg(_count().alias("artist_matches"))
    out = keys.join(m, ["song", "length"]).join(n, ["artist"])
    return out.where(F.col("song_matches") * F.col("artist_matches") > 1).select(
        *MATCH_KEYS,
        "song_matches",
        "artist_matches",
        "plays",
        (F.col("plays") * F.col("song_matches") * F.col("artist_matches")).alias("facts"),
    )


MATCH_FANOUT_SQL = on_star(
    """SELECT k.song, k.artist, k.length, m.c AS song_matches, n.c AS artist_matches, k.plays,
       k.plays * m.c * n.c AS facts
FROM (SELECT song, artist, length, count(*) AS plays FROM valid_plays GROUP BY 1, 2, 3) k
JOIN (SELECT title, duration, count(*) AS c FROM songs GROUP BY 1, 2) m ON k.song = m.title AND k.length = m.duration
JOIN (SELECT name, count(*) AS c FROM artists GROUP BY 1) n ON k.artist = n.name
WHERE m.c * n.c > 1"""
)


def catalogue_conflicts(records: DataFrame) -> DataFrame:
    """Song ids whose files disagree, how many versions there are, and the winning file."""
    version = F.struct("title", "artist_id", "year", "duration")
    loadable = F.col("artist_id").isNotNull() & F.col("year").isNotNull()
    per = records.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        _count().alias("files"),
        F.count_distinct(version).cast("long").alias("versions"),
        F.min(F.when(loadable, F.col("source_file"))).alias("winner_file"),
    )
    return per.where(F.col("versions") > 1)


CATALOGUE_CONFLICTS_SQL = """
SELECT r.song_id, count(*) AS files, v.versions,
       min(CASE WHEN artist_id IS NOT NULL AND year IS NOT NULL THEN source_file END) AS winner_file
FROM song_records r
JOIN (SELECT song_id, count(*) AS versions
      FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records) GROUP BY song_id) v
USING (song_id)
WHERE r.song_id IS NOT NULL AND v.versions > 1
GROUP BY r.song_id, v.versions"""


def artist_name_collisions(records: DataFrame) -> DataFrame:
    """Names held by two or more stored artists, with their sorted ids."""
    artists = build_artists(records)
    return (
        artists.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("artist_id")).alias("artist_ids"), _count().alias("ids"))
        .where(F.col("ids") >= 2)
    )


ARTIST_NAME_COLLISIONS_SQL = on_star(
    """SELECT name, list_sort(list(artist_id)) AS artist_ids, count(*) AS ids
FROM artists WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2"""
)


def file_day(path: F.Column) -> F.Column:
    """The YYYY-MM-DD date in a daily log file's name."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_log_rows(log: DataFrame) -> DataFrame:
    """Rows filed under a later day than their event's UTC date."""
    rows = log.where(F.col("ts").isNotNull()).select(
        "source_file", "line_no", "ts", utc_date("ts").alias("event_date"), file_day(F.col("source_file")).alias("_day")
    )
    return rows.where(F.col("event_date") < F.col("_day")).select(
        "source_file", "line_no", "ts", "event_date", F.datediff("_day", "event_date").alias("days_late")
    )


LATE_LOG_ROWS_SQL = """
SELECT source_file, line_no, ts, event_date, CAST(file_day - event_date AS INTEGER) AS days_late
FROM (SELECT source_file, line_no, ts, CAST(epoch_ms(ts) AS DATE) AS event_date,
             CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day
      FROM listen_log WHERE ts IS NOT NULL)
WHERE event_date < file_day"""


def repeated_log_rows(log: DataFrame) -> DataFrame:
    """Events recorded more than once: first occurrence, copies, and distinct lines holding it."""
    event = [f.name for f in LOG_FIELDS]
    per_line = log.groupBy(*event, "source_file", "line_no").agg(_count().alias("_copies"))
    per_event = per_line.groupBy(*event).agg(
        F.sum("_copies").cast("long").alias("copies"),
        _count().alias("lines"),
        F.min(F.struct("source_file", "line_no")).alias("_first"),
    )
    return per_event.where(F.col("copies") > 1).select(
        F.col("_first.source_file").alias("source_file"), F.col("_first.line_no").alias("line_no"), "copies", "lines"
    )


_EVENT_COLS = ", ".join(f.name for f in LOG_FIELDS)
REPEATED_LOG_ROWS_SQL = f"""
SELECT first(source_file ORDER BY source_file, line_no) AS source_file,
       first(line_no ORDER BY source_file, line_no) AS line_no,
       count(*) AS copies, count(DISTINCT source_file || '|' || CAST(line_no AS VARCHAR)) AS lines
FROM listen_log GROUP BY {_EVENT_COLS} HAVING count(*) > 1"""


def load_summary(log: DataFrame) -> DataFrame:
    """Per log file: distinct lines, rows, plays and plays refused by the load."""
    return log.groupBy("source_file").agg(
        F.count_distinct("line_no").cast("long").alias("lines"),
        _count().alias("rows"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.count_if(is_play() & ~is_loadable()).cast("long").alias("rejected"),
    )


LOAD_SUMMARY_SQL = """
SELECT source_file, count(DISTINCT line_no) AS lines, count(*) AS rows,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND (ts IS NULL OR userId IS NULL OR sessionId IS NULL)) AS rejected
FROM listen_log GROUP BY source_file"""


def distinct_log_lines(log: DataFrame) -> DataFrame:
    """The log with each (source_file, line_no) once; repeats on other lines stay."""
    return distinct_lines(log)


DISTINCT_LOG_LINES_SQL = "SELECT DISTINCT * FROM listen_log"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet at ``path`` (replacing it) and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
