"""Matching plays to the catalogue, and numbering facts.

A play matches every song with the same title and exact duration and, on its
own, every artist with the same name; m songs and n artists give m x n facts.
Comparison is exact and case-sensitive, and null matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.plans.star_sql import on_star
from playmart.schemas import FACT_COLUMNS
from playmart.session import stage

MATCH_KEYS = ["song", "artist", "length"]


def join_songs(staged: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged plays with the song_id of every song of equal title and duration.

    Plays without such a song keep one row with a null song_id.
    """
    s = songs.select(
        F.col("title").alias("_title"), F.col("duration").alias("_duration"), "song_id"
    )
    cond = (staged["song"] == s["_title"]) & (staged["length"] == s["_duration"])
    return staged.join(s, cond, "left").drop("_title", "_duration")


def join_artists(staged: DataFrame, artists: DataFrame) -> DataFrame:
    """Staged plays with the artist_id of every artist of equal name.

    Plays without such an artist keep one row with a null artist_id.
    """
    a = artists.select(F.col("name").alias("_name"), "artist_id")
    return staged.join(a, staged["artist"] == a["_name"], "left").drop("_name")


def match_map(keys: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(song, artist, length) -> every (song_id, artist_id) it resolves to.

    ``keys`` is a set of match keys, much smaller than the plays it came from.
    Resolving the keys once and joining the plays to the result moves the
    large side through one shuffle instead of two.
    """
    s = songs.select(F.col("title").alias("song"), F.col("duration").alias("length"), "song_id")
    a = artists.select(F.col("name").alias("artist"), "artist_id")
    return keys.join(s, ["song", "length"]).join(a, ["artist"]).select(*MATCH_KEYS, "song_id", "artist_id")


def resolve_songplays(
    staged: DataFrame, songs: DataFrame, artists: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Fact rows of staged plays that match both a song and an artist, with the columns to ``keep``."""
    plays = staged.where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    )
    keys = plays.select(*MATCH_KEYS).distinct()
    resolved = plays.join(match_map(keys, songs, artists), MATCH_KEYS)
    return resolved.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def lookup_song(probes: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Song and artist ids for (song, artist, length) probes where the song belongs to the artist."""
    s = songs.select(F.col("title").alias("song"), F.col("duration").alias("length"), "song_id", "artist_id")
    a = artists.select("artist_id", F.col("name").alias("artist"))
    owned = s.join(a, "artist_id")
    return probes.join(owned, MATCH_KEYS).select(*MATCH_KEYS, "song_id", "artist_id")


def number_rows(
    rows: DataFrame,
    order_cols: list[str],
    id_col: str,
    start_after: int | DataFrame = 0,
    buckets: int | None = None,
    chunk: int = 100_000,
) -> DataFrame:
    """Give each row a dense id in ``start_after + 1 .. start_after + N``.

    ``rows`` holds only ``order_cols`` and is read more than once. A global ``row_number()`` would run in
    one task, so:

    - identical rows are first collapsed to one row with their multiplicity;
      only rows whose hash occurs more than once are grouped whole, so the
      others are neither held in a task's memory nor sent for it;
    - a multiplicity above ``chunk`` is cut into pieces of at most ``chunk``;
    - pieces are spread over ``buckets`` hash buckets of (row, piece), and each
      bucket is ordered by its own window, a running sum of piece sizes giving
      every piece its range of ids inside the bucket;
    - a bucket's offset is the running total of the bucket sizes before it,
      from a table of one row per bucket (a size fixed by the parameter, so it
      is broadcast);
    - each range is expanded back into rows, at most ``chunk`` per piece.

    Identical rows are interchangeable, so the table is the same on every run.
    ``start_after`` is a number or a one-row, one-column DataFrame holding it.
    """
    spark = rows.sparkSession
    if buckets is None:
        buckets = max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    hashed = rows.withColumn("_hash", F.xxhash64(*order_cols))
    # Stored, as Spark then knows before the joins whether they are few.
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    shared = stage(shared.select("_hash"), "repeated-rows")
    single = hashed.join(shared, "_hash", "left_anti").select(*order_cols, F.lit(1).cast("long").alias("_n"))
    repeated = hashed.join(shared, "_hash", "left_semi").groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    distinct = single.unionByName(repeated)
    pieces = distinct.select(
        *order_cols,
        "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_n") / F.lit(chunk)).cast("long") - 1)).alias("_k"),
    ).select(
        *order_cols,
        "_k",
        F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_k") * F.lit(chunk)).alias("_c"),
        F.pmod(F.xxhash64(*order_cols, F.col("_k")), F.lit(buckets)).alias("_bucket"),
    )
    sizes = pieces.groupBy("_bucket").agg(F.sum("_c").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    if isinstance(start_after, DataFrame):
        base = start_after.select(F.coalesce(F.col(start_after.columns[0]), F.lit(0)).cast("long").alias("_base"))
        offsets = offsets.crossJoin(F.broadcast(base)).select(
            "_bucket", (F.col("_offset") + F.col("_base")).alias("_offset")
        )
    else:
        offsets = offsets.withColumn("_offset", F.col("_offset") + F.lit(int(start_after)))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols], "_k")
    ranged = pieces.withColumn("_end", F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, 0))).join(
        F.broadcast(offsets), "_bucket"
    )
    first = (F.col("_offset") + F.col("_end") - F.col("_c") + 1).cast("long")
    return ranged.select(*order_cols, F.explode(F.sequence(first, first + F.col("_c") - 1)).alias(id_col))


def number_facts(facts: DataFrame, start_after: int | DataFrame = 0, buckets: int | None = None) -> DataFrame:
    """Fact rows with a dense ``songplay_id`` after ``start_after``, in table column order."""
    numbered = number_rows(facts, FACT_COLUMNS, "songplay_id", start_after, buckets)
    return numbered.select("songplay_id", *FACT_COLUMNS)


def append_songplays(stored: DataFrame, batch_facts: DataFrame, buckets: int | None = None) -> DataFrame:
    """The stored facts unchanged plus the batch numbered after the stored maximum id."""
    top = stored.agg(F.max("songplay_id").alias("_max"))
    new = number_facts(batch_facts, top, buckets)
    return stored.select("songplay_id", *FACT_COLUMNS).unionByName(new)


# The same results in DuckDB SQL over the raw tables, used by the tests.
JOIN_SONGS_SQL = on_star(
    "SELECT p.*, s.song_id FROM staged p LEFT JOIN songs s ON p.song = s.title AND p.length = s.duration"
)
JOIN_ARTISTS_SQL = on_star("SELECT p.*, a.artist_id FROM staged p LEFT JOIN artists a ON p.artist = a.name")
RESOLVE_SONGPLAYS_SQL = on_star("SELECT * FROM facts")
LOOKUP_SONG_SQL = on_star(
    """SELECT k.song, k.artist, k.length, s.song_id, s.artist_id
FROM (SELECT DISTINCT song, artist, length FROM listen_log WHERE page = 'NextSong') k
JOIN songs s ON k.song = s.title AND k.length = s.duration
JOIN artists a ON a.artist_id = s.artist_id AND a.name = k.artist"""
)
