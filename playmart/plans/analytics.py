"""Business questions over the star tables.

Each function takes stored star tables as DataFrames and returns a DataFrame.
They are grouped aggregations with map-side partial aggregation; distinct
listener counts are first combined on (group, user) so that a hot group or a
heavy listener is split across tasks before the final count. Small rankings
use window limits that Spark applies before the shuffle.

Each ``*_SQL`` constant states the same result in DuckDB over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.timefuncs import ntz_literal
from playmart.operators.facts import number_rows
from playmart.plans.star_sql import on_star
from playmart.session import stage

HIT_SONG_ID = "SOHOT0000000000000"  # default song whose title the listener query asks for
DEFAULT_AS_OF = dt.datetime(2026, 12, 25)


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def _distinct(col: str) -> F.Column:
    return F.count_distinct(F.col(col)).cast("long")


def listeners_of_song(songplays: DataFrame, songs: DataFrame, users: DataFrame, title: str | None = None) -> DataFrame:
    """First and last name of the listener of each fact whose song has ``title``.

    Without a title, the title of the catalogue's hit song ``HIT_SONG_ID`` is used.
    One row per fact, no de-duplication; names are null for unknown listeners.
    """
    if title is None:
        wanted = songs.where(F.col("song_id") == HIT_SONG_ID).select("title")
    else:
        wanted = songs.sparkSession.createDataFrame([(title,)], "title string")
    titled = songs.join(wanted, "title").select("song_id")
    hits = songplays.select("song_id", "user_id").join(titled, "song_id")
    return hits.join(users.select("user_id", "first_name", "last_name"), "user_id", "left").select(
        "first_name", "last_name"
    )


LISTENERS_OF_SONG_SQL = on_star(
    """SELECT u.first_name, u.last_name
FROM facts f JOIN songs s USING (song_id) LEFT JOIN users u USING (user_id)
WHERE s.title = (SELECT title FROM songs WHERE song_id = 'SOHOT0000000000000')"""
)


def male_listeners_per_song(
    songplays: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = 14,
) -> DataFrame:
    """Plays and distinct male listeners per title in ``[as_of - days, as_of)``."""
    start = as_of - dt.timedelta(days=days)
    window = songplays.where(
        (F.col("start_time") >= ntz_literal(start)) & (F.col("start_time") < ntz_literal(as_of))
    ).select("song_id", "user_id")
    males = users.where(F.lower("gender") == "m").select("user_id")
    rows = window.join(males, "user_id").join(songs.select("song_id", "title"), "song_id", "left")
    return rows.groupBy("title").agg(_count().alias("plays"), _distinct("user_id").alias("listeners"))


MALE_LISTENERS_PER_SONG_SQL = on_star(
    """SELECT s.title, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM facts f JOIN users u USING (user_id) LEFT JOIN songs s USING (song_id)
WHERE lower(u.gender) = 'm'
  AND f.start_time >= TIMESTAMP '2026-12-11 00:00:00' AND f.start_time < TIMESTAMP '2026-12-25 00:00:00'
GROUP BY s.title"""
)


def gender_by_artist(songplays: DataFrame, users: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays, listeners and play share per artist and stored listener gender."""
    rows = songplays.select("artist_id", "user_id").join(users.select("user_id", "gender"), "user_id", "left")
    groups = rows.groupBy("artist_id", "gender").agg(_count().alias("plays"), _distinct("user_id").alias("listeners"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("artist_id"))
    named = groups.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select("artist_id", "name", "gender", "plays", "listeners", share.alias("share"))


GENDER_BY_ARTIST_SQL = on_star(
    """SELECT g.artist_id, a.name, g.gender, g.plays, g.listeners,
       g.plays / sum(g.plays) OVER (PARTITION BY g.artist_id) AS share
FROM (SELECT f.artist_id, u.gender, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
      FROM facts f LEFT JOIN users u USING (user_id) GROUP BY f.artist_id, u.gender) g
LEFT JOIN artists a USING (artist_id)"""
)


def plays_by_hour(songplays: DataFrame) -> DataFrame:
    """Plays per UTC date and hour, with each hour's share of its date."""
    groups = songplays.groupBy(
        F.to_date("start_time").alias("play_date"), F.hour("start_time").alias("hour")
    ).agg(_count().alias("plays"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("play_date"))
    return groups.select("play_date", "hour", "plays", share.alias("share"))


PLAYS_BY_HOUR_SQL = on_star(
    """SELECT play_date, hour, plays, plays / sum(plays) OVER (PARTITION BY play_date) AS share
FROM (SELECT CAST(start_time AS DATE) AS play_date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays
      FROM facts GROUP BY 1, 2)"""
)


def plays_by_weekday(songplays: DataFrame) -> DataFrame:
    """Plays per weekday (0 = Monday) and hour over the whole period, with share of all facts."""
    groups = songplays.groupBy(
        F.weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(_count().alias("plays"))
    total = songplays.agg(_count().alias("_total"))
    return groups.crossJoin(F.broadcast(total)).select(
        "weekday", "hour", "plays", (F.col("plays") / F.col("_total")).alias("share")
    )


PLAYS_BY_WEEKDAY_SQL = on_star(
    """SELECT weekday, hour, plays, plays / (SELECT count(*) FROM facts) AS share
FROM (SELECT CAST(isodow(start_time) - 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
             count(*) AS plays
      FROM facts GROUP BY 1, 2)"""
)


def top_songs_per_day(songplays: DataFrame, songs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most played songs of each UTC day, ties by song_id."""
    daily = songplays.groupBy(F.to_date("start_time").alias("play_date"), "song_id").agg(_count().alias("plays"))
    order = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(songs.select("song_id", "title"), "song_id", "left").select(
        "play_date", F.col("rank").cast("int").alias("rank"), "song_id", "title", "plays"
    )


TOP_SONGS_PER_DAY_SQL = on_star(
    """SELECT play_date, CAST(rank AS INTEGER) AS rank, d.song_id, s.title, plays FROM (
  SELECT play_date, song_id, plays,
         row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id ASC) AS rank
  FROM (SELECT CAST(start_time AS DATE) AS play_date, song_id, count(*) AS plays FROM facts GROUP BY 1, 2)) d
LEFT JOIN songs s USING (song_id)
WHERE rank <= 10"""
)


def top_artists_by_listeners(songplays: DataFrame, artists: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` artists by distinct listeners, ties by artist_id."""
    per = songplays.groupBy("artist_id").agg(_distinct("user_id").alias("listeners"), _count().alias("plays"))
    best = per.orderBy(F.col("listeners").desc(), F.col("artist_id").asc()).limit(top)
    order = Window.orderBy(F.col("listeners").desc(), F.col("artist_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "rank", "artist_id", "name", "listeners", "plays"
    )


TOP_ARTISTS_BY_LISTENERS_SQL = on_star(
    """SELECT CAST(rank AS INTEGER) AS rank, p.artist_id, a.name, listeners, plays FROM (
  SELECT artist_id, listeners, plays,
         row_number() OVER (ORDER BY listeners DESC, artist_id ASC) AS rank
  FROM (SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM facts GROUP BY 1)) p
LEFT JOIN artists a USING (artist_id)
WHERE rank <= 20"""
)


def plays_by_location(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per listener location as logged."""
    return songplays.groupBy("location").agg(_count().alias("plays"), _distinct("user_id").alias("listeners"))


PLAYS_BY_LOCATION_SQL = on_star(
    """SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY location"""
)


def song_play_counts(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Plays and listeners of every catalogue song, 0 for songs never played."""
    per = songplays.groupBy("song_id").agg(_count().alias("plays"), _distinct("user_id").alias("listeners"))
    return songs.select("song_id", "title", "artist_id").join(per, "song_id", "left").select(
        "song_id",
        "title",
        "artist_id",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
    )


SONG_PLAY_COUNTS_SQL = on_star(
    """SELECT s.song_id, s.title, s.artist_id, coalesce(p.plays, 0) AS plays, coalesce(p.listeners, 0) AS listeners
FROM songs s LEFT JOIN (
  SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY song_id) p
USING (song_id)"""
)


def join_star(songplays: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Each fact widened with its song and its listener's stored attributes."""
    s = songs.select("song_id", "title", "year", "duration")
    u = users.select(
        "user_id", "first_name", "last_name", "gender", F.col("level").alias("user_level")
    )
    return songplays.join(s, "song_id", "left").join(u, "user_id", "left").select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "location", "user_agent", "title", "year", "duration", "first_name", "last_name", "gender",
        "user_level",
    )


def co_listened_song_pairs(
    songplays: DataFrame, min_sessions: int = 2, block_songs: int = 500, task_pairs: int = 2_000_000
) -> DataFrame:
    """Song pairs (song_a < song_b) held together by at least ``min_sessions`` sessions.

    A pair can reach the threshold only if both its songs do, so songs heard in
    fewer sessions are dropped first. The others are numbered, and a pair is
    counted as one number made of its songs' two. The songs of a session are
    dealt by hash into lists of about ``block_songs``, and lists are paired with
    lists: a session that holds a large share of all plays spreads over many
    tasks, each of which makes about ``task_pairs`` pairs.
    """
    sessions = songplays.select(F.struct("user_id", "session_id").alias("sid"), "song_id").distinct()
    support = sessions.groupBy("song_id").agg(_count().alias("_n")).where(F.col("_n") >= min_sessions)
    heard = stage(support.select("song_id"), "heard-songs")
    songs = stage(number_rows(heard, ["song_id"], "_no"), "numbered-songs")
    kept = sessions.join(songs, "song_id").select("sid", "_no")
    sizes = kept.groupBy("sid").agg(_count().alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_songs).cast("int").alias("_blocks")
    own = F.pmod(F.xxhash64("_no"), F.col("_blocks")).cast("int").alias("_own")
    dealt = kept.join(sizes, "sid").select("sid", "_no", "_size", blocks).select("*", own)
    lists = stage(dealt.groupBy("sid", "_size", "_blocks", "_own").agg(F.collect_list("_no").alias("_songs")), "session-songs")
    made = lists.agg(F.sum(F.size("_songs") * F.col("_size"))).first()[0] or 0
    tasks = max(songplays.sparkSession.sparkContext.defaultParallelism, made // (2 * task_pairs) + 1)
    lists = lists.select("sid", "_songs", "_own", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    a = lists.select("sid", F.col("_songs").alias("_a"), F.col("_own").alias("_x"), F.col("_other").alias("_y"))
    b = lists.select("sid", F.col("_songs").alias("_b"), F.col("_other").alias("_x"), F.col("_own").alias("_y"))
    key = ["sid", "_x", "_y"]
    pairs = a.repartition(tasks, *key).join(b.repartition(tasks, *key), key).select(F.explode("_a").alias("_a"), "_b")
    pairs = pairs.select("_a", F.explode("_b").alias("_b")).where("_a < _b")
    pairs = pairs.select((F.shiftleft("_a", 32) + F.col("_b")).alias("_pair")).repartition(tasks, "_pair")
    counted = pairs.groupBy("_pair").agg(_count().alias("sessions")).where(F.col("sessions") >= min_sessions)
    counted = counted.select(
        F.shiftright("_pair", 32).alias("_a"), F.col("_pair").bitwiseAND(F.lit(2**32 - 1)).alias("_b"), "sessions"
    )
    one, two = (songs.select(F.col("_no").alias(no), F.col("song_id").alias(f"{no}_id")) for no in ["_a", "_b"])
    return counted.join(one, "_a").join(two, "_b").select(
        F.least("_a_id", "_b_id").alias("song_a"), F.greatest("_a_id", "_b_id").alias("song_b"), "sessions"
    )


CO_LISTENED_SONG_PAIRS_SQL = on_star(
    """, ss AS (SELECT DISTINCT user_id, session_id, song_id FROM facts)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
FROM ss a JOIN ss b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
)


def artist_payouts(songplays: DataFrame, songs: DataFrame, artists: DataFrame, fee: float = 10.0) -> DataFrame:
    """Monthly payout per artist: each paying listener's fee, divided by that listener's own plays.

    A fact stored once for each of several matching artists is one play, and
    pays the artist that the catalogue gives for its song.
    """
    paid = songplays.where(F.col("level") == "paid").select("user_id", "session_id", "start_time", "song_id").distinct()
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    heard = paid.join(songs.select("song_id", "artist_id"), "song_id").select(month, "user_id", "artist_id")
    heard = heard.groupBy("month", "user_id", "artist_id").agg(_count().alias("plays"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))
    paid_out = heard.withColumn("share", share).groupBy("month", "artist_id").agg(
        _count().cast("long").alias("listeners"), F.sum("plays").alias("plays"), (fee * F.sum("share")).alias("payout")
    )
    return paid_out.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "month", "artist_id", "name", "listeners", "plays", "payout"
    )


ARTIST_PAYOUTS_SQL = on_star(
    """, paid AS (SELECT DISTINCT user_id, session_id, start_time, song_id FROM facts WHERE level = 'paid'),
heard AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, p.user_id, s.artist_id
          FROM paid p JOIN songs s USING (song_id)),
parts AS (SELECT *, 10.0 / count(*) OVER (PARTITION BY month, user_id) AS part FROM heard)
SELECT month, artist_id, any_value(a.name) AS name, count(DISTINCT user_id) AS listeners, count(*) AS plays,
       CAST(sum(part) AS DOUBLE) AS payout
FROM parts LEFT JOIN artists a USING (artist_id) GROUP BY month, artist_id"""
)
