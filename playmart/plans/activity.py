"""Listener activity straight from the listening log: days, sessions, levels, cohorts.

These read the raw log (or its deduplicated lines) rather than the star tables.
Where a result needs rows in time order per listener, the ordered work is done
per (listener, hour) so that a listener with a large share of the log is
spread over many tasks; only the much smaller per-hour summaries and level
changes are then ordered per listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.timefuncs import epoch_ms_to_timestamp, utc_date, week_monday
from playmart.operators.plays import is_play, valid_plays
from playmart.plans.star_sql import on_star
from playmart.session import stage

DAY_MS = 86_400_000

HOUR_MS = 3_600_000
SUBSCRIPTION_PAGES = ["Submit Upgrade", "Submit Downgrade", "Cancellation Confirmation"]


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def distinct_lines(log: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once; copies of a line are identical rows.

    Only hashes of the lines' names are grouped, and then the rows whose hash is
    repeated, so that most of a log is neither sorted nor sent between tasks.
    """
    line = ["source_file", "line_no"]
    name = F.xxhash64(*line)
    names = log.groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    # Stored, as Spark then knows before the joins whether they are few.
    repeated = stage(names.select("_name"), "repeated-lines")
    same = name == F.col("_name")
    return log.join(repeated, same, "left_anti").unionByName(log.join(repeated, same, "left_semi").dropDuplicates(line))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: logged-in listeners, paying ones among them, and plays."""
    logged_in = (F.col("auth") == "Logged In") & F.col("userId").isNotNull() & (F.col("userId") != "")
    active = F.when(logged_in, F.col("userId"))
    paid = F.when(logged_in & (F.col("level") == "paid"), F.col("userId"))
    return (
        log.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("activity_date"))
        .agg(
            F.count_distinct(active).cast("long").alias("active_users"),
            F.count_distinct(paid).cast("long").alias("paid_users"),
            F.count_if(is_play()).cast("long").alias("plays"),
        )
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date,
       count(DISTINCT CASE WHEN auth = 'Logged In' AND userId IS NOT NULL AND userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN auth = 'Logged In' AND userId IS NOT NULL AND userId <> '' AND level = 'paid'
                           THEN userId END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1"""


def level_history(log: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Runs of equal level per listener, as [valid_from, valid_to) intervals.

    Plays are ordered by (ts, source_file, line_no). Level changes are found
    first inside each (listener, chunk) of ``chunk_ms``; a chunk's first play
    starts a run when the previous chunk of that listener ended on another
    level. valid_to is the next run's valid_from, null for the last run.
    """
    # Copies of a line collapse map-side before any ordering, so a line
    # repeated a great many times does not land whole in one window task.
    plays = (
        valid_plays(log)
        .where(F.col("level").isNotNull())
        .select(F.col("userId").alias("user_id"), "level", "ts", "source_file", "line_no")
        .dropDuplicates()
        .withColumn("_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    )
    order = ["ts", "source_file", "line_no"]
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    marked = plays.withColumn("_prev", F.lag("level").over(in_chunk))
    inner = marked.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level"))).select(
        "user_id", "level", *order
    )
    edges = marked.groupBy("user_id", "_chunk").agg(
        F.min(F.struct(*order, "level")).alias("_first"),
        F.max(F.struct(*order, "level")).alias("_last"),
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    boundary = (
        edges.withColumn("_before", F.lag("_last.level").over(by_chunk))
        .where(F.col("_before").isNull() | (F.col("_before") != F.col("_first.level")))
        .select("user_id", F.col("_first.level").alias("level"), *[F.col(f"_first.{c}").alias(c) for c in order])
    )
    starts = inner.unionByName(boundary).withColumn("valid_from", epoch_ms_to_timestamp("ts"))
    by_run = Window.partitionBy("user_id").orderBy(*order)
    return starts.select(
        "user_id", "level", "valid_from", F.lead("valid_from").over(by_run).alias("valid_to")
    )


LEVEL_HISTORY_SQL = """
WITH p AS (
  SELECT userId AS user_id, level, ts, source_file, line_no FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL AND level IS NOT NULL),
f AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, source_file, line_no) AS prev FROM p),
s AS (SELECT user_id, level, epoch_ms(ts) AS valid_from, ts, source_file, line_no FROM f
      WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY ts, source_file, line_no) AS valid_to
FROM s"""


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (listener, session): span, events, plays and distinct songs played."""
    rows = distinct_lines(
        log.where(
            F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("sessionId").isNotNull()
            & F.col("ts").isNotNull()
        )
    )
    return rows.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        _count().alias("events"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.count_distinct(F.when(is_play(), F.col("song"))).cast("long").alias("distinct_songs"),
    )


SESSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log
           WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL)
SELECT userId AS user_id, sessionId AS session_id, epoch_ms(min(ts)) AS start_time, epoch_ms(max(ts)) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs
FROM d GROUP BY 1, 2"""


def weekly_retention(log: DataFrame) -> DataFrame:
    """Distinct listeners per first-play-week cohort and week offset, with share of the cohort."""
    weeks = valid_plays(log).select(
        F.col("userId").alias("user_id"), week_monday(utc_date("ts")).alias("week")
    ).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    offsets = weeks.join(cohorts, "user_id").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "user_id",
    )
    groups = offsets.groupBy("cohort_week", "week_offset").agg(_count().alias("users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return groups.select("cohort_week", "week_offset", "users", (F.col("users") / size).alias("share"))


WEEKLY_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT userId AS user_id, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week
  FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
g AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
      FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, week_offset, users,
       users / max(CASE WHEN week_offset = 0 THEN users END) OVER (PARTITION BY cohort_week) AS share
FROM g"""


def listener_profile(users: DataFrame, log: DataFrame) -> DataFrame:
    """Per stored listener: stored level, plays, sessions, first and last play."""
    per = valid_plays(log).groupBy(F.col("userId").alias("user_id")).agg(
        _count().alias("plays"),
        F.count_distinct("sessionId").cast("long").alias("sessions"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
    )
    return users.select("user_id", "level").join(per, "user_id", "left").select(
        "user_id",
        "level",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        "first_play",
        "last_play",
    )


def subscription_events(log: DataFrame) -> DataFrame:
    """Per UTC day and page: upgrade, downgrade and cancellation events and their listeners."""
    rows = distinct_lines(log.where(F.col("ts").isNotNull() & F.col("page").isin(SUBSCRIPTION_PAGES)))
    return rows.groupBy(utc_date("ts").alias("event_date"), "page").agg(
        _count().alias("events"), F.count_distinct("userId").cast("long").alias("users")
    )


SUBSCRIPTION_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log
           WHERE ts IS NOT NULL AND page IN ('Submit Upgrade', 'Submit Downgrade', 'Cancellation Confirmation'))
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date, page, count(*) AS events, count(DISTINCT userId) AS users
FROM d GROUP BY 1, 2"""


LISTENER_PROFILE_SQL = on_star(
    """SELECT u.user_id, u.level, coalesce(p.plays, 0) AS plays, coalesce(p.sessions, 0) AS sessions,
       p.first_play, p.last_play
FROM users u LEFT JOIN (
  SELECT userId AS user_id, count(*) AS plays, count(DISTINCT sessionId) AS sessions,
         epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play
  FROM valid_plays GROUP BY 1) p USING (user_id)"""
)


SESSION_GAP_MS = 30 * 60 * 1000


def sessionize(plays: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Split each listener's plays wherever consecutive ts differ by ``gap_ms`` or more.

    ``plays`` has user_id and ts (epoch ms). Returns one row per session:
    user_id, session_start, session_end (last play + gap) and plays.

    Gaps are found inside each (listener, chunk) of ``chunk_ms`` by a window;
    whether a chunk's first play opens a session, and which session a chunk
    continues, is decided on the per-chunk summaries, which are few per
    listener. A listener with a large share of the plays is thus spread over
    many tasks.
    """
    rows = plays.select("user_id", "ts", F.floor(F.col("ts") / F.lit(chunk_ms)).alias("_chunk"))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("ts")
    prev = F.lag("ts").over(in_chunk)
    rows = rows.withColumn("_break", F.when(prev.isNotNull() & (F.col("ts") - prev >= gap_ms), F.col("ts")))
    rows = rows.withColumn(
        "_last_break", F.max("_break").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    edges = rows.groupBy("user_id", "_chunk").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_break").alias("_chunk_break")
    )
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    before = F.lag("_last").over(by_chunk)
    opens = before.isNull() | (F.col("_first") - before >= gap_ms)
    edges = edges.withColumn("_opens", opens).withColumn(
        "_latest", F.greatest(F.col("_chunk_break"), F.when(F.col("_opens"), F.col("_first")))
    )
    carried = F.max("_latest").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(
        "user_id", "_chunk", F.when(F.col("_opens"), F.col("_first")).otherwise(carried).alias("_incoming")
    )
    tagged = rows.join(edges, ["user_id", "_chunk"]).select(
        "user_id", "ts", F.coalesce("_last_break", "_incoming").alias("_start")
    )
    return tagged.groupBy("user_id", "_start").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).cast("long").alias("plays")
    ).select(
        "user_id",
        epoch_ms_to_timestamp("_start").alias("session_start"),
        epoch_ms_to_timestamp(F.col("_end") + F.lit(gap_ms)).alias("session_end"),
        "plays",
    )


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """play_date, the most plays sounding at one moment of that UTC date, and the earliest such moment.

    Starts and ends are summed up per moment. The running total is taken in two
    steps, over whole minutes and within each minute, so no task orders more
    than a minute's moments. A play that runs past midnight counts there too.
    """
    heard = valid_plays(log).where((F.col("length") > 0) & ~F.isnan("length"))
    heard = heard.groupBy("userId", "sessionId", "ts").agg(F.max("length").alias("length"))
    end = F.col("ts") + F.floor(F.col("length") * 1000).cast("long")
    spans = heard.select("ts", end.alias("end")).where("end > ts")
    midnights = F.sequence(F.floor(F.col("ts") / DAY_MS) + 1, F.floor((F.col("end") - 1) / DAY_MS) + 1)
    steps = F.concat(
        F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("change"))),
        F.array(F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))),
        F.transform(midnights, lambda day: F.struct((day * DAY_MS).alias("at"), F.lit(0).alias("change"))),
    )
    moments = spans.select(F.inline(steps)).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("minute", F.floor(F.col("at") / 60_000))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("_change"))
    minutes = minutes.select("minute", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("minute").orderBy("at")
    totals = moments.join(minutes, "minute").select("at", (F.col("before") + F.sum("change").over(within)).alias("plays"))
    first = F.min_by("at", F.struct(-F.col("plays"), F.col("at")))
    return (
        totals.where("plays > 0")
        .groupBy(utc_date("at").alias("play_date"))
        .agg(F.max("plays").alias("peak_plays"), epoch_ms_to_timestamp(first).alias("peak_at"))
    )


PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT ts, max(length) AS length FROM listen_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL
             AND length > 0 AND NOT isnan(length) GROUP BY userId, sessionId, ts),
s AS (SELECT ts AS a, ts + CAST(floor(length * 1000) AS BIGINT) AS b FROM p),
e AS (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s
      UNION ALL SELECT (a // 86400000 + 1) * 86400000, 0 FROM s),
g AS (SELECT t, sum(d) AS d FROM e GROUP BY t),
r AS (SELECT t, sum(d) OVER (ORDER BY t) AS n FROM g)
SELECT CAST(epoch_ms(t) AS DATE) AS play_date, CAST(max(n) AS BIGINT) AS peak_plays,
       epoch_ms(arg_min(t, (-n, t))) AS peak_at
FROM r WHERE n > 0 GROUP BY 1"""


REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_reactions(log: DataFrame) -> DataFrame:
    """Per song and artist as logged: plays, and the thumbs and playlist adds given while it was playing.

    The log records reactions without a song. Each belongs to the play that
    comes last before it in its session, by the session's own numbering.
    """
    session = ["userId", "sessionId"]
    known = F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
    events = log.where(known & F.col("page").isin("NextSong", *REACTIONS.values())).drop("source_file", "line_no").distinct()
    plays = events.where(F.col("page") == "NextSong")
    order = [-F.col("ts"), F.col("song").isNull(), F.col("song"), F.col("artist").isNull(), F.col("artist")]
    best = F.min(F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)])).alias("best")
    heard = plays.groupBy(*session, "itemInSession").agg(best).select(
        *session, "itemInSession", F.lit(None).cast("string").alias("page"),
        F.struct(F.col("best._2").alias("song"), F.col("best._4").alias("artist")).alias("play"),
    )
    reactions = events.where(F.col("page") != "NextSong").select(*session, "itemInSession", "page")
    both = heard.unionByName(reactions, allowMissingColumns=True)
    earlier = Window.partitionBy(*session).orderBy("itemInSession").rangeBetween(Window.unboundedPreceding, -1)
    given = both.withColumn("play", F.last("play", ignorenulls=True).over(earlier))
    given = given.where(F.col("page").isNotNull() & F.col("play").isNotNull()).select("play.song", "play.artist", "page")
    return plays.select("song", "artist", "page").unionByName(given).groupBy("song", "artist").agg(
        *[F.count_if(F.col("page") == page).cast("long").alias(name) for name, page in {"plays": "NextSong", **REACTIONS}.items()]
    )


SONG_REACTIONS_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM listen_log
           WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT row_number() OVER () AS id, * FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
m AS (SELECT r.id, r.page, p.song, p.artist,
             row_number() OVER (PARTITION BY r.id ORDER BY p.itemInSession DESC, p.ts DESC,
                                p.song NULLS LAST, p.artist NULLS LAST) AS n
      FROM r JOIN e p ON p.page = 'NextSong' AND p.userId = r.userId AND p.sessionId = r.sessionId
                     AND p.itemInSession < r.itemInSession),
a AS (SELECT song, artist, page FROM e WHERE page = 'NextSong' UNION ALL SELECT song, artist, page FROM m WHERE n = 1)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM a GROUP BY song, artist"""
