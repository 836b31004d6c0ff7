"""DuckDB SQL that states the star tables from the raw tables, for tests.

The text builds, as common table expressions over the views ``song_records``
and ``listen_log``, exactly what the batch load stores: ``songs``, ``artists``,
``valid_plays``, ``staged``, ``facts``, ``users`` and ``time``. Tests run it in
DuckDB and compare the Spark jobs with queries written on top of it. Fact ids
are left out: which fact gets which id is not fixed.
"""

SONGS_CTE = """
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file) AS rn
    FROM song_records
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND year IS NOT NULL)
  WHERE rn = 1)"""

ARTISTS_CTE = """
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file) AS rn
    FROM song_records WHERE artist_id IS NOT NULL)
  WHERE rn = 1)"""

VALID_PLAYS_CTE = """
valid_plays AS (
  SELECT * FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL)"""

STAGED_CTE = """
staged AS (
  SELECT epoch_ms(ts) AS ts, userId, level, CAST(sessionId AS VARCHAR) AS sessionId,
         location, userAgent, song, artist, length
  FROM valid_plays)"""

FACTS_CTE = """
facts AS (
  SELECT p.ts AS start_time, p.userId AS user_id, p.level, s.song_id, a.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM staged p
  JOIN songs s ON p.song = s.title AND p.length = s.duration
  JOIN artists a ON p.artist = a.name)"""

USERS_CTE = """
user_file AS (
  SELECT source_file, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, userId
      ORDER BY ts DESC, level ASC NULLS LAST, firstName ASC NULLS LAST,
               lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM valid_plays)
  WHERE rn = 1),
user_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file) AS rn FROM user_file)
  WHERE rn = 1),
user_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC) AS rn FROM user_file)
  WHERE rn = 1),
users AS (
  SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level
  FROM user_first f JOIN user_last l USING (user_id))"""

TIME_CTE = """
time AS (
  SELECT start_time,
         CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
         CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
  FROM (SELECT DISTINCT ts AS start_time FROM staged))"""

STAR_CTES = "WITH " + ",".join(
    [SONGS_CTE, ARTISTS_CTE, VALID_PLAYS_CTE, STAGED_CTE, FACTS_CTE, USERS_CTE, TIME_CTE]
)


def on_star(select: str) -> str:
    """A query over the star tables, prefixed by the definitions of the tables."""
    return STAR_CTES + "\n" + select
