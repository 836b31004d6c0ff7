"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds Parquet tables named ``<table>.parquet`` (``listen_log``,
``song_records``, ``log_inbox``, ``song_inbox``, ``user_snapshot``). Jobs that
answer questions "over the star tables" load the warehouse once per input
folder with ``run_etl`` and then read the stored tables, as a reporting job
would. Scratch output (warehouses, exports, written tables) goes to fresh
folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.timefuncs import calendar_parts as _calendar_parts
from playmart.functions.timefuncs import epoch_ms_to_timestamp as _epoch_ms_to_timestamp
from playmart.operators import catalogue, dimensions, facts, plays, quality
from playmart.operators.components import artist_credit_components as _components
from playmart.plans import activity, analytics, diagnostics, etl, models, sketches
from playmart.plans.warehouse import Warehouse
from playmart.session import apply_settings, checkpoint_dir
from playmart.sources import jdbc, raw_json, tsv

# ----------------------------------------------------------------------------- inputs


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of the folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def listen_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The parsed listening log: one row per log line."""
    return read_table(spark, sf_dir, "listen_log")


def song_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The parsed song files: one row per file."""
    return read_table(spark, sf_dir, "song_records")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder path for one job's output, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def _namespace(prefix: str, sf_dir: str) -> str:
    return f"{prefix}_{zlib.crc32(sf_dir.encode()):08x}"


_LOADED: dict[tuple[str, str], tuple[list, Warehouse]] = {}


def _fingerprint(spark: SparkSession, sf_dir: str) -> list[tuple[int, int]]:
    """Size and time of change of the tables that a full load reads."""
    found = []
    for name in ["song_records", "listen_log"]:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{sf_dir.rstrip('/')}/{name}.parquet")
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found.append((system.getContentSummary(path).getLength(), system.getFileStatus(path).getModificationTime()))
    return found


def loaded_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The star warehouse loaded by ``run_etl`` from ``sf_dir``, built once per session and state of its files."""
    apply_settings(spark)
    key, state = (spark.sparkContext.applicationId, sf_dir), _fingerprint(spark, sf_dir)
    before, wh = _LOADED.get(key, (None, None))
    if before != state or not wh.has_table("songplays"):
        wh = Warehouse(spark, scratch(spark, "warehouse"), f"{_namespace('star', sf_dir)}_{uuid.uuid4().hex[:4]}")
        etl.run_etl(wh, song_records(spark, sf_dir), listen_log(spark, sf_dir))
        _LOADED[key] = state, wh
    return wh


def _star(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return etl.star(loaded_warehouse(spark, sf_dir))


def _fresh_warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    apply_settings(spark)
    return Warehouse(spark, scratch(spark, prefix), f"{prefix}_{uuid.uuid4().hex[:8]}")


# ----------------------------------------------------------------------- full loads


def run_etl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full batch load into a new warehouse; returns the three quality counts."""
    wh = _fresh_warehouse(spark, "etl")
    return etl.run_etl(wh, song_records(spark, sf_dir), listen_log(spark, sf_dir))


def load_song_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load song records into empty songs and artists tables; returns songs."""
    wh = _fresh_warehouse(spark, "catalogue")
    wh.reset()
    return etl.load_song_catalogue(wh, song_records(spark, sf_dir))


def load_listen_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the catalogue, then the log into time, users and songplays; returns songplays."""
    wh = _fresh_warehouse(spark, "logs")
    wh.reset()
    etl.load_song_catalogue(wh, song_records(spark, sf_dir))
    return etl.load_listen_logs(wh, listen_log(spark, sf_dir))


def reset_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a warehouse, then reset it: every table is left empty."""
    wh = _fresh_warehouse(spark, "reset")
    etl.run_etl(wh, song_records(spark, sf_dir), listen_log(spark, sf_dir))
    return wh.reset()


def create_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the star tables in a new namespace and load them; returns their columns."""
    wh = _fresh_warehouse(spark, "create")
    columns = wh.create_tables()
    etl.load_song_catalogue(wh, song_records(spark, sf_dir))
    etl.load_listen_logs(wh, listen_log(spark, sf_dir))
    return columns


def open_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open the stored star warehouse by its location alone; returns what its tables hold."""
    stored = loaded_warehouse(spark, sf_dir)
    return Warehouse(spark, stored.location.rsplit("/", 1)[0], stored.database).open().contents()


def reload_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load November's log files again, each line once, in place of their earlier facts; returns songplays."""
    wh = _fresh_warehouse(spark, "reload")
    log = listen_log(spark, sf_dir)
    etl.run_etl(wh, song_records(spark, sf_dir), log)
    again = log.where(F.col("source_file").startswith("log_data/2026/11/"))
    return etl.reload_log_files(wh, diagnostics.distinct_log_lines(again), again)


def recover_unmatched_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add facts for plays that only case, accents, spaces or a second of length kept from matching."""
    wh = _fresh_warehouse(spark, "recover")
    log = listen_log(spark, sf_dir)
    etl.run_etl(wh, song_records(spark, sf_dir), log)
    return etl.recover_unmatched_plays(wh, log)


LATE_FILES = "song_data/H/"


def backfill_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log before the song files below ``LATE_FILES``, then those; returns the facts they add."""
    wh = _fresh_warehouse(spark, "backfill")
    records, log = song_records(spark, sf_dir), listen_log(spark, sf_dir)
    late = F.col("source_file").startswith(LATE_FILES)
    etl.run_etl(wh, records.where(~late), log)
    return etl.backfill_songplays(wh, log, records.where(late))


def drop_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load some star tables next to an unrelated one, then drop the star tables."""
    wh = _fresh_warehouse(spark, "drop")
    wh.reset()
    etl.load_song_catalogue(wh, song_records(spark, sf_dir))
    wh.drop_tables(["time"])
    keep = wh.qualified("load_audit")
    diagnostics.load_summary(listen_log(spark, sf_dir)).write.saveAsTable(keep)
    out = wh.drop_tables()
    if not spark.catalog.tableExists(f"{wh.database}.load_audit"):
        raise RuntimeError("dropping the star tables removed another table")
    return out


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three quality counts on the loaded star tables."""
    t = _star(spark, sf_dir)
    return quality.quality_report(t["songs"], t["artists"], t["songplays"])


def export_tables_jdbc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the five tables to an embedded Derby database owned by this process."""
    name = f"playmart_{uuid.uuid4().hex[:8]}"
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"user": "playmart", "password": "playmart", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = {f'"{k.upper()}"': v for k, v in _star(spark, sf_dir).items()}
    out = jdbc.export_tables(tables, url, props)
    return out.select(F.lower(F.regexp_replace("table_name", '"', "")).alias("table_name"), "rows_written")


# --------------------------------------------------------------- scalar functions


def epoch_ms_to_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct event time of the log as a zoneless UTC timestamp."""
    ts = listen_log(spark, sf_dir).where(F.col("ts").isNotNull()).select("ts").distinct()
    return ts.select("ts", _epoch_ms_to_timestamp("ts").alias("start_time"))


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The time-table row (hour, day, ISO week, month, year, weekday) of each distinct event time."""
    ts = listen_log(spark, sf_dir).where(F.col("ts").isNotNull()).select("ts").distinct()
    starts = ts.select(_epoch_ms_to_timestamp("ts").alias("start_time"))
    return starts.select("start_time", *_calendar_parts("start_time"))


# ------------------------------------------------------------------- projections


def filter_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song plays of the log, all columns, repeats kept."""
    return plays.filter_plays(listen_log(spark, sf_dir))


def project_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song records projected onto the songs columns."""
    return plays.project_songs(song_records(spark, sf_dir))


def project_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song records projected onto the artists columns."""
    return plays.project_artists(song_records(spark, sf_dir))


def project_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays projected onto the users columns."""
    return plays.project_users(listen_log(spark, sf_dir))


def project_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays projected onto the staged fact attributes and match keys."""
    return plays.project_plays(listen_log(spark, sf_dir))


# ------------------------------------------------------------------------- joins


def _catalogue(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    records = song_records(spark, sf_dir)
    return catalogue.build_songs(records), catalogue.build_artists(records)


def join_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loadable plays with the song ids of equal title and duration; unmatched plays kept."""
    songs, _ = _catalogue(spark, sf_dir)
    return facts.join_songs(plays.staged_plays(listen_log(spark, sf_dir)), songs)


def join_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loadable plays with the artist ids of equal name; unmatched plays kept."""
    _, artists = _catalogue(spark, sf_dir)
    return facts.join_artists(plays.staged_plays(listen_log(spark, sf_dir)), artists)


def resolve_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows of loadable plays matching both a song and an artist."""
    songs, artists = _catalogue(spark, sf_dir)
    return facts.resolve_songplays(plays.staged_plays(listen_log(spark, sf_dir)), songs, artists)


def lookup_song(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song and artist ids of each heard (title, artist, length) whose song belongs to that artist."""
    songs, artists = _catalogue(spark, sf_dir)
    probes = plays.filter_plays(listen_log(spark, sf_dir)).select(*facts.MATCH_KEYS).distinct()
    return facts.lookup_song(probes, songs, artists)


def join_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored fact widened with its song and its listener's stored attributes."""
    t = _star(spark, sf_dir)
    return analytics.join_star(t["songplays"], t["songs"], t["users"])


# ----------------------------------------------------------------- merges, dedup


def dedup_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One time row per distinct start time of loadable plays."""
    return dimensions.dedup_time(listen_log(spark, sf_dir))


def dedup_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One user row per log file and user, from the user's latest play there."""
    return dimensions.dedup_users(listen_log(spark, sf_dir))


SONG_SPLIT = "song_data/M"
LOG_SPLIT = "log_data/2026/11/2026-11-15"


def insert_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs of files below ``SONG_SPLIT`` stored first, the rest merged in."""
    records = song_records(spark, sf_dir)
    target = catalogue.build_songs(records.where(F.col("source_file") < SONG_SPLIT))
    return catalogue.insert_songs(target, records.where(F.col("source_file") >= SONG_SPLIT))


def insert_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists of files below SONG_SPLIT stored first, the rest merged in."""
    records = song_records(spark, sf_dir)
    target = catalogue.build_artists(records.where(F.col("source_file") < SONG_SPLIT))
    return catalogue.insert_artists(target, records.where(F.col("source_file") >= SONG_SPLIT))


def insert_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time rows of files below LOG_SPLIT stored first, the rest merged in."""
    log = listen_log(spark, sf_dir)
    target = dimensions.dedup_time(log.where(F.col("source_file") < LOG_SPLIT))
    return dimensions.insert_time(target, log.where(F.col("source_file") >= LOG_SPLIT))


def upsert_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the log's users into the stored user snapshot; writes and returns the users table."""
    wh = _fresh_warehouse(spark, "users")
    wh.reset()
    for source in ["user_snapshot", "listen_log"]:
        rows = read_table(spark, sf_dir, source)
        with wh.change() as change:
            etl.merge_users(wh, change, dimensions.log_users(rows) if source == "listen_log" else rows)
    return wh.table("users")


def append_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts of files below ``LOG_SPLIT`` stored as one load, the rest appended as the next."""
    wh = _fresh_warehouse(spark, "append")
    wh.reset()
    log = listen_log(spark, sf_dir)
    etl.load_song_catalogue(wh, song_records(spark, sf_dir))
    etl.load_listen_logs(wh, log.where(F.col("source_file") < LOG_SPLIT), load_id=1)
    etl.load_listen_logs(wh, log.where(F.col("source_file") >= LOG_SPLIT), load_id=2)
    return wh.table("songplays")


# ------------------------------------------------------------------------ quality


def count_invalid_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs with a missing year or one before 1900."""
    return quality.count_invalid_years(catalogue.build_songs(song_records(spark, sf_dir)))


def count_unnamed_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artists without a name."""
    return quality.count_unnamed_artists(catalogue.build_artists(song_records(spark, sf_dir)))


def count_incomplete_songplays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored facts lacking an artist id or a fact id."""
    return quality.count_incomplete_songplays(_star(spark, sf_dir)["songplays"])


def check_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constraint checks on the rows each star table would receive from these inputs."""
    records = song_records(spark, sf_dir)
    log = listen_log(spark, sf_dir)
    songs, artists = catalogue.build_songs(records), catalogue.build_artists(records)
    all_plays = plays.project_plays(log)
    fact_rows = facts.resolve_songplays(all_plays, songs, artists)
    time_rows = all_plays.select(F.col("ts").alias("start_time"))
    users = dimensions.fold_user_files(dimensions.dedup_users(log), ["source_file"])
    parts = [
        quality.not_null_checks("songs", plays.project_songs(records)),
        quality.not_null_checks("artists", plays.project_artists(records)),
        quality.not_null_checks("users", plays.project_users(log)),
        quality.not_null_checks("time", time_rows, ["start_time"]),
        quality.not_null_checks("songplays", fact_rows),
        quality.unique_check("songs", songs),
        quality.unique_check("artists", artists),
        quality.unique_check("users", users),
        quality.unique_check("time", dimensions.dedup_time(log)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- business queries


def listeners_of_song(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of the listeners of each play of the hit song's title."""
    t = _star(spark, sf_dir)
    return analytics.listeners_of_song(t["songplays"], t["songs"], t["users"])


def male_listeners_per_song(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays and male listeners per title in the two weeks before 2026-12-25."""
    t = _star(spark, sf_dir)
    return analytics.male_listeners_per_song(t["songplays"], t["songs"], t["users"], dt.datetime(2026, 12, 25), 14)


def gender_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each artist's audience split by stored listener gender."""
    t = _star(spark, sf_dir)
    return analytics.gender_by_artist(t["songplays"], t["users"], t["artists"])


def plays_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per UTC date and hour, with the hour's share of its date."""
    return analytics.plays_by_hour(_star(spark, sf_dir)["songplays"])


def plays_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per weekday and hour over the whole period."""
    return analytics.plays_by_weekday(_star(spark, sf_dir)["songplays"])


def top_songs_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most played songs of each day."""
    t = _star(spark, sf_dir)
    return analytics.top_songs_per_day(t["songplays"], t["songs"])


def top_artists_by_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty artists with the most distinct listeners."""
    t = _star(spark, sf_dir)
    return analytics.top_artists_by_listeners(t["songplays"], t["artists"])


def plays_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays and listeners per listener location."""
    return analytics.plays_by_location(_star(spark, sf_dir)["songplays"])


def song_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays and listeners of every catalogue song, 0 for songs never played."""
    t = _star(spark, sf_dir)
    return analytics.song_play_counts(t["songs"], t["songplays"])


def co_listened_song_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song pairs heard together in at least two sessions."""
    return analytics.co_listened_song_pairs(_star(spark, sf_dir)["songplays"])


def artist_payouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly payout per artist, each paying listener's fee divided by what that listener played."""
    t = _star(spark, sf_dir)
    return analytics.artist_payouts(t["songplays"], t["songs"], t["artists"])


def song_reactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Thumbs and playlist adds of each song, credited to the song playing at that moment."""
    return activity.song_reactions(listen_log(spark, sf_dir))


def daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily logged-in and paying listeners and plays, from the raw log."""
    return activity.daily_active_users(listen_log(spark, sf_dir))


def level_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listener's free/paid level as validity intervals."""
    return activity.level_history(listen_log(spark, sf_dir))


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One summary row per listening session."""
    return activity.session_summary(listen_log(spark, sf_dir))


def weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly retention by cohort of first listening week."""
    return activity.weekly_retention(listen_log(spark, sf_dir))


def listener_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored listener: level, plays, sessions and first and last play."""
    return activity.listener_profile(_star(spark, sf_dir)["users"], listen_log(spark, sf_dir))


def subscription_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily upgrades, downgrades and cancellations."""
    return activity.subscription_events(listen_log(spark, sf_dir))


# ------------------------------------------------------------------- diagnostics


def unmatched_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loadable plays that produce no fact, with the reason."""
    songs, artists = _catalogue(spark, sf_dir)
    return diagnostics.unmatched_plays(listen_log(spark, sf_dir), songs, artists)


def match_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Play keys matching several songs or artists, and the facts they multiply into."""
    songs, artists = _catalogue(spark, sf_dir)
    return diagnostics.match_fanout(listen_log(spark, sf_dir), songs, artists)


def catalogue_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Song ids whose files disagree, and the winning file."""
    return diagnostics.catalogue_conflicts(song_records(spark, sf_dir))


def artist_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artist names shared by several artist ids."""
    return diagnostics.artist_name_collisions(song_records(spark, sf_dir))


def late_log_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log rows filed under a later day than their event date."""
    return diagnostics.late_log_rows(listen_log(spark, sf_dir))


def repeated_log_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events recorded more than once, with their first occurrence."""
    return diagnostics.repeated_log_rows(listen_log(spark, sf_dir))


def distinct_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned log, written as a table and read back."""
    rows = diagnostics.distinct_log_lines(listen_log(spark, sf_dir))
    return diagnostics.write_table(rows, scratch(spark, "distinct_log_lines"))


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load audit table, written and read back."""
    rows = diagnostics.load_summary(listen_log(spark, sf_dir))
    return diagnostics.write_table(rows, scratch(spark, "load_summary"))


# ----------------------------------------------------------------------- sources


def scan_log_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw log lines parsed into typed events; bad lines are kept beside them, below ``quarantined=true``."""
    events, _ = raw_json.scan_log_jsonl(read_table(spark, sf_dir, "log_inbox"), store=scratch(spark, "log_scan"))
    return events


def scan_song_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw song files parsed into typed song records; bad files are kept beside them, below ``quarantined=true``."""
    records, _ = raw_json.scan_song_json(read_table(spark, sf_dir, "song_inbox"), store=scratch(spark, "song_scan"))
    return records


def quarantined_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw log lines that do not parse as one log event, with the reason."""
    _, bad = raw_json.scan_log_jsonl(read_table(spark, sf_dir, "log_inbox"))
    return bad


def quarantined_song_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw song files that do not parse as one song record, with the reason."""
    _, bad = raw_json.scan_song_json(read_table(spark, sf_dir, "song_inbox"), carry=["arrived_at"])
    return bad


def peak_concurrent_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's greatest number of plays sounding at once, and when."""
    return activity.peak_concurrent_plays(listen_log(spark, sf_dir))


def rejected_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays the load refuses for a missing ts, userId or sessionId, with the reason."""
    return plays.rejected_plays(listen_log(spark, sf_dir))


def scan_json_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inventory of arrived JSON files: kind, arrival time, line count."""
    return raw_json.scan_json_tree(read_table(spark, sf_dir, "song_inbox"), read_table(spark, sf_dir, "log_inbox"))


def tsv_staging_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged plays written as headerless TSV and read back by position."""
    staged = plays.project_plays(listen_log(spark, sf_dir))
    return tsv.tsv_roundtrip(staged, scratch(spark, "staged_plays_tsv"))


# ------------------------------------------------------------------ approximate


def approx_daily_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++)."""
    return sketches.approx_daily_listeners(listen_log(spark, sf_dir))


def approx_song_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct listeners per played song (HyperLogLog++)."""
    return sketches.approx_song_listeners(_star(spark, sf_dir)["songplays"])


def approx_session_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of plays per session and session length."""
    return sketches.approx_session_quantiles(listen_log(spark, sf_dir))


def approx_top_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Songs holding at least 1% of all facts."""
    return sketches.approx_top_songs(_star(spark, sf_dir)["songplays"])


# ------------------------------------------------------------------------- graph


def artist_credit_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Artist ids linked through shared names or song ids, grouped into components."""
    return _components(song_records(spark, sf_dir))


# ---------------------------------------------------------------------- learned


def churn_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listener paying at the log's end: the learned risk that they leave within four weeks."""
    return models.churn_risk(listen_log(spark, sf_dir))
