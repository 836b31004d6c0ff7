"""Batch loads into the star warehouse.

The catalogue load fills ``songs`` and ``artists``; the log load fills
``time``, ``users`` and ``songplays``; ``run_etl`` rebuilds all five from
empty tables and reports the three quality counts. Each load checks what it
writes and is safe to repeat: dimension merges
insert only unseen keys, and facts replace those of the same load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefuncs import epoch_ms_to_timestamp
from playmart.operators import catalogue, dimensions, facts, plays, quality
from playmart.operators.recovery import recover_plays
from playmart.plans.diagnostics import unmatched_plays
from playmart.plans.warehouse import Change, Warehouse
from playmart.schemas import FACT_COLUMNS, SONGPLAYS
from playmart.session import stage, staging_path
from playmart.sources import json_files, raw_json

#: What a load reads of each play.
PLAY_COLUMNS = [
    "source_file", "page", "ts", "userId", "firstName", "lastName", "gender", "level", "sessionId", "location",
    "userAgent", "song", "artist", "length",
]
#: The users are stored in so many buckets by hash, for good.
USER_BUCKETS = 32


def load_song_catalogue(
    wh: Warehouse,
    records: DataFrame,
    load_id: int | str = 0,
    file_order: list[str] | None = None,
    quarantined: DataFrame | None = None,
) -> DataFrame:
    """Insert the first row of each unseen song_id and artist_id; stored rows win.

    Within the batch, files are taken in ``file_order`` (default: by path).
    Records missing song_id, artist_id or year go to ``rejected_songs``; they
    still give their artist when artist_id is set. ``quarantined`` holds files
    that did not parse, to keep in the same step. Returns the songs table.
    """
    wh.prepare()
    ordered = records.withColumn("_taken", F.struct(*[F.col(c) for c in (file_order or ["source_file"])]))
    songs, artists = wh.table("songs"), wh.table("artists")
    new_songs = catalogue.insert_if_absent(songs, catalogue.build_songs(ordered, "_taken"), "song_id")
    new_artists = catalogue.insert_if_absent(artists, catalogue.build_artists(ordered, "_taken"), "artist_id")
    with wh.change() as change:
        change.write("rejected_songs", catalogue.rejected_songs(records), str(load_id))
        if quarantined is not None:
            change.write("quarantined_song_files", quarantined, str(load_id))
        change.write("songs", new_songs, stored=songs)
        change.write("artists", new_artists, stored=artists)
    return wh.table("songs")


def _write_time(wh: Warehouse, change: Change, valid: DataFrame) -> None:
    """Insert the unseen start times of plays.

    Only stored times inside the batch's span can collide with it; the bounds
    reach the Parquet scan, whose files are sorted by time.
    """
    starts = change.stage(valid.select("ts").distinct())
    low, high = starts.agg(F.min("ts"), F.max("ts")).first()
    if low is None:
        return
    start = F.col("start_time")
    span = (start >= epoch_ms_to_timestamp(F.lit(low))) & (start <= epoch_ms_to_timestamp(F.lit(high)))
    stored = wh.table("time").where(span)
    fresh = starts.select(epoch_ms_to_timestamp("ts").alias("start_time"))
    fresh = fresh.join(stored.select("start_time"), "start_time", "left_anti")
    change.write("time", dimensions.time_rows(fresh), stored=stored)


def merge_users(wh: Warehouse, change: Change, batch: DataFrame) -> None:
    """Upsert one row per user into the stored users, rewriting only the hash buckets they fall into."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("string").alias("slice")
    batch = change.stage(batch)
    touched = [row.slice for row in batch.select(bucket).distinct().collect()]
    if touched:
        merged = dimensions.upsert_users(wh.table("users", touched), batch)
        change.write_slices("users", merged.select("*", bucket), touched)


def _write_plays(
    wh: Warehouse, change: Change, log: DataFrame, part: str, after: int, file_order: list[str] | None, buckets: int | None
) -> None:
    """Write a batch's rejects, start times, users and facts; fact ids follow ``after``."""
    change.write("rejected_plays", plays.rejected_plays(log), part)
    used = [name for name in PLAY_COLUMNS if name not in (file_order or [])]
    valid = change.stage(plays.valid_plays(log).select(*used, *(file_order or [])))
    _write_time(wh, change, valid)
    merge_users(wh, change, dimensions.log_users(valid, file_order))
    staged = plays.staged_plays(valid, keep=["source_file"])
    resolved = facts.resolve_songplays(staged, wh.table("songs"), wh.table("artists"), keep=["source_file"])
    # The file stays with its facts, so that a corrected file can replace them.
    numbered = facts.number_rows(change.stage(resolved), [*FACT_COLUMNS, "source_file"], "songplay_id", after, buckets)
    change.write("songplays", numbered.select(*SONGPLAYS.fieldNames(), "source_file"), part, after=after)


def load_listen_logs(
    wh: Warehouse,
    log: DataFrame,
    load_id: int | str | None = None,
    file_order: list[str] | None = None,
    fact_buckets: int | None = None,
    quarantined: DataFrame | None = None,
) -> DataFrame:
    """Load log rows into time, users and songplays; returns the songplays table.

    Songs and artists must be loaded first. ``file_order`` orders the files of
    this batch for the users merge (default: by path). Running the same load id
    again replaces that load's facts, whose ids then follow those of all other
    loads. ``quarantined`` holds lines that did not parse, to keep in the same step.
    """
    wh.prepare()
    part = uuid.uuid4().hex if load_id is None else str(load_id)
    with wh.change() as change:
        if quarantined is not None:
            change.write("quarantined_log_lines", quarantined, part)
        _write_plays(wh, change, log, part, wh.last_fact_id(part), file_order, fact_buckets)
    return wh.table("songplays")


def load_json_files(wh: Warehouse, root: str) -> DataFrame:
    """Load the song and log files of a folder tree; returns songplays.

    Song files lie at any depth below ``root/song_data`` and log files below
    ``root/log_data``. Songs and artists merge first, so the logs' plays are
    matched against all of them. What does not parse is kept aside with its reason.
    """
    wh.prepare()
    load_id = uuid.uuid4().hex
    records, bad_files = raw_json.scan_song_json(
        json_files.read_song_files(wh.spark, root), store=staging_path(wh.spark, "song-records")
    )
    load_song_catalogue(wh, records, load_id, quarantined=bad_files)
    events, bad_lines = raw_json.scan_log_jsonl(
        json_files.read_log_files(wh.spark, root), store=staging_path(wh.spark, "log-events")
    )
    return load_listen_logs(wh, events, load_id, quarantined=bad_lines)


def reload_log_files(wh: Warehouse, corrected: DataFrame, files: DataFrame) -> DataFrame:
    """Replace the facts of log files by those of their corrected rows; returns songplays.

    ``files`` lists the corrected files (source_file), also those without any
    row left. Facts of other files keep every value and their ids; the new facts
    get ids above all stored ones. Time and users merge the corrected plays.
    """
    wh.prepare()
    files = files.select("source_file").distinct()
    stored, last = wh.facts_by_slice(), wh.last_fact_id()
    touched = [row.slice for row in stored.join(files, "source_file", "left_semi").select("slice").distinct().collect()]
    with wh.change() as change:
        if touched:
            kept = stored.where(F.col("slice").isin(touched)).join(files, "source_file", "left_anti")
            change.write_slices("songplays", kept.select(*stored.columns), touched)
        _write_plays(wh, change, corrected, uuid.uuid4().hex, last, None, None)
    return wh.table("songplays")


def backfill_songplays(wh: Warehouse, log: DataFrame, late_records: DataFrame) -> DataFrame:
    """Merge song files that came after the logs, and add the facts that only they allow; returns those.

    A new fact has a new song or a new artist, so only these are matched again.
    Doing so once more finds nothing new and adds nothing.
    """
    wh.prepare()
    songs, artists = wh.table("songs"), wh.table("artists")
    part, keep = uuid.uuid4().hex, ["source_file"]
    with wh.change() as change:
        new_songs = change.stage(catalogue.insert_if_absent(songs, catalogue.build_songs(late_records), "song_id"))
        new_artists = change.stage(
            catalogue.insert_if_absent(artists, catalogue.build_artists(late_records), "artist_id")
        )
        change.write("rejected_songs", catalogue.rejected_songs(late_records), part)
        change.write("songs", new_songs, stored=songs)
        change.write("artists", new_artists, stored=artists)
        staged = change.stage(plays.staged_plays(log, keep))
        found = facts.resolve_songplays(staged, new_songs, artists.unionByName(new_artists), keep)
        found = found.unionByName(facts.resolve_songplays(staged, songs, new_artists, keep))
        after = wh.last_fact_id()
        numbered = facts.number_rows(change.stage(found), [*FACT_COLUMNS, *keep], "songplay_id", after)
        change.write("songplays", numbered.select(*SONGPLAYS.fieldNames(), *keep), part, after=after)
    return wh.table("songplays", [part])


def recover_unmatched_plays(wh: Warehouse, log: DataFrame, max_seconds: float = 1.0) -> DataFrame:
    """Add a fact for each play of the log that only its writing kept from matching; returns those plays.

    Doing so again replaces the facts added before.
    """
    wh.prepare()
    songs, artists = wh.table("songs"), wh.table("artists")
    found = stage(recover_plays(unmatched_plays(log, songs, artists), songs, artists, max_seconds), "recovered")
    # Plays with the same song, artist and length are recovered alike, so these few find the facts in one pass of the log.
    # Stored, as Spark then knows before the join whether they are few.
    matches = stage(found.select(*facts.MATCH_KEYS, "song_id", "artist_id").distinct(), "recovered-matches")
    rows = plays.staged_plays(log, ["source_file"]).join(matches, facts.MATCH_KEYS).withColumnsRenamed(
        {"ts": "start_time", "userId": "user_id", "sessionId": "session_id", "userAgent": "user_agent"}
    )
    after = wh.last_fact_id("recovered")
    columns = [*FACT_COLUMNS, "source_file"]
    numbered = facts.number_rows(stage(rows.select(*columns), "recovered-facts"), columns, "songplay_id", after)
    with wh.change() as change:
        change.write("songplays", numbered.select(*SONGPLAYS.fieldNames(), "source_file"), "recovered", after=after)
    return found


def run_etl(wh: Warehouse, records: DataFrame, log: DataFrame) -> DataFrame:
    """The whole job: reset the warehouse, load songs, then logs, then report quality.

    A rerun rebuilds every table from its inputs, so it never duplicates.
    """
    wh.reset()
    load_song_catalogue(wh, records, load_id=0)
    load_listen_logs(wh, log, load_id=1)
    return quality.quality_report(wh.table("songs"), wh.table("artists"), wh.table("songplays"))


def star(wh: Warehouse) -> dict[str, DataFrame]:
    """The five stored tables by name."""
    return {name: wh.table(name) for name in ["songplays", "users", "songs", "artists", "time"]}
