"""Every job with reference SQL returns exactly what DuckDB returns on the same tables."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from playmart import jobs
from playmart.functions import timefuncs
from playmart.operators import catalogue, dimensions, facts, plays, quality
from playmart.plans import activity, analytics, diagnostics
from playmart.sources import raw_json
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "listeners_of_song": (jobs.listeners_of_song, analytics.LISTENERS_OF_SONG_SQL),
    "male_listeners_per_song": (jobs.male_listeners_per_song, analytics.MALE_LISTENERS_PER_SONG_SQL),
    "gender_by_artist": (jobs.gender_by_artist, analytics.GENDER_BY_ARTIST_SQL),
    "plays_by_hour": (jobs.plays_by_hour, analytics.PLAYS_BY_HOUR_SQL),
    "plays_by_weekday": (jobs.plays_by_weekday, analytics.PLAYS_BY_WEEKDAY_SQL),
    "top_songs_per_day": (jobs.top_songs_per_day, analytics.TOP_SONGS_PER_DAY_SQL),
    "top_artists_by_listeners": (jobs.top_artists_by_listeners, analytics.TOP_ARTISTS_BY_LISTENERS_SQL),
    "artist_payouts": (jobs.artist_payouts, analytics.ARTIST_PAYOUTS_SQL),
    "song_reactions": (jobs.song_reactions, activity.SONG_REACTIONS_SQL),
    "plays_by_location": (jobs.plays_by_location, analytics.PLAYS_BY_LOCATION_SQL),
    "song_play_counts": (jobs.song_play_counts, analytics.SONG_PLAY_COUNTS_SQL),
    "peak_concurrent_plays": (jobs.peak_concurrent_plays, activity.PEAK_CONCURRENT_PLAYS_SQL),
    "co_listened_song_pairs": (jobs.co_listened_song_pairs, analytics.CO_LISTENED_SONG_PAIRS_SQL),
    "daily_active_users": (jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    "level_history": (jobs.level_history, activity.LEVEL_HISTORY_SQL),
    "session_summary": (jobs.session_summary, activity.SESSION_SUMMARY_SQL),
    "weekly_retention": (jobs.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    "listener_profile": (jobs.listener_profile, activity.LISTENER_PROFILE_SQL),
    "subscription_events": (jobs.subscription_events, activity.SUBSCRIPTION_EVENTS_SQL),
    "unmatched_plays": (jobs.unmatched_plays, diagnostics.UNMATCHED_PLAYS_SQL),
    "match_fanout": (jobs.match_fanout, diagnostics.MATCH_FANOUT_SQL),
    "catalogue_conflicts": (jobs.catalogue_conflicts, diagnostics.CATALOGUE_CONFLICTS_SQL),
    "artist_name_collisions": (jobs.artist_name_collisions, diagnostics.ARTIST_NAME_COLLISIONS_SQL),
    "late_log_rows": (jobs.late_log_rows, diagnostics.LATE_LOG_ROWS_SQL),
    "repeated_log_rows": (jobs.repeated_log_rows, diagnostics.REPEATED_LOG_ROWS_SQL),
    "load_summary": (jobs.load_summary, diagnostics.LOAD_SUMMARY_SQL),
    "distinct_log_lines": (jobs.distinct_log_lines, diagnostics.DISTINCT_LOG_LINES_SQL),
    "scan_json_tree": (jobs.scan_json_tree, raw_json.SCAN_JSON_TREE_SQL),
    "filter_plays": (jobs.filter_plays, plays.FILTER_PLAYS_SQL),
    "project_songs": (jobs.project_songs, plays.PROJECT_SONGS_SQL),
    "project_artists": (jobs.project_artists, plays.PROJECT_ARTISTS_SQL),
    "project_users": (jobs.project_users, plays.PROJECT_USERS_SQL),
    "project_plays": (jobs.project_plays, plays.PROJECT_PLAYS_SQL),
    "epoch_ms_to_timestamp": (jobs.epoch_ms_to_timestamp, timefuncs.EPOCH_MS_TO_TIMESTAMP_SQL),
    "calendar_parts": (jobs.calendar_parts, timefuncs.CALENDAR_PARTS_SQL),
    "dedup_time": (jobs.dedup_time, dimensions.DEDUP_TIME_SQL),
    "insert_time": (jobs.insert_time, dimensions.INSERT_TIME_SQL),
    "dedup_users": (jobs.dedup_users, dimensions.DEDUP_USERS_SQL),
    "upsert_users": (jobs.upsert_users, dimensions.UPSERT_USERS_SQL),
    "load_song_catalogue": (jobs.load_song_catalogue, catalogue.LOAD_SONG_CATALOGUE_SQL),
    "insert_songs": (jobs.insert_songs, catalogue.INSERT_SONGS_SQL),
    "insert_artists": (jobs.insert_artists, catalogue.INSERT_ARTISTS_SQL),
    "join_songs": (jobs.join_songs, facts.JOIN_SONGS_SQL),
    "join_artists": (jobs.join_artists, facts.JOIN_ARTISTS_SQL),
    "resolve_songplays": (jobs.resolve_songplays, facts.RESOLVE_SONGPLAYS_SQL),
    "lookup_song": (jobs.lookup_song, facts.LOOKUP_SONG_SQL),
    "count_invalid_years": (jobs.count_invalid_years, quality.COUNT_INVALID_YEARS_SQL),
    "count_unnamed_artists": (jobs.count_unnamed_artists, quality.COUNT_UNNAMED_ARTISTS_SQL),
    "count_incomplete_songplays": (jobs.count_incomplete_songplays, quality.COUNT_INCOMPLETE_SONGPLAYS_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "run_etl": (jobs.run_etl, quality.QUALITY_REPORT_SQL),
    "check_constraints": (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "rejected_plays": (jobs.rejected_plays, plays.REJECTED_PLAYS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    sf_dir = data_dir(dataset)
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("size", [1, 5, 40])
def test_song_pairs_in_any_blocks(spark, size):
    sf_dir = data_dir("sf0.01")
    facts = jobs.resolve_songplays(spark, sf_dir)
    got = analytics.co_listened_song_pairs(facts, block_songs=size)
    assert_same_rows(got, analytics.CO_LISTENED_SONG_PAIRS_SQL, sf_dir)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_song_pairs_of_a_large_session(spark, least):
    """Made-up sessions: one of 1,500 songs, which all pair up, and two that repeat a few of them."""
    held = {(1, 1): range(1500), (1, 2): range(0, 1500, 300), (2, 1): range(0, 1500, 500)}
    rows = [(str(u), s, f"s{song:04}") for (u, s), songs in held.items() for song in songs]
    facts = spark.createDataFrame(rows, "user_id string, session_id long, song_id string")
    got = {(r[0], r[1]): r[2] for r in analytics.co_listened_song_pairs(facts, least, block_songs=100).collect()}
    wanted = Counter(pair for songs in held.values() for pair in combinations([f"s{x:04}" for x in songs], 2))
    assert got == {pair: n for pair, n in wanted.items() if n >= least}
