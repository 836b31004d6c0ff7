"""A small hand-worked load: every expected value below was computed by hand.

The song files and events are made up for the test. They cover a conflicting
song file, an artist name shared by two artists, a play that matches two songs
and two artists, an unmatched play, an invalid year and the year boundary.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.functions.timefuncs import calendar_parts, epoch_ms_to_timestamp
from playmart.operators import catalogue, facts, plays
from playmart.plans import analytics, etl
from playmart.plans.warehouse import Warehouse

SONG_SCHEMA = (
    "source_file string, track_id string, num_songs int, song_id string, title string, year int, "
    "duration double, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double"
)
LOG_SCHEMA = (
    "source_file string, line_no int, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length double, level string, location string, method string, "
    "page string, registration bigint, sessionId bigint, song string, status int, ts bigint, "
    "userAgent string, userId string"
)

SONGS = [
    ("A/A/A/t1.json", "t1", 1, "S1", "Alpha", 2001, 200.5, "AR1", "Nova", "Oslo", None, None),
    ("A/A/B/t2.json", "t2", 1, "S2", "Beta", 0, 180.25, "AR1", "Nova II", "Bergen", 60.4, None),
    ("A/A/C/t3.json", "t3", 1, "S3", "Alpha", 1900, 200.5, "AR2", "Echo", "", None, None),
    ("A/B/A/t4.json", "t4", 1, "S4", "Gamma", 1899, 99.12345, "AR3", "Echo", "Malmö", 55.6, None),
    ("A/B/B/t5.json", "t5", 1, "S5", "Delta", 2010, 150.0, "AR4", None, None, None, None),
    ("A/B/C/t6.json", "t6", 1, "S1", "Alpha (live)", 2005, 210.0, "AR5", "Solo", None, None, None),
]


def _event(f, n, page, ts, uid, first, last, gender, level, session, song, artist, length):
    return (f, n, artist, "Logged In", first, gender, 0, last, length, level, None, "PUT", page, None,
            session, song, 200, ts, None, uid)


D1, D2 = "2018/11/01.json", "2018/12/31.json"
EVENTS = [
    _event(D1, 1, "NextSong", 1541105830796, "1", "Ann", "Lee", "F", "free", 10, "Beta", "Nova", 180.25),
    _event(D1, 2, "NextSong", 1541105830796, "2", "Bo", "Kim", "M", "paid", 11, "Alpha", "Echo", 200.5),
    _event(D1, 3, "Home", 1541105850000, "", None, None, None, "free", 12, None, None, None),
    _event(D1, 4, "NextSong", 1541105900000, "3", "Cy", "Roe", "M", "paid", 13, "Beta", "Nova", 180.26),
    _event(D2, 1, "NextSong", 1546214400000, "1", "Anne", "Lee", "F", "paid", 20, "Gamma", "Nova", 99.12345),
    _event(D2, 2, "NextSong", 1546214460000, "2", "Bo", "Kim", "M", "paid", 21, "Beta", "Nova", 180.25),
    _event(D2, 3, "NextSong", 1546214520000, "2", "Bo", "Kim", "M", "free", 21, "Beta", "Nova", 180.25),
    _event(D2, 4, "Downgrade", 1546214580000, "3", "Cy", "Roe", "M", "free", 22, None, None, None),
    _event(D2, 5, "NextSong", 1546214640000, "4", "Di", "Fox", "F", "free", 23, "Delta", None, 150.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    records = spark.createDataFrame(SONGS, SONG_SCHEMA)
    log = spark.createDataFrame(EVENTS, LOG_SCHEMA)
    wh = Warehouse(spark, jobs.scratch(spark, "golden"), f"golden_{uuid.uuid4().hex[:8]}")
    report = {r.check_name: r.violations for r in etl.run_etl(wh, records, log).collect()}
    return wh, records, log, report


def test_dimensions(golden):
    wh, _, _, _ = golden
    songs = {r.song_id: r for r in wh.table("songs").collect()}
    assert len(songs) == 5 and songs["S1"].title == "Alpha"
    artists = {r.artist_id: r for r in wh.table("artists").collect()}
    assert len(artists) == 5
    assert (artists["AR1"].name, artists["AR1"].location, artists["AR1"].latitude) == ("Nova", "Oslo", None)
    users = {(r.user_id, r.first_name, r.level) for r in wh.table("users").collect()}
    assert users == {("1", "Ann", "paid"), ("2", "Bo", "free"), ("3", "Cy", "paid"), ("4", "Di", "free")}
    assert wh.table("time").count() == 6


def test_facts_and_quality(golden):
    wh, _, _, report = golden
    got = sorted((r.songplay_id, r.song_id, r.artist_id) for r in wh.table("songplays").collect())
    assert [g[0] for g in got] == list(range(1, 9))
    assert sorted((s, a) for _, s, a in got) == sorted(
        [("S2", "AR1"), ("S1", "AR2"), ("S1", "AR3"), ("S3", "AR2"), ("S3", "AR3"), ("S4", "AR1"),
         ("S2", "AR1"), ("S2", "AR1")]
    )
    assert report == {"invalid_years": 2, "unnamed_artists": 1, "incomplete_songplays": 0}


def test_lookup_requires_own_artist(golden):
    _, records, log, _ = golden
    probes = plays.filter_plays(log).select("song", "artist", "length").distinct()
    out = facts.lookup_song(probes, catalogue.build_songs(records), catalogue.build_artists(records))
    assert sorted((r.song_id, r.artist_id) for r in out.collect()) == [("S2", "AR1"), ("S3", "AR2")]


def test_business_queries(golden):
    wh, _, _, _ = golden
    t = etl.star(wh)
    names = analytics.listeners_of_song(t["songplays"], t["songs"], t["users"], "Beta").collect()
    assert sorted((r.first_name, r.last_name) for r in names) == [("Ann", "Lee"), ("Bo", "Kim"), ("Bo", "Kim")]
    male = analytics.male_listeners_per_song(t["songplays"], t["songs"], t["users"], dt.datetime(2019, 1, 1), 14)
    assert [(r.title, r.plays, r.listeners) for r in male.collect()] == [("Beta", 2, 1)]
    gender = analytics.gender_by_artist(t["songplays"], t["users"], t["artists"])
    assert sorted((r.artist_id, r.gender, r.plays) for r in gender.collect()) == [
        ("AR1", "F", 2), ("AR1", "M", 2), ("AR2", "M", 2), ("AR3", "M", 2)
    ]
    hours = analytics.plays_by_hour(t["songplays"])
    assert sorted((str(r.play_date), r.hour, r.plays) for r in hours.collect()) == [
        ("2018-11-01", 20, 5), ("2018-12-31", 0, 3)
    ]


CALENDAR = [
    (1541105830796, dt.datetime(2018, 11, 1, 20, 57, 10, 796000), 20, 1, 44, 11, 2018, 3),
    (1541375999999, dt.datetime(2018, 11, 4, 23, 59, 59, 999000), 23, 4, 44, 11, 2018, 6),
    (1546214400000, dt.datetime(2018, 12, 31), 0, 31, 1, 12, 2018, 0),
    (1582977600000, dt.datetime(2020, 2, 29, 12), 12, 29, 9, 2, 2020, 5),
    (1609459200000, dt.datetime(2021, 1, 1), 0, 1, 53, 1, 2021, 4),
    (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), 23, 31, 1, 12, 1969, 2),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_calendar_edges_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CALENDAR], "ts bigint")
        t = df.select("ts", epoch_ms_to_timestamp("ts").alias("start_time"))
        rows = t.select("ts", "start_time", *calendar_parts("start_time")).orderBy("ts").collect()
        assert [tuple(r) for r in rows] == sorted(CALENDAR)
        dates = df.select(F.to_date(epoch_ms_to_timestamp("ts")).alias("d")).collect()
        assert {str(r.d) for r in dates} >= {"2018-12-31", "1969-12-31"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_business_window_in_any_zone(spark, golden):
    wh, _, _, _ = golden
    t = etl.star(wh)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        male = analytics.male_listeners_per_song(
            t["songplays"], t["songs"], t["users"], dt.datetime(2018, 12, 31, 0, 1, 30), 14
        )
        assert [(r.title, r.plays, r.listeners) for r in male.collect()] == [("Beta", 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
