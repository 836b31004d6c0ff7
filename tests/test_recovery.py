"""Plays matched although case, accents, spaces or the length differ. All rows are made up for the test."""

from __future__ import annotations

from playmart import jobs
from playmart.operators.recovery import recover_plays
from playmart.plans import etl
from playmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_alike_titles_and_lengths_match(spark):
    songs = spark.createDataFrame(
        [("S2", "Café", "A", 100.5), ("S1", "CAFÉ", "A", 99.5), ("S3", "Café", "B", 100.0), ("S4", "Straße", "A", 9.0)],
        "song_id string, title string, artist_id string, duration double",
    )
    artists = spark.createDataFrame([("A", "Zoë"), ("B", None)], "artist_id string, name string")
    plays = [
        (1, " café\t", "ZOË", 100.0), (1, " café\t", "ZOË", 100.0), (2, "café", "zoë", 100.6),
        (3, "STRASSE", "Zoë", 10.5), (4, "cafe", "Zoë", 100.0), (5, None, "Zoë", 100.0), (6, "strasse", "Zoë", 10.0),
        (7, "Café", None, 100.0), (8, "Café", "Zoë", None), (9, "Café", "Zoë", float("nan")),
    ]
    rows = spark.createDataFrame([("f", *p) for p in plays], "source_file string, line_no int, song string, artist string, length double")
    got = sorted((r.line_no, r.song_id, r.artist_id, r.candidates) for r in recover_plays(rows, songs, artists).collect())
    assert got == [(1, "S1", "A", 2), (1, "S1", "A", 2), (2, "S2", "A", 1), (6, "S4", "A", 1)]


def test_recovered_plays_become_facts_once(spark):
    sf = data_dir("sf0.001")
    log = jobs.listen_log(spark, sf)
    wh = Warehouse(spark, jobs.scratch(spark, "recovery"), "recovery")
    etl.run_etl(wh, jobs.song_records(spark, sf), log)
    before = {tuple(r) for r in wh.table("songplays").collect()}
    found = etl.recover_unmatched_plays(wh, log).count()
    for _ in range(2):
        after = [tuple(r) for r in wh.table("songplays").collect()]
        assert before < set(after) and len({r[0] for r in after}) == len(after) == len(before) + found
        etl.recover_unmatched_plays(wh, log)
