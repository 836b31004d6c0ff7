"""Raw JSON parsing, TSV staging and JDBC export against plain-Python checks and round trips."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pyarrow.parquet as pq
import pytest

from playmart import jobs
from playmart.schemas import LOG_INBOX, SONG_INBOX, STAGED_PLAYS
from playmart.sources import raw_json, tsv
from tests import brute
from tests.conftest import data_dir


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_log_lines_parse_like_python(spark, dataset):
    inbox = spark.read.parquet(f"{data_dir(dataset)}/log_inbox.parquet")
    events, bad = raw_json.scan_log_jsonl(inbox)
    got = {(r.source_file, r.line_no): r.asDict() for r in events.collect()}
    got_bad = {(r.source_file, r.line_no) for r in bad.collect()}
    want, want_bad = {}, set()
    for r in pq.read_table(f"{data_dir(dataset)}/log_inbox.parquet").to_pylist():
        res = brute.parse_log_line(r["line"])
        if res is None:
            continue
        key = (r["source_file"], r["line_no"])
        if res[0] == "bad":
            want_bad.add(key)
        else:
            want[key] = res[1]
    assert got_bad == want_bad
    assert {(r.source_file, r.line_no) for r in jobs.quarantined_log_lines(spark, data_dir(dataset)).collect()} == want_bad
    assert set(got) == set(want)
    for key, fields in want.items():
        for name, value in fields.items():
            assert _same(got[key][name], value), (key, name, got[key][name], value)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_song_files_parse_like_python(spark, dataset):
    inbox = spark.read.parquet(f"{data_dir(dataset)}/song_inbox.parquet")
    records, bad = raw_json.scan_song_json(inbox)
    got = {r.source_file: r.asDict() for r in records.collect()}
    got_bad = {r.source_file for r in bad.collect()}
    want, want_bad = {}, set()
    for r in pq.read_table(f"{data_dir(dataset)}/song_inbox.parquet").to_pylist():
        res = brute.parse_song_body(r["body"])
        if res[0] == "bad":
            want_bad.add(r["source_file"])
        else:
            want[r["source_file"]] = res[1]
    assert got_bad == want_bad
    assert set(got) == set(want)
    for key, fields in want.items():
        for name, value in fields.items():
            assert _same(got[key][name], value), (key, name)


def test_odd_json_shapes(spark):
    # Made-up raw lines covering each parsing rule.
    at = dt.datetime(2026, 12, 26)
    lines = [
        ('{"ts": 1, "userId": 7, "sessionId": "12", "page": "NextSong"}', "ok"),
        ('  {"ts": 2, "userId": "8", "extra": {"x": [1]}}  ', "ok"),
        ('{"ts": "3"}', "bad"),
        ('{"ts": 4', "bad"),
        ('{"ts": 5} {"ts": 6}', "bad"),
        ("[1, 2]", "bad"),
        ('{"ts": 7, "sessionId": "x1"}', "bad"),
        ('{"ts": 8, "song": "K\\u00e9", "artist": "Ké"}', "ok"),
        ('{"ts": 9, "length": 3}', "ok"),
        ('{"ts": 10, "status": 99999999999}', "bad"),
        ('{"ts": 11, "sessionId": "9223372036854775807"}', "ok"),
        ('{"ts": 12, "sessionId": "9223372036854775808"}', "bad"),
        ("   ", None),
        ("", None),
    ]
    rows = [("f.json", i + 1, at, text) for i, (text, _) in enumerate(lines)]
    events, bad = raw_json.scan_log_jsonl(spark.createDataFrame(rows, LOG_INBOX))
    ok = {r.line_no: r for r in events.collect()}
    quarantined = {r.line_no for r in bad.collect()}
    for i, (_, kind) in enumerate(lines, start=1):
        assert (i in ok) == (kind == "ok"), i
        assert (i in quarantined) == (kind == "bad"), i
    assert ok[1].userId == "7" and ok[1].sessionId == 12
    assert ok[8].song == ok[8].artist == "Ké"
    assert ok[9].length == 3.0
    assert ok[11].sessionId == 9223372036854775807

    bodies = [
        ('{\n  "song_id": "S1",\n  "year": "1999",\n  "duration": 200\n}', "ok"),
        ('{"song_id": "S2", "year": 2001}{"song_id": "S3"}', "bad"),
        ('{"song_id": "S4", "year": 20', "bad"),
        ('{"song_id": "S5", "year": "19x9"}', "bad"),
        ('{"song_id": "S6", "title": "Caf\\u00e9"}', "ok"),
    ]
    rows = [(f"s{i}.json", at, b) for i, (b, _) in enumerate(bodies)]
    records, bad = raw_json.scan_song_json(spark.createDataFrame(rows, SONG_INBOX))
    ok = {r.source_file: r for r in records.collect()}
    assert set(ok) == {"s0.json", "s4.json"}
    assert ok["s0.json"].year == 1999 and ok["s0.json"].duration == 200.0
    assert ok["s4.json"].title == "Café"
    assert {r.source_file for r in bad.collect()} == {"s1.json", "s2.json", "s3.json"}


def _scratch(spark, name):
    return jobs.scratch(spark, name)


def test_tsv_round_trip_keeps_every_value(spark):
    # Made-up staged plays with every awkward value the staging text must carry.
    t = dt.datetime(2026, 11, 1, 20, 57, 10, 796000)
    odd_rows = [
        (t, "1", "free", "10", "Oslo", '"Agent/1"', "tab\there", "new\nline", 200.5),
        (t, "", "", "", " padded ", "", 'quote " inside', "back\\slash", 0.1 + 0.2),
        (None, None, None, None, None, None, None, None, None),
        (t, "2", "paid", "11", "Malmö", "\\", "Ké", "", 1e-300),
        (t, "3", "paid", "12", "", "x", '""', "a\r\nb", -0.0),
    ]
    staged = spark.createDataFrame(odd_rows, STAGED_PLAYS)
    real = jobs.project_plays(spark, data_dir("odd"))
    rows = staged.unionByName(real)
    back = tsv.tsv_roundtrip(rows, _scratch(spark, "tsv"))
    assert back.schema == rows.schema
    assert rows.exceptAll(back).count() == 0
    assert back.exceptAll(rows).count() == 0
    assert back.count() == rows.count()


def test_text_after_the_object_and_long_user_ids(spark):
    """Made-up lines: trailing text is refused, an integer id of any length kept."""
    lines = ['{"ts":1}]', '{"ts":2}] junk', '{"ts":3} {"ts":4}', '{"ts":5,"userId":12345678901234567890} ', '{"ts":6}']
    rows = [("f", i, text) for i, text in enumerate(lines)]
    good, bad = raw_json.scan_log_jsonl(spark.createDataFrame(rows, "source_file string, line_no int, line string"))
    assert {(r["ts"], r["userId"]) for r in good.collect()} == {(5, "12345678901234567890"), (6, None)}
    assert {r["line_no"]: bool(r["reason"]) for r in bad.collect()} == {0: True, 1: True, 2: True}


def test_every_song_file_is_parsed_or_quarantined(spark):
    sf_dir = data_dir("sf0.01")
    kept, refused = jobs.scan_song_json(spark, sf_dir), jobs.quarantined_song_files(spark, sf_dir)
    files = kept.select("source_file").unionAll(refused.select("source_file"))
    assert files.exceptAll(jobs.read_table(spark, sf_dir, "song_inbox").select("source_file")).count() == 0
    assert files.count() == jobs.read_table(spark, sf_dir, "song_inbox").count() and refused.count() > 0


def test_tsv_keeps_backslashes(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", None, "", "a\\N", "\\\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r["text"] for r in tsv.tsv_roundtrip(rows, str(tmp_path / "t")).orderBy("id").collect()] == texts


def test_tsv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tsv, "FILE_ROWS", 4)
    rows = spark.range(10).coalesce(1)
    assert sorted(r["id"] for r in tsv.tsv_roundtrip(rows, str(tmp_path / "t")).collect()) == list(range(10))
    assert len(list((tmp_path / "t").glob("part-*"))) == 3


def test_scans_keep_what_does_not_parse(spark):
    sf = data_dir("odd")
    for job, bad, text in [
        (jobs.scan_log_jsonl, jobs.quarantined_log_lines, "line"),
        (jobs.scan_song_json, jobs.quarantined_song_files, "body"),
    ]:
        found = job(spark, sf)
        folder = found.inputFiles()[0].split("/quarantined=")[0]
        stored = spark.read.parquet(f"{folder}/quarantined=true").select("source_file", text, "reason")
        want = bad(spark, sf).select("source_file", text, "reason")
        assert want.count() > 0 and stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
