"""Reading a folder tree of JSON files: line numbers, names and splits. All files are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.sources import json_files, raw_json


def test_lines_keep_their_numbers_however_a_file_is_split(spark, tmp_path):
    big = [f'{{"ts": {i}}}' if i % 7 else "" for i in range(5000)]
    files = {"log_data/a b+c%20/deep/big.json": big, "log_data/x.json": ["one", '{"ts": 1}'], "log_data/x.JSON": ["no"]}
    for name, lines in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))
    want = {(n, i, t) for n, lines in files.items() if n.endswith(".json") for i, t in enumerate(lines, 1)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ["1k", "128m"]:
            spark.conf.set(key, size)
            got = json_files.read_log_files(spark, str(tmp_path))
            assert sorted((r.source_file, r.line_no, r.line) for r in got.collect()) == sorted(want)
    finally:
        spark.conf.set(key, before)
    events, bad = raw_json.scan_log_jsonl(got)
    assert events.count() == sum(1 for line in big if line) + 1
    assert [(r.source_file, r.line_no) for r in bad.collect()] == [("log_data/x.json", 1)]


def test_song_files_are_read_whole(spark, tmp_path):
    bodies = {"song_data/A/B/one.json": '{"song_id": "S1",\n "year": "2001"}\n', "song_data/two.json": '{"song_id": '}
    for name, body in bodies.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    read = json_files.read_song_files(spark, f"file:{tmp_path}/")
    assert {r.source_file: r.body for r in read.collect()} == bodies
    songs, bad = raw_json.scan_song_json(read)
    assert [(r.song_id, r.year) for r in songs.select("song_id", F.col("year")).collect()] == [("S1", 2001)]
    assert [r.source_file for r in bad.collect()] == ["song_data/two.json"]
