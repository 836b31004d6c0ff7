"""Warehouse lifecycle, repeatable loads, merge laws and constraint enforcement."""

from __future__ import annotations

import subprocess
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators import catalogue, dimensions, facts, quality
from playmart.plans import activity, analytics, etl
from playmart.plans.warehouse import Warehouse
from playmart.schemas import FACT_COLUMNS, STAR_TABLES
from playmart.streaming import loads
from tests import brute
from tests.conftest import data_dir


def _wh(spark, prefix):
    return Warehouse(spark, jobs.scratch(spark, prefix), f"{prefix}_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_create_describe_drop_reset(spark):
    wh = _wh(spark, "life")
    cols = wh.create_tables().collect()
    assert len(cols) == sum(len(s.fields) for s in STAR_TABLES.values())
    assert ("songplays", "start_time", 2, "timestamp_ntz") in {tuple(r) for r in cols}
    assert spark.table(wh.qualified("songplays")).columns == STAR_TABLES["songplays"].fieldNames()
    wh.drop_tables(["songs"])
    spark.sql(f"CREATE TABLE {wh.qualified('other')} (x int) USING parquet")
    existed = {r.table_name: r.existed for r in wh.drop_tables().collect()}
    assert existed == {"songplays": True, "users": True, "songs": False, "artists": True, "time": True}
    assert spark.catalog.tableExists(f"{wh.database}.other")
    counts = {r.table_name: r.row_count for r in wh.reset().collect()}
    assert counts == {t: 0 for t in STAR_TABLES}
    assert not spark.catalog.tableExists(f"{wh.database}.other")


def test_rerun_rebuilds_same_tables(spark):
    sf = data_dir("sf0.001")
    wh = _wh(spark, "rerun")
    etl.run_etl(wh, jobs.song_records(spark, sf), jobs.listen_log(spark, sf))
    first = {t: _rows(df) for t, df in etl.star(wh).items()}
    etl.run_etl(wh, jobs.song_records(spark, sf), jobs.listen_log(spark, sf))
    second = {t: _rows(df) for t, df in etl.star(wh).items()}
    assert first == second
    ids = [r[0] for r in first["songplays"]]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_repeated_load_replaces_its_facts(spark):
    sf = data_dir("sf0.001")
    log = jobs.listen_log(spark, sf)
    wh = _wh(spark, "again")
    wh.reset()
    etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
    etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
    etl.load_listen_logs(wh, log.where(F.col("source_file") < jobs.LOG_SPLIT), load_id=1)
    etl.load_listen_logs(wh, log.where(F.col("source_file") >= jobs.LOG_SPLIT), load_id=2)
    once = {t: _rows(df) for t, df in etl.star(wh).items()}
    etl.load_listen_logs(wh, log.where(F.col("source_file") >= jobs.LOG_SPLIT), load_id=2)
    twice = {t: _rows(df) for t, df in etl.star(wh).items()}
    assert once == twice
    full = _wh(spark, "full")
    etl.run_etl(full, jobs.song_records(spark, sf), log)
    whole = {t: _rows(df) for t, df in etl.star(full).items()}
    for t in ["songs", "artists", "users", "time"]:
        assert once[t] == whole[t], t
    assert sorted(r[1:] for r in once["songplays"]) == sorted(r[1:] for r in whole["songplays"])
    n1 = len(etl.star(wh)["songplays"].where(F.col("start_time").isNotNull()).collect())
    assert sorted(r[0] for r in once["songplays"]) == list(range(1, n1 + 1))


def test_merges_are_idempotent(spark):
    sf = data_dir("odd")
    records = jobs.song_records(spark, sf)
    target = catalogue.build_songs(records.where(F.col("source_file") < jobs.SONG_SPLIT))
    batch = records.where(F.col("source_file") >= jobs.SONG_SPLIT)
    once = catalogue.insert_songs(target, batch)
    assert _rows(catalogue.insert_songs(once, batch)) == _rows(once)
    assert _rows(once) == _rows(catalogue.build_songs(records))
    log = jobs.listen_log(spark, sf)
    snapshot = jobs.read_table(spark, sf, "user_snapshot")
    merged = dimensions.merge_log_users(snapshot, log)
    assert _rows(dimensions.merge_log_users(merged, log)) == _rows(merged)


def test_constraint_violation_stops_write(spark):
    bad = spark.createDataFrame([("S1", "t", None, 2000, 1.0), ("S1", "u", "A", 2001, 2.0)],
                                "song_id string, title string, artist_id string, year int, duration double")
    checks = quality.not_null_checks("songs", bad).unionByName(quality.unique_check("songs", bad))
    found = {(r.check_name, r.violations) for r in checks.collect()}
    assert ("not_null:artist_id", 1) in found and ("unique:song_id", 1) in found
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce(checks)


def test_repeated_keys_stop_a_real_write(spark):
    sf = data_dir("sf0.001")
    wh = _wh(spark, "stopped")
    songs = etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
    before = _rows(songs)
    for rows, stored in [(songs.limit(1), songs), (songs.limit(1).union(songs.limit(1)), None)]:
        with pytest.raises(quality.ConstraintViolation), wh.change() as change:
            change.write("artists", wh.table("artists").limit(0))
            change.write("songs", rows, stored=stored)
        assert _rows(wh.open().table("songs")) == before == _rows(spark.table(wh.qualified("songs")))


def test_repeated_loads_keep_fact_ids_unique(spark):
    sf = data_dir("sf0.001")
    log = jobs.listen_log(spark, sf)
    wh = _wh(spark, "ids")
    etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
    old, new = log.where(F.col("source_file") < jobs.LOG_SPLIT), log.where(F.col("source_file") >= jobs.LOG_SPLIT)
    etl.load_listen_logs(wh, old, load_id=1)
    etl.load_listen_logs(wh, new, load_id=2)
    second = {r for r in _rows(wh.table("songplays")) if r[0] > wh.last_fact_id("2")}
    etl.load_listen_logs(wh, log, load_id=1)
    rows = _rows(wh.table("songplays"))
    assert len({r[0] for r in rows}) == len(rows) and second < set(rows)
    etl.load_listen_logs(wh, log.limit(0), load_id=1)
    assert set(_rows(wh.table("songplays"))) == second


def test_corrected_files_replace_their_facts(spark):
    sf = data_dir("sf0.001")
    log = jobs.listen_log(spark, sf)
    wh = _wh(spark, "corrected")
    etl.run_etl(wh, jobs.song_records(spark, sf), log)
    before = _rows(wh.table("songplays"))
    again = log.where(F.col("source_file").startswith("log_data/2026/11/"))
    rest = _wh(spark, "rest")
    others = log.join(again.select("source_file").distinct(), "source_file", "left_anti")
    etl.run_etl(rest, jobs.song_records(spark, sf), others)
    kept = sorted(r[1:] for r in _rows(rest.table("songplays")))

    after = _rows(etl.reload_log_files(wh, again, again))
    assert sorted(r[1:] for r in after) == sorted(r[1:] for r in before)
    old = [r for r in after if r[0] <= len(before)]
    assert set(old) <= set(before) and sorted(r[1:] for r in old) == kept
    assert len({r[0] for r in after}) == len(after)
    assert sorted(r[1:] for r in _rows(etl.reload_log_files(wh, again.limit(0), again))) == kept


def test_a_large_slice_is_rewritten_by_many_tasks(spark):
    wh = _wh(spark, "spread")
    wh.prepare()
    times = "timestamp_ntz '2026-11-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    texts = ["user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent", "slice"]
    made = spark.range(1, 2001).selectExpr(
        "id as songplay_id", f"{times} as start_time", *[f"'one' as {name}" for name in texts]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with wh.change() as change:
            change.write_slices("songplays", made, ["one"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    per_file = wh.table("songplays").groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in per_file) == 2000 and max(r["count"] for r in per_file) < 1000


OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from playmart.plans.warehouse import Warehouse
from playmart.streaming import loads

root, database, landing, checkpoints = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", checkpoints).getOrCreate()
)
wh = Warehouse(spark, root, database)
assert wh.open().table("songs").count() > 0
loads.start_log_load(wh, landing).awaitTermination()
"""


def test_another_process_opens_the_warehouse_and_its_streams(spark, tmp_path):
    sf = data_dir("odd")
    inbox = jobs.read_table(spark, sf, "log_inbox")
    arrivals = [r.arrived_at for r in inbox.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    early = F.col("arrived_at") <= arrivals[len(arrivals) // 2]
    tables = []
    for name, elsewhere in [("one", False), ("two", True)]:
        wh, landing = _wh(spark, name), str(tmp_path / name)
        etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
        inbox.where(early).coalesce(1).write.parquet(landing)
        if elsewhere:
            root = wh.location.rsplit("/", 1)[0]
            command = [sys.executable, "-c", OTHER_PROCESS, root, wh.database, landing, str(tmp_path / "checkpoints")]
            subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=300)
        else:
            loads.start_log_load(wh, landing).awaitTermination()
        inbox.where(~early).coalesce(1).write.mode("append").parquet(landing)
        loads.start_log_load(wh, landing).awaitTermination()
        tables.append({t: _rows(df) for t, df in etl.star(wh).items()})
        if elsewhere:
            again = Warehouse(spark, root, wh.database).open()
            held = {r.table_name: (r.row_count, r.distinct_keys) for r in again.contents().collect()}
            assert held == {t: (len(rows), len(rows)) for t, rows in tables[-1].items()}
            assert {r.row_count for r in again.reset().collect()} == {0}
            assert again.superseded()
    assert tables[0] == tables[1] and tables[0]["songplays"]


def test_one_user_rewrites_one_bucket(spark):
    wh = _wh(spark, "bucket")
    wh.prepare()
    users = spark.range(500).selectExpr("cast(id as string) user_id", "'a' first_name", "'b' last_name", "'F' gender", "'free' level")
    with wh.change() as change:
        etl.merge_users(wh, change, users)
    before = wh.slices("users")
    one = users.where("user_id = '7'").withColumns({"level": F.lit("paid"), "gender": F.lit("M")})
    with wh.change() as change:
        etl.merge_users(wh, change, one)
    assert sum(path != before[part] for part, path in wh.slices("users").items()) == 1
    with pytest.raises(KeyError), wh.change() as change:
        etl.merge_users(wh, change, users.withColumn("level", F.lit("lost")))
        raise KeyError("the load stops before its end")
    found = {r.user_id: (r.gender, r.level) for r in wh.table("users").collect()}
    assert found == {str(i): ("F", "paid" if i == 7 else "free") for i in range(500)}
    assert spark.table(wh.qualified("users")).count() == 500


def test_late_song_files_add_the_facts_they_allow(spark):
    sf = data_dir("sf0.001")
    records, log = jobs.song_records(spark, sf), jobs.listen_log(spark, sf)
    late = F.col("source_file") > "song_data/M"
    wh, whole = _wh(spark, "late"), _wh(spark, "all")
    etl.run_etl(wh, records.where(~late), log)
    before = _rows(wh.table("songplays"))
    added = _rows(etl.backfill_songplays(wh, log, records.where(late)))
    after = _rows(wh.table("songplays"))
    etl.load_song_catalogue(whole, records.where(~late))
    etl.load_song_catalogue(whole, records.where(late))
    etl.load_listen_logs(whole, log)
    assert added and sorted(before + added) == after
    assert min(r[0] for r in added) > max(r[0] for r in before)
    assert sorted(r[1:] for r in after) == sorted(r[1:] for r in _rows(whole.table("songplays")))
    assert etl.backfill_songplays(wh, log, records.where(late)).count() == 0


def test_facts_keep_their_level_and_unknown_songs(spark):
    """Made-up facts: one of a song that is not stored, one of a listener who has changed level since."""
    t = {name: spark.createDataFrame([], schema) for name, schema in STAR_TABLES.items()}
    facts_ = spark.createDataFrame(
        [(1, None, "u1", "free", "s1", "a1", "9", "x", "y"), (2, None, "u2", "paid", "s9", "a1", "9", "x", "y")],
        STAR_TABLES["songplays"],
    )
    songs = spark.createDataFrame([("s1", "Tune", "a1", 1999, 200.5)], t["songs"].schema)
    users = spark.createDataFrame([("u1", "Ada", "B", "F", "paid")], t["users"].schema)
    rows = {r.songplay_id: r for r in analytics.join_star(facts_, songs, users).collect()}
    assert (rows[1].level, rows[1].user_level, rows[1].title, rows[1].year) == ("free", "paid", "Tune", 1999)
    assert (rows[2].level, rows[2].user_level, rows[2].title, rows[2].first_name) == ("paid", None, None, None)


def test_dense_ids_do_not_depend_on_buckets(spark):
    sf = data_dir("sf0.001")
    fr = jobs.resolve_songplays(spark, sf)
    a = _rows(facts.number_facts(fr, 0, buckets=1))
    b = _rows(facts.number_facts(fr, 0, buckets=97))
    c = _rows(facts.number_facts(fr.repartition(13), 0, buckets=97))
    assert [r[0] for r in sorted(a)] == list(range(1, len(a) + 1))
    assert [r[0] for r in sorted(b)] == list(range(1, len(b) + 1))
    assert sorted(r[1:] for r in a) == sorted(r[1:] for r in b)
    assert b == c


@pytest.mark.parametrize("chunk_ms", [60_000, 3_600_000, 10**13])
def test_sessions_match_plain_python(spark, chunk_ms):
    log = jobs.listen_log(spark, data_dir("odd"))
    plays = log.where("page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND sessionId IS NOT NULL")
    plays = plays.dropDuplicates(["source_file", "line_no"]).select(F.col("userId").alias("user_id"), "ts")
    got = activity.sessionize(plays, chunk_ms=chunk_ms).select(
        "user_id",
        F.expr("unix_millis(CAST(session_start AS TIMESTAMP))"),
        F.expr("unix_millis(CAST(session_end AS TIMESTAMP))"),
        "plays",
    )
    want = brute.sessions([(r.user_id, r.ts) for r in plays.collect()], activity.SESSION_GAP_MS)
    assert _rows(got) == sorted(want)


@pytest.mark.parametrize("chunk_ms", [60_000, 10**13])
def test_level_history_does_not_depend_on_chunks(spark, chunk_ms):
    log = jobs.listen_log(spark, data_dir("odd"))
    assert _rows(activity.level_history(log, chunk_ms)) == _rows(activity.level_history(log))


def test_fact_columns_order():
    assert FACT_COLUMNS[0] == "start_time" and len(FACT_COLUMNS) == 8


def test_loads_keep_each_other_under_static_overwrite_setting(spark):
    sf = data_dir("sf0.001")
    log = jobs.listen_log(spark, sf)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        wh = _wh(spark, "static")
        wh.reset()
        etl.load_song_catalogue(wh, jobs.song_records(spark, sf))
        etl.load_listen_logs(wh, log.where(F.col("source_file") < jobs.LOG_SPLIT), load_id=1)
        first = wh.table("songplays").count()
        etl.load_listen_logs(wh, log.where(F.col("source_file") >= jobs.LOG_SPLIT), load_id=2)
        both = wh.table("songplays").count()
        users_before = wh.table("users").count()
        assert first > 0 and both > first
        assert users_before == etl.star(wh)["users"].count()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    whole = _wh(spark, "static_whole")
    etl.run_etl(whole, jobs.song_records(spark, sf), log)
    assert both == whole.table("songplays").count()
    assert _rows(wh.table("users")) == _rows(whole.table("users"))
