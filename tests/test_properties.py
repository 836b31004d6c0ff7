"""Merge rules on small generated batches against plain-Python models, and empty input.

The batches are made up by Hypothesis for the test.
"""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmart import jobs
from playmart.operators import catalogue, dimensions, facts
from playmart.plans import etl
from playmart.plans.warehouse import Warehouse
from tests.test_golden import LOG_SCHEMA, SONG_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["Ann", "Bo", "", "Émile", None])
levels = st.sampled_from(["free", "paid", None])
play = st.tuples(
    st.sampled_from(["d/1.json", "d/2.json", "d/3.json"]),
    st.sampled_from(["1", "2", "3", "4"]),
    st.integers(min_value=0, max_value=5),
    names,
    names,
    st.sampled_from(["F", "M", "m", None]),
    levels,
)


def _log_rows(plays):
    return [
        (f, i + 1, "A", "Logged In", first, gender, 0, last, 1.0, level, None, "PUT", "NextSong", None, 7, "S",
         200, ts, None, uid)
        for i, (f, uid, ts, first, last, gender, level) in enumerate(plays)
    ]


def _nulls_last(v):
    return (v is None, v or "")


def _python_upsert(snapshot, plays):
    users = {u[0]: list(u) for u in snapshot}
    per_file = {}
    for f, uid, ts, first, last, gender, level in plays:
        key = (-ts, _nulls_last(level), _nulls_last(first), _nulls_last(last), _nulls_last(gender))
        best = per_file.get((f, uid))
        if best is None or key < best[0]:
            per_file[(f, uid)] = (key, (first, last, gender, level))
    batch = {}
    for (f, uid), (_, row) in sorted(per_file.items()):
        if uid not in batch:
            batch[uid] = list(row)
        batch[uid][3] = row[3]
    for uid, (first, last, gender, level) in batch.items():
        if uid in users:
            users[uid][4] = level
        else:
            users[uid] = [uid, first, last, gender, level]
    return sorted(tuple(u) for u in users.values())


@SETTINGS
@given(plays=st.lists(play, min_size=1, max_size=12), keep=st.lists(st.booleans(), min_size=4, max_size=4))
def test_user_upsert_matches_python(spark, plays, keep):
    snapshot = [(u, f"S{u}", "Old", "F", "paid") for u, k in zip(["1", "2", "3", "9"], keep) if k]
    target = spark.createDataFrame(snapshot, "user_id string, first_name string, last_name string, "
                                             "gender string, level string")
    log = spark.createDataFrame(_log_rows(plays), LOG_SCHEMA)
    merged = dimensions.merge_log_users(target, log)
    assert sorted(tuple(r) for r in merged.collect()) == _python_upsert(snapshot, plays)
    again = dimensions.merge_log_users(merged, log)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


record = st.tuples(
    st.sampled_from(["a/1.json", "a/2.json", "b/1.json", "b/2.json", "c/9.json"]),
    st.sampled_from(["S1", "S2", "S3"]),
    st.sampled_from(["T", "U", None]),
    st.sampled_from([0, 1999, None]),
    st.sampled_from(["AR1", "AR2", None]),
    st.sampled_from(["Nova", "", None]),
)


@SETTINGS
@given(records=st.lists(record, min_size=1, max_size=10, unique_by=lambda r: r[0]))
def test_first_file_wins_matches_python(spark, records):
    rows = [(f, f, 1, s, t, y, 1.0, a, n, None, None, None) for f, s, t, y, a, n in records]
    df = spark.createDataFrame(rows, SONG_SCHEMA)
    want_songs, want_artists = {}, {}
    for f, s, t, y, a, n in sorted(records):
        if a is not None and y is not None and s not in want_songs:
            want_songs[s] = (s, t, a, y, 1.0)
        if a is not None and a not in want_artists:
            want_artists[a] = (a, n, None, None, None)
    assert {r.song_id: tuple(r) for r in catalogue.build_songs(df).collect()} == want_songs
    assert {r.artist_id: tuple(r) for r in catalogue.build_artists(df).collect()} == want_artists


@SETTINGS
@given(n=st.integers(min_value=0, max_value=40), start=st.integers(min_value=0, max_value=1000),
       buckets=st.integers(min_value=1, max_value=9))
def test_dense_ids(spark, n, start, buckets):
    rows = spark.range(n).selectExpr("CAST(id % 7 AS STRING) AS k", "id % 3 AS v")
    ids = sorted(r.rid for r in facts.number_rows(rows, ["k", "v"], "rid", start, buckets).collect())
    assert ids == list(range(start + 1, start + n + 1))


def test_empty_input_loads_empty_tables(spark):
    wh = Warehouse(spark, jobs.scratch(spark, "empty"), f"empty_{uuid.uuid4().hex[:8]}")
    records = spark.createDataFrame([], SONG_SCHEMA)
    log = spark.createDataFrame([], LOG_SCHEMA)
    report = {r.check_name: r.violations for r in etl.run_etl(wh, records, log).collect()}
    assert report == {"invalid_years": 0, "unnamed_artists": 0, "incomplete_songplays": 0}
    assert {t: df.count() for t, df in etl.star(wh).items()} == {t: 0 for t in etl.star(wh)}


def test_dense_ids_with_a_heavily_repeated_row(spark):
    # Made-up rows: one row repeated far beyond the chunk size, plus distinct rows.
    rows = spark.range(2_500).selectExpr("CASE WHEN id < 2300 THEN 'hot' ELSE CAST(id AS STRING) END AS k")
    out = facts.number_rows(rows, ["k"], "rid", 10, buckets=4, chunk=100)
    got = out.collect()
    assert sorted(r.rid for r in got) == list(range(11, 2_511))
    assert sum(1 for r in got if r.k == "hot") == 2300
