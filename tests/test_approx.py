"""Approximate answers stay inside their stated bounds; graph components match a recursive closure."""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.operators.components import ARTIST_CREDIT_COMPONENTS_SQL
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_session_quantiles_within_rank_bound(spark, dataset):
    sf = data_dir(dataset)
    sessions = jobs.session_summary(spark, sf).selectExpr(
        "CAST(plays AS DOUBLE) AS plays",
        "CAST(timestampdiff(MILLISECOND, start_time, end_time) AS DOUBLE) / 1000 AS seconds",
    ).toPandas()
    n = len(sessions)
    rows = jobs.approx_session_quantiles(spark, sf).collect()
    assert len(rows) == 6
    for r in rows:
        values = sorted(sessions[r.measure])
        assert r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (r.measure, r.q, r.value)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters(spark, dataset):
    sf = data_dir(dataset)
    facts = jobs.resolve_songplays(spark, sf).groupBy("song_id").count().collect()
    total = sum(r["count"] for r in facts)
    got = {r.song_id: r.plays_estimate for r in jobs.approx_top_songs(spark, sf).collect()}
    for r in facts:
        if r["count"] >= 0.01 * total:
            assert r.song_id in got
        if r["count"] < 0.005 * total:
            assert r.song_id not in got
        if r.song_id in got:
            assert abs(got[r.song_id] - r["count"]) <= 0.005 * total


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_components_match_recursive_closure(spark, dataset):
    sf = data_dir(dataset)
    assert_same_rows(jobs.artist_credit_components(spark, sf), ARTIST_CREDIT_COMPONENTS_SQL, sf)
