"""Physical plans: built-in expressions only, no Cartesian products, filters at the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.operators.facts import number_rows
from playmart.plans.activity import distinct_lines
from playmart.plans.analytics import co_listened_song_pairs
from tests.conftest import data_dir

FACT_SIZED = [
    "resolve_songplays",
    "plays_by_hour",
    "gender_by_artist",
    "song_play_counts",
    "level_history",
    "session_summary",
    "dedup_users",
    "dedup_time",
    "unmatched_plays",
    "match_fanout",
    "co_listened_song_pairs",
    "weekly_retention",
    "daily_active_users",
    "repeated_log_rows",
    "scan_log_jsonl",
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_SIZED)
def test_no_python_no_cartesian_no_single_partition(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"]:
        assert bad not in plan, (name, bad)


def test_time_window_reaches_the_scan(spark):
    plan = _plan(jobs.male_listeners_per_song(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "start_time" in line and "FileScan" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(start_time" in pushed and "LessThan(start_time" in pushed
    assert "ReadSchema: struct<start_time:timestamp_ntz,user_id:string,song_id:string>" in scan


def test_log_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.daily_active_users(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<auth:string,level:string,page:string,ts:bigint,userId:string>" in scan


def test_only_repeated_lines_are_sent_whole(spark):
    rows = [("f", 1, "a"), ("f", 2, "b"), ("f", 2, "b"), (None, 3, "c"), (None, 3, "c"), ("g", None, "d"), ("g", None, "d")]
    lines = distinct_lines(spark.createDataFrame(rows, "source_file string, line_no int, page string"))
    assert sorted(map(tuple, lines.collect()), key=str) == sorted(set(rows), key=str)
    once = lines._jdf.queryExecution().executedPlan().toString().split("LeftAnti")[0]
    assert "BroadcastHashJoin" in once and "Exchange hashpartitioning" not in once


def test_plays_are_combined_to_user_rows_without_sorting_them(spark):
    plan = _plan(jobs.dedup_users(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[0]
    nearest_to_the_log = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in nearest_to_the_log and "SortAggregate" in plan


def test_only_repeated_rows_are_grouped_whole_for_numbering(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3), (None, 3)], "name string, size int")
    numbered = number_rows(rows, ["name", "size"], "no", 5)
    assert sorted((r.no for r in numbered.collect())) == [6, 7, 8, 9, 10]
    assert sorted(((r.name, r.size) for r in numbered.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan.index("Aggregate [name")
    assert "LeftAnti" in plan[:grouped] and "LeftSemi" in plan[grouped:]


def test_song_pairs_spread_over_more_tasks_as_they_grow(spark):
    rows = [(str(user), song) for user in range(4) for song in "abcdefghijklmnopqrst"]  # 190 pairs in each session
    plays = spark.createDataFrame(rows, "user_id string, song_id string").withColumn("session_id", F.lit(1))
    pairs = co_listened_song_pairs(plays, task_pairs=10)
    assert pairs.count() == 190
    assert "hashpartitioning(_pair" in _plan(pairs) and ", 81), REPARTITION_BY_NUM" in _plan(pairs)
