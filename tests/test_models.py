"""Churn risk: features and labels against pandas, and ranking of held-out listeners with a planted cause."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import models
from playmart.schemas import LOG_ROW
from tests.conftest import data_dir


def test_churn_labels_and_counts_match_pandas(spark):
    sf = data_dir("sf0.01")
    log = pd.read_parquet(f"{sf}/listen_log.parquet")
    cutoff = int(log.ts.max()) - 28 * models.DAY_MS
    got = models.churn_features(jobs.listen_log(spark, sf), cutoff).toPandas().set_index("user_id")
    log = log[log.ts.notna() & log.userId.notna() & (log.userId != "")].drop_duplicates(["source_file", "line_no"])
    left = log.page.isin(models.CHURN_PAGES)
    later = set(log[left & (log.ts >= cutoff)].userId)
    before = log[log.ts < cutoff]
    assert len(got) > 10 and set(got.index) <= set(before.userId)
    for uid, rows in before.groupby("userId"):
        last = rows[rows.ts == rows.ts.max()]
        if len(last) == 1:
            paying = last.level.iloc[0] == "paid" and last.page.iloc[0] not in models.CHURN_PAGES
            assert (uid in got.index) == paying
        if uid in got.index:
            row = got.loc[uid]
            assert row.churned == float(uid in later)
            assert (row.events, row.plays) == (len(rows), (rows.page == "NextSong").sum())
            assert (row.thumbs_down, row.sessions) == ((rows.page == "Thumbs Down").sum(), rows.sessionId.nunique())


def test_churn_risk_finds_a_planted_cause_in_held_out_listeners(spark):
    # Made-up log: listeners who meet many errors before the cut-off mostly cancel after it.
    draw, rows = np.random.default_rng(5), []
    for user in range(600):
        errors = int(draw.integers(0, 12))
        pages = ["NextSong"] * int(draw.integers(5, 40)) + ["Error"] * errors
        rows += [(str(user), "paid", page, 1000 + i, user) for i, page in enumerate(pages)]
        if draw.random() < (0.9 if errors > 6 else 0.1):
            rows.append((str(user), "paid", "Cancellation Confirmation", 20_000, user))
    log = spark.createDataFrame(rows, "userId string, level string, page string, ts long, sessionId long")
    log = log.withColumn("source_file", F.lit("f")).withColumn("line_no", F.monotonically_increasing_id())
    log = log.select(*[F.col(c) if c in log.columns else F.lit(None).cast(LOG_ROW[c].dataType).alias(c) for c in LOG_ROW.names])
    features = models.churn_features(log, 10_000).withColumn("held", F.col("user_id").cast("int") % 3 == 0).cache()
    scored = models.churn_model(features.where("NOT held")).transform(features.where("held"))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.8


def test_churn_risk_of_the_given_log(spark):
    rows = jobs.churn_risk(spark, data_dir("sf0.01")).collect()
    log = pd.read_parquet(f"{data_dir('sf0.01')}/listen_log.parquet")
    log = log[log.ts.notna() & log.userId.notna() & (log.userId != "")]
    end = log[log.ts == log.groupby("userId").ts.transform("max")].drop_duplicates(["userId", "level", "page"])
    end = end[~end.userId.duplicated(keep=False)]
    paying = set(end[(end.level == "paid") & ~end.page.isin(models.CHURN_PAGES)].userId)
    assert paying and paying == {r.user_id for r in rows} & set(end.userId) and len({r.user_id for r in rows}) == len(rows)
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    empty = jobs.listen_log(spark, data_dir("sf0.001")).limit(0)
    assert models.churn_risk(empty).collect() == []
    week = jobs.listen_log(spark, data_dir("sf0.001"))
    week = week.where(F.col("ts") < week.agg(F.min("ts")).first()[0] + 7 * models.DAY_MS)
    assert {r.churn_risk for r in models.churn_risk(week).collect()} <= {None}


def test_who_pays_last_is_found_without_sorting_events(spark):
    # Made-up events: (listener, level, page, ts), some at the same time.
    events = [
        ("stays", "free", "Home", 1), ("stays", "paid", "Home", 2), ("left", "paid", "Home", 2), ("left", "paid", "Submit Downgrade", 2),
        ("tied", "free", "Home", 2), ("tied", "paid", "Home", 2), ("free", "paid", "Home", 1), ("free", "free", "Home", 2),
        ("back", "paid", "Submit Downgrade", 1), ("back", "paid", "Home", 2), ("other", "paid", "Home", 2), ("other", "trial", "Home", 2),
        ("none", None, "Home", 2), ("none", "paid", "Home", 1),
    ]
    rows = [(*event, 1, "f", number) for number, event in enumerate(events)]
    log = spark.createDataFrame(rows, "userId string, level string, page string, ts long, sessionId long, source_file string, line_no int")
    found = models.churn_features(log, 10)
    assert sorted(r.user_id for r in found.collect()) == ["back", "stays", "tied"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only changes of level by the hour and repeated lines are sorted.
    assert all("_chunk" in line or "line_no" in line for line in plan.splitlines() if "SortAggregate" in line)
