"""Learned churn risk of paying listeners.

A listener churns by confirming a cancellation or submitting a downgrade. A
cut-off splits the log: features count what each listener who then pays did
before it, the label says whether they churned after it. So no label leaks into
a feature, and every listener is observed over the same span. Spark ML learns a
logistic regression from a past cut-off and applies it to those who pay at the
log's end; the training data is never collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefuncs import utc_date
from playmart.operators.plays import is_play
from playmart.plans.activity import distinct_lines, level_history

DAY_MS = 86_400_000
CHURN_PAGES = ["Cancellation Confirmation", "Submit Downgrade"]
COUNTED_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "adverts": "Roll Advert",
    "friends_added": "Add Friend",
    "playlist_adds": "Add to Playlist",
    "errors": "Error",
    "help_visits": "Help",
    "downgrade_visits": "Downgrade",
    "upgrade_visits": "Upgrade",
}
CHURN_FEATURES = [
    "events",
    "plays",
    "sessions",
    "active_days",
    "paid_share",
    "level_changes",
    "plays_per_session",
    *COUNTED_PAGES,
]


def churn_features(log: DataFrame, cutoff_ms: int, since_ms: int = 0) -> DataFrame:
    """Activity before the cut-off of each listener then paying, and whether they churned after it.

    Activity counts from ``since_ms`` on; who pays is judged by the whole log before the cut-off.
    """
    events = distinct_lines(
        log.where(F.col("ts").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))
    ).select(F.col("userId").alias("user_id"), "ts", "page", "level", "sessionId")
    leaves = F.col("page").isin(CHURN_PAGES)
    churned = events.where((F.col("ts") >= cutoff_ms) & leaves).select("user_id", F.lit(1.0).alias("churned")).distinct()
    counted = F.col("ts") >= since_ms
    counts = [
        F.count_if(counted & (F.col("page") == page)).cast("double").alias(name) for name, page in COUNTED_PAGES.items()
    ]
    # Who pays last is found from three times, since a greatest row of texts would have Spark sort all events.
    pays = F.col("level") == "paid"
    per_user = events.where(F.col("ts") < cutoff_ms).groupBy("user_id").agg(
        F.count_if(counted).cast("double").alias("events"),
        F.count_if(counted & is_play()).cast("double").alias("plays"),
        F.count_distinct(F.when(counted, F.col("sessionId"))).cast("double").alias("sessions"),
        F.count_distinct(F.when(counted, utc_date("ts"))).cast("double").alias("active_days"),
        F.avg(F.when(counted, pays.cast("double"))).alias("paid_share"),
        F.max("ts").alias("_last"),
        F.max(F.when(pays & ~leaves, F.col("ts"))).alias("_paid"),
        F.max(F.when(leaves | (F.col("level") > "paid"), F.col("ts"))).alias("_other"),
        *counts,
    )
    # Of events at the same time, one that leaves counts first, then the greatest level.
    paying = per_user.where((F.col("_paid") == F.col("_last")) & (F.col("_other").isNull() | (F.col("_other") < F.col("_last"))))
    runs = level_history(log.where((F.col("ts") >= since_ms) & (F.col("ts") < cutoff_ms))).groupBy("user_id").agg(
        (F.count(F.lit(1)) - 1).cast("double").alias("level_changes")
    )
    return paying.join(churned, "user_id", "left").join(runs, "user_id", "left").select(
        "user_id",
        F.coalesce("churned", F.lit(0.0)).alias("churned"),
        *[F.col(c) for c in ["events", "plays", "sessions", "active_days"]],
        F.coalesce("paid_share", F.lit(0.0)).alias("paid_share"),
        F.coalesce("level_changes", F.lit(0.0)).alias("level_changes"),
        (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1.0))).alias("plays_per_session"),
        *COUNTED_PAGES,
    )


LOG_SCALED = [c for c in CHURN_FEATURES if c not in ("paid_share",)]


def churn_model(features: DataFrame, reg: float = 0.01):
    """A fitted scaler + logistic regression pipeline predicting ``churned``.

    Activity counts are heavy-tailed (one listener can hold a large share of
    the log), so they enter as log(1 + count).
    """
    scaled = ", ".join(
        f"log1p({c}) AS _log_{c}" if c in LOG_SCALED else f"{c} AS _log_{c}" for c in CHURN_FEATURES
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__"),
            VectorAssembler(inputCols=[f"_log_{c}" for c in CHURN_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_features", labelCol="churned", maxIter=100, regParam=reg, elasticNetParam=0.0
            ),
        ]
    )
    return pipeline.fit(features)


def churn_risk(log: DataFrame, horizon_days: int = 28) -> DataFrame:
    """The learned risk (0 to 1) that a listener who pays at the log's end leaves within ``horizon_days``.

    The model learns from those who paid ``horizon_days`` earlier and what they
    did since. Both times, activity counts over a span of the same length. A log
    with nobody to learn from gives null risks.
    """
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    if last is None:
        return log.select(F.col("userId").alias("user_id"), F.lit(None).cast("double").alias("churn_risk")).where("false")
    horizon = horizon_days * DAY_MS
    past = churn_features(log, last + 1 - horizon, first).checkpoint()
    paying = churn_features(log, last + 1, first + horizon)
    if past.isEmpty():
        return paying.select("user_id", F.lit(None).cast("double").alias("churn_risk"))
    return churn_model(past).transform(paying).select("user_id", vector_to_array("probability")[1].alias("churn_risk"))
