"""The users and time dimensions: per-file user rows, the user upsert, and time rows.

Every survivor is chosen by an ordering, never by ``dropDuplicates``, and by
aggregates that Spark combines map-side before the shuffle, so a listener with a
large share of the plays stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefuncs import calendar_parts, epoch_ms_to_timestamp
from playmart.operators.plays import user_columns, valid_plays
from playmart.plans.star_sql import on_star
from playmart.schemas import TIME, USERS

USER_COLUMNS = [f.name for f in USERS.fields]
TIME_COLUMNS = [f.name for f in TIME.fields]


def _nulls_last(name: str) -> list[Column]:
    """Struct fields that sort ``name`` ascending with nulls after every value."""
    return [F.col(name).isNull().alias(f"_{name}_null"), F.col(name).alias(name)]


def dedup_users(log: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One user row per (file, user) of valid plays, from the user's latest play there.

    Ties on ts go to the smallest level, first_name, last_name, gender, nulls last.
    Equal user rows of a file are first combined with their latest time, by hash:
    a least row of texts is found by sorting, which all plays are too many for.
    """
    rows = valid_plays(log).select(file_col, F.col("ts"), *user_columns())
    rows = rows.groupBy(file_col, *USER_COLUMNS).agg(F.max("ts").alias("ts"))
    pick = F.min(
        F.struct(
            (-F.col("ts")).alias("_neg_ts"),
            *_nulls_last("level"),
            *_nulls_last("first_name"),
            *_nulls_last("last_name"),
            *_nulls_last("gender"),
        )
    ).alias("_p")
    return rows.groupBy(file_col, "user_id").agg(pick).select(
        file_col,
        "user_id",
        F.col("_p.first_name").alias("first_name"),
        F.col("_p.last_name").alias("last_name"),
        F.col("_p.gender").alias("gender"),
        F.col("_p.level").alias("level"),
    )


def fold_user_files(file_rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per user across files: names and gender from the first file, level from the last.

    Files are ordered by ``order_cols``; the row struct leads with them, so
    ``min`` and ``max`` pick the first and last file and keep a null level.
    """
    keys = [F.col(c) for c in order_cols]
    first = F.min(F.struct(*keys, F.col("first_name"), F.col("last_name"), F.col("gender"))).alias("_first")
    last = F.max(F.struct(*keys, F.col("level"))).alias("_last")
    return file_rows.groupBy("user_id").agg(first, last).select(
        "user_id",
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.col("_first.gender").alias("gender"),
        F.col("_last.level").alias("level"),
    )


def upsert_users(target: DataFrame, batch_users: DataFrame) -> DataFrame:
    """Merge one-row-per-user batch values into the stored users.

    A stored user also in the batch keeps names and gender and takes the batch
    level, even a null one; presence is tested on the key, not by ``coalesce``
    of values. Stored users absent from the batch are unchanged; new users enter
    with batch values.
    """
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in USER_COLUMNS])
    b = batch_users.select(*[F.col(c).alias(f"b_{c}") for c in USER_COLUMNS])
    joined = t.join(b, t["t_user_id"] == b["b_user_id"], "full")
    stored = F.col("t_user_id").isNotNull()
    seen = F.col("b_user_id").isNotNull()
    return joined.select(
        F.when(stored, F.col("t_user_id")).otherwise(F.col("b_user_id")).alias("user_id"),
        *[
            F.when(stored, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c)
            for c in ["first_name", "last_name", "gender"]
        ],
        F.when(seen, F.col("b_level")).otherwise(F.col("t_level")).alias("level"),
    )


def log_users(log: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One row per user of a batch of log rows, files in ``order_cols`` order."""
    file_col = "_file_order"
    keyed = log.withColumn(file_col, F.struct(*[F.col(c) for c in order_cols or ["source_file"]]))
    return fold_user_files(dedup_users(keyed, file_col=file_col), [file_col])


def merge_log_users(target: DataFrame, log: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The users upsert of a batch of log rows, files in ``order_cols`` order."""
    return upsert_users(target, log_users(log, order_cols))


def time_rows(start_times: DataFrame) -> DataFrame:
    """Time rows of a one-column DataFrame of distinct start_time values."""
    return start_times.select("start_time", *calendar_parts("start_time"))


def dedup_time(log: DataFrame) -> DataFrame:
    """One time row per distinct start_time of valid plays, matched or not."""
    starts = valid_plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return time_rows(starts)


def new_time_rows(target: DataFrame, log: DataFrame) -> DataFrame:
    """Time rows of the batch's valid plays whose start_time is not stored yet."""
    starts = valid_plays(log).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    fresh = starts.join(target.select("start_time"), "start_time", "left_anti")
    return time_rows(fresh)


def insert_time(target: DataFrame, log: DataFrame) -> DataFrame:
    """Stored time rows plus one row per unseen start_time of the batch."""
    return target.select(*TIME_COLUMNS).unionByName(new_time_rows(target, log))


# The same results in DuckDB SQL; the merge laws make insert_time equal dedup_time over all plays.
DEDUP_TIME_SQL = on_star("SELECT * FROM time")
INSERT_TIME_SQL = DEDUP_TIME_SQL
DEDUP_USERS_SQL = on_star("SELECT source_file, user_id, first_name, last_name, gender, level FROM user_file")
UPSERT_USERS_SQL = on_star(
    """SELECT coalesce(t.user_id, b.user_id) AS user_id,
       CASE WHEN t.user_id IS NOT NULL THEN t.first_name ELSE b.first_name END AS first_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.last_name ELSE b.last_name END AS last_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.gender ELSE b.gender END AS gender,
       CASE WHEN b.user_id IS NOT NULL THEN b.level ELSE t.level END AS level
FROM user_snapshot t FULL JOIN users b ON t.user_id = b.user_id"""
)
