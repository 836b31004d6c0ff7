"""Live listening metrics over arriving log files.

Lines parse as the log schema; copies of a line (same source_file and
line_no) arrive in the same file, so they are dropped within the micro-batch
that carries them. Each job runs until the files present at start are
processed (``availableNow``) and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.timefuncs import epoch_ms_to_timestamp, utc_date
from playmart.operators.plays import valid_plays
from playmart.plans.activity import SESSION_GAP_MS, sessionize
from playmart.sources import raw_json
from playmart.streaming import landing

DAY_MS = 86_400_000
MINUTE_MS = 60_000


def _events(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = landing.log_lines(spark, landing_dir, max_files_per_trigger)
    events, _ = raw_json.scan_log_jsonl(lines)
    return events


def _write_result(path: str):
    """A batch writer that replaces the result folder with the complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def plays_per_minute(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    lateness_ms: int = DAY_MS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Valid plays per event-time minute (UTC), without plays more than ``lateness_ms`` late.

    Files with equal arrived_at are one arrival. A play is late when its minute
    ends at or before W - lateness, W being the greatest play time of earlier
    arrivals. Each micro-batch appends its counts per arrival and minute, with
    their greatest play time; which of them were late follows from that small
    table, so the stream keeps no state and may take arrivals in any grouping.
    A replayed batch appends equal rows, of which one counts.
    """
    counts_path = f"{work_dir}/counts"

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = valid_plays(raw_json.scan_log_jsonl(batch, carry=["arrived_at"])[0])
        lines = lines.select("arrived_at", "source_file", "line_no", "ts").distinct()
        minute = (F.col("ts") - F.pmod("ts", F.lit(MINUTE_MS))).alias("minute")
        counts = lines.groupBy("arrived_at", minute).agg(
            F.count(F.lit(1)).alias("plays"), F.max("ts").alias("last_ts")
        )
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(counts_path)

    query = (
        landing.log_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "arrived_at timestamp_ntz, minute bigint, plays bigint, last_ts bigint, batch_id bigint"
    counts = spark.read.schema(schema).parquet(counts_path).distinct()
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    tops = counts.groupBy("arrived_at").agg(F.max("last_ts").alias("_last")).select(
        "arrived_at", F.max("_last").over(earlier).alias("_top")
    )
    late = F.col("minute") + MINUTE_MS <= F.col("_top") - lateness_ms
    return (
        counts.join(tops, "arrived_at")
        .where(F.col("_top").isNull() | ~late)
        .groupBy(epoch_ms_to_timestamp("minute").alias("window_start"))
        .agg(F.sum("plays").alias("plays"))
    )


def active_users(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct logged-in listeners per UTC day; nothing is dropped as late."""
    events = _events(spark, landing_dir, max_files_per_trigger)
    seen = events.where(
        F.col("ts").isNotNull()
        & (F.col("auth") == "Logged In")
        & F.col("userId").isNotNull()
        & (F.col("userId") != "")
    ).select(utc_date("ts").alias("activity_date"), "userId")
    counted = (
        seen.dropDuplicates(["activity_date", "userId"])
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).cast("long").alias("active_users"))
    )
    out = f"{work_dir}/result"
    query = (
        counted.writeStream.outputMode("complete")
        .foreachBatch(_write_result(out))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("activity_date date, active_users bigint").parquet(out)


def session_windows(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    gap_ms: int = SESSION_GAP_MS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Listening sessions by inactivity gap per listener; no play is dropped as late.

    A late play can join two sessions long after they were seen, so sessions
    are not final until the input is. Each micro-batch appends its valid,
    de-duplicated plays to a play table (replacing its own partition on a
    replay); sessions are then cut over the whole table.
    """
    plays_path = f"{work_dir}/plays"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = valid_plays(raw_json.scan_log_jsonl(batch)[0]).dropDuplicates(["source_file", "line_no"])
        (
            rows.select(F.col("userId").alias("user_id"), "ts", F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(plays_path)
        )

    query = (
        landing.log_lines(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    plays = spark.read.schema("user_id string, ts bigint, batch_id bigint").parquet(plays_path)
    return sessionize(plays, gap_ms)
