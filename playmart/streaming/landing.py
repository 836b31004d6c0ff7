"""File-stream sources over landing folders.

A landing folder receives Parquet files of raw inbox rows as they arrive: log
lines (source_file, line_no, arrived_at, line) or whole song files
(source_file, arrived_at, body), one landing file per arrival. Spark's file
source takes new files in modification-time order and remembers in its
checkpoint which files it has taken, so each file is processed once even
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import LOG_INBOX, SONG_INBOX


def _stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def log_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of arriving raw log lines."""
    return _stream(spark, landing_dir, LOG_INBOX, max_files_per_trigger)


def song_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of arriving raw song files."""
    return _stream(spark, landing_dir, SONG_INBOX, max_files_per_trigger)
