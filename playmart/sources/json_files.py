"""Reading a folder tree of JSON files into the rows that the parsers take.

Song files are read whole, log files line by line. A large log file is split
over many tasks: each task counts the lines of its own piece, and a small table
of pieces says how many lines come before each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.schemas import LOG_INBOX, SONG_INBOX
from playmart.session import stage


def _files(spark: SparkSession, root: str, folder: str, whole: bool) -> DataFrame:
    """Text of every ``.json`` file at any depth below ``root/folder``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    text = reader.text(f"{root.rstrip('/')}/{folder}", wholetext=whole, lineSep=None if whole else "\n")
    arrived = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text.select(_below(spark, root).alias("source_file"), arrived.alias("arrived_at"), "value", "_metadata")


def _below(spark: SparkSession, root: str) -> Column:
    """The path of a row's file below ``root``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    top = system.makeQualified(jpath).toUri().getPath().rstrip("/") + "/"
    # File paths come percent-encoded; a plus sign in them stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, top) + F.lit(len(top)), F.length(path))


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Song files below ``root/song_data``: source_file, arrived_at and body."""
    return _files(spark, root, "song_data", whole=True).select(
        "source_file", "arrived_at", F.col("value").alias("body")
    ).select(*SONG_INBOX.fieldNames())


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the log files below ``root/log_data``: source_file, line_no from 1, arrived_at and line.

    Lines are written once with their place in the piece that a task read, so
    that numbering them does not depend on reading the files twice alike.
    """
    lines = _files(spark, root, "log_data", whole=False).select(
        "source_file", "arrived_at", F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_piece"), F.monotonically_increasing_id().alias("_row"),
    )
    lines = stage(lines, "log-lines")
    pieces = lines.groupBy("source_file", "_piece").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    numbered = lines.join(pieces, ["source_file", "_piece"]).withColumn("line_no", number)
    return numbered.select(*LOG_INBOX.fieldNames())
