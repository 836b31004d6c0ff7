"""Headerless tab-separated staging files, written and read back by position.

The options make the round trip lossless: nulls are written as ``\\N`` and
empty strings as ``""``; a text that starts with a backslash gets another, so
that the text ``\\N`` is no null; values holding tabs, newlines or quotes are quoted
with ``"`` doubled inside; white space is never trimmed; doubles are written
in their shortest exact form and timestamps with milliseconds. The read side
parses quoted multi-line values and fails on a malformed row instead of
guessing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
#: A file with quoted line ends is read by one task, so its rows are limited.
FILE_ROWS = 250_000
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "sep": "\t",
    "header": "false",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TS_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def _texts(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Rows with ``change`` applied to every text that starts with a backslash."""
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns(
        {c: F.when(F.col(f"`{c}`").startswith("\\"), change(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c in texts}
    )


def sink_tsv(rows: DataFrame, path: str) -> None:
    """Write rows as headerless TSV files in a new folder ``path``, at most ``FILE_ROWS`` rows in a file."""
    marked = _texts(rows, lambda text: F.concat(F.lit("\\"), text))
    marked.write.options(**_COMMON, emptyValue='""', maxRecordsPerFile=FILE_ROWS).mode("errorifexists").csv(path)


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read TSV files by position into ``schema``."""
    rows = (
        spark.read.options(**_COMMON, multiLine="true", mode="FAILFAST", emptyValue="")
        .schema(schema)
        .csv(path)
    )
    return _texts(rows, lambda text: F.substring(text, 2, (1 << 31) - 1))


def tsv_roundtrip(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as TSV at ``path`` and read them back with their own schema."""
    sink_tsv(rows, path)
    return scan_tsv(rows.sparkSession, path, rows.schema)
