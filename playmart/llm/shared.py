"""Helpers shared by the corpus operators: input tables, row positions, word patterns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.session import stage

#: Runs of the six ASCII white-space characters; everything between them is a word.
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def place(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``: each row's position from 0 within its group, in the given order.

    The rows are sorted over all partitions by range, so a group of any size
    spreads over many tasks; only the row counts per partition and group are
    summed across tasks. ``order`` must tell the rows of a group apart for
    reruns to agree. A null group is a group like any other.
    """
    by_range = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    held = stage(
        by_range.withColumn("_part", F.spark_partition_id()).withColumn(
            "_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        ),
        "placed",
    )
    parts = held.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    same = (held["_part"] == parts["_p"]) & held[group].eqNullSafe(parts["_g"])
    return held.join(parts, same).select(
        *[held[c] for c in rows.columns],
        (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"),
    )


def runs(sizes: pa.Array | np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows of at most the given size together; a larger row is a run of its own."""
    ends = np.cumsum(np.asarray(sizes, np.int64))
    lo = 0
    while lo < len(ends):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + most, "right")))
        yield lo, hi
        lo = hi
