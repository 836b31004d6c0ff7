"""Mix sources to target weights by systematic sampling.

Each source gets a share of the words by its weight. A document's expected
copies are its source's target over the source's size; they are summed up over
the source's documents in order of size, one random offset is added, and the
document is taken once for each whole number that its part of the sum crosses.
With that order, the words taken differ from the target by about one document
at most. The sums are kept in binary fractions of whole numbers, so reruns and
clusters of any size agree to the row.

A null text has no words; a null source is a source of its own, ordered last;
a source without words has the target 0 and gives nothing. Repeated rows count
as documents of their own.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import WORD_GAP, place
from playmart.session import stage

#: Expected copies are whole multiples of one over this.
UNIT_BITS = 30


def word_count():
    """The number of words of the column ``text``."""
    trimmed = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(trimmed, WORD_GAP, "")).cast("long")


def targets(sizes: dict[str | None, int], weights: list[float], most: float) -> dict[str | None, float]:
    """Each source's target: its weight's share of all words, up to ``most`` times its size.

    What sources cannot take is shared among the others by weight, again and
    again until no target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        left, shares = total - sum(full.values()), sum(weight[s] for s in free)
        share = {s: left * weight[s] / shares for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def mix_sources(
    documents: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3, seed: int = 17, carry: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken (words) for every document.

    ``weights`` go to the sources by code point, repeating. The driver holds one
    number for each source, as the weights do. The columns named in ``carry``
    come first in the result.
    """
    rows = stage(documents.select(*carry, "doc_id", "source", word_count().alias("size")), "counted")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if not sizes:
        return rows.select(
            *carry, "doc_id", "size", F.col("size").alias("source_size"), F.col("size").cast("double").alias("target"),
            F.col("size").alias("copies"), F.col("size").alias("taken"),
        )
    unit = 1 << UNIT_BITS
    aims = targets(sizes, list(weights), most)
    plan = [(s, n, float(aims[s]), int(aims[s] / n * unit) if n else 0) for s, n in sizes.items()]
    plan = documents.sparkSession.createDataFrame(plan, "_source string, source_size long, target double, rate long")
    placed = place(rows.withColumn("_tie", F.xxhash64("doc_id")), "source", ["size", "_tie", "doc_id", *carry])
    offset = random.Random(seed).randrange(unit)
    # Only the sum's fraction matters; keeping it below one avoids any overflow.
    start = ((F.col("place") % unit) * (F.col("rate") % unit) + offset) % unit
    copies = F.floor((start + F.col("rate")) / unit).cast("long")
    return (
        placed.join(plan, placed["source"].eqNullSafe(plan["_source"]))
        .withColumn("copies", copies)
        .select(
            *carry, "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
        )
    )


def take_mix(documents: DataFrame, weights: list[float] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """The mix itself: every row as often as it is taken, with its columns as they were.

    Rows are told apart by a stored number, as ids can be repeated or null.
    """
    rows = stage(documents.withColumn("_number", F.monotonically_increasing_id()), "numbered")
    chosen = mix_sources(rows, weights, most, seed, carry=("_number",)).where(F.col("copies") > 0)
    chosen = chosen.select("_number", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return rows.join(chosen, "_number").select(*documents.columns)
