"""Balanced shards: contiguous runs of text groups under the smallest possible capacity.

Documents with equal texts form an atomic group. The few largest groups go first,
each into the shard that holds least. All others stand in the order of their
text's hash; the smallest capacity that lets the shards hold them in that order,
beside what they hold already, is found by binary search, each try filling shards
greedily, and the shards are cut there.

The driver never sees all groups. It searches a histogram of the hash range,
then asks only for finer parts of the blocks in which a cut can still fall,
until those blocks are single groups; the capacity found is exact.

A null text has no bytes and counts as equal to an empty one; every row has one
byte for its end. With fewer groups than shards, the last shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import place
from playmart.session import stage

FIRST_BITS, MORE_BITS = 14, 10
#: Large groups that are placed by size, for each shard.
LARGE = 16


@dataclass
class Blocks:
    """Consecutive parts of the hash range: size up to their end, and whether one group; and what each shard holds."""

    ends: list[int]
    single: list[bool]
    held: list[int]

    def fill(self, capacity: int, divisible: bool) -> tuple[list[int], bool]:
        """The block at which each greedy shard ends, and whether all blocks found room.

        ``divisible``: blocks of several groups may be cut anywhere, which no
        real cut can beat; else no block is cut.
        """
        at, stops = 0, []
        for held in self.held:
            room = max(0, capacity - held)
            stop = bisect_right(self.ends, at + room)
            if divisible and stop < len(self.ends) and not self.single[stop]:
                at += room
            elif stop:
                at = max(at, self.ends[stop - 1])
            stops.append(stop)
        return stops, stops[-1] == len(self.ends)

    def least(self, divisible: bool) -> int:
        """The smallest capacity at which all blocks find room."""
        low, high = 0, self.ends[-1] + max(self.held)
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fill(middle, divisible)[1] else (middle + 1, high)
        return low


def _histogram(groups: DataFrame, bits: int) -> dict[int, tuple[int, int, bool]]:
    """By the hash's leading bits: last key, size, and whether there is one group."""
    lead = F.shiftright("key", 64 - bits)
    rows = groups.groupBy(lead.alias("lead")).agg(
        F.max("key").alias("last"), F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("single")
    )
    return {r["last"]: (r["lead"], r["size"], r["single"]) for r in rows.toLocalIterator()}


def cut_keys(groups: DataFrame, held: list[int]) -> list[int]:
    """The last key of each shard but the last; ``groups`` has one row (key, size) for each group.

    ``held`` is the size that each shard has already.
    """
    bits = FIRST_BITS
    found = _histogram(groups, bits)
    while found:
        order = sorted(found)
        blocks = Blocks(list(accumulate(found[k][1] for k in order)), [found[k][2] for k in order], held)
        capacity = blocks.least(divisible=False)
        near, _ = blocks.fill(blocks.least(divisible=True), divisible=False)
        far, _ = blocks.fill(capacity, divisible=True)
        open_blocks = sorted(
            {
                i
                for a, b in zip(near, far, strict=True)
                for i in range(a, min(b + 1, len(order)))
                if not blocks.single[i]
            }
        )
        if not open_blocks:
            stops, _ = blocks.fill(capacity, divisible=False)
            return [order[stop - 1] if stop else -(1 << 63) for stop in stops[:-1]]
        ranges = [(order[i - 1] if i else None, order[i]) for i in open_blocks]
        ranges = groups.sparkSession.createDataFrame(ranges, "after long, upto long")
        within = (F.col("after").isNull() | (F.col("key") > F.col("after"))) & (F.col("key") <= F.col("upto"))
        bits = min(64, bits + MORE_BITS)
        for i in open_blocks:
            del found[order[i]]
        found |= _histogram(groups.join(F.broadcast(ranges), within, "left_semi"), bits)
    return [-(1 << 63)] * (len(held) - 1)


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (position in the shard from 0) for every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sized",
    )
    groups = stage(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    held, placed = [0] * shards, []
    for row in groups.orderBy(F.desc("size"), "key").limit(LARGE * shards).collect():
        least = held.index(min(held))
        held[least] += row["size"]
        placed.append((row["key"], least))
    large = F.broadcast(documents.sparkSession.createDataFrame(placed, "key long, placed int"))
    cuts = cut_keys(groups.join(large, "key", "left_anti"), held)
    past = sum((F.when(F.col("key") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    numbered = rows.join(large, "key", "left").withColumn("shard", F.coalesce("placed", past).cast("int")).drop("placed")
    return place(numbered, "shard", ["key", "doc_id"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot")
    )

