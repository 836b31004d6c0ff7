"""URL rules held in Bloom filter cascades: exact answers from a few bits per rule.

A cascade is a list of Bloom filters. The first holds the listed keys; the
second holds the other keys of the corpus that the first lets through by
mistake; the third holds the listed keys that the second lets through, and so
on until a level makes no mistake. The corpus's complete set of keys is known
when the cascade is built, so every later lookup of one of them is exact and
needs no join with the list.

A rule is ``host/path``: it fits its host and all subdomains when the URL's
path starts with the rule's path. A URL's keys are therefore its host suffixes
combined with its path prefixes of the lengths that rules have.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import ascii_lower, let
from playmart.session import stage

#: Bits used of each byte: a byte below 128 is one ASCII character, which ``ascii`` reads back.
BYTE_BITS = 7


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits, packed seven to a byte, and its number of hash functions."""

    bits: bytes
    hashes: int
    seed: int


def _positions(key: Column, size: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + k), key), F.lit(size)) for k in range(hashes)]


def _holds(level: Level, key: Column) -> Column:
    """Whether the level lets a key through."""
    packed = F.lit(level.bits)

    def is_set(at: Column) -> Column:
        byte = F.substring(packed, (F.floor(at / BYTE_BITS) + 1).cast("int"), F.lit(1)).cast("string")
        return F.getbit(F.ascii(byte), (at % BYTE_BITS).cast("int")) == 1

    positions = _positions(key, len(level.bits) * BYTE_BITS, level.hashes, level.seed)
    return reduce(lambda a, b: a & b, [is_set(p) for p in positions])


def _fill(keys: DataFrame, count: int, bits_per_key: float, hashes: int, seed: int) -> Level:
    """A Bloom filter over the column ``key``; its bits are set by an aggregate over all keys."""
    n_bytes = max(1, int(count * bits_per_key) // BYTE_BITS + 1)
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), n_bytes * BYTE_BITS, hashes, seed))).alias("at"))
    masks = at.groupBy(F.floor(F.col("at") / BYTE_BITS).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("at") % BYTE_BITS).cast("int"))).alias("mask")
    )
    bits = bytearray(n_bytes)
    for row in masks.toLocalIterator():
        bits[row["byte"]] = row["mask"]
    return Level(bytes(bits), hashes, seed)


def build_cascade(
    listed: DataFrame, universe: DataFrame, bits_per_key: float = 16, hashes: int = 4, max_levels: int = 64
) -> list[Level]:
    """Fit a cascade that is exact for every key of ``universe``; both tables have a column ``key``.

    Nulls are no keys and repeated keys count once. What reaches the driver are
    the filters alone: about two bytes for each listed key. Only the keys that
    a level mistakes are compared with the list.
    """
    inside = stage(listed.where(F.col("key").isNotNull()).select("key").distinct(), "listed")
    others = universe.where(F.col("key").isNotNull()).select("key").distinct()
    levels: list[Level] = []
    held, against = inside, None
    while (count := held.count()) and len(levels) < max_levels:
        levels.append(_fill(held, count, bits_per_key, hashes, len(levels)))
        passed = (others if against is None else against).where(_holds(levels[-1], F.col("key")))
        if against is None:
            passed = passed.join(inside, "key", "left_anti")
        held, against = stage(passed, "mistaken"), held
    if count:
        raise ValueError(f"the cascade still errs after {max_levels} levels; give it more bits per key")
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed: the first level without it decides."""
    verdict = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        verdict = F.when(~_holds(levels[depth], key), F.lit(depth % 2 == 1)).otherwise(verdict)
    return verdict


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://`` or for a null URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def _keys(labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit a row's ``host`` and ``path``, the longest first."""

    def suffixes(parts: Column) -> Column:
        deepest = F.greatest(F.lit(1), F.size(parts) - (labels - 1))
        return F.transform(
            F.sequence(deepest, F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
        )

    usable = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    pairs = F.flatten(
        F.transform(
            let(F.split("host", r"\."), suffixes),
            lambda host: F.transform(usable, lambda n: F.concat(host, F.substring(F.col("path"), F.lit(1), n))),
        )
    )
    ranked = F.array_sort(F.transform(pairs, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.transform(ranked, lambda x: x["key"])


def judge_urls(
    pages: DataFrame, rules: DataFrame, bits_per_key: float = 16, hashes: int = 4
) -> DataFrame:
    """page_id, host, path, the longest ``rule`` that fits and its ``verdict`` for every page.

    ``rules`` has the columns ``rule`` (``host/path``) and ``verdict`` (``allow``
    or ``block``). Rules of equal length go by code point. A page that no rule
    fits, a null URL among them, is allowed and has a null rule. A rule listed
    with both verdicts blocks.
    """
    rules = rules.where(F.instr("rule", "/") > 0)
    shape = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("length"),
    )
    bounds = shape.agg(F.max("labels").alias("labels"), F.collect_set("length").alias("lengths")).first()
    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not bounds["lengths"]:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = _keys(bounds["labels"], sorted(bounds["lengths"]))
    universe = stage(parsed.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    blocked, allowed = (
        build_cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe, bits_per_key, hashes)
        for v in ("block", "allow")
    )

    def ruled(key: Column) -> Column:
        return F.when(contains(blocked, key), F.lit("block")).when(contains(allowed, key), F.lit("allow"))

    found = F.transform(keys, lambda k: F.struct(k.alias("rule"), ruled(k).alias("verdict")))
    best = F.get(F.filter(found, lambda x: x["verdict"].isNotNull()), F.lit(0))
    return parsed.withColumn("_best", best).select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"),
    )
