"""Groups spelling variants: each word with the frequent word that it differs from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes at most two letter counts by one, so the squared
distance of the words' letter counts is at most two. The search takes four steps.

1. A word's letters are cut into parts. An edit touches one part, so near words
   of equal or adjacent lengths agree in all the other parts: they share a block.
2. Inside the blocks, products of letter-count matrices give the squared distance
   of every two words at once.
3. Pairs at most two apart are verified letter by letter.
4. A block that holds too many words is cut into more parts, which it shares less
   often, until single letters are left. No pair is lost, at any size.

Words are maximal runs of Latin letters with A-Z lower-cased. A null text has
none, repeated rows count as often as they occur, and an empty table gives no row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import stage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words a task counts before it passes them on.
HELD_WORDS = 1_000_000
#: Words of one block, and rows of one task.
BLOCK_WORDS, TASK_ROWS = 4096, 200_000
TILE = 256


def count_words(documents: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch["text"]).to_pylist():
                held.update(LETTERS.findall(text or ""))
                if len(held) > HELD_WORDS:
                    yield as_batch(held)
                    held = Counter()
        yield as_batch(held)

    def as_batch(held: Counter[str]) -> pa.RecordBatch:
        counts = [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(counts, names=["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame, parts: int) -> DataFrame:
    """Each word in every block it may share with a near word: block, longer, word, n.

    Blocks hold words of one length and, marked ``longer``, of the next. The key
    is the word without one part; a longer word's part has one letter more.
    """
    length = F.length("word") - F.col("longer").cast("int")
    edge = lambda part: F.floor(part * F.col("shorter") / parts).cast("int")
    dealt = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("longer"))
    dealt = dealt.select("*", length.alias("shorter"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = dealt.where(edge(F.col("part")) < edge(F.col("part") + 1))
    head = F.substring("word", F.lit(1), edge(F.col("part")))
    tail = F.substring("word", edge(F.col("part") + 1) + F.col("longer").cast("int") + 1, F.length("word"))
    return dealt.select(F.xxhash64("shorter", "part", head, tail).alias("block"), "longer", "word", "n")


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


def letter_counts(words: list[str]) -> np.ndarray:
    """One row for each word, one column for each letter that occurs."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(row * len(letters) + column, minlength=len(words) * len(letters))
    return counts.reshape(len(words), len(letters)).astype(np.float32)


def _near_in_blocks(table: pa.Table) -> pa.Table:
    """The near pairs inside the blocks of one task."""
    table = table.sort_by("block")
    block, longer = table["block"].to_numpy(), table["longer"].to_numpy()
    words = table["word"].to_pylist()
    ends = np.searchsorted(block, block, "right")
    left, right = [], []
    for lo in range(0, len(words), TILE):
        hi = min(lo + TILE, len(words))
        end = ends[hi - 1]
        counts = letter_counts(words[lo:end])
        square = (counts * counts).sum(axis=1)
        apart = square[: hi - lo, None] + square - 2 * (counts[: hi - lo] @ counts.T)
        fits = (apart <= 2) & (block[lo:hi, None] == block[lo:end]) & ~(longer[lo:hi, None] & longer[lo:end])
        a, b = np.nonzero(np.triu(fits, 1))
        for i, j in zip((a + lo).tolist(), (b + lo).tolist(), strict=True):
            if one_edit(words[i], words[j]):
                left.append(i)
                right.append(j)
    a, b = table.take(pa.array(left, pa.int64())), table.take(pa.array(right, pa.int64()))
    return pa.table({"a": a["word"], "n_a": a["n"], "b": b["word"], "n_b": b["n"]})


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: every near word of every one of the distinct ``words`` (word, n)."""
    spark = words.sparkSession
    parts, found = 2, None
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    while True:
        dealt = _blocks(words, parts)
        crowded = dealt.groupBy("block").count().where(F.col("count") > BLOCK_WORDS)
        # Blocks of single letters hold no more words than the alphabet allows.
        crowded = stage(crowded.select("block"), "crowded-blocks") if parts < longest else crowded.limit(0)
        split = parts < longest and not crowded.isEmpty()
        fitting = dealt.join(crowded, "block", "left_anti") if split else dealt
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * parts * words.count() // TASK_ROWS)
        task = F.pmod("block", F.lit(tasks)).alias("task")
        pairs = fitting.select("*", task).groupBy("task").applyInArrow(
            _near_in_blocks, "a string, n_a long, b string, n_b long"
        )
        found = pairs if found is None else found.unionByName(pairs)
        if not split:
            break
        words = stage(dealt.join(crowded, "block", "left_semi").select("word", "n").distinct(), "crowded-words")
        parts *= 2
    ways = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    return found.select(ways.alias("way")).select("way.*").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """word and root: where the links from word to form end. Links must not form a circle."""
    at = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(at.join(onward, "root", "left").select("word", "root", "next"), "roots")
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        at = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(documents: DataFrame, least_letters: int = 6, least_n: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of some length and frequency, with the word it is probably a variant of.

    A word's form is its most frequent near word (of equals the first in
    code-point order), if that is at least ``ratio`` times as frequent. Returns
    word, form, root (the last of the forms reached from the word), n, n_near
    (its near words) and form_n.
    """
    words = count_words(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_n))
    words = stage(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    fits = -F.col("best.n") >= ratio * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n"),
    )
    known = stage(known, "forms")
    return known.join(follow(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
