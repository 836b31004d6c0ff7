"""An n-gram language model by deleted interpolation, learned from a corpus and scoring it.

The probability of a word after its context mixes the relative frequencies of the
n-grams that end in it, from the longest to the single word, and at last an equal
share for each known word and one for all unknown ones. How much an n-gram counts
depends on how often its context occurs: contexts are grouped by the power of two
of their count, and each group has a weight of its own. Expectation maximisation
finds the weights on documents held out from the counts.

Documents are packed into blocks of word codes. A block asks once for each of its
distinct n-grams; the n-grams are dealt out by hash, so a frequent one costs a
task one entry for each block, and no table of the whole corpus ever stands in one
place. To the driver go only sums and, for learning the weights, a histogram whose
size doesn't depend on the corpus.

Words are runs without ASCII white space, with A-Z lower-cased; each document ends
in one end mark, counted as a token. A null text is an empty one. Repeated rows
count and are scored each. With nothing to learn from, all tokens are equally likely.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from playmart.llm.shared import runs
from playmart.session import limit_python_batches, stage

BLOCK_BYTES = 1 << 23
#: N-grams that one task counts.
TASK_GRAMS = 2_000_000
#: Tokens whose probabilities are worked out at once.
SLICE_TOKENS = 1 << 17
#: One in so many learned texts is held out from the counts while the weights are learned.
HELD_OUT = 20
#: Groups of contexts: by the number of binary digits of their count.
GROUPS = 64
#: Histogram bins for each doubling of a likelihood ratio.
BINS = 16

START, END = 0, 1
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
_START_KEY = np.uint64(1)

PACKED = (
    "block long, held_out boolean, learned long, doc_ids array<long>, learn array<boolean>,"
    " lengths array<long>, words binary, codes binary"
)
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


class Totals(NamedTuple):
    """Tokens learned from, in all and without the held-out documents, and distinct words."""

    tokens: int
    kept: int
    words: int


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _widen(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}" if n else "u1").astype(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and for each key its place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    index = np.empty(len(keys), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], index


def _packed_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words, all texts' codes with start and end marks, and their lengths."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    words = np.fromiter((xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct)) | np.uint64(3)
    index = coded.indices.to_numpy()
    real = np.fromiter(map(bool, distinct), bool, len(distinct))[index]
    stops = np.concatenate([[0], np.cumsum(real)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    ends = stops[1:] + 2 * np.arange(1, len(texts) + 1)
    codes = np.zeros(ends[-1], np.int32)
    lengths = np.diff(ends, prepend=0)
    inner = np.ones(len(codes), bool)
    inner[ends - lengths] = inner[ends - 1] = False
    codes[ends - 1], codes[inner] = END, index[real] + 2
    return np.concatenate([[_START_KEY, np.uint64(2) | _START_KEY], words]).astype(np.uint64), codes, lengths


def pack(documents: DataFrame) -> DataFrame:
    """Blocks of documents (doc_id, text, learn) as word codes; held-out documents have blocks of their own."""

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
        """The rows of one block at a time, however few come in a batch."""
        waiting: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
        for batch in itertools.chain(batches, [None]):
            for held_out, parts in waiting.items():
                if batch is not None:
                    parts.append(batch.filter(pc.equal(batch["held_out"], held_out)))
                if not parts or (batch is not None and sum(p.nbytes for p in parts) < BLOCK_BYTES):
                    continue
                rows = pa.concat_batches(parts)
                cuts = list(runs(pc.fill_null(pc.binary_length(rows["text"]), 0), BLOCK_BYTES))
                # The last block may still grow.
                parts[:] = [rows.slice(cuts.pop()[0])] if batch is not None and cuts else []
                yield from ((held_out, rows.slice(lo, hi - lo)) for lo, hi in cuts)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for held_out, rows in filled(batches):
            words, codes, lengths = _packed_texts(rows["text"])
            learned = int((lengths - 1)[rows["learn"].to_numpy(zero_copy_only=False)].sum())
            columns = [[number], [held_out], [learned], [rows["doc_id"]], [rows["learn"]], [lengths]]
            columns += [[words.tobytes()], [codes.tobytes()]]
            number += 1
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_())]
            types += [pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["block", "held_out", "learned", "doc_ids", "learn", "lengths", "words", "codes"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    held_out = F.col("learn") & (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)
    return documents.withColumn("held_out", held_out).mapInArrow(blocks, PACKED)


class Grams:
    """The n-grams of a block: their distinct keys, and which of them end at each token."""

    def __init__(self, block: dict, order: int, tasks: int):
        self.lengths = np.array(block["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.repeat(np.array(block["learn"], bool), self.lengths)
        words, codes = np.frombuffer(block["words"], np.uint64), np.frombuffer(block["codes"], np.int32)
        place = np.arange(len(codes), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), self.lengths)
        last = words[codes]
        keys, self.at, gram = [words], [codes], last
        for n in range(2, order + 1):
            longer = np.concatenate([last[:1], gram[:-1]])
            longer *= _STEP
            longer += last
            gram = _mix(longer)
            del longer
            whole = place >= n - 1
            # The lowest bit tells single words from longer n-grams.
            distinct, index = _distinct(gram[whole] & ~np.uint64(1))
            at = np.full(len(codes), -1, np.int32)
            at[whole] = index
            keys.append(distinct)
            self.at.append(at)
        self.sizes = [len(k) for k in keys]
        self.keys = np.concatenate(keys)
        self.task = ((self.keys >> np.uint64(2)) % np.uint64(tasks)).astype(np.uint16 if tasks < 1 << 16 else np.int64)
        self.dealt = np.argsort(self.task, kind="stable")

    def counts(self) -> np.ndarray:
        """How often each distinct n-gram occurs in the documents to learn from."""
        return np.concatenate(
            [np.bincount(at[self.learn & (at >= 0)], minlength=n) for at, n in zip(self.at, self.sizes, strict=True)]
        )

    def spread(self, dealt: np.ndarray) -> Iterator[tuple[slice, slice, list[np.ndarray]]]:
        """Counts of the dealt n-grams, brought to the tokens that the n-grams end at.

        They come for some whole documents at a time: their places, those of their tokens, and the counts.
        """
        counts = np.empty_like(dealt)
        counts[self.dealt] = dealt
        parts = [np.append(part, 0) for part in np.split(counts, np.cumsum(self.sizes)[:-1])]
        for lo, hi in runs(self.lengths, SLICE_TOKENS):
            tokens = slice(self.starts[lo], self.starts[hi - 1] + self.lengths[hi - 1])
            yield slice(lo, hi), tokens, [part[at[tokens]] for part, at in zip(parts, self.at, strict=True)]


def count_grams(packed: DataFrame, order: int, tasks: int) -> DataFrame:
    """How often each block's n-grams occur in the whole corpus: block, task, n, counts, kept (without held-out texts).

    A row without a block has the number of distinct words that its task counted.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1).to_pylist()[0]
                grams = Grams(block, order, tasks)
                keys, counts = grams.keys[grams.dealt], grams.counts()[grams.dealt]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(grams.task, minlength=tasks))])
                used = np.flatnonzero(np.diff(cuts))
                spans = [slice(cuts[t], cuts[t + 1]) for t in used]
                columns = [used.astype(np.int32), [block["block"]] * len(used), [block["held_out"]] * len(used)]
                columns += [[keys[s].tobytes() for s in spans], [_narrow(counts[s]) for s in spans]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["task", "block", "held_out", "keys", "counts"]
                )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
        sizes = [len(k) for k in keys]
        counts = np.concatenate([_widen(c, n) for c, n in zip(asked["counts"].to_pylist(), sizes, strict=True)])
        held_out = np.repeat(asked["held_out"].to_numpy(), sizes)
        distinct, index = _distinct(np.concatenate(keys))
        total = np.bincount(index, counts).astype(np.int64)
        kept = total - np.bincount(index, counts * held_out).astype(np.int64)
        words = np.count_nonzero((total > 0) & (distinct & np.uint64(1) > 0) & (distinct != _START_KEY))
        ends = np.cumsum(sizes)[:-1]
        blocks, task = asked["block"].to_pylist(), asked["task"][0].as_py()
        # Only held-out blocks are scored with the kept counts.
        some = zip(np.split(kept[index], ends), asked["held_out"].to_pylist(), strict=True)
        columns = {
            "block": [*blocks, None], "task": [task] * (len(sizes) + 1), "n": [*sizes, words],
            "counts": [*map(_narrow, np.split(total[index], ends)), None],
            "kept": [*(_narrow(k) if held else None for k, held in some), None],
        }
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array(c, t) for (n, c), t in zip(columns.items(), types, strict=True)})

    asked = packed.mapInArrow(ask, "task int, block long, held_out boolean, keys binary, counts binary")
    return asked.groupBy("task").applyInArrow(answer, "block long, task int, n long, counts binary, kept binary")


def _group(counts: np.ndarray) -> np.ndarray:
    """Each context's group: 0 for an unseen one, else the number of binary digits of its count."""
    return np.frexp(counts.astype(np.float64))[1]


def mix(counts: list[np.ndarray], tokens: int, words: int, weights: list[np.ndarray]) -> Iterator[tuple]:
    """From the single word on: each token's context group, relative frequency, and probability so far.

    The last triple has the whole mixture's probability, and a frequency of zero.
    """
    so_far = np.full(len(counts[0]), 1 / (words + 1))
    for n, found in enumerate(counts):
        context = np.full(len(found), tokens) if n == 0 else np.concatenate([[0], counts[n - 1][:-1]])
        group, frequency = _group(context), found / np.maximum(context, 1)
        yield group, frequency, so_far
        if n == len(weights):
            return
        weight = weights[n][group]
        so_far = weight * frequency + (1 - weight) * so_far
    yield np.zeros(len(so_far), int), np.zeros(len(so_far)), so_far


def _answered(table: pa.Table, column: str) -> np.ndarray:
    """A block's answers in the order of its dealt n-grams."""
    rows = table.sort_by("task")
    parts = zip(rows[column].to_pylist(), rows["n"].to_pylist(), strict=True)
    return np.concatenate([_widen(data, n) for data, n in parts])


def best_weight(ratio: np.ndarray, n: np.ndarray, steps: int = 100) -> float:
    """The weight under which tokens with these likelihood ratios are most likely, by expectation maximisation.

    Half an observation for and against keeps the weight between 0 and 1.
    """
    weight = 0.5
    for _ in range(steps):
        share = weight * ratio / (weight * ratio + 1 - weight)
        weight = ((n * share).sum() + 0.5) / (n.sum() + 1)
    return weight


def learn_weights(packed: DataFrame, answers: DataFrame, order: int, tasks: int, totals: Totals) -> list[np.ndarray]:
    """For each n-gram length, the weight of each context group, learned on the held-out documents."""
    held_out = packed.where("held_out").groupBy("block").cogroup(answers.where("kept is not null").groupBy("block"))
    weights: list[np.ndarray] = []

    def ratios(block: pa.Table, found: pa.Table) -> pa.Table:
        grams = Grams(block.to_pylist()[0], order, tasks)
        sums = []
        for _, tokens, counts in grams.spread(_answered(found, "kept")):
            *_, (group, frequency, lower) = mix(counts, totals.kept, totals.words, weights)
            scored = grams.at[0][tokens] != START
            with np.errstate(divide="ignore"):
                level = np.round(BINS * np.log2(frequency / lower)).clip(-BINS * GROUPS)
            table = pa.table({"context": group[scored].astype(np.int32), "level": level[scored].astype(np.int32)})
            sums.append(table.group_by(["context", "level"]).aggregate([([], "count_all")]))
        return pa.concat_tables(sums).rename_columns(["context", "level", "n"])

    for _ in range(order):
        sums = held_out.applyInArrow(ratios, "context int, level int, n long")
        seen = sums.groupBy("context", "level").agg(F.sum("n").alias("n")).toPandas()
        seen["ratio"] = np.where(seen["level"] > -BINS * GROUPS, np.exp2(seen["level"] / BINS), 0.0)
        groups = seen[seen["context"] > 0].groupby("context")
        known = {c: best_weight(rows["ratio"].to_numpy(), rows["n"].to_numpy()) for c, rows in groups}
        # A group without held-out tokens has a weight between those of its neighbours.
        found = np.interp(np.arange(GROUPS), list(known), list(known.values())) if known else np.full(GROUPS, 0.5)
        found[0] = 0
        weights = [*weights, found]
    return weights


def score_documents(documents: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """Score every text by a model learned from the documents for which ``learn`` is true.

    Returns doc_id, learned, n_tokens, n_known (tokens that occur in learned
    documents), train_tokens (all tokens of those), base_score (by smoothed
    frequencies of single words) and score, both as the log10 of the text's
    probability. ``order`` is the length of the longest n-gram.
    """
    limit_python_batches(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn")
    )
    packed = stage(pack(texts), "packed-words")
    tokens = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
    kept = F.sum(F.when(~F.col("held_out"), F.col("learned")).otherwise(0))
    size, learned, kept = (n or 0 for n in packed.agg(tokens, F.sum("learned"), kept).first())
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), order * size // TASK_GRAMS)
    answers = stage(count_grams(packed, order, tasks), "ngram-counts")
    words = answers.where("block is null").agg(F.sum("n")).first()[0] or 0
    totals = Totals(learned, kept, words)
    weights = learn_weights(packed, answers, order, tasks, totals)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        grams = Grams(row, order, tasks)
        known, base, score = np.empty(len(grams.lengths), np.int64), *np.empty((2, len(grams.lengths)))
        for documents, tokens, counts in grams.spread(_answered(found, "counts")):
            *_, (_, _, likely) = mix(counts, totals.tokens, totals.words, weights)
            scored, starts = grams.at[0][tokens] != START, grams.starts[documents] - tokens.start
            smoothed = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
            for sums, x in ((known, counts[0] > 0), (base, np.log10(smoothed)), (score, np.log10(likely))):
                sums[documents] = np.add.reduceat(np.where(scored, x, 0), starts)
        columns = [row["doc_ids"], row["learn"], grams.lengths - 1, known, base, score]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        names = ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})

    asked = answers.where("block is not null").groupBy("block")
    scores = packed.groupBy("block").cogroup(asked).applyInArrow(score, SCORES)
    return scores.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
