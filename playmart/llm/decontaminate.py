"""Benchmark passages in documents, found with the q-gram lemma.

An occurrence of a passage of m characters with at most k edits shares at least
m + 1 - q - k * q of its q-grams with the passage, and all of them lie within k
diagonals of each other. Shared q-grams are counted per passage in overlapping
bands of diagonals, each twice as wide as the edit budget; only bands that
reach the bound are verified, by an alignment that stays inside the band.

Text and passages are compared as lower-case ASCII letters, digits and other
characters, with runs of white space and ASCII punctuation as one space. The
benchmark is taken in blocks of bounded size, each a pass over all documents.
A passage too short to have enough q-grams for its edits is allowed fewer, and
one shorter than a q-gram is looked up whole, between spaces. A null or empty
text holds no passage, and a null or empty passage is never found. Repeated rows
are judged one by one and repeated passages are found separately.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q, EDITS = 12, 0.05
BLOCK_CHARS, TABLE_BITS = 1_000_000, 20
#: Added to diagonals, so that none is negative: more than any text's length.
SHIFT = 1 << 32
MATCHES = "doc_id long, item_id long, start long, end long, edits int"

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_FOLD = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(), b" " * len(_SEPARATORS) + string.ascii_lowercase.encode()
)


def fold(text: str | None) -> bytes:
    """The form in which texts are compared."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_FOLD).split())


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q-gram at each position."""
    n = max(0, len(data) - Q + 1)
    code = np.zeros(n, np.uint64)
    for k in range(Q):
        code = code * np.uint64(0x9E3779B97F4A7C15) + data[k : k + n]
    return code ^ (code >> np.uint64(29))


@dataclass
class Index:
    """The q-grams of a block of passages, sorted, with their passages and positions."""

    items: list[tuple[int, bytes, int, int]]  # id, folded text, edit budget, least shared q-grams
    codes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    present: np.ndarray
    short: ahocorasick.Automaton  # passages below a q-gram, with a space at each end

    @classmethod
    def of(cls, passages: list[tuple[int, str | None]], edits: float) -> Index:
        items, short = [], {}
        for key, text in passages:
            data = fold(text)
            if 0 < len(data) < Q:
                short.setdefault(f" {data.decode('latin-1')} ", []).append(len(items))
            budget = max(0, min(int(len(data) * edits), len(data) // Q - 1))
            items.append((key, data, budget, len(data) + 1 - Q - budget * Q))
        words = ahocorasick.Automaton()
        for padded, numbers in short.items():
            words.add_word(padded, (len(padded) - 2, numbers))
        words.make_automaton()
        grams = [_grams(np.frombuffer(data, np.uint8)) for _, data, _, _ in items]
        codes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        at = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << TABLE_BITS, bool)
        present[codes >> np.uint64(64 - TABLE_BITS)] = True
        return cls(items, codes[order], item[order].astype(np.int64), at[order].astype(np.int64), present, words)

    def search(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """item number, start, end and edits of the passages in folded text."""
        if len(self.short):
            for last, (size, numbers) in self.short.iter(f" {data.decode('latin-1')} "):
                yield from ((number, last - 1 - size, last - 1, 0) for number in numbers)
        codes = _grams(np.frombuffer(data, np.uint8))
        where = np.flatnonzero(self.present[codes >> np.uint64(64 - TABLE_BITS)])
        found = codes[where]
        first, last = np.searchsorted(self.codes, found), np.searchsorted(self.codes, found, "right")
        count = last - first
        where, first, count = where[count > 0], first[count > 0], count[count > 0]
        if not len(where):
            return
        ends = np.cumsum(count)
        hit = np.arange(ends[-1]) + np.repeat(first - (ends - count), count)
        item, position = self.item[hit], np.repeat(where, count)
        diagonal = position - self.at[hit] + SHIFT
        width = np.array([budget + 1 for _, _, budget, _ in self.items])[item]
        # Band b covers the diagonals from b to b + 2 widths, so that each run of a width lies in one.
        band = diagonal // width
        keys = np.concatenate([item << 40 | band, item << 40 | np.maximum(band - 1, 0)])
        bands, shared = np.unique(keys, return_counts=True)
        least = np.array([x[3] for x in self.items])
        for key in bands[shared >= least[bands >> 40]]:
            number, band = int(key >> 40), int(key & (1 << 40) - 1)
            _, passage, budget, _ = self.items[number]
            low = band * (budget + 1) - SHIFT
            if match := align(passage, data, low, low + 2 * (budget + 1), budget):
                yield number, *match


def align(passage: bytes, text: bytes, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """start, end and edits of the passage's best place in the text on the diagonals low to high, within the budget.

    Row by row over the passage; each row holds one value per diagonal: the
    edits so far and, packed below them, the start they belong to.
    """
    exact = text.find(passage, max(0, low), max(0, high + len(passage)))
    if exact >= 0:
        return exact, exact + len(passage), 0
    far = 1 << 60
    step = 1 << 40
    row = {d: d for d in range(max(low, 0), min(high, len(text)) + 1)}
    for i, letter in enumerate(passage):
        new: dict[int, int] = {}
        for d in range(low, high + 1):
            j = i + d
            if j < -1 or j >= len(text):
                continue
            same = row.get(d, far) + (0 if j >= 0 and text[j] == letter else step) if j >= 0 else far
            best = min(same, row.get(d + 1, far) + step, new.get(d - 1, far) + step)
            if best < far:
                new[d] = best
        row = new
        if not row or min(row.values()) >> 40 > budget:
            return None
    edits, start, diagonal = min((cost >> 40, cost & step - 1, d) for d, cost in row.items())
    return (start, diagonal + len(passage), edits) if edits <= budget else None


def find_passages(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """doc_id, item_id, start, end and edits of every benchmark passage in a document.

    ``edits`` is the share of a passage's characters that may differ. start and
    end count characters (UTF-8 bytes) of the folded text; a passage is
    reported once for a document, at its best place.
    """
    found = documents.sparkSession.createDataFrame([], MATCHES)
    for passages in _blocks(benchmark):
        found = found.unionByName(_scan(documents, passages, edits))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The passages with their ids, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scan(documents: DataFrame, passages: list[tuple[int, str | None]], edits: float) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index.of(passages, edits)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                best: dict[int, tuple[int, int, int]] = {}
                for number, start, end, cost in index.search(fold(text.as_py())):
                    best[number] = min(best.get(number, (cost, start, end)), (cost, start, end))
                rows += [(doc, index.items[n][0], start, end, cost) for n, (cost, start, end) in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "item_id", "start", "end", "edits"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, MATCHES)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were.

    A passage of one short word drops nothing, as any text may use that word.
    Rows are filtered where they are read, whatever their ids.
    """
    for passages in _blocks(benchmark):
        telling = [(key, text) for key, text in passages if len(data := fold(text)) >= Q or b" " in data]
        documents = _without(documents, telling, edits)
    return documents


def _without(documents: DataFrame, passages: list[tuple[int, str | None]], edits: float) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index.of(passages, edits)
        for batch in batches:
            clean = [next(index.search(fold(text.as_py())), None) is None for text in batch["text"]]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
