"""Exact removal of repeated byte strings across a corpus, by sparse suffix sorting.

A byte goes if it lies in a string of ``WIDTH`` bytes that also starts earlier:
in a document with a smaller id, or earlier in the same one. Sorting every
suffix of a corpus would move many times its size, so only suffixes that can
have a twin are sorted.

1. Every string of ``WIDTH`` bytes has an anchor: the leftmost of its q-grams
   with the smallest hash. Equal strings have equal anchors at the same place.
   Consecutive strings mostly share their anchor; such a run is a segment.
2. The hashes of all anchors meet by value; a segment whose anchor occurs
   nowhere else has no repeated string and is done.
   Of equal segments, by a second hash, the earliest stays and the others are
   repeated throughout.
3. If different segments with one anchor remain, their bytes meet, and the
   suffixes that start in them are put in order deep-shallow: multikey quicksort
   on some bytes at a time to a shallow depth, then a blind trie for each group
   with a longer common prefix. Suffixes that agree in ``WIDTH`` bytes end up
   together, and all but the earliest are repeated.

A null text counts as empty; texts below ``WIDTH`` bytes have nothing to remove.
Rows with one id are documents of their own, in the order of their texts'
hashes, and a null id comes last; so of equal rows one keeps its text. Strings
are judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import runs
from playmart.session import stage

WIDTH, GRAM = 100, 48
SIDE = (WIDTH - GRAM) // 2
SHALLOW, WORD = 32, 16
BATCH_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 32) - 1)


@dataclass
class Segments:
    """Runs of strings with one anchor: row of the text, first and last start, anchor's place, hashes of both."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray
    content: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """A polynomial hash of the q-gram at each place, put together from parts of 1, 2, 4, ... bytes."""
    part, size, gram, covered = data.astype(np.uint64), 1, None, 0
    while True:
        if GRAM & size:
            if gram is None:
                gram = part
            else:
                rest = part[covered:]
                gram = gram[: len(rest)] * np.uint64(pow(_BASE, size, 1 << 64)) + rest
            covered += size
        if covered == GRAM:
            return gram.copy()
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def segments(data: np.ndarray, ends: np.ndarray) -> Segments:
    """The segments of texts that lie one after another in ``data``; places count from each text's start."""
    size = max(0, len(data) - WIDTH + 1)
    if not size:
        return Segments(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2)
    gram = _grams(data)
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(29)
    # The hash above, the place below: a minimum is the leftmost smallest.
    least, span, step = (gram & ~_LOW) | np.arange(len(gram), dtype=np.uint64), WIDTH - GRAM + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:size], least[span - step : span - step + size])
    anchor = (least & _LOW).astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    row = np.repeat(np.arange(len(ends)), ends - starts)[:size]
    whole = np.arange(size) + WIDTH <= ends[row]
    new = np.flatnonzero(whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])]))
    stop = np.flatnonzero(whole & np.concatenate([(anchor[1:] != anchor[:-1]) | ~whole[1:] | (row[1:] != row[:-1]), [True]]))
    base, end = starts[row[new]], stop + WIDTH
    content = (stop - new).astype(np.uint64)
    for place in (new, np.minimum(new + GRAM, end - GRAM), np.maximum(end - 2 * GRAM, new), end - GRAM):
        content = content * np.uint64(_BASE) + gram[place]
    return Segments(row[new], new - base, stop - base, anchor[new] - base, gram[anchor[new]], content)


def _texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and ends of runs of texts."""
    for lo, hi in runs(pc.fill_null(pc.binary_length(texts), 0), BATCH_BYTES):
        raw = [t.as_py() or b"" for t in pc.fill_null(texts.slice(lo, hi - lo), "").cast(pa.binary())]
        yield lo, np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw])


def _common(a: bytes, b: bytes) -> int:
    """The length of the common prefix of two strings of one length."""
    if a == b:
        return len(a)
    differ = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (differ.bit_length() + 7) // 8


def blind_trie(texts: list[bytes], group: list[int]) -> Iterator[list[int]]:
    """The group in order, equal texts together, comparing each text with one other in full.

    An inner node has the place where its texts first differ and a child for
    each byte there. A new text goes down by those bytes alone to some leaf;
    the common prefix with that leaf's text tells where the new leaf belongs.
    """
    root: list = [None, [group[0]]]
    for new in group[1:]:
        text, node = texts[new], root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        shared = _common(text, texts[node[1][0]])
        if shared == len(text):
            node[1].append(new)
            continue
        other = texts[node[1][0]][shared]
        node = root
        while node[0] is not None and node[0] < shared:
            node = node[1][text[node[0]]]
        if node[0] == shared:
            node[1][text[shared]] = [None, [new]]
        else:
            node[:] = [shared, {other: [*node], text[shared]: [None, [new]]}]
    stack = [root]
    while stack:
        node = stack.pop()
        if node[0] is None:
            yield node[1]
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def deep_shallow(texts: list[bytes]) -> Iterator[list[int]]:
    """Texts of one length in order, as lists of the indexes of equal texts."""
    stack = [(list(range(len(texts))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            yield group
        elif depth >= SHALLOW:
            yield from blind_trie(texts, group)
        elif group:
            pivot = texts[group[len(group) // 2]][depth : depth + WORD]
            less, same, more = [], [], []
            for i in group:
                word = texts[i][depth : depth + WORD]
                (same if word == pivot else less if word < pivot else more).append(i)
            stack += [(more, depth), (same, depth + WORD), (less, depth)]


def _repeated_in(group: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """doc, start and end of the repeated parts of segments (doc, start, anchor's place, bytes) with one anchor."""
    earliest: dict[bytes, tuple[int, int]] = {}
    sides: dict[tuple[bool, bytes], list[bytes]] = {}
    for doc, start, anchor, data in sorted(group, key=lambda x: x[:2]):
        if data in earliest:
            yield doc, start, start + len(data)
            continue
        earliest[data] = doc, start
        # A repeated string reaches this far beyond the anchor on one side at least.
        if anchor >= SIDE:
            sides.setdefault((False, data[anchor - SIDE : anchor]), []).append(data)
        if len(right := data[anchor + GRAM : anchor + GRAM + SIDE]) == SIDE:
            sides.setdefault((True, right), []).append(data)
    places, texts = [], []
    for data in {data for alike in sides.values() if len(alike) > 1 for data in alike}:
        doc, start = earliest[data]
        for k in range(len(data) - WIDTH + 1):
            places.append((doc, start + k))
            texts.append(data[k : k + WIDTH])
    for equal in deep_shallow(texts):
        if len(equal) > 1:
            for doc, start in sorted(places[i] for i in equal)[1:]:
                yield doc, start, start + WIDTH


def _deal(buckets: int, columns: dict[str, np.ndarray], key: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the bytes of its part of every column."""
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = {n: [p.tobytes() for p in np.split(c[order], cuts)] for n, c in columns.items()}
    numbers = pa.array(bucket[order][np.concatenate([[0], cuts])])
    return pa.RecordBatch.from_arrays([numbers, *(pa.array(p, pa.binary()) for p in parts.values())], names=["bucket", *parts])


#: Of a repeated segment: its start and end. Of one to compare with others: its anchor's place.
_FOUND = "doc_id long, start int, end int, anchor int"


def _meet_anchors(documents: DataFrame, buckets: int) -> DataFrame:
    """The segments that repeat an earlier one, and those whose anchor also occurs in different ones."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for lo, data, ends in _texts(batch["text"]):
                found = segments(data, ends)
                if len(found.gram):
                    place = np.stack([found.first, found.last + WIDTH, found.anchor], axis=1).astype(np.int32)
                    columns = {"gram": found.gram, "content": found.content, "doc": ids[lo + found.row], "place": place}
                    yield _deal(buckets, columns, found.gram)

    def meet(table: pa.Table) -> pa.Table:
        kinds = {"gram": np.uint64, "content": np.uint64, "doc": np.int64, "place": np.int32}
        gram, content, doc, place = (np.frombuffer(b"".join(table[n].to_pylist()), t) for n, t in kinds.items())
        start, end, anchor = place.reshape(-1, 3).T
        order = np.lexsort((start, doc, content, gram))
        gram, content, doc, start, end, anchor = (x[order] for x in (gram, content, doc, start, end, anchor))
        first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        copy = np.concatenate([[False], (gram[1:] == gram[:-1]) & (content[1:] == content[:-1])])
        different = np.add.reduceat((~copy).astype(np.int64), first)
        compared = ~copy & np.repeat(different > 1, np.diff(first, append=len(gram)))
        kept = copy | compared
        return pa.table(
            {"doc_id": doc[kept], "start": start[kept], "end": end[kept]}
            | {"anchor": pa.array(anchor[kept], pa.int32(), mask=copy[kept])}
        )

    sent = documents.mapInArrow(send, "bucket int, gram binary, content binary, doc binary, place binary")
    return sent.groupBy("bucket").applyInArrow(meet, _FOUND)


def _repeated_spans(documents: DataFrame, buckets: int) -> DataFrame:
    """doc_id, start and end of repeated parts; ``documents`` has the shared ``anchors``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = []
            for lo, data, ends in _texts(batch["text"]):
                found, raw = segments(data, ends), data.tobytes()
                wanted = [set(a) for a in batch["anchors"].slice(lo, len(ends)).to_pylist()]
                base = np.concatenate([[0], ends])
                columns = (found.row, found.first, found.last, found.anchor, found.gram)
                for row, first, last, anchor, gram in zip(*(c.tolist() for c in columns), strict=True):
                    if anchor in wanted[row]:
                        start = int(base[row]) + first
                        bucket, name = gram % buckets, gram - (1 << 63)
                        data_here = raw[start : start + last - first + WIDTH]
                        rows.append((bucket, name, ids[lo + row], first, anchor - first, data_here))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["bucket", "gram", "doc_id", "start", "anchor", "bytes"],
            )

    def meet(table: pa.Table) -> pa.Table:
        groups: dict[int, list[tuple[int, int, int, bytes]]] = {}
        for gram, *entry in zip(*(table[n].to_pylist() for n in ("gram", "doc_id", "start", "anchor", "bytes")), strict=True):
            groups.setdefault(gram, []).append(tuple(entry))
        spans = sorted(span for group in groups.values() if len(group) > 1 for span in _repeated_in(group))
        merged: list[list[int]] = []
        for doc, start, end in spans:
            if merged and merged[-1][0] == doc and start <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([doc, start, end])
        doc, start, end = zip(*merged, strict=True) if merged else ((), (), ())
        return pa.table(
            {"doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())}
        )

    sent = documents.mapInArrow(send, "bucket int, gram long, doc_id long, start int, anchor int, bytes binary")
    return sent.groupBy("bucket").applyInArrow(meet, "doc_id long, start int, end int")


def _cut(documents: DataFrame) -> DataFrame:
    """What is left of each text without its ``spans``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["id"].to_pylist(), batch["text"], batch["spans"].to_pylist(), strict=True):
                data, kept, at, n_spans = text.as_py() or b"", [], 0, 0
                for span in sorted(spans or [], key=lambda s: (s["start"], s["end"])):
                    if span["start"] > at or not n_spans:
                        kept.append(data[at : span["start"]])
                        n_spans += 1
                    at = max(at, span["end"])
                left = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(left), n_spans, left))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return documents.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _ordered(documents: DataFrame) -> DataFrame:
    """id, text and doc_id: a number for each row, in the order of the ids.

    Where the ids tell all rows apart, they are that number. Otherwise the rows
    are sorted and stored with numbers of their own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    if rows.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return rows.withColumn("doc_id", F.col("id"))
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text").asc()]
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(spread.withColumn("doc_id", F.monotonically_increasing_id()), "ordered")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the bytes left) of every document."""
    rows = _ordered(documents)
    texts = rows.select("doc_id", "text")
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stage(_meet_anchors(texts, buckets), "anchors")
    anchors = found.where("anchor is not null").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    compared = _repeated_spans(texts.join(anchors, "doc_id"), buckets)
    spans = found.where("anchor is null").select("doc_id", "start", "end").union(compared)
    spans = stage(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    whole = rows.select("id", "doc_id", F.col("text").cast("binary").alias("text"))
    return _cut(whole.join(spans, "doc_id", "left"))
