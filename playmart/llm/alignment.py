"""Links the tokens of two tokenizers that cover the same bytes of a text.

Each tokenizer's tokens and the bytes they cover form a sparse matrix A or B, a
row for each token. The product A·Bᵀ then has an entry for every two tokens with
bytes in common. Other columns give other links: the last byte of each token
links tokens that end together, and the group that a token lies in links all
tokens between two places where both tokenizers end a token.

A byte-level tokenizer (A) meets a piece tokenizer (B) that marks spaces and puts
one before the text, so A is given the text with a space before it. Special tokens
have no meaning in texts. A text that is null or empty, or whose tokens don't give
back its bytes, has no tokens. Repeated rows are texts like any other, and an
empty table gives no row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.shared import runs
from playmart.session import stage

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that a byte-level vocabulary writes as themselves; the others follow from code point 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BATCH_BYTES = 1 << 22

LINKS = ("ends", "bytes", "groups")
ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, shared: int>>"
PROFILE = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " pairs array<long>, counts array<long>"
)


class Sparse(NamedTuple):
    """A matrix of ones in compressed rows: row i has the columns from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Sparse:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Sparse(starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def multiply(a: Sparse, b: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries (row, column, value) of a·b: each row of a adds up the rows of b that it names."""
    sizes = b.starts[a.columns + 1] - b.starts[a.columns]
    ends = np.cumsum(sizes)
    column = b.columns[np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - (ends - sizes), sizes)]
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    entry = row * b.width + column
    if (np.diff(entry) < 0).any():
        entry = np.sort(entry)
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    entry, value = entry[first], np.diff(first, append=len(entry))
    return entry // max(b.width, 1), entry % max(b.width, 1), value


def incidence(ends: np.ndarray, groups: np.ndarray, kind: str) -> Sparse:
    """Tokens by the bytes they cover, the byte they end with, or the group they lie in."""
    size = int(ends[-1]) if len(ends) else 0
    each = np.arange(len(ends) + 1)
    if kind == "bytes":
        return Sparse(np.concatenate([[0], ends]), np.arange(size), size)
    if kind == "ends":
        return Sparse(each, ends - 1, size)
    return Sparse(each, np.searchsorted(groups, ends), len(groups))


class Encoders:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        others = [b for b in range(256) if b not in PRINTED]
        byte_of = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = {
            bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special
        }
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.a_path, self.a_slow = byte_path, None
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            table[i] = token
        self.a_bytes = pa.array(table, pa.binary())
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = pa.array(
            [
                bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(pieces)
            ],
            pa.binary(),
        )

    def _a_ids(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a very long run of white space
            if self.a_slow is None:
                self.a_slow = Tokenizer.from_file(self.a_path)
                self.a_slow.encode_special_tokens = True
            return np.array(self.a_slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of both tokenizers for the same texts."""
        a = [self._a_ids(" " + text) for text in texts]
        b = self.b.encode(texts, num_threads=1)
        b_ids = np.fromiter(chain.from_iterable(b), np.int32)
        return (
            Tokens(np.concatenate([*a, np.zeros(0, np.uint32)]).astype(np.int32), np.array([*map(len, a)], int), self.a_bytes),
            Tokens(b_ids, np.array([*map(len, b)], int), self.b_bytes),
        )


@cache
def encoders(byte_path: str, piece_path: str) -> Encoders:
    """One pair of encoders for each worker process."""
    return Encoders(byte_path, piece_path)


class Tokens(NamedTuple):
    """The token ids of several texts in a row, the number of each text's tokens, and the tokens' bytes."""

    ids: np.ndarray
    lengths: np.ndarray
    table: pa.Array

    def joined(self) -> pa.Array:
        """Each text's bytes as its tokens give them."""
        return join(self.table.take(pa.array(self.ids)), self.lengths)

    def kept(self, texts: np.ndarray) -> Tokens:
        return Tokens(self.ids[np.repeat(texts, self.lengths)], self.lengths[texts], self.table)

    def ends(self) -> np.ndarray:
        """Where each token ends, in bytes from the first text's start."""
        return np.cumsum(pc.binary_length(self.table).to_numpy()[self.ids], dtype=np.int64)

    def text(self) -> np.ndarray:
        """The number of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def join(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive strings joined, so many at a time."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type))


def encoded(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[tuple]:
    """Runs of documents: their ids, which of them have tokens, and the tokens of those."""
    for batch in batches:
        for lo, hi in runs(pc.fill_null(pc.binary_length(batch["text"]), 0), BATCH_BYTES):
            texts = pc.fill_null(batch["text"].slice(lo, hi - lo), "")
            a, b = encoders(byte_path, piece_path).encode(texts.to_pylist())
            given = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
            whole = pc.and_(pc.equal(a.joined(), given), pc.equal(b.joined(), given))
            whole = pc.and_(whole, pc.greater(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)
            yield batch["doc_id"].slice(lo, hi - lo), whole, a.kept(whole), b.kept(whole)


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places where both tokenizers end a token; each closes a group."""
    return np.intersect1d(a, b, assume_unique=True)


def align(documents: DataFrame, byte_path: str, piece_path: str, kind: str = "bytes") -> DataFrame:
    """Both tokenizers' ids for every text, and the links between their positions.

    ``kind`` says what links two tokens: common ``bytes`` (``shared`` counts
    them), ``ends`` at the same byte, or ``groups``. Returns doc_id, a_ids, b_ids
    and links (a, b: positions from 0, shared).
    """
    if kind not in LINKS:
        raise ValueError(f"kind must be one of {LINKS}, not {kind!r}")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole, a, b in encoded(batches, byte_path, piece_path):
            a_ends, b_ends = a.ends(), b.ends()
            groups = common_ends(a_ends, b_ends)
            left, right, shared = multiply(incidence(a_ends, groups, kind), incidence(b_ends, groups, kind).transposed())
            text = a.text()[left]
            firsts = [np.cumsum(t.lengths) - t.lengths for t in (a, b)]
            links = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in (left - firsts[0][text], right - firsts[1][text], shared)],
                names=["a", "b", "shared"],
            )
            columns = [(a.ids, a.lengths), (b.ids, b.lengths), (links, np.bincount(text, minlength=len(a.lengths)))]
            lists = []
            for values, lengths in columns:
                sizes = np.zeros(len(whole), np.int64)
                sizes[whole] = lengths
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists.append(pa.ListArray.from_arrays(offsets, pa.array(values)))
            yield pa.RecordBatch.from_arrays([ids, *lists], names=["doc_id", "a_ids", "b_ids", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, ALIGNED)


@cache
def _written(size: int) -> pa.Array:
    """Each id as decimal digits before a comma, then before a bar, then before a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])


def written_groups(a: Tokens, b: Tokens, a_ends: np.ndarray, b_ends: np.ndarray, groups: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A and of B, in order."""
    size = max(len(a.table), len(b.table))
    a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
    last = np.searchsorted(a_group, np.arange(len(groups)), "right")
    earlier = np.searchsorted(b_group, np.arange(len(groups)))
    code = np.empty(len(a.ids) + len(b.ids), np.int64)
    code[np.arange(len(a.ids)) + earlier[a_group]] = a.ids + size * (a_ends == groups[a_group])
    code[np.arange(len(b.ids)) + last[b_group]] = b.ids + 2 * size * (b_ends == groups[b_group])
    text = join(_written(size).take(pa.array(code)), a.lengths + b.lengths)
    return pc.utf8_slice_codeunits(text, 0, -1)


def profile(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per document: its tokens, groups, links of tokens that end together, and linked id pairs with their counts.

    An id pair is one number: A's id times 2^32 plus B's.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole, a, b in encoded(batches, byte_path, piece_path):
            a_ends, b_ends = a.ends(), b.ends()
            groups = common_ends(a_ends, b_ends)
            left, right, _ = multiply(incidence(a_ends, groups, "ends"), incidence(b_ends, groups, "ends").transposed())
            n = len(a.lengths)
            text = a.text()[left]
            # Texts are in order, so a pair's text and ids sort as one number below 2^63.
            pair = (text * len(a.table) + a.ids[left]) * len(b.table) + b.ids[right]
            pair, counts = np.unique(pair, return_counts=True)
            of, b_id = pair // len(b.table), pair % len(b.table)
            of, a_id = of // len(a.table), of % len(a.table)
            sizes = np.zeros((5, len(whole)), np.int64)
            group_text = np.searchsorted(np.cumsum(np.bincount(a.text(), np.diff(a_ends, prepend=0), n)), groups)
            sizes[:, whole] = [
                a.lengths, b.lengths, np.bincount(group_text, minlength=n), np.bincount(text, minlength=n),
                np.bincount(of, minlength=n),
            ]
            written = pa.array([None] * len(whole), pa.string())
            written = pc.replace_with_mask(written, pa.array(whole), written_groups(a, b, a_ends, b_ends, groups))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[4])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in ((a_id << 32) + b_id, counts)]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, sizes[:4]), written, *lists],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "counts"],
            )

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, PROFILE)
    return counted.withColumn("groups", F.when(F.col("groups").isNull(), "").otherwise(F.sha2("groups", 256)))


def pair_counts(profiles: DataFrame) -> DataFrame:
    """pair, n (its links in all documents) and best: whether no pair with the same B id has more."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, index = np.unique(batch["pairs"].flatten().to_numpy(), return_inverse=True)
            n = np.bincount(index, batch["counts"].flatten().to_numpy(), len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    summed = profiles.select("pairs", "counts").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    summed = stage(summed.withColumn("b_id", F.col("pair").bitwiseAND((1 << 32) - 1)), "linked-pairs")
    highest = summed.groupBy("b_id").agg(F.max("n").alias("highest"))
    return summed.join(highest, "b_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def alignment_summary(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How well each document's tokens of one tokenizer predict those of the other.

    Returns doc_id, n_a, n_b, n_groups, n_links (tokens that end together),
    n_best (links to the A id that the B id meets most often in all documents),
    count_sum (the links' counts in all documents, summed) and groups_sha256, a
    hash of the written groups.

    Of two tokens that end together one is the end of the other, so the number of
    different pairs is at most the length of all tokens in both vocabularies.
    That table of counts is small whatever the corpus, and goes to every task.
    """
    profiles = stage(profile(documents, byte_path, piece_path), "token-links")
    known = pair_counts(profiles).orderBy("pair").toPandas()
    pairs, n, best = (known[c].to_numpy() for c in ("pair", "n", "best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(pairs, batch["pairs"].flatten().to_numpy())
            links = batch["counts"].flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (links * best[at], links * n[at])]
            columns = [*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links"))]
            columns += [*(pa.array(np.diff(s, prepend=0).astype(np.int64)) for s in sums), batch["groups"]]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return profiles.mapInArrow(
        weigh,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
