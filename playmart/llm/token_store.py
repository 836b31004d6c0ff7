"""Token ids stored as compressed byte planes, and read back.

Texts are encoded in ascending doc_id order. A chunk holds the ids of one or
more whole documents, cut into blocks of a fixed number of ids; each block is
transposed so that the lowest bytes of its ids stand together, then the next
bytes, and each plane is compressed with zstandard. A chunk's row also has its
index: the documents, their lengths, and where the chunk starts in its part.
Chunks are rows of a Parquet table, so Spark's committer keeps half-written
parts out and any store that Spark reaches can hold them.

A null text is encoded like an empty one: it has the end id alone. Repeated
rows are stored as often as they occur. An empty table gives no chunk.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.shared import runs
from playmart.session import stage

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
CHUNK = (
    "part int, chunk int, start long, doc_ids array<long>, lengths array<long>,"
    " blocks array<struct<n_ids: int, planes: array<binary>>>"
)
TOKENS = "doc_id long, part int, start long, n_tokens long, ids_crc32 long"

#: Text encoded at once, so that its repeated words are looked up once.
BATCH_CHARS = 1 << 23


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer folds case, drops white space, and always splits there and
    between a letter and a mark, so a text's ids are those of its words and
    marks in order. Ids of words seen before come from a cache of bounded size.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_file(path), most_words
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _codes(self, new: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new words in order, and the number of each word's ids."""
        if letters:  # each has one closing id, so they can be encoded as one text
            text = self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids
            ids = np.fromiter(text, np.uint32, len(text))
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(new):
                return ids, np.diff(ends, prepend=0)
        found = [code.ids for code in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths

    def _learn(self, new: list[str]) -> None:
        for letters in (True, False):
            group = [word for word in new if word.isalpha() == letters]
            for at in range(0, len(group), 20_000):
                part = group[at : at + 20_000]
                ids, lengths = self._codes(part, letters)
                self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
                self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of each text's ids."""
        if len(self.known) > self.most:
            self._forget()
        texts = pc.fill_null(texts, "")
        plain = pc.ascii_lower(texts)
        # Special tokens count only as they are written, so a text that may hold one keeps its case.
        for token in self.special:
            plain = pc.if_else(pc.match_substring(plain, token), texts, plain)
        spaced = pc.replace_substring_regex(plain, r"([a-z])([.,;:!?])", r"\1 \2")
        lists = pc.ascii_split_whitespace(spaced)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = number[coded.indices.to_numpy()]
        first, length = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(length)
        at = np.arange(length.sum()) + np.repeat(first - (ends - length), length)
        stops = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return self.ids[at], np.diff(np.concatenate([[0], ends])[stops])


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and worker process."""
    return WordEncoder(path)


def pack(ids: np.ndarray) -> list[dict]:
    """Blocks of byte planes; planes that are zero throughout a block's end are left out."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4")
        planes = block.view(np.uint8).reshape(-1, 4).T
        used = max((k + 1 for k in range(4) if planes[k].any()), default=1)
        blocks.append({"n_ids": len(block), "planes": [compress(planes[k].tobytes()) for k in range(used)]})
    return blocks


def unpack(blocks: list[dict]) -> np.ndarray:
    """The ids of a chunk's blocks."""
    expand = zstandard.ZstdDecompressor().decompress
    out = []
    for block in blocks:
        planes = np.zeros((4, block["n_ids"]), np.uint8)
        for k, plane in enumerate(block["planes"]):
            planes[k] = np.frombuffer(expand(plane), np.uint8)
        out.append(np.ascontiguousarray(planes.T).view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int = 2, name: str = "tokens") -> DataFrame:
    """Encode every text and store the chunks; returns the stored table.

    ``tokenizer`` is the path of a tokenizer file that drops white space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for lo, hi in runs(pc.fill_null(pc.binary_length(batch["text"]), 0), BATCH_CHARS):
                found, lengths = encoder(tokenizer).encode(batch["text"].slice(lo, hi - lo))
                found, lengths = np.insert(found, np.cumsum(lengths), end_id), lengths + 1
                ends = np.concatenate([[0], np.cumsum(lengths)])
                docs = batch["doc_id"].slice(lo, hi - lo)
                for a, b in runs(lengths, CHUNK_IDS):
                    row = {"part": part, "chunk": chunk, "start": start, "lengths": lengths[a:b].tolist()}
                    row |= {"doc_ids": docs.slice(a, b - a).to_pylist(), "blocks": pack(found[ends[a] : ends[b]])}
                    yield pa.RecordBatch.from_pylist([row], schema=_CHUNK_ARROW)
                    chunk, start = chunk + 1, start + int(ends[b] - ends[a])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return stage(ordered.sortWithinPartitions("doc_id").mapInArrow(encode, CHUNK), name)


_CHUNK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("chunk", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
    ]
)


def read_tokens(chunks: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from stored chunks."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["blocks"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], [row["part"]] * len(sums), starts + row["start"], row["lengths"], sums]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    parts = chunks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(F.col("part").alias("_part")).agg(F.sum("n").alias("n"))
    before = before.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    rows = chunks.mapInArrow(decode, TOKENS)
    return rows.join(before, rows["part"] == before["_part"]).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"
    )
