"""Language identification by compression.

Every language has a zstandard dictionary of sample text. A text is normalised
(lower case, anything but letters becomes a space), cut into pieces and
compressed with each dictionary; the language whose dictionary gives the
smallest total wins. A small lead over the runner-up is rejected.

A null text or one without a letter has no language (``und``, score 0). Equal
totals go to the language with more training texts, then by name. Repeated rows
get equal answers and an empty table an empty result. Without any labelled text
every answer is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL, PIECE_BYTES = 5, 1024
#: Put before each piece: with it even a few words are stored compressed, so totals can differ.
PADDING = b" " * 128
_OTHER = regex.compile(r"\P{L}+")


def normalise(text: str | None) -> bytes:
    """Lower-case letters with single spaces between the words; empty without any letter."""
    return _OTHER.sub(" ", (text or "").lower()).strip().encode("utf-8", "replace")


def train(
    labelled: DataFrame, sample_texts: int = 800, sample_chars: int = 2000, dictionary_bytes: int = 110_000
) -> dict[str, bytes]:
    """Sample text for each value of ``lang``, most frequent language first.

    The sample is bounded: per language ``sample_texts`` distinct texts, those
    with the smallest hashes, of which at most the first ``sample_chars``
    characters are used, and ``dictionary_bytes`` in all. Each text gets an
    equal share of those; what short texts leave goes to longer ones. Null texts
    and languages are skipped.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    texts = known.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    counts = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    least = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = texts.withColumn("rank", least).where(F.col("rank") <= sample_texts).select("lang", "hash").collect()
    picked = {(r["lang"], r["hash"]) for r in chosen}
    if not picked:
        return {}
    wanted = known.where(F.xxhash64("text").isin([h for _, h in picked]))
    start = F.substring("text", 1, sample_chars)
    rows = wanted.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.min(start).alias("start")).collect()
    samples: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in rows:
        if (row["lang"], row["hash"]) in picked:
            samples[row["lang"]].append(normalise(row["start"]))
    return {lang: _fill(texts, dictionary_bytes) for lang, texts in samples.items()}


def _fill(texts: list[bytes], size: int) -> bytes:
    """The starts of all texts, shortest first, in equal shares of ``size`` bytes."""
    parts: list[bytes] = []
    for waiting, text in zip(range(len(texts), 0, -1), sorted(texts, key=lambda t: (len(t), t)), strict=True):
        parts.append(text[: max(0, size // waiting - 1)])
        size -= len(parts[-1]) + 1
    return b" ".join(parts)


class Classifier:
    """Compares the compressed sizes of a text under each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages, self.compressors = list(samples), []
        for sample in samples.values():
            known = zstandard.ZstdCompressionDict(sample or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
            )

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and its lead: by how much smaller it is than the runner-up, from 0 to 1."""
        data = normalise(text)
        if not data or not self.languages:
            return UNKNOWN, 0.0
        pieces = [PADDING + data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors], float)
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        return self.languages[best], float(1 - sizes[best] / rest.min()) if len(rest) else 1.0


def identify(documents: DataFrame, samples: dict[str, bytes], least_lead: float = 0.01) -> DataFrame:
    """doc_id, best (closest language), score (its lead, 0 to 1) and lang for every document.

    ``lang`` is null where the lead is below ``least_lead``.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(samples)
        for batch in batches:
            answers = [model(text.as_py()) for text in batch["text"]]
            best, score = pa.array([a for a, _ in answers], pa.string()), pa.array([s for _, s in answers], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], best, score], names=["doc_id", "best", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(classify, f"doc_id {kind}, best string, score double")
    sure = (F.col("best") == UNKNOWN) | (F.col("score") >= least_lead)
    return found.withColumn("lang", F.when(sure, F.col("best")))
