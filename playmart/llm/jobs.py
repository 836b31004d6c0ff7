"""Runnable corpus jobs: each takes a session and the folder holding the input tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``pages`` (page_id, url) as ``<table>.parquet``. Every job
covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    alignment,
    decontaminate,
    language_id,
    language_model,
    licenses,
    mixing,
    ngram_join,
    quality_rules,
    repeated_text,
    shards,
    token_store,
    url_filter,
)
from playmart.llm.shared import read_table

#: The rules for crawled pages: host and path prefix, and what becomes of the pages they fit.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = shards.shard_documents(read_table(spark, sf_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document is taken so that its source reaches its share of the words."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"), weights=(5, 2, 1), most=3)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    samples = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents, samples)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("best").alias("lang_pred"), "score",
        F.col("lang").isNotNull().alias("sure"),
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold benchmark passages, exact or slightly edited."""
    return decontaminate.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.8 or more."""
    return ngram_join.similar_documents(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that occur earlier are removed."""
    left = repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the longest URL rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), rules)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in documents."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into stored byte planes and read each document's ids back."""
    return token_store.read_tokens(token_store.write_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path()))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each text is, by a language model learned from four fifths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = language_model.score_documents(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer meet those of a piece tokenizer in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.alignment_summary(read_table(spark, sf_dir, "documents"), *paths)
