"""Prepares a training corpus: from raw documents to stored token ids.

``run`` applies the stages in order to the ``documents`` table of a folder. Each
stage gets what its predecessor kept, written as Parquet and read again; all but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import decontaminate, mixing, ngram_join, quality_rules, token_store
from playmart.llm.jobs import tokenizer_path
from playmart.llm.shared import read_table
from playmart.session import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return ngram_join.keep_one_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target asks for."""
    return mixing.take_mix(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each stored document's place, number of ids and checksum, read back from the stored ids."""
    return token_store.read_tokens(token_store.write_tokens(docs, tokenizer_path()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_targets),
    ("token output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
