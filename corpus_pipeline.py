"""From raw documents to a shuffled, sharded training corpus.

Each stage reads what the one before it kept: documents in a known language, one
of each group of near-duplicates, none that hold benchmark passages, repeated to
the target language weights, and dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontaminate, language_id, mixing, sharding, simhash
from ledgerlake.llm.corpus import read_corpus
from ledgerlake.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the labels teach."""
    return language_id.drop_unknown_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, root, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of under-represented languages up to their target weights."""
    return mixing.repeat_to_targets(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shuffle the corpus and add each row's shard and slot."""
    return sharding.assign_shards(docs, ["doc_id"])


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_languages),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written once to the shared checkpoint folder."""
    docs = read_corpus(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), "corpus")
    return STAGES[-1][1](spark, docs, root)
