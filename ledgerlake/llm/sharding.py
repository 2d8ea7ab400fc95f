"""Reproducible shuffle of a corpus into shards of equal row counts.

Every row gets a global number from its id; a keyed permutation turns it into a
position. Position p lies in shard p mod n at slot p div n, so where a row goes,
and which row lies somewhere, is computed rather than looked up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import read_corpus
from ledgerlake.llm.permutation import FeistelPermutation

SHARDS = 16
SHUFFLE_KEY = 20_240_229
#: Rows are numbered bucket by bucket, so a bucket of rows is sorted in one task.
BUCKETS = 4096


def number_rows(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Add ``row_number`` (0 up, without gaps) and return the number of rows.

    Numbers follow a hash of ``order`` and then ``order`` itself; they depend on
    the data alone, not on files or partitions. Rows equal in ``order`` take
    neighbouring numbers in any order.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    counts = sorted(rows.groupBy("bucket").count().collect())  # BUCKETS rows at most
    starts, total = [], 0
    for bucket, count in counts:
        starts.append((bucket, total))
        total += count
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "bucket int, before long"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    numbered = rows.withColumn("within", within).join(starts, "bucket")
    return numbered.withColumn("row_number", F.col("before") + F.col("within") - 1).drop("bucket", "before", "within"), total


def assign_shards(docs: DataFrame, order: list[str], shards: int = SHARDS, key: int = SHUFFLE_KEY) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, replacing columns of those names.

    Row counts differ by one at most between shards, and slots run from 0 without
    gaps in each. ``order`` names columns that tell rows apart, such as the id;
    nulls and repeated rows are shuffled like any other.
    """
    docs = docs.select(*(c for c in docs.columns if c not in ("shard", "slot")))
    own = docs.columns
    safe = docs.toDF(*(f"c{i}" for i in range(len(own))))  # names that cannot clash with the steps' own
    numbered, total = number_rows(safe, [F.col(f"c{own.index(c)}") for c in order])
    permutation = FeistelPermutation(total, key)

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.slots(numbers.to_numpy()))

    placed = numbered.withColumn("position", position("row_number"))
    return placed.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(own)),
        (F.col("position") % shards).cast("int").alias("shard"),
        F.expr(f"position div {shards}").alias("slot"),
    )


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
