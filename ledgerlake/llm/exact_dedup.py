"""Exact duplicates: documents that are equal once ASCII white space is removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import ASCII_SPACE, read_corpus


def squeezed(text: Column) -> Column:
    """The text without any ASCII white space; null becomes empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), ASCII_SPACE, F.coalesce(text, F.lit("")))


def content_hash(text: Column) -> list[Column]:
    """A 128-bit hash as two longs: XXH64 alone, and XXH64 after a constant."""
    return [F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b")]


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hashes=content_hash) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Rows are grouped by the 128-bit hash and, inside a hash, by the bytes of the
    text itself, so texts that merely collide stay apart. Copies are combined
    before the shuffle, so a text that fills a third of the table moves once per
    task. Each row then looks up its group by the hashes and SHA-256 alone.

    Of equal texts the row with the most code points in the original text stays,
    then the one with the smallest id; a row without an id stays only if no copy
    has one. Null and empty texts are equal. Rows that repeat an id and its text
    are one document and share its decision.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("original"),
                       squeezed(F.col(text)).alias("content"))
    key = ["hash_a", "hash_b"]
    best = F.max(F.struct(F.col("doc_id").isNotNull(), F.char_length("original"), (-F.col("doc_id")).alias("negated_id")))
    groups = (
        rows.select("doc_id", "original", "content", *hashes(F.col("content")))
        .groupBy(*key, "content").agg(best.alias("best"), F.count("*").alias("group_size"))
        .select(*key, F.sha2("content", 256).alias("text_sha256"), (-F.col("best.negated_id")).alias("keep_id"), "group_size")
    )
    members = rows.select("doc_id", *hashes(F.col("content")), F.sha2("content", 256).alias("text_sha256"))
    return members.join(groups, [*key, "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate group of every document, and which copy stays."""
    return exact_duplicates(read_corpus(spark, root, "documents"))


#: The same result in SQL, for checking.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER g AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER g AS kept, sha256(content) AS text_sha256
FROM t WINDOW g AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""
