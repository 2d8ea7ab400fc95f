"""Shared helpers of the corpus operators: table reads, ASCII folding and Arrow text access."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
#: Maps UTF-8 text to words between spaces without moving any byte: A-Z lower-cased; digits, a-z and non-ASCII bytes stay.
WORD_BYTES = bytes(
    b + 32 if chr(b) in string.ascii_uppercase
    else b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits
    else 32
    for b in range(256)
)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table under ``root``; only Spark opens the path, so it may lie in any store."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def numbered_columns(docs: DataFrame) -> DataFrame:
    """The same columns named c0, c1 and so on, so that an operator's own columns cannot clash with them."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` does just that to text that is all ASCII and is much faster than
    ``translate``, which other text needs because ``lower`` would change its
    accented capitals too.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``buckets``: the fixed train and held-out split."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; null counts as empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array and the n + 1 offsets between them; null counts as empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that working arrays stay small beside the texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def with_column(batch: pa.RecordBatch, names: list[str], values: list[pa.Array]) -> pa.RecordBatch:
    """The batch with more columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, *names])


def training_sample(rows: DataFrame, per_label: int, label: str, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, or all it has, chosen by a hash of the id.

    The choice depends on the ids and the label counts alone, so a repeated run
    fits the same model. Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == r[label], F.lit(per_label / r["count"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1_000_000)) < share * 1_000_000)
