"""Token ids of a corpus in training order, as fixed-stride binary shards.

Each document is encoded and cut into sequences of equal length. A keyed
permutation gives every sequence a global slot; consecutive slots lie in the same
shard, one after the other, so training reads files from front to back and can
resume at any slot by arithmetic.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import read_corpus
from ledgerlake.llm.permutation import FeistelPermutation
from ledgerlake.session import materialize

SEQUENCE_TOKENS = 512
SEQUENCES_PER_SHARD = 16_384
ORDER_KEY = 77_003
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Splits text into the pieces that the byte-pair vocabulary was made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file; the id after its last rank ends a document and fills its last sequence."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _sequences(docs: DataFrame, rank_file: str, length: int) -> DataFrame:
    """(doc_id, part, n_tokens, token_ids) and the place of each row in its task's output."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, row = load_encoding(rank_file), TaskContext.get().partitionId(), 0
        end = encoding.n_vocab
        for batch in batches:
            for start in range(0, len(batch), 256):  # keeps the encoded ids of few documents at once
                ids, parts, sizes, payload = [], [], [], []
                for doc_id, text in zip(*(c.slice(start, 256).to_pylist() for c in batch.columns)):
                    tokens = np.array([*encoding.encode_ordinary(text or ""), end], "<u2")
                    for part, at in enumerate(range(0, len(tokens), length)):
                        piece = tokens[at : at + length]
                        ids.append(doc_id)
                        parts.append(part)
                        sizes.append(len(piece))
                        payload.append(np.pad(piece, (0, length - len(piece)), constant_values=end).tobytes())
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(sizes, pa.int32()),
                    pa.array(payload, pa.binary()), pa.array(np.full(len(ids), task, np.int32)),
                    pa.array(np.arange(row, row + len(ids))),
                ], ["doc_id", "part", "n_tokens", "token_ids", "task", "row"])
                row += len(ids)

    return docs.mapInArrow(encode, "doc_id long, part int, n_tokens int, token_ids binary, task int, row long")


def training_order(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS, per_shard: int = SEQUENCES_PER_SHARD, key: int = ORDER_KEY) -> DataFrame:
    """Return every sequence of ``docs`` with its slot, ordered by slot inside one partition per shard.

    Columns: slot, shard, byte_offset (in the shard), doc_id, part (of the
    document), n_tokens, token_ids (``length`` little-endian unsigned 16-bit ids).
    A document's tokens end with one end id; its last sequence is filled up with
    more of them. Null and empty texts give that id alone. Encoded sequences are
    written once to the shared checkpoint folder and numbered as they lie there,
    so retried tasks see the same numbers.
    """
    encoded = materialize(
        _sequences(docs.select(F.col(doc_id).cast("long"), F.col(text)), rank_file, length), "sequences", compression="zstd"
    )
    counts = sorted(encoded.groupBy("task").count().collect())  # one row per task that wrote
    before = dict(zip((task for task, _ in counts), np.cumsum([0] + [n for _, n in counts]).tolist()))
    total = sum(n for _, n in counts)
    permutation = FeistelPermutation(total, key)

    @F.pandas_udf("long")
    def slot(task: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(permutation.slots((task.map(before) + row).to_numpy()))

    placed = encoded.withColumn("slot", slot("task", "row")).withColumn("shard", F.expr(f"int(slot div {per_shard})"))
    return placed.repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("slot").select(
        "slot", "shard", (F.col("slot") % per_shard * (2 * length)).alias("byte_offset"),
        "doc_id", "part", "n_tokens", "token_ids",
    )


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``training_order`` as one binary file per shard and return (shard, n_sequences, file).

    ``folder`` is a path or URI that all executors reach. A shard is written under
    a name of its own attempt and then renamed, so a retried task leaves the same file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        out, count, shard = None, 0, None
        for batch in batches:
            for number, payload in zip(batch.column("shard").to_pylist(), batch.column("token_ids").to_pylist()):
                if out is None:
                    shard, name = number, f"{root}/shard-{number:06d}.bin"
                    store.create_dir(root)
                    out = store.open_output_stream(f"{name}.{TaskContext.get().taskAttemptId()}")
                out.write(payload)
                count += 1
        if out is not None:
            out.close()
            store.move(f"{name}.{TaskContext.get().taskAttemptId()}", name)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n_sequences": [count], "file": [name]})

    return ordered.select("shard", "token_ids").mapInArrow(write, "shard int, n_sequences long, file string")


def read_slots(folder: str, start: int, stop: int, length: int = SEQUENCE_TOKENS,
               per_shard: int = SEQUENCES_PER_SHARD) -> Iterator[np.ndarray]:
    """The sequences of slots ``start`` to ``stop`` - 1 in order, from the files of ``write_shards``."""
    store, root = pafs.FileSystem.from_uri(folder)
    while start < stop:
        shard, first = divmod(start, per_shard)
        count = min(stop - start, per_shard - first)
        with store.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
            file.seek(first * 2 * length)
            for _ in range(count):
                yield np.frombuffer(file.read(2 * length), "<u2")
        start += count


def training_order_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences in training order; the vocabulary lies in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return training_order(read_corpus(spark, root, "documents"), rank_file)
