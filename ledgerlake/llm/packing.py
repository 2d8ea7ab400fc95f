"""Pack tokenized documents into as few training sequences as vector best-fit finds.

What a piece of a document takes from a sequence depends on its length alone:
tokens, one document, and attention cost (the square of its length). So the plan
is made from the number of pieces of each length, which is as small for a huge
corpus as for a little one, and covers all of them at once. Pieces are then
numbered within their length and look up their place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.corpus import read_corpus, text_buffer
from ledgerlake.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
#: A worker remembers the ids of between one and two times this many parts of words, none longer than this.
KEYS_KEPT, LONGEST_KEPT = 400_000, 64
#: ASCII signs, letters and digits, Latin letters with accents (but one whose lower case is two characters) and typographic signs.
_PLAIN = "[!-~¡«»¿À-ÖØ-öø-įı-ɏ‐-‧]+"
#: The vocabulary writes bytes that print nothing as the characters from 256 on, in order, and all others as themselves.
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_PART = r"'s|'t|'re|'ve|'m|'ll|'d|\pL+|\d|[^\pL\d]+"


class Capacity(NamedTuple):
    """What a sequence can hold; None sets no limit beyond that of the tokens."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


class Remembered(dict):
    """A function's results; once it holds ``KEYS_KEPT`` keys, those not asked for again are forgotten."""

    def __init__(self, function: Callable[[Any], bytes]):
        self.function, self.older = function, {}

    def __missing__(self, key: Any) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= KEYS_KEPT:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit numbers, from those of their words.

    The vocabulary's pieces never reach across white space, nor across the borders
    between letters, single digits and other signs of a lower-cased word. Words of
    ordinary Latin letters and signs are therefore cut there; all others, and those
    that may hold a special token, are encoded whole.
    """

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.parts = Remembered(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        if "<|" in part or not re.fullmatch(_PLAIN, part):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        else:
            characters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = [token.id for token in self.tokenizer.model.tokenize(characters)]
        return np.array(ids, "<u4").tobytes()

    def _cut(self, words: pa.Array) -> pa.Array:
        """Words cut where the vocabulary would, with a space behind each part."""
        whole = pc.or_(pc.match_substring(words, "<|"), pc.invert(pc.match_substring_regex(words, f"^{_PLAIN}$")))
        return pc.if_else(whole, words, pc.replace_substring_regex(pc.utf8_lower(words), _PART, r"\0 "))

    def _joined(self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """The ids of each text from those of its distinct words, which ``encode`` gets once."""
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        ids = encode(found.dictionary).take(found.indices)
        content, ends = text_buffer(ids)
        edges = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(edges), pa.py_buffer(content)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; none for null."""
        look_up = lambda parts: pa.array(map(self.parts.__getitem__, parts.to_pylist()), pa.large_binary())
        return self._joined(pc.fill_null(texts.cast(pa.large_string()), ""), lambda words: self._joined(self._cut(words), look_up))


@lru_cache(maxsize=1)
def word_ids(vocabulary_file: str) -> WordIds:
    """The ids that this worker process remembers from task to task."""
    return WordIds(vocabulary_file)


def encode_pieces(docs: DataFrame, vocabulary_file: str, doc_id: str = "doc_id", text: str = "text",
                  longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Return (doc_id, piece, start, length, ids): every document's ids and ``end_id``, cut only if longer than ``longest``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Null and empty texts are
    the end id alone. Other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    end, stride = np.array([end_id], "<u4").tobytes(), 4 * longest

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary_file)
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                row, start, ids = [], [], []
                for i, content in enumerate(words.encode(part.column(1))):
                    whole = content.as_py() + end
                    for at in range(0, len(whole), stride):
                        row.append(i)
                        start.append(at // 4)
                        ids.append(whole[at : at + stride])
                starts = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row, pa.int32())), pa.array((starts // longest).astype(np.int32)), pa.array(starts),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ], ["doc_id", "piece", "start", "length", "ids"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class PackingPlan:
    """Vector best-fit, longest pieces first, for counts of pieces by length.

    Each piece goes to the open sequence that it leaves with the smallest residual
    over all capacities (weighted norm, each capacity counted as one), among those
    that can take it under every limit; if none can, a new one is opened. Sequences
    with the same content are one group, so a step places many pieces. The plan is
    a list of runs: pieces ``first`` and following of a length go to consecutive
    sequences, ``each`` to one, from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: Capacity = Capacity(), weights: tuple[float, ...] = (1.0, 0.1, 0.1)):
        self.limits, self.weights = capacity.limits(), np.array(weights)
        self.sequences, self.runs = 0, []
        self.base, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.residual = np.zeros((0, 3), np.int64)
        for length in sorted(counts, reverse=True):
            self._place(length, counts[length])
        runs = np.array(self.runs, np.int64).reshape(-1, 5)
        self.length, self.first, self.sequence, self.each, self.offset = runs[np.lexsort((runs[:, 1], runs[:, 0]))].T

    def _place(self, length: int, count: int) -> None:
        demand = np.array([length, 1, length**2])
        if (demand > self.limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        first = 0
        while first < count:
            left = self.residual - demand
            fits = np.flatnonzero((left >= 0).all(axis=1))
            if not len(fits):
                self._open(-(-(count - first) // int((self.limits // demand).min())))
                continue
            at = fits[(self.weights * (left[fits] / self.limits) ** 2).sum(axis=1).argmin()]
            each = int((self.residual[at] // demand).min())
            full, rest = divmod(count - first, each)
            if full >= self.size[at]:
                first += self._fill(at, length, demand, first, each)
            else:
                if full:
                    self._split(at, full)
                    first += self._fill(at, length, demand, first, each)
                    at = len(self.size) - 1
                if rest:
                    if self.size[at] > 1:
                        self._split(at, 1)
                    first += self._fill(at, length, demand, first, rest)

    def _fill(self, at: int, length: int, demand: np.ndarray, first: int, each: int) -> int:
        """Put ``each`` pieces into every sequence of a group."""
        self.runs.append((length, first, self.base[at], each, self.limits[0] - self.residual[at, 0]))
        self.residual[at] -= each * demand
        return each * int(self.size[at])

    def _split(self, at: int, size: int) -> None:
        """Keep the first ``size`` sequences in the group; the others become a new group, the last one."""
        self.base = np.append(self.base, self.base[at] + size)
        self.size = np.append(self.size, self.size[at] - size)
        self.residual = np.append(self.residual, self.residual[at : at + 1], axis=0)
        self.size[at] = size

    def _open(self, size: int) -> None:
        self.base, self.size = np.append(self.base, self.sequences), np.append(self.size, size)
        self.residual = np.append(self.residual, self.limits[None], axis=0)
        self.sequences += size

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 within the length)."""
        span = int(self.first.max(initial=0)) + int(number.max(initial=0)) + 1
        run = np.searchsorted(self.length * span + self.first, length * span + number, "right") - 1
        bin_, slot = np.divmod(number - self.first[run], self.each[run])
        return self.sequence[run] + bin_, self.offset[run] + slot * length


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), length: str = "length") -> DataFrame:
    """Add ``sequence_id`` (from 0, without gaps) and ``offset`` (gapless from 0 inside a sequence) to every row of ``pieces``.

    All columns are kept, so those two names must be free; ``length`` is 1 or more,
    and a piece that fits no sequence is an error. The pieces are written once to
    the shared checkpoint folder, which fixes their numbers for retried tasks.
    Pieces are numbered within a length by parts of the input, so a length that
    most of them share is spread over many tasks.
    """
    names = pieces.columns
    stored = materialize(pieces.select(
        F.struct(*names).alias("row"), F.col(length).cast("long").alias("size"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("nth")), "pieces", compression="zstd")
    counts = materialize(stored.groupBy("size", "part").agg(F.count("*").alias("n")), "piece-counts")
    plan = PackingPlan({r["size"]: r.n for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)  # bounded by the lengths that fit a sequence

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), shared.value.places(size.to_numpy(), number.to_numpy()))))

    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy("nth")) - 1
    numbered = stored.join(counts.select("size", "part", before.alias("before")), ["size", "part"]) \
        .select("row", "size", (F.col("before") + inside).alias("number"))
    return numbered.withColumn("place", place("size", "number")).select(*(F.col("row")[n].alias(n) for n in names), "place.*")


def pack_documents_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of SEQUENCE_TOKENS, with a checksum of its ids.

    The vocabulary lies in ``tokenizer_dir`` or $TOKENIZER_DIR.
    """
    vocabulary_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = encode_pieces(read_corpus(spark, root, "documents"), vocabulary_file)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
