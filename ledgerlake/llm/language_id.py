"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts up to three bytes long is fitted once
and then frozen. A text's code length under a tree is exact: each byte costs
-log2 of its probability in the longest context seen with it, plus the escapes
from longer contexts. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from ledgerlake.llm.corpus import id_bucket, in_slices, numbered_columns, read_corpus, text_buffer, training_sample, with_column

#: Documents that each language's tree is fitted on.
DOCS_PER_LANGUAGE = 600
#: A context is kept if it was seen this often; shorter ones stand in for the rest.
MIN_CONTEXT_COUNT = 8
ORDER = 3
UNKNOWN = "und"
_CHUNK = 1 << 20
_SPACE = 32
_IS_LETTER_BYTE = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _plain_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts as bytes with each run of ASCII non-letters as one space, and their offsets."""
    data, offsets = text_buffer(pc.utf8_lower(column.cast(pa.large_string())))
    letter = _IS_LETTER_BYTE[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[starts] = letter[starts]
    count = np.append(0, np.cumsum(keep))
    return np.where(letter, data, np.uint8(_SPACE))[keep], count[offsets]


def _recent_bytes(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each byte the one, two and three bytes before it in its text; spaces before the start."""
    recent = []
    for back in range(1, ORDER + 1):
        before = np.full(len(data), _SPACE, np.uint8)
        before[back:] = data[:-back]
        for ahead in range(back):
            at = offsets[:-1] + ahead
            before[at[at < offsets[1:]]] = _SPACE
        recent.append(before)
    return recent


class ContextTrees:
    """The frozen context trees of all languages, compiled into lookup tables.

    ``steps`` lead from the latest bytes to the longest context that any language
    knows; ``bits`` holds the code length of each next byte there, by language.
    """

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        counts = [self._count(texts[name]) for name in self.languages]
        symbols = sorted({key[-1] for tree in counts for key in tree})
        self.symbol_of = np.zeros(256, np.int32)
        self.symbol_of[symbols] = np.arange(1, len(symbols) + 1)
        width = len(symbols) + 1
        trees = [self._tree(tree, width) for tree in counts]
        contexts = sorted({c for tree in trees for c in tree} | {b""}, key=lambda c: (len(c), c))
        self.steps, states = [], [b""]
        for length in range(1, ORDER + 1):
            longer = [c for c in contexts if len(c) == length]
            at = {c: i for i, c in enumerate(states + longer)}
            step = np.repeat(np.arange(len(states), dtype=np.int32)[:, None], width, axis=1)
            for c in longer:
                step[at[c[1:]], self.symbol_of[c[0]]] = at[c]
            self.steps.append(step)
            states += longer
        self.bits = np.zeros((len(states), width, len(trees)), np.float32)
        at = {c: i for i, c in enumerate(states)}
        for k, tree in enumerate(trees):
            for i, context in enumerate(states):
                shorter = self.bits[at[context[1:]], :, k] if context else np.full(width, 8.0)
                if context not in tree:
                    self.bits[i, :, k] = shorter
                    continue
                seen = tree[context]
                total, kinds = seen.sum(), np.count_nonzero(seen)
                escape = np.log2((total + kinds) / kinds)
                self.bits[i, :, k] = np.where(seen > 0, np.log2((total + kinds) / np.maximum(seen, 1)), escape + shorter)

    @staticmethod
    def _count(texts: list[str]) -> dict[bytes, int]:
        """How often each run of ORDER + 1 bytes occurs."""
        data, offsets = _plain_bytes(pa.array(texts, pa.string()))
        runs = np.stack([*_recent_bytes(data, offsets)[::-1], data], axis=1).astype(np.uint32)
        keys, counts = np.unique(runs @ np.array([1 << 24, 1 << 16, 1 << 8, 1], np.uint32), return_counts=True)
        return {int(k).to_bytes(4, "big"): int(n) for k, n in zip(keys, counts)}

    def _tree(self, runs: dict[bytes, int], width: int) -> dict[bytes, np.ndarray]:
        tree: dict[bytes, np.ndarray] = {}
        for run, n in runs.items():
            for start in range(ORDER + 1):
                tree.setdefault(run[start:-1], np.zeros(width, np.int64))[self.symbol_of[run[-1]]] += n
        return {c: seen for c, seen in tree.items() if not c or seen.sum() >= MIN_CONTEXT_COUNT}

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each text takes under each language's tree."""
        data, offsets = _plain_bytes(column)
        recent = _recent_bytes(data, offsets)
        total = np.zeros((len(column), len(self.languages)))
        for start in range(0, len(data), _CHUNK):
            part = slice(start, min(start + _CHUNK, len(data)))
            state = np.zeros(part.stop - part.start, np.int32)
            for step, before in zip(self.steps, recent):
                state = step[state, self.symbol_of[before[part]]]
            bits = np.cumsum(self.bits[state, self.symbol_of[data[part]]], axis=0, dtype=np.float64)
            bits = np.concatenate([np.zeros((1, bits.shape[1])), bits])
            edges = np.clip(offsets, part.start, part.stop) - part.start
            total += bits[edges[1:]] - bits[edges[:-1]]
        return total

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; UNKNOWN and zero without a letter or a tree."""
        has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        bits = self.code_lengths(column)
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)], np.where(has_letter, score, 0.0)


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> ContextTrees:
    """Fit one tree per language on about DOCS_PER_LANGUAGE of its documents; rows without language or text are left out."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = training_sample(rows.where("text is not null"), DOCS_PER_LANGUAGE, "lang").orderBy("doc_id").collect()
    texts: dict[str, list[str]] = {}
    for r in sample:
        texts.setdefault(r.lang, []).append(r.text)
    return ContextTrees(texts)


def with_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of those names.

    Null texts and texts without a letter get UNKNOWN and score 0. Ties go to the
    language first in the alphabet.
    """
    docs = docs.drop(*({"lang_pred", "score"} - {text}))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            names, scores = shared.value.predict(batch.column(at))
            yield with_column(batch, ["lang_pred", "score"], [pa.array(names, pa.string()), pa.array(scores)])

    schema = StructType(list(docs.schema)).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(predict, schema)


def drop_unknown_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Keep documents in a language that the labelled documents teach, with all columns unchanged.

    If none is labelled, no language can be told from another, and only documents
    without a letter go.
    """
    trees = fit_languages(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(numbered_columns(docs), trees, f"c{docs.columns.index('text')}")
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return known.drop("lang_pred", "score").toDF(*docs.columns)


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from fitting."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    trees = fit_languages(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
