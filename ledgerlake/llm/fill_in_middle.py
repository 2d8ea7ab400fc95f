"""Fill-in-middle training texts: a document's middle part is moved to its end.

Texts are cut between units such as lines. The bytes of many texts form one
sequence of character classes, stored as a wavelet matrix: rank queries count the
units and code points of any stretch, and bisection on ranks finds where the k-th
unit ends, for all texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import in_slices, read_corpus, text_buffer

#: Byte classes: inside a character, start of another character, line end, other ASCII white space.
INNER, OTHER, NEWLINE, SPACE = range(4)
#: Classes that end a unit; a last unit may lack its end.
UNIT_ENDS = {"line": (NEWLINE,), "word": (NEWLINE, SPACE)}
_CLASS_OF_BYTE = np.full(256, OTHER, np.uint8)
_CLASS_OF_BYTE[128:192] = INNER
_CLASS_OF_BYTE[[9, 11, 12, 13, 32]] = SPACE
_CLASS_OF_BYTE[10] = NEWLINE


class Markers(NamedTuple):
    """Strings before the prefix, suffix and middle of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class WaveletMatrix:
    """Rank queries on a sequence of numbers below 2 ** ``levels``."""

    def __init__(self, values: np.ndarray, levels: int = 2):
        self.levels = []
        for level in reversed(range(levels)):
            ones = (values >> level & 1).astype(bool)
            words = np.packbits(ones, bitorder="little")
            words = np.pad(words, (0, 16 - len(words) % 8)).view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((level, words, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position ``at``."""
        first = np.zeros(1, np.int64)
        for level, words, before, zeros in self.levels:
            if value >> level & 1:
                first, at = (zeros + self._ones(words, before, x) for x in (first, at))
            else:
                first, at = (x - self._ones(words, before, x) for x in (first, at))
        return at - first


class TextUnits:
    """The units of many texts that lie one after the other in ``data``; text i starts at ``offsets[i]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str = "line"):
        self.ends, self.start, self.stop = UNIT_ENDS[unit], offsets[:-1], offsets[1:]
        classes = _CLASS_OF_BYTE[data]
        self.classes = WaveletMatrix(classes)
        open_end = np.zeros(len(self.start), bool)
        filled = self.stop > self.start
        open_end[filled] = ~np.isin(classes[self.stop[filled] - 1], self.ends)
        self.closed = self._ends_before(self.stop) - self._ends_before(self.start)
        self.count = self.closed + open_end

    def _ends_before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.classes.rank(c, at) for c in self.ends)

    def end_of(self, k: np.ndarray) -> np.ndarray:
        """Where the first ``k`` units of each text end, by bisection on ranks."""
        wanted = self._ends_before(self.start) + np.minimum(k, self.closed)
        low, high = self.start.copy(), self.stop.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self._ends_before(middle) >= wanted
            high, low = np.where(enough, middle, high), np.where(enough, low, np.minimum(middle + 1, high))
        return np.where(k > self.closed, self.stop, low)

    def characters(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Code points between two positions."""
        return stop - start - (self.classes.rank(INNER, stop) - self.classes.rank(INNER, start))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = "line", percent: int = 100,
                   percent_suffix_first: int = 50, seed: int = 7, markers: Markers = Markers()) -> DataFrame:
    """Return (doc_id, n_units, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    Two cuts between units, drawn by a hash of seed and id, split a text into
    prefix, middle and suffix; each may be empty. ``form`` says how the output is
    built: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), each
    part behind its marker, or ``plain``, the text itself. Plain are texts that are
    empty or null, those that hold a marker, and all but ``percent`` of the rest.
    Repeated ids are cut by the same draws; a null id draws as an empty one. Other
    columns are left out. Working memory is a few times the size of 256 texts.
    """
    cut_a, cut_b, keep, order = _draws(F.col(doc_id), seed)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), cut_a.alias("a"), cut_b.alias("b"),
                       (keep % 100 >= percent).alias("plain"), (order % 100 < percent_suffix_first).alias("suffix_first"))
    p, s, m = (x.encode() for x in markers)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            data, offsets = text_buffer(batch.column(1))
            units, content = TextUnits(data, offsets, unit), data.tobytes()
            a, b = (batch.column(i).to_numpy() % (units.count + 1) for i in (2, 3))
            first, second = units.end_of(np.minimum(a, b)), units.end_of(np.maximum(a, b))
            forms, outputs = [], []
            for i, (plain, suffix_first) in enumerate(zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())):
                whole = content[offsets[i] : offsets[i + 1]]
                if plain or not whole or p in whole or s in whole or m in whole:
                    forms.append("plain")
                    outputs.append(whole)
                    continue
                x, y = first[i] - offsets[i], second[i] - offsets[i]
                prefix, middle, suffix = whole[:x], whole[x:y], whole[y:]
                forms.append("spm" if suffix_first else "psm")
                outputs.append(b"".join([s, suffix, p, prefix, m, middle] if suffix_first else [p, prefix, s, suffix, m, middle]))
            is_plain = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(units.count), pa.array(forms),
                pa.array(units.characters(offsets[:-1], first), mask=is_plain),
                pa.array(units.characters(first, second), mask=is_plain), pa.array(outputs, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        rearrange, f"doc_id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    parts = F.split(output, "|".join(re.escape(x) for x in markers))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .otherwise(F.concat(parts[2], parts[3], parts[1]))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut between lines, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_corpus(spark, root, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
