"""Benchmark decontamination: word windows of test items found in documents by one Aho-Corasick automaton.

Each word of the benchmark gets a character of its own, so a window of words is a
short string, and a document becomes one string in which every word unknown to
the benchmark is the same filler. One scan of that string finds all windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.corpus import WORD_BYTES, numbered_columns, read_corpus, text_bytes, with_column

WINDOW_WORDS = 10
#: Benchmark text held in one automaton; a larger benchmark is searched part by part.
PART_BYTES = 8_000_000

#: Characters for words start after the surrogates; the filler is no word's character.
_FIRST_CHARACTER, _FILLER = 0xE000, " "
HIT_COLUMNS = "n_words long, hits array<struct<first_word: int, last_word: int, start: int, end: int>>, item_ids array<string>"


class ItemWindows:
    """The automaton of one part of the benchmark."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int = WINDOW_WORDS):
        self.characters: dict[bytes, str] = {}
        windows: dict[str, set[str | None]] = {}
        for item_id, text in items:
            words = text.encode().translate(WORD_BYTES).split()
            coded = "".join(self.characters.setdefault(w, chr(_FIRST_CHARACTER + len(self.characters))) for w in words)
            for at in range(max(len(coded) - window_words, 0) + 1 if coded else 0):
                windows.setdefault(coded[at : at + window_words], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, ids in windows.items():
            self.automaton.add_word(window, (len(window), ids))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, spans (first, last word) covered by windows, and the items they come from."""
        words = text.translate(WORD_BYTES).split()
        if self.empty:
            return len(words), [], set()
        code = self.characters.get
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for last, (length, ids) in self.automaton.iter("".join([code(w, _FILLER) for w in words])):
            spans.append((last - length + 1, last))
            items |= ids
        return len(words), merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjacent spans of words joined, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _byte_spans(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where spans of words start and end in the original text, in UTF-8 bytes."""
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return [(int(edges[2 * first]), int(edges[2 * last + 1])) for first, last in spans]


def _benchmark_parts(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items in parts of about PART_BYTES, one at a time on the driver."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.coalesce(text, F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [(r.item_id, r.text) for r in rows]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``item_ids`` to every row of ``docs``; ``text`` must not be one of those names.

    Texts are compared as words: runs of digits, letters and non-ASCII
    characters, with A-Z lower-cased. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``hits`` lists the
    stretches of the document that windows cover, as word numbers and as byte
    offsets into the original UTF-8 text, end excluded. ``item_ids`` lists the
    items they come from, sorted as strings; an item without an id still marks
    its passages but is not listed. Null texts have no words, and neither they
    nor an empty benchmark give hits.
    """
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast("array<struct<first_word: int, last_word: int, start: int, end: int>>"),
        "item_ids": F.array().cast("array<string>"),
    })
    schema = StructType([f for f in docs.schema] + list(StructType.fromDDL(HIT_COLUMNS)))
    for items in _benchmark_parts(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        found = found.mapInArrow(_searcher(shared, text, window_words), schema)
    return found


def _searcher(shared, text: str, window_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = ItemWindows(shared.value, window_words)
        for batch in batches:
            *_, before, ids_before = batch.columns
            n_words, hits, item_ids = [], [], []
            for at, doc in enumerate(text_bytes(batch.column(batch.schema.get_field_index(text)))):
                n, spans, ids = windows.search(doc)
                earlier = before[at].as_py()
                if earlier and spans:
                    spans = merge_spans(spans + [(h["first_word"], h["last_word"]) for h in earlier])
                n_words.append(n)
                hits.append([
                    {"first_word": f, "last_word": l, "start": s, "end": e}
                    for (f, l), (s, e) in zip(spans, _byte_spans(doc, spans))
                ] if spans else earlier)
                item_ids.append(sorted({i for i in ids if i is not None} | set(ids_before[at].as_py())))
            docs = pa.RecordBatch.from_arrays(batch.columns[:-3], batch.schema.names[:-3])
            yield with_column(docs, batch.schema.names[-3:], [
                pa.array(n_words, pa.int64()), pa.array(hits, before.type), pa.array(item_ids, ids_before.type)
            ])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all columns unchanged."""
    found = find_benchmark_passages(numbered_columns(docs), benchmark, f"c{docs.columns.index('text')}")
    return found.where(F.size("hits") == 0).drop("n_words", "hits", "item_ids").toDF(*docs.columns)


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items they come from."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_corpus(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
