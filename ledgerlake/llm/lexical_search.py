"""Ranked lexical search for a set of query items, by scanning the documents' texts.

One Aho-Corasick automaton holds the terms of all items, each between word
boundaries, and maps them to the items. A scan of the texts counts how often each
term occurs; the counts give the collection's statistics and then each document's
score for each item. No index of the documents is built.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.llm.corpus import WORD_BYTES, ascii_lower, read_corpus, text_bytes
from ledgerlake.session import materialize

BEST = 10
#: Pairs of item and term searched in one scan; more are searched block by block.
PAIRS_PER_SCAN = 500_000
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CHUNK = 1 << 20
_SCORES = 1 << 20


class TermAutomaton:
    """Counts the terms of a text that belong to any item."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self._build()

    def _build(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            self.automaton.add_word(f" {term} ".encode().decode("latin-1"), number)  # one character per byte
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter]:
        """Number of terms of the text, and occurrences by number of those in the automaton."""
        words, found, start = text.translate(WORD_BYTES), Counter(), 0
        total = len(words.split())
        while start < len(words):
            stop = words.find(b" ", start + _CHUNK)
            stop = len(words) if stop < 0 else stop
            found.update(map(itemgetter(1), self.automaton.iter(f" {words[start:stop].decode('latin-1')} ")))
            start = stop
        return total, found

    def __getstate__(self) -> list[str]:
        return self.terms

    def __setstate__(self, terms: list[str]) -> None:
        self.__init__(terms)


class ItemScores:
    """Scores of documents for every item, from term counts and the collection's statistics."""

    def __init__(self, pairs: list[tuple[int, int]], weights: list[int], documents: int, terms: int):
        self.documents, self.terms, self.weights = documents, terms, np.array(weights, np.int64)
        by_term = np.array(sorted((t, i) for i, t in pairs), np.int64)
        self.items, self.n_items = by_term[:, 1], int(by_term[:, 1].max()) + 1
        self.first = np.searchsorted(by_term[:, 0], np.arange(len(weights) + 1))

    def score(self, n_terms: list[int], counts: pa.ListArray, term: pa.ListArray) -> np.ndarray:
        """Scores with one row per document and one column per item."""
        length = np.array([100 - 90 + 90 * n * self.documents // self.terms for n in n_terms], np.int64)
        doc = np.repeat(np.arange(len(n_terms)), np.diff(counts.offsets.to_numpy()))
        tf, term = counts.flatten().to_numpy(), term.flatten().to_numpy()
        value = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        first, items = self.first[term], self.first[term + 1] - self.first[term]
        entry = np.repeat(first - np.cumsum(items) + items, items) + np.arange(items.sum())
        scores = np.zeros(len(n_terms) * self.n_items, np.int64)
        np.add.at(scores, np.repeat(doc, items) * self.n_items + self.items[entry], np.repeat(value, items))
        return scores.reshape(-1, self.n_items)


def _best(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each item."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _count_terms(rows: DataFrame, automaton: TermAutomaton) -> DataFrame:
    """(doc_id, n_terms, term, tf) of every row of (doc_id, text); ``term`` and ``tf`` list the item terms it holds."""
    shared = rows.sparkSession.sparkContext.broadcast(automaton)  # at most PAIRS_PER_SCAN terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in text_bytes(batch.column(1)):
                total, found = shared.value.count(text)
                totals.append(total)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64())),
            ], ["doc_id", "n_terms", "term", "tf"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_terms long, term array<int>, tf array<long>")


def _best_of_partitions(counted: DataFrame, scores: ItemScores, k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents of each item in every partition."""
    shared = counted.sparkSession.sparkContext.broadcast(scores)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, best = shared.value, None
        least = np.ones(scorer.n_items, np.int64)
        step = max(1, _SCORES // scorer.n_items)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                table = scorer.score(part.column(1).to_pylist(), part.column(3), part.column(2))
                if len(table) > k:
                    bar = np.maximum(least, np.partition(table, len(table) - k, axis=0)[len(table) - k])
                else:
                    bar = least
                doc, item = np.nonzero(table >= bar)
                new = pa.table({"item": item, "doc_id": part.column(0).take(pa.array(doc)), "score": table[doc, item]})
                best = _best(pa.concat_tables([best, new]) if best else new, k)
                held = best["item"].to_numpy()
                last = np.flatnonzero(np.bincount(held, minlength=scorer.n_items) == k)
                least[last] = best["score"].to_numpy()[np.searchsorted(held, last, "right") - 1]
        if best:
            yield from best.combine_chunks().to_batches()

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(search, f"item long, doc_id {id_type}, score long")


def _search_block(rows: DataFrame, pairs: list, items: StructType, k: int) -> DataFrame:
    """(item_id, doc_id, score) with at least the ``k`` best documents of the items in ``pairs`` of (item_id, term)."""
    terms, ids = sorted({r.term for r in pairs}), list(dict.fromkeys(r.item_id for r in pairs))
    number, item = {t: i for i, t in enumerate(terms)}, {x: i for i, x in enumerate(ids)}
    counted = materialize(_count_terms(rows, TermAutomaton(terms)), "term-counts", compression="zstd")
    documents, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))]
    scores = ItemScores([(item[r.item_id], number[r.term]) for r in pairs], weights, documents, max(1, total))
    names = rows.sparkSession.createDataFrame(list(enumerate(ids)), StructType([StructField("item", LongType()), *items]))
    return _best_of_partitions(counted, scores, k).join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = BEST, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return (item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for each item.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A document's score adds up, over the item's distinct terms, the term's rarity
    times its frequency in the document, which saturates, and sooner in short
    documents. Equal scores are ranked by ascending ``doc_id``, null last. Rows of ``items``
    with the same id, null included, are one item with the terms of all. Null
    texts have no terms, and items without terms have no rows. Each row of ``docs``
    is a document, so one that is there twice can take two ranks. Other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    terms = F.regexp_extract_all(ascii_lower(F.col(item_text).cast("string")), F.lit(TERM), F.lit(0))
    pairs = materialize(items.select(F.col(item_id).alias("item_id"), F.explode(terms).alias("term")).distinct(), "item-terms")
    blocks = -(-pairs.count() // PAIRS_PER_SCAN)
    ids = StructType([pairs.schema["item_id"]])
    found = rows.sparkSession.createDataFrame([], StructType([*ids, rows.schema["doc_id"], StructField("score", LongType())]))
    for block in range(blocks):
        part = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").collect()
        if part:
            found = found.union(_search_block(rows, part, ids, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, root: str) -> DataFrame:
    """The BEST documents for each benchmark item."""
    return search(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
