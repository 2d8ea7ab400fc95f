"""Toxicity by a weighted lexicon, matched after undoing look-alike spellings.

The lexicon is learned from labelled documents: words and word beginnings that
toxic documents hold far more often than others, each weighted by its log-odds.
Phrases in which clean documents use such words are exceptions. One
Aho-Corasick automaton finds terms and exceptions alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ledgerlake.llm.corpus import id_bucket, read_corpus, training_sample, with_column

#: Labelled documents of each class that the lexicon and its scale are fitted on.
DOCS_PER_CLASS = 2_500
#: Word beginnings of these lengths can be terms, besides whole words.
STEM_LENGTHS = (4, 5, 6)
#: Log-likelihood ratio that a term's counts must reach, so that chance finds among many words are left out.
MIN_EVIDENCE = 24.0

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux")
#: Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$!", "oieastasi")
_SIGN_IN_WORD = re.compile(r"[@$!](?=\w)")
_NUMBER = re.compile(r"\b\d+\b")
_WORD = re.compile(r"\w+")


def folded_words(text: str) -> list[str]:
    """The words of a text in lower case, look-alike letters, digits and signs folded; plain numbers are left out."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN_IN_WORD.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    words = " ".join(_WORD.findall(text))
    if any(d in words for d in "0123456789"):
        words = _NUMBER.sub("", words).translate(SUBSTITUTES)
    return words.split()


def _terms(words: list[str]) -> set[str]:
    """Each distinct word between spaces, and its beginnings after a space."""
    distinct = set(words)
    stems = {" " + w[:n] for w in distinct for n in STEM_LENGTHS if len(w) >= n}
    return stems | {f" {w} " for w in distinct}


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of a term's document counts against one rate for both classes."""
    def likelihood(k, n, p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log1p(-p)

    both = (toxic + clean) / (n_toxic + n_clean)
    return 2 * (likelihood(toxic, n_toxic, toxic / n_toxic) + likelihood(clean, n_clean, clean / n_clean)
                - likelihood(toxic, n_toxic, both) - likelihood(clean, n_clean, both))


class ToxicLexicon:
    """Weighted terms, exception phrases and the scale from weight per word to probability."""

    def __init__(self, toxic: list[str], clean: list[str]):
        self.weights: dict[str, float] = {}
        self.slope, self.offset = 0.0, -1.0
        if not toxic or not clean:
            return
        toxic_words, clean_words = [folded_words(t) for t in toxic], [folded_words(t) for t in clean]
        self._learn_terms(toxic_words, clean_words)
        self._learn_exceptions(toxic_words, clean_words)
        rates = np.array([self.rate(w) for w in toxic_words + clean_words])
        self._fit_scale(rates, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))

    def _learn_terms(self, toxic: list[list[str]], clean: list[list[str]]) -> None:
        in_toxic = Counter(t for words in toxic for t in _terms(words))
        terms = [t for t, n in in_toxic.items() if n >= 3]
        wanted = set(terms)
        in_clean = Counter(t for words in clean for t in _terms(words) & wanted)
        t, c = np.array([in_toxic[x] for x in terms]), np.array([in_clean[x] for x in terms])
        odds = np.log((t + 0.5) / (len(toxic) + 1)) - np.log((c + 0.5) / (len(clean) + 1))
        strong = (_evidence(t, c, len(toxic), len(clean)) >= MIN_EVIDENCE) & (odds >= 3)
        # The most telling terms first; a term that begins with one already taken adds nothing.
        for i in sorted(np.flatnonzero(strong), key=lambda i: (-odds[i], len(terms[i]), terms[i])):
            if not any(terms[i][:n] in self.weights for n in range(2, len(terms[i]))):
                self.weights[terms[i]] = float(odds[i])

    def _learn_exceptions(self, toxic: list[list[str]], clean: list[list[str]]) -> None:
        """Pairs of words around a term that clean documents hold as often as toxic ones cancel the term."""
        self._build()
        phrases = [Counter(), Counter()]
        for found, docs in zip(phrases, (toxic, clean)):
            for words in docs:
                found.update({f" {a} {b} " for a, b in zip(words, words[1:]) if self._weigh(f" {a} {b} ") > 0})
        for phrase, n in phrases[1].items():
            if n >= 2 and n / len(clean) >= phrases[0][phrase] / len(toxic):
                self.weights[phrase] = -self._weigh(phrase)
        self._build()

    def _build(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, weight)
        if self.weights:
            self.automaton.make_automaton()

    def _weigh(self, text: str) -> float:
        return sum(weight for _, weight in self.automaton.iter(text)) if self.weights else 0.0

    def rate(self, words: list[str]) -> float:
        """Total weight of the terms found, by the logarithm of the number of words."""
        return max(0.0, self._weigh(f" {' '.join(words)} ")) / math.log2(2 + len(words))

    def _fit_scale(self, rates: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression on the rate, held back slightly so that it stays finite on separable data."""
        x = np.stack([rates, np.ones(len(rates))], axis=1)
        beta, ridge = np.zeros(2), np.diag([1e-3, 1e-3]) * len(rates)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ beta))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ beta)
            beta += step
        self.slope, self.offset = map(float, beta)

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that the text is toxic."""
        if not self.weights:
            return 0.0
        rate = self.rate(folded_words(text or ""))
        return float(1 / (1 + np.exp(-min(max(self.slope * rate + self.offset, -50), 50))))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._build()


def fit_lexicon(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicLexicon:
    """Learn a lexicon from about DOCS_PER_CLASS documents of each label; null labels and texts are left out."""
    labelled = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
    chosen = training_sample(labelled, DOCS_PER_CLASS, "toxic")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()  # bounded by DOCS_PER_CLASS
    return ToxicLexicon([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0])


def with_toxicity(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, replacing a column of that name; null texts score as empty ones."""
    docs = docs.select(*(c for c in docs.columns if c != "score"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(at)]
            yield with_column(batch, ["score"], [pa.array(scores, pa.float64())])

    return docs.mapInArrow(score, StructType(list(docs.schema)).add("score", DoubleType()))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    lexicon = fit_lexicon(docs, read_corpus(spark, root, "labels").where(~held_out))
    return with_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
