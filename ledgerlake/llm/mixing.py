"""Mix a corpus to target domain weights when documents belong to several domains in part.

A classifier fitted on labelled documents predicts how much of each document
belongs to each domain. Projected gradient steps then fit one rate per document
so that the expected tokens per domain match the targets.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from ledgerlake.llm.corpus import in_slices, numbered_columns, read_corpus, text_buffer, training_sample, with_column
from ledgerlake.session import materialize

#: Labelled documents of each domain that the classifier is fitted on.
DOCS_PER_DOMAIN = 500
#: Share of tokens wanted from each language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
#: No document is repeated more often than this to reach a target.
MOST_COPIES = 20.0
#: Largest difference from a target share that counts as met, and steps without progress that end the fit.
TOLERANCE, IDLE_STEPS = 1e-4, 5
_FEATURES = 1 << 10
_WORD_SPACE = 32


def _features(text: np.ndarray) -> np.ndarray:
    """Frequencies of hashed byte pairs of a lower-cased text, as square roots."""
    pairs = text[:-1].astype(np.int64) * 256 + text[1:]
    counts = np.bincount(pairs * 40_503 % 65_537 % _FEATURES, minlength=_FEATURES)
    return np.sqrt(counts / max(1, len(pairs)), dtype=np.float32)


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(pc.utf8_lower(column.cast(pa.large_string())))
    return (data[a:b] for a, b in zip(offsets, offsets[1:]))


class DomainClassifier:
    """Softmax regression on byte pairs."""

    def __init__(self, texts: list[str], domains: list[str]):
        self.domains = sorted(set(domains))
        x = np.stack([_features(t) for t in _texts(pa.array(texts, pa.string()))])
        y = (np.array(domains)[:, None] == np.array(self.domains)).astype(np.float32)
        y /= y.sum(axis=0) * len(self.domains)  # each domain weighs the same
        self.weights = np.zeros((_FEATURES, len(self.domains)), np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(200):
            p = self._softmax(x @ self.weights) * y.sum(axis=1, keepdims=True)
            speed = 0.9 * speed - 8.0 * (x.T @ (p - y) + 1e-5 * self.weights)
            self.weights += speed

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)

    def posteriors(self, text: np.ndarray) -> np.ndarray:
        return self._softmax(_features(text) @ self.weights)


def fit_domains(docs: DataFrame, domain: str, doc_id: str = "doc_id", text: str = "text") -> DomainClassifier | None:
    """Fit on about DOCS_PER_DOMAIN labelled documents of each domain; null labels and texts are left out.

    None if no document has both a text and a domain.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(domain).alias("domain"))
    sample = training_sample(rows.where("text is not null"), DOCS_PER_DOMAIN, "domain").orderBy("doc_id", "text").collect()
    return DomainClassifier([r.text for r in sample], [r.domain for r in sample]) if sample else None


def with_posteriors(docs: DataFrame, classifier: DomainClassifier, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (words) and ``posteriors`` (one share for each domain); their names must be free."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    at = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            tokens, shares = [], []
            for t in _texts(batch.column(at)):
                spaces = t <= _WORD_SPACE
                tokens.append(int(np.count_nonzero(~spaces[1:] & spaces[:-1])) + int(len(t) > 0 and not spaces[0]))
                shares.append(shared.value.posteriors(t))
            yield with_column(batch, ["n_tokens", "posteriors"], [pa.array(tokens, pa.int64()), pa.array(shares, pa.list_(pa.float64()))])

    schema = StructType(list(docs.schema)).add("n_tokens", LongType()).add("posteriors", ArrayType(DoubleType()))
    return docs.mapInArrow(predict, schema)


def _along(posteriors: Column, weights: np.ndarray) -> Column:
    return reduce(lambda a, b: a + b, (posteriors[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


class Rates(NamedTuple):
    """How often each document should appear: one minus ``pull`` along its posteriors, within two bounds."""

    pull: np.ndarray
    least: float
    most: float
    #: Largest difference between the reached and the wanted token share of a domain.
    gap: float = 0.0

    def of(self, posteriors: Column, n_tokens: Column) -> Column:
        """The rate of a row; rows without tokens keep rate one."""
        rate = F.greatest(F.lit(self.least), F.least(F.lit(self.most), 1.0 - _along(posteriors, self.pull)))
        return F.when(n_tokens > 0, rate).otherwise(1.0)


def fit_rates(docs: DataFrame, targets: np.ndarray, least: float = 0.0, most: float = MOST_COPIES) -> Rates:
    """Fit the rates of rows of (n_tokens, posteriors) by projected gradient least squares.

    ``targets`` are the wanted shares of the expected tokens. Domains with target
    zero and domains that no document belongs to are left out of the balance. Rates
    stay as close to one as the targets allow (least squares, weighed by tokens),
    so the total follows from them.

    A step moves every rate against the gradient of the gaps and back between the
    bounds. Gradients point along the posteriors, so the sum of all steps is one
    number per domain, and every step has the same short plan: one aggregate, of
    which only sums by domain reach the driver. A step is scaled by the domains'
    overlap among documents that are off the bounds, or among all if that leads too
    far. Steps end when the gap is at most TOLERANCE or no longer shrinks; then the
    bounds are in the way, and ``gap`` tells how far off the shares are.
    """
    k = len(targets)
    tokens, share = F.col("n_tokens").cast("double"), [F.col("posteriors")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def measure(pull: np.ndarray, everywhere: bool = False) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens by domain, overlap of domains off the bounds (or everywhere), and the least-squares bound to raise."""
        pulled = _along(F.col("posteriors"), pull)
        rate = F.greatest(F.lit(least), F.least(F.lit(most), 1.0 - pulled))
        rows = docs.select("posteriors", tokens.alias("n_tokens"), pulled.alias("pulled"), rate.alias("rate"))
        free = F.when(F.lit(everywhere) | ((1.0 - F.col("pulled") > least) & (1.0 - F.col("pulled") < most)), F.col("n_tokens")).otherwise(0.0)
        change = F.col("rate") - 1.0
        sums = rows.agg(F.sum(F.col("n_tokens") * (change * change / 2 + F.col("rate") * F.col("pulled"))),
                        *(F.sum(F.col("n_tokens") * F.col("rate") * s) for s in share), *(F.sum(free * share[i] * share[j]) for i, j in pairs)).first()
        bound, *sums = (x or 0.0 for x in sums)
        overlap = np.zeros((k, k))
        for (i, j), value in zip(pairs, sums[k:]):
            overlap[i, j] = overlap[j, i] = value
        return np.array(sums[:k]), overlap, bound

    held, everywhere, _ = measure(np.zeros(k), everywhere=True)
    wanted = np.where(held > 0, targets, 0.0)
    if not wanted.sum():
        return Rates(np.zeros(k), least, most)
    wanted = wanted / wanted.sum()
    # Maps tokens by domain to those beyond each domain's share.
    beyond = np.diag((wanted > 0).astype(float)) - np.outer(wanted, wanted > 0)
    share_gap = lambda totals: float(np.abs(beyond @ totals).max() / totals[wanted > 0].sum())

    steps, (totals, overlap, bound) = np.zeros(k), measure(np.zeros(k))
    best, idle = share_gap(totals), 0
    while share_gap(totals) > TOLERANCE and idle < IDLE_STEPS:
        gap = beyond @ totals
        for scale in (overlap, everywhere):
            step = np.linalg.pinv(beyond @ scale @ beyond.T, rcond=1e-9) @ gap
            moved = measure(beyond.T @ (steps + step))
            if step.any() and moved[2] >= bound + 1e-3 * step @ gap:
                break
        steps, (totals, overlap, bound) = steps + step, moved
        idle = 0 if share_gap(totals) < 0.95 * best else idle + 1
        best = min(best, share_gap(totals))
    return Rates(beyond.T @ steps, least, most, share_gap(totals))


def copies(rate: Column, *key: Column) -> Column:
    """A whole number of copies whose expected value is ``rate``, drawn by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + draw).cast("int")


def _balance(docs: DataFrame, domain: str, targets: dict[str, float] | None, least: float) -> tuple[DomainClassifier, Rates] | None:
    """Fit the classifier and the rates on all of ``docs``; None if no document has a label and a text."""
    classifier = fit_domains(docs, domain)
    if classifier is None:
        return None
    found = materialize(with_posteriors(docs.select("text"), classifier).select("n_tokens", "posteriors"), "posteriors")
    rates = fit_rates(found, np.array([(targets or LANGUAGE_TARGETS).get(d, 0.0) for d in classifier.domains]), least)
    if rates.gap > TOLERANCE:
        warnings.warn(f"domain shares miss their targets by up to {rates.gap:.2%}: no rates between {least} and {rates.most} reach them")
    return classifier, rates


def mixture(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> tuple[DataFrame, list[str]]:
    """Return (doc_id, n_tokens, posteriors, rate, copies) for every row of ``docs``, and the domains' names.

    ``docs`` has doc_id, text and the column ``domain``, whose labels teach the
    classifier; the prediction reads the text alone. Null and empty texts have no
    tokens, rate one and do not move the fit. Without any labelled text there are
    no domains: posteriors are empty and n_tokens null, and every rate is one.
    """
    rows = docs.select("doc_id", "text")
    fitted = _balance(docs.select("doc_id", "text", domain), domain, targets, 0.0)
    if fitted is None:
        return rows.select("doc_id", F.lit(None).cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("posteriors"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies")), []
    classifier, rates = fitted
    found = with_posteriors(rows.withColumn("draw", F.xxhash64("doc_id", "text")), classifier)
    rate = rates.of(F.col("posteriors"), F.col("n_tokens"))
    return found.select("doc_id", "n_tokens", "posteriors", rate.alias("rate"), copies(rate, F.col("draw")).alias("copies")), classifier.domains


def repeat_to_targets(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """Repeat rows of ``docs`` so that its domains meet their targets; every row stays at least once.

    All columns keep their names and values. Rows without text, and all rows if
    none has a label, stay as they are. No row is repeated more than MOST_COPIES times.
    """
    fitted = _balance(docs.select("doc_id", "text", domain), domain, targets, 1.0)
    if fitted is None:
        return docs
    classifier, rates = fitted
    names = docs.columns
    own = numbered_columns(docs)
    doc_id, text = (f"c{names.index(c)}" for c in ("doc_id", "text"))
    found = with_posteriors(own.withColumn("draw", F.xxhash64(doc_id, text)), classifier, text)
    times = copies(rates.of(F.col("posteriors"), F.col("n_tokens")), F.col("draw"))
    repeated = found.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    return repeated.select(*(F.col(c).alias(n) for c, n in zip(own.columns, names)))


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """Language shares, rate and number of copies of every document for LANGUAGE_TARGETS."""
    rated, domains = mixture(read_corpus(spark, root, "documents"))
    shares = F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), F.col("posteriors"))
    return rated.select("doc_id", "n_tokens", shares.alias("posteriors"), "rate", "copies")
