import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import UNKNOWN, ContextTrees, drop_unknown_language, languages_job, with_language
from ledgerlake.llm.mixing import fit_rates, mixture, repeat_to_targets
from ledgerlake.llm.toxicity import ToxicLexicon, folded_words, toxicity_job, with_toxicity
from tests.oracle import data_root

DOCS = "doc_id long, text string, lang string, score string"


def test_held_out_languages(spark):
    docs = spark.read.parquet(data_root("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    right = languages_job(spark, data_root("sf0.1")).where("held_out").join(docs, "doc_id")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


def _plain_code_length(texts, text, order=3, least=8):
    """PPM code length by counting contexts in dictionaries."""
    def padded(t):
        return " " * order + t

    seen = {}
    for t in texts:
        t = padded(t)
        for i in range(order, len(t)):
            for n in range(order + 1):
                following = seen.setdefault(t[i - n : i], {})
                following[t[i]] = following.get(t[i], 0) + 1
    bits, text = 0.0, padded(text)
    for i in range(order, len(text)):
        for n in range(order, -1, -1):
            following = seen.get(text[i - n : i], {})
            total = sum(following.values())
            if n and total < least:
                continue
            if text[i] in following:
                bits += np.log2((total + len(following)) / following[text[i]])
                break
            bits += np.log2((total + len(following)) / len(following))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    rng = random.Random(2)
    make = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(n))
    texts = {"x": [make("abcd", 60), make("abcd", 9)], "y": [make("cdefg", 80)]}
    trees = ContextTrees(texts)
    asked = [make("abcdefgz", 20), "a", "", make("abcd", 30)]
    found = trees.code_lengths(pa.array(asked))
    for row, text in zip(found, asked):
        assert row == pytest.approx([_plain_code_length(texts[k], text) for k in "xy"], rel=1e-4, abs=1e-3)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the hat", "en", "a"), (2, "der hund und die katze", "de", "b"), (3, None, "en", "c"),
         (4, "123 !!", "de", None), (None, "the hat and the cat", None, "e"), (1, "the cat and the hat", "en", "a")], DOCS
    )
    found = with_language(docs, ContextTrees({"en": ["the cat and the hat"], "de": ["der hund und die katze"]}))
    assert {(r.doc_id, r.lang_pred) for r in found.collect()} == {(1, "en"), (2, "de"), (3, UNKNOWN), (4, UNKNOWN), (None, "en")}
    kept = drop_unknown_language(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (3, 4)").count() == 0
    assert drop_unknown_language(docs.limit(0)).count() == 0


def test_held_out_toxicity(spark):
    labels = spark.read.parquet(data_root("sf0.1") + "/labels.parquet")
    found = toxicity_job(spark, data_root("sf0.1")).where("held_out").join(labels, "doc_id")
    mean = found.groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = {r[0]: r[1] for r in mean}
    assert rates[1] > 0.8 and rates[0] < 0.02


def test_folding_and_exceptions(spark):
    # The texts are made up for the test; "grumbler" stands for an insult.
    assert folded_words("Gr0mb1er, GRUМBLЕR 2024 $o!") == ["grombier", "grumbler", "so"]
    rng = random.Random(1)
    filler = lambda: " ".join(rng.choice("alpha beta gamma delta omega kappa".split()) for _ in range(20))
    toxic = [f"{filler()} grumbler {filler()}" for _ in range(60)]
    clean = [filler() for _ in range(200)] + [f"{filler()} famous grumbler {filler()}" for _ in range(8)]
    lexicon = ToxicLexicon(toxic, clean)
    assert lexicon.score("alpha GRUМBLER beta") > 0.5 > lexicon.score("alpha famous grumbler beta")
    docs = spark.createDataFrame([(1, None, "en", "x"), (2, "you grumbler", None, None)], DOCS)
    scores = {r.doc_id: r.score for r in with_toxicity(docs, lexicon).collect()}
    assert 0 <= scores[1] < 0.5 < scores[2] <= 1
    assert ToxicLexicon([], []).score("anything") == 0.0


@pytest.mark.parametrize("least, spread, reachable", [(0.0, 0.3, True), (1.0, 0.3, True), (1.0, 1.0, True), (1.0, 40.0, False)])
def test_rates_meet_targets_of_overlapping_domains(spark, least, spread, reachable):
    rng = np.random.default_rng(4)
    shares = rng.dirichlet(np.array([5, 2, 1]) * spread / 2, 3000)
    tokens = rng.integers(0, 900, 3000)
    rows = [(int(t), [float(x) for x in p]) for t, p in zip(tokens, shares)]
    docs = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")
    target = np.array([0.4, 0.3, 0.3])
    rates = fit_rates(docs, target, least)
    rate = np.array([r[0] for r in docs.select(rates.of(F.col("posteriors"), F.col("n_tokens"))).collect()])
    total = (shares * (rate * tokens)[:, None]).sum(axis=0)
    off = np.abs(total / total.sum() - target).max()
    assert rate.min() >= least and rate.max() <= rates.most and rates.gap == pytest.approx(off, abs=1e-6)
    assert (off <= 1e-4) == reachable


def test_mixing_keeps_every_row_and_odd_ones(spark):
    docs = spark.createDataFrame(
        [(i, "the cat and the hat", "en", "s") for i in range(60)] + [(100 + i, "der hund und die katze", "de", "s") for i in range(15)]
        + [(None, None, None, None), (200, "", "en", None)], DOCS
    )
    mixed = repeat_to_targets(docs, targets={"en": 0.5, "de": 0.5})
    counts = {r.lang: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert mixed.columns == docs.columns and docs.subtract(mixed).count() == 0
    assert 61 <= counts["en"] <= 64 and 45 <= counts["de"] <= 75 and counts[None] == 1
    rated, domains = mixture(docs)
    assert domains == ["de", "en"] and rated.count() == docs.count()
    with pytest.warns(UserWarning, match="miss their targets"):
        repeat_to_targets(docs.where("lang is not null"), targets={"en": 0.001, "de": 0.999})


def test_mixing_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "the cat", None, "s"), (2, None, "en", "s")], DOCS)
    for rows in (docs, docs.limit(0)):
        assert sorted(repeat_to_targets(rows).collect()) == sorted(rows.collect())
        rated, domains = mixture(rows)
        assert domains == [] and [(r.rate, r.copies) for r in rated.collect()] == [(1.0, 1)] * rows.count()
