import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score string, hits int, n_words int, text_key string, " \
          "copy_number string, lang_pred string, fingerprint string, component_id int, n_tokens string, c0 string, row string"


def _rows(labelled=True):
    """Made-up documents of two languages, a near copy, one with a benchmark passage, and odd ones."""
    rng = random.Random(3)
    words = {"en": "the cat and hat with this that which house water".split(), "de": "der hund und die katze nicht wasser haus ist ein".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(60))
    docs = [(i, text(lang), lang) for i, lang in enumerate(["en"] * 60 + ["de"] * 20)]
    docs += [(200, docs[0][1], "en"), (201, "one two three four five six seven eight nine ten the cat and the hat", "en"), (202, None, "en"), (203, "", None)]
    return [(i, t, lang if labelled else None, "s", f"score {i}", i, -i, f"key {i}", f"copy {i}", f"pred {i}", None, 7, "n", f"c {i}", "r") for i, t, lang in docs]


def _run(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    items = [("q", "One, two, three, four, five, six, seven, eight, nine, ten!")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(folder))
    assert result.columns == [*spark.createDataFrame([], COLUMNS).columns, "shard", "slot"]
    return result.collect()


def test_values_survive_every_stage(spark, tmp_path):
    rows = {r[0]: r for r in _rows()}
    found = _run(spark, tmp_path, list(rows.values()))
    assert all(tuple(r)[:-2] == rows[r.doc_id] for r in found)
    assert {r.doc_id for r in found} == set(range(80))
    words = {lang: sum(len(r.text.split()) for r in found if r.lang == lang) for lang in ("en", "de")}
    assert abs(words["en"] / sum(words.values()) - 0.55 / 0.71) < 0.03


def test_unlabelled_and_empty_tables(spark, tmp_path):
    rows = {r[0]: r for r in _rows(labelled=False)}
    found = _run(spark, tmp_path / "unlabelled", list(rows.values()))
    assert sorted(r.doc_id for r in found) == list(range(80)) and all(tuple(r)[:-2] == rows[r.doc_id] for r in found)
    assert _run(spark, tmp_path / "empty", []) == []
