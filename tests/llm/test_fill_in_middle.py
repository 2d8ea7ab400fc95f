import hashlib
import random
import re

import numpy as np
import pytest

from ledgerlake.llm.fill_in_middle import UNIT_ENDS, TextUnits, WaveletMatrix, fill_in_middle, fill_in_middle_job, restored
from tests.oracle import data_root

UNITS = {"line": re.compile(r"[^\n]*\n|[^\n]+"), "word": re.compile(r"[^ \t\n\x0b\f\r]*[ \t\n\x0b\f\r]|[^ \t\n\x0b\f\r]+")}


def _expected(doc_id, text, unit="line", percent=100, spm=50, seed=7):
    """The transformation of one text, cut with a regular expression."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, keep, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    parts = UNITS[unit].findall(text)
    n = len(parts)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or keep % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if order % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(["\n", "a", "É", "😀", " ", "\t", "<", "<P", "S>"]) for _ in range(rng.randrange(90))) for _ in range(600)]
    return made + [None, "", "\n", "\n\n\n", "x", "no end", "marker <M> inside", "é\n" * 20_000 + "end", "y" * 300_000]


@pytest.mark.parametrize("unit, percent", [("line", 100), ("word", 100), ("line", 60)])
def test_matches_regular_expression_and_restores(spark, unit, percent):
    docs = [(i, t) for i, t in enumerate(_texts())] + [(3, "same id\nagain\n"), (None, "no id\nat all\n")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = fill_in_middle(frame, unit=unit, percent=percent)
    found = rows.select("*", restored(rows.output, rows.form).alias("text")).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([tuple(r) for r in found], key=key) == sorted(
        [(i, *_expected(i, t, unit, percent), t or "") for i, t in docs], key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_ranks_and_unit_ends():
    values = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(values), np.arange(1001)
    for v in range(4):
        assert (matrix.rank(v, at) == np.append(0, np.cumsum(values == v))).all()
    units = TextUnits(np.frombuffer(b"a b\nc\nd", np.uint8), np.array([0, 4, 7]))
    assert units.count.tolist() == [1, 2] and units.end_of(np.array([1, 1])).tolist() == [4, 6]
    assert set(UNIT_ENDS) == set(UNITS)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb", "kept out")], "doc_id int, text string, form string")
    assert fill_in_middle(docs.limit(0)).count() == 0
    row = fill_in_middle(docs).first()
    assert (row.n_units, row.form in ("psm", "spm")) == (2, True)


def test_job_restores_every_document(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_root("odd") + "/documents.parquet").collect()}
    found = fill_in_middle_job(spark, data_root("odd")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        n, form, prefix, middle, output = _expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:6] == (n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest())
