import math
import random
import re
from collections import Counter

from ledgerlake.llm import lexical_search
from ledgerlake.llm.lexical_search import TermAutomaton, search, search_job
from tests.oracle import data_root

TERM = re.compile(lexical_search.TERM)


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _slow_search(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    filled = [c for _, c in counts if c]
    n_docs, n_terms = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    result = []
    for item, terms in wanted.items():
        scored = []
        for doc, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        result += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(result, key=lambda r: (str(r[0]), r[1]))


def _found(rows):
    return sorted(map(tuple, rows.collect()), key=lambda r: (str(r[0]), r[1]))


def test_matches_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "É", "é", "x7", "ab", "b c", "ñ_o", "\xa0", "zz"]) + rng.choice(["", "", "q", "É"])
    make = lambda n: rng.choice([" ", "--", "\n"]).join(word() for _ in range(n))
    docs = [(i, make(rng.randrange(40))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # copies tie
    docs += [(7, docs[7][1]), (None, "ab zz"), (2000, None), (2001, ""), (2002, "ab " * 30_000), (2003, "z" * 100_000)]
    items = [(i, make(rng.randrange(1, 9))) for i in range(25)] + [(3, "zz É"), (None, "ab"), (None, "ab zz"), (50, None), (51, "?!"), (52, "unseen")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    expected = _slow_search(docs, items)
    assert _found(search(*frames)) == expected
    monkeypatch.setattr(lexical_search, "PAIRS_PER_SCAN", 20)
    monkeypatch.setattr(lexical_search, "_SCORES", 100)
    monkeypatch.setattr(lexical_search, "_CHUNK", 50)
    assert _found(search(*frames)) == expected


def test_terms_match_whole_words_only():
    assert TermAutomaton(["cat", "at"]).count("Cat cat, at catch scat é-cat".encode()) == (7, Counter({0: 3, 1: 1}))


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([("d", "one two", 5)], "doc_id string, text string, score int")
    items = spark.createDataFrame([("i", "two", "x")], "item_id string, text string, doc_id string")
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [("i", 1, "d")]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_job_matches_scoring_every_pair(spark):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{data_root('odd')}/{name}.parquet").collect()]
    assert _found(search_job(spark, data_root("odd"))) == _slow_search(read("documents"), read("benchmark"))
