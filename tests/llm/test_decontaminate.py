import hashlib
import random
import re

from ledgerlake.llm import decontaminate
from ledgerlake.llm.decontaminate import benchmark_passages_job, drop_contaminated, find_benchmark_passages
from tests.oracle import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _slow_search(text, items):
    words, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    ids.add(item_id)
    return len(words), len(hit), ids


def test_job_matches_plain_search(spark):
    rng = random.Random(1)
    make = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice(["", "É", "7"]) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(9, None)]
    copied = lambda: rng.choice(items[:6])[1].upper().replace(" ", ", ")
    docs = [(i, f"{make(40)}... {copied()} -- {make(9)}" if i % 2 else make(60)) for i in range(40)]
    docs += [(98, None), (99, "")]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    texts = dict(docs)
    for r in found:
        n, hit, ids = _slow_search(texts[r.doc_id], items)
        assert (r.n_words, sum(h.last_word - h.first_word + 1 for h in r.hits)) == (n, hit)
        assert r.item_ids == sorted(map(str, ids))
        for h in r.hits:
            passage = (texts[r.doc_id] or "").encode()[h.start : h.end].decode()
            assert _words(passage) == _words(texts[r.doc_id])[h.first_word : h.last_word + 1]
    assert any(r.hits for r in found)


def test_benchmark_in_parts_gives_the_same(spark, monkeypatch):
    docs = spark.read.parquet(data_root("odd") + "/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(data_root("odd") + "/benchmark.parquet")
    rows = lambda: sorted(map(str, find_benchmark_passages(docs, items).collect()))
    whole = rows()
    monkeypatch.setattr(decontaminate, "PART_BYTES", 3_000)
    assert rows() == whole


def test_digest_and_filter(spark, tmp_path):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"x {text}", 1), (2, "clean text", 2)], "doc_id long, text string, items int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(10, text), (9, text), (None, text)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in benchmark_passages_job(spark, str(tmp_path)).collect()}
    assert found[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest() and found[1].n_items == 2
    assert found[2].items_sha256 == hashlib.sha256(b"").hexdigest() and not found[2].contaminated
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]
    assert drop_contaminated(docs, items.limit(0)).count() == 2
