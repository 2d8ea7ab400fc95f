import random
import re

import pytest
import xxhash

from ledgerlake.llm import simhash
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.simhash import fingerprint, fingerprint_links, keep_one_per_group, near_duplicates


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "One TWO three", "É a b c d É a b c d", "a\x1fb c\x85d e f g h " * 9])
def test_fingerprint_equals_plain_count(text):
    assert fingerprint(text.encode()) == _slow_fingerprint(text)


def _components(nodes, linked):
    """Smallest reachable node by repeated passes over all pairs."""
    of = {n: n for n in nodes}
    while True:
        new = {n: min(of[m] for m in nodes if m == n or linked(n, m)) for n in nodes}
        if new == of:
            return of
        of = new


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("part", [3, 20_000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART_FINGERPRINTS", part)
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(8):
            prints.add(at)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5])):
                at ^= 1 << bit
    by_node = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(_signed(p), n) for n, p in by_node.items()], "fingerprint long, node long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(rows)).collect()}
    expected = _components(list(by_node), lambda a, b: (by_node[a] ^ by_node[b]).bit_count() <= 4)
    assert {n: found.get(n, n) for n in by_node} == expected
    assert len(set(expected.values())) > 12


def test_components_of_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame(
        [(5, base, 1), (3, base + " end", 2), (9, base, None), (9, base, None), (7, None, 1), (8, " ", 1), (None, "alone here", 1)],
        "doc_id long, text string, fingerprint int",
    )
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (None, None)}
    kept = keep_one_per_group(docs)
    assert set(kept.columns) == set(docs.columns)
    assert {r.doc_id for r in kept.collect()} == {3, 7, None}
    assert near_duplicates(docs.limit(0)).count() == 0
