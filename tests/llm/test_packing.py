import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import packing
from ledgerlake.llm.packing import Capacity, PackingPlan, WordIds, encode_pieces, pack, pack_documents_job
from tests.oracle import data_root

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def _one_by_one(lengths, limits, weights=(1.0, 0.1, 0.1)):
    """Best-fit over single pieces: the contents of all sequences."""
    residual, content = [], []
    for n in sorted(lengths, reverse=True):
        demand = np.array([n, 1, n * n])
        scores = [((np.array(weights) * ((r - demand) / limits) ** 2).sum(), i) for i, r in enumerate(residual) if (r >= demand).all()]
        if not scores:
            residual.append(limits.copy())
            content.append([])
        at = min(scores)[1] if scores else len(residual) - 1
        residual[at] = residual[at] - demand
        content[at].append(n)
    return Counter(tuple(sorted(c)) for c in content)


@pytest.mark.parametrize("capacity", [Capacity(40), Capacity(40, 3), Capacity(40, None, 700), Capacity(40, 5, 900)])
def test_plan_equals_best_fit_of_single_pieces(capacity):
    rng = random.Random(str(capacity))
    for _ in range(40):
        longest = int(capacity.limits()[2] ** 0.5)
        lengths = [rng.choice([rng.randint(1, min(40, longest)), 7, 1]) for _ in range(rng.randrange(150))]
        counts = Counter(lengths)
        plan, content = PackingPlan(counts, capacity), defaultdict(list)
        for n, k in counts.items():
            for sequence, offset in zip(*plan.places(np.full(k, n), np.arange(k))):
                content[int(sequence)].append((int(offset), n))
        assert sorted(content) == list(range(plan.sequences))
        for pieces in content.values():
            end = 0
            for offset, n in sorted(pieces):
                assert offset == end
                end += n
        assert Counter(tuple(sorted(n for _, n in c)) for c in content.values()) == _one_by_one(lengths, capacity.limits())


def test_piece_that_fits_nowhere_is_an_error():
    with pytest.raises(ValueError):
        PackingPlan({41: 1}, Capacity(40))


def test_word_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(packing, "KEYS_KEPT", 50)
    rng, tokenizer, words = random.Random(2), Tokenizer.from_file(VOCABULARY), WordIds(VOCABULARY)
    signs = [" ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "́", "a", "E", "É", "é", "ß", "İ", "Σ", "'s", "'", "1", "٣",
             "中", "😀", "<|endoftext|>", "<|", "the", "...", "'", "ll", "Re", "_", "7", "¿", "«", "ª", "µ", "Ⱥ", "ŉ", "ǅ", "—", "…", "\u0338", "=", "\x00", "‍", "ﬁ", "한", "ᄒ", "ᅡ"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text, ids in zip(texts, words.encode(pa.array([None, *texts])[1:]), strict=True):
        assert np.frombuffer(ids.as_py(), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_job_packs_every_document_tightly(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_root("odd") + "/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = sorted(pack_documents_job(spark, data_root("odd")).collect(), key=lambda r: (r.doc_id, r.piece))
    expected, total = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected.append((doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert [tuple(r)[:5] for r in found] == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_pieces_keep_ids_and_other_columns(spark):
    docs = spark.createDataFrame([("a", "one two three", "x"), ("a", None, "y"), (None, "", "z")], "doc_id string, text string, piece string")
    pieces = encode_pieces(docs, VOCABULARY, longest=3)
    packed = pack(pieces, Capacity(3)).collect()
    assert sorted((r.length, r.piece) for r in packed) == [(1, 0), (1, 0), (1, 1), (3, 0)]
    assert len({r.sequence_id for r in packed}) == 2 and all(len(r.ids) == 4 * r.length for r in packed)
    assert pack(pieces.limit(0)).count() == 0
