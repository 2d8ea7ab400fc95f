import os

import numpy as np
import pytest

from ledgerlake.llm.permutation import FeistelPermutation
from ledgerlake.llm.sharding import assign_shards, shards_job
from ledgerlake.llm.token_shards import RANK_FILE, load_encoding, read_slots, training_order, write_shards
from tests.oracle import data_root


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_one_to_one(size):
    p = FeistelPermutation(size, key=9)
    slots = p.slots(np.arange(size))
    assert sorted(slots) == list(range(size)) and (p.numbers(slots) == np.arange(size)).all()
    if size > 100:
        assert (slots != FeistelPermutation(size, key=10).slots(np.arange(size))).any()
        assert abs(np.corrcoef(slots, np.arange(size))[0, 1]) < 0.15


def _check_shards(rows, shards):
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_reproducible(spark):
    rows = shards_job(spark, data_root("sf0.01")).collect()
    _check_shards(rows, 16)
    docs = spark.read.parquet(data_root("sf0.01") + "/documents.parquet").repartition(7, "source")
    again = assign_shards(docs.selectExpr("doc_id", "crc32(cast(coalesce(text, '') as binary)) c"), ["doc_id", "c"]).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), (3, "b", 2), (3, "b", 2), (3, "b", None), (9, None, 5)], "doc_id long, bucket string, shard int")
    found = assign_shards(docs, ["doc_id"], shards=2)
    assert found.columns == ["doc_id", "bucket", "shard", "slot"]
    _check_shards(found.collect(), 2)
    assert assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_tokens_round_trip_through_files(spark, tmp_path):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoding = load_encoding(rank_file)
    texts = {1: "A short text.", 2: "Ein längerer Text, " * 40, 3: "", 4: "tail  \n\n"}
    docs = spark.createDataFrame([*texts.items(), (5, None)], "doc_id long, text string").repartition(3)
    ordered = training_order(docs, rank_file, length=16, per_shard=5)
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all(r.byte_offset == r.slot % 5 * 32 and r.shard == r.slot // 5 for r in rows)
    files = write_shards(ordered, f"file://{tmp_path}/shards").collect()
    assert sum(f.n_sequences for f in files) == len(rows)
    read = dict(enumerate(read_slots(f"file://{tmp_path}/shards", 0, len(rows), 16, 5)))
    for doc_id, text in {**texts, 5: ""}.items():
        parts = sorted((r.part, r.slot, r.n_tokens) for r in rows if r.doc_id == doc_id)
        tokens = np.concatenate([read[slot][:n] for _, slot, n in parts])
        assert tokens[-1] == encoding.n_vocab and encoding.decode(tokens[:-1].tolist()) == text
    resumed = list(read_slots(f"file://{tmp_path}/shards", 7, 9, 16, 5))
    assert (resumed[0] == read[7]).all() and (resumed[1] == read[8]).all()
    assert training_order(docs.limit(0), rank_file).count() == 0
