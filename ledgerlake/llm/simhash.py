"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint summarises a text's word shingles in 64 bits; similar texts differ
in few bits. If two fingerprints differ in at most d bits and the 64 bits are cut
into d + 2 blocks, at least two blocks are equal. So fingerprints meet in one
group for each pair of blocks, and the Hamming distance is checked inside groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.corpus import read_corpus, text_bytes, with_column
from ledgerlake.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one group compared in one task; larger groups are cut into cells of two parts.
PART_FINGERPRINTS = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Each shingle, repeats included, is hashed by XXH64 with seed 42; a bit is
    set if it is set in over half of the hashes. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), 42) for run in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the text column by ``fingerprint`` (a signed long holding the 64 bits); other columns stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            prints = np.fromiter((fingerprint(t, shingle_words) for t in text_bytes(batch.column(at))), np.uint64, len(batch))
            yield with_column(batch.remove_column(at), ["fingerprint"], [pa.array(prints.view(np.int64))])

    schema = StructType([f for f in docs.schema if f.name != text]).add("fingerprint", LongType())
    return docs.mapInArrow(add, schema)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every pair of the ``max_bits + 2`` blocks, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _star_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one group within ``max_bits`` of each other, at most one each.

    Every fingerprint that is reached looks only at those not reached yet, so a
    dense group costs little more than a scan.
    """
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = np.bitwise_count(prints[left] ^ prints[queue.pop()]) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                links += [(nodes[root], nodes[i]) for i in reached]
                queue += list(reached)
    return links


def _group_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal (pair, block, low, high) rows; rows come sorted by these."""
    held = None
    for batch in _then_none(batches):
        if batch is not None:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
        if held is None or not held.shape[1]:
            continue
        changed = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0)) + 1
        # The last group may go on in the next batch.
        ends = np.append(changed, held.shape[1]) if batch is None else changed
        starts = np.append(0, ends[:-1]) if len(ends) else ends
        links = []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            links += _star_links(held[4, start:end].view(np.uint64), held[5, start:end], max_bits)
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        held = held[:, ends[-1] :] if len(ends) else held


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has (fingerprint, node), each fingerprint once. Not every close
    pair is listed, but the links connect exactly what all close pairs would.
    A group above PART_FINGERPRINTS is cut into parts, and each two parts meet in
    a cell of their own, so no task holds an unbounded group.
    """
    masks = F.array(*(F.lit(m).cast("long") for m in block_masks(max_bits)))
    keyed = prints.select("fingerprint", "node", F.posexplode(masks).alias("pair", "mask")).select(
        "pair", F.expr("fingerprint & mask").alias("block"), "fingerprint", "node"
    )
    crowded = (
        keyed.groupBy("pair", "block").count().where(F.col("count") > PART_FINGERPRINTS)
        .select("pair", "block", F.ceil(F.col("count") / PART_FINGERPRINTS).cast("int").alias("parts"))
    )
    cells = (
        keyed.join(crowded, ["pair", "block"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("pair", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "fingerprint", "node")
    )
    key = ["pair", "block", "low", "high"]
    return cells.repartition(*key).sortWithinPartitions(*key, "fingerprint").mapInArrow(
        lambda batches: _group_links(batches, max_bits), "a long, b long"
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty
    texts have fingerprint zero and are linked like any other. Repeated rows stay
    repeated; a row without an id gets its group's component, or null if no row
    of it has an id. Other columns of ``docs`` are ignored.
    """
    prints = materialize(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words),
        "fingerprints",
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, with all its columns.

    Rows without an id are kept, since no other row can stand for them.
    """
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_corpus(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
