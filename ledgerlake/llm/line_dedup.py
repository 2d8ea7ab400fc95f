"""Lines repeated across documents, found in levelled sorted runs of line hashes.

A corpus arrives in batches. Each batch adds one sorted run of (line hash, number
of documents, largest document id). When a level holds FANOUT runs they are
merged into one run of the next level, so a run is rewritten only a logarithmic
number of times. Lines are then anti-joined with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import ASCII_SPACE, ascii_lower, read_corpus
from ledgerlake.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2
KEY = ["hash_a", "hash_b"]


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(ASCII_SPACE))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    key = ascii_lower(_stripped(line))
    return F.struct(F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"))


def _long_lines(text: Column) -> Column:
    """(position, line) of each line whose key has MIN_CHARS code points or more."""
    numbered = F.transform(_lines(text), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    return F.filter(numbered, lambda x: F.char_length(_stripped(x["line"])) >= MIN_CHARS)


class LineRuns:
    """Sorted runs of line hashes by level; each run is a table in the shared checkpoint folder."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Add a batch of (doc_id, text) as one run, then merge every level that is full.

        A line counts once for each row that holds it, however often it repeats there.
        """
        hashes = F.array_distinct(F.transform(_long_lines(F.col("text")), lambda x: _line_hash(x["line"])))
        held = docs.select("doc_id", F.explode(hashes).alias("key")).select("key.*", "doc_id")
        run = held.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._store(run, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, runs)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def totals(self) -> DataFrame:
        """(hash_a, hash_b, n_docs, last_doc) over all batches so far, each line once."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merged(runs)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_docs: int = MIN_DOCS) -> DataFrame:
    """Return (doc_id, text, n_lines, n_dropped) with widely repeated lines removed from (doc_id, text).

    Lines are split at newlines and compared by their key: white space stripped
    at both ends, A-Z lower-cased. A key of MIN_CHARS code points or more found in
    ``min_docs`` documents of the runs keeps its lines only in the document with
    the largest id. A null or empty text is one empty line. Rows without an id
    lose such lines if any document with an id holds them.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    repeated = runs.totals().where((F.col("n_docs") >= min_docs) & F.col("last_doc").isNotNull())
    lines = docs.select("doc_id", row, F.explode(_long_lines(F.col("text"))).alias("line")).select(
        "doc_id", "row", F.col("line.at").alias("at"), _line_hash(F.col("line.line")).alias("key")
    ).select("doc_id", "row", "at", "key.*")
    older = F.coalesce(lines["doc_id"] < repeated["last_doc"], F.lit(True))
    same = (lines["hash_a"] == repeated["hash_a"]) & (lines["hash_b"] == repeated["hash_b"])
    kept = lines.join(repeated, same & older, "left_anti").groupBy("row").agg(F.collect_set("at").alias("kept"))
    n_long = F.size(_long_lines(F.col("text")))
    split = docs.select("doc_id", "text", row, n_long.alias("n_long")).join(kept, "row", "left")
    n_dropped = F.col("n_long") - F.coalesce(F.size("kept"), F.lit(0))
    stays = lambda line, at: (F.char_length(_stripped(line)) < MIN_CHARS) | F.array_contains(
        F.coalesce("kept", F.array().cast("array<int>")), at
    )
    text = F.coalesce("text", F.lit(""))
    return split.select(
        "doc_id",
        F.when(n_dropped == 0, text).otherwise(F.array_join(F.filter(_lines(F.col("text")), stays), "\n")).alias("text"),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Index ``docs`` in ``batches`` parts by id, then remove the lines repeated across all of them."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    runs = LineRuns()
    for batch in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return drop_repeated_lines(docs, runs)


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and SHA-256 of the text that stays."""
    found = repeated_lines(read_corpus(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result in SQL, for checking.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
    FROM lines
), repeated AS (
    SELECT k, max(doc_id) AS last_doc FROM keyed WHERE length(k) >= 20
    GROUP BY k HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT keyed.*, last_doc IS NOT NULL AND doc_id <> last_doc AS dropped FROM keyed LEFT JOIN repeated USING (k)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
