import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, exact_duplicates_job
from ledgerlake.llm.line_dedup import REPEATED_LINES_SQL, LineRuns, drop_repeated_lines, repeated_lines, repeated_lines_job
from tests.oracle import assert_same, data_root

TEXTS = "doc_id long, text string, hash_a string"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(exact_duplicates_job, EXACT_DUPLICATES_SQL), (repeated_lines_job, REPEATED_LINES_SQL)])
def test_matches_sql(spark, sf, job, sql):
    assert assert_same(job(spark, data_root(sf)), data_root(sf), sql) > 0


def _decisions(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_keeps_longest_then_smallest_id(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "x"), (2, "a  b", "x"), (3, "a \tb", "x"), (4, None, "x"), (5, "", None), (None, "a   b", "x")], TEXTS
    )
    found = _decisions(exact_duplicates(docs))
    assert found[1] == (2, 4, False) and found[2] == (2, 4, True) and found[3] == (2, 4, False)
    assert found[None] == (2, 4, False)
    assert found[4] == (4, 2, True) and found[5] == (4, 2, False)


def test_colliding_hashes_stay_apart(spark):
    docs = spark.createDataFrame([(1, "one", ""), (2, "two", ""), (3, "one", "")], TEXTS)
    same = lambda text: [F.lit(7).alias("hash_a"), F.lit(7).alias("hash_b")]
    assert _decisions(exact_duplicates(docs, hashes=same)) == {1: (1, 2, True), 2: (2, 1, True), 3: (1, 2, False)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], TEXTS)
    assert exact_duplicates(docs).count() == 0
    assert repeated_lines(docs).count() == 0


LONG, OTHER = "This line is long enough.", "A different line, long as well."


def _texts(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_line_stays_in_largest_id_only(spark):
    docs = spark.createDataFrame([
        (1, f"{LONG}\nshort\n{LONG.upper()}", ""), (2, f" {LONG}\t", ""), (3, f"x\n{LONG}\n{LONG}", ""),
        (4, OTHER, ""), (5, OTHER, ""), (6, "short\nshort", ""), (7, None, ""), (8, "", ""),
    ], TEXTS)
    assert _texts(repeated_lines(docs)) == {
        1: ("short", 3, 2), 2: ("", 1, 1), 3: (f"x\n{LONG}\n{LONG}", 3, 0), 4: (OTHER, 1, 0), 5: (OTHER, 1, 0),
        6: ("short\nshort", 2, 0), 7: ("", 1, 0), 8: ("", 1, 0),
    }


def test_runs_merge_by_level_and_keep_totals(spark):
    runs = LineRuns(fanout=2)
    for doc_id in range(1, 6):
        runs.add(spark.createDataFrame([(doc_id, LONG, "")], TEXTS))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    total = runs.totals().first()
    assert (total.n_docs, total.last_doc) == (5, 5)
    later = spark.createDataFrame([(2, f"{LONG}\n{OTHER}", "")], TEXTS)
    assert _texts(drop_repeated_lines(later, runs)) == {2: (OTHER, 2, 1)}
