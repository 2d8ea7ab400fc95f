"""Batch inference with models made up for the test, one of which fails on some messages."""

import datetime as dt

from ledgerlake.sources.inference import extract_receipts
from ledgerlake.sources.tables import SCHEMAS


def _models():
    def extract(text):
        if "bad" in text:
            raise ValueError("no receipt")
        return f"<{text}>"

    def enrich(text, stage1):
        if "late" in text:
            raise TimeoutError("try again")
        return f"{stage1}:{len(text)}"

    return extract, enrich


def test_replies_and_failures_of_both_stages(spark):
    texts = ["one", "bad", "late", None, ""]
    rows = [(7, i, text, False, dt.datetime(2026, 4, 1)) for i, text in enumerate(texts)]
    found = extract_receipts(spark.createDataFrame(rows, SCHEMAS["messages"]).repartition(3), _models).collect()
    assert sorted(map(tuple, found)) == [
        (7, 0, "<one>", "<one>:3", None), (7, 1, None, None, "ValueError: no receipt"), (7, 2, "<late>", None, "TimeoutError: try again"),
        (7, 3, "<>", "<>:0", None), (7, 4, "<>", "<>:0", None)]
