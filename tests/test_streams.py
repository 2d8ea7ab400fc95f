"""Streams resume from their checkpoint and end with the batch results.

The input tables are split into several files in a scratch folder; the stream
reads the first files, stops, and is restarted on the same checkpoint after the
remaining files arrive.
"""

import os
import tempfile

import pyarrow.parquet as pq

from ledgerlake.operators.failures import quarantine_failures
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.jobs import stream_item_spend, stream_quarantine
from tests.oracle import normalized


def _split(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _stage(files: list[str], inbox: str, upto: int) -> None:
    for f in files[:upto]:
        target = os.path.join(inbox, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def test_item_spend_stream_restarts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-items-")
    parts = os.path.join(scratch, "parts")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(parts)
    os.makedirs(inbox)
    files = _split(os.path.join(sf001, "transaction_items.parquet"), parts, 4)
    tx = read_table(spark, sf001, "transactions")
    sink, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _stage(files, inbox, 2)
    stream_item_spend(spark, inbox, tx, sink, ckpt, max_files_per_trigger=1)
    _stage(files, inbox, 4)
    final = stream_item_spend(spark, inbox, tx, sink, ckpt, max_files_per_trigger=1)

    items = read_table(spark, sf001, "transaction_items")
    from pyspark.sql import functions as F

    t = tx.filter(F.col("transaction_type") == "DESPESA").select(
        "account_id", F.col("id").alias("transaction_id"), F.trunc("transaction_date", "month").alias("purchase_month"))
    batch = items.join(t, ["account_id", "transaction_id"]).groupBy("account_id", "purchase_month").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,5)").alias("item_spend"),
        F.count("*").alias("lines"), F.count_distinct("transaction_id").alias("receipts"))
    cols = ["account_id", "purchase_month", "item_spend", "lines", "receipts"]
    assert normalized(final.select(*cols).collect()) == normalized(batch.select(*cols).collect())


def test_quarantine_stream_restarts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-replies-")
    parts = os.path.join(scratch, "parts")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(parts)
    os.makedirs(inbox)
    files = _split(os.path.join(sf001, "model_replies.parquet"), parts, 3)
    sink, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _stage(files, inbox, 1)
    stream_quarantine(spark, inbox, sink, ckpt, max_files_per_trigger=1)
    _stage(files, inbox, 3)
    final = stream_quarantine(spark, inbox, sink, ckpt, max_files_per_trigger=1)
    batch = quarantine_failures(read_table(spark, sf001, "model_replies"))
    assert normalized(final.collect()) == normalized(batch.select(*final.columns).collect())


def test_ingest_stream_restarts(spark, sf001):
    from ledgerlake.plans.ingest import ingest_receipts
    from ledgerlake.sources.ledger_io import LEDGER_TABLES
    from ledgerlake.streaming.ledger_streams import stream_ingest

    scratch = tempfile.mkdtemp(prefix="stream-ingest-")
    parts = os.path.join(scratch, "parts")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(parts)
    os.makedirs(inbox)
    files = _split(os.path.join(sf001, "messages.parquet"), parts, 2)
    ledger = {n: read_table(spark, sf001, n) for n in LEDGER_TABLES}
    replies, reviews = read_table(spark, sf001, "model_replies"), read_table(spark, sf001, "reviews")
    snaps, ckpt = os.path.join(scratch, "snapshots"), os.path.join(scratch, "ckpt")
    _stage(files, inbox, 1)
    late = [os.path.join(sf001, f"{name}.parquet") for name in ("model_replies", "reviews")]
    stream_ingest(spark, inbox, *late, ledger, snaps, ckpt)
    _stage(files, inbox, 2)
    final = stream_ingest(spark, inbox, *late, ledger, snaps, ckpt)
    new = ingest_receipts(read_table(spark, sf001, "messages"), replies, reviews, ledger["transactions"],
                          ledger["credit_cards"])["transactions"]
    expected = ledger["transactions"].unionByName(new.select(*ledger["transactions"].columns))
    assert normalized(final.select("account_id", "id").collect()) == \
        normalized(expected.select("account_id", "id").collect())
