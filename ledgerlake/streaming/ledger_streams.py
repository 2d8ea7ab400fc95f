"""Streams that change the ledger: settlements, receipt ingest and review decisions.

Each micro-batch runs the batch operators against the ledger that earlier batches
left and writes its own folder of ledger tables, which counts only once its manifest
exists. A batch that runs again starts from where it first did, so its result is the
same, and only one of its folders is read. Streams that only add purchases write the
new rows alone. ``write_ledger`` turns a ledger with many such folders into one
snapshot.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.failures import quarantine_failures
from ledgerlake.operators.replay import replay
from ledgerlake.plans.ingest import MESSAGE, store_receipts, waiting_receipts
from ledgerlake.session import materialize
from ledgerlake.sources.ledger_io import LEDGER_TABLES, MANIFEST, append_rows, list_folders, path_exists, read_folder, write_ledger
from ledgerlake.sources.tables import SCHEMAS, read_table, table_path
from ledgerlake.streaming.state import file_stream, stream_locations
from ledgerlake.streaming.waiting import KINDS, WaitingTable, as_events, bucket_of, of_kind


class BatchFolders:
    """The folders ``<root>/batch-<id>-<attempt>`` that a stream's batches wrote, on top of a ``base`` ledger.

    They are listed from storage each time, so a restarted stream continues from the
    last complete one, and an attempt that died before its manifest is ignored.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base

    def complete(self, before: int | None = None) -> list[str]:
        """One complete folder per batch, of all batches or those below ``before``, in order."""
        found = {}
        for name in sorted(list_folders(self.spark, self.root)):
            if name.startswith("batch-") and path_exists(self.spark, f"{self.root}/{name}/{MANIFEST}/_SUCCESS"):
                found[int(name.split("-")[1])] = f"{self.root}/{name}"
        return [found[i] for i in sorted(found) if before is None or i < before]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        return read_folder(self.spark, name, *[f"{folder}/{name}" for folder in folders])

    def replaced(self, names: tuple[str, ...], before: int | None = None) -> dict[str, DataFrame]:
        """The ledger when each batch rewrites the tables ``names``."""
        last = self.complete(before)[-1:]
        return {**self.base, **({n: self._read(n, last) for n in names} if last else {})}

    def extended(self, before: int | None = None) -> dict[str, DataFrame]:
        """The ledger when each batch adds rows."""
        folders = self.complete(before)
        return append_rows(self.base, {n: self._read(n, folders) for n in ADDED_TABLES}) if folders else self.base

    @staticmethod
    def new_name(batch_id: int) -> str:
        return f"batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_id: int, tables: dict[str, DataFrame], name: str | None = None) -> None:
        write_ledger(tables, self.root, name or self.new_name(batch_id), by_month=False)


#: Tables that settlements change, and tables that new purchases add to.
SETTLED_TABLES = ("transactions", "installments")
ADDED_TABLES = ("transactions", "transaction_items", "installments")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def stream_settlements(spark: SparkSession, payments_path: str, invoice_payments_path: str,
                       ledger: dict[str, DataFrame], snapshots: str, checkpoint: str) -> DataFrame:
    """Apply payments and invoice payments as they arrive; return the final installments."""
    pay = file_stream(spark, payments_path, SCHEMAS["payments"]).select(
        F.lit("payment").alias("kind"), "account_id", "action_id", "installment_id", F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("string").alias("bank"), F.lit(None).cast("string").alias("variant"), "payment_date",
        "paid_amount", "new_method", "new_bank", "new_variant", "created_at")
    inv = file_stream(spark, invoice_payments_path, SCHEMAS["invoice_payments"]).select(
        F.lit("invoice").alias("kind"), "account_id", "action_id", F.lit(None).cast("bigint").alias("installment_id"),
        "month", "bank", "variant", "payment_date", "paid_amount", F.lit(None).cast("string").alias("new_method"),
        F.lit(None).cast("string").alias("new_bank"), F.lit(None).cast("string").alias("new_variant"), "created_at")
    batches = BatchFolders(spark, snapshots, ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cur = batches.replaced(SETTLED_TABLES, batch_id)
        payments = batch.filter(F.col("kind") == "payment").select(
            "account_id", "action_id", "installment_id", "payment_date", "paid_amount", "new_method", "new_bank",
            "new_variant", "created_at")
        invoices = batch.filter(F.col("kind") == "invoice").select(
            "account_id", "action_id", "month", "bank", "variant", "payment_date", "paid_amount", "created_at")
        transactions, installments = replay(cur["transactions"], cur["installments"], cur["credit_cards"], payments, invoices)
        batches.commit(batch_id, {"transactions": transactions, "installments": installments})

    _run(pay.unionByName(inv), handle, checkpoint)
    return batches.replaced(SETTLED_TABLES)["installments"]


def stream_settlements_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots, checkpoint = stream_locations(spark, "settlements")
    ledger = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    return stream_settlements(spark, table_path(root, "payments"), table_path(root, "invoice_payments"), ledger,
                              snapshots, checkpoint)


def _settled(facts: DataFrame, replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Messages that need no more waiting.

    They were cancelled or rejected, or approved with nothing missing, so that they
    are stored now or already were; or the model failed for good.
    """
    decided = reviews.filter(F.col("field") == "decision").select("account_id", F.col("receipt_id").alias("message_id")).distinct()
    by_message = facts.groupBy(*MESSAGE).agg(
        F.bool_or(F.coalesce("rv_cancelled", F.lit(False))).alias("cancelled"), F.bool_or("approved").alias("approved"),
        F.bool_and(F.col("label") == "READY").alias("complete"))
    answered = by_message.join(decided.withColumn("decided", F.lit(True)), MESSAGE, "left").filter(
        F.col("cancelled") | (F.coalesce("decided", F.lit(False)) & (~F.col("approved") | F.col("complete"))))
    dead = quarantine_failures(replies).filter("state = 'DEAD'")
    return answered.select(*MESSAGE).union(dead.select(*MESSAGE)).distinct()


def _store_as_settled(spark: SparkSession, events: DataFrame, seed: DataFrame | None, ledger: dict[str, DataFrame],
                      snapshots: str, checkpoint: str) -> DataFrame:
    """Run the stream of ``events`` and return the transactions of the extended ledger.

    A batch looks at the messages for which something arrived, and at all that wait
    in accounts that cancelled. What stays open is carried to later batches. Cancels
    are kept, since they also count for messages that are delivered late.
    """
    batches, waiting = BatchFolders(spark, snapshots, ledger), WaitingTable(spark, snapshots.rstrip("/") + "-waiting")
    first = waiting.seed(seed) if seed is not None else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch, "events")
        complete = batches.complete(batch_id)
        earlier = complete[-1].rsplit("/", 1)[1] if complete else first
        buckets = [r[0] for r in new.select(bucket_of(F.col("account_id"))).distinct().collect()]  # BUCKETS at most
        held = waiting.read(earlier, buckets).unionByName(new)
        cancelling = new.filter("reviews.field = 'cancel'").select("account_id").distinct()
        named = new.select(*MESSAGE).union(held.select(*MESSAGE).join(cancelling, "account_id", "left_semi")).distinct()
        looked_at = held.join(named, MESSAGE, "left_semi")
        cancels = of_kind(held, "reviews").filter("field = 'cancel'")
        messages, replies = of_kind(looked_at, "messages"), of_kind(looked_at, "model_replies")
        reviews = of_kind(looked_at, "reviews").filter("field != 'cancel'").unionByName(cancels)
        current = batches.extended(batch_id)
        facts = materialize(waiting_receipts(messages, replies, reviews, current["credit_cards"]), "receipts")
        rows = store_receipts(facts, current["transactions"], current["credit_cards"])
        fresh = rows["transactions"].join(current["transactions"], ["account_id", "id"], "left_anti")
        keep = fresh.select("account_id", F.col("id").alias("transaction_id"))
        children = {n: rows[n].join(keep, ["account_id", "transaction_id"], "left_semi") for n in ("transaction_items", "installments")}
        name = batches.new_name(batch_id)
        is_cancel = F.coalesce(F.col("reviews.field") == "cancel", F.lit(False))
        open_rows = held.filter(~is_cancel).join(_settled(facts, replies, reviews), MESSAGE, "left_anti")
        waiting.replace(earlier, buckets, open_rows.unionByName(held.filter(is_cancel)), name)
        batches.commit(batch_id, {"transactions": fresh, **children}, name)

    _run(events, handle, checkpoint)
    return batches.extended()["transactions"]


def stream_ingest(spark: SparkSession, messages_path: str, replies_path: str, reviews_path: str, ledger: dict[str, DataFrame],
                  snapshots: str, checkpoint: str) -> DataFrame:
    """Store receipts as messages, model replies and review answers arrive, in whatever order and however far apart."""
    paths = {"messages": messages_path, "model_replies": replies_path, "reviews": reviews_path}
    events = [as_events(file_stream(spark, path, SCHEMAS[kind]), kind) for kind, path in paths.items()]
    return _store_as_settled(spark, reduce(DataFrame.unionByName, events), None, ledger, snapshots, checkpoint)


def stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots, checkpoint = stream_locations(spark, "ingest")
    ledger = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    return stream_ingest(spark, *(table_path(root, kind) for kind in KINDS), ledger, snapshots, checkpoint)


def stream_reviews(spark: SparkSession, reviews_path: str, messages: DataFrame, replies: DataFrame,
                   ledger: dict[str, DataFrame], snapshots: str, checkpoint: str) -> DataFrame:
    """Hold parsed receipts until a decision arrives; commit approved ones, drop rejected or cancelled ones.

    ``messages`` and ``replies`` are dealt into the waiting table once, when the
    stream first starts; a batch then reads only the accounts that its answers name.
    """
    held = as_events(messages, "messages").unionByName(as_events(replies, "model_replies"))
    events = as_events(file_stream(spark, reviews_path, SCHEMAS["reviews"]), "reviews")
    return _store_as_settled(spark, events, held, ledger, snapshots, checkpoint)


def stream_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    snapshots, checkpoint = stream_locations(spark, "reviews")
    ledger = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    return stream_reviews(spark, table_path(root, "reviews"), read_table(spark, root, "messages"),
                          read_table(spark, root, "model_replies"), ledger, snapshots, checkpoint)
