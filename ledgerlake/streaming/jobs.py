"""Streaming jobs: live item spend and the live dead-letter table.

Both read their table as a file stream, keep exact keyed state through
:mod:`ledgerlake.streaming.state`, and produce the same final rows as their
batch counterparts once the whole input has been read, including after a stop
and restart on the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.failures import QUARANTINE_FAILURES_SQL, classify_failures
from ledgerlake.sources.tables import SCHEMAS, read_table, table_path
from ledgerlake.streaming.state import file_stream, latest_state, start_keyed_updates, stream_locations

ITEM_SUM = "decimal(38,5)"
ITEM_STATE_KEYS = ["account_id", "purchase_month", "transaction_id"]
REPLY_STATE_KEYS = ["account_id", "message_id", "attempt"]


def item_spend_updates(items_stream: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per (account, purchase month, transaction): line spend and count, from streamed lines.

    The stream-static join keeps expense transactions only; the state key is
    fine enough that distinct receipts are exact when folded.
    """
    t = transactions.filter(F.col("transaction_type") == "DESPESA").select(
        "account_id", F.col("id").alias("transaction_id"), F.trunc("transaction_date", "month").alias("purchase_month")
    )
    lines = items_stream.join(t, ["account_id", "transaction_id"])
    return lines.groupBy(*ITEM_STATE_KEYS).agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("spend"), F.count("*").alias("lines")
    )


def item_spend_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("account_id", "purchase_month").agg(
        F.sum("spend").cast(ITEM_SUM).alias("item_spend"), F.sum("lines").alias("lines"),
        F.count("*").alias("receipts"),
    )


def stream_item_spend(spark: SparkSession, items_path: str, transactions: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the item-spend stream until the input is drained; return the live report."""
    stream = file_stream(spark, items_path, SCHEMAS["transaction_items"], max_files_per_trigger)
    query = start_keyed_updates(item_spend_updates(stream, transactions), sink, checkpoint)
    query.awaitTermination()
    return item_spend_from_state(latest_state(spark, sink, ITEM_STATE_KEYS))


def stream_item_spend_job(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = stream_locations(spark, "item-spend")
    return stream_item_spend(spark, table_path(root, "transaction_items"), read_table(spark, root, "transactions"),
                             sink, checkpoint)


def reply_failure_updates(replies_stream: DataFrame) -> DataFrame:
    """Per (account, message, attempt): whether it failed, its last error and whether stage 2 succeeded."""
    failed = F.col("error").isNotNull()
    return replies_stream.groupBy(*REPLY_STATE_KEYS).agg(
        F.bool_or(failed).alias("failed"),
        F.max_by(F.col("error"), F.when(failed, F.col("replied_at"))).alias("error"),
        F.max(F.when(failed, F.col("replied_at"))).alias("failed_at"),
        F.bool_or((F.col("stage") == 2) & F.col("reply_text").isNotNull()).alias("ok"),
    )


def dead_letters_from_state(state: DataFrame) -> DataFrame:
    summary = state.groupBy("account_id", "message_id").agg(
        F.count_if(F.col("failed")).cast("int").alias("failures"),
        F.max_by(F.col("error"), F.when(F.col("failed"), F.struct("attempt", "failed_at"))).alias("last_error"),
        F.bool_or("ok").alias("_ok"),
    )
    return classify_failures(summary)


def stream_quarantine(spark: SparkSession, replies_path: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, replies_path, SCHEMAS["model_replies"], max_files_per_trigger)
    query = start_keyed_updates(reply_failure_updates(stream), sink, checkpoint)
    query.awaitTermination()
    return dead_letters_from_state(latest_state(spark, sink, REPLY_STATE_KEYS))


def stream_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = stream_locations(spark, "quarantine")
    return stream_quarantine(spark, table_path(root, "model_replies"), sink, checkpoint)


STREAM_ITEM_SPEND_SQL = """
SELECT i.account_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS purchase_month,
  CAST(sum(i.unit_price * i.quantity) AS DECIMAL(38,5)) AS item_spend, count(*) AS lines,
  count(DISTINCT i.transaction_id) AS receipts
FROM transaction_items i JOIN transactions t ON t.account_id = i.account_id AND t.id = i.transaction_id
WHERE t.transaction_type = 'DESPESA' GROUP BY 1, 2
"""

# The stream ends with exactly the rows the batch dead-letter job returns.
STREAM_QUARANTINE_SQL = QUARANTINE_FAILURES_SQL
