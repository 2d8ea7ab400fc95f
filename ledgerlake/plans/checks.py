"""Checks of what came in and what is stored: message outcomes, altered amounts and contradictions in the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.failures import quarantine_failures
from ledgerlake.operators.receipts import apply_reviews, conform_extraction, is_true, next_cancel
from ledgerlake.sources.intake import intake_messages
from ledgerlake.sources.replies import money, receipt_transactions
from ledgerlake.sources.tables import read_tables

MESSAGE = ["account_id", "message_id"]
AMOUNT = "decimal(28,2)"


def _listed(rows: DataFrame, *problems: Column) -> DataFrame:
    """One row per struct that is not null, in place of the struct columns."""
    found = F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("_found")
    return rows.select("*", found).select(*(c for c in rows.columns if not c.startswith("_")), "_found.*")


def audit_ledger(transactions: DataFrame, installments: DataFrame) -> DataFrame:
    """Transactions that their installments contradict, one row per problem.

    COUNT: their number differs from the planned one. SUM: their values differ from
    the total by more than rounding of equal parts allows. STATUS: the transaction
    is marked paid while some are pending. Cancelled installments count like others.
    """
    paid = (F.col("payment_status") == "PAID") & F.col("paid_amount").isNotNull()
    sums = installments.groupBy("account_id", F.col("transaction_id").alias("id")).agg(
        F.count("*").alias("_n"), F.sum(F.when(paid, F.col("paid_amount")).otherwise(F.col("amount"))).alias("_sum"),
        F.count_if(F.col("payment_status") == "PENDING").alias("_pending"))
    planned = F.greatest(F.coalesce("installment_count", F.lit(1)), F.lit(1))
    rows = transactions.select("account_id", "id", planned.alias("_planned"), F.col("total_amount").alias("_total"), F.col("status").alias("_status")) \
        .join(sums, ["account_id", "id"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))

    def problem(name: str, holds: Column, expected: Column, found: Column) -> Column:
        return F.when(holds, F.struct(F.lit(name).alias("problem"), expected.cast(AMOUNT).alias("expected"), found.cast(AMOUNT).alias("found")))

    return _listed(
        rows, problem("COUNT", F.col("_n") != F.col("_planned"), F.col("_planned"), F.col("_n")),
        problem("SUM", F.abs(F.col("_total") - F.col("_sum")) * 200 > F.col("_n"), F.col("_total"), F.col("_sum")),
        problem("STATUS", (F.col("_status") == "PAID") & (F.col("_pending") > 0), F.lit(0), F.col("_pending")))


def audit_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Contradictions between the stored transactions and installments."""
    t = read_tables(spark, root, "transactions", "installments")
    return audit_ledger(t["transactions"], t["installments"])


def trace_messages(messages: DataFrame, replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """The outcome of every message, its model attempts and when it was closed.

    A message is refused at intake, dead after too many model failures, cancelled
    with everything that its account had waiting, approved or rejected by its latest
    decision, in review, to be retried, or still waiting for the model.
    """
    admitted = intake_messages(messages).select("account_id", F.col("id").alias("message_id"), "accepted")
    attempts = replies.groupBy(*MESSAGE).agg(F.count_distinct("attempt").cast("int").alias("attempts"))
    failures = quarantine_failures(replies).select(*MESSAGE, "state")
    receipts = receipt_transactions(replies).select(*MESSAGE).distinct().withColumn("receipt", F.lit(True))
    decided = reviews.filter(F.col("field") == "decision").groupBy("account_id", F.col("receipt_id").alias("message_id")).agg(
        F.max("created_at").alias("decided_at"))
    approved = apply_reviews(reviews).select("account_id", F.col("receipt_id").alias("message_id"), "approved")
    rows = admitted.join(next_cancel(messages, reviews).drop("created_at"), MESSAGE, "left")
    for part in (attempts, failures, receipts, decided.join(approved, MESSAGE)):
        rows = rows.join(part, MESSAGE, "left")
    judged = F.col("receipt").isNotNull() & F.col("decided_at").isNotNull()
    cancelled = F.col("cancelled_at").isNotNull() & (~judged | (F.col("cancelled_at") < F.col("decided_at")))
    outcome = (
        F.when(~F.col("accepted"), "REFUSED").when(F.col("state") == "DEAD", "DEAD").when(cancelled, "CANCELLED")
        .when(judged, F.when(F.col("approved"), "APPROVED").otherwise("REJECTED")).when(F.col("receipt"), "IN_REVIEW")
        .when(F.col("state") == "RETRY", "RETRY").otherwise("WAITING"))
    closed = F.when(F.col("outcome") == "CANCELLED", F.col("cancelled_at")).when(F.col("outcome").isin("APPROVED", "REJECTED"), F.col("decided_at"))
    return rows.withColumn("outcome", outcome).select(*MESSAGE, "outcome", F.coalesce("attempts", F.lit(0)).alias("attempts"), closed.alias("closed_at"))


def trace_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """What became of every inbound message."""
    t = read_tables(spark, root, "messages", "model_replies", "reviews")
    return trace_messages(t["messages"], t["model_replies"], t["reviews"])


def check_enrichment(replies: DataFrame) -> DataFrame:
    """Amounts that the second model stage changed although it had to copy them.

    If it split a message into several receipts, their sum counts. Recurring
    receipts are left out: there it rightly gives one month's value.
    """
    zero = F.lit(0).cast(AMOUNT)
    first = conform_extraction(replies).filter(~F.col("recurring"))
    names = {"GROSS": ("gross", "valor_original"), "DISCOUNT": ("discount", "desconto_aplicado"), "TOTAL": ("total", "valor_total")}
    second = receipt_transactions(replies).groupBy(*MESSAGE).agg(
        F.bool_or(is_true(F.col("tx.recorrente"))).alias("recurring"),
        *(F.sum(F.coalesce(money(F.col(f"tx.{field}")), F.lit(0))).cast(AMOUNT).alias(f"_new_{name}") for name, (_, field) in names.items()),
    ).filter(~F.col("recurring")).drop("recurring")
    rows = first.select(*MESSAGE, *(F.coalesce(F.col(c).cast(AMOUNT), zero).alias(f"_old_{name}") for name, (c, _) in names.items())).join(second, MESSAGE)
    return _listed(rows, *(
        F.when(F.col(f"_old_{name}") != F.col(f"_new_{name}"),
               F.struct(F.lit(name).alias("field"), F.col(f"_old_{name}").alias("extracted"), F.col(f"_new_{name}").alias("enriched")))
        for name in names))


def check_enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose amounts the second model stage altered."""
    return check_enrichment(read_tables(spark, root, "model_replies")["model_replies"])


AUDIT_LEDGER_SQL = """
WITH s AS (SELECT account_id, transaction_id AS id, count(*) AS n, count(*) FILTER (WHERE payment_status = 'PENDING') AS pending,
    sum(CASE WHEN payment_status = 'PAID' AND paid_amount IS NOT NULL THEN paid_amount ELSE amount END) AS value
  FROM installments GROUP BY 1, 2),
t AS (SELECT t.account_id, t.id, t.status, t.total_amount, greatest(coalesce(t.installment_count, 1), 1) AS planned,
    coalesce(s.n, 0) AS n, s.value, coalesce(s.pending, 0) AS pending
  FROM transactions t LEFT JOIN s ON s.account_id = t.account_id AND s.id = t.id)
SELECT account_id, id, 'COUNT' AS problem, CAST(planned AS DECIMAL(28,2)) AS expected, CAST(n AS DECIMAL(28,2)) AS found
FROM t WHERE planned <> n
UNION ALL SELECT account_id, id, 'SUM', CAST(total_amount AS DECIMAL(28,2)), CAST(value AS DECIMAL(28,2))
FROM t WHERE n > 0 AND abs(total_amount - value) > n * 0.005
UNION ALL SELECT account_id, id, 'STATUS', 0, pending FROM t WHERE status = 'PAID' AND pending > 0
"""
