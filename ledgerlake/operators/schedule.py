"""Installment schedules under credit-card billing rules.

A purchase of total *T* in *n* parts becomes *n* rows of ``round(T / n, 2)``
(rounding remainders are not redistributed). The first due date depends on the
payment method and card:

1. an explicit first date, when the caller supplies one;
2. the purchase date for a 0/0 (prepaid wallet) card;
3. the card's invoice due date for credit with a registered card;
4. one month after purchase for credit without one;
5. the purchase date otherwise.

Installment *k* falls due *k − 1* months later (clamped to the month's end, and
a clamped day sticks). Rows are generated with ``explode(sequence(1, n))`` on
the executors, so the work is spread like the transactions themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DEFAULT_AS_OF, as_date, invoice_due_date, invoice_due_date_sql, month_start
from ledgerlake.functions.text import contains_any, is_credit, lower_or_empty
from ledgerlake.operators.cards import attach_card_rules
from ledgerlake.sources.tables import read_table

# Methods whose installments are settled at once when due (lower-case substrings).
CASH_LIKE_WORDS = ("débito", "debito", "pix", "dinheiro", "conta corrente", "poupança", "benefício", "pré-pago")
# Methods that mark a bill as still open.
OPEN_WORDS = ("aberto", "pendente")


def first_due_date(purchase: Column, method: Column, closing_day: Column, due_day: Column,
                   explicit_first: Column | None = None) -> Column:
    credit = is_credit(method)
    prepaid = (closing_day == 0) & (due_day == 0)
    base = (
        F.when(prepaid, purchase)
        .when(credit & closing_day.isNotNull(), invoice_due_date(purchase, closing_day, due_day))
        .when(credit, F.add_months(purchase, 1))
        .otherwise(purchase)
    )
    return base if explicit_first is None else F.coalesce(explicit_first, base)


def expand_installments(transactions: DataFrame, credit_cards: DataFrame, as_of=DEFAULT_AS_OF,
                        first_date_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per installment of every transaction: due date, amount, status, payment and cash month.

    ``keep`` names transaction columns to carry onto each row, so callers that
    need the parent's fields do not join the schedule back to its transactions.
    """
    t = attach_card_rules(transactions, credit_cards)
    m = lower_or_empty(F.col("payment_method"))
    n = F.greatest(F.lit(1), F.coalesce(F.col("installment_count"), F.lit(1)))
    explicit = F.col(first_date_col) if first_date_col else None
    t = t.select(
        "*",
        n.alias("_n"),
        F.round(F.col("total_amount") / n, 2).cast("decimal(18,2)").alias("_amount"),
        first_due_date(F.col("transaction_date"), F.col("payment_method"), F.col("closing_day"), F.col("due_day"),
                       explicit).alias("_base"),
        is_credit(F.col("payment_method")).alias("_credit"),
        (contains_any(m, CASH_LIKE_WORDS) | (F.col("transaction_type") == "RECEITA")).alias("_settles"),
        contains_any(m, OPEN_WORDS).alias("_open"),
    )
    rows = t.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("seq"))
    due = F.add_months(F.col("_base"), F.col("seq") - 1)
    rows = rows.withColumn("due_date", due)
    paid = (
        ~((F.col("transaction_type") == "RECEITA") & F.col("_credit"))
        & F.col("_settles") & ~F.col("_open") & (F.col("due_date") <= as_date(as_of))
    )
    return rows.select(
        "account_id",
        F.col("id").alias("transaction_id"),
        F.col("seq").cast("int").alias("seq"),
        "due_date",
        F.col("_amount").alias("amount"),
        F.when(paid, "PAID").otherwise("PENDING").alias("payment_status"),
        F.when(paid, F.col("due_date")).alias("payment_date"),
        F.when(paid, F.col("_amount")).otherwise(F.lit(0).cast("decimal(18,2)")).alias("paid_amount"),
        month_start(F.col("due_date")).alias("month"),
        *keep,
    )


def expand_installments_job(spark: SparkSession, root: str) -> DataFrame:
    return expand_installments(read_table(spark, root, "transactions"), read_table(spark, root, "credit_cards"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

CARD_LOOKUP_SQL = """
SELECT account_id, lower(bank) AS lb, lower(coalesce(variant, '')) AS lv, min(id) AS card_id,
  arg_min(closing_day, id) AS closing_day, arg_min(due_day, id) AS due_day
FROM credit_cards GROUP BY 1, 2, 3
"""


def _words_sql(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{w}')" for w in words) + ")"


def schedule_sql(as_of: str) -> str:
    """Schedule rows with the parent's fields, as DuckDB SQL."""
    credit = _words_sql("m", ("crédito", "credito"))
    inv = invoice_due_date_sql("t.transaction_date", "k.closing_day", "k.due_day")
    return f"""
WITH k AS ({CARD_LOOKUP_SQL}),
t AS (
  SELECT t.*, k.card_id, k.closing_day, k.due_day, lower(coalesce(t.payment_method, '')) AS m,
    greatest(1, coalesce(t.installment_count, 1)) AS n,
    CASE WHEN k.closing_day = 0 AND k.due_day = 0 THEN t.transaction_date
         WHEN {credit.replace('m,', "lower(coalesce(t.payment_method, '')),")} AND k.closing_day IS NOT NULL THEN {inv}
         WHEN {credit.replace('m,', "lower(coalesce(t.payment_method, '')),")} THEN CAST(t.transaction_date + INTERVAL 1 MONTH AS DATE)
         ELSE t.transaction_date END AS base
  FROM transactions t LEFT JOIN k ON k.account_id = t.account_id AND k.lb = lower(t.card_bank)
    AND k.lv = lower(coalesce(t.card_variant, ''))),
s AS (
  SELECT t.*, CAST(g.seq AS INT) AS seq, CAST(t.base + to_months(CAST(g.seq AS INT) - 1) AS DATE) AS due,
    CAST(CAST((CAST(t.total_amount * 100 AS BIGINT) * 2 + t.n) // (2 * t.n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18,2)) AS amt
  FROM t, LATERAL (SELECT unnest(generate_series(1, t.n)) AS seq) g),
p AS (
  SELECT s.*, (NOT (transaction_type = 'RECEITA' AND {credit})
     AND ({_words_sql('m', CASH_LIKE_WORDS)} OR transaction_type = 'RECEITA')
     AND NOT {_words_sql('m', OPEN_WORDS)} AND due <= DATE '{as_of}') AS paid
  FROM s)
SELECT p.*, p.id AS transaction_id, due AS due_date, amt AS amount,
  CASE WHEN paid THEN 'PAID' ELSE 'PENDING' END AS payment_status,
  CASE WHEN paid THEN due END AS payment_date,
  CASE WHEN paid THEN amt ELSE CAST(0 AS DECIMAL(18,2)) END AS paid_amount,
  CAST(date_trunc('month', due) AS DATE) AS month_start
FROM p
"""


EXPAND_INSTALLMENTS_SQL = f"""
SELECT account_id, transaction_id, seq, due_date, amount, payment_status, payment_date, paid_amount,
  month_start AS month
FROM ({schedule_sql(DEFAULT_AS_OF.isoformat())})
"""
