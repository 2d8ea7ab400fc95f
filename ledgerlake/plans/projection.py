"""Flagship job: projected balance per account, month by month, from rebuilt schedules.

Transactions and card rules are expanded into installment schedules, shaped into
the cash view (each schedule row already carries its parent's fields, so no join
back to transactions is needed), and the running liquid balance is reported from
a chosen month on. The plan shuffles once for the card lookup, once for the
per-(account, month) aggregate and once for the per-account running sum over
those aggregates; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DEFAULT_AS_OF
from ledgerlake.functions.text import benefit_cash_rule, benefit_cash_rule_sql, report_name, report_name_sql
from ledgerlake.operators.schedule import expand_installments, schedule_sql
from ledgerlake.plans import defaults
from ledgerlake.plans.cash_reports import cash_projection, cash_projection_sql
from ledgerlake.sources.tables import read_table

_PARENT = ("transaction_type", "transaction_date", "location_name", "macro_category", "payment_method", "card_bank",
           "card_variant", "installment_count", "discount_applied", "total_amount")


def schedule_cash_view(transactions: DataFrame, credit_cards: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cash view formed from rebuilt schedules instead of stored installments."""
    rows = expand_installments(transactions, credit_cards, as_of,
                               keep=tuple(F.col(c).alias(f"_t_{c}") for c in _PARENT))
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.select(
        "account_id",
        F.lit(None).cast("bigint").alias("inst_id"),
        "transaction_id", "month", "due_date",
        F.trunc("due_date", "month").alias("due_month"),
        "payment_date", "amount", "paid_amount", "payment_status",
        F.when(F.col("payment_status") == "PAID", F.col("paid_amount")).otherwise(F.col("amount")).alias("real_amount"),
        F.col("_t_transaction_type").alias("transaction_type"),
        F.col("_t_transaction_date").alias("transaction_date"),
        report_name(F.col("_t_location_name")).alias("location_name"),
        report_name(F.col("_t_macro_category")).alias("macro_category"),
        F.col("_t_payment_method").alias("payment_method"),
        F.coalesce(F.col("_t_card_bank"), F.lit("")).alias("card_bank"),
        F.coalesce(F.col("_t_card_variant"), F.lit("")).alias("card_variant"),
        F.col("_t_installment_count").alias("installment_count"),
        F.coalesce(F.col("_t_discount_applied"), zero).alias("discount_applied"),
        F.col("_t_total_amount").alias("total_amount"),
        benefit_cash_rule(F.col("_t_payment_method"), F.col("_t_card_bank")).alias("is_benefit"),
    )


def projected_balance(transactions: DataFrame, credit_cards: DataFrame, month, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each account's projected balance month by month from ``month`` on."""
    return cash_projection(schedule_cash_view(transactions, credit_cards, as_of), month)


def projected_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return projected_balance(read_table(spark, root, "transactions"), read_table(spark, root, "credit_cards"),
                             defaults.CASH_MONTH, defaults.AS_OF)


_SCHEDULE_VIEW_SQL = f"""
SELECT account_id, transaction_id, month_start AS month, payment_status, amount, paid_amount,
  CASE WHEN payment_status = 'PAID' THEN paid_amount ELSE amount END AS real_amount, transaction_type,
  {benefit_cash_rule_sql('payment_method', 'card_bank')} AS is_benefit,
  {report_name_sql('location_name')} AS location_name
FROM ({schedule_sql(defaults.AS_OF.isoformat())})
"""

PROJECTED_BALANCE_SQL = cash_projection_sql(_SCHEDULE_VIEW_SQL, defaults.CASH_MONTH.isoformat())
