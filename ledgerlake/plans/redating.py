"""Move open card bills to the invoices they belong to after card closing or due days change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import as_date, invoice_due_date_sql, month_start
from ledgerlake.functions.text import is_credit
from ledgerlake.operators.cards import UPSERT_CARDS_SQL, card_lookup, upsert_cards
from ledgerlake.operators.schedule import first_due_date
from ledgerlake.plans import defaults
from ledgerlake.session import materialize
from ledgerlake.sources.ledger_io import LEDGER_TABLES, snapshot_root, write_ledger
from ledgerlake.sources.tables import read_table, read_tables

CARD = ["account_id", "_bank", "_variant"]


def _card_key(bank: str, variant: str) -> dict[str, Column]:
    return {"_bank": F.lower(F.col(bank)), "_variant": F.lower(F.coalesce(F.col(variant), F.lit("")))}


def updated_registry(credit_cards: DataFrame, updates: DataFrame) -> DataFrame:
    """The card registry after all registration requests, with the columns of ``credit_cards``.

    A new card's id is a hash of its account and name, so a repeated run gives the same one.
    """
    cards = upsert_cards(credit_cards, updates).withColumns(_card_key("bank", "variant"))
    known = credit_cards.select("account_id", F.col("id").alias("card_id"), F.col("created_at").alias("_known"))
    asked = updates.withColumns(_card_key("bank", "variant")).groupBy(*CARD).agg(F.min("created_at").alias("_asked"))
    rows = cards.join(known, ["account_id", "card_id"], "left").join(asked, CARD, "left").withColumns({
        "id": F.coalesce("card_id", F.abs(F.xxhash64(*CARD))), "created_at": F.coalesce("_known", "_asked")})
    return rows.select(*credit_cards.columns)


def changed_terms(credit_cards: DataFrame, registry: DataFrame) -> DataFrame:
    """Cards whose days differ between two registries: the old days (NULL for a new card) and the new ones."""
    old = card_lookup(credit_cards).select(*CARD, F.col("closing_day").alias("old_closing"), F.col("due_day").alias("old_due"))
    new = card_lookup(registry).select(*CARD, F.col("closing_day").alias("new_closing"), F.col("due_day").alias("new_due"))
    same = F.col("old_closing").eqNullSafe(F.col("new_closing")) & F.col("old_due").eqNullSafe(F.col("new_due"))
    return new.join(old, CARD, "left").filter(~same)


def redated_bills(transactions: DataFrame, installments: DataFrame, credit_cards: DataFrame, registry: DataFrame,
                  as_of=defaults.AS_OF) -> DataFrame:
    """Pending credit installments due after ``as_of`` that the days of ``registry`` put on another date.

    An installment due before its date under the old days was paid ahead into an
    earlier invoice and stays there. Only purchases on cards whose days changed
    are joined with their installments, so the work follows the changes. An
    installment's number is its rank by id in its transaction, cancelled ones included.
    """
    date, method = F.col("transaction_date"), F.col("payment_method")
    moved = (
        transactions.filter((F.col("card_bank") != "") & is_credit(method)).withColumns(_card_key("card_bank", "card_variant"))
        .join(changed_terms(credit_cards, registry), CARD)
        .select("account_id", F.col("id").alias("transaction_id"),
                first_due_date(date, method, F.col("old_closing"), F.col("old_due")).alias("_old_first"),
                first_due_date(date, method, F.col("new_closing"), F.col("new_due")).alias("_new_first"))
        .filter(F.col("_old_first") != F.col("_new_first"))
    )
    earlier = F.row_number().over(Window.partitionBy("account_id", "transaction_id").orderBy("id")) - 1
    rows = installments.join(moved, ["account_id", "transaction_id"]).withColumn("_earlier", earlier).withColumns({
        "_old": F.add_months("_old_first", F.col("_earlier")), "_new": F.add_months("_new_first", F.col("_earlier"))})
    due = F.col("due_date")
    return rows.filter(
        (F.col("payment_status") == "PENDING") & (due > as_date(as_of)) & (due >= F.col("_old"))
        & (F.col("_new") != F.col("_old")) & (F.col("_new") != due)
    ).select("account_id", F.col("id").alias("inst_id"), "transaction_id", due.alias("old_due_date"),
             F.col("_new").alias("new_due_date"), month_start(F.col("_new")).alias("month"))


def with_new_dates(installments: DataFrame, bills: DataFrame) -> DataFrame:
    """The installments with the due dates and cash months that ``redated_bills`` found."""
    new = bills.select("account_id", F.col("inst_id").alias("id"), "new_due_date")
    rows = installments.join(new, ["account_id", "id"], "left").withColumns({
        "due_date": F.coalesce("new_due_date", "due_date"),
        "month": F.coalesce(F.date_format("new_due_date", "MM/yyyy"), "month")})
    return rows.select(*installments.columns)


def redate_card_bills_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with the new card registry and the moved bills as one snapshot, and list those bills."""
    ledger = read_tables(spark, root, *LEDGER_TABLES)
    registry = updated_registry(ledger["credit_cards"], read_table(spark, root, "card_updates"))
    bills = materialize(redated_bills(ledger["transactions"], ledger["installments"], ledger["credit_cards"], registry), "redated")
    write_ledger({**ledger, "credit_cards": registry, "installments": with_new_dates(ledger["installments"], bills)}, snapshot_root(spark))
    return bills


def _first_due_sql(card: str) -> str:
    invoice = invoice_due_date_sql("t.transaction_date", f"{card}.closing_day", f"{card}.due_day")
    return f"CASE WHEN {card}.closing_day IS NULL THEN CAST(t.transaction_date + INTERVAL 1 MONTH AS DATE) ELSE {invoice} END"


def _card_join_sql(table: str, card: str) -> str:
    return f"""LEFT JOIN (
    SELECT account_id, lower(bank) AS lb, lower(coalesce(variant, '')) AS lv, arg_min(closing_day, id) AS closing_day,
      arg_min(due_day, id) AS due_day FROM {table} GROUP BY 1, 2, 3) {card}
    ON {card}.account_id = t.account_id AND {card}.lb = lower(t.card_bank) AND {card}.lv = lower(coalesce(t.card_variant, ''))"""


#: The same result in SQL, for checking: every installment is dated under both registries.
REDATE_CARD_BILLS_SQL = f"""
WITH upserted AS ({UPSERT_CARDS_SQL}),
registry AS (SELECT account_id, coalesce(card_id, 0) AS id, bank, variant, closing_day, due_day FROM upserted),
firsts AS (
  SELECT t.account_id, t.id AS transaction_id, {_first_due_sql('o')} AS old_first, {_first_due_sql('n')} AS new_first
  FROM transactions t {_card_join_sql('credit_cards', 'o')} {_card_join_sql('registry', 'n')}
  WHERE t.card_bank <> '' AND regexp_matches(lower(t.payment_method), 'cr[ée]dito')),
numbered AS (SELECT *, row_number() OVER (PARTITION BY account_id, transaction_id ORDER BY id) - 1 AS earlier FROM installments),
dated AS (
  SELECT i.*, CAST(old_first + to_months(CAST(earlier AS INT)) AS DATE) AS old_date,
    CAST(new_first + to_months(CAST(earlier AS INT)) AS DATE) AS new_date
  FROM numbered i JOIN firsts USING (account_id, transaction_id))
SELECT account_id, id AS inst_id, transaction_id, due_date AS old_due_date, new_date AS new_due_date,
  CAST(date_trunc('month', new_date) AS DATE) AS month
FROM dated
WHERE payment_status = 'PENDING' AND due_date > DATE '{defaults.AS_OF}' AND new_date <> old_date AND new_date <> due_date
  AND due_date >= old_date
"""
