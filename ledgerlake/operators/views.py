"""The two ledger views every report starts from.

- The *cash view* joins each live installment to its transaction: when money
  moves (cash month), when it is due, what it really cost, and whether it was
  paid from the meal-voucher benefit wallet.
- The *item view* joins each expense receipt line to its transaction: what was
  bought, where, for how much, in which category.

Both are inner equi-joins on (account_id, transaction id). At scale they are
sort-merge joins shuffled on that pair; neither side is broadcast because both
grow with the ledger, and the pair spreads a hot account over every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import cash_month, month_start
from ledgerlake.functions.text import (
    benefit_cash_rule,
    benefit_items_rule,
    benefit_statement_rule,
    benefit_cash_rule_sql,
    report_name,
    report_name_sql,
    strict_name,
    strict_name_sql,
)

def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def live_installments_with_parent(installments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Installments joined to their transaction (inner), all statuses, raw columns."""
    i = installments.alias("i")
    t = transactions.alias("t")
    return i.join(t, (F.col("i.account_id") == F.col("t.account_id")) & (F.col("i.transaction_id") == F.col("t.id")))


def cash_ledger(installments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cash view: every non-cancelled installment with its cleaned transaction fields."""
    live = installments.filter(F.col("payment_status") != "CANCELED")
    j = live_installments_with_parent(live, transactions)
    return cash_view_from_joined(j, cash_month(F.col("i.month")), F.col("i.id"))


def cash_view_from_joined(j: DataFrame, month: Column, inst_id: Column) -> DataFrame:
    """Shape an installment ⋈ transaction join (aliases ``i`` and ``t``) into the cash view."""
    paid = F.coalesce(F.col("i.paid_amount"), _zero())
    return j.select(
        F.col("i.account_id").alias("account_id"),
        inst_id.alias("inst_id"),
        F.col("i.transaction_id").alias("transaction_id"),
        month.alias("month"),
        F.col("i.due_date").alias("due_date"),
        month_start(F.col("i.due_date")).alias("due_month"),
        F.col("i.payment_date").alias("payment_date"),
        F.col("i.amount").alias("amount"),
        paid.alias("paid_amount"),
        F.col("i.payment_status").alias("payment_status"),
        F.when(F.col("i.payment_status") == "PAID", paid).otherwise(F.col("i.amount")).alias("real_amount"),
        F.col("t.transaction_type").alias("transaction_type"),
        F.col("t.transaction_date").alias("transaction_date"),
        report_name(F.col("t.location_name")).alias("location_name"),
        report_name(F.col("t.macro_category")).alias("macro_category"),
        F.col("t.payment_method").alias("payment_method"),
        F.coalesce(F.col("t.card_bank"), F.lit("")).alias("card_bank"),
        F.coalesce(F.col("t.card_variant"), F.lit("")).alias("card_variant"),
        F.col("t.installment_count").alias("installment_count"),
        F.coalesce(F.col("t.discount_applied"), _zero()).alias("discount_applied"),
        F.col("t.total_amount").alias("total_amount"),
        benefit_cash_rule(F.col("t.payment_method"), F.col("t.card_bank")).alias("is_benefit"),
    )


def liquid(cash: DataFrame) -> DataFrame:
    """Rows outside the benefit wallet."""
    return cash.filter(~F.col("is_benefit"))


def item_lines(transaction_items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Expense receipt lines with their purchase date and merchant, all texts as stored.

    Reports that group by a name sum up its raw spellings first and clean only those.
    """
    bought = transactions.filter(F.col("transaction_type") == "DESPESA").select(
        "account_id", F.col("id").alias("transaction_id"), "transaction_date", "location_name",
        month_start(F.col("transaction_date")).alias("purchase_month"))
    return transaction_items.withColumnRenamed("id", "item_id").join(bought, ["account_id", "transaction_id"]).withColumn(
        "item_total", F.col("unit_price") * F.col("quantity"))


def filled_name(raw: Column, default: str) -> Column:
    """The report form of a name, or ``default`` if it is missing or blank."""
    cleaned = report_name(raw)
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(default)).otherwise(cleaned)


def item_ledger(transaction_items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accrual view: each expense receipt line with line total, purchase month and clean names.

    The merchant is cleaned before the join, once per purchase instead of once per line.
    """
    it = transaction_items.alias("it")
    t = transactions.filter(F.col("transaction_type") == "DESPESA").withColumn("location_name", report_name(F.col("location_name"))).alias("t")
    j = it.join(t, (F.col("it.account_id") == F.col("t.account_id")) & (F.col("it.transaction_id") == F.col("t.id")))

    return j.select(
        F.col("it.account_id").alias("account_id"),
        F.col("it.id").alias("item_id"),
        F.col("it.transaction_id").alias("transaction_id"),
        F.col("t.transaction_date").alias("transaction_date"),
        month_start(F.col("t.transaction_date")).alias("purchase_month"),
        F.col("t.location_name").alias("location_name"),
        F.col("t.payment_method").alias("payment_method"),
        F.coalesce(F.col("t.card_bank"), F.lit("")).alias("card_bank"),
        report_name(F.col("it.description")).alias("item_name"),
        F.coalesce(report_name(F.col("it.brand")), F.lit("")).alias("brand"),
        F.col("it.unit_price").alias("unit_price"),
        F.col("it.quantity").alias("quantity"),
        (F.col("it.unit_price") * F.col("it.quantity")).alias("item_total"),
        filled_name(F.col("it.cat_macro"), "Sem Categoria").alias("cat_macro"),
        filled_name(F.col("it.cat_category"), "Sem Categoria").alias("cat_category"),
        filled_name(F.col("it.cat_subcategory"), "Sem Subcategoria").alias("cat_subcategory"),
    )


def filter_ledger(
    cash: DataFrame,
    year: int | None = None,
    month=None,
    hide_locations: list[str] | tuple[str, ...] = (),
    exclude_benefit: bool = False,
) -> DataFrame:
    """Slice the cash view by period, hide merchants and optionally drop the wallet.

    Every predicate is a plain column filter, so it sits directly on the view and
    Catalyst pushes the transaction-side parts below the join.
    """
    out = cash
    if year is not None:
        out = out.filter(F.year("month") == F.lit(int(year)))
    if month is not None:
        out = out.filter(F.col("month") == F.lit(month))
    if hide_locations:
        out = out.filter(F.col("location_name").isNull() | ~F.col("location_name").isin(list(hide_locations)))
    if exclude_benefit:
        out = out.filter(~F.col("is_benefit"))
    return out


def flag_benefit(transactions: DataFrame) -> DataFrame:
    """The three benefit-wallet keyword rules, side by side, per transaction."""
    return transactions.select(
        "account_id",
        "id",
        benefit_cash_rule(F.col("payment_method"), F.col("card_bank")).alias("cash_rule"),
        benefit_items_rule(F.col("card_bank")).alias("items_rule"),
        benefit_statement_rule(F.col("payment_method"), F.col("card_bank"), F.col("card_variant")).alias(
            "statement_rule"
        ),
    )


# ---------------------------------------------------------------------------
# DuckDB forms of the views, used by the independent SQL checks of reports.
# ---------------------------------------------------------------------------

CASH_VIEW_SQL = f"""
SELECT i.account_id, i.id AS inst_id, i.transaction_id,
  CASE WHEN regexp_full_match(i.month, '(0[1-9]|1[0-2])/[0-9]{{4}}')
       THEN make_date(CAST(substr(i.month, 4, 4) AS INT), CAST(substr(i.month, 1, 2) AS INT), 1) END AS month,
  i.due_date, date_trunc('month', i.due_date)::DATE AS due_month, i.payment_date, i.amount,
  coalesce(i.paid_amount, 0)::DECIMAL(18,2) AS paid_amount, i.payment_status,
  (CASE WHEN i.payment_status = 'PAID' THEN coalesce(i.paid_amount, 0) ELSE i.amount END)::DECIMAL(18,2) AS real_amount,
  t.transaction_type, t.transaction_date,
  {report_name_sql('t.location_name')} AS location_name,
  {report_name_sql('t.macro_category')} AS macro_category,
  t.payment_method, coalesce(t.card_bank, '') AS card_bank, coalesce(t.card_variant, '') AS card_variant,
  t.installment_count, coalesce(t.discount_applied, 0)::DECIMAL(18,2) AS discount_applied, t.total_amount,
  {benefit_cash_rule_sql('t.payment_method', 't.card_bank')} AS is_benefit
FROM installments i JOIN transactions t ON i.account_id = t.account_id AND i.transaction_id = t.id
WHERE i.payment_status <> 'CANCELED'
"""


def _filled_sql(expr: str, default: str) -> str:
    r = report_name_sql(expr)
    return f"(CASE WHEN {r} IS NULL OR {r} = '' THEN '{default}' ELSE {r} END)"


ITEM_VIEW_SQL = f"""
SELECT it.account_id, it.id AS item_id, it.transaction_id, t.transaction_date,
  date_trunc('month', t.transaction_date)::DATE AS purchase_month,
  {report_name_sql('t.location_name')} AS location_name, t.payment_method,
  coalesce(t.card_bank, '') AS card_bank,
  {report_name_sql('it.description')} AS item_name,
  coalesce({report_name_sql('it.brand')}, '') AS brand,
  it.unit_price, it.quantity, (it.unit_price * it.quantity)::DECIMAL(29,5) AS item_total,
  {_filled_sql('it.cat_macro', 'Sem Categoria')} AS cat_macro,
  {_filled_sql('it.cat_category', 'Sem Categoria')} AS cat_category,
  {_filled_sql('it.cat_subcategory', 'Sem Subcategoria')} AS cat_subcategory
FROM transaction_items it JOIN transactions t ON it.account_id = t.account_id AND it.transaction_id = t.id
WHERE t.transaction_type = 'DESPESA'
"""

CASH_LEDGER_SQL = CASH_VIEW_SQL
ITEM_LEDGER_SQL = ITEM_VIEW_SQL


def normalize_names(transactions: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Report and strict forms of every distinct merchant name and card bank.

    Names are de-duplicated before cleaning, so each spelling is cleaned once
    however many rows carry it (a partial aggregate on every executor first).
    """
    names = transactions.select(F.lit("location_name").alias("source"), F.col("location_name").alias("raw")).unionByName(
        credit_cards.select(F.lit("card_bank").alias("source"), F.col("bank").alias("raw"))
    ).distinct()
    return names.select("source", "raw", report_name(F.col("raw")).alias("report"), strict_name(F.col("raw")).alias("strict"))


NORMALIZE_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT 'location_name' AS source, location_name AS raw FROM transactions
           UNION SELECT DISTINCT 'card_bank', bank FROM credit_cards)
SELECT source, raw, {report_name_sql('raw')} AS report, {strict_name_sql('raw')} AS strict FROM n
"""
