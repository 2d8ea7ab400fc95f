"""Clean the stored ledger: purchases entered more than once, and categories that rules or the taxonomy no longer give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import strict_name, strict_name_sql
from ledgerlake.operators.receipts import categorize_merchants, check_taxonomy, taxonomy_key
from ledgerlake.session import materialize
from ledgerlake.sources.ledger_io import LEDGER_TABLES, snapshot_root, write_ledger
from ledgerlake.sources.tables import read_tables

#: Texts that stand for a missing invoice number.
NO_NUMBER = ("", "null", "none", "não informado", "nao informado")


def _number(invoice: Column) -> Column:
    """The invoice number, or an empty text if it is missing or was made up on ingest."""
    text = F.coalesce(invoice, F.lit(""))
    return F.when(F.lower(F.trim(text)).isin(*NO_NUMBER) | text.startswith("M-"), "").otherwise(text)


def repeated_purchases(transactions: DataFrame, items: DataFrame, installments: DataFrame) -> DataFrame:
    """Transactions that copy an earlier one of the same account.

    Copies share type, date, total, merchant (in any spelling) and invoice number.
    With a number they are the same receipt and marked REMOVE; without one they
    may be real purchases and are marked REVIEW. ``kept_id`` is the copy with the
    lowest id, which is not listed itself.
    """
    key = ["account_id", "transaction_type", "transaction_date", "total_amount", "_merchant", "_number"]
    rows = transactions.withColumn("_merchant", strict_name(F.col("location_name"))).withColumn(
        "_number", _number(F.col("invoice_number"))
    ).select(*key, "id").distinct()
    first = rows.groupBy(*key).agg(F.min("id").alias("kept_id"), F.count("*").alias("_copies")).filter("_copies > 1")
    found = rows.join(first, key).filter("id > kept_id").withColumn(
        "verdict", F.when(F.col("_number") == "", "REVIEW").otherwise("REMOVE")
    )
    for name, table in (("n_items", items), ("n_installments", installments)):
        counts = table.groupBy("account_id", F.col("transaction_id").alias("id")).agg(F.count("*").alias(name))
        found = found.join(counts, ["account_id", "id"], "left").fillna(0, [name])
    return found.select("account_id", "id", "kept_id", "verdict", "total_amount", "n_items", "n_installments")


def without_repeats(ledger: dict[str, DataFrame], repeats: DataFrame) -> dict[str, DataFrame]:
    """The ledger tables without the transactions marked REMOVE, their items and their installments."""
    gone = repeats.filter("verdict = 'REMOVE'").select("account_id", F.col("id").alias("transaction_id"))
    children = {n: ledger[n].join(gone, ["account_id", "transaction_id"], "left_anti").select(*ledger[n].columns)
                for n in ("transaction_items", "installments")}
    parents = ledger["transactions"].join(gone.withColumnRenamed("transaction_id", "id"), ["account_id", "id"], "left_anti")
    return {**ledger, **children, "transactions": parents.select(*ledger["transactions"].columns)}


def dedupe_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned ledger as a new snapshot and list every repeated purchase."""
    ledger = read_tables(spark, root, *LEDGER_TABLES)
    repeats = repeated_purchases(ledger["transactions"], ledger["transaction_items"], ledger["installments"])
    cleaned = without_repeats(ledger, repeats)
    write_ledger({n: cleaned[n] for n in LEDGER_TABLES}, snapshot_root(spark))
    return repeats


def purchase_rules(transactions: DataFrame, merchant_rules: DataFrame) -> DataFrame:
    """(account_id, transaction_id, new_macro, new_category) of purchases at merchants with a rule, in upper case as stored."""
    rules = categorize_merchants(transactions.filter("transaction_type = 'DESPESA'"), merchant_rules)
    return rules.select("account_id", F.col("id").alias("transaction_id"), F.upper("macro").alias("new_macro"),
                        F.upper("category").alias("new_category"))


def wrong_categories(transactions: DataFrame, items: DataFrame, merchant_rules: DataFrame, taxonomy: DataFrame,
                     ruled: DataFrame | None = None) -> DataFrame:
    """Items of purchases whose stored categories are not right.

    RULED: the merchant has a rule that gives others. INVALID: it has none, and the
    taxonomy does not allow the stored pair; a person has to choose. Case, accents
    and edge spaces do not count as differences. ``ruled`` is the result of ``purchase_rules``, if it is at hand.
    """
    ruled = purchase_rules(transactions, merchant_rules) if ruled is None else ruled
    purchases = transactions.filter("transaction_type = 'DESPESA'").join(ruled.withColumnRenamed("transaction_id", "id"), ["account_id", "id"], "left")
    # Rows of a purchase that are equal in id; dealt by purchase, like the join with the purchases.
    copies = F.count("*").over(Window.partitionBy("account_id", "transaction_id").orderBy("id").rangeBetween(Window.currentRow, Window.currentRow))
    rows = check_taxonomy(
        items.filter("id IS NOT NULL").withColumn("_copies", copies), purchases, taxonomy,
        keep=("transaction_id", "cat_macro", "cat_category", "_copies"), keep_parent=("new_macro", "new_category"),
    ).withColumnsRenamed({"id": "item_id", "cat_macro": "old_macro", "cat_category": "old_category"})
    same = taxonomy_key(F.col("old_macro")).eqNullSafe(taxonomy_key(F.col("new_macro"))) \
        & taxonomy_key(F.col("old_category")).eqNullSafe(taxonomy_key(F.col("new_category")))
    verdict = F.when(F.col("new_macro").isNotNull(), F.when(~same, "RULED")).when(~F.col("allowed"), "INVALID")
    # An item that is stored more than once is listed once for every pair of its copies.
    listed = rows.withColumn("verdict", verdict).filter("verdict IS NOT NULL").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return listed.select(
        "account_id", "item_id", "transaction_id", "verdict", "old_macro", "old_category", "new_macro", "new_category")


def with_right_categories(ledger: dict[str, DataFrame], wrong: DataFrame, merchant_rules: DataFrame,
                          ruled: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ledger tables with the categories that merchant rules give; INVALID ones stay.

    ``ruled`` is the result of ``purchase_rules``, if it is at hand.
    """
    ruled = purchase_rules(ledger["transactions"], merchant_rules) if ruled is None else ruled
    mended = wrong.filter("verdict = 'RULED'").select("account_id", F.col("item_id").alias("id"), "new_macro", "new_category")
    items = ledger["transaction_items"].join(mended, ["account_id", "id"], "left").withColumns({
        "cat_macro": F.coalesce("new_macro", "cat_macro"), "cat_category": F.coalesce("new_category", "cat_category")})
    rules = ruled.select("account_id", F.col("transaction_id").alias("id"), "new_macro")
    parents = ledger["transactions"].join(rules, ["account_id", "id"], "left").withColumn(
        "macro_category", F.coalesce("new_macro", "macro_category"))
    return {**ledger, "transaction_items": items.select(*ledger["transaction_items"].columns),
            "transactions": parents.select(*ledger["transactions"].columns)}


def recategorize_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with the categories of today's merchant rules, and list every item that was or stays wrong.

    The purchases with a rule and the list are computed and stored once, since each is read more than once;
    Spark then picks the joins with them by their stored size.
    """
    ledger = read_tables(spark, root, *LEDGER_TABLES)
    t = read_tables(spark, root, "merchant_rules", "taxonomy")
    ruled = materialize(purchase_rules(ledger["transactions"], t["merchant_rules"]), "purchase-rules")
    wrong = materialize(wrong_categories(ledger["transactions"], ledger["transaction_items"], t["merchant_rules"], t["taxonomy"], ruled),
                        "wrong-categories")
    write_ledger(with_right_categories(ledger, wrong, t["merchant_rules"], ruled), snapshot_root(spark))
    return wrong


DEDUPE_LEDGER_SQL = f"""
WITH t AS (
  SELECT DISTINCT account_id, id, transaction_type, transaction_date, total_amount,
    {strict_name_sql('location_name')} AS merchant,
    CASE WHEN invoice_number IS NULL OR lower(trim(invoice_number)) IN {NO_NUMBER} OR starts_with(invoice_number, 'M-')
         THEN NULL ELSE invoice_number END AS number
  FROM transactions),
k AS (SELECT *, min(id) OVER (PARTITION BY account_id, transaction_type, transaction_date, total_amount, merchant, number) AS kept_id
      FROM t)
SELECT account_id, id, kept_id, CASE WHEN number IS NULL THEN 'REVIEW' ELSE 'REMOVE' END AS verdict, total_amount,
  (SELECT count(*) FROM transaction_items i WHERE i.account_id = k.account_id AND i.transaction_id = k.id) AS n_items,
  (SELECT count(*) FROM installments i WHERE i.account_id = k.account_id AND i.transaction_id = k.id) AS n_installments
FROM k WHERE id > kept_id
"""
