"""Whole jobs: the bills and statement commands for all accounts, dashboard refresh,
batch settlement and category learning.

The command jobs return one long table whose ``section`` column says which
part of the command a row belongs to, so every section is computed by the same
distributed plan and nothing is gathered per account. Refresh and settlement
write their outputs under a new folder and finish with a manifest, like ledger
snapshots, so readers see a whole publication or none of it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import fold_ascii, trim_ws
from ledgerlake.operators.views import cash_ledger, item_ledger, item_lines
from ledgerlake.operators.replay import replay
from ledgerlake.operators.settle import Settlement, settlement_from
from ledgerlake.plans import cash_reports as cr
from ledgerlake.plans import defaults
from ledgerlake.plans import item_reports as ir
from ledgerlake.session import checkpoint_root, materialize
from ledgerlake.sources.ledger_io import LEDGER_TABLES, snapshot_root, write_ledger
from ledgerlake.sources.tables import read_table, read_tables

REPORTS_AT_ONCE = 4


def _section(df: DataFrame, section: str, ref: Column, label: Column = None, day: Column = None,
             amount: Column = None, amount2: Column = None, flag: Column = None, n: Column = None) -> DataFrame:
    def lit_or(c, t):
        return c.cast(t) if c is not None else F.lit(None).cast(t)

    return df.select(
        F.col("account_id"), F.lit(section).alias("section"), ref.cast("string").alias("ref"),
        lit_or(label, "string").alias("label"), lit_or(day, "date").alias("day"),
        lit_or(amount, "decimal(28,2)").alias("amount"), lit_or(amount2, "decimal(28,2)").alias("amount2"),
        lit_or(flag, "boolean").alias("flag"), lit_or(n, "bigint").alias("n"),
    )


def bills_report(joined: DataFrame, month, as_of=defaults.AS_OF) -> DataFrame:
    """A month's pending bills, overdue rows of other months, card invoices and payables, as sections."""
    pending = cr.pending_bills(joined, month, as_of)
    overdue = cr.overdue_bills(joined, month, as_of).filter(F.col("other_month"))
    invoices = cr.card_invoices(cr.pending_rows(joined, month, as_of))
    payables = cr.payables_summary(joined, month)
    parts = [
        _section(pending, "PENDING", F.col("inst_id"), F.col("location_name"), F.col("due_date"), F.col("amount"),
                 None, F.col("is_overdue"), F.col("due_rank")),
        _section(overdue, "OVERDUE_OTHER_MONTH", F.col("inst_id"), F.col("location_name"), F.col("due_date"),
                 F.col("amount"), None, F.lit(True), F.col("n_other_months")),
        _section(invoices, "CARD_INVOICE", F.concat_ws(" ", "card_bank", "card_variant"), F.col("card_bank"), None,
                 F.col("net_amount"), None, F.col("any_overdue"), F.col("n_rows")),
        _section(payables, "PAYABLES", F.col("transaction_type"), F.col("transaction_type"), None,
                 F.col("expected_total"), F.col("pending_total")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bills_report_job(spark: SparkSession, root: str) -> DataFrame:
    return bills_report(cr.joined_ledger(spark, root), defaults.CASH_MONTH)


def monthly_statement(joined: DataFrame, month, k: int = 30) -> DataFrame:
    """A cash month's numbered entries, balances and wallet balance, and the most recent entries."""
    statement = cr.cash_flow_statement(joined, month)
    balances = cr.statement_balances(joined, month)
    recent = cr.recent_entries(statement, k)
    metrics = ["income_paid", "income_pending", "expense_paid", "expense_pending", "balance", "projected",
               "wallet_balance"]
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    long_balances = balances.select("account_id", stack.alias("kv"))
    parts = [
        _section(statement, "ENTRY", F.col("inst_id"), F.col("label"), F.col("due_date"), F.col("amount"),
                 F.col("paid_amount"), F.col("payment_status") == "PAID", F.col("position")),
        _section(long_balances, "BALANCE", F.col("kv.metric"), F.col("kv.metric"), None, F.col("kv.value")),
        _section(recent, "RECENT", F.col("inst_id"), F.col("label"), F.col("effective_date"), F.col("amount"), None,
                 F.col("payment_status") == "PAID", F.col("position")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_statement(cr.joined_ledger(spark, root), defaults.CASH_MONTH)


def _publish(spark: SparkSession, outputs: dict[str, DataFrame], root: str, name: str) -> DataFrame:
    """Write every report, a few at a time so that one report's last tasks leave no core idle, then the manifest."""
    base = f"{root.rstrip('/')}/{name}"

    def write(report: str, df: DataFrame) -> tuple[str, str, int]:
        df.write.mode("errorifexists").parquet(f"{base}/{report}")
        return name, report, spark.read.parquet(f"{base}/{report}").count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written = [pool.submit(inheritable_thread_target(spark)(partial(write, report, df))) for report, df in outputs.items()]
        counts = [w.result() for w in written]
    manifest = spark.createDataFrame(counts, "publication string, report string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest")
    return spark.read.parquet(f"{base}/_manifest")


def dashboard_refresh(spark: SparkSession, root: str, publish_root: str, month=defaults.CASH_MONTH,
                      purchase_month=defaults.PURCHASE_MONTH, year: int = defaults.YEAR) -> DataFrame:
    """Recompute every dashboard report from one ledger snapshot and publish them together.

    The cash and item views are written once as tables in the checkpoint folder,
    so all reports read the same rows and the views' joins run once. Every item
    report is about the purchase month or the year, so names are cleaned only on
    the lines bought in them.
    """
    checkpoint_root(spark)
    reported = ir.in_period(F.col("transaction_date"), purchase_month) | ir.in_period(F.col("transaction_date"), year)
    cash = materialize(cash_ledger(read_table(spark, root, "installments"), read_table(spark, root, "transactions")),
                       "cash-view")
    items = materialize(item_ledger(read_table(spark, root, "transaction_items"),
                                    read_table(spark, root, "transactions").filter(reported)), "item-view")
    lines = item_lines(read_table(spark, root, "transaction_items"), read_table(spark, root, "transactions"))
    reports = {
        "month_kpis": cr.month_kpis(cash, month), "benefit_wallet": cr.benefit_wallet(cash, month),
        "spend_breakdown": cr.spend_breakdown(cash, month), "top_merchants": cr.top_merchants(cash, month),
        "monthly_trend": cr.monthly_trend(cash, year), "category_trend": cr.category_trend(cash, year),
        "card_share": cr.card_share(cash, year), "cumulative_discounts": cr.cumulative_discounts(cash, year),
        "income_commitment": cr.income_commitment(cash, month), "debt_curve": cr.debt_curve(cash),
        "active_plans": cr.active_plans(cash), "cash_projection": cr.cash_projection(cash, month),
        "reconciliation_matrix": cr.reconciliation_matrix(cash, year),
        "credit_card_trend": cr.credit_card_trend(cash, year), "card_statement": cr.card_statement(cash, month),
        "item_kpis": ir.item_kpis(items, purchase_month), "category_rollup": ir.category_rollup(items, purchase_month),
        "top_items": ir.top_items(lines, purchase_month), "top_brands": ir.top_brands(items, purchase_month),
        "merchant_frequency": ir.merchant_frequency(items, purchase_month),
        "daily_heatmap": ir.daily_heatmap(items, purchase_month), "price_history": ir.price_history(lines, "item", year),
        "weekday_prices": ir.weekday_prices(items, "item", year),
        "category_drilldown": ir.category_drilldown(items, purchase_month, ir.DRILLDOWN_MACRO),
        "item_audit": ir.item_audit(items, purchase_month),
        "dimension_values": cr.dimension_values(read_table(spark, root, "credit_cards"), cash),
    }
    return _publish(spark, reports, publish_root, f"dashboard-{uuid.uuid4().hex}")


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_refresh(spark, root, checkpoint_root(spark).rstrip("/") + "/dashboards")


def settle_ledger(ledger: dict[str, DataFrame], payments: DataFrame, invoice_payments: DataFrame,
                  cancellations: DataFrame, out_root: str, snapshot_id: str | None = None) -> DataFrame:
    """Apply every request in recorded order, cancellations included, and write the settled snapshot."""
    transactions, installments = replay(
        ledger["transactions"], ledger["installments"], ledger["credit_cards"], payments, invoice_payments, cancellations
    )
    tables = {**ledger, "transactions": transactions, "installments": installments}
    return write_ledger({n: tables[n] for n in LEDGER_TABLES}, out_root, snapshot_id)


def settle_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_tables(spark, root, *LEDGER_TABLES)
    requests = (read_table(spark, root, n) for n in ("payments", "invoice_payments", "cancellations"))
    return settle_ledger(ledger, *requests, snapshot_root(spark))


def _item_key(c: Column) -> Column:
    """Item names compared ignoring case, accents, punctuation and spacing."""
    s = F.lower(trim_ws(fold_ascii(c)))
    return F.trim(F.regexp_replace(F.regexp_replace(s, r"[^a-z0-9\s]", " "), r"\s+", " "))


def learn_item_categories(items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Fill missing macro and category of receipt lines from lines already categorized.

    For each cleaned item name the most frequent allowed (macro, category) pair
    among categorized lines wins (ties by name). Counting is a partial
    aggregate per (name, pair), so a very common product is pre-aggregated on
    every executor before the shuffle. Lines whose name was never categorized
    keep NULLs.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    keyed = items.withColumn("_key", _item_key(F.col("description")))
    allowed = taxonomy.select(F.lower(trim_ws(fold_ascii(F.col("macro")))).alias("_m"),
                              F.lower(trim_ws(fold_ascii(F.col("category")))).alias("_c")).distinct()
    known = keyed.filter(~blank("cat_macro") & ~blank("cat_category")).select(
        "_key", "cat_macro", "cat_category",
        F.lower(trim_ws(fold_ascii(F.col("cat_macro")))).alias("_m"),
        F.lower(trim_ws(fold_ascii(F.col("cat_category")))).alias("_c"))
    known = known.join(allowed, ["_m", "_c"], "left_semi")
    counts = known.groupBy("_key", "_m", "_c").agg(F.count("*").alias("_n"), F.min("cat_macro").alias("macro"),
                                                   F.min("cat_category").alias("category"))
    best = counts.groupBy("_key").agg(
        F.max_by(F.struct("macro", "category", "_n"), F.struct("_n", F.col("_m"), F.col("_c"))).alias("w"))
    missing = keyed.filter(blank("cat_macro") | blank("cat_category"))
    return missing.join(best, "_key", "left").select(
        "account_id", "id", "transaction_id", "description",
        F.col("w.macro").alias("learned_macro"), F.col("w.category").alias("learned_category"),
        F.col("w._n").alias("support"),
    )


def learn_item_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return learn_item_categories(read_table(spark, root, "transaction_items"), read_table(spark, root, "taxonomy"))


def replay_actions(settlement: Settlement) -> DataFrame:
    """The installments after all payments and invoice payments, each applied to what the earlier ones left."""
    return replay(settlement.transactions, settlement.installments, settlement.credit_cards, settlement.payments,
                  settlement.invoice_payments)[1]


def replay_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return replay_actions(settlement_from(spark, root))
