"""Cash-flow, bills, debt and projection reports over the cash view.

Each report is a function of DataFrames and parameters; the ``*_job`` functions
read the tables under a folder and apply the default parameters. Per-account
totals repeated on rows are computed with an aggregate and a join (AQE can split
a hot account there), rankings over unbounded rows use ``position_within`` and
top-k lists use a rank filter that Spark limits per partition before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import as_date, cash_month, cash_month_is, cash_year_is, in_year
from ledgerlake.functions.text import (
    BENEFIT_BANK_WORDS,
    benefit_cash_rule_sql,
    benefit_statement_rule,
    contains_any_sql,
)
from ledgerlake.operators.ranking import position_within, top_k_within, totals_within
from ledgerlake.operators.views import (
    CASH_LEDGER_SQL,
    NORMALIZE_NAMES_SQL,
    CASH_VIEW_SQL,
    cash_ledger,
    filter_ledger,
    flag_benefit,
    liquid,
    live_installments_with_parent,
    normalize_names,
)
from ledgerlake.plans import defaults
from ledgerlake.sources.tables import read_table

SUM = "decimal(28,2)"
def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` where ``cond`` holds; 0 when no row qualifies."""
    return F.coalesce(F.sum(F.when(cond, value).otherwise(_zero())), _zero()).cast(SUM)


def _percent(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole`` in doubles, so no digit is cut before a later rounding; NULL of nothing."""
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def card_label(bank: Column, variant: Column) -> Column:
    """Card label: bank and variant trimmed, joined by a space, trimmed."""
    return F.trim(F.concat_ws(" ", F.trim(F.coalesce(bank, F.lit(""))), F.trim(F.coalesce(variant, F.lit("")))))


def _cash(spark: SparkSession, root: str, month: dt.date | None = None, year: int | None = None) -> DataFrame:
    """The cash view, of one cash month or year if given: that filter then reaches the installments scan."""
    installments = read_table(spark, root, "installments")
    if month is not None:
        installments = installments.filter(cash_month_is(F.col("month"), month))
    if year is not None:
        installments = installments.filter(cash_year_is(F.col("month"), year))
    return cash_ledger(installments, read_table(spark, root, "transactions"))


def _first_installments(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's lowest live installment id over all months, from the id columns alone."""
    live = read_table(spark, root, "installments").filter("payment_status != 'CANCELED'")
    return live.groupBy("account_id", "transaction_id").agg(F.min("id").alias("_first"))


def joined_ledger(spark: SparkSession, root: str) -> DataFrame:
    return live_installments_with_parent(read_table(spark, root, "installments"), read_table(spark, root, "transactions"))


def _d(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


# ---------------------------------------------------------------------------
# Bills
# ---------------------------------------------------------------------------

def pending_bills(joined: DataFrame, month, as_of=defaults.AS_OF, transaction_id: int | None = None) -> DataFrame:
    """Pending installments of a cash month by due date, flagging overdue ones."""
    rows = joined.filter((F.col("i.payment_status") == "PENDING") & (cash_month_is(F.col("i.month"), month)))
    if transaction_id is not None:
        rows = rows.filter(F.col("i.transaction_id") == F.lit(transaction_id))
    rows = rows.select(
        F.col("i.account_id").alias("account_id"),
        F.col("i.id").alias("inst_id"),
        F.col("i.transaction_id").alias("transaction_id"),
        F.col("i.due_date").alias("due_date"),
        F.col("i.amount").alias("amount"),
        F.col("t.transaction_type").alias("transaction_type"),
        F.col("t.location_name").alias("location_name"),
        F.col("t.payment_method").alias("payment_method"),
        F.col("t.card_bank").alias("card_bank"),
        F.col("t.card_variant").alias("card_variant"),
        (F.col("i.due_date") < as_date(as_of)).alias("is_overdue"),
    )
    return position_within(rows, ["account_id"], F.col("due_date"), [F.col("due_date"), F.col("inst_id")], "due_rank")


def pending_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_bills(joined_ledger(spark, root), defaults.CASH_MONTH)


def overdue_bills(joined: DataFrame, month, as_of=defaults.AS_OF) -> DataFrame:
    """Every pending installment past due, marking those of other cash months."""
    rows = joined.filter((F.col("i.payment_status") == "PENDING") & (F.col("i.due_date") < as_date(as_of))).select(
        F.col("i.account_id").alias("account_id"),
        F.col("i.id").alias("inst_id"),
        F.col("i.transaction_id").alias("transaction_id"),
        F.col("i.due_date").alias("due_date"),
        F.col("i.amount").alias("amount"),
        F.col("t.location_name").alias("location_name"),
        F.coalesce(cash_month(F.col("i.month")) != as_date(month), F.lit(True)).alias("other_month"),
    )
    return totals_within(rows, ["account_id"], [F.count_if(F.col("other_month")).alias("n_other_months")])


def overdue_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return overdue_bills(joined_ledger(spark, root), defaults.CASH_MONTH)


def card_invoices(pending: DataFrame) -> DataFrame:
    """Group pending card rows into invoices per bank and variant (refunds netted)."""
    rows = pending.filter(F.col("card_bank").isNotNull() & (F.col("card_bank") != ""))
    signed = F.when(_is("transaction_type", "RECEITA"), -F.col("amount")).otherwise(
        F.when(_is("transaction_type", "DESPESA"), F.col("amount")).otherwise(_zero())
    )
    return rows.groupBy("account_id", "card_bank", F.coalesce(F.col("card_variant"), F.lit("")).alias("card_variant")).agg(
        F.coalesce(F.sum(signed), _zero()).cast(SUM).alias("net_amount"),
        F.bool_or("is_overdue").alias("any_overdue"),
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_list("inst_id")).alias("inst_ids"),
    )


def pending_rows(joined: DataFrame, month, as_of) -> DataFrame:
    """pending_bills without the due rank, for reports that only group the rows."""
    return joined.filter(
        (F.col("i.payment_status") == "PENDING") & (cash_month_is(F.col("i.month"), month))
    ).select(
        F.col("i.account_id").alias("account_id"),
        F.col("i.id").alias("inst_id"),
        F.col("i.amount").alias("amount"),
        F.col("t.transaction_type").alias("transaction_type"),
        F.col("t.card_bank").alias("card_bank"),
        F.col("t.card_variant").alias("card_variant"),
        (F.col("i.due_date") < as_date(as_of)).alias("is_overdue"),
    )


def card_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return card_invoices(pending_rows(joined_ledger(spark, root), defaults.CASH_MONTH, defaults.AS_OF))


def payables_summary(joined: DataFrame, month) -> DataFrame:
    """Expected and still-pending totals per account and type for a cash month."""
    rows = joined.filter((F.col("i.payment_status") != "CANCELED") & (cash_month_is(F.col("i.month"), month)))
    return rows.groupBy(F.col("i.account_id").alias("account_id"), F.col("t.transaction_type").alias("transaction_type")).agg(
        F.sum("i.amount").cast(SUM).alias("expected_total"),
        _sum_if(F.col("i.payment_status") == "PENDING", F.col("i.amount")).alias("pending_total"),
    )


def payables_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return payables_summary(joined_ledger(spark, root), defaults.CASH_MONTH)


def last_pending_month(installments: DataFrame, by: str = "account") -> DataFrame:
    """Latest cash month still holding a pending installment, per account or transaction."""
    rows = installments.filter(F.col("payment_status") == "PENDING").withColumn("cm", cash_month(F.col("month")))
    rows = rows.filter(F.col("cm").isNotNull())
    if by == "account":
        keys = [F.col("account_id"), F.lit(None).cast("bigint").alias("transaction_id")]
    elif by == "transaction":
        keys = [F.col("account_id"), F.col("transaction_id")]
    else:
        raise ValueError("by must be 'account' or 'transaction'")
    return rows.groupBy(*keys).agg(F.max("cm").alias("last_month"), F.count("*").alias("n_pending"))


def last_pending_month_job(spark: SparkSession, root: str) -> DataFrame:
    return last_pending_month(read_table(spark, root, "installments"), "transaction")


# ---------------------------------------------------------------------------
# Statement
# ---------------------------------------------------------------------------

def cash_flow_statement(joined: DataFrame, month) -> DataFrame:
    """A cash month's live installments with their position in the plan ('8/10').

    Positions count every installment of the transaction, cancelled ones too, so
    they are numbered before the month and status filters. The window is per
    transaction, whose size is bounded by its plan.
    """
    per_tx = Window.partitionBy("i.account_id", "i.transaction_id")
    numbered = joined.select(
        "*",
        F.row_number().over(per_tx.orderBy(F.col("i.id"))).alias("position"),
        F.count("*").over(per_tx).cast("int").alias("plan_size"),
    )
    rows = numbered.filter((F.col("i.payment_status") != "CANCELED") & (cash_month_is(F.col("i.month"), month)))
    return rows.select(
        F.col("i.account_id").alias("account_id"),
        F.col("i.id").alias("inst_id"),
        F.col("i.transaction_id").alias("transaction_id"),
        F.col("position").cast("int").alias("position"),
        F.col("plan_size"),
        F.concat_ws("/", F.col("position").cast("string"), F.col("plan_size").cast("string")).alias("label"),
        F.col("i.due_date").alias("due_date"),
        F.col("i.payment_date").alias("payment_date"),
        F.col("i.amount").alias("amount"),
        F.coalesce(F.col("i.paid_amount"), _zero()).alias("paid_amount"),
        F.col("i.payment_status").alias("payment_status"),
        F.col("t.transaction_type").alias("transaction_type"),
        F.col("t.location_name").alias("location_name"),
        F.col("t.payment_method").alias("payment_method"),
        F.col("t.card_bank").alias("card_bank"),
        F.col("t.card_variant").alias("card_variant"),
    )


def cash_flow_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return cash_flow_statement(joined_ledger(spark, root), defaults.CASH_MONTH)


def statement_balances(joined: DataFrame, month) -> DataFrame:
    """Realised and forecast balances of the statement, plus the wallet balance."""
    rows = joined.filter((F.col("i.payment_status") != "CANCELED") & (cash_month_is(F.col("i.month"), month)))
    rows = rows.select(
        F.col("i.account_id").alias("account_id"),
        F.col("i.amount").alias("amount"),
        F.coalesce(F.col("i.paid_amount"), _zero()).alias("paid"),
        F.col("i.payment_status").alias("status"),
        F.col("t.transaction_type").alias("type"),
        benefit_statement_rule(F.col("t.payment_method"), F.col("t.card_bank"), F.col("t.card_variant")).alias("wallet"),
    )
    main = ~F.col("wallet")
    inc, exp = _is("type", "RECEITA"), _is("type", "DESPESA")
    paid, pend = _is("status", "PAID"), _is("status", "PENDING")
    out = rows.groupBy("account_id").agg(
        _sum_if(main & inc & paid, F.col("paid")).alias("income_paid"),
        _sum_if(main & inc & pend, F.col("amount")).alias("income_pending"),
        _sum_if(main & exp & paid, F.col("paid")).alias("expense_paid"),
        _sum_if(main & exp & pend, F.col("amount")).alias("expense_pending"),
        _sum_if(F.col("wallet") & inc & paid, F.col("paid")).alias("wallet_in"),
        _sum_if(F.col("wallet") & exp & paid, F.col("paid")).alias("wallet_out"),
    )
    return out.select(
        "account_id", "income_paid", "income_pending", "expense_paid", "expense_pending",
        (F.col("income_paid") - F.col("expense_paid")).cast(SUM).alias("balance"),
        (F.col("income_paid") + F.col("income_pending") - F.col("expense_paid") - F.col("expense_pending")).cast(SUM).alias("projected"),
        (F.col("wallet_in") - F.col("wallet_out")).cast(SUM).alias("wallet_balance"),
    )


def statement_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return statement_balances(joined_ledger(spark, root), defaults.CASH_MONTH)


def recent_entries(statement: DataFrame, k: int = 30) -> DataFrame:
    """The last ``k`` statement entries per account by effective date, oldest first."""
    rows = statement.withColumn(
        "effective_date",
        F.when((F.col("payment_status") == "PAID") & F.col("payment_date").isNotNull(), F.col("payment_date")).otherwise(
            F.col("due_date")
        ),
    )
    counts = rows.groupBy("account_id").agg(F.count("*").alias("_n"))
    kept = top_k_within(
        rows, ["account_id"], [F.col("effective_date").desc(), F.col("due_date").desc(), F.col("inst_id").desc()], k, "_r"
    )
    kept = kept.join(counts, "account_id")
    asc = Window.partitionBy("account_id").orderBy(F.col("_r").desc())
    return kept.select(
        "account_id", "inst_id", "effective_date", "label", "location_name", "transaction_type", "amount",
        "payment_status",
        F.row_number().over(asc).cast("int").alias("position"),
        (F.col("_n") - F.least(F.col("_n"), F.lit(k))).alias("n_omitted"),
    )


def recent_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_entries(cash_flow_statement(joined_ledger(spark, root), defaults.CASH_MONTH))


# ---------------------------------------------------------------------------
# Dashboard headline and wallet
# ---------------------------------------------------------------------------

def _with_once_flag(cash: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Flag each transaction's lowest-id live installment anywhere in the ledger.

    When ``cash`` holds only a part of the months, ``firsts`` gives the lowest ids.
    Otherwise a window finds them: it needs no shuffle of its own, since the cash
    view comes out of a join on exactly its keys. Callers filter by period after it.
    """
    if firsts is not None:
        rows = cash.join(firsts, ["account_id", "transaction_id"])
        return rows.withColumn("_once", F.col("inst_id") == F.col("_first")).drop("_first")
    per_tx = Window.partitionBy("account_id", "transaction_id")
    return cash.withColumn("_once", F.col("inst_id") == F.min("inst_id").over(per_tx))


def month_kpis(cash: DataFrame, month, firsts: DataFrame | None = None) -> DataFrame:
    """Liquid realised, pending and total income and expense of a cash month."""
    rows = _with_once_flag(liquid(cash), firsts).filter(F.col("month") == as_date(month))
    inc, exp = _is("transaction_type", "RECEITA"), _is("transaction_type", "DESPESA")
    paid, pend = _is("payment_status", "PAID"), _is("payment_status", "PENDING")
    out = rows.groupBy("account_id").agg(
        _sum_if(inc & paid, F.col("paid_amount")).alias("income_paid"),
        _sum_if(inc & pend, F.col("amount")).alias("income_pending"),
        _sum_if(exp & paid, F.col("paid_amount")).alias("expense_paid"),
        _sum_if(exp & pend, F.col("amount")).alias("expense_pending"),
        _sum_if(exp, F.col("discount_applied")).alias("discount_as_reported"),
        _sum_if(exp & F.col("_once"), F.col("discount_applied")).alias("discount_once"),
    )
    income_total = (F.col("income_paid") + F.col("income_pending")).cast(SUM)
    expense_total = (F.col("expense_paid") + F.col("expense_pending")).cast(SUM)
    out = out.withColumn("income_total", income_total).withColumn("expense_total", expense_total)
    rate = F.when(
        F.col("income_total") > 0,
        _percent(F.col("income_total") - F.col("expense_total"), F.col("income_total")),
    ).otherwise(F.lit(0.0))
    return out.select(
        "account_id", "income_paid", "income_pending", "income_total", "expense_paid", "expense_pending",
        "expense_total",
        (F.col("income_paid") - F.col("expense_paid")).cast(SUM).alias("balance"),
        (F.col("income_total") - F.col("expense_total")).cast(SUM).alias("projected"),
        rate.alias("savings_rate"),
        "discount_as_reported", "discount_once",
    )


def month_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return month_kpis(_cash(spark, root, month=defaults.CASH_MONTH), defaults.CASH_MONTH, _first_installments(spark, root))


def benefit_wallet(cash: DataFrame, month) -> DataFrame:
    """Wallet credit, spend and balance of a cash month from amounts actually paid."""
    rows = cash.filter(F.col("is_benefit") & (F.col("month") == as_date(month)))
    out = rows.groupBy("account_id").agg(
        _sum_if(_is("transaction_type", "RECEITA"), F.col("paid_amount")).alias("credit"),
        _sum_if(_is("transaction_type", "DESPESA"), F.col("paid_amount")).alias("spend"),
    )
    return out.withColumn("balance", (F.col("credit") - F.col("spend")).cast(SUM))


def benefit_wallet_job(spark: SparkSession, root: str) -> DataFrame:
    return benefit_wallet(_cash(spark, root, month=defaults.CASH_MONTH), defaults.CASH_MONTH)


def spend_breakdown(cash: DataFrame, month, by: str = "macro_category") -> DataFrame:
    """Liquid expense of a cash month by macro category or payment method, with shares."""
    if by not in ("macro_category", "payment_method"):
        raise ValueError("by must be 'macro_category' or 'payment_method'")
    rows = liquid(cash).filter(_is("transaction_type", "DESPESA") & (F.col("month") == as_date(month)))
    rows = rows.filter(F.col(by).isNotNull())
    groups = rows.groupBy("account_id", F.col(by).alias("value")).agg(F.sum("real_amount").cast(SUM).alias("amount"))
    per_account = Window.partitionBy("account_id")
    return groups.select(
        "account_id", "value", "amount",
        _percent(F.col("amount"), F.sum("amount").over(per_account)).alias("share"),
        F.row_number().over(per_account.orderBy(F.col("amount").desc(), F.col("value"))).cast("int").alias("rank"),
    )


def spend_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_breakdown(_cash(spark, root, month=defaults.CASH_MONTH), defaults.CASH_MONTH, "macro_category")


# ---------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------

def monthly_trend(cash: DataFrame, year: int) -> DataFrame:
    """Liquid income, expense, net and savings rate per cash month of a year."""
    rows = liquid(cash).filter(F.year("month") == F.lit(year))
    out = rows.groupBy("account_id", "month").agg(
        _sum_if(_is("transaction_type", "RECEITA"), F.col("real_amount")).alias("income"),
        _sum_if(_is("transaction_type", "DESPESA"), F.col("real_amount")).alias("expense"),
    )
    out = out.withColumn("net", (F.col("income") - F.col("expense")).cast(SUM))
    rate = F.when(F.col("income") != 0, F.round(_percent(F.col("net"), F.col("income")), 1))
    return out.select("account_id", "month", "income", "expense", "net", rate.alias("savings_rate"))


def monthly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(_cash(spark, root, year=defaults.YEAR), defaults.YEAR)


def category_trend(cash: DataFrame, year: int, categories: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Liquid expense per cash month and macro category for chosen (or first five) categories."""
    rows = liquid(cash).filter(
        _is("transaction_type", "DESPESA") & (F.year("month") == F.lit(year)) & F.col("macro_category").isNotNull()
    )
    sums = rows.groupBy("account_id", "month", "macro_category").agg(F.sum("real_amount").cast(SUM).alias("amount"))
    if categories:
        return sums.filter(F.col("macro_category").isin(list(categories)))
    distinct = sums.select("account_id", "macro_category").distinct()
    chosen = top_k_within(distinct, ["account_id"], [F.col("macro_category")], 5, "_r").drop("_r")
    return sums.join(chosen, ["account_id", "macro_category"]).select("account_id", "month", "macro_category", "amount")


def category_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return category_trend(_cash(spark, root, year=defaults.YEAR), defaults.YEAR)


def credit_card_trend(cash: DataFrame, year: int) -> DataFrame:
    """Monthly card spending per card: gross as the card tab shows it, and net of refunds."""
    rows = _card_rows(cash).filter(F.year("month") == F.lit(year))
    signed = F.when(_is("transaction_type", "RECEITA"), -F.col("real_amount")).otherwise(
        F.when(_is("transaction_type", "DESPESA"), F.col("real_amount")).otherwise(_zero())
    )
    return rows.groupBy("account_id", "month", "card").agg(
        F.sum("real_amount").cast(SUM).alias("gross"),
        F.sum(signed).cast(SUM).alias("net"),
    )


def _card_rows(cash: DataFrame) -> DataFrame:
    """Cash rows paid by credit card, wallet included, with their card label."""
    rows = cash.filter((F.col("card_bank") != "") & F.lower(F.col("payment_method")).rlike("cr.dito"))
    return rows.withColumn("card", card_label(F.col("card_bank"), F.col("card_variant")))


def credit_card_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return credit_card_trend(_cash(spark, root, year=defaults.YEAR), defaults.YEAR)


def card_statement(cash: DataFrame, month, card: str | None = None) -> DataFrame:
    """Rows of a card in a cash month with the card-month totals (every card when ``card`` is None)."""
    rows = _card_rows(cash).filter(F.col("month") == as_date(month))
    if card is not None:
        rows = rows.filter(F.col("card") == F.lit(card))
    signed = F.when(_is("transaction_type", "RECEITA"), -F.col("real_amount")).otherwise(
        F.when(_is("transaction_type", "DESPESA"), F.col("real_amount")).otherwise(_zero())
    )
    out = totals_within(
        rows,
        ["account_id", "card"],
        [
            F.sum("real_amount").cast(SUM).alias("card_total"),
            F.sum(signed).cast(SUM).alias("card_net"),
            _sum_if(_is("payment_status", "PAID"), F.col("real_amount")).alias("paid_total"),
            _sum_if(_is("payment_status", "PENDING"), F.col("real_amount")).alias("pending_total"),
        ],
    )
    return out.select(
        "account_id", "inst_id", "due_date", "payment_date", "location_name", "transaction_type", "payment_status",
        "real_amount", "card_total", "card_net", "paid_total", "pending_total",
    )


def card_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return card_statement(_cash(spark, root, month=defaults.CASH_MONTH), defaults.CASH_MONTH, defaults.CARD)


def card_share(cash: DataFrame, period) -> DataFrame:
    """Liquid expense per card over a month (a date) or a year (an int), with shares."""
    rows = liquid(cash).filter(_is("transaction_type", "DESPESA"))
    if isinstance(period, int):
        rows = rows.filter(F.year("month") == F.lit(period))
    else:
        rows = rows.filter(F.col("month") == as_date(period))
    label = card_label(F.col("card_bank"), F.col("card_variant"))
    rows = rows.withColumn("card", F.when(label == "", F.lit("Sem cartão / À vista")).otherwise(label))
    groups = rows.groupBy("account_id", "card").agg(F.sum("real_amount").cast(SUM).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("account_id"))
    share = F.when(total != 0, F.round(_percent(F.col("amount"), total), 1))
    return groups.select("account_id", "card", "amount", share.alias("share"))


def card_share_job(spark: SparkSession, root: str) -> DataFrame:
    return card_share(_cash(spark, root, year=defaults.YEAR), defaults.YEAR)


def cumulative_discounts(cash: DataFrame, year: int, firsts: DataFrame | None = None) -> DataFrame:
    """Monthly liquid discounts and their running totals, as reported and once per transaction."""
    rows = _with_once_flag(liquid(cash), firsts).filter(F.year("month") == F.lit(year))
    monthly = rows.groupBy("account_id", "month").agg(
        F.sum("discount_applied").cast(SUM).alias("discount_as_reported"),
        _sum_if(F.col("_once"), F.col("discount_applied")).alias("discount_once"),
    )
    run = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "account_id", "month", "discount_as_reported",
        F.sum("discount_as_reported").over(run).cast(SUM).alias("running_as_reported"),
        "discount_once",
        F.sum("discount_once").over(run).cast(SUM).alias("running_once"),
    )


def cumulative_discounts_job(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_discounts(_cash(spark, root, year=defaults.YEAR), defaults.YEAR, _first_installments(spark, root))


def debt_curve(cash: DataFrame) -> DataFrame:
    """Pending liquid expense per cash month and its running total across years."""
    rows = liquid(cash).filter(
        _is("transaction_type", "DESPESA") & _is("payment_status", "PENDING") & F.col("month").isNotNull()
    )
    monthly = rows.groupBy("account_id", "month").agg(F.sum("amount").cast(SUM).alias("pending"))
    run = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running", F.sum("pending").over(run).cast(SUM))


def debt_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return debt_curve(_cash(spark, root))


def cash_projection(cash: DataFrame, month) -> DataFrame:
    """Balance month by month from ``month`` on: carry-over plus the running liquid net.

    The running sum runs over every month first and the month filter comes after
    it, so the carry-over of earlier months is part of each balance. Windows run
    over per-(account, month) aggregates, a few hundred rows per account.
    """
    start = as_date(month)
    rows = liquid(cash).filter(F.col("month").isNotNull())
    monthly = rows.groupBy("account_id", "month").agg(
        _sum_if(_is("transaction_type", "RECEITA"), F.col("real_amount")).alias("income"),
        _sum_if(_is("transaction_type", "DESPESA"), F.col("real_amount")).alias("expense"),
    ).withColumn("net", (F.col("income") - F.col("expense")).cast(SUM))
    acct = Window.partitionBy("account_id")
    run = acct.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = F.coalesce(F.sum(F.when(F.col("month") < start, F.col("net"))).over(acct), _zero()).cast(SUM)
    out = monthly.select(
        "account_id", "month", "income", "expense", "net",
        carry.alias("carry_over"),
        F.sum("net").over(run).cast(SUM).alias("balance"),
    )
    return out.filter(F.col("month") >= start)


def cash_projection_job(spark: SparkSession, root: str) -> DataFrame:
    return cash_projection(_cash(spark, root), defaults.CASH_MONTH)


def income_commitment(cash: DataFrame, month, as_of=defaults.AS_OF, horizon: int = 3) -> DataFrame:
    """Pending liquid expenses due within a horizon as a percent of the month's income × horizon."""
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must be between 1 and 12 months")
    limit = F.add_months(as_date(as_of), horizon)
    rows = liquid(cash)
    out = rows.groupBy("account_id").agg(
        _sum_if(
            _is("transaction_type", "DESPESA") & _is("payment_status", "PENDING") & F.col("due_date").isNotNull()
            & (F.col("due_date") <= limit),
            F.col("amount"),
        ).alias("committed"),
        _sum_if(_is("transaction_type", "RECEITA") & (F.col("month") == as_date(month)), F.col("real_amount")).alias(
            "income"
        ),
    ).filter(F.col("income") > 0)
    index = _percent(F.col("committed"), F.col("income") * horizon)
    out = out.withColumn("commitment_index", index)
    band = F.when(F.col("commitment_index") < 40, "LOW").when(F.col("commitment_index") < 70, "MEDIUM").otherwise("HIGH")
    return out.select("account_id", "committed", "income", "commitment_index", band.alias("band"))


def income_commitment_job(spark: SparkSession, root: str) -> DataFrame:
    return income_commitment(_cash(spark, root), defaults.CASH_MONTH)


def reconciliation_matrix(
    cash: DataFrame,
    year: int,
    merchants: list[str] | tuple[str, ...] = (),
    cards: list[str] | tuple[str, ...] = (),
    categories: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Liquid amounts by type, category, merchant, card and transaction against due month.

    Twelve conditional sums in one aggregate give a fixed schema (every month
    column present, zero-filled) without a pivot's extra distinct-value pass.
    """
    label = card_label(F.col("card_bank"), F.col("card_variant"))
    rows = liquid(cash).filter(in_year(F.col("due_date"), year)).withColumn(
        "card", F.when(F.col("card_bank") == "", F.lit("À Vista / Pix")).otherwise(label)
    )
    if merchants:
        rows = rows.filter(F.col("location_name").isin(list(merchants)))
    if cards:
        rows = rows.filter(F.col("card").isin(list(cards)))
    if categories:
        rows = rows.filter(F.col("macro_category").isin(list(categories)))
    months = [_sum_if(F.month("due_date") == m, F.col("real_amount")).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("account_id", "transaction_type", "macro_category", "location_name", "card", "transaction_id").agg(
        *months, F.sum("real_amount").cast(SUM).alias("total")
    )


def reconciliation_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation_matrix(_cash(spark, root), defaults.YEAR)


def active_plans(cash: DataFrame) -> DataFrame:
    """Open installment plans: remaining count and sum, next and last due, dated detail."""
    rows = liquid(cash).filter(
        _is("transaction_type", "DESPESA") & _is("payment_status", "PENDING") & (F.col("installment_count") > 1)
    )
    plans = rows.groupBy("account_id", "transaction_id").agg(
        F.first("location_name").alias("location_name"),
        F.first("macro_category").alias("macro_category"),
        F.count("*").alias("remaining_count"),
        F.sum("amount").cast(SUM).alias("remaining_total"),
        F.min("due_date").alias("next_due"),
        F.max("due_date").alias("last_due"),
        F.array_sort(F.collect_list(F.struct("due_date", "inst_id", "amount"))).alias("_sched"),
    )
    plans = plans.withColumn("due_dates", F.col("_sched.due_date")).withColumn("amounts", F.col("_sched.amount")).drop("_sched")
    doublings = -F.ceil(F.log2(F.greatest(F.col("remaining_total").cast("double"), F.lit(1.0))))
    return position_within(plans, ["account_id"], doublings, [F.col("remaining_total").desc(), F.col("transaction_id")], "rank")


def active_plans_job(spark: SparkSession, root: str) -> DataFrame:
    return active_plans(_cash(spark, root))


def top_merchants(cash: DataFrame, month, k: int = 10) -> DataFrame:
    """Each account's top ``k`` merchants by liquid expense in a cash month."""
    rows = liquid(cash).filter(
        _is("transaction_type", "DESPESA") & (F.col("month") == as_date(month)) & F.col("location_name").isNotNull()
    )
    groups = rows.groupBy("account_id", "location_name").agg(F.sum("real_amount").cast(SUM).alias("spend"))
    return top_k_within(groups, ["account_id"], [F.col("spend").desc(), F.col("location_name")], k).select(
        "account_id", "location_name", "spend", F.col("rank").cast("int")
    )


def top_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    return top_merchants(_cash(spark, root, month=defaults.CASH_MONTH), defaults.CASH_MONTH)


def dimension_values(credit_cards: DataFrame, cash: DataFrame) -> DataFrame:
    """Sorted distinct values each account can pick: cards, years, months, merchants, categories."""
    cards = credit_cards.select(
        "account_id", F.lit("card").alias("dimension"), card_label(F.col("bank"), F.col("variant")).alias("value")
    )
    pairs = F.array(
        F.struct(F.lit("year").alias("dimension"), F.date_format("month", "yyyy").alias("value")),
        F.struct(F.lit("month").alias("dimension"), F.date_format("month", "yyyy-MM").alias("value")),
        F.struct(F.lit("merchant").alias("dimension"), F.col("location_name").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("macro_category").alias("value")),
    )
    # One pass over the cash view: each row yields its four (dimension, value) pairs.
    from_cash = cash.select("account_id", F.explode(pairs).alias("p")).select("account_id", "p.dimension", "p.value")
    values = cards.unionByName(from_cash)
    values = values.filter(F.col("value").isNotNull()).distinct()
    return position_within(values, ["account_id", "dimension"], F.substring("value", 1, 2), [F.col("value")], "ord")


def dimension_values_job(spark: SparkSession, root: str) -> DataFrame:
    return dimension_values(read_table(spark, root, "credit_cards"), _cash(spark, root))


# ---------------------------------------------------------------------------
# Views as jobs
# ---------------------------------------------------------------------------

def cash_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return _cash(spark, root)


def filter_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    sliced = filter_ledger(_cash(spark, root), year=defaults.YEAR, hide_locations=["Supermercado Central"],
                           exclude_benefit=True)
    return sliced.select("account_id", "inst_id")


def normalize_names_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_names(read_table(spark, root, "transactions"), read_table(spark, root, "credit_cards"))


def flag_benefit_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_benefit(read_table(spark, root, "transactions"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the reports above, at the default parameters.
# ---------------------------------------------------------------------------

_M = _d(defaults.CASH_MONTH)
_A = _d(defaults.AS_OF)
_Y = defaults.YEAR
_CASH = f"WITH cash AS ({CASH_VIEW_SQL}), liquid AS (SELECT * FROM cash WHERE NOT is_benefit)"
_MONTH_OF = ("CASE WHEN regexp_full_match(i.month, '(0[1-9]|1[0-2])/[0-9]{4}') THEN make_date(CAST(substr(i.month, 4, 4) AS INT), "
             "CAST(substr(i.month, 1, 2) AS INT), 1) END")
_JOIN = "installments i JOIN transactions t ON i.account_id = t.account_id AND i.transaction_id = t.id"

PENDING_BILLS_SQL = f"""
SELECT i.account_id, i.id AS inst_id, i.transaction_id, i.due_date, i.amount, t.transaction_type, t.location_name,
  t.payment_method, t.card_bank, t.card_variant, i.due_date < DATE '{_A}' AS is_overdue,
  CAST(row_number() OVER (PARTITION BY i.account_id ORDER BY i.due_date, i.id) AS INT) AS due_rank
FROM {_JOIN} WHERE i.payment_status = 'PENDING' AND {_MONTH_OF} = DATE '{_M}'
"""

OVERDUE_BILLS_SQL = f"""
WITH r AS (
  SELECT i.account_id, i.id AS inst_id, i.transaction_id, i.due_date, i.amount, t.location_name,
    coalesce({_MONTH_OF} <> DATE '{_M}', TRUE) AS other_month
  FROM {_JOIN} WHERE i.payment_status = 'PENDING' AND i.due_date < DATE '{_A}')
SELECT *, count(*) FILTER (WHERE other_month) OVER (PARTITION BY account_id) AS n_other_months FROM r
"""

CARD_INVOICES_SQL = f"""
SELECT i.account_id, t.card_bank, coalesce(t.card_variant, '') AS card_variant,
  CAST(sum(CASE WHEN t.transaction_type = 'DESPESA' THEN i.amount WHEN t.transaction_type = 'RECEITA' THEN -i.amount ELSE 0 END) AS DECIMAL(28,2)) AS net_amount,
  bool_or(i.due_date < DATE '{_A}') AS any_overdue, count(*) AS n_rows, list_sort(list(i.id)) AS inst_ids
FROM {_JOIN} WHERE i.payment_status = 'PENDING' AND {_MONTH_OF} = DATE '{_M}' AND coalesce(t.card_bank, '') <> ''
GROUP BY 1, 2, 3
"""

PAYABLES_SUMMARY_SQL = f"""
SELECT i.account_id, t.transaction_type, CAST(sum(i.amount) AS DECIMAL(28,2)) AS expected_total,
  CAST(coalesce(sum(i.amount) FILTER (WHERE i.payment_status = 'PENDING'), 0) AS DECIMAL(28,2)) AS pending_total
FROM {_JOIN} WHERE i.payment_status <> 'CANCELED' AND {_MONTH_OF} = DATE '{_M}' GROUP BY 1, 2
"""

LAST_PENDING_MONTH_SQL = f"""
SELECT i.account_id, i.transaction_id, max({_MONTH_OF}) AS last_month, count(*) AS n_pending
FROM installments i WHERE i.payment_status = 'PENDING' AND {_MONTH_OF} IS NOT NULL GROUP BY 1, 2
"""

CASH_FLOW_STATEMENT_SQL = f"""
WITH n AS (
  SELECT i.*, t.transaction_type, t.location_name, t.payment_method, t.card_bank, t.card_variant,
    CAST(row_number() OVER (PARTITION BY i.account_id, i.transaction_id ORDER BY i.id) AS INT) AS position,
    CAST(count(*) OVER (PARTITION BY i.account_id, i.transaction_id) AS INT) AS plan_size
  FROM {_JOIN})
SELECT account_id, id AS inst_id, transaction_id, position, plan_size, position || '/' || plan_size AS label,
  due_date, payment_date, amount, coalesce(paid_amount, 0)::DECIMAL(18,2) AS paid_amount, payment_status,
  transaction_type, location_name, payment_method, card_bank, card_variant
FROM n i WHERE payment_status <> 'CANCELED' AND {_MONTH_OF} = DATE '{_M}'
"""

_WALLET = ("(" + " OR ".join(
    f"contains(lower(coalesce(t.payment_method, '') || ' ' || coalesce(t.card_bank, '') || ' ' || coalesce(t.card_variant, '')), '{w}')"
    for w in ("benefício", "beneficio", "pré-pago", "pre-pago", "vr", "va", "caju")) + ")")

STATEMENT_BALANCES_SQL = f"""
WITH r AS (
  SELECT i.account_id, i.amount, coalesce(i.paid_amount, 0) AS paid, i.payment_status AS s, t.transaction_type AS ty,
    {_WALLET} AS wallet
  FROM {_JOIN} WHERE i.payment_status <> 'CANCELED' AND {_MONTH_OF} = DATE '{_M}'),
a AS (
  SELECT account_id,
    CAST(coalesce(sum(paid) FILTER (WHERE NOT wallet AND ty = 'RECEITA' AND s = 'PAID'), 0) AS DECIMAL(28,2)) AS income_paid,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT wallet AND ty = 'RECEITA' AND s = 'PENDING'), 0) AS DECIMAL(28,2)) AS income_pending,
    CAST(coalesce(sum(paid) FILTER (WHERE NOT wallet AND ty = 'DESPESA' AND s = 'PAID'), 0) AS DECIMAL(28,2)) AS expense_paid,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT wallet AND ty = 'DESPESA' AND s = 'PENDING'), 0) AS DECIMAL(28,2)) AS expense_pending,
    coalesce(sum(paid) FILTER (WHERE wallet AND ty = 'RECEITA' AND s = 'PAID'), 0)
      - coalesce(sum(paid) FILTER (WHERE wallet AND ty = 'DESPESA' AND s = 'PAID'), 0) AS wallet_balance
  FROM r GROUP BY 1)
SELECT account_id, income_paid, income_pending, expense_paid, expense_pending,
  CAST(income_paid - expense_paid AS DECIMAL(28,2)) AS balance,
  CAST(income_paid + income_pending - expense_paid - expense_pending AS DECIMAL(28,2)) AS projected,
  CAST(wallet_balance AS DECIMAL(28,2)) AS wallet_balance
FROM a
"""

RECENT_ENTRIES_SQL = f"""
WITH s AS ({CASH_FLOW_STATEMENT_SQL}),
e AS (SELECT *, CASE WHEN payment_status = 'PAID' AND payment_date IS NOT NULL THEN payment_date ELSE due_date END AS effective_date FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY effective_date DESC, due_date DESC, inst_id DESC) AS rn,
        count(*) OVER (PARTITION BY account_id) AS n FROM e)
SELECT account_id, inst_id, effective_date, label, location_name, transaction_type, amount, payment_status,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY rn DESC) AS INT) AS position, n - least(n, 30) AS n_omitted
FROM r WHERE rn <= 30
"""

_FIRST = "first AS (SELECT account_id, transaction_id, min(inst_id) AS fi FROM cash GROUP BY 1, 2)"

MONTH_KPIS_SQL = f"""
{_CASH}, {_FIRST},
r AS (SELECT l.*, l.inst_id = f.fi AS once FROM liquid l JOIN first f USING (account_id, transaction_id) WHERE l.month = DATE '{_M}'),
a AS (
  SELECT account_id,
    CAST(coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'RECEITA' AND payment_status = 'PAID'), 0) AS DECIMAL(28,2)) AS income_paid,
    CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'RECEITA' AND payment_status = 'PENDING'), 0) AS DECIMAL(28,2)) AS income_pending,
    CAST(coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'DESPESA' AND payment_status = 'PAID'), 0) AS DECIMAL(28,2)) AS expense_paid,
    CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'DESPESA' AND payment_status = 'PENDING'), 0) AS DECIMAL(28,2)) AS expense_pending,
    CAST(coalesce(sum(discount_applied) FILTER (WHERE transaction_type = 'DESPESA'), 0) AS DECIMAL(28,2)) AS discount_as_reported,
    CAST(coalesce(sum(discount_applied) FILTER (WHERE transaction_type = 'DESPESA' AND once), 0) AS DECIMAL(28,2)) AS discount_once
  FROM r GROUP BY 1)
SELECT account_id, income_paid, income_pending, CAST(income_paid + income_pending AS DECIMAL(28,2)) AS income_total,
  expense_paid, expense_pending, CAST(expense_paid + expense_pending AS DECIMAL(28,2)) AS expense_total,
  CAST(income_paid - expense_paid AS DECIMAL(28,2)) AS balance,
  CAST(income_paid + income_pending - expense_paid - expense_pending AS DECIMAL(28,2)) AS projected,
  CASE WHEN income_paid + income_pending > 0
       THEN CAST(income_paid + income_pending - expense_paid - expense_pending AS DOUBLE) * 100 / CAST(income_paid + income_pending AS DOUBLE)
       ELSE 0.0 END AS savings_rate,
  discount_as_reported, discount_once
FROM a
"""

BENEFIT_WALLET_SQL = f"""
{_CASH}
SELECT account_id,
  CAST(coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'RECEITA'), 0) AS DECIMAL(28,2)) AS credit,
  CAST(coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'DESPESA'), 0) AS DECIMAL(28,2)) AS spend,
  CAST(coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'RECEITA'), 0)
       - coalesce(sum(paid_amount) FILTER (WHERE transaction_type = 'DESPESA'), 0) AS DECIMAL(28,2)) AS balance
FROM cash WHERE is_benefit AND month = DATE '{_M}' GROUP BY 1
"""

SPEND_BREAKDOWN_SQL = f"""
{_CASH},
g AS (SELECT account_id, macro_category AS value, CAST(sum(real_amount) AS DECIMAL(28,2)) AS amount FROM liquid
      WHERE transaction_type = 'DESPESA' AND month = DATE '{_M}' AND macro_category IS NOT NULL GROUP BY 1, 2)
SELECT account_id, value, amount, CAST(amount AS DOUBLE) * 100 / CAST(sum(amount) OVER (PARTITION BY account_id) AS DOUBLE) AS share,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, value) AS INT) AS rank
FROM g
"""

MONTHLY_TREND_SQL = f"""
{_CASH},
g AS (SELECT account_id, month,
        CAST(coalesce(sum(real_amount) FILTER (WHERE transaction_type = 'RECEITA'), 0) AS DECIMAL(28,2)) AS income,
        CAST(coalesce(sum(real_amount) FILTER (WHERE transaction_type = 'DESPESA'), 0) AS DECIMAL(28,2)) AS expense
      FROM liquid WHERE year(month) = {_Y} GROUP BY 1, 2)
SELECT account_id, month, income, expense, CAST(income - expense AS DECIMAL(28,2)) AS net,
  CASE WHEN income <> 0 THEN round(CAST(income - expense AS DOUBLE) * 100 / CAST(income AS DOUBLE), 1) END AS savings_rate
FROM g
"""

CATEGORY_TREND_SQL = f"""
{_CASH},
r AS (SELECT * FROM liquid WHERE transaction_type = 'DESPESA' AND year(month) = {_Y} AND macro_category IS NOT NULL),
c AS (SELECT account_id, macro_category FROM (
        SELECT account_id, macro_category, row_number() OVER (PARTITION BY account_id ORDER BY macro_category) AS k
        FROM (SELECT DISTINCT account_id, macro_category FROM r)) WHERE k <= 5)
SELECT account_id, month, macro_category, CAST(sum(real_amount) AS DECIMAL(28,2)) AS amount
FROM r JOIN c USING (account_id, macro_category) GROUP BY 1, 2, 3
"""

_CARD_LABEL = "trim(trim(card_bank) || ' ' || trim(card_variant))"
_CARD_ROWS = f"card_rows AS (SELECT *, {_CARD_LABEL} AS card FROM cash WHERE card_bank <> '' AND regexp_matches(lower(payment_method), 'cr.dito'))"

CREDIT_CARD_TREND_SQL = f"""
{_CASH}, {_CARD_ROWS}
SELECT account_id, month, card, CAST(sum(real_amount) AS DECIMAL(28,2)) AS gross,
  CAST(sum(CASE WHEN transaction_type = 'RECEITA' THEN -real_amount WHEN transaction_type = 'DESPESA' THEN real_amount ELSE 0 END) AS DECIMAL(28,2)) AS net
FROM card_rows WHERE year(month) = {_Y} GROUP BY 1, 2, 3
"""

CARD_STATEMENT_SQL = f"""
{_CASH}, {_CARD_ROWS}, r AS (SELECT * FROM card_rows WHERE month = DATE '{_M}' AND card = '{defaults.CARD}')
SELECT account_id, inst_id, due_date, payment_date, location_name, transaction_type, payment_status, real_amount,
  CAST(sum(real_amount) OVER w AS DECIMAL(28,2)) AS card_total,
  CAST(sum(CASE WHEN transaction_type = 'RECEITA' THEN -real_amount WHEN transaction_type = 'DESPESA' THEN real_amount ELSE 0 END) OVER w AS DECIMAL(28,2)) AS card_net,
  CAST(coalesce(sum(real_amount) FILTER (WHERE payment_status = 'PAID') OVER w, 0) AS DECIMAL(28,2)) AS paid_total,
  CAST(coalesce(sum(real_amount) FILTER (WHERE payment_status = 'PENDING') OVER w, 0) AS DECIMAL(28,2)) AS pending_total
FROM r WINDOW w AS (PARTITION BY account_id, card)
"""

CARD_SHARE_SQL = f"""
{_CASH},
g AS (SELECT account_id, CASE WHEN {_CARD_LABEL} = '' THEN 'Sem cartão / À vista' ELSE {_CARD_LABEL} END AS card,
        CAST(sum(real_amount) AS DECIMAL(28,2)) AS amount
      FROM liquid WHERE transaction_type = 'DESPESA' AND year(month) = {_Y} GROUP BY 1, 2)
SELECT account_id, card, amount,
  CASE WHEN sum(amount) OVER (PARTITION BY account_id) <> 0
       THEN round(CAST(amount AS DOUBLE) * 100 / CAST(sum(amount) OVER (PARTITION BY account_id) AS DOUBLE), 1) END AS share
FROM g
"""

CUMULATIVE_DISCOUNTS_SQL = f"""
{_CASH}, {_FIRST},
g AS (SELECT l.account_id, l.month, CAST(sum(l.discount_applied) AS DECIMAL(28,2)) AS discount_as_reported,
        CAST(coalesce(sum(l.discount_applied) FILTER (WHERE l.inst_id = f.fi), 0) AS DECIMAL(28,2)) AS discount_once
      FROM liquid l JOIN first f USING (account_id, transaction_id) WHERE year(l.month) = {_Y} GROUP BY 1, 2)
SELECT account_id, month, discount_as_reported,
  CAST(sum(discount_as_reported) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(28,2)) AS running_as_reported,
  discount_once, CAST(sum(discount_once) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(28,2)) AS running_once
FROM g
"""

DEBT_CURVE_SQL = f"""
{_CASH},
g AS (SELECT account_id, month, CAST(sum(amount) AS DECIMAL(28,2)) AS pending FROM liquid
      WHERE transaction_type = 'DESPESA' AND payment_status = 'PENDING' AND month IS NOT NULL GROUP BY 1, 2)
SELECT account_id, month, pending, CAST(sum(pending) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(28,2)) AS running FROM g
"""


def cash_projection_sql(view_sql: str, month: str) -> str:
    """Projection SQL over any cash view (stored or rebuilt schedules)."""
    return f"""
WITH cash AS ({view_sql}),
g AS (SELECT account_id, month,
        CAST(coalesce(sum(real_amount) FILTER (WHERE transaction_type = 'RECEITA'), 0) AS DECIMAL(28,2)) AS income,
        CAST(coalesce(sum(real_amount) FILTER (WHERE transaction_type = 'DESPESA'), 0) AS DECIMAL(28,2)) AS expense
      FROM cash WHERE NOT is_benefit AND month IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CAST(income - expense AS DECIMAL(28,2)) AS net FROM g),
b AS (SELECT *, CAST(coalesce(sum(net) FILTER (WHERE month < DATE '{month}') OVER (PARTITION BY account_id), 0) AS DECIMAL(28,2)) AS carry_over,
        CAST(sum(net) OVER (PARTITION BY account_id ORDER BY month) AS DECIMAL(28,2)) AS balance FROM n)
SELECT account_id, month, income, expense, net, carry_over, balance FROM b WHERE month >= DATE '{month}'
"""


CASH_PROJECTION_SQL = cash_projection_sql(CASH_VIEW_SQL, _M)

INCOME_COMMITMENT_SQL = f"""
{_CASH},
g AS (SELECT account_id,
        CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'DESPESA' AND payment_status = 'PENDING'
             AND due_date IS NOT NULL AND due_date <= CAST(DATE '{_A}' + INTERVAL 3 MONTH AS DATE)), 0) AS DECIMAL(28,2)) AS committed,
        CAST(coalesce(sum(real_amount) FILTER (WHERE transaction_type = 'RECEITA' AND month = DATE '{_M}'), 0) AS DECIMAL(28,2)) AS income
      FROM liquid GROUP BY 1)
SELECT account_id, committed, income, CAST(committed AS DOUBLE) * 100 / (CAST(income AS DOUBLE) * 3) AS commitment_index,
  CASE WHEN CAST(committed AS DOUBLE) * 100 / (CAST(income AS DOUBLE) * 3) < 40 THEN 'LOW'
       WHEN CAST(committed AS DOUBLE) * 100 / (CAST(income AS DOUBLE) * 3) < 70 THEN 'MEDIUM' ELSE 'HIGH' END AS band
FROM g WHERE income > 0
"""

RECONCILIATION_MATRIX_SQL = f"""
{_CASH}
SELECT account_id, transaction_type, macro_category, location_name,
  CASE WHEN card_bank = '' THEN 'À Vista / Pix' ELSE {_CARD_LABEL} END AS card, transaction_id,
  {", ".join(f"CAST(coalesce(sum(real_amount) FILTER (WHERE month(due_date) = {m}), 0) AS DECIMAL(28,2)) AS m{m:02d}" for m in range(1, 13))},
  CAST(sum(real_amount) AS DECIMAL(28,2)) AS total
FROM liquid WHERE year(due_date) = {_Y} GROUP BY 1, 2, 3, 4, 5, 6
"""

ACTIVE_PLANS_SQL = f"""
{_CASH},
g AS (SELECT account_id, transaction_id, any_value(location_name) AS location_name, any_value(macro_category) AS macro_category,
        count(*) AS remaining_count, CAST(sum(amount) AS DECIMAL(28,2)) AS remaining_total, min(due_date) AS next_due,
        max(due_date) AS last_due, list(due_date ORDER BY due_date, inst_id) AS due_dates,
        list(amount ORDER BY due_date, inst_id) AS amounts
      FROM liquid WHERE transaction_type = 'DESPESA' AND payment_status = 'PENDING' AND installment_count > 1 GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY remaining_total DESC, transaction_id) AS INT) AS rank FROM g
"""

TOP_MERCHANTS_SQL = f"""
{_CASH},
g AS (SELECT account_id, location_name, CAST(sum(real_amount) AS DECIMAL(28,2)) AS spend FROM liquid
      WHERE transaction_type = 'DESPESA' AND month = DATE '{_M}' AND location_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, location_name) AS INT) AS rank FROM g)
WHERE rank <= 10
"""

DIMENSION_VALUES_SQL = f"""
{_CASH},
v AS (
  SELECT account_id, 'card' AS dimension, trim(trim(bank) || ' ' || trim(coalesce(variant, ''))) AS value FROM credit_cards
  UNION SELECT account_id, 'year', strftime(month, '%Y') FROM cash WHERE month IS NOT NULL
  UNION SELECT account_id, 'month', strftime(month, '%Y-%m') FROM cash WHERE month IS NOT NULL
  UNION SELECT account_id, 'merchant', location_name FROM cash
  UNION SELECT account_id, 'category', macro_category FROM cash)
SELECT account_id, dimension, value,
  CAST(row_number() OVER (PARTITION BY account_id, dimension ORDER BY value) AS INT) AS ord
FROM v WHERE value IS NOT NULL
"""

FILTER_LEDGER_SQL = f"""
{_CASH}
SELECT account_id, inst_id FROM cash
WHERE year(month) = {_Y} AND (location_name IS NULL OR location_name <> 'Supermercado Central') AND NOT is_benefit
"""

FLAG_BENEFIT_SQL = f"""
SELECT account_id, id,
  {benefit_cash_rule_sql('payment_method', 'card_bank')} AS cash_rule,
  {contains_any_sql('lower(card_bank)', BENEFIT_BANK_WORDS)} AS items_rule,
  {_WALLET.replace('t.', '')} AS statement_rule
FROM transactions
"""
