"""Settlement one request at a time.

Payments, whole-invoice payments and cancellations depend on each other: a
payment may move an installment to another invoice or card, and an installment
that is settled once must not be settled again. So requests that can affect each
other are applied in recorded order to the ledger that the earlier ones left.

Two requests affect each other only through a transaction or through a card whose
invoices are paid. Requests therefore run in groups below the account: one per
invoiced card, and slices of the transactions that no paid invoice can reach. A
group holds the transactions that payments and cancellations name. All others on an
invoiced card enter as two sums per invoice and are settled afterwards by a join, so
an account's history never gathers in one task.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.cards import attach_card_rules
from ledgerlake.session import materialize

CENT = Decimal("0.01")
#: Requests of one account that no invoice connects are cut into slices of about this many; small groups share a call of that size.
SLICE_REQUESTS = 200
TRANSACTION = ["account_id", "transaction_id"]
INVOICE = ["account_id", "bank", "variant", "month"]
INSTALLMENT_FIELDS = ["month", "due_date", "amount", "payment_status", "payment_date", "paid_amount"]
TERMS = ["transaction_type", "closing_day", "due_day"]
TRANSACTION_FIELDS = ["payment_method", "card_bank", "card_variant", "status", "discount_applied", "total_amount"]
REQUEST_FIELDS = (
    "account_id bigint, kind string, action_id bigint, created_at timestamp_ntz, installment_id bigint, month date, bank string, "
    "variant string, payment_date date, paid_amount decimal(18,2), new_method string, closing_day int, due_day int, "
    "others_spent decimal(18,2), others_refunds decimal(18,2)"
)
#: Installments after all requests; a row of kind "invoice" tells what a paid invoice asked for and what covered it.
RESULT = (
    "kind string, account_id bigint, id bigint, transaction_id bigint, month string, due_date date, amount decimal(18,2), "
    "payment_status string, payment_date date, paid_amount decimal(18,2), payment_method string, card_bank string, "
    "card_variant string, status string, discount_applied decimal(18,2), total_amount decimal(18,2)"
)


def invoice_date(paid: dt.date, closing_day: int, due_day: int) -> dt.date:
    """Due date of the card invoice that a day falls into; the day itself for a card without invoices."""
    if not closing_day and not due_day:
        return paid
    months = paid.year * 12 + paid.month - 1 + (paid.day >= closing_day) + (due_day < closing_day)
    year, month = divmod(months, 12)
    return dt.date(year, month + 1, min(max(due_day, 1), calendar.monthrange(year, month + 1)[1]))


def _month_text(day: dt.date) -> str:
    return f"{day.month:02d}/{day.year:04d}"


class GroupLedger:
    """The transactions that one group of requests names, changed by one request after another."""

    def __init__(self, rows: list[dict]):
        self.installments, self.invoices = {r["id"]: r for r in rows}, {}
        self.transactions = {r["transaction_id"]: {k: r[k] for k in (*TRANSACTION_FIELDS, *TERMS)} for r in rows}
        self.members = defaultdict(list)
        for r in rows:
            self.members[r["transaction_id"]].append(r)

    def _pay(self, row: dict, day: dt.date, amount: Decimal) -> None:
        self._discount(row, row["amount"] - amount)
        row.update(payment_status="PAID", payment_date=day, paid_amount=amount, month=_month_text(day))
        if all(r["payment_status"] != "PENDING" for r in self.members[row["transaction_id"]]):
            self.transactions[row["transaction_id"]]["status"] = "PAID"

    def _discount(self, row: dict, amount: Decimal) -> None:
        parent = self.transactions[row["transaction_id"]]
        parent["discount_applied"] = (parent["discount_applied"] or Decimal(0)) + amount
        parent["total_amount"] -= amount

    def payment(self, request: dict) -> None:
        """Pay one pending installment, or move it to an earlier card invoice if it is paid ahead of its own."""
        row, day = self.installments.get(request["installment_id"]), request["payment_date"]
        if row is None or day is None or row["payment_status"] != "PENDING":
            return
        parent = self.transactions[row["transaction_id"]]
        if request["new_method"]:
            parent.update(payment_method=request["new_method"], card_bank=request["bank"], card_variant=request["variant"],
                          closing_day=request["closing_day"], due_day=request["due_day"])
        amount = row["amount"] if request["paid_amount"] is None else request["paid_amount"]
        method, bank = (parent["payment_method"] or "").lower(), parent["card_bank"]
        invoice = invoice_date(day, int(parent["closing_day"]), int(parent["due_day"]))
        if bank and ("crédito" in method or "credito" in method) and invoice < row["due_date"]:
            self._discount(row, row["amount"] - amount)
            row.update(due_date=invoice, month=_month_text(invoice), amount=amount)
        else:
            self._pay(row, day, amount)

    def invoice(self, request: dict) -> None:
        """Pay all pending installments of one card and month; expenses share what was not paid.

        Installments outside the group count by their sums, until the first payment of the invoice settles them.
        """
        card, month = (request["bank"], request["variant"] or ""), _month_text(request["month"])
        rows = [r for r in self.installments.values() if r["payment_status"] == "PENDING" and r["month"] == month
                and (self.transactions[r["transaction_id"]]["card_bank"],
                     self.transactions[r["transaction_id"]]["card_variant"] or "") == card]
        kind = lambda r: self.transactions[r["transaction_id"]]["transaction_type"]
        others = request["others_spent"] is not None and (*card, month) not in self.invoices
        spent = sum((r["amount"] for r in rows if kind(r) == "DESPESA"), request["others_spent"] if others else Decimal(0))
        refunds = sum((r["amount"] for r in rows if kind(r) == "RECEITA"), request["others_refunds"] if others else Decimal(0))
        paid = spent - refunds if request["paid_amount"] is None else request["paid_amount"]
        if others:
            self.invoices[(*card, month)] = {
                "kind": "invoice", "account_id": request["account_id"], "id": request["action_id"], "transaction_id": 0, "card_bank": card[0], "card_variant": card[1],
                "month": month, "amount": spent, "paid_amount": refunds + paid, "payment_date": request["payment_date"]}
        for r in rows:
            amount = r["amount"]
            if kind(r) == "DESPESA" and spent:
                amount = (amount * (refunds + paid) / spent).quantize(CENT, ROUND_HALF_UP)
            self._pay(r, request["payment_date"], amount)

    def cancellation(self, request: dict) -> None:
        """Cancel one installment; its siblings and its transaction stay as they are."""
        if row := self.installments.get(request["installment_id"]):
            row["payment_status"] = "CANCELED"

    def rows(self) -> list[dict]:
        changed = [{"kind": "installment", **r, **self.transactions[r["transaction_id"]]} for r in self.installments.values()]
        return changed + list(self.invoices.values())


def _records(frame: pd.DataFrame) -> list[dict]:
    """Rows as dictionaries with None for every missing value."""
    return frame.astype(object).where(frame.notna(), None).to_dict("records")


def _replay_groups(ledger: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    """Settle several groups, each on its own rows; one call for many small groups saves the cost of a call for each."""
    rows, asked = defaultdict(list), defaultdict(list)
    for table, records in ((ledger, rows), (requests, asked)):
        for r in _records(table):
            records[r["account_id"], r["_group"]].append(r)
    after = []
    for key, group_requests in asked.items():
        group = GroupLedger(rows[key])
        for r in sorted(group_requests, key=lambda r: (r["created_at"], r["action_id"], r["kind"])):
            getattr(group, r["kind"])(r)
        after += group.rows()
    return pd.DataFrame(after, columns=["kind", "account_id", "id", "transaction_id", *INSTALLMENT_FIELDS, *TRANSACTION_FIELDS], dtype=object)


def _requests(kind: str, table: DataFrame, **renamed: str) -> DataFrame:
    """Requests of one kind in the common shape; each action once."""
    columns = []
    for field in StructType.fromDDL(REQUEST_FIELDS):
        source = renamed.get(field.name, field.name)
        value = F.lit(kind) if field.name == "kind" else F.col(source) if source in table.columns else F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    rows = table.select(*columns).fillna(-1, ["installment_id"])  # a missing id would turn the ids into floats
    return rows.dropDuplicates(["account_id", "action_id"])


def _variant(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias("variant")


def _groups(single: DataFrame, transactions: DataFrame, invoiced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The group of each transaction that ``single`` requests name, and of each invoiced card.

    Cards between which a payment can move a transaction share one group of their account.
    """
    card = ["account_id", "bank", "variant"]
    named = single.select(*TRANSACTION).distinct()
    current = transactions.select("account_id", F.col("id").alias("transaction_id"), F.col("card_bank").alias("bank"), _variant("card_variant"))
    moved = single.filter("new_method != ''").select(*TRANSACTION, "bank", _variant("variant"))
    links = current.join(named, TRANSACTION, "left_semi").unionByName(moved).distinct().join(invoiced, card, "left_semi")
    several = links.join(links.groupBy(*TRANSACTION).count().filter("count > 1"), TRANSACTION, "left_semi").select(*card).distinct()
    cards = invoiced.join(several.withColumn("_shared", F.lit("cards")), card, "left").select(
        *card, F.coalesce("_shared", F.concat_ws("\n", "bank", "variant")).alias("_group"))
    by_card = links.join(cards, card).groupBy(*TRANSACTION).agg(F.min("_group").alias("_card_group"))
    slices = single.groupBy("account_id").agg((F.floor(F.count("*") / SLICE_REQUESTS) + 1).alias("_slices"))
    own = F.concat(F.lit("slice-"), F.pmod(F.xxhash64("transaction_id"), F.col("_slices")))
    grouped = named.join(slices, "account_id").join(by_card, TRANSACTION, "left")
    return grouped.select(*TRANSACTION, F.coalesce("_card_group", own).alias("_group")), cards


def _with_new_card_rules(payments: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Payments with the closing and due day of the card they name (0 and 0 for none or an unregistered one)."""
    named = payments.drop("closing_day", "due_day").withColumnsRenamed({"bank": "card_bank", "variant": "card_variant"})
    found = attach_card_rules(named, credit_cards).fillna(0, ["closing_day", "due_day"])
    return found.withColumnsRenamed({"card_bank": "bank", "card_variant": "variant"}).select(*payments.columns)


def _share(amount: Column, covered: Column, spent: Column) -> Column:
    """``amount * covered / spent`` rounded half up to cents, in whole numbers so that nothing is rounded twice."""
    cents = lambda c: F.abs(c * 100).cast("decimal(18,0)")
    double = cents(amount) * cents(covered) * 2 + cents(spent)
    size = F.call_function("div", double, cents(spent) * 2).cast("decimal(16,0)") * F.lit(CENT)
    negative = F.signum(amount) * F.signum(covered) * F.signum(spent) < 0
    return F.when(negative, -size).otherwise(size).cast("decimal(18,2)")


def _settle_others(others: DataFrame, open_rows: DataFrame, paid_invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changed transactions and installments among those that only invoice payments reach."""
    invoices = paid_invoices.select(
        "account_id", F.col("card_bank").alias("bank"), F.col("card_variant").alias("variant"), "month",
        F.col("amount").alias("_spent"), F.col("paid_amount").alias("_covered"), F.col("payment_date").alias("_day"))
    shared = (F.col("transaction_type") == "DESPESA") & (F.col("_spent") != 0)
    share = F.when(shared, _share(F.col("amount"), F.col("_covered"), F.col("_spent"))).otherwise(F.col("amount"))
    rows = open_rows.join(invoices, INVOICE, "left").withColumn("_paid", F.when(F.col("_day").isNotNull(), share))
    installments = rows.filter("_day IS NOT NULL").select(
        "account_id", "id", F.date_format("_day", "MM/yyyy").alias("month"), "due_date", "amount",
        F.lit("PAID").alias("payment_status"), F.col("_day").alias("payment_date"), F.col("_paid").alias("paid_amount"))
    sums = rows.groupBy(*TRANSACTION).agg(
        F.sum(F.col("amount") - F.col("_paid")).alias("_discount"), F.count("_day").alias("_n_paid"), F.count("*").alias("_n_open"))
    changed = others.join(sums.filter("_n_paid > 0"), TRANSACTION).withColumns({
        "status": F.when(F.col("_n_paid") == F.col("_n_open"), "PAID").otherwise(F.col("status")),
        "discount_applied": (F.coalesce("discount_applied", F.lit(0)) + F.col("_discount")).cast("decimal(18,2)"),
        "total_amount": (F.col("total_amount") - F.col("_discount")).cast("decimal(18,2)")})
    return changed.select(*TRANSACTION, *TRANSACTION_FIELDS), installments


def replay(transactions: DataFrame, installments: DataFrame, credit_cards: DataFrame, payments: DataFrame,
           invoice_payments: DataFrame, cancellations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The transactions and installments after all requests, each applied to what the earlier ones left.

    Requests run by created_at, then action_id, in the groups that the module describes.
    """
    single = _with_new_card_rules(_requests("payment", payments, bank="new_bank", variant="new_variant"), credit_cards)
    if cancellations is not None:
        single = single.unionByName(_requests("cancellation", cancellations))
    targets = installments.select("account_id", F.col("id").alias("installment_id"), "transaction_id")
    single = materialize(single.join(targets, ["account_id", "installment_id"]), "settled-singly")
    invoices = _requests("invoice", invoice_payments).withColumn("variant", _variant("variant"))
    invoiced = invoices.select("account_id", "bank", "variant").distinct()
    groups, cards = (materialize(t, "settlement-groups") for t in _groups(single, transactions, invoiced))

    parents = transactions.withColumnRenamed("id", "transaction_id").select(*TRANSACTION, "transaction_type", *TRANSACTION_FIELDS)
    named = attach_card_rules(parents.join(groups, TRANSACTION), credit_cards).fillna(0, ["closing_day", "due_day"]).drop("card_id")
    ledger = installments.join(named, TRANSACTION)

    others = parents.withColumns({"bank": F.col("card_bank"), "variant": _variant("card_variant")}) \
        .join(cards, ["account_id", "bank", "variant"], "left_semi").join(groups, TRANSACTION, "left_anti")
    open_rows = installments.filter("payment_status = 'PENDING'").select(*TRANSACTION, "id", "month", "due_date", "amount")
    open_rows = materialize(open_rows.join(others.select(*TRANSACTION, "bank", "variant", "transaction_type"), TRANSACTION), "open-on-invoices")
    sum_of = lambda kind: F.sum(F.when(F.col("transaction_type") == kind, F.col("amount")).otherwise(0)).cast("decimal(18,2)")
    sums = open_rows.groupBy(*INVOICE).agg(sum_of("DESPESA").alias("others_spent"), sum_of("RECEITA").alias("others_refunds"))
    invoices = invoices.drop("others_spent", "others_refunds").withColumn("_month", F.date_format("month", "MM/yyyy")).join(
        sums.withColumnRenamed("month", "_month"), ["account_id", "bank", "variant", "_month"], "left").drop("_month")

    requests = single.join(groups, TRANSACTION).drop("transaction_id").unionByName(invoices.join(cards, ["account_id", "bank", "variant"]))
    requests = requests.toDF(*requests.columns)  # new column identities: both sides of the cogroup come from ``groups``
    calls = (single.count() + invoice_payments.count()) // SLICE_REQUESTS + 1
    call = F.pmod(F.xxhash64("account_id", "_group"), F.lit(calls)).alias("_call")
    after = materialize(ledger.groupBy(call).cogroup(requests.groupBy(call)).applyInPandas(_replay_groups, RESULT), "replayed")
    changed = after.filter("kind = 'installment'")
    other_transactions, other_installments = _settle_others(others, open_rows, after.filter("kind = 'invoice'"))
    new_parents = changed.select(*TRANSACTION, *TRANSACTION_FIELDS).dropDuplicates(TRANSACTION).unionByName(other_transactions)
    return (
        _replace(transactions, new_parents.withColumnRenamed("transaction_id", "id"), TRANSACTION_FIELDS),
        _replace(installments, changed.select("account_id", "id", *INSTALLMENT_FIELDS).unionByName(other_installments), INSTALLMENT_FIELDS),
    )


def _replace(table: DataFrame, changed: DataFrame, fields: list[str]) -> DataFrame:
    """``table`` with ``fields`` taken from the row of the same account and id in ``changed``, if there is one."""
    new = changed.select("account_id", "id", F.struct(*fields).alias("_new"))
    joined = table.join(new, ["account_id", "id"], "left")
    pick = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return joined.select(*(pick(c) if c in fields else F.col(c) for c in table.columns))
