"""Settlement of random small ledgers, made up for the test, against a plain loop over all requests."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerlake.operators import replay as settlement
from ledgerlake.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1)
CARDS = [("Azul", None), ("Azul", "Ouro"), ("Verde", "")]
DAYS = {("azul", ""): (10, 20), ("azul", "ouro"): (25, 5)}  # the third card is not registered


def _ledger(seed):
    """One account's rows as {table: [dict]}; ids differ between accounts."""
    pick, base = random.Random(seed), seed * 1000
    tables = {name: [] for name in ("transactions", "installments", "payments", "invoice_payments", "cancellations")}
    for t in range(base, base + 8):
        bank, variant = pick.choice([*CARDS, (None, None)])
        tables["transactions"].append(dict(
            id=t, transaction_type=pick.choice(["DESPESA", "DESPESA", "RECEITA"]), card_bank=bank, card_variant=variant,
            payment_method=pick.choice(["Cartão de Crédito", "Pix", None]), status="Ativa", total_amount=Decimal(300),
            discount_applied=pick.choice([None, Decimal("1.50")])))
        for k in range(3):
            due = dt.date(2026, 4 + k, 20)
            tables["installments"].append(dict(
                id=t * 10 + k, transaction_id=t, month=f"{due:%m/%Y}", due_date=due, amount=Decimal(pick.randint(1, 9999)) / 100,
                payment_status=pick.choice(["PENDING"] * 4 + ["PAID"]), paid_amount=Decimal(0)))
    at = lambda: START + dt.timedelta(hours=pick.randint(0, 9))
    ids = [r["id"] for r in tables["installments"]]
    for a in range(base, base + pick.randint(0, 8)):
        bank, variant = pick.choice(CARDS)
        new = dict(new_method="crédito", new_bank=bank, new_variant=variant) if pick.random() < 0.3 else {}
        tables["payments"].append(dict(action_id=a, installment_id=pick.choice(ids), created_at=at(), **new,
                                       payment_date=dt.date(2026, pick.randint(3, 6), 8), paid_amount=pick.choice([None, Decimal("7.77")])))
    for a in range(base, base + pick.randint(0, 4)):
        bank, variant = pick.choice(CARDS)
        tables["invoice_payments"].append(dict(action_id=a, month=dt.date(2026, pick.randint(4, 6), 1), bank=bank, variant=variant, created_at=at(),
                                               payment_date=dt.date(2026, 4, 9), paid_amount=pick.choice([None, Decimal("55.55")])))
    for a in range(base, base + pick.randint(0, 2)):
        tables["cancellations"].append(dict(action_id=a, installment_id=pick.choice(ids), created_at=at()))
    return tables


def _plain_loop(tables):
    """Apply every request in turn to dictionaries of the whole account."""
    parents = {t["id"]: dict(t) for t in tables["transactions"]}
    bills = {i["id"]: dict(i, payment_date=None) for i in tables["installments"]}

    def lower_total(bill, amount):
        parent = parents[bill["transaction_id"]]
        parent["discount_applied"] = (parent["discount_applied"] or 0) + amount
        parent["total_amount"] -= amount

    def pay(bill, day, amount):
        lower_total(bill, bill["amount"] - amount)
        bill.update(payment_status="PAID", payment_date=day, paid_amount=amount, month=f"{day:%m/%Y}")
        if not any(b["payment_status"] == "PENDING" for b in bills.values() if b["transaction_id"] == bill["transaction_id"]):
            parents[bill["transaction_id"]]["status"] = "PAID"

    order = {"cancellations": 0, "invoice_payments": 1, "payments": 2}
    requests = [(r["created_at"], r["action_id"], order[kind], kind, r) for kind in order for r in tables[kind]]
    for _, _, _, kind, r in sorted(requests, key=lambda x: x[:3]):
        if kind == "cancellations":
            bills[r["installment_id"]]["payment_status"] = "CANCELED"
        elif kind == "payments":
            bill = bills[r["installment_id"]]
            parent, day = parents[bill["transaction_id"]], r["payment_date"]
            if bill["payment_status"] != "PENDING":
                continue
            if r.get("new_method"):
                parent.update(payment_method=r["new_method"], card_bank=r["new_bank"], card_variant=r["new_variant"])
            amount = bill["amount"] if r["paid_amount"] is None else r["paid_amount"]
            days = DAYS.get(((parent["card_bank"] or "").lower(), (parent["card_variant"] or "").lower()), (0, 0))
            invoice = settlement.invoice_date(day, *days)
            if parent["card_bank"] and "crédito" in (parent["payment_method"] or "").lower() and invoice < bill["due_date"]:
                lower_total(bill, bill["amount"] - amount)
                bill.update(due_date=invoice, month=f"{invoice:%m/%Y}", amount=amount)
            else:
                pay(bill, day, amount)
        else:
            card = lambda b: (parents[b["transaction_id"]]["card_bank"], parents[b["transaction_id"]]["card_variant"] or "")
            due = [b for b in bills.values() if b["payment_status"] == "PENDING" and b["month"] == f"{r['month']:%m/%Y}"
                   and card(b) == (r["bank"], r["variant"] or "")]
            total = lambda kind: sum(b["amount"] for b in due if parents[b["transaction_id"]]["transaction_type"] == kind)
            spent, refunds = total("DESPESA"), total("RECEITA")
            covered = spent if r["paid_amount"] is None else r["paid_amount"] + refunds
            for b in due:
                expense = parents[b["transaction_id"]]["transaction_type"] == "DESPESA"
                share = (b["amount"] * covered / spent).quantize(Decimal("0.01"), ROUND_HALF_UP) if expense else b["amount"]
                pay(b, r["payment_date"], share)
    return parents, bills


def test_groups_settle_like_one_loop(spark, monkeypatch):
    monkeypatch.setattr(settlement, "SLICE_REQUESTS", 3)
    accounts = {seed: _ledger(seed) for seed in range(1, 151)}

    def table(name):
        fields = [c.split()[0] for c in SCHEMAS[name].replace("(18,2)", "").split(", ")]
        return spark.createDataFrame([tuple({**r, "account_id": a}.get(f) for f in fields) for a, t in accounts.items() for r in t[name]], SCHEMAS[name])

    cards = spark.createDataFrame([(a, a * 10 + n, bank.upper(), variant, *days, START) for a in accounts
                                   for n, ((bank, variant), days) in enumerate(DAYS.items())], SCHEMAS["credit_cards"])
    transactions, installments = settlement.replay(
        table("transactions"), table("installments"), cards, table("payments"), table("invoice_payments"), table("cancellations"))
    parent_fields, bill_fields = settlement.TRANSACTION_FIELDS, settlement.INSTALLMENT_FIELDS
    parents = {r.id: tuple(r[f] for f in parent_fields) for r in transactions.collect()}
    bills = {r.id: tuple(r[f] for f in bill_fields) for r in installments.collect()}
    assert len(parents) == 150 * 8 and len(bills) == 150 * 24
    for tables in accounts.values():
        want_parents, want_bills = _plain_loop(tables)
        assert {i: parents[i] for i in want_parents} == {i: tuple(p[f] for f in parent_fields) for i, p in want_parents.items()}
        assert {i: bills[i] for i in want_bills} == {i: tuple(b[f] for f in bill_fields) for i, b in want_bills.items()}
