"""Combined commands on a small ledger made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from ledgerlake.operators.views import live_installments_with_parent
from ledgerlake.plans import commands
from ledgerlake.plans import item_reports as ir
from ledgerlake.plans.commands import bills_report, learn_item_categories, monthly_statement
from ledgerlake.sources.tables import LEDGER_SCHEMAS, SCHEMAS

D, M = dt.date, Decimal
MONTH, AS_OF = D(2026, 4, 1), D(2026, 4, 15)


def _purchase(number, kind, amount):
    return (1, number, kind, "9", "1", D(2026, 3, 1), "Lua", None, "Loja", "LOJA", "Ativa", M(amount), M("0"), M(amount), "Casa",
            "Cartão de Crédito", False, 1, dt.datetime(2026, 3, 1))


@pytest.fixture(scope="module")
def installments(spark):
    rows = [(1, 11, 1, "04/2026", D(2026, 4, 10), M("70"), "PENDING", None, M("0")),
            (1, 12, 2, "04/2026", D(2026, 4, 28), M("50"), "PENDING", None, M("0")),
            (1, 13, 3, "04/2026", D(2026, 4, 5), M("20"), "PAID", D(2026, 4, 5), M("20")),
            (1, 14, 3, "03/2026", D(2026, 3, 5), M("30"), "PENDING", None, M("0"))]
    return spark.createDataFrame(rows, LEDGER_SCHEMAS["installments"])


@pytest.fixture(scope="module")
def joined(spark, installments):
    purchases = [_purchase(1, "DESPESA", "70"), _purchase(2, "RECEITA", "50"), _purchase(3, "DESPESA", "50")]
    return live_installments_with_parent(installments, spark.createDataFrame(purchases, LEDGER_SCHEMAS["transactions"]))


def test_bills_of_a_month(joined):
    rows = bills_report(joined, MONTH, AS_OF).collect()
    found = {(r.section, r.ref): (r.amount, r.amount2, r.flag) for r in rows}
    assert found[("OVERDUE_OTHER_MONTH", "14")] == (M("30.00"), None, True)
    assert found[("PAYABLES", "DESPESA")] == (M("90.00"), M("70.00"), None)
    assert found[("PAYABLES", "RECEITA")] == (M("50.00"), M("50.00"), None)
    assert [(r.amount, r.flag, r.n) for r in rows if r.section == "CARD_INVOICE"] == [(M("20.00"), True, 2)]


def test_statement_of_a_month(joined):
    rows = monthly_statement(joined, MONTH).collect()
    balance = {r.ref: r.amount for r in rows if r.section == "BALANCE"}
    assert {k: balance[k] for k in ("income_pending", "expense_paid", "expense_pending", "balance", "projected")} == {
        "income_pending": M("50.00"), "expense_paid": M("20.00"), "expense_pending": M("70.00"), "balance": M("-20.00"),
        "projected": M("-40.00")}
    assert sorted(r.ref for r in rows if r.section == "ENTRY") == ["11", "12", "13"]


def test_learned_categories(spark):
    def item(number, name, macro, category):
        return (1, number, 1, "PRODUTO", str(number), "", name, "", M("1"), M("1"), macro, category, "", "")

    items = spark.createDataFrame([item(1, "Café", "Casa", "Luz"), item(2, "CAFE ", "Mercado", "Bebidas"), item(3, "café", "MERCADO", "Bebidas"),
                                   item(4, "Cafe", None, None), item(5, "Pão", "", "")], LEDGER_SCHEMAS["transaction_items"])
    taxonomy = spark.createDataFrame([("DESPESA", "Mercado", "Bebidas"), ("DESPESA", "Casa", "Luz")], SCHEMAS["taxonomy"])
    found = {r.id: (r.learned_macro, r.learned_category, r.support) for r in learn_item_categories(items, taxonomy).collect()}
    assert found == {4: ("MERCADO", "Bebidas", 2), 5: (None, None, None)}


def test_refresh_cleans_only_lines_of_its_periods(spark, installments, tmp_path, monkeypatch):
    days = {1: D(2024, 12, 31), 2: D(2025, 1, 1), 3: D(2025, 12, 31), 4: D(2026, 2, 28), 5: D(2026, 3, 31), 6: D(2026, 4, 1)}
    purchases = [(*_purchase(n, "DESPESA", "10")[:5], day, *_purchase(n, "DESPESA", "10")[6:]) for n, day in days.items()]
    lines = [(1, n, n, "PRODUTO", "1", "", " CAFÉ ", "", M("2"), M("3"), "Mercado", "Bebidas", "", "") for n in days]
    tables = {"transactions": purchases, "transaction_items": lines, "credit_cards": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, LEDGER_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    installments.write.parquet(f"{tmp_path}/installments")
    views, materialize = {}, commands.materialize
    monkeypatch.setattr(commands, "materialize", lambda df, label: views.setdefault(label, materialize(df, label)))

    manifest = commands.dashboard_refresh(spark, str(tmp_path), f"{tmp_path}/out", D(2026, 4, 1), D(2026, 3, 1), 2025).collect()
    assert sorted(r.item_id for r in views["item-view"].collect()) == [2, 3, 5]
    assert len(manifest) == 26
    items = ir._items(spark, str(tmp_path))
    for report, expected in {"item_audit": ir.item_audit(items, D(2026, 3, 1)), "weekday_prices": ir.weekday_prices(items, "item", 2025)}.items():
        found = spark.read.parquet(f"{tmp_path}/out/{manifest[0].publication}/{report}").collect()
        assert found and sorted(found) == sorted(expected.collect())
        assert [r.rows for r in manifest if r.report == report] == [len(found)]
