"""Numbered receipt lines of a few purchases made up for the tests, and the plan behind them."""

import datetime as dt
from decimal import Decimal as D

from ledgerlake.operators.views import item_ledger
from ledgerlake.plans.item_reports import item_audit
from ledgerlake.sources.tables import schema_of


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def _audit(spark, lines):
    """``lines`` are (account, item id, transaction id, price, quantity); transactions 1 to 3 are a day apart, 4 has no date."""
    days = {1: dt.date(2026, 3, 1), 2: dt.date(2026, 3, 2), 3: dt.date(2026, 3, 3), 4: None}
    bought = [{"account_id": a, "id": t, "transaction_type": "DESPESA", "transaction_date": day} for a in (7, 8) for t, day in days.items()]
    items = [{"account_id": a, "id": i, "transaction_id": t, "description": "pão", "unit_price": price, "quantity": n} for a, i, t, price, n in lines]
    return item_audit(item_ledger(_table(spark, "transaction_items", items), _table(spark, "transactions", bought)))


def test_numbers_and_totals_with_missing_values_and_repeated_ids(spark):
    found = _audit(spark, [
        (7, 1, 1, D("2.50"), D("2.000")), (7, 2, 3, None, D("1.000")), (7, 3, 3, D("1.10"), None), (7, 4, 2, D("0.99"), D("0.500")), (7, 4, 2, D("0.99"), D("0.500")),
        (8, None, 2, D("3.00"), D("1.000")), (8, 9, 2, D("4.00"), D("1.000")), (8, 10, 4, D("5.00"), D("1.000")), (8, 11, 99, D("6.00"), D("1.000")), (8, 12, None, D("6.00"), D("1.000")),
    ])
    assert found.columns == ["account_id", "item_id", "transaction_date", "location_name", "item_name", "quantity", "unit_price", "item_total", "n_rows", "total", "row_no"]
    assert dict(found.dtypes)["item_total"] == "decimal(29,5)"
    assert sorted((r.account_id, r.row_no, r.item_id, r.item_total, r.n_rows, r.total) for r in found.collect()) == [
        (7, 1, 3, None, 5, D("5.99")), (7, 2, 2, None, 5, D("5.99")), (7, 3, 4, D("0.495"), 5, D("5.99")), (7, 4, 4, D("0.495"), 5, D("5.99")), (7, 5, 1, D(5), 5, D("5.99")),
        # The line without a date counts in the totals and takes the first number, but is not listed.
        (8, 2, 9, D(4), 3, D(12)), (8, 3, None, D(3), 3, D(12)),
    ]


def test_line_totals_are_not_dealt_out_for_numbering(spark):
    plan = _audit(spark, [(7, 1, 1, D(1), D(1))])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [i for i, line in enumerate(plan) if "AS item_total" in line] == [0]
