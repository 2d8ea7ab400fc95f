"""The price index on a few receipts made up for the tests, and the plan behind it."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans.item_reports import price_index
from ledgerlake.sources.tables import schema_of

MONTHS = [dt.date(2025, m, 1) for m in range(1, 6)]


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def _index(spark, lines, copies=1):
    """``lines`` are (purchase date, macro, description, price); each is a purchase of its own."""
    bought = [{"account_id": 1, "id": i, "transaction_type": "DESPESA", "transaction_date": day} for i, (day, *_) in enumerate(lines)]
    items = [{"account_id": 1, "id": i, "transaction_id": i, "cat_macro": macro, "description": name, "unit_price": Decimal(price)}
             for i, (_, macro, name, price) in enumerate(lines)]
    return price_index(_table(spark, "transaction_items", items * copies), _table(spark, "transactions", bought * copies))


@pytest.mark.parametrize("copies", [1, 2])
def test_months_without_items_keep_the_index(spark, copies):
    lines = [
        (dt.date(2025, 1, 9), "Mercado", "Arroz", 10), (dt.date(2025, 2, 3), " MERCADO", "ARRÓZ ", 11), (dt.date(2025, 5, 30), "Mercado", "arroz", 20),
        # Lines without a name or a date count in no month.
        (dt.date(2025, 7, 1), "Mercado", "!?", 5), (dt.date(2025, 7, 1), "Mercado", None, 5), (dt.date(2025, 7, 1), "Mercado", "produto desconhecido", 5),
        (None, "Mercado", "Arroz", 1), (None, "Lazer", "Cinema", 1), (dt.date(2025, 3, 1), None, "Vela", 2),
    ]
    found = sorted((r.cat_macro, r.month, r.n_matched, r.change and round(r.change, 9), round(r.price_index, 9)) for r in _index(spark, lines, copies).collect())
    assert found == [("Mercado", month, n, change, index) for month, n, change, index in zip(
        MONTHS, (0, 1, 0, 0, 0), (None, 0.1, None, None, None), (100.0, 110.0, 110.0, 110.0, 110.0))] + [("Sem Categoria", MONTHS[2], 0, None, 100.0)]


def test_each_table_is_read_once_and_no_filter_cleans_names(spark):
    plan = _index(spark, [(MONTHS[0], "Mercado", "Arroz", 10)])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("LogicalRDD" in line for line in plan) == 2
    assert not [line for line in plan if "Filter" in line and "regexp_replace" in line]
