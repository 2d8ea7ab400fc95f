"""Sketch-based distinct counts stay within their stated bounds of the exact counts."""

import pytest

from ledgerlake.plans import item_reports as ir
from tests.oracle import duckdb_rows, data_root

EXACT_ITEM_KPIS = f"""
WITH items AS ({ir.ITEM_VIEW_SQL})
SELECT account_id, purchase_month, count(DISTINCT transaction_id) AS receipts, count(DISTINCT item_name) AS items
FROM items GROUP BY 1, 2
"""

EXACT_VISITS = f"""
WITH items AS ({ir.ITEM_VIEW_SQL})
SELECT account_id, purchase_month, location_name, count(DISTINCT transaction_id) AS visits
FROM items WHERE location_name IS NOT NULL GROUP BY 1, 2, 3
"""


def _within(pairs):
    close = [abs(a - e) <= 0.05 * e for a, e in pairs]
    assert all(a == e for a, e in pairs if e <= 100)
    assert sum(close) >= 0.95 * len(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_item_kpis(spark, folder):
    root = data_root(folder)
    _, exact = duckdb_rows(root, EXACT_ITEM_KPIS)
    want = {(a, m): (r, i) for a, m, r, i in exact}
    got = {(r.account_id, r.purchase_month): (r.receipts, r.distinct_items)
           for r in ir.approx_item_kpis_job(spark, root).collect()}
    assert set(got) == set(want)
    _within([(got[k][0], want[k][0]) for k in want])
    _within([(got[k][1], want[k][1]) for k in want])


def test_approx_merchant_visits(spark):
    root = data_root("sf0.01")
    _, exact = duckdb_rows(root, EXACT_VISITS)
    want = {(a, m, n): v for a, m, n, v in exact}
    got = {(r.account_id, r.purchase_month, r.location_name): r.visits
           for r in ir.approx_merchant_frequency_job(spark, root).collect()}
    assert set(got) == set(want)
    _within([(got[k], want[k]) for k in want])
