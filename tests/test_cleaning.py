from collections import Counter

import pytest

from ledgerlake.plans.cleaning import (
    DEDUPE_LEDGER_SQL, dedupe_ledger_job, repeated_purchases, with_right_categories, without_repeats, wrong_categories,
)
from ledgerlake.sources.ledger_io import LEDGER_TABLES
from ledgerlake.sources.tables import LEDGER_SCHEMAS, SCHEMAS, read_tables
from tests.oracle import assert_same, data_root


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_repeats_match_sql_and_are_gone_after_cleaning(spark, sf):
    assert assert_same(dedupe_ledger_job(spark, data_root(sf)), data_root(sf), DEDUPE_LEDGER_SQL) > 0
    ledger = read_tables(spark, data_root(sf), *LEDGER_TABLES)
    found = lambda t: repeated_purchases(t["transactions"], t["transaction_items"], t["installments"])
    before = found(ledger)
    assert before.filter("verdict = 'REMOVE'").count() > 0
    after = found(without_repeats(ledger, before))
    assert {r.verdict for r in after.select("verdict").distinct().collect()} <= {"REVIEW"}


def _row(schema, **values):
    return tuple(values.get(column.split()[0]) for column in schema.replace("(18,2)", "").replace("(10,3)", "").split(", "))


def test_wrong_categories_of_made_up_purchases(spark):
    tx, items = LEDGER_SCHEMAS["transactions"], LEDGER_SCHEMAS["transaction_items"]
    places = [(1, "DESPESA", "UBER *TRIP"), (2, "DESPESA", "Loja Azul"), (3, "RECEITA", "Uber"), (4, "DESPESA", None)]
    transactions = spark.createDataFrame([_row(tx, account_id=1, id=i, transaction_type=t, location_name=p) for i, t, p in places], tx)
    pairs = [(1, " transporte", "Táxi"), (1, "Lazer", "Taxi"), (1, None, "Taxi"), (2, "LAZER", "cinema"), (2, "Lazer", "Taxi"), (3, "x", "y"), (4, "", "")]
    lines = spark.createDataFrame([_row(items, account_id=1, id=i, transaction_id=t, cat_macro=m, cat_category=c)
                                   for i, (t, m, c) in enumerate(pairs)], items)
    rules = spark.createDataFrame([(1, "uber", "Transporte", "Taxi")], SCHEMAS["merchant_rules"])
    taxonomy = spark.createDataFrame([("DESPESA", "Lazer", "Cinema")], SCHEMAS["taxonomy"])
    found = {r.item_id: (r.verdict, r.new_macro, r.new_category) for r in wrong_categories(transactions, lines, rules, taxonomy).collect()}
    ruled, invalid = ("RULED", "TRANSPORTE", "TAXI"), ("INVALID", None, None)
    assert found == {1: ruled, 2: ruled, 4: invalid, 6: invalid}


def _made_up_ledger(spark, copies=1):
    """Made-up purchases, one at a merchant with a rule, and their items; each row is stored ``copies`` times."""
    tx, items = LEDGER_SCHEMAS["transactions"], LEDGER_SCHEMAS["transaction_items"]
    places = [(1, "UBER *TRIP"), (2, "Loja Azul"), (None, "Uber")]
    lines = [(10, 1, "Lazer"), (11, 2, "Lazer"), (12, 2, None), (None, 1, "Lazer"), (None, 2, "Lazer"), (13, None, "Lazer"), (14, 99, "Lazer")]
    return (spark.createDataFrame([_row(tx, account_id=1, id=i, transaction_type="DESPESA", location_name=p) for i, p in places] * copies, tx),
            spark.createDataFrame([_row(items, account_id=1, id=i, transaction_id=t, cat_macro=m) for i, t, m in lines] * copies, items),
            spark.createDataFrame([(1, "uber", "Transporte", "Taxi")], SCHEMAS["merchant_rules"]),
            spark.createDataFrame([("DESPESA", "Lazer", "Cinema")], SCHEMAS["taxonomy"]))


@pytest.mark.parametrize("copies, ruled, invalid", [(1, 1, 1), (2, 16, 8), (3, 81, 27)])
def test_wrong_categories_pair_copies_and_skip_missing_ids(spark, copies, ruled, invalid):
    found = Counter((r.item_id, r.verdict) for r in wrong_categories(*_made_up_ledger(spark, copies)).collect())
    assert found == {(10, "RULED"): ruled, (11, "INVALID"): invalid, (12, "INVALID"): invalid}


def test_wrong_categories_read_the_items_once(spark):
    plan = wrong_categories(*_made_up_ledger(spark))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("LogicalRDD" in line and "cat_subcategory" in line for line in plan) == 1


def test_recategorized_ledger_keeps_only_invalid_items(spark):
    ledger = read_tables(spark, data_root("sf0.01"), *LEDGER_TABLES)
    t = read_tables(spark, data_root("sf0.01"), "merchant_rules", "taxonomy")
    found = lambda l: wrong_categories(l["transactions"], l["transaction_items"], t["merchant_rules"], t["taxonomy"])
    before = found(ledger)
    after = found(with_right_categories(ledger, before, t["merchant_rules"]))
    rows = sorted(map(str, before.collect()))
    assert any("RULED" in r for r in rows)
    assert sorted(map(str, after.collect())) == [r for r in rows if "INVALID" in r]
