import datetime as dt

import pytest

from ledgerlake.plans.redating import (
    REDATE_CARD_BILLS_SQL, redate_card_bills_job, redated_bills, updated_registry, with_new_dates,
)
from ledgerlake.sources.ledger_io import LEDGER_TABLES
from ledgerlake.sources.tables import SCHEMAS, read_tables
from tests.oracle import assert_same, data_root


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_moved_bills_match_sql_and_a_second_run_moves_none(spark, sf):
    assert assert_same(redate_card_bills_job(spark, data_root(sf)), data_root(sf), REDATE_CARD_BILLS_SQL) > 0
    t = read_tables(spark, data_root(sf), *LEDGER_TABLES, "card_updates")
    registry = updated_registry(t["credit_cards"], t["card_updates"])
    assert registry.count() == registry.select("id").distinct().count() and registry.filter("created_at IS NULL").count() == 0
    installments = with_new_dates(t["installments"], redated_bills(t["transactions"], t["installments"], t["credit_cards"], registry))
    assert installments.count() == t["installments"].count()
    again = updated_registry(registry, t["card_updates"])
    assert again.exceptAll(registry).count() == 0
    assert redated_bills(t["transactions"], installments, registry, again).count() == 0


def _table(spark, name, *rows):
    fields = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def test_only_open_bills_of_changed_cards_move(spark):
    """Made-up purchases on 5 March; the card's invoice moves from the 20th to the 25th of the month."""
    now = dt.datetime(2026, 3, 1)
    card = dict(account_id=1, created_at=now, closing_day=10)
    cards = _table(spark, "credit_cards", {**card, "id": 1, "bank": "Azul", "due_day": 20}, {**card, "id": 2, "bank": "Verde", "due_day": 20})
    updates = _table(spark, "card_updates", {**card, "action_id": 1, "bank": "AZUL", "variant": "", "due_day": 25},
                     {**card, "action_id": 2, "bank": "Nova", "due_day": 15})
    bought = dict(account_id=1, transaction_date=dt.date(2026, 3, 5), payment_method="Cartão de CRÉDITO")
    transactions = _table(spark, "transactions", *(
        {**bought, "id": i, "card_bank": bank, **more}
        for i, bank, more in [(1, "azul", {}), (2, "Verde", {}), (3, "nova", {}), (4, "Azul", {"payment_method": "Pix"}), (5, None, {})]))
    day = dt.date
    bills = [
        (11, 1, day(2026, 3, 20), "PAID"), (12, 1, day(2026, 4, 20), "PENDING"), (13, 1, day(2026, 5, 20), "CANCELED"),
        (14, 1, day(2026, 5, 20), "PENDING"), (15, 1, day(2026, 7, 20), "PENDING"),  # 14 was moved to an earlier invoice
        (21, 2, day(2026, 4, 20), "PENDING"), (31, 3, day(2026, 4, 5), "PENDING"), (32, 3, day(2026, 5, 5), "PENDING"),
        (41, 4, day(2026, 5, 20), "PENDING"), (51, 5, day(2026, 5, 20), "PENDING"),
    ]
    installments = _table(spark, "installments", *(
        dict(account_id=1, id=i, transaction_id=t, due_date=d, month=f"{d:%m/%Y}", payment_status=s) for i, t, d, s in bills))
    found = redated_bills(transactions, installments, cards, updated_registry(cards, updates))
    dates = {r.inst_id: r.new_due_date for r in found.collect()}
    assert dates == {12: day(2026, 4, 25), 15: day(2026, 7, 25), 32: day(2026, 4, 15)}
