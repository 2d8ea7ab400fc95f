"""Replay order and snapshot round trips, on rows built here (made up for the tests)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import invoice_due_date
from ledgerlake.operators.replay import invoice_date, replay
from ledgerlake.sources.ledger_io import LEDGER_TABLES, read_snapshot, write_ledger
from ledgerlake.sources.tables import LEDGER_SCHEMAS, read_table
from ledgerlake.streaming.ledger_streams import BatchFolders
from tests.oracle import normalized

D = dt.date
T = dt.datetime(2026, 4, 1, 9, 0)
TX = ("account_id bigint, id bigint, transaction_type string, invoice_number string, invoice_serial string, "
      "transaction_date date, card_bank string, card_variant string, location_name string, location_type string, "
      "status string, original_amount decimal(18,2), discount_applied decimal(18,2), total_amount decimal(18,2), "
      "macro_category string, payment_method string, is_installment boolean, installment_count int, "
      "created_at timestamp_ntz")
INST = ("account_id bigint, id bigint, transaction_id bigint, month string, due_date date, amount decimal(18,2), "
        "payment_status string, payment_date date, paid_amount decimal(18,2)")
PAY = ("account_id bigint, action_id bigint, installment_id bigint, payment_date date, paid_amount decimal(18,2), "
       "new_method string, new_bank string, new_variant string, created_at timestamp_ntz")
INV = ("account_id bigint, action_id bigint, month date, bank string, variant string, payment_date date, "
       "paid_amount decimal(18,2), created_at timestamp_ntz")
CARDS = "account_id bigint, id bigint, bank string, variant string, closing_day int, due_day int, created_at timestamp_ntz"


def _small_ledger(spark):
    tx = [(1, i, kind, "9", "1", D(2026, 3, 1), "Inter", None, "Loja", "LOJA", "Ativa", Decimal("100.00"), Decimal("0.00"),
           Decimal("100.00"), "Casa", "Cartão de Crédito", False, 1, T) for i, kind in ((1, "DESPESA"), (2, "DESPESA"), (3, "RECEITA"))]
    inst = [(1, 10 + i, i, "04/2026", D(2026, 4, 28), Decimal("100.00"), "PENDING", None, Decimal("0.00")) for i in (1, 2, 3)]
    cards = spark.createDataFrame([(1, 5, "Inter", "", 20, 28, T)], CARDS)
    return spark.createDataFrame(tx, TX), spark.createDataFrame(inst, INST), cards


def _outcome(transactions, installments):
    tx = {r.id: (r.discount_applied, r.total_amount, r.status) for r in transactions.collect()}
    return {r.transaction_id: (r.payment_status, r.paid_amount, *tx[r.transaction_id]) for r in installments.collect()}


def test_invoice_payment_skips_what_is_already_paid(spark):
    tx, inst, cards = _small_ledger(spark)
    pays = spark.createDataFrame([(1, 1, 11, D(2026, 4, 28), Decimal("90.00"), "Pix", None, None, T)], PAY)
    invs = spark.createDataFrame([(1, 2, D(2026, 4, 1), "Inter", "", D(2026, 4, 28), Decimal("-50.00"), T + dt.timedelta(days=5))], INV)
    money = Decimal
    assert _outcome(*replay(tx, inst, cards, pays, invs)) == {
        1: ("PAID", money("90.00"), money("10.00"), money("90.00"), "PAID"),
        2: ("PAID", money("50.00"), money("50.00"), money("50.00"), "PAID"),
        3: ("PAID", money("100.00"), money("0.00"), money("100.00"), "PAID"),
    }


def test_cancelled_installment_is_not_paid_later(spark):
    tx, inst, cards = _small_ledger(spark)
    pays = spark.createDataFrame([(1, 7, 12, D(2026, 4, 28), None, "Pix", None, None, T + dt.timedelta(days=1)),
                                  (1, 8, 999, D(2026, 4, 28), None, None, None, None, T)], PAY)
    cancels = spark.createDataFrame([(1, 9, 12, T)], "account_id bigint, action_id bigint, installment_id bigint, created_at timestamp_ntz")
    found = _outcome(*replay(tx, inst, cards, pays, spark.createDataFrame([], INV), cancels))
    assert {k: v[0] for k, v in found.items()} == {1: "PENDING", 2: "CANCELED", 3: "PENDING"}


def test_invoice_dates_match_the_column_rule(spark):
    cases = [(D(2026, m, d), c, u) for m in (1, 2, 12) for d in (1, 15, 28) for c in (0, 10, 28) for u in (0, 5, 31)]
    rows = spark.createDataFrame(cases, "day date, closing int, due int")
    for r in rows.withColumn("invoice", invoice_due_date(F.col("day"), F.col("closing"), F.col("due"))).collect():
        assert invoice_date(r.day, r.closing, r.due) == r.invoice


def test_rerun_batch_starts_from_the_snapshot_before_it(spark, tmp_path):
    tx, inst, cards = _small_ledger(spark)
    items = spark.createDataFrame([], LEDGER_SCHEMAS["transaction_items"])
    tables = {"transactions": tx, "transaction_items": items, "installments": inst, "credit_cards": cards}
    batches = BatchFolders(spark, str(tmp_path), tables)
    batches.commit(0, {"installments": inst.limit(2)})
    batches.commit(1, {"installments": inst.limit(1)})
    replaced = [batches.replaced(("installments",), n)["installments"].count() for n in (0, 1, 2, None)]
    assert replaced == [3, 2, 1, 1]


def test_rerun_batch_adds_its_rows_once(spark, tmp_path):
    tx, inst, cards = _small_ledger(spark)
    items = spark.createDataFrame([], LEDGER_SCHEMAS["transaction_items"])
    tables = {"transactions": tx, "transaction_items": items, "installments": inst}
    batches = BatchFolders(spark, str(tmp_path), {**tables, "credit_cards": cards})
    for batch in (0, 1, 1):
        batches.commit(batch, tables)
    assert [batches.extended(n)["installments"].count() for n in (0, 1, 2, None)] == [3, 6, 9, 9]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_round_trip(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    out = tempfile.mkdtemp(prefix="snapshots-")
    manifest = {r.table_name: r.rows for r in write_ledger(tables, out, "snap-1").collect()}
    back = read_snapshot(spark, out, "snap-1")
    for name, df in tables.items():
        assert manifest[name] == df.count()
        assert back[name].schema == df.schema
        assert normalized(back[name].collect()) == normalized(df.collect())
    months = ["03/2026", "04/2026"]
    some = read_snapshot(spark, out, "snap-1", cash_months=months)["installments"]
    assert all(any(f"cash_month={m}/" in f for m in ("2026-03", "2026-04")) for f in some.inputFiles())
    assert normalized(some.collect()) == normalized(tables["installments"].filter(F.col("month").isin(months)).collect())
    assert read_snapshot(spark, out, "snap-1", cash_months=["01/1999"])["installments"].count() == 0
    with pytest.raises(FileExistsError):
        write_ledger(tables, out, "snap-1")
