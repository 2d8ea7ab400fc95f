"""Receipts from model reply to ledger rows. Messages, replies and review answers are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerlake.operators.receipts import conform_extraction, flag_similar, normalize_terms
from ledgerlake.plans.ingest import expand_recurrences, ingest_receipts, receipt_facts, receipt_preview
from ledgerlake.sources.replies import receipt_transactions, shred_items, shred_transactions
from ledgerlake.sources.tables import LEDGER_SCHEMAS, SCHEMAS
from ledgerlake.streaming.ledger_streams import stream_ingest, stream_reviews

D, M = dt.date, Decimal
AS_OF = D(2026, 4, 15)
T0 = dt.datetime(2026, 4, 1, 12)
BASE = {"dt_transacao": "01/03/2026", "numero_nota": "77", "local_compra": {"nome": "Loja Azul", "tipo": "LOJA"},
        "valor_total": 100, "metodo_pagamento": "Pix", "itens": [{"item": "Caderno", "valor_unitario": 100, "quantidade": 1}]}


def _replies(spark, *receipts, stage=2):
    """One message per receipt, numbered from 1."""
    rows = [(1, i, 1, stage, json.dumps(r if stage == 1 else {"transacoes": [r]}, ensure_ascii=False), None, T0)
            for i, r in enumerate(receipts, 1)]
    return spark.createDataFrame(rows, SCHEMAS["model_replies"])


def _messages(spark, *texts):
    return spark.createDataFrame([(1, i, text, False, T0) for i, text in enumerate(texts, 1)], SCHEMAS["messages"])


def _reviews(spark, *answers):
    """(receipt, field, answer) in the order given."""
    rows = [(1, i, receipt, field, answer, T0 + dt.timedelta(hours=i)) for i, (receipt, field, answer) in enumerate(answers)]
    return spark.createDataFrame(rows, SCHEMAS["reviews"])


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame([(1, 5, "Banco Lua", "Roxo", 20, 28, T0), (1, 6, "Banco Lua", "Ouro", 10, 18, T0),
                                  (1, 7, "Vale Mais", None, 0, 0, T0)], LEDGER_SCHEMAS["credit_cards"])


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([], LEDGER_SCHEMAS["transactions"])


def test_reviewed_card_sets_the_invoices(spark, cards, stored):
    receipt = BASE | {"metodo_pagamento": "Cartão de Crédito", "parcelado": True, "quantidade_parcelas": 2}
    new = ingest_receipts(_messages(spark, "compra"), _replies(spark, receipt),
                          _reviews(spark, (1, "card", "lua roxo"), (1, "decision", "sim")), stored, cards, as_of=AS_OF)
    tx = new["transactions"].first()
    assert (tx.card_bank, tx.card_variant, tx.total_amount, tx.installment_count) == ("Banco Lua", "Roxo", M("100.00"), 2)
    due = [(r.due_date, r.month, r.amount, r.payment_status) for r in new["installments"].orderBy("due_date").collect()]
    assert due == [(D(2026, 3, 28), "03/2026", M("50.00"), "PENDING"), (D(2026, 4, 28), "04/2026", M("50.00"), "PENDING")]


def test_credit_on_a_reviewed_prepaid_card_is_a_benefit(spark, cards, stored):
    receipt = BASE | {"metodo_pagamento": "Pix", "parcelado": True, "quantidade_parcelas": 3}
    answers = _reviews(spark, (1, "method", "Cartão de Crédito"), (1, "card", "Vale Mais"), (1, "decision", "sim"))
    new = ingest_receipts(_messages(spark, "almoço"), _replies(spark, receipt), answers, stored, cards, as_of=AS_OF)
    tx = new["transactions"].first()
    assert (tx.payment_method, tx.installment_count) == ("Cartão de Benefício/Pré-pago", 1)


def test_approved_resubmission_of_a_rejected_receipt_is_stored(spark, cards, stored):
    answers = _reviews(spark, (1, "decision", "não"), (2, "decision", "sim"), (3, "decision", "sim"))
    new = ingest_receipts(_messages(spark, "a", "b", "c"), _replies(spark, BASE, BASE | {"valor_total": 90}, BASE), answers,
                          stored, cards, as_of=AS_OF)
    assert [r.total_amount for r in new["transactions"].collect()] == [M("90.00")]


def test_incomplete_receipt_waits(spark, cards, stored):
    receipt = BASE | {"metodo_pagamento": "Cartão de Crédito"}
    replies, answers = _replies(spark, receipt, BASE), _reviews(spark, (1, "decision", "sim"), (2, "decision", "sim"))
    messages = _messages(spark, "a", "b")
    facts = receipt_facts(receipt_transactions(replies), messages, answers, cards, AS_OF)
    assert {r.message_id: r.label for r in facts.collect()} == {1: "NEED_CARD", 2: "READY"}
    new = ingest_receipts(messages, replies, answers, stored, cards, as_of=AS_OF)
    assert new["transactions"].count() == 1


def test_recurring_receipt_becomes_monthly_purchases(spark, cards, stored):
    receipt = BASE | {"valor_total": 180, "recorrente": True, "quantidade_parcelas": 3}
    messages, replies = _messages(spark, "60 reais por 3 meses"), _replies(spark, receipt)
    answers = _reviews(spark, (1, "first_date", "31/01"), (1, "decision", "sim"))
    days = [D(2026, 1, 31), D(2026, 2, 28), D(2026, 3, 31)]
    copies = expand_recurrences(receipt_transactions(replies), messages, answers, AS_OF).orderBy("copy").collect()
    assert [(r.copy, r.transaction_date, r.total_amount) for r in copies] == [(i, d, M("60.00")) for i, d in enumerate(days)]
    new = ingest_receipts(messages, replies, answers, stored, cards, as_of=AS_OF)
    found = new["transactions"].orderBy("transaction_date").collect()
    assert [(r.transaction_date, r.total_amount, r.installment_count) for r in found] == [(d, M("60.00"), 1) for d in days]
    assert [(r.unit_price, r.quantity) for r in new["transaction_items"].collect()] == [(M("60.00"), M("1.000"))] * 3
    assert sorted(r.due_date for r in new["installments"].collect()) == days


def test_fixed_categories_and_taxonomy(spark, cards, stored):
    pair = lambda macro, category: {"item": "x", "valor_unitario": 1, "hierarquia_categorias": {"macro": macro, "categoria": category}}
    shop = BASE | {"numero_nota": "78", "itens": [pair("Casa", "Luz"), pair("Casa", "Foguete")]}
    fuel = BASE | {"local_compra": {"nome": "Posto Azul"}, "itens": [pair("Casa", "Luz")]}
    rules = spark.createDataFrame([(1, "Posto", "Mobilidade", "Combustível")], SCHEMAS["merchant_rules"])
    taxonomy = spark.createDataFrame([("DESPESA", "Casa", "Luz"), ("DESPESA", "Mobilidade", "Combustível")], SCHEMAS["taxonomy"])
    new = ingest_receipts(_messages(spark, "a", "b"), _replies(spark, shop, fuel),
                          _reviews(spark, (1, "decision", "sim"), (2, "decision", "sim")), stored, cards, rules, taxonomy, AS_OF)
    assert sorted(r.macro_category for r in new["transactions"].collect()) == ["", "MOBILIDADE"]
    found = sorted((r.cat_macro, r.cat_category) for r in new["transaction_items"].collect())
    assert found == [("", ""), ("CASA", "LUZ"), ("MOBILIDADE", "COMBUSTÍVEL")]


def test_preview(spark, cards, stored):
    names = ["a", "b", "c", "d", "e", "f"]
    receipt = BASE | {"parcelado": True, "quantidade_parcelas": 5, "valor_total": 50, "metodo_pagamento": "Boleto",
                      "itens": [{"item": n, "valor_unitario": 10, "quantidade": 1} for n in names]}
    facts = receipt_facts(receipt_transactions(_replies(spark, receipt, receipt)), _messages(spark, "x", "y"),
                          _reviews(spark, (1, "first_date", "05/04/2026")), cards, AS_OF)
    first, second = receipt_preview(facts, stored, AS_OF).orderBy("message_id").collect()
    assert (first.gross, first.discount, first.net, first.projected_total) == (M("60.00"), M("10.00"), M("50.00"), M("50.00"))
    assert first.first_items == ["A", "B", "C", "D", "E"] and (first.more_items, first.more_dues) == (1, 2)
    assert first.first_dues == [D(2026, 4, 5), D(2026, 5, 5), D(2026, 6, 5)]
    assert (first.duplicate, second.duplicate) == (False, True)


def test_terms(spark, cards):
    count = {"parcelado": False, "quantidade_parcelas": 4}
    replies = _replies(spark, BASE | count, BASE | count | {"metodo_pagamento": "Boleto"},
                       BASE | count | {"metodo_pagamento": "Crédito", "cartao": {"banco": "VALE MAIS"}})
    found = normalize_terms(receipt_transactions(replies), cards).orderBy("message_id").collect()
    assert [(r.payment_method, r.installment_count, r.is_installment, r.prepaid) for r in found] == [
        ("Pix", 1, False, False), ("Boleto", 4, False, False), ("Cartão de Benefício/Pré-pago", 1, False, True)]


def test_similar_receipts_without_a_number(spark):
    bare = BASE | {"numero_nota": None}
    replies = _replies(spark, bare, bare, bare | {"valor_total": 7}, BASE)
    stored = spark.createDataFrame([(1, "loja azul", M("7.00"), D(2026, 3, 1))],
                                   "account_id bigint, location_name string, total_amount decimal(18,2), transaction_date date")
    found = flag_similar(receipt_transactions(replies), stored, AS_OF).collect()
    assert {r.message_id: r.similar for r in found} == {1: False, 2: True, 3: True}


def test_defaults_of_empty_receipts(spark):
    receipts = receipt_transactions(_replies(spark, {"itens": [{}]}))
    tx, item = shred_transactions(receipts).first(), shred_items(receipts).first()
    assert (tx.transaction_type, tx.location_name, tx.status, tx.payment_method, tx.total_amount, tx.installment_count, tx.n_items) \
        == ("DESPESA", "DESCONHECIDO", "Ativa", "", M("0.00"), 1, 1)
    assert (item.description, item.brand, item.unit_price, item.quantity) == ("PRODUTO DESCONHECIDO", "", M("0.00"), M("1.000"))


def test_extraction_records(spark):
    record = {"cabecalho": {"local": "Loja", "quantidade_parcelas": "3", "recorrente": False, "valor_total": "9.5"},
              "itens": [{"nome": "Copo", "valor_unitario": 0}, {"nome": "Prato", "valor_unitario": 9.5}]}
    found = conform_extraction(_replies(spark, record, stage=1)).first()
    assert (found.location_name, found.total, found.installment_count, found.is_installment) == ("Loja", M("9.50"), 3, True)
    assert found.item_names == ["Copo (Brinde)", "Prato"]


def test_reviews_stream_resumes_and_runs_again(spark, cards, stored, tmp_path):
    messages = _messages(spark, "a", "b", "c")
    replies = _replies(spark, *[BASE | {"numero_nota": str(n)} for n in (1, 2, 3)])
    ledger = {n: spark.createDataFrame([], s) for n, s in LEDGER_SCHEMAS.items()} | {"credit_cards": cards}
    inbox = str(tmp_path / "inbox")

    def run(folder, checkpoint):
        rows = stream_reviews(spark, inbox, messages, replies, ledger, str(tmp_path / folder), str(tmp_path / checkpoint))
        return sorted(r.invoice_number for r in rows.collect())

    _reviews(spark, (1, "decision", "sim"), (2, "decision", "não")).write.mode("append").parquet(inbox)
    assert run("ledger", "done") == ["1"]
    _reviews(spark, (1, "decision", "sim"), (3, "decision", "sim")).write.mode("append").parquet(inbox)
    assert run("ledger", "done") == ["1", "3"]
    # A lost checkpoint makes the first batch run again.
    assert run("again", "first") == run("again", "second") == ["1", "3"]


def test_a_cancel_drops_what_the_account_has_waiting(spark, cards, stored):
    receipts = [BASE | {"numero_nota": str(i)} for i in range(1, 5)]
    answers = _reviews(spark, (1, "decision", "sim"), (2, "cancel", "x"), (3, "decision", "sim"), (9, "decision", "sim"))
    late = spark.createDataFrame([(1, 4, "later", False, T0 + dt.timedelta(hours=2))], SCHEMAS["messages"])
    approved = spark.createDataFrame([(1, 99, 4, "decision", "sim", T0 + dt.timedelta(hours=9))], SCHEMAS["reviews"])
    new = ingest_receipts(_messages(spark, "a", "b", "c").union(late), _replies(spark, *receipts), answers.union(approved), stored, cards, as_of=AS_OF)
    # The first was decided before the cancel and the last arrived after it.
    assert sorted(r.invoice_number for r in new["transactions"].collect()) == ["1", "4"]


def test_receipts_wait_for_late_replies_and_answers(spark, cards, tmp_path):
    receipts = [BASE | {"numero_nota": str(i)} for i in range(1, 7)]
    receipts[3] = receipts[3] | {"metodo_pagamento": ""}
    everything = {
        "messages": _messages(spark, *"abcdef").collect(), "model_replies": _replies(spark, *receipts).collect(),
        "reviews": _reviews(spark, (1, "decision", "sim"), (4, "decision", "sim"), (6, "decision", "não"), (5, "cancel", "x"), (2, "decision", "sim"),
                            (4, "method", "Pix"), (3, "decision", "não")).collect()}
    # Each batch: (table, rows). Replies come before and after their messages, and facts after the approval.
    batches = [[("messages", [0, 1, 2, 3]), ("model_replies", [5])], [("model_replies", [3]), ("reviews", [0, 1]), ("messages", [4])],
               [("model_replies", [0, 1, 2]), ("messages", [5]), ("reviews", [2, 5])], [("model_replies", [4]), ("reviews", [3, 4, 6])]]
    tables = {n: spark.createDataFrame([], s) for n, s in LEDGER_SCHEMAS.items()} | {"credit_cards": cards}
    place = {n: str(tmp_path / n) for n in everything}
    for n in everything:
        spark.createDataFrame([], SCHEMAS[n]).write.parquet(place[n])
    found = []
    for batch in batches:
        for n, rows in batch:
            spark.createDataFrame([everything[n][i] for i in rows], SCHEMAS[n]).write.mode("append").parquet(place[n])
        ledger = stream_ingest(spark, *place.values(), tables, str(tmp_path / "ledger"), str(tmp_path / "checkpoint"))
        found.append(sorted(r.invoice_number for r in ledger.collect()))
    assert found == [[], [], ["1", "4"], ["1", "4"]]
    whole = ingest_receipts(*(spark.createDataFrame(everything[n], SCHEMAS[n]) for n in everything), tables["transactions"], cards)
    assert sorted(map(str, whole["transactions"].collect())) == sorted(map(str, ledger.collect()))
