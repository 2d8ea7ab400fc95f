"""Golden cases for reply parsing, receipt repair, intake and page text.

Replies, messages and pages below are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.failures import quarantine_failures
from ledgerlake.operators.receipts import (
    apply_reviews,
    clean_dates,
    drop_known_invoices,
    reconcile_totals,
    repair_items,
    repair_recurrence,
    spread_cancels,
)
from ledgerlake.sources.intake import intake_messages, pages_to_text
from ledgerlake.sources.replies import is_json_object, parse_payloads, receipt_transactions

REPLIES = ("account_id bigint, message_id bigint, attempt int, stage int, reply_text string, error string, "
           "replied_at timestamp_ntz")
T0 = dt.datetime(2026, 4, 1, 12, 0)


def _reply(spark, txs, message_id=1, wrap="Segue o JSON:\n```json\n{}\n```"):
    body = json.dumps({"sucesso": True, "transacoes": txs}, ensure_ascii=False)
    return spark.createDataFrame([(1, message_id, 1, 2, wrap.format(body), None, T0)], REPLIES)


def test_parse_payloads_repairs_comments_and_literals(spark):
    rows = [
        (1, 1, 1, 2, 'ok {"a": True, // comentario\n "b": "http://x", "transacoes": [{}, {}]} fim', None, T0),
        (1, 2, 1, 2, "sem json aqui", None, T0),
        (1, 3, 1, 2, '{"a": 1', None, T0),
        (1, 4, 1, 2, '{"a": None,"b":False}', None, T0),
    ]
    got = {r.message_id: (r.parsed, r.n_transactions) for r in parse_payloads(spark.createDataFrame(rows, REPLIES)).collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None), 4: (True, None)}


def test_reconcile_and_repair_items(spark):
    items = [{"item": "Café", "valor_unitario": 30, "quantidade": 2}, {"item": "Pão", "valor_unitario": 50, "quantidade": 1}]
    r = receipt_transactions(_reply(spark, [{"valor_total": 100, "desconto_aplicado": 0, "itens": items}]))
    row = reconcile_totals(r).collect()[0]
    assert (row.items_sum, row.total, row.gross, row.discount) == (Decimal("110.00"), Decimal("100.00"),
                                                                   Decimal("110.00"), Decimal("10.00"))
    r0 = receipt_transactions(_reply(spark, [{"valor_total": 0, "itens": items}]))
    row0 = reconcile_totals(r0).collect()[0]
    assert (row0.total, row0.discount) == (Decimal("110.00"), Decimal("0.00"))
    gifts = [{"item": "Café", "valor_unitario": 0, "quantidade": 3}, {"item": "Caneca (Brinde)", "valor_unitario": 5,
                                                                      "quantidade": 1}]
    rg = receipt_transactions(_reply(spark, [{"valor_total": 90, "itens": gifts}]))
    got = [(x.item_number, x.is_gift, x.unit_price) for x in repair_items(rg).orderBy("item_number").collect()]
    assert got == [(1, False, Decimal("30.00")), (2, True, Decimal("0.00"))]


def test_recurrence_from_text(spark):
    r = receipt_transactions(_reply(spark, [{"valor_total": 360, "recorrente": True, "quantidade_parcelas": 1,
                                             "itens": [{"item": "Academia", "valor_unitario": 60, "quantidade": 1}]}]))
    msgs = spark.createDataFrame([(1, 1, "60 reais por 6 meses", False, T0)],
                                 "account_id bigint, id bigint, received_text string, is_pdf boolean, created_at timestamp_ntz")
    row = repair_recurrence(r, msgs).collect()[0]
    assert (row.month_count, row.monthly_value) == (6, Decimal("60.00"))


def test_dates_and_known_invoices(spark):
    txs = [{"dt_transacao": "05/03", "numero_nota": "77"}, {"dt_transacao": "5/3/2026", "numero_nota": "88"},
           {"dt_transacao": "31/02/2026", "numero_nota": "88"}, {"dt_transacao": "null", "numero_nota": "null"}]
    r = receipt_transactions(_reply(spark, txs))
    got = [(x.transaction_date, x.defaulted) for x in clean_dates(r, dt.date(2026, 4, 15)).orderBy("tx_pos").collect()]
    assert got == [(dt.date(2026, 3, 5), False), (dt.date(2026, 3, 5), False), (dt.date(2026, 4, 15), True),
                   (dt.date(2026, 4, 15), True)]
    stored = spark.createDataFrame([(1, "77")], "account_id bigint, invoice_number string")
    status = [x.status for x in drop_known_invoices(r, stored).orderBy("tx_pos").collect()]
    assert status == ["KNOWN", "NEW", "REPEAT", "NEW"]


def test_reviews_latest_answer_wins(spark):
    rows = [(1, 1, 5, "method", "não paguei", T0), (1, 2, 5, "count", "3x", T0), (1, 3, 5, "decision", "SIM ", T0),
            (1, 4, 5, "decision", "sim", T0 + dt.timedelta(hours=1)), (1, 5, 5, "first_date", "10/05", T0),
            (1, 5, 5, "first_date", "10/05", T0)]
    df = spark.createDataFrame(rows, "account_id bigint, action_id bigint, receipt_id bigint, field string, "
                                     "answer string, created_at timestamp_ntz")
    r = apply_reviews(df, dt.date(2026, 4, 15)).collect()[0]
    assert (r.method, r.installment_count, r.approved, r.first_date, r.cancelled) == (
        "Pendente/Aberto", 3, True, dt.date(2026, 5, 10), False)


def test_intake_and_pages(spark):
    msgs = spark.createDataFrame([
        (1, 1, "https://nota.example/q", False, T0), (1, 1, "https://nota.example/q", False, T0),
        (1, 2, "veja http://x", False, T0), (1, 3, "  ", True, T0), (2, 4, "oi", False, T0),
    ], "account_id bigint, id bigint, received_text string, is_pdf boolean, created_at timestamp_ntz")
    got = {(r.id, r.kind, r.accepted) for r in intake_messages(msgs, [1]).collect()}
    assert got == {(1, "URL", True), (2, "TEXT", True), (3, "PDF", False)}
    html = ("<html><head><style>p{}</style><script>var a='</p>';</script></head><!-- nota -->"
            "<body><p>Total&nbsp;R$ 10</p>\n  <p>Caf&eacute; &amp; P&#227;o</p>\n\n</body></html>")
    pages = spark.createDataFrame([(1, "u", html), (2, "v", None)], "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in pages_to_text(pages).collect()}
    assert got == {1: "Total R$ 10\nCafé & Pão", 2: None}


def test_dead_letters(spark):
    rows = [(1, 1, a, 1, None, "429 rate limit, try again in 1m30.5s", T0) for a in (1, 2)]
    rows += [(1, 2, a, 1, None, "timeout", T0) for a in range(1, 6)]
    rows += [(1, 3, 1, 1, None, "timeout", T0), (1, 3, 2, 2, "{}", None, T0)]
    got = {r.message_id: (r.failures, r.error_class, r.state, r.retry_after_s)
           for r in quarantine_failures(spark.createDataFrame(rows, REPLIES)).collect()}
    assert got == {1: (2, "RATE_LIMIT", "RETRY", 105), 2: (5, "OTHER", "DEAD", None)}


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), ('{"a":"x\ny"}', True), ("{}", True), ('{"a":1} e depois {"b":2}', False), ('{"a":1}}', False),
    ('{"a":1},{"b":2}', False), ('{"a":[1,2}', False), (None, False), ('{"a":NaN}', False), ('{"a":[-Infinity]}', False), ('{"a":"NaN"}', True),
])
def test_only_one_json_object_is_valid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t")))
    assert row.first()[0] is valid


def test_cancel_drops_all_that_its_account_has_waiting(spark):
    at = lambda hour: dt.datetime(2026, 4, 1, hour)
    messages = spark.createDataFrame([(1, 10, at(1)), (1, 11, at(2)), (1, 12, at(3)), (1, 13, at(9)), (2, 14, at(1))],
                                     "account_id bigint, id bigint, created_at timestamp_ntz")
    reviews = spark.createDataFrame([
        (1, 1, 10, "cancel", "x", at(5)), (1, 2, 11, "decision", "sim", at(4)), (1, 3, 12, "decision", "sim", at(6)),
    ], "account_id bigint, action_id bigint, receipt_id bigint, field string, answer string, created_at timestamp_ntz")
    found = {r.receipt_id: (r.approved, r.cancelled) for r in apply_reviews(spread_cancels(reviews, messages)).collect()}
    assert found == {10: (False, True), 11: (True, False), 12: (True, True)}
