"""Outcomes of messages and altered amounts, on rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from ledgerlake.plans.checks import check_enrichment, trace_messages
from ledgerlake.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 4, 1, 12)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_every_outcome_of_a_message(spark):
    receipt = json.dumps({"transacoes": [{"valor_total": 5}]})
    # Account 1 cancels at hour 5; account 2 never does.
    messages = [(1, 1, "a", False, _at(0)), (1, 2, "b", False, _at(1)), (1, 3, "c", False, _at(6)), (1, 4, None, False, _at(0)), (1, 5, "e", False, _at(4)),
                (2, 6, "f", False, _at(0)), (2, 7, "g", False, _at(0)), (2, 8, "h", False, _at(0)), (2, 9, "i", False, _at(0)), (2, 9, "i", False, _at(0)),
                (2, 10, "j", False, _at(0)), (1, 11, "k", False, dt.datetime(2026, 3, 30))]
    parsed = [(a, m, 1, 2, receipt, None, _at(1)) for a, m in ((1, 1), (1, 2), (1, 3), (2, 6), (2, 7))]
    failed = [(2, 8, n, 1, None, "timeout", _at(n)) for n in range(1, 6)] + [(2, 9, 1, 1, None, "timeout", _at(1))]
    reviews = [(1, 1, 1, "decision", "sim", _at(3)), (1, 2, 2, "cancel", "x", _at(5)), (1, 3, 2, "decision", "sim", _at(8)),
               (2, 4, 6, "decision", "sim", _at(1)), (2, 5, 6, "decision", "não", _at(2)), (1, 6, 77, "cancel", "x", dt.datetime(2026, 4, 9))]
    found = trace_messages(spark.createDataFrame(messages, SCHEMAS["messages"]), spark.createDataFrame(parsed + failed, SCHEMAS["model_replies"]),
                           spark.createDataFrame(reviews, SCHEMAS["reviews"]))
    assert {r.message_id: tuple(r)[2:] for r in found.collect()} == {
        1: ("APPROVED", 1, _at(3)), 2: ("CANCELLED", 1, _at(5)), 3: ("CANCELLED", 1, dt.datetime(2026, 4, 9)), 4: ("REFUSED", 0, None),
        5: ("CANCELLED", 0, _at(5)), 6: ("REJECTED", 1, _at(2)), 7: ("IN_REVIEW", 1, None), 8: ("DEAD", 5, None), 9: ("RETRY", 1, None),
        10: ("WAITING", 0, None), 11: ("CANCELLED", 0, _at(5))}
    assert found.count() == 11


def test_amounts_that_the_second_stage_changed(spark):
    first = lambda **h: json.dumps({"cabecalho": {"valor_total_bruto": 10, "desconto_total": "1", "valor_total": 9} | h})
    second = lambda *txs: json.dumps({"transacoes": [{"valor_original": 10, "desconto_aplicado": 1, "valor_total": "9.00"} | t for t in txs]})
    pairs = [(first(), second({})), (first(), second({"valor_total": 8.99})), (first(desconto_total=None), second({"desconto_aplicado": "x"})),
             (first(valor_total=18, valor_total_bruto=20), second({}, {})), (first(recorrente=True), second({"valor_total": 1})),
             (first(), second({"valor_total": 1, "recorrente": True})), (first(), None), (None, second({}))]
    rows = [(1, i, 1, stage, text, None, T0) for i, pair in enumerate(pairs) for stage, text in enumerate(pair, 1) if text]
    found = check_enrichment(spark.createDataFrame(rows, SCHEMAS["model_replies"])).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(1, "TOTAL", Decimal("9.00"), Decimal("8.99")), (3, "DISCOUNT", Decimal("1.00"), Decimal("2.00"))]
