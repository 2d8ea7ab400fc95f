"""Golden cases of the ledger rules, on small rows built here (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.dates import invoice_due_date
from ledgerlake.functions.text import report_name, strict_name
from ledgerlake.operators.cards import resolve_cards
from ledgerlake.operators.schedule import expand_installments
from ledgerlake.plans.cash_reports import (
    card_share,
    cash_projection,
    month_kpis_job,
    spend_breakdown_job,
    top_merchants_job,
)

D = dt.date


def test_name_forms(spark):
    df = spark.createDataFrame([("coca-cola 2l",), (" PADARIA SÃO JORGE ",), (None,), ("ﬁno  Café",), ("ＡＢＣ ½ 𝐱",)], "s string")
    rows = df.select(report_name(F.col("s")).alias("r"), strict_name(F.col("s")).alias("k")).collect()
    assert [tuple(r) for r in rows] == [
        ("Coca-Cola 2L", "Cocacola 2L"), ("Padaria Sao Jorge", "Padaria Sao Jorge"), (None, ""), ("Fino  Cafe", "Fino Cafe"),
        ("Abc 12 X", "Abc 12 X"),
    ]
    again = df.select(report_name(report_name(F.col("s"))).alias("r")).collect()
    assert [r.r for r in again] == [r[0] for r in rows]


def test_invoice_due_dates(spark):
    cases = [(D(2026, 3, 19), 20, 28, D(2026, 3, 28)), (D(2026, 3, 20), 20, 28, D(2026, 4, 28)),
             (D(2026, 3, 24), 25, 5, D(2026, 4, 5)), (D(2026, 3, 25), 25, 5, D(2026, 5, 5)),
             (D(2026, 12, 25), 25, 5, D(2027, 2, 5)), (D(2026, 2, 10), 20, 31, D(2026, 2, 28)),
             (D(2026, 2, 10), 0, 0, D(2026, 2, 10))]
    df = spark.createDataFrame([c[:3] for c in cases], "d date, c int, u int")
    got = [r[0] for r in df.select(invoice_due_date(F.col("d"), F.col("c"), F.col("u"))).collect()]
    assert got == [c[3] for c in cases]


TX = ("account_id bigint, id bigint, transaction_type string, transaction_date date, card_bank string, "
      "card_variant string, payment_method string, installment_count int, total_amount decimal(18,2)")
CARDS = "account_id bigint, id bigint, bank string, variant string, closing_day int, due_day int"


def test_schedules(spark):
    tx = spark.createDataFrame([
        (1, 1, "DESPESA", D(2026, 2, 10), "Inter", None, "Cartão de Crédito", 3, Decimal("90.00")),
        (1, 2, "DESPESA", D(2026, 3, 15), None, None, "Pix", 3, Decimal("100.00")),
        (1, 3, "DESPESA", D(2026, 1, 31), None, None, "cartao de credito", 1, Decimal("10.00")),
        (1, 4, "RECEITA", D(2026, 1, 10), None, None, "Pendente/Aberto", 1, Decimal("5.00")),
    ], TX)
    cards = spark.createDataFrame([(1, 10, "inter", "", 20, 31)], CARDS)
    rows = expand_installments(tx, cards, D(2026, 4, 15)).orderBy("transaction_id", "seq").collect()
    got = [(r.transaction_id, r.due_date, r.amount, r.payment_status) for r in rows]
    assert got == [
        (1, D(2026, 2, 28), Decimal("30.00"), "PENDING"), (1, D(2026, 3, 28), Decimal("30.00"), "PENDING"),
        (1, D(2026, 4, 28), Decimal("30.00"), "PENDING"),
        (2, D(2026, 3, 15), Decimal("33.33"), "PAID"), (2, D(2026, 4, 15), Decimal("33.33"), "PAID"),
        (2, D(2026, 5, 15), Decimal("33.33"), "PENDING"),
        (3, D(2026, 2, 28), Decimal("10.00"), "PENDING"),
        (4, D(2026, 1, 10), Decimal("5.00"), "PENDING"),
    ]


def test_card_resolution(spark):
    tx = spark.createDataFrame([(1, 1, "Cartão de Crédito Nubank", None), (2, 2, "Itau", None)],
                               "account_id bigint, id bigint, card_bank string, card_variant string")
    cards = spark.createDataFrame([(1, 10, "Nubank", None, 1, 8), (2, 20, "Itau", "Black", 25, 5),
                                   (2, 21, "Itau", "Gold", 25, 5)], CARDS)
    got = {r.id: (r.resolution, r.card_id) for r in resolve_cards(tx, cards).collect()}
    assert got == {1: ("RESOLVED", 10), 2: ("AMBIGUOUS", None)}


def test_projection_carries_earlier_months(spark):
    rows = [(1, D(2026, 3, 1), "RECEITA", Decimal("500.00")), (1, D(2026, 4, 1), "DESPESA", Decimal("200.00")),
            (1, D(2026, 5, 1), "RECEITA", Decimal("100.00"))]
    cash = spark.createDataFrame(rows, "account_id bigint, month date, transaction_type string, real_amount decimal(18,2)")
    cash = cash.withColumn("is_benefit", F.lit(False))
    got = [(r.month, r.balance) for r in cash_projection(cash, D(2026, 4, 1)).orderBy("month").collect()]
    assert got == [(D(2026, 4, 1), Decimal("300.00")), (D(2026, 5, 1), Decimal("400.00"))]


def test_position_within_parts_equals_one_window(spark):
    from pyspark.sql import Window

    from ledgerlake.operators.ranking import position_within

    df = spark.range(3000).select((F.col("id") % 3).alias("k"), "id", F.pmod(F.hash("id"), F.lit(97)).alias("v"))
    order = [F.col("v").desc(), F.col("id")]
    whole = Window.partitionBy("k")
    expected = df.select("*", F.count("*").over(whole).alias("n"), F.row_number().over(whole.orderBy(*order)).alias("p"))
    found = position_within(df, ["k"], -F.floor(F.col("v") / 10), order, "p", totals={"n": F.count("*")})
    assert found.columns == expected.columns and sorted(found.collect()) == sorted(expected.collect())


def test_merchant_rules_match_whole_words(spark):
    from ledgerlake.operators.receipts import categorize_merchants

    # Rules and merchant names made up for the test.
    rules = spark.createDataFrame([(1, "Rodaê", "Mobilidade", "Corrida"), (2, "vaijá", "Mobilidade", "Corrida"),
                                   (1, "VaiJá Corridas", "Mobilidade", "App"), (3, "net", "Casa", "Internet"),
                                   (3, "flix.tv", "Lazer", "Streaming"), (3, "Ánet", "Casa", "Tie")],
                                  "priority int, keyword string, macro string, category string")
    tx = spark.createDataFrame([(1, 1, "RODAÊ viagens"), (1, 2, "Vaijá Corridas Ltda"), (1, 3, "Planeta"),
                                (1, 4, "Net-Casa"), (1, 5, "flixXtv"), (1, 6, "flix.tv"), (1, 7, None),
                                (1, 8, "Ánet net")],
                               "account_id bigint, id bigint, location_name string")
    got = {r.id: (r.rule_keyword, r.category) for r in categorize_merchants(tx, rules).collect()}
    assert got == {1: ("Rodaê", "Corrida"), 2: ("VaiJá Corridas", "App"), 4: ("net", "Internet"),
                   6: ("flix.tv", "Streaming"), 8: ("net", "Internet")}


def test_percentages_round_once(spark):
    rows = spark.createDataFrame([(1, D(2026, 3, 1), "DESPESA", False, "Lua", "", Decimal("30500000000.01")),
                                  (1, D(2026, 3, 1), "DESPESA", False, "Sol", "", Decimal("69500000000.02"))],
                                 "account_id bigint, month date, transaction_type string, is_benefit boolean, card_bank string, "
                                 "card_variant string, real_amount decimal(18,2)")
    assert {r.card: r.share for r in card_share(rows, D(2026, 3, 1)).collect()} == {"Lua": 30.5, "Sol": 69.5}


def test_month_filter_reaches_the_scan(spark, sf001, capsys):
    for job in (month_kpis_job, spend_breakdown_job, top_merchants_job):
        job(spark, sf001).explain("formatted")
        assert "EqualTo(month,03/2026)" in capsys.readouterr().out
