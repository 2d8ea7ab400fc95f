"""Properties of schedules, settlement and per-account reports."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.schedule import expand_installments
from ledgerlake.plans import cash_reports as cr
from ledgerlake.sources.tables import read_table
from tests.oracle import normalized

TX = ("account_id bigint, id bigint, transaction_type string, transaction_date date, card_bank string, "
      "card_variant string, payment_method string, installment_count int, total_amount decimal(18,2)")
CARDS = "account_id bigint, id bigint, bank string, variant string, closing_day int, due_day int"

purchases = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=10_000_000).map(lambda c: Decimal(c) / 100),
        st.integers(min_value=0, max_value=48),
        st.sampled_from(["Pix", "Cartão de Crédito", "Boleto", "Pendente/Aberto", None]),
        st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2026, 12, 31)),
    ),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(purchases)
def test_installments_add_up_to_the_total(spark, rows):
    tx = spark.createDataFrame(
        [(1, i, "DESPESA", d, "Inter" if "Cr" in (m or "") else None, None, m, n, total)
         for i, (total, n, m, d) in enumerate(rows)], TX)
    cards = spark.createDataFrame([(1, 1, "inter", "", 20, 5)], CARDS)
    sums = {r.transaction_id: (r.s, r.n) for r in expand_installments(tx, cards).groupBy("transaction_id").agg(
        F.sum("amount").alias("s"), F.count("*").alias("n")).collect()}
    for i, (total, n, _, _) in enumerate(rows):
        s, count = sums[i]
        assert count == max(1, n)
        assert abs(s - total) <= Decimal("0.005") * count


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sampled_from([4900000001, 5000000012, 5000000016, 5000000044]))
def test_accounts_do_not_affect_one_another(spark, sf001, account):
    inst = read_table(spark, sf001, "installments")
    tx = read_table(spark, sf001, "transactions")
    full = cr.month_kpis(cr.cash_ledger(inst, tx), cr.defaults.CASH_MONTH).filter(F.col("account_id") == account)
    alone = cr.month_kpis(cr.cash_ledger(inst.filter(F.col("account_id") == account),
                                         tx.filter(F.col("account_id") == account)), cr.defaults.CASH_MONTH)
    assert normalized(full.collect()) == normalized(alone.collect())
