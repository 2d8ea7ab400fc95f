"""Receipt ingest: from admitted messages and model replies to new ledger rows.

Replies are parsed once into one row per receipt. The message, the reviewers'
answers and the card registry are joined to that row, and every repair is a
column on it, so no step reads the replies again.

A receipt is stored when it lacks no fact, a reviewer approved it and did not
cancel, and its invoice number is new; of approved receipts with one number the
first is stored. New ids are 64-bit hashes of (account, message, position, copy),
so running the job again on the same input gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DEFAULT_AS_OF
from ledgerlake.functions.text import contains_any, is_credit
from ledgerlake.operators.cards import pick_cards, with_card
from ledgerlake.operators.receipts import (
    KEY,
    apply_reviews,
    categorize_merchants,
    is_true,
    receipt_date,
    repaired_price,
    spread_cancels,
    with_allowed,
    with_invoice_status,
    with_recurrence,
    with_similar,
    with_terms,
    with_totals,
)
from ledgerlake.operators.schedule import expand_installments, first_due_date
from ledgerlake.session import materialize
from ledgerlake.sources.intake import intake_messages
from ledgerlake.sources.ledger_io import LEDGER_TABLES, append_rows, snapshot_root, write_ledger
from ledgerlake.sources.replies import blank_to_null, leaf, receipt_transactions, shred_items, shred_transactions
from ledgerlake.sources.tables import read_table, read_tables

MONEY = "decimal(18,2)"
MESSAGE = ["account_id", "message_id"]
NULL_WORDS = ("null", "none", "não informado", "nao informado", "desconhecido", "")
METHOD_WORDS = ("pix", "dinheiro", "conta", "poupança", "crédito", "credito", "débito", "debito", "cartão", "cartao",
                "benefício", "financiamento", "boleto", "aberta", "aberto", "pendente")
CARD_WORDS = ("cartão", "cartao", "crédito", "credito", "débito", "debito", "benefício", "beneficio")


def _arrivals(messages: DataFrame) -> DataFrame:
    """One row per message, however often it was delivered."""
    return messages.groupBy("account_id", F.col("id").alias("message_id")).agg(
        F.min("received_text").alias("received_text"), F.bool_or("is_pdf").alias("is_pdf"), F.min("created_at").alias("created_at"))


def _answers(reviews: DataFrame, credit_cards: DataFrame, as_of) -> DataFrame:
    """Reviewers' latest answers per message, as columns ``rv_*``, with the registered card that they chose."""
    rows = apply_reviews(reviews, as_of).withColumnRenamed("receipt_id", "message_id")
    rows = rows.withColumns({c: blank_to_null(F.col(c)) for c in ("method", "location", "card")})
    picked = pick_cards(rows.select(*MESSAGE, "card").filter("card IS NOT NULL"), credit_cards)
    rows = rows.join(picked, MESSAGE, "left")
    return rows.select(*MESSAGE, *[F.col(c).alias(f"rv_{c}") for c in rows.columns if c not in MESSAGE])


def _with_registered_card(rows: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Add the card used: the reviewer's choice, else the one that the receipt names.

    A registered card is stored in the registry's spelling, so one invoice is never
    split by spelling. Any other keeps the name given, its first word as the bank.
    """
    asked = F.col("rv_card").isNotNull()
    rows = rows.withColumns({
        "card_bank": F.when(~asked, blank_to_null(F.col("tx.cartao.banco"))),
        "card_variant": F.when(~asked, F.col("tx.cartao.variante")),
    })
    rows = with_card(rows, credit_cards).withColumn("card_id", F.when(asked, F.col("rv_card_id")).otherwise(F.col("card_id")))
    registry = credit_cards.groupBy("account_id", F.col("id").alias("card_id")).agg(
        F.min(F.struct("bank", "variant", "closing_day", "due_day")).alias("_card"))
    words = F.split("rv_card", " ", 2)
    known = F.col("_card").isNotNull()
    return rows.join(registry, ["account_id", "card_id"], "left").withColumns({
        "card_bank": F.when(known, F.col("_card.bank")).when(asked, words[0]).otherwise(F.col("card_bank")),
        "card_variant": F.when(known, F.col("_card.variant")).when(asked, F.get(words, F.lit(1))).otherwise(F.col("card_variant")),
        "closing_day": F.col("_card.closing_day"), "due_day": F.col("_card.due_day"),
    }).drop("_card", "resolution")


def _missing_fact() -> Column:
    """The first fact that a receipt still lacks, or READY."""
    method = F.lower(F.trim(F.coalesce(F.col("payment_method"), F.lit(""))))
    place = F.lower(F.trim(F.col("location_name")))
    is_pdf = F.coalesce(F.col("is_pdf"), F.lit(False))
    dated = F.col("rv_first_date").isNotNull() | is_credit(method)
    later = method.contains("financiamento") | (method.contains("boleto") & (F.col("installment_count") > 1)) \
        | is_true(F.col("tx.recorrente"))
    return (
        F.when((is_pdf & F.col("rv_method").isNull()) | method.isin(list(NULL_WORDS)) | ~contains_any(method, METHOD_WORDS),
               "NEED_METHOD")
        .when(place.isin(list(NULL_WORDS)) | place.contains("desconhecido"), "NEED_LOCATION")
        .when(contains_any(method, CARD_WORDS) & F.col("card_id").isNull(), "NEED_CARD")
        .when(is_pdf & (F.col("transaction_type") != "RECEITA") & F.col("rv_installment_count").isNull(), "NEED_COUNT")
        .when(later & ~dated, "NEED_FIRST_DATE")
        .otherwise("READY")
    )


def receipt_facts(receipts: DataFrame, messages: DataFrame, reviews: DataFrame, credit_cards: DataFrame,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per receipt with all that its ledger rows need; reviewers' answers replace the model's.

    Answers come first, so the rules for prepaid cards and cash apply to the method
    that the reviewer gave. ``label`` is the first fact still missing, or READY. The
    total, gross and every item price of a recurring receipt become its monthly value;
    with several items the gap shows as a discount.
    """
    rows = shred_transactions(receipts, "tx").join(_arrivals(messages), MESSAGE, "left")
    rows = _with_registered_card(rows.join(_answers(reviews, credit_cards, as_of), MESSAGE, "left"), credit_cards)
    rows = rows.withColumns({
        "payment_method": F.coalesce("rv_method", "payment_method"),
        "location_name": F.coalesce(F.upper("rv_location"), "location_name"),
        "installment_count": F.greatest(F.lit(1), F.coalesce("rv_installment_count", "installment_count")),
        "is_installment": F.coalesce(F.col("rv_installment_count") > 1, is_true(F.col("tx.parcelado"))),
    })
    rows = with_recurrence(with_totals(with_terms(rows.withColumn("label", _missing_fact()))))
    month = F.col("monthly_value")
    items_sum = (month * F.col("n_items")).cast(MONEY)
    gap = (month > 0) & (items_sum - month > F.coalesce(F.col("tx.desconto_aplicado").try_cast("decimal(38,10)"), F.lit(0)))
    recurring = F.col("month_count").isNotNull()
    date = receipt_date(leaf(F.col("tx.dt_transacao")), as_of)[0]
    return rows.withColumns({
        "transaction_date": F.when(recurring, F.coalesce(F.col("rv_first_date"), date)).otherwise(date),
        "first_date": F.when(~recurring, F.col("rv_first_date")),
        "installment_count": F.when(recurring, F.lit(1)).otherwise(F.col("installment_count")),
        "total_amount": F.when(recurring, month).otherwise(F.col("total")),
        "original_amount": F.when(recurring, F.when(gap, items_sum).otherwise(month)).otherwise(F.coalesce("gross", "total")),
        "discount_applied": F.when(recurring & gap, items_sum - month).otherwise(F.col("discount")).cast(MONEY),
        "copies": F.coalesce(F.col("month_count"), F.lit(1)),
        "approved": F.coalesce(F.col("rv_approved"), F.lit(False)) & ~F.coalesce(F.col("rv_cancelled"), F.lit(False)),
    })


def _facts(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "model_replies", "messages", "reviews", "credit_cards")
    return receipt_facts(receipt_transactions(t["model_replies"]), t["messages"], t["reviews"], t["credit_cards"])


def expand_recurrences(receipts: DataFrame, messages: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per monthly copy of each recurring receipt (one copy when the count is 1)."""
    firsts = apply_reviews(reviews, as_of).select("account_id", F.col("receipt_id").alias("message_id"), "first_date")
    rows = receipts.filter(is_true(F.col("tx.recorrente"))).join(_arrivals(messages), MESSAGE, "left").join(firsts, MESSAGE, "left")
    first = F.coalesce(F.col("first_date"), receipt_date(leaf(F.col("tx.dt_transacao")), as_of)[0])
    rows = with_recurrence(rows).select(*KEY, first.alias("_first"), "monthly_value",
                                        F.explode(F.sequence(F.lit(0), F.col("month_count") - 1)).alias("copy"))
    return rows.select(*KEY, "copy", F.add_months("_first", F.col("copy")).alias("transaction_date"),
                       F.col("monthly_value").alias("total_amount"), F.lit(1).alias("installment_count"))


def expand_recurrences_job(spark: SparkSession, root: str) -> DataFrame:
    return expand_recurrences(receipt_transactions(read_table(spark, root, "model_replies")),
                              read_table(spark, root, "messages"), read_table(spark, root, "reviews"))


def triage_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    """The first fact still missing before each receipt can be stored, or READY."""
    return _facts(spark, root).select(*KEY, "label")


def _new_id(*cols: str) -> Column:
    return F.abs(F.xxhash64(*cols))


def new_purchases(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases to store: approved, complete and not yet in the ledger; one row per month of a recurring receipt."""
    ready = with_invoice_status(facts.filter(F.col("approved") & (F.col("label") == "READY")), transactions)
    rows = ready.filter("invoice_status = 'NEW'").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return rows.withColumn("transaction_date", F.add_months("transaction_date", F.col("copy"))) \
        .withColumn("id", _new_id(*KEY, "copy"))


def waiting_receipts(messages: DataFrame, replies: DataFrame, reviews: DataFrame, credit_cards: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """``receipt_facts`` of admitted messages; a cancel counts for everything its account had waiting."""
    admitted = intake_messages(messages).filter("accepted").select("account_id", F.col("id").alias("message_id"))
    receipts = receipt_transactions(replies.join(admitted, MESSAGE, "left_semi"))
    return receipt_facts(receipts, messages, spread_cancels(reviews, messages), credit_cards, as_of)


def ingest_receipts(messages: DataFrame, replies: DataFrame, reviews: DataFrame, transactions: DataFrame,
                    credit_cards: DataFrame, merchant_rules: DataFrame | None = None, taxonomy: DataFrame | None = None,
                    as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """New transactions, items and installments of all messages."""
    facts = waiting_receipts(messages, replies, reviews, credit_cards, as_of)
    return store_receipts(facts, transactions, credit_cards, merchant_rules, taxonomy, as_of)


def store_receipts(facts: DataFrame, transactions: DataFrame, credit_cards: DataFrame, merchant_rules: DataFrame | None = None,
                   taxonomy: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """New transactions, items and installments of the receipts that are complete and approved.

    The purchases are written once to the shared checkpoint folder; the three tables
    are read from there. With ``merchant_rules``, expenses at known merchants take
    their fixed category. With ``taxonomy``, an item's category pair that it does
    not allow is left blank, to be categorized later.
    """
    rows = materialize(new_purchases(facts, transactions), "purchases")
    fixed = {"macro": F.lit(None).cast("string"), "category": F.lit(None).cast("string")}
    if merchant_rules is None:
        rows = rows.withColumns(fixed)
    else:
        rules = categorize_merchants(rows.filter("transaction_type = 'DESPESA'"), merchant_rules).drop("rule_keyword")
        rows = rows.join(rules, ["account_id", "id"], "left")
    new_tx = rows.select(
        "account_id", "id", "transaction_type", "invoice_number", F.col("tx.serie_nota").alias("invoice_serial"),
        "transaction_date", "card_bank", "card_variant", "location_name", F.col("tx.local_compra.tipo").alias("location_type"),
        "status", "original_amount", "discount_applied", "total_amount",
        F.coalesce(F.upper("macro"), "macro_category").alias("macro_category"), "payment_method",
        (F.col("installment_count") > 1).alias("is_installment"), "installment_count", "created_at",
    )
    recurring = F.col("monthly_value").isNotNull()
    items = shred_items(
        rows, F.col("id").alias("transaction_id"), "transaction_type", "macro", "category", "monthly_value",
        F.when(recurring, F.col("monthly_value")).otherwise(repaired_price(F.col("it"), F.col("total"))).alias("price"),
    ).withColumns({
        "id": _new_id("transaction_id", "item_number"), "item_type": F.lit("PRODUTO"),
        "item_number": F.col("item_number").cast("string"), "unit_price": F.col("price"),
        "quantity": F.when(recurring, F.lit(1)).otherwise(F.col("quantity")).cast("decimal(10,3)"),
        "cat_macro": F.coalesce(F.upper("macro"), "cat_macro"), "cat_category": F.coalesce(F.upper("category"), "cat_category"),
    })
    if taxonomy is not None:
        items = with_allowed(items, taxonomy).withColumns(
            {c: F.when(F.col("allowed"), F.col(c)).otherwise("") for c in ("cat_macro", "cat_category")})
    new_items = items.select(
        "account_id", "id", "transaction_id", "item_type", "item_number", "product_code", "description", "brand",
        "unit_price", "quantity", "cat_macro", "cat_category", "cat_subcategory", "cat_product")
    schedule = expand_installments(rows.drop("closing_day", "due_day", "card_id"), credit_cards, as_of, first_date_col="first_date")
    new_installments = schedule.select(
        "account_id", _new_id("transaction_id", "seq").alias("id"), "transaction_id",
        F.date_format("month", "MM/yyyy").alias("month"), "due_date", "amount", "payment_status", "payment_date",
        "paid_amount",
    )
    return {"transactions": new_tx, "transaction_items": new_items, "installments": new_installments}


def ingest_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger with all new rows as one snapshot and return the new transactions."""
    ledger = read_tables(spark, root, *LEDGER_TABLES)
    t = read_tables(spark, root, "messages", "model_replies", "reviews", "merchant_rules", "taxonomy")
    new = ingest_receipts(t["messages"], t["model_replies"], t["reviews"], ledger["transactions"], ledger["credit_cards"],
                          t["merchant_rules"], t["taxonomy"])
    write_ledger(append_rows(ledger, new), snapshot_root(spark))
    return new["transactions"]


def receipt_preview(facts: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF, n_items: int = 5,
                    n_dues: int = 3) -> DataFrame:
    """Review table: amounts, projected recurring total, first items and dues, leftovers and duplicate flag."""
    rows = with_similar(with_invoice_status(facts, transactions), transactions, as_of)
    items = F.transform(F.coalesce(F.col("tx.itens"), F.array()),
                        lambda it: F.coalesce(blank_to_null(F.upper(leaf(it["item"]))), F.lit("PRODUTO DESCONHECIDO")))
    rows = rows.withColumns({
        "_items": items, "_due": first_due_date(F.col("transaction_date"), F.col("payment_method"), F.col("closing_day"),
                                                F.col("due_day"), F.col("first_date"))})
    shown = F.sequence(F.lit(0), F.least(F.col("installment_count"), F.lit(n_dues)) - 1)
    return rows.select(
        *KEY, F.col("original_amount").alias("gross"), F.col("discount_applied").alias("discount"),
        F.col("total_amount").alias("net"),
        (F.col("total_amount") * F.col("copies")).cast("decimal(28,2)").alias("projected_total"),
        F.slice("_items", 1, n_items).alias("first_items"),
        F.transform(shown, lambda k: F.add_months(F.col("_due"), k)).alias("first_dues"),
        F.greatest(F.size("_items") - n_items, F.lit(0)).alias("more_items"),
        F.greatest(F.col("installment_count") - n_dues, F.lit(0)).alias("more_dues"),
        ((F.col("invoice_status") != "NEW") | F.coalesce(F.col("similar"), F.lit(False))).alias("duplicate"),
        (F.col("monthly_value").isNotNull() & (F.col("n_items") > 1)).alias("multi_item_recurrence"),
    )


def receipt_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_preview(_facts(spark, root), read_table(spark, root, "transactions"))
