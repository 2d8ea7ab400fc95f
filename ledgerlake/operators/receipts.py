"""Receipt repair, deduplication and review rules over parsed receipt transactions.

Input rows come from :func:`ledgerlake.sources.replies.receipt_transactions`:
one row per (account_id, message_id, tx_pos) with the raw receipt struct ``tx``.
Array work (item sums, gift detection, recurrence folds) uses higher-order
functions, which stay in the JVM; lookups against the stored ledger are
equi-joins on the account plus the matched values, so no receipt is compared
with every transaction of its account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DEFAULT_AS_OF, NULL_DATE_WORDS, as_date, day_first_date
from ledgerlake.functions.money import parse_brl_amount
from ledgerlake.functions.text import contains_any, fold_ascii, fold_ascii_sql, is_credit, trim_ws, trim_ws_sql
from ledgerlake.operators.cards import card_lookup
from ledgerlake.sources.replies import (
    blank_to_null,
    extraction_records,
    integer,
    leaf,
    money,
    number,
    receipt_transactions,
    shred_transactions,
)
from ledgerlake.sources.tables import read_table

MONEY = "decimal(18,2)"
KEY = ("account_id", "message_id", "tx_pos")

# Item names that mark a free gift.
GIFT_WORDS = ("brinde", "grátis", "gratis", "amostra", "bonificação")
# Methods that count as cash when equal to the whole (trimmed, lower-cased) method.
CASH_METHODS = ("débito", "debito", "pix", "dinheiro", "conta corrente", "poupança")
PREPAID_CREDIT_METHOD = "Cartão de Benefício/Pré-pago"


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return receipt_transactions(read_table(spark, root, "model_replies"))


def _missing_number(c: Column) -> Column:
    t = F.trim(c)
    return t.isNull() | (t == "") | (F.lower(t) == "null")


# ---------------------------------------------------------------------------
# Dates and amounts
# ---------------------------------------------------------------------------

def receipt_date(raw_text: Column, as_of=DEFAULT_AS_OF) -> tuple[Column, Column]:
    """(date, defaulted) for a trimmed day-first receipt date; bad or missing dates become ``as_of``."""
    a = as_date(as_of)
    raw = F.when(raw_text.rlike(r"^[0-9]{2}/[0-9]{2}\z"), F.concat(raw_text, F.lit("/"), F.year(a).cast("string"))) \
        .otherwise(raw_text)
    missing = raw.isNull() | (raw == "") | F.lower(raw).isin(list(NULL_DATE_WORDS)) | (F.length(raw) < 5)
    parsed = F.when(~missing, day_first_date(raw))
    return F.coalesce(parsed, a), parsed.isNull()


def clean_dates(receipts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = leaf(F.col("tx.dt_transacao"))
    date, defaulted = receipt_date(raw, as_of)
    return receipts.select(*KEY, raw.alias("raw"), date.alias("transaction_date"), defaulted.alias("defaulted"))


def clean_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_dates(_receipts(spark, root))


def clean_amounts(receipts: DataFrame) -> DataFrame:
    raw = F.col("tx.valor_total")
    amount = parse_brl_amount(raw)
    return receipts.select(*KEY, raw.alias("raw"), amount.alias("amount"), amount.isNotNull().alias("valid"))


def clean_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_amounts(_receipts(spark, root))


# ---------------------------------------------------------------------------
# Stage-1 conformance
# ---------------------------------------------------------------------------

def conform_extraction(replies: DataFrame) -> DataFrame:
    """Stage-1 extraction records mapped to the receipt shape, amounts unchanged."""
    rec = extraction_records(replies)
    h = F.col("payload.cabecalho")
    recurring = F.coalesce(F.lower(F.trim(h["recorrente"])) == "true", F.lit(False))
    count = F.coalesce(integer(h["quantidade_parcelas"]), F.lit(1))
    items = F.coalesce(F.col("payload.itens"), F.array())

    def tagged(it: Column) -> Column:
        zero = number(it["valor_unitario"]) == 0
        lacks = ~F.coalesce(it["nome"], F.lit("")).contains("(Brinde)")
        return F.when(F.coalesce(zero, F.lit(False)) & lacks, F.concat(it["nome"], F.lit(" (Brinde)"))).otherwise(it["nome"])

    return rec.select(
        "account_id", "message_id",
        h["local"].alias("location_name"), h["dt_transacao"].alias("raw_date"), h["numero_nota"].alias("invoice_number"),
        h["metodo_pagamento"].alias("method"),
        money(h["valor_total_bruto"]).alias("gross"), money(h["desconto_total"]).alias("discount"),
        money(h["valor_total"]).alias("total"),
        recurring.alias("recurring"), count.cast("int").alias("installment_count"),
        ((count > 1) & ~recurring).alias("is_installment"),
        F.size(items).cast("int").alias("n_items"),
        F.transform(items, tagged).alias("item_names"),
    )


def conform_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_extraction(read_table(spark, root, "model_replies"))


# ---------------------------------------------------------------------------
# Recurrence, totals and items
# ---------------------------------------------------------------------------

def _text_numbers(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(r"(\d+(?:[.,]\d+)?)"), 1)
    return F.transform(found, lambda s: F.replace(s, F.lit(","), F.lit(".")).try_cast("double"))


def _count_from_text(text: Column) -> Column:
    patterns = (r"(\d+)\s*(?:x|vezes)", r"(?:por|durante|ao longo de|há)\s+(\d+)\s*mes", r"(\d+)\s*mes")
    hits = [F.when(text.rlike(p), F.regexp_extract(text, p, 1).try_cast("int")) for p in patterns]
    return F.coalesce(*hits)


def is_true(leaf_text: Column) -> Column:
    """Whether a text leaf says true."""
    return F.coalesce(F.lower(F.trim(leaf_text)) == "true", F.lit(False))


def with_recurrence(receipts: DataFrame) -> DataFrame:
    """Add ``month_count`` and ``monthly_value``, read from the items and ``received_text``; NULL unless recurring."""
    recurring = is_true(F.col("tx.recorrente"))
    text = F.lower(F.coalesce(F.col("received_text"), F.lit("")))
    items = F.coalesce(F.col("tx.itens"), F.array())
    n0 = F.coalesce(integer(F.col("tx.quantidade_parcelas")), F.lit(1))
    first_qty = F.filter(items, lambda it: number(it["quantidade"]) > 1)
    from_items = number(F.try_element_at(first_qty, F.lit(1))["quantidade"]).cast("int")
    n1 = F.when(n0 <= 1, F.coalesce(from_items, n0)).otherwise(n0)
    n2 = F.when(n1 <= 1, F.coalesce(_count_from_text(text), n1)).otherwise(n1)
    rec = receipts.withColumn("_n", F.when(recurring, n2)).withColumn("_nums", F.when(recurring, _text_numbers(text)))
    v0 = F.coalesce(money(F.col("tx.valor_total")), F.lit(0).cast(MONEY))
    priced = F.filter(items, lambda it: F.coalesce(number(it["valor_unitario"]), F.lit(0)) > 0)

    def in_text(x: Column) -> Column:
        return F.exists(F.col("_nums"), lambda t: F.abs(t - x.cast("double")) < F.lit(1e-9))

    def step(v: Column, it: Column) -> Column:
        p = money(it["valor_unitario"])
        per = F.round(v / F.col("_n"), 2).cast(MONEY)
        return (
            F.when(in_text(per) & ~in_text(v), per)
            .when(F.abs(v - F.round(p * F.col("_n"), 2)) < 1, p)
            .otherwise(v)
            .cast(MONEY)
        )

    value = F.when(F.col("_n") > 1, F.aggregate(priced, v0, step)).otherwise(v0)
    return rec.withColumns({
        "month_count": F.when(recurring, F.greatest(F.lit(1), F.col("_n"))).cast("int"),
        "monthly_value": F.when(recurring, value).cast(MONEY),
    }).drop("_n", "_nums")


def repair_recurrence(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Month count and monthly value of recurring receipts, from items and the message text."""
    texts = messages.groupBy("account_id", F.col("id").alias("message_id")).agg(F.min("received_text").alias("received_text"))
    recurring = receipts.filter(is_true(F.col("tx.recorrente"))).join(texts, ["account_id", "message_id"], "left")
    return with_recurrence(recurring).select(*KEY, "month_count", "monthly_value")


def repair_recurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_recurrence(_receipts(spark, root), read_table(spark, root, "messages"))


def with_totals(receipts: DataFrame) -> DataFrame:
    """Add ``items_sum``, ``total``, ``gross`` and ``discount``: zero totals filled, an unexplained gap made a discount."""
    items = F.coalesce(F.col("tx.itens"), F.array())

    def line(it: Column) -> Column:
        return F.coalesce(number(it["valor_unitario"]), F.lit(0)) * F.coalesce(number(it["quantidade"]), F.lit(1))

    total_sum = F.aggregate(items, F.lit(0).cast("decimal(38,10)"), lambda acc, it: (acc + line(it)).cast("decimal(38,10)"))
    rows = receipts.select(
        "*",
        F.round(total_sum, 2).cast(MONEY).alias("items_sum"),
        F.coalesce(money(F.col("tx.valor_total")), F.lit(0).cast(MONEY)).alias("_total"),
        money(F.col("tx.valor_original")).alias("_gross"),
        F.coalesce(money(F.col("tx.desconto_aplicado")), F.lit(0).cast(MONEY)).alias("_discount"),
    )
    total = F.when((F.col("_total") == 0) & (F.col("items_sum") > 0), F.col("items_sum")).otherwise(F.col("_total"))
    rows = rows.withColumn("total", total.cast(MONEY))
    gap = (F.col("items_sum") > F.col("total")) & (F.col("total") > 0) & (
        (F.col("items_sum") - F.col("total")) > F.col("_discount")
    )
    return rows.withColumns({
        "gross": F.when(gap, F.col("items_sum")).otherwise(F.col("_gross")).cast(MONEY),
        "discount": F.when(gap, F.round(F.col("items_sum") - F.col("total"), 2)).otherwise(F.col("_discount")).cast(MONEY),
    }).drop("_total", "_gross", "_discount")


def reconcile_totals(receipts: DataFrame) -> DataFrame:
    """Fill zero totals from the items and turn an unexplained gap into a discount."""
    return with_totals(receipts).select(*KEY, "items_sum", "total", "gross", "discount")


def reconcile_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_totals(_receipts(spark, root))


def is_gift(item: Column) -> Column:
    return contains_any(F.lower(F.coalesce(item["item"], F.lit(""))), GIFT_WORDS)


def repaired_price(item: Column, total: Column) -> Column:
    """An item's unit price: 0 for a gift, and a missing one taken from the receipt's total."""
    price, quantity = money(item["valor_unitario"]), number(item["quantidade"])
    filled = F.round(total / F.greatest(F.lit(1), F.coalesce(quantity, F.lit(1))), 2)
    return F.when(is_gift(item), F.lit(0)).when(price.isNull() | (price == 0), filled).otherwise(price).cast(MONEY)


def repair_items(receipts: DataFrame) -> DataFrame:
    """Items numbered from 1; gifts priced 0; other zero prices filled from the receipt total."""
    items = with_totals(receipts).select(*KEY, "total", F.posexplode("tx.itens").alias("pos", "it"))
    return items.select(*KEY, (F.col("pos") + 1).cast("int").alias("item_number"), is_gift(F.col("it")).alias("is_gift"),
                        repaired_price(F.col("it"), F.col("total")).alias("unit_price"))


def repair_items_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_items(_receipts(spark, root))


# ---------------------------------------------------------------------------
# Duplicates
# ---------------------------------------------------------------------------

def with_invoice_status(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``invoice_status``, ``invoice_number`` and ``source_number`` (NULL if the receipt has none).

    The status is KNOWN (already stored), REPEAT (earlier among these receipts) or
    NEW; a receipt without a number is NEW and gets a synthetic one.
    """
    number_text = F.trim(F.col("tx.numero_nota"))
    rows = receipts.withColumn("source_number", F.when(~_missing_number(F.col("tx.numero_nota")), number_text))
    stored = transactions.select("account_id", F.col("invoice_number").alias("source_number")).filter(
        F.col("source_number").isNotNull()
    ).distinct().withColumn("_known", F.lit(True))
    rows = rows.join(stored, ["account_id", "source_number"], "left")
    # Receipts without a number repeat nothing; their message keeps them out of one large group.
    alone = F.when(F.col("source_number").isNull(), F.col("message_id"))
    w = Window.partitionBy("account_id", "source_number", alone).orderBy("message_id", "tx_pos")
    rank = F.when(F.col("source_number").isNotNull(), F.row_number().over(w))
    status = (
        F.when(F.col("source_number").isNull(), "NEW")
        .when(F.coalesce(F.col("_known"), F.lit(False)), "KNOWN")
        .when(rank > 1, "REPEAT")
        .otherwise("NEW")
    )
    synthetic = F.concat(F.lit("M-"), F.col("message_id").cast("string"), F.lit("-"), F.col("tx_pos").cast("string"))
    return rows.withColumns({
        "invoice_status": status, "invoice_number": F.coalesce(F.col("source_number"), synthetic),
    }).drop("_known")


def drop_known_invoices(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """KNOWN (already stored), REPEAT (earlier in the batch) or NEW, with a synthetic number when missing."""
    return with_invoice_status(receipts, transactions).select(
        *KEY, F.col("invoice_status").alias("status"), "invoice_number", "source_number")


def drop_known_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_known_invoices(_receipts(spark, root), read_table(spark, root, "transactions"))


def with_similar(receipts: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``similar``: whether merchant, total and date match a stored purchase or an earlier receipt.

    Only receipts without an invoice number are compared; others get NULL and
    keep to themselves.
    """
    bare = _missing_number(F.col("tx.numero_nota"))
    rows = receipts.withColumns({
        "_m": F.when(bare, F.coalesce(blank_to_null(F.upper(leaf(F.col("tx.local_compra.nome")))), F.lit("DESCONHECIDO"))),
        "_t": F.coalesce(money(F.col("tx.valor_total")), F.lit(0).cast(MONEY)),
        "_d": F.coalesce(day_first_date(leaf(F.col("tx.dt_transacao"))), as_date(as_of)),
    })
    stored = transactions.select(
        "account_id", F.upper(F.col("location_name")).alias("_m"), F.col("total_amount").alias("_t"),
        F.col("transaction_date").alias("_d"),
    ).distinct().withColumn("_stored", F.lit(True))
    rows = rows.join(stored, ["account_id", "_m", "_t", "_d"], "left")
    w = Window.partitionBy("account_id", "_m", "_t", "_d").orderBy("message_id", "tx_pos")
    similar = F.coalesce(F.col("_stored"), F.lit(False)) | (F.row_number().over(w) > 1)
    return rows.withColumn("similar", F.when(F.col("_m").isNotNull(), similar)).drop("_m", "_t", "_d", "_stored")


def flag_similar(receipts: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For unnumbered receipts: similar when merchant, total and date match a stored or earlier one."""
    bare = receipts.filter(_missing_number(F.col("tx.numero_nota")))
    return with_similar(bare, transactions, as_of).select(*KEY, "similar")


def flag_similar_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_similar(_receipts(spark, root), read_table(spark, root, "transactions"))


# ---------------------------------------------------------------------------
# Terms, merchant rules and taxonomy
# ---------------------------------------------------------------------------

def with_terms(receipts: DataFrame) -> DataFrame:
    """Add ``prepaid`` and correct ``payment_method``, ``installment_count`` and ``is_installment``.

    A prepaid card (closing and due day 0) is paid at once, and credit on it is a
    benefit payment; plain cash and income have one installment.
    """
    m = F.lower(F.trim(F.coalesce(F.col("payment_method"), F.lit(""))))
    prepaid = F.coalesce((F.col("closing_day") == 0) & (F.col("due_day") == 0), F.lit(False))
    plain = (m.isin(list(CASH_METHODS)) | (F.col("transaction_type") == "RECEITA")) \
        & ~is_true(F.col("tx.recorrente")) & ~F.col("is_installment")
    return receipts.withColumns({
        "prepaid": prepaid,
        "payment_method": F.when(prepaid & is_credit(m), F.lit(PREPAID_CREDIT_METHOD)).otherwise(F.col("payment_method")),
        "installment_count": F.when(prepaid | plain, F.lit(1)).otherwise(F.col("installment_count")).cast("int"),
        "is_installment": ~prepaid & ~plain & F.col("is_installment"),
    })


def normalize_terms(receipts: DataFrame, credit_cards: DataFrame) -> DataFrame:
    """Single installment for prepaid cards and plain cash or income; credit on a prepaid card relabelled."""
    bank = F.lower(F.col("tx.cartao.banco"))
    rows = shred_transactions(receipts, "tx").withColumns({
        # A receipt without a card matches none; its own key keeps it out of one group per account.
        "_bank": F.coalesce(bank, F.concat_ws(" ", F.lit("\n"), "message_id")),
        "_variant": F.lower(F.coalesce(F.col("tx.cartao.variante"), F.lit(""))),
        "is_installment": is_true(F.col("tx.parcelado")),
    })
    cards = card_lookup(credit_cards).select("account_id", "_bank", "_variant", "closing_day", "due_day")
    return with_terms(rows.join(cards, ["account_id", "_bank", "_variant"], "left")).select(
        *KEY, "payment_method", "installment_count", "is_installment", "prepaid")


def normalize_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_terms(_receipts(spark, root), read_table(spark, root, "credit_cards"))


_WORD = r"[\p{L}\p{N}]+"


def categorize_merchants(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Fixed categories for known merchants: whole-word keyword match, lowest priority wins.

    A keyword's first word must be a word of the name, so each distinct name meets
    only the rules that begin with one of its words; the whole keyword is checked
    there. Transactions then look up their name's rule.
    """
    keyword = F.lower(F.col("keyword"))
    escaped = F.regexp_replace(keyword, r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    pattern = F.concat(F.lit(r"(^|[^\p{L}\p{N}])"), escaped, F.lit(r"([^\p{L}\p{N}]|$)"))
    r = rules.select("priority", "keyword", "macro", "category", pattern.alias("_pattern"),
                     F.regexp_extract(keyword, _WORD, 0).alias("_word"))
    t = transactions.filter(F.col("location_name").isNotNull()).select(
        "account_id", "id", F.lower(F.col("location_name")).alias("_loc")
    )
    words = F.array_distinct(F.regexp_extract_all("_loc", F.lit(_WORD), F.lit(0)))
    names = t.select("_loc").distinct().select("_loc", F.explode(words).alias("_word"))
    hits = names.join(r, "_word").filter(F.regexp_like(F.col("_loc"), F.col("_pattern")))
    best = hits.groupBy("_loc").agg(
        F.min(F.struct("priority", F.lower(F.col("keyword")).alias("_k"), "keyword", "macro", "category")).alias("w")
    )
    return t.join(best, "_loc").select("account_id", "id", F.col("w.keyword").alias("rule_keyword"),
                                       F.col("w.macro").alias("macro"), F.col("w.category").alias("category"))


def categorize_merchants_job(spark: SparkSession, root: str) -> DataFrame:
    return categorize_merchants(read_table(spark, root, "transactions"), read_table(spark, root, "merchant_rules"))


def taxonomy_key(c: Column) -> Column:
    """A category name without case, accents and edge spaces."""
    return F.lower(trim_ws(fold_ascii(c)))


def with_allowed(items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``allowed``: whether the taxonomy has the row's transaction type, macro and category."""
    pairs = taxonomy.select(
        "transaction_type", taxonomy_key(F.col("macro")).alias("_macro"), taxonomy_key(F.col("category")).alias("_cat"),
    ).filter("_macro != '' AND _cat != ''").distinct().withColumn("allowed", F.lit(True))
    rows = items.withColumns({"_macro": taxonomy_key(F.col("cat_macro")), "_cat": taxonomy_key(F.col("cat_category"))})
    return rows.join(pairs, ["transaction_type", "_macro", "_cat"], "left").drop("_macro", "_cat").fillna(False, ["allowed"])


def check_taxonomy(items: DataFrame, transactions: DataFrame, taxonomy: DataFrame,
                   keep: tuple[str, ...] = (), keep_parent: tuple[str, ...] = ()) -> DataFrame:
    """Whether each item's (macro, category) pair is allowed for its parent's transaction type.

    ``keep`` and ``keep_parent`` name columns of the items and the transactions to return as well,
    so that callers need not join them again.
    """
    parents = transactions.select("account_id", F.col("id").alias("transaction_id"), "transaction_type", *keep_parent)
    columns = dict.fromkeys(["account_id", "id", "transaction_id", "cat_macro", "cat_category", *keep])
    rows = items.select(*columns).join(parents, ["account_id", "transaction_id"])
    return with_allowed(rows, taxonomy).select("account_id", "id", *keep, *keep_parent, "allowed")


def check_taxonomy_job(spark: SparkSession, root: str) -> DataFrame:
    return check_taxonomy(read_table(spark, root, "transaction_items"), read_table(spark, root, "transactions"),
                          read_table(spark, root, "taxonomy"))


# ---------------------------------------------------------------------------
# Reviews
# ---------------------------------------------------------------------------

def apply_reviews(reviews: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The latest answer of each review field per receipt, read into typed values."""
    r = reviews.dropDuplicates()
    order = F.struct("created_at", "action_id")

    def latest(field: str) -> Column:
        return F.max_by(F.col("answer"), F.when(F.col("field") == field, order)).alias(field)

    agg = r.groupBy("account_id", "receipt_id").agg(
        *[latest(f) for f in ("method", "location", "card", "count", "first_date", "decision")],
        F.bool_or(F.col("field") == "cancel").alias("cancelled"),
    )

    def low(c: str) -> Column:
        return F.lower(F.col(c))

    method = F.when(contains_any(low("method"), ("aberto", "não paguei", "não recebi")), F.lit("Pendente/Aberto")) \
        .otherwise(F.trim(F.col("method")))
    count = F.when(F.col("count").isNull(), F.lit(None)).when(
        contains_any(low("count"), ("não", "nao", "vista")), F.lit(1)
    ).otherwise(F.regexp_extract(F.col("count"), r"(\d+)", 1).try_cast("int"))
    fd = F.trim(F.col("first_date"))
    fd = F.when(fd.rlike(r"^[0-9]{1,2}/[0-9]{1,2}\z"), F.concat(fd, F.lit("/"), F.year(as_date(as_of)).cast("string"))) \
        .otherwise(fd)
    return agg.select(
        "account_id", "receipt_id", method.alias("method"), F.trim(F.col("location")).alias("location"),
        F.trim(F.col("card")).alias("card"), count.cast("int").alias("installment_count"),
        day_first_date(fd).alias("first_date"),
        F.when(F.col("decision").isNull(), F.lit(False)).otherwise(F.lower(F.col("decision")).isin("sim", "s"))
        .alias("approved"),
        F.coalesce(F.col("cancelled"), F.lit(False)).alias("cancelled"),
    )


def next_cancel(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """(account_id, message_id, created_at, cancelled_at): each message's arrival and its account's first cancel from then on.

    Times are compared within days, and days within accounts, so one busy account is
    spread over as many tasks as it has days.
    """
    arrived = messages.groupBy("account_id", F.col("id").alias("message_id")).agg(F.min("created_at").alias("at"))
    cancels = reviews.filter(F.col("field") == "cancel").select("account_id", F.lit(None).cast("bigint").alias("message_id"),
                                                                F.col("created_at").alias("at"), F.col("created_at").alias("cancel"))
    events = arrived.withColumn("cancel", F.lit(None).cast("timestamp_ntz")).unionByName(cancels).withColumn("day", F.to_date("at"))
    days = events.groupBy("account_id", "day").agg(F.min("cancel").alias("first"))
    later = Window.partitionBy("account_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    same = Window.partitionBy("account_id", "day").orderBy("at", F.col("cancel").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    rows = events.withColumn("same_day", F.min("cancel").over(same)).filter(F.col("cancel").isNull())
    return rows.join(days.select("account_id", "day", F.min("first").over(later).alias("later")), ["account_id", "day"]).select(
        "account_id", "message_id", F.col("at").alias("created_at"), F.coalesce("same_day", "later").alias("cancelled_at"))


def spread_cancels(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """``reviews`` with each cancel answer counted for everything its account had waiting.

    A message is waiting from its arrival until its decision, so a later cancel
    does not undo a receipt that was already decided.
    """
    decided = reviews.filter(F.col("field") == "decision").groupBy("account_id", F.col("receipt_id").alias("message_id")).agg(
        F.max("created_at").alias("decided_at"))
    in_time = F.coalesce(F.col("cancelled_at") < F.col("decided_at"), F.col("cancelled_at").isNotNull())
    dropped = next_cancel(messages, reviews).join(decided, ["account_id", "message_id"], "left").filter(in_time)
    rows = dropped.select("account_id", F.lit(None).cast("bigint").alias("action_id"), F.col("message_id").alias("receipt_id"),
                          F.lit("cancel").alias("field"), F.lit("cancel").alias("answer"), F.col("cancelled_at").alias("created_at"))
    return reviews.filter(F.col("field") != "cancel").unionByName(rows.select(*reviews.columns))


def apply_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_reviews(read_table(spark, root, "reviews"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

def _key_sql(expr: str) -> str:
    return f"lower({trim_ws_sql(fold_ascii_sql(expr))})"


CHECK_TAXONOMY_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_type AS ty, {_key_sql('macro')} AS m, {_key_sql('category')} AS c FROM taxonomy),
i AS (SELECT it.account_id, it.id, p.transaction_type AS ty, {_key_sql('it.cat_macro')} AS m,
             {_key_sql('it.cat_category')} AS c
      FROM transaction_items it JOIN transactions p ON p.account_id = it.account_id AND p.id = it.transaction_id)
SELECT i.account_id, i.id, (t.ty IS NOT NULL AND i.m <> '' AND i.c <> '') AS allowed
FROM i LEFT JOIN t ON t.ty = i.ty AND t.m = i.m AND t.c = i.c
"""



APPLY_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
l AS (SELECT account_id, receipt_id, field, arg_max(answer, (created_at, action_id)) AS answer FROM r GROUP BY 1, 2, 3),
p AS (SELECT account_id, receipt_id,
        max(answer) FILTER (WHERE field = 'method') AS method, max(answer) FILTER (WHERE field = 'location') AS location,
        max(answer) FILTER (WHERE field = 'card') AS card, max(answer) FILTER (WHERE field = 'count') AS cnt,
        max(answer) FILTER (WHERE field = 'first_date') AS fd, max(answer) FILTER (WHERE field = 'decision') AS decision
      FROM l GROUP BY 1, 2),
c AS (SELECT account_id, receipt_id, bool_or(field = 'cancel') AS cancelled FROM r GROUP BY 1, 2),
d AS (SELECT *, CASE WHEN regexp_full_match(trim(fd), '[0-9]{1,2}/[0-9]{1,2}') THEN trim(fd) || '/2026' ELSE trim(fd) END AS fd2
      FROM p)
SELECT d.account_id, d.receipt_id,
  CASE WHEN method IS NULL THEN NULL
       WHEN contains(lower(method), 'aberto') OR contains(lower(method), 'não paguei') OR contains(lower(method), 'não recebi')
       THEN 'Pendente/Aberto' ELSE trim(method) END AS method,
  trim(location) AS location, trim(card) AS card,
  CAST(CASE WHEN cnt IS NULL THEN NULL
       WHEN contains(lower(cnt), 'não') OR contains(lower(cnt), 'nao') OR contains(lower(cnt), 'vista') THEN 1
       ELSE TRY_CAST(nullif(regexp_extract(cnt, '(\\d+)', 1), '') AS INT) END AS INT) AS installment_count,
  CASE WHEN regexp_full_match(fd2, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(fd2, '%d/%m/%Y') AS DATE) END
    AS first_date,
  coalesce(lower(decision) IN ('sim', 's'), FALSE) AS approved,
  c.cancelled
FROM d JOIN c ON c.account_id = d.account_id AND c.receipt_id = d.receipt_id
"""
