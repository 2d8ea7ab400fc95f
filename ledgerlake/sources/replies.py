"""Model replies to typed receipt records.

Replies are JSON wrapped in prose or code fences, with ``//`` comments, Python
literals, truncation, or no JSON at all. Recovery is pure column expressions:
cut from the first ``{`` to the last ``}``, strip comments, rewrite Python
literals, then parse with ``from_json``. Validity is checked against an empty
struct with a corrupt-record column, so any well-formed object counts as parsed
whatever its shape; the receipt schema then reads every leaf as text (numbers
keep their written form) and casting happens downstream with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

_JSON_OPTS = {"allowUnquotedControlChars": "true", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

CARD = "STRUCT<banco: STRING, variante: STRING>"
CATEGORIES = "STRUCT<macro: STRING, categoria: STRING, subcategoria: STRING, produto: STRING>"
RECEIPT_ITEM = (
    "STRUCT<numero_item_nota: STRING, item: STRING, codigo_produto: STRING, marca: STRING, "
    f"valor_unitario: STRING, quantidade: STRING, hierarquia_categorias: {CATEGORIES}>"
)
RECEIPT_TRANSACTION = (
    "STRUCT<tipo_transacao: STRING, numero_nota: STRING, serie_nota: STRING, dt_transacao: STRING, "
    f"local_compra: STRUCT<nome: STRING, tipo: STRING>, status: STRING, cartao: {CARD}, valor_original: STRING, "
    "desconto_aplicado: STRING, valor_total: STRING, categoria_macro: STRING, metodo_pagamento: STRING, "
    f"parcelado: STRING, quantidade_parcelas: STRING, recorrente: STRING, itens: ARRAY<{RECEIPT_ITEM}>>"
)
RECEIPT_SCHEMA = f"sucesso STRING, mensagem_interacao STRING, transacoes ARRAY<{RECEIPT_TRANSACTION}>"

EXTRACTION_SCHEMA = (
    "sucesso STRING, mensagem_interacao STRING, cabecalho STRUCT<tipo_transacao: STRING, local: STRING, "
    "dt_transacao: STRING, numero_nota: STRING, serie_nota: STRING, valor_total_bruto: STRING, "
    "desconto_total: STRING, valor_total: STRING, metodo_pagamento: STRING, quantidade_parcelas: STRING, "
    f"recorrente: STRING, cartao: {CARD}>, itens ARRAY<STRUCT<codigo: STRING, nome: STRING, marca: STRING, "
    "quantidade: STRING, valor_unitario: STRING>>"
)


_COMMENT = r"(?<![:\"/])//[^\r\n]*"
_PY_LITERAL = r":( ?)(False|True|None)"


def json_text(reply: Column) -> Column:
    """First '{' to last '}', line comments stripped, Python literals rewritten; NULL without braces.

    The rewrites run only on texts that contain what they rewrite, so most
    replies pay for one extraction pass.
    """
    s = F.nullif(F.regexp_extract(reply, r"(?s)\{.*\}", 0), F.lit(""))
    s = F.when(s.contains("//"), F.regexp_replace(s, _COMMENT, "")).otherwise(s)
    fixed = s
    for py, js in (("False", "false"), ("True", "true"), ("None", "null")):
        fixed = F.regexp_replace(fixed, f":( ?){py}", f":$1{js}")
    return F.when(s.rlike(_PY_LITERAL), fixed).otherwise(s)


def is_json_object(text: Column) -> Column:
    """Whether ``text`` (from brace to brace) is one well-formed JSON object, whatever its fields.

    The parser stops after the first object and would accept anything behind it.
    As an element of an array, what follows breaks the array or is a second element.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTS)
    return F.coalesce(F.size(elements) == 1, F.lit(False))


def parse_with(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema`` plus a corrupt-record field ``_corrupt``."""
    return F.from_json(text, f"{schema}, _corrupt STRING", {**_JSON_OPTS, "columnNameOfCorruptRecord": "_corrupt"})


def parse_payloads(replies: DataFrame) -> DataFrame:
    """Recovered JSON text of each reply, whether it parses, and its transaction count."""
    rows = replies.filter(F.col("reply_text").isNotNull()).withColumn("json_text", json_text(F.col("reply_text")))
    rows = rows.withColumn("_p", parse_with(F.col("json_text"), "transacoes ARRAY<STRING>"))
    rows = rows.withColumn("parsed", is_json_object(F.col("json_text")))
    txs = F.col("_p.transacoes")
    return rows.select(
        "account_id", "message_id", "attempt", "stage", "json_text", "parsed",
        F.when(F.col("parsed") & txs.isNotNull(), F.size(txs)).cast("int").alias("n_transactions"),
    )


def parse_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_payloads(read_table(spark, root, "model_replies"))


def latest_parsed(replies: DataFrame, stage: int, schema: str) -> DataFrame:
    """Per message, the highest attempt of ``stage`` whose reply parses, read with ``schema``.

    Replies are dealt by message before any text work, so that work is shared
    out evenly and the window needs no further shuffle. Validity is a column
    ordered first in the window rather than a filter, so the optimizer cannot
    push it below the shuffle and evaluate the text recovery twice; the shaped
    parse runs once, on the winning reply only.
    """
    rows = replies.filter((F.col("stage") == stage) & F.col("reply_text").isNotNull()).repartition("account_id", "message_id")
    rows = rows.select("account_id", "message_id", "attempt", "replied_at", json_text(F.col("reply_text")).alias("_json"))
    rows = rows.select("*", is_json_object(F.col("_json")).alias("_ok"))
    w = Window.partitionBy("account_id", "message_id").orderBy(
        F.col("_ok").desc(), F.col("attempt").desc(), F.col("replied_at").desc())
    rows = rows.withColumn("_r", F.row_number().over(w)).filter((F.col("_r") == 1) & F.col("_ok"))
    return rows.select("account_id", "message_id", "attempt",
                       F.from_json(F.col("_json"), schema, _JSON_OPTS).alias("payload"))


def receipt_transactions(replies: DataFrame) -> DataFrame:
    """One row per transaction of each message's latest parsed receipt; ``tx`` holds the raw struct.

    The outer explode keeps Spark from inferring a size filter that would parse
    the reply again below the projection; empty receipts are dropped after it.
    """
    latest = latest_parsed(replies, 2, RECEIPT_SCHEMA)
    rows = latest.select("account_id", "message_id", F.posexplode_outer("payload.transacoes").alias("tx_pos", "tx"))
    return rows.filter(F.col("tx_pos").isNotNull()).select("account_id", "message_id", F.col("tx_pos").cast("int"), "tx")


def extraction_records(replies: DataFrame) -> DataFrame:
    """Per message, the latest parsed stage-1 extraction record."""
    return latest_parsed(replies, 1, EXTRACTION_SCHEMA)


def leaf(c: Column) -> Column:
    """A text leaf, trimmed."""
    return F.trim(c)


def number(c: Column) -> Column:
    """A numeric leaf (written form) as a wide decimal; NULL when not a number."""
    return F.trim(c).try_cast("decimal(38,10)")


def money(c: Column) -> Column:
    return F.round(number(c), 2).cast("decimal(18,2)")


def integer(c: Column) -> Column:
    t = F.trim(c)
    return F.coalesce(t.try_cast("int"), t.try_cast("double").try_cast("int"))


def blank_to_null(c: Column) -> Column:
    return F.when(c.isNotNull() & (F.trim(c) != ""), c)


def shred_transactions(receipts: DataFrame, *keep: str) -> DataFrame:
    """Receipt transactions as ledger-shaped rows with defaults applied and text upper-cased; ``keep`` names more columns."""
    tx = F.col("tx")
    count = integer(tx["quantidade_parcelas"])
    return receipts.select(
        "account_id", "message_id", "tx_pos",
        F.coalesce(blank_to_null(F.upper(leaf(tx["tipo_transacao"]))), F.lit("DESPESA")).alias("transaction_type"),
        F.coalesce(blank_to_null(F.upper(leaf(tx["local_compra"]["nome"]))), F.lit("DESCONHECIDO")).alias("location_name"),
        F.coalesce(F.upper(leaf(tx["categoria_macro"])), F.lit("")).alias("macro_category"),
        F.coalesce(blank_to_null(leaf(tx["status"])), F.lit("Ativa")).alias("status"),
        F.coalesce(leaf(tx["metodo_pagamento"]), F.lit("")).alias("payment_method"),
        F.coalesce(money(tx["valor_total"]), F.lit(0).cast("decimal(18,2)")).alias("total_amount"),
        F.coalesce(money(tx["valor_original"]), F.lit(0).cast("decimal(18,2)")).alias("original_amount"),
        F.when(count.isNull() | (count == 0), F.lit(1)).otherwise(count).cast("int").alias("installment_count"),
        F.coalesce(F.size(tx["itens"]), F.lit(0)).cast("int").alias("n_items"), *keep,
    ).withColumn("n_items", F.greatest(F.col("n_items"), F.lit(0)))


def shred_items(receipts: DataFrame, *keep: Column) -> DataFrame:
    """Receipt items as ledger-shaped rows: upper-cased text, quantity 1 when missing or 0.

    ``keep`` adds columns made from those of the receipt and the raw item ``it``.
    """
    items = receipts.select("*", F.posexplode("tx.itens").alias("pos", "it"))
    it = F.col("it")
    qty = F.trim(it["quantidade"]).try_cast("decimal(10,3)")
    cats = it["hierarquia_categorias"]
    return items.select(
        "account_id", "message_id", "tx_pos", (F.col("pos") + 1).cast("int").alias("item_number"),
        F.coalesce(blank_to_null(F.upper(leaf(it["item"]))), F.lit("PRODUTO DESCONHECIDO")).alias("description"),
        F.coalesce(F.upper(leaf(it["codigo_produto"])), F.lit("")).alias("product_code"),
        F.coalesce(F.upper(leaf(it["marca"])), F.lit("")).alias("brand"),
        F.coalesce(money(it["valor_unitario"]), F.lit(0).cast("decimal(18,2)")).alias("unit_price"),
        F.when(qty.isNull() | (qty == 0), F.lit(1).cast("decimal(10,3)")).otherwise(qty).alias("quantity"),
        F.coalesce(F.upper(leaf(cats["macro"])), F.lit("")).alias("cat_macro"),
        F.coalesce(F.upper(leaf(cats["categoria"])), F.lit("")).alias("cat_category"),
        F.coalesce(F.upper(leaf(cats["subcategoria"])), F.lit("")).alias("cat_subcategory"),
        F.coalesce(F.upper(leaf(cats["produto"])), F.lit("")).alias("cat_product"), *keep,
    )


def shred_receipts(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transactions, items) of every message's latest parsed receipt."""
    receipts = receipt_transactions(replies)
    return shred_transactions(receipts), shred_items(receipts)


def shred_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    return shred_transactions(receipt_transactions(read_table(spark, root, "model_replies")))
