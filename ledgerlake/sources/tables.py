"""Explicit schemas of the ledger and intake tables, and typed readers.

Every scan names its schema, so a table written with a stray type fails loudly
instead of being inferred differently from one folder to the next, and Spark
skips the footer-merging pass that schema inference costs on large folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LEDGER_SCHEMAS: dict[str, str] = {
    "transactions": (
        "account_id BIGINT, id BIGINT, transaction_type STRING, invoice_number STRING, "
        "invoice_serial STRING, transaction_date DATE, card_bank STRING, card_variant STRING, "
        "location_name STRING, location_type STRING, status STRING, original_amount DECIMAL(18,2), "
        "discount_applied DECIMAL(18,2), total_amount DECIMAL(18,2), macro_category STRING, "
        "payment_method STRING, is_installment BOOLEAN, installment_count INT, created_at TIMESTAMP_NTZ"
    ),
    "transaction_items": (
        "account_id BIGINT, id BIGINT, transaction_id BIGINT, item_type STRING, item_number STRING, "
        "product_code STRING, description STRING, brand STRING, unit_price DECIMAL(18,2), "
        "quantity DECIMAL(10,3), cat_macro STRING, cat_category STRING, cat_subcategory STRING, "
        "cat_product STRING"
    ),
    "installments": (
        "account_id BIGINT, id BIGINT, transaction_id BIGINT, month STRING, due_date DATE, "
        "amount DECIMAL(18,2), payment_status STRING, payment_date DATE, paid_amount DECIMAL(18,2)"
    ),
    "credit_cards": (
        "account_id BIGINT, id BIGINT, bank STRING, variant STRING, closing_day INT, due_day INT, "
        "created_at TIMESTAMP_NTZ"
    ),
}

INPUT_SCHEMAS: dict[str, str] = {
    "card_updates": (
        "account_id BIGINT, action_id BIGINT, bank STRING, variant STRING, closing_day INT, "
        "due_day INT, created_at TIMESTAMP_NTZ"
    ),
    "payments": (
        "account_id BIGINT, action_id BIGINT, installment_id BIGINT, payment_date DATE, "
        "paid_amount DECIMAL(18,2), new_method STRING, new_bank STRING, new_variant STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "invoice_payments": (
        "account_id BIGINT, action_id BIGINT, month DATE, bank STRING, variant STRING, "
        "payment_date DATE, paid_amount DECIMAL(18,2), created_at TIMESTAMP_NTZ"
    ),
    "cancellations": "account_id BIGINT, action_id BIGINT, installment_id BIGINT, created_at TIMESTAMP_NTZ",
    "messages": "account_id BIGINT, id BIGINT, received_text STRING, is_pdf BOOLEAN, created_at TIMESTAMP_NTZ",
    "model_replies": (
        "account_id BIGINT, message_id BIGINT, attempt INT, stage INT, reply_text STRING, "
        "error STRING, replied_at TIMESTAMP_NTZ"
    ),
    "reviews": (
        "account_id BIGINT, action_id BIGINT, receipt_id BIGINT, field STRING, answer STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "merchant_rules": "priority INT, keyword STRING, macro STRING, category STRING",
    "taxonomy": "transaction_type STRING, macro STRING, category STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

SCHEMAS: dict[str, str] = {**LEDGER_SCHEMAS, **INPUT_SCHEMAS}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """A table is either ``<root>/<name>.parquet`` (file or folder) or ``<root>/<name>``."""
    direct = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(direct):
        return direct
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root``."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
